"""Results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from cellscope.plans import jobs

QUERIES = ["lte_kpi_day_over_day", "worst_lte_cells", "latest_contract", "billing_summary",
           "subscriber_home_cell", "subscriber_cell_footprint", "top_hosts_by_volume",
           "multi_sim_numbers", "cell_kpi_alarms", "subscriber_churn_signals",
           "promoter_score_by_drops", "subscriber_profile"]


def _rows(spark, name, root, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        return sorted(map(tuple, getattr(jobs, name)(spark, root).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_for_1_and_37_partitions(spark, odd, name):
    assert _rows(spark, name, odd, 1) == _rows(spark, name, odd, 37)
