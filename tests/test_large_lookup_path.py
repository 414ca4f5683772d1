"""With the broadcast bound at zero rows, lookups take the shuffle-join path
(facts pre-summed per cell first); results must not change."""

from __future__ import annotations

import pytest

from cellscope.operators.lookup import MAX_ROWS_KEY
from cellscope.plans import jobs

QUERIES = ["radio_quality", "site_type_quality", "connection_drops", "connection_drops_blank",
           "scenario_drops", "hospital_web_experience", "cell_radio_quality", "drop_hotspot_cells",
           "lte_kpis_by_scenario", "subscriber_profile"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_without_broadcast(spark, odd, name):
    small = sorted(map(tuple, getattr(jobs, name)(spark, odd).collect()), key=repr)
    spark.conf.set(MAX_ROWS_KEY, "0")
    try:
        df = getattr(jobs, name)(spark, odd)
        large = sorted(map(tuple, df.collect()), key=repr)
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset(MAX_ROWS_KEY)
    assert large == small
    assert "BroadcastExchange" not in plan or "AdaptiveSparkPlan" in plan
