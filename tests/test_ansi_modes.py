"""Operators give the same results with ANSI mode on and off."""

from __future__ import annotations

import pytest

from cellscope.plans import jobs

QUERIES = ["gsm_kpi_report", "lte_kpis_by_scenario", "subscriber_attributes", "billing_summary",
           "radio_quality", "connection_drops", "traffic_features", "late_record_counts",
           "imsi_msisdn_map", "release_cause_mix"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_with_ansi_on_and_off(spark, odd, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = sorted(map(tuple, getattr(jobs, name)(spark, odd).collect()), key=repr)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = sorted(map(tuple, getattr(jobs, name)(spark, odd).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off
