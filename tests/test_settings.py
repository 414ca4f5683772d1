"""The profile under an operator's own settings."""

from __future__ import annotations

import pytest

from cellscope.operators.settings import ProfileSettings, settings_from_json
from cellscope.operators.traffic import app_category_usage, traffic_features
from cellscope.plans import jobs
from tests.compare import assert_same_rows, duckdb_rows, reference_sql

# What the campus settings change in the reference SQL of the standard profile.
CHANGES = {
    "sum(revenue) < 50 ": "sum(revenue) < 80 ", ">= 200000": ">= 100000", "< 500000": "< 250000", "t = 9, false) AS pay": "t IN (9, 17), false) AS pay",
    "t = 1, false) AS im": "t IN (1, 3), false) AS im", "-105": "-100", "-115": "-110", "%医院%": "%高校%",
    "coalesce((t = 2 AND st IN": "coalesce(t = 4 OR (t = 2 AND st IN", "t = 5 OR": "t = 5 OR (t = 15 AND st IN (1, 2)) OR",
    "t IN (4,6,": "t IN (6,", "t = 15 AND st NOT IN (": "t = 15 AND st NOT IN (1,2,",
}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_campus_profile(spark, request, tables):
    sql = reference_sql("subscriber_profile_report")
    for old, new in CHANGES.items():
        assert old in sql, old
        sql = sql.replace(old, new)
    root = request.getfixturevalue(tables)
    assert_same_rows([tuple(r) for r in jobs.subscriber_profile_custom(spark, root).collect()], duckdb_rows(root, sql))


def test_settings_from_json():
    settings = settings_from_json('{"pay_apps": [9, 17], "slow_rate": 250000, "categories": {"news": {"4": null, "2": [1, 2]}}}')
    assert settings == ProfileSettings(pay_apps=(9, 17), slow_rate=250000, categories={"news": {4: None, 2: (1, 2)}})
    assert settings_from_json("{}") == ProfileSettings()
    for wrong in ('{"slow": 1}', '{"categories": {"cars": {"4": null}}}', '{"signal_bands": [-100, -110]}'):
        with pytest.raises(ValueError):
            settings_from_json(wrong)


def test_a_type_listed_in_part_counts_as_other_for_the_rest(spark):
    rows = [("1", "7", "1"), ("1", "7", "2"), ("1", "7", None), ("1", "5", "1"), ("1", "12", "9")]  # made-up records
    http = spark.createDataFrame(rows, "msisdn string, app_type string, app_subtype string")
    for c in ("eci", "l4_protocol", "tcp_conn_flag", "http_status"):
        http = http.selectExpr("*", f"CAST(NULL AS string) {c}")
    for c in ("data_dl", "synack_latency", "ack_latency", "first_req_delay", "first_packet_latency", "last_content_latency"):
        http = http.selectExpr("*", f"CAST(NULL AS bigint) {c}")
    own = ProfileSettings(categories={"games": {7: (1,), 12: None}})
    row = traffic_features(http, settings=own).head()
    assert (row.games_count, row.other_count, row.video_count) == (2, 2, 1)
    assert app_category_usage(http).head().other_count == 4
