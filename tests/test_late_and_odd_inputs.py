"""Late snapshots, odd exports and worked answers. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql import functions as F

from cellscope.operators import profile, survey
from cellscope.plans import tables
from cellscope.sources.readers import read_export, read_table, table_path
from cellscope.sources.writers import write_report


def test_late_snapshot_gives_the_same_table_as_one_in_order(spark, sf001, tmp_path):
    contracts = read_table(spark, table_path(sf001, "contracts"), "contracts")
    late = []
    for month in ("20180331", "20180228"):
        late = tables.apply_snapshots(spark, contracts.where(F.col("billing_date") == month), str(tmp_path / "late"),
                                      tables.DIMENSION, tables.merge_dimension).collect()
    in_order = tables.apply_snapshots(spark, contracts, str(tmp_path / "order"), tables.DIMENSION, tables.merge_dimension).collect()
    assert sorted(late, key=str) == sorted(in_order, key=str)


def test_exports_keep_quotes_and_line_breaks_and_take_headers_in_any_case(spark, tmp_path):
    text = 'a "b", c\nd'
    write_report(spark.createDataFrame([("1", text, "x", "INDOOR", "y")], "ECI string, Site_Name string, CITY string, SITE_TYPE string, Scenario string"), str(tmp_path / "s"))
    row = read_export(spark, str(tmp_path / "s"), "sites", headers={}).first()
    assert (row.eci, row.site_name, row.city) == ("1", text, "x")


def test_numbers_without_a_sim_keep_their_row_and_match_no_radio_data(spark):
    radio = spark.createDataFrame([("7", *[1.0] * len(profile.RADIO_COLUMNS))], ["imsi", *profile.RADIO_COLUMNS])
    drops = spark.createDataFrame([("7", "a", 1), (None, "b", 2)], "imsi string, msisdn string, drop_count long")
    found = {r.msisdn: (r.drop_count, r[profile.RADIO_COLUMNS[0]]) for r in profile.link_radio(drops, radio).collect()}
    assert found == {"a": (1, 1.0), "b": (2, None)}


def test_promoter_score_by_experience_at_the_limits(spark):
    answers = spark.createDataFrame([Row(response_id=i, msisdn=str(i), survey_time=None, score=s) for i, s in enumerate([10, 9, 6, 0, 8])],
                                    "response_id long, msisdn string, survey_time timestamp, score int")
    measured = spark.createDataFrame([
        ("0", 80.0, 50.0, 500.0, -105.0), ("0", 80.0, 50.0, 500.0, -116.0), ("1", 79.99, 49.99, 0.0, -115.0), ("2", None, 80.0, 499.0, None),
        ("3", 80.0, 50.0, 500.0, -104.0)], "msisdn string, pay_response_pct double, im_response_pct double, download_rate double, avg_rsrp double")
    rows = survey.promoter_score_by_experience(answers, measured).collect()
    got = {(r.measure, r.band): (r.respondents, r.promoter_score) for r in rows}
    assert got == {
        ("pay_response_pct", "high"): (2, 0.0), ("pay_response_pct", "medium"): (1, 100.0), ("pay_response_pct", "unknown"): (2, -50.0),
        ("im_response_pct", "medium"): (2, 0.0), ("im_response_pct", "low"): (1, 100.0), ("im_response_pct", "high"): (1, -100.0), ("im_response_pct", "unknown"): (1, 0.0),
        ("download_rate", "high"): (2, 0.0), ("download_rate", "low"): (1, -100.0), ("download_rate", "unknown"): (2, 50.0),
        ("avg_rsrp", "low"): (1, 100.0), ("avg_rsrp", "medium"): (1, 100.0), ("avg_rsrp", "high"): (1, -100.0), ("avg_rsrp", "unknown"): (2, -50.0)}
