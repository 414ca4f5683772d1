"""Trailing web experience from stored daily totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellscope.plans import tables
from cellscope.sources.readers import read_table, table_path
from tests.compare import assert_same_rows, duckdb_rows, reference_sql


def test_matches_reference_sql(spark, sf01, odd):
    for root in (sf01, odd):
        rows = [tuple(r) for r in tables.web_experience_trailing(spark, root).collect()]
        assert_same_rows(rows, duckdb_rows(root, reference_sql("web_experience_trailing")))


def test_any_order_and_repeats_give_the_same_table(spark, sf001, tmp_path):
    http = read_table(spark, table_path(sf001, "http_records"), "http_records")
    days = [dt.date(2018, 3, d) for d in (2, 3, 4)]
    for path, order in (("a", days), ("b", [days[2], days[0], days[0], days[1], days[2]])):
        for day in order:
            tables.load_web_day(http, f"{tmp_path}/{path}", day)
    a, b = ([tuple(r) for r in tables.read_trailing_experience(spark, f"{tmp_path}/{path}").collect()] for path in "ab")
    assert len(a) > 0
    assert_same_rows(a, b)
    tables.load_web_day(http.limit(0), f"{tmp_path}/a", days[0])  # a day reloaded without rows loses its old ones
    assert {r.day for r in tables.read_trailing_experience(spark, f"{tmp_path}/a").select("day").distinct().collect()} == {days[1], days[2]}


def test_a_load_reads_its_day_only(spark, sf001, tmp_path):
    http = read_table(spark, table_path(sf001, "http_records"), "http_records")
    for day in ("20180302", "20180303"):
        http.where(F.col("ds") == day).drop("ds").write.parquet(f"{tmp_path}/raw/ds={day}")
    (tmp_path / "raw/ds=20180303/part-broken.parquet").write_bytes(b"unreadable, so reading this day fails")
    raw = spark.read.schema(http.schema).parquet(f"{tmp_path}/raw")
    tables.load_web_day(raw, f"{tmp_path}/totals", dt.date(2018, 3, 2))
    assert tables.read_trailing_experience(spark, f"{tmp_path}/totals").count() > 0
