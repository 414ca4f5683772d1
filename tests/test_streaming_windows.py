"""Windows per cell: which rows count, and what happens to rows read far out of order.

The records are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cellscope.sources.layouts import SCHEMAS
from cellscope.streaming import jobs


def records(spark, rows):
    """HTTP records of one cell: (start, arrival day, arrival hour, number, bytes)."""
    empty = {f.name: None for f in SCHEMAS["http_records"].fields}
    return spark.createDataFrame(
        [{**empty, "eci": "7", "starttime": start, "ds": ds, "hs": hs, "msisdn": number, "data_dl": size}
         for start, ds, hs, number, size in rows], SCHEMAS["http_records"])


def test_rows_count_until_two_hours_after_their_window(spark):
    noon = dt.datetime(2018, 3, 1, 12, 0)
    rows = records(spark, [
        (noon, "20180301", "12", "a", 5),
        (noon, "20180301", "14", "a", None),   # closes at 14:15
        (noon, "20180301", "15", "b", 100),    # late
        (noon, "2018030x", "12", "b", 100),    # no arrival
        (dt.datetime(2018, 3, 1, 12, 15), "20180301", "12", None, None),
        (None, "20180301", "12", "a", 100),
    ])
    found = jobs.final_windows(rows, F.col("starttime"), 900, 7200, F.col("data_dl"), F.col("msisdn"))
    assert sorted(map(tuple, found.collect())) == [
        ("7", noon, 2, 5, 1), ("7", dt.datetime(2018, 3, 1, 12, 15), 1, None, 0)]


def test_rows_read_after_their_window_closed_are_reported(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    noon = dt.datetime(2018, 3, 1, 12, 0)
    later = [[(None, "20180309", hour, None, None)] for hour in ("00", "01", "02")]
    batches = [[(noon, "20180301", "12", "a", 5)], *later[:2], [(noon, "20180301", "13", "b", 7)], later[2]]
    for i, rows in enumerate(batches):
        records(spark, rows).coalesce(1).write.parquet(f"{folder}/in/{i}")
    stream = jobs.read_stream(spark, f"{folder}/in/*", "http_records")
    query = jobs.cell_volume_windows_stream(stream, f"{folder}/out", f"{folder}/state")
    query.awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/out").collect()] == [("7", noon, 1, 5, 1)]
    assert jobs.rows_after_close(query) == 1

    stream = jobs.read_stream(spark, f"{folder}/in/*", "http_records")
    query = jobs.cell_volume_windows_stream(stream, f"{folder}/out2", f"{folder}/state2", disorder_hours=400)
    query.awaitTermination()
    assert jobs.rows_after_close(query) == 0


def test_open_windows_need_little_state(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["http_records"].fields]
    for hour in ("12", "13"):
        made_up = {"eci": (F.col("id") % 100).cast("string"), "msisdn": F.concat(F.lit(hour), F.col("id").cast("string")),
                   "starttime": F.lit(dt.datetime(2018, 3, 1, 12, 0)).cast("timestamp_ntz"), "data_dl": F.lit(1).cast("bigint"),
                   "ds": F.lit("20180301"), "hs": F.lit(hour)}
        spark.range(50_000).select("id", *empty).withColumns(made_up).drop("id").coalesce(1).write.parquet(f"{folder}/in/{hour}")
    stream = jobs.read_stream(spark, f"{folder}/in/*", "http_records")
    query = jobs.cell_volume_windows_stream(stream, f"{folder}/out", f"{folder}/state")
    query.awaitTermination()
    rows, size = max((op.numRowsTotal, op.memoryUsedBytes) for p in query.recentProgress for op in p.stateOperators)
    assert rows == 100_000
    assert size / rows < 500
