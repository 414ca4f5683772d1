"""Data-quality report of the record feeds.

Each feed is scanned once: a single aggregate counts NULL, blank and
unreadable values of every column, and the one-row result is unrolled into
one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cellscope.functions import (
    BLANK_PATTERN,
    WHOLE_NUMBER_PATTERN,
    arrival_hour,
    row_digest,
    text_timestamp,
    whole_hours_between,
)
from cellscope.functions.dates import utc_wall_clock

CODE_COLUMNS = ("app_type", "app_subtype", "app_status", "l4_protocol", "tcp_conn_flag",
                "http_status", "procedure_type", "release_cause")
TIME_TEXT_COLUMNS = ("release_time",)


def _unreadable(name: str, c: Column) -> Column:
    nonblank = c.isNotNull() & ~c.rlike(BLANK_PATTERN)
    if name in CODE_COLUMNS:
        return nonblank & ~c.rlike(WHOLE_NUMBER_PATTERN)
    if name in TIME_TEXT_COLUMNS:
        return nonblank & text_timestamp(c).isNull()
    return F.lit(False)


def column_quality(df: DataFrame, table: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        text = isinstance(f.dataType, StringType)
        aggs += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            (F.count_if(c.rlike(BLANK_PATTERN)) if text else F.lit(0).cast("bigint")).alias(f"_b{i}"),
            (F.count_if(_unreadable(f.name, c)) if text else F.lit(0).cast("bigint")).alias(f"_u{i}"),
        ]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(f.name).alias("column"),
                 F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"),
                 F.col(f"_b{i}").alias("blanks"), F.col(f"_u{i}").alias("unreadable"))
        for i, f in enumerate(df.schema.fields)
    ])
    return counts.select(F.inline(rows))


def record_quality_report(http: DataFrame, signalling: DataFrame, measurements: DataFrame) -> DataFrame:
    return (
        column_quality(http, "http_records")
        .unionByName(column_quality(signalling, "signalling"))
        .unionByName(column_quality(measurements, "measurements"))
    )


#: How each input tells the hour of its rows; the others have none.
HOURS = {
    **{name: "period_start" for name in ("gsm_counters", "wcdma_counters", "lte_counters")},
    **{name: ("ds", "hs") for name in ("measurements", "signalling", "http_records")},
}


def nightly_input_check(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Per input: rows, exact repeats, and the hours without data between its first and last.

    Counter tables have the hour of their period, record feeds their arrival
    hour.  Equal rows are counted by a digest, so one scan and one narrow
    shuffle serve all columns, and a row repeated very often stays one row per task.
    """
    checks = None
    for name, df in inputs.items():
        source = HOURS.get(name)
        if source is None:
            hour = F.lit(None).cast("timestamp_ntz")
        elif isinstance(source, str):
            hour = F.date_trunc("hour", utc_wall_clock(source, df.schema[source].dataType)).cast("timestamp_ntz")
        else:
            hour = arrival_hour(*source)
        rows = df.select(row_digest(df.columns).alias("digest"), hour.alias("hour"))
        distinct = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("hour").alias("hour"))
        first, last = F.min("hour"), F.max("hour")
        check = distinct.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_rows"),
            first.alias("first_hour"), last.alias("last_hour"),
            (whole_hours_between(first, last) + 1 - F.count_distinct("hour")).alias("missing_hours"))
        check = check.select(F.lit(name).alias("input"), "*")
        checks = check if checks is None else checks.unionByName(check)
    return checks
