"""Maintained tables: month upserts, a current-state subscriber dimension
and the slowly changing history of plans and agreements.

Plain Parquet has no MERGE, so merges write a new table version and never
modify files being read.  Maintained tables are partitioned by ``applied``,
the snapshot each version reflects: applying snapshot ``s`` reads the
latest version, merges the snapshot into it and writes version ``s`` with
dynamic partition overwrite.  A version appears only when its write job
commits, so a stopped run resumes from the last complete version, and
re-applying a snapshot at or before it changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cellscope.functions import text_date
from cellscope.operators.subscribers import billing_totals, contract_order, latest_per_key, spend_tier
from cellscope.operators.traffic import trailing_experience, web_totals
from cellscope.plans.workspace import work_path
from cellscope.sources.readers import read_table, table_path
from cellscope.sources.writers import partition_folder, write_table

VERSION = "applied"


# Monthly billing summary --------------------------------------------------

def month_summary(billing_month_rows: DataFrame) -> DataFrame:
    t = billing_totals(billing_month_rows, keys=("msisdn", "billing_month"))
    return t.select(
        "msisdn", "billing_month",
        spend_tier(F.col("revenue_total")).alias("spend_tier"),
        F.col("revenue_total").cast("double").alias("total_revenue"),
        "service_types",
    )


def upsert_billing_month(billing: DataFrame, path: str, month: str) -> None:
    """Replace one month of the summary table with the summary of its rows in ``billing``.

    The month is a partition of its own, overwritten as a whole: without rows it
    ends up empty.  Loading months in any order, or twice, gives the same table.
    """
    rows = month_summary(billing.where(F.col("billing_month") == month)).drop("billing_month")
    rows.write.mode("overwrite").parquet(partition_folder(path, "billing_month", month))


BILLING_MONTHS = StructType([
    StructField("msisdn", StringType()), StructField("spend_tier", IntegerType()),
    StructField("total_revenue", DoubleType()), StructField("service_types", StringType()),
    StructField("billing_month", StringType()),
])


def read_billing_months(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(BILLING_MONTHS).parquet(path)
    return df.select("msisdn", "billing_month", "spend_tier", "total_revenue", "service_types")


def billing_month_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every month of the billing input into the monthly summary table."""
    billing = read_table(spark, table_path(root, "billing"), "billing")
    path = work_path(spark, root, "tables", "billing_monthly")
    months = sorted(r[0] for r in billing.select("billing_month").distinct().collect() if r[0])
    if not months:
        return spark.createDataFrame([], BILLING_MONTHS).select("msisdn", "billing_month", "spend_tier", "total_revenue", "service_types")
    for month in months:
        upsert_billing_month(billing, path, month)
    return read_billing_months(spark, path)


# Daily web totals ----------------------------------------------------------

WEB_TOTALS = StructType([StructField("msisdn", StringType())] + [StructField(c, LongType()) for c in (
    "records", "large", "slow", "dl_large", "lcl_large", "pay", "pay_responded", "pay_response_time",
    "im", "im_responded", "im_response_time")] + [StructField("day", DateType())])


def load_web_day(http: DataFrame, path: str, day: dt.date) -> None:
    """Store the totals of one arrival day, replacing what the table holds for it.

    Only the day's records are read: the filter on ``ds`` reaches the scan.
    A day without records leaves an empty partition.
    """
    totals = web_totals(http.where(F.col("ds") == f"{day:%Y%m%d}"))
    totals.select(*[F.col(f.name).cast(f.dataType) for f in WEB_TOTALS.fields[:-1]]).write.mode("overwrite").parquet(f"{path}/day={day}")


def read_trailing_experience(spark: SparkSession, path: str, days: int = 3) -> DataFrame:
    """Web experience per day and number over the trailing days, from the stored totals alone."""
    return trailing_experience(spark.read.schema(WEB_TOTALS).parquet(path), days)


def web_experience_trailing(spark: SparkSession, root: str) -> DataFrame:
    """Load every arrival day of the HTTP records, one by one, then report the trailing three days."""
    http = read_table(spark, table_path(root, "http_records"), "http_records")
    path = work_path(spark, root, "tables", "web_totals")
    day = F.when(F.col("ds").rlike("^[0-9]{8}$"), text_date("ds"))
    days = sorted(r[0] for r in http.select(day.alias("day")).distinct().collect() if r[0] is not None)
    for d in days:
        load_web_day(http, path, d)
    if not days:
        return trailing_experience(spark.createDataFrame([], WEB_TOTALS))
    return read_trailing_experience(spark, path)


# Versioned tables ---------------------------------------------------------

def _versions(spark: SparkSession, path: str, schema: StructType) -> list[str]:
    full = StructType(schema.fields + [StructField(VERSION, StringType())])
    try:
        rows = spark.read.schema(full).parquet(path).select(VERSION).distinct().collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r[0] for r in rows if r[0] is not None)


def _read_version(spark: SparkSession, path: str, schema: StructType, version: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{VERSION}={version}")


def _write_version(df: DataFrame, path: str, version: str) -> None:
    write_table(df.withColumn(VERSION, F.lit(version)), path, partition_by=[VERSION])


def _snapshot_rows(contracts: DataFrame, snapshot: str) -> DataFrame:
    """Each number's row in one snapshot: greatest contract_end, then
    contract_start, then agreement_id, descending with NULL last."""
    rows = contracts.where(F.col("billing_date") == snapshot)
    return latest_per_key(rows, ["msisdn"],
                          contract_order("contract_end", "contract_start", "agreement_id"))


def apply_snapshots(spark: SparkSession, contracts: DataFrame, path: str, schema: StructType,
                    merge) -> DataFrame:
    """Apply every snapshot of ``contracts`` that the table has not seen.

    The chosen rows of each applied snapshot are kept beside the table.  When a
    snapshot arrives late, the versions from it on are rebuilt from them, so
    the order of arrival does not change the result.
    """
    snapshots = sorted(r[0] for r in contracts.select("billing_date").distinct().collect()
                       if r[0] is not None)
    done = _versions(spark, path, schema)
    new = [s for s in snapshots if s not in done]
    rows = f"{path}_snapshots"
    for s in new:
        _write_version(_snapshot_rows(contracts, s).select(contracts.columns), rows, s)
    current = max((s for s in done if not new or s < new[0]), default=None)
    for s in sorted(s for s in {*done, *new} if new and s >= new[0]):
        state = (_read_version(spark, path, schema, current) if current is not None
                 else spark.createDataFrame([], schema))
        _write_version(merge(state, _read_version(spark, rows, contracts.schema, s), s), path, s)
        current = s
    if current is None:
        return spark.createDataFrame([], schema)
    return _read_version(spark, path, schema, current)


DIMENSION = StructType([StructField(c, StringType()) for c in (
    "msisdn", "plan_name", "agreement_type", "contract_start", "contract_end", "snapshot")])


def merge_dimension(state: DataFrame, chosen: DataFrame, snapshot: str) -> DataFrame:
    """Rows of the snapshot replace or add their numbers; other numbers keep their row."""
    incoming = chosen.select("msisdn", "plan_name", "agreement_type", "contract_start",
                             "contract_end", F.col("billing_date").alias("snapshot"))
    kept = state.join(incoming.select("msisdn"), "msisdn", "left_anti")
    return kept.unionByName(incoming)


def subscriber_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    contracts = read_table(spark, table_path(root, "contracts"), "contracts")
    return apply_snapshots(spark, contracts, work_path(spark, root, "tables", "subscriber_dim"),
                           DIMENSION, merge_dimension)


def _history_schema() -> StructType:
    return StructType([
        StructField("msisdn", StringType()), StructField("valid_from", DateType()),
        StructField("valid_to", DateType()), StructField("plan_name", StringType()),
        StructField("agreement_type", StringType()), StructField("is_current", BooleanType()),
    ])


def merge_history(state: DataFrame, chosen: DataFrame, snapshot: str) -> DataFrame:
    """Close the current version of numbers whose plan or agreement changed and
    open a new one; snapshots at or before a number's current version start
    are ignored, so re-applying a snapshot is a no-op."""
    day = text_date(F.lit(snapshot), "yyyyMMdd")
    incoming = chosen.select("msisdn", F.col("plan_name").alias("new_plan"),
                             F.col("agreement_type").alias("new_type"))
    cur = state.where("is_current").select(
        "msisdn", F.col("valid_from").alias("cur_from"), F.col("plan_name").alias("cur_plan"),
        F.col("agreement_type").alias("cur_type"))
    j = incoming.join(cur, "msisdn", "left")
    same = F.col("new_plan").eqNullSafe(F.col("cur_plan")) & F.col("new_type").eqNullSafe(F.col("cur_type"))
    opens = F.col("cur_from").isNull() | ((day > F.col("cur_from")) & ~same)
    changes = j.where(opens)
    closing = changes.where(F.col("cur_from").isNotNull()).select("msisdn")
    closed = state.where("is_current").join(closing, "msisdn", "left_semi") \
        .withColumn("valid_to", day).withColumn("is_current", F.lit(False))
    untouched_current = state.where("is_current").join(closing, "msisdn", "left_anti")
    past = state.where(~F.col("is_current"))
    opened = changes.select(
        "msisdn", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.col("new_plan").alias("plan_name"), F.col("new_type").alias("agreement_type"),
        F.lit(True).alias("is_current"))
    cols = [f.name for f in _history_schema().fields]
    return (past.select(*cols).unionByName(untouched_current.select(*cols))
            .unionByName(closed.select(*cols)).unionByName(opened.select(*cols)))


def contract_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    contracts = read_table(spark, table_path(root, "contracts"), "contracts")
    return apply_snapshots(spark, contracts, work_path(spark, root, "tables", "contract_history"),
                           _history_schema(), merge_history)
