"""Load jobs: raw input to a typed, partitioned Parquet table.

Tables are partitioned by arrival day (record feeds), snapshot date
(contracts) or month (billing) and written with dynamic partition
overwrite, so reloading a day replaces exactly that day's partition and
leaves the others.  Rows with unreadable values also go, as read, to a side
table beside the main one.  Each job returns the rows it loaded, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cellscope.plans.workspace import work_path
from cellscope.sources import loads
from cellscope.sources.layouts import SCHEMAS
from cellscope.sources.readers import check_columns, read_table, table_path
from cellscope.sources.writers import partition_folder, write_table


#: Partition column of the stored tables: a copy, so that the loaded column keeps its exact text.
PART = "load_part"


def _replace(df: DataFrame, path: str, by: str, parts: list[str | None]) -> None:
    """Write df partitioned by the text of a column, replacing the given parts also where df has no rows for them."""
    df = df.withColumn(PART, F.col(by).cast("string"))
    write_table(df.sortWithinPartitions(PART), path, partition_by=[PART])
    written = {r[0] or None for r in df.select(PART).distinct().collect()}
    empty = df.drop(PART).limit(0)
    for part in parts:
        if part not in written:
            empty.write.mode("overwrite").parquet(partition_folder(path, PART, part))


def _write_and_read(spark: SparkSession, df: DataFrame, path: str, by: str) -> DataFrame:
    """Replace the parts that df has rows for, and return these parts as stored."""
    parts = [r[0] or None for r in df.select(F.col(by).cast("string")).distinct().collect()]
    _replace(df, path, by, [])
    stored = spark.read.schema(StructType([*df.schema.fields, StructField(PART, StringType())])).parquet(path) if parts else df
    loaded = F.col(PART).isin([p for p in parts if p]) | (F.col(PART).isNull() if None in parts else F.lit(False))
    return stored.where(loaded).select(*df.columns) if parts else df


def _load_feed(spark: SparkSession, typed: DataFrame, unreadable: DataFrame, path: str) -> DataFrame:
    """Store the typed rows by arrival day, and beside them the unreadable rows of the same days."""
    parts = [r[0] or None for r in typed.select("ds").distinct().collect()]
    _replace(unreadable, path + "_quarantine", "ds", parts)
    return _write_and_read(spark, typed, path, "ds")


def read_quarantine(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The rows, as read, that a feed's loads into path could not fully type."""
    return spark.read.schema(SCHEMAS[name]).parquet(path + "_quarantine")


def load_http_records(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    return _load_feed(spark, *loads.type_http_records(raw), path)


def load_signalling(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    return _load_feed(spark, *loads.type_signalling(raw), path)


def load_measurements(spark: SparkSession, raw: DataFrame, sites: DataFrame, path: str) -> DataFrame:
    return _write_and_read(spark, loads.type_measurements(raw, sites), path, "ds")


def load_contracts(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    return _write_and_read(spark, loads.type_contracts(raw), path, "snapshot_date")


def load_billing(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    return _write_and_read(spark, loads.type_billing(raw), path, "month_start")


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table_path(root, name), name)


def http_records_load(spark: SparkSession, root: str) -> DataFrame:
    return load_http_records(spark, _raw(spark, root, "http_records"),
                             work_path(spark, root, "typed", "http_records"))


def signalling_load(spark: SparkSession, root: str) -> DataFrame:
    return load_signalling(spark, _raw(spark, root, "signalling"),
                           work_path(spark, root, "typed", "signalling"))


def measurements_load(spark: SparkSession, root: str) -> DataFrame:
    return load_measurements(spark, _raw(spark, root, "measurements"), _raw(spark, root, "sites"),
                             work_path(spark, root, "typed", "measurements"))


def contracts_load(spark: SparkSession, root: str) -> DataFrame:
    check_columns(spark, table_path(root, "contracts"), "contracts", ("billing_date",))
    return load_contracts(spark, _raw(spark, root, "contracts"),
                          work_path(spark, root, "typed", "contracts"))


def billing_load(spark: SparkSession, root: str) -> DataFrame:
    check_columns(spark, table_path(root, "billing"), "billing", ("billing_month",))
    return load_billing(spark, _raw(spark, root, "billing"),
                        work_path(spark, root, "typed", "billing"))
