"""Readers for the network inputs.

* ``read_table`` reads a typed table (Parquet by default) with its declared
  schema, so nothing is inferred and column pruning and filter pushdown reach
  the scan.
* ``read_export`` reads a comma-separated export with a header, maps the
  export's header names to ours (``conform``) and casts text to the declared
  types, giving NULL for unreadable numbers.
* ``read_records`` reads a headerless tab-separated record feed by glob; the
  fields are named by position, quoting is off so a stray quote cannot swallow
  tabs, short rows are padded with NULL and extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from cellscope.functions.dates import text_timestamp
from cellscope.sources.layouts import EXPORT_HEADERS, RECORD_FEEDS, REQUIRED, SCHEMAS


# A null marker that never occurs in text: with it, a quoted empty field reads
# as '' while an empty unquoted field (how NULL is written) reads as NULL.
NEVER_NULL = "\ue000"


class MissingColumnsError(ValueError):
    """An input lacks columns that the jobs need."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read input ``name`` at ``path`` with its declared schema.

    ``fmt`` is 'parquet' (typed table), 'csv' (export with header) or
    'tsv' (headerless record feed).
    """
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if fmt == "csv":
        return read_export(spark, path, name)
    if fmt == "tsv":
        return read_records(spark, path, name)
    raise ValueError(f"unknown input format {fmt!r}")


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Make each input queryable by its name in ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def check_columns(spark: SparkSession, path: str, name: str, extra: tuple[str, ...] = ()) -> None:
    """Raise MissingColumnsError if a Parquet input lacks a required column, which its declared schema would read as NULL."""
    found = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c in (*extra, *REQUIRED.get(name, ())) if c not in found]
    if missing:
        raise MissingColumnsError(f"{name}: missing columns {missing}")


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several typed tables from a folder of ``<name>.parquet`` files."""
    return [read_table(spark, table_path(root, n), n) for n in names]


def _typed(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.coalesce(text_timestamp(c), c.try_cast(dtype))
    return c.try_cast(dtype)


def conform(df: DataFrame, name: str, headers: Mapping[str, str] | None = None) -> DataFrame:
    """Rename export headers, in either case, to our column names and check required columns.

    Renaming an absent column is silently ignored by Spark, so the required
    columns are checked explicitly and the missing ones are named.
    """
    mapping = dict(EXPORT_HEADERS.get(name, {}) if headers is None else headers)
    own = {f.name.lower(): f.name for f in SCHEMAS[name].fields} if name in SCHEMAS else {}
    mapping = own | {header.lower(): column for header, column in mapping.items()}
    present = {c: mapping[c.lower()] for c in df.columns if c.lower() in mapping}
    out = df.withColumnsRenamed(present) if present else df
    missing = [c for c in REQUIRED.get(name, ()) if c not in out.columns]
    if missing:
        raise MissingColumnsError(f"{name}: missing columns {missing}")
    return out


def read_export(spark: SparkSession, path: str, name: str,
                headers: Mapping[str, str] | None = None) -> DataFrame:
    """Read a comma-separated export with a header into the declared schema.

    Text is kept as exported: surrounding spaces stay (a number with a
    trailing space is another number), a quoted empty field is '' and an
    empty unquoted field is NULL.  Quoted text may hold commas, doubled quotes
    and line breaks.  Columns of the schema that the export
    lacks (and that are not required) are NULL; extra export columns are
    dropped.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("nullValue", NEVER_NULL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    df = conform(raw, name, headers)
    schema = SCHEMAS[name]
    cols = [
        (_typed(F.col(f.name), f.dataType) if f.name in df.columns
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def read_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headerless tab-separated record feed into the declared schema.

    Lines are split on tabs by position with no quoting, so a stray quote is
    ordinary text; an empty field, or one missing from a short row, is NULL,
    since a feed can't tell the two apart; fields beyond the schema are ignored.
    """
    if name not in RECORD_FEEDS:
        raise ValueError(f"{name} is not a record feed")
    schema = SCHEMAS[name]
    fields = F.split(F.col("value"), "\t", -1)
    raw = spark.read.text(path).select(*[
        F.nullif(F.try_element_at(fields, F.lit(i + 1)), F.lit("")).alias(f.name) for i, f in enumerate(schema.fields)
    ])
    return raw.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
