"""The four reports of the nightly batch: 2G, 3G and 4G cell KPIs and the
subscriber profile, each written as one CSV file with a header line.

Reports are written with Spark's overwrite mode, so a rerun (also after a
failed run) replaces the earlier files instead of appending to them.
Each writer returns the report read back from the written file.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cellscope.operators.network import gsm_kpis, lte_kpis, wcdma_kpis
from cellscope.operators.profile import PROFILE_COLUMNS, subscriber_profile
from cellscope.operators.subscribers import AS_OF
from cellscope.sources.readers import NEVER_NULL, read_table, table_path
from cellscope.sources.writers import write_report

S, D, L, I, B = StringType(), DoubleType(), LongType(), IntegerType(), BooleanType()

GSM_REPORT = StructType([StructField("lac", S), StructField("ci", I),
                         StructField("voice_setup_pct", D)])
WCDMA_REPORT = StructType([StructField("rnc_id", S), StructField("wbts_id", S),
                           StructField("voice_setup_pct", D)])
LTE_REPORT = StructType([StructField(c, S) for c in ("enb_id", "cell_id")]
                        + [StructField(c, D) for c in ("radio_setup_pct", "csfb_success_pct",
                                                       "ul_loss_pct", "dl_loss_pct")])

_PROFILE_TYPES = {
    "age": L, "no_contract": B, "bundled_plan": B, "home_plan": B, "spend_tier": I,
    "drop_count": L,
    **{c: L for c in ("shopping_count", "news_count", "games_count", "video_count",
                      "social_count", "other_count")},
}
_PROFILE_TEXT = {"msisdn", "gender", "plan_name", "star_level", "tenure", "contract_class",
                 "contract_start", "contract_end", "service_types", "imsi"}
PROFILE_REPORT = StructType([
    StructField(c, _PROFILE_TYPES.get(c, S if c in _PROFILE_TEXT else D)) for c in PROFILE_COLUMNS
])

NIGHTLY_INPUTS = ("gsm_counters", "wcdma_counters", "lte_counters", "contracts", "billing",
                  "sites", "measurements", "signalling", "http_records")


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A written report with its declared schema; '' and NULL stay distinct."""
    return (spark.read.schema(schema).option("header", True)
            .option("nullValue", NEVER_NULL).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"').option("multiLine", True)
            .csv(path))


def write_gsm_report(counters: DataFrame, path: str) -> None:
    """2G report, rows by lac text then ci number."""
    write_report(gsm_kpis(counters), path, order_by=["lac", "ci"])


def write_wcdma_report(counters: DataFrame, path: str) -> None:
    """3G report, rows by rnc_id then wbts_id as text ('10' before '9')."""
    write_report(wcdma_kpis(counters), path, order_by=["rnc_id", "wbts_id"])


def write_lte_report(counters: DataFrame, path: str) -> None:
    """4G report, rows by enb_id then cell_id as text."""
    write_report(lte_kpis(counters), path, order_by=["enb_id", "cell_id"])


def write_profile_report(profile: DataFrame, path: str, single_file: bool = True) -> None:
    """The profile is unordered; by default one writer task receives the
    shuffled rows, so the report is one file.  ``single_file=False`` lets
    every task write its own part, for profiles too large for one writer."""
    write_report(profile, path, single_file=single_file)


def _input(spark: SparkSession, inputs: Mapping[str, object], name: str) -> DataFrame:
    spec = inputs[name]
    if isinstance(spec, DataFrame):
        return spec
    if isinstance(spec, tuple):
        fmt, path = spec
        return read_table(spark, path, name, fmt)
    return read_table(spark, str(spec), name)


def nightly_reports(spark: SparkSession, inputs: Mapping[str, object] | str, output_dir: str,
                    as_of: _dt.date | str | None = AS_OF, profile_single_file: bool = True,
                    **profile_options: object) -> DataFrame:
    """Nine inputs to four CSV reports; returns (report, row_count) per report.

    ``inputs`` maps each input name to a Parquet path, a ``(format, path)``
    pair ('parquet', 'csv' or 'tsv'), or a DataFrame; a single string is a
    folder of ``<name>.parquet`` tables.  Any failure fails the job.
    """
    if isinstance(inputs, str):
        inputs = {n: table_path(inputs, n) for n in NIGHTLY_INPUTS}
    t = {n: _input(spark, inputs, n) for n in NIGHTLY_INPUTS}
    out = output_dir.rstrip("/")
    paths = {
        "kpi_2g": (f"{out}/kpi_2g", GSM_REPORT),
        "kpi_3g": (f"{out}/kpi_3g", WCDMA_REPORT),
        "kpi_4g": (f"{out}/kpi_4g", LTE_REPORT),
        "profile": (f"{out}/profile", PROFILE_REPORT),
    }
    write_gsm_report(t["gsm_counters"], paths["kpi_2g"][0])
    write_wcdma_report(t["wcdma_counters"], paths["kpi_3g"][0])
    write_lte_report(t["lte_counters"], paths["kpi_4g"][0])
    profile = subscriber_profile(t["contracts"], t["billing"], t["http_records"],
                                 t["signalling"], t["measurements"], t["sites"], as_of=as_of,
                                 **profile_options)
    write_profile_report(profile, paths["profile"][0], single_file=profile_single_file)
    counts = None
    for name, (path, schema) in paths.items():
        c = read_report(spark, path, schema).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("report"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts
