"""The nightly batch from raw files: comma-separated exports with the
operator's header names and headerless tab-separated record feeds, written
from the tables, give the same four reports as the typed tables.  A feed
can't tell '' from NULL, so '' in the record tables counts as NULL here."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cellscope.plans.reports import NIGHTLY_INPUTS, PROFILE_REPORT, nightly_reports, read_report
from cellscope.sources import EXPORT_HEADERS, read_table, register_views, table_path
from cellscope.sources.layouts import RECORD_FEEDS


def _export_csv(df, name, folder):
    renamed = df.withColumnsRenamed({ours: raw for raw, ours in EXPORT_HEADERS.get(name, {}).items()
                                     if ours in df.columns})
    # an extra column the jobs never use, as real exports carry
    renamed = renamed.withColumn("备注", F.lit("x"))
    out = os.path.join(folder, name)
    (renamed.repartition(2).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSS").csv(out))
    return out


def _export_tsv(df, folder, name):
    text = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    out = os.path.join(folder, name)
    df.select(text.alias("value")).repartition(3).write.text(out)
    return out + "/part-*"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_from_raw_files_match_typed_tables(spark, request, tables):
    root = request.getfixturevalue(tables)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inputs, typed = {}, {}
    for name in NIGHTLY_INPUTS:
        df = read_table(spark, table_path(root, name), name)
        typed[name] = df
        if name in RECORD_FEEDS:
            typed[name] = df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else c for c, t in df.dtypes])
            inputs[name] = ("tsv", _export_tsv(df, folder, name))
        else:
            inputs[name] = ("csv", _export_csv(df, name, folder))
    from_files = nightly_reports(spark, inputs, os.path.join(folder, "from_files"))
    from_tables = nightly_reports(spark, typed, os.path.join(folder, "from_tables"))
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_tables.collect()))
    for report in ("kpi_2g", "kpi_3g", "kpi_4g"):
        a = open(glob.glob(os.path.join(folder, "from_files", report, "part-*.csv"))[0]).read()
        b = open(glob.glob(os.path.join(folder, "from_tables", report, "part-*.csv"))[0]).read()
        assert a == b
    pa = read_report(spark, os.path.join(folder, "from_files", "profile"), PROFILE_REPORT)
    pb = read_report(spark, os.path.join(folder, "from_tables", "profile"), PROFILE_REPORT)
    assert pa.exceptAll(pb).count() == 0 and pb.exceptAll(pa).count() == 0


def test_sql_over_registered_views(spark, sf001):
    register_views({n: read_table(spark, table_path(sf001, n), n) for n in ("sites", "measurements")})
    n = spark.sql("SELECT count(*) FROM measurements m LEFT JOIN sites s ON m.eci = s.eci").first()[0]
    assert n >= spark.table("measurements").count()


def test_command_line_batch(spark, sf001):
    from cellscope.plans import nightly
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    csv = _export_csv(read_table(spark, table_path(sf001, "billing"), "billing"), "billing", folder)
    rows = nightly.main(["--inputs", sf001, "--input", f"billing=csv:{csv}",
                         "--output", os.path.join(folder, "out"), "--as-of", "2018-06-01"], spark)
    expected = nightly_reports(spark, sf001, os.path.join(folder, "ref"))
    assert sorted(rows) == sorted(map(tuple, expected.collect()))
