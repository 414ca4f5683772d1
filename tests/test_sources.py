"""File round trips: CSV exports with export headers, TSV record feeds,
and single-file sorted reports.  The file contents are made up for the tests."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from cellscope.operators import network
from cellscope.sources import MissingColumnsError, read_export, read_records, write_report
from cellscope.plans.reports import GSM_REPORT, read_report


def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_export_headers_are_mapped_and_extra_columns_ignored(spark):
    d = scratch_dir()
    path = os.path.join(d, "gsm.csv")
    # counter rows made up for the test
    with open(path, "w", encoding="utf-8") as f:
        f.write("lac,ci,sd占用次数,sd请求,tch占用次数,tch请求,月份\n")
        f.write("1,07,90,100,45,50,201803\n1,7,80,100,40,50,201803\n2,x,bad,0,1,1,201803\n")
    df = read_export(spark, path, "gsm_counters")
    assert df.columns[:4] == ["period_start", "bsc_name", "lac", "ci"]
    rows = sorted(tuple(r) for r in network.gsm_kpis(df).collect())
    # '07' and '7' are two cells that both show ci 7; bad text is NULL; zero attempts give NULL
    assert rows == [("1", 7, 64.0), ("1", 7, 81.0), ("2", None, None)]


def test_export_missing_required_column_is_named(spark):
    d = scratch_dir()
    path = os.path.join(d, "billing.csv")
    # a billing line made up for the test
    with open(path, "w", encoding="utf-8") as f:
        f.write("电话号码,当月总收入\n13000000001,12.5\n")
    with pytest.raises(MissingColumnsError, match="service_type"):
        read_export(spark, path, "billing")


def test_record_feed_positions_blanks_quotes_and_short_rows(spark):
    d = scratch_dir()
    path = os.path.join(d, "sig.tsv")
    # signalling records made up for the test, with stray quotes and a short row
    fields = ["25600257", "460010000000001", "13000000001", "8610", " 21", "", "023",
              "100.1", "25.1", "100.2", "25.2", "20180301", "10", "0371"]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\t".join(fields) + "\n")
        f.write("\t".join(['2560"0258', "4600", '"13000000002'] + fields[3:]) + "\textra\n")
        f.write("\t".join(fields[:5]) + "\n")
    rows = read_records(spark, path, "signalling").collect()
    assert rows[0].procedure_type == " 21" and rows[0].release_time is None and rows[0].orig_lon == 100.1
    assert rows[1].eci == '2560"0258' and rows[1].msisdn == '"13000000002' and rows[1].city == "0371"
    assert rows[2].release_time is None and rows[2].city is None


def test_report_is_one_sorted_file_and_rerun_replaces(spark):
    d = scratch_dir()
    out = os.path.join(d, "kpi_2g")
    df = spark.createDataFrame(
        [("b", 10, 1.0), ("a", 9, 2.0), ("a", 10, 3.0), ("b", 2, 4.0)] * 3,
        "lac string, ci int, voice_setup_pct double").distinct()
    for _ in range(2):
        write_report(df, out, order_by=["lac", "ci"])
        parts = glob.glob(os.path.join(out, "part-*.csv"))
        assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines == ["lac,ci,voice_setup_pct", "a,9,2.0", "a,10,3.0", "b,2,4.0", "b,10,1.0"]
    back = read_report(spark, out, GSM_REPORT).collect()
    assert len(back) == 4


def test_empty_text_survives_report_round_trip(spark):
    d = scratch_dir()
    out = os.path.join(d, "r")
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", " x ")], "k string, v string")
    write_report(df, out, order_by=["k"])
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType([StructField("k", StringType()), StructField("v", StringType())])
    assert [tuple(r) for r in read_report(spark, out, schema).collect()] == \
        [("a", ""), ("b", None), ("c", " x ")]
