"""Loads and maintained tables: reruns replace, merges match a brute-force
recomputation from the whole input."""

from __future__ import annotations

import pandas as pd
import pytest

from cellscope.plans import loads, tables
from cellscope.sources.layouts import SCHEMAS
from cellscope.sources.readers import MissingColumnsError, read_table, table_path
from tests.compare import assert_same_rows, duckdb_rows


def test_billing_month_upsert_matches_per_month_summary_and_is_idempotent(spark, sf01):
    first = [tuple(r) for r in tables.billing_month_upsert(spark, sf01).collect()]
    again = [tuple(r) for r in tables.billing_month_upsert(spark, sf01).collect()]
    sql = """SELECT msisdn, billing_month, CAST(CASE WHEN sum(revenue) < 50 THEN 1 ELSE 2 END AS INTEGER),
                    CAST(sum(revenue) AS DOUBLE),
                    coalesce(string_agg(service_type, ',' ORDER BY service_type), '')
             FROM billing GROUP BY msisdn, billing_month"""
    expected = duckdb_rows(sf01, sql)
    assert_same_rows(first, expected)
    assert_same_rows(again, expected)


def _contracts_pd(spark, root) -> pd.DataFrame:
    return read_table(spark, table_path(root, "contracts"), "contracts").toPandas()


def _chosen(pdf: pd.DataFrame) -> pd.DataFrame:
    """Brute force: per (msisdn, billing_date) the row with the greatest
    (contract_end, contract_start, agreement_id), NULL lowest."""
    key = pdf[["contract_end", "contract_start", "agreement_id"]].fillna("").astype(str)
    pdf = pdf.assign(_k=list(zip(pdf.contract_end.notna(), key.contract_end,
                                 pdf.contract_start.notna(), key.contract_start,
                                 pdf.agreement_id.notna(), key.agreement_id)))
    idx = pdf.groupby(["msisdn", "billing_date"])["_k"].idxmax()
    return pdf.loc[idx]


def test_subscriber_dimension_matches_brute_force(spark, sf01):
    got = [tuple(r) for r in tables.subscriber_dimension_upsert(spark, sf01).collect()]
    again = [tuple(r) for r in tables.subscriber_dimension_upsert(spark, sf01).collect()]
    ch = _chosen(_contracts_pd(spark, sf01)).sort_values("billing_date").groupby("msisdn").tail(1)
    expected = [(r.msisdn, r.plan_name, r.agreement_type, r.contract_start, r.contract_end,
                 r.billing_date) for r in ch.itertuples()]
    expected = [tuple(None if pd.isna(v) else v for v in row) for row in expected]
    assert_same_rows(got, expected)
    assert_same_rows(again, expected)


def test_contract_history_matches_brute_force(spark, sf01):
    got = [tuple(r) for r in tables.contract_history_scd2(spark, sf01).collect()]
    ch = _chosen(_contracts_pd(spark, sf01)).sort_values(["msisdn", "billing_date"])
    expected = []
    for msisdn, g in ch.groupby("msisdn"):
        versions = []
        for r in g.itertuples():
            val = (r.plan_name, r.agreement_type)
            if not versions or versions[-1][1] != val:
                versions.append([r.billing_date, val])
        for i, (start, (plan, atype)) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            expected.append((msisdn, pd.Timestamp(start).date(),
                             None if end is None else pd.Timestamp(end).date(),
                             plan, atype, end is None))
    expected = [tuple(None if (v is not True and v is not False and pd.isna(v)) else v for v in row)
                for row in expected]
    assert_same_rows(got, expected)


def test_http_load_keeps_rows_types_codes_and_quarantines(spark, odd):
    raw = read_table(spark, table_path(odd, "http_records"), "http_records")
    typed = loads.http_records_load(spark, odd)
    assert typed.count() == raw.count()
    assert dict(typed.dtypes)["app_type"] == "int"
    bad = raw.where("app_type = '\\\\N'").count()
    assert typed.where("app_type is null").count() >= bad
    q = loads.read_quarantine(spark, typed.inputFiles()[0].rsplit(f"/{loads.PART}=", 1)[0], "http_records")
    assert q.where("app_type = '\\\\N'").count() == bad


def test_measurement_load_flags_known_cells_without_duplicating(spark, sf01):
    raw = read_table(spark, table_path(sf01, "measurements"), "measurements")
    typed = loads.measurements_load(spark, sf01)
    assert typed.count() == raw.count()
    assert typed.where("imsi = ''").count() == 0


def test_reloading_a_month_replaces_only_that_month(spark, sf01):
    import tempfile
    from pyspark.sql import functions as F
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/billing_monthly"
    billing = read_table(spark, table_path(sf01, "billing"), "billing")
    for month in ("201803", "201802", "201802"):
        tables.upsert_billing_month(billing, path, month)
    before = {tuple(r) for r in tables.read_billing_months(spark, path).collect()}
    subset = billing.where(F.col("msisdn").endswith("1"))
    tables.upsert_billing_month(subset, path, "201803")
    after = {tuple(r) for r in tables.read_billing_months(spark, path).collect()}
    assert {r for r in after if r[1] == "201802"} == {r for r in before if r[1] == "201802"}
    march = {r for r in after if r[1] == "201803"}
    assert march and all(r[0].endswith("1") for r in march)
    assert march == {tuple(r) for r in tables.month_summary(
        subset.where("billing_month = '201803'")).collect()}
    tables.upsert_billing_month(subset.limit(0), path, "201803")  # a month without rows loses its old ones
    assert {r[1] for r in tables.read_billing_months(spark, path).collect()} == {"201802"}


def test_billing_load_keeps_rows_and_types_months(spark, odd):
    raw = read_table(spark, table_path(odd, "billing"), "billing").toPandas()
    typed = loads.billing_load(spark, odd).toPandas()
    assert len(typed) == len(raw)
    assert sorted(typed.msisdn.dropna()) == sorted(raw.msisdn.dropna())
    assert not typed.service_type.map(lambda v: isinstance(v, str) and v.strip() == "").any()
    for r in typed.itertuples():
        if r.month_start is not None and not pd.isna(r.month_start):
            assert r.month_start.strftime("%Y%m") == r.billing_month and r.month_start.day == 1


def test_reloaded_day_replaces_typed_and_unreadable_rows(spark, tmp_path):
    """Codes and days are made up for the test."""
    schema = SCHEMAS["http_records"]

    def feed(*rows):
        return spark.createDataFrame([tuple({"ds": d, "app_type": a}.get(f.name) for f in schema.fields) for d, a in rows], schema)

    path = str(tmp_path / "http")
    first = loads.load_http_records(spark, feed(("20180301", "x"), ("20180301", "1"), ("20180302", "y"), ("", "z"), (None, "2")), path)
    assert sorted(((r.ds, r.app_type) for r in first.where("ds IS NOT NULL").collect()), key=str) == sorted(
        [("20180301", None), ("20180301", 1), ("20180302", None), ("", None)], key=str)
    assert first.count() == 5
    second = loads.load_http_records(spark, feed(("20180301", "1"), ("20180301", "3")), path)
    assert sorted(r.app_type for r in second.collect()) == [1, 3]  # the loaded day alone
    assert {(r.ds, r.app_type) for r in loads.read_quarantine(spark, path, "http_records").collect()} == {("20180302", "y"), ("", "z")}


@pytest.mark.parametrize(("name", "column"), [("contracts", "contract_end"), ("contracts", "billing_date"), ("billing", "billing_month"), ("billing", "revenue")])
def test_load_without_a_required_column_fails(spark, sf001, tmp_path, name, column):
    spark.read.parquet(table_path(sf001, name)).drop(column).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(MissingColumnsError, match=column):
        getattr(loads, f"{name}_load")(spark, str(tmp_path))
