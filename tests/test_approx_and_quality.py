"""Approximate queries against exact answers within their error bounds, and
the quality and fill-rate reports against a brute-force count in pandas."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from cellscope.plans import jobs, loads
from cellscope.sources.readers import read_table, table_path


def _pdf(spark, root, name):
    return read_table(spark, table_path(root, name), name).toPandas()


def _within_rank(values: list[float], got: float, q: float, tol: float = 0.01) -> bool:
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo, hi = max(1, math.floor(target - tol * n)), min(n, math.ceil(target + tol * n))
    return got in s[lo - 1:hi]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rsrp_quantiles_within_rank_tolerance(spark, data_dir_root, sf):
    root = f"{data_dir_root}/{sf}"
    m = _pdf(spark, root, "measurements")
    exact = m[m.rsrp.notna()].groupby("eci")["rsrp"].apply(list).to_dict()
    rows = jobs.rsrp_quantiles_by_cell(spark, root).collect()
    assert {r.eci for r in rows} == set(exact)
    for r in rows:
        v = exact[r.eci]
        assert r.samples == len(v)
        assert r.p10 <= r.p50 <= r.p90
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _within_rank(v, got, q)


def test_latency_quantiles_within_rank_tolerance(spark, data_dir_root):
    root = f"{data_dir_root}/sf0.01"
    h = _pdf(spark, root, "http_records")
    h["t"] = pd.to_numeric(h.app_type.str.strip(), errors="coerce")
    h = h[h.last_content_latency > 0]
    rows = jobs.latency_quantiles_by_app(spark, root).collect()
    assert len(rows) == h.t.nunique(dropna=False)
    for r in rows:
        g = h[h.t.isna()] if r.app_type is None else h[h.t == r.app_type]
        v = g.last_content_latency.tolist()
        assert r.samples == len(v) and r.p50 <= r.p95
        assert _within_rank(v, r.p50, 0.5) and _within_rank(v, r.p95, 0.95)


def test_approx_distinct_counts_within_bounds(spark, data_dir_root):
    root = f"{data_dir_root}/sf0.01"
    m = _pdf(spark, root, "measurements")
    m["ok"] = m.imsi.notna() & (m.imsi.str.strip() != "")
    exact = {k: g.loc[g.ok, "imsi"].nunique() for k, g in m.groupby(["eci", "ds"])}
    for r in jobs.approx_cell_subscribers(spark, root).collect():
        e = exact[(r.eci, r.ds)]
        assert abs(r.approx_sims - e) <= 0.05 * e
    h = _pdf(spark, root, "http_records")
    h["day"] = h.starttime.dt.date
    h["ok"] = h.msisdn.notna() & (h.msisdn != "")
    exact_d = {k: g.loc[g.ok, "msisdn"].nunique() for k, g in h.groupby("day")}
    rows = jobs.approx_daily_active_subscribers(spark, root).collect()
    assert len(rows) == len(exact_d)
    for r in rows:
        e = exact_d[r.day]
        assert abs(r.approx_subscribers - e) <= 0.02 * e


def test_record_quality_report_matches_brute_force(spark, data_dir_root):
    root = f"{data_dir_root}/odd"
    got = {(r.table, r.column): (r.rows, r.nulls, r.blanks, r.unreadable)
           for r in jobs.record_quality_report(spark, root).collect()}
    codes = {"app_type", "app_subtype", "app_status", "l4_protocol", "tcp_conn_flag",
             "http_status", "procedure_type", "release_cause"}
    time_re = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
    for table in ("http_records", "signalling", "measurements"):
        pdf = _pdf(spark, root, table)
        for c in pdf.columns:
            col = pdf[c]
            text = col.dtype == object and col.map(lambda v: v is None or isinstance(v, str)).all()
            nulls = int(col.isna().sum())
            blanks = int(col.map(lambda v: isinstance(v, str) and v.strip() == "").sum()) if text else 0
            if c in codes:
                unread = int(col.map(lambda v: isinstance(v, str) and v.strip() != ""
                                     and not v.strip().lstrip("+-").isdigit()).sum())
            elif c == "release_time":
                ok = pd.to_datetime(col.where(col.str.match(time_re, na=False)), errors="coerce",
                                    format="%Y-%m-%d %H:%M:%S.%f")
                unread = int((col.map(lambda v: isinstance(v, str) and v.strip() != "")
                              & ok.isna()).sum())
            else:
                unread = 0
            assert got[(table, c)] == (len(pdf), nulls, blanks, unread), (table, c)


def test_feature_fill_rates_match_profile(spark, data_dir_root):
    root = f"{data_dir_root}/sf0.01"
    prof = jobs.subscriber_profile(spark, root).toPandas()
    got = {r.column: (r.filled, r.share) for r in jobs.feature_fill_rates(spark, root).collect()}
    assert len(got) == 42
    for c in prof.columns[1:]:
        filled = int(prof[c].notna().sum())
        assert got[c][0] == filled
        assert got[c][1] == pytest.approx(round(filled / len(prof), 4))


def test_signalling_load_types_and_quarantine(spark, data_dir_root):
    root = f"{data_dir_root}/odd"
    raw = _pdf(spark, root, "signalling")
    typed = loads.signalling_load(spark, root).toPandas()
    assert len(typed) == len(raw)
    assert typed.procedure_type.isin([21]).sum() == raw.procedure_type.map(
        lambda v: isinstance(v, str) and v.strip().lstrip("+").isdigit() and int(v) == 21).sum()
    for c in ("eci", "imsi", "msisdn", "imei"):
        assert not typed[c].map(lambda v: isinstance(v, str) and v.strip() == "").any()


def test_contracts_load_dates(spark, data_dir_root):
    root = f"{data_dir_root}/odd"
    typed = loads.contracts_load(spark, root)
    rows = typed.select("billing_date", "snapshot_date", "contract_end", "contract_end_date").collect()
    for r in rows:
        assert (r.snapshot_date is None) or r.snapshot_date.strftime("%Y%m%d") == r.billing_date
        if r.contract_end_date is not None:
            assert r.contract_end_date.isoformat() == r.contract_end
    assert typed.count() == read_table(spark, table_path(root, "contracts"), "contracts").count()
