"""Churn signals against a brute-force computation in pandas."""

from __future__ import annotations

import decimal

import pandas as pd

from cellscope.plans import jobs
from cellscope.sources.readers import read_table, table_path
from tests.test_tables import _chosen


def test_churn_signals_match_brute_force(spark, data_dir_root):
    root = f"{data_dir_root}/sf0.01"
    c = read_table(spark, table_path(root, "contracts"), "contracts").toPandas()
    b = read_table(spark, table_path(root, "billing"), "billing").toPandas()
    snaps = sorted(c.billing_date.dropna().unique())[-2:]
    months = sorted(b.billing_month.dropna().unique())[-2:]
    ch = _chosen(c)
    plan = {(r.msisdn, r.billing_date): r.plan_name for r in ch.itertuples()}
    rev = {}
    for r in b[b.billing_month.isin(months)].itertuples():
        if r.revenue is not None and not pd.isna(r.revenue):
            key = (r.msisdn, r.billing_month)
            rev[key] = rev.get(key, decimal.Decimal(0)) + r.revenue
    numbers = {m for (m, d) in plan if d in snaps}
    expected = {}
    for m in numbers:
        in_prev, in_cur = (m, snaps[0]) in plan, (m, snaps[1]) in plan
        p_prev, p_cur = plan.get((m, snaps[0])), plan.get((m, snaps[1]))
        changed = in_prev and in_cur and p_prev != p_cur
        r_prev, r_cur = rev.get((m, months[0])), rev.get((m, months[1]))
        pct = None
        if r_prev is not None and r_cur is not None and r_prev != 0:
            pct = float(round((r_cur - r_prev) * 100 / r_prev, 2))
        dropped = bool(r_prev is not None and r_prev > 0 and pct is not None and pct <= -30.0)
        expected[m] = (p_prev, p_cur, changed, None if r_prev is None else float(r_prev),
                       None if r_cur is None else float(r_cur), pct, dropped)
    got = {r.msisdn: tuple(r)[1:] for r in jobs.subscriber_churn_signals(spark, root).collect()}
    assert set(got) == set(expected)
    for m, e in expected.items():
        assert got[m] == e, (m, got[m], e)
