"""Cell KPI alarms against a brute-force scan of the hourly KPIs."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from cellscope.operators import network
from cellscope.sources.layouts import LTE_COUNTERS


def brute_force_alarms(hourly: pd.DataFrame, threshold=95.0, min_hours=3):
    out = []
    for (enb, cell), g in hourly.sort_values("period_start").groupby(["enb_id", "cell_id"]):
        run = []
        for r in g.itertuples():
            low = r.radio_setup_pct is not None and not pd.isna(r.radio_setup_pct) \
                and r.radio_setup_pct < threshold
            if low and run and r.period_start - run[-1].period_start == pd.Timedelta(hours=1):
                run.append(r)
                continue
            if len(run) >= min_hours:
                out.append((enb, cell, run[0].period_start, run[-1].period_start, len(run),
                            min(x.radio_setup_pct for x in run)))
            run = [r] if low else []
        if len(run) >= min_hours:
            out.append((enb, cell, run[0].period_start, run[-1].period_start, len(run),
                        min(x.radio_setup_pct for x in run)))
    return sorted((a, b, c.to_pydatetime(), d.to_pydatetime(), e, f) for a, b, c, d, e, f in out)


def test_gap_or_null_hour_ends_a_run(spark):
    # counter rows made up for the test: one cell, low from 00:00 to 05:00 except a
    # missing 02:00 and an unreported 04:00, then low again 06:00-08:00
    t0 = dt.datetime(2018, 3, 1)
    rows = []
    for h in range(9):
        if h == 2:
            continue
        ok = None if h == 4 else 90.0
        rows.append((t0 + dt.timedelta(hours=h), "1", "1", ok, 100.0, 1.0, 1.0) + (None,) * 8)
    df = spark.createDataFrame(rows, LTE_COUNTERS)
    got = [tuple(r) for r in network.cell_kpi_alarms(df, min_hours=2).orderBy("alarm_start").collect()]
    assert got == [("1", "1", t0, t0 + dt.timedelta(hours=1), 2, 90.0),
                   ("1", "1", t0 + dt.timedelta(hours=5), t0 + dt.timedelta(hours=8), 4, 90.0)]
