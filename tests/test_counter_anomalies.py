"""Counter validation with made-up rows covering each kind of anomaly."""

from __future__ import annotations

import datetime as dt

from cellscope.operators import network
from cellscope.sources.layouts import GSM_COUNTERS, LTE_COUNTERS, WCDMA_COUNTERS

T = dt.datetime(2018, 3, 1, 10)


def test_each_anomaly_is_reported_once_per_row_and_pair(spark):
    # counter rows made up for the test
    gsm = spark.createDataFrame([
        (T, "b", "1", "7", 90.0, 100.0, 60.0, 50.0),    # tch_ok > tch_att
        (T, "b", "1", "7", 90.0, 100.0, 60.0, 50.0),    # repeated row: reported twice
        (T, "b", "1", "8", None, 100.0, 40.0, None),    # NULLs: nothing to report
        (T, "b", "1", "9", -1.0, 100.0, 40.0, 50.0),    # negative success count
    ], GSM_COUNTERS)
    wcdma = spark.createDataFrame([
        (T, "r1", "10", 5.0, 4.0, 1.0, 1.0, 1.0, -2.0),  # rrc_ok > rrc_att, cs_rab_att < 0
    ], WCDMA_COUNTERS)
    lte = spark.createDataFrame([
        (T, "100", "1", 1.0, 1.0, 1.0, 1.0, None, None, None, None, 7.0, 5.0, 0.0, 10.0),
    ], LTE_COUNTERS)
    got = sorted(tuple(r) for r in network.counter_anomalies(gsm, wcdma, lte).collect())
    assert got == sorted([
        ("gsm", "1/7", T, "tch_ok", 60.0, 50.0),
        ("gsm", "1/7", T, "tch_ok", 60.0, 50.0),
        ("gsm", "1/9", T, "sd_ok", -1.0, 100.0),
        ("wcdma", "r1/10", T, "rrc_ok", 5.0, 4.0),
        ("wcdma", "r1/10", T, "cs_rab_ok", 1.0, -2.0),
        ("lte", "100/1", T, "ul_lost", 7.0, 5.0),
    ])
