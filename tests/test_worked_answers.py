"""Results worked out by hand from a few rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cellscope.operators import network, quality, radio, sequences, signalling, subscribers, survey, traffic
from cellscope.sources.layouts import SCHEMAS


def table(spark, name, *rows):
    """Rows of an input given as dicts; columns left out are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def at(text):
    return dt.datetime.fromisoformat(f"2018-03-01 {text}")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_wcdma_setup_uses_both_bearers(spark):
    counters = [dict(rnc_id="1", wbts_id="2", rrc_ok=90.0, rrc_att=100.0, ps_rab_ok=30.0, ps_rab_att=40.0, cs_rab_ok=50.0, cs_rab_att=60.0)] * 2
    assert rows(network.wcdma_kpis(table(spark, "wcdma_counters", *counters))) == [("1", "2", 72.0)]  # 0.9 x 80 / 100


def test_lte_kpis(spark):
    cell = dict(enb_id="1", cell_id="2")
    counters = table(
        spark, "lte_counters",
        cell | dict(rrc_ok=98.0, rrc_att=100.0, erab_ok=50.0, erab_att=100.0, csfb_redirect=6.0, csfb_handover=5.0, csfb_setup_att=8.0,
                    csfb_modify_att=2.0, ul_lost=1.0, ul_total=3000.0, dl_lost=5.0, dl_total=0.0),
        cell | dict(ul_lost=1.0, ul_total=3000.0))
    row = network.lte_kpis(counters).head()
    assert (row.radio_setup_pct, row.csfb_success_pct, row.ul_loss_pct, row.dl_loss_pct) == (49.0, 110.0, 0.03, None)


def test_billing_summary(spark):
    lines = [("a", "4G", "49.9999"), ("a", None, None), ("b", "4G", "30"), ("b", "3G", "20"), ("b", "4G", "0"), ("c", None, None)]
    billing = table(spark, "billing", *(dict(msisdn=m, service_type=s, revenue=r and Decimal(r)) for m, s, r in lines))
    assert rows(subscribers.billing_summary(billing)) == [("a", 1, 49.9999, "4G"), ("b", 2, 50.0, "3G,4G,4G"), ("c", 2, None, "")]


def test_latest_contract_breaks_ties(spark):
    base = dict(msisdn="a", contract_end="2019-01-01", contract_start="2018-01-01", billing_date="20180331")
    contracts = table(
        spark, "contracts", base | dict(agreement_id="1"), base | dict(agreement_id="3"), base | dict(agreement_id="2"),
        base | dict(contract_start="2017-01-01", agreement_id="9"), base | dict(contract_end=None, agreement_id="8"),
        dict(msisdn="b", contract_end="--", agreement_id="5"), dict(msisdn="b", contract_end="2018-01-01", agreement_id="4"))
    # as text, '--' sorts below dates
    assert rows(subscribers.latest_contract(contracts).select("msisdn", "agreement_id")) == [("a", "3"), ("b", "4")]


def test_radio_quality_at_the_bands(spark):
    samples = [(-105.0, -10.0), (-105.5, -11.0), (-115.0, None), (-115.5, None), (None, None), (-100.0, -12.0), (-90.0, None), (-120.0, None)]
    measurements = table(spark, "measurements", *(dict(imsi="s", eci="1" if i < 2 else "2", rsrp=p, rsrq=q) for i, (p, q) in enumerate(samples)))
    sites = table(spark, "sites", dict(eci="1", site_type="INDOOR"), dict(eci="2", site_type="indoor"))
    # 3, 2 and 2 of 8 samples in the bands, two of them indoors; 37.5% is rounded up
    assert rows(radio.radio_quality(measurements, sites)) == [("s", 38.0, 25.0, 25.0, -107.29, -11.0, 25.0)]


def test_connection_drops_count_listed_hospitals(spark):
    drop = dict(procedure_type=" 21", release_time="x", imsi="s", msisdn="m")
    records = table(
        spark, "signalling", drop | dict(eci="1", release_cause="020"), drop | dict(eci="2", release_cause="24"), drop | dict(eci="2", release_cause="21"),
        drop | dict(eci="2", release_cause="28", release_time=None), drop | dict(eci="2", release_cause="28", procedure_type="20"), dict(imsi="t"))
    sites = table(spark, "sites", *[dict(eci="1", scenario="市医院")] * 2, dict(eci="2", scenario="高校"))
    assert rows(signalling.connection_drops(records, sites)) == [("s", "m", 3), ("t", None, 0)]


def test_download_limits(spark):
    loads = [(200_000, 400), (200_000, 401), (199_999, 9), (300_000, 0), (None, 5)]  # just fast enough, slow, small, without time, without size
    http = table(spark, "http_records", *(dict(msisdn="a", data_dl=b, last_content_latency=t) for b, t in loads), dict(msisdn="b"))
    assert rows(traffic.download_quality(http)) == [("a", 499.38, 50.0), ("b", 0.0, 0.0)]


def test_drops_by_last_application(spark):
    http = table(spark, "http_records", *(dict(imsi=s, starttime=at(t), app_type=a) for s, t, a in [
        ("s", "09:00:00", "1"), ("s", "09:59:59", " 05"), ("s", "09:59:59", "7"), ("s", "10:00:01", "9"), ("t", "08:00:00", "3"), ("u", "09:00:00", "x")]))
    drops = table(spark, "signalling", *(dict(imsi=s, release_time=f"2018-03-01 {t}", procedure_type="21", release_cause="20") for s, t in [
        ("s", "10:00:00.000"), ("s", "10:00:00.999000.999"), ("s", "10:00:01.000"), ("t", "09:00:00.000"), ("t", "09:00:00.001"), ("u", "09:30:00.000"),
        ("s", "08:59:59.999"), ("s", "10:00:60.000"), (" ", "10:00:00.000")]))
    assert rows(sequences.drop_app_context(drops, http)) == sorted(
        [(True, 5, 2, 1), (True, 9, 1, 1), (True, 3, 1, 1), (True, None, 1, 1), (False, None, 2, 2)], key=str)


def test_moves_between_cells(spark):
    http = table(spark, "http_records", *(dict(imsi=s, starttime=at(t), eci=e) for s, t, e in [
        ("s", "09:10:00", "A"), ("s", "09:10:00", "A"), ("s", "10:10:00", "B"), ("s", "10:10:00", "A"), ("s", "11:10:01", "C"), ("s", "11:20:00", "A"),
        ("s", "11:30:00", "C"), ("t", "11:20:00", "A"), ("t", "11:30:00", "C"), (" ", "11:20:00", "A"), (" ", "11:30:00", "C"), ("t", "11:25:00", None)]))
    # at 10:10 cell A comes before B; from B to C is a second over an hour
    assert rows(sequences.cell_move_flows(http)) == [("A", "B", 1, 1), ("A", "C", 2, 2), ("C", "A", 1, 1)]


def test_positions(spark):
    points = [("a", 1.0, 10.0), ("a", 3.0, 30.0), ("a", 2.0, 20.0), ("a", 2.0, 40.0), ("b", 0.0, 0.0), ("c", None, 1.0), ("c", float("nan"), 1.0)]
    measurements = table(spark, "measurements", *(dict(eci=e, longitude=x, latitude=y) for e, x, y in points))
    sites = table(spark, "sites", dict(eci="a", longitude=2.0, latitude=26.0), dict(eci="a", longitude=90.0, latitude=0.0), dict(eci="b", longitude=1.0))
    a, b = rows(radio.site_position_check(measurements, sites))
    assert a[:4] == ("a", 4, 2.0, 25.0) and a[4] == pytest.approx(6371 * 3.141592653589793 / 180)
    assert b == ("b", 1, 0.0, 0.0, None)


def test_visitors_from_other_cities(spark):
    counts = [("s", "a1", 3), ("s", "b1", 2), ("t", "b1", 1), ("t", "a1", 1), ("u", "x", 5), ("u", "b1", 1), ("", "b1", 9)]
    measurements = table(spark, "measurements", *(dict(imsi=s, eci=e) for s, e, n in counts for _ in range(n)))
    sites = table(spark, "sites", dict(eci="a1", city="A"), dict(eci="a1", city="C"), dict(eci="b1", city="B"), dict(eci="b1", city=" "), dict(eci="x"))
    assert rows(radio.roaming_cells(measurements, sites)) == [("b1", "B", 3, 2, 3, 1)]  # t's home is a1 by its name, u's has no city


def test_drivers_of_the_score(spark):
    answers = table(spark, "survey_responses", *(dict(response_id=i, msisdn=m, score=s, survey_time=at("09:00:00")) for i, (m, s) in enumerate([
        ("a", 0), ("a", 10), ("b", 2), ("c", 9), ("d", None), ("e", 7)])))
    profile = spark.createDataFrame([("a", 5.0, 1, None, True), ("b", 1.0, 1, None, True), ("c", 4.0, 1, 3, None), ("e", None, 1, None, None), ("x", 99.0, 7, 1, None)],
                                    "msisdn string, rate double, same int, once long, flag boolean")
    assert rows(survey.promoter_drivers(answers, profile)) == [("once", 1, 3.0, None, None), ("rate", 3, 4.5, 1.0, 0.99187), ("same", 4, 1.0, 1.0, None)]
    assert [r[1] for r in rows(survey.promoter_drivers(answers.limit(0), profile))] == [0, 0, 0]


def test_input_check(spark):
    http = table(spark, "http_records", *(dict(ds=d, hs=h, msisdn=m) for d, h, m in [
        ("20180301", "22", "a"), ("20180301", "22", "a"), ("20180302", "01", None), ("20180302", "01", ""), ("20180332", "01", "a"), ("20180302", "1", "a")]))
    counters = table(spark, "gsm_counters", dict(period_start=at("09:59:59.000001")), dict(period_start=at("09:59:59.000002")))
    found = rows(quality.nightly_input_check({"http_records": http, "gsm_counters": counters, "billing": table(spark, "billing"), "measurements": table(spark, "measurements")}))
    assert found == [
        ("billing", 0, 0, None, None, None), ("gsm_counters", 2, 0, at("09:00:00"), at("09:00:00"), 0),
        ("http_records", 6, 1, at("22:00:00"), dt.datetime(2018, 3, 2, 1), 2), ("measurements", 0, 0, None, None, None)]


def test_a_busy_sim_is_spread_over_its_hours(spark):
    """The groups that one task must sort are a SIM's hours, not all its records."""
    http = spark.range(1000).selectExpr("'s' imsi", "timestamp_ntz'2018-03-01 00:00:00' + make_dt_interval(0, 0, 0, id * 60) starttime", "string(id % 2) eci")
    plan = sequences.cell_move_flows(http)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window" in line]
    assert windows and all("[imsi" in line and "hour" in line.split("], [")[1] for line in windows)
    assert rows(sequences.cell_move_flows(http)) == [("0", "1", 500, 1), ("1", "0", 499, 1)]
