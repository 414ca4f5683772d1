"""Invariants that do not depend on reference SQL, and plan shape checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellscope.operators import profile, signalling, traffic
from cellscope.plans import jobs
from cellscope.sources.readers import read_table, table_path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, sf01):
    http = read_table(spark, table_path(sf01, "http_records"), "http_records")
    one = traffic.traffic_features(http.repartition(1))
    many = traffic.traffic_features(http.repartition(16, "starttime"))
    assert _rows(one) == _rows(many)


def test_profile_rows_are_subscribers_times_linked_sims(spark, sf01):
    prof = jobs.subscriber_profile(spark, sf01)
    contracts = read_table(spark, table_path(sf01, "contracts"), "contracts")
    sig = read_table(spark, table_path(sf01, "signalling"), "signalling")
    sims = sig.select("msisdn", "imsi").distinct().groupBy("msisdn").agg(F.count(F.lit(1)).alias("k"))
    numbers = contracts.select("msisdn").distinct().join(sims, "msisdn", "left")
    expected = numbers.select(F.sum(F.greatest(F.coalesce("k", F.lit(0)), F.lit(1)))).first()[0]
    assert prof.count() == expected


def test_profile_columns(spark, sf001):
    assert tuple(jobs.subscriber_profile(spark, sf001).columns) == profile.PROFILE_COLUMNS
    assert len(profile.PROFILE_COLUMNS) == 43


def test_scenario_drops_never_exceed_weighted_drops(spark, sf01):
    sig = read_table(spark, table_path(sf01, "signalling"), "signalling")
    sites = read_table(spark, table_path(sf01, "sites"), "sites")
    a = signalling.connection_drops(sig, sites).withColumnRenamed("drop_count", "a")
    b = signalling.connection_drops(sig, sites, scenario_only=True).withColumnRenamed("drop_count", "b")
    cond = a["imsi"].eqNullSafe(b["imsi"]) & a["msisdn"].eqNullSafe(b["msisdn"])
    j = a.join(b, cond, "full")
    assert j.where("a is null or b is null or b > a").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_traffic_features_is_one_scan_one_shuffle_no_python(spark, sf01):
    http = read_table(spark, table_path(sf01, "http_records"), "http_records")
    df = traffic.traffic_features(http)
    df.collect()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    phys = _plan(df)
    assert "BatchEvalPython" not in phys and "ArrowEvalPython" not in phys
    final = phys.split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1
    assert plan.count("Relation") == 1


def test_scan_reads_only_needed_columns(spark, sf01):
    http = read_table(spark, table_path(sf01, "http_records"), "http_records")
    df = traffic.download_quality(http)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "uri" not in text.split("ReadSchema")[1].split("\n")[0]


def test_site_lookup_is_broadcast_for_small_cell_lists(spark, sf01):
    df = jobs.radio_quality(spark, sf01)
    df.collect()
    assert "BroadcastHashJoin" in _plan(df) or "BroadcastHashJoin" in df._jdf.queryExecution().toString()


def test_latest_contract_trims_to_top_row_before_the_shuffle(spark, sf01):
    df = jobs.latest_contract(spark, sf01)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    exchange_at = final.find("Exchange hashpartitioning(msisdn")
    assert exchange_at > 0
    # the partial limit sits below (after, in the printed tree) the exchange
    assert "WindowGroupLimit" in final[exchange_at:]


def test_profile_pushes_null_key_filters_into_scans(spark, sf01):
    text = jobs.subscriber_profile(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    http = [s for s in scans if "first_packet_latency" in s]
    assert http and all("isnotnull(msisdn" in s for s in http)
    meas = [s for s in scans if "rsrq" in s]
    assert meas and all("isnotnull(imsi" in s for s in meas)
