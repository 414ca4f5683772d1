"""Web experience and application usage from HTTP transaction records.

``traffic_features`` computes all twenty per-number features in one scan
and one aggregation: every feature is a sum or a conditional count, so
Spark combines them map-side and a number holding a large share of all
records (a test probe, for instance) costs one partial row per task.
The narrower per-number queries select from it; Catalyst prunes the
aggregates they do not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import (
    arrival_hour,
    code_int,
    is_present,
    micros_between,
    pct_points,
    ratio,
    share_pct,
    utc_date,
    utc_hour,
    whole_hours_between,
)
from cellscope.operators.categories import CATEGORY_ORDER, category_flags
from cellscope.operators.lookup import fits_broadcast
from cellscope.operators.settings import ProfileSettings
from cellscope.operators.signalling import HOSPITAL

OK_STATUS = 400           # HTTP status codes below this are successes
TCP = 0                   # l4_protocol of TCP
CONNECTED = 0             # tcp_conn_flag of an established connection

TRAFFIC_COLUMNS = (
    "msisdn", "download_rate", "slow_download_pct",
    "pay_response_pct", "pay_display_pct", "pay_response_latency", "pay_display_latency",
    "im_response_pct", "im_display_pct", "im_response_latency", "im_display_latency",
    "pay_tcp_pct", "pay_tcp_latency", "im_tcp_pct", "im_tcp_latency",
    "shopping_count", "news_count", "games_count", "video_count", "social_count", "other_count",
)


def nonempty(c: str) -> Column:
    """Neither NULL nor ''."""
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def parsed_records(http: DataFrame) -> DataFrame:
    """The columns the features use, with text codes parsed to integers once."""
    return http.select(
        "msisdn", "eci",
        code_int("app_type").alias("t"),
        code_int("app_subtype").alias("st"),
        code_int("l4_protocol").alias("l4"),
        code_int("tcp_conn_flag").alias("tcf"),
        code_int("http_status").alias("status"),
        "data_dl", "synack_latency", "ack_latency", "first_req_delay",
        "first_packet_latency", "last_content_latency",
    )


def _flag(c: Column) -> Column:
    """A predicate as a non-NULL boolean (NULL comparisons are false)."""
    return F.coalesce(c, F.lit(False))


def record_flags(http: DataFrame, exclusive_other: bool = False, missing: str = "null",
                 settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """One row per record with every predicate and latency term the features use.

    Each predicate is evaluated once per record here, so the aggregate that
    follows only counts and sums plain columns.
    """
    if missing not in ("null", "blank"):
        raise ValueError("missing must be 'null' or 'blank'")
    blank = missing == "blank"
    p = parsed_records(http)
    dl, lcl, fpl = F.col("data_dl"), F.col("last_content_latency"), F.col("first_packet_latency")
    syn, ack, frq = F.col("synack_latency"), F.col("ack_latency"), F.col("first_req_delay")
    status = F.col("status")
    if blank:
        handshake = syn + ack
        setup = syn + ack + frq
    else:
        handshake = F.coalesce(syn, F.lit(0)) + F.coalesce(ack, F.lit(0))
        setup = handshake + F.coalesce(frq, F.lit(0))
    large = _flag((dl >= settings.large_bytes) & (lcl > 0))
    rate = F.round(F.try_divide(dl.cast("double"), lcl / F.lit(1000.0)), 2)
    tcp = _flag(F.col("l4") == TCP)
    cats = category_flags(exclusive=exclusive_other, null_subtype_is_other=blank,
                          categories=settings.category_book())
    return p.select(
        "msisdn", "eci",
        large.alias("large"),
        (large & _flag(rate < settings.slow_rate)).alias("slow"),
        F.when(large, dl).alias("dl_large"),
        F.when(large, lcl).alias("lcl_large"),
        _flag(F.col("t").isin(*settings.pay_apps)).alias("pay"),
        _flag(F.col("t").isin(*settings.im_apps)).alias("im"),
        _flag((status < OK_STATUS) & (fpl > 0)).alias("responded"),
        _flag((status < OK_STATUS) & (lcl > 0)).alias("displayed"),
        tcp.alias("tcp"),
        (tcp & _flag(F.col("tcf") == CONNECTED)).alias("connected"),
        (setup + fpl).alias("response_time"),
        (setup + lcl).alias("display_time"),
        handshake.alias("handshake"),
        *cats,
    )


def _download_measures() -> list[Column]:
    large = F.col("large")
    n_large = F.count_if(large)
    return [
        F.coalesce(F.round(ratio(F.sum("dl_large"), F.sum("lcl_large")), 2), F.lit(0.0))
        .alias("download_rate"),
        F.coalesce(pct_points(ratio(F.count_if(F.col("slow")), n_large)), F.lit(0.0))
        .alias("slow_download_pct"),
        n_large.alias("large_records"),
    ]


def _latency_mean(cond: Column, value: Column, blank: bool) -> Column:
    """Mean of value over rows where cond holds.

    ``blank``: a row whose value is NULL (a NULL latency term) still counts
    in the denominator but adds nothing to the sum, so when every such row
    has a NULL term the mean is 0; it is NULL only when no row qualifies.
    """
    if blank:
        total = F.coalesce(F.sum(F.when(cond, value)), F.lit(0))
        return F.round(ratio(total, F.count_if(cond)), 2)
    return F.round(F.avg(F.when(cond, value)), 2)


def _experience_measures(missing: str) -> list[Column]:
    blank = missing == "blank"
    responded, displayed = F.col("responded"), F.col("displayed")
    tcp, connected = F.col("tcp"), F.col("connected")
    http_cols, tcp_cols = [], []
    for name in ("pay", "im"):
        x = F.col(name)
        http_cols += [
            share_pct(F.count_if(x & responded), F.count_if(x)).alias(f"{name}_response_pct"),
            share_pct(F.count_if(x & displayed), F.count_if(x)).alias(f"{name}_display_pct"),
            _latency_mean(x & responded, F.col("response_time"), blank)
            .alias(f"{name}_response_latency"),
            _latency_mean(x & displayed, F.col("display_time"), blank)
            .alias(f"{name}_display_latency"),
        ]
        tcp_cols += [
            share_pct(F.count_if(x & connected), F.count_if(x & tcp)).alias(f"{name}_tcp_pct"),
            _latency_mean(x & connected, F.col("handshake"), blank).alias(f"{name}_tcp_latency"),
        ]
    return http_cols + tcp_cols


def _category_measures() -> list[Column]:
    return [F.count_if(F.col(f"is_{c}")).alias(f"{c}_count") for c in CATEGORY_ORDER]


def traffic_features(http: DataFrame, exclusive_other: bool = False, missing: str = "null",
                     settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """All per-number web experience and app usage features (one scan, one shuffle).

    One row per msisdn text of the records, NULL and '' included.
    ``missing='blank'`` reads missing fields as raw files do: a NULL latency
    term removes the row from a latency sum but not from its count, and a
    missing subtype falls outside every subtype list (so counts as other).
    ``exclusive_other`` removes the social subtypes of type 19 from other.
    ``settings`` holds the service codes, limits and categories.
    """
    flags = record_flags(http, exclusive_other, missing, settings)
    feats = flags.groupBy("msisdn").agg(
        *_download_measures(), *_experience_measures(missing), *_category_measures())
    return feats.select(*TRAFFIC_COLUMNS)


def download_quality(http: DataFrame) -> DataFrame:
    return traffic_features(http).select("msisdn", "download_rate", "slow_download_pct")


def http_experience(http: DataFrame) -> DataFrame:
    cols = [c for c in TRAFFIC_COLUMNS if c.endswith(("_response_pct", "_display_pct",
                                                      "_response_latency", "_display_latency"))]
    return traffic_features(http).select("msisdn", *cols)


def tcp_experience(http: DataFrame) -> DataFrame:
    return traffic_features(http).select(
        "msisdn", "pay_tcp_pct", "pay_tcp_latency", "im_tcp_pct", "im_tcp_latency")


def web_totals(http: DataFrame) -> DataFrame:
    """Per number: sums and counts from which its web experience follows.

    Totals of several days add up to those of all their records, so rates and
    means over any period need no record twice.
    """
    terms = []
    for name in ("pay", "im"):
        responded = F.col(name) & F.col("responded")
        terms += [
            F.count_if(F.col(name)).alias(name), F.count_if(responded).alias(f"{name}_responded"),
            F.coalesce(F.sum(F.when(responded, F.col("response_time"))), F.lit(0)).alias(f"{name}_response_time"),
        ]
    return record_flags(http).groupBy("msisdn").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("large").alias("large"), F.count_if("slow").alias("slow"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("dl_large", "lcl_large")], *terms)


def trailing_experience(totals: DataFrame, days: int = 3) -> DataFrame:
    """Web experience of each number over the given number of days up to each day.

    ``totals`` holds the ``web_totals`` of each ``day``.  A day's totals count for
    it and the days after, up to the last day of the table.
    """
    last = totals.agg(F.max("day").alias("last"))  # one row
    spread = totals.where(is_present("msisdn")).crossJoin(F.broadcast(last)).select(
        F.explode(F.sequence("day", F.least("last", F.date_add("day", days - 1)))).alias("day"),
        *[c for c in totals.columns if c != "day"])
    sums = spread.groupBy("day", "msisdn").agg(*[F.sum(c).alias(c) for c in totals.columns if c not in ("day", "msisdn")])
    return sums.select(
        "day", "msisdn", "records",
        F.coalesce(F.round(ratio(F.col("dl_large"), F.col("lcl_large")), 2), F.lit(0.0)).alias("download_rate"),
        F.coalesce(pct_points(ratio(F.col("slow"), F.col("large"))), F.lit(0.0)).alias("slow_download_pct"),
        *[share_pct(F.col(f"{x}_responded"), F.col(x)).alias(f"{x}_response_pct") for x in ("pay", "im")],
        *[F.round(ratio(F.col(f"{x}_response_time"), F.col(f"{x}_responded")), 2).alias(f"{x}_response_latency") for x in ("pay", "im")],
    )


def app_category_usage(http: DataFrame, exclusive: bool = False) -> DataFrame:
    codes = http.select("msisdn", code_int("app_type").alias("t"), code_int("app_subtype").alias("st"))
    flags = codes.select("msisdn", *category_flags(exclusive=exclusive))
    return flags.groupBy("msisdn").agg(*_category_measures())


def app_category_by_hour(http: DataFrame) -> DataFrame:
    """Category record counts per UTC hour of day, all 24 hours present."""
    hour = utc_hour("starttime", http.schema["starttime"].dataType).alias("hour")
    codes = http.select(hour, code_int("app_type").alias("t"), code_int("app_subtype").alias("st"))
    counts = codes.select("hour", *category_flags()).groupBy("hour").agg(*_category_measures())
    hours = http.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    cats = [c for c in counts.columns if c != "hour"]
    return hours.join(counts, "hour", "left").select(
        "hour", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cats]
    )


def app_traffic_volume(http: DataFrame) -> DataFrame:
    """Records, distinct subscribers and bytes per application type."""
    return http.groupBy(code_int("app_type").alias("app_type")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(nonempty("msisdn"), F.col("msisdn"))).alias("subscribers"),
        F.sum("data_dl").alias("dl_bytes"),
        F.sum("data_ul").alias("ul_bytes"),
    )


def device_mix(http: DataFrame) -> DataFrame:
    """Per device type allocation code: records, subscribers, bytes, TCP failure share."""
    tcp = code_int("l4_protocol") == TCP
    flag = code_int("tcp_conn_flag")
    failed = tcp & flag.isNotNull() & (flag != CONNECTED)
    return http.groupBy("tac").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(nonempty("msisdn"), F.col("msisdn"))).alias("subscribers"),
        F.sum("data_dl").alias("dl_bytes"),
        share_pct(F.count_if(F.coalesce(failed, F.lit(False))),
                  F.count_if(F.coalesce(tcp, F.lit(False)))).alias("tcp_fail_pct"),
    )


def top_hosts_by_volume(http: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` hosts (trimmed, lower case) with the most downloaded bytes."""
    host = F.lower(F.regexp_replace(F.col("host"), r"^\s+|\s+$", ""))
    per_host = http.where(is_present("host")).groupBy(host.alias("host")).agg(
        F.coalesce(F.sum("data_dl"), F.lit(0)).alias("dl_bytes"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(is_present("msisdn"), F.col("msisdn"))).alias("subscribers"),
    )
    order = [F.col("dl_bytes").desc(), F.col("host").asc()]
    top = per_host.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "host", "dl_bytes", "records", "subscribers")


def _day(http: DataFrame) -> Column:
    return utc_date("starttime", http.schema["starttime"].dataType).alias("day")


def subscriber_daily_usage(http: DataFrame) -> DataFrame:
    """Per number and UTC day: records, bytes and distinct application types."""
    return http.where(nonempty("msisdn")).groupBy("msisdn", _day(http)).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("data_dl").alias("dl_bytes"),
        F.sum("data_ul").alias("ul_bytes"),
        F.count_distinct(code_int("app_type")).alias("app_types"),
    )


def subscriber_cell_footprint(http: DataFrame) -> DataFrame:
    """Per number and UTC day: records, distinct cells and the busiest cell's share."""
    valid = http.where(nonempty("msisdn") & F.col("eci").isNotNull())
    per_cell = valid.groupBy("msisdn", _day(http), "eci").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("msisdn", "day")
    ranked = per_cell.select(
        "msisdn", "day", "eci", "n",
        F.sum("n").over(w).alias("records"),
        F.count(F.lit(1)).over(w).alias("cells"),
        F.row_number().over(w.orderBy(F.col("n").desc(), F.col("eci").asc())).alias("rn"),
    )
    return ranked.where(F.col("rn") == 1).select(
        "msisdn", "day", "records", "cells", F.col("eci").alias("top_eci"),
        F.round(ratio(F.col("n"), F.col("records")), 4).alias("top_share"),
    )


def hospital_web_experience(http: DataFrame, sites: DataFrame, keyword: str = HOSPITAL) -> DataFrame:
    """Response and display success on hospital cells versus all other cells.

    Records are reduced to (records, responded, displayed) counts, joined to
    the distinct hospital cells (broadcast, or after summing per cell when
    the list is too large), and one global aggregate computes both sides;
    the two result rows are unrolled from it, so both are present even when
    a side has no records.
    """
    hosp = sites.where(F.col("scenario").contains(keyword)).select("eci").distinct() \
        .withColumn("hospital", F.lit(True))
    status = code_int("http_status")
    terms = http.select(
        "eci", F.lit(1).cast("long").alias("n"),
        _flag((status < OK_STATUS) & (F.col("first_packet_latency") > 0)).cast("long").alias("r"),
        _flag((status < OK_STATUS) & (F.col("last_content_latency") > 0)).cast("long").alias("d"),
    )
    if fits_broadcast(hosp):
        j = terms.join(F.broadcast(hosp), "eci", "left")
    else:
        summed = terms.groupBy("eci").agg(*[F.sum(c).alias(c) for c in ("n", "r", "d")])
        j = summed.join(hosp, "eci", "left")
    h = F.coalesce(F.col("hospital"), F.lit(False))
    totals = j.agg(*[
        F.coalesce(F.sum(F.when(flag, F.col(c))), F.lit(0)).alias(f"{c}_{side}")
        for side, flag in (("t", h), ("f", ~h))
        for c in ("n", "r", "d")
    ])
    rows = F.array(*[
        F.struct(F.lit(v).alias("hospital"), F.col(f"n_{s}").alias("records"),
                 share_pct(F.col(f"r_{s}"), F.col(f"n_{s}")).alias("response_pct"),
                 share_pct(F.col(f"d_{s}"), F.col(f"n_{s}")).alias("display_pct"))
        for v, s in ((True, "t"), (False, "f"))
    ])
    return totals.select(F.inline(rows))


def late_record_counts(http: DataFrame, late_hours: int = 2) -> DataFrame:
    """Per arrival day: records and those arriving ``late_hours`` or more after their start."""
    arrival = arrival_hour("ds", "hs")
    start = F.col("starttime")
    r = http.select("ds", start, arrival.alias("arrival")).where(F.col("arrival").isNotNull())
    delay = micros_between(start, F.col("arrival"))
    return r.groupBy("ds").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay >= late_hours * 3_600_000_000).alias("late_records"),
        F.max(whole_hours_between(start, F.col("arrival"))).alias("max_delay_hours"),
    )


def latency_quantiles_by_app(http: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile display latency per application type."""
    lcl = F.col("last_content_latency")
    q = F.percentile_approx(lcl, [0.5, 0.95], accuracy)
    agg = http.where(lcl > 0).groupBy(code_int("app_type").alias("app_type")).agg(
        F.count(F.lit(1)).alias("samples"), q.alias("q"))
    return agg.select("app_type", "samples", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_daily_active_subscribers(http: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Records and an approximate distinct count of active numbers per UTC day.

    A HyperLogLog sketch (DataSketches, 2^lg_config_k buckets, exact while
    small) per day and task, merged after the shuffle; at lg_config_k=16 the
    relative standard error is about 0.4%.
    """
    subs = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.when(nonempty("msisdn"), F.col("msisdn")), lg_config_k))
    return http.groupBy(_day(http)).agg(
        F.count(F.lit(1)).alias("records"), subs.cast("double").alias("approx_subscribers"))


def slow_download_cells(http: DataFrame) -> DataFrame:
    """Per cell: large page loads, their download rate and share of slow loads."""
    return record_flags(http).groupBy("eci").agg(*_download_measures()).select(
        "eci", "large_records", "download_rate", "slow_download_pct")


def cell_busy_hour(http: DataFrame) -> DataFrame:
    """Per cell (eci text, NULL a group): the UTC hour of day with the most
    HTTP records (ties to the earlier hour), its records, the cell's records
    and the busy hour's share of them."""
    hour = utc_hour("starttime", http.schema["starttime"].dataType).alias("hour")
    per_hour = http.groupBy("eci", hour).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("eci")
    ranked = per_hour.select(
        "eci", "hour", "n",
        F.sum("n").over(w).alias("records"),
        F.row_number().over(w.orderBy(F.col("n").desc(), F.col("hour").asc())).alias("rn"),
    )
    return ranked.where(F.col("rn") == 1).select(
        "eci", F.col("hour").alias("busy_hour"), F.col("n").alias("busy_records"), "records",
        F.round(ratio(F.col("n"), F.col("records")), 4).alias("busy_share"),
    )
