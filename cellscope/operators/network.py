"""Cell KPIs from 2G, 3G and 4G performance counters.

Every KPI is a ratio of sums: each counter is summed over the group on its
own (NULLs skipped, an all-NULL sum is NULL), then the sums are combined.
A zero denominator or an all-NULL sum makes the KPI NULL.  Percentages are
``round(ratio, 4) x 100`` rounded again to 2 decimals.

All aggregates are plain sums, so Spark combines them map-side before the
shuffle and a hot cell costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import code_int, pct_points, ratio, utc_date
from cellscope.operators.lookup import broadcast_if_small

LTE_SUMS = (
    "rrc_ok", "rrc_att", "erab_ok", "erab_att",
    "csfb_redirect", "csfb_handover", "csfb_setup_att", "csfb_modify_att",
    "ul_lost", "ul_total", "dl_lost", "dl_total",
)
LTE_MEASURES = ("radio_setup_pct", "csfb_success_pct", "ul_loss_pct", "dl_loss_pct")


def _s(name: str, prefix: str) -> Column:
    return F.col(prefix + name) if prefix else F.sum(name)


def gsm_voice_setup(prefix: str = "") -> Column:
    """2G voice setup success: (Σsd_ok/Σsd_att) x (Σtch_ok/Σtch_att), in percent."""
    sd = ratio(_s("sd_ok", prefix), _s("sd_att", prefix))
    tch = ratio(_s("tch_ok", prefix), _s("tch_att", prefix))
    return pct_points(sd * tch).alias("voice_setup_pct")


def wcdma_voice_setup(prefix: str = "") -> Column:
    """3G call setup success: RRC success times voice and data bearer success."""
    rrc = ratio(_s("rrc_ok", prefix), _s("rrc_att", prefix))
    rab = ratio(_s("ps_rab_ok", prefix) + _s("cs_rab_ok", prefix),
                _s("ps_rab_att", prefix) + _s("cs_rab_att", prefix))
    return pct_points(rrc * rab).alias("voice_setup_pct")


def lte_measures(prefix: str = "") -> list[Column]:
    """The four 4G KPIs, either over raw rows (prefix '') or over columns of
    pre-computed sums named ``prefix + counter``."""
    def s(name: str) -> Column:
        return _s(name, prefix)

    return [
        pct_points(ratio(s("rrc_ok"), s("rrc_att")) * ratio(s("erab_ok"), s("erab_att")))
        .alias("radio_setup_pct"),
        pct_points(ratio(s("csfb_redirect") + s("csfb_handover"),
                         s("csfb_setup_att") + s("csfb_modify_att"))).alias("csfb_success_pct"),
        pct_points(ratio(s("ul_lost"), s("ul_total"))).alias("ul_loss_pct"),
        pct_points(ratio(s("dl_lost"), s("dl_total"))).alias("dl_loss_pct"),
    ]


def lte_sums(prefix: str = "s_") -> list[Column]:
    return [F.sum(c).alias(prefix + c) for c in LTE_SUMS]


def gsm_kpis(counters: DataFrame) -> DataFrame:
    """2G voice setup success per cell (lac, ci as exported).

    Cells are grouped by their exact text; ``ci`` is then shown as an
    integer, so '07' and '7' stay two rows that both show 7.
    """
    return (
        counters.groupBy("lac", "ci")
        .agg(gsm_voice_setup())
        .select("lac", code_int("ci").alias("ci"), "voice_setup_pct")
    )


def gsm_kpis_daily(counters: DataFrame) -> DataFrame:
    """2G voice setup success per cell and UTC day."""
    day = utc_date("period_start", counters.schema["period_start"].dataType).alias("day")
    return (
        counters.groupBy("lac", "ci", day)
        .agg(gsm_voice_setup())
        .select("lac", "ci", "day", "voice_setup_pct")
    )


def wcdma_kpis(counters: DataFrame) -> DataFrame:
    """3G call setup success per base station (rnc_id, wbts_id)."""
    return counters.groupBy("rnc_id", "wbts_id").agg(wcdma_voice_setup())


def lte_kpis(counters: DataFrame, keys: Sequence[str | Column] = ("enb_id", "cell_id")) -> DataFrame:
    """4G radio setup, CSFB success and packet loss per group (default: per cell)."""
    return counters.groupBy(*keys).agg(*lte_measures())


def lte_kpis_hourly(counters: DataFrame) -> DataFrame:
    """4G KPIs per cell and counter period."""
    return lte_kpis(counters, ("enb_id", "cell_id", "period_start"))


def enb_kpi_rollup(counters: DataFrame) -> DataFrame:
    """4G KPIs at cell, base-station and network level in one result.

    Counters are summed once per cell; the higher levels re-add those sums
    (sums are additive, so every level still uses the sums over all its
    rows) instead of expanding the raw rows three times.
    """
    per_cell = counters.groupBy("enb_id", "cell_id").agg(*lte_sums("s_"))
    rolled = per_cell.rollup("enb_id", "cell_id").agg(
        *[F.sum("s_" + c).alias("s_" + c) for c in LTE_SUMS],
        F.grouping_id().alias("gid"),
    )
    level = (F.when(F.col("gid") == 0, "cell").when(F.col("gid") == 1, "enb").otherwise("all"))
    return rolled.select(level.alias("level"), "enb_id", "cell_id", *lte_measures("s_"))


def lte_kpi_day_over_day(counters: DataFrame) -> DataFrame:
    """Daily radio setup success per cell, the previous calendar day's value and the change."""
    day = utc_date("period_start", counters.schema["period_start"].dataType).alias("day")
    daily = counters.groupBy("enb_id", "cell_id", day).agg(lte_measures()[0])
    w = Window.partitionBy("enb_id", "cell_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev = F.when(prev_day == F.date_sub(F.col("day"), 1), F.lag("radio_setup_pct").over(w))
    return (
        daily.withColumn("prev_pct", prev)
        .withColumn("change_pct", F.round(F.col("radio_setup_pct") - F.col("prev_pct"), 2))
        .select("enb_id", "cell_id", "day", "radio_setup_pct", "prev_pct", "change_pct")
    )


def worst_lte_cells(counters: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` cells with the lowest radio setup success, ranked 1..n."""
    cells = counters.groupBy("enb_id", "cell_id").agg(
        lte_measures()[0], F.sum("rrc_att").alias("rrc_att")
    )
    order = [F.col("radio_setup_pct").asc(), F.col("enb_id").asc(), F.col("cell_id").asc()]
    top = cells.where(F.col("radio_setup_pct").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "enb_id", "cell_id", "radio_setup_pct", "rrc_att",
    )


def lte_kpis_by_scenario(counters: DataFrame, sites: DataFrame) -> DataFrame:
    """4G KPIs per (site scenario, site type).

    A counter row's cell is eci = enb_id x 256 + cell_id.  Each cell's sums
    are paired with every site row of that eci (a cell listed twice counts
    twice, as a row-level join would); unlisted cells form the NULL group.
    Counters are summed per cell first, so only one row per cell meets the
    cell list.
    """
    eci = (code_int("enb_id").cast("bigint") * 256 + code_int("cell_id")).alias("eci_n")
    per_cell = counters.groupBy(eci).agg(*lte_sums("s_"))
    cell_list = sites.select(code_int("eci").cast("bigint").alias("eci_n"), "scenario", "site_type")
    cell_list = broadcast_if_small(cell_list.where(F.col("eci_n").isNotNull()))
    paired = per_cell.join(cell_list, on="eci_n", how="left")
    return (
        paired.groupBy("scenario", "site_type")
        .agg(*[F.sum("s_" + c).alias("s_" + c) for c in LTE_SUMS])
        .select("scenario", "site_type", *lte_measures("s_"))
    )


# Success/attempt pairs that must satisfy ok <= att and be non-negative.
COUNTER_PAIRS: dict[str, tuple[tuple[str, str], tuple[tuple[str, str], ...]]] = {
    "gsm": (("lac", "ci"), (("sd_ok", "sd_att"), ("tch_ok", "tch_att"))),
    "wcdma": (("rnc_id", "wbts_id"),
              (("rrc_ok", "rrc_att"), ("ps_rab_ok", "ps_rab_att"), ("cs_rab_ok", "cs_rab_att"))),
    "lte": (("enb_id", "cell_id"),
            (("rrc_ok", "rrc_att"), ("erab_ok", "erab_att"),
             ("ul_lost", "ul_total"), ("dl_lost", "dl_total"))),
}


def counter_anomalies(gsm: DataFrame, wcdma: DataFrame, lte: DataFrame) -> DataFrame:
    """Counter rows where successes exceed attempts or a counter is negative.

    Each table is scanned once; its pairs are unrolled with ``inline`` and
    filtered, and the three results are unioned.
    """
    parts = []
    for table, df in (("gsm", gsm), ("wcdma", wcdma), ("lte", lte)):
        (k1, k2), pairs = COUNTER_PAIRS[table]
        unrolled = F.inline(F.array(*[
            F.struct(F.lit(ok).alias("pair"), F.col(ok).alias("ok"), F.col(att).alias("att"))
            for ok, att in pairs
        ]))
        rows = df.select(
            F.lit(table).alias("table"),
            F.concat_ws("/", F.col(k1), F.col(k2)).alias("cell"),
            "period_start",
            unrolled,
        )
        bad = ((F.col("ok") > F.col("att")) & F.col("ok").isNotNull() & F.col("att").isNotNull()) \
            | (F.col("ok") < 0) | (F.col("att") < 0)
        parts.append(rows.where(F.coalesce(bad, F.lit(False))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "cell", "period_start", "pair", "ok", "att")


def cell_kpi_alarms(counters: DataFrame, threshold: float = 95.0, min_hours: int = 3) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hourly periods in which a 4G
    cell's radio setup success is below ``threshold`` percent.

    Hours are the counter periods; a missing hour or a NULL value ends a run.
    Consecutive low hours share ``hour_number - row_number`` (gaps and
    islands), so the runs come from one window per cell over its low hours.
    """
    hourly = counters.groupBy("enb_id", "cell_id", "period_start").agg(lte_measures()[0])
    low = hourly.where(F.col("radio_setup_pct") < threshold)
    hour_no = F.floor(F.unix_timestamp("period_start") / 3600)
    w = Window.partitionBy("enb_id", "cell_id").orderBy("period_start")
    runs = low.withColumn("run", hour_no - F.row_number().over(w))
    alarms = runs.groupBy("enb_id", "cell_id", "run").agg(
        F.min("period_start").alias("alarm_start"),
        F.max("period_start").alias("alarm_end"),
        F.count(F.lit(1)).alias("hours"),
        F.min("radio_setup_pct").alias("worst_pct"),
    )
    return alarms.where(F.col("hours") >= min_hours).select(
        "enb_id", "cell_id", "alarm_start", "alarm_end", "hours", "worst_pct")
