"""Subscriber attributes from the contract export and spend from billing.

``latest_contract`` picks each number's current agreement row with a
top-1 window; Spark trims each partition to its top row before the
shuffle (``WindowGroupLimit``), so a number with very many rows does not
move them all.  Billing is pre-aggregated per (number, service type)
before it is grouped per number, so the shuffle carries at most one row
per service type and number whatever the number of revenue lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import age_years, birth_date

# The as-of date of the published reports; operators default to today.
AS_OF = _dt.date(2018, 6, 1)

# Plan and agreement labels as they appear in the contract export.
BUNDLE_MARK = "融合"      # part of a bundled (fixed + mobile) plan name
HOME_PLAN = "智慧沃家"    # the home bundle plan name
SIM_ONLY_MARK = "单卡"    # part of a SIM-only agreement type
NO_AGREEMENT = "--"       # agreement type of a subscriber without agreement
OTHER_CLASS = "其他"      # contract class of every other agreement

LATEST_CONTRACT_COLUMNS = (
    "msisdn", "birthday", "gender", "plan_name", "star_level", "tenure",
    "agreement_type", "contract_start", "contract_end", "billing_date", "agreement_id",
)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key under ``order`` (a top-1 window)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def contract_order(*names: str) -> list[Column]:
    """Descending text order with NULL last over the given columns."""
    return [F.col(n).desc_nulls_last() for n in names]


def latest_contract(contracts: DataFrame) -> DataFrame:
    """Each number's current agreement row over all snapshots.

    The greatest ``contract_end`` as text wins (a date beats '--', which
    beats NULL); ties go to the greater contract_start, then billing_date,
    then agreement_id.  Rows still tied are copies of each other.
    """
    order = contract_order("contract_end", "contract_start", "billing_date", "agreement_id")
    return latest_per_key(contracts, ["msisdn"], order).select(*LATEST_CONTRACT_COLUMNS)


def subscriber_age(contracts: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Age in whole years (days / 365, floored) from the current row's birthday,
    on ``as_of`` (default: today)."""
    cur = latest_contract(contracts)
    return cur.select("msisdn", "birthday", age_years(birth_date("birthday"), as_of).alias("age"))


def no_contract(agreement_type: Column) -> Column:
    return agreement_type.eqNullSafe(F.lit(NO_AGREEMENT))


def bundled_plan(plan_name: Column) -> Column:
    return F.coalesce(plan_name.contains(BUNDLE_MARK) | (plan_name == HOME_PLAN), F.lit(False))


def home_plan(plan_name: Column) -> Column:
    return plan_name.eqNullSafe(F.lit(HOME_PLAN))


def contract_class(agreement_type: Column) -> Column:
    return (
        F.when(agreement_type == NO_AGREEMENT, F.lit(NO_AGREEMENT))
        .when(agreement_type.contains(SIM_ONLY_MARK), F.lit(SIM_ONLY_MARK))
        .otherwise(F.lit(OTHER_CLASS))
    )


ATTRIBUTE_COLUMNS = (
    "msisdn", "age", "gender", "plan_name", "star_level", "tenure", "no_contract",
    "bundled_plan", "home_plan", "contract_class", "contract_start", "contract_end",
)


def subscriber_attributes(contracts: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Per number: age on ``as_of`` (default: today), demographic and plan
    attributes and contract flags."""
    cur = latest_contract(contracts)
    return cur.select(
        "msisdn",
        age_years(birth_date("birthday"), as_of).alias("age"),
        "gender", "plan_name", "star_level", "tenure",
        no_contract(F.col("agreement_type")).alias("no_contract"),
        bundled_plan(F.col("plan_name")).alias("bundled_plan"),
        home_plan(F.col("plan_name")).alias("home_plan"),
        contract_class(F.col("agreement_type")).alias("contract_class"),
        "contract_start", "contract_end",
    )


def _service_list(pairs: Column) -> Column:
    """Join (service_type, n) pairs, sorted by type, into 'a,a,b' text."""
    kept = F.filter(pairs, lambda p: p["service_type"].isNotNull())
    repeated = F.transform(F.array_sort(kept), lambda p: F.array_repeat(p["service_type"], p["n"]))
    return F.concat_ws(",", F.flatten(repeated))


def billing_totals(billing: DataFrame, keys: tuple[str, ...] = ("msisdn",)) -> DataFrame:
    """Per key: exact decimal revenue total and the sorted list of service types.

    Revenue lines are first combined per (key, service type), so the
    per-key list is built from a handful of (type, count) pairs.
    """
    per_type = billing.groupBy(*keys, "service_type").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).cast("int").alias("n")
    )
    return per_type.groupBy(*keys).agg(
        F.sum("revenue").alias("revenue_total"),
        _service_list(F.collect_list(F.struct("service_type", "n"))).alias("service_types"),
    )


def spend_tier(total: Column, threshold: float = 50) -> Column:
    """1 for spend below the threshold, else 2 (an unknown total is 2)."""
    return F.when(total < F.lit(threshold), F.lit(1)).otherwise(F.lit(2)).cast("int")


def billing_summary(billing: DataFrame, tier_threshold: float = 50) -> DataFrame:
    """Per billed number (exact text): spend tier, total revenue and service types."""
    t = billing_totals(billing)
    return t.select(
        "msisdn",
        spend_tier(F.col("revenue_total"), tier_threshold).alias("spend_tier"),
        F.col("revenue_total").cast("double").alias("total_revenue"),
        "service_types",
    )


def revenue_by_plan(contracts: DataFrame, billing: DataFrame) -> DataFrame:
    """Subscribers and revenue per current tariff plan.

    Billing of numbers without a contract row is left out.  Revenue is
    added as exact decimals and converted once at the end.
    """
    plans = latest_contract(contracts).select("msisdn", "plan_name")
    totals = billing_totals(billing).select("msisdn", "revenue_total")
    j = plans.join(totals, "msisdn", "left")
    agg = j.groupBy("plan_name").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count("revenue_total").alias("billed"),
        F.sum("revenue_total").alias("rev"),
    )
    return agg.select(
        "plan_name", "subscribers", "billed",
        F.col("rev").cast("double").alias("revenue"),
        F.round(F.try_divide(F.col("rev"), F.col("billed")), 2).cast("double").alias("avg_revenue"),
    )


def spend_tier_by_age_band(contracts: DataFrame, billing: DataFrame,
                           as_of: _dt.date | str | None = None) -> DataFrame:
    """Subscribers per ten-year age band and spend tier (NULL tier when not
    billed), ages on ``as_of`` (default: today)."""
    ages = subscriber_attributes(contracts, as_of).select("msisdn", "age")
    tiers = billing_summary(billing).select("msisdn", "spend_tier")
    band = (F.floor(F.col("age") / 10) * 10).cast("bigint").alias("age_band")
    return (
        ages.join(tiers, "msisdn", "left")
        .groupBy(band, "spend_tier")
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )


def unprofiled_traffic(contracts: DataFrame, billing: DataFrame, http: DataFrame,
                       signalling: DataFrame) -> DataFrame:
    """Numbers with billing, web or signalling data but no contract row.

    The three sources are reduced to one row per number each (map-side),
    unioned, combined in one shuffle, and anti-joined with the contract
    numbers.
    """
    def seen(df: DataFrame, src: str) -> DataFrame:
        valid = df.where(F.col("msisdn").isNotNull() & (F.col("msisdn") != ""))
        return valid.groupBy("msisdn").agg(F.count(F.lit(1)).alias("n")).select(
            "msisdn", F.lit(src).alias("src"), "n"
        )

    seen_all = seen(billing, "billing").unionByName(seen(http, "http")).unionByName(
        seen(signalling, "signalling"))
    flags = seen_all.groupBy("msisdn").agg(
        F.max(F.col("src") == "billing").alias("in_billing"),
        F.max(F.col("src") == "http").alias("in_http"),
        F.max(F.col("src") == "signalling").alias("in_signalling"),
        F.coalesce(F.sum(F.when(F.col("src") == "http", F.col("n"))), F.lit(0)).alias("http_rows"),
    )
    known = contracts.select("msisdn").where(F.col("msisdn").isNotNull()).distinct()
    return flags.join(known, "msisdn", "left_anti").select(
        "msisdn", "in_billing", "in_http", "in_signalling", F.col("http_rows").cast("bigint")
    )


def _latest_two(df: DataFrame, period: str) -> DataFrame:
    """(period, rank) for the two latest distinct values of ``period``; rank 1 is the latest.

    The window runs over the distinct periods only (a handful of months).
    """
    periods = df.select(period).where(F.col(period).isNotNull()).distinct()
    ranked = periods.withColumn("rank", F.row_number().over(Window.orderBy(F.col(period).desc())))
    return ranked.where(F.col("rank") <= 2)


def subscriber_churn_signals(contracts: DataFrame, billing: DataFrame,
                             spend_drop_pct: float = 30.0) -> DataFrame:
    """Per number with a contract row in either of the two latest snapshots:
    its plan in each snapshot, its spend in the two latest billing months, and
    flags for a plan change and for spend falling by ``spend_drop_pct`` or more.

    Snapshot rows are chosen as in the subscriber dimension (greatest contract
    end, then contract start, then agreement id).  Revenue is summed exactly
    and converted once.
    """
    snaps = F.broadcast(_latest_two(contracts, "billing_date"))
    recent = contracts.join(snaps, "billing_date", "left_semi")
    chosen = latest_per_key(recent, ["msisdn", "billing_date"],
                            contract_order("contract_end", "contract_start", "agreement_id"))
    plans = chosen.join(snaps, "billing_date").groupBy("msisdn").agg(
        F.max(F.when(F.col("rank") == 2, F.col("plan_name"))).alias("prev_plan"),
        F.max(F.when(F.col("rank") == 1, F.col("plan_name"))).alias("cur_plan"),
        F.max(F.col("rank") == 2).alias("in_prev"),
        F.max(F.col("rank") == 1).alias("in_cur"),
    )
    months = F.broadcast(_latest_two(billing, "billing_month"))
    spend = billing.join(months, "billing_month").groupBy("msisdn").agg(
        F.sum(F.when(F.col("rank") == 2, F.col("revenue"))).alias("prev_rev"),
        F.sum(F.when(F.col("rank") == 1, F.col("revenue"))).alias("cur_rev"),
    )
    j = plans.join(spend, "msisdn", "left")
    changed = F.col("in_prev") & F.col("in_cur") & ~F.col("prev_plan").eqNullSafe(F.col("cur_plan"))
    change = F.round(F.try_divide((F.col("cur_rev") - F.col("prev_rev")) * 100, F.col("prev_rev")), 2)
    dropped = F.coalesce((F.col("prev_rev") > 0) & (change <= -spend_drop_pct), F.lit(False))
    return j.select(
        "msisdn", "prev_plan", "cur_plan",
        F.coalesce(changed, F.lit(False)).alias("plan_changed"),
        F.col("prev_rev").cast("double").alias("prev_revenue"),
        F.col("cur_rev").cast("double").alias("cur_revenue"),
        change.cast("double").alias("revenue_change_pct"),
        dropped.alias("spend_dropped"),
    )
