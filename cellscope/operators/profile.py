"""The wide subscriber profile.

Every feature table is aggregated to its key before any join, so the
joins meet one row per number (or per SIM and number) and none of them
multiplies fact rows:

    contracts  -> latest row -> attributes ------------------+
    billing    -> per number ---------------------------------+ left joins
    http       -> per number ---------------------------------+ on msisdn
    signalling -> drops per (imsi, msisdn) -+ left join on imsi
    measurements -> radio per imsi ---------+

The attribute, billing and traffic tables come out of their aggregations
hash-partitioned by msisdn, so their sort-merge joins reuse that
partitioning instead of shuffling again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators.radio import radio_quality
from cellscope.operators.settings import ProfileSettings
from cellscope.operators.signalling import connection_drops
from cellscope.operators.subscribers import (
    ATTRIBUTE_COLUMNS,
    billing_summary,
    latest_contract,
    subscriber_attributes,
)
from cellscope.operators.traffic import TRAFFIC_COLUMNS, app_category_usage, traffic_features

RADIO_COLUMNS = ("rsrp_good_pct", "rsrp_fair_pct", "rsrp_poor_pct", "avg_rsrp", "avg_rsrq",
                 "indoor_pct")

# Traffic features in profile order: download rate, the web and TCP
# experience measures, the slow-download share, then the category counts.
PROFILE_TRAFFIC_COLUMNS = (
    "download_rate",
    *[c for c in TRAFFIC_COLUMNS if c.startswith(("pay_", "im_"))],
    "slow_download_pct",
    *[c for c in TRAFFIC_COLUMNS if c.endswith("_count")],
)

PROFILE_COLUMNS = (
    *ATTRIBUTE_COLUMNS,
    "spend_tier", "total_revenue", "service_types",
    *PROFILE_TRAFFIC_COLUMNS,
    "imsi", "drop_count",
    *RADIO_COLUMNS,
)


def link_radio(drops: DataFrame, radio: DataFrame) -> DataFrame:
    """Attach each SIM's radio quality to its (imsi, msisdn) pairs.

    Signalling is the only bridge from SIM to number: measurement SIMs never
    seen in signalling give no row, and a NULL imsi matches nothing.  Rows
    without a SIM are joined by a key made from their number, since they would
    otherwise all meet in one task.
    """
    key = F.coalesce("imsi", F.concat(F.lit("\0"), F.coalesce("msisdn", F.lit(""))))
    linked = drops.withColumn("_sim", key).join(radio.withColumnRenamed("imsi", "_radio_sim"),
                                                F.expr("_sim = _radio_sim AND imsi IS NOT NULL"), "left")
    return linked.select("imsi", "msisdn", "drop_count", *RADIO_COLUMNS)


def radio_identity_link(signalling: DataFrame, measurements: DataFrame, sites: DataFrame) -> DataFrame:
    return link_radio(connection_drops(signalling, sites), radio_quality(measurements, sites))


def assemble_profile(attributes: DataFrame, billing: DataFrame, traffic: DataFrame,
                     linked: DataFrame) -> DataFrame:
    """Left-join the per-number features onto the attribute rows.

    Numbers absent from the attributes get no row; a number with several
    SIMs gets one row per SIM; features without a match stay NULL.
    """
    return (
        attributes.join(billing, "msisdn", "left")
        .join(traffic, "msisdn", "left")
        .join(linked, "msisdn", "left")
        .select(*PROFILE_COLUMNS)
    )


def subscriber_profile(contracts: DataFrame, billing: DataFrame, http: DataFrame,
                       signalling: DataFrame, measurements: DataFrame, sites: DataFrame,
                       as_of: _dt.date | str | None = None, exclusive_other: bool = False,
                       missing: str = "null", scenario_only: bool = False,
                       settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """One row per subscriber and linked SIM: attributes, spend, web experience,
    app usage, dropped connections and radio quality; ages on ``as_of``
    (default: today), codes and limits from ``settings``."""
    linked = link_radio(
        connection_drops(signalling, sites, scenario_only=scenario_only, missing=missing,
                         keyword=settings.scenario),
        radio_quality(measurements, sites, settings.signal_bands),
    )
    return assemble_profile(
        subscriber_attributes(contracts, as_of),
        billing_summary(billing, settings.spend_threshold),
        traffic_features(http, exclusive_other=exclusive_other, missing=missing, settings=settings),
        linked,
    )


def feature_fill_rates(profile: DataFrame) -> DataFrame:
    """Per profile column except msisdn: rows with a value and their share.

    One aggregate counts every column at once; the single result row is
    unrolled into one row per column.
    """
    cols = [c for c in profile.columns if c != "msisdn"]
    counts = profile.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_f{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_f{i}").alias("filled"),
                 F.round(F.try_divide(F.col(f"_f{i}").cast("double"), F.col("_rows")), 4)
                 .alias("share"))
        for i, c in enumerate(cols)
    ])
    return counts.select(F.inline(rows))


def app_category_share_by_plan(contracts: DataFrame, http: DataFrame) -> DataFrame:
    """Per current tariff plan (NULL a group): subscribers with web records and
    each app category's share of their categorised records, in percent.

    Numbers come from the contract rows (current plan as in the profile) and
    their category counts from the HTTP records; numbers without records are
    not counted.
    """
    counts = app_category_usage(http)
    plans = latest_contract(contracts).select("msisdn", "plan_name")
    cats = [c for c in counts.columns if c.endswith("_count")]
    per_plan = plans.join(counts, "msisdn", "inner").groupBy("plan_name").agg(
        F.count(F.lit(1)).alias("subscribers"), *[F.sum(c).alias(c) for c in cats])
    total = sum((F.col(c) for c in cats[1:]), F.col(cats[0]))
    return per_plan.select(
        "plan_name", "subscribers",
        *[F.round(F.try_divide(F.col(c) * 100.0, total), 2).alias(c.replace("_count", "_pct"))
          for c in cats],
    )
