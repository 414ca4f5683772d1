"""Dropped connections and identity links from S1 signalling records.

A drop is a context release (procedure type 21) with an abnormal release
cause (20, 23, 24 or 28) that carries a release time.  Codes are read as
integers, so '023' is 23 and ' 21' is 21.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions import code_int, is_present, release_timestamp
from cellscope.operators.lookup import broadcast_if_small, fits_broadcast

CONTEXT_RELEASE = 21                  # procedure type of a UE context release
DROP_CAUSES = (20, 23, 24, 28)        # release causes counted as dropped connections
HOSPITAL = "医院"                     # marks hospital scenarios in the cell list


def is_drop(require_release_time: bool = True) -> Column:
    """Row predicate for a dropped connection.

    With ``require_release_time=False`` a missing release time does not
    exclude the row (the reading of raw files, where a blank time is text).
    """
    cond = (code_int("procedure_type") == CONTEXT_RELEASE) & \
        code_int("release_cause").isin(*DROP_CAUSES)
    if require_release_time:
        cond = cond & is_present("release_time")
    return F.coalesce(cond, F.lit(False))


def hospital_listings(sites: DataFrame, keyword: str = HOSPITAL) -> DataFrame:
    """Per cell: the number of cell-list rows whose scenario contains ``keyword``."""
    return sites.where(F.col("scenario").contains(keyword)).groupBy("eci").agg(
        F.count(F.lit(1)).alias("k_hosp")
    )


def connection_drops(signalling: DataFrame, sites: DataFrame, scenario_only: bool = False,
                     missing: str = "null", keyword: str = HOSPITAL) -> DataFrame:
    """Drop count per (imsi, msisdn) text pair; every pair seen gets a row.

    Default: each drop counts once per hospital listing of its cell, and
    once when the cell has none (the profile's emergency-drop feature).
    ``scenario_only``: only drops on hospital cells count, once each.
    ``missing='blank'``: a missing release time does not exclude a drop.

    Drops are joined to the per-cell hospital listings either record by
    record (listings broadcast) or, for a cell list too large to broadcast,
    after summing drops per (eci, imsi, msisdn).
    """
    if missing not in ("null", "blank"):
        raise ValueError("missing must be 'null' or 'blank'")
    drop = is_drop(require_release_time=(missing == "null"))
    terms = signalling.select("eci", "imsi", "msisdn", drop.cast("long").alias("drops"))
    listings = hospital_listings(sites, keyword)
    if fits_broadcast(listings):
        j = terms.join(F.broadcast(listings), "eci", "left")
    else:
        summed = terms.groupBy("eci", "imsi", "msisdn").agg(F.sum("drops").alias("drops"))
        j = summed.join(listings, "eci", "left")
    if scenario_only:
        weight = F.when(F.col("k_hosp").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    else:
        weight = F.coalesce(F.col("k_hosp"), F.lit(1))
    return j.groupBy("imsi", "msisdn").agg(
        F.coalesce(F.sum(F.col("drops") * weight), F.lit(0)).cast("bigint").alias("drop_count")
    )


def drop_hotspot_cells(signalling: DataFrame, sites: DataFrame, keyword: str = HOSPITAL) -> DataFrame:
    """Cells with drops: drop rows, distinct SIMs, hospital and listed flags."""
    drops = signalling.where(is_drop()).groupBy("eci").agg(
        F.count(F.lit(1)).alias("drops"),
        F.count_distinct(F.when(is_present("imsi"), F.col("imsi"))).alias("sims"),
    )
    flags = sites.groupBy("eci").agg(
        F.coalesce(F.max(F.col("scenario").contains(keyword)), F.lit(False)).alias("hospital")
    ).withColumn("known_cell", F.lit(True))
    j = drops.join(broadcast_if_small(flags), "eci", "left")
    return j.select(
        "eci", "drops", "sims",
        F.coalesce(F.col("hospital"), F.lit(False)).alias("hospital"),
        F.coalesce(F.col("known_cell"), F.lit(False)).alias("known_cell"),
    )


def release_cause_mix(signalling: DataFrame) -> DataFrame:
    """Procedures by (procedure type, release cause) codes, with how many carry a time."""
    return signalling.groupBy(
        code_int("procedure_type").alias("procedure_type"),
        code_int("release_cause").alias("release_cause"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_present("release_time")).alias("with_release_time"),
    )


def _linked(signalling: DataFrame) -> DataFrame:
    return signalling.where(is_present("imsi") & is_present("msisdn"))


def multi_sim_numbers(signalling: DataFrame) -> DataFrame:
    """Numbers linked to two or more SIMs, with the sorted SIM list."""
    pairs = _linked(signalling).select("msisdn", "imsi").distinct()
    per_number = pairs.groupBy("msisdn").agg(
        F.count(F.lit(1)).alias("sims"),
        F.concat_ws(",", F.array_sort(F.collect_list("imsi"))).alias("imsis"),
    )
    return per_number.where(F.col("sims") >= 2)


def imsi_msisdn_map(signalling: DataFrame) -> DataFrame:
    """SIM-to-number pairs with event counts and first and last release times."""
    t = release_timestamp("release_time")
    return _linked(signalling).groupBy("imsi", "msisdn").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(t).alias("first_release"),
        F.max(t).alias("last_release"),
    )
