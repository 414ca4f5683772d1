"""Radio quality from measurement report samples.

Samples are joined to the cell list by serving cell.  A cell listed ``k``
times weights its samples ``k`` times (each listing is a pairing), and a
sample on an unlisted cell counts once.  Instead of multiplying sample
rows, the cell list is reduced to one row per cell carrying ``k`` (and
the number of indoor listings), and each sample adds its weight to the
sums; the result equals the row-level pairing with no row explosion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import is_present, pct_points, ratio
from cellscope.operators.lookup import broadcast_if_small, fits_broadcast

GOOD_RSRP = -105.0   # samples at or above are good coverage
POOR_RSRP = -115.0   # samples below are poor coverage; between is fair
INDOOR = "INDOOR"    # site type of indoor cells, compared exactly


def cell_weights(sites: DataFrame) -> DataFrame:
    """Per cell (eci text): number of listings and of indoor listings."""
    return sites.groupBy("eci").agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if(F.col("site_type") == INDOOR).alias("k_indoor"),
    )


def _join_cells(terms: DataFrame, lookup: DataFrame, keys: list[str], term_cols: list[str]) -> DataFrame:
    """Join per-record terms to a per-cell lookup.

    A lookup within the broadcast bound is broadcast and joined record by
    record (one shuffle in the whole query).  A larger one meets terms that
    were first summed per (eci, keys), so a hot cell reaches the shuffle join
    as a few pre-summed rows.
    """
    if fits_broadcast(lookup):
        return terms.join(F.broadcast(lookup), "eci", "left")
    if terms.isStreaming:
        # a stream-static join record by record: streaming queries in update
        # mode allow one aggregation, the one that follows this join
        return terms.join(lookup, "eci", "left")
    summed = terms.groupBy("eci", *keys).agg(*[F.sum(c).alias(c) for c in term_cols])
    return summed.join(lookup, "eci", "left")


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("long")


SAMPLE_TERMS = ("n", "good", "fair", "poor", "rsrp_sum", "rsrp_n", "rsrq_sum", "rsrq_n")


def sample_terms(measurements: DataFrame, keys: list[str],
                 bands: tuple[float, float] = (POOR_RSRP, GOOD_RSRP)) -> DataFrame:
    """Per sample: a count, band hits, and RSRP/RSRQ sums and counts, all additive."""
    poor, good = bands
    rsrp, rsrq = F.col("rsrp"), F.col("rsrq")
    return measurements.select(
        "eci", *keys,
        F.lit(1).cast("long").alias("n"),
        _flag(rsrp >= good).alias("good"),
        _flag((rsrp >= poor) & (rsrp < good)).alias("fair"),
        _flag(rsrp < poor).alias("poor"),
        F.coalesce(rsrp, F.lit(0.0)).alias("rsrp_sum"), _flag(rsrp.isNotNull()).alias("rsrp_n"),
        F.coalesce(rsrq, F.lit(0.0)).alias("rsrq_sum"), _flag(rsrq.isNotNull()).alias("rsrq_n"),
    )


def _weighted_sums(j: DataFrame, keys: list[str], weight: Column, extra: list[Column] = ()) -> DataFrame:
    return j.groupBy(*keys).agg(*[F.sum(weight * F.col(c)).alias(c) for c in SAMPLE_TERMS], *extra)


def radio_quality(measurements: DataFrame, sites: DataFrame,
                  bands: tuple[float, float] = (POOR_RSRP, GOOD_RSRP)) -> DataFrame:
    """Per SIM (imsi text, NULL and '' included): signal band shares, mean
    RSRP and RSRQ, and share of samples on indoor cells.

    Shares are ``round(hits / N, 2) x 100`` with N all paired samples,
    including those without RSRP, then rounded to whole percent.
    """
    terms = sample_terms(measurements, ["imsi"], bands)
    j = _join_cells(terms, cell_weights(sites), ["imsi"], list(SAMPLE_TERMS))
    w = F.coalesce(F.col("k"), F.lit(1))
    indoor = F.sum(F.coalesce(F.col("k_indoor"), F.lit(0)) * F.col("n")).alias("indoor")
    t = _weighted_sums(j, ["imsi"], w, [indoor])
    n = F.col("n")
    return t.select(
        "imsi",
        pct_points(ratio(F.col("good"), n), 2).alias("rsrp_good_pct"),
        pct_points(ratio(F.col("fair"), n), 2).alias("rsrp_fair_pct"),
        pct_points(ratio(F.col("poor"), n), 2).alias("rsrp_poor_pct"),
        F.round(ratio(F.col("rsrp_sum"), F.col("rsrp_n")), 2).alias("avg_rsrp"),
        F.round(ratio(F.col("rsrq_sum"), F.col("rsrq_n")), 2).alias("avg_rsrq"),
        pct_points(ratio(F.col("indoor"), n), 2).alias("indoor_pct"),
    )


def cell_radio_quality(measurements: DataFrame, sites: DataFrame) -> DataFrame:
    """Per serving cell: samples, band shares, mean RSRP, distinct SIMs and
    whether the cell is in the cell list (no weighting by listings)."""
    rsrp = F.col("rsrp")
    n = F.count(F.lit(1))
    per_cell = measurements.groupBy("eci").agg(
        n.alias("samples"),
        F.round(ratio(F.count_if(rsrp >= GOOD_RSRP), n) * 100, 2).alias("rsrp_good_pct"),
        F.round(ratio(F.count_if((rsrp >= POOR_RSRP) & (rsrp < GOOD_RSRP)), n) * 100, 2)
        .alias("rsrp_fair_pct"),
        F.round(ratio(F.count_if(rsrp < POOR_RSRP), n) * 100, 2).alias("rsrp_poor_pct"),
        F.round(F.avg(rsrp), 2).alias("avg_rsrp"),
        F.count_distinct(F.when(is_present("imsi"), F.col("imsi"))).alias("sims"),
    )
    listed = broadcast_if_small(sites.select("eci").distinct().withColumn("known_cell", F.lit(True)))
    return per_cell.join(listed, "eci", "left").select(
        "eci", "samples", "rsrp_good_pct", "rsrp_fair_pct", "rsrp_poor_pct", "avg_rsrp", "sims",
        F.coalesce(F.col("known_cell"), F.lit(False)).alias("known_cell"),
    )


def coverage_grid(measurements: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Samples, mean RSRP and poor-signal share per square of the located position."""
    scale = 1.0 / cell_degrees
    located = measurements.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    rsrp = F.col("rsrp")
    return located.groupBy(
        F.floor(F.col("longitude") * scale).cast("bigint").alias("lon_bin"),
        F.floor(F.col("latitude") * scale).cast("bigint").alias("lat_bin"),
    ).agg(
        F.count(F.lit(1)).alias("samples"),
        F.round(F.avg(rsrp), 2).alias("avg_rsrp"),
        F.round(ratio(F.count_if(rsrp < POOR_RSRP), F.count(rsrp)) * 100, 2).alias("poor_pct"),
    )


def site_type_quality(measurements: DataFrame, sites: DataFrame) -> DataFrame:
    """Signal strength and quality by site type of the serving cell.

    Each sample pairs with every listing of its cell; unlisted samples and
    NULL types form the NULL group.  Listings are reduced to one row per
    (cell, type) with its multiplicity before the join.
    """
    per_type = sites.groupBy("eci", "site_type").agg(F.count(F.lit(1)).alias("k"))
    j = _join_cells(sample_terms(measurements, []), per_type, [], list(SAMPLE_TERMS))
    t = _weighted_sums(j, ["site_type"], F.coalesce(F.col("k"), F.lit(1)))
    return t.select(
        "site_type",
        F.col("n").alias("samples"),
        F.round(ratio(F.col("rsrp_sum"), F.col("rsrp_n")), 2).alias("avg_rsrp"),
        F.round(ratio(F.col("rsrq_sum"), F.col("rsrq_n")), 2).alias("avg_rsrq"),
        F.round(ratio(F.col("poor"), F.col("n")) * 100, 2).alias("poor_pct"),
    )


def subscriber_home_cell(measurements: DataFrame) -> DataFrame:
    """Each SIM's home cell (most samples, ties to the smallest eci text),
    its sample count and share, and the number of distinct cells."""
    valid = measurements.where(is_present("imsi"))
    pairs = valid.groupBy("imsi", "eci").agg(F.count(F.lit(1)).alias("n"))
    by_sim = Window.partitionBy("imsi")
    ranked = pairs.select(
        "imsi", "eci", "n",
        F.sum("n").over(by_sim).alias("samples"),
        F.count(F.lit(1)).over(by_sim).alias("cells"),
        F.row_number().over(by_sim.orderBy(F.col("n").desc(), F.col("eci").asc())).alias("rn"),
    )
    return ranked.where(F.col("rn") == 1).select(
        "imsi",
        F.col("eci").alias("home_eci"),
        F.col("n").alias("home_samples"),
        "samples",
        F.round(ratio(F.col("n"), F.col("samples")), 4).alias("home_share"),
        "cells",
    )


def duplicate_sites(sites: DataFrame) -> DataFrame:
    """Cells listed more than once, with distinct listings and whether the
    copies disagree on site type or scenario (NULL equal to NULL)."""
    whole = F.struct(*[F.col(c) for c in sites.columns])
    return sites.groupBy("eci").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole).alias("distinct_rows"),
        (F.count_distinct(F.struct("site_type", "scenario")) > 1).alias("conflicting"),
    ).where(F.col("rows") >= 2)


def rsrp_quantiles_by_cell(measurements: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th RSRP percentiles per serving cell.

    ``percentile_approx`` keeps a bounded sketch per cell (rank error at
    most 1/accuracy of the sample count) and merges sketches map-side.
    """
    q = F.percentile_approx("rsrp", [0.1, 0.5, 0.9], accuracy)
    agg = measurements.where(F.col("rsrp").isNotNull()).groupBy("eci").agg(
        F.count(F.lit(1)).alias("samples"), q.alias("q")
    )
    return agg.select("eci", "samples", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def approx_cell_subscribers(measurements: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Samples and an approximate count of distinct SIMs per cell and arrival day.

    A HyperLogLog sketch (DataSketches, 2^lg_config_k buckets, exact while
    small) per group, merged map-side; at lg_config_k=14 the relative
    standard error is about 0.8%.
    """
    sims = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.when(is_present("imsi"), F.col("imsi")), lg_config_k))
    return measurements.groupBy("eci", "ds").agg(
        F.count(F.lit(1)).alias("samples"), sims.cast("double").alias("approx_sims")
    )


EARTH_RADIUS_KM = 6371.0


def distance_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    lon, lat = F.radians(lon_b - lon_a), F.radians(lat_b - lat_a)
    half = F.pow(F.sin(lat / 2), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(lon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def _located() -> Column:
    """Both coordinates are numbers."""
    number = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("longitude", "latitude")]
    return number[0] & number[1]


def site_position_check(measurements: DataFrame, sites: DataFrame) -> DataFrame:
    """Per cell: the median position of its samples and how far the listed position lies from it.

    Medians are exact.  Equal coordinates are counted first, map-side, and the
    counts summed in order from both ends: the middle values are those with at
    least half of the samples on either side.  No task holds a cell's samples.
    Of several listed positions the nearest counts.
    """
    axes = F.explode(F.array(
        F.struct(F.lit("x").alias("axis"), F.col("longitude").alias("value")),
        F.struct(F.lit("y").alias("axis"), F.col("latitude").alias("value"))))
    values = measurements.where(_located()).select("eci", axes.alias("a")).groupBy("eci", "a.axis", "a.value").agg(F.count(F.lit(1)).alias("n"))
    by_cell = Window.partitionBy("eci", "axis")
    values = values.withColumn("up_to", F.sum("n").over(by_cell.orderBy("value"))) \
        .withColumn("from_it", F.sum("n").over(by_cell.orderBy(F.desc("value"))))
    total = F.col("up_to") + F.col("from_it") - F.col("n")
    middle = values.where((2 * F.col("up_to") >= total) & (2 * F.col("from_it") >= total)).withColumn("samples", total)

    def median(axis: str) -> Column:
        own = F.when(F.col("axis") == axis, F.col("value"))
        return (F.min(own) + F.max(own)) / 2

    cells = middle.groupBy("eci").agg(
        F.max("samples").alias("samples"), median("x").alias("measured_longitude"), median("y").alias("measured_latitude"))
    listed = sites.where(_located()).select("eci", "longitude", "latitude")
    far = distance_km(F.col("measured_longitude"), F.col("measured_latitude"), F.col("longitude"), F.col("latitude"))
    keys = ["eci", "samples", "measured_longitude", "measured_latitude"]
    return cells.join(broadcast_if_small(listed), "eci", "left").groupBy(*keys).agg(F.min(far).alias("distance_km"))


def roaming_cells(measurements: DataFrame, sites: DataFrame) -> DataFrame:
    """Cells visited by SIMs whose home cell lies in another city.

    Samples are counted per SIM and cell first; only these counts meet the
    cell list.  A SIM's home cell has most of its samples (ties to the smallest
    id); a cell's city is the smallest of those it is listed under.
    """
    pairs = measurements.where(is_present("imsi")).groupBy("imsi", "eci").agg(F.count(F.lit(1)).alias("n"))
    most_first = Window.partitionBy("imsi").orderBy(F.desc("n"), "eci")
    pairs = pairs.withColumn("home", F.first("eci").over(most_first))
    cities = broadcast_if_small(sites.where(is_present("city")).groupBy("eci").agg(F.min("city").alias("city")))
    homes = cities.select(F.col("eci").alias("home"), F.col("city").alias("home_city"))
    visit = F.coalesce(F.col("home_city") != F.col("city"), F.lit(False))
    return pairs.join(cities, "eci").join(homes, "home", "left").groupBy("eci", "city").agg(
        F.count(F.lit(1)).alias("sims"), F.count_if(visit).alias("visiting_sims"),
        F.sum(F.when(visit, F.col("n"))).alias("visiting_samples"),
        F.count_distinct(F.when(visit, F.col("home_city"))).alias("home_cities"),
    ).where("visiting_sims > 0")
