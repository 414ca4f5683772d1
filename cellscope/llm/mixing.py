"""Mixing sources of documents to target weights by random repetition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.operators.lookup import broadcast_if_small

#: Copies are drawn from a distribution of at most this mean, several times where the rate is higher.
MEAN = 16.0
#: Sources up to this number are broadcast with their rates; more meet their documents in a shuffle join.
BROADCAST_SOURCES = 10_000


def poisson_steps(rate: Column, most: int) -> Column:
    """Cumulative probabilities of 0, 1, ... most occurrences at the given mean."""
    first = F.exp(-rate)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(most)),
        F.struct(first.alias("term"), F.array(first).alias("steps")),
        lambda so_far, k: F.struct(
            (so_far["term"] * rate / k).alias("term"),
            F.concat(so_far["steps"], F.array(F.element_at(so_far["steps"], -1) + so_far["term"] * rate / k)).alias("steps")),
        lambda done: done["steps"])


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.7, epochs: float = 1.0, max_rate: float | None = None) -> DataFrame:
    """Return (source, chars, rate): how often each source's documents must appear on average.

    The mixture has epochs times the characters of docs, and a source's share of it is its
    weight. Without weights, shares follow the source's characters to the power exponent, which
    raises small sources. Sources missing from weights get none. With max_rate, no source is repeated more
    often than that on average, and the others don't make up for it. A NULL source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars"))
    if weights is None:
        weight = F.pow("chars", F.lit(exponent))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(F.try_element_at(given, "source"), F.lit(0.0))
    sizes = sizes.withColumn("weight", weight.cast("double"))
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    rate = F.lit(epochs) * F.col("all_chars") * F.try_divide("weight", "all_weight")
    return sizes.join(F.broadcast(total)).select(  # one row
        "source", "chars", F.least(F.coalesce(F.try_divide(rate, "chars"), F.lit(0.0)), F.lit(max_rate).cast("double")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.7, epochs: float = 1.0, max_rate: float | None = None, seed: int = 0) -> DataFrame:
    """Repeat each document of docs (doc_id, text, source, ...) at its source's rate and shuffle all copies.

    Returns the columns of docs and copy, which counts a document's copies from 1. The number of
    copies is Poisson distributed with the rate of source_rates as its mean; it is found by
    inverting the distribution at a number hashed from the doc_id and the seed, so a rerun
    gives the same mixture. Documents of sources with a rate of 0, or without any text in their
    source, are left out. Rows that repeat a doc_id get the same number of copies.
    A rate above MEAN is split into equal parts, and the copies of all parts add up. A column
    of docs named copy is replaced.
    """
    docs = docs.drop("copy")
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MEAN))
    steps = poisson_steps(F.col("rate") / draws, int(MEAN + 10 * MEAN**0.5 + 10))
    rates = source_rates(docs, weights, exponent, epochs, max_rate).where("rate > 0").select("source", draws.alias("draws"), steps.alias("steps"))

    def drawn(i: Column) -> Column:
        share = (F.xxhash64("row.doc_id", F.lit(seed), i).bitwiseAND(F.lit((1 << 53) - 1)) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.size(F.filter("steps", lambda step: step < share))

    copies = F.aggregate(F.sequence(F.lit(1).cast("long"), "draws"), F.lit(0), lambda so_far, i: so_far + drawn(i))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))  # its columns can't clash with those added here
    return (
        rows.join(broadcast_if_small(rates, BROADCAST_SOURCES), F.col("row.source").eqNullSafe(F.col("source")))
        .withColumn("copies", copies).where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .withColumn("place", F.xxhash64("row.doc_id", "row.text", "copy", F.lit(seed + 1)))
        .repartition("place").sortWithinPartitions("place").select("row.*", "copy")
    )
