"""Model jobs: held-out accuracy on made-up rows with a known answer, job
outputs over the real tables, and a reproducible audit sample."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cellscope.plans import models
from cellscope.plans.jobs import subscriber_profile


def made_up_profiles(n: int, seed: int) -> list[dict]:
    # made-up feature rows for the test; every tenth revenue is missing
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        row = {c: rnd.random() for c in models.FEATURES}
        if i % 10 == 0:
            row["total_revenue"] = None
        rows.append(row)
    return rows


def test_promoter_model_learns_a_clear_signal(spark):
    rows = made_up_profiles(600, 3)
    for i, r in enumerate(rows):
        promoter = i % 2 == 0
        r["drop_count"] = random.Random(i).uniform(0, 1) if promoter else random.Random(i).uniform(3, 6)
        r["label"] = 1.0 if promoter else 0.0
    train, test = spark.createDataFrame(rows).randomSplit([0.7, 0.3], seed=5)
    pred = models.fit_promoter_model(train).transform(test)
    acc = pred.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.95


def test_score_model_recovers_a_linear_score(spark):
    rows = made_up_profiles(800, 4)
    for r in rows:
        r["label"] = 2.0 + 6.0 * r["avg_rsrq"] - 3.0 * r["drop_count"] + 4.0 * r["download_rate"]
    train, test = spark.createDataFrame(rows).randomSplit([0.7, 0.3], seed=6)
    pred = models.fit_score_model(train).transform(test)
    sse, sst = pred.select(
        F.sum((F.col("prediction") - F.col("label")) ** 2),
        F.sum((F.col("label") - F.lit(sum(r["label"] for r in rows) / len(rows))) ** 2)).first()
    assert 1 - sse / sst > 0.95


def test_segment_model_separates_clear_groups(spark):
    rows = [{c: 0.5 for c in models.FEATURES} for _ in range(300)]
    for i, r in enumerate(rows):
        g = i % 3
        r["group"] = g
        r["video_count"] = 100.0 * g + random.Random(i).random()
        r["avg_rsrp"] = -80.0 - 20.0 * g + random.Random(i + 1).random()
    df = spark.createDataFrame(rows)
    out = models.fit_segment_model(df, k=3, seed=1).transform(df)
    # every made-up group lands in one segment, and the segments differ
    per_group = out.groupBy("group").agg(F.count_distinct("segment").alias("n"),
                                         F.first("segment").alias("s")).collect()
    assert all(r.n == 1 for r in per_group)
    assert len({r.s for r in per_group}) == 3


def test_segments_with_a_feature_that_has_no_value(spark):
    df = spark.createDataFrame(made_up_profiles(60, 8)).withColumn("avg_rsrp", F.lit(None).cast("double"))
    assert models.fit_segment_model(df, k=2, seed=1).transform(df).where("segment IN (0, 1)").count() == 60


def test_model_jobs_cover_the_profile(spark, sf01):
    prof = subscriber_profile(spark, sf01)
    n = prof.count()
    scored = models.promoter_classifier(spark, sf01)
    assert scored.count() == n
    assert scored.where("promoter_probability < 0 or promoter_probability > 1").count() == 0
    seg = models.subscriber_segments(spark, sf01)
    assert seg.count() == n and seg.where("segment < 0 or segment >= 5").count() == 0
    pred = models.survey_score_regression(spark, sf01)
    assert pred.count() == scored.where("not surveyed").count()
    assert pred.where("predicted_score < 0 or predicted_score > 10").count() == 0


def test_audit_sample_is_reproducible_and_partition_independent(spark, sf01):
    prof = subscriber_profile(spark, sf01)
    a = models.sample_profile(prof, 0.2).select("msisdn", "imsi").collect()
    b = models.sample_profile(prof.repartition(7), 0.2).select("msisdn", "imsi").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    n = prof.count()
    assert 0.1 * n < len(a) < 0.3 * n
