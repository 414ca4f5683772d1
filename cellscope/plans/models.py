"""Models over the subscriber profile, trained and applied with Spark MLlib.

The profile's numeric and flag columns are the features: missing values are
imputed with column medians and features are standardised.  The feature
table is written to the shared folder and read back before fitting, so the
iterative fits scan stored rows instead of recomputing the profile's joins
on every pass, and a lost executor recomputes from storage.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators.survey import PROMOTER_MIN, respondents
from cellscope.plans.jobs import _profile
from cellscope.plans.workspace import work_path
from cellscope.sources.readers import read_table, table_path

FEATURES = (
    "age", "no_contract", "bundled_plan", "home_plan", "spend_tier", "total_revenue",
    "download_rate", "slow_download_pct",
    "pay_response_pct", "pay_display_pct", "pay_response_latency", "pay_display_latency",
    "im_response_pct", "im_display_pct", "im_response_latency", "im_display_latency",
    "pay_tcp_pct", "pay_tcp_latency", "im_tcp_pct", "im_tcp_latency",
    "shopping_count", "news_count", "games_count", "video_count", "social_count", "other_count",
    "drop_count", "rsrp_good_pct", "rsrp_fair_pct", "rsrp_poor_pct", "avg_rsrp", "avg_rsrq",
    "indoor_pct",
)


def feature_table(profile: DataFrame) -> DataFrame:
    """(msisdn, imsi) and every feature as a double."""
    return profile.select("msisdn", "imsi",
                          *[F.col(c).cast("double").alias(c) for c in FEATURES])


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _prep() -> list:
    imputed = [f"{c}_i" for c in FEATURES]
    return [
        Imputer(inputCols=list(FEATURES), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
    ]


def _fillable(train: DataFrame) -> DataFrame:
    """Training rows in which a feature without any value is 0, since it has no median."""
    counts = train.agg(*[F.count(c).alias(c) for c in FEATURES]).first()
    return train.withColumns({c: F.lit(0.0) for c in FEATURES if not counts[c]})


def _with_labels(features: DataFrame, survey: DataFrame) -> DataFrame:
    r = respondents(survey).select("msisdn", F.col("score").alias("survey_score"))
    return features.join(r, "msisdn", "left")


def fit_promoter_model(train: DataFrame) -> PipelineModel:
    """Logistic regression of ``label`` (1.0 = promoter) on the features."""
    return Pipeline(stages=_prep() + [
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    ]).fit(_fillable(train))


def fit_score_model(train: DataFrame) -> PipelineModel:
    """Linear regression of ``label`` (the 0-10 score) on the features."""
    return Pipeline(stages=_prep() + [
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, maxIter=50)
    ]).fit(_fillable(train))


def fit_segment_model(features: DataFrame, k: int = 5, seed: int = 7) -> PipelineModel:
    """k-means on the standardised features; predictions in column ``segment``."""
    return Pipeline(stages=_prep() + [
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=30)
    ]).fit(_fillable(features))


def _stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table, written to a folder of its own for this call, so a
    later run never replaces files that an earlier result still reads."""
    run = uuid.uuid4().hex[:12]
    return stored(spark, feature_table(_profile(spark, root)),
                  work_path(spark, root, "models", f"features-{run}"))


def promoter_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression of 'is a promoter' on profile features, trained on
    surveyed subscribers; every profile row gets a promoter probability."""
    survey = read_table(spark, table_path(root, "survey_responses"), "survey_responses")
    data = _with_labels(_stored_features(spark, root), survey).withColumn(
        "label", (F.col("survey_score") >= PROMOTER_MIN).cast("double"))
    model = fit_promoter_model(data.where(F.col("survey_score").isNotNull()))
    return model.transform(data).select(
        "msisdn", "imsi",
        vector_to_array("probability")[1].alias("promoter_probability"),
        F.col("survey_score").isNotNull().alias("surveyed"),
        F.col("label").cast("boolean").alias("promoter"),
    )


def survey_score_regression(spark: SparkSession, root: str) -> DataFrame:
    """Linear regression of the 0-10 score on profile features; predictions,
    clipped to 0-10, for profiled subscribers never surveyed."""
    survey = read_table(spark, table_path(root, "survey_responses"), "survey_responses")
    data = _with_labels(_stored_features(spark, root), survey) \
        .withColumn("label", F.col("survey_score").cast("double"))
    model = fit_score_model(data.where(F.col("label").isNotNull()))
    pred = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(10.0))
    never_surveyed = data.join(survey.select("msisdn").distinct(), "msisdn", "left_anti")
    return model.transform(never_surveyed).select("msisdn", "imsi", pred.alias("predicted_score"))


def subscriber_segments(spark: SparkSession, root: str, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means segments of the standardised profile features."""
    feats = _stored_features(spark, root)
    model = fit_segment_model(feats, k, seed)
    return model.transform(feats).select("msisdn", "imsi", F.col("segment").cast("int"))


def sample_profile(profile: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """A reproducible sample: a row is kept when the hash of its key and the
    seed falls below ``fraction``, so the same rows are drawn whatever the
    partitioning or order of the profile."""
    h = F.pmod(F.xxhash64(F.col("msisdn"), F.col("imsi"), F.lit(seed)), F.lit(1_000_000))
    return profile.where(h < F.lit(int(fraction * 1_000_000)))


def profile_sample_audit(spark: SparkSession, root: str) -> DataFrame:
    return sample_profile(_profile(spark, root), fraction=0.05)
