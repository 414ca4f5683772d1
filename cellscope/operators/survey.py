"""Net promoter score from would-you-recommend survey answers.

A respondent is a number with at least one scored answer; its latest
scored answer (by survey time, then the larger response id) is the one
used.  Scores 9-10 are promoters and 0-6 detractors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cellscope.operators.signalling import connection_drops
from cellscope.operators.subscribers import latest_contract, latest_per_key

PROMOTER_MIN = 9
DETRACTOR_MAX = 6


def respondents(survey: DataFrame) -> DataFrame:
    """One row per number with its latest scored answer."""
    scored = survey.where(F.col("score").isNotNull())
    order = [F.col("survey_time").desc(), F.col("response_id").desc()]
    return latest_per_key(scored, ["msisdn"], order).select("msisdn", "score", "survey_time")


def nps_measures() -> list[Column]:
    score = F.col("score")
    n = F.count(F.lit(1))
    pro = F.count_if(score >= PROMOTER_MIN)
    det = F.count_if(score <= DETRACTOR_MAX)
    return [
        n.alias("respondents"),
        pro.alias("promoters"),
        det.alias("detractors"),
        F.round(F.try_divide((pro - det).cast("double"), n) * 100, 2).alias("promoter_score"),
    ]


def promoter_score_by_plan(survey: DataFrame, contracts: DataFrame) -> DataFrame:
    plans = latest_contract(contracts).select("msisdn", "plan_name")
    return respondents(survey).join(plans, "msisdn", "left").groupBy("plan_name").agg(*nps_measures())


def experience_bands() -> dict[str, Column]:
    """Band of each measure of experience; unknown without a value, or without any large download."""
    def banded(measure: str, *limits: tuple[str, float], top: str = "high") -> Column:
        value, band = F.col(measure), F.when(F.col(measure).isNull(), "unknown")
        for name, limit in limits:
            band = band.when(value < limit, name)
        return band.otherwise(top)

    response = (("low", 50), ("medium", 80))
    return {
        "pay_response_pct": banded("pay_response_pct", *response),
        "im_response_pct": banded("im_response_pct", *response),
        "download_rate": F.when(F.col("download_rate") == 0, "unknown").otherwise(banded("download_rate", ("low", 500))),
        "avg_rsrp": banded("avg_rsrp", ("low", -115), ("medium", -105)),
    }


def promoter_score_by_experience(survey: DataFrame, profile: DataFrame) -> DataFrame:
    """Net promoter score by bands of web response, download rate and signal strength.

    Each respondent counts once per measure.  Of a number's SIMs the one with
    the weakest signal counts; the other measures are the same for all of them.
    """
    bands = experience_bands()
    measured = profile.groupBy("msisdn").agg(*[F.min(c).alias(c) for c in bands])
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), b.alias("band")) for m, b in bands.items()]))
    rows = respondents(survey).join(measured, "msisdn", "left").select("score", pairs.alias("m")).select("score", "m.*")
    return rows.groupBy("measure", "band").agg(*nps_measures())


def drop_band(drops: Column) -> Column:
    return F.when(drops == 0, "0").when(drops <= 2, "1-2").otherwise("3+")


def promoter_score_by_drops(survey: DataFrame, signalling: DataFrame, sites: DataFrame) -> DataFrame:
    per_number = connection_drops(signalling, sites).groupBy("msisdn").agg(
        F.sum("drop_count").alias("drops"))
    r = respondents(survey).join(per_number, "msisdn", "left")
    band = drop_band(F.coalesce(F.col("drops"), F.lit(0))).alias("band")
    return r.groupBy(band).agg(*nps_measures())


def promoter_drivers(survey: DataFrame, profile: DataFrame) -> DataFrame:
    """Per numeric profile column: its mean over promoters and detractors, and its
    correlation with the score.

    Each profile row of a respondent is an observation; rows where the column
    is NULL don't count for it.  One aggregate computes all columns, and its
    single row is unrolled, so every column has a row also without data.
    """
    columns = [f.name for f in profile.schema.fields if isinstance(f.dataType, NumericType)]
    seen = profile.join(respondents(survey).select("msisdn", F.col("score").cast("double").alias("_score")), "msisdn")
    score = F.col("_score")
    measures = []
    for i, name in enumerate(columns):
        x = F.col(name).cast("double")
        own = F.when(x.isNotNull(), score)
        varied = (F.min(x) < F.max(x)) & (F.min(own) < F.max(own))
        measures.append(F.struct(
            F.lit(name).alias("feature"), F.count(x).alias("observations"),
            F.avg(F.when(score >= PROMOTER_MIN, x)).alias("promoter_mean"),
            F.avg(F.when(score <= DETRACTOR_MAX, x)).alias("detractor_mean"),
            F.when(varied, F.round(F.try_divide(F.covar_pop(x, score), F.stddev_pop(x) * F.stddev_pop(own)), 6)).alias("correlation")).alias(f"_{i}"))
    return seen.agg(*measures).select(F.inline(F.array(*[f"_{i}" for i in range(len(columns))])))
