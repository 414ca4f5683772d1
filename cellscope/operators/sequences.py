"""What happened before what: records of one SIM put in order of time.

Both jobs look back at most one hour.  So a SIM's records are cut by the hour
of their time, and each hour also gets what it needs of the hour before.  A
SIM with a large share of all records is thereby spread over as many groups
as it has hours, and each group is a plain sorted window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import code_int, is_present, release_timestamp
from cellscope.functions.dates import utc_wall_clock
from cellscope.operators.lookup import broadcast_if_small
from cellscope.operators.signalling import is_drop

HOUR = 3_600_000_000  # microseconds


def _micros(t: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)


def _start(http: DataFrame) -> Column:
    return _micros(utc_wall_clock("starttime", http.schema["starttime"].dataType))


def drop_app_context(signalling: DataFrame, http: DataFrame) -> DataFrame:
    """Dropped connections by the application type of the SIM's last web record
    at most an hour before.

    ``web_active`` tells whether there is such a record; ``app_type`` is its
    code (of several at the same time the smallest, NULL last).  Drops need a
    SIM and a readable release time.
    """
    drops = signalling.where(is_drop() & is_present("imsi")).select("imsi", _micros(release_timestamp("release_time")).alias("at"))
    drops = drops.where(F.col("at").isNotNull()).groupBy("imsi", "at").agg(F.count(F.lit(1)).alias("drops"))
    hour = F.floor(F.col("at") / HOUR)
    drops = drops.withColumn("hour", hour)
    records = http.select("imsi", _start(http).alias("at"), code_int("app_type").alias("app_type"))
    # a record can be the last one of drops in its own hour and in the next
    records = records.withColumn("hour", F.explode(F.array(hour, hour + 1)))
    wanted = drops.select("imsi", "hour").distinct()
    records = records.join(broadcast_if_small(wanted), ["imsi", "hour"], "left_semi")
    records = records.groupBy("imsi", "hour", "at").agg(F.min("app_type").alias("app_type"))
    both = drops.withColumn("record", F.lit(None).cast("struct<at:bigint,app_type:int>")).unionByName(
        records.select("imsi", "hour", "at", F.lit(None).cast("bigint").alias("drops"), F.struct("at", "app_type").alias("record")))
    in_order = Window.partitionBy("imsi", "hour").orderBy("at", F.col("drops").asc_nulls_first())
    last = F.last("record", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("last", last).where(F.col("drops").isNotNull())
    active = F.coalesce(F.col("last.at") >= F.col("at") - HOUR, F.lit(False))
    found = found.select("imsi", "drops", active.alias("web_active"), F.when(active, F.col("last.app_type")).alias("app_type"))
    return found.groupBy("web_active", "app_type").agg(
        F.sum("drops").alias("drops"), F.count_distinct("imsi").alias("sims"))


def cell_move_flows(http: DataFrame) -> DataFrame:
    """Moves between cells: a SIM's next web record, within an hour, on another cell.

    Records at the same time go by cell id; exact repeats change nothing.
    """
    rows = http.where(is_present("imsi") & is_present("eci")).select("imsi", _start(http).alias("at"), "eci").distinct()
    rows = rows.withColumn("hour", F.floor(F.col("at") / HOUR)).withColumn("own", F.lit(True))
    # each hour begins with the last record of the hour before
    handed = rows.groupBy("imsi", "hour").agg(F.max(F.struct("at", "eci")).alias("last"))
    handed = handed.select("imsi", "last.at", "last.eci", (F.col("hour") + 1).alias("hour"), F.lit(False).alias("own"))
    before = Window.partitionBy("imsi", "hour").orderBy("at", "eci")
    steps = rows.unionByName(handed).select(
        "imsi", "own", "at", F.lag("at").over(before).alias("left_at"), F.lag("eci").over(before).alias("from_eci"), F.col("eci").alias("to_eci"))
    moves = steps.where("own AND from_eci <> to_eci").where(F.col("at") - F.col("left_at") <= HOUR)
    return moves.groupBy("from_eci", "to_eci").agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("imsi").alias("sims"))
