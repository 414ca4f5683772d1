"""Structured Streaming versions of the per-number, per-SIM and per-cell jobs.

Sources are folders of Parquet files with the feed's declared schema; files
are taken in arrival order, ``max_files`` per micro-batch.  Every query
keeps its state in Spark's state store under ``checkpoint``, so a stopped
query restarts from its last committed batch without double counting.

* ``traffic_features_stream`` / ``radio_quality_stream``: the batch
  aggregates run as streaming aggregations in update mode; each micro-batch's
  changed rows are appended to a log table partitioned by batch id
  (rewriting a batch replaces its partition, so a retried batch is
  idempotent), and ``current_rows`` reads the latest row per key;
  ``compact_log`` folds the log into a compacted version so reads stay
  proportional to the number of keys, not of batches.
* ``record_dedup_stream``: streaming de-duplication keyed by a SHA-256
  digest of the whole row, so the state holds 32 bytes per distinct row
  instead of the row; output goes to an exactly-once file sink.
* ``cell_volume_windows_stream`` / ``drop_window_stream``: tumbling windows
  with a per-row lateness rule (a row is late when it arrives more than the
  allowed lateness after its window's end).  Event time for the watermark is
  the arrival hour, which only moves forward, so out-of-order record times
  never close a window early.  A window is emitted once, when the arrival
  watermark passes its end plus the allowed lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from cellscope.functions import arrival_hour, release_timestamp, row_digest
from cellscope.functions.dates import epoch_seconds, ntz_from_epoch_seconds
from cellscope.operators.radio import radio_quality
from cellscope.operators.signalling import is_drop
from cellscope.operators.traffic import nonempty, traffic_features
from cellscope.sources.layouts import SCHEMAS

BATCH = "batch_id"
THROUGH = "through_batch"
COMPACTED = "_compacted"


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int = 1) -> DataFrame:
    """A feed folder as an unbounded stream with the feed's declared schema."""
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
            .parquet(folder))


def _append_batches(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))
    return write


def _latest_per_key(rows: DataFrame, schema: StructType, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1") \
        .select(*[f.name for f in schema.fields], BATCH)


def _compacted_versions(spark: SparkSession, path: str, schema: StructType) -> list[int]:
    full = StructType(schema.fields + [StructField(BATCH, LongType()),
                                       StructField(THROUGH, LongType())])
    try:
        rows = spark.read.schema(full).parquet(path + COMPACTED).select(THROUGH).distinct().collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r[0] for r in rows if r[0] is not None)


def _read_current(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    full = StructType(schema.fields + [StructField(BATCH, LongType())])
    log = spark.read.schema(full).parquet(path)
    versions = _compacted_versions(spark, path, schema)
    if versions:
        through = versions[-1]
        base = spark.read.schema(full).parquet(f"{path}{COMPACTED}/{THROUGH}={through}")
        log = base.unionByName(log.where(F.col(BATCH) > through))
    return _latest_per_key(log, schema, keys)


def current_rows(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The latest row per key of a log table written by the update-mode sinks.

    Reads the latest compacted version (see ``compact_log``) and only the
    log batches written after it.
    """
    return _read_current(spark, path, schema, keys).select(*[f.name for f in schema.fields])


def compact_log(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> int | None:
    """Write the latest row per key, through the newest logged batch, as a
    compacted version beside the log; returns that batch id.

    Later reads of ``current_rows`` start from it and skip older batches.
    Versions are added, never rewritten, so a compaction that stops part way
    leaves the previous version in use.
    """
    current = _read_current(spark, path, schema, keys)
    through = current.agg(F.max(BATCH)).first()[0]
    if through is None:
        return None
    (current.withColumn(THROUGH, F.lit(through).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(THROUGH).parquet(path + COMPACTED))
    return through


def _start_update(agg: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = (agg.writeStream.outputMode("update").foreachBatch(_append_batches(output))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def traffic_features_stream(records: DataFrame, output: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Per-number traffic features kept current as HTTP records arrive."""
    return _start_update(traffic_features(records), output, checkpoint, available_now)


def radio_quality_stream(samples: DataFrame, sites: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Per-SIM radio quality kept current as measurement samples arrive (sites static)."""
    return _start_update(radio_quality(samples, sites), output, checkpoint, available_now)


def record_dedup_stream(records: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Each distinct row once, however late its repeat arrives."""
    cols = records.columns
    distinct = records.withColumn("_row", row_digest(cols)).dropDuplicates(["_row"]).select(*cols)
    w = (distinct.writeStream.outputMode("append").format("parquet")
         .option("path", output).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def final_windows(rows: DataFrame, event_time: Column, window_seconds: int, lateness_seconds: int,
                  value: Column, ident: Column, keep: Column | None = None,
                  disorder_hours: int = 24) -> DataFrame:
    """Tumbling windows per cell, each emitted once when final.

    ``rows`` must carry ``eci``, ``ds`` and ``hs``.  Only rows where ``keep``
    holds are counted; a row whose arrival hour is more than
    ``lateness_seconds`` after its window's end, or whose arrival cannot be
    read, is late and not counted.  Per (eci, window): row count, sum of
    ``value`` (NULL when all NULL) and distinct non-NULL ``ident``.

    A window closes when arrival time, less ``disorder_hours``, passes its end
    plus the allowed lateness.  Every row with a readable arrival moves arrival
    time forward, counted or not.  ``disorder_hours`` is how far a row's arrival
    may lie behind the latest one read before it; rows further back find their
    window closed, and ``rows_after_close`` tells how many did.  Over a static
    table the same call returns the windows of all rows, whatever their order,
    from which such windows can be corrected.

    Windows are grouped by the time at which they become final.  Two watermarks hold over
    a stream, one on that time and one on the arrival; Spark goes by the earlier one
    (``spark.sql.streaming.multipleWatermarkPolicy`` must be ``min``, its default), which is
    always that of the arrival.  Rows are first summed per identity, so a cell with a large
    share of all rows is spread over tasks, and then per cell.
    """
    arrival = F.timestamp_seconds(epoch_seconds(arrival_hour("ds", "hs")))
    start = F.floor(epoch_seconds(event_time) / window_seconds) * window_seconds
    open_seconds = window_seconds + lateness_seconds + 1
    disorder = f"{disorder_hours} hours"
    shaped = rows.select(
        "eci", arrival.alias("arrival"), F.greatest(arrival, F.timestamp_seconds(start + open_seconds)).alias("final"),
        value.cast("bigint").alias("value"), ident.alias("ident"), (F.lit(True) if keep is None else keep).alias("keep"))
    # One condition that can't be split: a part without the final time would be applied
    # before the watermark, and rows that aren't counted would no longer move it.
    counted = shaped.withWatermark("final", disorder).where("coalesce(final > arrival AND keep, false)")
    if rows.isStreaming:
        # Adds no rows, only the watermark of the arrival.
        clock = shaped.select("arrival", F.col("arrival").alias("final")).withWatermark("final", disorder)
        counted = counted.unionByName(clock.where("final < arrival"), allowMissingColumns=True)
    per_ident = counted.groupBy("eci", "final", "ident").agg(F.count("*").alias("rows"), F.sum("value").alias("total"))
    return per_ident.groupBy("eci", "final").agg(
        F.sum("rows").alias("rows"), F.sum("total").alias("total"), F.count("ident").alias("ids"),
    ).select("eci", ntz_from_epoch_seconds(epoch_seconds("final") - open_seconds).alias("window_start"),
             "rows", "total", "ids")


def rows_after_close(query: StreamingQuery) -> int:
    """Rows, summed per task and identity, that came after their window was emitted, in the batches
    of which the query still holds the progress."""
    return sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)


def _start_append(df: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = (df.writeStream.outputMode("append").format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def cell_volume_windows_stream(records: DataFrame, output: str, checkpoint: str,
                               window_minutes: int = 15, lateness_hours: int = 2,
                               available_now: bool = True, disorder_hours: int = 24) -> StreamingQuery:
    """Final 15-minute traffic volume per cell: records, downloaded bytes, subscribers."""
    ident = F.when(nonempty("msisdn"), F.col("msisdn"))
    w = final_windows(records, F.col("starttime"), window_minutes * 60, lateness_hours * 3600,
                      F.col("data_dl"), ident, disorder_hours=disorder_hours)
    out = w.select("eci", "window_start", F.col("rows").alias("records"),
                   F.col("total").alias("dl_bytes"), F.col("ids").alias("subscribers"))
    return _start_append(out, output, checkpoint, available_now)


def drop_window_stream(signalling: DataFrame, output: str, checkpoint: str,
                       window_minutes: int = 60, lateness_hours: int = 2,
                       available_now: bool = True, disorder_hours: int = 24) -> StreamingQuery:
    """Final hourly dropped-connection counts per cell, with distinct SIMs."""
    t = release_timestamp("release_time")
    drop = is_drop(require_release_time=False) & t.isNotNull()
    ident = F.when(~F.col("imsi").rlike(r"^\s*$"), F.col("imsi"))
    w = final_windows(signalling, t, window_minutes * 60, lateness_hours * 3600, F.lit(None), ident,
                      keep=drop, disorder_hours=disorder_hours)
    out = w.select("eci", "window_start", F.col("rows").alias("drops"), F.col("ids").alias("sims"))
    return _start_append(out, output, checkpoint, available_now)
