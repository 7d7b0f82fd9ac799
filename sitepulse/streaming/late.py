"""Event-time windows that lose no late visit.

A windowed stream drops visits whose window has closed.  Here one query brings
both the windows that close and the visits that came too late for theirs, and
:func:`corrected_summaries` puts them together.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.operators import windows
from sitepulse.sources.files import finished_folders
from sitepulse.sources.topics import Topic
from sitepulse.streaming import jobs

# Closed windows have no partition, offset or time of arrival; their duration is the window's total.
ROWS_DDL = ("window_start timestamp, lastAction string, duration long, closed boolean, "
            "partition int, offset long, timestamp timestamp")


def _closing_time(spark: SparkSession, checkpoint: str, batch: int) -> int | None:
    """The watermark, in epoch milliseconds, by which the batch before this one closed windows.

    Spark records it with every batch's offsets, and drops rows of closed
    windows by it.  The first batch has none before it.
    """
    if batch == 0:
        return None
    lines = spark.read.text(f"{checkpoint}/offsets/{batch - 1}")
    closed = F.get_json_object("value", "$.batchWatermarkMs").cast("long")
    return lines.where(F.col("value").startswith("{")).agg(F.max(closed)).first()[0]


def start_windows_with_late_visits(spark: SparkSession, source: Topic, path: str, checkpoint: str,
                                   trigger: dict = jobs.DRAIN) -> StreamingQuery:
    """Store each event-time window's total once, when it closes, and every visit that came later.

    State is bounded by the watermark: a closed window is forgotten.  A late
    visit is stored as a row with its partition, offset and time of arrival.  Copies of a
    message have to arrive in one micro-batch, as they do from a dump that is
    replayed in order of arrival.
    """
    raw = source.read_stream(spark)
    timed = jobs.with_event_axis(raw, keep=("partition", "offset", "timestamp"))
    late = windows.assign_window(timed, "event_time", jobs.WINDOW_SIZE).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "lastAction",
        F.col("duration").cast("long"), F.lit(False).alias("closed"), "partition", "offset", "timestamp")
    closed = jobs.event_axis_totals(timed, dedup=source.has_copies).select(
        "window_start", "window_end", "lastAction", F.col("total").alias("duration"), F.lit(True).alias("closed"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"))

    def store(rows: DataFrame, batch: int) -> None:
        passed = _closing_time(rows.sparkSession, checkpoint, batch)
        too_late = F.lit(False) if passed is None else F.unix_millis("window_end") <= passed
        kept = rows.where(F.col("closed") | too_late).drop("window_end")
        (kept.withColumn("window_start", jobs.from_event_axis("window_start"))
         .write.parquet(f"{path}/batch={batch:012d}/written={time.time_ns():020d}"))

    writer = (closed.union(late).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(store))
    return jobs._start(writer, trigger)


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """All batches' rows; of a batch that was retried, its last finished write."""
    newest = {folder.rsplit("/", 1)[0]: folder for folder in finished_folders(spark, f"{path}/batch=*/written=*")}
    if not newest:
        return spark.createDataFrame([], ROWS_DDL)
    return spark.read.schema(ROWS_DDL).parquet(*newest.values())


def late_visits(spark: SparkSession, path: str) -> DataFrame:
    """(partition, offset, timestamp, window_start, lastAction, duration) of each visit that came too late."""
    late = _stored_rows(spark, path).where("NOT closed")
    return late.select("partition", "offset", "timestamp", "window_start", "lastAction", "duration").distinct()


def closed_windows(spark: SparkSession, path: str) -> DataFrame:
    """(window_start, lastAction, total) of each window and action, as it was when the window closed."""
    return _stored_rows(spark, path).where("closed").select(
        "window_start", "lastAction", F.col("duration").alias("total"))


def corrected_summaries(closed: DataFrame, late: DataFrame) -> DataFrame:
    """(window_start, lastAction, on_time, late_visits, late, corrected) per window and action.

    ``corrected`` adds the late visits' durations to the total that was stored;
    each sum is null where no visit had a duration.
    """
    added = late.groupBy("window_start", "lastAction").agg(
        F.count("*").alias("late_visits"), F.sum("duration").alias("late"))
    same = (closed["window_start"] == added["window_start"]) & closed["lastAction"].eqNullSafe(added["lastAction"])
    zero = F.lit(0).cast("long")
    both = F.coalesce("total", zero) + F.coalesce("late", zero)
    corrected = F.when(F.col("total").isNotNull() | F.col("late").isNotNull(), both)
    first = lambda name: F.when(closed["window_start"].isNull(), added[name]).otherwise(closed[name]).alias(name)
    return closed.join(added, same, "full_outer").select(
        first("window_start"), first("lastAction"), F.col("total").alias("on_time"),
        F.coalesce("late_visits", zero).alias("late_visits"), "late", corrected.alias("corrected"))
