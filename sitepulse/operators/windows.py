"""Tumbling-window duration totals per last action.

The same transform serves stored tables and streams: windows are half-open,
epoch-aligned ``[start, start + size)``, and an empty window gives no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.visits import event_time


def with_event_time(visits: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the visit's own time (from visitDate), null when unusable."""
    return visits.withColumn(name, event_time("visitDate"))


def duration_by_window(visits: DataFrame, time_col: str, size: str = "5 seconds",
                       action_col: str = "lastAction") -> DataFrame:
    """(window_start, window_end, lastAction, total) per window and action.

    Rows with a null time fall out; a null action is its own group; total is
    the sum of non-null durations, null when every duration is null.  On a
    stream with a watermark on ``time_col`` this is the append-mode windowed
    aggregate: each window is emitted once, when the watermark passes its end.
    """
    return sum_by_window(assign_window(visits, time_col, size), action_col)


def assign_window(visits: DataFrame, time_col: str, size: str = "5 seconds") -> DataFrame:
    """Add the ``window`` (start, end) holding each row's time; rows without a time drop.

    On a stream the window column carries the watermark of ``time_col``, so
    a stateful step keyed by it (deduplication, aggregation) treats a row as
    late exactly when the watermark has passed the end of its window.
    """
    timed = visits.where(F.col(time_col).isNotNull())
    return timed.withColumn("window", F.window(time_col, size))


def sum_by_window(windowed: DataFrame, action_col: str = "lastAction") -> DataFrame:
    """Sum duration per ``window`` and action of rows that already carry a window."""
    grouped = windowed.groupBy("window", F.col(action_col))
    totals = grouped.agg(F.sum(F.col("duration").cast("long")).alias("total"))
    return totals.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"),
                         F.col(action_col).alias("lastAction"), "total")


def rolling_percentiles(visits: DataFrame, days: int = 7) -> DataFrame:
    """(day, lastAction, visits, p50, p95, p99) of durations over each day and the days before it.

    Expects ``event_time``.  A row stands for a UTC day on which the action has
    a visit with a duration.  Each percentile is the smallest duration that so
    large a share of the visits does not exceed.  Equal durations of a day are
    counted before they are spread over the days that they belong to.
    """
    day = F.floor(F.unix_seconds("event_time") / 86_400).cast("int")
    counts = (visits.where(F.col("event_time").isNotNull() & F.col("duration").isNotNull())
              .groupBy(day.alias("on"), "lastAction", "duration").agg(F.count("*").alias("n")))
    spread = (counts.withColumn("day", F.explode(F.sequence(F.col("on"), F.col("on") + days - 1)))
              .groupBy("day", "lastAction", "duration")
              .agg(F.sum("n").alias("n"), F.max(F.col("on") == F.col("day")).alias("today")))
    group = Window.partitionBy("day", "lastAction")
    ranked = (spread.withColumn("total", F.sum("n").over(group))
              .withColumn("upto", F.sum("n").over(group.orderBy("duration"))))
    at = lambda percent: F.min(F.when(100 * F.col("upto") >= percent * F.col("total"), F.col("duration")))
    return (ranked.groupBy("day", "lastAction")
            .agg(F.max("total").alias("visits"), *[at(p).alias(f"p{p}") for p in (50, 95, 99)], F.max("today").alias("today"))
            .where("today").select(F.date_from_unix_date("day").alias("day"), "lastAction", "visits", "p50", "p95", "p99"))
