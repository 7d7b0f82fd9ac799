"""The streaming jobs over the visits topic.

Each job is a query with its own checkpoint, so one failing sink never stalls
the others.  Streaming queries do not share a scan; jobs that run together over
a stored topic read visits that an intake has parsed once.
Streams replayed from stored dumps (folder topics) remove repeated copies of
a message before counting anything; a Kafka stream delivers each offset to a
query once, so it carries no deduplication state.

Triggers: ``{"availableNow": True}`` drains what the topic holds and stops;
``{"processingTime": "5 seconds"}`` runs until stopped.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.functions.visits import (MIN_EVENT_MS, cart_log_line, comma_line, event_millis,
                                        visit_log_line)
from sitepulse.operators import leaderboard, messages, visits, windows
from sitepulse.operators.visit_stats import assign_ids, max_id
from sitepulse.schemas import MESSAGE_ID
from sitepulse.sources.tables import JdbcTable, ParquetTable
from sitepulse.sources.topics import Topic, subscription_point
from sitepulse.streaming.intake import start_intake, visits_folder
from sitepulse.streaming.sinks import Board, board_sink, line_sink, table_append_writer

DRAIN = {"availableNow": True}
# A stream's watermark starts at the epoch, so rows whose window ends at or
# before 1970 would count as late even in the first micro-batch.  Stream
# windows run on an axis moved forward by this whole number of days (year 1
# lands on the epoch); distances, window alignment and watermark delays are
# unchanged, and window bounds are moved back after aggregating.
EVENT_AXIS_SHIFT_MS = -MIN_EVENT_MS
WINDOW_SIZE = "5 seconds"
WATERMARK_DELAY = "5 seconds"


def _start(writer, trigger: dict, name: str | None = None) -> StreamingQuery:
    writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


# --- Transforms (shared by stored tables and streams) ------------------------

def _without_copies(raw: DataFrame) -> DataFrame:
    """Raw messages of a replayed dump with repeated copies removed."""
    return raw.dropDuplicates(MESSAGE_ID)


def visit_stream(spark: SparkSession, topic: Topic,
                 fields: Sequence[str] = ("visitDate", "country", "lastAction", "duration"),
                 keep: Sequence[str] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Parsed, deduplicated visits from a topic stream."""
    raw = topic.read_stream(spark)
    return messages.visit_stream(raw, fields=fields, keep=keep, dedup=topic.has_copies)


def _message_lines(rows: DataFrame) -> DataFrame:
    """Visits as comma lines that keep the identity of the message they came from."""
    return rows.select(comma_line().alias("value"), "partition", "offset", "timestamp")


def with_event_axis(raw: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Parsed visits with ``event_time`` on the stream's own axis, null when unusable."""
    parsed = messages.parse_messages(raw, fields=("visitDate", "lastAction", "duration"), keep=keep)
    return parsed.withColumn("event_time", F.timestamp_millis(event_millis("visitDate") + F.lit(EVENT_AXIS_SHIFT_MS)))


def from_event_axis(time: str) -> Column:
    return F.timestamp_millis(F.unix_millis(time) - F.lit(EVENT_AXIS_SHIFT_MS))


def event_axis_totals(timed: DataFrame, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY,
                      dedup: bool = True) -> DataFrame:
    """Duration per window of ``event_time`` and last action, in append mode once a window closes.

    With ``dedup`` (streams replayed from stored dumps) copies are removed per
    (window, message id), so the deduplication forgets a message and drops a
    late row exactly when the window aggregate does.
    """
    windowed = windows.assign_window(timed.withWatermark("event_time", delay), "event_time", size)
    if dedup:
        windowed = windowed.dropDuplicates(["window", *MESSAGE_ID])
    return windows.sum_by_window(windowed)


def event_window_totals(raw: DataFrame, size: str = WINDOW_SIZE,
                        delay: str = WATERMARK_DELAY, dedup: bool = True) -> DataFrame:
    """Duration per event-time window and last action of raw topic messages.

    The watermark trails the newest event time by ``delay``.
    """
    totals = event_axis_totals(with_event_axis(raw), size, delay, dedup)
    return totals.withColumns({c: from_event_axis(c) for c in ("window_start", "window_end")})


def clock_window_totals(raw: DataFrame, size: str = WINDOW_SIZE,
                        delay: str = WATERMARK_DELAY, dedup: bool = True,
                        now: Column | datetime | None = None) -> DataFrame:
    """Duration per processing-time window and last action, as the live job counts.

    Each row is stamped with its micro-batch's clock time, or with ``now`` when
    stored messages are replayed under a clock of their own: a time, or an
    expression over the message's ``timestamp``.  With ``dedup``
    copies of a message within one window are counted once.
    """
    parsed = messages.parse_messages(raw, fields=("lastAction", "duration"),
                                     keep=("partition", "offset", "timestamp"))
    stamped = parsed.withColumn("processed_at", F.current_timestamp() if now is None else F.lit(now)).drop("timestamp")
    timed = stamped.withWatermark("processed_at", delay)
    windowed = windows.assign_window(timed, "processed_at", size)
    if dedup:
        windowed = windowed.dropDuplicates(["window", *MESSAGE_ID])
    return windows.sum_by_window(windowed)


def as_summaries(totals: DataFrame) -> DataFrame:
    """Window totals in visit_stats column names."""
    return totals.select(F.col("window_start").alias("interval_timestamp"),
                         F.col("lastAction").alias("last_action"),
                         F.col("total").alias("duration"))


# --- Jobs ----------------------------------------------------------------------

def start_cart_feed(spark: SparkSession, source: Topic, carts: Topic, checkpoint: str,
                    trigger: dict = DRAIN) -> StreamingQuery:
    """Publish abandoned carts as unquoted comma lines to the carts topic."""
    lines = _message_lines(visits.abandoned_carts(visit_stream(spark, source)))
    return _start(carts.sink(lines, checkpoint).outputMode("append"), trigger)


def start_long_visit_feed(spark: SparkSession, source: Topic, target: Topic, checkpoint: str,
                          threshold: int, trigger: dict = DRAIN) -> StreamingQuery:
    """Publish visits longer than ``threshold`` as comma lines to their own topic."""
    lines = _message_lines(visits.long_visits(visit_stream(spark, source), threshold))
    return _start(target.sink(lines, checkpoint).outputMode("append"), trigger)


def start_visit_log(spark: SparkSession, source: Topic, path: str | None, checkpoint: str,
                    trigger: dict = DRAIN) -> StreamingQuery:
    """Log every parsed visit as a labelled record line (to the console when ``path`` is None)."""
    lines = visit_stream(spark, source).select(visit_log_line().alias("line"))
    return _start(line_sink(lines, path, checkpoint), trigger)


def start_cart_replay(spark: SparkSession, carts: Topic, path: str | None, checkpoint: str,
                      trigger: dict = DRAIN) -> StreamingQuery:
    """Print every carts-topic message with its record label, from the first message."""
    raw = carts.read_stream(spark, starting="earliest")
    distinct = raw if carts.is_kafka else _without_copies(raw)
    return _start(line_sink(distinct.select(cart_log_line().alias("line")), path, checkpoint),
                  trigger)


def start_scoreboard(spark: SparkSession, source: Topic, board: Board, checkpoint: str,
                     base: DataFrame | None = None, trigger: dict = DRAIN) -> StreamingQuery:
    """Keep per-country duration totals current on ``board``.

    A fresh ``checkpoint`` starts a cleared board, so scores cover this run
    only; a restart on the same checkpoint continues it.  With ``base`` (a
    saved board) each score is the base score plus this run's total.  Scores
    are absolute values, so a retried batch never counts twice.
    """
    scores = leaderboard.country_scores(visit_stream(spark, source, fields=("country", "duration")))
    complete = (lambda rows: rows) if base is None else (
        lambda rows: leaderboard.add_to_snapshot(base.select("country", "score"), rows))
    return _start(board_sink(scores, board, checkpoint, complete), trigger)


def start_window_stats(spark: SparkSession, source: Topic, table: str | ParquetTable | JdbcTable,
                       checkpoint: str, clock: bool = True, trigger: dict = DRAIN,
                       now: Column | datetime | None = None) -> StreamingQuery:
    """Append each closed five-second window's totals per action to visit_stats.

    ``table`` is a Parquet folder or a :class:`JdbcTable`.  ``clock`` stamps
    visits with processing time (or with ``now``), as the live job does; otherwise windows use
    each visit's own time.  A retried batch adds no row for a window and
    action already stored.
    """
    target = ParquetTable(table) if isinstance(table, str) else table
    raw = source.read_stream(spark)
    dedup = source.has_copies
    totals = (clock_window_totals(raw, dedup=dedup, now=now) if clock
              else event_window_totals(raw, dedup=dedup))
    writer = (as_summaries(totals).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(table_append_writer(target, ["interval_timestamp", "last_action"],
                                                assign_ids, max_id)))
    return _start(writer, trigger)


def start_event_windows(spark: SparkSession, source: Topic, path: str, checkpoint: str,
                        trigger: dict = DRAIN, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit each closed event-time window once, to a Parquet folder."""
    raw = source.read_stream(spark, max_files_per_trigger=max_files_per_trigger)
    totals = event_window_totals(raw, dedup=source.has_copies)
    writer = (totals.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def start_window_totals(spark: SparkSession, source: Topic, board: Board,
                        checkpoint: str, trigger: dict = DRAIN) -> StreamingQuery:
    """Keep every event-time window's running total on ``board``, open windows included.

    No window is ever forgotten, so this is for topics that end.
    """
    totals = event_window_totals(source.read_stream(spark), dedup=source.has_copies)
    return _start(board_sink(totals, board, checkpoint), trigger)


def start_stamped_visits(spark: SparkSession, source: Topic, path: str, checkpoint: str,
                         trigger: dict = DRAIN) -> StreamingQuery:
    """Write each visit with the clock time of the micro-batch that handled it."""
    stamped = visit_stream(spark, source).withColumn("processed_at", F.current_timestamp())
    writer = (stamped.drop("timestamp").writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def start_from_latest(spark: SparkSession, source: Topic, path: str, checkpoint: str,
                      since: datetime | None = None, trigger: dict = DRAIN) -> StreamingQuery:
    """Copy the messages arriving from the subscription instant on.

    The instant is stored beside the checkpoint on the first start and reused
    on every restart.
    """
    start_at = subscription_point(spark, checkpoint, since)
    raw = replace(source, since=start_at).read_stream(spark)
    distinct = raw if source.is_kafka else _without_copies(raw)
    writer = (distinct.select("topic", "partition", "offset", "timestamp", "key", "value")
              .writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", f"{checkpoint}/query"))
    return _start(writer, trigger)


def start_foreach(spark: SparkSession, source: Topic, writer_obj, checkpoint: str,
                  trigger: dict = DRAIN) -> StreamingQuery:
    """Hand each micro-batch's visits to a row writer (open / process / close per partition).

    A writer class from this package is shipped by value, so executors need
    not have the package installed.
    """
    module = sys.modules.get(type(writer_obj).__module__)
    if module is not None and module.__name__.startswith("sitepulse."):
        cloudpickle.register_pickle_by_value(module)
    rows = visit_stream(spark, source)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreach(writer_obj)
    return _start(writer, trigger)


@dataclass
class AnalyticsOutputs:
    """Where the four branches of the analytics job deliver."""

    log_path: str | None
    carts: Topic
    scoreboard: Board
    checkpoints: str
    stats_table: str | ParquetTable | JdbcTable | None = None
    windows: Board | None = None


def start_website_analytics(spark: SparkSession, source: Topic, out: AnalyticsOutputs,
                            trigger: dict = DRAIN, clock: bool = True,
                            now: Column | datetime | None = None) -> list[StreamingQuery]:
    """Start the visit log, cart feed, scoreboard and window branches side by side.

    Each branch is its own query with its own checkpoint.  Visits of a stored
    topic are first parsed and freed of copies, once for all branches, by a query
    that runs beside them or, when the topic is drained, before them; every
    branch of a Kafka topic reads the topic itself.  The window branch
    appends closed windows to ``out.stats_table`` (by the clock, or by ``now``)
    or, given ``out.windows``, keeps every window's running total there.
    """
    cp = out.checkpoints.rstrip("/")
    queries = []
    if source.has_copies:
        stored = visits_folder(source.name, f"{cp}/visits")
        queries.append(start_intake(spark, source, stored, f"{cp}/intake", trigger))
        source = stored
        if trigger == DRAIN:
            await_all(queries)
    queries += [
        start_visit_log(spark, source, out.log_path, f"{cp}/log", trigger),
        start_cart_feed(spark, source, out.carts, f"{cp}/carts", trigger),
        start_scoreboard(spark, source, out.scoreboard, f"{cp}/scores", trigger=trigger),
    ]
    if out.windows is not None:
        queries.append(start_window_totals(spark, source, out.windows, f"{cp}/windows", trigger))
    elif out.stats_table is not None:
        queries.append(start_window_stats(spark, source, out.stats_table, f"{cp}/stats",
                                          clock=clock, trigger=trigger, now=now))
    return queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query to stop, however long it takes; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

