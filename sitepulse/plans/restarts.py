"""Restart and late-data runs of the streaming jobs over a staged visits topic.

These runs need the visits table delivered over time, so each stages it into
a fresh folder topic in arrival order and drives the library's streaming jobs
over that folder.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.plans.common import CARTS_TOPIC, VISITS_TOPIC, run_dir
from sitepulse.operators.visit_stats import max_id
from sitepulse.plans.streams import ABANDONED_CART_FEED_SQL
from sitepulse.plans.visits import DISTINCT_PARSED_VISITS_SQL
from sitepulse.schemas import SCOREBOARD_DDL, VISIT_STATS_SCHEMA
from sitepulse.sources.files import rows_per_file
from sitepulse.sources.tables import ParquetTable, copy_table, read_table
from sitepulse.sources.topics import Topic
from sitepulse.streaming import jobs, late
from sitepulse.streaming.intake import visits_folder
from sitepulse.streaming.replay import LISTEN, deliver_by_day, replayed_topic, utc_day
from sitepulse.streaming.sinks import Board

# The stop point of the two-run restarts.
RESTART_CUT = datetime(2026, 3, 9, tzinfo=timezone.utc)
# How far a replay's clock moves per day: past a window and its watermark delay.
CLOCK_STEP = timedelta(seconds=10)
# The replay clock's time (in epoch seconds) on the first day of 1970; days may lie before it.
CLOCK_START = 1_800_000_000

# The cart lines of two runs together equal those of one uninterrupted run.
CART_FEED_RESTART_SQL = ABANDONED_CART_FEED_SQL


def _publish(messages: DataFrame, topic: Topic, lo=None, hi=None, file_rows: int = 0) -> None:
    """Append the messages that arrived in [lo, hi) to the folder topic, with at most ``file_rows`` (0: any number) a file."""
    part = messages
    if lo is not None:
        part = part.where(F.col("timestamp") >= F.lit(lo))
    if hi is not None:
        part = part.where(F.col("timestamp") < F.lit(hi))
    part.write.mode("append").option("maxRecordsPerFile", file_rows).parquet(topic.path)


def _two_runs(spark: SparkSession, tables_dir: str, name: str, start) -> str:
    work = run_dir(spark, name)
    topic = Topic(VISITS_TOPIC, path=f"{work}/visits")
    messages = read_table(spark, tables_dir, "visit_messages")
    _publish(messages, topic, hi=RESTART_CUT)
    jobs.await_all([start(topic, work)])
    _publish(messages, topic, lo=RESTART_CUT)
    jobs.await_all([start(topic, work)])
    return work


def cart_feed_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cart feed stopped part way and restarted on its checkpoint."""
    def start(topic, work):
        return jobs.start_cart_feed(spark, topic, Topic(CARTS_TOPIC, path=f"{work}/carts"),
                                    f"{work}/checkpoint")
    work = _two_runs(spark, tables_dir, "cart-feed-restart", start)
    return spark.read.parquet(f"{work}/carts").select("value")


def window_state_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time windows across a restart: open windows survive in the checkpoint."""
    def start(topic, work):
        return jobs.start_event_windows(spark, topic, f"{work}/windows", f"{work}/checkpoint")
    work = _two_runs(spark, tables_dir, "window-restart", start)
    return spark.read.parquet(f"{work}/windows")


def website_visit_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live analytics job over the topic, stopped half way and resumed.

    All four branches run side by side.  The clock has moved on when the second
    half arrives, which closes the stats window of the first; the last window
    stays open, as in any live job.  Returns the rows each branch delivered.
    """
    work = run_dir(spark, "analytics")
    topic = Topic(VISITS_TOPIC, path=f"{work}/visits")
    out = jobs.AnalyticsOutputs(
        log_path=f"{work}/log", carts=Topic(CARTS_TOPIC, path=f"{work}/carts"),
        scoreboard=Board(f"{work}/scoreboard", SCOREBOARD_DDL),
        checkpoints=f"{work}/checkpoints", stats_table=f"{work}/visit_stats")
    ParquetTable(out.stats_table).append(spark.createDataFrame([], VISIT_STATS_SCHEMA).withColumn(
        "duration", F.col("duration").cast("long")))
    messages = read_table(spark, tables_dir, "visit_messages")
    first, last, total = messages.agg(F.min("timestamp"), F.max("timestamp"), F.count("*")).first()
    half = first and first + (last - first) / 2
    clock = datetime.now(timezone.utc).replace(second=0, microsecond=0)
    for number, span in enumerate(({"hi": half}, {"lo": half}) if half else ({},)):
        _publish(messages, topic, **span, file_rows=rows_per_file(spark, total // 2))
        jobs.await_all(jobs.start_website_analytics(spark, topic, out, now=clock + number * CLOCK_STEP))
    delivered = {"log": spark.read.parquet(out.log_path), "carts": spark.read.parquet(out.carts.path),
                 "scores": out.scoreboard.read(spark), "stats": spark.read.parquet(out.stats_table)}
    counts = [rows.agg(F.lit(name).alias("branch"), F.count("*").alias("rows")) for name, rows in delivered.items()]
    return reduce(DataFrame.union, counts)


def _windows_day_by_day(spark: SparkSession, tables_dir: str, work: str) -> Topic:
    """Run event-time windows with late visits over the topic, one day at a time; returns the visits delivered."""
    topic, visits = replayed_topic(VISITS_TOPIC, f"{work}/visits"), visits_folder(VISITS_TOPIC, f"{work}/parsed")
    start = lambda: late.start_windows_with_late_visits(
        spark, visits, f"{work}/windows", f"{work}/checkpoint", trigger=LISTEN)
    for _ in deliver_by_day(read_table(spark, tables_dir, "visit_messages"), topic, start, visits):
        pass
    return visits


def late_visit_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the topic one day at a time and count the visits dropped as late.

    Each day's messages meet the watermark that the days before it left.
    Messages are delivered once each, so a redelivered copy does not count
    again.  Returns one row per UTC day that holds messages: the messages read
    and those whose window the watermark had closed, which its total leaves out.
    """
    work = run_dir(spark, "late-drop")
    visits = _windows_day_by_day(spark, tables_dir, work)
    per_day = lambda rows, name: rows.groupBy(utc_day("timestamp").alias("day")).agg(F.count("*").alias(name))
    found = per_day(visits.read(spark), "input_rows").join(
        per_day(late.late_visits(spark, f"{work}/windows"), "dropped_rows"), "day", "left")
    return found.select(F.timestamp_seconds(F.col("day").cast("long") * 86_400).alias("arrival_day"), "input_rows",
                        F.coalesce("dropped_rows", F.lit(0).cast("long")).alias("dropped_rows")).orderBy("arrival_day")


def late_visit_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose stored summary missed late visits, with the summary corrected by them.

    The topic arrives one day at a time.  Each window's summary is stored when
    the window closes, and each visit that comes later as a row of its own.
    All summaries are then stored again with their late visits added; the ones
    that changed are returned.
    """
    work = run_dir(spark, "late-recovery")
    _windows_day_by_day(spark, tables_dir, work)
    corrected = late.corrected_summaries(late.closed_windows(spark, f"{work}/windows"),
                                         late.late_visits(spark, f"{work}/windows"))
    copy_table(corrected, f"{work}/summaries")
    return spark.read.parquet(f"{work}/summaries").where("late_visits > 0")


def action_stats_stream_job_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live stats branch over the topic replayed one day per micro-batch.

    The replay's clock moves on by ten seconds a day, so each day fills one
    five-second window, which the next day closes; the last one stays open.
    Closed windows are appended to a copy of visit_stats.  Returns the new rows.
    """
    work = run_dir(spark, "action-stats-days")
    topic, visits = replayed_topic(VISITS_TOPIC, f"{work}/visits"), visits_folder(VISITS_TOPIC, f"{work}/parsed")
    table = f"{work}/visit_stats"
    stored = read_table(spark, tables_dir, "visit_stats").select(
        "id", "interval_timestamp", "last_action", F.col("duration").cast("long"))
    copy_table(stored, table)
    after = max_id(stored)
    messages = read_table(spark, tables_dir, "visit_messages")
    # Only differences between days count, so the replay's clock may begin anywhere.
    clock = F.timestamp_seconds(F.lit(CLOCK_START) + utc_day("timestamp") * int(CLOCK_STEP.total_seconds()))
    start = lambda: jobs.start_window_stats(spark, visits, table, f"{work}/checkpoint", trigger=LISTEN, now=clock)
    for _ in deliver_by_day(messages, topic, start, visits):
        pass
    return spark.read.parquet(table).where(F.col("id") > after)


def action_stats_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the live stats branch: actions and total duration per closed window."""
    return (action_stats_stream_job_batches(spark, tables_dir).groupBy("interval_timestamp")
            .agg(F.count("*").alias("actions"), F.sum("duration").alias("duration")))


# Days by arrival; the newest day's window is still open.  The window start
# depends on the clock of the run and is left out.
CLOSED_DAY_TOTALS_SQL = DISTINCT_PARSED_VISITS_SQL + """
, days AS (SELECT DISTINCT "partition", "offset", date_trunc('day', "timestamp" AT TIME ZONE 'UTC') AS day
           FROM visit_messages),
totals AS (SELECT day, lastAction, CAST(sum(duration) AS BIGINT) AS duration
           FROM visits JOIN days USING ("partition", "offset") GROUP BY day, lastAction)
SELECT (SELECT coalesce(max(id), 0) FROM visit_stats)
         + row_number() OVER (ORDER BY day, lastAction NULLS FIRST) AS id, lastAction AS last_action, duration
FROM totals WHERE day < (SELECT max(day) FROM days)
"""

# A day's watermark is the newest event time of all days before it, less five seconds.
LATE_VISIT_RECOVERY_SQL = DISTINCT_PARSED_VISITS_SQL + """
, placed AS (SELECT *, event_ms - (((event_ms % 5000) + 5000) % 5000) AS ws,
                  date_trunc('day', "timestamp" AT TIME ZONE 'UTC') AS day
             FROM timed WHERE event_ms IS NOT NULL),
marks AS (SELECT day, max(max(event_ms)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000
                 AS mark FROM placed GROUP BY day),
judged AS (SELECT *, coalesce(ws + 5000 <= mark, false) AS late FROM placed JOIN marks USING (day)),
totals AS (SELECT ws, lastAction, CAST(sum(duration) FILTER (NOT late) AS BIGINT) AS on_time,
                  count(*) FILTER (late) AS late_visits, CAST(sum(duration) FILTER (late) AS BIGINT) AS late,
                  CAST(sum(duration) AS BIGINT) AS corrected
           FROM judged GROUP BY ws, lastAction)
SELECT epoch_ms(ws) AS window_start, lastAction, on_time, late_visits, late, corrected
FROM totals WHERE late_visits > 0
"""
