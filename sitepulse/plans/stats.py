"""Jobs and reports over the stored summaries (``visit_stats``) and the scoreboard.

Jobs that store rows work on a copy of the table in a fresh folder under the
shared folder, and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.rules import outside_int, too_long
from sitepulse.operators import leaderboard, messages, visit_stats
from sitepulse.operators.ranking import materialize
from sitepulse.plans.common import run_dir, visit_messages
from sitepulse.plans.visits import (ACTION_DURATION_BY_ARRIVAL_WINDOW_SQL, DISTINCT_PARSED_VISITS_SQL,
                                    action_duration_by_arrival_window)
from sitepulse.sources.tables import append_rows, copy_table, read_table

SINCE_ID = 5
STATS_COLUMNS = ["id", "interval_timestamp", "last_action", "duration"]


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_stats")


def visit_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest id, number of summary rows and their total duration."""
    return visit_stats.report(_stats(spark, tables_dir))


def visit_stats_since(spark: SparkSession, tables_dir: str, after_id: int = SINCE_ID) -> DataFrame:
    """Summary rows and total duration added after the high-water id ``after_id``."""
    return visit_stats.totals_since(_stats(spark, tables_dir), after_id)


def visit_stats_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """visit_stats without retried inserts (smallest id of each repeated summary)."""
    return visit_stats.drop_retried_inserts(_stats(spark, tables_dir))


def visit_stats_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored summary row, read in parallel splits of the table."""
    return _stats(spark, tables_dir).select(*STATS_COLUMNS)


def visit_stats_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summaries that were lost, doubled or wrong, by the visits of each arrival window."""
    visited = action_duration_by_arrival_window(spark, tables_dir).select(
        F.col("window_start").alias("interval_timestamp"), F.col("lastAction").alias("last_action"),
        F.col("total").alias("duration"))
    return visit_stats.reconcile(visited, _stats(spark, tables_dir))


def leaderboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored scoreboard ranked from the highest score."""
    snapshot = read_table(spark, tables_dir, "score_snapshot")
    return leaderboard.rank_scores(snapshot, stored=True)


def _new_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = messages.visits(visit_messages(spark, tables_dir),
                             fields=("visitDate", "lastAction", "duration"))
    return visit_stats.window_summaries(parsed)


def visit_stats_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New five-second summaries that break a visit_stats column rule, per rule.

    Violating rows are quarantined in a fresh folder; the list is read back.
    """
    found = visit_stats.summary_violations(_new_summaries(spark, tables_dir))
    quarantine = f"{run_dir(spark, 'visit-stats-violations')}/violations"
    found.write.parquet(quarantine)
    return spark.read.parquet(quarantine).select("interval_timestamp", "last_action", "rule")


def _working_table(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Copy visit_stats (durations widened to long sums) into a fresh table folder."""
    path = f"{run_dir(spark, name)}/visit_stats"
    stored = _stats(spark, tables_dir).select(
        "id", "interval_timestamp", "last_action", F.col("duration").cast("long"))
    copy_table(stored, path)
    return path


def visit_stats_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-second event-time summaries appended to visit_stats under new ids.

    Rows breaking the column rules (action over 45 characters, duration
    outside 32 bits) are reported in a ``violations`` folder instead of being
    stored.  Returns all new rows.
    """
    table = _working_table(spark, tables_dir, "visit-stats-backfill")
    after = visit_stats.max_id(spark.read.parquet(table))
    numbered = materialize(visit_stats.assign_ids(_new_summaries(spark, tables_dir), after))
    quarantine = f"{table}-violations"
    visit_stats.summary_violations(numbered).write.parquet(quarantine)
    broken = too_long(F.col("last_action")) | outside_int(F.col("duration"))
    append_rows(numbered.where(~broken), table)
    stored = spark.read.parquet(table).where(F.col("id") > F.lit(after))
    refused = spark.read.parquet(quarantine).select(*STATS_COLUMNS).distinct()
    return stored.unionByName(refused)


def append_once(spark: SparkSession, table: str, summaries: DataFrame) -> int:
    """Append the summaries not yet stored for their window and action.

    Safe to repeat: a retried delivery finds its rows stored and adds none.
    Returns the number of rows added.
    """
    stored = spark.read.parquet(table)
    fresh = visit_stats.new_summaries(summaries, stored)
    numbered, added = visit_stats.assign_ids_counted(fresh, visit_stats.max_id(stored))
    if added:
        append_rows(numbered.select(*STATS_COLUMNS), table)
    return added


def visit_stats_append_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """visit_stats after the backfill batch is delivered twice (the retry adds nothing)."""
    table = _working_table(spark, tables_dir, "visit-stats-append")
    summaries = materialize(_new_summaries(spark, tables_dir))
    for _ in range(2):
        append_once(spark, table, summaries)
    return spark.read.parquet(table)


# Reference SQL (DuckDB, tables registered as views under their names).
VISIT_STATS_REPORT_SQL = """
SELECT CAST(coalesce(max(id), 0) AS BIGINT) AS latest_id, count(*) AS total_records,
       coalesce(CAST(CAST(sum(duration) AS BIGINT) AS DOUBLE), 0.0) AS total_duration
FROM visit_stats
"""

VISIT_STATS_SINCE_SQL = f"""
SELECT count(*) AS total_records,
       coalesce(CAST(CAST(sum(duration) AS BIGINT) AS DOUBLE), 0.0) AS total_duration
FROM visit_stats WHERE id > {SINCE_ID}
"""

VISIT_STATS_DEDUP_SQL = """
SELECT min(id) AS id, interval_timestamp, last_action, duration FROM visit_stats
GROUP BY interval_timestamp, last_action, duration
"""

VISIT_STATS_READ_SQL = "SELECT id, interval_timestamp, last_action, duration FROM visit_stats"

VISIT_STATS_RECONCILE_SQL = f"""
WITH visited AS (
  SELECT window_start AS at, lastAction AS action, total FROM ({ACTION_DURATION_BY_ARRIVAL_WINDOW_SQL})
), kept AS (
  SELECT interval_timestamp AS at, last_action AS action, CAST(sum(duration) AS BIGINT) AS total
  FROM visit_stats GROUP BY ALL
)
SELECT v.at AS interval_timestamp, v.action AS last_action, 'missing' AS issue, v.total AS expected,
       CAST(NULL AS BIGINT) AS stored
FROM visited v WHERE NOT EXISTS (
  SELECT 1 FROM kept k WHERE k.at IS NOT DISTINCT FROM v.at AND k.action IS NOT DISTINCT FROM v.action)
UNION ALL
SELECT k.at, k.action, 'unexpected', NULL, k.total
FROM kept k WHERE NOT EXISTS (
  SELECT 1 FROM visited v WHERE k.at IS NOT DISTINCT FROM v.at AND k.action IS NOT DISTINCT FROM v.action)
UNION ALL
SELECT v.at, v.action, 'different', v.total, k.total
FROM visited v JOIN kept k ON k.at = v.at AND k.action IS NOT DISTINCT FROM v.action
WHERE v.total IS DISTINCT FROM k.total
"""

LEADERBOARD_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC, country DESC) AS INTEGER) AS position,
       country, score
FROM score_snapshot
"""

_SUMMARIES_SQL = DISTINCT_PARSED_VISITS_SQL + """
, summaries AS (
  SELECT epoch_ms(ws) AS interval_timestamp, lastAction AS last_action,
         CAST(sum(duration) AS BIGINT) AS duration
  FROM (SELECT *, event_ms - (((event_ms % 5000) + 5000) % 5000) AS ws FROM timed
        WHERE event_ms IS NOT NULL)
  GROUP BY ws, lastAction
)
"""

VISIT_STATS_VIOLATIONS_SQL = _SUMMARIES_SQL + """
SELECT interval_timestamp, last_action, 'long_last_action' AS rule FROM summaries
WHERE length(last_action) > 45
UNION ALL
SELECT interval_timestamp, last_action, 'duration_overflow' FROM summaries
WHERE duration NOT BETWEEN -2147483648 AND 2147483647
"""

VISIT_STATS_BACKFILL_SQL = _SUMMARIES_SQL + """
SELECT (SELECT coalesce(max(id), 0) FROM visit_stats)
       + row_number() OVER (ORDER BY interval_timestamp, last_action NULLS FIRST) AS id,
       interval_timestamp, last_action, duration
FROM summaries
"""

VISIT_STATS_APPEND_RETRY_SQL = _SUMMARIES_SQL + """
, fresh AS (
  SELECT * FROM summaries s WHERE NOT EXISTS (
    SELECT 1 FROM visit_stats v WHERE v.interval_timestamp IS NOT DISTINCT FROM s.interval_timestamp
      AND v.last_action IS NOT DISTINCT FROM s.last_action)
)
SELECT id, interval_timestamp, last_action, CAST(duration AS BIGINT) AS duration FROM visit_stats
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM visit_stats)
       + row_number() OVER (ORDER BY interval_timestamp, last_action NULLS FIRST),
       interval_timestamp, last_action, duration
FROM fresh
"""
