"""Run the website analytics job live: ``python -m sitepulse.live ...``.

Starts the visit log, cart feed, country scoreboard and window stats side by
side on a processing-time trigger, reading the visits topic from Kafka
(``--servers``) or from a folder of Parquet messages (``--topic-path``), and
runs until one of them stops or fails.  Every output and checkpoint lives
under ``--out`` (shared storage on a cluster); restarting with the same
``--out`` resumes every branch where it stopped.  ``--report`` prints the
current leaderboard and stats totals of a live job's ``--out`` and exits.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from sitepulse.operators import leaderboard, visit_stats
from sitepulse.schemas import SCOREBOARD_DDL, VISIT_STATS_SCHEMA
from sitepulse.session import build_session
from sitepulse.sources.tables import JdbcTable, ParquetTable
from sitepulse.sources.topics import Topic
from sitepulse.streaming import jobs
from sitepulse.streaming.sinks import Board

def scoreboard(out: str) -> Board:
    """The live job's scoreboard store under ``out``."""
    return Board(f"{out.rstrip('/')}/scoreboard", SCOREBOARD_DDL)


def live_leaderboard(spark: SparkSession, out: str) -> DataFrame:
    """The live scoreboard ranked from the highest score, numbered from 1."""
    return leaderboard.rank_scores(scoreboard(out).read(spark), stored=True)


def stats_table(out: str, url: str | None = None) -> ParquetTable | JdbcTable:
    """The live job's visit_stats: a table of the database at ``url``, or a folder under ``out``."""
    return JdbcTable(url, "visit_stats") if url else ParquetTable(f"{out.rstrip('/')}/visit_stats")


def live_stats_report(spark: SparkSession, out: str, url: str | None = None) -> DataFrame:
    """Latest id, summary rows and total duration of the live job's visit_stats."""
    stats = stats_table(out, url).read(spark)
    return visit_stats.report(spark.createDataFrame([], VISIT_STATS_SCHEMA) if stats is None else stats)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sitepulse.live", description=__doc__.splitlines()[0])
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--topic-path", help="folder holding the visits topic as Parquet messages")
    parser.add_argument("--visits-topic", default="site.visits")
    parser.add_argument("--carts-topic", default="site.carts.abandoned")
    parser.add_argument("--out", required=True, help="folder for outputs and checkpoints")
    parser.add_argument("--every", default="5 seconds", help="micro-batch interval")
    parser.add_argument("--log-to-console", action="store_true",
                        help="print visit records instead of storing them")
    parser.add_argument("--report", action="store_true",
                        help="print the current leaderboard and stats totals of --out, then exit")
    parser.add_argument("--start-at", choices=("latest", "earliest"), default="latest",
                        help="where a first start begins in a Kafka topic (a restart continues)")
    parser.add_argument("--stats-url", help="JDBC URL of the database that holds visit_stats "
                                            "(default: a Parquet folder under --out)")
    args = parser.parse_args(argv)
    out = args.out.rstrip("/")
    if args.report:
        spark = build_session(app_name="sitepulse-live-report")
        for row in live_leaderboard(spark, out).orderBy("position").toLocalIterator():
            print(row["position"], row["country"], row["score"], sep="\t")
        live_stats_report(spark, out, args.stats_url).show(truncate=False)
        return
    if not args.servers and not args.topic_path:
        parser.error("give --servers or --topic-path")

    spark = build_session(app_name="sitepulse-live")
    source = Topic(args.visits_topic, servers=args.servers, path=args.topic_path,
                   options={"startingOffsets": args.start_at} if args.servers else {})
    carts = (Topic(args.carts_topic, servers=args.servers) if args.servers
             else Topic(args.carts_topic, path=f"{out}/carts"))
    outputs = jobs.AnalyticsOutputs(
        log_path=None if args.log_to_console else f"{out}/visit_log",
        carts=carts,
        scoreboard=scoreboard(out),
        checkpoints=f"{out}/checkpoints",
        stats_table=stats_table(out, args.stats_url))
    queries = jobs.start_website_analytics(spark, source, outputs,
                                           trigger={"processingTime": args.every})
    spark.streams.awaitAnyTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


if __name__ == "__main__":
    main()
