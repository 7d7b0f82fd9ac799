"""A stored topic delivered to one running query, one UTC day of arrivals after another."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.sources.files import make_folder, move_folder, rows_per_file
from sitepulse.sources.topics import Topic
from sitepulse.streaming.intake import start_intake

# The query looks for new messages all the time and stops when it is told to.
LISTEN = {"processingTime": "0 seconds"}


def utc_day(timestamp: Column | str) -> Column:
    """Whole days since 1970 in UTC, whatever the time zone of the session."""
    return F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")


def replayed_topic(name: str, path: str) -> Topic:
    """A folder topic whose messages lie in a folder per day."""
    return Topic(name, path=path, options={"recursiveFileLookup": "true"})


def start_for_small_batches(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query with at most one state partition per core.

    Every batch stores the state of every partition, however few rows it
    brings, and a query keeps the number of partitions that it began with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return start()
    finally:
        spark.conf.set(name, before)


def deliver_by_day(messages: DataFrame, topic: Topic,
                   start: Callable[[], StreamingQuery],
                   visits: Topic | None = None) -> Iterator[tuple[int, list[dict]]]:
    """Run the query that ``start`` gives over the messages, one micro-batch per day that holds any.

    The messages are written once, in a folder per day beside the topic, and in
    files small enough for every core to take part in each day.  Each
    folder is then moved into the topic as a whole, and the query has finished
    with it before the next one follows.  Yields each day with the progress
    reports of its batches; a batch without rows, which closes windows, may
    come after a day's own.

    With ``visits``, an intake puts each day's visits there, parsed and without
    copies, and the query reads that folder.  It then need not remember every
    message to recognise copies.
    """
    spark = messages.sparkSession
    staged = f"{topic.path}-staged"
    dated = messages.withColumn("day", utc_day("timestamp"))
    days = dict(sorted(dated.groupBy("day").count().collect()))
    share = rows_per_file(spark, max(days.values(), default=0))
    dated.write.option("maxRecordsPerFile", share).partitionBy("day").parquet(staged)
    make_folder(spark, topic.path)
    queries, done = [], -1
    try:
        if visits is not None:
            queries.append(start_intake(spark, topic, visits, f"{topic.path}-intake", LISTEN))
        query = start_for_small_batches(spark, start)
        queries.append(query)
        query.processAllAvailable()
        for day in days:
            move_folder(spark, f"{staged}/day={day}", f"{topic.path}/day={day}")
            for each in queries:
                each.processAllAvailable()
            steps = [p for p in query.recentProgress if p["batchId"] > done]
            done = max([done, *(p["batchId"] for p in steps)])
            yield day, steps
    finally:
        for each in queries:
            each.stop()
