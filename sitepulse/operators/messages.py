"""Topic messages: redelivery removal and visit parsing.

A topic dump can hold the same message more than once (same topic, partition
and offset).  Producer retries carry the same key and value at a new offset;
they are different messages and are all kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions.visits import decode_payload, parse_objects, single_object
from sitepulse.schemas import MESSAGE_ID, VISIT_SCHEMA

# Tasks that remove copies, for each part in which a table of compressed payloads is read.
TASKS_PER_SPLIT = 8


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a message are identical in every column, so removing equal
    rows keeps exactly one per message id.  Equal-row removal runs as a hash
    aggregate with map-side combining; keeping one row per id with other
    columns attached would need a sort-based aggregate.
    """
    return messages.distinct()


def distinct_whole_messages(messages: DataFrame) -> DataFrame:
    """:func:`distinct_messages` for rows that carry their payloads.

    Removing copies holds a task's rows in memory.  The number of tasks grows
    with the table, and rows are dealt out before copies are looked for, so a
    task's share stays the same.
    """
    least = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, TASKS_PER_SPLIT * messages.rdd.getNumPartitions())
    return distinct_messages(messages.repartition(tasks, *MESSAGE_ID))


def _visit_schema(fields: Sequence[str]) -> T.StructType:
    wanted = set(fields)
    return T.StructType([f for f in VISIT_SCHEMA.fields if f.name in wanted])


def parse_messages(messages: DataFrame, fields: Sequence[str] = tuple(VISIT_SCHEMA.fieldNames()),
                   keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Parse each message's payload into flat visit fields (no deduplication).

    Only ``fields`` are parsed, so the JSON reader skips the rest of each
    payload (long referrers included).  The fields come out of a generator
    (``inline`` of the one parsed struct): Catalyst keeps filters on them
    above it, so each payload is parsed once instead of once in a pushed-down
    filter and again in the projection.  A payload that is not exactly one
    JSON object gives nulls.  Visits that are parsed already keep their fields.
    """
    ids = [c for c in MESSAGE_ID if c not in keep]
    if "value" not in messages.columns:
        return messages.select(*ids, *keep, *_visit_schema(fields).names)
    parsed = parse_objects(decode_payload("value"), _visit_schema(fields))
    once = messages.select(*ids, *keep, F.inline(F.array(F.struct(parsed.alias("_objects")))))
    return once.select(*ids, *keep, F.inline(F.array(single_object("_objects"))))


def visits(messages: DataFrame, fields: Sequence[str] = tuple(VISIT_SCHEMA.fieldNames()),
           keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One parsed visit per distinct message.

    Copies parse identically, so deduplicating the parsed rows equals
    deduplicating the messages.  Parsing runs before the deduplicating
    shuffle, which then carries the few parsed fields, not whole payloads.
    """
    parsed = parse_messages(messages, fields, keep)
    return distinct_messages(parsed).drop(*[c for c in MESSAGE_ID if c not in keep])


def visit_stream(messages: DataFrame, fields: Sequence[str] = tuple(VISIT_SCHEMA.fieldNames()),
                 keep: Sequence[str] = ("partition", "offset", "timestamp"),
                 dedup: bool = True) -> DataFrame:
    """Streaming form of :func:`visits`.

    With ``dedup`` (streams replayed from stored dumps, which can repeat a
    message) copies are removed by message id.  A stored dump ends, so its ids
    stay in the stream's state and a message that lags behind others is never
    taken for late.  A Kafka stream never hands a query the same offset twice
    and needs no such state.  Parsing comes first, so payloads are not shuffled.
    """
    keep = list(dict.fromkeys([*keep, "timestamp"]))
    parsed = parse_messages(messages, fields, keep)
    if dedup:
        parsed = parsed.dropDuplicates(MESSAGE_ID)
    return parsed.drop(*[c for c in MESSAGE_ID if c not in keep])


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Per topic and partition: its offsets, messages lost or delivered again, and the longest silence.

    Gaps between messages are taken within hours and then between them, so a
    partition's messages are never sorted in one task.  A partition of one
    message has no silence.
    """
    place = ["topic", "partition"]
    once = messages.groupBy(*place, "offset").agg(
        F.count("*").alias("rows"), F.unix_micros(F.min("timestamp")).alias("at"))
    hourly = once.withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    pause = F.col("at") - F.lag("at").over(Window.partitionBy(*place, "hour").orderBy("at"))
    hours = hourly.withColumn("pause", pause).groupBy(*place, "hour").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high"), F.count("*").alias("messages"),
        F.sum("rows").alias("rows"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("pause").alias("pause"))
    between = F.col("first") - F.lag("last").over(Window.partitionBy(*place).orderBy("hour"))
    return (hours.withColumn("between", between).groupBy(*place)
            .agg(F.min("low").alias("first_offset"), F.max("high").alias("last_offset"), F.sum("messages").alias("messages"),
                 F.sum("rows").alias("rows"), F.max(F.greatest("pause", "between")).alias("longest"))
            .select(*place, "first_offset", "last_offset", "messages",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
                    (F.col("rows") - F.col("messages")).alias("copies"),
                    F.floor(F.col("longest") / 1000).alias("longest_silence_ms")))
