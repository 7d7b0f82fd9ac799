"""Follow-up reports on the topics: producer retries, carts as a table, and relayed payloads with added text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions.visits import decode_payload, text_after_object
from sitepulse.operators.messages import delivery_audit, distinct_messages, visits
from sitepulse.operators.windows import rolling_percentiles, with_event_time
from sitepulse.plans.common import run_dir
from sitepulse.plans.visits import DISTINCT_PARSED_VISITS_SQL
from sitepulse.schemas import MESSAGE_ID
from sitepulse.sources.tables import read_table

RETRY_GAP_SECONDS = 30
SPAN_SECONDS = 600
# visitDate, country (commas included), lastAction, and a duration in plain decimal.
CART_LINE = r"(?s)\A([^,]*),(.*),([^,]*),(null|0|-?[1-9][0-9]*)\z"


def visit_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits that the producer sent again within 30 seconds, with the message they repeat.

    Every total over the topic counts such a visit twice.  Messages are
    compared by a digest of their key and value, so no payload is shuffled, and
    within spans of time, so a message that comes all day is not sorted in one
    task.  The last messages of a span also join the next one, where a retry may
    follow them.  Copies of a message sort next to each other and count once.
    """
    messages = read_table(spark, tables_dir, "visit_messages").where(F.octet_length("value") > 0)
    digest = lambda column: F.unhex(F.sha2(column, 256))
    # Half of a SHA-256 digest; a null key adds nothing, and any other adds 32 bytes.
    content = F.substring(digest(F.concat(F.coalesce(digest("key"), F.lit(b"")), digest("value"))), 1, 16)
    second = F.unix_seconds("timestamp")
    near_end = F.pmod(second, F.lit(SPAN_SECONDS)) >= SPAN_SECONDS - RETRY_GAP_SECONDS
    later = F.when(near_end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    sent = (messages.select(*MESSAGE_ID, "timestamp", content.alias("content"), F.explode(later).alias("later"))
            .withColumn("span", F.floor(second / SPAN_SECONDS) + F.col("later")))
    alike = Window.partitionBy("content", "span").orderBy("timestamp", "partition", "offset", "topic")
    before = F.lag(F.struct(*MESSAGE_ID, "timestamp")).over(alike)
    gap = F.unix_micros("timestamp") - F.unix_micros("before.timestamp")
    copy = F.struct(*MESSAGE_ID) == F.struct(*[f"before.{name}" for name in MESSAGE_ID])
    return (sent.withColumn("before", before)
            .where((F.col("later") == 0) & (gap <= RETRY_GAP_SECONDS * 1_000_000) & ~copy)
            .select("partition", "offset", F.col("before.partition").alias("previous_partition"),
                    F.col("before.offset").alias("previous_offset")))


def cart_topic_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carts topic loaded into a table of visit fields; lines that do not fit are set aside.

    Both tables are stored: ``carts``, which is returned, and ``quarantine``
    with the refused messages' partition, offset and line.
    """
    work = run_dir(spark, "cart-load")
    messages = read_table(spark, tables_dir, "cart_messages")
    lines = distinct_messages(messages.select(
        "topic", "partition", "offset", decode_payload("value").alias("line"))).drop("topic")
    part = lambda group: F.regexp_extract("line", CART_LINE, group)
    text = lambda group: F.when(part(group) != "null", part(group))
    duration = part(4).try_cast("int")
    fits = F.coalesce(F.col("line").rlike(CART_LINE) & ((part(4) == "null") | duration.isNotNull()), F.lit(False))
    (lines.where(fits).select("partition", "offset", text(1).alias("visitDate"), text(2).alias("country"),
                              text(3).alias("lastAction"), duration.alias("duration"))
     .write.parquet(f"{work}/carts"))
    lines.where(~fits).write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/carts")


def visit_payload_trailing_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relayed visits whose payload goes on after its JSON object, with the text that follows.

    Such a payload must not be read as its first object alone, so the whole
    messages are quarantined; the report is read back from there.
    """
    messages = read_table(spark, tables_dir, "relay_messages").where(F.octet_length("value") > 0)
    # The generator keeps the filter above the parse, which then runs once per payload.
    trailing = F.inline(F.array(F.struct(text_after_object("value").alias("trailing"))))
    found = distinct_messages(messages.select("*", trailing).where(F.col("trailing").isNotNull()))
    quarantine = f"{run_dir(spark, 'relay-quarantine')}/messages"
    found.write.parquet(quarantine)
    return spark.read.parquet(quarantine).select("partition", "offset", "trailing")


def topic_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the topics delivered: messages lost, messages delivered again, and the longest silence."""
    topics = [read_table(spark, tables_dir, name).select("topic", "partition", "offset", "timestamp")
              for name in ("visit_messages", "cart_messages", "relay_messages")]
    return delivery_audit(reduce(DataFrame.union, topics))


def visit_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and extreme visit lengths per last action over rolling weeks."""
    found = visits(read_table(spark, tables_dir, "visit_messages"), fields=("visitDate", "lastAction", "duration"))
    return rolling_percentiles(with_event_time(found))


TOPIC_DELIVERY_AUDIT_SQL = """
WITH sent AS (SELECT topic, "partition", "offset", "timestamp" FROM visit_messages
              UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM cart_messages
              UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM relay_messages),
once AS (SELECT topic, "partition", "offset", count(*) AS n, epoch_us(min("timestamp")) AS sent_at FROM sent GROUP BY ALL),
paused AS (SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY topic, "partition" ORDER BY sent_at) AS pause FROM once)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       max(pause) // 1000 AS longest_silence_ms
FROM paused GROUP BY topic, "partition"
"""

VISIT_DURATION_PERCENTILES_SQL = DISTINCT_PARSED_VISITS_SQL + """
, dated AS (SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, lastAction, duration FROM timed
            WHERE event_ms IS NOT NULL AND duration IS NOT NULL)
SELECT d.day, d.lastAction, count(*) AS visits, quantile_disc(v.duration, 0.50) AS p50,
       quantile_disc(v.duration, 0.95) AS p95, quantile_disc(v.duration, 0.99) AS p99
FROM (SELECT DISTINCT day, lastAction FROM dated) d
JOIN dated v ON v.lastAction IS NOT DISTINCT FROM d.lastAction AND v.day BETWEEN d.day - 6 AND d.day
GROUP BY d.day, d.lastAction
"""

VISIT_RETRIES_SQL = """
SELECT "partition", "offset", p AS previous_partition, o AS previous_offset
FROM (SELECT *, lag("partition") OVER alike AS p, lag("offset") OVER alike AS o, lag("timestamp") OVER alike AS t
      FROM (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM visit_messages
            WHERE octet_length(value) > 0)
      WINDOW alike AS (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset"))
WHERE "timestamp" - t <= INTERVAL 30 SECOND
"""

CART_TOPIC_LOAD_SQL = r"""
WITH lines AS (SELECT DISTINCT "partition", "offset", decode(value) AS line FROM cart_messages),
parts AS (SELECT "partition", "offset", string_split(line, ',') AS f, line FROM lines),
fields AS (SELECT "partition", "offset", f[1] AS d, array_to_string(f[2:len(f) - 2], ',') AS c,
                  f[len(f) - 1] AS a, f[len(f)] AS n FROM parts WHERE len(f) >= 4)
SELECT "partition", "offset", nullif(d, 'null') AS visitDate, nullif(c, 'null') AS country,
       nullif(a, 'null') AS lastAction, TRY_CAST(n AS INTEGER) AS duration
FROM fields WHERE n = 'null' OR CAST(TRY_CAST(n AS INTEGER) AS VARCHAR) = n
"""
