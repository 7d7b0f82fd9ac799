"""Schemas of the visit feed, the topics and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The visit as the producer encodes it.  Every field is nullable; visitDate
# is epoch milliseconds held as text.
VISIT_SCHEMA = T.StructType([
    T.StructField("visitDate", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("lastAction", T.StringType(), True),
    T.StructField("duration", T.IntegerType(), True),
])

VISIT_FIELDS = [f.name for f in VISIT_SCHEMA.fields]

# A topic message as a stream reader receives it (the Kafka source layout).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Columns that identify one message; copies agree on all of them.
MESSAGE_ID = ["topic", "partition", "offset"]

# A parsed visit with the identity and arrival time of its message.
PARSED_VISIT_SCHEMA = T.StructType(
    [MESSAGE_SCHEMA[name] for name in (*MESSAGE_ID, "timestamp")] + VISIT_SCHEMA.fields)

VISIT_STATS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("interval_timestamp", T.TimestampType(), True),
    T.StructField("last_action", T.StringType(), True),
    T.StructField("duration", T.IntegerType(), True),
])

WAREHOUSE_STOCK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("stock_date", T.TimestampType(), True),
    T.StructField("warehouse_id", T.StringType(), True),
    T.StructField("item_name", T.StringType(), True),
    T.StructField("opening_stock", T.IntegerType(), True),
    T.StructField("receipts", T.IntegerType(), True),
    T.StructField("issues", T.IntegerType(), True),
    T.StructField("unit_value", T.DecimalType(10, 2), True),
])

GLOBAL_STOCK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("stock_date", T.TimestampType(), False),
    T.StructField("item_name", T.StringType(), False),
    T.StructField("total_rec", T.IntegerType(), False),
    T.StructField("opening_stock", T.IntegerType(), False),
    T.StructField("receipts", T.IntegerType(), False),
    T.StructField("issues", T.IntegerType(), False),
    T.StructField("closing_stock", T.IntegerType(), False),
    T.StructField("closing_value", T.DecimalType(10, 2), False),
])

# The scoreboard as a DDL string, for empty snapshots.
SCOREBOARD_DDL = "country string, score double"

SCOREBOARD_SCHEMA = T.StructType([
    T.StructField("country", T.StringType(), False),
    T.StructField("score", T.DoubleType(), False),
])

# Column limits the stored tables enforce.
NAME_MAX_CHARS = 45
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
DECIMAL_10_2_MAX = "99999999.99"
