"""Message topics: Kafka through Spark's connector, or a folder of Parquet files.

Both forms give the Kafka source layout (key, value, topic, partition,
offset, timestamp, timestampType).  A folder topic is read with Spark's file
stream source, which records every file it has taken in the checkpoint, so a
restarted query neither skips nor repeats a file.  A Kafka topic needs the
``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sitepulse.schemas import MESSAGE_SCHEMA

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass
class Topic:
    """Where a topic lives: Kafka servers, or a folder (optionally one file name in it).

    With ``since``, a stream of it starts at the first message that arrived then.
    ``once`` says that the folder holds no copies of a message.
    """

    name: str
    servers: str | None = None
    path: str | None = None
    file_name: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    since: datetime | None = None
    schema: StructType = field(default_factory=lambda: MESSAGE_SCHEMA)
    once: bool = False

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None

    @property
    def has_copies(self) -> bool:
        """Whether a stream of the topic can bring a message more than once."""
        return not (self.is_kafka or self.once)

    def _kafka(self, reader):
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.servers)
        return reader.option("subscribe", self.name).options(**self.options)

    def _files(self, reader):
        reader = reader.schema(self.schema).options(**self.options)
        return reader.format("parquet")

    @property
    def _location(self) -> str:
        """What the file reader loads: the folder, or one table in it.

        A pattern that matches only the table's own name works for a single
        file and for a folder of part files, in streams too.
        """
        if not self.file_name:
            return self.path
        return f"{self.path.rstrip('/')}/{self.file_name[:-1]}[{self.file_name[-1]}]"

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole topic as a table."""
        if self.is_kafka:
            return self._kafka(spark.read).option("startingOffsets", "earliest").load()
        return self._files(spark.read).load(self._location)

    def read_stream(self, spark: SparkSession, starting: str = "earliest",
                    max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream from its first message ("earliest") or from now ("latest")."""
        if self.is_kafka:
            starting = self.options.get("startingOffsets", starting)
            reader = self._kafka(spark.readStream).option("startingOffsets", starting)
            if self.since is None:
                return reader.load()
            # The broker finds the place, so nothing earlier is read.
            reader = reader.option("startingTimestamp", str(_epoch_micros(self.since) // 1000))
            return from_instant(reader.load(), self.since)
        if starting != "earliest":
            raise ValueError("a folder topic is read from its first file; to subscribe from an "
                             "instant, filter with from_instant (see start_from_latest)")
        reader = self._files(spark.readStream)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        messages = reader.load(self._location)
        return messages if self.since is None else from_instant(messages, self.since)

    def sink(self, stream: DataFrame, checkpoint: str) -> DataStreamWriter:
        """A writer that publishes a stream's ``value`` (and ``key`` if present) to the topic.

        A folder topic also stores the message's identity, so that it can be
        replayed: the stream's own partition, offset and timestamp.
        """
        if self.is_kafka:
            cols = [c for c in ("key", "value") if c in stream.columns]
            return (stream.select(*cols).writeStream.option("checkpointLocation", checkpoint)
                    .format("kafka").option("kafka.bootstrap.servers", self.servers)
                    .option("topic", self.name))
        given = {"topic": F.lit(self.name), "timestampType": F.lit(0)}
        layout = [given.get(f.name, F.col(f.name) if f.name in stream.columns
                            else F.lit(None).cast(f.dataType)).alias(f.name) for f in MESSAGE_SCHEMA]
        return (stream.select(*layout).writeStream.option("checkpointLocation", checkpoint)
                .format("parquet").option("path", self.path))

    def publish(self, rows: DataFrame) -> None:
        """Publish a table's ``key``/``value`` rows to the topic."""
        cols = [c for c in ("key", "value", "partition") if c in rows.columns]
        if self.is_kafka:
            (rows.select(*[c for c in cols if c != "partition"]).write.format("kafka")
             .option("kafka.bootstrap.servers", self.servers).option("topic", self.name).save())
        else:
            rows.select(*cols).write.mode("append").parquet(self.path)


def publish_keyed(rows: DataFrame, topic: Topic, order: list[str],
                  partitions: int | None = None) -> None:
    """Publish (key, value) rows so each key stays in one partition, in ``order``.

    Each key gets a topic partition from its hash, as a keyed topic places
    it.  A Kafka topic receives each key's messages from one task, sorted, so
    the broker keeps them in order; a key's messages must leave one producer
    in sequence.  A folder topic records the partition in a ``partition``
    folder level and is range-partitioned by (partition, key, order): a hot
    key is split over several tasks, and the file names, which follow task
    order, keep its messages in order.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = partitions or tasks
    placed = rows.withColumn("partition", F.expr(f"pmod(hash(key), {n})"))
    if topic.is_kafka:
        ordered = placed.repartition(n, "key").sortWithinPartitions("key", *order)
        (ordered.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name).save())
        return
    ordered = placed.repartitionByRange(tasks, "partition", "key", *order).sortWithinPartitions(
        "partition", "key", *order)
    ordered.select("key", "value", "partition").write.mode("append").partitionBy(
        "partition").parquet(topic.path)


def subscription_point(spark: SparkSession, checkpoint: str, instant: datetime | None = None) -> datetime:
    """The instant a subscription started, stored beside its checkpoint.

    The first start records ``instant`` (default: now); later starts on the
    same checkpoint read the recorded one back, so a restart keeps its place.
    """
    path = f"{checkpoint}/subscription"
    try:
        recorded = spark.read.schema("since_us long").json(path).first()
    except AnalysisException:
        recorded = None
    if recorded is not None and recorded[0] is not None:
        return EPOCH + timedelta(microseconds=recorded[0])
    since = instant or datetime.now(timezone.utc)
    if since.tzinfo is None:
        since = since.replace(tzinfo=timezone.utc)
    since_us = (since - EPOCH) // timedelta(microseconds=1)
    # Overwrite: a record left half-written by a crashed start is replaced.
    spark.createDataFrame([(since_us,)], "since_us long").coalesce(1).write.mode(
        "overwrite").json(path)
    return since


def _epoch_micros(instant: datetime) -> int:
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return (instant - EPOCH) // timedelta(microseconds=1)


def from_instant(messages: DataFrame, since: datetime) -> DataFrame:
    """Messages that arrived at or after ``since`` (naive times are read as UTC)."""
    return messages.where(F.col("timestamp") >= F.timestamp_micros(F.lit(_epoch_micros(since))))
