"""Where the jobs find their tables and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.session import new_run_dir
from sitepulse.sources.tables import read_table
from sitepulse.sources.topics import Topic

VISITS_TOPIC = "site.visits"
CARTS_TOPIC = "site.carts.abandoned"
LONG_VISITS_TOPIC = "site.visits.long"


def visit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits topic as stored (one row per delivery, copies included)."""
    return read_table(spark, tables_dir, "visit_messages")


def visits_topic(tables_dir: str) -> Topic:
    """The visits topic as a folder topic over the stored messages."""
    return Topic(VISITS_TOPIC, path=tables_dir, file_name="visit_messages.parquet")


def carts_topic(tables_dir: str) -> Topic:
    """The abandoned-carts topic as earlier runs left it."""
    return Topic(CARTS_TOPIC, path=tables_dir, file_name="cart_messages.parquet")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return new_run_dir(spark, name)
