"""Streams over tables of part files, lagging partitions, odd payloads and replayed feeds."""

from __future__ import annotations

import os

import pytest

from messages import BASE_MS, message_rows, messages, visit_payload
from sitepulse.sources.topics import Topic
from sitepulse.streaming import jobs


@pytest.fixture(scope="module")
def in_parts(spark, data_root, tmp_path_factory):
    """The topic tables stored as folders of several part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("visit_messages", "cart_messages"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        table.repartition(5).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_lagging_partition_loses_nothing(spark, scratch):
    topic = Topic("site.visits", path=f"{scratch}/topic")
    log = lambda: jobs.start_visit_log(spark, topic, f"{scratch}/log", f"{scratch}/cp")
    for partition, hours in enumerate((5, 3, 0)):  # each batch arrived hours before the last
        row = message_rows([visit_payload(0, "USA", "FAQ", partition)], partition=partition,
                           arrival_ms=[BASE_MS + 3_600_000 * hours])
        messages(spark, row + row).write.mode("append").parquet(topic.path)
        jobs.await_all([log()])
    assert spark.read.parquet(f"{scratch}/log").count() == 3


def test_a_published_feed_can_be_replayed(spark, scratch):
    topic, carts = Topic("site.visits", path=f"{scratch}/topic"), Topic("carts", path=f"{scratch}/carts")
    payloads = [visit_payload(i, "USA", "ShoppingCart", 4) for i in range(5)] + [visit_payload(9, "USA", "FAQ", 4)]
    messages(spark, message_rows(payloads)).write.parquet(topic.path)
    jobs.await_all([jobs.start_cart_feed(spark, topic, carts, f"{scratch}/cp")])
    jobs.await_all([jobs.start_cart_replay(spark, carts, f"{scratch}/log", f"{scratch}/cp2")])
    assert spark.read.parquet(f"{scratch}/log").count() == 5


