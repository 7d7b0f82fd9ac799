"""Boards kept by complete output mode, late visits as rows, and payloads that only look like one object."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from messages import BASE_MS, message_rows, messages, visit_payload
from sitepulse.sources.topics import Topic
from sitepulse.streaming import jobs, late, replay

DAY = 86_400_000


def publish(spark, topic: Topic, durations: list[int], start: int) -> None:
    rows = [visit_payload(i, "USA" if i % 2 else "Peru", "Order", d) for i, d in enumerate(durations)]
    messages(spark, message_rows(rows, start_offset=start)).write.mode("append").parquet(topic.path)


def test_late_visits_are_the_rows_that_spark_drops(spark, scratch):
    """Windows close as days pass; a null action and a null duration among the late ones."""
    payloads, arrival = [], []
    for day in range(4):
        for event, action, duration in [(day * DAY, "FAQ", day + 1), (0, "FAQ", 10), (0, None, None), (2000, "Order", 5)]:
            payloads.append(visit_payload(event, "USA", action, duration))
            arrival.append(BASE_MS + day * DAY + 1000)
    rows = message_rows(payloads, arrival_ms=arrival)
    table = messages(spark, rows + rows[-2:])
    topic = replay.replayed_topic("site.visits", f"{scratch}/topic")
    start = lambda: late.start_windows_with_late_visits(
        spark, topic, f"{scratch}/windows", f"{scratch}/cp", trigger=replay.LISTEN)
    dropped = 0
    for day, steps in replay.deliver_by_day(table.distinct(), topic, start):
        dropped += sum(op["numRowsDroppedByWatermark"] for p in steps for op in p["stateOperators"])
    found = late.late_visits(spark, f"{scratch}/windows")
    # The first day's visits lie too close together to close a window for the second.
    assert found.count() == dropped == 6
    assert sorted(r.offset for r in found.collect()) == [i for i in range(8, 16) if i % 4]
    fixed = late.corrected_summaries(late.closed_windows(spark, f"{scratch}/windows"), found)
    got = {(r.window_start.day, r.lastAction): tuple(r)[2:] for r in fixed.where("late_visits > 0").collect()}
    assert got == {(1, "FAQ"): (21, 2, 20, 41), (1, None): (None, 2, None, None), (1, "Order"): (10, 2, 10, 20)}


def test_days_are_cut_in_utc(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        hours = [2, 20, 24 * 5 + 1]
        times = F.timestamp_seconds(F.lit(BASE_MS // 1000) + F.col("hour") * 3600)
        table = messages(spark, message_rows([visit_payload(0, "USA", "FAQ", h) for h in hours])).join(
            spark.createDataFrame(enumerate(hours), "offset long, hour long"), "offset").withColumn("timestamp", times)
        topic = replay.replayed_topic("site.visits", f"{scratch}/topic")
        start = lambda: jobs.start_event_windows(spark, topic, f"{scratch}/w", f"{scratch}/cp", trigger=replay.LISTEN)
        table = table.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
        days = [(day, sum(p["numInputRows"] for p in steps)) for day, steps in replay.deliver_by_day(table, topic, start)]
    finally:
        monkeypatch.undo()
        time.tzset()
    first = BASE_MS // DAY
    assert days == [(first, 2), (first + 5, 1)]
