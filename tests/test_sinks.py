"""Sinks and sources: subscription points, keyed publishing, the row writer."""

from __future__ import annotations

import datetime as dt

from messages import BASE_MS, at, message_rows, messages, visit_payload
from sitepulse.sources.topics import Topic
from sitepulse.streaming import jobs


def _topic(spark, scratch, payloads, arrival_ms=None):
    topic = Topic("site.visits", path=f"{scratch}/topic")
    messages(spark, message_rows(payloads, arrival_ms=arrival_ms)).write.parquet(topic.path)
    return topic


def test_restart_keeps_the_subscription_instant(spark, scratch):
    payloads = [visit_payload(i * 1000, "USA", "Catalog", 1) for i in range(6)]
    topic = _topic(spark, scratch, payloads)
    first = at(BASE_MS + 3000).replace(tzinfo=dt.timezone.utc)
    jobs.await_all([jobs.start_from_latest(spark, topic, f"{scratch}/out", f"{scratch}/cp",
                                           since=first)])
    # A restart asking for an earlier instant still reads from the recorded one.
    jobs.await_all([jobs.start_from_latest(spark, topic, f"{scratch}/out", f"{scratch}/cp",
                                           since=at(BASE_MS).replace(tzinfo=dt.timezone.utc))])
    offsets = sorted(r.offset for r in spark.read.parquet(f"{scratch}/out").collect())
    assert offsets == [3, 4, 5]


def test_clock_stamps_one_time_per_micro_batch(spark, scratch):
    import time
    topic = Topic("site.visits", path=f"{scratch}/topic", options={"maxFilesPerTrigger": "1"})
    for start in (0, 10):
        rows = message_rows([visit_payload(i, "USA", "Order", i + 1) for i in range(10)],
                            start_offset=start)
        messages(spark, rows).coalesce(1).write.mode("append").parquet(topic.path)
        time.sleep(1.1)
    jobs.await_all([jobs.start_stamped_visits(spark, topic, f"{scratch}/out", f"{scratch}/cp")])
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted(r.offset for r in got) == list(range(20))
    stamps = {}
    for r in got:
        stamps.setdefault(r.offset // 10, set()).add(r.processed_at)
    assert all(len(s) == 1 and None not in s for s in stamps.values())
    assert stamps[0] != stamps[1]


def test_clock_windows_close_as_the_clock_moves_on(spark, scratch):
    """Clock-stamped stats: a later micro-batch's clock closes the earlier window."""
    import time
    topic = Topic("site.visits", path=f"{scratch}/topic")
    table = f"{scratch}/visit_stats"

    def deliver(start, durations):
        rows = message_rows([visit_payload(i, "USA", "Order", d) for i, d in enumerate(durations)],
                            start_offset=start)
        messages(spark, rows).coalesce(1).write.mode("append").parquet(topic.path)
        jobs.await_all([jobs.start_window_stats(spark, topic, table, f"{scratch}/cp", clock=True)])

    deliver(0, [1, 2, 3])
    time.sleep(11)                      # past the window end plus the watermark delay
    deliver(3, [100])
    stored = spark.read.parquet(table).collect()
    assert [(r.id, r.last_action, r.duration) for r in stored] == [(1, "Order", 6)]
