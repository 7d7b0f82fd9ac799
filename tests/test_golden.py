"""Hand-made cases with known answers: window edges, ties, bad JSON, late rows, stock."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

from messages import BASE_MS, at, message_rows, messages, visit_payload
from sitepulse.operators import messages as msg_ops, stock, windows
from sitepulse.sources.topics import Topic
from sitepulse.streaming import jobs

SEVEN = [(0, "USA", "Catalog", 5), (1000, "India", "ShoppingCart", 7),
         (4999, "USA", "ShoppingCart", 3), (5000, "Brazil", "ShoppingCart", 20),
         (7000, "India", "FAQ", 1), (12000, "Russia", "Order", 16),
         (15000, "Australia", "Catalog", 15)]


def _seven(spark):
    return messages(spark, message_rows([visit_payload(*v) for v in SEVEN]))


def test_event_time_stream_emits_closed_windows_only(spark, scratch):
    topic = Topic("site.visits", path=f"{scratch}/topic")
    _seven(spark).write.parquet(topic.path)
    jobs.await_all([jobs.start_event_windows(spark, topic, f"{scratch}/out", f"{scratch}/cp")])
    got = {((r.window_start - at(BASE_MS)).total_seconds(), r.lastAction, r.total)
           for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {(0, "Catalog", 5), (0, "ShoppingCart", 10), (5, "FAQ", 1),
                   (5, "ShoppingCart", 20)}


def test_irregular_payloads(spark):
    # Made-up payloads covering each malformed shape.
    payloads = ['{"visitDate":"1","country":"A","lastAction":"B","duration":"7"}',
                '{"visitDate":"1","country":"A","lastAction":"B","duration":7.5}',
                '{"visitDate":"1","country":"A","lastAction":"B","duration":3000000000}',
                '{"visitDate":1,"country":"A","lastAction":"B","duration":2,"extra":true}',
                '{"visitDate":"1","Country":"A","lastAction":"B","duration":2}',
                'not json', '{"visitDate":"17', '[{"visitDate":"1","duration":2}]', '', None,
                '{"visitDate":"1","country":"T\\u00fcrkiye","lastAction":"B","duration":2}']
    rows = msg_ops.visits(messages(spark, message_rows(payloads))).orderBy("offset").collect()
    fields = [(r.visitDate, r.country, r.lastAction, r.duration) for r in rows]
    assert fields == [("1", "A", "B", None), ("1", "A", "B", None), ("1", "A", "B", None),
                      ("1", "A", "B", 2), ("1", None, "B", 2)] + [(None,) * 4] * 5 + [
                      ("1", "Türkiye", "B", 2)]


def _publish_batch(spark, topic, rows):
    messages(spark, rows).coalesce(1).write.mode("append").parquet(topic.path)
    time.sleep(1.1)  # the file source takes files in modification-time order


def test_late_rows_and_restart(spark, scratch):
    """Five-second windows, five-second watermark, one file per micro-batch."""
    topic = Topic("site.visits", path=f"{scratch}/topic")
    batches = [[(0, 1), (4999, 2), (5000, 4)], [(20000, 8)], [(1000, 16)], [(2000, 32)]]
    offset = 0
    for batch in batches:
        payloads = [visit_payload(ms, "USA", "Catalog", d) for ms, d in batch]
        _publish_batch(spark, topic, message_rows(payloads, start_offset=offset))
        offset += len(batch)

    def run():
        q = jobs.start_event_windows(spark, topic, f"{scratch}/out", f"{scratch}/cp",
                                     max_files_per_trigger=1)
        jobs.await_all([q])
        return q

    first = run()
    dropped = sum(op.get("numRowsDroppedByWatermark", 0)
                  for p in first.recentProgress for op in p.get("stateOperators", []))
    assert dropped == 1
    emitted = {((r.window_start - at(BASE_MS)).total_seconds(), r.total)
               for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert emitted == {(0, 19), (5, 4)}

    _publish_batch(spark, topic, message_rows([visit_payload(30000, "USA", "Catalog", 0)],
                                              start_offset=offset))
    run()
    emitted = {((r.window_start - at(BASE_MS)).total_seconds(), r.total)
               for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert emitted == {(0, 19), (5, 4), (20, 8)}


def test_stock_rollup_example(spark):
    day1, day2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(1, day1, "W0", "Tape", 100, 10, 30, Decimal("2.50")),
            (2, day1, "W1", "Tape", 50, 0, 5, Decimal("3.00")),
            (3, day1, "W0", "Pen", 0, 0, 4, Decimal("1.25")),
            (4, day2, "W0", "Tape", 80, 20, 0, Decimal("2.50"))]
    from sitepulse.schemas import WAREHOUSE_STOCK_SCHEMA
    feed = spark.createDataFrame(rows, WAREHOUSE_STOCK_SCHEMA)
    got = {tuple(r) for r in stock.global_rollup(feed).collect()}
    assert got == {(day1, "Tape", 2, 150, 10, 35, 125, Decimal("335.00")),
                   (day1, "Pen", 1, 0, 0, 4, -4, Decimal("-5.00")),
                   (day2, "Tape", 1, 80, 20, 0, 100, Decimal("250.00"))}


def test_arrival_windows_count_unparseable_visits(spark):
    rows = message_rows([visit_payload(0, "USA", "Catalog", 5), "not json"],
                        arrival_ms=[BASE_MS + 100, BASE_MS + 200])
    parsed = msg_ops.visits(messages(spark, rows), fields=("lastAction", "duration"),
                            keep=("timestamp",))
    got = {(r.lastAction, r.total) for r in windows.duration_by_window(parsed, "timestamp").collect()}
    assert got == {("Catalog", 5), (None, None)}


def test_stream_counts_a_redelivery_in_a_later_batch_once(spark, scratch):
    topic = Topic("site.visits", path=f"{scratch}/topic")
    rows = message_rows([visit_payload(0, "USA", "ShoppingCart", 5),
                         visit_payload(1000, "India", "ShoppingCart", 7)])
    _publish_batch(spark, topic, rows)
    carts = Topic("site.carts", path=f"{scratch}/carts")
    jobs.await_all([jobs.start_cart_feed(spark, topic, carts, f"{scratch}/cp")])
    _publish_batch(spark, topic, rows[1:] + message_rows(
        [visit_payload(1000, "India", "ShoppingCart", 7)], start_offset=2))
    jobs.await_all([jobs.start_cart_feed(spark, topic, carts, f"{scratch}/cp")])
    lines = sorted(r.value for r in spark.read.parquet(carts.path).collect())
    # The copy at offset 1 counts once; the producer retry at offset 2 counts again.
    assert lines == sorted([f"{BASE_MS + 1000},India,ShoppingCart,7"] * 2
                           + [f"{BASE_MS},USA,ShoppingCart,5"])


def test_window_stats_append_closed_windows_with_new_ids(spark, scratch):
    topic = Topic("site.visits", path=f"{scratch}/topic")
    _seven(spark).write.parquet(topic.path)
    table = f"{scratch}/visit_stats"
    spark.createDataFrame([(41, at(BASE_MS), "Catalog", 5)],
                          "id long, interval_timestamp timestamp, last_action string, duration long"
                          ).write.parquet(table)
    jobs.await_all([jobs.start_window_stats(spark, topic, table, f"{scratch}/cp", clock=False)])
    rows = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    # (0 s, Catalog) was already stored, so only the other three closed windows are added.
    assert rows == [(41, at(BASE_MS), "Catalog", 5),
                    (42, at(BASE_MS), "ShoppingCart", 10),
                    (43, at(BASE_MS + 5000), "FAQ", 1),
                    (44, at(BASE_MS + 5000), "ShoppingCart", 20)]


def test_payloads_that_are_not_strict_json(spark):
    # Made-up payloads: single quotes and NaN are not JSON.
    payloads = ["{'visitDate':'1','country':'A','lastAction':'B','duration':2}",
                '{"visitDate":"1","country":"A","lastAction":"B","duration":NaN}']
    rows = msg_ops.visits(messages(spark, message_rows(payloads))).orderBy("offset").collect()
    assert [(r.visitDate, r.country, r.lastAction, r.duration) for r in rows] == [(None,) * 4] * 2
