"""The topic delivered one day at a time: closed clock windows and late visits."""

from __future__ import annotations

import os

from oracle import compare, duck
from messages import message_rows, messages, visit_payload
from sitepulse.operators import messages as msg_ops
from sitepulse.plans import restarts
from sitepulse.schemas import VISIT_STATS_SCHEMA
from sitepulse.sources.topics import Topic
from sitepulse.streaming import jobs, late, replay
from pyspark.sql import functions as F


def test_closed_windows_are_stored_with_new_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = restarts.action_stats_stream_job_batches(spark, folder)
    compare(rows.select("id", "last_action", "duration"), duck(folder), restarts.CLOSED_DAY_TOTALS_SQL)
    # Closed windows and the open last day add up to the topic's total.
    table = spark.read.parquet(os.path.join(folder, "visit_messages.parquet"))
    visits = msg_ops.visits(table, keep=("partition", "offset", "timestamp"))
    last = table.agg(F.date_trunc("day", F.max("timestamp"))).first()[0]
    total = lambda frame: frame.agg(F.sum("duration")).first()[0] or 0
    assert total(rows) + total(visits.where(F.col("timestamp") >= last)) == total(visits)


def test_late_visits_are_counted_once(spark, tmp_path):
    day = 86_400_000
    payloads = [visit_payload(0, "USA", "FAQ", 1), visit_payload(day, "USA", "FAQ", 1),
                visit_payload(2 * day, "USA", "FAQ", 1), visit_payload(0, "USA", "FAQ", 1)]
    start = 1704067200000
    rows = message_rows(payloads, arrival_ms=[start, start + day, start + 2 * day, start + 2 * day + 1000])
    messages(spark, rows + rows[-1:]).write.parquet(str(tmp_path / "visit_messages.parquet"))
    found = restarts.late_visit_drop(spark, str(tmp_path)).collect()
    assert [(r.input_rows, r.dropped_rows) for r in found] == [(1, 0), (1, 0), (2, 1)]


def test_the_console_log_prints_every_line(spark, scratch, capsys):
    topic = Topic("site.visits", path=f"{scratch}/topic")
    payloads = [visit_payload(i, "USA", "FAQ", i) for i in range(50)]
    messages(spark, message_rows(payloads)).write.parquet(topic.path)
    jobs.await_all([jobs.start_visit_log(spark, topic, None, f"{scratch}/cp")])
    assert capsys.readouterr().out.count("Retrieved Visit Record") == 50


def test_a_replay_keeps_state_in_no_more_parts_than_cores(spark, scratch):
    cores, name = spark.sparkContext.defaultParallelism, "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    table = messages(spark, message_rows([visit_payload(0, "USA", "FAQ", 1)]))
    topic = replay.replayed_topic("site.visits", f"{scratch}/topic")
    start = lambda: jobs.start_event_windows(spark, topic, f"{scratch}/w", f"{scratch}/cp", trigger=replay.LISTEN)
    spark.conf.set(name, str(3 * cores))
    try:
        steps = [p for _, found in replay.deliver_by_day(table, topic, start) for p in found]
        assert spark.conf.get(name) == str(3 * cores)
    finally:
        spark.conf.set(name, before)
    assert {op["numStateStoreInstances"] for p in steps for op in p["stateOperators"]} == {cores}


def _written_by_one_task(spark, count):
    """A table of equal visits, made up for the test, that arrive within one day."""
    columns = [F.lit(visit_payload(0, "USA", "FAQ", 1)).cast("binary").alias("value"), F.col("id").alias("offset"),
               F.timestamp_seconds(F.lit(1_704_067_200) + F.col("id")).alias("timestamp")]
    given = {"key": F.lit(None).cast("binary"), "topic": F.lit("site.visits"), "partition": F.lit(0),
             "timestampType": F.lit(0)}
    return spark.range(count, numPartitions=1).select(*columns, *[c.alias(name) for name, c in given.items()])


def test_a_replayed_day_lies_in_files_that_many_tasks_can_read(spark, scratch):
    topic = replay.replayed_topic("site.visits", f"{scratch}/topic")
    start = lambda: jobs.start_event_windows(spark, topic, f"{scratch}/w", f"{scratch}/cp", trigger=replay.LISTEN)
    days = [day for day, _ in replay.deliver_by_day(_written_by_one_task(spark, 25_000), topic, start)]
    assert len(days) == 1 and len(topic.read(spark).inputFiles()) == 3
    assert topic.read(spark).count() == 25_000


def test_each_half_of_the_live_job_lies_in_files_that_many_tasks_can_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(restarts, "run_dir", lambda *_: f"{scratch}/run")
    _written_by_one_task(spark, 50_000).write.parquet(f"{scratch}/visit_messages.parquet")
    found = {r.branch: r.rows for r in restarts.website_visit_analytics(spark, scratch).collect()}
    assert found["log"] == 50_000
    assert len(Topic("site.visits", path=f"{scratch}/run/visits").read(spark).inputFiles()) == 6


def _two_days_with_copies(spark, folder):
    """Tables of six visits, made up for the test, that arrive within two days; two of them are delivered twice."""
    rows = message_rows([visit_payload(i, "USA", "FAQ", 1) for i in range(6)],
                        arrival_ms=[1704067200000 + 86_400_000 * (i // 3) for i in range(6)])
    messages(spark, rows + rows[:1] + rows[-1:]).write.parquet(f"{folder}/visit_messages.parquet")
    spark.createDataFrame([(7, None, "FAQ", 1)], VISIT_STATS_SCHEMA).write.parquet(f"{folder}/visit_stats.parquet")


def _started_by(monkeypatch, module, name):
    """The queries that a function of the library starts from now on."""
    queries, start = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *a, **k: queries.append(start(*a, **k)) or queries[-1])
    return queries


def _state_operators(queries):
    return {op["operatorName"] for q in queries for p in q.recentProgress for op in p["stateOperators"]}


def test_replayed_window_stats_remember_no_messages(spark, scratch, monkeypatch):
    _two_days_with_copies(spark, scratch)
    queries = _started_by(monkeypatch, jobs, "start_window_stats")
    found = restarts.action_stats_stream_job_batches(spark, scratch).collect()
    assert [(r.id, r.last_action, r.duration) for r in found] == [(8, "FAQ", 3)]
    assert _state_operators(queries) == {"stateStoreSave"}


def test_counting_late_visits_remembers_no_messages(spark, scratch, monkeypatch):
    _two_days_with_copies(spark, scratch)
    queries = _started_by(monkeypatch, late, "start_windows_with_late_visits")
    assert [(r.input_rows, r.dropped_rows) for r in restarts.late_visit_drop(spark, scratch).collect()] == [(3, 0), (3, 0)]
    assert _state_operators(queries) == {"stateStoreSave"}
