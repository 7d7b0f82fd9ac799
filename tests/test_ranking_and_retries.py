"""Global numbering paths agree; retried writes change nothing."""

from __future__ import annotations

import random

from messages import at
from sitepulse.plans.stats import append_once
from sitepulse.plans.stock import upsert_global_stock
from sitepulse.sources.tables import read_latest, write_version


def _scores(spark, n=5000, seed=3):
    rnd = random.Random(seed)
    names = [f"c{i:05d}" for i in range(n)]
    rows = [(name, float(rnd.randint(0, 50)) if rnd.random() > 0.05 else None) for name in names]
    return spark.createDataFrame(rows, "country string, score double")


def _jobs_and_result(spark, name, run):
    """How many jobs a function runs, and what it returns."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        result = run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)), result


def test_append_once_is_idempotent(spark, scratch):
    table = f"{scratch}/visit_stats"
    stored = spark.createDataFrame(
        [(1, None, "Catalog", 3), (2, None, None, 4)],
        "id long, interval_timestamp timestamp, last_action string, duration long")
    stored.write.parquet(table)
    summaries = spark.createDataFrame(
        [(None, None, 9), (None, "Order", 7), (None, "Catalog", 1)],
        "interval_timestamp timestamp, last_action string, duration long")
    assert append_once(spark, table, summaries) == 1
    assert append_once(spark, table, summaries) == 0
    rows = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert rows == [(1, None, "Catalog", 3), (2, None, None, 4), (3, None, "Order", 7)]


def test_upsert_twice_changes_nothing(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    table = f"{scratch}/global_stock"
    write_version(spark.read.parquet(f"{tables}/global_stock.parquet"), table, 0)
    from sitepulse.operators import stock
    feed = spark.read.parquet(f"{tables}/warehouse_stock.parquet")
    groups = stock.fitting_groups(stock.rollup(stock.accepted_rows(feed)))
    upsert_global_stock(spark, table, groups)
    once = sorted(tuple(r) for r in read_latest(spark, table).collect())
    upsert_global_stock(spark, table, groups)
    twice = sorted(tuple(r) for r in read_latest(spark, table).collect())
    assert once == twice
    assert len({r[0] for r in once}) == len(once)


def test_id_range_predicates_cover_every_id_once(spark):
    from sitepulse.sources.tables import id_range_predicates
    ids = spark.createDataFrame([(i,) for i in [1, 2, 3, 50, 51, 10**12, None]], "id long")
    predicates = id_range_predicates("id", [2, 51, 1000])
    hits = [r.id for p in predicates for r in ids.where(p).collect()]
    assert sorted(hits, key=lambda v: (v is not None, v or 0)) == [None, 1, 2, 3, 50, 51, 10**12]
    assert id_range_predicates("id", []) == ["1 = 1"]
