"""Audits of stored summaries, the stock feed and relayed payloads (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from messages import message_rows, messages
from sitepulse.functions.visits import text_after_object
from sitepulse.operators.stock import carry_over_breaks
from sitepulse.plans.follow_up import visit_payload_trailing_text

TRAILING = [
    ('{"a": 1} note', " note"),
    (' \n{"a": {"b": "}"}}\t{"a": 2}', '\t{"a": 2}'),
    ('{}{"cut": ', '{"cut": '),
    ('{"a": "\\"}"}\u00a0', "\u00a0"),
    ('{"a": 1}\x00', "\x00"),
    ('{"a": ' + "9" * 5000 + "},", ","),
    ('{"a": [1, 2, {"b": null}]}}', "}"),
    ('{"a": 1} \r\n', None),
    ('{"a": 1,} x', None),
    ("{'a': 1} x", None),
    ('{"a": NaN} x', None),
    ('{"a": 1', None),
    ('[{"a": 1}] x', None),
    ('x {"a": 1}', None),
    ("", None),
    (None, None),
]


def test_text_after_object(spark):
    rows = messages(spark, message_rows([payload for payload, _ in TRAILING]))
    found = {r.offset: r.t for r in rows.select("offset", text_after_object().alias("t")).collect()}
    assert [found[i] for i in range(len(TRAILING))] == [trailing for _, trailing in TRAILING]


def test_payloads_that_are_not_utf8_have_no_trailing_text(spark):
    rows = spark.createDataFrame([(b'{"a": 1} \xff',)], "value binary")
    assert rows.select(text_after_object().alias("t")).first().t is None


def test_carry_over_compares_with_the_last_reported_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    feed = spark.createDataFrame(
        [(1, day(1), "w", "x", 10, 5, 3), (2, day(1), "w", "x", 10, 5, 3),   # reported twice
         (3, day(4), "w", "x", 12, None, 2), (4, day(5), "w", "x", 9, 0, 0),
         (5, day(5), "w", "X", 1, 0, 0), (6, None, "w", "x", 8, 0, 0), (7, day(6), None, "x", 8, 0, 0)],
        "id long, stock_date timestamp, warehouse_id string, item_name string, "
        "opening_stock int, receipts int, issues int")
    found = carry_over_breaks(feed.withColumn("unit_value", F.lit(1).cast("decimal(10,2)")))
    assert [tuple(r) for r in found.collect()] == [("w", "x", day(5), day(4), 10, 9)]
