"""Copies and retries found with bounded shuffles and bounded memory."""

from __future__ import annotations

from messages import BASE_MS, message_rows, messages, visit_payload
from sitepulse.plans import follow_up


def test_retries_across_spans_with_copies_take_one_shuffle(spark, tmp_path):
    """The same visit at 0, 30, 61 and 61 seconds around a span's end; the second one is stored twice."""
    span = follow_up.SPAN_SECONDS * 1000
    first = (BASE_MS // span + 1) * span - 20_000
    rows = message_rows([visit_payload(0, "USA", "FAQ", 1)] * 4, arrival_ms=[first + ms for ms in (0, 30_000, 61_000, 61_000)])
    messages(spark, rows + rows[1:2]).write.parquet(str(tmp_path / "visit_messages.parquet"))
    found = follow_up.visit_retries(spark, str(tmp_path))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.offset, r.previous_offset) for r in found.collect()) == [(1, 0), (3, 2)]
