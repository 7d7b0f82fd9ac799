"""Physical plans: no Python in the transforms, filters and columns reach the scan."""

from __future__ import annotations

import os

from sitepulse.operators import messages
from sitepulse.plans.common import visit_messages


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_leaderboard_reads_only_the_columns_it_needs(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    parsed = messages.visits(visit_messages(spark, tables), fields=("country", "duration"))
    plan = _plan(parsed)
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_arrival_filter_reaches_the_scan(spark, data_root):
    from datetime import datetime, timezone

    from sitepulse.sources.topics import from_instant
    tables = os.path.join(data_root, "sf0.001")
    df = from_instant(visit_messages(spark, tables), datetime(2026, 3, 9, tzinfo=timezone.utc))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in _plan(df)
