"""Small visit topics built by tests (the rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from sitepulse.schemas import MESSAGE_SCHEMA

BASE_MS = 1704067200000  # 2024-01-01 00:00:00 UTC


def at(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).replace(tzinfo=None)


def visit_payload(offset_ms, country, action, duration) -> str:
    return json.dumps({"visitDate": str(BASE_MS + offset_ms), "country": country,
                       "lastAction": action, "duration": duration})


def message_rows(payloads, start_offset: int = 0, partition: int = 0, arrival_ms=None):
    """(key, value, topic, partition, offset, timestamp, timestampType) rows."""
    rows = []
    for i, payload in enumerate(payloads):
        ms = arrival_ms[i] if arrival_ms else BASE_MS + 1000 * i
        value = None if payload is None else payload.encode("utf-8")
        rows.append((None, value, "site.visits", partition, start_offset + i, at(ms), 0))
    return rows


def messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
