"""Column expressions for visit messages.

All but one of these are built-in Spark expressions, so they run inside the JVM
and keep whole-stage code generation wherever Spark supports it.  The JSON
reader does not say where an object ends, so :func:`text_after_object` is a
Pandas UDF.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.schemas import VISIT_SCHEMA

# Epoch milliseconds of 0001-01-01 00:00:00 UTC and of the last millisecond
# of 9999-12-31 UTC: the range of event times a visit may carry.
MIN_EVENT_MS = -62135596800000
MAX_EVENT_MS = 253402300799999

VISIT_LOG_LABEL = "Retrieved Visit Record  : "
CART_LOG_LABEL = "Retrieved Shopping Card Record  : "

_INTEGER_TEXT = r"\A-?[0-9]+\z"

# Strict JSON: no single-quoted strings and no NaN or Infinity tokens, which
# Spark's JSON reader would otherwise accept.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "false"}


_SEAL = "endOfPayload"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text."""
    return _col(value).cast("string")


def parse_objects(text: Column | str, schema: T.StructType = VISIT_SCHEMA) -> Column:
    """Parse a payload as a list of objects, for :func:`single_object` to judge.

    The text is read between brackets and before a closing object that holds a
    hash of the text: one object gives two entries, two objects give three, and
    text after an object is an error.  Alone, the JSON reader would stop after
    the first object; and a payload that closes the bracket itself lacks the hash.
    """
    seal = F.xxhash64(_col(text))
    listed = F.concat(F.lit("["), _col(text), F.lit(f',{{"{_SEAL}":'), seal.cast("string"), F.lit("}]"))
    entry = T.StructType([*schema.fields, T.StructField(_SEAL, T.LongType())])
    return F.struct(F.from_json(listed, T.ArrayType(entry), JSON_OPTIONS).alias("objects"), seal.alias("seal"))


def single_object(parsed: Column | str) -> Column:
    """The object when the payload was exactly one, else null."""
    objects, seal = _col(parsed)["objects"], _col(parsed)["seal"]
    whole = (F.size(objects) == 2) & (F.get(objects, F.lit(1))[_SEAL] == seal)
    return F.when(whole, F.get(objects, F.lit(0)).dropFields(_SEAL))


def parse_visit(text: Column | str) -> Column:
    """Parse a JSON payload into the visit struct.

    A field of the wrong type (a quoted or fractional duration, one beyond 32
    bits) is null on its own; anything but exactly one object gives a null
    struct.  A JSON number for visitDate keeps its digits as text.
    """
    return single_object(parse_objects(text))


def _refuse(token: str) -> None:
    raise ValueError(f"{token} is not JSON")


# Numbers are only checked, never converted: their digits have no limit.
_OBJECTS = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)
_JSON_SPACE = " \t\n\r"


def _after_object(payload: bytes | None) -> str | None:
    if payload is None:
        return None
    try:
        text = payload.decode("utf-8")
        begin = len(text) - len(text.lstrip(_JSON_SPACE))
        if not text.startswith("{", begin):
            return None
        rest = text[_OBJECTS.raw_decode(text, begin)[1]:]
    except (ValueError, RecursionError):  # not UTF-8, not JSON, or nested too deep to read
        return None
    return rest if rest.strip(_JSON_SPACE) else None


def text_after_object(value: Column | str = "value") -> Column:
    """What follows the complete JSON object that a payload begins with, exactly as sent.

    Null when only white space follows, and for payloads that begin with
    anything else, an invalid or an unfinished object included.
    """
    @F.pandas_udf("string")
    def after(payloads: pd.Series) -> pd.Series:
        return payloads.map(_after_object).astype(object)

    return after(_col(value))


def event_millis(visit_date: Column | str = "visitDate") -> Column:
    """visitDate as epoch milliseconds when it is integer text in years 1-9999."""
    text = _col(visit_date)
    ms = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
    return F.when(ms.between(MIN_EVENT_MS, MAX_EVENT_MS), ms)


def event_time(visit_date: Column | str = "visitDate") -> Column:
    """visitDate as a UTC timestamp, or null when it is not a usable time."""
    return F.timestamp_millis(event_millis(visit_date))


def epoch_millis_text(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds (rounded down) in decimal text."""
    return F.unix_millis(_col(ts)).cast("string")


def _null_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def comma_line(visit_date: Column | str = "visitDate", country: Column | str = "country",
               last_action: Column | str = "lastAction",
               duration: Column | str = "duration") -> Column:
    """The four visit fields joined by commas, unquoted; a null prints as null."""
    parts = [_null_text(_col(c)) for c in (visit_date, country, last_action, duration)]
    return F.concat_ws(",", *parts)


def visit_log_line(**fields: Column | str) -> Column:
    """``Retrieved Visit Record  : [visitDate,country,lastAction,duration]``."""
    return F.concat(F.lit(VISIT_LOG_LABEL + "["), comma_line(**fields), F.lit("]"))


def cart_log_line(value: Column | str = "value") -> Column:
    """A carts-topic message printed with its record label, bytes as text."""
    return F.concat(F.lit(CART_LOG_LABEL + "["), _null_text(decode_payload(value)), F.lit("]"))


def visit_json(visit_date: Column | str = "visitDate", country: Column | str = "country",
               last_action: Column | str = "lastAction",
               duration: Column | str = "duration") -> Column:
    """Compact JSON of the four fields, in order, with nulls written as null."""
    payload = F.struct(_col(visit_date).cast("string").alias("visitDate"),
                       _col(country).cast("string").alias("country"),
                       _col(last_action).cast("string").alias("lastAction"),
                       _col(duration).cast("int").alias("duration"))
    return F.to_json(payload, {"ignoreNullFields": "false"})
