"""Column-rule checks of the stored tables, as Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.schemas import DECIMAL_10_2_MAX, INT_MAX, INT_MIN, NAME_MAX_CHARS


def too_long(c: Column, limit: int = NAME_MAX_CHARS) -> Column:
    """Text longer than ``limit`` characters (Unicode code points); never null."""
    return F.coalesce(F.char_length(c) > F.lit(limit), F.lit(False))


def outside_int(c: Column) -> Column:
    """A whole number outside the 32-bit signed range; never null."""
    return F.coalesce(~c.between(INT_MIN, INT_MAX), F.lit(False))


def outside_decimal_10_2(c: Column) -> Column:
    """A value outside +/-99,999,999.99; never null."""
    bound = F.lit(DECIMAL_10_2_MAX).cast("decimal(10,2)")
    return F.coalesce((c > bound) | (c < -bound), F.lit(False))


def rule_rows(df: DataFrame, keys: Sequence[str], rules: Sequence[tuple[str, Column]],
              name: str = "rule") -> DataFrame:
    """One row per input row and rule it triggers: ``keys`` plus the rule name.

    ``rules`` pairs each rule name with a boolean column; rows triggering no
    rule give nothing.  This is a narrow (map-side) operation.
    """
    hits = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules])
    triggered = F.filter(hits, lambda r: r.isNotNull())
    return (df.select(*keys, triggered.alias("_rules"))
            .where(F.size("_rules") > 0)
            .select(*keys, F.explode("_rules").alias(name)))
