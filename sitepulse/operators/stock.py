"""Warehouse stock feed: table rules, duplicates and the global daily rollup.

The global rollup groups the feed by (stock_date, item_name) across
warehouses.  Assumed semantics, since the stock tables only exist as
declarations: total_rec counts feed rows; opening, receipts and issues are
summed; closing stock = opening + receipts - issues; closing value sums each
row's closing stock times its unit value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.rules import outside_decimal_10_2, outside_int, rule_rows, too_long

GROUP_KEY = ["stock_date", "item_name"]
GROUP_ORDER = [("stock_date", "asc"), ("item_name", "asc")]
QUANTITIES = ["opening_stock", "receipts", "issues"]
FEED_COLUMNS = ["id", "stock_date", "warehouse_id", "item_name", *QUANTITIES, "unit_value"]
GLOBAL_COLUMNS = ["id", "stock_date", "item_name", "total_rec", *QUANTITIES, "closing_stock",
                  "closing_value"]

# Rules that reject a feed row, then rules that fill a column default.
REJECT_RULES = {
    "null_stock_date": lambda: F.col("stock_date").isNull(),
    "null_warehouse_id": lambda: F.col("warehouse_id").isNull(),
    "null_item_name": lambda: F.col("item_name").isNull(),
    "long_warehouse_id": lambda: too_long(F.col("warehouse_id")),
    "long_item_name": lambda: too_long(F.col("item_name")),
}
DEFAULT_RULES = {
    "default_opening_stock": lambda: F.col("opening_stock").isNull(),
    "default_receipts": lambda: F.col("receipts").isNull(),
    "default_issues": lambda: F.col("issues").isNull(),
    "default_unit_value": lambda: F.col("unit_value").isNull(),
}
# Range rules of a global stock row.
INT_TOTALS = ["total_rec", *QUANTITIES, "closing_stock"]


def with_defaults(feed: DataFrame) -> DataFrame:
    """Null quantities become 0 and a null unit value 0.00 (the column defaults)."""
    filled = {q: F.coalesce(F.col(q), F.lit(0)) for q in QUANTITIES}
    filled["unit_value"] = F.coalesce(F.col("unit_value"), F.lit(0).cast("decimal(10,2)"))
    return feed.withColumns(filled)


def feed_violations(feed: DataFrame) -> DataFrame:
    """(id, rule) for each feed row and each rejecting or defaulting rule it triggers."""
    rules = [(name, make()) for name, make in {**REJECT_RULES, **DEFAULT_RULES}.items()]
    return rule_rows(feed, ["id"], rules)


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Feed rows the table would refuse, whole, with each rejecting rule they break."""
    return rule_rows(feed, feed.columns, [(name, make()) for name, make in REJECT_RULES.items()])


def accepted_rows(feed: DataFrame) -> DataFrame:
    """Feed rows meeting every rejecting rule, with column defaults applied."""
    refused = F.lit(False)
    for make in REJECT_RULES.values():
        refused = refused | make()
    return with_defaults(feed.where(~refused))


def drop_repeated_movements(feed: DataFrame) -> DataFrame:
    """Keep the smallest id of rows equal in every column but id (nulls equal)."""
    movement = [c for c in FEED_COLUMNS if c != "id"]
    kept = feed.groupBy(*movement).agg(F.min("id").alias("id"))
    return kept.select(*FEED_COLUMNS)


def rollup(rows: DataFrame) -> DataFrame:
    """Day-and-item totals of feed rows that already carry column defaults.

    Sums run in 64-bit integers and exact decimals, so no total overflows
    here; range limits are checked separately.  Partial aggregation runs
    before the shuffle, so a hot item or hub warehouse stays cheap.
    """
    closing_row = (F.col("opening_stock").cast("long") + F.col("receipts").cast("long")
                   - F.col("issues").cast("long"))
    grouped = rows.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("total_rec"),
        *[F.sum(F.col(q).cast("long")).alias(q) for q in QUANTITIES],
        F.sum(closing_row.cast("decimal(20,0)") * F.col("unit_value")).alias("closing_value"))
    return grouped.select(
        *GROUP_KEY, "total_rec", *QUANTITIES,
        (F.col("opening_stock") + F.col("receipts") - F.col("issues")).alias("closing_stock"),
        F.col("closing_value").cast("decimal(38,2)"))


def global_rollup(feed: DataFrame) -> DataFrame:
    """Rollup of the raw feed: defaults applied, rows without a date or item left out."""
    usable = feed.where(F.col("stock_date").isNotNull() & F.col("item_name").isNotNull())
    return rollup(with_defaults(usable))


def carry_over_breaks(feed: DataFrame) -> DataFrame:
    """Days on which an item does not open with what its last reported day closed with.

    Compared per warehouse and item, over movements counted once; null
    quantities are 0, and rows without a day, warehouse or item are left out.
    The day before may lie any time back; a first day has nothing to match.
    """
    series = ["warehouse_id", "item_name"]
    movements = feed.drop("id").where(" and ".join(f"{c} is not null" for c in ["stock_date", *series])).distinct()
    opened, received, issued = [F.sum(F.coalesce(F.col(q).cast("long"), F.lit(0))) for q in QUANTITIES]
    days = movements.groupBy(*series, "stock_date").agg(
        opened.alias("opening_stock"), (opened + received - issued).alias("closing_stock"))
    before = Window.partitionBy(*series).orderBy("stock_date")
    return (days.select(*series, "stock_date", F.lag("stock_date").over(before).alias("previous_date"),
                        F.lag("closing_stock").over(before).alias("expected_opening"), "opening_stock")
            .where("opening_stock != expected_opening"))


def overflow_rules(totals: DataFrame) -> list[tuple[str, object]]:
    rules = [(c, outside_int(F.col(c))) for c in INT_TOTALS]
    rules.append(("closing_value", outside_decimal_10_2(F.col("closing_value"))))
    return rules


def overflowing_groups(totals: DataFrame) -> DataFrame:
    """Each group's totals with a ``column`` naming each total outside its table type."""
    return rule_rows(totals, totals.columns, overflow_rules(totals), name="column")


def fitting_groups(totals: DataFrame) -> DataFrame:
    """Groups whose totals all fit the global table, cast to its column types."""
    overflow = F.lit(False)
    for _, cond in overflow_rules(totals):
        overflow = overflow | cond
    fits = totals.where(~overflow)
    return fits.select(*GROUP_KEY, *[F.col(c).cast("int") for c in INT_TOTALS],
                       F.col("closing_value").cast("decimal(10,2)"))


def merge_into_global(stored: DataFrame, groups: DataFrame, new_ids: DataFrame) -> DataFrame:
    """global_stock after replacing stored totals with ``groups`` for the same day and item.

    Matching stored rows collapse into one row under their smallest id;
    ``new_ids`` carries ids for groups with no stored match.
    """
    keyed_ids = stored.groupBy(*GROUP_KEY).agg(F.min("id").alias("id"))
    replaced = groups.join(keyed_ids, GROUP_KEY, "inner").select(*GLOBAL_COLUMNS)
    untouched = stored.join(groups.select(*GROUP_KEY), GROUP_KEY, "left_anti").select(*GLOBAL_COLUMNS)
    return untouched.unionByName(replaced).unionByName(new_ids.select(*GLOBAL_COLUMNS))


def unmatched_groups(stored: DataFrame, groups: DataFrame) -> DataFrame:
    """Groups with no stored row for the same day and item."""
    return groups.join(stored.select(*GROUP_KEY), GROUP_KEY, "left_anti")
