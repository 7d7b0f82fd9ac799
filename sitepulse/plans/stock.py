"""Stock jobs and reports: the warehouse feed and the global daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import stock
from sitepulse.operators.ranking import materialize
from sitepulse.operators.visit_stats import assign_ids, max_id
from sitepulse.plans.common import run_dir
from sitepulse.sources.tables import (append_rows, copy_table, read_latest, read_table,
                                      write_version, latest_version)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "warehouse_stock")


def warehouse_stock_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejecting or defaulting column rule each feed row triggers."""
    return stock.feed_violations(_feed(spark, tables_dir))


def warehouse_stock_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with movements reported twice kept once (smallest id)."""
    return stock.drop_repeated_movements(_feed(spark, tables_dir))


def stock_carry_over_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose opening stock differs from the closing stock of the item's last reported day."""
    return stock.carry_over_breaks(_feed(spark, tables_dir))


def global_stock_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global totals per day and item, in exact 64-bit and decimal arithmetic."""
    return stock.global_rollup(_feed(spark, tables_dir))


def negative_closing_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-and-item groups whose closing stock is below zero."""
    totals = stock.global_rollup(_feed(spark, tables_dir))
    return totals.where(F.col("closing_stock") < 0).select(*stock.GROUP_KEY, "closing_stock")


def global_stock_overflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group totals that do not fit the global table's int and decimal(10,2) columns.

    The overflowing groups are quarantined in a fresh folder; the list is read back.
    """
    found = stock.overflowing_groups(stock.global_rollup(_feed(spark, tables_dir)))
    quarantine = f"{run_dir(spark, 'global-stock-overflow')}/groups"
    found.write.parquet(quarantine)
    return spark.read.parquet(quarantine).select(*stock.GROUP_KEY, "column")


def _accepted_groups(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """Conform the feed, quarantine what the tables refuse, return the fitting groups."""
    feed = _feed(spark, tables_dir)
    stock.rejected_rows(feed).write.parquet(f"{work}/rejected_rows")
    # Checkpointed once: both the quarantine and the stored rows read these totals.
    totals = materialize(stock.rollup(stock.accepted_rows(feed)))
    stock.overflowing_groups(totals).write.parquet(f"{work}/rejected_groups")
    return stock.fitting_groups(totals)


def stock_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the conformed feed up into new global_stock rows and append them.

    Returns the appended rows, read back from the table.
    """
    work = run_dir(spark, "stock-rollup")
    table = f"{work}/global_stock"
    copy_table(read_table(spark, tables_dir, "global_stock"), table)
    after = max_id(spark.read.parquet(table))
    groups = _accepted_groups(spark, tables_dir, work)
    new_rows = assign_ids(groups, after, stock.GROUP_ORDER).select(*stock.GLOBAL_COLUMNS)
    append_rows(new_rows, table)
    return spark.read.parquet(table).where(F.col("id") > F.lit(after))


def upsert_global_stock(spark: SparkSession, table: str, groups: DataFrame) -> None:
    """Merge ``groups`` into the versioned global_stock table as a new version.

    Stored rows for the same day and item collapse into one row with the
    group's totals under their smallest id; unmatched groups get new ids.
    Merging the same groups again writes an identical version.
    """
    version = latest_version(spark, table)
    stored = read_latest(spark, table)
    fresh = stock.unmatched_groups(stored, groups)
    new_ids = assign_ids(fresh, max_id(stored), stock.GROUP_ORDER)
    write_version(stock.merge_into_global(stored, groups, new_ids), table, version + 1)


def global_stock_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """global_stock after merging the day-and-item rollup of the feed into it."""
    work = run_dir(spark, "stock-upsert")
    table = f"{work}/global_stock"
    write_version(read_table(spark, tables_dir, "global_stock"), table, 0)
    upsert_global_stock(spark, table, _accepted_groups(spark, tables_dir, work))
    return read_latest(spark, table)


# Reference SQL (DuckDB, tables registered as views under their names).
_ROLLUP_SQL = """
WITH feed AS (
  SELECT stock_date, item_name, coalesce(opening_stock, 0) AS o, coalesce(receipts, 0) AS r,
         coalesce(issues, 0) AS i, coalesce(unit_value, 0) AS u
  FROM warehouse_stock WHERE stock_date IS NOT NULL AND item_name IS NOT NULL
), totals AS (
  SELECT stock_date, item_name, count(*) AS total_rec, CAST(sum(o) AS BIGINT) AS opening_stock,
         CAST(sum(r) AS BIGINT) AS receipts, CAST(sum(i) AS BIGINT) AS issues,
         CAST(sum(o) + sum(r) - sum(i) AS BIGINT) AS closing_stock,
         CAST(sum(CAST(CAST(o AS BIGINT) + r - i AS DECIMAL(20, 0)) * u) AS DECIMAL(38, 2))
           AS closing_value
  FROM feed GROUP BY stock_date, item_name
)
"""

GLOBAL_STOCK_ROLLUP_SQL = _ROLLUP_SQL + "SELECT * FROM totals"

NEGATIVE_CLOSING_STOCK_SQL = _ROLLUP_SQL + """
SELECT stock_date, item_name, closing_stock FROM totals WHERE closing_stock < 0
"""

GLOBAL_STOCK_OVERFLOW_SQL = _ROLLUP_SQL + """
SELECT stock_date, item_name, "column" FROM (
  UNPIVOT (SELECT stock_date, item_name,
                  total_rec NOT BETWEEN -2147483648 AND 2147483647 AS total_rec,
                  opening_stock NOT BETWEEN -2147483648 AND 2147483647 AS opening_stock,
                  receipts NOT BETWEEN -2147483648 AND 2147483647 AS receipts,
                  issues NOT BETWEEN -2147483648 AND 2147483647 AS issues,
                  closing_stock NOT BETWEEN -2147483648 AND 2147483647 AS closing_stock,
                  abs(closing_value) > 99999999.99 AS closing_value
           FROM totals)
  ON total_rec, opening_stock, receipts, issues, closing_stock, closing_value
  INTO NAME "column" VALUE broken)
WHERE broken
"""

WAREHOUSE_STOCK_VIOLATIONS_SQL = """
SELECT id, rule FROM (
  UNPIVOT (SELECT id,
                  stock_date IS NULL AS null_stock_date,
                  warehouse_id IS NULL AS null_warehouse_id,
                  item_name IS NULL AS null_item_name,
                  coalesce(length(warehouse_id) > 45, false) AS long_warehouse_id,
                  coalesce(length(item_name) > 45, false) AS long_item_name,
                  opening_stock IS NULL AS default_opening_stock,
                  receipts IS NULL AS default_receipts,
                  issues IS NULL AS default_issues,
                  unit_value IS NULL AS default_unit_value
           FROM warehouse_stock)
  ON COLUMNS(* EXCLUDE (id)) INTO NAME rule VALUE hit)
WHERE hit
"""

WAREHOUSE_STOCK_DEDUP_SQL = """
SELECT min(id) AS id, stock_date, warehouse_id, item_name, opening_stock, receipts, issues,
       unit_value
FROM warehouse_stock
GROUP BY stock_date, warehouse_id, item_name, opening_stock, receipts, issues, unit_value
"""

STOCK_CARRY_OVER_AUDIT_SQL = """
WITH days AS (
  SELECT warehouse_id, item_name, stock_date, CAST(sum(coalesce(opening_stock, 0)) AS BIGINT) AS opening_stock,
         CAST(sum(CAST(coalesce(opening_stock, 0) AS BIGINT) + coalesce(receipts, 0) - coalesce(issues, 0))
              AS BIGINT) AS closing_stock
  FROM (SELECT DISTINCT * EXCLUDE (id) FROM warehouse_stock)
  WHERE warehouse_id IS NOT NULL AND item_name IS NOT NULL AND stock_date IS NOT NULL
  GROUP BY ALL
)
SELECT now.warehouse_id, now.item_name, now.stock_date, old.stock_date AS previous_date,
       old.closing_stock AS expected_opening, now.opening_stock
FROM days now JOIN days old USING (warehouse_id, item_name)
WHERE old.stock_date = (SELECT max(d.stock_date) FROM days d WHERE d.warehouse_id = now.warehouse_id
                        AND d.item_name = now.item_name AND d.stock_date < now.stock_date)
  AND now.opening_stock <> old.closing_stock
"""

_FITTING_GROUPS_SQL = """
WITH feed AS (
  SELECT stock_date, item_name, coalesce(opening_stock, 0) AS o, coalesce(receipts, 0) AS r,
         coalesce(issues, 0) AS i, coalesce(unit_value, 0) AS u
  FROM warehouse_stock
  WHERE stock_date IS NOT NULL AND warehouse_id IS NOT NULL AND item_name IS NOT NULL
    AND length(warehouse_id) <= 45 AND length(item_name) <= 45
), totals AS (
  SELECT stock_date, item_name, count(*) AS total_rec, sum(o) AS opening_stock,
         sum(r) AS receipts, sum(i) AS issues, sum(o) + sum(r) - sum(i) AS closing_stock,
         sum(CAST(CAST(o AS BIGINT) + r - i AS DECIMAL(20, 0)) * u) AS closing_value
  FROM feed GROUP BY stock_date, item_name
), groups AS (
  SELECT stock_date, item_name, CAST(total_rec AS INTEGER) AS total_rec,
         CAST(opening_stock AS INTEGER) AS opening_stock, CAST(receipts AS INTEGER) AS receipts,
         CAST(issues AS INTEGER) AS issues, CAST(closing_stock AS INTEGER) AS closing_stock,
         CAST(closing_value AS DECIMAL(10, 2)) AS closing_value
  FROM totals
  WHERE total_rec <= 2147483647
    AND opening_stock BETWEEN -2147483648 AND 2147483647
    AND receipts BETWEEN -2147483648 AND 2147483647
    AND issues BETWEEN -2147483648 AND 2147483647
    AND closing_stock BETWEEN -2147483648 AND 2147483647
    AND abs(closing_value) <= 99999999.99
)
"""

STOCK_ROLLUP_JOB_SQL = _FITTING_GROUPS_SQL + """
SELECT (SELECT max(id) FROM global_stock) + row_number() OVER (ORDER BY stock_date, item_name) AS id,
       *
FROM groups
"""

GLOBAL_STOCK_UPSERT_SQL = _FITTING_GROUPS_SQL + """
, stored_keys AS (
  SELECT stock_date, item_name, min(id) AS id FROM global_stock GROUP BY stock_date, item_name
)
SELECT g.id, g.stock_date, g.item_name, g.total_rec, g.opening_stock, g.receipts, g.issues,
       g.closing_stock, g.closing_value
FROM global_stock g ANTI JOIN groups USING (stock_date, item_name)
UNION ALL
SELECT k.id, groups.* FROM groups JOIN stored_keys k USING (stock_date, item_name)
UNION ALL
SELECT (SELECT max(id) FROM global_stock)
       + row_number() OVER (ORDER BY stock_date, item_name), groups.*
FROM groups ANTI JOIN stored_keys USING (stock_date, item_name)
"""
