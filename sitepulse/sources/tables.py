"""Stored tables: Parquet folders, versioned tables and JDBC reads.

Tables are read by name from a folder of ``<name>.parquet`` files or
folders.  A table updated in place (``global_stock`` after a merge) is kept
as numbered versions, so a job never overwrites the files it is reading.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table by name; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def append_rows(rows: DataFrame, path: str) -> None:
    """Append rows to an append-only Parquet table (new files, old ones untouched)."""
    rows.write.mode("append").parquet(path)


def copy_table(source: DataFrame, path: str) -> None:
    """Store ``source`` as a fresh table at ``path``."""
    source.write.mode("errorifexists").parquet(path)


VERSION_COLUMN = "table_version"


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a versioned table (partition pruning picks one folder)."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max(VERSION_COLUMN)).first()[0]
    return versions.where(F.col(VERSION_COLUMN) == F.lit(newest)).drop(VERSION_COLUMN)


def write_version(rows: DataFrame, path: str, version: int) -> None:
    """Write ``rows`` as version ``version`` of a versioned table."""
    rows.write.mode("errorifexists").parquet(f"{path}/{VERSION_COLUMN}={version}")


def latest_version(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).agg(F.max(VERSION_COLUMN)).first()[0]


@dataclass
class ParquetTable:
    """An append-only table kept as a Parquet folder."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The stored rows, or None before the first append."""
        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def append(self, rows: DataFrame) -> None:
        append_rows(rows, self.path)


@dataclass
class JdbcTable:
    """A table in a SQL database reached through Spark's JDBC source."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table; filters on it reach the database as a WHERE clause."""
        return spark.read.jdbc(self.url, self.table, properties=self.properties)

    def read_id_ranges(self, spark: SparkSession, ranges: int, column: str = "id") -> DataFrame:
        """Read in ``ranges`` parallel slices of ``column``.

        The bounds come from the table's own min and max; Spark leaves the
        first and last slice open-ended, so every row is read exactly once
        whatever the split.
        """
        bounds = spark.read.jdbc(
            self.url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.table}) b",
            properties=self.properties).first()
        lo, hi = (bounds[0] or 0), (bounds[1] or 0)
        return spark.read.jdbc(self.url, self.table, column=column, lowerBound=lo,
                               upperBound=max(hi, lo + 1), numPartitions=ranges,
                               properties=self.properties)

    def read_balanced(self, spark: SparkSession, ranges: int, column: str = "id") -> DataFrame:
        """Read in ``ranges`` slices holding about equal numbers of rows.

        A min/max split puts nearly every row in one slice when a few ids lie
        far from the rest.  Here a first read of ``column`` alone (in id
        slices, in parallel) yields approximate quantiles, and each slice is
        a WHERE range between consecutive quantiles.
        """
        ids = self.read_id_ranges(spark, ranges, column).select(column)
        probs = [i / ranges for i in range(1, ranges)]
        bounds = sorted(set(ids.approxQuantile(column, probs, 0.001)))
        return spark.read.jdbc(self.url, self.table, predicates=id_range_predicates(column, bounds),
                               properties=self.properties)

    def append(self, rows: DataFrame) -> None:
        rows.write.jdbc(self.url, self.table, mode="append", properties=self.properties)


def id_range_predicates(column: str, bounds: list) -> list[str]:
    """WHERE clauses that split ``column`` at ``bounds`` (ascending), each row in exactly one.

    The first range is open below and the last open above; a null id falls in
    the first.
    """
    if not bounds:
        return ["1 = 1"]
    clauses = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    clauses += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    clauses.append(f"{column} >= {bounds[-1]}")
    return clauses
