"""Connected components of a distributed edge list, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.session import ensure_checkpoint_dir, new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: lineage ends there."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Alternates two steps that hang every node's neighbours on its smallest
    neighbour, until each component is one star.  Edges never outgrow the
    input, and chains shorten by a constant factor per round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a"))
    edges = edges.select("a", "b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        hung = edges.join(least, "a")
        edges = (hung.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", "least")).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())
