"""Approximate nearest neighbours over balanced posting lists.

Vectors are dealt to lists by their nearest centroid; one near a boundary also
goes to the other lists that are almost as near.  A query finds its lists by
walking a graph of the centroids: it starts from the nearest landmarks, which
are spread over all regions, and follows links to near centroids for as long as
they lie within a ratio of the nearest distance.  Lists are split into blocks of
bounded size, on the side of the vectors and of the queries, so a frequent
vector makes more blocks and not a larger one, and every block returns its best
matches by exact distance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.llm.components import stored

# Lists hold about so many vectors, until there are this many times the square
# root of all vectors; from there on both their number and their size grow.
LIST_ROWS, LISTS_PER_ROOT = 400, 16
# Centroids are fitted on so many vectors for each list, and on this many at least.
SAMPLE_PER_LIST, LEAST_SAMPLE = 20, 20_000
# A vector joins up to this many lists that are at most so much farther than its nearest.
COPIES, COPY_RATIO = 3, 1.03
# Lists this much farther than a query's nearest are searched too, and as many
# more as it takes to meet this many vectors.
SEARCH_RATIO, LEAST_CANDIDATES = 1.25, 2000
BLOCK_ROWS = 4000
# Links from each centroid to its nearest ones; landmarks per square root of the centroids.
LINKS, LANDMARKS_PER_ROOT = 16, 4


def _squares(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    product = rows @ centroids.T
    return np.maximum((rows**2).sum(1)[:, None] - 2 * product + (centroids**2).sum(1), 0)


class CentroidGraph:
    """Centroids linked to near ones, and all regions to each other through landmarks.

    Each landmark is the centroid farthest from those chosen before it, so even
    regions without a link between them hold one.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        count = len(centroids)
        marks, far = [0], _squares(centroids, centroids[:1])[:, 0]
        nearest = np.zeros(count, np.int64)
        while len(marks) < min(count, math.ceil(LANDMARKS_PER_ROOT * math.sqrt(count))):
            marks.append(int(far.argmax()))
            new = _squares(centroids, centroids[marks[-1:]])[:, 0]
            nearest[new < far] = len(marks) - 1
            far = np.minimum(far, new)
        self.landmarks = np.array(marks)
        links: list[set] = [set() for _ in range(count)]
        for low in range(0, count, 1000):
            near = np.argpartition(_squares(centroids[low:low + 1000], centroids), min(LINKS, count - 1), axis=1)
            for node, others in enumerate(near[:, :LINKS + 1].tolist(), low):
                for other in [*others, marks[nearest[node]]]:
                    links[node].add(other)
                    links[other].add(node)
        self.links = [np.array(sorted(x), np.int64) for x in links]

    def search(self, query: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The lists to look into, nearest first: those within the ratio, and enough to meet some vectors."""
        seen = np.zeros(len(self.centroids), bool)
        heap: list[tuple[float, int]] = []

        def meet(nodes: np.ndarray) -> None:
            nodes = nodes[~seen[nodes]]
            seen[nodes] = True
            for item in zip(np.sqrt(((self.centroids[nodes] - query) ** 2).sum(1)).tolist(), nodes.tolist()):
                heapq.heappush(heap, item)

        meet(self.landmarks)
        found: list[tuple[float, int]] = []
        least, met = math.inf, 0
        while heap:
            far, node = heapq.heappop(heap)
            if far > SEARCH_RATIO * least and met >= LEAST_CANDIDATES:
                break
            least = min(least, far)
            met += int(sizes[node])
            found.append((far, node))
            meet(self.links[node])
        # The walk passes centroids that turn out to be far once nearer ones are found.
        found.sort()
        order = np.array([node for _, node in found])
        before = np.cumsum(sizes[order]) - sizes[order]
        return order[(np.array([far for far, _ in found]) <= SEARCH_RATIO * least) | (before < LEAST_CANDIDATES)]


def balanced_centroids(sample: np.ndarray, lists: int, steps: int = 12) -> np.ndarray:
    """k-means in which a cluster's size adds to the distance, so that lists even out."""
    random = np.random.default_rng(5)
    centroids = sample[random.choice(len(sample), lists, replace=False)].astype(np.float32)
    penalty = np.zeros(lists, np.float32)
    for _ in range(steps):
        far = _squares(sample, centroids)
        own = (far + penalty).argmin(1)
        sizes = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        filled = sizes > 0
        centroids[filled] = sums[filled] / sizes[filled, None]
        scale = float(far.min(1).mean())
        penalty += 0.1 * scale * (sizes / sizes.mean() - 1).clip(-1, 2).astype(np.float32)
    return centroids


def usable(vector: str) -> Column:
    """Whether a vector has a direction: neither null nor zero, all components finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (F.col(vector).isNotNull() & F.forall(vector, number)
            & F.exists(vector, lambda x: x != 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
            vector_col: str = "embedding", k: int = 10) -> DataFrame:
    """(query_id, rank, neighbour id, score): each query's ``k`` nearest vectors found.

    ``queries`` has the same columns as ``vectors``; a query never finds the row
    of its own id.  The score is the Euclidean distance of the original vectors
    in double precision; equal ones rank by smaller id.  Vectors that are null,
    zero, hold null or non-finite components, or have another length than most,
    take no part, on either side.  Of several rows with one id, the one with the
    smallest vector counts, compared component by component.  Tables without a
    usable vector give an empty result.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    # Vectors of single precision are moved as such and compared in double precision.
    single = all(x.schema[vector_col].dataType == T.ArrayType(T.FloatType()) for x in (vectors, queries))
    vector = "array<float>" if single else "array<double>"
    take = lambda frame: (frame.select(F.col(id_col).alias("id"), F.col(vector_col).cast(vector).alias("v"))
                          .where(F.col("id").isNotNull() & usable("v")))
    result = f"query_id {kind}, id {kind}, score double"
    lengths = take(vectors).groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return (spark.createDataFrame([], result)
                .select("query_id", F.lit(1).alias("rank"), F.col("id").alias(id_col), "score"))
    one = lambda frame: take(frame).where(F.size("v") == lengths["size"]).groupBy("id").agg(F.min("v").alias("v"))
    rows, asked = one(vectors), one(queries)
    # Among equal vectors only the smallest ids can be listed, beside the query's own.
    alike = Window.partitionBy("v").orderBy("id")
    rows = stored(rows.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1).drop("place"), "vectors")
    wanted = max(1, int(min(lengths["count"] / LIST_ROWS, LISTS_PER_ROOT * math.sqrt(lengths["count"]))))
    drawn = (rows.orderBy(F.xxhash64("id"), "id").limit(max(LEAST_SAMPLE, SAMPLE_PER_LIST * wanted))
             .select("v").toArrow())
    # A frequent vector counts once, or several centroids would settle on it.
    sample = np.unique(_matrix(drawn["v"]).astype(np.float32), axis=0)
    many = min(wanted, len(sample))
    centroids = balanced_centroids(sample, many)
    shared = spark.sparkContext.broadcast(centroids)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                part = batch.slice(low, 2000)
                far = np.sqrt(_squares(_matrix(part.column("v")).astype(np.float32), shared.value))
                near = np.argsort(far, axis=1, kind="stable")[:, :COPIES]
                least = np.take_along_axis(far, near, 1)
                row, place = np.nonzero(least <= COPY_RATIO * least[:, :1])
                copied = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [copied.column("id"), copied.column("v"), pa.array(near[row, place].astype(np.int32))],
                    ["id", "v", "list"])

    postings = stored(rows.mapInArrow(deal, f"id {kind}, v {vector}, list int"), "postings")
    sizes = np.zeros(many, np.int64)
    for row in postings.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    graph = spark.sparkContext.broadcast((CentroidGraph(centroids), sizes))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            walk, held = graph.value
            found = [walk.search(q, held) for q in _matrix(batch.column("v")).astype(np.float32)]
            row = np.repeat(np.arange(len(found)), [len(x) for x in found])
            copied = batch.take(pa.array(row))
            places = np.concatenate([np.zeros(0, np.int32), *found]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([copied.column("id"), copied.column("v"), pa.array(places)],
                                             ["id", "v", "list"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best of a block for each query that looks into it."""
        out: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if left.num_rows and right.num_rows:
            ids, members = right["id"].to_numpy(), _matrix(right["v"]).astype(np.float64)
            for query, asked_for in zip(left["id"].to_pylist(), _matrix(left["v"]).astype(np.float64)):
                score = np.sqrt(((members - asked_for) ** 2).sum(1))
                score[ids == query] = np.inf
                bound = np.partition(score, k - 1)[k - 1] if len(score) > k else np.inf
                best = np.flatnonzero((score <= bound) & (score < np.inf))
                best = best[np.lexsort((ids[best], score[best]))][:k]
                out["query_id"] += [query] * len(best)
                out["id"] += ids[best].tolist()
                out["score"] += score[best].tolist()
        id_type = right.schema.field("id").type
        return pa.table(out, pa.schema([("query_id", id_type), ("id", id_type), ("score", pa.float64())]))

    routed = stored(asked.mapInArrow(route, f"id {kind}, v {vector}, list int"), "routed-queries")
    asking = routed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("asking"))
    holding = postings.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("holding"))
    parts = asking.join(holding, "list")
    spot = lambda count: F.array(F.pmod(F.xxhash64("id"), F.col(count)).cast("int"))
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    place = lambda frame, row, column: (frame.join(parts, "list").withColumn("row", F.explode(row))
                                        .withColumn("column", F.explode(column)).select("id", "v", "list", "row", "column"))
    block = ["list", "row", "column"]
    found = (place(routed, spot("asking"), every("holding")).groupBy(*block)
             .cogroup(place(postings, every("asking"), spot("holding")).groupBy(*block))
             .applyInArrow(compare, result).dropDuplicates(["query_id", "id"]))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
