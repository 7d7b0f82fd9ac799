"""Mixing sources to target weights: whole documents, drawn in exact shares and dealt to output shards.

Each source's documents are put in a random order by a hash and cut into blocks.
Its target says how many blocks are drawn, over and over again if it exceeds the
source; the last block is filled document by document.  A tree splits the drawn
blocks among the output shards: at each node a multivariate hypergeometric draw
decides how many blocks of every source go to the left half.  So each shard holds
the sources in about the mixture's shares, and no block twice unless it was drawn
twice.  All draws are keyed, so a rerun gives the same mixture.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.components import stored

WORD = r"[^\x20\x09-\x0D]+"
SHARDS, SEED = 64, 7
# No document is taken more often than this.
MOST_COPIES = 3
# A source has up to 2^16 blocks, of about this many documents or more.
BLOCK_BITS, BLOCK_DOCS = 16, 64
# The hypergeometric draws work on fewer blocks than this altogether.
MOST_BLOCKS = 500_000_000


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_COPIES) -> list[float]:
    """Shares of the total size by weight, none above ``most`` times its own size.

    What a full source can't take is shared among the others by weight, until
    none is above its bound.
    """
    found, left, weight = [0.0] * len(sizes), float(sum(sizes)), float(sum(weights))
    # The sources that reach their bound first are those with least size for their weight.
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        found[i] = min(float(most * sizes[i]), left * weights[i] / weight)
        left, weight = left - found[i], weight - weights[i]
    return found


def shard_quotas(quotas: np.ndarray, shard: int, shards: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """(first, count) of the blocks of each source that a shard receives.

    Walks from the root to the shard's leaf.  A node's draw depends on the seed
    and the node alone, so all shards agree on it without talking to each other.
    """
    low, high, first, here = 0, shards, np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        random = np.random.Generator(np.random.Philox(key=[seed, low * shards + high]))
        share = int(here.sum()) * (middle - low) // (high - low)
        left = random.multivariate_hypergeometric(here, share, method="marginals")
        if shard < middle:
            high, here = middle, left
        else:
            low, first, here = middle, first + left, here - left
    return first, here


def _last_draws(table: pa.Table) -> pa.Table:
    """The documents of a source's last block that still fit, in random order."""
    order, place = np.unique(table["key"].to_numpy(), return_inverse=True)
    size = np.bincount(place, table["size"].to_numpy()).astype(np.int64)
    left, taken = table["left"][0].as_py(), []
    for key, words in zip(order.tolist(), size.tolist()):
        if words <= left:
            taken.append(key)
            left -= words
    return pa.table({"number": pa.array([table["number"][0].as_py()], pa.int32()),
                     "last_keys": pa.array([taken], pa.list_(pa.int64()))})


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), shards: int = SHARDS, seed: int = SEED,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, text, source, size, source_size, target, draws): every document's place in the mixture.

    ``size`` is the number of words.  The sources in code-point order, null
    last, have the given weights, repeating; together their targets make up the
    size of all documents, and none exceeds three times its source's size.
    ``draws`` lists, for every time that the document is taken, its shard and a
    random place there; it is empty for documents left out.  A null text has
    size 0.  Rows that agree in id, size and source are taken equally often.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"),
                        words.alias("size"))
    # Keys without the sign bit: a prefix of a key is its block.
    sized = sized.withColumn("key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size"), 1))
    block_of = lambda bits: F.call_function("shiftright", F.col("key"), F.lit(63) - bits)
    rows = stored(sized.select("source", "size", "key"), "mix-sizes")
    cells = stored(rows.groupBy("source", block_of(F.lit(BLOCK_BITS)).alias("cell"))
                   .agg(F.sum("size").alias("words"), F.count("*").alias("docs")), "mix-cells")
    sources = cells.groupBy("source").agg(F.sum("words").alias("words"), F.sum("docs").alias("docs")).collect()
    # Python compares text by code point.
    sources.sort(key=lambda s: (s["source"] is None, s["source"] or ""))
    sizes = [s["words"] for s in sources]
    share = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    most_bits = min(BLOCK_BITS, int(math.log2(MOST_BLOCKS / (MOST_COPIES * max(len(sources), 1)))))
    bits = [min(most_bits, max(0, int(math.log2(s["docs"] / BLOCK_DOCS)))) for s in sources]
    table = spark.createDataFrame(
        [(i, s["source"], s["words"], share[i], bits[i]) for i, s in enumerate(sources)],
        f"number int, source {docs.schema[source_col].dataType.simpleString()}, source_size long, target double, bits int")

    draws = _drawn_blocks(rows, cells, table, shards, seed, block_of)
    known = table.withColumnRenamed("source", "of_source")
    placed = (sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("of_source")))
              .withColumn("block", block_of(F.col("bits"))).join(draws, ["number", "block"], "left"))
    last = F.when(F.array_contains("last_keys", F.col("key")), F.array("last_shard")).otherwise(F.array().cast("array<int>"))
    taken = F.concat(F.coalesce("shards", F.array().cast("array<int>")), last)
    place = lambda shard, copy: F.struct(shard.alias("shard"), F.xxhash64(F.lit(seed), "key", copy).alias("place"))
    return placed.select(F.col("id").alias(id_col), F.col("text").alias(text_col), F.col("source").alias(source_col),
                         "size", "source_size", "target", F.transform(taken, place).alias("draws"))


def _drawn_blocks(rows: DataFrame, cells: DataFrame, table: DataFrame, shards: int, seed: int, block_of) -> DataFrame:
    """(number, block, shards, last_shard, last_keys) for every block that is drawn.

    ``shards`` has an entry for each time the whole block is drawn; of a
    source's last block, the documents in ``last_keys`` go to ``last_shard``.
    """
    spark = rows.sparkSession
    known = table.withColumnRenamed("source", "of_source")
    same = lambda frame: frame.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("of_source")))
    of_source = Window.partitionBy("number").orderBy("block")
    blocks = (same(cells).withColumn("block", F.call_function("shiftright", F.col("cell"), F.lit(BLOCK_BITS) - F.col("bits")))
              .groupBy("number", "block", "source_size", "target").agg(F.sum("words").alias("words"))
              .withColumn("order", F.row_number().over(of_source) - 1)
              .withColumn("before", F.sum("words").over(of_source) - F.col("words"))
              .withColumn("blocks", F.count("*").over(Window.partitionBy("number"))))
    begins = F.col("before") + F.col("pass") * F.col("source_size")
    drawn = (blocks.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1))))
             .withColumn("left", F.col("target") - begins).where("left > 0")
             .withColumn("draw", (F.col("pass") * F.col("blocks") + F.col("order")).cast("long"))
             .select("number", "block", "draw", "left", (F.col("words") <= F.col("left")).alias("whole")))
    drawn = stored(drawn, "mix-blocks")
    quotas = np.zeros(table.count(), np.int64)
    for row in drawn.groupBy("number").agg(F.max("draw").alias("last")).collect():
        quotas[row["number"]] = row["last"] + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                first, count = shard_quotas(quotas, shard, shards, seed)
                number = np.repeat(np.arange(len(count), dtype=np.int32), count)
                start = np.repeat(first - (np.cumsum(count) - count), count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number), pa.array(start + np.arange(len(number))),
                     pa.array(np.full(len(number), shard, np.int32))], ["number", "draw", "shard"])

    dealt = spark.range(shards).mapInArrow(deal, "number int, draw long, shard int")
    placed = drawn.join(dealt, ["number", "draw"])
    edges = placed.where("NOT whole").select("number", F.col("block").alias("last_block"), F.floor("left").alias("left"))
    last = (same(rows).join(F.broadcast(edges), "number").where(block_of(F.col("bits")) == F.col("last_block"))
            .select("number", "key", "size", "left").groupBy("number")
            .applyInArrow(_last_draws, "number int, last_keys array<long>"))
    each = placed.groupBy("number", "block").agg(
        F.collect_list(F.when(F.col("whole"), F.col("shard"))).alias("shards"),
        F.max(F.when(~F.col("whole"), F.col("shard"))).alias("last_shard"))
    return each.join(last, "number", "left").withColumn("last_keys", F.when(F.col("last_shard").isNotNull(), F.col("last_keys")))


def shuffled_copies(mixed: DataFrame) -> DataFrame:
    """One row per drawn copy, gathered by shard and in random order there, ready to be written."""
    copies = mixed.select("*", F.inline("draws")).drop("draws")
    return copies.repartition("shard").sortWithinPartitions("shard", "place")


def words_taken(mixed: DataFrame) -> Column:
    """How many words of a document the mixture takes, repeats counted."""
    return mixed["size"] * F.size(mixed["draws"])
