"""Near-duplicate documents by one-permutation hashing over word shingles.

One hash per shingle splits a document's set into bins; the smallest hash of
each bin is its signature, and an empty bin copies one that a fixed random
sequence of bins leads to.  Documents that agree in all bins of a band share a
bucket.  Each bucket proposes a star of pairs around one member, so pairs grow
with the documents and not with the square of a group, and proposed pairs are
confirmed on the full shingle sets.  Buckets whose members are still in
different components after that are compared member by member, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.components import connected_components, stored
from sitepulse.llm.texts import LOWER, groups, mix, span_hashes, word_spans

SHINGLE = 5
# Bins in a band, and the chance that a pair just at the limit misses all bands.
BAND_BINS, MISS = 6, 3e-7
# Bits of the filter that picks the texts to compare: 8 MB, however many there are.
FILTER_BITS = 1 << 26
# Members of a bucket that are compared with each other at once.
BLOCK = 1000

_ODD = np.random.default_rng(7).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)


def band_count(percent: int) -> int:
    """Bands it takes to find pairs that are ``percent`` per cent alike: the lower, the more."""
    agree = (percent / 100) ** BAND_BINS
    return math.ceil(math.log(MISS) / math.log1p(-agree)) if agree < 1 else 1


def shingles(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingle hashes, ascending; and the bounds of the sets.

    Words are compared with ASCII letters in lower case.  A text with fewer
    words than ``width`` has its whole sequence as the only shingle.
    """
    data = LOWER[data]
    start, end, bounds = word_spans(data, offsets)
    word = span_hashes(data, start, end)
    words = np.diff(bounds)
    owner = np.repeat(np.arange(len(words)), words)
    place = np.arange(len(word)) - bounds[:-1][owner]
    joined = np.zeros(len(word), np.uint64)
    for step in range(width):
        inside = place + step < words[owner]
        joined[inside] += word[np.flatnonzero(inside) + step] * _ODD[step]
    first = (place == 0) | (place + width <= words[owner])
    shingle, owner = mix(joined[first]), owner[first]
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    fresh = np.ones(len(shingle), bool)
    fresh[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return shingle[fresh], np.searchsorted(owner[fresh], np.arange(len(words) + 1))


def band_keys(shingle: np.ndarray, bounds: np.ndarray, bands: int) -> np.ndarray:
    """One row of band hashes per set; rows of empty sets mean nothing."""
    sizes, n_bins = np.diff(bounds), bands * BAND_BINS
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # The bin is the hash's leading part, so each bin's smallest comes first.
    bins = ((shingle >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(shingle), bool)
    first[1:] = (bins[1:] != bins[:-1]) | (owner[1:] != owner[:-1])
    signature = np.zeros((len(sizes), n_bins), np.uint64)
    filled = np.zeros((len(sizes), n_bins), bool)
    signature[owner[first], bins[first]] = shingle[first]
    filled[owner[first], bins[first]] = True
    row, column = np.nonzero(~filled & (sizes > 0)[:, None])
    random = np.random.default_rng(11)
    for _ in range(8 * n_bins):
        if not len(row):
            break
        donors = random.integers(0, n_bins, n_bins)
        found = filled[row, donors[column]]
        signature[row[found], column[found]] = signature[row[found], donors[column[found]]]
        row, column = row[~found], column[~found]
    for at in np.unique(row):  # hardly ever: take the next filled bin
        places = np.flatnonzero(filled[at])
        empty = column[row == at]
        signature[at, empty] = signature[at, places[np.searchsorted(places, empty) % len(places)]]
    parts = signature.reshape(len(sizes), bands, BAND_BINS)
    keys = (parts * _ODD[:BAND_BINS]).sum(-1, dtype=np.uint64)
    return mix(keys + np.arange(bands, dtype=np.uint64) * _ODD[9])


def _signatures(bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in groups(batch):
                shingle, bounds = shingles(data, offsets)
                sums = [np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]).astype(np.uint64)
                        for x in (shingle, mix(shingle ^ _ODD[10]))]
                prints = [pa.array((x[bounds[1:]] - x[bounds[:-1]]).view(np.int64)) for x in sums]
                keys = band_keys(shingle, bounds, bands).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(bounds)), *prints,
                     pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32),
                                              pa.array(keys.ravel()))],
                    ["id", "n_shingles", "print_a", "print_b", "bands"])

    return sign


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, members) of the wanted documents, members as 32-bit hashes.

    A bit filter of fixed size passes the wanted ids and a few others, so that
    only sets that are needed cross the network, and no texts.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = (wanted.select(place.alias("at")).groupBy((F.col("at") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).toArrow())
    passes = np.zeros(FILTER_BITS // 64, np.uint64)
    passes[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(passes)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("at").to_numpy().astype(np.uint64)
            chosen = shared.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)
            for rows, data, offsets in groups(batch.filter(pa.array(chosen == 1))):
                shingle, bounds = shingles(data, offsets)
                members = pa.array((shingle >> np.uint64(32)).astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.ListArray.from_arrays(bounds.astype(np.int32), members)],
                    ["id", "members"])

    kind = docs.schema["id"].dataType.simpleString()
    sets = (docs.where(F.col("id").isNotNull()).select("id", "text", place.alias("at"))
            .mapInArrow(build, f"id {kind}, members array<int>"))
    return sets.join(wanted, "id", "left_semi").dropDuplicates(["id"])


def _spanning_links(percent: int):
    """Links between a block's members of different components, as few as join them."""

    def find(block: pd.DataFrame) -> pd.DataFrame:
        ids, component = block["id"].to_numpy(), pd.factorize(block["component"])[0]
        sizes = block["members"].map(len).to_numpy()
        shingle = np.concatenate(block["members"].to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, place, count = np.unique(shingle, return_inverse=True, return_counts=True)
        shared = count[place] > 1
        column = (np.cumsum(count > 1) - 1)[place[shared]]
        owner = owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        step = 4096
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            a, b = np.searchsorted(column, [low, low + step])
            part = np.zeros((len(ids), step), np.float32)
            part[owner[a:b], column[a:b] - low] = 1
            common += part @ part.T
        alike = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
        alike &= component[:, None] != component[None]
        links, group = [], component.copy()
        for a, b in zip(*np.nonzero(np.triu(alike))):
            if group[a] != group[b]:
                group[group == group[b]] = group[a]
                links.append((ids[a], ids[b]))
        return pd.DataFrame(links, columns=["a", "b"]).astype(block["id"].dtype)

    return find


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80) -> DataFrame:
    """Per document: its number of shingles, its component, and whether it stays.

    Two documents are linked when their shared shingles are at least
    ``percent`` per cent of all their distinct ones.  A component holds all
    documents reachable over links and is named by its smallest id; that
    document stays.  A null or wordless text has no shingles, links with
    nothing and stays.  Rows that repeat an id are reported once per row with
    the component of them all; a row without an id stays and has no component.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signed = stored(rows.mapInArrow(
        _signatures(band_count(percent)), f"id {kind}, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>"),
        "signatures")

    # Documents with equal sets form one class; only its first id is compared.
    filled = signed.where("n_shingles > 0 and id is not null")
    prints = ["n_shingles", "print_a", "print_b"]
    classes = filled.groupBy(*prints).agg(F.min("id").alias("first"))
    firsts = filled.join(classes.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    members = firsts.select("id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").count().where("count > 1")
    members = stored(members.join(sizes, "band"), "buckets")

    # The centre of a star is the member with the most company over all bands.
    company = members.groupBy("id").agg(F.sum("count").alias("company"))
    centres = (members.join(company, "id").groupBy("band")
               .agg(F.max_by("id", F.struct("company", "id")).alias("centre")))
    pairs = (members.join(centres, "band").where("id != centre")
             .select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct())
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(_shingle_sets(rows, wanted), "sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("members").alias(f"{name}_members"))
    shared = F.size(F.array_intersect("a_members", "b_members"))
    links = stored(pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * shared >= percent * (F.size("a_members") + F.size("b_members") - shared)).select("a", "b"), "links")
    found = stored(connected_components(links), "components")

    # Buckets with more than one component left: compare their members in blocks.
    of = (members.join(found.withColumnRenamed("node", "id"), "id", "left")
          .withColumn("component", F.coalesce("component", "id")))
    open_buckets = (of.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                           F.first("count").alias("count"),
                                           F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("content"))
                    .where("least != most and count > 2")
                    .groupBy("content", "count").agg(F.min("band").alias("band")))
    parts = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = (of.drop("count").join(open_buckets, "band").withColumn("parts", parts).withColumn("own", own)
              .select("id", "component", "band", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .select("id", "component", "band", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))
    more = (blocks.join(sets, "id").groupBy("band", "x", "y")
            .applyInPandas(_spanning_links(percent), f"a {kind}, b {kind}"))
    more = stored(more, "more-links")
    if not more.isEmpty():
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
                                     .union(more.select("a", "a")))

    # Back from classes to documents.
    named = (classes.join(found.withColumnRenamed("node", "first"), "first", "left")
             .select(*prints, F.coalesce("component", "first").alias("component_id")))
    result = signed.drop("bands").join(named, prints, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return (result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
