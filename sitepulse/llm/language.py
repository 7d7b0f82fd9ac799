"""Language identification by prediction by partial matching over bytes.

Every language gets a tree of byte contexts up to three bytes long.  A byte
seen in its context costs its share there; an unseen one costs an escape and is
looked up in the next shorter context, among the bytes not excluded above.  The
statistics are frozen after training, so the code length of a byte depends only
on the bytes just before it: each tree becomes a table from (context, byte) to
bits, and a text's language is the one that codes it shortest.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.texts import LOWER, groups

# Byte quadruples rarer than this share of a language's bytes are not kept,
# which bounds a language to half a million of them.
LEAST_SHARE = 2e-6
# Cells (context x byte) of a language's code length table at most (4 bytes each);
# its most frequent contexts are kept within it.
TREE_CELLS = 1_500_000
UNDETERMINED = "und"

GRAMS = "lang string, gram bigint, n bigint"


def _folded(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lower-cased bytes (ASCII and the Latin letters after 0xC3), three blanks before each text."""
    low = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
                              & (data[1:] != 0x97)) + 1
    low[accented] += 0x20
    out = np.full(len(data) + 3 * (len(offsets) - 1), 0x20, np.uint8)
    body = np.ones(len(out), bool)
    pads = offsets[:-1] + 3 * np.arange(len(offsets) - 1)
    for step in range(3):
        body[pads + step] = False
    out[body] = low
    return out


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)


def count_grams(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Occurrences of every four bytes per language, summed within tasks before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(langs):
                for _, data, offsets in groups(batch.filter(pa.array(langs == lang))):
                    text = _folded(data, offsets).astype(np.uint32)
                    if len(text) < 4:
                        continue
                    grams = text[:-3] << 24 | text[1:-2] << 16 | text[2:-1] << 8 | text[3:]
                    starts = (offsets[1:-1] + 3 * np.arange(1, len(offsets) - 1))[:, None] - [3, 2, 1]
                    grams = np.delete(grams, starts[starts >= 0])
                    keys, counts = np.unique(grams, return_counts=True)
                    old = totals.get(lang)
                    totals[lang] = (keys, counts) if old is None else _summed(
                        [old[0], keys], [old[1], counts])
        for lang, (keys, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys)), pa.array(keys.astype(np.int64)),
                 pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"),
                       F.col(text_col).cast("string").alias("text"))
    return (rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
            .mapInArrow(count, GRAMS).groupBy("lang", "gram").agg(F.sum("n").alias("n")))


@dataclass
class ContextTree:
    """One language's code lengths in bits: ``bits[context * size + symbol]``."""

    symbol: np.ndarray   # byte -> symbol
    size: int
    pair: np.ndarray     # two symbols -> node
    context: np.ndarray  # node and the symbol before it -> context
    bits: np.ndarray

    def costs(self, folded: np.ndarray) -> np.ndarray:
        """Bits of every byte after the first three."""
        text = self.symbol[folded]
        node = self.pair[text[1:-2] * self.size + text[2:-1]]
        return self.bits[self.context[node * self.size + text[:-3]] * self.size + text[3:]]


@dataclass
class LanguageModel:
    """A context tree of its own for every language."""

    languages: list[str]
    trees: list[ContextTree]

    def lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text under each language."""
        total = np.zeros((len(offsets) - 1, len(self.trees)))
        filled = np.flatnonzero(np.diff(offsets) > 0)
        if not len(filled):
            return total
        folded = _folded(data, offsets)
        # The first byte of text i is padded symbol offset + 3 i + 3.
        begin = (offsets[:-1] + 3 * np.arange(len(offsets) - 1))[filled]
        edges = np.stack([begin, begin + np.diff(offsets)[filled]], 1).ravel()
        for place, tree in enumerate(self.trees):
            cost = np.append(tree.costs(folded), np.float32(0))
            total[filled, place] = np.add.reduceat(cost, edges, dtype=np.float64)[::2]
        return total


def _escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities in contexts with these counts, given those in the next shorter ones."""
    n, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
    seen = counts > 0
    rest = np.where(seen, 0, shorter).sum(-1, keepdims=True)
    full = rest <= 1e-12
    found = counts / np.maximum(np.where(full, n, n + kinds), 1)
    escape = kinds / np.maximum(n + kinds, 1) / np.maximum(rest, 1e-12)
    return np.where(n == 0, shorter, np.where(seen, found, escape * shorter))


def build_tree(gram: np.ndarray, n: np.ndarray, cells: int = TREE_CELLS) -> ContextTree:
    """A language's context tree and its code lengths from counted byte quadruples."""
    quad = np.stack([gram >> 24 & 255, gram >> 16 & 255, gram >> 8 & 255, gram & 255])
    seen = np.unique(np.append(quad, 0x20))
    symbol = np.full(256, len(seen), np.int32)  # all unseen bytes are alike to the tree
    symbol[seen] = np.arange(len(seen))
    size, unseen = len(seen) + 1, 256 - len(seen)
    a, b, c, s = symbol[quad].astype(np.int64)

    def counted(context: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        kept = contexts[place] == context
        return np.bincount(place[kept] * size + s[kept], n[kept], len(contexts) * size).reshape(-1, size)

    none = np.full((1, size), 1 / 256)
    none[:, -1] = unseen / 256 or 1e-6
    order0 = _escaped(counted(np.zeros_like(c), np.zeros(1, np.int64)), none)
    order1 = _escaped(counted(c, np.arange(size)), order0)

    def frequent(context: np.ndarray, most: int) -> np.ndarray:
        found, place = np.unique(context, return_inverse=True)
        order = np.argsort(-np.bincount(place, n), kind="stable")[:max(most, 1)]
        return np.sort(found[order])

    most = max(cells // size, 2)
    pairs = frequent(b * size + c, most // 4)
    order2 = _escaped(counted(b * size + c, pairs), order1[pairs % size])
    triple = (a * size + b) * size + c
    inside = np.isin(triple % size**2, pairs)
    triples = frequent(np.where(inside, triple, triple[inside][0]), most - len(pairs))
    parent = np.searchsorted(pairs, triples % size**2)
    order3 = _escaped(counted(triple, triples), order2[parent])

    # Contexts: single symbols, then pairs, then triples.
    node = np.tile(np.arange(size, dtype=np.int32), size)
    node[pairs] = size + np.arange(len(pairs))
    context = np.repeat(np.arange(size + len(pairs), dtype=np.int32), size)
    context[(size + parent) * size + triples // size**2] = size + len(pairs) + np.arange(len(triples))
    bits = -np.log2(np.maximum(np.concatenate([order1, order2, order3]), 1e-12))
    bits[:, -1] += np.log2(max(unseen, 1))  # which of the unseen bytes it is
    return ContextTree(symbol, size, node, context, bits.astype(np.float32).ravel())


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel | None:
    """A model of every language in ``docs``; null texts and languages are left out.

    Counts cover every given text.  Each language's tree is built in a task and
    has a size limit of its own, so further languages take nothing from it.
    Without any usable text there is no model.
    """
    def build(grams: pa.Table) -> pa.Table:
        grams = grams.sort_by("gram")
        tree = build_tree(grams["gram"].to_numpy(), grams["n"].to_numpy())
        return pa.table({"lang": grams["lang"][:1].combine_chunks(), "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    grams = count_grams(docs, lang_col, text_col).persist()
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = grams.join(totals, "lang").where(F.col("n") >= F.col("total") * LEAST_SHARE).drop("total")
    rows = kept.groupBy("lang").applyInArrow(build, "lang string, tree binary").collect()
    grams.unpersist()
    rows.sort(key=lambda row: row.lang)
    return LanguageModel([r.lang for r in rows], [pickle.loads(r.tree) for r in rows]) if rows else None


def predict(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Per row: the language that codes the whole text shortest, and its posterior share.

    A null text, or one without any letter, is ``und`` with score 0, as is
    every text when there is no model.  Other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"),
                       F.when(text.rlike(r"\p{L}"), text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*(model.languages if model else []), UNDETERMINED], dtype=object)
        for batch in batches:
            for part, data, offsets in groups(batch):
                best = np.full(part.num_rows, len(names) - 1)
                share = np.zeros(part.num_rows)
                if model and len(data):
                    filled = np.diff(offsets) > 0
                    bits = model.lengths(data, offsets)
                    best[filled] = bits.argmin(1)[filled]
                    over = np.minimum(bits - bits.min(1, keepdims=True), 1000)
                    share[filled] = (1 / np.exp2(-over).sum(1))[filled]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names[best], pa.string()), pa.array(share)],
                    ["id", "lang_pred", "score"])

    found = rows.mapInArrow(score, f"id {kind}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)
