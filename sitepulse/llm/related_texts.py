"""Related texts of a whole corpus, found through an inverted index sharded by term.

One pass counts in how many documents each term stands, a second one posts every
text under its weightiest terms by BM25.  A fixed share of the texts are seeds.
Each text meets the seeds of its terms in a join, wherever in the corpus they
are, and goes to the one for which it scores highest.  Texts are known by a hash,
so copies count as one and no row needs an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.texts import LETTERS, LOWER, groups, span_hashes, word_spans

K1, B = 1.2, 0.75
# Words are hashed to so many terms, which bounds the table of their frequencies.
TERM_BITS = 22
# Terms that a text is posted under and asks for; one text in so many is a seed.
TERMS, SEED_EVERY = 8, 8
# Seeds that a term leads to: those in which it weighs most.
SEEDS_PER_TERM = 4

_WORDS = -1  # stands for the length of all texts among the counted terms
_TEXTS = -2


def text_key(text: Column | str) -> Column:
    """The hash that a text is known by; a null text counts as an empty one."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (text, term) with occurrences, and every text's length in words."""
    data = LOWER[data]
    start, end, bounds = word_spans(data, offsets, LETTERS)
    size = np.diff(bounds)
    term = (span_hashes(data, start, end) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    pairs, often = np.unique(np.repeat(np.arange(len(size)), size) << TERM_BITS | term, return_counts=True)
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1), often, size


def term_frequencies(texts: DataFrame) -> DataFrame:
    """(term, n): the texts that hold each term, and under two negative terms all words and texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words, rows = np.zeros(1 << TERM_BITS, np.int64), 0, 0
        for batch in batches:
            for part, data, offsets in groups(batch):
                _, term, _, size = _terms(data, offsets)
                np.add.at(held, term, 1)
                words, rows = words + int(size.sum()), rows + part.num_rows
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, [_WORDS, _TEXTS]).astype(np.int32)),
                                          pa.array(np.append(held[found], [words, rows]))], ["term", "n"])

    return texts.select("text").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def postings(texts: DataFrame) -> DataFrame:
    """(text_key, term, weight): every distinct text under its weightiest terms."""
    counted = term_frequencies(texts).toArrow()  # at most one row per hashed term
    term, n = counted["term"].to_numpy(), counted["n"].to_numpy()
    rows, words = (int(n[term == x].sum()) for x in (_TEXTS, _WORDS))
    rarity = np.zeros(1 << TERM_BITS, np.float32)
    # A term of a single text leads nowhere.
    shared = (term >= 0) & (n > 1)
    rarity[term[shared]] = np.log1p((rows - n[shared] + 0.5) / (n[shared] + 0.5))
    known = texts.sparkSession.sparkContext.broadcast((rarity, max(words / max(rows, 1), 1)))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, mean = known.value
        for batch in batches:
            for part, data, offsets in groups(batch):
                owner, term, often, size = _terms(data, offsets)
                weight = rarity[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * size[owner] / mean))
                told = np.flatnonzero(weight > 0)
                told = told[np.lexsort((-weight[told], owner[told]))]
                first = np.searchsorted(owner[told], owner[told])
                told = told[np.arange(len(told)) - first < TERMS]
                ends = np.searchsorted(owner[told], np.arange(part.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[told].astype(kind)))
                         for x, kind in ((term, np.int32), (weight, np.float32))]
                yield pa.RecordBatch.from_arrays([part.column("text_key"), *lists], ["text_key", "terms", "weights"])

    return (texts.select("text_key", "text")
            .mapInArrow(post, "text_key bigint, terms array<int>, weights array<float>")
            .dropDuplicates(["text_key"])
            .select("text_key", F.explode(F.arrays_zip("terms", "weights")).alias("posting"))
            .select("text_key", F.col("posting.terms").alias("term"), F.col("posting.weights").alias("weight")))


def related_seeds(posted: DataFrame) -> DataFrame:
    """(text_key, seed): for every text that shares a term with a seed, the seed it suits best.

    ``posted`` is read twice.  A seed leads to itself, so texts gather around it.
    """
    is_seed = lambda key: F.pmod(F.col(key), F.lit(SEED_EVERY)) == 0
    heaviest = Window.partitionBy("term").orderBy(F.desc("weight"), "text_key")
    seeds = (posted.where(is_seed("text_key")).withColumn("place", F.row_number().over(heaviest))
             .where(F.col("place") <= SEEDS_PER_TERM).select("term", F.col("text_key").alias("seed")))
    scores = (posted.where(~is_seed("text_key")).join(seeds, "term")
              .groupBy("text_key", "seed").agg(F.sum("weight").alias("score")))
    return scores.groupBy("text_key").agg(F.max(F.struct("score", "seed"))["seed"].alias("seed"))
