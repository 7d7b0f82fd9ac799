"""Toxicity scores from two class-conditional Kneser-Ney word models.

One model learns how toxic texts continue, the other how ordinary ones do.
Both back off from word pairs to words, from words to their beginnings, and from
there to counts shared by both classes.  As usual for this smoothing, an
expression counts by how many different neighbours it has, so copies of one
text do not add up.  An expression whose class counts do not differ beyond
chance keeps only the shared counts: both models give it the same probability
and it says nothing.  A text's score is the difference of the two
log-likelihoods per word, turned into a probability by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.samples import labelled_texts
from sitepulse.llm.texts import GROUP_BYTES, LETTERS, LOWER, groups, mix, runs, span_hashes, word_spans

DISCOUNT = 0.75
# Least likelihood-ratio statistic for class counts to count as different.
LEAST_EVIDENCE = 20.0

# An expression also has to be at least e times likelier in one class: classes
# that mix languages or subjects differently are no sign of toxicity.
LEAST_DIFFERENCE = 1.0
# Lengths in bytes of the word beginnings that a word backs off to.
BEGINNINGS = (4, 5, 6, 7, 8, 10)
# The pairs that end in one word are counted in so many parts, since some words are everywhere.
PARTS = 4
# Differences within one such part of 1 enter the logistic curve by their mean and number.
CURVE_STEPS = 10_000

_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per lower-cased word its hash and those of its beginnings; per text the bounds of its words."""
    data = LOWER[data]
    start, end, bounds = word_spans(data, offsets, LETTERS)
    return span_hashes(data, start, end), span_hashes(data, start, end, BEGINNINGS), bounds


def _previous(word: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What stands one place earlier in the same text; 0 at its start."""
    before = np.zeros_like(word)
    before[1:] = word[:-1]
    before[bounds[:-1][np.diff(bounds) > 0]] = 0
    return before


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + word)


@dataclass
class ToxicityModel:
    """Log-likelihood differences of telling expressions, and the logistic curve over their mean."""

    keys: np.ndarray
    values: np.ndarray
    slope: float = 1.0
    middle: float = 0.0

    def __post_init__(self):
        order = np.argsort(self.keys)
        self.keys, self.values = self.keys[order], self.values[order]
        self.near = np.zeros(1 << 16, bool)  # passes the few hashes that may be in the table
        self.near[(self.keys >> np.uint64(48)).astype(np.int64)] = True

    def differences(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: toxic minus ordinary log-likelihood, per word."""
        word, beginnings, bounds = _words(data, offsets)
        value = np.zeros(len(word))
        # The longest expression that the models know decides.
        for keys in (*beginnings, word, _pair_keys(_previous(word, bounds), word)):
            at = np.flatnonzero(self.near[(keys >> np.uint64(48)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
            hit = self.keys[place] == keys[at]
            value[at[hit]] = self.values[place[hit]]
        sums = np.concatenate([[0], np.cumsum(value)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def count_pairs(texts: DataFrame) -> DataFrame:
    """(before, word, toxic, ordinary): after how many different words each pair stands in a class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in groups(batch, size=2 * GROUP_BYTES):
                word, _, bounds = _words(data, offsets)
                before = _previous(word, bounds)
                # What stands before a pair is only told apart among that pair's own: 31 bits and the class.
                earlier = (_previous(before, bounds) >> np.uint64(33)).astype(np.int64)
                toxic = np.repeat(rows.column("label").to_numpy(), np.diff(bounds))
                earlier = earlier << 1 | (toxic == 1)
                # Rows in this order share most of their bytes, which keeps the shuffle small.
                order = np.lexsort((earlier, before, word))
                word, before, earlier = word[order], before[order], earlier[order]
                new = np.ones(len(word), bool)
                new[1:] = (word[1:] != word[:-1]) | (before[1:] != before[:-1]) | (earlier[1:] != earlier[:-1])
                word, before, earlier = word[new], before[new], earlier[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array((before % np.uint64(PARTS)).astype(np.int32)),
                     pa.array(before.view(np.int64)), pa.array(earlier.astype(np.uint32).view(np.int32))],
                    ["word", "part", "before", "earlier"])

    # Dealt out once, by what all the sums have in common.
    triples = (texts.mapInArrow(count, "word bigint, part int, before bigint, earlier int")
               .repartition("word", "part"))
    toxic = F.col("earlier").bitwiseAND(1)
    return (triples.groupBy("word", "part", "before", F.shiftrightunsigned("earlier", 1).alias("earlier"))
            .agg(F.max(toxic).alias("toxic"), F.max(1 - toxic).alias("ordinary"))
            .groupBy("word", "part", "before")
            .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).drop("part"))


def distinct_words(texts: DataFrame) -> DataFrame:
    """(word, start) of every distinct word that has beginnings: the first bytes, which tell them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in groups(batch, size=2 * GROUP_BYTES):
                data = LOWER[data]
                start, end, _ = word_spans(data, offsets, LETTERS)
                long = end - start > BEGINNINGS[0]
                start, end = start[long], end[long]
                word, first = np.unique(span_hashes(data, start, end), return_index=True)
                size = np.minimum(end[first] - start[first], BEGINNINGS[-1] + 1)
                edges = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                starts = data[np.repeat(start[first], size) + runs(size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.Array.from_buffers(
                        pa.binary(), len(word), [None, pa.py_buffer(edges), pa.py_buffer(starts)])],
                    ["word", "start"])

    return texts.mapInArrow(find, "word bigint, start binary").distinct()


def count_beginnings(words: DataFrame) -> DataFrame:
    """(word, toxic, ordinary): the counts of all words that start alike and go on, per beginning."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in groups(batch, "start"):
                for found in span_hashes(data, offsets[:-1], offsets[1:], BEGINNINGS):
                    longer = rows.filter(pa.array(found != 0))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[found != 0].view(np.int64)), longer.column("toxic"), longer.column("ordinary")],
                        ["word", "toxic", "ordinary"])

    return (words.select("start", "toxic", "ordinary").mapInArrow(cut, "word bigint, toxic bigint, ordinary bigint")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _sizes(counts: DataFrame) -> dict[str, float]:
    """Per class: the sum of the counts and the number of expressions; and the sum over both."""
    sums = [x for c in ("toxic", "ordinary") for x in (
        F.sum(c).alias(c), F.sum((F.col(c) > 0).cast("long")).alias(f"{c}_kinds"))]
    row = counts.agg(*sums).first().asDict()
    return {k: v or 0 for k, v in row.items()} | {"both": (row["toxic"] or 0) + (row["ordinary"] or 0)}


def _share(counts: pd.DataFrame, kind: str, sizes: dict[str, float]) -> np.ndarray:
    """A class's probability of each expression, backed off to the counts of both classes."""
    backoff = DISCOUNT * sizes[f"{kind}_kinds"] / max(sizes[kind], 1)
    both = (counts["toxic"] + counts["ordinary"]).to_numpy(float) / sizes["both"]
    return np.maximum(counts[kind].to_numpy(float) - DISCOUNT, 0) / max(sizes[kind], 1) + backoff * both


def _evidence(toxic: str, ordinary: str, sizes: dict[str, float]) -> Column:
    """Whether class counts differ from the classes' overall shares beyond chance."""
    a, b, share = F.col(toxic), F.col(ordinary), sizes["toxic"] / max(sizes["both"], 1)
    part = lambda n, share: F.when(n > 0, n * F.log(n / ((a + b) * share))).otherwise(0.0)
    return 2 * (part(a, share) + part(b, 1 - share)) >= LEAST_EVIDENCE


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
          text_col: str = "text") -> ToxicityModel | None:
    """Fit both models on all labelled documents.

    Needs documents of both classes; otherwise there is no model.
    """
    texts = labelled_texts(docs, labels, label, id_col, text_col)
    pairs = count_pairs(texts).persist()
    both = [F.sum(c).alias(c) for c in ("toxic", "ordinary")]
    words = pairs.groupBy("word").agg(*both).persist()
    size = _sizes(words)
    if not size["toxic"] or not size["ordinary"]:
        pairs.unpersist()
        words.unpersist()
        return None
    beginnings = count_beginnings(distinct_words(texts).join(words, "word")).persist()
    keys, values = [], []
    for counts, sums in ((beginnings, _sizes(beginnings)), (words, size)):
        telling = counts.where(_evidence("toxic", "ordinary", sums)).toPandas()
        keys.append(telling["word"].to_numpy(np.int64).view(np.uint64))
        values.append(np.log(_share(telling, "toxic", sums) / _share(telling, "ordinary", sums)))

    # Telling pairs, with the counts of their first and last word.
    telling = pairs.where((F.col("before") != 0) & _evidence("toxic", "ordinary", _sizes(pairs)))
    wanted = F.broadcast(telling.select("before").distinct())  # the model, which every task gets, holds them all
    histories = pairs.join(wanted, "before", "left_semi").groupBy("before").agg(*[
        F.sum(x).alias(f"{c}_{name}") for c in ("toxic", "ordinary")
        for name, x in (("all", F.col(c)), ("next", (F.col(c) > 0).cast("long")))])
    found = (telling.withColumnsRenamed({"toxic": "toxic_pair", "ordinary": "ordinary_pair"})
             .join(histories, "before").join(words, "word").toPandas())
    if len(found):
        chance = {}
        for kind in ("toxic", "ordinary"):
            every = np.maximum(found[f"{kind}_all"], 1)
            backoff = np.where(found[f"{kind}_all"] > 0, DISCOUNT * found[f"{kind}_next"] / every, 1)
            chance[kind] = (np.maximum(found[f"{kind}_pair"] - DISCOUNT, 0) / every
                            + backoff * _share(found, kind, size))
        keys.append(_pair_keys(found["before"].to_numpy(np.int64).view(np.uint64),
                               found["word"].to_numpy(np.int64).view(np.uint64)))
        values.append(np.log(chance["toxic"] / chance["ordinary"]))
    for counted in (pairs, words, beginnings):
        counted.unpersist()
    keys, values = np.concatenate(keys), np.concatenate(values)
    keys, values = (x[np.abs(values) >= LEAST_DIFFERENCE] for x in (keys, values))
    if not len(keys):
        return None
    model = ToxicityModel(keys, values)
    known = (_differences(texts, model, "label int")
             .groupBy("label", F.round(F.col("difference") * CURVE_STEPS).alias("step"))
             .agg(F.avg("difference").alias("difference"), F.count("*").alias("often"))
             .orderBy("label", "step").toPandas())
    model.slope, model.middle = _logistic(*(known[c].to_numpy(float) for c in ("difference", "label", "often")))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, often: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and middle of the logistic curve from x, which occurs so often, to the chance of label 1."""
    mean = np.average(x, weights=often)
    scale = max(float(np.sqrt(np.average((x - mean) ** 2, weights=often))), 1e-9)
    design = np.stack([x / scale, np.ones_like(x)], 1)
    weights = np.zeros(2)
    ridge = np.diag([1e-2, 1e-4])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (often * (p - y)) + ridge @ weights
        curve = (design * (often * p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(curve, slope)
        weights = weights - step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    slope = max(float(weights[0]), 1e-9)  # more toxic wording never lowers the score
    return slope / scale, -float(weights[1]) / slope * scale


def _differences(texts: DataFrame, model: ToxicityModel, kept: str) -> DataFrame:
    """Per row the kept column and the per-word log-likelihood difference."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    name = kept.split()[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in groups(batch):
                found = shared.value.differences(data, offsets)
                yield pa.RecordBatch.from_arrays([rows.column(name), pa.array(found)],
                                                 [name, "difference"])

    return texts.mapInArrow(score, f"{kept}, difference double")


def score(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Per row: the chance from 0 to 1 that the whole text is toxic.

    A null or empty text says nothing and gets the low score of a text without
    any telling expression.  Without a model every score is 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if model is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    found = _differences(rows, model, f"id {rows.schema['id'].dataType.simpleString()}")
    steps = F.lit(float(model.slope)) * (F.col("difference") - F.lit(float(model.middle)))
    return found.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-steps))).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float,
                  text_col: str = "text") -> DataFrame:
    """The rows whose score is below ``threshold``, with all their columns and without a shuffle."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # The score reaches the threshold where the difference reaches this.
    least = model.middle + float(np.log(threshold / (1 - threshold))) / model.slope

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in groups(batch, text_col):
                yield rows.filter(pa.array(shared.value.differences(data, offsets) < least))

    return docs.mapInArrow(keep, docs.schema)
