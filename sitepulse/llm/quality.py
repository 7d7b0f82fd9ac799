"""Quality scores from a regularised quadratic discriminant over text statistics.

Each class of labelled documents is described by the mean and covariance of
eighteen transformed statistics.  Covariances are shrunk towards the pooled one
and towards its diagonal, so that a class with few documents stays usable.  The
score compares the two Gaussian log-densities: squared Mahalanobis distances by
the Cholesky factors kept in the model, log-determinants and class shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.samples import labelled_texts
from sitepulse.llm.texts import LOWER, groups, span_hashes, word_spans

POOLED_SHARE, DIAGONAL_SHARE = 0.1, 0.05

# Character classes whose shares of a text are measured.
_CLASSES = {
    "upper": range(ord("A"), ord("Z") + 1), "lower": range(ord("a"), ord("z") + 1),
    "digit": range(ord("0"), ord("9") + 1), "space": b" \t\r\n\v\f", "stop": b".,;:'\"()-?",
    "mark": b"!", "symbol": b"#*$%&<>=+~^@_/\\{}[]", "bar": b"|", "line": b"\n",
}


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; an empty text has all shares 0."""
    size = np.diff(offsets).astype(float)
    start, end, bounds = word_spans(data, offsets)
    words = np.diff(bounds).astype(float)
    owner = np.repeat(np.arange(len(size)), np.diff(bounds))

    def total(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (sums[edges[1:]] - sums[edges[:-1]]).astype(float)

    columns = [np.log1p(size), np.log1p(words), np.log1p((size - words) / np.maximum(words, 1))]
    for members in _CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(np.log(total(table[data], offsets) / np.maximum(size, 1) + 1e-3))
    word = span_hashes(LOWER[data], start, end)
    # Words seen before in the text, and words equal to the one before them.
    order = np.lexsort((word, owner))
    same = np.zeros(len(word), bool)
    same[1:] = (word[order][1:] == word[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeated = np.bincount(owner, weights=same, minlength=len(size))
    twice = np.zeros(len(word), bool)
    twice[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    last = data[end - 1] if len(end) else np.zeros(0, np.uint8)
    shares = [repeated / np.maximum(words, 1) / np.maximum(np.log1p(words), 1),
              total(twice, bounds) / np.maximum(words, 1),
              total(end - start == 1, bounds) / np.maximum(words, 1),
              total(np.isin(last, list(b"!#$%&*")), bounds) / np.maximum(words, 1)]
    columns += [np.log(x + 1e-2) for x in shares]
    lengths = (end - start).astype(float)
    square = np.bincount(owner, weights=lengths**2, minlength=len(size)) / np.maximum(words, 1)
    mean = np.bincount(owner, weights=lengths, minlength=len(size)) / np.maximum(words, 1)
    columns += [np.log1p(mean), np.log1p(np.sqrt(np.maximum(square - mean**2, 0)))]
    return np.stack(columns, 1)


@dataclass
class QualityModel:
    """Per class: mean, inverse Cholesky factor of the covariance, and constant term."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The share of class 1 in the two densities, from 0 to 1."""
        density = [constant - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(1)
                   for mean, factor, constant in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
          text_col: str = "text") -> QualityModel | None:
    """Fit the discriminant on all labelled documents.

    Tasks send sums and products of the statistics, not the rows themselves.
    Needs two documents of each class; otherwise there is no model.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in groups(batch):
                found = features(data, offsets)
                for kind in (0, 1):
                    chosen = found[part.column("label").to_numpy() == kind]
                    design = np.concatenate([np.ones((len(chosen), 1)), chosen], 1)
                    moments = (design.T @ design).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(moments), kind)), pa.array(np.arange(len(moments))),
                         pa.array(moments)], ["label", "place", "total"])

    moments = (labelled_texts(docs, labels, label, id_col, text_col)
               .mapInArrow(gather, "label bigint, place bigint, total double")
               .groupBy("label", "place").agg(F.sum("total").alias("total"))
               .orderBy("label", "place").toPandas())
    parts = [moments.loc[moments["label"] == kind, "total"].to_numpy() for kind in (0, 1)]
    if any(len(x) == 0 or x[0] < 2 for x in parts):
        return None
    parts = [x.reshape(int(len(x) ** 0.5), -1) for x in parts]
    counts = [x[0, 0] for x in parts]
    means = [x[0, 1:] / n for x, n in zip(parts, counts)]
    spreads = [x[1:, 1:] / n - np.outer(m, m) for x, n, m in zip(parts, counts, means)]
    pooled = sum(n * s for n, s in zip(counts, spreads)) / sum(counts)
    factors, constants = [], []
    for n, spread in zip(counts, spreads):
        weight = max(POOLED_SHARE, len(spread) / (len(spread) + n))
        mixed = (1 - weight) * spread + weight * pooled
        mixed = (1 - DIAGONAL_SHARE) * mixed + np.diag(DIAGONAL_SHARE * np.diag(mixed) + 1e-4)
        root = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(root))
        constants.append(float(np.log(n / sum(counts)) - np.log(np.diag(root)).sum()))
    return QualityModel(means, factors, constants)


def score(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Per row: the chance from 0 to 1 that the whole text is of good quality.

    A null text is scored as an empty one.  Without a model every score is 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if model is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in groups(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(shared.value.scores(features(data, offsets)))],
                    ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(rate, f"id {kind}, score double").withColumnRenamed("id", id_col)
