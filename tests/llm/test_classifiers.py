"""Language, toxicity and quality models by held-out accuracy, and on odd rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import language, quality, samples, toxicity
from sitepulse.llm.samples import in_fold
from sitepulse.llm.texts import utf8
from sitepulse.sources.tables import read_table

ODD = [(1, None), (2, ""), (3, " \n "), (4, "1234 %%"), (5, "x" * 100_000), (5, "x"), (None, "the of and")]


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return read_table(spark, folder, "documents"), read_table(spark, folder, "labels")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("taken"))


def test_languages(tables, odd):
    docs, _ = tables
    held_out = in_fold("doc_id", 5, 0)
    model = language.train(docs.where(~held_out))
    found = language.predict(docs.where(held_out), model).join(docs, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    rows = {(r.doc_id, r.lang_pred) for r in language.predict(odd, model).collect()}
    assert {(i, language.UNDETERMINED) for i in (1, 2, 3, 4)} <= rows
    assert (None, "en") in rows
    assert language.train(docs.limit(0)) is None
    assert {r.lang_pred for r in language.predict(odd, None).collect()} == {language.UNDETERMINED}


def _plain_bits(text: bytes, learnt: list[bytes]) -> float:
    """Code length of a text by escapes through contexts of three bytes and fewer, one byte at a time."""
    seen: dict[bytes, Counter] = defaultdict(Counter)
    for known in learnt:
        known = b"   " + known
        for at in range(3, len(known)):
            for length in range(4):
                seen[known[at - length:at]][known[at]] += 1

    @cache
    def chances(context: bytes | None) -> list[float]:
        if context is None:
            return [1 / 256] * 256
        shorter, counts = chances(context[1:] if context else None), seen.get(context)
        if not counts:
            return shorter
        every, rest = counts.total() + len(counts), sum(p for byte, p in enumerate(shorter) if byte not in counts)
        return [counts[byte] / every if byte in counts else len(counts) / every / rest * p
                for byte, p in enumerate(shorter)]

    text = b"   " + text
    return -sum(math.log2(chances(text[at - 3:at])[text[at]]) for at in range(3, len(text)))


def test_code_lengths_equal_a_plain_coder_beside_many_languages(spark):
    """Made-up texts; fifty more languages leave the code lengths of the first two alone."""
    learnt = {"one": ["the cat sat on the mat", "that hat"], "two": ["le chat est la", "là-bas"]}
    others = {f"x{i}": [f"{chr(0x4e00 + i)} word{i} " * 5] for i in range(50)}
    asked = ["the chat", "la", "", "zz 中 the mat"]
    data, offsets = utf8(pa.array(asked))
    for texts in (learnt, learnt | others):
        rows = [(lang, text) for lang, some in texts.items() for text in some]
        model = language.train(spark.createDataFrame(rows, "lang string, text string"))
        assert model.languages == sorted(texts)
        bits = model.lengths(data, offsets)
        for lang, known in learnt.items():
            plain = [_plain_bits(text.encode(), [x.encode() for x in known]) for text in asked]
            assert bits[:, model.languages.index(lang)] == pytest.approx(plain, rel=1e-4)


@pytest.mark.parametrize("module, label, folds, fold, threshold, least",
                         [(toxicity, "toxic", 3, 1, 0.7, 0.95), (quality, "quality", 5, 0, 0.3, 0.95)])
def test_scores(tables, odd, module, label, folds, fold, threshold, least):
    docs, labels = tables
    held_out = in_fold("doc_id", folds, fold)
    model = module.train(docs, labels.where(~held_out))
    found = module.score(docs, model).join(labels.where(held_out), "doc_id")
    verdict = (F.col("score") >= threshold).cast("int")
    assert found.agg(F.avg((verdict == F.col(label)).cast("int"))).first()[0] >= least
    rows = module.score(odd, model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert module.train(docs, labels.where(f"{label} = 1")) is None
    assert {r.score for r in module.score(odd, None).collect()} == {0.0}


def test_toxic_rows_leave_with_all_their_columns(tables):
    docs, labels = tables
    model = toxicity.train(docs, labels)
    kept = toxicity.without_toxic(docs, model, 0.7)
    assert kept.columns == docs.columns
    low = toxicity.score(docs, model).where("score < 0.7")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in low.collect())


def test_every_labelled_text_is_learnt_from(spark, monkeypatch):
    """Made-up rows: one label each, and one document without a text."""
    docs = spark.range(45_001).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 0, "some text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    for sent in (samples.SENT_LABELS, 0):
        monkeypatch.setattr(samples, "SENT_LABELS", sent)
        found = samples.labelled_texts(docs, labels, "toxic").groupBy("label").count().collect()
        assert {r.label: r["count"] for r in found} == {0: 22_500, 1: 22_500}


def test_pairs_count_their_different_contexts(spark):
    """Made-up texts: copies add nothing, and the words before a pair are counted per class."""
    texts = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (0, "a b c"), (0, "x b c"), (0, "b c")], "label int, text string")
    counts = sorted((r.toxic, r.ordinary) for r in toxicity.count_pairs(texts).collect())
    # "b c" follows a, x and the start of a text; the other pairs stand at most once per class.
    assert counts == sorted([(1, 3), (1, 1), (1, 1), (0, 1), (0, 1), (0, 1)])
