"""The index over a whole corpus against plain BM25, on texts made up from a few topics."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from sitepulse.llm import related_texts as related
from sitepulse.llm.texts import span_hashes


def _hash(word: str) -> int:
    return int(span_hashes(np.frombuffer(word.encode(), np.uint8), np.array([0]), np.array([len(word)]))[0])


@pytest.fixture(scope="module")
def texts(spark):
    draw = random.Random(4)
    letters = lambda: "".join(draw.choices("abcdefghij", k=7))
    common = [letters() for _ in range(40)]
    topics = [[letters() for _ in range(30)] for _ in range(12)]
    made = [" ".join(draw.choices(common, k=20) + draw.choices(topics[i % 12], k=draw.randint(5, 40))) for i in range(360)]
    rows = [(text,) for text in [*made, made[0], made[0], "", None, "lonely"]]
    return spark.createDataFrame(rows, "text string").repartition(7).withColumn("text_key", related.text_key("text"))


def test_every_text_finds_its_best_seed_anywhere(texts):
    rows = texts.collect()
    words = {row.text_key: Counter((row.text or "").split()) for row in rows}
    held = Counter(word for row in rows for word in words[row.text_key])
    mean = sum(words[row.text_key].total() for row in rows) / len(rows)
    posted = {}
    for key, counts in words.items():
        norm = related.K1 * (1 - related.B + related.B * counts.total() / mean)
        rarity = lambda word: float(np.float32(math.log1p((len(rows) - held[word] + 0.5) / (held[word] + 0.5))))
        weights = {word: rarity(word) * n * (related.K1 + 1) / (n + norm) for word, n in counts.items() if held[word] > 1}
        # Of equally heavy words, those with the smaller hash are posted.
        heaviest = sorted(weights, key=lambda word: (-round(weights[word], 9), _hash(word)))[:related.TERMS]
        posted[key] = {word: float(np.float32(weights[word])) for word in heaviest}
    leads: dict[str, list] = {}
    for key in posted:
        if key % related.SEED_EVERY == 0:
            for word, weight in posted[key].items():
                leads.setdefault(word, []).append((-weight, key))
    best = {}
    for key in posted:
        scores = Counter()
        if key % related.SEED_EVERY:
            for word, weight in posted[key].items():
                for _, seed in sorted(leads.get(word, []))[:related.SEEDS_PER_TERM]:
                    scores[seed] += weight
        if scores:
            best[key] = scores
    found = {row.text_key: row.seed for row in related.related_seeds(related.postings(texts)).collect()}
    assert found.keys() == best.keys() and len(found) > 200
    for key, seed in found.items():
        assert best[key][seed] == pytest.approx(max(best[key].values()))


def test_texts_without_shared_words_find_nothing(spark):
    texts = spark.createDataFrame([("one",), ("two",), (None,), ("",)], "text string")
    for some in (texts, texts.limit(0)):
        assert related.related_seeds(related.postings(some.withColumn("text_key", related.text_key("text")))).count() == 0
