"""Ranked search, source mixing and spelling variants against plain-Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sitepulse.llm import lexical_search, source_mix, spelling_variants

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(count: int, seed: int) -> list[str | None]:
    """Texts of made-up words, some of them common, with repeats and odd ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé7", k=draw.randint(1, 4))) for _ in range(300)]
    some = lambda: " ".join(draw.choices(words, [1 / (i + 1) for i in range(300)], k=draw.randint(0, 60)))
    return [some() for _ in range(count)] + ["", None, "...", "A-B a_b", some() * 50] + [some()] * 7


def ranked(docs: list[tuple], items: dict, k: int) -> set:
    counts = [(i, Counter(re.findall(TERM, lower(text)))) for i, text in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in items.items():
        scores = []
        for doc, c in counts:
            m = 100 - 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) *
                        (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(re.findall(TERM, lower(text))) if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows |= {(item, place + 1, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k])}
    return rows


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_ITEMS", 7)
    docs = [*enumerate(made_up_texts(900, 1)), (None, "a b c")]
    items = dict(enumerate(made_up_texts(12, 2)))
    found = lexical_search.search(
        spark.createDataFrame([(*row, 0, "x") for row in docs], "doc_id long, text string, score int, terms string"),
        spark.createDataFrame(items.items(), "item_id int, text string"), k=10)
    assert {tuple(row) for row in found.collect()} == ranked(docs, items, 10)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lexical_search.search(none, spark.createDataFrame(items.items(), "item_id int, text string")).count() == 0


def test_trees_skip_documents_that_cannot_win():
    rows = 4096
    term = np.arange(rows) // 64
    tree = lexical_search.BallTree(np.arange(rows + 1), term, 1000 + np.arange(rows) % 64, 64)
    # Leaves without the term are taken away, so opening one would fail.
    tree.below = [below if len(below) == 2 or 5 in term[below[0]] else None for below in tree.below]
    best = tree.search(np.array([5]), list(range(rows)), [], 3)
    assert best == [(-1063, 5 * 64 + 63), (-1062, 5 * 64 + 62), (-1061, 5 * 64 + 61)]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


@pytest.mark.parametrize("block_rows", [4000, 5])
def test_variants_equal_comparing_all_words(spark, monkeypatch, block_rows):
    monkeypatch.setattr(spelling_variants, "BLOCK_ROWS", block_rows)
    draw = random.Random(4)
    words = ["".join(draw.choices("abÀé", k=draw.randint(3, 8))) for _ in range(250)]
    words += ["z" * 5000, "z" * 5001, "y" * 5]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=200)) for _ in range(30)]
    texts += [None, "", "Zz! " + " ".join(["z" * 5000] * 9 + ["z" * 5001] * 3)]
    n = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(text)))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    form, want = {}, set()
    near = {w: [v for v in n if v != w and one_edit(v, w)] for w in n}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in spelling_variants.variants(docs).collect()} == want
    assert spelling_variants.variants(docs.limit(0)).count() == 0


def test_mixture_meets_its_targets(spark):
    draw = random.Random(3)
    sources = ["big"] * 3000 + ["a"] * 200 + [""] * 40 + [None] * 90 + ["é"] * 3
    rows = [(i, "w " * draw.choice([1, 3, 10, 40, 400]), source, 1) for i, source in enumerate(sources)]
    rows += [(None, None, "a", 1), (7, "", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)
    mixed = source_mix.mix(docs, shards=5)
    found = mixed.collect()
    assert len(found) == len(rows)
    order = ["", "a", "big", "é", None]
    sizes = [sum(len((text or "").split()) for _, text, source, _ in rows if source == name) for name in order]
    # Sharing the excess again and again ends at the same targets.
    share, weights = [0.0] * 5, [1, 2, 3, 1, 2]
    for _ in range(50):
        open_ = [i for i in range(5) if share[i] < 3 * sizes[i]]
        left = sum(sizes) - sum(share)
        total = sum(weights[i] for i in open_)
        for i in open_:
            share[i] = min(3 * sizes[i], share[i] + left * weights[i] / total)
    for i, name in enumerate(order):
        mine = [r for r in found if r.source == name]
        assert {r.source_size for r in mine} == {sizes[i]}
        assert mine[0].target == pytest.approx(share[i])
        taken = sum(r["size"] * len(r.draws) for r in mine)
        assert taken <= share[i] + 1e-6 and (share[i] - taken <= 2 or name == "é")
    assert max(len(r.draws) for r in found) <= 3
    again = source_mix.mix(docs.repartition(3), shards=5).collect()
    key = lambda r: (r.doc_id or -1, r["size"], r.source or "", [tuple(d) for d in r.draws])
    assert sorted(map(key, again)) == sorted(map(key, found))
    copies = source_mix.shuffled_copies(mixed)
    assert copies.count() == sum(len(r.draws) for r in found)
    assert source_mix.mix(docs.limit(0)).count() == 0


def test_shards_share_out_all_blocks_evenly():
    quotas = np.array([1000, 37, 0, 1, 400])
    dealt = [source_mix.shard_quotas(quotas, shard, 6) for shard in range(6)]
    end = np.zeros(5, int)
    for first, count in dealt:
        assert (first == end).all()
        end = first + count
        assert abs(count.sum() - quotas.sum() / 6) <= 1 and abs(count[0] - 1000 / 6) < 40
    assert (end == quotas).all()
