"""Quality rules, near-duplicates, neighbours and the archive against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sitepulse.llm import near_duplicates, neighbours, quality_rules, web_archive
from sitepulse.llm.components import connected_components

WORD = r"[^\x20\x09-\x0D]+"


def invented(count: int, seed: int) -> list[str]:
    """Words made up for the tests."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(count)]


def near_copies() -> list[tuple]:
    """Made-up texts with exact and near copies around the limit, repeated and odd rows."""
    draw, rows = random.Random(1), []
    for group in range(12):
        base = invented(draw.choice([4, 7, 30, 90, 400]), group)
        for _ in range(12):
            words = list(base)
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = "edit" + str(draw.randrange(10**6))
            rows.append(" ".join(words) if draw.random() < 0.8 else "\n".join(words).upper())
    rows += [None, "", " \n", "one", "One", "two words", "the same " * 50, "the same " * 60]
    return [(i, text, "other") for i, text in enumerate(rows)] + [(3, rows[3], "again"), (None, "no id", "x")]


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, percent):
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    sets = {i: shingle_set(text) for i, text, _ in rows if i is not None}
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.near_duplicates(docs, percent=percent).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
            continue
        assert row.n_shingles == len(sets[row.doc_id])
        assert row.component_id == component[row.doc_id]
        assert row.kept == (row.component_id == row.doc_id)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_corpus_keeps_one_of_two_texts_that_are_four_fifths_alike(spark):
    words = invented(104, 9)
    other = [*words[:50], "edited", *words[51:75], "edited", *words[76:]]
    a, b = shingle_set(" ".join(words)), shingle_set(" ".join(other))
    assert 0.80 <= len(a & b) / len(a | b) < 0.85
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_components_of_chains_and_stars(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(500, 500), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_rules(spark):
    common = invented(8, 3)
    draw = random.Random(2)
    prose = lambda: " ".join(draw.choice(common) if draw.random() < 0.5 else invented(1, draw.random())[0]
                             for _ in range(120))
    texts = [prose() for _ in range(30)]
    texts += [None, "", "one two\none two\n\none two", "a b c d e a b c d e a b c d e", "# | <b> é\U0001f600 x",
              prose().upper().replace(" ", "!! "), " | ".join(invented(90, 5))]
    rows = [(i, text, "xx" if i % 7 else None, 5) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row int")
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row = found[i]
        numbers = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert numbers == counted(text), text
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert row.kept == (i < 30), text
    assert quality_rules.judge(docs.limit(0)).count() == 0
    unnamed = quality_rules.judge(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert all(row.kept != row.base_failed for row in unnamed)


def divergence(p: list[float], q: list[float]) -> float:
    half = lambda p, q: sum(x * np.log2(2 * x / (x + y)) for x, y in zip(p, q) if x)
    return max((half(p, q) + half(q, p)) / 2, 0) ** 0.5


def test_distances_from_many_languages(spark):
    """Two hundred made-up languages, most with words of their own."""
    rows = []
    for lang in range(200):
        words = invented(20, lang) + invented(15, 7)
        draw = random.Random(lang)
        rows.append((lang, " ".join(draw.choices(words, range(1, 36), k=60)) + "!" * (lang % 5), f"l{lang}"))
    rows += [(200, rows[0][1], "l0"), (201, "NONE of these " * 30, "l0")]
    found = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    counts, characters = {}, {}
    letters = lambda text: [len(re.findall(x, text)) for x in (r"\s", "[#*$%&|<>]", r"[A-Z]", "[0-9]", "[!?.,;:'\"()-]")]
    classes = lambda text: [*letters(text), len(text) - sum(letters(text))]
    for _, text, lang in rows:
        counts.setdefault(lang, Counter()).update(text.split())
        characters[lang] = np.add(characters.get(lang, 0), classes(text))
    ranked = {lang: sorted(c, key=lambda w: (-c[w], w))[:30] for lang, c in counts.items()}
    bands = lambda words, lang: np.array([*(sum(words[w] for w in ranked[lang][a:b]) for a, b in ((0, 3), (3, 10), (10, 30))),
                                          sum(n for w, n in words.items() if w not in ranked[lang])]) / words.total()
    for doc_id in (0, 5, 77, 200, 201):
        text = rows[doc_id][1]
        by_words = min(divergence(bands(Counter(text.split()), lang), bands(counts[lang], lang)) for lang in counts)
        by_characters = min(divergence(np.array(classes(text)) / len(text), c / c.sum()) for c in characters.values())
        assert found[doc_id].word_distance == pytest.approx(by_words, abs=1e-9)
        assert found[doc_id].character_distance == pytest.approx(by_characters, abs=1e-9)


def test_corpus_judges_rows_one_by_one(spark):
    """Equal rows, some sharing an id and some without one; and a bad text under a good one's id."""
    text, bad = " ".join(invented(60, 2)), "a b c d e " * 20
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text), (2, " ".join(invented(60, 3))), (2, bad)],
                                 "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").where(F.col("text") == text).count() == 1
    kept = corpus_pipeline.apply_quality_rules(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert kept.count() == 5 and kept.where(F.col("text") == bad).count() == 0


def test_neighbours_recall_and_order(spark):
    random_state = np.random.default_rng(4)
    vectors = np.round(random_state.normal(size=(3000, 16)), 2)
    vectors[:600] = vectors[0]  # one frequent vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(9000, None, "x"), (9100, [0.0] * 16, "x"), (9200, [float("nan")] * 16, "x"),
             (9300, [1.0, None] * 8, "x"), (9400, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0")).toPandas()
    assert set(found["query_id"]) == set(range(0, 3000, 100))
    hits = 0
    for query, part in found.groupby("query_id"):
        score = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        score[query] = np.inf
        best = np.lexsort((np.arange(3000), score))[:10]
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 11))
        assert np.allclose(part["score"], score[part["vec_id"]], rtol=1e-12, atol=0)
        hits += len(set(best) & set(part["vec_id"]))
    assert hits >= 0.9 * 300
    few = table.where("vec_id in (1, 700, 900, 9000)")
    assert neighbours.nearest(few, few).count() == 6
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_neighbours_among_repeated_rows(spark):
    vectors = np.random.default_rng(8).normal(size=(40, 4)).round(2)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] * 12, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id = 7")).orderBy("rank").collect()
    score = np.sqrt(((vectors - vectors[7]) ** 2).sum(1))
    score[7] = np.inf
    assert [r.vec_id for r in found] == np.argsort(score)[:10].tolist()


def test_every_region_of_the_graph_can_be_reached():
    random_state = np.random.default_rng(1)
    centres = random_state.normal(size=(20, 8)) * 1000
    centroids = (centres[np.arange(1020) % 20] + random_state.normal(size=(1020, 8))).astype(np.float32)
    graph = neighbours.CentroidGraph(centroids)
    sizes = np.full(1020, 400)
    met, waiting = {0}, [0]
    while waiting:
        new = set(graph.links[waiting.pop()].tolist()) - met
        met |= new
        waiting += new
    joined = met | set(graph.landmarks.tolist())
    assert len({i % 20 for i in joined}) == 20
    right = [int(((centroids - q) ** 2).sum(1).argmin()) == graph.search(q, sizes)[0] for q in centroids + 0.1]
    assert np.mean(right) > 0.98


def test_neighbours_in_far_apart_clusters(spark):
    random_state = np.random.default_rng(6)
    centres = random_state.normal(size=(16, 8)) * 1000
    vectors = centres[np.arange(200_000) % 16] + random_state.normal(size=(200_000, 8))
    table = spark.createDataFrame(pa.table({
        "vec_id": np.arange(200_000), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), 8).cast(pa.list_(pa.float64()))}))
    found = neighbours.nearest(table, table.where("vec_id < 64")).toPandas()
    hits = 0
    for query in range(64):
        score = ((vectors - vectors[query]) ** 2).sum(1)
        score[query] = np.inf
        hits += len(set(np.argsort(score)[:10]) & set(found["vec_id"][found["query_id"] == query]))
    assert hits >= 0.9 * 640


def test_archive_round_trip(spark, tmp_path):
    long = "pé" * 600
    rows = [(1, "http://a", long), (2, None, long), (3, "http://b\r\nX: y", long), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", ""), (None, "u", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path / "a"), "2026-01-01T00:00:00Z")
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4
    found = {r.page: r for r in web_archive.read_archive(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        assert bytes(found[page].payload) == (html or "").encode()
        head, _, body = bytes(found[page].record).partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert len(body) == size + 4 and b"\r\nX: y" not in head
    assert {p: (r.record_type, r.refers_to) for p, r in found.items() if p in (1, 2, 3, 4, 5)} == {
        1: ("revisit", "3"), 2: ("revisit", "3"), 3: ("response", None), 4: ("response", None), 5: ("response", None)}


def test_damaged_payloads_are_refused(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path / "a"), "2026-01-01T00:00:00Z")
    # Deliberately wrong bytes under a right-looking digest, made up for the test.
    wrong = spark.read.parquet(str(tmp_path / "a/payloads")).withColumn("payload", F.lit(b"other"))
    wrong.write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(str(tmp_path / "a/records")).write.parquet(str(tmp_path / "b/records"))
    with pytest.raises(Exception, match="damaged"):
        web_archive.read_archive(spark, str(tmp_path / "b")).collect()
