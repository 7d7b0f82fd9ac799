"""Quality rules: base rules on repetition, then divergence from language references.

Every language's documents together give two reference histograms: how its
characters fall into classes, and how its words fall into bands of the
language's most common words.  A document is rejected when it is far, by
Jensen-Shannon distance, from every language's reference.  All of it runs as
DataFrame functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
CHARACTERS = ("space", "symbol", "upper", "digit", "mark", "other")
# Ranks that end the bands of common words; all rarer words form one more band.
BANDS = (3, 10, 30)
# Texts with fewer words are too short to be held against a reference.
LEAST_WORDS = 40
FARTHEST_CHARACTERS, FARTHEST_WORDS = 0.3, 0.25


def _once(frame: DataFrame, *columns: Column) -> DataFrame:
    """Add columns through a generator, so that later uses don't compute them again."""
    return frame.select("*", F.inline(F.array(F.struct(*columns))))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, repetition and character-class counts of the whole text; null counts as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = _once(docs, text.alias("_text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD))
    hashes = F.transform("_words", lambda word: F.xxhash64(word))
    rows = _once(rows, F.size("_words").cast("long").alias("n_words"),
                 F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                 lines.alias("_lines"), hashes.alias("_hashes"))
    window = F.transform("_hashes", lambda word, at: F.xxhash64(
        word, *[F.get("_hashes", at + step) for step in range(1, 5)]))
    rows = _once(rows, F.slice(window, 1, F.greatest(F.col("n_words") - 4, F.lit(0)).cast("int")).alias("_windows"))
    # Start positions of windows that stand twice or more; each covers five words.
    placed = F.array_sort(F.transform("_windows", lambda window, at: F.struct(window.alias("w"), at.alias("at"))))
    rows = _once(rows, F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed).alias("_placed"))
    again = F.filter("_placed", lambda x, at: (x["w"] == F.get("_placed", at - 1)["w"])
                     | (x["w"] == F.get("_placed", at + 1)["w"]))
    rows = _once(rows, F.array_sort(F.transform(again, lambda x: x["at"])).alias("_starts"))
    covered = F.aggregate(
        F.transform("_starts", lambda x, at: F.least(F.lit(5), F.coalesce(F.get("_starts", at + 1) - x, F.lit(5)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    size = F.length("_text").cast("long")
    without = lambda pattern: size - F.length(F.regexp_replace("_text", pattern, "")).cast("long")
    rows = _once(rows,
                 without("[#*$%&|<>]+").alias("n_symbols"),
                 (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                 F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
                 (size - F.col("word_chars")).alias("space"), without(r"[\p{Lu}]+").alias("upper"),
                 without("[0-9]+").alias("digit"), without("[!?.,;:'\"()-]+").alias("mark"))
    rest = size - sum(F.col(c) for c in ("space", "n_symbols", "upper", "digit", "mark"))
    return (rows.withColumn("symbol", F.col("n_symbols")).withColumn("other", rest)
            .drop("_text", "_words", "_lines", "_hashes", "_windows", "_placed", "_starts"))


def common_words(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, word, count, band) of every language's most common words, over all its texts."""
    words = F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(WORD), F.lit(0)))
    counts = (docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), words.alias("word"))
              .groupBy("lang", "word").count())
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BANDS[-1])
    band = sum((F.col("rank") > last).cast("int") for last in BANDS)
    return ranked.select("lang", "word", "count", band.alias("band"))


def distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    parts = F.zip_with(shares, reference, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def _shares(counts: list[int]) -> list[float]:
    return [count / max(sum(counts), 1) for count in counts]


def _references(facts: DataFrame, common: DataFrame) -> list[dict]:
    """Each language's shares of character classes and of its bands of common words."""
    sums = (facts.where("lang is not null").groupBy("lang")
            .agg(*[F.sum(c).alias(c) for c in (*CHARACTERS, "n_words")]).orderBy("lang").collect())
    bands = {(r["lang"], r["band"]): r["count"] for r in common.groupBy("lang", "band").agg(F.sum("count").alias("count")).collect()}
    found = []
    for row in sums:
        inside = [bands.get((row["lang"], band), 0) for band in range(len(BANDS))]
        found.append({"lang": row["lang"], "characters": _shares([row[c] for c in CHARACTERS]),
                      "words": _shares([*inside, row["n_words"] - sum(inside)])})
    return found


def _word_distances(texts: DataFrame, facts: DataFrame, common: DataFrame, references: Column) -> DataFrame:
    """(digest, nearest, met): the least distance of a text from the languages whose common words it uses.

    ``met`` lists those languages.  Equal texts are counted together, which
    leaves their shares as they are.
    """
    words = texts.select("digest", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    places = common.groupBy("word").agg(F.collect_list(F.struct("lang", "band")).alias("places"))
    hits = (words.join(F.broadcast(places), "word").groupBy("digest", "places").count()
            .select("digest", F.inline("places"), "count").groupBy("digest", "lang")
            .agg(*[F.sum(F.when(F.col("band") == band, F.col("count")).otherwise(0)).alias(f"band_{band}")
                   for band in range(len(BANDS))]))
    sizes = facts.groupBy("digest").agg(F.sum("n_words").alias("all_words"))
    inside = [F.col(f"band_{band}") / F.col("all_words") for band in range(len(BANDS))]
    known = facts.sparkSession.range(1).select(F.inline(references)).select("lang", F.col("words").alias("usual"))
    shares = F.array(*inside, F.greatest(1 - sum(inside), F.lit(0.0)))
    return (hits.join(sizes, "digest").join(F.broadcast(known), "lang")
            .groupBy("digest").agg(F.min(distance(shares, F.col("usual"))).alias("nearest"),
                                   F.collect_list("lang").alias("met")))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> DataFrame:
    """Per row: counts over the whole text, the base rules' verdict, and whether to keep it.

    ``base_failed`` means fewer than ten words, or more than a fifth of the
    words in five-word windows that the text holds twice.  ``kept`` is false
    for those, and for texts far from all references.  A null text counts as
    empty and fails.  A text below the minimum length passes those
    tests, as does every text when no row names its language.  Repeated rows
    are judged row by row; other columns are ignored.  The plan has the same
    size for any number of languages.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), text.alias("text"),
                       F.md5(text).alias("digest"))
    facts = text_statistics(rows).drop("text").checkpoint()
    common = common_words(rows).checkpoint()  # thirty words a language
    kind = "array<struct<lang: string, characters: array<double>, words: array<double>>>"
    found = _references(facts, common)
    references = F.from_json(F.lit(json.dumps(found)), kind)
    size = F.greatest(sum(F.col(c) for c in CHARACTERS), F.lit(1))
    facts = _once(facts.join(_word_distances(rows, facts, common, references), "digest", "left"),
                  F.array(*[F.col(c) / size for c in CHARACTERS]).alias("shares"))
    none = F.array(*[F.lit(0.0)] * len(BANDS), F.lit(1.0))
    # Languages in order of their distance from a text without any of their common words.
    apart = F.array_sort(F.transform(references, lambda x: F.struct(distance(none, x["words"]).alias("far"), x["lang"].alias("lang"))))
    unmet = F.get(F.filter(apart, lambda x: ~F.coalesce(F.array_contains("met", x["lang"]), F.lit(False))), F.lit(0))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    by_characters = F.array_min(F.transform(references, lambda x: distance(F.col("shares"), x["characters"])))
    return (facts.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.coalesce(by_characters, F.lit(0.0)).alias("character_distance"),
        F.coalesce(F.least("nearest", unmet["far"]), F.lit(0.0)).alias("word_distance"))
        .withColumn("kept", ~F.col("base_failed")
                    & ((F.col("n_words") < LEAST_WORDS)
                       | ((F.col("character_distance") <= FARTHEST_CHARACTERS)
                          & (F.col("word_distance") <= FARTHEST_WORDS)))))
