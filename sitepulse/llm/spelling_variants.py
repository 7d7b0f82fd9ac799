"""Spelling variants: words of a corpus that are one edit apart, grouped under the commonest form.

One inserted, deleted or replaced character changes the counts of a word's
letters by a squared distance of at most two.  Words are put into blocks by how
many letters of each of five classes they hold, so a near word lies in the same
or an adjacent block; there, products of the blocks' letter counts give all
squared distances at once, and the few pairs within two are compared letter by
letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.components import stored

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_COUNT = 5, 3
# A word follows a near one that is at least so many times as frequent.
FORM_RATIO = 2

CLASSES = 5
# Letters share a column of the counts if their code points agree modulo this;
# that can only make words look nearer, and the letters are compared anyway.
COLUMNS = 192
# Larger blocks are split; products are taken over so many cells at a time.
BLOCK_ROWS, PRODUCT_CELLS = 4000, 4 << 20


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each word occurs over all texts, with A-Z lower-cased.

    Words are runs of ASCII letters and characters from U+00C0 to U+00FF.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(RUN), F.lit(0)))
                       .alias("run"))
    return (runs.groupBy("run").count().select(F.translate("run", UPPER, LOWER).alias("word"), "count")
            .groupBy("word").agg(F.sum("count").alias("n")))


def _counts(words: list[str], fold: int) -> np.ndarray:
    """How many letters each word holds of every class, which is the code point modulo ``fold``."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * fold + letters % fold, minlength=len(words) * fold).reshape(-1, fold)


def _block_key(classes: np.ndarray) -> np.ndarray:
    """One number for a word's class counts (12 bits each; longer words may share one)."""
    return ((classes & 4095) << (12 * np.arange(CLASSES))).sum(1)


MEMBER, GUEST, GUEST_AT_HOME = 0, 1, 2


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word as a member of its block, and as a guest wherever a near word may be.

    A longer word visits the shorter, and of two blocks of one length, one
    visits the other; so every pair of different blocks meets once.
    """
    unit = np.eye(CLASSES, dtype=np.int64)
    visits = [*-unit, *(unit[b] - unit[a] for b in range(CLASSES) for a in range(b))]
    moves = [(0 * unit[0], MEMBER), (0 * unit[0], GUEST_AT_HOME), *((move, GUEST) for move in visits)]
    for batch in batches:
        if not batch.num_rows:
            continue
        classes = _counts(batch.column("word").to_pylist(), CLASSES)
        for move, role in moves:
            moved = classes + move
            there = np.flatnonzero((moved >= 0).all(1))
            rows = batch.take(pa.array(there))
            yield pa.RecordBatch.from_arrays(
                [rows.column("word"), rows.column("n"), pa.array(_block_key(moved[there])),
                 pa.array(np.full(len(there), role, np.int32))], ["word", "n", "block", "role"])


def one_edit_apart(a: np.ndarray, a_length: np.ndarray, b: np.ndarray, b_length: np.ndarray) -> np.ndarray:
    """Whether words are one inserted, deleted or replaced letter apart, row by row; b is never shorter."""
    width = max(a.shape[1], b.shape[1]) + 1
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    same = a == b
    replaced = (a_length == b_length) & ((~same).sum(1) == 1)
    # Up to the first difference both agree; from there a must equal b without one letter.
    first = np.where(same.all(1), width - 1, same.argmin(1))
    shifted = np.ones_like(same)
    shifted[:, :-1] = a[:, :-1] == b[:, 1:]
    rest = shifted | (np.arange(width) < first[:, None])
    return replaced | ((a_length + 1 == b_length) & rest.all(1))


def _near(table: pa.Table) -> pa.Table:
    """Both directions of every near pair between a block's members and its guests."""
    role, n, words = table["role"].to_numpy(), table["n"].to_numpy(), table["word"].to_pylist()
    own, guests = np.flatnonzero(role == MEMBER), np.flatnonzero(role != MEMBER)
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if len(own) and len(guests):
        length = np.array([len(w) for w in words])
        letters = np.array(words).view(np.uint32).reshape(len(words), -1)
        counts = _counts(words, COLUMNS).astype(np.float32)
        counts = counts[:, counts.any(0)]
        square = (counts**2).sum(1)
        # Two words of one block meet twice; the pair counts where the guest is the greater.
        rank = np.argsort(np.argsort(np.array(words), kind="stable"), kind="stable")
        for some in np.array_split(guests, -(-len(own) * len(guests) // PRODUCT_CELLS)):
            apart = square[own][:, None] + square[some] - 2 * counts[own] @ counts[some].T
            a, b = np.nonzero(apart <= 2)
            a, b = own[a], some[b]
            once = (role[b] == GUEST) | (rank[a] < rank[b])
            a, b = a[once], b[once]
            for part in np.array_split(np.arange(len(a)), -(-len(a) * letters.shape[1] // PRODUCT_CELLS) or 1):
                x, y = a[part], b[part]
                near = one_edit_apart(letters[x], length[x], letters[y], length[y])
                pairs.append((x[near], y[near]))
    a, b = (np.concatenate(side) for side in zip(*pairs))
    texts, left, right = pa.array(words, pa.string()), np.concatenate([a, b]), np.concatenate([b, a])
    return pa.table({"word": texts.take(pa.array(left)), "near": texts.take(pa.array(right)),
                     "near_n": pa.array(n[right], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of distinct words one edit apart, in both directions.

    ``words`` holds each word once, with its count n.
    """
    entries = stored(words.select("word", "n").mapInArrow(_entries, "word string, n long, block long, role int"),
                     "word-blocks")
    member = F.col("role") == MEMBER
    sizes = entries.groupBy("block").agg(F.count_if(member).alias("own"), F.count_if(~member).alias("guests"))
    parts = lambda size: F.ceil(F.col(size) / BLOCK_ROWS).cast("int")
    spot = lambda size: F.array(F.pmod(F.xxhash64("word"), parts(size)).cast("int"))
    every = lambda size: F.sequence(F.lit(0), parts(size) - 1)
    placed = (entries.join(sizes.where("own > 0"), "block")
              .withColumn("row", F.explode(F.when(member, spot("own")).otherwise(every("own"))))
              .withColumn("column", F.explode(F.when(member, every("guests")).otherwise(spot("guests")))))
    return (placed.select("block", "row", "column", "word", "n", "role").groupBy("block", "row", "column")
            .applyInArrow(_near, "word string, near string, near_n long"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form: where following the forms ends.

    Each round doubles the steps taken, so chains of any length end soon.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def variants(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
             least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts that is long and frequent enough.

    ``form`` is the most frequent word one edit away (the smallest of equal
    ones) if it is at least twice as frequent, and ``root`` the word at which
    following the forms ends: itself for a word without one.  Null texts hold
    no words, and a repeated row counts again.  Without words the result is empty.
    """
    words = stored(word_counts(docs, text_col).where((F.char_length("word") >= least_letters)
                                                     & (F.col("n") >= least_count)), "words")
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")))
    follows = -F.col("best.minus") >= FORM_RATIO * F.col("n")
    grouped = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(follows, F.col("best.near")).alias("form"),
        F.when(follows, -F.col("best.minus")).alias("form_n")), "word-variants")
    ends = roots(grouped.where(F.col("form").isNotNull()))
    return grouped.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
