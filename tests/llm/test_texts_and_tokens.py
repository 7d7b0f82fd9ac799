"""Token counts, piece dropout and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitepulse.llm import packing, piece_dropout, tokens
from sitepulse.llm.texts import utf8

ODD_TEXTS = [
    None, "", " ", "  ", "\n", "a", "a ", " a", "a  b", "a\n\nb", "a \n b", "\t\tfoo  bar\n \n",
    "x <|endoftext|> y", "x  <|endoftext|>  <|ENDOFTEXT|>", "it's 'sup  'tis don't.\n's", "a b 　 c",
    "é.É éä .́a", "1234 abc123!?", "İstanbul. ΣΣ. K", "▁x ▁", "x\x00a",
    "中文字符", "\U0001f600 z<s></s><0x0A>", "word " * 3000,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "kept", 1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, key int")


def test_token_counts_equal_the_tokenizer(odd):
    definition = tokens.tokenizer_definition("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(definition)
    for row in tokens.count_tokens(odd, definition).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False)), text[:40]
        assert row.n_bytes == len(text.encode())
        assert row.over_limit == (row.n_tokens > 1024)


def test_every_token_is_packed_once(odd):
    definition = tokens.tokenizer_definition("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.pack(odd.union(odd.withColumn("doc_id", F.col("doc_id") + 100)), definition, 2, window=256).toPandas()
    for doc, parts in pieces.sort_values("start").groupby("doc_id"):
        text = ODD_TEXTS[doc % 100] or ""
        ids = np.frombuffer(b"".join(parts["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert parts["start"].tolist() == [0, *parts["length"].cumsum()[:-1]]
        assert set(parts["doc_tokens"]) == {len(ids)}
    assert pieces["doc_id"].nunique() == 2 * len(ODD_TEXTS)
    for _, parts in pieces.sort_values("offset").groupby("sequence_id"):
        assert parts["offset"].tolist() == [0, *parts["length"].cumsum()[:-1]]
        size = int(parts["length"].sum())
        assert size == 256 or size & (size - 1) == 0


@pytest.mark.parametrize("dropout", [0.0, 0.4])
def test_pieces_decode_to_the_text(odd, dropout):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = piece_dropout.encode(odd, model, seed=3, dropout=dropout)
    rows = piece_dropout.decode(encoded, model).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.text == text
        if not dropout and "▁" not in text:  # the library decodes that sign as a blank
            assert row.pieces == library.encode(text)
    again = piece_dropout.encode(odd, model, seed=3, dropout=dropout).collect()
    assert {r.doc_id: r.pieces for r in again} == {r.doc_id: r.pieces for r in rows}
    if dropout:
        other = piece_dropout.encode(odd, model, seed=4, dropout=dropout).collect()
        assert {r.doc_id: r.pieces for r in other} != {r.doc_id: r.pieces for r in rows}


def test_dropout_splits_every_occurrence_anew(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.createDataFrame([(1, "neighbourhood " * 200), (2, "neighbourhood " * 200),
                                  (3, "neighbourhood " * 201)], "doc_id int, text string")
    first, second, other = (r.pieces for r in piece_dropout.encode(docs, model, seed=3, dropout=0.3).collect())
    names = sentencepiece.SentencePieceProcessor(model_proto=model).id_to_piece(first)
    words = {tuple(word.split()) for word in " ".join(names).split("▁")[1:]}
    assert len(words) > 10
    assert first == second
    assert first != other[:len(first)]


def merged_plainly(words: piece_dropout.Vocabulary, word: str, skips: set) -> tuple[list, int]:
    """Take the best merge that was not skipped before, again and again."""
    parts, passed, count = [(i, words.single["▁" if c == " " else c]) for i, c in enumerate(word)], set(), 0
    while True:
        offers = [(words.merges[a[1], b[1]], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                  if (a[1], b[1]) in words.merges and (a, b) not in passed]
        if not offers:
            return [piece for _, piece in parts], count
        (_, merged), i, a, b = min(offers, key=lambda x: (x[0][0], x[1]))
        if count in skips:
            passed.add((a, b))
        else:
            parts[i:i + 2] = [(a[0], merged)]
        count += 1


def test_words_merged_together_equal_plain_merging():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        words = piece_dropout.Vocabulary(file.read())
    draw = random.Random(5)
    known = [p.replace("▁", " ") for p in list(words.single)[:60]] + ["th", "ing", " re", "tion", "e", "a", "n", "t"]
    texts = [" " + "".join(draw.choices(known, k=draw.randint(1, 12))).replace(" ", "") for _ in range(600)] + [" x\x00y", "  "]
    skips = np.array([sorted(draw.sample(range(8), 2)) for _ in texts])
    data, offsets = utf8(pa.array(texts))
    ids, lengths, counts = piece_dropout._split_all(words, data, offsets[:-1], offsets[1:], skips)
    ends = np.cumsum(lengths)
    for i, text in enumerate(texts[:600]):
        assert (ids[ends[i] - lengths[i]:ends[i]].tolist(), counts[i]) == merged_plainly(words, text, set(skips[i].tolist()))


def test_dropout_skips_each_merge_at_its_chance(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert len(library.encode("of")) == 1  # two merges: the letters, then the blank before them
    docs = spark.createDataFrame([(1, "of " * 20_000)], "doc_id int, text string")
    pieces = piece_dropout.encode(docs, model, seed=3, dropout=0.1).first().pieces
    whole = pieces.count(library.encode("of")[0])
    assert 0.79 < whole / 20_000 < 0.91


def test_long_words_split_as_if_looked_up(spark, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        words = piece_dropout.Vocabulary(file.read())
    data, offsets = utf8(pa.array([" neighbourhood", " of", " interesting"] * 50))
    draw = np.arange(150, dtype=np.uint64)
    split = lambda: piece_dropout._pieces(words, piece_dropout.Splits(60), data, offsets[:-1], offsets[1:], draw, 0.3)
    looked_up = split()
    monkeypatch.setattr(piece_dropout, "LONG_WORD", 0)
    assert all(np.array_equal(a, b) for a, b in zip(looked_up, split()))


def test_windows_of_short_texts_go_on_with_related_ones():
    _, table = tokens.worker_table(tokens.tokenizer_definition("word_bpe_49k.json"), keep_ids=True)
    topics = ["harbour", "violin", "glacier", "tractor", "lantern", "pepper", "saddle", "comet", "walnut", "ribbon"]
    block = packing.Block(table, *utf8(pa.array(topics * 40)), 2)
    packer = packing.Packer(30 * int(block.edges[1]), 0)
    packer.fill(block, list(range(400)))
    assert [row[0] % 10 for row in packer.rows if row[5] == 0] == [0] * 30


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    assert tokens.count_tokens(none, tokens.tokenizer_definition("byte_bpe_50k.json")).count() == 0
    assert packing.pack(none, tokens.tokenizer_definition("word_bpe_49k.json"), 2).count() == 0
