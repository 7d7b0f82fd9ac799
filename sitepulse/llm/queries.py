"""The operators applied to whole tables: each function takes (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import (
    language, lexical_search, near_duplicates, neighbours, packing, piece_dropout, quality, quality_rules,
    source_mix, tokens, toxicity, web_archive,
)
from sitepulse.llm.samples import in_fold
from sitepulse.session import new_run_dir
from sitepulse.sources.tables import read_table

BYTE_TOKENIZER, WORD_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_END_ID = 2
TOXIC_SCORE, GOOD_SCORE = 0.7, 0.3
REPORTED_PERCENT = 85
PIECE_SEED, PIECE_DROPOUT = 1, 0.1


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, to plan training budgets and context lengths."""
    definition = tokens.tokenizer_definition(BYTE_TOKENIZER)
    return tokens.count_tokens(read_table(spark, tables_dir, "documents"), definition)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    found = language.predict(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = in_fold("doc_id", 3, 1)
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training windows; each piece's ids appear as a checksum."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"),
                          tokens.tokenizer_definition(WORD_TOKENIZER), PACKING_END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it passes the quality rules."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = in_fold("doc_id", 5, 0)
    scored = quality.score(docs, quality.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def varied_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces under merge dropout, with a digest of the text decoded from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        model = file.read()
    pieces = piece_dropout.encode(read_table(spark, tables_dir, "documents"), model, PIECE_SEED, PIECE_DROPOUT)
    return piece_dropout.decode(pieces, model).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha1("text").alias("decoded_sha1"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one that stays."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), percent=REPORTED_PERCENT)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back and report its records."""
    path = new_run_dir(spark, "archive")
    pages = read_table(spark, tables_dir, "pages")
    web_archive.write_archive(pages, path, date="2026-01-01T00:00:00Z")
    number = pages.schema["page_id"].dataType
    return web_archive.read_archive(spark, path).select(
        F.col("page").alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"),
        "record_type", F.col("refers_to").cast(number).alias("refers_to"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mixture of sources with weights 1, 2, 3 takes."""
    mixed = source_mix.mix(read_table(spark, tables_dir, "documents"), weights=(1, 2, 3))
    return mixed.select("doc_id", "size", "source_size", "target", source_mix.words_taken(mixed).alias("taken"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, to see what it could have leaked into."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
