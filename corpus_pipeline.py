"""A training corpus from raw documents: filter, deduplicate and pack.

Each stage takes (spark, docs, tables folder) and works on all documents that
the one before it kept.  :func:`run` writes every stage's result to the shared
folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import near_duplicates, packing, quality_rules, queries, tokens, toxicity
from sitepulse.llm.components import stored
from sitepulse.sources.tables import read_table


# Numbers the rows of a stage's input, beside whatever columns it has.
ROW = "corpus_row"


def _kept_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps.

    Rows are told apart by a number of their own, so repeated rows, rows that
    share an id and rows without one are judged one by one.
    """
    rows = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus-rows")
    return rows.join(judge(rows).where("kept").select(ROW), ROW, "left_semi").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score as toxic, by all labels there are."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model, queries.TOXIC_SCORE)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that repeat themselves or are unlike every language."""
    return _kept_rows(docs, lambda rows: quality_rules.judge(rows, id_col=ROW))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _kept_rows(docs, lambda rows: near_duplicates.near_duplicates(rows, id_col=ROW, percent=80))


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training windows next to related documents."""
    return packing.pack(docs, tokens.tokenizer_definition(queries.WORD_TOKENIZER), queries.PACKING_END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_windows),
]


def _applied(spark: SparkSession, tables_dir: str, stages: list) -> Iterator[tuple[str, DataFrame]]:
    """The documents table, then what each stage leaves of it."""
    docs = read_table(spark, tables_dir, "documents")
    yield "documents", docs
    for number, (name, stage) in enumerate(stages):
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{number}")
        yield name, docs


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    for _, docs in _applied(spark, tables_dir, STAGES):
        pass
    return docs


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and bytes per source and language before and after each filter, to see what it costs.

    One row per step, source and language that has documents there; step 0 is
    the documents table.  Packing leaves nothing out, so it is not run.
    """
    mixes = [docs.groupBy(F.lit(step).alias("step"), F.lit(name).alias("stage"), "source", "lang")
             .agg(F.count("*").alias("documents"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes"))
             for step, (name, docs) in enumerate(_applied(spark, tables_dir, STAGES[:-1]))]
    return reduce(DataFrame.union, mixes)
