"""Held-out folds and the texts of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to so many labels are sent to every executor, which saves shuffling the texts.
SENT_LABELS = 5_000_000


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text falls into the given fold."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(label 0/1, text) of every labelled document.

    Rows with a null label, id or text, or a label other than 0 and 1, are left
    out.  An id with both labels counts as 1.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label).cast("int")).alias("label")))
    if labels.count() <= SENT_LABELS:
        known = F.broadcast(known)
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
             .where(F.col("text").isNotNull()))
    return texts.join(known, "id").select("label", "text")
