"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, target: str, limit: int,
                   rows: Column | None = None) -> DataFrame:
    """doc_id, text and label of at most ``limit`` labelled documents, chosen by a hash of doc_id.

    ``rows`` restricts the labels that may be used. Null labels are left out;
    several labels of one document count as the highest, and repeated rows of
    one document as one.
    """
    known = labels.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull())
    if rows is not None:
        known = known.where(rows)
    chosen = (known.groupBy("doc_id").agg(F.max(target).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # At most ``limit`` small rows are broadcast.
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("label").alias("label")))
