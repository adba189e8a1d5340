"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: F.Column, folds: int, fold: int) -> F.Column:
    """Whether a document is kept back from learning: crc32 of its id as text leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, most: int) -> list[tuple[str, int]]:
    """Up to ``most`` texts of each class with their label, 0 or 1, from documents that are not held out.

    The rows are those whose hashed ids are smallest, so a repeated call finds the same ones.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
    known = known.select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    order = F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")
    some = known.where("label = 0").orderBy(*order).limit(most).union(known.where("label = 1").orderBy(*order).limit(most))
    found = documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(some), "doc_id").where("text IS NOT NULL")
    rows = found.select("doc_id", "text", "label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending"), ("label", "ascending")])
    return list(zip(rows.column("text").to_pylist(), rows.column("label").to_pylist()))
