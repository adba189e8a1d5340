"""Score documents for quality by the votes of their nearest labelled neighbours.

A document is described by how often each run of three characters occurs,
both the characters themselves and their kinds (capital, digit, each mark, ...).
A singular value decomposition of labelled documents turns these counts into a
short latent-semantic vector. Every document is compared with all labelled
vectors, block by block, and the most similar ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.llm.labelled import held_out, training_texts
from metercraft.llm.store import table
from metercraft.llm.words import blocks

FOLDS, HELD_OUT_FOLD = 5, 0
# Labelled texts of each class that are fitted and vote, at most.
TRAINING_TEXTS = 1_500
THRESHOLD = 0.3

VOTERS = 15
LATENT = 48
CHARACTER_TERMS, KIND_TERMS = 1 << 13, 1 << 12
BLOCK_TEXTS = 512
# Sixteen kinds of bytes: letters, capitals, digits, spaces, line feeds, non-ASCII, sentence marks, and groups of other marks.
KINDS = np.array([7 + b % 9 for b in range(256)], np.uint32)
for kind, kind_bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), range(33), [10], range(128, 256), b".,;:'")):
    KINDS[list(kind_bytes)] = kind


def term_weights(texts: pa.Array) -> np.ndarray:
    """One row for each text: the damped counts of its terms, with length 1 for each of the two kinds of terms."""
    out = np.zeros((len(texts), CHARACTER_TERMS + KIND_TERMS), np.float32)
    for i, text in enumerate(texts.to_pylist()):
        data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
        if len(data) < 3:
            continue
        lower = np.where((data >= 65) & (data <= 90), data + 32, data)
        mixed = ((lower[:-2] << 16 | lower[1:-1] << 8 | lower[2:]) * np.uint32(2654435761)) >> 19
        kinds = KINDS[data]
        kinds = kinds[:-2] << 8 | kinds[1:-1] << 4 | kinds[2:]
        for terms, part in ((mixed, out[i, :CHARACTER_TERMS]), (kinds, out[i, CHARACTER_TERMS:])):
            part[:] = np.sqrt(np.bincount(terms, minlength=len(part)))
            part /= np.linalg.norm(part)
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


@dataclass
class QualityModel:
    """Labelled vectors, and the way from term weights to such vectors."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float

    def latent(self, weights: np.ndarray) -> np.ndarray:
        return unit((weights - self.mean) @ self.axes)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text; texts of fewer than three bytes get the share of good labelled texts."""
        out = np.full(len(texts), self.share)
        if not len(self.labels):
            return out
        voters = min(VOTERS, len(self.labels))
        for begin, block in blocks(texts):
            for at in range(0, len(block), BLOCK_TEXTS):
                weights = term_weights(block.slice(at, BLOCK_TEXTS))
                some = np.flatnonzero(weights.any(axis=1))
                alike = self.latent(weights[some]) @ self.vectors.T
                nearest = np.argpartition(-alike, voters - 1, axis=1)[:, :voters]
                votes = np.maximum(np.take_along_axis(alike, nearest, axis=1), 1e-6) ** 2
                out[begin + at + some] = np.clip((votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1), 0, 1)
        return out


def learn(documents: DataFrame, labels: DataFrame, training_size: int = TRAINING_TEXTS) -> QualityModel:
    """A model from up to ``training_size`` labelled texts of each class that are not held out."""
    known = training_texts(documents, labels, "quality", FOLDS, HELD_OUT_FOLD, training_size)
    weights = term_weights(pa.array([text for text, _ in known], pa.string()))
    some = weights.any(axis=1)
    weights, found = weights[some], np.array([label for _, label in known], np.float64)[some]
    mean = weights.mean(axis=0) if len(weights) else np.zeros(weights.shape[1], np.float32)
    axes = latent_axes(weights - mean)
    share = float(found.mean()) if len(found) else 0.5
    model = QualityModel(mean, axes, np.zeros((0, axes.shape[1]), np.float32), found, share)
    model.vectors = model.latent(weights)
    return model


def latent_axes(rows: np.ndarray) -> np.ndarray:
    """The leading right singular vectors, found within a random subspace that is refined twice."""
    size = min(LATENT + 16, *rows.shape)
    if not size:
        return np.zeros((rows.shape[1], 1), np.float32)
    span = rows.T @ np.random.default_rng(0).standard_normal((len(rows), size), np.float32)
    for _ in range(2):
        span = rows.T @ (rows @ np.linalg.qr(span)[0])
    span = np.linalg.qr(span)[0]
    return (span @ np.linalg.svd(rows @ span, full_matrices=False)[2].T)[:, :LATENT].astype(np.float32)


def with_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with the column ``quality``; an input column of that name is replaced."""
    sent = documents.sparkSession.sparkContext.broadcast(learn(documents, labels))

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(sent.value.scores(pa.array(batch, pa.string(), from_pandas=True)))

    return documents.withColumn("quality", quality(F.col("text").cast("string")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; held-out documents took no part in learning."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality(documents, table(spark, data_dir, "labels")).select(
        "doc_id",
        held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"),
    )
