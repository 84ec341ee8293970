"""Bounded training samples of labelled documents, and small helpers of the classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: CRC-32 of its id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pa.Table:
    """``text``, ``lang`` and ``label`` of at most ``rows`` labelled documents outside the test fold.

    The sample is the same for any partitioning: the rows with the smallest hashed ``doc_id``.
    Rows without ``doc_id`` or label are left out; texts are whole.
    """
    chosen = labels.where(~held_out() & F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("chosen_id"), F.col(label).cast("double").alias("wanted"))
    chosen = chosen.orderBy(F.xxhash64("chosen_id"), "wanted").limit(rows)
    return docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id")).select(
        "doc_id", "text", "lang", "wanted").orderBy("doc_id").toArrow()


class AdaGrad:
    """Parameters by name, each updated with a step that shrinks with its past gradients."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate = parameters, rate
        self.squares = {name: np.full_like(value, 1e-6) for name, value in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        for name, gradient in gradients.items():
            self.squares[name] += gradient * gradient
            self.parameters[name] -= self.rate * gradient / np.sqrt(self.squares[name])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))
