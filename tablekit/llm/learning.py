"""What the text classifiers share: a bounded sample of labelled documents, and the optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from its id alone: CRC-32 of the id as text, modulo ``folds``; NULL ids are in fold -1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents for which ``usable`` holds, chosen by a hash of doc_id.

    Documents and labels meet on doc_id; the ids of the sample are the only thing broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


class Adam:
    """Adam steps on a dictionary of numpy arrays, with weight decay."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, decay: float = 0.0):
        self.weights, self.rate, self.decay, self.steps = weights, rate, decay, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, g in gradients.items():
            m, s = self.mean[name], self.square[name]
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            size = np.sqrt(s / (1 - 0.99 ** self.steps)) + 1e-6
            self.weights[name] -= self.rate * (m / (1 - 0.9 ** self.steps) / size + self.decay * self.weights[name])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
