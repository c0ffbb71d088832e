"""A quality classifier for documents: a factorisation machine.

A document's features are its hashed words, statistics of its structure (shares of capitals, digits, signs,
table bars and so on, repetition, word and line lengths) and its size, each statistic as one of a few
bins. Besides a weight, every feature has a short vector, and each pair of features interacts by the
product of their vectors. The sum over all pairs is half of (the square of the sum less the sum of the
squares), so a score takes time in proportion to the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.columns import list_column, small_batches, utf8
from tablekit.llm.learning import Adam, labelled_sample, sigmoid
from tablekit.llm.words import SIGNS, WHITE, word_hashes

WORD_BITS, BINS = 16, 16
KINDS = ("lower", "upper", "digit", "blank", "line", "bar", "mark", "symbol", "stop", "other")
_KIND = np.full(256, KINDS.index("other"))
for _name, _bytes in (("lower", range(97, 123)), ("upper", range(65, 91)), ("digit", range(48, 58)), ("blank", b" \t\r\v\f"),
                      ("line", b"\n"), ("bar", b"|<>{}[]\\"), ("mark", b"!?"), ("symbol", b"#$%&*@^~+=_/"), ("stop", b".,;:'\"()-")):
    _KIND[list(_bytes)] = KINDS.index(_name)
STATISTICS = len(KINDS) + 5
FEATURES = STATISTICS * BINS + (1 << WORD_BITS)

GOOD = 0.7  # documents with at least this score are good


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts end to end and where texts start and end; first a text's statistics, then its words."""
    data, rows = utf8(column)
    n = len(column)
    own = np.repeat(np.arange(n), np.diff(rows))
    kinds = np.bincount(own * len(KINDS) + _KIND[data], minlength=n * len(KINDS)).reshape(n, len(KINDS))
    size = np.maximum(np.diff(rows), 1)
    words, places = word_hashes(data, rows, SIGNS)
    count = np.diff(places)
    spaced = np.diff(word_hashes(data, rows, WHITE)[1])
    codes = np.unique(np.repeat(np.arange(n), count).astype(np.int64) << WORD_BITS | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    distinct = np.bincount(codes >> WORD_BITS, minlength=n)
    # Shares on a logarithmic scale: a bin for each halving. Sizes: a bin for each doubling.
    shares = np.column_stack([kinds / size[:, None], distinct / np.maximum(count, 1)])
    bins = [np.clip(-2 * np.log2(np.maximum(shares, 1e-9)), 0, BINS - 1)]
    lines = kinds[:, KINDS.index("line")] + 1
    sizes = np.column_stack([size, 4 * size / np.maximum(spaced, 1), size / lines, 1 + 4 * count / np.maximum(spaced, 1)])
    bins.append(np.clip(np.log2(np.maximum(sizes, 1)) * [1, 2, 1.5, 4], 0, BINS - 1))
    bins = np.column_stack(bins).astype(np.int64) + np.arange(STATISTICS) * BINS
    ends = np.concatenate([[0], np.cumsum(distinct + STATISTICS)])
    out = np.empty(ends[-1], np.int32)
    head = ends[:-1, None] + np.arange(STATISTICS)
    is_word = np.ones(ends[-1], bool)
    is_word[head.ravel()] = False
    out[head] = bins
    out[is_word] = (codes & ((1 << WORD_BITS) - 1)) + STATISTICS * BINS
    return out, ends


@dataclass
class FactorisationMachine:
    """Weights of a fitted model; small (a few MB), so it is sent whole to the executors."""

    bias: np.ndarray
    weight: np.ndarray
    vector: np.ndarray

    def _sums(self, index: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: score, sum of vectors; per feature: value, scaled vector. Every text has features."""
        count = np.diff(ends)
        value = np.repeat((1 / np.sqrt(np.maximum(count - STATISTICS, 1))).astype(np.float32), count)
        value[(ends[:-1, None] + np.arange(STATISTICS)).ravel()] = STATISTICS ** -0.5
        scaled = self.vector[index] * value[:, None]
        total = np.add.reduceat(scaled, ends[:-1])
        pairs = 0.5 * (total ** 2 - np.add.reduceat(scaled ** 2, ends[:-1])).sum(1)
        return self.bias[0] + np.add.reduceat(self.weight[index] * value, ends[:-1]) + pairs, total, value, scaled

    def scores(self, index: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        return sigmoid(self._sums(index, ends)[0].astype(float)) if len(ends) > 1 else np.zeros(0)

    @classmethod
    def fit(cls, index: np.ndarray, ends: np.ndarray, labels: np.ndarray, rank: int = 8, epochs: int = 12, rate: float = 0.02,
            decay: float = 0.002, batch: int = 256, seed: int = 7) -> FactorisationMachine:
        """Minimise the log loss by Adam over shuffled batches. The same rows give the same model."""
        random = np.random.default_rng(seed)
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        model = cls(np.array([np.log(share / (1 - share))], np.float32), np.zeros(FEATURES, np.float32),
                    random.normal(0, 0.05, (FEATURES, rank)).astype(np.float32))
        adam = Adam({"bias": model.bias, "weight": model.weight, "vector": model.vector}, rate, decay)
        count = np.diff(ends)
        for epoch in range(epochs if len(labels) else 0):
            adam.rate = rate * (1 - epoch / epochs)
            order = random.permutation(len(labels))
            for k in range(0, len(order), batch):
                rows = order[k:k + batch]
                part = np.concatenate([[0], np.cumsum(count[rows])])
                at = index[np.arange(part[-1]) + np.repeat(ends[rows] - part[:-1], count[rows])]
                score, total, value, scaled = model._sums(at, part)
                error = ((sigmoid(score) - labels[rows]) / len(rows)).astype(np.float32)
                slope = np.repeat(error, count[rows]) * value
                change = slope[:, None] * (np.repeat(total, count[rows], 0) - scaled)
                adam.step({
                    "bias": np.array([error.sum()], np.float32),
                    "weight": np.bincount(at, slope, FEATURES).astype(np.float32),
                    "vector": np.column_stack([np.bincount(at, change[:, f], FEATURES) for f in range(rank)]).astype(np.float32),
                })
        return model


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", rows: int = 20_000) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents for which ``usable`` (a condition on doc_id) holds.

    Whole texts are turned into feature numbers on the executors; only these come to the driver.
    """
    small_batches(docs.sparkSession)
    numbers = F.arrow_udf(lambda texts: list_column(*features(texts)), "array<int>")
    table = labelled_sample(docs, labels, label, usable, rows).select(numbers("text").alias("features"), "label").toArrow().combine_chunks()
    found = table["features"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int32()))
    ends = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return FactorisationMachine.fit(found.flatten().to_numpy(), ends, table["label"].to_numpy().astype(np.float32))


def quality_score(text: Column, model: FactorisationMachine) -> Column:
    """From 0 to 1, how likely each whole text is a good document. NULL and empty texts get the score of an empty one."""
    return F.arrow_udf(lambda texts: pa.array(model.scores(*features(texts)), pa.float64()), "double")(text)
