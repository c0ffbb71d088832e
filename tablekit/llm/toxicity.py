"""A toxicity classifier for documents: a convolutional network over hashed word embeddings.

A word's embedding is the sum of those of its hash and of its stem's hash, so that rare forms of a word
share what is learned from others. Filters of several widths slide over the whole text, each keeps its
highest response, and a linear layer turns these into a score. The network is written and trained in
numpy; only the window that won a filter gets a gradient. Thresholds are calibrated by language: the
language is guessed from the text's own function words, and each language's scores are shifted so that
0.5 is its best threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.columns import list_column, small_batches, utf8
from tablekit.llm.learning import Adam, labelled_sample, sigmoid
from tablekit.llm.words import SIGNS, word_hashes

WORD_BITS = 17
STEM = 4  # bytes
WIDTHS = (1, 2, 3)
PAD = 1 << WORD_BITS  # an embedding of zeros between texts, so that no window reaches into the next one
# Frequent function words by language.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was with on as are this",
    "fr": "le la les et des du une est que qui dans pour pas au sur",
    "de": "der die das und ist zu den von mit sich des nicht ein dem auf",
    "es": "el los las y del que se por con una su para es al lo",
}


def _hashed(column: pa.Array, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    hashes, places = word_hashes(*utf8(column), SIGNS, stem)
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32), places


_LANGUAGES = np.zeros((PAD + 1, len(FUNCTION_WORDS)), np.float32)
for _i, _words in enumerate(FUNCTION_WORDS.values()):
    _LANGUAGES[_hashed(pa.array([_words]))[0], _i] = 1


def word_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding numbers of the words of all texts end to end, and where texts start and end.

    Every word has two numbers, its own and above it its stem's, packed in one integer. Padding follows
    each text.
    """
    words, places = _hashed(column)
    stems, _ = _hashed(column, STEM)
    gap = max(WIDTHS)
    ends = places + gap * np.arange(len(places))
    out = np.full(ends[-1], PAD << 32 | PAD, np.int64)
    out[np.arange(len(words)) + gap * np.repeat(np.arange(len(column)), np.diff(places))] = stems.astype(np.int64) << 32 | words
    return out, ends


def languages(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The language whose function words are most frequent in each text; the first one where none occurs."""
    return np.add.reduceat(_LANGUAGES[words & 0xFFFFFFFF], ends[:-1]).argmax(1) if len(ends) > 1 else np.zeros(0, int)


@dataclass
class ConvolutionalClassifier:
    """A fitted network (a few MB) with a shift of the score for each language."""

    weights: dict[str, np.ndarray]
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS)))

    @classmethod
    def new(cls, size: int, filters: int, seed: int) -> ConvolutionalClassifier:
        random = np.random.default_rng(seed)
        weights = {"embedding": random.normal(0, 0.1, (PAD + 1, size)), "out": random.normal(0, 0.1, len(WIDTHS) * filters), "bias": np.array([-2.0])}
        weights["embedding"][PAD] = 0
        for w in WIDTHS:
            weights[f"filter{w}"] = random.normal(0, (w * size) ** -0.5, (w, size, filters))
            weights[f"level{w}"] = np.zeros(filters)
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def _embedded(self, words: np.ndarray) -> np.ndarray:
        return self.weights["embedding"][words & 0xFFFFFFFF] + self.weights["embedding"][words >> 32]

    def _responses(self, words: np.ndarray, ends: np.ndarray, places: bool) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of each filter in each text, and for training the window where it was."""
        x = self._embedded(words)
        best, where = [], []
        for w in WIDTHS:
            f = self.weights[f"filter{w}"]
            y = x @ f[0]
            for j in range(1, w):
                y[:-j] += x[j:] @ f[j]
            for j in range(1, w):  # windows that would reach into the next text
                y[ends[1:] - j] = -np.inf
            top = np.maximum.reduceat(y, ends[:-1])
            if places:
                row, at = np.repeat(np.arange(len(top)), np.diff(ends)), np.zeros(top.shape, np.int64)
                hit, column = np.nonzero(y == top[row])
                at[row[hit], column] = hit
                where.append(at)
            best.append(np.maximum(top + self.weights[f"level{w}"], 0))
        return np.concatenate(best, 1), where

    def logits(self, words: np.ndarray, ends: np.ndarray, chunk: int = 1 << 18) -> np.ndarray:
        """The score of every text before the sigmoid. Texts are handled in groups of about ``chunk`` words."""
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + chunk, chunk)).clip(0, len(ends) - 1))
        parts = [self._responses(words[ends[a]:ends[b]], ends[a:b + 1] - ends[a], False)[0] @ self.weights["out"] for a, b in zip(cuts, cuts[1:])]
        return np.concatenate([np.zeros(0), *parts]) + self.weights["bias"][0]

    def scores(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """From 0 to 1, the likelihood of label 1; 0.5 is the calibrated threshold of the text's language."""
        return sigmoid(self.logits(words, ends) - self.shifts[languages(words, ends)])

    def _train(self, adam: Adam, words: np.ndarray, ends: np.ndarray, labels: np.ndarray) -> None:
        best, where = self._responses(words, ends, True)
        error = ((sigmoid(best @ self.weights["out"] + self.weights["bias"][0]) - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.weights["out"] * (best > 0)
        size = self.weights["embedding"].shape[1]
        gradients = {"out": best.T @ error, "bias": np.array([error.sum()], np.float32)}
        used, change = [], []
        for w, at, g in zip(WIDTHS, where, np.split(back, len(WIDTHS), 1)):
            f = self.weights[f"filter{w}"]
            gradients[f"level{w}"] = g.sum(0)
            own = np.zeros_like(f)
            for j in range(w):
                number = words[at + j]
                own[j] = np.einsum("df,dfe->ef", g, self._embedded(number))
                used += [(number & 0xFFFFFFFF).ravel(), (number >> 32).ravel()]
                change += [(g[:, :, None] * f[j].T).reshape(-1, size)] * 2
            gradients[f"filter{w}"] = own
        used, change = np.concatenate(used), np.concatenate(change)
        seen, back_to = np.unique(used, return_inverse=True)
        total = np.zeros((len(seen), size), np.float32)
        np.add.at(total, back_to, change)
        adam.step(gradients)
        total[seen == PAD] = 0
        # Embeddings take plain scaled steps: a word moves only when one of its windows won a filter.
        self.weights["embedding"][seen] -= 10 * adam.rate * total / (np.sqrt((total ** 2).sum(1, keepdims=True)) + 1e-3)

    @classmethod
    def fit(cls, words: np.ndarray, ends: np.ndarray, labels: np.ndarray, size: int = 12, filters: int = 8, epochs: int = 8,
            rate: float = 0.01, batch: int = 64, seed: int = 11) -> ConvolutionalClassifier:
        """Train on most texts and calibrate thresholds on every fifth. The same rows give the same model."""
        model = cls.new(size, filters, seed)
        if not len(labels):
            return model
        random = np.random.default_rng(seed)
        held = np.arange(len(labels)) % 5 == 4
        adam = Adam({k: v for k, v in model.weights.items() if k != "embedding"}, rate)
        count = np.diff(ends)
        for epoch in range(epochs):
            adam.rate = rate * (1 - epoch / epochs)
            order = random.permutation(np.flatnonzero(~held))
            for k in range(0, len(order), batch):
                model._train(adam, *_rows(words, ends, count, order[k:k + batch]), labels[order[k:k + batch]])
        rows = np.flatnonzero(held)
        if len(rows):
            part, places = _rows(words, ends, count, rows)
            model.shifts = _thresholds(model.logits(part, places), labels[rows], languages(part, places))
        return model


def _rows(words: np.ndarray, ends: np.ndarray, count: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    part = np.concatenate([[0], np.cumsum(count[rows])])
    return words[np.arange(part[-1]) + np.repeat(ends[rows] - part[:-1], count[rows])], part


def _thresholds(logits: np.ndarray, labels: np.ndarray, language: np.ndarray, least: int = 20) -> np.ndarray:
    """For each language the logit with the fewest errors above and below it.

    A language with under ``least`` texts of either label takes the threshold of all texts.
    """

    def best(rows: np.ndarray) -> float:
        order = np.argsort(logits[rows])
        values, wrong = logits[rows][order], labels[rows][order]
        errors = np.concatenate([[0], np.cumsum(wrong)]) + np.concatenate([np.cumsum((1 - wrong)[::-1])[::-1], [0]])
        ties = np.flatnonzero(errors == errors.min())
        k = ties[len(ties) // 2]
        edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
        return float(edges[k] + edges[k + 1]) / 2

    overall = best(np.arange(len(logits)))
    out = np.full(len(FUNCTION_WORDS), overall)
    for i in range(len(out)):
        rows = np.flatnonzero(language == i)
        if min((labels[rows] == 1).sum(), (labels[rows] == 0).sum()) >= least:
            out[i] = best(rows)
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", rows: int = 12_000) -> ConvolutionalClassifier:
    """Fit on at most ``rows`` labelled documents for which ``usable`` (a condition on doc_id) holds.

    Whole texts are turned into word numbers on the executors; only these come to the driver.
    """
    small_batches(docs.sparkSession)
    numbers = F.arrow_udf(lambda texts: list_column(*word_numbers(texts)), "array<long>")
    table = labelled_sample(docs, labels, label, usable, rows).select(numbers("text").alias("words"), "label").toArrow().combine_chunks()
    found = table["words"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int64()))
    ends = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return ConvolutionalClassifier.fit(found.flatten().to_numpy(), ends, table["label"].to_numpy().astype(np.float32))


def toxicity_score(text: Column, model: ConvolutionalClassifier) -> Column:
    """From 0 to 1, how likely each whole text is toxic. NULL and empty texts get the score of a text without words."""
    return F.arrow_udf(lambda texts: pa.array(model.scores(*word_numbers(texts)), pa.float64()), "double")(text)
