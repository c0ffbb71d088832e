"""Scores and likeness compared with their definitions, written as plain loops over made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablekit.llm import fingerprints, quality, toxicity

TEXTS = ["", None, "one", "one two two three", "The cat sat on the mat. " * 30, "ÄÖ ü\n| a | b |\n12 34!", "!?", " \n\t ", "le chat est dans la rue " + "x" * 500]


def plain_sigmoid(x):
    return 1 / (1 + math.exp(-x))


def test_quality_is_the_sum_over_all_pairs_of_features():
    random_numbers = np.random.default_rng(1)
    model = quality.FactorisationMachine(np.array([0.3]), random_numbers.normal(0, 1, quality.FEATURES), random_numbers.normal(0, 0.5, (quality.FEATURES, 4)))
    index, ends = quality.features(pa.array(TEXTS, pa.string()))
    got = model.scores(index, ends)
    assert len(got) == len(TEXTS) and got[0] == got[1]
    for i, score in enumerate(got):
        own = index[ends[i]:ends[i + 1]]
        words = len(own) - quality.STATISTICS
        value = [quality.STATISTICS ** -0.5] * quality.STATISTICS + [max(words, 1) ** -0.5] * words
        total = 0.3 + sum(model.weight[f] * v for f, v in zip(own, value))
        total += sum(float(model.vector[own[a]] @ model.vector[own[b]]) * value[a] * value[b] for a in range(len(own)) for b in range(a))
        assert score == pytest.approx(plain_sigmoid(total), abs=1e-5)


@pytest.mark.parametrize("chunk", [1 << 18, 5])
def test_toxicity_is_a_plain_convolution_with_max_pooling(chunk):
    model = toxicity.ConvolutionalClassifier.new(5, 3, 2)
    for name in ("level1", "level2", "level3"):
        model.weights[name] += 0.1
    words, ends = toxicity.word_numbers(pa.array(TEXTS, pa.string()))
    got = model.logits(words, ends, chunk)
    assert len(got) == len(TEXTS)
    embedding = model.weights["embedding"]
    for i, logit in enumerate(got):
        x = [embedding[n & 0xFFFFFFFF] + embedding[n >> 32] for n in words[ends[i]:ends[i + 1]].tolist()]
        best = []
        for width in toxicity.WIDTHS:
            taps = model.weights[f"filter{width}"]
            windows = [sum(x[k + j] @ taps[j] for j in range(width)) for k in range(len(x) - width + 1)]
            best += [max(0.0, max(w[f] for w in windows) + 0.1) for f in range(3)]
        assert logit == pytest.approx(float(np.dot(best, model.weights["out"]) + model.weights["bias"][0]), abs=1e-4)


def phrases(text):
    """How often each run of three words occurs within a line; a shorter line is one run."""
    lines = [line.lower().split() for line in text.split("\n")]
    return Counter(" ".join(line[k:k + 3]) for line in lines if line for k in range(max(len(line) - 2, 1)))


def test_likeness_estimates_the_cosine_of_phrase_counts():
    draw = random.Random(4)
    sentence = lambda: " ".join("".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(12))
    errors = []
    for shared in list(range(0, 21, 2)) * 6:
        common = [sentence() for _ in range(shared)]
        a, b = ("\n".join(common + [sentence() for _ in range(20 - shared)]) for _ in range(2))
        x, y = phrases(a), phrases(b)
        cosine = sum(x[p] * y[p] for p in x) / math.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))
        got = float(fingerprints.likeness(fingerprints.fingerprint_sums([a]), fingerprints.fingerprint_sums([b]))[0])
        errors.append(got - cosine)
        assert abs(errors[-1]) < 0.4 and (got == 1) == (shared == 20)
    assert np.sqrt(np.mean(np.square(errors))) < 0.1
