"""Hashed words and word shingles of whole batches of UTF-8 texts, without a Python string per word."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20_240_501)
_BYTE = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII characters other than letters and digits; all bytes of other characters belong to words.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> np.ndarray:
    global _powers
    while len(_powers) < n:
        _powers = np.concatenate([_powers, _powers * (_powers[-1:] * _FACTOR)])
    return _powers


def word_hashes(data: np.ndarray, rows: np.ndarray, between: np.ndarray = WHITE, stem: int | None = None,
                masked: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z in lower case, and the n + 1 places where rows start and end in them.

    ``data`` holds the rows' bytes end to end and ``rows`` the places where they start and end; ``between``
    says which bytes separate words. With ``stem`` only the first so many bytes of a word count. All
    words that hold a ``masked`` byte get the same hash.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = rows[:-1][rows[:-1] < rows[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    places = np.searchsorted(starts, rows)
    if not len(starts):
        return np.zeros(0, np.uint64), places
    letters = LOWER[data[inside]]
    at = np.flatnonzero(begins[inside])
    length = np.diff(np.append(at, len(letters)))
    index = np.arange(len(letters)) - np.repeat(at, length)
    values = _BYTE[letters] * _power(int(length.max()))[index]
    if stem:
        values[index >= stem] = 0
        length = np.minimum(length, stem)
    hashes = mix(np.add.reduceat(values, at) + length.astype(np.uint64))
    if masked is not None:
        hashes[np.logical_or.reduceat(masked[letters], at)] = 0
    return hashes, places


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words inside a row, and the places where rows start and end in them.

    A row with fewer words gives its whole sequence as one shingle; a row without words gives none.
    """
    count = np.diff(rows)
    n = len(words)
    own = np.repeat(np.arange(len(count)), count)
    left = rows[1:][own] - np.arange(n)  # words from here to the end of the row
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(_power(size)[:size][:n]):
        total[:n - k] += np.where(left[:n - k] > k, words[k:] * factor, np.uint64(0))
    starts = (left >= size) | ((np.arange(n) == rows[:-1][own]) & (count[own] < size))
    made = mix(total[starts] + np.minimum(count, size)[own][starts].astype(np.uint64))
    return made, np.concatenate([[0], np.cumsum(starts)])[rows]
