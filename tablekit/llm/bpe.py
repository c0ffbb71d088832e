"""Byte-level BPE encoding and decoding of whole text columns.

Texts are cut into pieces (words with their leading space, numbers, runs of signs, white space) without
a regular expression. Every code point has a class; classes and a short look ahead give each character a
symbol, and each symbol is a function from the state before it to the state after it. Composing
functions is associative, so the states of a whole batch are found by a blocked prefix scan. The pieces
then go through pair merging, all new pieces of a batch at once, and merged pieces are kept for later
batches.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.columns import list_column, utf8

LETTER, NUMBER, OTHER, SPACE = range(4)
# Symbols: a letter, a number, another sign, white space before more white space or the end, a blank
# before something else, other white space before something else, and an apostrophe that starts a
# contraction of one or two letters.
SYMBOLS = ("letter", "number", "other", "space", "blank_end", "space_end", "short", "long")
# States: inside letters, numbers, other signs or white space; after a blank that belongs to what
# follows; after a complete piece; one or two letters before the end of a contraction.
LETTERS, NUMBERS, OTHERS, SPACES, LEAD, DONE, ONE_MORE, TWO_MORE = range(8)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BLOCK = 256
KEPT_PIECES = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE tokenizer: a rank file (``.tiktoken``) or a ``tokenizers`` JSON file."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # The file spells bytes as printable characters: visible Latin-1 as itself, the rest from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        return {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if all(c in byte for c in token)}
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def vocabulary_path(tokenizer_dir: str | None, name: str) -> str:
    """A file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def _step(state: int, symbol: str) -> tuple[int, bool]:
    """The state after a character, and whether a piece starts at it."""
    if symbol == "letter":
        if state in (ONE_MORE, TWO_MORE):
            return (DONE if state == ONE_MORE else ONE_MORE), False
        return LETTERS, state not in (LETTERS, LEAD)
    if symbol == "number":
        return NUMBERS, state not in (NUMBERS, LEAD)
    if symbol == "space":
        return SPACES, state != SPACES
    if symbol in ("blank_end", "space_end"):
        return (LEAD if symbol == "blank_end" else DONE), True
    if state in (OTHERS, LEAD):
        return OTHERS, False
    return {"other": OTHERS, "short": ONE_MORE, "long": TWO_MORE}[symbol], True


@functools.lru_cache(maxsize=1)
def _transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(function of each symbol, composition table, functions by state, piece starts by state and symbol).

    Symbols come twice; the second set is for the first character of a text, which forgets the state before.
    """
    plain = [tuple(_step(s, symbol)[0] for s in range(8)) for symbol in SYMBOLS]
    functions = plain + [(f[DONE],) * 8 for f in plain]
    known = {f: i for i, f in enumerate(dict.fromkeys(functions))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in functions:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(known)
                todo.append(h)
    table = np.array(list(known), np.uint8)
    ids = {row.tobytes(): i for i, row in enumerate(table)}
    compose = np.array([[ids[g[f].tobytes()] for g in table] for f in table], np.uint16)
    starts = np.array([[_step(s, symbol)[1] for symbol in SYMBOLS] + [True] * 8 for s in range(8)])
    return np.array([known[f] for f in functions], np.uint16), compose, table, starts


def _scan(f: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Prefix compositions of a row of functions: blocks side by side, then the totals of the blocks."""
    n, size = len(f), len(compose)
    if n <= 1:
        return f.copy()
    blocks = -(-n // BLOCK) if n > BLOCK else 1
    width = -(-n // blocks)
    lanes = np.zeros(blocks * width, np.intp)
    lanes[:n] = f
    lanes = np.ascontiguousarray(lanes.reshape(blocks, width).T)
    flat = compose.ravel()
    for j in range(1, width):
        lanes[j] = flat[lanes[j - 1] * size + lanes[j]]
    if blocks > 1:
        before = _scan(lanes[-1].copy(), compose)[:-1]
        lanes[:, 1:] = flat[before * size + lanes[:, 1:]]
    return lanes.T.ravel()[:n]


def piece_starts(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where pieces start in texts laid end to end; ``rows`` are the n + 1 places where texts start and end."""
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    last = np.zeros(n + 2, bool)
    last[rows[1:][rows[1:] > 0] - 1] = True
    kind = _classes()[points]
    after = np.append(kind[1:], SPACE)
    after[last[:n]] = SPACE
    symbol = np.where(kind == SPACE, np.where(after == SPACE, 3, np.where(points == 0x20, 4, 5)), kind)
    quote = np.flatnonzero((points == 0x27) & ~last[:n])
    if len(quote):
        one = points[quote + 1]
        two = np.where(last[quote + 1], 0, points[np.minimum(quote + 2, n - 1)])
        symbol[quote[np.isin(one, [ord(c) for c in "stmd"])]] = 6
        pair = one.astype(np.int64) << 32 | two
        symbol[quote[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = 7
    first = rows[:-1][rows[:-1] < rows[1:]]
    symbol[first] += len(SYMBOLS)
    functions, compose, table, starts = _transitions()
    state = table[_scan(functions[symbol], compose), DONE]
    return np.flatnonzero(starts[np.concatenate([[DONE], state[:-1]]), symbol])


def _slot(keys: np.ndarray, shift: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(shift)).astype(np.intp)


def _hash_tables(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash tables for whole arrays of keys: what finds its slot taken goes to a further, smaller table."""
    shift = 64 - max(4, int(len(keys)).bit_length() + 1)
    while len(keys):
        slot = _slot(keys, shift)
        _, first = np.unique(slot, return_index=True)
        table, out = np.full(1 << (64 - shift), -2), np.zeros(1 << (64 - shift), np.int64)
        table[slot[first]], out[slot[first]] = keys[first], values[first]
        yield shift, table, out
        rest = np.ones(len(keys), bool)
        rest[first] = False
        keys, values, shift = keys[rest], values[rest], shift - 1 if rest.sum() * 4 > len(table) else shift + 1


class ByteBPE:
    """Encodes and decodes batches of texts with the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                a, b = ranks.get(token[:i]), ranks.get(token[i:])
                if a is not None and b is not None:
                    pairs[a * self.size + b] = rank
        self.tables = list(_hash_tables(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64)))
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.kept: dict[str, bytes] = {}

    def _ranks(self, pairs: np.ndarray) -> np.ndarray:
        """The rank of what each pair of tokens merges into; the vocabulary's size where it doesn't merge."""
        rank = np.full(len(pairs) + 1, self.size)
        for shift, keys, values in self.tables:
            slot = _slot(pairs, shift)
            hit = np.flatnonzero(keys[slot] == pairs)
            rank[hit] = values[slot[hit]]
        return rank

    def _merge(self, pieces: Sequence[str]) -> Iterator[bytes]:
        """Ids of each piece: in every round each piece merges its lowest-ranked pair, wherever it occurs."""
        spelled = [p.encode() for p in pieces]
        own = np.repeat(np.arange(len(spelled)), [len(s) for s in spelled])
        ids = self.of_byte[np.frombuffer(b"".join(spelled), np.uint8)]
        done_ids, done_own = [], []
        none = self.size
        while len(ids):
            key = np.where(own[:-1] == own[1:], ids[:-1] * self.size + ids[1:], -1)
            rank = self._ranks(key)
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            count = np.diff(np.append(first, len(own)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), count)
            open_ = lowest < none
            done_ids.append(ids[~open_])
            done_own.append(own[~open_])
            hit = np.flatnonzero((rank == lowest) & open_)
            if not len(hit):
                break
            run = np.concatenate([[True], np.diff(hit) != 1])  # in a run such as "aaa" every other pair merges
            hit = hit[(hit - np.maximum.accumulate(np.where(run, hit, 0))) % 2 == 0]
            ids[hit] = rank[hit]
            open_[hit + 1] = False
            ids, own = ids[open_], own[open_]
        ids, own = np.concatenate(done_ids), np.concatenate(done_own)
        order = np.argsort(own, kind="stable")
        ends = np.cumsum(np.bincount(own, minlength=len(pieces))) * 4
        data = ids[order].astype(np.int32).tobytes()
        start = 0
        for end in ends.tolist():
            yield data[start:end]
            start = end

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the n + 1 places where texts start and end in them."""
        texts = [t or "" for t in texts]
        text = "".join(texts)
        rows = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)
        starts = piece_starts(np.frombuffer(text.encode("utf-32-le"), np.uint32), rows)
        cuts = starts.tolist()
        pieces = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        if len(self.kept) > KEPT_PIECES:
            self.kept.clear()
        new = list(set(pieces).difference(self.kept))
        if new:
            self.kept.update(zip(new, self._merge(new)))
        found = list(map(self.kept.__getitem__, pieces))
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        before = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        return np.frombuffer(b"".join(found), np.int32), before[np.searchsorted(starts, rows)]

    def offsets(self, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The byte of its text at which each token starts."""
        length = self.lengths[ids]
        start = np.cumsum(length) - length
        first = np.append(start, length.sum())[rows[:-1]]
        return start - np.repeat(first, np.diff(rows))

    def decode(self, ids: np.ndarray, rows: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts end to end, each token laid at its offset, and where texts start and end."""
        length = self.lengths[ids]
        filled = np.flatnonzero(np.diff(rows))
        size = np.zeros(len(rows) - 1, np.int64)
        final = rows[1:][filled] - 1
        size[filled] = offsets[final] + length[final]
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        place = offsets + np.repeat(ends[:-1], np.diff(rows))
        step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        out = np.zeros(ends[-1], np.uint8)
        out[np.repeat(place, length) + step] = self.bytes[np.repeat(self.starts[ids], length) + step]
        return out, ends


_LOADED: dict[int, ByteBPE] = {}


class SharedBPE:
    """A vocabulary sent once to every executor; tasks of a worker share one encoder and its merged pieces.

    The file is read on the driver and has a fixed size (under 2 MB), so executors need no copy of it.
    """

    def __init__(self, spark: SparkSession, path: str):
        ranks = read_ranks(path)
        self.key = hash(tuple(sorted(ranks.items())[:1000])) ^ len(ranks)
        self.sent = spark.sparkContext.broadcast(ranks)

    def get(self) -> ByteBPE:
        if self.key not in _LOADED:
            _LOADED[self.key] = ByteBPE(self.sent.value)
        return _LOADED[self.key]


def encode_column(text: Column, bpe: SharedBPE) -> Column:
    """Token ids of a text column and the byte at which each token starts: struct<ids, offsets>.

    Whole texts, no special tokens. NULL and empty texts give empty arrays.
    """

    def run(column: pa.Array) -> pa.Array:
        coder = bpe.get()
        ids, rows = coder.encode(column.to_pylist())
        offsets = coder.offsets(ids, rows).astype(np.int32)
        return pa.StructArray.from_arrays([list_column(ids, rows), list_column(offsets, rows)], ["ids", "offsets"])

    return F.arrow_udf(run, "struct<ids:array<int>,offsets:array<int>>")(text)


def decode_column(ids: Column, offsets: Column, bpe: SharedBPE) -> Column:
    """The bytes that the token ids stand for (UTF-8 when the ids came from whole texts). NULL gives no bytes."""

    def run(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        rows = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        data, ends = bpe.get().decode(ids.flatten().to_numpy(), rows, offsets.flatten().to_numpy().astype(np.int64))
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])

    return F.arrow_udf(run, "binary")(ids, offsets)
