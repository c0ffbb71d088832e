"""Token counts of whole texts, by finite-state transducers compiled from a word-level BPE vocabulary.

Two deterministic transducers read a text. The first one cuts it into pieces (runs of letters, single
digits, runs of signs, contractions). Its text is read in chunks side by side: each chunk gives a map from
the state before it to the state after it, and a parallel prefix scan composes these maps.

The second one reads the bytes of a piece. Its transitions carry the number of tokens that a byte adds to
the encoding of the piece so far, which may be negative when earlier tokens merge. A state remembers which
tokens could still grow and what stands before them. States are made when a text first reaches them and
serve all later texts of the worker.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Classes of characters; an apostrophe that may start a contraction of one or two letters has its own.
SPACE, NUMBER, OTHER, LETTER, SHORT, LONG = range(6)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# States of the first transducer: no open piece, in a run of letters or signs, one or two letters before
# the end of a contraction. A map of all states is packed into 15 bits, three for each state.
CLOSED, LETTERS, SIGNS, ONE_MORE, TWO_MORE = range(5)
SAME = sum(s << 3 * s for s in range(5))
CHUNK = 128

LAST = 256  # added to the last byte of a piece: the vocabulary has tokens that only end words
SYMBOLS = 512
NEVER = 1 << 60
SHIFT, ZERO = 12, 1 << 11  # a transition is its next state and, in the lower bits, the tokens it adds plus ZERO
MOST_MOVES = 2_000_000


def read_merges(path: str) -> tuple[list[tuple[int, int]], list[int], list[str]]:
    """(merges, symbols, special) of a ``tokenizers`` JSON file with word ends.

    ``symbols`` has the byte of each first token, plus 256 for those that end a word. The k-th merge joins
    two earlier tokens, by number, to token ``len(symbols) + k``. ``special`` has the texts that count as one
    token wherever they stand.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, end = content["model"], content["model"].get("end_of_word_suffix")
    if model["type"] != "BPE" or not end:
        raise ValueError(f"{path} is not a BPE vocabulary with word ends")
    # The file spells bytes as printable characters: visible Latin-1 as itself, the rest from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    first = {c: b for c, b in spelled.items()} | {c + end: b + LAST for c, b in spelled.items()}
    number = {text: i for i, text in enumerate(first)}
    merges = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        number[left + right] = len(first) + len(merges)
        merges.append((number[left], number[right]))
    return merges, list(first.values()), [t["content"] for t in content["added_tokens"]]


@functools.lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def _next(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether a piece starts at it."""
    if kind == LETTER:
        if state in (ONE_MORE, TWO_MORE):
            return (CLOSED if state == ONE_MORE else ONE_MORE), False
        return LETTERS, state != LETTERS
    if kind in (SPACE, NUMBER):
        return CLOSED, kind == NUMBER
    if state == SIGNS:
        return SIGNS, False
    return {OTHER: SIGNS, SHORT: ONE_MORE, LONG: TWO_MORE}[kind], True


@functools.lru_cache(maxsize=1)
def _maps() -> tuple[np.ndarray, np.ndarray]:
    """(map after a further character, by map and class; whether a piece starts, by state and class)."""
    packed = np.arange(1 << 15)
    after = np.zeros((1 << 15, 6), np.uint16)
    for kind in range(6):
        step = np.array([_next(s, kind)[0] for s in range(5)] + [0, 0, 0])
        for s in range(5):
            after[:, kind] |= (step[packed >> 3 * s & 7] << 3 * s).astype(np.uint16)
    return after.ravel(), np.array([[_next(s, kind)[1] for kind in range(6)] for s in range(5)])


def _compose(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """The packed maps that apply ``first`` and ``then`` in turn."""
    out = np.zeros_like(first)
    for s in range(5):
        out |= (then >> 3 * (first >> 3 * s & 7) & 7) << 3 * s
    return out


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character, given the characters' classes."""
    after, starts = _maps()
    chunks = -(-len(kinds) // CHUNK)
    lanes = np.zeros(chunks * CHUNK, np.intp)
    lanes[:len(kinds)] = kinds
    lanes = np.ascontiguousarray(lanes.reshape(chunks, CHUNK).T)
    inside = np.empty((CHUNK, chunks), np.int64)
    inside[0] = SAME  # the map from the start of the chunk to just before each of its characters
    for j in range(1, CHUNK):
        inside[j] = after[inside[j - 1] * 6 + lanes[j - 1]]
    total = after[inside[-1] * 6 + lanes[-1]].astype(np.int64)
    apart = 1
    while apart < chunks:
        total[apart:] = _compose(total[:-apart], total[apart:])
        apart *= 2
    before = np.concatenate([[CLOSED], total[:-1] & 7])
    return starts[inside >> 3 * before & 7, lanes].T.ravel()[:len(kinds)]


class TokenCounter:
    """Counts the tokens of batches of texts as the tokenizer of a vocabulary would encode them."""

    def __init__(self, merges: Sequence[tuple[int, int]], symbols: Sequence[int], special: Sequence[str]):
        self.first = len(symbols)
        self.parts = merges
        self.merged = {pair: self.first + k for k, pair in enumerate(merges)}
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        spelled = [(s,) for s in symbols]
        usable = [True] * self.first
        for k, (a, b) in enumerate(merges):
            spelled.append(spelled[a] + spelled[b])
            # Some tokens never come about, since their bytes merge in another way first.
            usable.append(usable[a] and usable[b] and self._first_merge(a, b) == self.first + k)
        self.children: dict[int, int] = {}
        self.token_at, inner = [-1], {0}
        for token, text in enumerate(spelled):
            if usable[token]:
                node = 0
                for symbol in text:
                    inner.add(node)
                    node = self.children.setdefault(node * SYMBOLS + symbol, len(self.token_at))
                    if node == len(self.token_at):
                        self.token_at.append(-1)
                self.token_at[node] = token
        self.grows = [node in inner for node in range(len(self.token_at))]
        self._forget()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one side of ``token`` while it is put together, and what each one becomes."""
        out = [(token, NEVER)]
        while token >= self.first:
            out.append((self.parts[token - self.first][side], token))
            token = out[-1][0]
        return out

    def _first_merge(self, a: int, b: int) -> int:
        """The first token that would form across the border of tokens ``a`` and ``b``; NEVER if they stay apart.

        Tokens form in the order of their numbers, those further left first. So two tokens at the border
        merge if both still stand there when it is the turn of what they form.
        """
        found = NEVER
        ends = self._edge(b, 0)
        for left, left_until in self._edge(a, 1):
            for right, right_until in ends:
                made = self.merged.get((left, right), NEVER)
                if made < left_until and made <= right_until:
                    found = min(found, made)
        return found

    def _forget(self) -> None:
        """Start with no transitions. State 0 is the start of a piece."""
        # Of a state: (what was read of a token that can grow, the token before it, tokens up to there less tokens now).
        self.states = [((0, -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.bits, self.moves = 16, 0
        self.keys, self.values = np.full(1 << self.bits, -1), np.zeros(1 << self.bits, np.int64)

    def _new_move(self, state: int, symbol: int) -> int:
        """The transition from ``state`` with ``symbol``.

        Exactly one token can end here: the one that doesn't merge with the token before it.
        """
        grown, last, added = [], -1, 0
        for node, before, behind in self.states[state]:
            node = self.children.get(node * SYMBOLS + symbol)
            if node is None:
                continue
            token = self.token_at[node]
            if last < 0 <= token and (before < 0 or self._first_merge(before, token) == NEVER):
                last, added = token, behind + 1
            if self.grows[node]:
                grown.append((node, before, behind))
        if symbol >= LAST:
            return ZERO + added
        after = (*((node, before, behind - added) for node, before, behind in grown), (0, last, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return number << SHIFT | ZERO + added

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.intp)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands in the hash table, or the free place where it belongs."""
        slots = self._slots(keys)
        found = self.keys[slots]
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (1 << self.bits) - 1
            found = self.keys[slots[open_]]
            open_ = open_[(found != keys[open_]) & (found >= 0)]
        return slots

    def _store(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Put new and different keys into the table."""
        self.moves += len(keys)
        if self.moves * 3 > len(self.keys):
            kept = self.keys >= 0
            keys, values = np.concatenate([keys, self.keys[kept]]), np.concatenate([values, self.values[kept]])
            self.bits += 2
            self.keys, self.values = np.full(1 << self.bits, -1), np.zeros(1 << self.bits, np.int64)
        while len(keys):
            slots = self._find(keys)
            _, first = np.unique(slots, return_index=True)
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], values[rest]

    def _move(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        keys = states * SYMBOLS + symbols
        slots = self._find(keys)
        missing = np.unique(keys[self.keys[slots] < 0])
        if len(missing):
            made = [self._new_move(*divmod(key, SYMBOLS)) for key in missing.tolist()]
            self._store(missing, np.array(made, np.int64))
            slots = self._find(keys)
        return self.values[slots]

    def _pieces(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens of each piece. All pieces take their first step at once, then their second one, and so on."""
        length = np.diff(np.append(starts, len(symbols)))
        order = np.argsort(-length, kind="stable")
        starts, open_ = starts[order], np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
        state, tokens = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for step, n in enumerate(open_.tolist()):
            move = self._move(state[:n], symbols[starts[:n] + step])
            state[:n] = move >> SHIFT
            tokens[:n] += (move & (1 << SHIFT) - 1) - ZERO
        out = np.empty_like(tokens)
        out[order] = tokens
        return out

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """The number of tokens of each text; None and empty texts have none."""
        if self.moves > MOST_MOVES:
            self._forget()
        texts = [t or "" for t in texts]
        whole = np.zeros(len(texts), np.int64)
        own = np.arange(len(texts))
        if self.special.search("\n".join(texts)):
            split = [self.special.split(t) for t in texts]
            whole = np.array([len(parts) - 1 for parts in split])
            own = np.repeat(own, whole + 1)
            texts = [part for parts in split for part in parts]
        # The tokenizer lowers letters one by one, without the special form of a final sigma.
        texts = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts]
        points = np.frombuffer("\n".join([*texts, "", ""]).encode("utf-32-le"), np.uint32)
        kinds = _classes()[points]
        quotes = np.flatnonzero(points == 0x27)
        one, two = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        for a, b in ("re", "ve", "ll"):
            kinds[quotes[(one == ord(a)) & (two == ord(b))]] = LONG
        starts, read = piece_starts(kinds), kinds != SPACE
        if not read.any():
            return whole
        data = points[read]
        symbols = np.frombuffer(data.tobytes().decode("utf-32-le").encode(), np.uint8).astype(np.int64)
        size = 1 + (data >= 0x80) + (data >= 0x800) + (data >= 0x10000)
        first = (np.cumsum(size) - size)[starts[read]]
        symbols[np.append(first[1:], len(symbols)) - 1] += LAST
        before = np.concatenate([[0], np.cumsum(self._pieces(symbols, first))])
        ends = np.cumsum([len(t) + 1 for t in texts])
        ends = before[np.searchsorted(np.flatnonzero(starts), ends)]
        np.add.at(whole, own, np.diff(ends, prepend=0))
        return whole


_COMPILED: dict[str, TokenCounter] = {}


def token_count(text: Column, spark: SparkSession, path: str) -> Column:
    """The number of tokens of whole texts, as the tokenizer in the JSON file ``path`` encodes them.

    No tokens are added at either end; special texts inside a text count as one token. NULL and empty texts
    have 0. The driver reads the file, which has a fixed size (under 2 MB), and sends it to the executors once.
    """
    sent = spark.sparkContext.broadcast(read_merges(path))

    def run(column: pa.Array) -> pa.Array:
        if path not in _COMPILED:
            _COMPILED[path] = TokenCounter(*sent.value)
        return pa.array(_COMPILED[path].count(column.to_pylist()))

    return F.arrow_udf(run, "long")(text)
