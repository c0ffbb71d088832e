"""Finding and masking secrets in texts: passwords, access keys, long hexadecimal keys.

Each rule is a regular expression. A Boolean query over trigrams is derived from it: the three-letter
strings that any match must contain. A trigram index of each batch of texts answers the queries by
intersecting postings, and only the candidates are searched with the expression itself. Rules without a
mandatory trigram scan every text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablekit.llm.columns import utf8


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]*"),
)

# Any one of these sets of trigrams; None where a match needs no trigram.
Query = frozenset[frozenset[bytes]] | None


def trigram_query(pattern: str) -> Query:
    """The trigrams (lower case) that a match must contain: any one of the sets, each with all its trigrams.

    None if some match contains no fixed trigram.
    """

    def strings(nodes) -> list[list[str]]:
        """Alternatives, each a list of fixed strings that stand in every match of it."""
        found = [[""]]
        for op, value in nodes:
            if op is sre.LITERAL:
                letter = chr(value).lower() if value < 128 else chr(value)
                found = [[*a[:-1], a[-1] + letter] for a in found]
                continue
            inner = None
            if op is sre.SUBPATTERN:
                inner = strings(value[3])
            elif op is sre.BRANCH:
                inner = [a for branch in value[1] for a in strings(branch)]
            elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0] > 0:
                inner = [["", *a, ""] for a in strings(value[2])]
            inner = inner or [["", ""]]
            found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in found for b in inner]
        return found

    options = [frozenset(s.encode()[i:i + 3] for s in option for i in range(len(s.encode()) - 2))
               for option in strings(sre_parser.parse(pattern))]
    return frozenset(options) if all(options) else None


class TrigramIndex:
    """For the trigrams that some query asks for, the texts of a batch that hold them."""

    def __init__(self, queries: Sequence[Query]):
        self.wanted = sorted({t for q in queries if q for option in q for t in option})
        self.number = np.zeros(1 << 24, np.uint16)
        for i, t in enumerate(self.wanted):
            self.number[int.from_bytes(t)] = i + 1
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[65:91] += 32

    def postings(self, data: np.ndarray, rows: np.ndarray) -> dict[bytes, np.ndarray]:
        """Row numbers by trigram. ``rows`` are the n + 1 places where texts start and end in ``data``."""
        if len(data) < 3:
            return {}
        low = self.lower[data]
        found = self.number[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
        at = np.flatnonzero(found)
        row = np.searchsorted(rows, at, "right") - 1
        inside = at + 3 <= rows[row + 1]
        codes = np.unique(found[at[inside]].astype(np.int64) << 32 | row[inside])
        return {self.wanted[k - 1]: codes[codes >> 32 == k] & 0xFFFFFFFF for k in np.unique(codes >> 32).tolist()}


def candidates(query: Query, postings: dict[bytes, np.ndarray], n: int) -> list[int]:
    """Rows that may match: for each option the intersection of its postings, and the union of these."""
    if query is None:
        return list(range(n))
    rows: set[int] = set()
    for option in query:
        lists = sorted((postings.get(t, ()) for t in option), key=len)
        rows |= functools.reduce(lambda both, other: both & set(map(int, other)), lists[1:], set(map(int, lists[0])))
    return sorted(rows)


SPANS = "array<struct<kind:string,start:int,end:int>>"


def secret_spans(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The secrets in each whole text: kind, start and end (code points, end exclusive).

    Matches are the leftmost non-overlapping ones of each rule; those with too short a value are then
    dropped. Ordered by start, then by the order of the rules. NULL and empty texts have none. Rules may
    overlap: a password that is a long hexadecimal number is found by both.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    # A long run of one character class is found faster when its least length is part of the expression.
    compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
    quick = [re.compile(r.pattern[:-1] + "{%d,}" % r.least) if re.fullmatch(r"\[[^\]]*\]\+", r.pattern) else None for r in rules]
    index: list[TrigramIndex] = []

    def run(column: pa.Array) -> pa.Array:
        if not index:
            index.append(TrigramIndex(queries))
        data, rows = utf8(column)
        postings = index[0].postings(data, rows)
        texts = column.to_pylist()
        found: dict[int, list[tuple[int, int, int]]] = {}
        for order, (rule, query) in enumerate(zip(rules, queries)):
            for i in candidates(query, postings, len(texts)):
                text = texts[i]
                if not text or quick[order] and not quick[order].search(text):
                    continue
                for m in compiled[order].finditer(text):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found.setdefault(i, []).append((m.start(), order, m.end()))
        out = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(found.get(i, ()))] for i in range(len(texts))]
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(run, SPANS)(text)


def mask_spans(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of its secrets; overlapping and touching secrets share one mark."""

    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            if found:
                parts, to = [], -1
                for start, end in sorted((s["start"], s["end"]) for s in found):
                    if start > to:
                        parts += [text[max(to, 0):start], mark]
                    to = max(to, end)
                text = "".join(parts) + text[to:]
            out.append(text)
        return pa.array(out, pa.string())

    return F.when(F.size(spans) > 0, F.arrow_udf(run, "string")(text, spans)).otherwise(text)
