"""Document fingerprints that add up: a homomorphic multiset hash over paragraphs.

Every paragraph (line) is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors modulo a power of two. The order of paragraphs doesn't matter, and a paragraph can be
added to or taken from a fingerprint without the rest of the text.

The vector has two parts. Four lanes modulo 2^64 come from the paragraph's BLAKE2 digest: they tell
whether two documents hold the same paragraphs. The other lanes, modulo 2^32, sum the paragraph's hashed
three-word phrases, each adding 1 or -1 to one lane; the cosine of two such sums estimates the share of
phrases that two documents have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.columns import small_batches, utf8
from tablekit.llm.words import shingles, word_hashes

EXACT, WIDTH, PHRASE = 4, 128, 3
Sums = tuple[np.ndarray, np.ndarray]  # per document: exact lanes (uint64) and phrase lanes (uint32)


def fingerprint_sums(texts: Sequence[str | None]) -> Sums:
    """The fingerprint of every text; NULL counts as the empty text, which has one empty paragraph."""
    paragraphs = [(text or "").encode().split(b"\n") for text in texts]
    digests = b"".join(hashlib.blake2b(p, digest_size=8 * EXACT).digest() for text in paragraphs for p in text)
    exact = np.zeros((len(texts), EXACT), np.uint64)
    if len(texts):
        first = np.cumsum([0, *map(len, paragraphs[:-1])])
        exact = np.add.reduceat(np.frombuffer(digests, np.uint64).reshape(-1, EXACT), first)
    data, rows = utf8(pa.array(texts, pa.string()))
    lines = np.sort(np.concatenate([rows, np.flatnonzero(data == 0x0A) + 1]))
    words, places = word_hashes(data, lines)
    phrases, places = shingles(words, places, PHRASE)
    document = np.searchsorted(places[np.searchsorted(lines, rows)], np.arange(len(phrases)), "right") - 1
    lane = document * WIDTH + (phrases >> np.uint64(40)).astype(np.int64) % WIDTH
    sign = 1.0 - 2.0 * (phrases & np.uint64(1))
    sums = np.bincount(lane, sign, len(texts) * WIDTH).astype(np.int64).astype(np.uint32)
    return exact, sums.reshape(len(texts), WIDTH)


def spell(sums: Sums) -> list[str]:
    """Fingerprints as text (base 64)."""
    return [base64.b64encode(a.astype("<u8").tobytes() + b.astype("<u4").tobytes()).decode() for a, b in zip(*sums)]


def read(fingerprints: Sequence[str]) -> Sums:
    """Fingerprints from their text."""
    raw = [base64.b64decode(f) for f in fingerprints]
    exact = np.array([np.frombuffer(r[:8 * EXACT], "<u8") for r in raw], np.uint64).reshape(-1, EXACT)
    return exact, np.array([np.frombuffer(r[8 * EXACT:], "<u4") for r in raw], np.uint32).reshape(-1, WIDTH)


def insert(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint after adding paragraphs, given as text, anywhere in the document."""
    (a, b), (c, d) = read([fingerprint]), fingerprint_sums([paragraphs])
    return spell((a + c, b + d))[0]


def remove(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint after deleting paragraphs, given as text, which the document must hold."""
    (a, b), (c, d) = read([fingerprint]), fingerprint_sums([paragraphs])
    return spell((a - c, b - d))[0]


def likeness(a: Sums, b: Sums) -> np.ndarray:
    """From 0 to 1, how alike the documents of two fingerprints are, row by row; 1 for equal fingerprints.

    The standard error is about 0.09. A document without words is only like an equal one. A phrase that
    occurs over 2^31 times in one document would wrap around.
    """
    x, y = a[1].astype(np.int32).astype(float), b[1].astype(np.int32).astype(float)
    size = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    cosine = np.clip((x * y).sum(1) / np.where(size > 0, size, 1), 0, 1)
    return np.where((a[0] == b[0]).all(1), 1.0, cosine)


def fingerprint_column(text: Column) -> Column:
    """The fingerprint of each whole text, as text. NULL counts as empty."""
    return F.arrow_udf(lambda texts: pa.array(spell(fingerprint_sums(texts.to_pylist())), pa.string()), "string")(text)


def _range_heads(ids: DataFrame, ranges: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Bounds that cut the ids into about even ranges, and the largest id of every range that has rows."""
    bounds = ids.agg(F.percentile_approx("id", [k / ranges for k in range(1, ranges)], 10_000).alias("b")).first().b if ranges > 1 else []
    bounds = np.unique(np.array(bounds or [], np.int64))
    heads = ids.groupBy(_range_of(F.col("id"), bounds).alias("range")).agg(F.max("id").alias("head")).collect()
    return bounds, sorted((h["range"], h["head"]) for h in heads)


def _range_of(ids: Column, bounds: np.ndarray) -> Column:
    return F.arrow_udf(lambda ids: pa.array(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False), "right").astype(np.int32)), "int")(ids)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, the next one, and an edited text made from both, and say how alike they are.

    Documents stand in descending doc_id (NULL ids last, equal ids by text), and the first follows the
    last. In the edited text the last half of the code points, rounded down, is replaced by as many from
    the start of the next document, or all that it has.

    Per row: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next. NULL
    texts count as empty; an empty table gives no rows; a single document is its own next.

    Texts are shuffled once, by ranges of doc_id. Each range also gets the first document of the one after
    it. The driver sees one id per range, never more.
    """
    spark = docs.sparkSession
    small_batches(spark)
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("id"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds, heads = _range_heads(rows.select("id"), ranges)
    # Range k is followed by the next lower range that has rows; the lowest by the highest.
    follows = spark.createDataFrame([(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)], "id long, before int")
    own = rows.withColumn("range", _range_of(F.col("id"), bounds)).withColumn("extra", F.lit(0))
    extra = rows.join(F.broadcast(follows), "id").select("id", "doc_id", "text", F.col("before").alias("range"), F.lit(1).alias("extra"))
    laid = own.select("id", "doc_id", "text", "range", "extra").union(extra).repartitionById(ranges, F.col("range"))
    laid = laid.sortWithinPartitions("range", "extra", F.desc("id"), "text").select("doc_id", "text", "range", "extra")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*(column.to_pylist() for column in batch.columns))
            pairs = [(a, b) for a, b in zip(held, held[1:]) if not a[3]]
            if pairs:
                yield _compared(held, pairs)
            held = held[-1:]

    def _compared(held: list[tuple], pairs: list[tuple]) -> pa.RecordBatch:
        known = fingerprint_sums([h[1] for h in held])
        at = np.array([i for i, h in enumerate(held[:-1]) if not h[3]])
        edited = []
        for (_, text, *_), (_, after, *_) in pairs:
            half = len(text) // 2
            edited.append(text[:len(text) - half] + after[:half])
        here, there = tuple(k[at] for k in known), tuple(k[at + 1] for k in known)
        changed = fingerprint_sums(edited)
        return pa.RecordBatch.from_arrays([
            pa.array([a[0] for a, _ in pairs], pa.int64()), pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(spell(here)), pa.array(spell(changed)),
            pa.array(likeness(here, changed)), pa.array(likeness(here, there)),
        ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return laid.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                "edited_fingerprint string, near_edited double, near_next double")
