"""How the sources of a language differ in their words, from exact counts of all terms.

Counting works on packed terms. A term of up to 16 bytes becomes one or two 64-bit words, longer ones go to
separate buckets by length. Words are radix-sorted, the buckets sorted by their bytes, and equal neighbours
counted as runs. Each task counts what it read before anything is sent to other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.columns import small_batches, stage, utf8
from tablekit.llm.words import LOWER

# Terms are runs of ASCII letters and of all characters beyond ASCII.
IN_TERM = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
SCALE = 1_000_000_000
PENDING = 2_000_000  # terms that a task holds before it counts them
CELLS = 20_000       # numbers in a block of terms by sources
PAIRS = 1_000_000    # pairs of sources that a task adds up


def find_terms(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, row) of every term in texts laid end to end; ``rows`` are the places where they start and end."""
    inside = np.concatenate([[False], IN_TERM[data], [False]])
    edge = inside[1:] != inside[:-1]
    cut = rows[(rows > 0) & (rows < len(data))]
    starts = edge & inside[1:]
    ends = edge & inside[:-1]
    met = cut[inside[cut] & inside[cut + 1]]  # a term ends with its text, also when the next text starts with one
    starts[met] = ends[met] = True
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) - start, np.searchsorted(rows, start, "right") - 1


def pack_terms(data: np.ndarray, start: np.ndarray, length: np.ndarray, words: int) -> np.ndarray:
    """Terms as rows of 64-bit words, first bytes highest and zeros after the end. ``data`` has 8 bytes to spare."""
    out = np.empty((len(start), words), np.uint64)
    eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    for k in range(words):
        rest = np.clip(length - 8 * k, 0, 8)
        shift = (64 - 8 * np.maximum(rest, 1)).astype(np.uint64)
        word = eight[np.minimum(start + 8 * k, len(eight) - 1)].astype(np.uint64)
        out[:, k] = np.where(rest > 0, word >> shift << shift, np.uint64(0))
    return out


def radix_order(words: np.ndarray) -> np.ndarray:
    """The stable order of rows of 64-bit words, sorted by 16 bits at a time from the last ones on."""
    order = np.arange(len(words))
    for word in words.T[::-1]:
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _order(packed: np.ndarray, group: np.ndarray) -> np.ndarray:
    if packed.shape[1] <= 2:
        return radix_order(np.column_stack([packed, group.astype(np.uint64)]))
    by_group = radix_order(group.astype(np.uint64)[:, None])
    text = packed[by_group].astype(">u8").view(f"S{8 * packed.shape[1]}").ravel()
    return by_group[np.argsort(text, kind="stable")]


def count_runs(packed: np.ndarray, group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(term, group, occurrences, documents) of every different term and group; ``doc`` never falls."""
    order = _order(packed, group)
    packed, group, doc = packed[order], group[order], doc[order]
    new = np.ones(len(order), bool)
    new[1:] = (packed[1:] != packed[:-1]).any(1) | (group[1:] != group[:-1])
    other = new.copy()
    other[1:] |= doc[1:] != doc[:-1]
    first = np.flatnonzero(new)
    return packed[first], group[first], np.diff(np.append(first, len(new))), np.add.reduceat(other.astype(np.int64), first)


def unpack_terms(packed: np.ndarray) -> pa.Array:
    letters = packed.astype(">u8").view(np.uint8).reshape(len(packed), -1)
    ends = np.concatenate([[0], np.cumsum((letters != 0).sum(1))]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(packed), [None, pa.py_buffer(ends), pa.py_buffer(letters[letters != 0])])


class TermCounts:
    """Counts terms by language and source over the batches of one task."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.docs = self.pending = 0
        self.buckets: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}

    def add(self, batch: pa.RecordBatch) -> None:
        data, rows = utf8(batch["text"])
        names = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        group = np.array([self.groups.setdefault(name, len(self.groups)) for name in names], np.int64)
        start, length, row = find_terms(data, rows)
        data = np.concatenate([LOWER[data], np.zeros(8, np.uint8)])
        bucket = np.where(length <= 8, 1, 2)
        long = np.flatnonzero(length > 16)
        bucket[long] = 1 << np.ceil(np.log2(length[long] / 8)).astype(np.int64)
        for words in np.unique(bucket).tolist():
            own = np.flatnonzero(bucket == words)
            self.buckets.setdefault(words, []).append((pack_terms(data, start[own], length[own], words), group[row[own]], row[own] + self.docs))
            self.pending += len(own) * words
        self.docs += batch.num_rows

    def counted(self) -> Iterator[pa.RecordBatch]:
        """Counts of what was added since the last call."""
        langs, sources = ([name[i] for name in self.groups] for i in (0, 1))
        for parts in self.buckets.values():
            packed, group, n, docs = count_runs(*(np.concatenate(column) for column in zip(*parts)))
            yield pa.RecordBatch.from_arrays([
                pa.array(langs, pa.string()).take(pa.array(group)), pa.array(sources, pa.string()).take(pa.array(group)),
                unpack_terms(packed), pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"])
        self.buckets, self.pending = {}, 0


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of every term in a source's texts, and how many of them hold it.

    ``docs`` has text, lang and source; NULL counts as ''. A-Z count as lower case, other letters as they are.
    """
    small_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TermCounts()
        for batch in batches:
            counts.add(batch)
            if counts.pending > PENDING:
                yield from counts.counted()
        yield from counts.counted()

    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column, extra: int) -> Column:
    """1 + floor(SCALE * (n + extra) / (total + extra * terms)) in exact arithmetic."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (n + extra).cast("decimal(18,0)")
    return F.call_function("div", above, (total + extra * terms).cast("decimal(18,0)")) + 1


def _pair_sums(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums of the differences between sources over one block of terms, for the sources of one tile."""
    names = sources["source"].combine_chunks()
    term = terms["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(sources["p"].to_numpy()[None], len(term.dictionary), 0)
    shares[term.indices.to_numpy(), pc.index_in(terms["source"], names).to_numpy()] = terms["p"].to_numpy()
    own = np.flatnonzero(sources["own"].to_numpy())
    sums = np.array([np.abs(shares - shares[:, [i]]).sum(0) for i in own], np.int64).reshape(len(own), len(names))
    a, b = np.nonzero(own[:, None] != np.arange(len(names)))
    lang = pa.array([sources["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(own[a])), "item": names.take(pa.array(b)), "value": pa.array(sums[a, b])})


def source_divergence(docs: DataFrame, least: int = 30, extra: int = 5, top: int = 50) -> DataFrame:
    """What sets the sources of each language apart: (lang, source, part, item, value, rank).

    A language keeps the terms that ``least`` of its documents hold. A term's share in a source is
    1 + floor(10^9 * (count + extra) / (total + extra * kept terms)), in whole numbers. Part ``pair`` has the
    sum of the differences of all shares to each other source of the language; part ``term`` has the ``top``
    terms of a source with the largest excess over their share in the whole language. Ranks start at 1 for the
    largest value, ties go by item.

    ``docs`` has text, lang and source, NULL counts as ''; other columns are not read. A source without
    kept terms has no ``term`` rows, and a language without them has differences of 0. A language with one
    source has no pairs. An empty table gives no rows.
    """
    counts = stage(term_counts(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("everywhere"), F.sum("docs").alias("docs"))
    terms = stage(terms.where(F.col("docs") >= least).drop("docs"), "kept-terms")
    kept = stage(counts.drop("docs").join(terms, ["lang", "term"]), "kept-counts")

    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = groups.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_total"))
    groups = stage(groups.join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"]), "sources")

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms"), extra).alias("p"),
        _share(F.col("everywhere"), F.col("lang_total"), F.col("terms"), extra).alias("q"))
    by_term = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    # Terms are cut into blocks and, where a language has very many sources, these into tiles.
    cuts = groups.groupBy("lang").agg(F.count("*").alias("n"), F.max("terms").alias("terms")).select(
        "lang", F.greatest(F.ceil(F.col("n") * F.col("terms") / CELLS), F.lit(1)).alias("blocks"), F.ceil(F.col("n") * F.col("n") / PAIRS).alias("tiles"))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"), extra)).otherwise(0)
    sources = groups.join(cuts, "lang").withColumn("block", each("blocks")).withColumn("tile", each("tiles")).select(
        "lang", "block", "tile", "source", absent.alias("p"), (F.pmod(F.xxhash64("source"), "tiles") == F.col("tile")).alias("own"))
    cells = shares.join(cuts, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).withColumn("tile", each("tiles"))
    keys = ["lang", "block", "tile"]
    sums = cells.select(*keys, "source", "term", "p").groupBy(*keys).cogroup(sources.groupBy(*keys)).applyInArrow(
        _pair_sums, "lang string, source string, item string, value long")
    by_pair = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return ranked(by_pair).unionByName(ranked(by_term).where(F.col("rank") <= top))
