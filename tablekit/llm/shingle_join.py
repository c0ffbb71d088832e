"""Near duplicates: documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

The similarities come from a sparse matrix product: documents by shingles, times its transpose, gives the
overlap of every pair. The product is cut down without losing a pair:

- Documents with the same set count once.
- Only shingles that at least two documents hold can overlap. Two sets of similarity t share at least t
  times the larger one, so a document with fewer shared shingles than that has no partner.
- With the shingles of all documents in one order, rarest first, a pair above the bound must agree in one
  of the first few of each (how many follows from its size). This sorts documents into families, the
  diagonal blocks of the matrix.
- Each block is multiplied in tasks of bounded size, and pairs below the bound given by their sizes go. Large
  families are not multiplied as a whole: see ``family_links``.

Shingles travel between tasks as sorted, packed arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.columns import small_batches, stage, utf8
from tablekit.llm.components import connected_components
from tablekit.llm.words import mix, shingles, word_hashes

FREQUENT_SHINGLES = 1 << 20
RANGE_SHINGLES = 1 << 22
PACKED = "part int, batch long, kind int, a binary, b binary, c binary"
SET = "set_id long, size int, tokens binary, first int"


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, end to end, and where texts start and end in them."""
    made, places = shingles(*word_hashes(*utf8(column)), size)
    own = np.repeat(np.arange(len(column), dtype=np.uint16 if len(column) < 1 << 16 else np.int64), np.diff(places))
    order = np.argsort(made)
    order = order[np.argsort(own[order], kind="stable")]
    made, own = made[order], own[order]
    new = np.ones(len(made), bool)
    new[1:] = (made[1:] != made[:-1]) | (own[1:] != own[:-1])
    return made[new], np.searchsorted(own[new], np.arange(len(column) + 1))


def set_ids(sets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A 64-bit id for each set, from its members; empty sets get 0."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64)])
    return np.where(np.diff(places) > 0, mix(total[places[1:]] - total[places[:-1]]) | np.uint64(1), np.uint64(0)).view(np.int64)


def squeeze(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs: that width, then all lowest bytes, then the next ones."""
    if not len(numbers):
        return b""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def unsqueeze(data: bytes) -> np.ndarray:
    """The numbers of ``squeeze``."""
    if not data:
        return np.zeros(0, np.uint64)
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :data[0]] = planes.T
    return numbers.view("<u8").ravel()


def pack(sorted_numbers: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as their differences."""
    return squeeze(np.diff(sorted_numbers.astype(np.uint64), prepend=np.uint64(0)))


def unpack(data: bytes) -> np.ndarray:
    """The numbers of ``pack``."""
    return np.cumsum(unsqueeze(data), dtype=np.uint64)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, kinds)], ["part", "batch", "kind", "a", "b", "c"])


def _by_range(numbers: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of ``bits``-bit numbers starts and ends among sorted numbers."""
    edges = [(k << bits) // parts for k in range(1, parts)]
    return np.concatenate([[0], np.searchsorted(numbers, np.array(edges, np.uint64)), [len(numbers)]])


def frequent_shingles(docs: DataFrame, size: int, total: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles so frequent that at most ``FREQUENT_SHINGLES`` can exist, as the upper half of their hash, with their counts.

    These are held by one in 2^20 of all shingles of the corpus or more (by 16 documents at least). The
    size of the list is bounded, so it may go to every executor. Each batch sends a shingle once, so a
    frequent one doesn't gather in a task.
    """
    least = max(16, -(-total // FREQUENT_SHINGLES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upper, n = np.unique(shingle_sets(batch.column(0), size)[0] >> np.uint64(32), return_counts=True)
            cuts = _by_range(upper, 32, parts)
            yield _rows([(k, 0, 0, pack(upper[a:b]), squeeze(n[a:b]), None)
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                counts.append(unsqueeze(b).astype(np.int64))
                seen.append(unpack(a))
        values, at = np.unique(np.concatenate(seen), return_inverse=True)
        n = np.bincount(at, np.concatenate(counts), len(values))
        keep = n >= least
        yield pa.RecordBatch.from_arrays([pa.array(values[keep].astype(np.int64)), pa.array(n[keep].astype(np.int64))], ["shingle", "n"])

    found = docs.select("text").mapInArrow(count, PACKED).repartitionById(parts, F.col("part")).mapInArrow(add, "shingle long, n long").toArrow()
    order = np.argsort(found["shingle"].to_numpy())
    return found["shingle"].to_numpy()[order].astype(np.uint64), found["n"].to_numpy()[order]


def shared_sets(docs: DataFrame, size: int, percent: int, total: int, parts: int) -> DataFrame:
    """The sets that may have a partner: set_id, size, the shingles that other documents hold too (rarest
    first, as 64-bit hashes), and how many of the first ones a partner must hold one of.

    Postings go to tasks by ranges of the hash, which count documents per shingle, and those of shared
    shingles go back to the batch that they came from.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, size, total, parts))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        known, counts = frequent.value
        for batch in batches:
            sets, places = shingle_sets(batch.column(0), size)
            ids = set_ids(sets, places)
            _, one = np.unique(ids, return_index=True)  # copies inside a batch count once
            own = np.repeat(np.arange(len(ids), dtype=np.int64), np.diff(places))
            use = np.isin(np.arange(len(ids)), one)[own]
            sets, own = sets[use], own[use].astype("<u2")
            order = np.argsort(sets)
            sets, own = sets[order], own[order]
            n = np.zeros(len(sets), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, sets >> np.uint64(32)), len(known) - 1)
                n = np.where(known[at] == sets >> np.uint64(32), counts[at], 0)
            often = n > 0
            number += 1
            # What needs no counting goes through any task: which sets the batch has, and their frequent shingles.
            out = [(number % parts, number, 2, ids.tobytes(), np.diff(places).astype("<i4").tobytes(), None),
                   (number % parts, number, 1, pack(sets[often]), squeeze(own[often]), squeeze(n[often] + (1 << 32)))]
            sets, own = sets[~often], own[~often]
            cuts = _by_range(sets, 64, parts)
            yield _rows(out + [(k, number, 0, pack(sets[a:b]), squeeze(own[a:b]), None) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, owners, numbers = [], [], []
        for batch in batches:
            rows = [(number % parts, number, kind, a, b, c) for number, kind, a, b, c in zip(*(x.to_pylist() for x in batch.columns[1:]))]
            if passed := [r for r in rows if r[2]]:
                yield _rows(passed)
            for _, number, kind, a, b, _ in rows:
                if not kind:
                    owners.append(unsqueeze(b).astype(np.uint16))
                    seen.append(unpack(a))
                    numbers.append(number)
        if not seen:
            return
        batch_of = np.repeat(np.arange(len(numbers), dtype=np.int32), [len(s) for s in seen])
        tokens = np.concatenate(seen)
        del seen
        order = np.argsort(tokens)
        tokens = tokens[order]
        first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        n = np.repeat(np.diff(np.append(first, len(tokens))), np.diff(np.append(first, len(tokens))))
        shared = n > 1
        tokens, order, n = tokens[shared], order[shared], n[shared]
        owner, batch_of = np.concatenate(owners)[order], batch_of[order]
        order = np.argsort(batch_of, kind="stable")
        cuts = np.searchsorted(batch_of[order], np.arange(len(numbers) + 1))
        for k, number in enumerate(numbers):
            rows = order[cuts[k]:cuts[k + 1]]
            if len(rows):
                yield _rows([(number % parts, number, 1, pack(tokens[rows]), squeeze(owner[rows]), squeeze(n[rows]))])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = None, []
        for batch in batches:
            for row in zip(*(x.to_pylist() for x in batch.columns[1:])):
                if row[0] != number:
                    if held:
                        yield _alive(held, percent)
                    number, held = row[0], []
                held.append(row)
        if held:
            yield _alive(held, percent)

    counted = docs.select("text").mapInArrow(post, PACKED).repartitionById(parts, F.col("part")).mapInArrow(meet, PACKED)
    return counted.repartitionById(parts, F.col("part")).sortWithinPartitions("batch").mapInArrow(gather, SET)


def _alive(rows: list[tuple], percent: int) -> pa.RecordBatch:
    """The sets of one batch that hold enough shared shingles."""
    ids, sizes = next((np.frombuffer(a, np.int64), np.frombuffer(b, "<i4")) for _, kind, a, b, _ in rows if kind == 2)
    tokens, own, n = (np.concatenate([read(r[k]) for r in rows if r[1] == 1]) for k, read in ((2, unpack), (3, unsqueeze), (4, unsqueeze)))
    own = own.astype(np.int64)
    order = np.lexsort((tokens, n, own))
    count = np.bincount(own, minlength=len(ids))
    ends = np.cumsum(count)
    needed = -(-percent * sizes.astype(np.int64) // 100)
    alive = np.flatnonzero((count >= needed) & (count > 0))
    tokens = tokens[order]
    return pa.RecordBatch.from_arrays([
        pa.array(ids[alive]), pa.array(sizes[alive].astype(np.int32)),
        pa.array([tokens[ends[i] - count[i]:ends[i]].tobytes() for i in alive], pa.binary()),
        pa.array((count - needed + 1)[alive].astype(np.int32)),
    ], ["set_id", "size", "tokens", "first"])


def block_links(sizes: np.ndarray, rows: np.ndarray, tokens: np.ndarray, asked: np.ndarray, percent: int, most: int = 1 << 21) -> np.ndarray:
    """Multiply one block: for each set the smallest index of the sets that it is linked to through others.

    ``rows`` are the places where the sets start and end in ``tokens``. Overlaps are counted between
    ``asked`` sets and all others, for as many rows at a time as have ``most`` products.
    """
    n = len(sizes)
    own = np.repeat(np.arange(n), np.diff(rows))
    _, column = np.unique(tokens, return_inverse=True)
    held = np.bincount(column)
    start = np.cumsum(held) - held
    holders = own[np.argsort(column, kind="stable")]
    cost = np.concatenate([[0], np.cumsum(held[column])])[rows]
    label = np.arange(n)
    todo = np.flatnonzero(asked)
    while len(todo):
        spent = np.cumsum(cost[todo + 1] - cost[todo])
        take = max(1, int(np.searchsorted(spent, most, "right")))
        part, todo = todo[:take], todo[take:]
        at = np.concatenate([np.arange(rows[i], rows[i + 1]) for i in part])
        times = held[column[at]]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        other = holders[np.repeat(start[column[at]], times) + step]
        line = np.repeat(np.repeat(np.arange(len(part)), rows[part + 1] - rows[part]), times)
        overlap = np.bincount(line * n + other, minlength=len(part) * n).reshape(len(part), n)
        linked = (100 + percent) * overlap >= percent * (sizes[part][:, None] + sizes)
        for i, row in zip(part, linked):
            row[i] = True
            joined = np.unique(label[row])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return label


def _linker(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        data = table["tokens"].to_pylist()
        rows = np.concatenate([[0], np.cumsum([len(d) // 8 for d in data])]).astype(np.int64)
        ids = table["set_id"].to_numpy()
        label = block_links(table["size"].to_numpy().astype(np.int64), rows, np.frombuffer(b"".join(data), np.uint64), table["asked"].to_numpy(), percent)
        linked = np.flatnonzero(ids != ids[label])
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    return run


def family_links(families: DataFrame, heads: DataFrame, percent: int, block: int) -> DataFrame:
    """Links (a, b) that connect all linked sets of each family: family, set_id, size, tokens.

    A family of up to ``block`` sets is one task's product. A larger one is cut into blocks. Each is
    multiplied with itself and with a few sets of its family, which connects most of it. Whatever is then
    outside the family's largest component still meets all sets that it may be linked to, see
    ``_rest_links``. So no link between components is missed, while pairs that are connected already cost
    nothing more. ``heads`` has the leading shingles of all sets: set_id, token.
    """
    link = _linker(percent)
    counts = stage(families.groupBy("family").agg(F.count("*").alias("n")), "family-sizes")
    small = families.join(counts.where(F.col("n") <= block), "family").withColumn("asked", F.lit(True)).groupBy("family").applyInArrow(link, "a long, b long")
    if counts.where(F.col("n") > block).isEmpty():
        return small
    large = stage(_in_blocks(families.join(counts.where(F.col("n") > block), "family"), block), "families")
    own = large.withColumn("asked", F.lit(True)).groupBy("family", "block").applyInArrow(link, "a long, b long")
    pivots = large.where(F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("n")) < 32)
    links = stage(own.union(_across(large, pivots, F.lit(1), link)), "links")
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    placed = large.select("family", "set_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    main = placed.groupBy("family", "root").agg(F.count("*").alias("m")).groupBy("family").agg(F.max_by("root", F.struct("m", "root")).alias("main"))
    rest = stage(placed.join(stage(main, "main"), "family").where("root <> main").select("family", "set_id"), "rest")
    found = small.union(links)
    return found if rest.isEmpty() else found.union(_rest_links(large, rest, heads, block, link))


def _in_blocks(rows: DataFrame, block: int) -> DataFrame:
    """Cut each family of ``n`` sets into blocks of about ``block`` sets."""
    rows = rows.withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    return rows.withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))


def _across(rows: DataFrame, asked: DataFrame, packs: Column, link: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links between the ``asked`` sets, in packs of bounded size, and all sets of their family."""
    columns = ["family", "block", "pack", "set_id", "size", "tokens", "asked"]
    asked = asked.withColumn("pack", F.pmod(F.xxhash64("set_id", F.lit(1)), packs).cast("int")).withColumn("asked", F.lit(True))
    groups = stage(asked.select("family", "pack").distinct(), "packs")  # a table, so that Spark can split the join on a family
    rows = rows.join(groups, "family").withColumn("asked", F.lit(False)).select(columns)
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.union(asked.select(columns)).groupBy("family", "block", "pack").applyInArrow(link, "a long, b long")


def _rest_links(large: DataFrame, rest: DataFrame, heads: DataFrame, block: int, link: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links between the ``rest`` sets and all sets of their family that share a leading shingle with them.

    There are two exact ways, and each family takes the one that moves fewer sets. Where most sets share
    most shingles, the rest meets all blocks of the family. Where only a chain of others connects the sets,
    it meets the holders of each of its leading shingles. Shingles of one passage have the same holders, so
    each list of holders counts once; short lists are multiplied many at a time, long ones in blocks.
    """
    tokens = heads.join(rest, "set_id", "left_semi").select("token").distinct()
    held = heads.join(tokens, "token").join(large.select("set_id", F.col("family").alias("of")), "set_id")
    held = stage(held.join(rest.select("set_id", F.lit(True).alias("asked")), "set_id", "left").fillna(False, ["asked"]), "holders")
    lists = held.groupBy("of", "token").agg(F.count("*").alias("n"), *(F.bit_xor(F.xxhash64("set_id", F.lit(i))).alias(f"x{i}") for i in (3, 4)))
    lists = stage(lists.where("n > 1").groupBy("of", "n", "x3", "x4").agg(F.min("token").alias("token")).select("of", "token", "n"), "holder-lists")

    packs = F.ceil(F.col("r") / block).cast("int")
    costs = rest.groupBy("family").agg(F.count("*").alias("r")).join(large.groupBy("family").agg(F.first("n").alias("n"), F.first("blocks").alias("blocks")), "family")
    costs = costs.join(lists.groupBy(F.col("of").alias("family")).agg(F.sum("n").alias("listed")), "family", "left")
    chained = F.coalesce("listed", F.lit(0)) < F.col("n") * packs + F.col("r") * F.col("blocks")
    ways = stage(costs.select("family", packs.alias("packs"), chained.alias("chained")), "family-ways")
    dense = large.join(rest.select("set_id"), "set_id", "left_semi").join(ways.where("not chained"), "family")
    dense = _across(large, dense, F.col("packs"), link)

    lists = stage(lists.join(ways.where("chained").select(F.col("family").alias("of")), "of").select("token", "n"), "chained-lists")
    if lists.isEmpty():
        return dense
    sets, held = large.select("set_id", "size", "tokens"), held.drop("of")
    bundles = lists.agg(F.sum("n")).first()[0] // block + 1
    short = held.join(lists.where(2 * F.col("n") <= block), "token").groupBy(F.pmod(F.xxhash64("token"), F.lit(bundles)).alias("family"), "set_id")
    short = short.agg(F.max("asked").alias("asked")).join(sets, "set_id").groupBy("family").applyInArrow(link, "a long, b long")
    long = held.join(lists.where(2 * F.col("n") > block), "token").withColumnRenamed("token", "family")
    long = stage(_in_blocks(long.join(sets, "set_id"), block), "long-lists")
    return dense.union(short).union(_across(long.drop("asked"), long.where("asked").drop("asked"), F.col("blocks"), link))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, block: int = 1000) -> DataFrame:
    """For every row its group of near duplicates: doc_id, n_shingles, component_id.

    A document's set holds the distinct runs of ``size`` words of its whole text, A-Z in lower case; words
    are separated by ``[\\x20\\x09-\\x0D]``. With fewer words the whole sequence is one shingle. Two documents are
    linked when 100 times the overlap is at least ``percent`` times the union of their sets, and
    ``component_id`` is the smallest doc_id reachable by links, the row's own included. Texts without words
    and NULL texts have no shingles and no links, and keep their own doc_id; rows with a NULL doc_id take
    part. Shingles and sets are compared by 64-bit hashes. An empty table gives no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)

    def describe(texts: pa.Array) -> pa.Array:
        sets, places = shingle_sets(texts, size)
        return pa.StructArray.from_arrays([pa.array(np.diff(places).astype(np.int64)), pa.array(set_ids(sets, places))], ["n", "id"])

    described = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.arrow_udf(describe, "struct<n:long,id:long>")("text").alias("set"))
    slim = stage(described.select("doc_id", F.col("set.n").alias("n_shingles"), F.col("set.id").alias("set_id")), "shingle-sets")
    total = slim.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // RANGE_SHINGLES)
    sets = shared_sets(docs, size, percent, total, parts).groupBy("set_id").agg(F.first("size").alias("size"), F.first("tokens").alias("tokens"), F.first("first").alias("first"))
    sets = stage(sets, "shared-sets")

    def leading(tokens: pa.Array, first: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(t, np.int64)[:k] for t, k in zip(tokens.to_pylist(), first.to_pylist())], pa.list_(pa.int64()))

    heads = stage(sets.select("set_id", F.explode(F.arrow_udf(leading, "array<long>")("tokens", "first")).alias("token")), "leading-shingles")
    meeting = stage(heads.groupBy("token").agg(F.min("set_id").alias("b"), F.max("set_id").alias("c")).where("b < c").drop("c"), "meeting-shingles")
    families = connected_components(heads.join(meeting, "token").select(F.col("set_id").alias("a"), "b").distinct())
    families = sets.drop("first").join(families.select(F.col("node").alias("set_id"), F.col("root").alias("family")), "set_id")
    roots = connected_components(family_links(families, heads, percent, block))
    # Copies share a set, so they are grouped by it; sets without links are their own group.
    rows = slim.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("group", F.coalesce("root", "set_id"))
    rows = stage(rows.select("doc_id", "n_shingles", "group"), "shingle-groups")
    least = stage(rows.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least")), "shingle-components")
    return rows.join(least, "group", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
