"""Exact duplicates of whole texts through an extendible-hash index in the shared work folder.

Texts are equal when they are the same after deleting white space (``[\\x20\\x09-\\x0D]``). Each batch of
documents folds its own copies and writes one entry per different text: its key (leading bits of its
hash), its bytes, and which documents hold it. A directory over the leading bits of the key doubles until
no bucket is overfull. Every bucket is a range of keys with one owner task, which chains the entries of
equal keys and compares their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.columns import small_batches, stage

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
ENTRY = "entry long, key long, text_sha256 string, body binary, doc_ids array<long>, n_chars array<int>"
GROUP = "text_sha256 string, keep_entry long, keep_place int, keep_id long, group_size long"
MAX_DEPTH = 20


def write_entries(docs: DataFrame, key_bits: int = 63) -> DataFrame:
    """One entry per batch and different text, staged in the work folder. Holds every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry, sent = TaskContext.get().partitionId() << 40, set()
        for batch in batches:
            found: dict[bytes, tuple[list, list]] = {}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, sizes = found.setdefault((text or "").encode().translate(None, SPACES), ([], []))
                ids.append(doc_id)
                sizes.append(len(text or ""))
            digests = [hashlib.sha256(body) for body in found]
            keys = [int.from_bytes(d.digest()[:8]) >> 1 >> (63 - key_bits) << (63 - key_bits) for d in digests]
            bodies = [None if d.digest() in sent else body for d, body in zip(digests, found)]
            sent.update(d.digest() for d in digests)
            ids, sizes = zip(*found.values()) if found else ((), ())
            yield pa.RecordBatch.from_arrays([
                pa.array(range(entry, entry + len(found)), pa.int64()), pa.array(keys, pa.int64()),
                pa.array([d.hexdigest() for d in digests], pa.string()), pa.array(bodies, pa.binary()),
                pa.array(ids, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32())),
            ], ["entry", "key", "text_sha256", "body", "doc_ids", "n_chars"])
            entry += len(found)

    return stage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENTRY), "dedup-entries")


def directory(slots: np.ndarray, slot_bytes: np.ndarray, capacity: int, max_depth: int = MAX_DEPTH) -> tuple[int, np.ndarray]:
    """(depth, bucket of each of the 2^depth slots), from the bytes under each ``max_depth``-bit key prefix.

    The directory starts as one bucket and doubles while a bucket holds more than ``capacity`` bytes. An
    overfull bucket splits in two; any other keeps all its slots. Buckets are numbered in key order. Keys
    that agree in all ``max_depth`` bits stay together.
    """
    load = np.zeros(1 << max_depth, np.int64)
    load[slots] = slot_bytes
    depth, buckets = 0, np.zeros(1, np.int64)
    while depth < max_depth:
        overfull = np.bincount(buckets, load.reshape(len(buckets), -1).sum(1)) > capacity
        if not overfull.any():
            break
        doubled = np.repeat(buckets, 2)
        starts = np.concatenate([[0], (doubled[1:] != doubled[:-1]) | overfull[doubled[1:]]])
        depth, buckets = depth + 1, np.cumsum(starts)
    return depth, buckets


def owner_tasks(bucket_bytes: np.ndarray, tasks: int, task_bytes: int) -> np.ndarray:
    """The task that owns each bucket: neighbours together, up to ``task_bytes`` or an equal share for ``tasks`` tasks."""
    share = max(1, min(task_bytes, int(bucket_bytes.sum()) // tasks))
    return np.unique((np.cumsum(bucket_bytes) - bucket_bytes) // share, return_inverse=True)[1]


def match_entries(entries: DataFrame, capacity: int, task_bytes: int) -> DataFrame:
    """Groups of equal texts: the row that stays (by entry and place in it), its id, and the rows in the group."""
    slots = entries.groupBy(F.shiftright("key", 63 - MAX_DEPTH).alias("slot")).agg(F.sum(F.coalesce(F.octet_length("body"), F.lit(0)) + 64).alias("bytes")).toArrow()
    depth, buckets = directory(slots["slot"].to_numpy(), slots["bytes"].to_numpy(), capacity)
    bucket_bytes = np.bincount(buckets[slots["slot"].to_numpy() >> (MAX_DEPTH - depth)], slots["bytes"].to_numpy(), buckets[-1] + 1).astype(np.int64)
    owners = owner_tasks(bucket_bytes, int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")), task_bytes)

    def owner(keys: pa.Array) -> pa.Array:
        return pa.array(owners[buckets[keys.to_numpy() >> (63 - depth)]].astype(np.int32))

    owned = entries.withColumn("owner", F.arrow_udf(owner, "int")("key")).repartitionById(int(owners[-1]) + 1, F.col("owner"))
    owned = owned.sortWithinPartitions("key", F.col("body").isNull()).drop("owner")  # bytes come before what only names them

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, chain, bodies = None, {}, {}

        def close() -> pa.RecordBatch:
            rows = [(sha, entry, place, doc_id, size) for sha, size, (_, _, _, entry, place, doc_id) in chain.values()]
            kinds = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                              ["text_sha256", "keep_entry", "keep_place", "keep_id", "group_size"])

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["key"] != key:
                    if chain:
                        done.append(close())
                    key, chain, bodies = row["key"], {}, {}
                # Most characters first, then the smallest doc_id (NULL last), then the first of equal rows.
                best = min((-n, i is None, i or 0, row["entry"], place, i) for place, (i, n) in enumerate(zip(row["doc_ids"], row["n_chars"])))
                body = bodies.setdefault(row["text_sha256"], row["body"])
                sha, size, kept = chain.get(body, (row["text_sha256"], 0, best))
                chain[body] = sha, size + len(row["doc_ids"]), min(kept, best, key=lambda b: b[:5])
            yield from done
        if chain:
            yield close()

    return owned.mapInArrow(run, GROUP)


def exact_duplicates(docs: DataFrame, capacity: int = 8 << 20, key_bits: int = 63, task_bytes: int = 256 << 20) -> DataFrame:
    """For every row its group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the most code points in its original text stays, then the smallest doc_id;
    ``keep_id`` is its doc_id. Exactly one row of a group is ``kept``, also among rows that repeat a
    doc_id. NULL texts count as empty, and empty texts are equal. An empty table gives no rows.
    ``capacity`` is the bytes of text that a bucket of the index may hold, ``task_bytes`` those that an owner
    task takes; ``text_sha256`` is of the text without white space.

    A group of copies reaches its owner as one text per task and one short entry per batch of documents, and its rows get their result
    by a join that Spark can split, so no task holds a whole group.
    """
    small_batches(docs.sparkSession)
    entries = write_entries(docs, key_bits)
    groups = stage(match_entries(entries, capacity, task_bytes), "dedup-groups")
    rows = entries.drop("key", "body").join(groups, "text_sha256", "left")
    rows = rows.select("*", F.posexplode(F.arrays_zip("doc_ids", "n_chars")).alias("place", "row"))
    return rows.select(
        F.col("row.doc_ids").alias("doc_id"), "keep_id", "group_size",
        ((F.col("entry") == F.col("keep_entry")) & (F.col("place") == F.col("keep_place"))).alias("kept"), "text_sha256")
