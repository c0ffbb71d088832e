"""Packing tokenised documents into training sequences of a fixed length.

Bounded-space online best fit. Each task streams its documents once and keeps a fixed number of open
sequences. Their free space is held in a bitset: bit f is set while some open sequence has f free
tokens, so the tightest fit is the lowest set bit at or above a piece's length. When too many sequences
are open, the fullest one closes. The pieces of one batch are placed from long to short. Nothing is shuffled, and memory doesn't depend on the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tablekit.llm.bpe import read_ranks
from tablekit.llm.columns import small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A sequence id is the task's number shifted by this many bits, plus the sequence's number in the task.
TASK_SHIFT = 40


class OpenSequences:
    """At most ``limit`` open sequences of ``size`` tokens, found by free space."""

    def __init__(self, size: int, limit: int, first_id: int = 0):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.free = 0  # bit f: some open sequence has f free tokens
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``length`` tokens, from 1 to ``size``."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            if self.count == self.limit:
                fullest = (self.free & -self.free).bit_length() - 1
                if left <= fullest:  # this sequence itself is the fullest: it closes
                    return sequence, self.size - space
                self._take(fullest)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.size - space

    def _take(self, space: int) -> int:
        sequence = self.by_free[space].pop()
        if not self.by_free[space]:
            self.free ^= 1 << space
        self.count -= 1
        return sequence


def pack_sequences(docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 2,
                   open_sequences: int = 1024) -> DataFrame:
    """Place every document in sequences of at most ``size`` tokens, in as few sequences as possible.

    A document is the ids of its whole ``text`` (NULL counts as empty), then ``end_id``. Only documents
    longer than ``size`` are cut: into pieces of ``size`` tokens, the first of which may be shorter.

    One row per piece: doc_id, piece (from 0), start (the document's ids before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit numbers), sequence_id, offset (place in the sequence;
    sequences have no gaps). Repeated documents and NULL ids are packed like any others; an empty table
    gives no rows. ``vocabulary`` is a byte-level BPE vocabulary file, which is read on the driver.
    Partitions each fill their own sequences, so the space left over is at most that of the sequences
    still open when a partition ends.
    """
    spark = docs.sparkSession
    small_batches(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        bins = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << TASK_SHIFT)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(coder.encode_to_numpy(text or "", disallowed_special=()), end_id).astype("<u4")
                start, end = 0, (len(ids) - 1) % size + 1
                piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    piece, start, end = piece + 1, end, end + size
            rows.sort(key=lambda row: -row[3])  # long pieces first: short ones then fill the gaps
            columns = list(zip(*(row + bins.place(row[3]) for row in rows))) or [()] * 7
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
