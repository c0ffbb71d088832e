"""Web pages in WARC files: a deterministic, sharded writer and a reader.

Records are sorted by page_id and cut into shards by ranges of it, and each shard's files roll at a given
compressed size. Headers and digests are made anew from the payloads and carry no clock time, so the same
pages always give the same files. A task writes each file under a temporary name and renames it when it is
complete; the manifest, written last, lists the files that count. A repeated task replaces its files by
equal ones, and what a stopped run leaves is in no manifest.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.columns import small_batches, stage
from tablekit.operators.ranking import running_total_before

MANIFEST = "shard int, part int, file string, records long, bytes long, sha1 string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _shard_starts(sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first page_id of each shard: pages in the order of their ids, cut after every ``shard_bytes``.

    Follows from the pages alone, however their ids are spread. The driver gets one number for each shard.
    """
    pages = stage(sizes.where("page_id is not null").groupBy("page_id").agg(F.sum("size").alias("size")), "warc-sizes")
    placed = running_total_before(pages, [], ["page_id"], "size", "before")
    starts = placed.groupBy(F.floor(F.col("before") / shard_bytes).alias("shard")).agg(F.min("page_id").alias("first")).toArrow()
    return np.sort(starts["first"].to_numpy())


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and folder of a path; Spark's names for S3 are understood as well."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def write_warc(pages: DataFrame, path: str, shard_bytes: int = 64 << 20, roll_bytes: int = 32 << 20,
               revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page (page_id, url, html) below ``path`` and return the manifest.

    The payload is the html in UTF-8; NULL counts as empty. Of pages with equal payloads of at least
    ``revisit_bytes``, the one with the largest page_id is a response and the others are revisits, which
    refer to it and hold no payload. Rows that repeat page and payload are one response and its revisits.
    Pages without an id come first and are never referred to by others with an id. An empty table gives
    an empty manifest. Every record is a gzip member of its own and has ``date`` as its WARC-Date.
    """
    small_batches(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    sizes = pages.select("page_id", F.octet_length("html").cast("long").alias("size"), F.sha1("html").alias("digest"))
    starts = _shard_starts(sizes.select("page_id", "size"), shard_bytes)
    copies = sizes.where(F.col("size") >= revisit_bytes)
    kept = copies.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    kept = stage(kept, "warc-copies")  # as a table of its own, so that Spark can split the join on a payload with many copies
    # What a page refers to travels as a short row of its own that sorts before the page's record.
    notes = copies.join(kept, "digest").where("page_id is null or page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = pages.withColumn("digest", F.sha1("html")).withColumn("refers_to", F.lit(None).cast("long")).unionByName(notes, allowMissingColumns=True)

    def shard(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(starts, ids.fill_null(np.iinfo(np.int64).min).to_numpy(), "right") - 1
        return pa.array(np.maximum(found, 0).astype(np.int32))

    rows = rows.withColumn("shard", F.arrow_udf(shard, "int")("page_id")).repartitionById(max(1, len(starts)), F.col("shard"))
    rows = rows.sortWithinPartitions("shard", "page_id", "digest", F.col("html").isNotNull(), "url")
    rows = rows.select("shard", "page_id", "url", "html", "digest", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(path, roll_bytes)
        note, last, repeat = None, None, 0
        for batch in batches:
            for shard, page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if html is None:
                    note = page_id, digest, refers_to
                    continue
                body = html.encode()
                repeat = repeat + 1 if last == (page_id, digest) else 0
                revisits = note[2] if note and note[:2] == (page_id, digest) else None
                if revisits is None and repeat and len(body) >= revisit_bytes:
                    revisits = page_id
                    files.add(shard, record(page_id, url, body, digest, date, page_id, repeat, True))
                else:
                    files.add(shard, record(page_id, url, body, digest, date, revisits, repeat, revisits is not None))
                last = page_id, digest
            yield from files.finished()
        files.close()
        yield from files.finished()

    manifest = f"{path.rstrip('/')}/manifest"
    rows.mapInArrow(run, MANIFEST).write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def record(page_id: int | None, url: str, body: bytes, digest: str, date: str, refers_to: int | None, repeat: int, revisit: bool) -> bytes:
    """One WARC record. ``digest`` is the payload's SHA-1 in hexadecimal."""
    name = lambda page, n: f"<urn:page:{'' if page is None else page}:{digest}:{n}>"
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {name(page_id, repeat)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', url)}",
        f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(body)}", f"X-Page-ID: {'' if page_id is None else page_id}",
    ]
    if revisit:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(refers_to, 0)}"]
        body = b""
    headers += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(body)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


class _Files:
    """The files of one task's shards. Rows of the manifest wait in ``done`` until they are taken."""

    def __init__(self, path: str, roll_bytes: int):
        self.store, self.root = _open_store(path)
        self.roll_bytes, self.attempt = roll_bytes, uuid.uuid4().hex
        self.shard, self.part, self.out, self.done = None, 0, None, []

    def add(self, shard: int, data: bytes) -> None:
        if shard != self.shard:
            self.close()
            self.shard, self.part = shard, 0
        if self.out is None:
            self.name = f"shard-{shard:05d}-{self.part:04d}.warc.gz"
            self.store.create_dir(self.root, recursive=True)
            self.out = self.store.open_output_stream(f"{self.root}/.{self.name}.{self.attempt}", compression=None)
            self.records, self.bytes, self.sha1 = 0, 0, hashlib.sha1()
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = member.compress(data) + member.flush()
        self.out.write(packed)
        self.sha1.update(packed)
        self.records, self.bytes = self.records + 1, self.bytes + len(packed)
        if self.bytes >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(f"{self.root}/.{self.name}.{self.attempt}", f"{self.root}/{self.name}")
            self.done.append((self.shard, self.part, self.name, self.records, self.bytes, self.sha1.hexdigest()))
            self.out, self.part = None, self.part + 1

    def finished(self) -> Iterator[pa.RecordBatch]:
        if self.done:
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*self.done), kinds)]
            self.done = []
            yield pa.RecordBatch.from_arrays(columns, ["shard", "part", "file", "records", "bytes", "sha1"])


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, content) of every record of a file with one gzip member per record."""
    raw = b""
    while True:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            raw = raw or stream.read(1 << 20)
            if not raw:
                if parts:
                    raise ValueError("the file ends inside a record")
                return
            parts.append(member.decompress(raw))
            raw = member.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
        yield headers, rest[:int(headers["Content-Length"])]


def read_warc(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records that the manifest below ``path`` lists, one row each; with ``payloads`` also their html.

    payload_bytes and payload_digest are taken from the stored payload, for revisits from the headers; a
    payload that doesn't match its digest fails the read.
    """
    small_batches(spark)
    manifest = spark.read.parquet(f"{path.rstrip('/')}/manifest")
    files = manifest.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(path)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows, held = [], 0
                    for headers, body in read_records(stream):
                        rows.append(_row(headers, body)[:7 if payloads else 6])
                        held += len(body) * payloads + 200
                        if held > 4 << 20:
                            yield _table(rows, payloads)
                            rows, held = [], 0
                    if rows:
                        yield _table(rows, payloads)

    spread = manifest.select("file").repartition(max(1, files))
    return spread.mapInArrow(run, RECORD + ", html string" * payloads)


def _row(headers: dict[str, str], body: bytes) -> tuple:
    number = lambda text: int(text) if text else None
    kind, digest, size = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["X-Payload-Length"])
    if kind == "response":
        if hashlib.sha1(body).hexdigest() != digest:
            raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
        size = len(body)
    refers_to = number(headers.get("WARC-Refers-To", "<urn:page:>").split(":")[2].rstrip(">"))
    return number(headers["X-Page-ID"]), headers["WARC-Target-URI"], size, digest, kind, refers_to, body.decode() if kind == "response" else None


def _table(rows: list[tuple], payloads: bool) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()][:7 if payloads else 6]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names[:len(kinds)])
