import base64
import gzip
import hashlib
import os

import numpy as np
import pytest

from tablekit.llm.fingerprints import compare_with_next, fingerprint_column, fingerprint_sums, insert, likeness, remove, spell
from tablekit.llm.warc import read_warc, write_warc
from tablekit.session import fresh_path

LONG = "<p>" + "é long page " * 200


def expected_records(pages):
    """type and target by page, for pages with different ids."""
    largest = {}
    for page_id, _, html in pages:
        if len((html or "").encode()) >= 1000:
            largest[html] = max(page_id, largest.get(html, page_id))
    return {p: ("revisit", largest[h]) if largest.get(h, p) != p else ("response", None) for p, _, h in pages}


def test_archive_round_trip(spark):
    pages = [(i, f"http://a.example/{i}", h) for i, h in enumerate([LONG, None, "", "x", "x", LONG, "é\r\n\r\nWARC/1.1", LONG + "2"])]
    pages += [(10 ** 12 + i, "http://b.example/a b\n", f"<i>{i}</i>" + "z" * i) for i in range(0, 3000, 97)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    path = fresh_path(spark, "test-warc")
    manifest = write_warc(df.repartition(5), path, shard_bytes=9000, roll_bytes=600)
    files = {r.file: r for r in manifest.collect()}
    assert len(files) > 4 and sum(r.records for r in files.values()) == len(pages)
    assert {f for f in os.listdir(path) if f.endswith(".gz")} == set(files)
    rows = {r.page_id: r for r in read_warc(spark, path, payloads=True).collect()}
    assert {p: (r.record_type, r.refers_to) for p, r in rows.items()} == expected_records(pages)
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert rows[page_id].html == (None if rows[page_id].record_type == "revisit" else html or "")
    again = fresh_path(spark, "test-warc")
    assert {r.file: r.sha1 for r in write_warc(df.repartition(2), again, shard_bytes=9000, roll_bytes=600).collect()} == {f: r.sha1 for f, r in files.items()}
    with gzip.open(os.path.join(path, min(files))) as file:
        assert file.readline() == b"WARC/1.1\r\n"


def test_a_far_off_page_leaves_shards_even(spark):
    pages = [(i, "u", f"{i}" + "y" * 96) for i in range(1000, 1400)] + [(-(1 << 62), "u", "first"), (1 << 62, "u", "last")]
    manifest = write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_path(spark, "test-warc"), shard_bytes=10_000)
    records = [r.records for r in manifest.orderBy("shard").collect()]
    assert len(records) == 5 and sum(records) == 402 and max(records) <= 102


def test_repeated_pages_and_missing_ids(spark):
    df = spark.createDataFrame([(1, None, LONG), (1, None, LONG), (None, None, LONG), (None, None, "a")], "page_id long, url string, html string")
    path = fresh_path(spark, "test-warc")
    write_warc(df, path)
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in read_warc(spark, path).collect()) == [
        (0, "response", None), (0, "revisit", 1), (1, "response", None), (1, "revisit", 1)]
    path = fresh_path(spark, "test-warc")
    write_warc(df.limit(0), path)
    assert read_warc(spark, path).count() == 0


def test_fingerprints_add_up():
    text = "one two three four\nfive six\n\nseven eight nine ten"
    a, b = spell(fingerprint_sums([text, "seven eight nine ten\n\nfive six\none two three four"]))
    assert a == b != spell(fingerprint_sums([text + "\n"]))[0]
    assert insert(remove(a, "five six"), "five six") == a
    assert remove(a, "five six") == spell(fingerprint_sums(["one two three four\n\nseven eight nine ten"]))[0]
    assert len(base64.b64decode(a)) == 544


def test_likeness_follows_the_shared_part():
    words = [f"w{i}" for i in range(4000)]
    texts = [" ".join(words[:2000]), " ".join(words[1000:3000]), " ".join(words[2000:]), "", ""]
    sums = fingerprint_sums(texts)
    near = lambda i, j: float(likeness(tuple(s[[i]] for s in sums), tuple(s[[j]] for s in sums))[0])
    assert near(0, 0) == 1 and near(3, 4) == 1 and near(0, 3) == 0
    assert near(0, 1) == pytest.approx(0.5, abs=0.3) and near(0, 2) < 0.3


def test_comparison_with_the_next_document(spark):
    texts = {5: "abcdefg", 9: "éé\nxyz", 2: None, 30: "a", 31: "", 7: "one two three " * 3000, 8: "same", 11: "same"}
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, range int").repartition(3)
    rows = {r.doc_id: r for r in compare_with_next(df).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(rows) == sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[after] or ""
        edited = text[:len(text) - len(text) // 2] + other[:len(text) // 2]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert rows[i].edited_fingerprint == spell(fingerprint_sums([edited]))[0]
        assert 0 <= rows[i].near_next <= 1 and 0 <= rows[i].near_edited <= 1
    assert rows[8].fingerprint == rows[11].fingerprint == df.where("doc_id = 8").select(fingerprint_column(df.text)).first()[0]
    assert compare_with_next(df.limit(0)).count() == 0
    assert np.isclose(compare_with_next(df.where("doc_id = 8")).first().near_next, 1)
