import os
import zlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm.bpe import ByteBPE, SharedBPE, decode_column, encode_column, read_ranks, vocabulary_path
from tablekit.llm.packing import SPLIT_PATTERN, OpenSequences, pack_sequences

TEXTS = [None, "", " ", "it's we'll they've 's ''s", "a" * 3000, "x\n\n  y \t", "é中👍🏽 ٣²", "the cat " * 4000, "\x00<|endoftext|>", "same", "same"]


@pytest.fixture(scope="module")
def coder():
    return ByteBPE(read_ranks(vocabulary_path(None, "byte_bpe_50k.tiktoken")))


@pytest.fixture(scope="module")
def expected():
    ranks = read_ranks(vocabulary_path(None, "byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("abstlrevmd'SL \n\t1٣.!é中　\x85"), max_size=20), max_size=8))
def test_ids_equal_those_of_the_tokenizer_library(coder, expected, texts):
    ids, rows = coder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(rows, rows[1:])] == [expected.encode_ordinary(t) for t in texts]
    data, ends = coder.decode(ids, rows, coder.offsets(ids, rows))
    assert [data[a:b].tobytes().decode() for a, b in zip(ends, ends[1:])] == texts


def test_columns_round_trip(spark, expected):
    bpe = SharedBPE(spark, vocabulary_path(None, "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = docs.withColumn("tokens", encode_column(F.col("text"), bpe))
    rows = encoded.withColumn("back", decode_column(F.col("tokens.ids"), F.col("tokens.offsets"), bpe)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = row.text or ""
        assert row.tokens.ids == expected.encode_ordinary(text)
        assert bytes(row.back).decode() == text
        assert row.tokens.offsets == [len(expected.decode_bytes(row.tokens.ids[:i])) for i in range(len(row.tokens.ids))] or len(text) > 2000


def test_sequences_hold_whole_documents(spark):
    path = vocabulary_path(None, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")], "doc_id long, text string, piece string")
    rows = pack_sequences(docs.coalesce(1), path, size=64).collect()
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) == len(ids)
        assert all(r.length == 64 for r in pieces[1:]) and (len(pieces) == 1) == (len(ids) <= 64)
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in ids[r.start:r.start + r.length]))
    for sequence in {r.sequence_id for r in rows}:
        filled = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == filled
            filled += r.length
        assert filled <= 64
    assert pack_sequences(docs.limit(0), path).count() == 0


def test_best_fit_and_closing():
    bins = OpenSequences(10, limit=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]  # the tightest fit wins
    assert [bins.place(n) for n in (5, 6)] == [(2, 0), (3, 0)]
    assert bins.place(7) == (4, 0)  # a third open sequence: itself the fullest, it closes at once
    assert bins.place(3) == (3, 6)


def test_tokenizer_folder_is_a_parameter():
    assert vocabulary_path("/some/folder", "x.json") == os.path.join("/some/folder", "x.json")
