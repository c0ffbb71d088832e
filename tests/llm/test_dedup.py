import hashlib
import random
import re

import numpy as np
import pytest

from tablekit.llm.components import connected_components
from tablekit.llm.exact_dedup import directory, exact_duplicates, owner_tasks
from tablekit.llm.shingle_join import near_duplicates, pack, squeeze, unpack, unsqueeze

ODD = [None, "", " \n\t", "one", "One two three", "one  two\tTHREE", "é x", "word " * 3000, "word " * 3000, "a b c d e", "a b c d e f"]


def as_docs(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n_shingles int").repartition(3)


def brute_exact(texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}


@pytest.mark.parametrize("key_bits", [63, 1])
def test_exact_duplicates_match_brute_force(spark, key_bits):
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice("ab \n") for _ in range(draw.randrange(7))) for _ in range(300)] + ["hot copy"] * 200
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in exact_duplicates(as_docs(spark, texts), capacity=2000, key_bits=key_bits).collect()}
    assert got == brute_exact(texts)


def test_repeated_rows_keep_one(spark):
    docs = spark.createDataFrame([(1, "x y"), (1, "x y"), (None, "x y"), (None, None)], "doc_id long, text string")
    rows = exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.kept, r.group_size) for r in rows) == [(0, False, 3), (0, True, 1), (1, False, 3), (1, True, 3)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_directory_splits_only_overfull_buckets():
    depth, buckets = directory(np.array([0, 1, 2, 7]), np.array([5, 5, 1, 3]), capacity=6, max_depth=3)
    assert depth == 3 and buckets.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert directory(np.array([0]), np.array([5]), 6, 3) == (0, [0])


def test_owner_tasks_take_neighbouring_buckets():
    sizes = np.array([5, 5, 1, 3, 20, 1])
    assert owner_tasks(sizes, 1, 10).tolist() == [0, 0, 1, 1, 1, 2]
    assert owner_tasks(np.full(1000, 8 << 20), 8, 256 << 20).max() + 1 == 1000 * 8 // 256 + 1
    assert owner_tasks(np.array([0]), 8, 10).tolist() == [0]


def shingle_set(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_near(texts):
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def near_texts():
    """Families of near copies of several sizes, passages that many texts share, and unrelated texts (all made up)."""
    draw = random.Random(4)
    words = lambda n: [draw.choice("abcdefghij") + draw.choice("aeiou") + draw.choice("klmnop") + draw.choice("qrstuv") for _ in range(n)]
    passage, texts = words(30), list(ODD)
    for copies in (60, 9, 4, 2, 2, 2, 1, 1, 1, 1, 1, 1):
        base = words(draw.randrange(8, 150))
        for _ in range(copies):
            text = list(base)
            for _ in range(draw.randrange(4)):
                text[draw.randrange(len(text))] = "changed" + str(draw.randrange(9))
            texts.append(" ".join(text + passage * (draw.random() < 0.4)))
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("block", [1000, 12])
def test_near_duplicates_match_brute_force(spark, block):
    texts = near_texts() + ["copied text of more than five words"] * 30
    expected = brute_near(texts)
    assert len({r for _, r in expected.values()}) < len(texts) - 60
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(as_docs(spark, texts), block=block).collect()}
    assert got == expected


def chained(n):
    """Made-up texts that each share a passage with the next one, and a few near copies among them."""
    draw = random.Random(5)
    passages = [" ".join(f"w{draw.randrange(10 ** 9)}" for _ in range(60)) for _ in range(n + 1)]
    texts = [f"{a} {b}" for a, b in zip(passages, passages[1:])]
    return texts + [texts[i].replace(passages[i][:12], "changed", 1) for i in range(0, n, n // 5)]


def test_chained_documents_are_only_compared_with_their_neighbours(spark, monkeypatch):
    from tablekit.llm import shingle_join

    products, linker = spark.sparkContext.accumulator(0), shingle_join._linker

    def counting(percent):
        link = linker(percent)

        def run(table):
            products.add(len(table))
            return link(table)

        return run

    monkeypatch.setattr(shingle_join, "_linker", counting)
    spent = []
    for n in (150, 600):
        texts, before = chained(n), products.value
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(as_docs(spark, texts), block=20).collect()}
        spent.append(products.value - before)
        if n == 150:
            assert got == brute_near(texts)
        assert len({c for _, c in got.values()}) == n
    assert spent[1] < 6 * spent[0]


def test_near_duplicates_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0


def brute_components(edges):
    root = {n: n for edge in edges for n in edge}
    while low := [(root[a], root[b]) for a, b in edges if root[a] != root[b]]:
        for one, other in low:
            root = {n: min(one, other) if r in (one, other) else r for n, r in root.items()}
    return root


@pytest.mark.parametrize("at_once", [1 << 20, 3])
def test_components_of_chains_stars_and_random_graphs(spark, monkeypatch, at_once):
    monkeypatch.setattr("tablekit.llm.components.EDGES_AT_ONCE", at_once)
    draw = random.Random(at_once)
    chain = [(i, i + 1) for i in range(-30, 30)]
    star = [(500, i) for i in range(100, 160)] + [(501, i) for i in range(600, 660)]
    edges = chain + star + star[:9] + [(draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(90)]
    edges = [(a, b) for a, b in edges if a != b]
    draw.shuffle(edges)
    rows = connected_components(spark.createDataFrame(edges + [(7000, 7000)], "a long, b long").repartition(7)).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.root for r in rows} == brute_components(edges)


def test_components_are_the_smallest_reachable(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (50, 70), (70, 70), (100, 50), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 70: 50, 100: 50}


@pytest.mark.parametrize("numbers", [[], [0], [5, 5, 1 << 63, (1 << 64) - 1], [1, 255, 256, 1 << 32, (1 << 64) - 1]])
def test_packed_numbers_round_trip(numbers):
    values = np.array(numbers, np.uint64)
    assert unpack(pack(values)).tolist() == numbers
    assert unsqueeze(squeeze(values[::-1])).tolist() == numbers[::-1]
