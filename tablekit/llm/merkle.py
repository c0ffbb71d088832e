"""Merkle manifests of document collections: one root for all rows, and for every row a proof that leads to it.

Each source is a tree over its rows in the order of their keys; the roots of all sources are the leaves of a
last tree. Rows are cut into aligned blocks, each of which is a complete subtree. The blocks then exchange
roots as in a butterfly: in every round the blocks of up to ``fanout`` neighbouring subtrees meet at their
places, swap the roots of their subtrees and all compute the parent. So after the last round every block
knows its whole way up, and nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.columns import stage
from tablekit.operators.ranking import global_row_number

STEPS = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row, as hex text: each value as text after its length in bytes, or a dash where it is NULL."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _levels(nodes: list[str], fanout: int, least: int) -> list[list[str]]:
    """All levels of a tree from its leaves to one node, with at least ``least`` levels above the leaves."""
    out = [nodes]
    while len(out[-1]) > 1 or len(out) <= least:
        below = out[-1]
        out.append([hashlib.sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return out


def _steps(levels: list[list[str]], place: int, fanout: int) -> list[dict[str, str]]:
    """What stands before and after the nodes above leaf ``place`` in the input of their parents."""
    out = []
    for nodes in levels[:-1]:
        first = place - place % fanout
        out.append({"before": "".join(nodes[first:place]), "after": "".join(nodes[place + 1:first + fanout])})
        place //= fanout
    return out


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """One round: ``fanout`` neighbouring subtrees of a forest swap roots, and each of their blocks gets the parent.

    A block meets the blocks at its own place in the other subtrees. Blocks of a subtree with fewer of them
    stand in at the further places too, evenly, so a round sends at most ``fanout`` times as many roots as
    there are blocks. A forest of one tree is complete and stays as it is.
    """
    blocks = blocks.withColumn("group", F.floor(F.col("member") / fanout))
    widest = blocks.where("place = 0").groupBy("forest", "group").agg(F.max("size").alias("widest"))
    own = F.when(F.col("place") == F.col("at"), F.struct("tree", "block", "place", "path", "subroot"))
    sent = blocks.join(widest, ["forest", "group"]).withColumn("at", F.explode(F.sequence("place", F.col("widest") - 1, "size")))
    met = sent.groupBy("forest", "group", "members", "at").agg(
        F.sort_array(F.collect_list(F.struct("member", "node", "size", own.alias("own")))).alias("met"))
    one = met.withColumn("me", F.explode(F.filter("met", lambda m: m["own"].isNotNull())))
    texts = lambda nodes: F.array_join(F.transform(nodes, lambda m: m["node"]), "")
    total = lambda nodes: F.aggregate(nodes, F.lit(0).cast("long"), lambda n, m: n + m["size"])
    before, after = F.filter("met", lambda m: m["member"] < F.col("me.member")), F.filter("met", lambda m: m["member"] > F.col("me.member"))
    step, open_ = F.array(F.struct(texts(before).alias("before"), texts(after).alias("after"))), F.col("members") > 1
    return stage(one.select(
        "forest", F.col("group").alias("member"), F.ceil(F.col("members") / fanout).alias("members"),
        (F.col("me.own.place") + total(before)).alias("place"), total(F.col("met")).alias("size"),
        F.when(open_, F.sha2(texts(F.col("met")), 256)).otherwise(F.col("me.node")).alias("node"),
        F.when(open_, F.concat("me.own.path", step)).otherwise(F.col("me.own.path")).alias("path"),
        "me.own.tree", "me.own.block", "me.own.subroot"), "merkle-round")


def _whole_forests(blocks: DataFrame, fanout: int) -> DataFrame:
    """Exchange roots until every forest is one tree."""
    most = blocks.agg(F.max("members")).first()[0] or 1
    while most > 1:
        blocks, most = _exchange(blocks, fanout), -(-most // fanout)
    return blocks


def merkle_proofs(leaves: DataFrame, fanout: int = 3, depth: int = 7) -> DataFrame:
    """Every row of ``leaves`` (source, doc_id, leaf and any others) with subroot, root and path.

    Per source, leaves are ordered by doc_id; every ``fanout`` consecutive nodes, at the end fewer, become the
    SHA-256 of their digests as hex text, until one is left: subroot. The subroots in the order of their
    sources (bytewise) become root in the same way. NULL is a source and a doc_id like any other and comes
    first; rows with the same doc_id are ordered by leaf. ``path`` has for each level the digests that stand
    before and after the row's node, see ``fold_path``. An empty table gives no rows. Columns of ``leaves``
    named subroot, root or path are replaced.

    Blocks have ``fanout ** depth`` rows, so no task needs more than that at once, however large a source is.
    """
    size = fanout ** depth
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = leaves.select("source", "doc_id", "leaf", F.struct(*kept).alias("row"))
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    rows = global_row_number(stage(rows, "merkle-leaves"), order).select("source", "row_no", "leaf", "row")
    trees = stage(rows.groupBy("source").agg(F.min("row_no").alias("first"), F.count("*").alias("n")), "merkle-sources")
    trees = stage(global_row_number(trees, ["first"], "tree").select(F.col("source").alias("of"), "first", "n", F.col("tree") - 1), "merkle-trees") \
        .toDF("of", "first", "n", "tree")
    position = F.col("row_no") - F.col("first")
    rows = rows.join(trees, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", F.floor(position / size).alias("block"), F.ceil(F.col("n") / size).alias("blocks"),
        (position % size).cast("int").alias("at"), "leaf", "row")

    def tree_of(block: pa.Table) -> tuple[pa.Table, list[list[str]]]:
        block = block.sort_by("at")
        return block, _levels(block["leaf"].to_pylist(), fanout, depth if block["blocks"][0].as_py() > 1 else 0)

    def root_of(block: pa.Table) -> pa.Table:
        _, levels = tree_of(block)
        return block.slice(0, 1).select(["tree", "block", "blocks"]).append_column("node", pa.array(levels[-1]))

    roots = rows.drop("row").groupBy("tree", "block").applyInArrow(root_of, "tree long, block long, blocks long, node string")
    one = F.lit(1).cast("long")
    blocks = stage(roots.select(
        F.col("tree").alias("forest"), F.col("block").alias("member"), F.col("blocks").alias("members"), (one - 1).alias("place"),
        one.alias("size"), "node", F.array().cast(STEPS).alias("path"), "tree", "block", F.lit(None).cast("string").alias("subroot")), "merkle-blocks")
    blocks = _whole_forests(blocks, fanout).withColumns({
        "forest": one, "member": F.col("tree"), "members": F.lit(trees.count()), "subroot": F.col("node")})
    above = _whole_forests(blocks, fanout).select("tree", "block", "subroot", F.col("node").alias("root"), "path")

    def proofs_of(block: pa.Table, above: pa.Table) -> pa.Table:
        block, levels = tree_of(block)
        top = above.to_pylist()[0]
        paths = [_steps(levels, i, fanout) + top["path"] for i in range(len(block))]
        return pa.table({
            "row": block["row"], "subroot": pa.array([top["subroot"]] * len(block)), "root": pa.array([top["root"]] * len(block)),
            "path": pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})

    row = next(f.dataType.simpleString() for f in rows.schema if f.name == "row")
    proofs = rows.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        proofs_of, f"row {row}, subroot string, root string, path {STEPS}")
    return proofs.select("row.*", "subroot", "root", "path")
