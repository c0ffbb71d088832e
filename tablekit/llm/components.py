"""Connected components of a graph given by its edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.columns import stage

EDGES_AT_ONCE = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with one edge for each node but the smallest, which all others point to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, np.concatenate([root[a], root[b]]), np.concatenate([low, low]))
        while (root[root] != root).any():
            root = root[root]
    others = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[others], nodes[root[others]]


def _contracted(edges: DataFrame) -> DataFrame:
    """``edges`` with each task's share reduced to stars, ``EDGES_AT_ONCE`` at a time. The components stay the same."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= EDGES_AT_ONCE:
                yield reduce(held)
                held, n = [], 0
        if n:
            yield reduce(held)

    def reduce(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = stars(*(np.concatenate([batch[k].to_numpy() for batch in held]) for k in ("a", "b")))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).mapInArrow(contract, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node reachable from it.

    Alternates two steps until only stars are left: every node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. The number of rounds grows with the logarithm of the graph. No step adds
    edges, and tasks contract what they hold before they write it, which saves rounds. Each step is staged, and
    the smallest neighbours are a table of their own, so that Spark can split the join on a node with many
    edges. Loops and repeated edges don't matter; NULL nodes are left out.
    """
    edges = stage(_contracted(edges.where("a <> b")), "edges")  # each edge leads from the larger node to the smaller
    while True:
        both = edges.union(edges.select("b", "a"))
        # In a star every node but the root has one neighbour, the root.
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.max("b").alias("most"))
        least = stage(least.select("a", F.least("a", "m").alias("m"), F.expr("m < a and m < most").alias("open")), "least")
        if least.where("open").isEmpty():
            return least.select(F.col("a").alias("node"), F.col("m").alias("root"))
        edges = stage(_contracted(both.where("b > a").join(least.drop("open"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))), "edges")
        least = stage(edges.groupBy("a").agg(F.min("b").alias("m")), "least")
        # The smallest neighbour keeps the node itself, and gets its other smaller ones.
        handed = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        edges = stage(_contracted(edges.join(least, "a").select(handed.alias("a"), F.col("m").alias("b"))), "edges")
