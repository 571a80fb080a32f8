"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import stored

_MOST_EDGES = 1_000_000  # edges that a task holds at a time


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the same nodes as ``a`` and ``b``: each node with the
    smallest node it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def stars() -> pa.RecordBatch:
        sides = (np.concatenate([np.asarray(batch[side]) for batch in held]) for side in ("a", "b"))
        return pa.RecordBatch.from_arrays([pa.array(side) for side in local_stars(*sides)], ["a", "b"])

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= _MOST_EDGES:
            yield stars()
            held, n = [], 0
    if held:
        yield stars()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected with:
    node, component. Nodes without edges have no row.

    Every task first reduces its own edges to stars. Then rounds alternate between
    linking the larger neighbours of each node, and its smaller ones, to the
    smallest of them all, until only stars are left. The smallest neighbours
    are written before they are joined, so that adaptive execution can split the
    links of a node that has very many.
    """
    def contracted(rows: DataFrame) -> DataFrame:
        return stored(rows.select("a", "b").mapInArrow(_contract, "a long, b long"), "edges")

    def least_neighbours(rows: DataFrame) -> DataFrame:
        return stored(rows.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"), F.max("b").alias("most")),
                      "least-neighbours")

    edges = contracted(edges)
    while True:
        least = least_neighbours(edges)
        inner = least.join(edges.select(F.col("b").alias("node")).distinct(), "node", "left_semi")
        if least.filter("least != most").isEmpty() and inner.isEmpty():
            break
        edges = contracted(edges.join(least, edges.b == least.node, "left")
                           .select("a", F.coalesce("least", "b").alias("b")))
        least = least_neighbours(edges)
        edges = contracted(edges.join(least, edges.a == least.node).filter("b != least")
                           .select(F.col("b").alias("a"), F.col("least").alias("b"))
                           .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))))
    roots = least.select(F.col("least").alias("node"), F.col("least").alias("component")).distinct()
    return least.select("node", F.col("least").alias("component")).unionByName(roots)
