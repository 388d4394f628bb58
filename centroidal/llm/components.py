"""Connected components of a graph whose edges are a DataFrame.

Each task first joins up the edges it holds; then every node's neighbours are
hung under the smallest of them, alternately over all and over the smaller
neighbours, until only stars are left.  Minimums are aggregated before the
shuffle, and those of hubs are sent to their edges, so a hub with very many
edges is never gathered in one task.  As soon as the edges that are left fit
in the share of one task, that task joins them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.llm.hot_keys import join_by_key
from centroidal.llm.storage import saved

LOCAL_EDGES = 1 << 18


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace edges by (node, smallest node joined to it here), a bounded number of edges at a time."""
    waiting, n = [], 0

    def joined() -> pa.RecordBatch:
        edges = np.concatenate(waiting)
        nodes, ends = np.unique(edges, return_inverse=True)
        parent = list(range(len(nodes)))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for a, b in ends.reshape(edges.shape).tolist():
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        top = np.array([root(x) for x in range(len(nodes))], dtype=np.int64)
        lower = top != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[lower]), pa.array(nodes[top[lower]])], names=["a", "b"])

    for batch in batches:
        waiting.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1))
        n += batch.num_rows
        if n >= LOCAL_EDGES:
            yield joined()
            waiting, n = [], 0
    if n:
        yield joined()


def _all_neighbours(edges: DataFrame, total: int) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n")).withColumn("m", F.least("a", "m"))
    return join_by_key(both.where("b > a"), least, ["a"], total).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_neighbours(edges: DataFrame, total: int) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    moved = join_by_key(edges, least, ["a"], total).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node long, component long`` for every node of ``edges`` (``a long, b long``).

    A component is named by its smallest node.  NULL ends and loops are left out.
    """
    edges = edges.select("a", "b").where("a <> b")
    edges = saved(edges.mapInArrow(_local_stars, "a long, b long").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or state[0] == 0:
            break
        if state[0] <= LOCAL_EDGES:
            edges = saved(edges.coalesce(1).mapInArrow(_local_stars, "a long, b long"), "edges")
            break
        before = state
        nearer = saved(_all_neighbours(edges, state[0]), "edges")
        edges = saved(_smaller_neighbours(nearer, state[0]), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
