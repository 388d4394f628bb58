"""Exact search for the vectors with the highest inner products.

Vectors are cut into equal segments, and each segment is described by its mean
and its deviation from it.  From these alone follows a lower bound of the
distance between two vectors, and with their lengths, which the same numbers
give, an upper bound of their inner product.  Coarse segments are compared
first and finer ones only where the bound still beats a query's k-th best
score so far; inner products are computed for the survivors.  No vector that
belongs to a result can be lost.

Queries go through the table in blocks of bounded size.  Each task keeps the
best k of every query of the block, and only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centroidal.llm.storage import saved

BLOCK_QUERIES = 4096
ROWS_AT_ONCE = 1024
LEVELS = (4, 16, 32)


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of ``segments`` parts of every row, scaled so that a plain product bounds the inner product.

    For parts of n numbers with means a, b and deviations s, t, the inner
    product is at most the sum of n (a b + s t): the squared distance is at
    least the sum of n ((a - b)**2 + (s - t)**2), and both lengths are known.
    """
    bounds = np.linspace(0, x.shape[1], segments + 1).astype(int)
    stats = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b > a:
            part = x[:, a:b]
            stats += [part.mean(axis=1) * np.sqrt(b - a), part.std(axis=1) * np.sqrt(b - a)]
    return np.stack(stats, axis=1) if stats else np.zeros((len(x), 1))


class Best:
    """The k best candidates of each query: highest score first, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self._queries, self._k = ids, queries, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self._levels = [segment_statistics(queries, n) for n in LEVELS]
        self._size = float(np.abs(queries).sum(axis=1).max(initial=0))

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        slack = 1 + 1e-9 * self._size * float(np.abs(x).max(initial=0))
        worst = self.scores[:, -1]
        mine, theirs = np.nonzero(self._levels[0] @ segment_statistics(x, LEVELS[0]).T + slack >= worst[:, None])
        for stats, n in zip(self._levels[1:], LEVELS[1:]):
            other = segment_statistics(x, n)
            bound = np.concatenate([np.einsum("ij,ij->i", stats[a], other[b]) for a, b in _chunks(mine, theirs)] or [worst[:0]])
            keep = bound + slack >= worst[mine]
            mine, theirs = mine[keep], theirs[keep]
        other = ids[theirs] != self.ids[mine]
        mine, theirs = mine[other], theirs[other]
        if not len(mine):
            return
        score = np.concatenate([np.einsum("ij,ij->i", self._queries[a], x[b]) for a, b in _chunks(mine, theirs)])
        keep = score >= worst[mine]
        mine, score, found = mine[keep], score[keep], ids[theirs[keep]]
        touched = np.unique(mine)
        row = np.concatenate([mine, np.repeat(touched, self._k)])
        score = np.concatenate([score, self.scores[touched].ravel()])
        found = np.concatenate([found, self.found[touched].ravel()])
        order = np.lexsort((found, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        top = rank < self._k
        self.scores[row[top], rank[top]] = score[order][top]
        self.found[row[top], rank[top]] = found[order][top]


def _chunks(a: np.ndarray, b: np.ndarray, size: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return ((a[i : i + size], b[i : i + size]) for i in range(0, len(a), size))


def _search(batches, block, k: int) -> Iterator[pa.RecordBatch]:
    best = {size: Best(ids, x, k) for size, (ids, x) in block.value.items()}
    for batch in batches:
        sizes = np.diff(batch.column(1).offsets.to_numpy())
        for size in np.unique(sizes):
            if size in best:
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                x, ids = rows.column(1).flatten().to_numpy().reshape(rows.num_rows, size), rows.column(0).to_numpy()
                for at in range(0, len(ids), ROWS_AT_ONCE):
                    best[size].add(ids[at : at + ROWS_AT_ONCE], x[at : at + ROWS_AT_ONCE])
    for b in best.values():
        query, place = np.nonzero(b.scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(b.ids[query]), pa.array(b.found[query, place]), pa.array(b.scores[query, place].astype(np.int64))],
            names=["query_id", "id", "score"],
        )


def top_products(
    queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """The ``k`` highest inner products of every query: ``query_id long, rank int, <id_col> long, score long``.

    Vectors are arrays of whole numbers held as doubles.  Ranks start at 1, and
    ties go to the smaller id.  A query is never its own result: rows with its id are left out.
    Vectors that are NULL or hold NULL, NaN or an infinity take no part, and
    only vectors of equal length are compared.  Repeated ids are candidates of
    their own.  Products must stay below 2**53, where doubles are exact.
    """
    spark = vectors.sparkSession
    usable = f"{vector_col} IS NOT NULL AND forall({vector_col}, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    clean = lambda df: df.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("x"))
    asked = clean(queries).withColumn("part", F.xxhash64("id"))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    found = None
    for part in range(blocks):
        rows = asked.where(F.pmod("part", F.lit(blocks)) == part).select("id", "x").toArrow()
        block, sizes = {}, np.array([len(x) for x in rows["x"]], dtype=int)
        for size in np.unique(sizes):
            own = rows.take(np.flatnonzero(sizes == size))
            x = np.array(own["x"].to_pylist(), dtype=float).reshape(len(own), size)
            block[int(size)] = (own["id"].to_numpy(), x)
        shared = spark.sparkContext.broadcast(block)
        near = clean(vectors).mapInArrow(partial(_search, block=shared, k=k), "query_id long, id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ranked = saved(ranked.select("query_id", "rank", F.col("id").alias(id_col), "score"), "nearest")
        shared.destroy()
        found = ranked if found is None else found.union(ranked)
    return found
