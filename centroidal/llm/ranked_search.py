"""Ranked lexical search over an index that is stratified by document length.

The index has the number of terms of every document and its postings: which
terms it holds, and how often.  Documents with the same normaliser m (a whole
number that grows with the length) form a stratum.  Within one, a term's
contribution depends on its frequency tf alone, so it is computed once per tf.

Each task searches its documents for all queries at once.  The largest tf of
each term bounds what a stratum can add to a query.  Strata are visited from
the highest bound down, and one is skipped for a query as soon as its bound
stays below the worst of the best documents found so far.  Only each task's
best documents are exchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centroidal.llm.storage import saved
from centroidal.llm.text_bytes import IS_MARK, RangeHasher, slices

BLOCK_TERMS = 1 << 20  # terms of the queries that are searched for at once
BLOCK_POSTINGS = 1 << 21  # postings that a task holds at once
STRATUM_ROWS = 256  # documents that are scored at once
EXACT = 1 << 53  # whole numbers below this are exact as doubles
NO_ID = np.iinfo(np.int64).max


def _terms(column: pa.Array, hasher: RangeHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, hashes of all terms and terms per row, a few megabytes of text at a time."""
    for row, _, data, offsets in slices(column):
        yield row, *hasher.words(data, offsets, IS_MARK)


def _postings(batches, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document its number of terms, and which of the sorted ``wanted`` it holds how often."""
    hasher = RangeHasher()
    for batch in batches:
        for row, hashes, counts in _terms(batch.column(1), hasher):
            owner = np.repeat(np.arange(len(counts)), counts)
            term = np.searchsorted(wanted, hashes)
            known = term < len(wanted)
            known[known] = wanted[term[known]] == hashes[known]
            found, tf = np.unique(owner[known] * np.int64(len(wanted)) + term[known], return_counts=True)
            bounds = pa.array(np.searchsorted(found, np.arange(len(counts) + 1) * np.int64(len(wanted))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(counts)),
                    pa.array(counts.astype(np.int64)),
                    pa.ListArray.from_arrays(bounds, pa.array((found % max(len(wanted), 1)).astype(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array(tf.astype(np.int64))),
                ],
                names=["id", "n_terms", "terms", "tfs"],
            )


def _document_counts(batches, n_terms: int) -> Iterator[pa.RecordBatch]:
    """In how many of this task's documents each term occurs."""
    df = np.zeros(n_terms, dtype=np.int64)
    for batch in batches:
        df += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
    found = np.flatnonzero(df)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(df[found])], names=["term", "df"])


@dataclass(frozen=True)
class Queries:
    """Terms of all queries, one after the other: term, weight times its repeats, and where each query starts."""

    terms: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    n_terms: int
    n_docs: int
    all_terms: int
    best: int


class Ranking:
    """The best documents of every query among those offered so far."""

    def __init__(self, queries: int, best: int) -> None:
        self._best = best
        self.query = self.score = self.id = np.zeros(0, dtype=np.int64)
        self.worst = np.ones(queries, dtype=np.int64)  # a score has to be this high to matter

    def offer(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(p) for p in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self._best
        self.query, self.score, self.id = query[kept], score[kept], ids[kept]
        last = rank == self._best - 1
        self.worst[query[last]] = score[last]


def _gains(tf: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    """What a term adds per unit of weight."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _search_stratum(q: Queries, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, gain: np.ndarray, ranking: Ranking) -> None:
    """Score the documents ``ids`` of one stratum, whose postings are (``owner``, ``term``, ``gain``), for every query that may gain."""
    most = np.zeros(q.n_terms, dtype=np.int64)
    np.maximum.at(most, term, gain)
    bound = np.add.reduceat(most[q.terms] * q.weights, q.starts)
    active = np.flatnonzero(bound >= ranking.worst)
    if not len(active):
        return
    ends = np.append(q.starts[1:], len(q.terms))
    sizes = (ends - q.starts)[active]
    pairs = np.repeat(q.starts[active] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    used = np.flatnonzero(most)
    column = np.full(q.n_terms, -1)
    column[used] = np.arange(len(used))
    asked = column[q.terms[pairs]]
    kind = np.float64 if bound.max() < EXACT else np.int64  # sums are exact in both
    weight = np.zeros((len(used), len(active)), dtype=kind)
    weight[asked[asked >= 0], np.repeat(np.arange(len(active)), sizes)[asked >= 0]] = q.weights[pairs][asked >= 0]
    gains = np.zeros((len(ids), len(used)), dtype=kind)
    gains[owner, column[term]] = gain
    scores = (gains @ weight).astype(np.int64)
    row, at = np.nonzero(scores >= ranking.worst[active])
    ranking.offer(active[at], scores[row, at], ids[row])


def _search_block(q: Queries, ids: np.ndarray, n: np.ndarray, size: np.ndarray, term: np.ndarray, tf: np.ndarray, ranking: Ranking) -> None:
    """Search documents with ``n`` terms and ``size`` postings each, stratum by stratum."""
    m = 25 + 75 * n * q.n_docs // q.all_terms
    order = np.argsort(m, kind="stable")
    place = np.empty(len(m), dtype=np.int64)
    place[order] = np.arange(len(m))
    owner = np.repeat(place, size)
    by_owner = np.argsort(owner, kind="stable")
    owner, term, tf = owner[by_owner], term[by_owner], tf[by_owner]
    ids, m = ids[order], m[order]

    frequency, tf_at = np.unique(tf, return_inverse=True)
    values, stratum = np.unique(m, return_inverse=True)
    cell, cell_at = np.unique(stratum[owner] * np.int64(len(frequency)) + tf_at, return_inverse=True)
    gain = _gains(frequency[cell % len(frequency)], values[cell // len(frequency)])[cell_at]

    first = np.searchsorted(stratum, np.arange(len(values)))
    parts = [(a, min(a + STRATUM_ROWS, end)) for start, end in zip(first, [*first[1:], len(m)]) for a in range(start, end, STRATUM_ROWS)]
    bounds = np.searchsorted(owner, [a for a, _ in parts] + [len(m)])
    value = np.bincount(q.terms, q.weights, q.n_terms)
    promise = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        most = np.zeros(q.n_terms, dtype=np.int64)
        np.maximum.at(most, term[a:b], gain[a:b])
        promise.append(float(most @ value))
    for i in np.argsort(-np.array(promise), kind="stable"):
        (a, b), (low, high) = parts[i], bounds[i : i + 2]
        if high > low:
            _search_stratum(q, ids[a:b], owner[low:high] - a, term[low:high], gain[low:high], ranking)


def _search(batches, queries) -> Iterator[pa.RecordBatch]:
    q = queries.value
    ranking, waiting, n = Ranking(len(q.starts), q.best), [], 0

    def search() -> None:
        _search_block(q, *(np.concatenate(p) for p in zip(*waiting)), ranking)

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            ids, n_terms, terms, tfs = batch.slice(at, 1000).columns
            size = terms.value_lengths().to_numpy()
            waiting.append(
                (ids.fill_null(NO_ID).to_numpy(), n_terms.to_numpy(), size, terms.flatten().to_numpy(), tfs.flatten().to_numpy())
            )
            n += int(size.sum())
            if n >= BLOCK_POSTINGS:
                search()
                waiting, n = [], 0
    if n:
        search()
    ids = pa.array(ranking.id, mask=ranking.id == NO_ID)
    yield pa.RecordBatch.from_arrays([pa.array(ranking.query), ids, pa.array(ranking.score)], names=["query", "id", "score"])


def _query_terms(rows: list) -> list[np.ndarray]:
    hasher, found = RangeHasher(), []
    for _, hashes, counts in _terms(pa.array([r["text"] for r in rows], pa.string()), hasher):
        found += np.split(hashes, np.cumsum(counts)[:-1])
    return found


def _search_queries(docs: DataFrame, rows: list, best: int) -> DataFrame | None:
    """The best documents of the queries ``rows`` as ``query, id, score``; the query is its place in ``rows``."""
    terms = _query_terms(rows)
    wanted = np.unique(np.concatenate(terms))
    if not len(wanted):
        return None
    spark = docs.sparkSession
    index = saved(
        docs.mapInArrow(partial(_postings, wanted=wanted), "id long, n_terms long, terms array<int>, tfs array<long>"), "postings"
    )
    n_docs, all_terms = index.where("n_terms > 0").agg(F.count("n_terms"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    if not n_docs:
        return None
    df = np.zeros(len(wanted), dtype=np.int64)
    counted = index.select("terms").mapInArrow(partial(_document_counts, n_terms=len(wanted)), "term long, df long")
    for r in counted.groupBy("term").agg(F.sum("df").alias("df")).collect():  # at most BLOCK_TERMS rows
        df[r["term"]] = r["df"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], dtype=np.int64)
    asked = [np.unique(np.searchsorted(wanted, t), return_counts=True) for t in terms]
    places = np.array([i for i, (t, _) in enumerate(asked) if len(t)])
    sizes = np.array([len(asked[i][0]) for i in places])
    flat = np.concatenate([t for t, _ in asked])
    weights = weight[flat] * np.concatenate([repeats for _, repeats in asked])
    q = Queries(flat, weights, np.cumsum(sizes) - sizes, len(wanted), n_docs, all_terms, best)
    found = index.mapInArrow(partial(_search, queries=spark.sparkContext.broadcast(q)), "query long, id long, score long")
    number = F.element_at(F.lit(places.tolist()), (F.col("query") + 1).cast("int")) if len(places) < len(rows) else F.col("query")
    return found.withColumn("query", number.cast("long"))


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    best: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``best`` highest-scoring documents of every query: ``<query_id_col>, rank int, <id_col> long, score long``.

    Terms are runs of letters and digits, with every character beyond ASCII
    counted as a letter; only A-Z are lower-cased.  A term in df of N documents
    weighs floor(1000 ln((2N+2)/(2df+1))).  A document of n terms, L being those
    of all, has m = 25 + floor(75 n N / L) and adds weight * floor(10^9 tf /
    (1000 tf + 8 m)) per term of the query, repeats included.

    Equal scores rank by ascending id, documents without one last.  Scores of 0
    don't count, so queries without terms have no rows.  Equal rows of
    ``queries`` are one query; repeated documents rank one by one.  Queries are
    searched for in blocks of about ``BLOCK_TERMS`` terms.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("item"), F.col(query_text_col).cast("string").alias("text")).distinct()
    length = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = length // (2 * BLOCK_TERMS) + 1  # a term and its end take two bytes at least
    kind = asked.schema["item"].dataType.simpleString()
    result = spark.createDataFrame([], f"item {kind}, id long, score long, query long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found = _search_queries(texts, rows, best) if rows else None
        if found is not None:
            names = spark.createDataFrame([(i + block * (1 << 32), i, r["item"]) for i, r in enumerate(rows)], f"number long, query long, item {kind}")
            result = result.union(found.join(F.broadcast(names), "query").select("item", "id", "score", "number"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    ranked = result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
