"""Mix sources to target weights by balanced sampling (the cube method).

A source that must give r times its words repeats every document floor(r)
times and once more for a sample drawn with probability r - floor(r).  The
sample is drawn by the flight phase of the cube method: the probabilities of a
few documents move together along a direction that changes neither the
expected words nor the expected number of documents, until one of them reaches
0 or 1.  What is left undecided in each chunk of a source flies again with the
leftovers of the other chunks.  The last few are landed by the subset whose
words come nearest to what is still owed.
"""

from __future__ import annotations


import random
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.llm.storage import saved

CHUNK = 2000
LANDING = 10
EDGE = 1e-9


def fly(chance: list[float], sizes: list[int], rng: random.Random, leave: int = LANDING) -> list[int]:
    """Move ``chance`` in place until at most ``leave`` of them lie strictly between 0 and 1; return those."""
    open_ = [i for i, p in enumerate(chance) if EDGE < p < 1 - EDGE]
    waiting = open_[:2:-1] if len(open_) > 3 else []
    active = open_[: len(open_) - len(waiting)]
    while len(active) == 3 and len(active) + len(waiting) > leave:
        a, b, c = (sizes[i] for i in active)
        step = (b - c, c - a, a - b)
        if step == (0, 0, 0):
            step = (1, -1, 0)
        up = min(((1 - chance[i]) if s > 0 else chance[i]) / abs(s) for i, s in zip(active, step) if s)
        down = min((chance[i] if s > 0 else (1 - chance[i])) / abs(s) for i, s in zip(active, step) if s)
        move = up if rng.random() * (up + down) < down else -down
        for i, s in zip(active, step):
            chance[i] += move * s
        still = []
        for i in active:
            if chance[i] <= EDGE or chance[i] >= 1 - EDGE:
                chance[i] = float(round(chance[i]))
            else:
                still.append(i)
        active = still
        while waiting and len(active) < 3:
            active.append(waiting.pop())
    return active + waiting[::-1]


def land(chance: list[float], sizes: list[int], undecided: list[int]) -> None:
    """Decide the last documents by the subset nearest to the words, then the documents, still owed."""
    if not undecided:
        return
    n = len(undecided)
    picks = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
    size = np.array([sizes[i] for i in undecided], dtype=float)
    owed = np.array([chance[i] for i in undecided])
    words_off = np.abs(picks @ size - owed @ size)
    docs_off = np.abs(picks.sum(axis=1) - owed.sum())
    best = picks[np.lexsort((docs_off, words_off))[0]]
    for i, taken in zip(undecided, best):
        chance[i] = float(taken)


def _sample(last: bool):
    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "size"], kind="stable", na_position="last").reset_index(drop=True)
        source = rows["source"].iloc[0]
        rng = random.Random(zlib.crc32(f"{source}:{rows['chunk'].iloc[0]}:{last}".encode()))
        chance, sizes = rows["chance"].tolist(), rows["size"].tolist()
        left = fly(chance, sizes, rng)
        if last:
            land(chance, sizes, left)
        return rows.assign(chance=chance)

    return decide


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float
) -> dict[str | None, float]:
    """Words that each source owes to a mix of ``share`` times all words.

    ``weights`` repeat over the sources by code point, NULL last.  No source
    gives more than ``most`` times its words; what it can't give is shared
    again by weight among the others.
    """
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    owed, free, targets = share * sum(sizes.values()), list(order), {}
    while free:
        unit = owed / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] >= most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        for s in full:
            targets[s] = float(most * sizes[s])
            owed -= targets[s]
        free = [s for s in free if s not in targets]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often a mix repeats each document: ``<id_col>, size, source_size, target, copies``.

    A document's size is its number of words, and its source gives about
    ``target`` words in all.  See ``source_targets`` for the targets.  The
    sources, one row each, are listed on the driver, as their weights are.
    NULL is a source of its own; NULL and empty texts have size 0.  Reruns over
    the same rows choose the same documents, however the rows are partitioned;
    repeated rows are drawn separately.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    )
    rows = saved(rows, "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")).collect()
    words = {r["source"]: r["words"] for r in totals}
    targets = source_targets(words, weights, share, most)
    plan = spark.createDataFrame(
        [(r["source"], r["words"], targets[r["source"]], targets[r["source"]] / (r["words"] or 1), r["docs"]) for r in totals],
        "from_source string, source_size long, target double, ratio double, docs long",
    )
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("from_source"))).select(
        "id", "source", "size", "source_size", "target", "docs",
        F.floor(F.col("ratio") + EDGE).cast("int").alias("whole"),
        (F.col("ratio") - F.floor(F.col("ratio") + EDGE)).alias("chance"),
        F.lit(0).cast("long").alias("chunk"),
    )
    schema, decided = rows.schema, []
    largest, span = max((r["docs"] for r in totals), default=0), CHUNK
    while True:
        last = largest <= span
        chunks = F.ceil(F.col("docs") / span)
        chunked = rows.withColumn("chunk", F.expr("pmod(xxhash64(id, size), 9007199254740992)") % chunks)
        flown = saved(chunked.groupBy("source", "chunk").applyInPandas(_sample(last), schema), "flown")
        if last:
            decided.append(flown)
            break
        settled = f"chance <= {EDGE} OR chance >= {1 - EDGE}"
        decided.append(flown.where(settled))
        rows, span = flown.where(f"NOT ({settled})"), span * CHUNK // LANDING
    mixed = decided[0]
    for more in decided[1:]:
        mixed = mixed.union(more)
    return mixed.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("whole") + F.round("chance")).cast("int").alias("copies")
    )
