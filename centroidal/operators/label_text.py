"""Labelled points as text, for many models at once.

Every label needs a line, so text outweighs all else that a labelling job does.
Tasks therefore join the lines of a batch that share a model and a cluster into
one value with line breaks, and Spark sorts and writes these few values instead
of a row per line.  Which task writes which clusters is settled beforehand from
the clusters' estimated sizes; a sort over all rows would make every text twice,
once to find its ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.numbers import vector_text
from centroidal.operators.assign import clean_vectors, nearest_positions
from centroidal.operators.model import Model, model_arrays
from centroidal.operators.totals import cluster_totals

LINES_AT_ONCE = 500_000  # that one task sorts and writes
COUNTED_POINTS = 200_000  # enough to estimate the sizes of clusters that need several tasks
TEXTS = "model int, cluster_id int, shard long, line_no long, value string"


def _join_lines(batches, models, dim: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ok, x = clean_vectors(batch.column(0), dim)
        shard, line_no = (batch.column(i).to_numpy(zero_copy_only=False)[ok] for i in (1, 2))
        order = np.lexsort((line_no, shard))
        x, shard, line_no = np.asfortranarray(x[order]), shard[order], line_no[order]
        vectors = batch.column(3).take(pa.array(np.flatnonzero(ok)[order]))
        for number, (ids, centers, last_shard) in enumerate(models.value):
            n = len(x) if last_shard is None else int(np.searchsorted(shard, last_shard, side="right"))
            if not n:
                continue
            names, place = np.unique(np.append(ids, -1), return_inverse=True)  # position −1 is the id −1 at the end
            label = place[nearest_positions(x[:n], centers)[0]].astype(np.min_scalar_type(len(names)))
            by_label = np.argsort(label, kind="stable")
            found, first = np.unique(label[by_label], return_index=True)
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, n), pa.int32()), vectors.take(pa.array(by_label)))
            start = pc.binary_join_element_wise(pa.array(names[found]).cast(pa.string()), "", "\t")
            text = pc.binary_join_element_wise(start, pc.binary_join(lists, pc.binary_join_element_wise("\n", start, "")), "")
            at = by_label[first]
            columns = [pa.array(np.full(len(found), number), pa.int32()), pa.array(names[found], pa.int32())]
            columns += [pa.array(shard[at], pa.int64()), pa.array(line_no[at], pa.int64()), text]
            yield pa.RecordBatch.from_arrays(columns, names=["model", "cluster_id", "shard", "line_no", "value"])


def labelled_lines_each(points: DataFrame, models: list[Model], dim: int, last_shards: list[int | None]) -> DataFrame:
    """Lines ``id<TAB>x1,…,xd`` of all points against every model: ``model`` (its place in the list), ``cluster_id, shard, line_no, value``.

    A row's ``value`` holds one or more lines with breaks between them, all of
    one cluster; ``shard`` and ``line_no`` are those of the first.  A model only
    gets points whose ``shard`` is not above its own.
    """
    shared = points.sparkSession.sparkContext.broadcast(model_arrays(models, dim, last_shards))
    vectors = F.col("features").cast("array<double>")
    needed = points.select(vectors.alias("features"), F.col("shard").cast("long"), F.col("line_no").cast("long"), vector_text(vectors).alias("text"))
    return needed.mapInArrow(partial(_join_lines, models=shared, dim=dim), TEXTS)


def cluster_places(
    points: DataFrame, models: list[Model], dim: int, last_shards: list[int | None], lines_at_once: int = LINES_AT_ONCE
) -> tuple[DataFrame, int]:
    """Where the lines of each cluster belong when tasks write about ``lines_at_once`` each, ascending by model and cluster.

    Returns ``model, cluster_id, first, room``, a cluster's lines going to the
    tasks from ``first`` to ``first + room``, and the number of tasks.  Sizes
    are estimated from some of the points; they decide how evenly the tasks are
    loaded, not which lines are written.
    """
    share = min(1.0, COUNTED_POINTS / max(points.count(), 1))
    counted = points.sample(share, seed=0) if share < 1 else points
    totals = cluster_totals(counted, models, dim, shard_col="shard", last_shards=last_shards).collect()
    sizes = {(r["model"], r["cluster_id"]): r["num_points"] / share for r in totals}
    places, first = [], 0.0
    for number, model in enumerate(models):
        for cluster in sorted({*model.ids, -1}):
            room = sizes.get((number, cluster), 0) / lines_at_once
            places.append((number, cluster, first, room))
            first += room
    return points.sparkSession.createDataFrame(places, "model int, cluster_id int, first double, room double"), int(first) + 1


def in_cluster_order(lines: DataFrame, places: DataFrame, tasks: int) -> DataFrame:
    """``labelled_lines_each`` ascending by model and cluster over all partitions; large clusters span several."""
    part = F.pmod(F.xxhash64("shard", "line_no"), F.lit(1 << 20)) / F.lit(1 << 20)  # from 0 to below 1
    placed = lines.join(F.broadcast(places), ["model", "cluster_id"])  # one row per centroid
    dealt = placed.repartitionById(tasks, (F.col("first") + F.col("room") * part).cast("int"))
    return dealt.sortWithinPartitions("model", "cluster_id", "shard", "line_no").select(*lines.columns)
