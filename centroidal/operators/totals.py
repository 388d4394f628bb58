"""What one training round needs of the points: totals per model and cluster.

One scan serves any number of models.  Points are first packed in blocks, each a
matrix in one binary value, which training keeps for all its rounds: they take
no more room than their numbers, and a round doesn't convert them row by row.
Tasks label blocks with NumPy and keep, for every cluster, the number of points,
their sum and their squared distances.  A task hands on one row per cluster that
received points, so neither points nor labels are shuffled, and neither a cluster
that holds most points nor a large model makes the plan any larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.operators.assign import NO_LIMIT, clean_vectors, nearest_positions
from centroidal.operators.model import Model, model_arrays

BLOCKS = "vectors binary, shards array<long>, ends array<long>"
TOTALS = "model int, cluster_id int, num_points long, unassigned long, cost double, sums array<double>"


def _rows(model: list[int], cluster: list[int], counts: list, sums: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.arange(len(model) + 1, dtype=np.int32) * sums.shape[1])
    n, unassigned, cost = zip(*counts) if counts else ((), (), ())
    columns = [pa.array(model, pa.int32()), pa.array(cluster, pa.int32()), pa.array(n, pa.int64()), pa.array(unassigned, pa.int64())]
    columns += [pa.array(cost, pa.float64()), pa.ListArray.from_arrays(offsets, pa.array(sums.ravel()))]
    return pa.RecordBatch.from_arrays(columns, names=["model", "cluster_id", "num_points", "unassigned", "cost", "sums"])


def _pack(batches, dim: int) -> Iterator[pa.RecordBatch]:
    """One block per batch: its vectors ascending by shard, element by element, and where each shard ends."""
    for batch in batches:
        ok, x = clean_vectors(batch.column(0), dim)
        if not len(x):
            continue
        shard = batch.column(1).fill_null(NO_LIMIT).to_numpy()[ok]
        x = x[np.argsort(shard, kind="stable")]
        shards, counts = np.unique(shard, return_counts=True)
        columns = [pa.array([x.T.tobytes()], pa.binary()), *(pa.array([a], pa.list_(pa.int64())) for a in (shards, counts.cumsum()))]
        yield pa.RecordBatch.from_arrays(columns, names=["vectors", "shards", "ends"])


def pack_points(points: DataFrame, dim: int, features: str = "features", shard_col: str | None = None) -> DataFrame:
    """Blocks of the points that have ``dim`` numbers, for ``block_totals``."""
    shard = F.col(shard_col).cast("long") if shard_col else F.lit(0).cast("long")
    return points.select(F.col(features).cast("array<double>"), shard.alias("shard")).mapInArrow(partial(_pack, dim=dim), BLOCKS)


def _blocks(batches, dim: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for vectors, shards, ends in zip(*batch.columns):
            x = np.frombuffer(vectors.as_buffer(), dtype=np.float64).reshape(dim, -1).T
            yield x, shards.values.to_numpy(), np.append(0, ends.values.to_numpy())


def _label_and_add(batches, models, dim: int) -> Iterator[pa.RecordBatch]:
    """Totals of this task's points; the last line of each model is for points without a usable centroid."""
    models = models.value
    sums = [np.zeros((len(ids) + 1, dim)) for ids, _, _ in models]
    counts = [np.zeros((len(ids) + 1, 2)) for ids, _, _ in models]
    for x, shards, ends in _blocks(batches, dim):
        for (_, centers, last_shard), total, count in zip(models, sums, counts):
            own = x if last_shard is None else x[: ends[np.searchsorted(shards, last_shard, side="right")]]
            if not len(own):
                continue
            position, distance = nearest_positions(own, centers)
            position[position < 0] = len(centers)
            distance[position == len(centers)] = 0
            count[:, 0] += np.bincount(position, minlength=len(count))
            count[:, 1] += np.bincount(position, distance, len(count))
            with np.errstate(invalid="ignore", over="ignore"):  # infinities cancel out to NaN
                for i in range(dim):
                    total[:, i] += np.bincount(position, own[:, i], len(total))
    for number, ((ids, _, _), total, count) in enumerate(zip(models, sums, counts)):
        used = np.flatnonzero(count[:, 0])
        names = [*ids.tolist(), -1]
        found = [(int(count[i, 0]), int(count[i, 0]) if i == len(ids) else 0, count[i, 1]) for i in used]
        yield _rows([number] * len(used), [names[i] for i in used], found, total[used])


def _add_up(batches, dim: int) -> Iterator[pa.RecordBatch]:
    """One row per model and cluster from the rows of all tasks, which arrive together."""
    counts, sums = {}, {}
    for batch in batches:
        model, cluster, *numbers = (c.to_pylist() for c in batch.columns[:-1])
        for key, row, own in zip(zip(model, cluster), zip(*numbers), batch.column(5).flatten().to_numpy().reshape(-1, dim)):
            counts[key] = [a + b for a, b in zip(counts[key], row)] if key in counts else list(row)
            with np.errstate(invalid="ignore", over="ignore"):
                sums[key] = sums[key] + own if key in sums else own
    keys = list(counts)
    yield _rows([k[0] for k in keys], [k[1] for k in keys], [counts[k] for k in keys], np.array([sums[k] for k in keys]).reshape(-1, dim))


def cluster_totals(
    points: DataFrame,
    models: list[Model],
    dim: int,
    features: str = "features",
    shard_col: str | None = None,
    last_shards: list[int | None] | None = None,
) -> DataFrame:
    """Label all points against every model: ``model`` (its place in the list), ``cluster_id, num_points,
    unassigned, cost, sums``, one row per cluster that receives points.

    Cluster −1 holds the points without a usable centroid, ``unassigned`` of
    them, and those of a centroid with that id.  ``cost`` adds up the squared
    distances.  Points that don't have ``dim`` numbers are left out.  With
    ``last_shards`` a model only gets points whose ``shard_col`` is not above its
    own.
    """
    return block_totals(pack_points(points, dim, features, shard_col), models, dim, last_shards)


def block_totals(blocks: DataFrame, models: list[Model], dim: int, last_shards: list[int | None] | None = None) -> DataFrame:
    """``cluster_totals`` of points that ``pack_points`` has packed."""
    shared = blocks.sparkSession.sparkContext.broadcast(model_arrays(models, dim, last_shards))
    parts = blocks.mapInArrow(partial(_label_and_add, models=shared, dim=dim), TOTALS)
    return parts.repartition("model", "cluster_id").mapInArrow(partial(_add_up, dim=dim), TOTALS)


def chosen_centroids(points: DataFrame, models: list[Model], dim: int, features: str = "features") -> DataFrame:
    """Which centroids of each model some point chooses: ``model, cluster_id``."""
    return cluster_totals(points, models, dim, features).where("num_points > unassigned").select("model", "cluster_id")
