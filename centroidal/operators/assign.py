"""Nearest-centroid assignment and point-to-centroid distances.

The metric is the squared Euclidean distance Σ(xᵢ−cᵢ)², summed in element
order.  A centroid is usable for a point only when that distance is below the
largest finite double, so NaN, infinities and overflow never win; ties go to
the lowest cluster id; a point with no usable centroid gets id −1 and a NULL
distance.  A point whose vector is NULL, ragged or holds a NULL element is not
assigned at all (NULL id).

Two kernels compute the same labels:

* ``unrolled``: the model is written into the plan as literals, one distance
  expression per centroid and a ``least`` over them.  It stays inside
  whole-stage codegen and never shuffles the points.  Used for models small
  enough for ``is_unrolled``.
* ``arrow``: a function of the vector alone that works with NumPy on Arrow
  batches, the model shipped once per executor as a broadcast.  Used for larger
  models, whose generated code the JVM would only interpret.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.functions.numbers import DOUBLE_MAX
from centroidal.functions.vectors import fixed_squared_distance, is_fixed_clean
from centroidal.operators.model import MAX_MODEL_VALUES, Model

# The JVM never compiles a method above 8000 bytes of bytecode, and interpreted
# code labels points ten times slower.  Unrolled code takes up to 56 bytes for
# each of (k + 2)·(d + 1); this leaves room for other operators in the method.
UNROLL_LIMIT = 128
DISTANCES_AT_ONCE = 1 << 20
TAME = 1e290  # squares up to here can be added without overflow
NO_LIMIT = np.iinfo(np.int64).max
OVERFLOWS = 1e160  # an element this large has no usable distance to a tame point

# Functions of the package run inside Python workers; ship them by value so
# that executors need only pyspark, PyArrow and NumPy, not this package.
cloudpickle.register_pickle_by_value(sys.modules["centroidal"])


def is_unrolled(k: int, dim: int) -> bool:
    """Whether a model of ``k`` centres of ``dim`` numbers is written into the plan."""
    return (k + 2) * (dim + 1) <= UNROLL_LIMIT


def _columns(features: Column, dim: int) -> list[Column]:
    return [F.get(features, i) for i in range(dim)]


def distance_columns(xs: list[Column], model: Model, prefix: str = "_d") -> list[Column]:
    """One squared-distance expression per centroid, named ``<prefix><position>``."""
    return [fixed_squared_distance(xs, c.center).alias(f"{prefix}{j}") for j, c in enumerate(model.centroids)]


def nearest_of(distances: list[Column], model: Model) -> Column:
    """``struct(dist_sq, cluster_id)`` of the least usable distance, ties to the lower id, or NULL.

    A single expression, for plans that evaluate it once per row; ``add_nearest``
    is the faster form for large inputs.
    """
    cands = [
        F.when(d < F.lit(DOUBLE_MAX), F.struct(d.alias("dist_sq"), F.lit(c.cluster_id).alias("cluster_id")))
        for d, c in zip(distances, model.centroids)
    ]
    if not cands:
        return F.lit(None).cast("struct<dist_sq:double,cluster_id:int>")
    return cands[0] if len(cands) == 1 else F.least(*cands)


def add_nearest(df: DataFrame, xs: list[Column], model: Model, id_col: str, dist_col: str, prefix: str = "_d") -> DataFrame:
    """Add the nearest usable centroid's id and squared distance, both NULL when there is none.

    Four projections, each value computed once per row: the elements, with NaN
    for a missing one; the squared distance to every centroid; the least of
    them, which counts only below the largest finite double, so NaN and
    overflow drop out; then the id of the first centroid in ascending id order
    at that distance, so ties go to the lower id.  No distance is NULL on the
    way, so the generated code needs no NULL checks and stays short.
    """
    if model.k == 0:
        return df.select("*", F.lit(None).cast("int").alias(id_col), F.lit(None).cast("double").alias(dist_col))
    elements, names, low = [f"{prefix}x{i}" for i in range(len(xs))], [f"{prefix}{j}" for j in range(model.k)], f"{prefix}min"
    known = df.select("*", *[F.coalesce(x, F.lit(float("nan"))).alias(n) for x, n in zip(xs, elements)])
    with_d = known.select("*", *distance_columns([F.col(n) for n in elements], model, prefix))
    with_min = with_d.withColumn(low, F.col(names[0]) if len(names) == 1 else F.least(*names))
    usable = F.col(low) < F.lit(DOUBLE_MAX)
    pick = None
    for n, c in sorted(zip(names, model.centroids), key=lambda pair: pair[1].cluster_id):
        cond = F.col(n) == F.col(low)
        pick = F.when(cond, F.lit(c.cluster_id)) if pick is None else pick.when(cond, F.lit(c.cluster_id))
    return with_min.select(*df.columns, F.when(usable, pick).alias(id_col), F.when(usable, F.col(low)).alias(dist_col))


def nearest_struct(xs: list[Column], model: Model) -> Column:
    """``nearest_of`` over distance expressions written inline (for single-use plans)."""
    return nearest_of([fixed_squared_distance(xs, c.center) for c in model.centroids], model)


def assign(
    points: DataFrame,
    model: Model,
    features: str = "features",
    cluster_col: str = "cluster_id",
    dist_col: str | None = "dist_sq",
    dim: int | None = None,
    method: str = "auto",
) -> DataFrame:
    """Add the nearest centroid's id (and squared distance) to every point row.

    ``dim`` is the vector length points must have; it defaults to the model's.
    """
    dim = dim if dim is not None else model.dim
    if dim is None:
        raise ValueError("cannot infer the point dimension from an empty model; pass dim")
    if model.k and model.dim != dim:
        raise ValueError(f"model centres have {model.dim} elements, points {dim}")
    if method == "auto":
        method = "unrolled" if is_unrolled(model.k, dim) else "arrow"
    if method == "arrow":
        return _assign_arrow(points, model, features, cluster_col, dist_col, dim)
    if method != "unrolled":
        raise ValueError(f"unknown assignment method {method!r}")
    f = F.col(features)
    known = points.withColumn("_valid", is_fixed_clean(f, dim))
    with_best = add_nearest(known, _columns(f, dim), model, "_id", "_sq")
    fields = [F.when(F.col("_valid"), F.coalesce(F.col("_id"), F.lit(-1))).alias(cluster_col)]
    if dist_col:
        fields.append(F.when(F.col("_valid"), F.col("_sq")).alias(dist_col))
    # A one-row generator publishes the labels: filters on them stay above it
    # instead of being pushed down and recomputing every distance.
    return with_best.select(*[F.col(c) for c in points.columns], F.inline(F.array(F.struct(*fields))))


def clean_vectors(vectors: pa.ListArray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``dim`` numbers and no NULL, and these as rows of a matrix."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ok = vectors.is_valid().to_numpy(zero_copy_only=False) & (lengths == dim)
    values = vectors.flatten()
    if values.null_count:
        ok[np.repeat(np.arange(len(ok)), lengths)[values.is_null().to_numpy(zero_copy_only=False)]] = False
    values = values.to_numpy(zero_copy_only=False)
    return ok, (values if ok.all() else values[np.repeat(ok, lengths)]).reshape(-1, dim)


def _nearest_exactly(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare every distance, each summed in element order; only a strictly smaller one wins."""
    position, least = np.full(len(x), -1), np.full(len(x), np.inf)
    for j, center in enumerate(centers):
        distance = np.zeros(len(x))
        for i, c in enumerate(center):
            diff = x[:, i] - c
            distance += diff * diff
        better = (distance < DOUBLE_MAX) & (distance < least)
        position[better], least[better] = j, distance[better]
    return position, least


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``_nearest_exactly``, with one matrix product to rule out most centroids.

    The product gives distances up to a known rounding error.  A point with a
    single centroid within that error of the least is decided; the few others,
    and numbers so large that squares may overflow, are compared exactly.
    Distances are kept by centroid, so that every step runs along the points.
    """
    far = ~(np.abs(centers).max(axis=1, initial=0.0) < OVERFLOWS)  # NaN, or no usable distance to any tame point
    norms = np.where(far, np.inf, (centers * centers).sum(axis=1))
    if far.all() or norms[~far].max() > TAME:
        return _nearest_exactly(x, centers)
    columns = x.T
    sizes = np.einsum("ij,ij->j", columns, columns)
    # Errors grow with the size of the point and of the centroid compared.  The latter is taken off here, so that one
    # huge centroid leaves no doubt about the others; the nearest one is at most as large as its point and distance allow.
    error = 4 * (x.shape[1] + 8) * np.finfo(float).eps
    rough = (-2 * np.where(far[:, None], 0.0, centers)) @ columns
    rough += (norms * (1 - error))[:, None]
    limit = rough.min(axis=0)
    limit += error * (12 * sizes + 6 * np.abs(limit))
    position, candidates = np.zeros(len(x), dtype=np.intp), np.zeros(len(x), dtype=np.int32)
    for j, distances in enumerate(rough):
        near = distances <= limit
        candidates += near
        position += np.multiply(near, j, dtype=np.intp)
    unsure = (candidates != 1) | ~(sizes < TAME)
    position[unsure] = 0
    least = np.zeros(len(x))
    for column, center in zip(columns, centers.T):
        diff = column - center[position]
        diff *= diff
        least += diff
    if unsure.any():
        position[unsure], least[unsure] = _nearest_exactly(x[unsure], centers)
    return position, least


def nearest_positions(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the first of the nearest usable ``centers`` (−1 for none) and the squared distance.

    With centres in ascending id order, ties go to the lower id.
    """
    if not len(centers):
        return np.full(len(x), -1), np.full(len(x), np.inf)
    rows = max(1, DISTANCES_AT_ONCE // len(centers))
    with np.errstate(over="ignore", invalid="ignore"):
        parts = [_nearest(x[at : at + rows], centers) for at in range(0, max(len(x), 1), rows)]
    return np.concatenate([p for p, _ in parts]), np.concatenate([d for _, d in parts])


def _assign_arrow(points, model, features, cluster_col, dist_col, dim) -> DataFrame:
    if model.k * dim > MAX_MODEL_VALUES:
        raise ValueError(f"model of {model.k} x {dim} values exceeds the broadcast limit of {MAX_MODEL_VALUES}")
    centers = np.array([c.center for c in model.centroids], dtype=np.float64).reshape(model.k, dim)
    shared = points.sparkSession.sparkContext.broadcast((np.array([*model.ids, -1], dtype=np.int32), centers))

    @F.arrow_udf("cluster_id int, dist_sq double")
    def nearest(vectors: pa.Array) -> pa.Array:
        ids, centers = shared.value
        ok, x = clean_vectors(vectors, dim)
        position, distance = nearest_positions(x, centers)
        labels, distances = np.zeros(len(ok), dtype=np.int32), np.full(len(ok), np.inf)
        labels[ok], distances[ok] = ids[position], distance  # position −1 is the id −1 at the end
        columns = [pa.array(labels, mask=~ok), pa.array(distances, mask=np.isinf(distances))]
        return pa.StructArray.from_arrays(columns, names=["cluster_id", "dist_sq"])

    # only the vector goes to Python; all other columns stay as they are
    found = points.withColumn("_nearest", nearest(F.col(features).cast("array<double>")))
    labels = [F.col("_nearest.cluster_id").alias(cluster_col)]
    if dist_col:
        labels.append(F.col("_nearest.dist_sq").alias(dist_col))
    return found.select(*points.columns, *labels)


def assign_each(
    points: DataFrame,
    models: list[Model],
    dim: int,
    features: str = "features",
    shard_col: str | None = None,
    last_shards: list[int | None] | None = None,
) -> DataFrame:
    """``points`` against every model at once: a row each, with ``model`` (its place in the list), ``cluster_id, dist_sq``.

    Points without a usable centroid get the id −1 and no distance; those that
    don't have ``dim`` numbers have no row.  With ``last_shards`` a model only
    gets points whose ``shard_col`` is not above its own.
    """
    values = sum(m.k for m in models) * dim
    if values > MAX_MODEL_VALUES:
        raise ValueError(f"{values} centroid values exceed the broadcast limit of {MAX_MODEL_VALUES}")
    limits = np.array([NO_LIMIT if last is None else last for last in last_shards or [None] * len(models)], dtype=np.int64)
    arrays = [(np.array([*m.ids, -1]), np.array([c.center for c in m.centroids], dtype=np.float64).reshape(m.k, dim)) for m in models]
    shared = points.sparkSession.sparkContext.broadcast(arrays)

    @F.arrow_udf("array<struct<model:int,cluster_id:int,dist_sq:double>>")
    def nearest(vectors: pa.Array, shards: pa.Array) -> pa.Array:
        ok, x = clean_vectors(vectors, dim)
        has = np.zeros((len(ok), len(limits)), dtype=bool)
        has[ok] = shards.to_numpy(zero_copy_only=False)[ok, None] <= limits
        labels, distances = np.zeros(has.shape, dtype=np.int32), np.full(has.shape, np.inf)
        for number, (ids, centers) in enumerate(shared.value):
            own = has[:, number]
            position, distances[own, number] = nearest_positions(x[own[ok]], centers)
            labels[own, number] = ids[position]
        number = np.broadcast_to(np.arange(len(limits), dtype=np.int32), has.shape)[has]
        found = distances[has]
        fields = [pa.array(number), pa.array(labels[has]), pa.array(found, mask=np.isinf(found))]
        rows = pa.StructArray.from_arrays(fields, names=["model", "cluster_id", "dist_sq"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, has.sum(axis=1).cumsum()).astype(np.int32)), rows)

    shard = F.col(shard_col).cast("long") if shard_col else F.lit(0).cast("long")
    return points.select(*points.columns, F.inline(nearest(F.col(features).cast("array<double>"), shard)))


def centroid_distances(
    points: DataFrame,
    model: Model,
    features: str = "features",
    dim: int | None = None,
) -> DataFrame:
    """One row per (point, centroid) with ``cluster_id`` and ``dist_sq``.

    The model's k centroids are a literal array exploded next to each point, so
    the pairs are generated inside the scan's stage; nothing is joined or shuffled.
    """
    dim = dim if dim is not None else model.dim
    xs = _columns(F.col(features), dim)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c.cluster_id).alias("cluster_id"),
                fixed_squared_distance(xs, c.center).alias("dist_sq"),
            )
            for c in model.centroids
        ]
    )
    return points.select("*", F.inline(pairs))
