"""Lloyd's k-means: exactly T rounds of assign-then-average.

Model t is one round over model t−1: every point takes its nearest usable
centroid of model t−1 (ties to the lower id, −1 when none is usable), and model
t keeps, per id that received points (−1 included), their count and
element-wise mean.  Ids are never renumbered, a centroid that gets no point
vanishes for good, and there is no convergence test.  So the counts stored in
model t describe the labels against model t−1.

Each round is one Spark job: the model is broadcast, every task labels its
cached blocks of points and adds them up per cluster, and only the k new centroids come
back to the driver.  The plan is the same for every round and for a model of any
size.  The same job also measures the cost of model t−1 (sum of least squared
distances, and how many points had no usable centroid).  Many runs can share the
scans: they advance together, one job per round for all of them.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.vectors import is_clean
from centroidal.operators.model import Centroid, Model
from centroidal.operators.totals import block_totals, pack_points

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("num_points", T.LongType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), True), True),
    ]
)


@dataclass
class Cost:
    """Points against one model: Σ least squared distance and unassignable count."""

    iteration: int
    cost: float | None
    n_unassigned: int
    n_points: int


@dataclass
class Training:
    models: dict[int, Model]
    costs: dict[int, Cost] = field(default_factory=dict)

    @property
    def last_iteration(self) -> int:
        return max(self.models)

    @property
    def final(self) -> Model:
        return self.models[self.last_iteration]

    def history_rows(self):
        for t in sorted(self.models):
            for c in self.models[t].centroids:
                yield (t, c.cluster_id, c.num_points, list(c.center))

    def history_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.history_rows()), HISTORY_SCHEMA)


def spread(df: DataFrame) -> DataFrame:
    """Repartition once when the input has fewer partitions than the cluster has cores.

    Large inputs arrive in many splits and keep them; a table stored in a few
    big row groups would otherwise run every round on a handful of tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def one_round(blocks: DataFrame, models: list[Model], dim: int, last_shards: list[int | None] | None = None) -> list[tuple[Model, Cost]]:
    """For each model: the next one, and the cost of the packed points against this one."""
    totals = block_totals(blocks, models, dim, last_shards).collect()
    found = []
    for number in range(len(models)):
        rows = [r for r in totals if r["model"] == number]
        centroids = [Centroid(r["cluster_id"], r["num_points"], tuple(s / r["num_points"] for s in r["sums"])) for r in rows]
        assigned = [r["cost"] for r in rows if r["num_points"] > r["unassigned"]]
        cost = Cost(-1, sum(assigned) if assigned else None, sum(r["unassigned"] for r in rows), sum(r["num_points"] for r in rows))
        found.append((Model.of(centroids), cost))
    return found


@dataclass
class RunSpec:
    """One training run for ``train_many``: continue ``model`` (round ``start``) up to ``end``.

    Only points whose ``shard`` is at most ``max_shard`` belong to the run.
    """

    name: str | int | tuple
    model: Model
    start: int
    end: int
    max_shard: int | None = None


def _check_strictly(model: Model, following: Model, cost: Cost) -> None:
    if cost.n_unassigned:
        raise ValueError(f"{cost.n_unassigned} points have no usable centroid in model {cost.iteration}")
    lost = set(model.ids) - set(following.ids)
    if lost:
        raise ValueError(f"model {cost.iteration} loses centroids {sorted(lost)}")


def train_many(
    points: DataFrame,
    runs: list[RunSpec],
    dim: int,
    features: str = "features",
    shard_col: str | None = "shard",
    strict: bool = False,
    on_model: Callable[[str, int, Model], None] | None = None,
    final_cost: bool = False,
    storage: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> dict[str, Training]:
    """Advance several runs together, one scan of the points per round.

    ``on_model(name, t, model)`` is called for every new model, for example to
    save it.  With ``strict`` an unassignable point or a vanished centroid
    raises, as a job run with assertions enabled would.  ``final_cost`` adds a
    scan that measures the last models.
    """
    needed = points.select(F.col(features).alias("features"), *([F.col(shard_col).alias("shard")] if shard_col else []))
    blocks = pack_points(spread(needed), dim, shard_col="shard" if shard_col else None).persist(storage)
    try:
        results = {r.name: Training(models={r.start: r.model}) for r in runs}
        unfinished = lambda r, done: done.last_iteration < r.end or (final_cost and r.end not in done.costs)
        while active := [r for r in runs if unfinished(r, results[r.name])]:
            models = [results[r.name].final for r in active]
            limits = [r.max_shard for r in active]
            for r, model, (following, cost) in zip(active, models, one_round(blocks, models, dim, limits if shard_col else None)):
                result = results[r.name]
                t = cost.iteration = result.last_iteration
                result.costs[t] = cost
                if t == r.end:
                    continue
                if strict:
                    _check_strictly(model, following, cost)
                result.models[t + 1] = following
                if on_model is not None:
                    on_model(r.name, t + 1, following)
        return results
    finally:
        blocks.unpersist()


def train(
    points: DataFrame,
    seeds: Model,
    iterations: int,
    features: str = "features",
    dim: int | None = None,
    start: int = 0,
    on_model: Callable[[int, Model], None] | None = None,
    **options,
) -> Training:
    """Run rounds ``start+1 … iterations`` from ``seeds`` (model ``start``); ``options`` are those of ``train_many``."""
    if iterations < start:
        raise ValueError(f"round count {iterations} is below the starting model {start}")
    dim = dim if dim is not None else seeds.dim
    if dim is None:
        raise ValueError("seeds are empty")
    told = on_model and (lambda _, t, model: on_model(t, model))
    runs = [RunSpec("run", seeds, start, iterations)]
    return train_many(points, runs, dim, features, shard_col=None, on_model=told, **options)["run"]


def fit(
    points: DataFrame,
    k: int,
    rounds: int,
    init="replacement",
    order_by: str | None = None,
    seed: int | None = 0,
    features: str = "features",
    strict: bool = False,
) -> Training:
    """k-means on any table with an ``array<double>`` column.

    ``init`` is "first" (the first k rows by ``order_by``), "replacement" (the
    replacement rule over ``order_by`` with ``seed``) or a ``Model`` of initial
    centroids.  Seeding from the table needs a unique ``order_by`` column and
    considers only rows whose vector is non-empty with no NULL element.  Rows
    that do not have as many numbers as the seeds are left out with a warning;
    with ``strict`` they raise.
    """
    from centroidal.operators import seeding

    candidates = points.where(is_clean(F.col(features)) & (F.size(features) > 0))
    if isinstance(init, Model):
        seeds = init
    elif order_by is None:
        raise ValueError("order_by names the unique column that orders the rows for seeding")
    elif init == "first":
        seeds, _ = seeding.first_k(candidates, k, order_by=order_by, features=features)
    elif init == "replacement":
        seeds, _ = seeding.replacement(candidates, k, seed=seed, order_by=order_by, features=features)
    else:
        raise ValueError(f"unknown init {init!r}")
    other = points.where(~is_clean(F.col(features), seeds.dim)).count()
    if other and strict:
        raise ValueError(f"{other} vectors do not have {seeds.dim} numbers")
    if other:
        warnings.warn(f"leaving out {other} vectors that do not have {seeds.dim} numbers", stacklevel=2)
    return train(points, seeds, rounds, features=features, strict=strict)


def predict(points: DataFrame, model: Model, features: str = "features") -> DataFrame:
    """``points`` with ``cluster_id`` and ``dist_sq`` of the nearest usable centroid."""
    from centroidal.operators.assign import assign

    return assign(points, model, features=features)
