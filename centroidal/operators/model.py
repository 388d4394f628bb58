"""The k-means model: a short, ordered list of centroids.

A model is small by construction (k rows of d numbers); every task that
labels points holds it in memory.  It is collected to the
Spark driver after each round and pushed back into the next plan as literals or
a broadcast, so the points never move.  ``collect_model`` refuses a model that
is larger than ``MAX_MODEL_VALUES`` numbers rather than pulling an unbounded
table to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on k·d for a model collected to the driver (8 bytes each).
MAX_MODEL_VALUES = 50_000_000

CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("num_points", T.LongType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), True), True),
    ]
)


@dataclass(frozen=True)
class Centroid:
    cluster_id: int
    num_points: int
    center: tuple[float, ...]


@dataclass(frozen=True)
class Model:
    """Centroids in ascending id order; ids are labels, never array positions."""

    centroids: tuple[Centroid, ...]

    @staticmethod
    def of(rows) -> "Model":
        cs = []
        for r in rows:
            if isinstance(r, Centroid):
                cs.append(r)
                continue
            get = r.__getitem__
            center = get("center")
            cs.append(
                Centroid(
                    int(get("cluster_id")),
                    int(get("num_points") or 0),
                    tuple(float("nan") if x is None else float(x) for x in (center or [])),
                )
            )
        cs.sort(key=lambda c: c.cluster_id)
        ids = [c.cluster_id for c in cs]
        if len(set(ids)) != len(ids):
            raise ValueError(f"model has repeated cluster ids: {ids}")
        return Model(tuple(cs))

    @property
    def k(self) -> int:
        return len(self.centroids)

    @property
    def ids(self) -> list[int]:
        return [c.cluster_id for c in self.centroids]

    @property
    def dim(self) -> int | None:
        dims = {len(c.center) for c in self.centroids}
        if not dims:
            return None
        if len(dims) > 1:
            raise ValueError(f"model mixes centre lengths {sorted(dims)}")
        return dims.pop()

    @property
    def total_points(self) -> int:
        return sum(c.num_points for c in self.centroids)

    def to_df(self, spark: SparkSession, **extra) -> DataFrame:
        rows = [(c.cluster_id, c.num_points, list(c.center)) for c in self.centroids]
        df = spark.createDataFrame(rows, CENTROID_SCHEMA)
        for name, value in extra.items():
            df = df.withColumn(name, F.lit(value))
        return df

    def close_to(self, other: "Model", rel: float = 1e-9) -> bool:
        if self.ids != other.ids:
            return False
        for a, b in zip(self.centroids, other.centroids):
            if a.num_points != b.num_points or len(a.center) != len(b.center):
                return False
            for x, y in zip(a.center, b.center):
                if math.isnan(x) and math.isnan(y):
                    continue
                if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                    return False
        return True


def model_arrays(models: list[Model], dim: int, last_shards: list[int | None] | None = None) -> list[tuple]:
    """``(ids, centers, last shard)`` of every model, to broadcast."""
    values = sum(m.k for m in models) * dim
    if values > MAX_MODEL_VALUES:
        raise ValueError(f"{values} centroid values exceed the broadcast limit of {MAX_MODEL_VALUES}")
    centers = [np.array([c.center for c in m.centroids], dtype=np.float64).reshape(m.k, dim) for m in models]
    return [(np.array(m.ids, dtype=np.int64), c, last) for m, c, last in zip(models, centers, last_shards or [None] * len(models))]


MAX_CENTROIDS = 1_000_000


def collect_model(df: DataFrame, max_values: int = MAX_MODEL_VALUES, checked: bool = False) -> Model:
    """Collect a ``cluster_id, num_points, center`` table as a model, with a size check.

    The size is measured first, so an oversized table is refused before any of
    it reaches the driver.  ``checked=True`` skips that pass for inputs already
    known to be one saved model (bounded by its file), reading at most
    ``MAX_CENTROIDS`` + 1 rows and failing if there are more.
    """
    sized = df.select("cluster_id", "num_points", "center")
    if checked:
        rows = sized.limit(MAX_CENTROIDS + 1).collect()
        if len(rows) > MAX_CENTROIDS:
            raise ValueError(f"model has more than {MAX_CENTROIDS} centroids")
        return Model.of(rows)
    probe = sized.select(F.count(F.lit(1)).alias("k"), F.max(F.size("center")).alias("d")).first()
    k, d = int(probe["k"] or 0), int(probe["d"] or 0)
    if k * max(d, 1) > max_values:
        raise ValueError(f"model of {k} centroids x {d} values exceeds {max_values} values")
    return Model.of(sized.collect())
