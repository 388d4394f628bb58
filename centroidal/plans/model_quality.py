"""Jobs that judge and compare models: how many clusters to train, how well they separate, how far runs differ."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.numbers import DOUBLE_MAX
from centroidal.operators import seeding
from centroidal.operators.aggregate import cluster_means
from centroidal.operators.assign import assign_each, clean_vectors
from centroidal.operators.model import MAX_MODEL_VALUES, Model, collect_model
from centroidal.plans import lloyd
from centroidal.plans.end_to_end import saved_table_points
from centroidal.plans.labelling import PREDICTED_SQL, predicted
from centroidal.plans.saved_models import saved_history
from centroidal.plans.training import ROUNDS
from centroidal.plans.workspace import new_dir
from centroidal.sources.models import SAVED_HISTORY_SQL
from centroidal.sources.point_lines import POINT_DIM


def compare_sizes(
    points: DataFrame, sizes: list[int], seeds: list[int], rounds: int, dim: int, order_by: str, features: str = "features"
) -> dict[tuple[int, int], lloyd.Training]:
    """Train a model for every number of clusters and every seed, all of them in one scan per round.

    Seeds follow the replacement rule over ``order_by``.  Sizes above the number
    of points are left out.  The last model's cost is measured, too.
    """
    pairs = [(k, seed) for k in sizes for seed in seeds]
    starts = seeding.replacement_each(points, pairs, order_by=order_by, features=features)
    runs = [lloyd.RunSpec(pair, start, 0, rounds) for pair, start in zip(pairs, starts) if start]
    return lloyd.train_many(points, runs, dim, features, shard_col=None, final_cost=True) if runs else {}


def choose_k(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clusters and cost for every k from 2 to 16 and three seeds; each k's cheapest model is saved, partitioned by k."""
    trained = compare_sizes(saved_table_points(spark, tables_dir), list(range(2, 17)), [1, 2, 3], ROUNDS, POINT_DIM, "point_id")
    rows = [(k, seed, t.final.k, float(t.costs[t.last_iteration].cost or 0)) for (k, seed), t in trained.items()]
    best = {k: trained[k, seed].final for _, k, seed in sorted(((cost, k, seed) for k, seed, _, cost in rows), reverse=True)}
    models = [(k, c.cluster_id, c.num_points, list(c.center)) for k, model in best.items() for c in model.centroids]
    saved = spark.createDataFrame(models, "k int, cluster_id int, num_points bigint, center array<double>")
    saved.write.partitionBy("k").parquet(output_dir or new_dir(spark, "best-models"))
    return spark.createDataFrame(rows, "k int, seed int, n_clusters int, cost double")


def _squared_distances(x: np.ndarray, center: np.ndarray) -> np.ndarray:
    return ((x - center) ** 2).sum(axis=1)


def silhouettes(labelled: DataFrame, dim: int, cluster_col: str = "cluster_id", features: str = "features") -> DataFrame:
    """``cluster_id, num_points, silhouette``: how much closer points are to their own cluster than to the next.

    The mean squared distance between a point and a cluster's points is its
    squared distance to their mean plus their own mean squared distance to it.
    So three scans with k means do for all pairs of points, and nothing cancels
    out far from the origin.  Points need ``dim`` numbers.  A point alone in its
    cluster has silhouette 0; the only cluster there is has NULL.
    """
    spark = labelled.sparkSession
    own = labelled.select(F.col(cluster_col).alias("cluster_id"), F.col(features).cast("array<double>").alias("features"))
    model = collect_model(cluster_means(own, ["cluster_id"], "features", dim))
    if not model.k:
        return spark.createDataFrame([], "cluster_id int, num_points bigint, silhouette double")
    ids = np.array(model.ids)
    means = np.array([c.center for c in model.centroids]).reshape(-1, dim)
    sizes = np.array([c.num_points for c in model.centroids])
    shared = spark.sparkContext.broadcast((ids, means))

    @F.arrow_udf("double")
    def to_own_mean(vectors: pa.Array, cluster: pa.Array) -> pa.Array:
        ids, means = shared.value
        x = clean_vectors(vectors, dim)[1]
        return pa.array(_squared_distances(x, means[np.searchsorted(ids, cluster.to_numpy())]))

    spreads = own.groupBy("cluster_id").agg(F.avg(to_own_mean("features", "cluster_id")).alias("spread")).collect()
    spread = np.array([r["spread"] for r in sorted(spreads, key=lambda r: r["cluster_id"])])

    @F.arrow_udf("double")
    def silhouette(vectors: pa.Array, cluster: pa.Array) -> pa.Array:
        ids, means = shared.value
        x, at = clean_vectors(vectors, dim)[1], np.searchsorted(ids, cluster.to_numpy())
        distances = np.stack([_squared_distances(x, m) + s for m, s in zip(means, spread)], axis=1)
        rows, n = np.arange(len(x)), sizes[at]
        a = distances[rows, at] * n / np.maximum(n - 1, 1)
        distances[rows, at] = np.inf
        b = distances.min(axis=1)
        most = np.maximum(a, b)
        return pa.array(np.where((n == 1) | (most == 0), 0.0, (b - a) / np.where(most == 0, 1.0, most)))

    value = silhouette("features", "cluster_id") if model.k > 1 else F.lit(None).cast("double")
    return own.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("num_points"), F.avg(value).alias("silhouette"))


def cluster_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of every cluster of model M over its current points."""
    path = new_dir(spark, "labelled-points")
    predicted(spark, tables_dir).where("cluster_id <> -1").select("cluster_id", "features").write.parquet(path)
    return silhouettes(spark.read.parquet(path), POINT_DIM)


_PAIR_SQL = " + ".join(f"(a.features[{i}] - b.features[{i}]) * (a.features[{i}] - b.features[{i}])" for i in range(1, 7))

CLUSTER_SILHOUETTE_SQL = f"""{PREDICTED_SQL},
members AS (SELECT point_id, cluster_id, features FROM predicted WHERE cluster_id <> -1),
sizes AS (SELECT cluster_id, count(*) AS n FROM members GROUP BY cluster_id),
sums AS (
  SELECT a.point_id, a.cluster_id AS own, b.cluster_id AS other, sum({_PAIR_SQL}) AS total, count(*) AS n
  FROM members a, members b GROUP BY ALL
),
sides AS (
  SELECT point_id, own, sum(total / greatest(n - 1, 1)) FILTER (WHERE own = other) AS a, min(total / n) FILTER (WHERE own <> other) AS b
  FROM sums GROUP BY point_id, own
)
SELECT own AS cluster_id, count(*)::BIGINT AS num_points,
       avg(CASE WHEN b IS NULL THEN NULL WHEN s.n = 1 OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM sides JOIN sizes s ON s.cluster_id = own GROUP BY own"""


def model_drift(models: DataFrame) -> DataFrame:
    """Match the centroids of every two runs: ``folder, cluster_id, other_folder, other_cluster_id, dist_sq``.

    ``models`` has one model per run (``folder, cluster_id, num_points, center``).
    All centroids are points that look for their nearest among those of every
    other run, a block of runs at a time.  Only centres of equal length count.
    """
    spark = models.sparkSession
    sizes = models.where(F.size("center") > 0).groupBy(F.size("center").alias("dim")).agg(F.count(F.lit(1)).alias("n")).collect()
    result = spark.createDataFrame([], "folder string, cluster_id int, other_folder string, other_cluster_id int, dist_sq double")
    for dim, n in sorted(map(tuple, sizes)):
        blocks = n * dim // (MAX_MODEL_VALUES // 10) + 1
        own = models.where(F.size("center") == dim)
        for block in range(blocks):
            by_run = {}
            for r in own.where(F.pmod(F.xxhash64("folder"), F.lit(blocks)) == block).collect():  # about a tenth of the largest model
                by_run.setdefault(r["folder"], []).append(r)
            if not by_run:
                continue
            names = spark.createDataFrame(list(enumerate(by_run)), "model int, other_folder string")
            points = own.select("folder", F.col("cluster_id").alias("own_id"), "center")
            found = assign_each(points, [Model.of(rows) for rows in by_run.values()], dim, features="center")
            matched = found.where("dist_sq IS NOT NULL").join(F.broadcast(names), "model").where("folder <> other_folder")
            result = result.union(
                matched.select("folder", F.col("own_id").alias("cluster_id"), "other_folder", F.col("cluster_id").alias("other_cluster_id"), "dist_sq")
            )
    return result


def model_drift_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two runs, each last centroid's counterpart in the other run and the squared distance to it."""
    history = saved_history(spark, tables_dir).withColumn("folder", F.concat("run_dir", F.lit("/")))
    last = history.groupBy("folder").agg(F.max("iteration").alias("iteration"))
    path = new_dir(spark, "last-models")
    history.join(last, ["folder", "iteration"]).select("folder", "cluster_id", "num_points", "center").write.parquet(path)
    return model_drift(spark.read.parquet(path))


MODEL_DRIFT_BETWEEN_RUNS_SQL = f"""WITH {SAVED_HISTORY_SQL},
last AS (SELECT run_dir, max(iteration) AS iteration FROM saved_history GROUP BY run_dir),
last_models AS (SELECT h.run_dir || '/' AS folder, h.cluster_id, h.center FROM saved_history h JOIN last USING (run_dir, iteration)),
pairs AS (
  SELECT a.folder, a.cluster_id, b.folder AS other_folder, b.cluster_id AS other_cluster_id,
         list_sum(list_transform(list_zip(a.center, b.center), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS dist_sq
  FROM last_models a JOIN last_models b ON a.folder <> b.folder AND len(a.center) = len(b.center)
)
SELECT * FROM pairs WHERE NOT isnan(dist_sq) AND dist_sq < {DOUBLE_MAX!r}
QUALIFY row_number() OVER (PARTITION BY folder, cluster_id, other_folder ORDER BY dist_sq, other_cluster_id) = 1"""
