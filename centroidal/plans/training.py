"""Training jobs over the point-lines table.

Points are the valid six-number lines of ``point_lines``; repeated lines are
points of their own.  Seeds come from file 1 (``Instance1.txt``) in line order,
either its first k points or the replacement rule made reproducible with a
seed.  Every job here runs the same Lloyd rounds (``centroidal.plans.lloyd``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.operators import seeding
from centroidal.operators.assign import assign
from centroidal.operators.model import CENTROID_SCHEMA, Model
from centroidal.plans import lloyd
from centroidal.plans.workspace import new_dir, table
from centroidal.sources.point_lines import LINE_CLASSES_SQL, POINT_DIM, shard_name, valid_points

K = 10
ROUNDS = 5
SEED = 42

SEED_SCHEMA = T.StructType(list(CENTROID_SCHEMA.fields) + [T.StructField("line_no", T.LongType(), False)])


def line_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid points of every file: ``file_name, line_no, features``."""
    return valid_points(table(spark, tables_dir, "point_lines"), POINT_DIM)


def first_file(points: DataFrame) -> DataFrame:
    return points.where(F.col("file_name") == shard_name(1))


def seeds_df(spark: SparkSession, model: Model, keys: list) -> DataFrame:
    rows = [(c.cluster_id, c.num_points, list(c.center), int(key)) for c, key in zip(model.centroids, keys)]
    return spark.createDataFrame(rows, SEED_SCHEMA)


def first_k_seeds(points: DataFrame, k: int = K):
    return seeding.first_k(first_file(points), k, order_by="line_no")


def replacement_seeds(points: DataFrame, k: int = K, seed: int | None = SEED):
    return seeding.replacement(first_file(points), k, seed=seed, order_by="line_no")


def seed_first_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten valid points of file 1 as centroids 0…9 with count 0."""
    model, keys = first_k_seeds(line_points(spark, tables_dir))
    return seeds_df(spark, model, keys)


def seed_replacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten seeds of file 1 by the replacement rule with seed 42."""
    model, keys = replacement_seeds(line_points(spark, tables_dir))
    return seeds_df(spark, model, keys)


def kmeans_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round over the first-k seeds: per receiving id, count and mean."""
    points = line_points(spark, tables_dir)
    seeds, _ = first_k_seeds(points)
    result = lloyd.train(points, seeds, 1)
    return result.models[1].to_df(spark)


def fit_first_k(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS, final_cost: bool = False) -> lloyd.Training:
    points = line_points(spark, tables_dir)
    seeds, _ = first_k_seeds(points)
    return lloyd.train(points, seeds, rounds, final_cost=final_cost)


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model 5 of k=10 training from the first-k seeds."""
    return fit_first_k(spark, tables_dir).final.to_df(spark)


def kmeans_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Models 0…5 of the first-k training, written as a table partitioned by iteration."""
    result = fit_first_k(spark, tables_dir)
    out = output_dir or new_dir(spark, "kmeans-history")
    result.history_df(spark).write.mode("errorifexists").partitionBy("iteration").parquet(out)
    return spark.read.parquet(out).select("iteration", "cluster_id", "num_points", "center")


def cost_per_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster cost and unassignable count of all points against models 0…5."""
    return costs_df(spark, fit_first_k(spark, tables_dir, final_cost=True))


def costs_df(spark: SparkSession, result: lloyd.Training) -> DataFrame:
    rows = [(c.iteration, c.cost, c.n_unassigned) for _, c in sorted(result.costs.items())]
    return spark.createDataFrame(rows, "iteration int, cost double, n_unassigned bigint")


def count_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts of model 5 beside the label counts of all points against it."""
    points = line_points(spark, tables_dir)
    seeds, _ = first_k_seeds(points)
    final = lloyd.train(points, seeds, ROUNDS).final
    labels = assign(points, final, dist_col=None).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("labelled_count"))
    stored = final.to_df(spark).select("cluster_id", F.col("num_points").alias("stored_count"))
    return stored.join(labels, "cluster_id", "full").select(
        "cluster_id", "stored_count", F.coalesce("labelled_count", F.lit(0)).cast("bigint").alias("labelled_count")
    )


# DuckDB SQL stating the results of the training jobs.  Each round is a pair of CTEs:
# the nearest usable centroid per point (ties to the lower id), then the count
# and element-wise mean per receiving id (−1 for points with no usable centroid).
_MAX = "1.7976931348623157e308"


def lloyd_sql(points: str, key: str, seeds: str, rounds: int, extra_label: bool = False) -> str:
    """CTEs ``model_0 … model_<rounds>`` (and ``labels_<t>``) over ``points(key…, features)``."""
    keys = [k.strip() for k in key.split(",")]
    pk = ", ".join(f"p.{k}" for k in keys)
    dist = " + ".join(f"(p.features[{i}] - m.center[{i}]) * (p.features[{i}] - m.center[{i}])" for i in range(1, 7))
    mean = ", ".join(f"sum(features[{i}]) / count(*)" for i in range(1, 7))
    parts = [f"model_0 AS (SELECT cluster_id, CAST(0 AS BIGINT) AS num_points, center FROM {seeds})"]
    last = rounds + 1 if extra_label else rounds
    for t in range(1, last + 1):
        parts.append(
            f"""best_{t} AS (
  SELECT {pk}, m.cluster_id, {dist} AS dist_sq FROM {points} p, model_{t - 1} m
  WHERE NOT isnan({dist}) AND {dist} < {_MAX}
  QUALIFY row_number() OVER (PARTITION BY {pk} ORDER BY dist_sq, m.cluster_id) = 1
),
labels_{t} AS (
  SELECT {pk}, p.features, coalesce(b.cluster_id, -1) AS cluster_id, b.dist_sq
  FROM {points} p LEFT JOIN best_{t} b USING ({key})
)"""
        )
        if t <= rounds:
            parts.append(
                f"model_{t} AS (SELECT cluster_id, count(*)::BIGINT AS num_points, [{mean}] AS center "
                f"FROM labels_{t} GROUP BY cluster_id)"
            )
    return ",\n".join(parts)


def first_k_sql(points: str, order_key: str, k: int = K) -> str:
    return f"""seeds AS (
  SELECT CAST(row_number() OVER (ORDER BY {order_key}) - 1 AS INTEGER) AS cluster_id, features AS center, {order_key} AS seed_key
  FROM {points} ORDER BY {order_key} LIMIT {k}
)"""


def replacement_sql(points: str, order_key: str, k: int = K, seed: int = SEED) -> str:
    return f"""first_seeds AS (
  SELECT CAST(row_number() OVER (ORDER BY {order_key}) - 1 AS INTEGER) AS cluster_id, features AS center, {order_key} AS seed_key
  FROM {points} ORDER BY {order_key} LIMIT {k}
),
later AS (
  SELECT {order_key} AS seed_key, features,
         ('0x' || substr(md5('{seed}:' || {order_key}::VARCHAR), 1, 15))::BIGINT % {k * (k + 1)} AS h
  FROM {points} WHERE {order_key} > (SELECT max(seed_key) FROM first_seeds)
),
replaced AS (
  SELECT CAST(h AS INTEGER) AS cluster_id, arg_max(features, seed_key) AS center, max(seed_key) AS seed_key
  FROM later WHERE h < {k} GROUP BY h
),
seeds AS (
  SELECT f.cluster_id, coalesce(r.center, f.center) AS center, coalesce(r.seed_key, f.seed_key) AS seed_key
  FROM first_seeds f LEFT JOIN replaced r USING (cluster_id)
)"""


def _file1_sql() -> str:
    return "file1 AS (SELECT line_no, features FROM valid_lines WHERE file_name = 'Instance1.txt')"


def _history_select(rounds: int) -> str:
    return "\nUNION ALL ".join(
        f"SELECT {t} AS iteration, cluster_id, num_points, center FROM model_{t}" for t in range(rounds + 1)
    )


SEED_FIRST_K_SQL = f"""WITH {LINE_CLASSES_SQL}, {_file1_sql()}, {first_k_sql('file1', 'line_no')}
SELECT cluster_id, CAST(0 AS BIGINT) AS num_points, center, seed_key AS line_no FROM seeds"""

SEED_REPLACEMENT_SQL = f"""WITH {LINE_CLASSES_SQL}, {_file1_sql()}, {replacement_sql('file1', 'line_no')}
SELECT cluster_id, CAST(0 AS BIGINT) AS num_points, center, seed_key AS line_no FROM seeds"""

_FIRST_K_TRAINING = f"""WITH {LINE_CLASSES_SQL}, {_file1_sql()}, {first_k_sql('file1', 'line_no')},
{lloyd_sql('valid_lines', 'file_name, line_no', 'seeds', ROUNDS, extra_label=True)}"""

KMEANS_STEP_SQL = _FIRST_K_TRAINING + "\nSELECT cluster_id, num_points, center FROM model_1"

KMEANS_FIT_SQL = _FIRST_K_TRAINING + "\nSELECT cluster_id, num_points, center FROM model_5"

KMEANS_HISTORY_SQL = _FIRST_K_TRAINING + "\n" + _history_select(ROUNDS)

COSTS_SELECT = "\nUNION ALL ".join(
    f"SELECT {t} AS iteration, sum(dist_sq) AS cost, count(*) FILTER (WHERE dist_sq IS NULL)::BIGINT AS n_unassigned "
    f"FROM labels_{t + 1}"
    for t in range(ROUNDS + 1)
)

COST_PER_ROUND_SQL = _FIRST_K_TRAINING + "\n" + COSTS_SELECT

COUNT_LAG_REPORT_SQL = (
    _FIRST_K_TRAINING
    + """
SELECT coalesce(m.cluster_id, l.cluster_id) AS cluster_id, m.num_points AS stored_count,
       coalesce(l.n, 0)::BIGINT AS labelled_count
FROM model_5 m FULL JOIN (SELECT cluster_id, count(*) AS n FROM labels_6 GROUP BY cluster_id) l USING (cluster_id)"""
)

_REPLACEMENT_TRAINING = f"""WITH {LINE_CLASSES_SQL}, {_file1_sql()}, {replacement_sql('file1', 'line_no')},
{lloyd_sql('valid_lines', 'file_name, line_no', 'seeds', ROUNDS, extra_label=True)}"""

KMEANS_TRAIN_SQL = _REPLACEMENT_TRAINING + "\n" + _history_select(ROUNDS)

KMEANS_RUN_SQL = _REPLACEMENT_TRAINING + "\nSELECT file_name, line_no, features, cluster_id FROM labels_6"
