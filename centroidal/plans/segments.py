"""Segments of accounts: clusters of average profiles with all features on an equal footing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.numbers import DOUBLE_MAX
from centroidal.functions.vectors import fixed_squared_distance
from centroidal.operators import seeding
from centroidal.operators.aggregate import cluster_means
from centroidal.operators.assign import assign
from centroidal.plans import lloyd
from centroidal.plans.end_to_end import table_points
from centroidal.plans.point_versions import CURRENT_POINTS_SQL
from centroidal.plans.training import K, ROUNDS, SEED, lloyd_sql, replacement_sql
from centroidal.plans.workspace import new_dir
from centroidal.sources.point_lines import POINT_DIM


def standardised(profiles: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """Every feature minus its mean, divided by its population standard deviation; 0 where all rows agree.

    Means and deviations come from one scan whose partial results merge, so
    large values far from 0 lose no precision.
    """
    x = [F.get(features, i) for i in range(dim)]
    measures = [f(v).alias(f"{name}{i}") for i, v in enumerate(x) for name, f in (("mean", F.avg), ("dev", F.stddev_pop), ("low", F.min), ("high", F.max))]
    m = profiles.agg(*measures).first()
    scaled = [
        F.lit(0.0) if m[f"low{i}"] == m[f"high{i}"] or not m[f"dev{i}"] else (v - F.lit(m[f"mean{i}"])) / F.lit(m[f"dev{i}"])
        for i, v in enumerate(x)
    ]
    return profiles.withColumn(features, F.array(*scaled))


def segment(points: DataFrame, dim: int, k: int = K, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """``account, num_points, cluster_id``: accounts clustered by the mean of their points (``account, features``).

    Points without an account, and those too far out to be squared, don't
    count.  There must be k accounts at least.
    """
    spark = points.sparkSession
    size = fixed_squared_distance([F.get("features", i) for i in range(dim)], [0.0] * dim)
    tame = points.where(F.col("account").isNotNull() & (size < DOUBLE_MAX))
    path = new_dir(spark, "profiles")
    cluster_means(tame, ["account"], "features", dim).withColumnRenamed("center", "features").write.parquet(path)
    profiles = standardised(spark.read.parquet(path), dim)
    seeds, _ = seeding.replacement(profiles, k, seed=seed, order_by="account")
    model = lloyd.train(profiles, seeds, rounds).final
    return assign(profiles, model, dist_col=None).select("account", "num_points", "cluster_id")


def segment_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten segments of accounts by the average of their current points."""
    return segment(table_points(spark, tables_dir), POINT_DIM)


_SIZE_SQL = " + ".join(f"features[{i}] * features[{i}]" for i in range(1, 7))
_MEANS_SQL = ", ".join(f"sum(features[{i}]) / count(*)" for i in range(1, 7))
_SCALED_SQL = ", ".join(
    f"CASE WHEN min(p[{i}]) OVER () = max(p[{i}]) OVER () THEN 0 ELSE (p[{i}] - avg(p[{i}]) OVER ()) / stddev_pop(p[{i}]) OVER () END"
    for i in range(1, 7)
)

SEGMENT_ACCOUNTS_SQL = f"""WITH {CURRENT_POINTS_SQL},
tame AS (SELECT account, features FROM usable_points WHERE account IS NOT NULL AND NOT isnan({_SIZE_SQL}) AND {_SIZE_SQL} < {DOUBLE_MAX!r}),
means AS (SELECT account, count(*) AS num_points, [{_MEANS_SQL}] AS p FROM tame GROUP BY account),
profiles AS (SELECT account, num_points, [{_SCALED_SQL}]::DOUBLE[] AS features FROM means),
{replacement_sql('profiles', 'account')},
{lloyd_sql('profiles', 'account', 'seeds', ROUNDS, extra_label=True)}
SELECT p.account, p.num_points::BIGINT AS num_points, l.cluster_id FROM profiles p JOIN labels_6 l USING (account)"""
