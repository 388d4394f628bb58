"""Jobs over delivered point versions (``points``) and partial summaries.

Point versions are reduced to the current table with a keyed ``max_by``
aggregate; partial summaries are deduplicated by ``(batch_id, cluster_id)``
with a grouping aggregate.  Both reductions aggregate map-side first, so a
skewed account or run only adds partial rows, never a giant group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.vectors import add_vectors, divide_vector, is_fixed_clean, scale_vector, squared_distance
from centroidal.operators.aggregate import cluster_means, merge_means, sum_summaries
from centroidal.plans.workspace import exists, list_dirs, new_dir, table
from centroidal.sources.point_lines import POINT_DIM
from centroidal.sources.point_versions import VERSION_COLUMNS, VERSION_SCHEMA, current_points, first_and_last

BUCKETS = 64
PARTIAL_COLUMNS = ["batch_id", "run", "iteration", "cluster_id", "num_points", "center", "emitted_at"]


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_points(table(spark, tables_dir, "points"))


def _versions(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The highest version number begun, and the folders of all finished versions in order."""
    numbers = sorted(int(d[1:]) for d in list_dirs(spark, path) if d.startswith("v") and d[1:].isdigit())
    folders = [f"{path}/v{n:05d}" for n in numbers]
    return max(numbers, default=0), [f for f in folders if exists(spark, f"{f}/current/_SUCCESS")]


def _current_folders(spark: SparkSession, version: str | None) -> dict[int, str]:
    """Where each bucket's rows are in a version; empty buckets are missing."""
    if version is None:
        return {}
    return {r["bucket"]: r["folder"] for r in spark.read.parquet(f"{version}/current").collect()}  # one row per bucket


def _read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(VERSION_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], VERSION_SCHEMA)


def upsert_points_table(spark: SparkSession, deliveries: DataFrame, path: str, buckets: int = BUCKETS) -> str:
    """Merge ``deliveries`` into the current table at ``path``; returns the new version's folder.

    The table is split into ``buckets`` by the hash of ``point_id``; a bucket
    should fit a task.  A version ``v00001, v00002, …`` holds the buckets that its
    deliveries touch, merged with their latest rows, and a list of the folders
    that now make up the table.  All other buckets stay where they are.  The list
    is written last, so readers never see half a version, one that a crash left
    unfinished is passed over, and a rerun with the same deliveries changes
    nothing.  The number of buckets is fixed by the first version.
    """
    begun, finished = _versions(spark, path)
    folders = _current_folders(spark, finished[-1] if finished else None)
    if finished:
        buckets = spark.read.parquet(f"{finished[-1]}/buckets").first()["n"]
    new = f"{path}/v{begun + 1:05d}"
    deliveries.select(*VERSION_COLUMNS).write.mode("errorifexists").parquet(f"{new}/deliveries")  # read twice below
    delivered = spark.read.schema(VERSION_SCHEMA).parquet(f"{new}/deliveries")
    bucket = F.pmod(F.xxhash64("point_id"), F.lit(buckets)).cast("int")
    touched = {r["bucket"] for r in delivered.select(bucket.alias("bucket")).distinct().collect()}
    existing = _read_folders(spark, [folders[b] for b in sorted(touched) if b in folders])
    merged = current_points(delivered, existing).withColumn("bucket", bucket)
    merged.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{new}/data")
    folders |= {b: f"{new}/data/bucket={b}" for b in touched}
    spark.createDataFrame([(buckets,)], "n int").coalesce(1).write.parquet(f"{new}/buckets")
    spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{new}/current")
    return new


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    _, finished = _versions(spark, path)
    if not finished:
        raise FileNotFoundError(f"no finished table version under {path}")
    return _read_folders(spark, list(_current_folders(spark, finished[-1]).values()))


def upsert_points(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The current points table: per point_id the highest revision, account normalised."""
    out = output_dir or new_dir(spark, "current-points")
    upsert_points_table(spark, table(spark, tables_dir, "points"), out)
    return latest_version(spark, out)


CURRENT_POINTS_SQL = """
current_points AS (
  SELECT point_id, revision, upper(trim(account)) AS account, observed_at, loaded_at, features
  FROM points
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY revision DESC) = 1
),
usable_points AS (
  SELECT * FROM current_points
  WHERE features IS NOT NULL AND len(features) = 6 AND len(list_filter(features, lambda x: x IS NULL)) = 0
)"""

UPSERT_POINTS_SQL = f"WITH {CURRENT_POINTS_SQL}\nSELECT * FROM current_points"


def centroid_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature profile per account: count and element-wise mean of its current points."""
    pts = current(spark, tables_dir).where(is_fixed_clean(F.col("features"), POINT_DIM))
    return cluster_means(pts, ["account"], "features", POINT_DIM)


CENTROID_UPDATE_SQL = f"""WITH {CURRENT_POINTS_SQL}
SELECT account, count(*)::BIGINT AS num_points,
       [sum(features[1]) / count(*), sum(features[2]) / count(*), sum(features[3]) / count(*),
        sum(features[4]) / count(*), sum(features[5]) / count(*), sum(features[6]) / count(*)] AS center
FROM usable_points GROUP BY account"""


def dimension_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions whose vector is NULL, not six long, or holds a NULL element."""
    f = F.col("features")
    v = table(spark, tables_dir, "points").select("point_id", "revision", "features")
    nulls = F.size(F.filter(f, lambda x: x.isNull()))
    bad = f.isNull() | (F.size(f) != POINT_DIM) | (nulls > 0)
    # copies of a version are equal, so the few bad rows are picked before they are deduplicated
    return v.where(bad).dropDuplicates(["point_id", "revision"]).select(
        "point_id",
        "revision",
        F.when(f.isNotNull(), F.size(f)).cast("int").alias("length"),
        F.when(f.isNotNull(), nulls).cast("int").alias("null_elements"),
    )


DIMENSION_MISMATCHES_SQL = """
SELECT DISTINCT point_id, revision,
       CAST(len(features) AS INTEGER) AS length,
       CAST(len(list_filter(features, lambda x: x IS NULL)) AS INTEGER) AS null_elements
FROM points
WHERE features IS NULL OR len(features) <> 6 OR len(list_filter(features, lambda x: x IS NULL)) > 0"""


def corrected_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_and_last(table(spark, tables_dir, "points"), ["features"])


def vector_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise sum of each corrected point's first and latest vectors."""
    p = corrected_pairs(spark, tables_dir)
    return p.select("point_id", add_vectors(F.col("old_features"), F.col("new_features")).alias("sum_vec"))


_PAIRS_SQL = """
pairs AS (
  SELECT point_id, first(features ORDER BY revision) AS a, first(features ORDER BY revision DESC) AS b
  FROM points GROUP BY point_id HAVING min(revision) <> max(revision)
)"""

VECTOR_ADD_SQL = f"""WITH {_PAIRS_SQL}
SELECT point_id,
       CASE WHEN len(a) = len(b) AND len(list_filter(a, lambda x: x IS NULL)) = 0
                 AND len(list_filter(b, lambda x: x IS NULL)) = 0
            THEN list_transform(list_zip(a, b), lambda p: p[1] + p[2]) END AS sum_vec
FROM pairs"""


def squared_distance_moved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared distance each correction moved its point (first vs latest revision)."""
    p = corrected_pairs(spark, tables_dir)
    return p.select("point_id", squared_distance(F.col("old_features"), F.col("new_features")).alias("dist_sq"))


SQUARED_DISTANCE_SQL = f"""WITH {_PAIRS_SQL}
SELECT point_id,
       CASE WHEN len(a) = len(b) AND len(list_filter(a, lambda x: x IS NULL)) = 0
                 AND len(list_filter(b, lambda x: x IS NULL)) = 0
            THEN list_reduce(list_transform(list_zip(a, b), lambda p: (p[1] - p[2]) * (p[1] - p[2])), lambda s, x: s + x, 0.0)
       END AS dist_sq
FROM pairs"""


def distinct_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ``(batch_id, cluster_id)``; redeliveries are identical copies."""
    p = table(spark, tables_dir, "partial_summaries")
    other = [c for c in PARTIAL_COLUMNS if c not in ("batch_id", "cluster_id")]
    return p.groupBy("batch_id", "cluster_id").agg(*[F.first(c).alias(c) for c in other]).select(*PARTIAL_COLUMNS)


_PARTIALS_SQL = """
partials AS (SELECT DISTINCT ON (batch_id, cluster_id) * FROM partial_summaries ORDER BY batch_id, cluster_id)"""


def vector_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partial mean times its count: the partial sum vector."""
    p = distinct_partials(spark, tables_dir)
    return p.select("batch_id", "cluster_id", "num_points", scale_vector(F.col("center"), F.col("num_points")).alias("sum_vec"))


VECTOR_SCALE_SQL = f"""WITH {_PARTIALS_SQL}
SELECT batch_id, cluster_id, num_points, list_transform(center, lambda x: x * CAST(num_points AS DOUBLE)) AS sum_vec
FROM partials"""


def vector_divide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial sums divided back by their count, IEEE results for a zero count."""
    p = distinct_partials(spark, tables_dir)
    s = scale_vector(F.col("center"), F.col("num_points"))
    return p.select("batch_id", "cluster_id", divide_vector(s, F.col("num_points")).alias("mean_vec"))


VECTOR_DIVIDE_SQL = f"""WITH {_PARTIALS_SQL}
SELECT batch_id, cluster_id,
       list_transform(list_transform(center, lambda x: x * CAST(num_points AS DOUBLE)),
                      lambda s: CASE WHEN num_points = 0 THEN s * 'Infinity'::DOUBLE ELSE s / CAST(num_points AS DOUBLE) END) AS mean_vec
FROM partials"""


def centroid_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial means merged per (run, iteration, cluster), weighted by count."""
    return merge_means(distinct_partials(spark, tables_dir), ["run", "iteration", "cluster_id"])


_MERGE_ELEMENTS_SQL = """
elements AS (
  SELECT run, iteration, cluster_id, pos, sum(v) AS s
  FROM (SELECT run, iteration, cluster_id, num_points, generate_subscripts(center, 1) AS pos, unnest(center) AS v FROM live)
  GROUP BY ALL
),
vectors AS (
  SELECT run, iteration, cluster_id, list(s ORDER BY pos) AS sums FROM elements GROUP BY ALL
)"""

MERGED_PARTIALS_SQL = f"""{_PARTIALS_SQL},
live AS (
  SELECT run, iteration, cluster_id, num_points, list_transform(center, lambda x: x * CAST(num_points AS DOUBLE)) AS center
  FROM partials WHERE num_points <> 0
),
groups AS (
  SELECT run, iteration, cluster_id, CAST(sum(num_points) AS BIGINT) AS num_points,
         min(len(center)) AS lo, max(len(center)) AS hi
  FROM live GROUP BY ALL
),{_MERGE_ELEMENTS_SQL},
merged AS (
  SELECT g.run, g.iteration, g.cluster_id, g.num_points,
         CASE WHEN g.hi = 0 THEN []::DOUBLE[]
              WHEN g.lo = g.hi THEN list_transform(v.sums, lambda x: x / CAST(g.num_points AS DOUBLE)) END AS center
  FROM groups g LEFT JOIN vectors v USING (run, iteration, cluster_id)
)"""

CENTROID_MERGE_SQL = f"WITH {MERGED_PARTIALS_SQL}\nSELECT run, iteration, cluster_id, num_points, center FROM merged"


def cluster_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial summaries added per (run, iteration, cluster) without weighting."""
    return sum_summaries(distinct_partials(spark, tables_dir), ["run", "iteration", "cluster_id"])


CLUSTER_SUM_SQL = f"""WITH {_PARTIALS_SQL},
live AS (SELECT run, iteration, cluster_id, num_points, center FROM partials),
groups AS (
  SELECT run, iteration, cluster_id, CAST(sum(num_points) AS BIGINT) AS num_points,
         min(len(center)) FILTER (WHERE len(center) > 0) AS lo, max(len(center)) FILTER (WHERE len(center) > 0) AS hi
  FROM live GROUP BY ALL
),{_MERGE_ELEMENTS_SQL}
SELECT g.run, g.iteration, g.cluster_id, g.num_points,
       CASE WHEN g.lo IS NULL THEN []::DOUBLE[] WHEN g.lo = g.hi THEN v.sums END AS center
FROM groups g LEFT JOIN vectors v USING (run, iteration, cluster_id)"""


def redelivered_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches with a (batch_id, cluster_id) on several rows, and whether the copies differ."""
    p = table(spark, tables_dir, "partial_summaries")
    whole = F.struct(*PARTIAL_COLUMNS)
    per_key = p.groupBy("batch_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_distinct(whole).alias("_variants"),
        F.first("run").alias("run"),
    )
    repeated = per_key.groupBy("batch_id").agg(
        F.first("run").alias("run"),
        F.max("_copies").alias("copies"),
        F.max(F.col("_variants") > 1).alias("conflict"),
    )
    return repeated.where(F.col("copies") > 1).select("batch_id", "run", "copies", "conflict")


REDELIVERED_BATCHES_SQL = """
WITH per_key AS (
  SELECT batch_id, cluster_id, any_value(run) AS run, count(*) AS copies,
         count(DISTINCT (run, iteration, num_points, center, emitted_at)) AS variants
  FROM partial_summaries GROUP BY batch_id, cluster_id
)
SELECT batch_id, any_value(run) AS run, CAST(max(copies) AS BIGINT) AS copies, bool_or(variants > 1) AS conflict
FROM per_key GROUP BY batch_id HAVING max(copies) > 1"""
