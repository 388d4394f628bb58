"""Labelling jobs: points against one saved model.

The model is "model M of run R": R is the run with the most saved lines among
runs whose centres all have six numbers (ties to the lower name), M its highest
saved round.  The model is read from the saved lines (ids from the field after
the tab), collected with a size check and written into each plan as literals,
so labelling is a map-only pass over the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.functions.vectors import is_fixed_clean
from centroidal.operators.assign import assign, centroid_distances
from centroidal.operators.model import Model, collect_model
from centroidal.operators.ordering import number_rows
from centroidal.operators.totals import chosen_centroids
from centroidal.plans.point_versions import CURRENT_POINTS_SQL, current
from centroidal.plans.workspace import new_dir, table
from centroidal.sources.models import SAVED_HISTORY_SQL, history_from_lines
from centroidal.sources.point_lines import (
    LINE_CLASSES_SQL,
    POINT_DIM,
    file_number,
    read_labels_text,
    valid_points,
    write_labels_text,
)
from centroidal.sources.point_versions import first_and_last


def pick_run(history: DataFrame, dim: int = POINT_DIM):
    """``(run_dir, run, last_iteration)`` of the run with the most lines among ``dim``-number runs."""
    per_run = history.groupBy("run_dir", "run").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.size("center")).alias("lo"),
        F.max(F.size("center")).alias("hi"),
        F.max("iteration").alias("last"),
    )
    best = per_run.where((F.col("lo") == dim) & (F.col("hi") == dim)).orderBy(F.col("n").desc(), "run", "run_dir").first()
    if best is None:
        raise ValueError(f"no saved run has {dim}-number centres")
    return best["run_dir"], best["run"], int(best["last"])


def saved_model(spark: SparkSession, tables_dir: str) -> tuple[str, int, Model]:
    """(run, iteration, model) of model M of run R."""
    h = history_from_lines(table(spark, tables_dir, "centroid_lines")).persist()
    try:
        run_dir, run, last = pick_run(h)
        model = collect_model(h.where((F.col("run_dir") == run_dir) & (F.col("iteration") == last)), checked=True)
    finally:
        h.unpersist()
    return run, last, model


# DuckDB SQL stating the same result: CTE ``model`` holding the lines of model M of run R.
MODEL_SQL = f"""{SAVED_HISTORY_SQL},
run_sizes AS (
  SELECT run_dir, run, count(*) AS n, min(len(center)) AS lo, max(len(center)) AS hi, max(iteration) AS last
  FROM saved_history GROUP BY run_dir, run
),
chosen AS (SELECT run_dir, last FROM run_sizes WHERE lo = 6 AND hi = 6 ORDER BY n DESC, run, run_dir LIMIT 1),
model AS (
  SELECT h.cluster_id, h.num_points, h.center FROM saved_history h JOIN chosen c ON h.run_dir = c.run_dir AND h.iteration = c.last
)"""

_DIST_SQL = " + ".join(f"(p.features[{i}] - m.center[{i}]) * (p.features[{i}] - m.center[{i}])" for i in range(1, 7))


def nearest_sql(points_cte: str, key: str, suffix: str = "") -> str:
    """CTE ``labels<suffix>``: for each row of ``points_cte`` (key columns ``key``) cluster_id and dist_sq."""
    keys = ", ".join("p." + k for k in key.split(", "))
    return f"""
pairs{suffix} AS (
  SELECT {keys}, m.cluster_id, {_DIST_SQL} AS dist_sq
  FROM {points_cte} p, model m
),
best{suffix} AS (
  SELECT {key}, cluster_id, dist_sq FROM pairs{suffix}
  WHERE NOT isnan(dist_sq) AND dist_sq < 1.7976931348623157e308
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY dist_sq, cluster_id) = 1
),
labels{suffix} AS (
  SELECT {keys}, coalesce(b.cluster_id, -1) AS cluster_id, b.dist_sq
  FROM {points_cte} p LEFT JOIN best{suffix} b USING ({key})
)"""


LABELLED_LINES_SQL = f"WITH {LINE_CLASSES_SQL}, {MODEL_SQL}, {nearest_sql('valid_lines', 'file_name, line_no')}"


def labelled_lines(spark: SparkSession, tables_dir: str, with_features: bool = False) -> DataFrame:
    """Valid point lines with ``cluster_id`` and ``dist_sq`` against model M of run R."""
    _, _, model = saved_model(spark, tables_dir)
    pts = valid_points(table(spark, tables_dir, "point_lines"), POINT_DIM)
    return assign(pts, model, dim=POINT_DIM)


def nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid point line with its nearest centroid of model M and the squared distance."""
    return labelled_lines(spark, tables_dir).select("file_name", "line_no", "cluster_id", "dist_sq")


NEAREST_CENTROID_SQL = LABELLED_LINES_SQL + "\nSELECT file_name, line_no, cluster_id, dist_sq FROM labels"


NUMBERS_AT_ONCE = 2_000_000  # that one task sorts and writes as text
MOST_CLUSTERS = 100_000  # counted while labels are saved


def publish_labels(labelled: DataFrame, table_path: str, text_path: str) -> DataFrame:
    """Save labelled point lines as a table and, from there, as text ascending by id; returns the table.

    Lines are parsed and labelled once, for the table.  The clusters are counted
    on the way, so the table is read once for the text.
    """
    spark = labelled.sparkSession
    seen = Observation()
    # exact as long as there are fewer clusters than it may return
    clusters = F.expr(f"approx_top_k(cluster_id, {MOST_CLUSTERS}, {2 * MOST_CLUSTERS})").alias("clusters")
    rows = labelled.select("file_name", "line_no", "features", "cluster_id")
    rows.observe(seen, clusters, F.sum(F.size("features")).alias("numbers")).write.parquet(table_path)
    published = spark.read.parquet(table_path)
    found = seen.get["clusters"]
    sizes = {r["item"]: r["count"] for r in found if r["item"] is not None} if len(found) < MOST_CLUSTERS else None
    tasks = 1 + (seen.get["numbers"] or 0) // NUMBERS_AT_ONCE
    write_labels_text(published, text_path, then_by=[file_number("file_name"), "line_no"], sizes=sizes, tasks=tasks)
    return published


def kmeans_label(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Label every valid point line against model M and write ``id<TAB>x…`` text ascending by id."""
    labels = publish_labels(labelled_lines(spark, tables_dir), new_dir(spark, "label-table"), output_dir or new_dir(spark, "labels"))
    return labels.select("file_name", "line_no", "cluster_id")


KMEANS_LABEL_SQL = LABELLED_LINES_SQL + "\nSELECT file_name, line_no, cluster_id FROM labels"


def sink_assignments(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the labelled points as text sorted by cluster id; returns the written lines."""
    out = output_dir or new_dir(spark, "assignments")
    publish_labels(labelled_lines(spark, tables_dir), new_dir(spark, "label-table"), out)
    return read_labels_text(spark, out)


SINK_ASSIGNMENTS_SQL = (
    LABELLED_LINES_SQL
    + """
SELECT l.cluster_id, l.cluster_id::VARCHAR || chr(9) || array_to_string(list_transform(v.features, lambda x: x::VARCHAR), ',') AS line
FROM labels l JOIN valid_lines v USING (file_name, line_no)"""
)


def order_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled points numbered 1…n by cluster id, then file number, then line."""
    labelled = labelled_lines(spark, tables_dir).select(
        "cluster_id", "file_name", "line_no", file_number("file_name").alias("_file_no")
    )
    numbered = number_rows(labelled, ["cluster_id", "_file_no", "line_no"], "position")
    return numbered.select("position", "cluster_id", "file_name", "line_no")


ORDER_BY_CLUSTER_SQL = (
    LABELLED_LINES_SQL
    + """
SELECT row_number() OVER (ORDER BY cluster_id, CAST(regexp_extract(file_name, '([0-9]+)', 1) AS INTEGER), line_no) AS position,
       cluster_id, file_name, line_no
FROM labels"""
)


def clustering_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster of model M: members, total and largest squared distance."""
    lab = labelled_lines(spark, tables_dir)
    return lab.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("num_points"),
        F.sum("dist_sq").alias("sum_dist_sq"),
        F.max("dist_sq").alias("max_dist_sq"),
    )


CLUSTERING_COST_SQL = (
    LABELLED_LINES_SQL
    + """
SELECT cluster_id, count(*)::BIGINT AS num_points, sum(dist_sq) AS sum_dist_sq, max(dist_sq) AS max_dist_sq
FROM labels GROUP BY cluster_id"""
)


def cluster_outliers(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` points farthest from their centroid in each cluster of model M.

    ``row_number() <= top`` is planned as a partial window-group limit before the
    shuffle, so each task forwards at most ``top`` rows per cluster.
    """
    lab = labelled_lines(spark, tables_dir).where(F.col("cluster_id") != -1)
    lab = lab.withColumn("_file_no", file_number("file_name"))
    w = Window.partitionBy("cluster_id").orderBy(F.col("dist_sq").desc(), F.col("_file_no"), F.col("line_no"))
    ranked = lab.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("cluster_id", F.col("rank").cast("int").alias("rank"), "file_name", "line_no", "dist_sq")


CLUSTER_OUTLIERS_SQL = (
    LABELLED_LINES_SQL
    + """
SELECT * FROM (
  SELECT cluster_id,
         CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY dist_sq DESC,
              CAST(regexp_extract(file_name, '([0-9]+)', 1) AS INTEGER), line_no) AS INTEGER) AS rank,
         file_name, line_no, dist_sq
  FROM labels WHERE cluster_id <> -1
) WHERE rank <= 10"""
)


def approx_cluster_distance_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per cluster of model M: exact size and approximate median and 99th percentile of dist_sq.

    ``percentile_approx`` keeps a mergeable quantile sketch per cluster (rank
    error at most 1/accuracy of the cluster size), never the cluster's values.
    """
    lab = labelled_lines(spark, tables_dir).where(F.col("cluster_id") != -1)
    g = lab.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("num_points"),
        F.percentile_approx("dist_sq", [0.5, 0.99], accuracy).alias("_q"),
    )
    return g.select("cluster_id", "num_points", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def approx_cluster_sizes(
    spark: SparkSession, tables_dir: str, error: float = 0.007, share: float = 0.01, seed: int | None = None
) -> DataFrame:
    """Estimated points per cluster of model M from a random sample of lines.

    Only sampled lines are parsed and labelled, and each counts 1/rate.  The rate
    is the lowest that gives clusters holding at least ``share`` of the n lines
    a relative standard error of ``error``: 1 / (1 + error² · share · n).
    """
    _, _, model = saved_model(spark, tables_dir)
    lines = table(spark, tables_dir, "point_lines")
    rate = 1 / (1 + error**2 * share * lines.count())
    lab = assign(valid_points(lines.sample(fraction=rate, seed=seed), POINT_DIM), model, dim=POINT_DIM, dist_col=None)
    return lab.groupBy("cluster_id").agg((F.count(F.lit(1)) / F.lit(rate)).alias("est_points"))


def approx_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cost against model M and the number of points it covers.

    One far point may hold nearly all of the cost and can't be told from others
    without its distance, so all distances are added up, in one scan.
    """
    covered = labelled_lines(spark, tables_dir).where(F.col("cluster_id") != -1)
    return covered.agg(F.sum("dist_sq").alias("est_cost"), F.count(F.lit(1)).alias("n_points"))


APPROX_COST_SQL = LABELLED_LINES_SQL + "\nSELECT sum(dist_sq) AS est_cost, count(*)::BIGINT AS n_points FROM labels WHERE cluster_id <> -1"


def predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current points with ``cluster_id`` against model M (NULL for unusable vectors)."""
    _, _, model = saved_model(spark, tables_dir)
    return assign(current(spark, tables_dir), model, dim=POINT_DIM)


def kmeans_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current point with its account and nearest centroid of model M."""
    return predicted(spark, tables_dir).select("point_id", "account", "cluster_id")


PREDICTED_SQL = f"""WITH {CURRENT_POINTS_SQL}, {MODEL_SQL}, {nearest_sql('usable_points', 'point_id')},
predicted AS (
  SELECT c.*, CASE WHEN u.point_id IS NOT NULL THEN l.cluster_id END AS cluster_id, l.dist_sq
  FROM current_points c LEFT JOIN usable_points u USING (point_id) LEFT JOIN labels l USING (point_id)
)"""

KMEANS_PREDICT_SQL = PREDICTED_SQL + "\nSELECT point_id, account, cluster_id FROM predicted"


def point_centroid_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable current point against every centroid of model M."""
    _, _, model = saved_model(spark, tables_dir)
    pts = current(spark, tables_dir).where(is_fixed_clean(F.col("features"), POINT_DIM)).select("point_id", "features")
    return centroid_distances(pts, model, dim=POINT_DIM).select("point_id", "cluster_id", "dist_sq")


POINT_CENTROID_DISTANCES_SQL = f"""WITH {CURRENT_POINTS_SQL}, {MODEL_SQL}
SELECT p.point_id, m.cluster_id, {_DIST_SQL} AS dist_sq FROM usable_points p, model m"""


def unassignable_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable current points with no usable distance to any centroid of model M."""
    p = predicted(spark, tables_dir)
    return p.where((F.col("cluster_id") == -1) & F.col("dist_sq").isNull()).select("point_id", "features")


UNASSIGNABLE_POINTS_SQL = PREDICTED_SQL + "\nSELECT point_id, features FROM predicted WHERE cluster_id = -1 AND dist_sq IS NULL"


def cluster_mix_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each account's labelled current points spread over the clusters of model M."""
    p = predicted(spark, tables_dir).where(F.col("cluster_id").isNotNull())
    g = p.groupBy("account", "cluster_id").agg(F.count(F.lit(1)).alias("num_points"))
    w = Window.partitionBy("account")
    return g.select("account", "cluster_id", "num_points", (F.col("num_points") / F.sum("num_points").over(w)).alias("share"))


CLUSTER_MIX_PER_ACCOUNT_SQL = (
    PREDICTED_SQL
    + """
SELECT account, cluster_id, count(*)::BIGINT AS num_points,
       count(*) / sum(count(*)) OVER (PARTITION BY account) AS share
FROM predicted WHERE cluster_id IS NOT NULL GROUP BY account, cluster_id"""
)


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_cluster_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of observation and cluster of model M: labelled current points and share."""
    p = predicted(spark, tables_dir).where(F.col("cluster_id").isNotNull())
    g = p.groupBy(utc_day(F.col("observed_at")).alias("day"), "cluster_id").agg(F.count(F.lit(1)).alias("num_points"))
    w = Window.partitionBy("day")
    return g.select("day", "cluster_id", "num_points", (F.col("num_points") / F.sum("num_points").over(w)).alias("share"))


DAILY_CLUSTER_COUNTS_SQL = (
    PREDICTED_SQL
    + """
SELECT day, cluster_id, num_points, num_points / sum(num_points) OVER (PARTITION BY day) AS share
FROM (
  SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, cluster_id, count(*)::BIGINT AS num_points
  FROM predicted WHERE cluster_id IS NOT NULL GROUP BY 1, 2
)"""
)


def reclassified_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected points whose first and latest revisions fall in different clusters of model M."""
    _, _, model = saved_model(spark, tables_dir)
    pairs = first_and_last(table(spark, tables_dir, "points"), ["features"])
    a = assign(pairs, model, features="old_features", cluster_col="old_cluster", dist_col=None, dim=POINT_DIM)
    b = assign(a, model, features="new_features", cluster_col="new_cluster", dist_col=None, dim=POINT_DIM)
    return b.where(~F.col("old_cluster").eqNullSafe(F.col("new_cluster"))).select(
        "point_id", "old_cluster", "new_cluster", "old_revision", "new_revision"
    )


_USABLE = "{v} IS NOT NULL AND len({v}) = 6 AND len(list_filter({v}, lambda x: x IS NULL)) = 0"

RECLASSIFIED_POINTS_SQL = f"""WITH
pairs_rev AS (
  SELECT point_id, min(revision) AS old_revision, max(revision) AS new_revision,
         first(features ORDER BY revision) AS a, first(features ORDER BY revision DESC) AS b
  FROM points GROUP BY point_id HAVING min(revision) <> max(revision)
),
olds AS (SELECT point_id, a AS features FROM pairs_rev WHERE {_USABLE.format(v="a")}),
news AS (SELECT point_id, b AS features FROM pairs_rev WHERE {_USABLE.format(v="b")}),
{MODEL_SQL}, {nearest_sql("olds", "point_id", "_old")}, {nearest_sql("news", "point_id", "_new")}
SELECT p.point_id, o.cluster_id AS old_cluster, n.cluster_id AS new_cluster, p.old_revision, p.new_revision
FROM pairs_rev p LEFT JOIN labels_old o USING (point_id) LEFT JOIN labels_new n USING (point_id)
WHERE o.cluster_id IS DISTINCT FROM n.cluster_id"""


def lost_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids of each run's last model that no usable current point chooses.

    All runs are labelled in one pass, which hands on only their totals.
    """
    h = history_from_lines(table(spark, tables_dir, "centroid_lines"))
    last = h.groupBy("run_dir").agg(F.max("iteration").alias("_last"))
    lastm = h.join(last, "run_dir").where(F.col("iteration") == F.col("_last"))
    dims = lastm.groupBy("run_dir").agg(F.min(F.size("center")).alias("lo"), F.max(F.size("center")).alias("hi"))
    six = lastm.join(dims.where((F.col("lo") == POINT_DIM) & (F.col("hi") == POINT_DIM)), "run_dir")
    rows = six.select("run_dir", "run", "iteration", "cluster_id", "num_points", "center").collect()
    models: dict[tuple, list] = {}
    for r in rows:
        models.setdefault((r["run_dir"], r["run"], r["iteration"]), []).append(r)
    pts = current(spark, tables_dir).where(is_fixed_clean(F.col("features"), POINT_DIM))
    keys = sorted(models)
    chosen = chosen_centroids(pts, [Model.of(models[key]) for key in keys], dim=POINT_DIM).collect()
    picked = {(r["model"], r["cluster_id"]) for r in chosen}
    lost = [
        (key[1], int(key[2]), int(r["cluster_id"]))
        for i, key in enumerate(keys)
        for r in models[key]
        if (i, r["cluster_id"]) not in picked
    ]
    return spark.createDataFrame(lost, "run string, iteration int, cluster_id int")


LOST_CLUSTERS_SQL = f"""WITH {SAVED_HISTORY_SQL}, {CURRENT_POINTS_SQL},
last AS (SELECT run_dir, max(iteration) AS it FROM saved_history GROUP BY run_dir),
last_models AS (SELECT h.* FROM saved_history h JOIN last l ON h.run_dir = l.run_dir AND h.iteration = l.it),
six AS (
  SELECT * FROM last_models WHERE run_dir IN
    (SELECT run_dir FROM last_models GROUP BY run_dir HAVING min(len(center)) = 6 AND max(len(center)) = 6)
),
pairs AS (SELECT m.run_dir, p.point_id, m.cluster_id, {_DIST_SQL} AS dist_sq FROM usable_points p, six m),
best AS (
  SELECT run_dir, point_id, cluster_id FROM pairs WHERE NOT isnan(dist_sq) AND dist_sq < 1.7976931348623157e308
  QUALIFY row_number() OVER (PARTITION BY run_dir, point_id ORDER BY dist_sq, cluster_id) = 1
),
chosen AS (SELECT DISTINCT run_dir, cluster_id FROM best)
SELECT s.run, s.iteration, s.cluster_id FROM six s ANTI JOIN chosen c ON s.run_dir = c.run_dir AND s.cluster_id = c.cluster_id"""
