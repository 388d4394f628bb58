"""Streaming jobs over point lines, point versions and partial summaries.

Every job reads its table as a stream, keeps its state in the query's
checkpoint and writes through an exactly-once sink, so stopping and restarting
a job (or losing executors) neither loses nor repeats input.  The functions
taking ``(spark, tables_dir)`` run the stream over everything available
(``availableNow``) and return the final result; ``start_*`` functions return
the running query for long-lived use.

State kept per key (point versions, batches, clusters) grows with the number
of keys; on large inputs run these jobs with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.vectors import is_fixed_clean
from centroidal.operators.assign import assign
from centroidal.operators.model import Model
from centroidal.plans import labelling
from centroidal.plans.workspace import new_dir
from centroidal.sources.point_lines import INGEST_POINT_FILES_SQL, POINT_DIM, quarantine, valid_points
from centroidal.streaming.io import ChangelogSink, latest_rows, read_stream, run_to_end

DIM = POINT_DIM


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def start_changelog(result: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Run a stateful streaming result in update mode into a ``ChangelogSink`` at ``path``."""
    w = result.writeStream.outputMode("update").foreachBatch(ChangelogSink(path)).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------- ingest lines


def start_ingest_lines(lines: DataFrame, output_dir: str, checkpoint: str, trigger: dict | None = None):
    """Parse streamed point lines into ``<out>/points`` and ``<out>/quarantine``.

    Both tables are written per micro-batch into ``batch_id`` folders that a
    replayed batch overwrites, so a restart from the checkpoint never
    duplicates or drops a line.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        valid_points(batch, POINT_DIM).write.mode("overwrite").parquet(f"{output_dir}/points/batch_id={batch_id}")
        quarantine(batch, POINT_DIM).write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch_id={batch_id}")

    w = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def stream_ingest_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed rows of every valid streamed line (the quarantine is written beside them)."""
    out = output_dir or new_dir(spark, "stream-ingest")
    run_to_end(start_ingest_lines(read_stream(spark, _path(tables_dir, "point_lines")), out, f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/points").select("file_name", "line_no", "features")


# ---------------------------------------------------------------- assign versions


def assigned_versions(versions: DataFrame, model: Model) -> DataFrame:
    """Distinct ``(point_id, revision)`` with usable vectors, labelled against ``model``."""
    once = versions.dropDuplicates(["point_id", "revision"])
    usable = once.where(is_fixed_clean(F.col("features"), DIM))
    return assign(usable, model, dim=DIM)


def start_assign_points(versions: DataFrame, model: Model, output_dir: str, checkpoint: str, trigger: dict | None = None):
    """Label streamed point versions into a Parquet file sink (exactly-once)."""
    labelled = assigned_versions(versions, model).select("point_id", "revision", "cluster_id", "dist_sq")
    w = (
        labelled.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return w.trigger(**(trigger or {"availableNow": True})).start()


def stream_assign_points(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Streamed point versions labelled against model M of run R, each version once."""
    out = output_dir or new_dir(spark, "stream-assign")
    _, _, model = labelling.saved_model(spark, tables_dir)
    q = start_assign_points(read_stream(spark, _path(tables_dir, "points")), model, f"{out}/labels", f"{out}/_checkpoint")
    run_to_end(q)
    return spark.read.parquet(f"{out}/labels")


# ---------------------------------------------------------------- running cluster counts

def current_labels(versions: DataFrame, model: Model) -> DataFrame:
    """Streaming ``point_id, current``: the label and vector of each point's highest revision.

    The label is NULL where that revision has no usable vector.
    """
    labelled = assign(versions, model, dim=DIM, dist_col=None)
    newest = F.max_by(F.struct("cluster_id", "features"), "revision")
    return labelled.groupBy("point_id").agg(newest.alias("current"))


def stream_cluster_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running count and mean per cluster of model M over every point's highest revision."""
    out = output_dir or new_dir(spark, "stream-counts")
    _, _, model = labelling.saved_model(spark, tables_dir)
    run_to_end(start_cluster_counts(read_stream(spark, _path(tables_dir, "points")), model, out))
    return current_cluster_counts(spark, f"{out}/changes")


def start_cluster_counts(versions: DataFrame, model: Model, output_dir: str, trigger: dict | None = None):
    """Keep every point's current label in ``<out>/changes`` (read with ``current_cluster_counts``)."""
    labels = current_labels(versions, model)
    return start_changelog(labels, f"{output_dir}/changes", f"{output_dir}/_checkpoint", trigger)


def current_cluster_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    """Count and mean per cluster, summed anew from the current labels.

    Nothing is ever subtracted, so a corrected huge value leaves no trace.
    """
    labels = latest_rows(spark, changes_path, ["point_id"]).select("current.*").where("cluster_id IS NOT NULL")
    mean = F.array(*[F.avg(F.get(F.col("features"), i)) for i in range(DIM)])
    return labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("num_points"), mean.alias("center"))


# ---------------------------------------------------------------- merge partial summaries


def partial_element_sums(partials: DataFrame) -> DataFrame:
    """Streaming sums per (run, iteration, cluster, position) of deduplicated partials.

    Position −1 carries the point count and the range of centre lengths;
    positions 0… carry Σ n·c.  Rows with n = 0 are ignored.
    """
    once = partials.dropDuplicates(["batch_id", "cluster_id"]).where(F.col("num_points") != 0)
    n = F.col("num_points")
    head = F.struct(
        F.lit(-1).alias("pos"), F.lit(None).cast("double").alias("v"), n.alias("n"), F.size("center").alias("len")
    )
    elems = F.transform(
        F.col("center"),
        lambda x, i: F.struct(i.alias("pos"), (x * n.cast("double")).alias("v"), F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("int").alias("len")),
    )
    rows = once.select("run", "iteration", "cluster_id", F.inline(F.concat(F.array(head), elems)))
    return rows.groupBy("run", "iteration", "cluster_id", "pos").agg(
        F.sum("v").alias("sum_v"), F.sum("n").alias("sum_n"), F.min("len").alias("lo"), F.max("len").alias("hi")
    )


def merged_from_elements(elements: DataFrame) -> DataFrame:
    """Assemble merged centroids from per-position sums (at most d values per group)."""
    keys = ["run", "iteration", "cluster_id"]
    heads = elements.where(F.col("pos") == -1).select(*keys, F.col("sum_n").alias("num_points"), "lo", "hi")
    vecs = (
        elements.where(F.col("pos") >= 0)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("pos", "sum_v"))).alias("_e"))
    )
    j = heads.join(vecs, keys, "left")
    n = F.col("num_points").cast("double")
    center = F.when(F.col("hi") == 0, F.array().cast("array<double>")).when(
        F.col("lo") == F.col("hi"), F.transform(F.col("_e"), lambda e: e["sum_v"] / n)
    )
    return j.select(*keys, F.col("num_points").cast("bigint").alias("num_points"), center.alias("center"))


def stream_merge_partials(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per (run, iteration, cluster) weighted merge of streamed partials, each batch counted once."""
    out = output_dir or new_dir(spark, "stream-merge")
    run_to_end(start_merge_partials(read_stream(spark, _path(tables_dir, "partial_summaries")), out))
    return current_merged_models(spark, out)


def start_merge_partials(partials: DataFrame, output_dir: str, trigger: dict | None = None):
    """Keep per-position sums of deduplicated partials in ``<out>/changes``."""
    return start_changelog(partial_element_sums(partials), f"{output_dir}/changes", f"{output_dir}/_checkpoint", trigger)


def current_merged_models(spark: SparkSession, output_dir: str) -> DataFrame:
    """The merged models as of the latest micro-batch of ``start_merge_partials``."""
    return merged_from_elements(latest_rows(spark, f"{output_dir}/changes", ["run", "iteration", "cluster_id", "pos"]))


# ---------------------------------------------------------------- hourly counts

def hourly_counts(versions: DataFrame, model: Model) -> DataFrame:
    """Labelled versions per UTC hour of observation and cluster, however late they arrive.

    No row is ever too late, so the counts do not depend on the order in which
    files arrive.  The state keeps every version's key and every hour's counts.
    """
    once = versions.dropDuplicates(["point_id", "revision"])
    usable = once.where(is_fixed_clean(F.col("features"), DIM))
    labelled = assign(usable, model, dim=DIM, dist_col=None)
    g = labelled.groupBy(F.window("observed_at", "1 hour"), "cluster_id").agg(F.count(F.lit(1)).alias("num_versions"))
    return g.select(F.col("window.start").alias("window_start"), "cluster_id", "num_versions")


def stream_hourly_cluster_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or new_dir(spark, "stream-hourly")
    _, _, model = labelling.saved_model(spark, tables_dir)
    run_to_end(start_hourly_counts(read_stream(spark, _path(tables_dir, "points")), model, out))
    return latest_rows(spark, f"{out}/changes", ["window_start", "cluster_id"])


def start_hourly_counts(versions: DataFrame, model: Model, output_dir: str, trigger: dict | None = None):
    """Keep hourly per-cluster counts in ``<out>/changes`` (latest row per hour and cluster)."""
    return start_changelog(hourly_counts(versions, model), f"{output_dir}/changes", f"{output_dir}/_checkpoint", trigger)


# ---------------------------------------------------------------- online k-means

MODEL_SCHEMA = "cluster_id int, num_points bigint, center array<double>"

class OnlineKMeans:
    """``foreachBatch`` target that updates a k-means model with every micro-batch.

    Batch n labels its usable points against model n−1 and moves each centroid
    to the weighted mean of its old position (weight: its count times
    ``decay``) and the batch's points.  Model n is written to
    ``<path>/batch_id=<n>``, so a replayed batch recomputes the same model from
    model n−1.  Without an initial model, usable points wait in
    ``<path>/waiting`` until k different vectors have arrived.  The first k of
    them by ``point_id`` seed the model, and all points that waited are counted.
    """

    def __init__(self, path: str, k: int = 10, decay: float = 1.0, initial: Model | None = None):
        self.path, self.k, self.decay, self.initial = path.rstrip("/"), k, decay, initial

    def _previous(self, spark: SparkSession, batch_id: int) -> Model | None:
        from centroidal.plans.workspace import list_dirs

        done = sorted(int(d.split("=")[1]) for d in list_dirs(spark, self.path) if d.startswith("batch_id="))
        done = [b for b in done if b < batch_id]
        if not done:
            return self.initial
        return Model.of(spark.read.parquet(f"{self.path}/batch_id={done[-1]}").collect())

    def _waiting(self, pts: DataFrame, batch_id: int) -> DataFrame:
        """Save this batch's points and return those of all batches so far."""
        from centroidal.plans.workspace import list_dirs

        spark, path = pts.sparkSession, f"{self.path}/waiting"
        pts.select("point_id", "features").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        batches = [d for d in list_dirs(spark, path) if d.startswith("batch_id=") and int(d.split("=")[1]) <= batch_id]
        return spark.read.parquet(*[f"{path}/{d}" for d in batches])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pts = batch.where(is_fixed_clean(F.col("features"), DIM))
        model = self._previous(spark, batch_id)
        if model is None:
            pts = self._waiting(pts, batch_id)
            distinct = pts.groupBy("features").agg(F.min("point_id").alias("point_id"))
            rows = distinct.orderBy("point_id").limit(self.k).collect()
            if len(rows) < self.k:
                return
            model = Model.of([{"cluster_id": i, "num_points": 0, "center": r["features"]} for i, r in enumerate(rows)])
        lab = assign(pts, model, dim=DIM, dist_col=None).where(F.col("cluster_id") != -1)
        sums = lab.groupBy("cluster_id").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.get(F.col("features"), i)).alias(f"s{i}") for i in range(DIM)]
        )
        got = {r["cluster_id"]: r for r in sums.collect()}
        rows = []
        for c in model.centroids:
            w_old = c.num_points * self.decay
            r = got.get(c.cluster_id)
            if r is None:
                rows.append((c.cluster_id, int(round(w_old)), list(c.center)))
                continue
            total = w_old + r["n"]
            center = [(x * w_old + r[f"s{i}"]) / total for i, x in enumerate(c.center)]
            rows.append((c.cluster_id, int(round(total)), center))
        spark.createDataFrame(rows, MODEL_SCHEMA).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def start_online_kmeans(
    versions: DataFrame, output_dir: str, k: int = 10, decay: float = 1.0, initial: Model | None = None, trigger: dict | None = None
):
    """Update a k-means model with every micro-batch; models go to ``<out>/models/batch_id=<n>``.

    A version that is delivered again is counted once.
    """
    w = versions.dropDuplicates(["point_id", "revision"]).writeStream.foreachBatch(OnlineKMeans(f"{output_dir}/models", k=k, decay=decay, initial=initial))
    w = w.option("checkpointLocation", f"{output_dir}/_checkpoint")
    return w.trigger(**(trigger or {"availableNow": True})).start()


def streaming_kmeans(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 10) -> DataFrame:
    """Online k-means over the point stream; returns the model after the last micro-batch.

    As long as fewer than ``k`` different vectors have arrived, there is no model and the result is empty.
    """
    from centroidal.plans.workspace import list_dirs

    out = output_dir or new_dir(spark, "stream-kmeans")
    run_to_end(start_online_kmeans(read_stream(spark, _path(tables_dir, "points")), out, k=k))
    batches = [int(d.split("=")[1]) for d in list_dirs(spark, f"{out}/models") if d.startswith("batch_id=")]
    if not batches:
        return spark.createDataFrame([], MODEL_SCHEMA)
    return spark.read.parquet(f"{out}/models/batch_id={max(batches)}")


# DuckDB SQL stating the final results of the streaming jobs.
def _versions_sql() -> str:
    return """
usable_versions AS (
  SELECT DISTINCT ON (point_id, revision) point_id, revision, observed_at, features FROM points
  WHERE features IS NOT NULL AND len(features) = 6 AND len(list_filter(features, lambda x: x IS NULL)) = 0
  ORDER BY point_id, revision
)"""


_LABELLED_VERSIONS = (
    f"WITH {_versions_sql()}, {labelling.MODEL_SQL}, {labelling.nearest_sql('usable_versions', 'point_id, revision')}"
)

STREAM_INGEST_LINES_SQL = INGEST_POINT_FILES_SQL

STREAM_ASSIGN_POINTS_SQL = _LABELLED_VERSIONS + "\nSELECT point_id, revision, cluster_id, dist_sq FROM labels"

STREAM_HOURLY_CLUSTER_COUNTS_SQL = (
    _LABELLED_VERSIONS
    + """
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', v.observed_at)) AS window_start, l.cluster_id, count(*)::BIGINT AS num_versions
FROM labels l JOIN usable_versions v USING (point_id, revision)
GROUP BY 1, 2"""
)


def _cluster_counts_sql() -> str:
    from centroidal.plans.point_versions import CURRENT_POINTS_SQL

    mean = ", ".join(f"sum(p.features[{i}]) / count(*)" for i in range(1, 7))
    return f"""WITH {CURRENT_POINTS_SQL}, {labelling.MODEL_SQL}, {labelling.nearest_sql('usable_points', 'point_id')}
SELECT l.cluster_id, count(*)::BIGINT AS num_points, [{mean}] AS center
FROM labels l JOIN usable_points p USING (point_id)
GROUP BY l.cluster_id"""


STREAM_CLUSTER_COUNTS_SQL = _cluster_counts_sql()
