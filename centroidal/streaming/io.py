"""Stream sources and idempotent sinks.

``read_stream`` reads a folder of Parquet files as a stream (new files are new
input).  A single file is read through a glob that matches only that file,
since the file source takes folders or patterns.

``ChangelogSink`` is the sink for stateful results: every micro-batch writes
its rows to ``<path>/batch_id=<n>/``, replacing that folder if the batch is
replayed after a failure, so output is exactly-once together with the query's
checkpoint.  ``latest_rows`` reads the current result: per key, the row of the
latest batch (a partial ``max_by`` aggregate, never a sort of the changelog).
``compact_changelog`` folds the batches so far into one snapshot that later
reads start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.plans.workspace import _jvm_path


FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet folder or file as a streaming DataFrame (schema taken from the data).

    A backlog is worked off in micro-batches of at most ``max_files_per_trigger``
    files, so a stream that starts late doesn't take all of it at once.
    """
    p, fs = _jvm_path(spark, path)
    source = path
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        source = f"{path[:-1]}[{path[-1]}]"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


class ChangelogSink:
    """``foreachBatch`` target writing each micro-batch to its own ``batch_id`` folder."""

    def __init__(self, path: str, transform=None):
        self.path = path.rstrip("/")
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch) if self.transform else batch
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def _batch_ids(spark: SparkSession, path: str, prefix: str) -> list[int]:
    from centroidal.plans.workspace import list_dirs

    return sorted(int(d.split("=", 1)[1]) for d in list_dirs(spark, path) if d.startswith(prefix + "="))


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch.

    Reads the newest compacted snapshot (if any) and only the batch folders
    written after it, so the cost of reading does not grow with the age of the
    stream once it is compacted.
    """
    snapshots = _batch_ids(spark, path, "snapshot_upto")
    start = snapshots[-1] if snapshots else -1
    batches = [b for b in _batch_ids(spark, path, "batch_id") if b > start]
    parts = []
    if batches:
        # one scan over the remaining batch folders; batch_id comes from the folder names
        folders = [f"{path}/batch_id={b}" for b in batches]
        parts.append(spark.read.option("basePath", path).parquet(*folders))
    if snapshots:
        parts.append(spark.read.parquet(f"{path}/snapshot_upto={start}").withColumn("batch_id", F.lit(start)))
    if not parts:
        raise FileNotFoundError(f"no micro-batch output under {path}")
    changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    other = [c for c in changes.columns if c not in keys and c != "batch_id"]
    g = changes.groupBy(*keys).agg(F.max_by(F.struct(*other), F.col("batch_id")).alias("_v"))
    return g.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in other])


def compact_changelog(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Write the latest row per key as ``<path>/snapshot_upto=<n>`` for the newest batch n.

    Nothing is removed: readers simply start from the newest snapshot.
    Returns n, or None when there is nothing new to compact.
    """
    batches = _batch_ids(spark, path, "batch_id")
    snapshots = _batch_ids(spark, path, "snapshot_upto")
    if not batches or (snapshots and snapshots[-1] >= batches[-1]):
        return None
    upto = batches[-1]
    latest_rows(spark, path, keys).write.mode("overwrite").parquet(f"{path}/snapshot_upto={upto}")
    return upto


def run_to_end(query, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
