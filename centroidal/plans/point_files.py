"""Jobs over the raw point lines: scans, ingestion with quarantine, file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.plans.workspace import new_dir, table
from centroidal.sources import point_lines as pl


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "point_lines")


def scan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as ``file_name, line_no, features`` of any length (NULL when unreadable)."""
    return pl.scan_points(lines(spark, tables_dir)).select("file_name", "line_no", "features")


SCAN_POINTS_SQL = pl.SCAN_POINTS_SQL


def scan_point_shards(spark: SparkSession, tables_dir: str, n_files: int = 10) -> DataFrame:
    """Valid points of files 1…N tagged with their file number; fails when one is absent."""
    picked = pl.shard_lines(lines(spark, tables_dir), n_files)
    c = pl.classify(picked, pl.POINT_DIM)
    return c.where(F.col("reason").isNull()).select("shard", "line_no", "features")


SCAN_POINT_SHARDS_SQL = pl.SCAN_POINT_SHARDS_SQL


def ingest(point_lines: DataFrame, output_dir: str, dim: int = pl.POINT_DIM) -> tuple[str, str]:
    """Write valid lines to ``<out>/points`` and invalid ones to ``<out>/quarantine``.

    The lines are read once for each table and never held in memory, where they
    take many times the space of their files.  Each write replaces what a
    previous run left there, so a rerun never duplicates rows.  Returns the two
    folders.
    """
    points_dir, quarantine_dir = f"{output_dir}/points", f"{output_dir}/quarantine"
    pl.valid_points(point_lines, dim).write.mode("overwrite").parquet(points_dir)
    pl.quarantine(point_lines, dim).write.mode("overwrite").parquet(quarantine_dir)
    return points_dir, quarantine_dir


def ingest_point_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load every valid line into the typed points table, quarantining the rest."""
    out = output_dir or new_dir(spark, "ingest")
    points_dir, _ = ingest(lines(spark, tables_dir), out)
    return spark.read.parquet(points_dir)


INGEST_POINT_FILES_SQL = pl.INGEST_POINT_FILES_SQL


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that is not a six-number point, with the reason."""
    return pl.quarantine(lines(spark, tables_dir), pl.POINT_DIM)


QUARANTINE_BAD_LINES_SQL = pl.QUARANTINE_BAD_LINES_SQL


def shard_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, valid points, bad lines, distinct texts and line-number range."""
    c = pl.classify(lines(spark, tables_dir), pl.POINT_DIM)
    g = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_points"),
        F.count_distinct("line").alias("n_distinct"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    return g.select(
        "file_name",
        "n_lines",
        "n_points",
        (F.col("n_lines") - F.col("n_points")).alias("n_bad"),
        "n_distinct",
        "first_line_no",
        "last_line_no",
    )


SHARD_LINE_STATS_SQL = pl.SHARD_LINE_STATS_SQL
