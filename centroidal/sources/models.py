"""Saved model files: ``<run>/cluster<i>/part-…`` holding ``key<TAB>id,count,x1,…,xd``.

The id is the field after the tab; the key before it is ignored when reading
(it normally equals the id).  Numbers use the JVM's spellings, which Spark's
cast reads back exactly.  A line not of this form fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.numbers import vector_text

PATH_PATTERN = r"^(.*)/cluster([0-9]+)/[^/]*$"
INT_PATTERN = r"^[+-]?[0-9]+$"


def parse_model_line(line: Column) -> Column:
    """``struct(key, cluster_id, num_points, center)`` of one model line; fails on a bad line."""
    parts = F.split(line, "\t", 2)
    key = F.get(parts, 0)
    fields = F.split(F.get(parts, 1), ",", -1)
    cid = F.get(fields, 0)
    cnt = F.get(fields, 1)
    center = F.transform(F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(0))), lambda t: t.try_cast("double"))
    good = (
        (F.size(parts) == 2)
        & (F.size(fields) >= 2)
        & cid.rlike(INT_PATTERN)
        & cnt.rlike(INT_PATTERN)
        & ~F.exists(center, lambda x: x.isNull())
    )
    checked = F.when(F.coalesce(good, F.lit(False)), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed model line: "), F.coalesce(line, F.lit("NULL"))))
    )
    return F.when(
        checked,
        F.struct(
            key.alias("key"),
            cid.cast("int").alias("cluster_id"),
            cnt.cast("bigint").alias("num_points"),
            center.alias("center"),
        ),
    )


def run_dir_of(path: Column) -> Column:
    return F.regexp_extract(path, PATH_PATTERN, 1)


def history_from_lines(lines: DataFrame) -> DataFrame:
    """``run, run_dir, iteration, path, line_no, key, cluster_id, num_points, center``."""
    p = F.col("path")
    parsed = lines.select(
        F.regexp_extract(run_dir_of(p), r"([^/]+)$", 1).alias("run"),
        run_dir_of(p).alias("run_dir"),
        F.regexp_extract(p, PATH_PATTERN, 2).cast("int").alias("iteration"),
        "path",
        "line_no",
        parse_model_line(F.col("line")).alias("_m"),
    )
    return parsed.select("run", "run_dir", "iteration", "path", "line_no", "_m.*")


def model_line(cluster_id: Column, num_points: Column, center: Column) -> Column:
    """``id<TAB>id,count,x1,…,xd`` with JVM number text."""
    cid = cluster_id.cast("string")
    head = F.concat(cid, F.lit("\t"), cid, F.lit(","), num_points.cast("string"))
    return F.when(F.size(center) > 0, F.concat(head, F.lit(","), vector_text(center))).otherwise(head)


def write_model_text(model_df: DataFrame, path: str) -> None:
    """One text file of model lines ascending by id.

    A model has k rows, so it is written from one task; points never are.
    """
    model_df.select(
        "cluster_id", model_line(F.col("cluster_id"), F.col("num_points"), F.col("center")).alias("value")
    ).orderBy("cluster_id").coalesce(1).select("value").write.mode("errorifexists").text(path)


def read_model_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model folder back as ``cluster_id, num_points, center``."""
    raw = spark.read.text(path)
    return raw.select(parse_model_line(F.col("value")).alias("_m")).select(
        "_m.cluster_id", "_m.num_points", "_m.center"
    )


# DuckDB SQL: saved model lines parsed into a history CTE
# ``saved_history(run, run_dir, iteration, path, line_no, key, cluster_id, num_points, center)``.
SAVED_HISTORY_SQL = r"""
saved_parts AS (
  SELECT path, line_no, line,
         regexp_extract(path, '^(.*)/cluster([0-9]+)/[^/]*$', 1) AS run_dir,
         CAST(regexp_extract(path, '^(.*)/cluster([0-9]+)/[^/]*$', 2) AS INTEGER) AS iteration,
         split_part(line, chr(9), 1) AS key,
         string_split(split_part(line, chr(9), 2), ',') AS fields
  FROM centroid_lines
),
saved_history AS (
  SELECT regexp_extract(run_dir, '([^/]+)$', 1) AS run, run_dir, iteration, path, line_no, key,
         CAST(fields[1] AS INTEGER) AS cluster_id, CAST(fields[2] AS BIGINT) AS num_points,
         list_transform(fields[3:], lambda t: CAST(t AS DOUBLE)) AS center
  FROM saved_parts
)"""
