"""Global row numbers without a single-partition window.

``row_number() OVER (ORDER BY …)`` with no partition runs in one task.  Here
the rows are range-partitioned and sorted by Spark, saved to the checkpoint
folder (so the order is fixed and survives lost executors), each sorted
partition is counted, and a row's number is its place in its partition plus
the rows of all earlier partitions.  The offset table has one row per
partition, so broadcasting it is bounded by the partition count.  The input
is cached while the sort samples its range bounds and sorts, so it is
computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centroidal.plans.workspace import shared_dir


def number_rows(df: DataFrame, order_by: list, out_col: str = "position") -> DataFrame:
    """``df`` with ``out_col`` = 1-based place in ``order_by`` order (keys must be unique)."""
    shared_dir(df.sparkSession)
    source = df.persist()
    try:
        ordered = (
            source.orderBy(*order_by)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
    finally:
        source.unpersist()
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = ordered.join(F.broadcast(offsets.select("_pid", "_first", "_before")), "_pid")
    pos = F.col("_before") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return out.withColumn(out_col, pos.cast("bigint")).drop("_pid", "_mid", "_first", "_before")
