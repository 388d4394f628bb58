"""Jobs after a crash, with late files and with early batches that are too small."""

import datetime as dt

from pyspark.sql import functions as F

from centroidal.functions.numbers import line_tokens
from centroidal.operators.assign import assign
from centroidal.operators.model import Centroid, Model
from centroidal.plans.point_versions import latest_version, upsert_points_table
from centroidal.streaming.io import latest_rows, read_stream, run_to_end
from centroidal.streaming.jobs import start_hourly_counts, start_online_kmeans

MODEL = Model((Centroid(0, 1, (0.0,) * 6), Centroid(1, 1, (100.0,) * 6)))
SCHEMA = "point_id long, revision int, account string, observed_at timestamp, loaded_at timestamp, features array<double>"


def version(i, day=0):
    time = dt.datetime(2025, 3, 1) + dt.timedelta(days=day)
    return (i, 0, "AC1", time, time, [float(i)] * 6)


def test_carriage_return_after_a_comma_is_not_dropped(spark):
    lines = spark.createDataFrame([("1,2, ",), ("1,2,\r",)], "line string")
    assert [r[0] for r in lines.select(line_tokens(F.col("line"))).collect()] == [["1", "2"], ["1", "2", "\r"]]


def test_unfinished_version_is_passed_over(spark, scratch):
    path = f"{scratch}/current"
    upsert_points_table(spark, spark.createDataFrame([version(i) for i in range(9)], SCHEMA), path)
    half = spark.createDataFrame([version(1)], SCHEMA)
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v00002")
    assert latest_version(spark, path).count() == 9
    upsert_points_table(spark, spark.createDataFrame([version(20)], SCHEMA), path)
    assert latest_version(spark, path).count() == 10


def test_hourly_counts_do_not_depend_on_file_order(spark, scratch):
    for n, day in enumerate((90, 0, 45)):  # later files hold much older observations
        spark.createDataFrame([version(100 * n + i, day) for i in range(4)], SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{scratch}/in"
        )
    run_to_end(start_hourly_counts(read_stream(spark, f"{scratch}/in", max_files_per_trigger=1), MODEL, f"{scratch}/out"))
    rows = latest_rows(spark, f"{scratch}/out/changes", ["window_start", "cluster_id"]).collect()
    assert sum(r["num_versions"] for r in rows) == 12


def test_early_points_wait_for_the_seeds(spark, scratch):
    for n in range(4):
        rows = [version(10 * n), version(10 * n)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    run_to_end(start_online_kmeans(read_stream(spark, f"{scratch}/in", max_files_per_trigger=1), f"{scratch}/out", k=3))
    last = spark.read.parquet(f"{scratch}/out/models/batch_id=3").collect()
    assert len(last) == 3 and sum(r["num_points"] for r in last) == 4


def test_large_model_kernel_leaves_other_columns_alone(spark):
    rows = [(1152921504606846977, [1.0] * 6), (None, [99.0] * 6), (3, None)]
    points = spark.createDataFrame(rows, "big long, features array<double>")
    results = [sorted(map(str, assign(points, MODEL, dim=6, method=m).collect())) for m in ("arrow", "unrolled")]
    assert results[0] == results[1] and "1152921504606846977" in str(results[0])
