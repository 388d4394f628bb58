import datetime as dt
import os
import shutil

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from centroidal.operators.model import Centroid, Model
from centroidal.streaming.io import latest_rows, read_stream, run_to_end
from centroidal.streaming.jobs import (
    OnlineKMeans,
    current_cluster_counts,
    current_labels,
    merged_from_elements,
    partial_element_sums,
    start_assign_points,
    start_ingest_lines,
)
from centroidal.streaming.io import ChangelogSink

MODEL = Model(tuple(Centroid(i, 0, tuple([10.0 * i] * 6)) for i in range(3)))
VERSION_SCHEMA = (
    "point_id bigint, revision int, account string, observed_at timestamp, loaded_at timestamp, features array<double>"
)


def version(pid, rev, value, minute):
    t = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute)
    feats = None if value is None else [float(value)] * 6
    return (pid, rev, "AC00000001", t, t, feats)


def drop_file(spark, folder, name, rows, schema):
    """Land one Parquet file in the stream's input folder, as an upstream writer would."""
    stage = f"{folder}_stage/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(stage)
    part = next(n for n in os.listdir(stage) if n.startswith("part-") and n.endswith(".parquet"))
    shutil.copy(os.path.join(stage, part), os.path.join(folder, f"{name}.parquet"))


def test_assign_restarts_without_loss_or_duplicates(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    drop_file(spark, src, "b1", [version(1, 0, 1, 0), version(2, 0, 19, 1)], VERSION_SCHEMA)
    run_to_end(start_assign_points(read_stream(spark, src), MODEL, out, ck))
    # the second file repeats a version already labelled and adds two new ones
    drop_file(spark, src, "b2", [version(2, 0, 19, 1), version(2, 1, 29, 2), version(3, 0, None, 3)], VERSION_SCHEMA)
    run_to_end(start_assign_points(read_stream(spark, src), MODEL, out, ck))
    got = sorted((r["point_id"], r["revision"], r["cluster_id"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, 0, 0), (2, 0, 2), (2, 1, 2)]


def test_cluster_counts_follow_corrections(spark, scratch):
    src, changes, ck = f"{scratch}/src", f"{scratch}/changes", f"{scratch}/ck"
    os.makedirs(src)

    def run():
        q = (
            current_labels(read_stream(spark, src, max_files_per_trigger=1), MODEL)
            .writeStream.outputMode("update")
            .foreachBatch(ChangelogSink(changes))
            .option("checkpointLocation", ck)
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(q)
        return {r["cluster_id"]: (r["num_points"], r["center"][0]) for r in current_cluster_counts(spark, changes).collect()}

    drop_file(spark, src, "b1", [version(1, 0, 1, 0), version(2, 0, 2, 0), version(3, 0, 21, 0)], VERSION_SCHEMA)
    assert run() == {0: (2, 1.5), 2: (1, 21.0)}
    # point 2 moves to cluster 2, a stale revision of point 3 arrives late, point 1 becomes unusable
    drop_file(spark, src, "b2", [version(2, 1, 19, 5), version(3, 0, 21, 0)], VERSION_SCHEMA)
    drop_file(spark, src, "b3", [version(1, 1, None, 6), version(2, 0, 2, 0)], VERSION_SCHEMA)
    assert run() == {2: (2, 20.0)}
    # a huge value and its correction leave the other values' mean exact
    drop_file(spark, src, "b4", [version(4, 0, 1e150, 7), version(5, 0, 20, 7)], VERSION_SCHEMA)
    drop_file(spark, src, "b5", [version(4, 1, 24, 8)], VERSION_SCHEMA)
    assert run() == {2: (4, 21.0)}


def test_merge_counts_each_batch_once(spark, scratch):
    schema = "batch_id bigint, run string, iteration int, cluster_id int, num_points bigint, center array<double>, emitted_at timestamp"
    t = dt.datetime(2025, 1, 1)
    src, changes, ck = f"{scratch}/src", f"{scratch}/changes", f"{scratch}/ck"
    os.makedirs(src)
    drop_file(spark, src, "b1", [(1, "r", 0, 0, 1, [0.0, 0.0], t)], schema)
    drop_file(spark, src, "b2", [(2, "r", 0, 0, 3, [4.0, 8.0], t), (1, "r", 0, 0, 1, [0.0, 0.0], t)], schema)

    def run():
        q = (
            partial_element_sums(read_stream(spark, src, max_files_per_trigger=1))
            .writeStream.outputMode("update")
            .foreachBatch(ChangelogSink(changes))
            .option("checkpointLocation", ck)
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(q)

    run()
    drop_file(spark, src, "b3", [(2, "r", 0, 0, 3, [4.0, 8.0], t)], schema)
    run()
    keys = ["run", "iteration", "cluster_id", "pos"]
    merged = merged_from_elements(latest_rows(spark, changes, keys)).collect()
    assert [(r["num_points"], r["center"]) for r in merged] == [(4, [3.0, 6.0])]


def test_ingest_restart(spark, scratch, monkeypatch):
    monkeypatch.setattr(DataFrame, "persist", lambda *_: pytest.fail("lines are cached"))
    schema = "file_name string, line_no bigint, line string"
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    drop_file(spark, src, "b1", [("Instance1.txt", 0, "1,2,3,4,5,6"), ("Instance1.txt", 1, "x")], schema)
    run_to_end(start_ingest_lines(read_stream(spark, src), out, ck))
    drop_file(spark, src, "b2", [("Instance1.txt", 2, "1,2,3,4,5"), ("Instance1.txt", 3, "6 5 4 3 2 1")], schema)
    run_to_end(start_ingest_lines(read_stream(spark, src), out, ck))
    pts = sorted(r["line_no"] for r in spark.read.parquet(f"{out}/points").collect())
    bad = sorted((r["line_no"], r["reason"]) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert pts == [0, 3] and bad == [(1, "not_a_number"), (2, "wrong_dimension")]


def test_online_kmeans_moves_towards_batches(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/models", f"{scratch}/ck"
    os.makedirs(src)
    drop_file(spark, src, "b1", [version(i, 0, v, i) for i, v in enumerate([0, 1, 20, 21])], VERSION_SCHEMA)
    drop_file(spark, src, "b2", [version(10 + i, 0, v, i) for i, v in enumerate([3, 25])], VERSION_SCHEMA)
    start = Model((Centroid(0, 0, tuple([0.0] * 6)), Centroid(1, 0, tuple([20.0] * 6))))
    q = (
        read_stream(spark, src, max_files_per_trigger=1)
        .writeStream.foreachBatch(OnlineKMeans(out, k=2, initial=start))
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    last = max(int(d.split("=")[1]) for d in os.listdir(out) if d.startswith("batch_id="))
    got = {r["cluster_id"]: (r["num_points"], r["center"][0]) for r in spark.read.parquet(f"{out}/batch_id={last}").collect()}
    assert got == {0: (3, 4.0 / 3.0), 1: (3, 22.0)}


def test_online_kmeans_waits_for_enough_vectors(spark, scratch):
    from centroidal.streaming.jobs import streaming_kmeans

    os.makedirs(f"{scratch}/points.parquet")
    drop_file(spark, f"{scratch}/points.parquet", "b1", [version(i, 0, i % 3, i) for i in range(9)], VERSION_SCHEMA)
    assert streaming_kmeans(spark, scratch, f"{scratch}/four", k=4).collect() == []
    assert sum(r["num_points"] for r in streaming_kmeans(spark, scratch, f"{scratch}/three", k=3).collect()) == 9


def test_hourly_counts_keep_late_rows(spark, scratch):
    from centroidal.streaming.jobs import hourly_counts

    src, changes, ck = f"{scratch}/src", f"{scratch}/changes", f"{scratch}/ck"
    os.makedirs(src)
    base = dt.datetime(2025, 3, 1, 10, 30)

    def row(pid, rev, value, observed, loaded):
        return (pid, rev, "AC00000001", observed, loaded, [float(value)] * 6)

    drop_file(spark, src, "b1", [row(1, 0, 1, base, base), row(2, 0, 19, base, base)], VERSION_SCHEMA)
    later = base + dt.timedelta(days=29)
    # the second delivery holds a row observed 29 days before it was loaded, a redelivery and a correction
    drop_file(
        spark,
        src,
        "b2",
        [row(3, 0, 1, base - dt.timedelta(minutes=5), later), row(1, 0, 1, base, base), row(2, 1, 21, later, later)],
        VERSION_SCHEMA,
    )
    q = (
        hourly_counts(read_stream(spark, src, max_files_per_trigger=1), MODEL)
        .writeStream.outputMode("update")
        .foreachBatch(ChangelogSink(changes))
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    got = {(r["window_start"], r["cluster_id"]): r["num_versions"] for r in latest_rows(spark, changes, ["window_start", "cluster_id"]).collect()}
    hour = base.replace(minute=0)
    assert got[(hour, 0)] == 2
    assert got[(hour, 2)] == 1
    assert got[(later.replace(minute=0), 2)] == 1
    assert len(got) == 3


def test_compacted_changelog_reads_the_same(spark, scratch):
    from centroidal.streaming.io import compact_changelog

    path = f"{scratch}/changes"
    schema = "k int, v double"
    ChangelogSink(path)(spark.createDataFrame([(1, 1.0), (2, 2.0)], schema), 0)
    ChangelogSink(path)(spark.createDataFrame([(1, 1.5)], schema), 1)
    before = sorted(tuple(r) for r in latest_rows(spark, path, ["k"]).collect())
    assert compact_changelog(spark, path, ["k"]) == 1
    assert compact_changelog(spark, path, ["k"]) is None
    assert sorted(tuple(r) for r in latest_rows(spark, path, ["k"]).collect()) == before
    ChangelogSink(path)(spark.createDataFrame([(2, 3.0), (3, 4.0)], schema), 2)
    after = sorted(tuple(r) for r in latest_rows(spark, path, ["k"]).collect())
    assert after == [(1, 1.5), (2, 3.0), (3, 4.0)]
