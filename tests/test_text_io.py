import math
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from centroidal.plans import labelling
from centroidal.sources.point_lines import read_labels_text, read_point_text, write_labels_text


def test_line_numbers_survive_many_splits(spark, scratch):
    os.makedirs(f"{scratch}/in")
    lines = [f"{i},{i * 2}" for i in range(3000)]
    with open(f"{scratch}/in/Instance1.txt", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(f"{scratch}/in/Instance2.txt", "w") as fh:
        fh.write("7,7\n8,8\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_point_text(spark, f"{scratch}/in")
        assert df.rdd.getNumPartitions() > 5
        got = {(r["file_name"], r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert all(got[("Instance1.txt", i)] == lines[i] for i in range(3000))
    assert got[("Instance2.txt", 0)] == "7,7" and got[("Instance2.txt", 1)] == "8,8"
    assert len(got) == 3002


def test_label_text_is_globally_sorted(spark, scratch):
    rows = [((i * 7) % 5 - 1, i, [float(i), 0.5]) for i in range(400)]
    df = spark.createDataFrame(rows, "cluster_id int, line_no bigint, features array<double>").repartition(7)
    out = f"{scratch}/labels"
    write_labels_text(df, out, then_by=["line_no"])
    ids = []
    for name in sorted(n for n in os.listdir(out) if n.startswith("part-")):
        with open(os.path.join(out, name)) as fh:
            ids += [int(line.split("\t")[0]) for line in fh if line.strip()]
    assert len(ids) == 400 and ids == sorted(ids)
    back = read_labels_text(spark, out).where(F.col("cluster_id") == 1).count()
    assert back == sum(1 for r in rows if r[0] == 1)


def test_published_labels_are_read_once_and_sorted(spark, scratch, monkeypatch):
    """Most lines are in one cluster, which spans several files; made-up points, one of them delivered twice."""
    rows = [("Instance1.txt", i, [float(i), 0.5], 3 if i % 10 else i % 7 - 1) for i in range(2000)]
    rows += [rows[5], ("other.txt", 0, [1.0, 2.0], 12)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, features array<double>, cluster_id int").repartition(5)
    monkeypatch.setattr(labelling, "NUMBERS_AT_ONCE", 500)
    monkeypatch.setattr(type(df), "orderBy", lambda *_: pytest.fail("a range sort reads all rows twice"))
    table = labelling.publish_labels(df, f"{scratch}/table", f"{scratch}/text")
    assert table.count() == len(rows)
    files = [Path(scratch, "text", n).read_text().splitlines() for n in sorted(os.listdir(f"{scratch}/text")) if n.startswith("part-")]
    lines = [line for file in files for line in file]
    assert sorted(lines) == sorted(f"{c}\t{x},{y}" for _, _, (x, y), c in rows)
    ids = [int(line.split("\t")[0]) for line in lines]
    assert ids == sorted(ids)
    assert len(files) == 9 and max(map(len, files)) < len(rows) / 5


def test_no_labels_are_published_as_no_lines(spark, scratch):
    df = spark.createDataFrame([], "file_name string, line_no bigint, features array<double>, cluster_id int")
    labelling.publish_labels(df, f"{scratch}/table", f"{scratch}/text")
    assert read_labels_text(spark, f"{scratch}/text").count() == 0


def test_point_shards_read_only_the_named_files(spark, scratch):
    from centroidal.sources.point_lines import read_point_shards

    os.makedirs(f"{scratch}/in")
    for name, body in {"Instance1.txt": "1,2\n3,4\n", "Instance2.txt": "5 6\n", "Instance3.txt": "7,8\n", "notes.txt": "x\n"}.items():
        with open(f"{scratch}/in/{name}", "w") as fh:
            fh.write(body)
    got = sorted((r["shard"], r["line_no"], r["line"]) for r in read_point_shards(spark, f"{scratch}/in/", 2).collect())
    assert got == [(1, 0, "1,2"), (1, 1, "3,4"), (2, 0, "5 6")]
    with pytest.raises(Exception):
        read_point_shards(spark, f"{scratch}/in", 4).collect()
