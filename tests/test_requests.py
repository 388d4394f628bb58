"""Launch requests run together, each as it would alone."""

import math
from pathlib import Path

import pytest
from centroidal.operators.label_text import cluster_places, in_cluster_order, labelled_lines_each
from centroidal.operators.model import Centroid, Model
from centroidal.sources.point_lines import valid_points

LINES = "file_name string, line_no bigint, line string"
REQUESTS = "request_id bigint, submitted_at timestamp, submitted_by string, argv array<string>"


@pytest.fixture(scope="module")
def lines(spark):
    """Three made-up files of points around a few places, with a bad line each."""
    rows = []
    for n in (1, 2, 3):
        rows += [(f"Instance{n}.txt", i, ",".join(str((i * 7 + n * j) % 5 * (1 + i % 3) + 0.25 * j) for j in range(6))) for i in range(40)]
        rows.append((f"Instance{n}.txt", 40, "N/A"))
    return spark.createDataFrame(rows, LINES)


def requests(spark, *args):
    import datetime as dt

    rows = [(i, dt.datetime(2025, 1, 1 + i), "tester", [*map(str, a)]) for i, a in enumerate(args)]
    return spark.createDataFrame(rows, REQUESTS)


def plain(models):
    return {t: [(c.cluster_id, c.num_points, c.center) for c in m.centroids] for t, m in models.items()}


def test_lines_of_a_cluster_are_joined(spark):
    """Few values carry all lines, with the text that a single line would have."""
    points = spark.createDataFrame([(1 + i % 2, i, [float(i % 4), 0.5]) for i in range(400)], "shard int, line_no long, features array<double>")
    models = [Model((Centroid(0, 0, (0.0, 0.5)), Centroid(7, 0, (3.0, 0.5)))), Model((Centroid(2, 0, (math.nan, 0.0)),))]
    rows = labelled_lines_each(points.coalesce(1), models, 2, [2, 1]).collect()
    assert len(rows) == 3
    lines = {(r["model"], r["cluster_id"]): r["value"].split("\n") for r in rows}
    assert sorted(lines[0, 0]) == ["0\t0.0,0.5"] * 100 + ["0\t1.0,0.5"] * 100
    assert sorted(lines[0, 7]) == ["7\t2.0,0.5"] * 100 + ["7\t3.0,0.5"] * 100
    assert sorted(lines[1, -1]) == ["-1\t0.0,0.5"] * 100 + ["-1\t2.0,0.5"] * 100


def test_label_lines_are_placed_in_cluster_order_without_a_sampling_sort(spark):
    rows = [(i % 3 + 1, i, [float(i % 10 > 6) * 9, float(i % 7)]) for i in range(3000)]
    points = spark.createDataFrame(rows, "shard int, line_no long, features array<double>").repartition(20)
    models = [Model((Centroid(0, 0, (0.0, 3.0)), Centroid(4, 0, (9.0, 3.0)))), Model((Centroid(2, 0, (1.0, 1.0)),))]
    places, tasks = cluster_places(points, models, 2, [3, 1], lines_at_once=500)
    assert tasks == 9  # 3000 lines of the first model and 1000 of the second, and the place after the last
    ordered = in_cluster_order(labelled_lines_each(points, models, 2, [3, 1]), places, tasks)
    assert "rangepartitioning" not in ordered._jdf.queryExecution().executedPlan().toString()  # it would make all texts twice
    written = [[(r["model"], r["cluster_id"]) for r in part for _ in r["value"].split("\n")] for part in ordered.rdd.glom().collect()]
    lines = [key for part in written for key in part]
    assert lines == sorted(lines)
    assert {key: lines.count(key) for key in set(lines)} == {(0, 0): 2100, (0, 4): 900, (1, 2): 1000}
    assert sum((0, 0) in part for part in written) > 2  # a large cluster is spread
