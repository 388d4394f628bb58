"""A few rows made up by hand, with results worked out by hand from each job's rules."""

import datetime as dt

import pytest

from centroidal.plans import labelling, point_versions, training

DAY = dt.datetime(2025, 3, 1)
MODEL = ["0\t0,3,0.0,0.0,0.0,0.0,0.0,0.0", "2\t2,3,10.0,0.0,0.0,0.0,0.0,0.0"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """File 1 has points at x = 0 … 11 and 16 more at 0, file 2 a far point, a tie, and a line that isn't a point."""
    folder = str(tmp_path_factory.mktemp("tables"))
    lines = [("Instance1.txt", i, f"{i if i < 12 else 0},0,0,0,0,0") for i in range(28)]
    lines += [("Instance10.txt", 0, "9 0 0 0 0 0"), ("Instance2.txt", 0, "1e200,0,0,0,0,0"), ("Instance2.txt", 1, "5,0,0,0,0,0"), ("Instance2.txt", 2, "x")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{folder}/point_lines.parquet")
    models = [("/runs/a/cluster1/part-r-00000", i, line) for i, line in enumerate(MODEL)]
    spark.createDataFrame(models, "path string, line_no int, line string").write.parquet(f"{folder}/centroid_lines.parquet")
    nan = float("nan")
    versions = [
        (1, 0, [1.0] * 6),
        (1, 0, [1.0] * 6),  # delivered twice
        (2, 0, None),
        (3, 0, []),
        (4, 0, [1.0, None, 1.0, 1.0, None, 1.0]),
        (4, 1, [2.0] * 6),  # corrected
        (5, 0, [1.0] * 5),
        (6, 0, [nan] + [1.0] * 5),
        (7, 0, [1e200] + [0.0] * 5),
        (8, 0, [None] * 7),
        (8, 0, [None] * 7),
    ]
    rows = [(i, revision, "AC1", DAY, DAY, features) for i, revision, features in versions]
    schema = "point_id bigint, revision int, account string, observed_at timestamp, loaded_at timestamp, features array<double>"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/points.parquet")
    return folder


def test_dimension_mismatches(spark, tables):
    found = {tuple(r) for r in point_versions.dimension_mismatches(spark, tables).collect()}
    assert found == {(2, 0, None, None), (3, 0, 0, 0), (4, 0, 6, 2), (5, 0, 5, 0), (8, 0, 7, 7)}


def test_unassignable_points(spark, tables):
    assert sorted(r["point_id"] for r in labelling.unassignable_points(spark, tables).collect()) == [6, 7]


def test_order_by_cluster(spark, tables):
    found = [tuple(r) for r in labelling.order_by_cluster(spark, tables).orderBy("position").collect()]
    near_zero = [("Instance1.txt", i) for i in (*range(6), *range(12, 28))] + [("Instance2.txt", 1)]  # x = 5 is a tie, so the lower id wins
    near_ten = [("Instance1.txt", i) for i in range(6, 12)] + [("Instance10.txt", 0)]
    places = [(-1, "Instance2.txt", 0)] + [(0, *p) for p in near_zero] + [(2, *p) for p in near_ten]
    assert found == [(i + 1, *p) for i, p in enumerate(places)]


def test_seed_replacement(spark, tables):
    """Of the 18 later points three draw one of the slots 0 … 9 out of 110: line 21 draws 2, line 24 draws 8, line 27 draws 9.

    The draw of line 21 is 0xa41b054b4dfe6b8, the start of md5("42:21"), modulo 110.
    """
    found = training.seed_replacement(spark, tables).collect()
    assert {r["cluster_id"]: r["line_no"] for r in found} == {0: 0, 1: 1, 2: 21, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 24, 9: 27}
    assert [r["center"][0] for r in sorted(found, key=lambda r: r["cluster_id"])] == [0, 1, 0, 3, 4, 5, 6, 7, 0, 0]
