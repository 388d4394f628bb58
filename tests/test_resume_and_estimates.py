"""Resuming stopped runs against DuckDB rounds, and the sampled estimates against exact values."""

import math
import shutil
from pathlib import Path

import numpy as np

from centroidal.operators.assign import nearest_positions
from centroidal.plans import labelling


def exact_sizes_and_cost(spark, tables_dir):
    lab = labelling.labelled_lines(spark, tables_dir)
    sizes = {r["cluster_id"]: r["n"] for r in lab.groupBy("cluster_id").count().withColumnRenamed("count", "n").collect()}
    valid = lab.where("cluster_id != -1")
    return sizes, valid.count(), valid.agg({"dist_sq": "sum"}).first()[0]


def test_sampled_sizes_stay_close(spark, mid_dir):
    sizes, n_points, cost = exact_sizes_and_cost(spark, mid_dir)
    big = {k: v for k, v in sizes.items() if v >= 0.01 * sum(sizes.values())}
    for seed, error in ((0, 0.007), (1, 0.007), (2, 0.05)):
        est = {r["cluster_id"]: r["est_points"] for r in labelling.approx_cluster_sizes(spark, mid_dir, error=error, seed=seed).collect()}
        assert est != sizes  # only a part of the lines is labelled
        assert all(abs(est[k] - v) <= 4 * error * v for k, v in big.items())
    r = labelling.approx_cost(spark, mid_dir).first()
    assert r["n_points"] == n_points and math.isclose(r["est_cost"], cost, rel_tol=1e-9)


def test_cost_with_one_far_point(spark, scratch):
    """All points lie on a centroid but one, which has all of the cost."""
    lines = [("Instance1.txt", i, "1,1,1,1,1,1") for i in range(400)] + [("Instance1.txt", 400, "51,1,1,1,1,1")]
    model = [("/runs/a/cluster3/part-r-00000", 0, "0\t0,5,1.0,1.0,1.0,1.0,1.0,1.0")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/point_lines.parquet")
    spark.createDataFrame(model, "path string, line_no int, line string").write.parquet(f"{scratch}/centroid_lines.parquet")
    assert tuple(labelling.approx_cost(spark, scratch).first()) == (2500.0, 401)


def test_quantiles_within_rank_error(spark, small_dir):
    lab = labelling.labelled_lines(spark, small_dir).where("cluster_id != -1").select("cluster_id", "dist_sq").collect()
    by = {}
    for r in lab:
        by.setdefault(r["cluster_id"], []).append(r["dist_sq"])
    for r in labelling.approx_cluster_distance_quantiles(spark, small_dir).collect():
        values = sorted(by[r["cluster_id"]])
        n = len(values)
        assert r["num_points"] == n
        for q, v in ((0.5, r["p50"]), (0.99, r["p99"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
