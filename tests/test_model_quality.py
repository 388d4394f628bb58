"""Choosing k, silhouettes, segments and drift between runs on small made-up points."""

import math

import numpy as np
import pytest

from centroidal.operators import seeding
from centroidal.plans import lloyd
from centroidal.plans.model_quality import compare_sizes, model_drift, silhouettes
from centroidal.plans.segments import segment

MODELS = "folder string, cluster_id int, num_points bigint, center array<double>"


def points_df(spark, x):
    return spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(x)], "point_id bigint, features array<double>")


def test_each_size_trains_as_it_would_alone(spark):
    x = np.random.default_rng(1).normal(0, 5, (60, 3))
    points = points_df(spark, [*x, [math.nan, 0, 0], [1e200, 0, 0]])
    together = compare_sizes(points, [2, 4, 61, 63], [1, 2], rounds=3, dim=3, order_by="point_id")
    assert sorted(together) == [(k, s) for k in (2, 4, 61) for s in (1, 2)]
    for (k, seed), found in together.items():
        seeds, _ = seeding.replacement(points, k, seed=seed, order_by="point_id")
        alone = lloyd.train(points, seeds, 3, final_cost=True)
        assert found.models[0].close_to(seeds) and found.final.close_to(alone.final)
        assert math.isclose(found.costs[3].cost, alone.costs[3].cost, rel_tol=1e-9)
    assert compare_sizes(points.limit(0), [2], [1], rounds=3, dim=3, order_by="point_id") == {}


def plain_silhouettes(x, labels):
    distances = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    found = {}
    for i, own in enumerate(labels):
        means = {c: distances[i, labels == c].sum() / max((labels == c).sum() - (c == own), 1) for c in set(labels.tolist())}
        a, b = means.pop(own), min(means.values())
        found.setdefault(own, []).append(0 if (labels == own).sum() == 1 or max(a, b) == 0 else (b - a) / max(a, b))
    return {c: (len(v), np.mean(v)) for c, v in found.items()}


@pytest.mark.parametrize("offset", [0, 1e6])
def test_silhouettes_equal_all_pairs(spark, offset):
    rng = np.random.default_rng(2)
    labels = np.array([3] * 30 + [5] * 20 + [8] + [9] * 4)
    x = rng.normal(0, 1, (len(labels), 2)) + labels[:, None] * 0.7 + offset
    x[-4:] = offset  # four equal points
    rows = [(int(c), p) for c, p in zip(labels, x.tolist())]
    df = spark.createDataFrame(rows, "cluster_id int, features array<double>")
    found = {r["cluster_id"]: (r["num_points"], r["silhouette"]) for r in silhouettes(df, 2).collect()}
    for c, (n, value) in plain_silhouettes(x - offset, labels).items():
        assert found[c][0] == n and math.isclose(found[c][1], value, rel_tol=1e-6, abs_tol=1e-9)
    assert [tuple(r) for r in silhouettes(df.where("cluster_id = 3"), 2).collect()] == [(3, 30, None)]
    assert silhouettes(df.limit(0), 2).collect() == []


def test_units_do_not_change_segments(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(m, 1, (40, 2)) for m in (0, 8, 30)])
    rows = [(f"A{i % 40 + 40 * (i // 40):03d}", [float(a), float(b), 7.1]) for i, (a, b) in enumerate(x)]
    rows += [(r[0], r[1]) for r in rows[:5]] + [(None, [1.0, 1.0, 7.1]), ("A001", [1e200, 0.0, 7.1]), ("A002", [math.nan, 0.0, 7.1])]
    df = spark.createDataFrame(rows, "account string, features array<double>")
    other = spark.createDataFrame([(a, [f[0] * 1024, f[1] / 64, f[2]]) for a, f in rows], "account string, features array<double>")
    found = sorted(map(tuple, segment(df, 3, k=3, rounds=4).collect()))
    assert found == sorted(map(tuple, segment(other, 3, k=3, rounds=4).collect()))
    assert len(found) == 120 and sum(n for _, n, _ in found) == 125


def test_drift_between_equal_and_odd_models(spark):
    rows = [("a/", 0, 5, [0.0, 0.0]), ("a/", 1, 5, [3.0, 4.0]), ("b/", 9, 5, [0.0, 0.0]), ("b/", 4, 5, [3.0, 4.0]), ("b/", -1, 1, [math.nan, 0.0])]
    rows += [("c/", 2, 5, [1.0, 0.0]), ("c/", 1, 5, [-1.0, 0.0]), ("d/", 0, 1, [1.0]), ("e/", 0, 1, [])]
    found = {tuple(r) for r in model_drift(spark.createDataFrame(rows, MODELS)).collect()}
    assert found == {
        ("a/", 0, "b/", 9, 0.0),
        ("a/", 1, "b/", 4, 0.0),
        ("b/", 9, "a/", 0, 0.0),
        ("b/", 4, "a/", 1, 0.0),
        ("a/", 0, "c/", 1, 1.0),
        ("a/", 1, "c/", 2, 20.0),
        ("b/", 9, "c/", 1, 1.0),
        ("b/", 4, "c/", 2, 20.0),
        *(("c/", c, other, 0 if other == "a/" else 9, 1.0) for c in (1, 2) for other in ("a/", "b/")),
    }
