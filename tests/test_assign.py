import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.operators.assign import _nearest_exactly, assign, centroid_distances, is_unrolled, nearest_positions
from centroidal.operators.model import Centroid, Model
from centroidal.operators.totals import chosen_centroids

MODEL = Model((Centroid(3, 0, (0.0, 0.0)), Centroid(7, 0, (2.0, 0.0))))


def labels(spark, points, model=MODEL, method="auto", dim=2):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "i int, features array<double>")
    out = assign(df, model, dim=dim, method=method).orderBy("i").collect()
    return [(r["cluster_id"], r["dist_sq"]) for r in out]


@pytest.mark.parametrize("method", ["unrolled", "arrow"])
def test_edges(spark, method):
    pts = [[1.0, 0.0], [2.0, 1.0], [2.0, 1.0], [math.nan, 0.0], [math.inf, 0.0], [1e200, 0.0], [1.0], None, [1.0, None]]
    got = labels(spark, pts, method=method)
    assert got[0] == (3, 1.0)
    assert got[1] == got[2] == (7, 1.0)
    assert got[3] == got[4] == got[5] == (-1, None)
    assert got[6] == got[7] == got[8] == (None, None)


def test_empty_model_labels_minus_one(spark):
    assert labels(spark, [[1.0, 2.0]], model=Model(()))[0] == (-1, None)


def test_kernels_agree_on_random_points(spark):
    rnd = random.Random(7)
    model = Model(tuple(Centroid(i * 3 - 1, 0, tuple(rnd.uniform(-5, 5) for _ in range(4))) for i in range(12)))
    pts = [[rnd.choice([0.0, 1.0, rnd.uniform(-6, 6)]) for _ in range(4)] for _ in range(500)]
    pts += [list(model.centroids[3].center), [math.nan, 1.0, 2.0, 3.0], [1e300, 0.0, 0.0, 0.0]]
    a = labels(spark, pts, model=model, method="unrolled", dim=4)
    b = labels(spark, pts, model=model, method="arrow", dim=4)
    assert a == b


def test_nan_centre_never_chosen(spark):
    model = Model((Centroid(-1, 5, (math.nan, math.nan)), Centroid(4, 1, (10.0, 10.0))))
    assert labels(spark, [[0.0, 0.0]], model=model)[0] == (4, 200.0)


def test_distances_every_pair(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [5.0, 5.0])], "i int, features array<double>")
    rows = {(r["i"], r["cluster_id"]): r["dist_sq"] for r in centroid_distances(df, MODEL, dim=2).collect()}
    assert rows == {(1, 3): 1.0, (1, 7): 1.0, (2, 3): 50.0, (2, 7): 34.0}


def test_chosen_centroids_over_many_models(spark):
    other = Model((Centroid(0, 0, (100.0, 100.0)), Centroid(1, 0, (math.nan, 0.0))))
    df = spark.createDataFrame([([0.1, 0.0],), ([1.9, 0.0],), ([math.nan, 1.0],)], "features array<double>")
    got = {(r["model"], r["cluster_id"]) for r in chosen_centroids(df, [MODEL, other], dim=2).collect()}
    assert got == {(0, 3), (0, 7), (1, 0)}


def test_assignment_does_not_shuffle(spark):
    df = spark.range(100).select(F.array(F.col("id").cast("double"), F.lit(0.0)).alias("features"))
    plan = assign(df, MODEL, dim=2)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan


@pytest.mark.parametrize("k, dim", [(16, 6), (62, 1), (40, 2), (9, 10), (1, 41)])
def test_generated_code_is_short_enough_to_compile(spark, capsys, k, dim):
    assert is_unrolled(k, dim) and not is_unrolled(k + 10, dim + 10)
    model = Model(tuple(Centroid(j, 0, tuple(j + i / 7 for i in range(dim))) for j in range(k)))
    assign(spark.createDataFrame([([0.0] * dim,)], "features array<double>"), model, dim=dim).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # the JVM interprets longer methods for good


@pytest.mark.parametrize("method", ["unrolled", "arrow"])
def test_null_and_ragged_vectors_have_no_label(spark, method):
    model = Model((Centroid(5, 0, (0.0, 0.0)),))
    pts = [[0.0, 0.0, 0.0], [None, None], [], [1.0, None, 1.0], None, [math.nan, None], [3.0, 4.0]]
    assert labels(spark, pts, model=model, method=method) == [(None, None)] * 6 + [(5, 25.0)]


def test_matrix_product_decides_like_exact_distances():
    rng = np.random.default_rng(5)
    centers = np.concatenate([rng.normal(0, 3, (30, 5)), rng.integers(-2, 3, (30, 5))])
    centers = np.concatenate([centers, centers[:5], [[math.nan] * 5, [math.inf] * 5, [1e200] * 5]])
    x = np.concatenate([rng.normal(0, 3, (500, 5)), rng.integers(-2, 3, (500, 5)), centers, (centers[:30] + centers[30:60]) / 2])
    x = np.concatenate([x, x + 1e9, [[math.nan, 0, 0, 0, 0], [1e200, 1e200, 1e200, 1e200, 1e200], [1e155] * 5]])
    for used in (centers, centers + 1e9, centers[-3:], np.append(centers, [[1e150] * 5], axis=0), centers[:0]):
        with np.errstate(all="ignore"):
            expected = _nearest_exactly(x, used)
        for found, wanted in zip(nearest_positions(x, used), expected):
            assert (found == wanted).all()
