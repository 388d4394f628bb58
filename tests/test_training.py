import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.operators import assign, seeding
from centroidal.operators.model import Centroid, Model
from centroidal.operators.totals import cluster_totals, pack_points
from centroidal.plans import lloyd
from centroidal.sources.models import read_model_text
from centroidal.sources.point_lines import read_point_text

BLOBS = {
    "Instance1.txt": ["0,0", "0,2", "2,0", "2,2"],
    "Instance2.txt": ["10 10", "10 12", "12 10", "12 12"],
    "Instance3.txt": ["999,999"],
}


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")


def two_blob_lines(spark, scratch):
    write_files(f"{scratch}/in", BLOBS)
    return read_point_text(spark, f"{scratch}/in")


def model_rows(spark, path):
    return sorted((r["cluster_id"], r["num_points"], r["center"]) for r in read_model_text(spark, path).collect())


def points_df(spark, pts):
    return spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "line_no bigint, features array<double>")


def test_vanishing_cluster(spark):
    pts = points_df(spark, [[1.0, 1.0], [1.0, 1.0], [4.0, 4.0]])
    seeds, _ = seeding.first_k(pts, 2)
    result = lloyd.train(pts, seeds, 3)
    for t in (1, 2, 3):
        assert result.models[t] == Model((Centroid(0, 3, (2.0, 2.0)),))
    with pytest.raises(ValueError):
        lloyd.train(pts, seeds, 3, strict=True)


def test_strict_rejects_unassignable_points(spark):
    pts = points_df(spark, [[0.0, 0.0], [5.0, 5.0], [float("nan"), 0.0]])
    seeds, _ = seeding.first_k(pts, 2)
    assert lloyd.train(pts, seeds, 1).models[1].ids == [-1, 0, 1]
    with pytest.raises(ValueError):
        lloyd.train(pts, seeds, 1, strict=True)


def test_counts_sum_and_cost_never_rises(spark):
    pts = points_df(spark, [[float(i % 17), float((i * 7) % 23)] for i in range(400)])
    seeds, _ = seeding.first_k(pts, 5)
    result = lloyd.train(pts, seeds, 6, final_cost=True)
    for t in range(1, 7):
        assert result.models[t].total_points == 400
    costs = [result.costs[t].cost for t in range(7)]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_seeding_rules(spark):
    pts = points_df(spark, [[float(i), 0.0] for i in range(3)])
    for seed in (1, 2, 3):
        model, keys = seeding.replacement(pts, 3, seed=seed)
        assert keys == [0, 1, 2] and [c.num_points for c in model.centroids] == [0, 0, 0]
    with pytest.raises(ValueError):
        seeding.first_k(pts, 4)
    with pytest.raises(ValueError):
        seeding.replacement(pts, 0)


def test_replacement_favours_the_end(spark):
    k, n, trials = 3, 200, 2000
    rows = spark.range(trials).withColumnRenamed("id", "seed").crossJoin(spark.range(k, n).withColumnRenamed("id", "key"))
    text = F.concat(F.col("seed").cast("string"), F.lit(":"), F.col("key").cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint") % (k * (k + 1))
    hits = rows.withColumn("slot", h).where(F.col("slot") < k).groupBy("seed", "slot").agg(F.max("key").alias("key"))
    mean_from_end = hits.select(F.avg(F.lit(n - 1) - F.col("key"))).first()[0]
    assert 9.5 < mean_from_end < 12.5


def test_train_many_matches_single_runs(spark):
    pts = spark.createDataFrame(
        [(i % 3 + 1, [float(i % 11), float((i * 5) % 13)]) for i in range(300)], "shard int, features array<double>"
    )
    seeds = Model((Centroid(0, 0, (0.0, 0.0)), Centroid(1, 0, (10.0, 12.0)), Centroid(5, 0, (5.0, 5.0))))
    specs = [lloyd.RunSpec("a", seeds, 0, 3, 2), lloyd.RunSpec("b", seeds, 1, 2, 3)]
    many = lloyd.train_many(pts, specs, 2)
    a = lloyd.train(pts.where("shard <= 2"), seeds, 3)
    b = lloyd.train(pts, seeds, 2, start=1)
    assert many["a"].models[3].close_to(a.models[3]) and many["b"].models[2].close_to(b.models[2])


def _round_plan(spark, model):
    pts = points_df(spark, [[float(i % 7), float(i % 5)] for i in range(200)])
    return cluster_totals(pts, [model], model.dim)._jdf.queryExecution().executedPlan().toString()


def test_round_shuffles_only_totals(spark):
    plan = _round_plan(spark, Model((Centroid(0, 0, (0.0, 0.0)), Centroid(1, 0, (5.0, 5.0)))))
    assert plan.count("Exchange") == 1 and "Window" not in plan
    assert "MapInArrow" in plan[plan.index("Exchange") :]  # tasks add up their points before the shuffle


def test_round_plan_does_not_grow_with_the_model(spark):
    models = [Model(tuple(Centroid(i, 0, (float(i), 0.5)) for i in range(k))) for k in (1, 500)]
    sizes = [len(_round_plan(spark, m)) for m in models]
    assert abs(sizes[0] - sizes[1]) < 200


def test_large_model_equals_plain_rounds(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 1, (2000, 64))
    seeds = Model(tuple(Centroid(2 * i, 0, tuple(c)) for i, c in enumerate(x[:200].tolist())))
    found = lloyd.train(points_df(spark, x.tolist()), seeds, 2, final_cost=True)
    ids, centers = np.array(seeds.ids), x[:200]
    for t in (1, 2):
        distances = ((x[:, None, :] - centers[None]) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        assert math.isclose(found.costs[t - 1].cost, distances.min(axis=1).sum(), rel_tol=1e-9)
        used = np.unique(labels)
        centers, ids = np.array([x[labels == j].mean(axis=0) for j in used]), ids[used]
        assert found.models[t].ids == ids.tolist()
        assert np.allclose([c.center for c in found.models[t].centroids], centers, rtol=1e-12)
        assert [c.num_points for c in found.models[t].centroids] == [(labels == j).sum() for j in used]


def test_command_line_runs_the_whole_job(spark, scratch):
    from centroidal.cli import main

    write_files(f"{scratch}/in", BLOBS)
    assert main(["2", f"{scratch}/in/", f"{scratch}/out", "3", "2", "--init", "first"]) == 0
    assert model_rows(spark, f"{scratch}/out/cluster3") == [(0, 4, [1.0, 1.0]), (1, 4, [11.0, 11.0])]
    with pytest.raises(FileExistsError):
        main(["2", f"{scratch}/in", f"{scratch}/out", "3", "2"])
    with pytest.raises(Exception):
        main(["2", f"{scratch}/in", f"{scratch}/out2", "3", "4", "--dim", "2"])


def test_seeds_do_not_depend_on_partitioning(spark):
    pts = points_df(spark, [[float(i), float(i % 3)] for i in range(500)])
    base = seeding.replacement(pts, 4, seed=9)[1]
    for parts in (1, 3, 17):
        assert seeding.replacement(pts.repartition(parts), 4, seed=9)[1] == base


def test_fit_and_predict_on_any_table(spark):
    import centroidal

    rows = [(i, [float(i % 2) * 10.0 + (i % 3) * 0.1, 0.0]) for i in range(60)]
    rows = [(-2, None), (-1, [1.0, None])] + rows
    pts = spark.createDataFrame(rows, "row_id int, features array<double>")
    with pytest.warns(UserWarning, match="2 vectors"):
        result = centroidal.fit(pts, 2, 3, init="first", order_by="row_id")
    assert sorted(c.num_points for c in result.final.centroids) == [30, 30]
    labelled = centroidal.predict(pts, result.final)
    groups = {r["cluster_id"]: r["count"] for r in labelled.groupBy("cluster_id").count().collect()}
    assert groups[None] == 2 and sorted(v for k, v in groups.items() if k is not None) == [30, 30]
    again = centroidal.fit(pts, 2, 3, init=result.final)
    assert again.final.close_to(result.final)
    with pytest.raises(ValueError):
        centroidal.fit(pts, 2, 3)
    with pytest.raises(ValueError):  # two rows have no vector of two numbers
        centroidal.fit(pts, 2, 3, init="first", order_by="row_id", strict=True)


def test_training_points_take_the_room_of_their_numbers(spark):
    """Blocks hold the usable vectors, each shard's together, and little else."""
    rows = [([float(i), 1.0, -float(i)], i % 3) for i in range(3000)] + [([1.0, None, 2.0], 0), ([1.0], 1), (None, 2)]
    blocks = pack_points(spark.createDataFrame(rows, "features array<double>, shard int"), 3, shard_col="shard").collect()
    assert sum(len(b["vectors"]) for b in blocks) == 3000 * 3 * 8
    assert sum(b["ends"][-1] for b in blocks) == 3000 and all(b["shards"] == sorted(b["shards"]) for b in blocks)


def test_huge_centroid_leaves_no_doubt_about_the_others(monkeypatch):
    x = np.random.default_rng(1).normal(size=(500, 3))
    centers = np.array([[0.0, 0.0, 0.0], [1.0, 1.0, 1.0], [1e100, 0.0, 0.0]])
    expected = assign._nearest_exactly(x, centers)
    compared = []
    exactly = assign._nearest_exactly
    monkeypatch.setattr(assign, "_nearest_exactly", lambda a, c: compared.append(len(a)) or exactly(a, c))
    position, distance = assign.nearest_positions(x, centers)
    assert (position == expected[0]).all() and (distance == expected[1]).all()
    assert sum(compared) < 10
