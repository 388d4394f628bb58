import math

from centroidal.operators.aggregate import cluster_means, merge_means, sum_summaries

SCHEMA = "g int, num_points bigint, center array<double>"


def rows(df):
    return {r["g"]: (r["num_points"], r["center"]) for r in df.collect()}


def test_weighted_merge_and_plain_sum(spark):
    df = spark.createDataFrame([(0, 1, [0.0, 0.0]), (0, 3, [4.0, 8.0])], SCHEMA)
    assert rows(merge_means(df, ["g"])) == {0: (4, [3.0, 6.0])}
    assert rows(sum_summaries(df, ["g"])) == {0: (4, [4.0, 8.0])}


def test_merge_ignores_zero_counts_and_nulls_ragged(spark):
    df = spark.createDataFrame(
        [(0, 0, []), (0, 2, [1.0, 1.0]), (1, 1, [1.0, 2.0]), (1, 1, [1.0]), (2, 0, [5.0])], SCHEMA
    )
    got = rows(merge_means(df, ["g"]))
    assert got[0] == (2, [1.0, 1.0])
    assert got[1] == (2, None)
    assert 2 not in got


def test_sum_empty_centres(spark):
    df = spark.createDataFrame([(0, 0, []), (0, 2, [1.0, 1.0]), (1, 0, []), (2, 1, [1.0]), (2, 1, [1.0, 2.0])], SCHEMA)
    got = rows(sum_summaries(df, ["g"]))
    assert got[0] == (2, [1.0, 1.0])
    assert got[1] == (0, [])
    assert got[2] == (2, None)


def test_nan_centre_propagates(spark):
    df = spark.createDataFrame([(0, 1, [math.nan, 1.0]), (0, 1, [1.0, 1.0])], SCHEMA)
    n, c = rows(merge_means(df, ["g"]))[0]
    assert n == 2 and math.isnan(c[0]) and c[1] == 1.0


def test_merge_equals_direct_mean(spark):
    pts = [(i % 3, [float(i), float(i * i % 7)]) for i in range(60)]
    direct = cluster_means(spark.createDataFrame(pts, "g int, features array<double>"), ["g"], "features", 2)
    parts = {}
    for i, (g, v) in enumerate(pts):
        parts.setdefault((g, i % 4), []).append(v)
    partial = [(g, len(vs), [sum(x[0] for x in vs) / len(vs), sum(x[1] for x in vs) / len(vs)]) for (g, _), vs in parts.items()]
    merged = rows(merge_means(spark.createDataFrame(partial, SCHEMA), ["g"]))
    for r in direct.collect():
        n, c = merged[r["g"]]
        assert n == r["num_points"]
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(c, r["center"]))
