import math

from pyspark.sql import functions as F

from centroidal.functions.vectors import add_vectors, divide_vector, scale_vector, squared_distance


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("r")).first()["r"]


def test_arithmetic(spark):
    s = "a array<double>, b array<double>, n bigint"
    row = ([1.0, 2.0], [4.0, 6.0], 3)
    assert one(spark, add_vectors(F.col("a"), F.col("b")), s, row) == [5.0, 8.0]
    assert one(spark, scale_vector(F.col("a"), F.col("n")), s, row) == [3.0, 6.0]
    assert one(spark, divide_vector(F.col("a"), F.lit(2)), s, row) == [0.5, 1.0]
    assert one(spark, squared_distance(F.col("a"), F.col("b")), s, row) == 25.0


def test_divide_by_zero_is_ieee(spark):
    r = one(spark, divide_vector(F.col("a"), F.col("n")), "a array<double>, n bigint", ([1.0, -1.0, 0.0], 0))
    assert r[0] == math.inf and r[1] == -math.inf and math.isnan(r[2])


def test_mismatches_give_null(spark):
    s = "a array<double>, b array<double>"
    assert one(spark, squared_distance(F.col("a"), F.col("b")), s, ([1.0], [1.0, 2.0])) is None
    assert one(spark, add_vectors(F.col("a"), F.col("b")), s, ([1.0, None], [1.0, 2.0])) is None
    assert one(spark, add_vectors(F.col("a"), F.col("b")), s, (None, [1.0, 2.0])) is None


def test_zero_count_times_infinity_is_nan(spark):
    r = one(spark, scale_vector(F.col("a"), F.col("n")), "a array<double>, n bigint", ([math.inf, 2.0], 0))
    assert math.isnan(r[0]) and r[1] == 0.0
