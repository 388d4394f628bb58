import math
import re

import pytest
from pyspark.sql import functions as F

from centroidal.functions.numbers import is_plain_point, parse_vector, vector_text
from centroidal.plans.point_files import ingest
from centroidal.sources.models import parse_model_line
from centroidal.sources.point_lines import classify, quarantine, valid_points

# Made-up lines for the test, many deliberately malformed.
GRAMMAR = [
    ("1,2", [1.0, 2.0]),
    ("1 2", [1.0, 2.0]),
    ("1,2,", [1.0, 2.0]),
    ("1,2  ", [1.0, 2.0]),
    ("1,\t2", [1.0, 2.0]),
    ("1f,2D", [1.0, 2.0]),
    ("1,2 3", [1.0, 2.0, 3.0]),
    ("1e3,-.5", [1000.0, -0.5]),
    ("0x1p3,+1", [8.0, 1.0]),
    ("NaN,Infinity", [math.nan, math.inf]),
    ("nan,inf,-INF,-nan", [math.nan, math.inf, -math.inf, math.nan]),
    ("1, 2", None),
    (" 1,2", None),
    ("", None),
    ("1\t2", None),
    ("x,y", None),
    (",", None),
    (" ", None),
    ("\ufeff1,2", None),
    ("1,,2", None),
    ("N/A", None),
]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return len(a) == len(b) and all((math.isnan(x) and math.isnan(y)) or x == y for x, y in zip(a, b))


def test_line_grammar(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(GRAMMAR)], "i int, line string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_vector(F.col("line")).alias("v")).collect()}
    for i, (line, want) in enumerate(GRAMMAR):
        assert _same(got[i], want), (line, got[i], want)


def test_long_line_is_parsed(spark):
    line = ",".join(["1.5"] * 20000)
    r = spark.createDataFrame([(line,)], "line string").select(parse_vector(F.col("line")).alias("v")).first()
    assert len(r["v"]) == 20000


@pytest.mark.parametrize(
    "line,reason",
    [
        ("1,2,3,4,5,6", None),
        ("1 2 3 4 5 6 ", None),
        ("", "empty"),
        (", ,", "empty"),
        ("1, 2,3,4,5,6", "not_a_number"),
        ("turnover_k,ret_1d,vol_20d,hold_days,leverage,trades", "not_a_number"),
        ("1,2,3,4,5", "wrong_dimension"),
        ("1,2,3,4,5,6,7", "wrong_dimension"),
    ],
)
def test_reasons(spark, line, reason):
    df = spark.createDataFrame([("f", 0, line)], "file_name string, line_no bigint, line string")
    r = classify(df, 6).first()
    assert r["reason"] == reason
    assert (r["features"] is None) == (reason is not None)


def test_points_are_parsed_in_generated_code(spark, tmp_path):
    """A lambda in the generator would have Spark interpret it, and reasons nobody reads need not be worked out."""
    path = str(tmp_path / "lines")
    spark.createDataFrame([("f", 0, "1,2")], "file_name string, line_no int, line string").write.parquet(path)
    plan = valid_points(spark.read.parquet(path), 2)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\*\(\d+\) Generate", plan) and "not_a_number" not in plan


def test_odd_lines_among_points(spark):
    """Made-up lines: missing, signed NaN, words with an n, and numbers of the right count beside unreadable ones."""
    texts = [None, "-NAN,2", "1 +nan", "-nan,n", "Infinity,nan", "one,2", "1,,2", "N", "3,4", "3,4"]
    df = spark.createDataFrame([("f", i, text) for i, text in enumerate(texts)], "file_name string, line_no int, line string")
    rows = {r["line_no"]: (r["reason"], str(r["features"])) for r in classify(df, 2).collect()}
    points = {0: "None", 1: "[nan, 2.0]", 2: "[1.0, nan]", 4: "[inf, nan]", 8: "[3.0, 4.0]", 9: "[3.0, 4.0]"}
    assert rows == {i: (None, points[i]) if i in points else ("not_a_number", "None") for i in range(len(texts))}
    assert {r["line_no"]: str(r["features"]) for r in valid_points(df, 2).collect()} == points


def test_model_line_uses_id_after_tab(spark):
    df = spark.createDataFrame([("9\t0,2,1.0,2.0",), ("3\t3,0,1.0E-4,-0.0,NaN,Infinity",)], "line string")
    rows = df.select(parse_model_line(F.col("line")).alias("m")).select("m.*").collect()
    assert (rows[0]["key"], rows[0]["cluster_id"], rows[0]["num_points"], rows[0]["center"]) == ("9", 0, 2, [1.0, 2.0])
    c = rows[1]["center"]
    assert c[0] == 1e-4 and math.copysign(1, c[1]) == -1 and math.isnan(c[2]) and c[3] == math.inf


def test_bad_model_line_fails(spark):
    df = spark.createDataFrame([("no tab here",)], "line string")
    with pytest.raises(Exception):
        df.select(parse_model_line(F.col("line")).alias("m")).collect()


def test_java_number_text(spark):
    df = spark.createDataFrame([([1.0, 1e7, 0.001, 0.0001, -0.0, math.nan, -math.inf],)], "v array<double>")
    assert df.select(vector_text(F.col("v")).alias("t")).first()["t"] == "1.0,1.0E7,0.001,1.0E-4,-0.0,NaN,-Infinity"


def test_plain_points_are_points(spark):
    """No line that is taken for a point unread may turn out to be none; made-up lines."""
    texts = [*(text for text, _ in GRAMMAR), "1,2\n", "1e999,-2", "1,2, ,", "1.,2", "12", "1.5 -2e-3", None]
    df = spark.createDataFrame([(f"a{i}", i, text) for i, text in enumerate(texts)], "file_name string, line_no int, line string")
    rows = classify(df, 2).select("line", "reason", is_plain_point(F.col("line"), 2).alias("plain")).collect()
    assert all(r["reason"] is None for r in rows if r["plain"])
    assert {"1,2", "1,2,", "1 2", "1.5 -2e-3"} <= {r["line"] for r in rows if r["plain"]}
    bad = [r["line"] for r in rows if r["reason"] is not None]
    assert sorted(map(str, bad)) == sorted(str(r["line"]) for r in quarantine(df, 2).collect())


def test_ingest_holds_no_lines_in_memory(spark, scratch, monkeypatch):
    df = spark.createDataFrame([("a", 0, "1,2"), ("a", 1, "x")], "file_name string, line_no int, line string")
    monkeypatch.setattr(type(df), "persist", lambda *_: pytest.fail("lines are cached"))
    points, others = ingest(df, scratch, 2)
    assert [tuple(r) for r in spark.read.parquet(points).collect()] == [("a", 0, [1.0, 2.0])]
    assert [tuple(r) for r in spark.read.parquet(others).collect()] == [("a", 1, "x", "not_a_number")]
