"""Random lines: the Spark parser and the independent DuckDB grammar must agree."""

import math
import random

import duckdb

from centroidal.sources.point_lines import LINE_CLASSES_SQL, classify

# Made-up tokens for the test: valid number spellings mixed with deliberately malformed ones.
TOKENS = [
    "1", "-2", "+3", "0.5", ".5", "5.", "-.25", "1e3", "1E-4", "-2.5e+2", "1f", "2D", "3.5d", "-1F",
    "0x1p3", "0X1.8P1", "-0x.8p2", "NaN", "-NaN", "Infinity", "-Infinity", "nan", "INF", "-inf", "+Inf",
    "1e400", "8.862599999999999E-4", "1e", "0x1", "e5", "--1", "1..2", "N/A", "null", "#VALUE!", "x", "",
    "\t4", "5\t", "\x016", "\ufeff7", "\xa08",
]
DELIMITERS = [",", " ", ", ", ",,", "\t", ";"]


def random_line(rnd):
    n = rnd.choice([0, 1, 2, 5, 6, 6, 6, 6, 7])
    parts = []
    for i in range(n):
        parts.append(rnd.choice(TOKENS))
        if i < n - 1:
            parts.append(rnd.choice(DELIMITERS) if rnd.random() < 0.15 else rnd.choice([",", " "]))
    tail = rnd.choice(["", "", "", ",", "  ", ",,", " ,"])
    head = rnd.choice(["", "", "", "", " "])
    return head + "".join(parts) + tail


def test_spark_and_duckdb_read_lines_alike(spark):
    rnd = random.Random(20250101)
    lines = [("Instance1.txt", i, random_line(rnd)) for i in range(3000)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    mine = {r["line_no"]: (r["reason"], r["features"]) for r in classify(df, 6).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE point_lines (file_name VARCHAR, line_no BIGINT, line VARCHAR)")
    con.executemany("INSERT INTO point_lines VALUES (?, ?, ?)", lines)
    theirs = {
        r[0]: (r[1], r[2])
        for r in con.execute(f"WITH {LINE_CLASSES_SQL} SELECT line_no, reason, features FROM line_classes").fetchall()
    }
    reasons = set()
    for i, line, in ((ln[1], ln[2]) for ln in lines):
        a, b = mine[i], theirs[i]
        reasons.add(a[0])
        assert a[0] == b[0], (repr(line), a, b)
        if a[1] is not None:
            assert len(a[1]) == len(b[1]) and all(
                x == y or (math.isnan(x) and math.isnan(y)) for x, y in zip(a[1], b[1])
            ), (repr(line), a, b)
    assert reasons == {None, "empty", "not_a_number", "wrong_dimension"}
