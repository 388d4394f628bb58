"""Queries whose output is not fixed row by row: laws, brute force and round trips."""

import math

import numpy as np

from centroidal.operators.assign import nearest_positions
from centroidal.plans import labelling
from centroidal.sources.point_lines import LINE_CLASSES_SQL
from compare import duck


def valid_matrix(tables_dir):
    rows = duck(tables_dir).execute(f"WITH {LINE_CLASSES_SQL} SELECT features FROM valid_lines").fetchall()
    return np.array([r[0] for r in rows], dtype=np.float64)


def test_written_labels_read_back_exactly(spark, small_dir):
    lines = labelling.sink_assignments(spark, small_dir).collect()
    labels = labelling.labelled_lines(spark, small_dir).collect()
    want = sorted((r["cluster_id"], tuple(r["features"])) for r in labels)
    got = []
    for r in lines:
        cid, text = r["line"].split("\t")
        assert int(cid) == r["cluster_id"]
        got.append((r["cluster_id"], tuple(float(v) for v in text.split(","))))
    got.sort()
    assert len(got) == len(want)
    assert all(a[0] == b[0] and all(x == y or (x != x and y != y) for x, y in zip(a[1], b[1])) for a, b in zip(got, want))
