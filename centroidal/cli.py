"""Command line: ``python -m centroidal K INPUT OUTPUT ROUNDS FILES [--seed S] [--init first|replacement]``.

Reads ``INPUT/Instance1.txt`` … ``INPUT/Instance<FILES>.txt``, trains k-means
for exactly ROUNDS rounds with seeds from file 1, saves ``OUTPUT/cluster0`` …
``OUTPUT/cluster<ROUNDS>``, writes the quarantine of unreadable lines and the
labelled points (``OUTPUT/result``, sorted by cluster id).  Arguments are
checked, and an existing OUTPUT refused, before anything is written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from centroidal.plans.end_to_end import check_parameters, run_files
from centroidal.plans.workspace import exists
from centroidal.sources.point_lines import read_point_text, shard_name


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="centroidal", description="k-means over point text files")
    p.add_argument("k", type=int)
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("rounds", type=int)
    p.add_argument("files", type=int)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--init", choices=["replacement", "first"], default="replacement")
    p.add_argument("--dim", type=int, help="numbers per point; by default as on the first clean line of file 1")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    check_parameters(args.k, args.rounds, args.files)
    spark = SparkSession.builder.appName("centroidal").getOrCreate()
    output = args.output.rstrip("/")
    if exists(spark, output):
        raise FileExistsError(f"output folder exists: {output}")
    inputs = [f"{args.input.rstrip('/')}/{shard_name(i)}" for i in range(1, args.files + 1)]
    lines = read_point_text(spark, inputs)
    labels = run_files(lines, output, k=args.k, rounds=args.rounds, seed=args.seed, init=args.init, dim=args.dim)
    counts = labels.groupBy("cluster_id").count().orderBy("cluster_id").collect()
    for r in counts:
        print(f"cluster {r['cluster_id']}: {r['count']} points")
    return 0
