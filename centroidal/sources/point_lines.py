"""Point files: one point per line, numbers split by one comma or one space.

Trailing commas and spaces are dropped, then the line splits at every single
comma or space, so ``'1, 2'``, a leading space and double delimiters leave an
empty token that is not a number.  Tokens are read as JVM doubles (see
``centroidal.functions.numbers``).

``classify`` gives each line its vector and, when it cannot be a point of the
expected dimension, a reason; ``valid_points`` and ``quarantine`` split the
table on that reason, so every line lands in exactly one of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.functions.numbers import is_plain_point, line_problem, line_tokens, parse_tokens, parse_vector

POINT_DIM = 6
BROADCAST_SPLITS = 100_000
FILE_PATTERN = r"^Instance([0-9]+)\.txt$"


def file_number(file_name) -> F.Column:
    """The N of ``Instance<N>.txt`` as an int (NULL for other names)."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.nullif(F.regexp_extract(col, FILE_PATTERN, 1), F.lit("")).cast("int")


def shard_name(n: int) -> str:
    return f"Instance{n}.txt"


def scan_points(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with ``features``: its numbers of any count, or NULL when unreadable."""
    return lines.withColumn("features", parse_vector(F.col(line_col)))


def classify(lines: DataFrame, dim: int = POINT_DIM, line_col: str = "line") -> DataFrame:
    """Adds ``reason`` (NULL for a valid point) and ``features`` (NULL unless valid).

    The parsed tokens come out of a one-row generator and both outputs are worked
    out above it.  Filters on ``reason`` therefore stay above the parse: Catalyst
    cannot push them down and repeat the parse inside the filter.  It does drop
    the reasons where only valid points are kept.
    """
    parsed = lines.select("*", F.explode(F.array(parse_tokens(line_tokens(F.col(line_col))))).alias("_values"))
    reason = line_problem(F.col("_values"), dim)
    return parsed.select(*lines.columns, reason.alias("reason"), F.when(reason.isNull(), F.col("_values")).alias("features"))


def valid_points(lines: DataFrame, dim: int = POINT_DIM, line_col: str = "line") -> DataFrame:
    """``file_name, line_no, features`` for every line that is a ``dim``-number point."""
    c = classify(lines, dim, line_col)
    return c.where(F.col("reason").isNull()).select("file_name", "line_no", "features")


def quarantine(lines: DataFrame, dim: int = POINT_DIM, line_col: str = "line") -> DataFrame:
    """``file_name, line_no, line, reason`` for every line that is not a valid point.

    Most lines are plainly points; only the others are parsed.
    """
    c = classify(lines.where(~is_plain_point(F.col(line_col), dim)), dim, line_col)
    return c.where(F.col("reason").isNotNull()).select("file_name", "line_no", F.col(line_col).alias("line"), "reason")


def found_dimension(lines: DataFrame) -> int:
    """How many numbers are on the first line that holds only numbers."""
    first = scan_points(lines).where(F.col("features").isNotNull()).orderBy("line_no").select(F.size("features")).first()
    if first is None:
        raise ValueError("no line holds only numbers")
    return first[0]


def shard_lines(lines: DataFrame, n_files: int) -> DataFrame:
    """Rows of files ``Instance1.txt`` … ``Instance<n_files>.txt``, tagged with ``shard``.

    Raises when one of those files has no line at all.
    """
    if n_files < 1:
        raise ValueError(f"file count must be at least 1, got {n_files}")
    names = [shard_name(i) for i in range(1, n_files + 1)]
    picked = lines.where(F.col("file_name").isin(names)).withColumn("shard", file_number("file_name"))
    present = {r["file_name"] for r in picked.select("file_name").distinct().collect()}
    missing = [n for n in names if n not in present]
    if missing:
        raise FileNotFoundError(f"missing point files: {missing[:5]}{'…' if len(missing) > 5 else ''}")
    return picked


def read_point_text(spark: SparkSession, paths, keep_path: bool = False) -> DataFrame:
    """Read point text files as ``file_name, line_no, line`` (and ``path``).

    The text source has no row index, so line numbers are rebuilt from the file
    splits: rows of one split are consecutive in their task, a split's first line
    number is the count of lines in earlier splits of the same file, and that
    offset table has one row per split, so no file is ever funnelled through one
    task.  Up to ``BROADCAST_SPLITS`` splits the lines aren't shuffled either.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_path", "_blk").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    offsets = offsets.select("_path", "_blk", "_first", "_offset")
    if len(raw.inputFiles()) + raw.rdd.getNumPartitions() <= BROADCAST_SPLITS:  # a split begins with a file or a task
        offsets = F.broadcast(offsets)
    lines = raw.join(offsets, ["_path", "_blk"])
    cols = ["file_name", (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("line_no"), "line"]
    if keep_path:
        cols.insert(0, F.col("_path").alias("path"))
    return lines.select(*cols)


# DuckDB SQL for the same line grammar, written independently of
# Spark's cast: regular expressions for the JVM double forms, with hex floats
# and f/d suffixes converted by hand.  ``LINE_CLASSES_SQL`` is a list of CTEs
# ending in ``line_classes(file_name, line_no, line, n_tokens, reason, features)``.
_TRIM = r"regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_DEC = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?'"
_HEX = r"'[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?'"
_HEXPARTS = r"'0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)'"
_PARSE = f"""CASE
      WHEN regexp_full_match(u, '(?i)[+-]?nan') THEN 'NaN'::DOUBLE
      WHEN regexp_full_match(u, '(?i)[+]?(inf|infinity)') THEN 'Infinity'::DOUBLE
      WHEN regexp_full_match(u, '(?i)-(inf|infinity)') THEN '-Infinity'::DOUBLE
      WHEN regexp_full_match(u, {_DEC}) THEN CAST(regexp_replace(u, '[fFdD]$', '') AS DOUBLE)
      WHEN regexp_full_match(u, {_HEX}) THEN
        (CASE WHEN starts_with(u, '-') THEN -1.0 ELSE 1.0 END)
        * CAST(('0x' || regexp_extract(u, {_HEXPARTS}, 1) || regexp_extract(u, {_HEXPARTS}, 2)) AS BIGINT)
        / pow(16.0, length(regexp_extract(u, {_HEXPARTS}, 2)))
        * pow(2.0, CAST(regexp_extract(u, {_HEXPARTS}, 3) AS INTEGER))
    END"""

LINE_CLASSES_SQL = f"""
line_split AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_replace(line, '[, ]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[, ]+$', ''), '[, ]') END AS toks
  FROM point_lines
),
line_values AS (
  SELECT file_name, line_no, line, toks,
         list_transform(list_transform(toks, lambda t: {_TRIM}), lambda u: {_PARSE}) AS vals
  FROM line_split
),
line_classes AS (
  SELECT file_name, line_no, line, len(toks) AS n_tokens,
         CASE WHEN len(toks) = 0 THEN 'empty'
              WHEN len(list_filter(vals, lambda v: v IS NULL)) > 0 THEN 'not_a_number'
              WHEN len(toks) <> 6 THEN 'wrong_dimension' END AS reason,
         CASE WHEN len(toks) > 0 AND len(list_filter(vals, lambda v: v IS NULL)) = 0 THEN vals END AS features
  FROM line_values
),
valid_lines AS (
  SELECT file_name, line_no, features FROM line_classes WHERE reason IS NULL
)"""

SCAN_POINTS_SQL = f"WITH {LINE_CLASSES_SQL}\nSELECT file_name, line_no, features FROM line_classes"

INGEST_POINT_FILES_SQL = f"WITH {LINE_CLASSES_SQL}\nSELECT file_name, line_no, features FROM valid_lines"

QUARANTINE_BAD_LINES_SQL = (
    f"WITH {LINE_CLASSES_SQL}\nSELECT file_name, line_no, line, reason FROM line_classes WHERE reason IS NOT NULL"
)

SHARD_LINE_STATS_SQL = f"""WITH {LINE_CLASSES_SQL}
SELECT file_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_points,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS n_bad,
       count(DISTINCT line)::BIGINT AS n_distinct,
       min(line_no)::BIGINT AS first_line_no, max(line_no)::BIGINT AS last_line_no
FROM line_classes GROUP BY file_name"""

SCAN_POINT_SHARDS_SQL = f"""WITH {LINE_CLASSES_SQL}
SELECT CAST(regexp_extract(file_name, '^Instance([0-9]+)\\.txt$', 1) AS INTEGER) AS shard, line_no, features
FROM valid_lines
WHERE regexp_full_match(file_name, 'Instance([1-9]|10)\\.txt')"""


def label_line(cluster_id: F.Column, features: F.Column) -> F.Column:
    """``id<TAB>x1,…,xd`` with JVM number text."""
    from centroidal.functions.numbers import vector_text

    return F.concat(cluster_id.cast("string"), F.lit("\t"), vector_text(features))


def in_size_order(lines: DataFrame, keys: list[str], sizes: dict[int, int], tasks: int) -> DataFrame:
    """``lines`` ascending by cluster id over ``tasks`` even partitions, and by all ``keys`` within each.

    ``sizes`` has the number of lines of every cluster.  They tell which
    partitions a cluster fills, so no line is read to find that out; a large
    cluster spans several, its lines dealt out by their keys.
    """
    clusters = sorted(sizes)
    room = np.array([sizes[c] for c in clusters], dtype=float) * tasks / sum(sizes.values())
    first = np.append(0.0, room.cumsum()[:-1])  # exactly where the cluster before ends, so rounding can't mix them up
    places = pa.table({"cluster_id": pa.array(clusters, pa.int32()), "_first": first, "_room": room})
    placed = lines.join(F.broadcast(lines.sparkSession.createDataFrame(places)), "cluster_id", "left")
    part = F.pmod(F.xxhash64(*keys), F.lit(1 << 20)) / F.lit(1 << 20)  # from 0 to below 1
    place = F.coalesce((F.col("_first") + F.col("_room") * part).cast("int"), F.lit(0))  # lines without a cluster come first
    return placed.repartitionById(tasks, F.least(place, F.lit(tasks - 1))).sortWithinPartitions(*keys)


def write_labels_text(
    labelled: DataFrame, path: str, then_by: list | None = None, sizes: dict[int, int] | None = None, tasks: int = 1
) -> None:
    """Write labelled points as text, globally ascending by cluster id.

    The part files' name order is the id order, and a cluster that holds a large
    share of the points is split over several of them by the keys ``then_by``;
    points are never gathered into one file.  With the ``sizes`` of all clusters
    the rows are read once and written by ``tasks`` tasks.  Without them a
    range-partitioned sort reads its rows twice, so they should come from a
    saved table.
    """
    from centroidal.plans.workspace import exists

    spark = labelled.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    then = [(F.col(c) if isinstance(c, str) else c).alias(f"_key{i}") for i, c in enumerate(then_by or [])]
    keys = ["cluster_id", *[f"_key{i}" for i in range(len(then))]]
    lines = labelled.select("cluster_id", *then, label_line(F.col("cluster_id"), F.col("features")).alias("value"))
    ordered = in_size_order(lines, keys, sizes, tasks) if sizes else lines.orderBy(*keys)
    ordered.select("value").write.text(path)


def read_labels_text(spark: SparkSession, path: str) -> DataFrame:
    """Labelled text back as ``cluster_id, line``."""
    raw = spark.read.text(path)
    return raw.select(F.split(F.col("value"), "\t", 2).getItem(0).cast("int").alias("cluster_id"), F.col("value").alias("line"))


def read_point_shards(spark: SparkSession, directory: str, n_files: int) -> DataFrame:
    """Text files ``Instance1.txt`` … ``Instance<n_files>.txt`` of ``directory`` as one bag.

    The files are named explicitly (no glob), so other files in the folder are
    ignored and a missing one fails the read.  Rows carry ``shard`` (the file
    number), ``file_name``, ``line_no`` and ``line``.
    """
    if n_files < 1:
        raise ValueError(f"file count must be at least 1, got {n_files}")
    base = directory.rstrip("/")
    lines = read_point_text(spark, [f"{base}/{shard_name(i)}" for i in range(1, n_files + 1)])
    return lines.withColumn("shard", file_number("file_name"))
