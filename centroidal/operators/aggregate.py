"""Per-cluster aggregates: means of points, weighted merges and plain sums.

Fixed-length vectors are summed one element per aggregate column, which keeps
whole-stage codegen and map-side partial aggregation: only one partial row per
group and task crosses the shuffle.  Summaries whose centres may differ in
length are exploded to ``(group, position, value)`` first, summed, and
reassembled from at most d values per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def cluster_means(df: DataFrame, keys: list[str], features: str, dim: int) -> DataFrame:
    """``keys…, num_points, center``: count and element-wise mean per group.

    Rows must carry ``dim`` non-NULL elements; NaN and infinities follow IEEE sums.
    """
    f = F.col(features)
    sums = [F.sum(F.get(f, i)).alias(f"_s{i}") for i in range(dim)]
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("num_points"), *sums)
    n = F.col("num_points").cast("double")
    return agg.select(*keys, "num_points", F.array(*[F.col(f"_s{i}") / n for i in range(dim)]).alias("center"))


def _exploded_sums(df: DataFrame, keys: list[str], n_col: str, center_col: str, weighted: bool) -> DataFrame:
    """Per group and position: Σ value (or Σ n·value), plus count and length range."""
    n = F.col(n_col)
    value = F.col("_v") * n.cast("double") if weighted else F.col("_v")
    elements = df.select(*keys, n_col, F.posexplode(center_col).alias("_pos", "_v")).groupBy(*keys, "_pos").agg(
        F.sum(value).alias("_sum")
    )
    return elements


def merge_means(df: DataFrame, keys: list[str], n_col: str = "num_points", center_col: str = "center") -> DataFrame:
    """Weighted merge of partial means: n = Σnᵢ, centre = Σ(nᵢ·cᵢ) ÷ n.

    Rows with n = 0 are ignored.  The centre is NULL when the contributing
    centres differ in length.
    """
    live = df.where(F.col(n_col) != 0)
    return _assemble(live, keys, n_col, center_col, weighted=True, divide=True, skip_empty=False)


def sum_summaries(df: DataFrame, keys: list[str], n_col: str = "num_points", center_col: str = "center") -> DataFrame:
    """Plain sums: n = Σnᵢ and centre = Σcᵢ, neither weighted nor divided.

    Empty centres add nothing; the centre is NULL when non-empty centres differ in
    length and empty when every centre is empty.
    """
    return _assemble(df, keys, n_col, center_col, weighted=False, divide=False, skip_empty=True)


def _assemble(df, keys, n_col, center_col, weighted, divide, skip_empty):
    size = F.size(center_col)
    nonempty = F.when(size > 0, size) if skip_empty else size
    groups = df.groupBy(*keys).agg(
        F.sum(n_col).alias("num_points"),
        F.min(nonempty).alias("_lo"),
        F.max(nonempty).alias("_hi"),
    )
    sums = _exploded_sums(df, keys, n_col, center_col, weighted)
    vectors = sums.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_pos", "_sum"))).alias("_elems"))
    joined = groups.join(vectors, keys, "left")
    vec = F.transform(F.col("_elems"), lambda e: e["_sum"])
    if divide:
        n = F.col("num_points").cast("double")
        vec = F.transform(vec, lambda x: x / n)
    center = F.when(F.col("_lo").isNull() | (F.col("_hi") == 0), F.array().cast("array<double>")).when(
        F.col("_lo") == F.col("_hi"), vec
    )
    return joined.select(*keys, F.col("num_points").cast("bigint").alias("num_points"), center.alias("center"))
