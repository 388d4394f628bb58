"""Initial centroids.

``first_k`` takes the first k points in a unique order.  ``replacement`` adds
the classic single-pass rule: after the first k, each later point replaces a
uniformly chosen slot with probability 1/(k+1), the last replacement winning.
One draw h = hash(seed, key) mod k(k+1) per point decides both at once (the
point replaces slot h when h < k), so the rule runs in parallel: filter, then
keep the latest point per slot with a partial ``max_by`` aggregate.  The hash is
the first 15 hex digits of ``md5('<seed>:<key>')``, so the choice does not
depend on partitioning and can be repeated in any engine.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.operators.model import Centroid, Model


def seed_hash(seed, key: Column) -> Column:
    """The first 15 hex digits of md5('<seed>:<key>') as a non-negative bigint."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def _first_rows(points: DataFrame, k: int, order_by: str, features: str):
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    rows = points.select(F.col(order_by).alias("_key"), F.col(features).alias("_f")).orderBy("_key").limit(k).collect()
    if len(rows) < k:
        raise ValueError(f"need at least {k} points to seed, found {len(rows)}")
    return rows


def first_k(points: DataFrame, k: int, order_by: str = "line_no", features: str = "features"):
    """Slots 0…k−1 hold the first k points by ``order_by``; returns (model, keys)."""
    rows = _first_rows(points, k, order_by, features)
    model = Model(tuple(Centroid(i, 0, tuple(r["_f"])) for i, r in enumerate(rows)))
    return model, [r["_key"] for r in rows]


def replacement(
    points: DataFrame,
    k: int,
    seed: int | None = None,
    order_by: str = "line_no",
    features: str = "features",
):
    """The replacement rule over ``points`` in ``order_by`` order; returns (model, keys).

    ``seed=None`` draws a fresh random seed.
    """
    if seed is None:
        seed = secrets.randbits(62)
    rows = _first_rows(points, k, order_by, features)
    slots = {i: (r["_key"], tuple(r["_f"])) for i, r in enumerate(rows)}
    last_key = rows[-1]["_key"]
    winners = (
        points.where(F.col(order_by) > F.lit(last_key))
        .select(F.col(order_by).alias("_key"), F.col(features).alias("_f"))
        .withColumn("_slot", seed_hash(seed, F.col("_key")) % F.lit(k * (k + 1)))
        .where(F.col("_slot") < k)
        .groupBy("_slot")
        .agg(F.max_by(F.struct("_key", "_f"), F.col("_key")).alias("_w"))
        .collect()
    )
    for w in winners:
        slots[int(w["_slot"])] = (w["_w"]["_key"], tuple(w["_w"]["_f"]))
    model = Model(tuple(Centroid(i, 0, slots[i][1]) for i in range(k)))
    return model, [slots[i][0] for i in range(k)]


def replacement_each(
    points: DataFrame, wanted: list[tuple[int, int]], order_by: str = "line_no", features: str = "features"
) -> list[Model | None]:
    """The replacement rule for many pairs ``(k, seed)`` in two passes over ``points``; None where there are fewer than k."""
    ranked = points.select(F.col(order_by).alias("_key"), F.col(features).alias("_f"))
    first = ranked.orderBy("_key").limit(max((k for k, _ in wanted), default=0)).collect()
    draws = []
    for number, (k, seed) in enumerate(wanted):
        if 1 <= k <= len(first):
            slot = F.when(F.col("_key") > F.lit(first[k - 1]["_key"]), F.col(f"_hash{seed}") % F.lit(k * (k + 1)))
            draws.append(F.struct(F.lit(number).alias("_number"), slot.alias("_slot"), F.lit(k).alias("_k")))
    if not draws:
        return [None] * len(wanted)
    hashes = {seed: seed_hash(seed, F.col("_key")).alias(f"_hash{seed}") for _, seed in wanted}
    later = ranked.select("_key", "_f", *hashes.values()).select("_key", "_f", F.inline(F.array(*draws))).where("_slot < _k")
    winners = later.groupBy("_number", "_slot").agg(F.max_by("_f", "_key").alias("_f")).collect()
    slots = [[r["_f"] for r in first[:k]] if 1 <= k <= len(first) else None for k, _ in wanted]
    for w in winners:
        slots[w["_number"]][w["_slot"]] = w["_f"]
    return [found and Model(tuple(Centroid(i, 0, tuple(f)) for i, f in enumerate(found))) for found in slots]
