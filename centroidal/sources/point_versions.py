"""Delivered point versions and the current points table.

A point is delivered as ``(point_id, revision)`` versions; a version may arrive
more than once, identically, and corrections carry a higher revision.  The
current table keeps, per point, the row with the highest revision.  It is a
``max_by`` aggregate keyed by ``point_id``: partial aggregation drops repeats
before the shuffle, and the result does not depend on delivery order or
batching, so re-applying deliveries changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import is_fixed_clean

VERSION_COLUMNS = ["point_id", "revision", "account", "observed_at", "loaded_at", "features"]
VERSION_SCHEMA = "point_id long, revision int, account string, observed_at timestamp, loaded_at timestamp, features array<double>"


def normalize_account(account: Column) -> Column:
    """Account codes compare after trimming spaces and upper-casing; NULL stays NULL."""
    return F.upper(F.trim(account))


def current_points(deliveries: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per ``point_id``: its highest revision, account normalised."""
    rows = deliveries.select(*VERSION_COLUMNS).withColumn("account", normalize_account(F.col("account")))
    if existing is not None:
        rows = existing.select(*VERSION_COLUMNS).unionByName(rows)
    other = [c for c in VERSION_COLUMNS if c != "point_id"]
    best = rows.groupBy("point_id").agg(F.max_by(F.struct(*other), F.col("revision")).alias("_v"))
    return best.select("point_id", *[F.col(f"_v.{c}").alias(c) for c in other])


def first_and_last(deliveries: DataFrame, extra: list[str]) -> DataFrame:
    """Points with more than one distinct revision: lowest and highest revision rows.

    Returns ``point_id, old_revision, new_revision`` plus ``old_<c>``/``new_<c>``
    for each column in ``extra``.
    """
    payload = F.struct("revision", *extra)
    g = deliveries.groupBy("point_id").agg(
        F.min_by(payload, F.col("revision")).alias("_old"),
        F.max_by(payload, F.col("revision")).alias("_new"),
    )
    g = g.where(F.col("_old.revision") != F.col("_new.revision"))
    cols = [
        "point_id",
        F.col("_old.revision").alias("old_revision"),
        F.col("_new.revision").alias("new_revision"),
    ]
    for c in extra:
        cols += [F.col(f"_old.{c}").alias(f"old_{c}"), F.col(f"_new.{c}").alias(f"new_{c}")]
    return g.select(*cols)


def usable(points: DataFrame, dim: int, features: str = "features") -> DataFrame:
    return points.where(is_fixed_clean(F.col(features), dim))
