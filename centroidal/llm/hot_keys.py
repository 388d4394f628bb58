"""Joins that stay even when one key holds a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000


def join_by_key(rows: DataFrame, values: DataFrame, key: list[str], total: int, how: str = "inner") -> DataFrame:
    """Add to ``rows`` the columns that ``values`` has for their ``key``.

    ``values`` has one row per key and ``n``, how many of ``rows`` have it.  Keys
    of more than a thousandth of ``total`` rows are joined where their rows are,
    so none of them is gathered in one task.  The caller passes a ``total`` of
    the order of the number of rows; then only some thousand keys are broadcast.
    """
    hot = F.col("n") * HOT_SHARE > total
    often, seldom = values.where(hot).drop("n"), values.where(~hot).drop("n")
    rest = rows.join(F.broadcast(often.select(*key)), key, "left_anti")
    return rows.join(F.broadcast(often), key).unionByName(rest.join(seldom, key, how))
