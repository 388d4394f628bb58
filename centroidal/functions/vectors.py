"""Element-wise vector arithmetic on ``array<double>`` columns.

Every function returns a column expression, so a vector operation is a
projection inside the caller's plan.  Arithmetic follows IEEE rules even when
the session runs in ANSI mode: nothing here divides by a zero count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def has_null_element(v: Column) -> Column:
    return F.exists(v, lambda x: x.isNull())


def is_clean(v: Column, dim: int | None = None) -> Column:
    """True when ``v`` is non-NULL, holds no NULL element and, if given, has ``dim`` elements."""
    ok = v.isNotNull() & ~has_null_element(v)
    if dim is not None:
        ok = ok & (F.size(v) == dim)
    return F.coalesce(ok, F.lit(False))


def is_fixed_clean(v: Column, dim: int) -> Column:
    """``is_clean(v, dim)`` without a lambda: ``dim`` explicit element checks."""
    ok = v.isNotNull() & (F.size(v) == dim)
    for i in range(dim):
        ok = ok & F.get(v, i).isNotNull()
    return F.coalesce(ok, F.lit(False))


def _comparable(a: Column, b: Column) -> Column:
    return (F.size(a) == F.size(b)) & ~has_null_element(a) & ~has_null_element(b)


def add_vectors(a: Column, b: Column) -> Column:
    """``[a1+b1, …]``; NULL when either is NULL, lengths differ or an element is NULL."""
    return F.when(_comparable(a, b), F.zip_with(a, b, lambda x, y: x + y))


def scale_vector(v: Column, factor: Column) -> Column:
    """Each element times ``factor`` (a mean times its count gives a sum)."""
    return F.transform(v, lambda x: x * factor.cast("double"))


def divide_vector(v: Column, divisor: Column) -> Column:
    """Each element divided by ``divisor``; a zero divisor gives ±Infinity or NaN."""
    d = divisor.cast("double")
    return F.when(d == 0, F.transform(v, lambda x: x * F.lit(INF))).otherwise(
        F.transform(v, lambda x: x / d)
    )


def squared_distance(a: Column, b: Column) -> Column:
    """Σ(aᵢ−bᵢ)² summed in element order, no square root.

    NULL when either side is NULL, the lengths differ or an element is NULL.
    """
    terms = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.when(
        _comparable(a, b),
        F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t),
    )


def fixed_squared_distance(xs: list[Column], center: list[float]) -> Column:
    """Σ(xᵢ−cᵢ)² for a literal centre, unrolled left to right for codegen."""
    total = None
    for x, c in zip(xs, center):
        diff = x - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)
