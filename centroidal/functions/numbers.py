"""Parsing and printing numbers the way the JVM's ``Double`` does.

Point files hold numbers separated by one comma or one space.  A token is a
number when ``Double.parseDouble`` accepts it after trimming characters up to
U+0020 (decimal or hex form, exponent, ``f``/``F``/``d``/``D`` suffix, ``NaN``,
``Infinity``), or when it spells nan/inf/infinity in any case, with an optional
sign.  Spark's string-to-double cast is that same JVM parser plus the
lower-case spellings, so the numbers are read with one array cast, and a token
that does not read shows up as a NULL element.  Everything is a built-in
expression: no Python, and no regular expression whose work grows with the
number of tokens on a line.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_MAX = 1.7976931348623157e308

# Delimiters stripped from the end of a line.
TRAILING_DELIMITERS = ", "

# A signed nan token, which Spark's cast does not read; it is rewritten to NaN.
SIGNED_NAN = r"(?i)(^|[, ])[\x00-\x1F]*[+-]nan[\x00-\x1F]*(?=[, ]|$)"


def stripped_line(line: Column) -> Column:
    """The line without delimiters at its end; ``rtrim`` reads a line from its start, so it only gets those that have some."""
    ends = reduce(or_, [line.endswith(c) for c in TRAILING_DELIMITERS])
    return F.when(ends, F.rtrim(line, F.lit(TRAILING_DELIMITERS))).otherwise(line)


def line_tokens(line: Column) -> Column:
    """The tokens of a point line: trailing commas/spaces dropped, then split.

    An empty array stands for a line with no token left.  Spaces become commas
    first, because a split at one plain character needs no regular expression.
    """
    s = stripped_line(line)
    readable = F.when(line.contains("n") | line.contains("N"), F.regexp_replace(s, SIGNED_NAN, "$1NaN")).otherwise(s)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(F.replace(readable, F.lit(" "), F.lit(",")), ",", -1))


def parse_tokens(tokens: Column) -> Column:
    """Tokens as doubles; a token that is not a number becomes a NULL element."""
    return tokens.try_cast("array<double>")


FEW_NUMBERS = 32


def has_null(values: Column) -> Column:
    """True when an ``array<double>`` holds a NULL element."""
    return F.exists(values, lambda x: x.isNull())


def is_point(values: Column, dim: int) -> Column:
    """True for arrays of ``dim`` numbers without NULL; few numbers are checked one by one, without a lambda."""
    nulls = reduce(or_, [F.get(values, i).isNull() for i in range(dim)]) if 1 <= dim <= FEW_NUMBERS else has_null(values)
    return (F.size(values) == dim) & ~nulls


PLAIN_NUMBER = r"[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]{1,3})?"
MOST_PLAIN_NUMBERS = 256


def is_plain_point(line: Column, dim: int) -> Column:
    """True only for lines of ``dim`` decimal numbers, told without reading them.

    False decides nothing: the line may still be a point whose numbers are
    written in another way, or have more than ``MOST_PLAIN_NUMBERS`` of them.
    """
    if not 1 <= dim <= MOST_PLAIN_NUMBERS:
        return F.lit(False)
    return F.coalesce(line.rlike(rf"^(?:{PLAIN_NUMBER}[, ]){{{dim - 1}}}{PLAIN_NUMBER}[, ]*\z"), F.lit(False))


def parse_vector(line: Column) -> Column:
    """A point line as ``array<double>`` of any length, or NULL when unreadable."""
    values = parse_tokens(line_tokens(line))
    return F.when((F.size(values) > 0) & ~has_null(values), values)


def line_problem(values: Column, dim: int) -> Column:
    """Why parsed tokens are not a ``dim``-number point, or NULL when they are.

    'empty' when no token is left, 'not_a_number' when some token is not a
    number, 'wrong_dimension' when every token is a number but there are not
    ``dim`` of them.
    """
    return (
        F.when(F.size(values) == 0, F.lit("empty"))
        .when(is_point(values, dim), F.lit(None))
        .when(has_null(values), F.lit("not_a_number"))
        .when(F.size(values) != dim, F.lit("wrong_dimension"))
    )


def java_double_text(x: Column) -> Column:
    """A double printed as ``Double.toString`` prints it (1.0, 1.0E7, 1.0E-4, NaN)."""
    return x.cast("string")


def vector_text(v: Column) -> Column:
    """Vector elements in Java notation joined by commas."""
    return F.array_join(v.cast("array<string>"), ",")
