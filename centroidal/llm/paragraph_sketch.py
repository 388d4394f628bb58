"""Fingerprints of texts that tell which paragraphs two versions do not share.

A text's paragraphs are hashed to keys, and each key is added by exclusive-or
to three cells of a small table.  Subtracting the tables of two versions
cancels every paragraph they share.  A cell that holds a single key shows it,
because a key carries its own checksum; taking that key out of its other cells
uncovers the next ones, until all differing keys are recovered.  If some are
left, larger tables are tried, and at last the keys themselves are compared.

Long texts have several tables, each for its share of the keys, so stored
fingerprints have room for two texts that share nothing.  A table is a sorted
array of its non-zero cells.  Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from centroidal.llm.columns import bound

PARAGRAPH = r"[^\n]{1,240}\n?|\n"
THIRD = 64
KEYS_PER_TABLE = 48
KEYS_PER_LARGER_TABLE = (16, 4)
FEW_TABLES = 16  # up to here, grouping the keys takes longer than it saves
ROUNDS = 16
KEY_BITS = 56


def _checksum(body: Column) -> Column:
    return F.xxhash64(body).bitwiseAND(F.lit(0xFFFF))


def paragraph_keys(text: Column) -> Column:
    """Distinct keys of the lines of ``text``; lines over 240 characters count in parts.  NULL is empty.

    A key has 56 bits: 40 of the paragraph's hash and a checksum of them.
    """
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    bodies = F.transform(found, lambda paragraph: F.shiftrightunsigned(F.xxhash64(paragraph), 24))
    return F.array_distinct(F.transform(bodies, lambda body: F.shiftleft(body, 16).bitwiseOR(_checksum(body))))


def _cells_of(keys: Column, attempt: int) -> Column:
    """Every key in its three cells, one in each third of the table.  A cell's place stands above its key."""

    def cell(key: Column, j: int) -> Column:
        place = F.xxhash64(key, F.lit(3 * attempt + j)).bitwiseAND(F.lit(THIRD - 1)) + THIRD * j
        return F.shiftleft(place, KEY_BITS).bitwiseOR(key)

    return F.concat(*[F.transform(keys, lambda key: cell(key, j)) for j in range(3)])


def _key(cell: Column) -> Column:
    return cell.bitwiseAND(F.lit((1 << KEY_BITS) - 1))


def _merged(cells: Column) -> Column:
    """Join entries of the same cell by exclusive-or and leave out cells that become zero."""

    def closed(s: Column) -> Column:
        return F.when(_key(s["cell"]) == 0, s["done"]).otherwise(F.concat(s["done"], F.array(s["cell"])))

    def step(s: Column, c: Column) -> Column:
        same = F.shiftright(s["cell"], KEY_BITS) == F.shiftright(c, KEY_BITS)
        return F.when(same, F.struct(s["done"].alias("done"), s["cell"].bitwiseXOR(_key(c)).alias("cell"))).otherwise(
            F.struct(closed(s).alias("done"), c.alias("cell"))
        )

    start = F.struct(F.array().cast("array<bigint>").alias("done"), F.lit(0).cast("bigint").alias("cell"))
    return F.aggregate(F.sort_array(cells), start, step, closed)


def _tables(keys: Column, count: Column, attempt: int = 0) -> Column:
    """``count`` tables, each with its share of ``keys``."""

    def table(t: Column) -> Column:
        return _merged(_cells_of(F.filter(keys, lambda k: F.pmod(F.shiftright(k, 16), count) == t), attempt))

    return F.transform(F.sequence(F.lit(0), count - 1), table)


def _tables_of_many(keys: Column, count: Column) -> Column:
    """As ``_tables``, but keys are dealt to groups of tables first, so that not every table searches all of them."""
    place = lambda key: F.pmod(F.shiftright(key, 16), count)
    width = F.ceil(F.sqrt(count)).cast("int")
    last = F.floor((count - 1) / width).cast("int")
    groups = F.transform(F.sequence(F.lit(0), last), lambda g: F.filter(keys, lambda k: F.floor(place(k) / width) == g))
    own = lambda all_groups, t: F.filter(F.get(all_groups, F.floor(t / width).cast("int")), lambda k: place(k) == t)
    return bound(groups, lambda g: F.transform(F.sequence(F.lit(0), count - 1), lambda t: _merged(_cells_of(own(g, t), 0))))


def fingerprint(keys: Column) -> Column:
    """The number of keys and their tables, as text.  Equal texts have equal fingerprints.

    The number of tables is a power of two, so versions of about the same length mostly have equally many.
    """
    doublings = F.ceil(F.log2(F.greatest(F.size(keys), F.lit(KEYS_PER_TABLE)) / KEYS_PER_TABLE)).cast("int")
    either = lambda count: F.when(count <= FEW_TABLES, _tables(keys, count)).otherwise(_tables_of_many(keys, count))  # equal tables
    tables = bound(F.pow(F.lit(2), doublings).cast("int"), either)
    return F.concat_ws(",", F.size(keys).cast("string"), F.transform(tables, lambda cells: F.array_join(F.transform(cells, F.hex), " ")))


def _stored_tables(stored: Column) -> Column:
    """The tables that ``fingerprint`` wrote."""
    cells = lambda table: F.filter(F.split(table, " "), lambda cell: cell != "")
    return F.transform(
        F.filter(F.split(stored, ","), lambda _, i: i > 0),
        lambda table: F.transform(cells(table), lambda cell: F.conv(cell, 16, -10).cast("bigint")),
    )


def _peeled(table: Column, attempt: int) -> Column:
    """``(cells, found, new)`` of a table: cells that stay mixed, and the keys recovered."""

    def alone(cells: Column) -> Column:
        single = lambda key: key.bitwiseAND(F.lit(0xFFFF)) == _checksum(F.shiftright(key, 16))
        return F.array_distinct(F.filter(F.transform(cells, _key), single))

    def state(cells: Column, found: Column) -> Column:
        return bound(cells, lambda c: F.struct(c.alias("cells"), found.alias("found"), alone(c).alias("new")))

    def step(s: Column, _: Column) -> Column:
        # A mixed cell can pass for a key; that key turns up again later, and the second time takes it back.
        found = F.concat(F.array_except(s["found"], s["new"]), F.array_except(s["new"], s["found"]))
        more = state(_merged(F.concat(s["cells"], _cells_of(s["new"], attempt))), found)
        return F.when(F.size(s["new"]) == 0, s).otherwise(more)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state(table, F.array().cast("array<bigint>")), step)


def _recovered(tables: Column, attempt: int = 0) -> Column:
    """All keys in ``tables``; NULL if cells stay mixed."""
    empty = lambda states: F.forall(states, lambda s: F.size(s["cells"]) == 0)
    found = lambda states: F.flatten(F.transform(states, lambda s: s["found"]))
    return bound(F.transform(tables, lambda t: _peeled(t, attempt)), lambda states: F.when(empty(states), found(states)))


def _subtracted(tables: Column, other: Column) -> Column:
    return F.zip_with(tables, other, lambda a, b: _merged(F.concat(a, b)))


def stored_difference(stored: Column, other: Column) -> Column:
    """Keys of paragraphs that only one of two texts has, from their fingerprints alone; NULL if cells stay mixed.

    If one text has fewer tables, its keys are recovered and dealt to as many as the other has.
    """

    def difference(pair: Column) -> Column:
        few, many = pair["few"], pair["many"]
        dealt = bound(_recovered(few), lambda keys: _tables(keys, F.size(many)))
        return _recovered(_subtracted(F.when(F.size(few) == F.size(many), few).otherwise(dealt), many))

    def ordered(both: Column) -> Column:
        swap = F.size(both[0]) > F.size(both[1])
        return F.struct(F.when(swap, both[1]).otherwise(both[0]).alias("few"), F.when(swap, both[0]).otherwise(both[1]).alias("many"))

    return bound(bound(F.array(_stored_tables(stored), _stored_tables(other)), ordered), difference)


def differing_keys(keys: Column, other: Column, stored: tuple[Column, Column] | None = None) -> Column:
    """Keys of paragraphs that only one of two texts has, recovered from their fingerprints.

    ``stored`` are the fingerprints, if they are at hand.  If any table stays
    mixed, all are made anew for fewer keys each, with other cells; if that does
    not help either, the keys themselves are compared.
    """

    def larger(i: int) -> Column:
        if i == len(KEYS_PER_LARGER_TABLE):
            return F.concat(F.array_except(keys, other), F.array_except(other, keys))
        count = F.ceil((F.size(keys) + F.size(other) + 1) / KEYS_PER_LARGER_TABLE[i]).cast("int")
        tables = bound(count, lambda n: _subtracted(_tables(keys, n, i + 1), _tables(other, n, i + 1)))
        return F.coalesce(_recovered(tables, i + 1), larger(i + 1))

    return F.coalesce(stored_difference(*(stored or (fingerprint(keys), fingerprint(other)))), larger(0))


def likeness(keys: Column, other: Column, stored: tuple[Column, Column] | None = None) -> Column:
    """Share of the paragraphs of two texts that both have: 1 for equal texts, two empty ones included."""
    total = F.size(keys) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(1.0 - F.size(differing_keys(keys, other, stored)) / total)
