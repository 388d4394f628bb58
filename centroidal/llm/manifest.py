"""A Merkle tree over a dataset, one subtree per group, with a proof for every row.

A row is a leaf: the digest of its columns.  Neighbouring digests are hashed in
pairs until one is left, first in every group, then over the groups.  Whoever
has a row, its proof and the root can tell whether the row was changed.

A leaf's place is the number of rows of its group with smaller ids.  Rows are
not sorted for it.  Every group's ids become a bitmap of 64-bit words, of which
only those with ids exist, and a directory of bit counts, 4096 entries to a
node, gives the rows before each word.  The bits below an id in its word do the
rest.  Only rows that share an id are sorted.

The tree is built in blocks of 4096 neighbouring leaves: a task puts the digests
of a block in an array by their places and hashes twelve levels at once.  Going
back down, each block gets the part of the proof that all its leaves share.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centroidal.llm.storage import saved
from centroidal.operators.ordering import number_rows

WORD_BITS = 6
NODE_BITS = 12
NO_ID = -(1 << 57) - 1  # the word of rows without an id, before all others
DIGEST = 64  # characters of a digest
NODES = "group long, place long, n long, digest string"


def digest(*parts: str) -> str:
    """SHA-256 of texts joined without anything between them, in lower-case hex digits."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values, each written as its length in bytes, a colon and the value; NULL as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _words(leaves: DataFrame) -> DataFrame:
    """Bitmaps of ids: per group and word its bits, its rows, and what ids occur more than once (``extra``)."""
    per_id = leaves.groupBy("group", "word", "bit").agg(F.count(F.lit(1)).alias("n"))
    again = F.when(F.col("n") > 1, F.struct("bit", (F.col("n") - 1).alias("n")))
    return per_id.groupBy("group", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.sum("n").alias("n"), F.collect_list(again).alias("extra")
    )


def _with_rows_before(words: DataFrame) -> DataFrame:
    """``words`` with ``before``, the rows of all smaller words of the group, from a directory of counts."""
    low, high = words.agg(F.coalesce(F.min("word"), F.lit(0)), F.coalesce(F.max("word"), F.lit(0))).first()
    order = Window.partitionBy("group", "node").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    levels, counts = [], words.select("group", "word", "n")
    while True:
        top = high - low < 1 << NODE_BITS
        level = counts.withColumn("node", F.lit(0).cast("long") if top else F.shiftright("word", NODE_BITS))
        levels.append(level.withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0))).drop("n"))
        if top:
            break
        counts = level.groupBy("group", F.col("node").alias("word")).agg(F.sum("n").alias("n"))
        low, high = low >> NODE_BITS, high >> NODE_BITS
    before = levels.pop()
    while levels:
        above = before.select("group", F.col("word").alias("node"), F.col("before").alias("above"))
        before = levels.pop().join(above, ["group", "node"]).withColumn("before", F.col("before") + F.col("above"))
    return words.join(before.select("group", "word", "before"), ["group", "word"])


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``place``, the number of leaves before each in its group; rows that share an id go by digest."""
    words = saved(_with_rows_before(_words(leaves)), "id-bitmaps")
    found = leaves.join(words.drop("n"), ["group", "word"])
    below = F.expr("bit_count(bits & ~shiftleft(-1L, bit)) + aggregate(extra, 0L, (sum, x) -> sum + if(x.bit < bit, x.n, 0L))")
    placed = found.withColumn("place", F.col("before") + below).select(*leaves.columns, "place")
    if words.where(F.size("extra") > 0).isEmpty():
        return placed
    same_id = ["group", "word", "bit"]
    shared = found.where(F.expr("exists(extra, x -> x.bit = bit)")).select(*same_id, "digest", "row")
    sorted_rows = number_rows(shared, [*same_id, "digest", "row"], "at")
    first = sorted_rows.groupBy(*same_id).agg(F.min("at").alias("first"))
    turns = sorted_rows.join(first, same_id).select("row", (F.col("at") - F.col("first")).alias("turn"))
    return placed.join(turns, "row", "left").withColumn("place", F.col("place") + F.coalesce("turn", F.lit(0))).drop("turn")


def _levels(table: pa.Table) -> list[list[str]]:
    """All nodes above a block of neighbouring ones, level by level, its own first."""
    nodes = [""] * table.num_rows
    for place, node in zip(table["place"].to_pylist(), table["digest"].to_pylist()):
        nodes[place % (1 << NODE_BITS)] = node
    levels = [nodes]
    for _ in range(min((table["n"][0].as_py() - 1).bit_length(), NODE_BITS)):
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def _reduce(table: pa.Table) -> pa.Table:
    group, place, n = (table[c][0].as_py() for c in ("group", "place", "n"))
    ((top,),) = _levels(table)[-1:]
    columns = [[group], [place >> NODE_BITS], [(n - 1 >> NODE_BITS) + 1], [top]]
    return pa.table(columns, names=["group", "place", "n", "digest"])


def _prove(table: pa.Table, above: pa.Table) -> pa.Table:
    """Add to each node of a block the digests that lead from it to the root."""
    *levels, _ = _levels(table)
    proofs = [above["proof"][0].as_py()]
    for nodes in reversed(levels):
        proofs = ["".join(nodes[i ^ 1 : (i ^ 1) + 1]) + proofs[i >> 1] for i in range(len(nodes))]
    proof = pa.array([proofs[place % (1 << NODE_BITS)] for place in table["place"].to_pylist()], pa.string())
    subroot = pa.array([above["subroot"][0].as_py()] * table.num_rows, pa.string())
    return table.append_column("proof", proof).append_column("subroot", subroot)


def _blocks(nodes: DataFrame):
    return nodes.groupBy("group", F.shiftright("place", NODE_BITS).alias("block"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, again and again, until every group has one node."""
    tables, most = [nodes], nodes.agg(F.max("n")).first()[0]
    while len(tables) == 1 or most > 1:
        tables.append(saved(_blocks(tables[-1]).applyInArrow(_reduce, NODES), "tree"))
        most = (most - 1 >> NODE_BITS) + 1
    return tables


def _descend(tables: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The lowest of ``tables`` with ``proof`` and ``subroot``, from those of the highest."""
    for nodes in reversed(tables[:-1]):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        above = proofs.select("group", "place", "proof", "subroot")
        proofs = _blocks(nodes).cogroup(above.groupBy("group", "place")).applyInArrow(_prove, f"{fields}, proof string, subroot string")
    return proofs


def dataset_manifest(
    rows: DataFrame, columns: Sequence[str], group_col: str, id_col: str = "doc_id", keep: Sequence[str] = ()
) -> DataFrame:
    """A leaf for every row, its proof, and the root of them all.

    Returns ``<id_col> long, leaf, subroot, root, proof string, place, n,
    group_place, n_groups long`` and the columns ``keep`` of ``rows``.

    A leaf is the ``row_digest`` of ``columns``.  Within a group leaves ascend by
    id, rows without one first; rows that share an id go by digest.  While there
    are several nodes, every two neighbours are hashed into one, a last single
    one alone.  What remains is the ``subroot``; subroots, ordered by group with
    NULL first, are hashed into ``root`` in the same way.  ``proof`` joins the
    neighbours' digests from the leaf up.  ``place`` of ``n`` leaves, and
    ``group_place`` of ``n_groups``, tell ``folded_root`` on which side each is.
    Repeated rows are leaves of their own.  An empty table gives no rows.
    """
    row_id = F.col(id_col).cast("long")
    leaves = saved(
        rows.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(group_col).cast("string").alias("name"),
            row_id.alias("id"),
            F.coalesce(F.shiftright(row_id, WORD_BITS), F.lit(NO_ID)).alias("word"),
            F.coalesce(row_id.bitwiseAND(63), F.lit(0)).cast("int").alias("bit"),
            row_digest(*[F.col(c) for c in columns]).alias("digest"),
            *[F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)],
        ),
        "leaves",
    )
    groups = number_rows(leaves.groupBy("name").agg(F.count("row").alias("n")), ["name"], "number")
    groups = saved(groups.select(F.col("name").alias("group_name"), (F.col("number") - 1).alias("group"), "n"), "groups")
    n_groups = groups.count()
    if not n_groups:
        kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
        kept = "".join(f", `{c}` {kinds[c]}" for c in keep)
        fields = f"`{id_col}` long, leaf string, subroot string, root string, proof string, place long, n long"
        return rows.sparkSession.createDataFrame([], f"{fields}, group_place long, n_groups long{kept}")
    numbered = leaves.join(groups, F.col("name").eqNullSafe(F.col("group_name"))).drop("name", "group_name")
    tree = _climb(saved(_placed(numbered).drop("word", "bit", "row"), "places"))
    subroots = tree[-1].select(
        F.lit(0).cast("long").alias("group"), F.col("group").alias("place"), F.lit(n_groups).cast("long").alias("n"), "digest"
    )
    crown = _climb(subroots)
    top = crown[-1].select("group", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"))
    shared = _descend(crown, top).select(
        F.col("place").alias("group"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot")
    )
    return _descend(tree, shared).select(
        F.col("id").alias(id_col),
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(crown[-1].first()["digest"]).alias("root"),
        "proof",
        "place",
        "n",
        F.col("group").alias("group_place"),
        F.lit(n_groups).cast("long").alias("n_groups"),
        *[F.col(f"kept{i}").alias(c) for i, c in enumerate(keep)],
    )


def fold(leaf: str, proof: str, *places: tuple[int, int]) -> str:
    """The root that a leaf and its proof lead to, given its place among the nodes of each tree in turn."""
    at = 0
    for place, n in places:
        while n > 1:
            if place ^ 1 < n:
                other = proof[at : at + DIGEST]
                at += DIGEST
                leaf = digest(other, leaf) if place & 1 else digest(leaf, other)
            else:
                leaf = digest(leaf)
            place, n = place >> 1, n + 1 >> 1
    return leaf


def folded_root(leaf: Column) -> Column:
    """The root that ``leaf`` leads to, over the columns of a manifest; it differs from ``root`` if the row was changed."""

    @F.arrow_udf("string")
    def roots(leaf: pa.Array, proof: pa.Array, place: pa.Array, n: pa.Array, group: pa.Array, groups: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (leaf, proof, place, n, group, groups)))
        return pa.array([fold(x, p, (i, k), (g, m)) for x, p, i, k, g, m in rows], pa.string())

    return roots(leaf, "proof", "place", "n", "group_place", "n_groups")
