"""Jaccard self-join of documents on word n-grams, filtered under many token orders.

Two sets whose similarity is t have the same first token under a random order
of all tokens with probability t.  One order is a weak filter, so a pair must
pass several at once: documents become candidates only when they share the
one-token prefixes under all ``ORDERS_AT_ONCE`` orders of a combination.  The
number of combinations is chosen so that a pair exactly at the threshold
passes none of them less than once in a million times; pairs above it, more
rarely still.  Passages that many documents share pass almost never, however
frequent their words are.

Similarity is computed exactly, between whole sets, in two steps.  First every
document meets the earliest candidate it has, together with a block of others
that have the same; this links nearly all documents that are near copies of
each other, and sends each text once.  Candidates that lead to each other form
families.  Where links leave a family in several groups, its documents outside
the largest group are then compared with the whole family, block by block.
Documents with equal sets are one node throughout, so copies add no work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.llm.components import components
from centroidal.llm.hot_keys import join_by_key
from centroidal.llm.storage import saved
from centroidal.llm.text_bytes import RangeHasher, mix, shingles, slices

ORDERS = 256
ORDERS_AT_ONCE = 6
MISSES = 1e-9
BLOCK_DOCS = 256
BLOCK_SHINGLES = 1 << 20
TOKEN_COLUMNS = 4096


def order_combinations(similarity: float) -> np.ndarray:
    """Which orders each combination joins: one row per combination."""
    n = math.ceil(math.log(MISSES) / math.log(1 - similarity**ORDERS_AT_ONCE))
    rng = np.random.default_rng(7)
    return np.stack([rng.choice(ORDERS, ORDERS_AT_ONCE, replace=False) for _ in range(n)])


def _sets(batches, words: int) -> Iterator[tuple[pa.RecordBatch, int, list[np.ndarray]]]:
    """The shingle sets of column ``text``, a few megabytes of text at a time, with their first row."""
    hasher = RangeHasher()
    for batch in batches:
        for row, _, data, offsets in slices(batch.column(1)):
            yield batch, row, shingles(*hasher.words(data, offsets), words)


def _first_tokens(tokens: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least token of a set under every order; an order multiplies by an odd factor modulo 2**32."""
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (factors[:, None] * short[None, at : at + 1024]).min(axis=1), out=least)
    return least


def _sketch(batches, words: int, combinations: np.ndarray) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(11).integers(0, 1 << 32, ORDERS, dtype=np.uint32) | np.uint32(1)
    for batch, row, sets in _sets(batches, words):
        n = np.array([len(s) for s in sets], dtype=np.int64)
        digests = np.array([(mix(s).sum(), np.bitwise_xor.reduce(mix(s + np.uint64(1)))) for s in sets], dtype=np.uint64)
        least = np.stack([_first_tokens(s, factors) for s in sets]).astype(np.uint64)
        keys = np.tile(np.arange(len(combinations), dtype=np.uint64), (len(sets), 1))
        for k in range(ORDERS_AT_ONCE):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, combinations[:, k]])
        keys = pa.ListArray.from_arrays(
            pa.array(np.arange(len(sets) + 1, dtype=np.int32) * len(combinations)), pa.array(keys.ravel().view(np.int64))
        )
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).slice(row, len(sets)),
                pa.array(n),
                pa.array(np.ascontiguousarray(digests[:, 0]).view(np.int64)),
                pa.array(np.ascontiguousarray(digests[:, 1]).view(np.int64)),
                keys,
            ],
            names=["id", "n_shingles", "digest1", "digest2", "keys"],
        )


def _send(batches, words: int) -> Iterator[pa.RecordBatch]:
    """Send every set (``node, text, places``) to all parts of groups that its places name."""
    names = ["group", "part", "node", "tokens"]
    for batch, row, sets in _sets(batches, words):
        nodes, places = batch.column(0), batch.column(2)
        for i, tokens in enumerate(sets, row):
            node = nodes[i].as_py()
            for place in places[i].as_py():
                parts = range(place["start"], place["stop"], place["step"])
                for at in range(0, len(parts), 64):
                    some = parts[at : at + 64]
                    numbers = [pa.array(x, pa.int64()) for x in ([place["group"]] * len(some), some, [node] * len(some))]
                    yield pa.RecordBatch.from_arrays([*numbers, pa.array([tokens.tobytes()] * len(some), pa.binary())], names=names)


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, each set's own size on the diagonal."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[token] > 1
    column = (np.cumsum(counts > 1) - 1)[token[shared]]
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, TOKEN_COLUMNS):
        a, b = np.searchsorted(column, [low, low + TOKEN_COLUMNS])
        has = np.zeros((len(sets), min(TOKEN_COLUMNS, int(column[-1]) + 1 - low)), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        total += (has @ has.T).astype(np.int64)
    np.fill_diagonal(total, [len(s) for s in sets])  # tokens of one set alone were left out above
    return total


def links(sets: list[np.ndarray], similarity: tuple[int, int]) -> np.ndarray:
    """Which pairs have ``100 * intersection >= similarity * union`` for a similarity of (85, 100), say."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    common = intersections(sets)
    return similarity[1] * common >= similarity[0] * (sizes[:, None] + sizes[None, :] - common)


def _groups(batches) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Nodes and sets of each part of a group; the rows arrive sorted by both."""
    key, nodes, sets = None, [], []
    for batch in batches:
        for *now, node, tokens in zip(*(c.to_pylist() for c in batch.columns)):
            if now != key and nodes:
                yield nodes, sets
                nodes, sets = [], []
            key = now
            nodes.append(node)
            sets.append(np.frombuffer(tokens, dtype=np.uint64))
    if nodes:
        yield nodes, sets


def _verify(batches, similarity: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """For each group, edges that join its linked documents: one per document at most."""
    a, b = [], []
    for nodes, sets in _groups(batches):
        if len(nodes) < 2:
            continue
        linked = links(sets, similarity)
        label = np.arange(len(nodes))
        while True:
            least = np.where(linked, label[None, :], len(nodes)).min(axis=1)
            if (least == label).all():
                break
            label = least
        for i in np.flatnonzero(label != np.arange(len(nodes))):
            a.append(nodes[i])
            b.append(nodes[label[i]])
        if len(a) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
            a, b = [], []
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _linked(sets: DataFrame, words: int, similarity: tuple[int, int]) -> DataFrame:
    """Edges ``a, b`` between linked documents that meet (``node, text, places``).

    They are written at once.  Otherwise the first step of ``components`` would
    run in the same tasks, and each of them would need two Python workers.
    """
    sent = sets.mapInArrow(partial(_send, words=words), "group long, part long, node long, tokens binary")
    met = sent.repartition("group", "part").sortWithinPartitions("group", "part", "node")
    return saved(met.mapInArrow(partial(_verify, similarity=similarity), "a long, b long"), "links")


def _blocks(documents: Column, n_shingles: Column) -> Column:
    """How many blocks hold so many documents."""
    return F.ceil(F.greatest(documents / BLOCK_DOCS, n_shingles / BLOCK_SHINGLES))


def _place(group: Column | str, start: Column, stop: Column, step: Column) -> Column:
    """Parts ``start, start + step, …`` below ``stop`` of a group."""
    numbers = {"group": F.col(group), "start": start, "stop": stop, "step": step}
    return F.struct(*[value.cast("long").alias(name) for name, value in numbers.items()])


def _first_meetings(candidates: DataFrame, sizes: DataFrame, total: int) -> DataFrame:
    """``node, places``: every document meets its earliest candidate in one of the parts of that one's group."""
    earliest = candidates.groupBy("a").agg(F.min("b").alias("group")).withColumnRenamed("a", "node").join(sizes, "node")
    groups = earliest.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), _blocks(F.count(F.lit(1)), F.sum("n_shingles")).alias("parts")
    )
    own = groups.select(F.col("group").alias("node"), F.col("parts").alias("own_parts"))
    part, one = F.expr("pmod(xxhash64(node), parts)"), F.lit(1)
    guest = F.when(F.col("group") != F.col("node"), F.array(_place("group", part, part + 1, one)))
    host = F.when(F.col("own_parts") > 0, F.array(_place("node", F.lit(0), F.col("own_parts"), one)))
    nobody = F.array().cast("array<struct<group:long,start:long,stop:long,step:long>>")
    placed = join_by_key(earliest, groups, ["group"], total).join(own, "node", "left")
    return placed.select("node", F.concat(F.coalesce(guest, nobody), F.coalesce(host, nobody)).alias("places"))


def _later_meetings(families: DataFrame, found: DataFrame, sizes: DataFrame, total: int) -> DataFrame:
    """``node, places``: in families of several groups, all pairs of blocks but those of the largest group.

    Its blocks have the highest numbers.  The pair of blocks ``i < j`` is part ``i * blocks + j``.
    """
    members = families.join(sizes, "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = members.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("s"))
    largest = groups.groupBy("family").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.max(F.struct("n", "component", "s")).alias("top")
    )
    parted = largest.where("groups > 1").select(
        "family",
        "n",
        F.col("top.component").alias("main"),
        _blocks(F.col("n") - F.col("top.n"), F.col("s") - F.col("top.s")).alias("others"),
        _blocks(F.col("top.n"), F.col("top.s")).alias("mains"),
    )
    blocks, others, own = F.col("others") + F.col("mains"), F.col("others"), F.col("own")
    in_main = F.expr("others + pmod(xxhash64(node), mains)")
    placed = join_by_key(members, parted, ["family"], total).withColumn(
        "own", F.when(F.col("component") == F.col("main"), in_main).otherwise(F.expr("pmod(xxhash64(node), others)"))
    )
    lower = _place("family", own, F.least(own, others) * blocks + own, blocks)
    higher = _place("family", own * blocks + own + 1, (own + 1) * blocks, F.lit(1))
    return placed.select("node", F.when(own < others, F.array(lower, higher)).otherwise(F.array(lower)).alias("places"))


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    similarity: tuple[int, int] = (80, 100),
) -> DataFrame:
    """Group documents whose sets of word n-grams have at least the given Jaccard similarity.

    Returns ``<id_col>, n_shingles long, component_id long`` for every row of
    ``docs``; the component is named by the smallest id that links lead to.
    Words are runs of characters other than white space, A-Z lower-cased.  A
    text of fewer than ``words`` words has its whole sequence as its only
    n-gram.  NULL and empty texts have no n-gram and link with nothing.  Rows
    that share an id count as one document.  A NULL id gets a NULL component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    combinations = order_combinations(similarity[0] / similarity[1])
    sketches = saved(
        texts.mapInArrow(
            partial(_sketch, words=words, combinations=combinations),
            "id long, n_shingles long, digest1 long, digest2 long, keys array<long>",
        ),
        "sketches",
    )
    total = sketches.count()
    same_set = ["n_shingles", "digest1", "digest2"]
    nodes = (
        sketches.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy(*same_set)
        .agg(F.min("id").alias("node"), F.min_by("keys", "id").alias("keys"))
    )
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count(F.lit(1)).alias("n"))
    met = join_by_key(keyed, shared.where("first < last"), ["key"], total)
    candidates = saved(met.select(F.col("node").alias("a"), F.col("first").alias("b")).distinct(), "candidates")
    sizes = nodes.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))

    first = _first_meetings(candidates, sizes, total)
    sets = saved(
        texts.join(first.hint("shuffle_hash"), texts.id == first.node).select("node", "text", "places"), "candidate-texts"
    )
    found = components(_linked(sets, words, similarity))
    later = _later_meetings(components(candidates).withColumnRenamed("component", "family"), found, sizes, total)
    rest = _linked(sets.select("node", "text").join(later.hint("shuffle_hash"), "node"), words, similarity)
    found = components(found.toDF("a", "b").union(rest))

    copies = sketches.groupBy(*same_set).agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("n")).where("n_shingles > 0")
    named = copies.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")).drop("node")
    return join_by_key(sketches.select("id", *same_set), named, same_set, total, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
