"""Shards of near equal bytes, by a histogram sort.

Every document has a key whose leading bits are a hash of its text and whose
last bits are a hash of its id.  Shards are ranges of keys.  Their borders are
found by counting: each round sums the exact bytes below some candidate keys
over all tasks and goes on only between the two candidates around a border,
until a candidate is near enough.  Then the documents are exchanged once.

Equal texts have neighbouring keys.  Borders fall between texts, so copies stay
in one shard; only copies that outweigh the tolerance are parted, by their ids.
Every shard is exchanged in several pieces, so a task never holds a whole shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centroidal.llm.storage import saved

ID_BITS = 23
KEYS = 1 << 63
PROBES = 16
PIECE_BYTES = 16 << 20
PIECES = 4096  # at most, all shards together
ROUGH = 0.25  # a border inside a shard may miss by this share of a piece


def _key(text: Column, row_id: Column) -> Column:
    by_text = F.shiftrightunsigned(F.xxhash64(text), ID_BITS + 1)
    by_id = F.shiftrightunsigned(F.xxhash64(row_id), 64 - ID_BITS)
    return F.shiftleft(by_text, ID_BITS).bitwiseOR(by_id)


def _sums(batches, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Bytes and rows of this task between neighbouring ``cuts``."""
    n_bytes = np.zeros(len(cuts) + 1, dtype=np.int64)
    n_rows = np.zeros(len(cuts) + 1, dtype=np.int64)
    for batch in batches:
        part = np.searchsorted(cuts, batch.column(0).to_numpy(), side="right")
        np.add.at(n_bytes, part, batch.column(1).to_numpy())
        n_rows += np.bincount(part, minlength=len(n_rows))
    found = np.flatnonzero(n_rows)
    yield pa.RecordBatch.from_arrays(
        [pa.array(found), pa.array(n_bytes[found]), pa.array(n_rows[found])], names=["part", "n_bytes", "n_rows"]
    )


def histogram(keys: DataFrame, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows below each of the sorted ``cuts``, and in all, over ``keys`` (``key long, size long``)."""
    parts = keys.mapInArrow(partial(_sums, cuts=cuts), "part long, n_bytes long, n_rows long")
    totals = np.zeros((2, len(cuts) + 1), dtype=np.int64)
    for r in parts.groupBy("part").agg(F.sum("n_bytes").alias("b"), F.sum("n_rows").alias("n")).collect():
        totals[:, r["part"]] = r["b"], r["n"]
    below = totals.cumsum(axis=1)
    return below[0], below[1]


@dataclass
class Border:
    """A key to find: the bytes below it should be ``target``, give or take ``tolerance``."""

    target: float
    tolerance: float
    high: tuple[int, int, int]
    low: tuple[int, int, int] = (0, 0, 0)  # key, bytes below it, rows below it

    def nearest(self) -> tuple[float, int]:
        return min((self.target - self.low[1], self.low[0]), (self.high[1] - self.target, self.high[0]))

    def settled(self) -> bool:
        """Near enough, or at most one document is left between the two keys."""
        return self.nearest()[0] <= self.tolerance or self.high[2] - self.low[2] <= 1 or self.high[0] - self.low[0] <= 1

    def probes(self) -> list[int]:
        """Keys between the two known ones; the first key of a text, as long as there are several texts."""
        low, high = self.low[0], self.high[0]
        step = 1 << ID_BITS if high - low > 1 << ID_BITS else 1
        first, last = low // step + 1, (high - 1) // step
        n = min(PROBES, last - first + 1)
        return [(first + (last - first) * i // max(n - 1, 1)) * step for i in range(n)]

    def narrow(self, keys: np.ndarray, n_bytes: np.ndarray, n_rows: np.ndarray) -> None:
        """Take over the counted keys next to the target."""
        at = int(np.searchsorted(n_bytes[: len(keys)], self.target, side="right"))
        known = [(int(keys[i]), int(n_bytes[i]), int(n_rows[i])) for i in (at - 1, at) if 0 <= i < len(keys)]
        self.low = max([self.low, *[k for k in known if k[1] <= self.target]])
        self.high = min([self.high, *[k for k in known if k[1] > self.target]])


def find_borders(keys: DataFrame, borders: list[Border]) -> list[int]:
    """The keys of all ``borders``, in rounds of counting."""
    while open_ones := [b for b in borders if not b.settled()]:
        probes = np.array(sorted({p for b in open_ones for p in b.probes()}), dtype=np.int64)
        below = histogram(keys, probes)
        for b in open_ones:
            b.narrow(probes, *below)
    return [b.nearest()[1] for b in borders]


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    tolerance: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``size long, shard int, slot long``: shards of near equal bytes, and places in them from 0.

    The size of a document is its bytes in UTF-8 plus one.  A border misses its
    place by at most ``tolerance`` of a shard, or by half of a document or of
    equal rows that lie across it.  Slots have no gaps and follow the keys, so
    sources and languages are mixed.  NULL and empty texts have size 1.  Rows
    may repeat; each has its own slot.  Columns of ``docs`` named like the new
    ones are replaced.  An empty table stays empty.
    """
    text = F.col(text_col).cast("string")
    sized = docs.withColumn("_shard_key", _key(text, F.col(id_col))).withColumn(
        "size", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    )
    keys = saved(sized.select(F.col("_shard_key").alias("key"), "size"), "shard-keys")
    total, n = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("size")).first()

    pieces = min(max(PIECES // shards, 1), max(1, math.ceil(total / shards / PIECE_BYTES)))
    piece = total / shards / pieces
    borders = [
        Border(piece * i, tolerance * total / shards if i % pieces == 0 else ROUGH * piece, high=(KEYS, total, n))
        for i in range(1, shards * pieces)
    ]
    found = np.maximum.accumulate(np.array([0, *find_borders(keys, borders)], dtype=np.uint64))[1:]
    cuts = np.minimum(found, KEYS - 1).astype(np.int64)  # a border above all keys leaves later shards empty
    rows = np.concatenate([[0], histogram(keys, cuts)[1][:-1]])
    first = rows[np.arange(len(rows)) // pieces * pieces]
    places = docs.sparkSession.createDataFrame(
        [(i, i // pieces, int(rows[i] - first[i])) for i in range(len(rows))], "_piece long, shard int, _before long"
    )

    @F.arrow_udf("long")
    def piece_of(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, key.to_numpy(), side="right"))

    order = Window.partitionBy("_piece").orderBy("_shard_key", id_col)
    placed = sized.drop("shard", "slot").withColumn("_piece", piece_of("_shard_key")).withColumn("_place", F.row_number().over(order))
    return (
        placed.join(F.broadcast(places), "_piece", "left")  # at most PIECES rows, one for every piece
        .withColumn("slot", F.col("_before") + F.col("_place") - 1)
        .select(*[c for c in docs.columns if c not in ("size", "shard", "slot")], "size", "shard", "slot")
    )
