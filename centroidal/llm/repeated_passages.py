"""Find and cut passages that stand earlier in the corpus, byte by byte.

Sorting the suffixes of a corpus brings equal passages together, but writes
many bytes for each byte of text.  Here only sampled suffixes are sorted: in
every window of ``window`` bytes, the one that starts at the window's least
``SEED``-byte string.  Equal windows hold equal seeds at equal places, so all
copies of a window meet under its seed.  What each window is equal to is then
induced from the texts around its seed, which travel with it.

Only texts around seeds that occur more than once travel.  Within a task,
windows that an earlier row of the same batch already holds are settled on the
spot, so a passage that a third of the corpus shares is sent once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centroidal.llm.text_bytes import PLAIN_CODES, SLICE_BYTES, RangeHasher, slices

SEED = 24
PLACE = np.uint64((1 << 24) - 1)  # low bits that hold a seed's place in its part


def _parts(data: np.ndarray, offsets: np.ndarray, window: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(row, first byte, bytes) of every text with a whole window; long texts in parts that share ``window - 1`` bytes."""
    for row, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
        for at in range(low, high - window + 1, SLICE_BYTES):
            yield row, at - low, data[at : min(high, at + SLICE_BYTES + window - 1)]


class Runs:
    """Runs of neighbouring windows with the same least seed."""

    def __init__(self, window: int) -> None:
        self._window, self._hasher = window, RangeHasher()

    def hashes(self, data: np.ndarray, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from every position on."""
        at = np.arange(max(0, len(data) - size + 1))
        return self._hasher.ranges(PLAIN_CODES[data], at, at + size)

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows, seed, and whether the seed stands in the run more than once."""
        seeds = self.hashes(data, SEED)
        least = (seeds & ~PLACE) | np.arange(len(seeds), dtype=np.uint64)
        width, reach, n = self._window - SEED + 1, 1, len(data) - self._window + 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        place = (np.minimum(least[:n], least[width - reach : width - reach + n]) & PLACE).astype(np.int64)
        seed = seeds[place]
        new = np.concatenate([[True], seed[1:] != seed[:-1]])
        first = np.flatnonzero(new)
        moved = np.concatenate([[False], place[1:] != place[:-1]]) & ~new
        return first, np.diff(np.append(first, n)), seed[first], np.logical_or.reduceat(moved, first)


def _seeds(batches, window: int) -> Iterator[pa.RecordBatch]:
    """The distinct seeds of every text; those that it holds more than once come twice."""
    runs = Runs(window)
    for batch in batches:
        for row, end, data, offsets in slices(batch.column(1)):
            found: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in range(end - row)]
            for i, _, part in _parts(data, offsets, window):
                _, _, seed, again = runs.find(part)
                found[i] += [seed, seed[again]]
            keys = []
            for f in found:
                seed, times = np.unique(np.concatenate(f), return_counts=True)
                keys.append(np.concatenate([seed, seed[times > 1]]))
            bounds = np.cumsum([0, *(len(k) for k in keys)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(keys).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), lists], names=["id", "seeds"])


def _surroundings(batches, window: int) -> Iterator[pa.RecordBatch]:
    """The text around every repeated seed (``id, text, seeds``): all windows of its run.

    Where an earlier document of the same slice has the same text around the
    seed, only the text's length is sent: all of it is repeated.
    """
    runs = Runs(window)
    for batch in batches:
        ids, repeated = batch.column(0).to_numpy(), batch.column(2)
        for row, _, data, offsets in slices(batch.column(1)):
            seen, where = None, []
            for i, low, part in _parts(data, offsets, window):
                if not repeated[row + i].is_valid:
                    continue
                if seen != i:
                    seen, wanted = i, np.sort(repeated[row + i].values.to_numpy().view(np.uint64))
                first, n, seed, _ = runs.find(part)
                place = np.minimum(np.searchsorted(wanted, seed), len(wanted) - 1)
                chosen = np.flatnonzero(wanted[place] == seed)
                raw = part.tobytes()
                for key, a, size in zip(seed[chosen].view(np.int64).tolist(), first[chosen].tolist(), n[chosen].tolist()):
                    where.append((int(ids[row + i]), low + a, key, raw[a : a + size + window - 1]))
            where.sort(key=lambda w: w[:2])
            known: dict[bytes, tuple[int, int]] = {}
            rows = []
            for id_, start, key, around in where:
                if around not in known:
                    known[around] = id_, start
                    rows.append((key, id_, start, 0, around))
                elif known[around] != (id_, start):  # else the same row comes twice
                    rows.append((hash((id_, start)), id_, start, len(around), None))
            if rows:
                key, id_, start, settled, around = zip(*rows)
                numbers = [pa.array(x, pa.int64()) for x in (key, id_, start, settled)]
                yield pa.RecordBatch.from_arrays(
                    [*numbers, pa.array(around, pa.binary())], names=["seed", "id", "start", "settled", "around"]
                )


def _covered(batches, window: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges (``id, low, high``) that repeated windows cover; rows come by seed, id and start.

    Equal windows have equal seeds, so all copies of a window are in one
    partition, the earliest first.  Between batches only the windows of the
    last seed are remembered.
    """
    runs = Runs(window)
    last_row = last_seed = None
    remembered = np.zeros(0, dtype=np.uint64)
    for batch in batches:
        seed, ids, start, settled = (batch.column(i).to_numpy() for i in range(4))
        done = np.flatnonzero(settled)
        yield _ranges(ids[done], start[done], start[done] + settled[done])
        keys = np.stack([seed, ids, start], axis=1)
        again = np.append(last_row is not None and (keys[:1] == last_row).all(), (keys[1:] == keys[:-1]).all(axis=1))[: len(keys)]
        rows = np.flatnonzero((settled == 0) & ~again)  # a row that comes twice isn't a repeat of itself
        if len(keys):
            last_row = keys[-1]
        if not len(rows):
            continue
        around = batch.column(4).take(pa.array(rows))
        sizes = np.array([len(x) for x in around.to_pylist()])
        data = np.frombuffer(b"".join(around.to_pylist()), dtype=np.uint8)
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(rows)), sizes)[: len(data) - window + 1]
        at = np.flatnonzero(np.arange(len(owner)) + window <= ends[owner])
        owner, hashes = owner[at], runs.hashes(data, window)[at]
        repeated = np.ones(len(at), dtype=bool)
        repeated[np.unique(hashes, return_index=True)[1]] = False
        if seed[rows[0]] == last_seed:
            repeated |= np.isin(hashes, remembered)
        else:
            remembered = remembered[:0]
        if seed[rows[-1]] != last_seed and seed[rows[-1]] != seed[rows[0]]:
            remembered = remembered[:0]
        last_seed = seed[rows[-1]]
        remembered = np.union1d(remembered, hashes[seed[rows][owner] == last_seed])

        hit, row = at[repeated], owner[repeated]
        if len(hit):
            new = np.concatenate([[True], (row[1:] != row[:-1]) | (hit[1:] > hit[:-1] + window)])
            a, b = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(hit)) - 1
            shift = start[rows][row[a]] - (ends - sizes)[row[a]]
            yield _ranges(ids[rows][row[a]], hit[a] + shift, hit[b] + shift + window)


def _ranges(ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (ids, low, high)], names=["id", "low", "high"])


def _cut(batches) -> Iterator[pa.RecordBatch]:
    """Join the ranges of each text (``id, text, ranges``) and leave them out of its bytes."""
    for batch in batches:
        texts = batch.column(1).fill_null("").cast(pa.binary())
        spans, kept = [], []
        for text, ranges in zip(texts, batch.column(2).to_pylist()):
            text, joined = text.as_py(), []
            for r in sorted((r["low"], r["high"]) for r in ranges or ()):
                if joined and r[0] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], r[1])
                else:
                    joined.append(list(r))
            edges = [0, *(x for span in joined for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if joined else text)
            spans.append([{"start": a, "end": b} for a, b in joined])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        sizes = pa.array([len(t.as_py()) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), sizes, pa.array(spans, kind), pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"]
        )


def cut_repeats(docs: DataFrame, window: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a ``window``-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document.  Returns ``<id_col> long, n_bytes long``, the removed ``spans``
    (``array<struct<start, end>>``, bytes, joined where they touch) and
    ``kept binary``, the remaining bytes.  Strings are compared on the input and
    never cross documents.  NULL and empty texts, and texts shorter than the
    window, keep what they have.  Equal rows are one document, and each keeps what
    it keeps.  Different texts need different ids, and ids can't be NULL.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    by_id = texts.repartition("id")  # joined twice with columns that leave it as it is, so texts are shuffled once
    seeds = texts.mapInArrow(partial(_seeds, window=window), "id long, seeds array<long>")
    times = F.count(F.lit(1)).over(Window.partitionBy("seed"))
    common = seeds.select("id", F.explode("seeds").alias("seed")).withColumn("times", times).where("times > 1")
    wanted = common.groupBy("id").agg(F.collect_set("seed").alias("seeds"))
    around = by_id.join(wanted.hint("shuffle_hash"), "id", "left").mapInArrow(
        partial(_surroundings, window=window), "seed long, id long, start long, settled long, around binary"
    )
    ranges = (
        around.repartition("seed")
        .sortWithinPartitions("seed", "id", "start")
        .mapInArrow(partial(_covered, window=window), "id long, low long, high long")
    )
    by_document = ranges.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    cut = by_id.join(by_document.hint("shuffle_hash"), "id", "left").mapInArrow(
        _cut, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )
    return cut.withColumnRenamed("id", id_col)
