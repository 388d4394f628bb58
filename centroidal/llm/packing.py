"""Pack documents into sequences of equal length by the histogram of their lengths.

Documents become token pieces of at most one sequence.  The number of pieces of
each length is all that packing needs: lengths are placed longest first, each
into the emptiest kind of sequence that still has room, and whole runs of equal
sequences are filled at once.  The result is a short table of runs; a piece
finds its sequence by its rank among the pieces sorted by length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.llm.word_tokens import read_vocabulary, splits_at_spaces, text_bytes, worker_encoder
from centroidal.operators.ordering import number_rows


def _pieces(batches, vocabulary: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = worker_encoder(vocabulary), int(end_id).to_bytes(4, "little")
    for batch in batches:
        row, start, length, crc, total = [], [], [], [], []
        for i, text in enumerate(text_bytes(batch.column(1))):
            ids = encoder.ids(text) + end
            for at in range(0, len(ids), 4 * capacity):
                piece = ids[at : at + 4 * capacity]
                row.append(i)
                start.append(at // 4)
                length.append(len(piece) // 4)
                crc.append(zlib.crc32(piece))
                total.append(len(ids) // 4)
        numbers = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row, pa.int64())), *numbers],
            names=["id", "start", "length", "ids_crc32", "doc_tokens"],
        )


def fill_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Kinds of sequences as (how many, lengths of their pieces), placing the longest lengths first.

    ``histogram`` has the number of pieces of each length.  A length goes to
    the kind with the fewest tokens, if it fits there.  Otherwise it starts as
    many sequences as its pieces need when they fill them on their own.
    """
    kinds: list[tuple[int, int, int, tuple[int, ...]]] = []  # tokens, tie-breaker, how many, lengths
    made = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            made += 1
            if not kinds or kinds[0][0] + length > capacity:
                new = -(-left // (capacity // length))
                heapq.heappush(kinds, (length, made, new, (length,)))
                left -= new
                continue
            tokens, tie, n, lengths = heapq.heappop(kinds)
            filled = min(n, left)
            if filled < n:
                heapq.heappush(kinds, (tokens, tie, n - filled, lengths))
            heapq.heappush(kinds, (tokens + length, made, filled, (*lengths, length)))
            left -= filled
    return [(n, lengths) for _, _, n, lengths in sorted(kinds, key=lambda k: k[1])]


def runs_by_rank(kinds: list[tuple[int, tuple[int, ...]]], histogram: dict[int, int]) -> np.ndarray:
    """Rows (first rank, first sequence, offset), by rank, for pieces ranked by ascending length from 0."""
    next_rank, before = {}, 0
    for length in sorted(histogram):
        next_rank[length] = before
        before += histogram[length]
    runs, sequence = [], 0
    for n, lengths in kinds:
        offset = 0
        for length in lengths:
            runs.append((next_rank[length], sequence, offset))
            next_rank[length] += n
            offset += length
        sequence += n
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)


def _place(batches, runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rank = batch.column("rank").to_numpy()
        run = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1]
        columns = [*batch.columns[:-1], pa.array(run[:, 1] + rank - run[:, 0]), pa.array(run[:, 2])]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack the tokens of ``docs``, each followed by ``end_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece: ``<id_col>, start`` (tokens of its document
    before it), ``length, ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens, sequence_id, offset`` (its place in the sequence).
    Only documents longer than a sequence are cut.  Pieces fill a sequence from
    its start without gaps.  NULL and empty texts are a piece of one token;
    repeated rows are packed separately.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    if not splits_at_spaces(vocabulary):
        raise ValueError(f"{vocabulary_path} has tokens that hold white space")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    fields = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = texts.mapInArrow(partial(_pieces, vocabulary=vocabulary, capacity=capacity, end_id=end_id), fields)
    ranked = number_rows(pieces, ["length", "id", "start"], "position")
    histogram = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}  # at most capacity rows
    runs = runs_by_rank(fill_sequences(histogram, capacity), histogram)
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", (F.col("position") - 1).alias("rank")]
    placed = ranked.select(*columns).mapInArrow(partial(_place, runs=runs), f"{fields}, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)
