"""Token counts of whole texts, without keeping their tokens.

Tasks cut texts at white space, where this vocabulary never joins characters,
encode the pieces in batches of about equal bytes and return lengths only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.llm.word_tokens import read_vocabulary, splits_at_spaces, text_bytes, worker_encoder


def _lengths(batches, vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(vocabulary)
    for batch in batches:
        texts = text_bytes(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array([len(encoder.ids(t)) // 4 for t in texts], pa.int64()),
            ],
            names=["id", "n_bytes", "n_tokens"],
        )


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_bytes long, n_tokens long`` for every row of ``docs``.

    ``vocabulary_path`` is a ``tokenizers`` JSON file that drops white space.
    Counts equal those of the library for the whole text, without begin, end or
    other added tokens; the strings of special tokens count as the library
    counts them.  NULL and empty texts have no bytes and no tokens.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    if not splits_at_spaces(vocabulary):
        raise ValueError(f"{vocabulary_path} has tokens that hold white space")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    counted = texts.mapInArrow(partial(_lengths, vocabulary=vocabulary), f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
