"""From a table of documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.balanced_mix import mix_sources
from centroidal.llm.ngram_join import similar_documents
from centroidal.llm.packing import pack_documents
from centroidal.llm.personal_data import mask_personal_data
from centroidal.llm.queries import read, vocabulary_path
from centroidal.llm.storage import saved
from centroidal.llm.toxicity import learn_toxicity, toxicity_score

REJECTED_FROM = 0.5
KEY = "_document_key"


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that is never NULL: the id or, without one, a hash of the whole row."""
    return docs.withColumn(KEY, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(*docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not; labels of ``tables_dir`` train the scores.

    Every row is judged by its own text, whether it has an id or repeats.  NULL
    and empty texts stay.
    """
    model = learn_toxicity(docs, read(spark, tables_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < REJECTED_FROM)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group that shares 80% of its five-word shingles.

    Of equal rows one stays, with or without an id.  Texts without words are in
    no group.
    """
    keyed = with_key(docs)
    groups = similar_documents(keyed, id_col=KEY, words=5, similarity=(80, 100))
    others = groups.where(F.col(KEY) != F.col("component_id")).select(KEY).distinct()
    kept = keyed.join(others, KEY, "left_anti").withColumn("_document_hash", F.xxhash64(*docs.columns))
    return kept.dropDuplicates([KEY, "_document_hash"]).select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in all texts by its kind; NULL texts stay, and every row is kept."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that sources weigh 3, 1, 2, repeating, in a mix of one and a half times the corpus.

    Documents without a source are a source of their own, the last.  Rows that
    share an id are repeated alike.
    """
    keyed = with_key(docs)
    mixed = mix_sources(keyed, weights=(3, 1, 2), share=1.5, most=2.0, id_col=KEY)
    copies = mixed.groupBy(KEY).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    repeated = keyed.join(copies, KEY).select(*keyed.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    return repeated.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096; NULL and empty texts take one token."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("personal data", mask_private),
    ("mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
