"""The operators applied to the standard tables of a folder, with production settings.

``tables_dir`` holds ``<name>.parquet`` for ``documents``, ``embeddings``,
``pages`` and ``labels``.  The folder of vocabulary files is taken from the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.balanced_mix import mix_sources
from centroidal.llm.manifest import dataset_manifest, folded_root, row_digest
from centroidal.llm.ngram_join import similar_documents
from centroidal.llm.packing import pack_documents
from centroidal.llm.personal_data import find_personal_data
from centroidal.llm.ranked_search import rank_documents
from centroidal.llm.repeated_passages import cut_repeats
from centroidal.llm.segment_search import top_products
from centroidal.llm.sharding import shard_documents
from centroidal.llm.token_counts import count_tokens
from centroidal.llm.toxicity import learn_toxicity, score_toxicity
from centroidal.llm.url_rules import judge_urls, site_rule, words_rule

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TOXIC = 0.3
# Words in addresses of sites that public blocklists file under gambling, medicines, adult content, advertising and
# tracking, spam and fraud.
JUNK_SITE_WORDS = (
    "casino", "casinos", "poker", "bet", "bets", "betting", "slots", "jackpot", "lottery", "roulette",
    "pills", "viagra", "cialis", "steroids", "porn", "porno", "xxx", "escort", "escorts", "camgirls",
    "ads", "adserver", "adservice", "popunder", "clickbait", "spam", "phishing", "malware", "warez", "keygen",
    "free-money", "get-rich", "payday-loans", "fake-watches",
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _steps(x: Column) -> Column:
    """Whole steps of 1/256 below ``x``; NaN and infinities stay what they are."""
    return F.when(F.abs(x) < float("inf"), F.floor(x * 256).cast("double")).otherwise(x)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, over components in steps of 1/256."""
    whole = read(spark, tables_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: _steps(x.cast("double"))).alias("vector")
    )
    return top_products(whole.where("vec_id % 50 = 0"), whole, k=5)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_documents(read(spark, tables_dir, "documents"), words=4, similarity=(85, 100))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows the context."""
    counted = count_tokens(read(spark, tables_dir, "documents"), vocabulary_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier."""
    return cut_repeats(read(spark, tables_dir, "documents"), window=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, and places as ``kind:start:end``."""
    found = find_personal_data(read(spark, tables_dir, "documents"))
    plain = ("email", "ip", "card", "phone")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in plain]
    base = places(of(*plain))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out of training."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    mixed = mix_sources(read(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by site rules, else by words of junk sites."""
    rules = [
        site_rule("block", "net", "/"),
        site_rule("allow", "example.net", "/en/"),
        site_rule("block", "example.com", "/de/"),
        site_rule("allow", "org", "/fr/"),
    ]
    return judge_urls(read(spark, tables_dir, "pages"), rules, [words_rule("block", word) for word in JUNK_SITE_WORDS])


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), vocabulary_path())


def manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it notices when every seventh one claims a character more."""
    docs = read(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claim = row_digest(*[F.col(c) for c in ("doc_id", "source", "lang")], F.col("n_chars") + 1, F.col("text"))
    manifest = dataset_manifest(
        docs.withColumn("claim", F.when(changed, claim)),
        columns=("doc_id", "source", "lang", "n_chars", "text"),
        group_col="lang",
        keep=["claim"],
    )
    return manifest.withColumn("folded_root", folded_root(F.coalesce("claim", "leaf"))).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.col("proof").cast("binary"), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of near equal bytes."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sharded = shard_documents(read(spark, tables_dir, "documents").withColumn("text_crc32", F.crc32(text)), shards=8)
    grown = F.lit(None).cast("int").alias("grown_shard")  # only a law of keys knows where rows would go in nine shards
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", grown)
