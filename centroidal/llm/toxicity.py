"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the mean vector of its character n-grams and of itself, hashed to a
fixed number of rows; a text is the mean vector of its words.  The embeddings
and the softmax weights are trained together, so a misspelling never seen in
training still has the n-grams of the words it came from.

Training takes a bounded sample of labelled documents.  Scoring is linear: each
task adds up one number per word and remembers the words it has met.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.text_bytes import PLAIN_CODES, RangeHasher, slices
from centroidal.llm.word_tokens import text_bytes

BUCKETS = 1 << 18
GRAM_SIZES = (3, 4, 5, 6)
DIMENSIONS = 2
TRAINED_PER_CLASS = 1000
STEPS = 40
RATE = 0.1
TELLING = 5.0  # standard deviations between the classes for an n-gram to be trained
SHARPNESS = 100.0  # a few words in a hundred decide, so averages are small
REMEMBERED_BYTES = 64 << 20
WORD_BYTES = 150  # what a remembered word takes beside its bytes
WORDS_AT_ONCE = 2000
BYTES_AT_ONCE = 1 << 18


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def word_grams(words: list[bytes], hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word's n-grams, one word after the other, and where each word starts."""
    marked = [b"<" + w + b">" for w in words]
    sizes = np.array([len(m) for m in marked])
    codes = PLAIN_CODES[np.frombuffer(b"".join(marked), dtype=np.uint8)]
    end = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    starts, ends, owners = [end - sizes], [end], [np.arange(len(words))]
    for n in GRAM_SIZES:
        at = np.flatnonzero(np.arange(len(owner)) + n <= end[owner])
        starts.append(at)
        ends.append(at + n)
        owners.append(owner[at])
    owners = np.concatenate(owners)
    rows = (hasher.ranges(codes, np.concatenate(starts), np.concatenate(ends)) % np.uint64(BUCKETS)).astype(np.int64)
    order = np.argsort(owners, kind="stable")
    return rows[order], np.searchsorted(owners[order], np.arange(len(words)))


class Spread:
    """Means of rows per group, and the way back: what each row gets from its groups.

    Values have one line per dimension, so every sum runs over neighbours.
    """

    def __init__(self, rows: np.ndarray, group: np.ndarray, sizes: np.ndarray, n_rows: int) -> None:
        self._rows, self._group, self._share, self._n = rows, group, 1.0 / sizes, n_rows

    def forward(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self._group, v[self._rows], len(self._share)) for v in values]) * self._share

    def backward(self, slope: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self._rows, (s * self._share)[self._group], self._n) for s in slope])


def telling(documents: Iterator[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """N-grams that one class uses much more often than chance allows.

    ``documents`` are the n-grams of one text each.  The measure is the
    difference of the classes' document shares in standard deviations.
    """
    having = np.zeros((2, BUCKETS), dtype=np.int32)
    for grams, label in zip(documents, toxic):
        having[label, np.unique(grams)] += 1
    n0, n1 = (toxic == 0).sum(), (toxic == 1).sum()
    share = (having.sum(axis=0) + 1) / (n1 + n0 + 2)
    spread = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    return np.flatnonzero(np.abs(having[1] / n1 - having[0] / n0) / spread >= TELLING)


def _grams_of_all(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``word_grams`` of many words, a few thousand at a time, and how many each word has."""
    hasher, rows, sizes = RangeHasher(), [], []
    for at in range(0, len(words), WORDS_AT_ONCE):
        found, starts = word_grams(words[at : at + WORDS_AT_ONCE], hasher)
        rows.append(found.astype(np.int32))
        sizes.append(np.diff(np.append(starts, len(found))))
    return np.concatenate(rows), np.concatenate(sizes)


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram adds to the score's logit, and the logit of a text without words."""

    gram_scores: np.ndarray
    bias: float


def train(texts: list[bytes], toxic: np.ndarray, prior: float) -> ToxicityModel:
    """Fit embeddings and softmax weights by full-batch Adam; ``prior`` is the share of toxic texts to expect."""
    documents = [_words(t) or [b""] for t in texts]
    names = sorted({w for d in documents for w in d})
    number = {w: i for i, w in enumerate(names)}
    flat = np.fromiter((number[w] for d in documents for w in d), dtype=np.int64)
    lengths = np.array([len(d) for d in documents])
    document = np.repeat(np.arange(len(documents)), lengths)
    words = Spread(flat, document, lengths, len(names))

    rows, sizes = _grams_of_all(names)
    ends = np.cumsum(sizes)
    distinct = (np.unique(flat[a : a + n]) for a, n in zip(np.cumsum(lengths) - lengths, lengths))
    used = telling((np.concatenate([rows[ends[w] - sizes[w] : ends[w]] for w in d]) for d in distinct), toxic)
    kept = np.flatnonzero(np.isin(rows, used))
    grams = Spread(np.searchsorted(used, rows[kept]), np.searchsorted(ends, kept, side="right"), sizes, len(used))

    rng = np.random.default_rng(5)
    embedding = rng.normal(0, 0.01, (DIMENSIONS, len(used)))
    softmax = rng.normal(0, 1, (2, DIMENSIONS))
    bias = np.log([[1 - prior], [prior]])
    params = (embedding, softmax, bias)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    target = np.stack([1 - toxic, toxic]).astype(float)
    weight = np.where(toxic == 1, prior / max(toxic.mean(), 1e-9), (1 - prior) / max(1 - toxic.mean(), 1e-9))
    weight = weight / weight.sum()
    for step in range(1, STEPS + 1):
        mean = words.forward(grams.forward(embedding)) * SHARPNESS
        logits = softmax @ mean + bias
        chance = np.exp(logits - logits.max(axis=0))
        error = (chance / chance.sum(axis=0) - target) * weight
        slopes = (
            grams.backward(words.backward(softmax.T @ error * SHARPNESS)),
            error @ mean.T,
            error.sum(axis=1, keepdims=True),
        )
        for p, (first, second), slope in zip(params, moments, slopes):
            first += 0.1 * (slope - first)
            second += 0.02 * (slope * slope - second)
            scale = np.sqrt(second / (1 - 0.98**step))
            p -= RATE * first / (1 - 0.9**step) / (scale + 1e-12)
    scores = np.zeros(BUCKETS, dtype=np.float32)
    scores[used] = (softmax[1] - softmax[0]) @ embedding * SHARPNESS
    return ToxicityModel(scores, float(bias[1, 0] - bias[0, 0]))


class Scorer:
    """Scores texts with a model; remembers the scores of words in bounded memory."""

    def __init__(self, gram_scores: np.ndarray, bias: float) -> None:
        self._gram_scores, self._bias, self._hasher = gram_scores, bias, RangeHasher()
        self._known: dict[bytes, float] = {}
        self._size = 0

    def _learn(self, words: list[bytes]) -> None:
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at : at + WORDS_AT_ONCE]
            rows, starts = word_grams(part, self._hasher)
            counts = np.diff(np.append(starts, len(rows)))
            self._size += sum(map(len, part)) + len(part) * WORD_BYTES
            self._known.update(zip(part, (np.add.reduceat(self._gram_scores[rows], starts) / counts).tolist()))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Chance of toxicity of every text."""
        documents = [_words(t) for t in texts]
        if self._size > REMEMBERED_BYTES:
            self._known.clear()
            self._size = 0
        self._learn(list({w for d in documents for w in d if w not in self._known}))
        known = self._known
        logits = np.array([sum([known[w] for w in d]) / max(len(d), 1) for d in documents]) + self._bias
        return 1.0 / (1.0 + np.exp(-np.clip(logits, -500, 500)))

    def score_column(self, texts: pa.Array) -> pa.Array:
        """``score`` of a string column, some texts at a time: words take many times the memory of their text."""
        parts = slices(texts.cast(pa.string()), BYTES_AT_ONCE)
        scores = [self.score(text_bytes(texts.slice(row, end - row))) for row, end, _, _ in parts]
        return pa.array(np.concatenate([np.zeros(0), *scores]))


def _score(batches, model) -> Iterator[pa.RecordBatch]:
    scorer = Scorer(*model.value)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), scorer.score_column(batch.column(1))], names=["id", "score"])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of each text as a column, so that rows can be filtered by it where they are read."""
    shared = SparkSession.active().sparkContext.broadcast((model.gram_scores, model.bias))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(*shared.value)
        for texts in batches:
            yield scorer.score_column(texts)

    return score(text.cast("string"))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = TRAINED_PER_CLASS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on at most ``per_class`` toxic and as many other labelled documents, chosen by the hash of their ids.

    Rows without a label, and labels without a document, are left out.  Without
    both classes the model gives every text the share of toxic labels.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    totals = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    prior = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = [
        r
        for k in (0, 1)
        for r in marked.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(per_class).collect()
    ]
    marks = texts.sparkSession.createDataFrame(chosen, marked.schema)
    rows = sorted(texts.join(F.broadcast(marks), "id").collect(), key=lambda r: (r["id"], r["toxic"]))
    toxic = np.array([r["toxic"] for r in rows])
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), float(np.log(prior / (1 - prior))))
    return train([(r["text"] or "").encode() for r in rows], toxic, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score double`` (0 to 1, higher means likelier toxic) for every row of ``docs``.

    NULL and empty texts score as a text without any telling word.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((model.gram_scores, model.bias))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(partial(_score, model=shared), f"id {kind}, score double").withColumnRenamed("id", id_col)
