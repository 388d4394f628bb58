"""Token ids of texts, looked up word by word.

The vocabulary files this module serves drop white space, so no token crosses
it and a text's ids are those of its words in turn.  Words repeat far more
often than texts do: each Python worker encodes a word once, in batches, and
then only copies its ids, in later tasks too.  Where the vocabulary ignores
case and parts words from the punctuation after them, so do the remembered
words, which makes them fewer.
"""

from __future__ import annotations

import os
import re
import string
import struct
import sys
from types import ModuleType

import pyarrow as pa

REMEMBERED_BYTES = 96 << 20
WORD_BYTES = 160  # what an entry takes beside its word and ids
BATCH_BYTES = 1 << 16
WORD_ENDS = ((re.compile(rb",(?<=[a-z],)"), b" ,"), (re.compile(rb"\.(?<=[a-z]\.)"), b" ."))
COMBINING = (b"\xcc", b"\xcd")  # first bytes of the marks that join with the letter before them


def read_vocabulary(path: str) -> str:
    """The tokenizer file's content, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def splits_at_spaces(vocabulary: str) -> bool:
    """Whether white space never reaches a token: encoding it, alone or between words, adds nothing."""
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(vocabulary)
    ids = lambda text: encoder.encode(text, add_special_tokens=False).ids
    return not ids(" \t\n\v\f\r") and ids("one two\nthree") == ids("one") + ids("two") + ids("three")


def keeps_letters_whole(encoder) -> bool:
    """Whether runs of ASCII letters reach the model in lower case, whole, and apart from punctuation after them."""
    if not encoder.normalizer or not encoder.pre_tokenizer:
        return False
    if any(token.content.isalpha() for token in encoder.get_added_tokens_decoder().values()):
        return False
    letters = string.ascii_lowercase
    pieces = lambda text: [p for p, _ in encoder.pre_tokenizer.pre_tokenize_str(encoder.normalizer.normalize_str(text))]
    return pieces(string.ascii_uppercase) == [letters] and all(
        pieces(letters + mark + after) == [letters, *pieces(mark + after)]
        for mark in ",."
        for after in ("", "a", "1", ")", "\u0301")
    )


class WordEncoder:
    """Encodes words with a ``tokenizers`` vocabulary and remembers them in bounded memory."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._encoder = Tokenizer.from_str(vocabulary)
        self._encoder.no_truncation()
        self._encoder.no_padding()
        self._ids: dict[bytes, bytes] = {}
        self._size = 0
        self._folds = keeps_letters_whole(self._encoder)
        self._model = self._encoder.model
        self._added = [t.content.lower().encode() for t in self._encoder.get_added_tokens_decoder().values()]

    def _words(self, text: bytes) -> list[bytes]:
        """Words of ``text`` whose ids in turn are the text's."""
        if self._folds and not any(mark in text for mark in COMBINING):
            folded = text.lower()
            if not any(token in folded for token in self._added):
                text = folded
                for end, apart in WORD_ENDS:
                    text = end.sub(apart, text)
        return text.split()

    def _learn(self, words: list[bytes]) -> None:
        batch, size = [], 0
        for word in words:
            if self._folds and word.isalpha() and word.islower():  # nothing to normalize or to split
                self._keep(word, [token.id for token in self._model.tokenize(word.decode())])
                continue
            batch.append(word)
            size += len(word)
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, words: list[bytes]) -> None:
        encoded = self._encoder.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        for word, found in zip(words, encoded):
            self._keep(word, found.ids)

    def _keep(self, word: bytes, ids: list[int]) -> None:
        self._ids[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        self._size += len(word) + len(packed) + WORD_BYTES

    def ids(self, text: bytes) -> bytes:
        """All token ids of ``text``, four little-endian bytes each."""
        words = self._words(text)
        known = self._ids
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            pass
        if self._size > REMEMBERED_BYTES:
            known.clear()
            self._size = 0
        self._learn([w for w in set(words) if w not in known])
        return b"".join([known[w] for w in words])


def worker_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this Python worker.

    Spark reuses workers, but sends them this module anew for every task, so
    the encoder is kept where Python keeps its loaded modules.
    """
    kept = sys.modules.setdefault("_kept_word_encoder", ModuleType("_kept_word_encoder"))
    if getattr(kept, "vocabulary", None) != vocabulary:
        kept.vocabulary, kept.encoder = vocabulary, WordEncoder(vocabulary)
    return kept.encoder


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; NULL is empty."""
    return column.fill_null("").cast(pa.binary()).to_pylist()
