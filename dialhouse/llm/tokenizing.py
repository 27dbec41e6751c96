"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
import re
import string
from array import array
from itertools import zip_longest
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_CACHE_SLOTS = 1 << 22
_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 4096
_WHITESPACE_PROBE_TEXT = " It's  a\tb\r\n\nnaïve, \x0b12 3\x0c... ! New York "
# A plain word is Latin-1 letters, which normalisation never combines, plus optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]{{0,3}})")


class TextEncoder:
    """Encodes batches of texts inside Spark tasks. The vocabulary file is read once and broadcast.

    If the tokenizer drops whitespace and never merges across it, a word's token ids don't depend on
    context. In that case only words missing from the worker's cache are tokenized, which produces the
    same ids several times faster. Otherwise, whole texts are tokenized.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text("utf-8")
        # Workers reuse broadcast values across tasks, so the tokenizer and cache stored here are reused too.
        self._worker = spark.sparkContext.broadcast({"definition": definition})
        tokenizer = _CachedTokenizer(definition, end_id)
        self.id_type = tokenizer.id_type
        self._end_id = end_id
        text_ids, *word_ids = tokenizer.encode_texts(
            [_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split()]
        )
        self.by_word = text_ids == b"".join(word_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids followed by the end id, serialised as an `id_type` array."""
        worker_state = self._worker.value
        if "vocabulary" not in worker_state:
            worker_state["vocabulary"] = _CachedTokenizer(
                worker_state["definition"], self._end_id
            )
        if self.by_word:
            words = pc.ascii_split_whitespace(texts)
            encoded_words = words.flatten().dictionary_encode()
            word_ids = (
                worker_state["vocabulary"]
                .encode_words(encoded_words.dictionary)
                .take(encoded_words.indices)
            )
            ids = pc.binary_join(pa.ListArray.from_arrays(words.offsets, word_ids), b"")
        else:
            ids = pa.array(
                worker_state["vocabulary"].encode_texts(texts.to_pylist()), pa.binary()
            )
        return pc.binary_join_element_wise(
            ids, np.array(self._end_id, self.id_type).tobytes(), b""
        )


class _WordCache:
    """A cache of token ids by word, backed by two Arrow arrays that use far less memory than a dict.

    The cache is direct-mapped: a word hashes to a slot that points to one entry, and lookups compare the
    word with that entry's key. Frequent words tend to appear early, so nothing is evicted on a collision
    or when the cache is full.
    """

    def __init__(self):
        # Free slots point to entry 0, a sentinel holding the empty word and no token ids.
        self._entries = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def get(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, or null on a cache miss."""
        entry_indices = self._entries[self._slots(words)]
        is_miss = pc.not_equal(self._words.take(entry_indices), words).to_numpy(False)
        return self._ids.take(pa.array(entry_indices, mask=is_miss))

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        if (
            self._words.nbytes + self._ids.nbytes + words.nbytes + ids.nbytes
            > _CACHE_BYTES
        ):
            return
        slots = self._slots(words)
        insert_indices = np.flatnonzero(self._entries[slots] == 0)
        entry_indices = len(self._words) + np.arange(len(insert_indices))
        self._words = pa.concat_arrays(
            [self._words, words.take(insert_indices).cast(pa.string())]
        )
        self._ids = pa.concat_arrays([self._ids, ids.take(insert_indices)])
        self._entries[slots[insert_indices]] = entry_indices
        # Release the old buffers, which are too small to be reused.
        pa.default_memory_pool().release_unused()

    def _slots(self, words: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(hash, words.to_numpy(False)), np.int64, len(words)
        ) % len(self._entries)


class _CachedTokenizer:
    """A tokenizer wrapper that returns token ids as bytes and caches them per word.

    Normalisation and pre-tokenization dominate the cost per word. If probe inputs show that the tokenizer
    maps a plain word's letters independently and splits off only the punctuation, plain words take a fast
    path directly to the tokenizer's model.
    """

    def __init__(self, definition: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab_size() - 1, end_id)
        )
        self._model, self._type_code = self._tokenizer.model, self.id_type.char
        self._cache = _WordCache()
        self._mark_ids = {"": b""}
        self._spelling = {ord(letter): self._spell(letter) for letter in _LETTERS}
        probes = [
            _LETTERS,
            _LETTERS[::-1],
            *(f"Word{suffix}" for suffix in [*_PUNCTUATION, "...", "?!"]),
        ]
        self._takes_plain_words = list(
            map(self._encode_plain, probes)
        ) == self.encode_texts(probes)

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            array(self._type_code, encoding.ids).tobytes() for encoding in encodings
        ]

    def encode_words(self, words: pa.Array) -> pa.Array:
        cached_ids = self._cache.get(words)
        if not cached_ids.null_count:
            return cached_ids
        uncached_words = words.filter(cached_ids.is_null())
        chunks = (
            uncached_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(uncached_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._encode_new(chunk) for chunk in chunks])
        self._cache.add(uncached_words, ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)

    def _encode_new(self, uncached_words: pa.Array) -> pa.Array:
        words = uncached_words.to_numpy(False)
        cached_letter_ids = self._cache.get(
            pc.ascii_rtrim(uncached_words, _PUNCTUATION)
        ).to_numpy(False)
        fast_path_ids = (
            list(map(self._encode_plain, words, cached_letter_ids))
            if self._takes_plain_words
            else []
        )
        word_id_pairs = list(zip_longest(words, fast_path_ids))
        fallback_ids = iter(
            self.encode_texts([word for word, ids in word_id_pairs if ids is None])
        )
        return pa.array(
            [next(fallback_ids) if ids is None else ids for _, ids in word_id_pairs],
            pa.binary(),
        )

    def _encode_plain(self, word: str, letter_ids: bytes | None = None) -> bytes | None:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return None
        letters, punctuation = match.groups()
        if punctuation not in self._mark_ids:
            (self._mark_ids[punctuation],) = self.encode_texts([punctuation])
        if letter_ids is None:
            tokens = self._model.tokenize(letters.translate(self._spelling))
            letter_ids = array(
                self._type_code, [token.id for token in tokens]
            ).tobytes()
        return letter_ids + self._mark_ids[punctuation]

    def _spell(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )
