"""Vectorised word splitting for batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from dialhouse.llm.batches import build_binary_array, offsets


def _build_translation_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Byte translation tables that lower-case A-Z and map word separators to spaces. Non-ASCII bytes are unchanged.
WHITESPACE_SPLIT_TABLE = _build_translation_table(string.whitespace.encode())
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class WordBatch:
    """The words of a batch of non-null texts, in order.

    `data` holds the UTF-8 texts, each followed by a newline, and `text_bounds` holds their byte offsets.
    `values` holds the normalised words and `starts` their byte offsets in `data`. The words of text i are
    `values[bounds[i]:bounds[i + 1]]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        self.data = b"\n".join([*encoded_texts, b""])
        self.text_bounds = offsets([len(text) + 1 for text in encoded_texts])
        normalized = self.data.translate(translation_table)
        word_boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
        )
        self.starts = word_boundaries[::2]
        self.values = build_binary_array(
            normalized.translate(None, b" "),
            offsets(word_boundaries[1::2] - self.starts),
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
