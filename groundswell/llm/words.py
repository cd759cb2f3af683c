"""Tokenize a batch of texts without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from groundswell.llm.arrays import expand_ranges, mix64

_SPACE = ord(" ")
_EIGHT_SPACES = np.uint64(int.from_bytes(b" " * 8))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_MAX_VECTORIZED_WORD_BYTES = 32


def make_translation_table(separators: str, fold_case: bool = False) -> bytes:
    """Build a byte translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes(_SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


WHITESPACE_TABLE = make_translation_table(string.whitespace)
WHITESPACE_LOWERCASE_TABLE = make_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC_LOWERCASE_TABLE = make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), fold_case=True
)


def count_words(text_col: str) -> Column:
    """Count the words in ``text_col``, delimited by ASCII whitespace. Null text has a count of 0."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as offsets into one byte buffer.

    Word ``w`` is ``data[starts[w] : ends[w]]``, and text ``t`` spans the word indices ``bounds[t] : bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Apply ``translation_table`` and split on spaces. ``texts`` must not contain nulls."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Trailing padding lets ``hashes`` read eight bytes at any word offset.
        data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        offsets = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = offsets[::2].copy()
        ends = offsets[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``length`` words within a single text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def strings(self) -> pa.Array:
        """Return all words as a single Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            (uint64_view[self.starts] ^ _EIGHT_SPACES)
            & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset] ^ _EIGHT_SPACES
            ) & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes
