"""Shingle sets, parity sketches, and the bounds that make a similarity join on those sketches exact.

A sketch has 64 bits per segment. Every shingle flips one bit of one segment, so the shingles shared by two
sets cancel out, and the Hamming distance between two sketches is at most the size of the sets' symmetric
difference. Sets that differ in ``d`` shingles differ in at most ``d`` segments. With more than ``d`` segments,
at least one must match (the pigeonhole principle), so candidate pairs can be found with an equi-join.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from groundswell.llm.arrays import GOLDEN_GAMMA, is_run_start, mix64, rolling_hashes
from groundswell.llm.words import WHITESPACE_LOWERCASE_TABLE, Words


def hash_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than ``shingle_words`` words has a single shingle, and a text with no words has none.
    """
    words = Words.split(texts, WHITESPACE_LOWERCASE_TABLE)
    word_hashes = words.hashes()
    shingles = rolling_hashes(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(sorted_shingles[is_run_start(sorted_shingles)])
        else:
            shingle_sets.append(
                rolling_hashes(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def set_digest(shingles: np.ndarray) -> tuple[int, int]:
    """Return the 128-bit digest of a shingle set as two signed 64-bit integers."""
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(shingles), np.int64).tolist())


@dataclass(frozen=True)
class SizeBands:
    """Size bands for a Jaccard similarity join. Band ``b`` covers pairs whose larger set size has bit length ``b``."""

    threshold: Fraction

    def of(self, size: int) -> range:
        """Return the bands in which a set of this size can have a match."""
        max_match_size = size * self.threshold.denominator // self.threshold.numerator
        return (
            range(size.bit_length(), max_match_size.bit_length() + 1)
            if size
            else range(0)
        )

    def allowed_difference(self, size_sum):
        """Return the largest symmetric difference that meets the threshold for two sets whose sizes total ``size_sum``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sum * (denominator - numerator) // (denominator + numerator)

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted, non-empty sets meet the Jaccard similarity threshold."""
        intersection_size = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return len(left) + len(
            right
        ) - 2 * intersection_size <= self.allowed_difference(len(left) + len(right))

    def segments(self, band: int) -> int:
        """Return the number of sketch segments in ``band``.

        This is 25% more than the pigeonhole principle requires, so each set can skip its most frequent segments.
        """
        return self.allowed_difference(2 << band) * 5 // 4 + 2

    def expected_segments(self, sets: int, shingles: int) -> int:
        """Estimate the total segment count across all bands, given the number of ``sets`` and their total ``shingles``."""
        return self.allowed_difference(shingles * 9 // 2) + 3 * sets

    def agreements_needed(self, size: int, band: int) -> int:
        """Return the minimum number of segments that a set of this size shares with any match in ``band``."""
        max_match_size = min(
            size * self.threshold.denominator // self.threshold.numerator,
            (1 << band) - 1,
        )
        return self.segments(band) - self.allowed_difference(size + max_match_size)

    def sketch(self, shingles: np.ndarray, band: int) -> np.ndarray:
        return self._parities(shingles, np.uint64(1) << (shingles & 63), band)

    def segment_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return a join key for each segment, derived from its position and the XOR of its full shingle hashes.

        Sketch segments have few set bits, so using them as keys would cause more collisions as the corpus grows.
        """
        parities = self._parities(shingles, shingles, band)
        return mix64(
            parities + np.arange(band, 64 * len(parities), 64, np.uint64) * GOLDEN_GAMMA
        )

    def _parities(
        self, shingles: np.ndarray, xor_masks: np.ndarray, band: int
    ) -> np.ndarray:
        parities = np.zeros(self.segments(band), np.uint64)
        np.bitwise_xor.at(
            parities, ((shingles >> 32) * len(parities) >> 32).view(np.int64), xor_masks
        )
        return parities
