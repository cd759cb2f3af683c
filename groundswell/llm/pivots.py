"""Candidate signatures for a similarity join on words within edit distance 1.

Based on Deng, Li and Feng, "A Pivotal Prefix Based Filtering Algorithm for String Similarity Search", 2014.
A word's prefix is its three least frequent bigrams, and its pivots are two non-overlapping prefix bigrams.
An edit destroys at most one pivot. For two words within one edit, the word whose prefix ends with the rarer
bigram therefore has a pivot in the other word's prefix, at a position that differs by at most one.

An alphabet has few distinct bigrams, so bigrams alone would match a constant fraction of all word pairs. To be
more selective, a signature also encodes the zone (segment) containing the edit and the characters outside it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa

from groundswell.llm.arrays import GOLDEN_GAMMA, expand_ranges, mix64

# Minimum word length needed for a full prefix.
MIN_WORD_LENGTH = 4
# Bigrams are hashed into this many buckets, which bounds the size of the tasks' frequency table for any alphabet.
GRAM_BUCKETS = 1 << 18

_PREFIX_LENGTH = 3
_NUM_PIVOTS = 2
# An edit creates at most two new bigrams, so it can push a tied bigram at most two positions past the prefix.
_PREFIX_LENGTH_WITH_TIES = _PREFIX_LENGTH + 2

# Parallel arrays of (word index within the batch, signature hash).
Signatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Spellings:
    """A batch of words as a flat code point array. Word ``w`` is ``points[starts[w] : starts[w] + lengths[w]]``."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spellings":
        texts = words.to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        return cls(code_points, np.cumsum(lengths) - lengths, lengths)

    @cached_property
    def grams(self) -> np.ndarray:
        """Hash bucket of the bigram starting at each code point. Entries that span two words are meaningless."""
        return (
            mix64(self.points << 21 | np.roll(self.points, -1)) % GRAM_BUCKETS
        ).astype(np.int64)

    def gram_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and the start offset in ``points`` of every bigram."""
        return expand_ranges(self.starts, self.lengths - 1)

    def outside(self, head_lengths: np.ndarray, tail_lengths: np.ndarray) -> np.ndarray:
        """Hash the first ``head_lengths`` and last ``tail_lengths`` code points of each word."""
        head_sums, tail_sums = self._running_hashes
        ends = self.starts + self.lengths
        return (
            head_sums[self.starts + head_lengths]
            - head_sums[self.starts]
            + tail_sums[ends]
            - tail_sums[ends - tail_lengths]
        )

    @cached_property
    def _running_hashes(self) -> list[np.ndarray]:
        """Cumulative sums of (code point, position) hashes, with positions relative to the word's start and end."""
        word_indices, positions = expand_ranges(
            np.zeros_like(self.starts), self.lengths
        )
        relative_positions = (positions, positions - self.lengths[word_indices])
        return [
            np.cumulative_sum(_hash(self.points, position), include_initial=True)
            for position in relative_positions
        ]


class PivotalPrefixes:
    """The prefix and pivots of each word in ``spellings``, given the ``frequencies`` of all bigram buckets.

    ``last_ranks`` holds the frequency rank of each word's last prefix bigram; lower means rarer.
    """

    def __init__(
        self, spellings: Spellings, frequencies: np.ndarray, zones: int
    ) -> None:
        self._spellings = spellings
        self._zones = zones
        word_indices, offsets = spellings.gram_places()
        grams = spellings.grams[offsets]
        ranks = frequencies[grams] * GRAM_BUCKETS + grams
        rank_order = np.lexsort([ranks, word_indices])

        gram_counts = spellings.lengths[:, None] - 1
        columns = np.arange(_PREFIX_LENGTH_WITH_TIES)
        rarest = rank_order[
            np.cumsum(gram_counts)[:, None]
            - gram_counts
            + np.minimum(columns, gram_counts - 1)
        ]
        self.last_ranks = ranks[rarest[:, _PREFIX_LENGTH - 1]]
        self.places = offsets[rarest] - spellings.starts[:, None]
        self.in_prefix = (columns < gram_counts) & (
            ranks[rarest] <= self.last_ranks[:, None]
        )
        self.pivots = select_disjoint_bigrams(
            self.places[:, :_PREFIX_LENGTH],
            frequencies[grams[rarest[:, :_PREFIX_LENGTH]]],
            _NUM_PIVOTS,
        )

    def prefix_signatures(self) -> Iterator[Signatures]:
        """Yield signatures of each word's prefix bigrams and their positions, once per edit zone."""
        spellings = self._spellings
        word_indices, columns = np.nonzero(self.in_prefix)
        positions = self.places[word_indices, columns]
        grams = spellings.grams[spellings.starts[word_indices] + positions]
        for zone in range(self._zones):
            _, _, context_hashes = self._zone(zone, spellings.lengths)
            yield word_indices, _hash(context_hashes[word_indices], grams, positions)

    def pivot_signatures(self) -> Iterator[Signatures]:
        """Yield the pivot signatures expected in a matching word, per edit zone and length difference (-1, 0, 1)."""
        spellings = self._spellings
        grams = spellings.grams[spellings.starts[:, None] + self.pivots]
        for length_delta, zone in product((-1, 0, 1), range(self._zones)):
            start, end, context_hashes = self._zone(
                zone, spellings.lengths + length_delta
            )
            is_before = self.pivots + 2 <= start[:, None]
            is_after = self.pivots + length_delta >= end[:, None]
            # A pivot outside the zone is unaffected by the edit, so the other pivot can be skipped.
            is_outside = is_before | is_after
            is_needed = np.where(
                is_outside.any(1, keepdims=True),
                is_outside & (is_outside.cumsum(1) == 1),
                True,
            )
            # A pivot keeps its position if the edit comes after it; otherwise it shifts by the length difference.
            for shift, is_possible in (
                [(0, ~is_after), (length_delta, ~is_before)]
                if length_delta
                else [(0, True)]
            ):
                word_indices, columns = np.nonzero(is_needed & is_possible)
                yield word_indices, _hash(
                    context_hashes[word_indices],
                    grams[word_indices, columns],
                    self.pivots[word_indices, columns] + shift,
                )

    def _zone(
        self, zone: int, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bounds of ``zone`` for words of the given ``lengths``, and a hash of the characters outside it."""
        start = zone * lengths // self._zones
        end = (zone + 1) * lengths // self._zones
        tail_lengths = np.minimum(lengths - end, self._spellings.lengths)
        return (
            start,
            end,
            _hash(
                self._spellings.outside(start, tail_lengths),
                lengths * self._zones + zone,
            ),
        )


def select_disjoint_bigrams(
    positions: np.ndarray, costs: np.ndarray, count: int
) -> np.ndarray:
    """Return, per row, the ``positions`` of the ``count`` non-overlapping bigrams with the lowest total cost.

    Uses dynamic programming: the best selection ending at a bigram extends the best one that ends before it.
    """
    may_precede = positions[:, None, :] + 2 <= positions[:, :, None]
    min_costs = costs.astype(np.float64)
    predecessors = []
    for _ in range(count - 1):
        candidate_costs = np.where(may_precede, min_costs[:, None, :], np.inf)
        predecessors.append(candidate_costs.argmin(2))
        min_costs = costs + candidate_costs.min(2)
    selected = [min_costs.argmin(1, keepdims=True)]
    for backpointers in reversed(predecessors):
        selected.append(np.take_along_axis(backpointers, selected[-1], 1))
    return np.take_along_axis(positions, np.hstack(selected[::-1]), 1)


def _hash(acc: np.ndarray, *arrays: np.ndarray) -> np.ndarray:
    for array in arrays:
        acc = mix64(acc * GOLDEN_GAMMA + array.astype(np.uint64))
    return acc
