"""Turn texts into token ids with a ``tokenizers`` vocabulary, encoding each distinct word only once."""

import itertools
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from groundswell.llm.arrays import expand_ranges
from groundswell.llm.words import WHITESPACE_TABLE, Words

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHED_IDS = 1 << 23
_WORDS_PER_LINE = 64
_TRAILING_PUNCTUATION = ".,;:!?"
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class TokenEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated or padded.

    A vocabulary that marks word ends encodes each word regardless of its neighbours, so its words are
    looked up in a bounded cache. With any other vocabulary, whole texts are encoded.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                number
                for token, number in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._stands_alone = np.zeros(256, bool)
        for mark in _TRAILING_PUNCTUATION:
            attached, apart = self._encode([f"word{mark}", f"word {mark}"])
            self._stands_alone[ord(mark)] = attached == apart
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._ends_word.any():
            return [
                np.array(ids, TOKEN_ID_DTYPE) for ids in self._encode(texts.to_pylist())
            ]
        words = self._without_trailing_marks(Words.split(texts, WHITESPACE_TABLE))
        starts, counts = self._look_up(words)
        ids = self._ids[expand_ranges(starts, counts)[1]]
        return np.split(ids, np.append(0, np.cumsum(counts))[words.bounds[1:-1]])

    def _look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word start in the cache, and how many they are."""
        if self._used > _CACHED_IDS:
            self._forget()
        if not len(self._keys):
            self._keys = np.zeros(_CACHED_IDS // 4, np.uint64)
            self._places = np.zeros((len(self._keys), 2), np.int32)
        keys = words.hashes()
        slots = self._slots(keys)
        places = self._places[slots]
        missed = np.flatnonzero(self._keys[slots] != keys)
        _, firsts, which = np.unique(
            keys[missed], return_index=True, return_inverse=True
        )
        new = missed[firsts]
        spans = zip(words.starts[new].tolist(), words.ends[new].tolist())
        places[missed] = self._learn(
            [words.data[start:end].decode() for start, end in spans]
        )[which]
        new = new[np.unique(slots[new], return_index=True)[1]]
        self._keys[slots[new]], self._places[slots[new]] = keys[new], places[new]
        return places[:, 0], places[:, 1]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's first slot unless another key holds that, and else its second, from which it may evict."""
        slots = (keys % len(self._keys)).view(np.int64)
        holders = self._keys[slots]
        taken = np.flatnonzero((holders != keys) & (holders != 0))
        slots[taken] = (keys[taken] >> 32) % len(self._keys)
        return slots

    def _learn(self, spellings: list[str]) -> np.ndarray:
        """Encode and store new words. Each text has a fixed cost, so words of letters are encoded a line at a time.

        Their ids are told apart again by the marks of word ends, provided that there is one for each word.
        """
        places = np.empty((len(spellings), 2), np.int32)
        is_plain = np.fromiter(map(str.isalpha, spellings), bool, len(spellings))
        plain = list(itertools.compress(spellings, is_plain))
        lines = [
            " ".join(plain[start : start + _WORDS_PER_LINE])
            for start in range(0, len(plain), _WORDS_PER_LINE)
        ]
        ids, _ = _flatten_token_ids(self._encode(lines))
        lasts = np.flatnonzero(self._ends_word[ids])
        if len(lasts) == len(plain):
            places[is_plain] = self._store(ids, np.diff(lasts, prepend=-1))
        else:
            is_plain[:] = False
        places[~is_plain] = self._store(
            *_flatten_token_ids(
                self._encode(list(itertools.compress(spellings, ~is_plain)))
            )
        )
        return places

    def _store(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._used // 4 + len(ids)))
        self._ids[start : self._used] = ids
        return np.column_stack([start + np.cumsum(counts) - counts, counts])

    def _forget(self) -> None:
        self._keys, self._ids, self._used = (
            np.empty(0, np.uint64),
            np.empty(0, TOKEN_ID_DTYPE),
            0,
        )

    def _without_trailing_marks(self, words: Words) -> Words:
        """Make a word of each mark that the tokenizer would split off anyway, so that fewer words are distinct."""
        data = np.frombuffer(words.data, np.uint8)
        marked = np.flatnonzero(
            self._stands_alone[data[words.ends - 1]]
            & _IS_ASCII_LETTER[data[words.ends - 2]]
        )
        marks = words.ends[marked] - 1
        starts = np.insert(words.starts, marked + 1, marks)
        ends = np.insert(words.ends, marked, marks)
        return Words(
            words.data,
            starts,
            ends,
            words.bounds + np.searchsorted(marked, words.bounds),
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        # A task has one core. Left alone, the library starts a thread with its own heap for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(
        itertools.chain.from_iterable(encoded), TOKEN_ID_DTYPE
    ), np.fromiter(map(len, encoded), np.int64)
