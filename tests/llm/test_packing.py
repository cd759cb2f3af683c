import heapq
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from groundswell.llm import packing, tokens
from groundswell.llm.packing import (
    DocumentPiece,
    assemble_sequences,
    karmarkar_karp_partition,
    pack_pieces,
    pack_documents,
    compute_piece_bounds,
)
from groundswell.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 2
FRAGMENTS = [*"aZ9 \n\x1c\xa0.,!'İΣ́🙂", "word", "'s", "<|endoftext|>"]


def vocabulary(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_pieces(sizes):
    return [
        DocumentPiece(doc_id, size, 0, np.arange(size))
        for doc_id, size in enumerate(sizes)
    ]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    return TokenEncoder(vocabulary(request.param)), Tokenizer.from_file(
        vocabulary(request.param)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_word_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_IDS", 64)
    encoder = TokenEncoder(vocabulary())
    tokenizer = Tokenizer.from_file(vocabulary())
    rng = random.Random(18)
    for text in (random_text(rng, rng.randrange(60), 80) for _ in range(50)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@given(st.lists(st.integers(1, 500), min_size=1, max_size=30))
def test_two_way_partition_difference_matches_reference_karmarkar_karp(sizes):
    heap = sorted(-size for size in sizes)
    while len(heap) > 1:
        heapq.heappush(heap, heapq.heappop(heap) - heapq.heappop(heap))
    assert (
        np.ptp(
            np.bincount(
                karmarkar_karp_partition(np.array(sizes), 2), sizes, minlength=2
            )
        )
        == -heap[0]
    )


@given(st.lists(st.integers(1, 500), min_size=1, max_size=30), st.integers(1, 7))
def test_multiway_partition_sums_match_reference_karmarkar_karp(sizes, num_bins):
    partials = [
        (index, [size] + [0] * (num_bins - 1)) for index, size in enumerate(sizes)
    ]
    while len(partials) > 1:
        (index, left), (_, right), *rest = sorted(
            partials, key=lambda entry: (min(entry[1]) - max(entry[1]), entry[0])
        )
        partials = [
            (
                index,
                [a + b for a, b in zip(sorted(left), sorted(right)[::-1], strict=True)],
            ),
            *rest,
        ]
    assert sorted(
        np.bincount(
            karmarkar_karp_partition(np.array(sizes), num_bins),
            sizes,
            minlength=num_bins,
        )
    ) == sorted(partials[0][1])


def test_adds_windows_on_overflow_and_splits_long_remainders_before_packing():
    assert [len(window) for window in pack_pieces(make_pieces([6] * 3), 10)] == [
        1,
        1,
        1,
    ]
    assert [compute_piece_bounds(n, 8) for n in (2, 3, 8, 23)] == [
        [0, 2],
        [0, 2, 3],
        [0, 8],
        [0, 8, 16, 20, 22, 23],
    ]
    assert (
        len(
            pack_pieces(
                make_pieces([*np.diff(compute_piece_bounds(2500, 4096))] * 40), 4096
            )
        )
        == 25
    )


@given(st.lists(st.integers(1, 32), max_size=60))
def test_each_piece_is_packed_unsplit_into_one_window_within_capacity(sizes):
    windows = pack_pieces(make_pieces(sizes), 32)
    assert sorted(
        (piece.doc_id, len(piece.ids)) for window in windows for piece in window
    ) == list(enumerate(sizes))
    assert all(0 < sum(len(piece.ids) for piece in window) <= 32 for window in windows)


def test_documents_round_trip_through_packed_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "_POOL_SEQUENCES", 64)
    rng = random.Random(19)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 100_000),
        *(random_text(rng, rng.randrange(120)) for _ in range(1500)),
    ]
    docs = make_documents(spark, enumerate(texts))
    pieces_df = pack_documents(docs, vocabulary(), EOS_TOKEN_ID, capacity=512)
    assert_same_rows(
        pack_documents(docs.repartition(7), vocabulary(), EOS_TOKEN_ID, capacity=512),
        pieces_df,
    )

    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(assemble_sequences(pieces_df, 0, capacity=512))
    }
    restored = defaultdict(list)
    for doc_id, start, length, sequence_id, offset in collect_sorted_tuples(
        pieces_df.drop("doc_tokens", "ids")
    ):
        assert start == len(restored[doc_id])
        restored[doc_id] += np.frombuffer(
            sequences[sequence_id]["ids"], TOKEN_ID_DTYPE
        )[offset : offset + length].tolist()
    encodings = Tokenizer.from_file(vocabulary()).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert restored == {
        doc_id: [*encoding.ids, EOS_TOKEN_ID]
        for doc_id, encoding in enumerate(encodings)
    }
    assert dict(collect_sorted_tuples(pieces_df, "doc_id", "doc_tokens")) == {
        doc_id: len(ids) for doc_id, ids in restored.items()
    }
    token_counts = [row["n_tokens"] for row in sequences.values()]
    assert max(token_counts) <= 512 and sum(token_counts) == sum(
        map(len, restored.values())
    ) >= 0.97 * 512 * len(token_counts)


def test_packs_duplicates_and_null_ids_and_pads_unless_length_is_power_of_two(spark):
    def collect_packed_ids(rows):
        docs = with_conflicting_columns(
            make_documents(spark, rows), "pool", "ids", "start"
        )
        (sequence,) = collect_dicts(
            assemble_sequences(
                pack_documents(docs, vocabulary(), EOS_TOKEN_ID, capacity=8),
                7,
                capacity=8,
            )
        )
        return np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist()

    assert (
        collect_packed_ids([(1, ""), (1, ""), (None, None)])
        == [EOS_TOKEN_ID] * 3 + [7] * 5
    )
    assert collect_packed_ids([(1, ""), (2, None)]) == [EOS_TOKEN_ID] * 2


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(make_documents(spark, []), vocabulary(), EOS_TOKEN_ID).count()
        == 0
    )


def test_rejects_non_integer_doc_ids(spark):
    with pytest.raises(TypeError, match="must be an integer"):
        pack_documents(
            table(spark, [("a", "text")], "doc_id string, text string"),
            vocabulary(),
            EOS_TOKEN_ID,
        )
