"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from groundswell.llm.digests import digest_ids
from groundswell.llm.trie import build_prefix_trie
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns

RESULT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def make_turns(spark, rows):
    return table(spark, rows, "conv_id long, turn long, role string, text string")


def assemble_conversations(rows, extra_conv_ids=()):
    sorted_turns = sorted(
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id
    )
    conversations = {conv_id: () for conv_id in extra_conv_ids}
    for conv_id, _, _, role, text in sorted_turns:
        conversations[conv_id] = (*conversations.get(conv_id, ()), (role, text))
    return conversations


def brute_force_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, path in conversations.items():
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = {
        path: sum(other[:-1] == path for other in ids_by_prefix if other)
        for path in ids_by_prefix
    }

    def count_saved_tokens(path):
        return (
            (len(ids_by_prefix[path]) - 1) * len(re.findall(r"[^ \t-\r]+", path[-1][1]))
            if path
            else 0
        )

    def build_node_row(path):
        subtree_paths = [other for other in ids_by_prefix if other[: len(path)] == path]
        parent_conv_id = min(ids_by_prefix[path[:-1]]) if path else None
        subtree_stats = sum(not child_counts[other] for other in subtree_paths), sum(
            map(count_saved_tokens, subtree_paths)
        )
        return (
            min(ids_by_prefix[path]),
            len(path),
            parent_conv_id,
            len(ids_by_prefix[path]),
            child_counts[path],
            *subtree_stats,
        )

    return sorted(map(build_node_row, ids_by_prefix))


def test_small_trie_matches_hand_computed_nodes(spark):
    rows = [
        (1, 0, "user", "hi there"),
        (1, 1, "bot", "yes"),
        (2, 0, "user", "hi there"),
        (2, 1, "bot", "no"),
    ]
    rows += [(3, 5, "user", "hi there"), (4, 0, "bot", "hi there")]
    trie = build_prefix_trie(make_turns(spark, rows))
    assert collect_sorted_tuples(
        trie.with_turns(make_turns(spark, rows)), *RESULT_COLUMNS, "role", "text"
    ) == [
        (1, 0, None, 4, 2, 3, 4, None, None),
        (1, 1, 1, 3, 2, 2, 4, "user", "hi there"),
        (1, 2, 1, 1, 0, 1, 0, "bot", "yes"),
        (2, 2, 1, 1, 0, 1, 0, "bot", "no"),
        (4, 1, 1, 1, 0, 1, 0, "bot", "hi there"),
    ]


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_randomly_branching_conversations_match_brute_force(spark, block_turns):
    rng, paths = random.Random(block_turns), [[]]
    for _ in range(70):
        base_path = rng.choice(paths)
        texts = rng.choices(["a b", "c", *EDGE_CASE_TEXTS], k=rng.randrange(12))
        new_turns = [(rng.choice(["user", "", None]), text) for text in texts]
        paths.append(
            base_path[: rng.randint(len(base_path) // 2, len(base_path))] + new_turns
        )
    ids = rng.sample(range(1, 10**12), len(paths))
    # Space the turn numbers widely to simulate a very long conversation.
    rows = [
        (conv_id, 30_000 * index - 50_000, *turn)
        for conv_id, path in zip(ids, paths)
        for index, turn in enumerate(path)
    ]
    conversations = assemble_conversations(rows, ids)
    assert max(map(len, conversations.values())) > 2 * block_turns

    conv_ids_df = table(
        spark, [(conv_id,) for conv_id in [*ids, *ids, None]], "conv_id long"
    )
    trie = build_prefix_trie(
        make_turns(spark, rows).repartition(3), conv_ids_df, block_turns
    )
    assert collect_sorted_tuples(trie.nodes, *RESULT_COLUMNS) == brute_force_trie(
        conversations
    )
    terminal_nodes = trie.endings.join(
        trie.nodes.withColumnRenamed("conv_id", "first"), "node_id"
    )
    assert collect_sorted_tuples(terminal_nodes, "conv_id", "depth", "first") == sorted(
        (
            conv_id,
            len(path),
            min(
                other
                for other in conversations
                if conversations[other][: len(path)] == path
            ),
        )
        for conv_id, path in conversations.items()
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "z", "first"),
        (1, 0, "b", "tied"),
        (1, 0, "a", "tied"),
        (1, 0, "a", "tied"),
        (None, 0, "a", "x"),
    ]
    rows += [
        (2, 0, "z", "first"),
        (2, 1, "a", "tied"),
        (3, 0, None, long_text),
        (4, 0, "", long_text),
        (5, 0, "", long_text + "!"),
    ]
    rows += [(6, 0, "ab", "c"), (7, 0, "a", "bc")]
    input_df = with_conflicting_columns(
        make_turns(spark, rows),
        "position",
        "count",
        "block",
        "anchor",
        "turn_1",
        "node_id",
        "slot",
    )
    assert collect_sorted_tuples(
        build_prefix_trie(input_df).nodes, *RESULT_COLUMNS
    ) == brute_force_trie(assemble_conversations(rows))


def test_empty_input_has_no_nodes_and_zero_block_turns_is_rejected(spark):
    trie = build_prefix_trie(make_turns(spark, []))
    assert (
        trie.nodes.count()
        == digest_ids(trie.endings, "node_id", "conv_id").count()
        == 0
    )
    with pytest.raises(ValueError, match="block_turns"):
        build_prefix_trie(make_turns(spark, []), block_turns=0)


def test_digest_hashes_ids_in_numeric_order_across_ranges(spark):
    ids = (
        spark.range(-20_000, 100_000)
        .selectExpr("id", "if(id % 1000 = 0, id, NULL) AS family")
        .repartition(5)
    )
    digests = dict(collect_sorted_tuples(digest_ids(ids, "family", "id")))
    null_group_ids = ",".join(
        str(number) for number in range(-20_000, 100_000) if number % 1000
    )
    assert digests.pop(None) == hashlib.sha256(null_group_ids.encode()).hexdigest()
    assert digests == {
        number: hashlib.sha256(b"%d" % number).hexdigest()
        for number in range(-20_000, 100_000, 1000)
    }
