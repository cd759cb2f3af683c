import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from groundswell.operators.conversations import (
    detect_author_communities,
    resolve_thread_roots,
)
from groundswell.plans import communities, graphs
from groundswell.plans.communities import find_communities
from groundswell.queries import social
from groundswell.schemas import LONG, STRING, record
from tests.builders import make_dataframe, make_post
from tests.compare import collect_dicts, query_rows, collect_sorted_tuples
from tests.test_plans import get_query_plan

EDGE_SCHEMA = record(source=LONG, target=LONG, weight=LONG)


def solve_page_rank(edges: list[tuple]) -> dict:
    node_index = {
        node: index
        for index, node in enumerate(
            {endpoint for edge in edges for endpoint in edge[:2]}
        )
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        adjacency[node_index[target], node_index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(node_index), 0.15),
    )
    return dict(zip(node_index, scores, strict=True))


def test_thread_roots_handle_deep_threads_orphans_and_cycles(spark):
    parents = {
        "c0": None,
        "orphan": "absent",
        "child": "orphan",
        "self": "self",
        "tail": "loop3",
    }
    parents |= {f"c{depth}": f"c{depth - 1}" for depth in range(1, 1100)}
    parents |= {f"loop{index}": f"loop{(index + 1) % 16}" for index in range(16)}
    roots = resolve_thread_roots(
        make_dataframe(
            spark,
            (make_post(uri=uri, reply_to=parent) for uri, parent in parents.items()),
        )
    )
    expected = {uri: ("cycle", None, None) for uri in parents}
    expected |= {f"c{depth}": ("complete", "c0", depth) for depth in range(1100)}
    expected |= {"orphan": ("orphan", "orphan", 0), "child": ("orphan", "orphan", 1)}
    assert collect_sorted_tuples(roots) == sorted(
        (uri, *outcome) for uri, outcome in expected.items()
    )


def test_connected_components_of_long_paths_with_random_node_ids(spark):
    nodes = random.Random(3).sample(range(-200, 200), 120)
    paths = [nodes[:2], nodes[2:30], nodes[30:]]
    edges = [
        {"source": a, "target": b}
        for path in paths
        for a, b in zip(path, path[1:], strict=False)
    ]
    components = graphs.connected_components(make_dataframe(spark, edges, EDGE_SCHEMA))
    assert collect_sorted_tuples(components, "node", "component") == sorted(
        (node, min(path)) for path in paths for node in path
    )


def test_page_rank_handles_sharded_hub_rank_sink_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_SHARD", 7)
    edges = (
        [(0, n, n) for n in range(1, 40)]
        + [(n, 0, 1) for n in range(20, 80)]
        + [(1, 2, 5), (2, 1, 1)]
    )
    scores = graphs.page_rank(
        make_dataframe(
            spark,
            (dict(zip(EDGE_SCHEMA.names, edge, strict=True)) for edge in edges),
            EDGE_SCHEMA,
        )
    )
    assert dict(collect_sorted_tuples(scores, "node", "score")) == pytest.approx(
        solve_page_rank(edges), rel=0.005
    )


def test_page_rank_iterations_use_no_string_columns(spark, monkeypatch):
    original_step = graphs._rank_step
    seen_dtypes = set()

    def spy_rank_step(scores, transitions, *args):
        seen_dtypes.update(dtype for _, dtype in scores.dtypes + transitions.dtypes)
        return original_step(scores, transitions, *args)

    monkeypatch.setattr(graphs, "_rank_step", spy_rank_step)
    edges = [("a", "b", 2), ("b", "c", 1), ("a", "c", 1), ("d", "a", 3)]
    ranks = graphs.page_rank(
        spark.createDataFrame(edges, "source string, target string, weight long")
    )
    assert dict(collect_sorted_tuples(ranks, "node", "score")) == pytest.approx(
        solve_page_rank(edges), rel=0.005
    )
    assert "string" not in seen_dtypes


def test_author_influence_matches_exact_page_rank(spark, awkward_dir):
    edges_sql = (
        f"SELECT source_did, target_did, weight FROM ({social.INTERACTION_EDGES_SQL})"
    )
    edges = [tuple(row.values()) for row in query_rows(awkward_dir, edges_sql)]
    out_weights, in_weights = Counter(), Counter()
    for source, target, weight in edges:
        out_weights[source] += weight
        in_weights[target] += weight
    accounts = collect_dicts(social.author_influence(spark, awkward_dir))
    assert {row["did"]: row["influence"] for row in accounts} == pytest.approx(
        solve_page_rank(edges), rel=0.01
    )
    assert all(
        (row["in_weight"], row["out_weight"])
        == (in_weights[row["did"]], out_weights[row["did"]])
        for row in accounts
    )


def test_recovers_planted_communities_despite_shared_hub(spark):
    rng = random.Random(4)
    accounts = [f"{community}{member}" for community in "abcde" for member in range(20)]
    weights = Counter((account, "hub") for account in accounts)
    for account in accounts:
        weights.update((account, f"{account[0]}{rng.randrange(20)}") for _ in range(10))
        weights[account, rng.choice(accounts)] += 1
    edges = [
        {"source_did": a, "target_did": b, "weight": weight}
        for (a, b), weight in weights.items()
        if a != b
    ]
    assignments = collect_dicts(
        detect_author_communities(
            make_dataframe(
                spark, edges, record(source_did=STRING, target_did=STRING, weight=LONG)
            )
        )
    )

    members = defaultdict(set)
    for row in assignments:
        members[row["community"]].add(row["did"])
    assert all(
        row["community_size"] == len(members[row["community"]]) for row in assignments
    )
    assert all(community_id in group for community_id, group in members.items())
    assert sorted(sorted(group - {"hub"}) for group in members.values()) == [
        sorted(accounts[start : start + 20]) for start in range(0, 100, 20)
    ]


def test_logged_modularity_is_non_decreasing_and_matches_final_communities(
    spark, caplog
):
    rng = random.Random(5)
    edges = [
        (node, (node + rng.choice([1, 2, 3, 17])) % 40, rng.randrange(1, 4))
        for node in list(range(40)) * 3
    ]
    edges_df = make_dataframe(
        spark,
        (dict(zip(EDGE_SCHEMA.names, edge, strict=True)) for edge in edges),
        EDGE_SCHEMA,
    )
    with caplog.at_level("INFO", "groundswell.plans.communities"):
        assignments = dict(collect_sorted_tuples(find_communities(edges_df)))
    modularities = [
        entry.args[0] for entry in caplog.records if entry.name.endswith("communities")
    ]

    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for source, target, weight in edges:
        volumes[assignments[source]] += weight / (2 * total_weight)
        volumes[assignments[target]] += weight / (2 * total_weight)
    internal_fraction = (
        sum(
            weight
            for source, target, weight in edges
            if assignments[source] == assignments[target]
        )
        / total_weight
    )
    assert modularities == sorted(modularities) and modularities[-1] > 0.4
    assert modularities[-1] == pytest.approx(
        internal_fraction - sum(volume**2 for volume in volumes.values())
    )


def test_community_iteration_joins_edges_only_once(spark, monkeypatch):
    original = communities.materialize_and_measure
    plans = []

    def capture_plan(df, **metrics):
        plans.append(get_query_plan(df))
        return original(df, **metrics)

    monkeypatch.setattr(communities, "materialize_and_measure", capture_plan)
    assignments = dict(
        collect_sorted_tuples(
            find_communities(spark.createDataFrame([(1, 2, 1), (3, 4, 1)], EDGE_SCHEMA))
        )
    )
    assert assignments[1] == assignments[2] != assignments[3] == assignments[4]
    assert max(plan.count("Join type:") for plan in plans) == 1


def test_community_iterations_avoid_broadcast_and_shard_hub_edges(spark, monkeypatch):
    original = communities.materialize_and_measure
    plans = []

    def capture_plan(df, **metrics):
        plans.append(get_query_plan(df))
        return original(df, **metrics)

    monkeypatch.setattr(communities, "materialize_and_measure", capture_plan)
    monkeypatch.setattr(communities, "_MAX_LINKS_PER_TASK", 3)
    star_edges = [(hub + leaf, hub, 1) for hub in (0, 10) for leaf in range(1, 5)]
    assignments = dict(
        collect_sorted_tuples(
            find_communities(spark.createDataFrame(star_edges, EDGE_SCHEMA))
        )
    )
    assert (
        all(assignments[leaf] == assignments[hub] for leaf, hub, _ in star_edges)
        and assignments[0] != assignments[10]
    )
    assert not any("BroadcastExchange" in plan for plan in plans)
