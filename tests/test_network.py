"""Test graph algorithms against brute-force results on difficult topologies: long chains, hubs, cycles and sinks."""

from datetime import date
from itertools import combinations
from random import Random

import numpy as np
import pytest

from daybrief.operators import graph, network
from daybrief.plans import messenger
from daybrief.storage.workspace import materialize, create_small_dataframe
from tests.support import (
    LARGE_DATA_SETTINGS,
    message,
    collect_sorted_rows,
    run_sql,
    sample_data,
    session_with,
    write_tables,
)


def test_long_chains_and_hubs_each_form_one_connected_component(spark):
    chain = [(node, node + 1) for node in range(3000)]
    star = [(leaf, 9000) for leaf in range(5000, 5500)]
    edges_df = materialize(
        create_small_dataframe(
            spark, [*chain, *star, (-2, -1)], "low_id bigint, high_id bigint"
        )
    )
    components_df = (
        network.assign_contact_groups(edges_df)
        .groupBy("group_id", "group_size")
        .sum("contacts")
    )
    assert collect_sorted_rows(components_df) == [
        (-2, 2, 2),
        (0, 3001, 6000),
        (5000, 501, 1000),
    ]


def test_roots_are_found_at_any_depth(spark):
    rng = Random(1)
    parents = {0: None, 1000: None} | {node: node - 1 for node in range(1, 300)}
    parents |= {
        node: rng.choice([1000, node - 1, rng.randrange(300)])
        for node in range(1001, 1500)
    }
    expected = {}
    for node, parent in sorted(parents.items()):
        expected[node] = (
            (node, 0)
            if parent is None
            else (expected[parent][0], expected[parent][1] + 1)
        )

    forest_df = materialize(
        create_small_dataframe(
            spark, list(parents.items()), "node bigint, parent bigint"
        )
    )
    assert {
        node: (root, depth)
        for node, root, depth in collect_sorted_rows(graph.find_roots(forest_df))
    } == expected


def exact_pagerank(data_dir: str) -> dict[int, float]:
    """Compute exact PageRank scores by solving a dense linear system."""
    edges_sql = (
        "SELECT user_id, receiver_id FROM message_actions WHERE user_id <> receiver_id"
    )
    users, endpoint_indices = np.unique(
        run_sql(edges_sql, data_dir).fetchall(), return_inverse=True
    )
    weights = np.zeros((len(users), len(users)))
    np.add.at(weights, tuple(endpoint_indices.reshape(-1, 2).T), 1)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(users)) - 0.85 * transition_matrix, np.full(len(users), 0.15)
    )
    return dict(zip(users.tolist(), scores, strict=True))


def assert_ranks_within_one_percent(spark, data_dir: str) -> None:
    scores = dict(
        collect_sorted_rows(
            messenger.messenger_influence_rank(spark, data_dir), "user_id", "score"
        )
    )
    assert scores == pytest.approx(exact_pagerank(data_dir), rel=0.01)


def test_pagerank_on_sample_data(spark):
    assert_ranks_within_one_percent(spark, sample_data("sf0.01"))


def test_pagerank_propagates_from_hub_through_chain_into_cycle(spark, tmp_path):
    fan_in_edges = [(sender, 0) for sender in range(100, 1500)]
    chain = [(node, node + 1) for node in range(60)]
    fan_out_edges = [(-1, receiver) for receiver in range(1400, 1600)]
    edges = [
        *fan_in_edges,
        *chain,
        (60, 56),
        *fan_out_edges,
        (5, 5),
        (None, 5),
        (5, None),
    ]
    logs = write_tables(
        tmp_path, message_actions=[message(*edge, None) for edge in edges]
    )
    assert_ranks_within_one_percent(session_with(spark, LARGE_DATA_SETTINGS), logs)


def test_messages_received_includes_duplicates_and_excludes_self_loops(spark, tmp_path):
    edges = [(1, 2), (1, 2), (2, 2), (None, 1)]
    logs = write_tables(
        tmp_path, message_actions=[message(*edge, None) for edge in edges]
    )
    assert collect_sorted_rows(
        messenger.messenger_influence_rank(spark, logs), "user_id", "messages_received"
    ) == [(1, 0), (2, 2)]


def test_cliques_of_any_size_are_detected_as_communities(spark):
    cliques = [range(0, 11), range(20, 32), range(40, 70), range(100, 200)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    members_df = network.assign_communities(
        materialize(
            create_small_dataframe(spark, edges, "low_id bigint, high_id bigint")
        )
    )
    assert collect_sorted_rows(members_df) == [
        (user, clique[0], len(clique)) for clique in cliques for user in clique
    ]


@pytest.mark.parametrize(
    ("size", "density", "strays"), [(12, 0.5, 60), (60, 0.5, 300), (150, 0.2, 300)]
)
def test_recovers_synthetic_communities_despite_hub_and_noise_edges(
    spark, size, density, strays
):
    rng, hub = Random(3), 10_000
    communities = [range(start, start + size) for start in range(0, 600, size)]
    internal_edges = {
        pair
        for community in communities
        for pair in combinations(community, 2)
        if rng.random() < density
    }
    noise_edges = {tuple(sorted(rng.sample(range(600), 2))) for _ in range(strays)}
    edges = sorted(
        internal_edges | noise_edges | {(user, hub) for user in range(0, 600, 2)}
    )
    edges_df = materialize(
        create_small_dataframe(spark, edges, "low_id bigint, high_id bigint")
    )

    assignments = dict(
        collect_sorted_rows(
            network.assign_communities(edges_df), "user_id", "community_id"
        )
    )

    expected_pairs = {
        pair for community in communities for pair in combinations(community, 2)
    }
    predicted_pairs = {
        (u, v)
        for u, v in combinations(sorted(assignments), 2)
        if assignments[u] == assignments[v]
    }
    assert len(expected_pairs & predicted_pairs) / len(expected_pairs) > 0.9
    assert len(expected_pairs & predicted_pairs) / len(predicted_pairs) > 0.9


def test_communities_report_activity_and_retention(spark, tmp_path):
    pairs = [*combinations([1, 2, 3, 4], 2), *combinations([5, 6, 7, 8], 2), (4, 5)]
    earlier_messages = [
        message(*edge, "03-04 10:00") for pair in pairs for edge in (pair, pair[::-1])
    ]
    last_week_messages = [
        message(1, 2, "03-17 23:59"),
        message(5, None, "03-11 00:00"),
        message(6, 5, "03-11 00:00"),
    ]
    logs = write_tables(
        tmp_path / "logs",
        message_actions=[
            *earlier_messages,
            *last_week_messages,
            message(2, 1, "03-18 00:00"),
        ],
    )

    communities_df = messenger.contact_communities(
        spark, logs, str(tmp_path / "out"), date(2024, 3, 17)
    )

    assert collect_sorted_rows(
        communities_df,
        "community_id",
        "members",
        "messages",
        "active_last_week",
        "retention",
        "cohesion",
    ) == [
        (1, 4, 14, 1, 0.25, 12 / 13),
        (5, 4, 14, 2, 0.5, 12 / 13),
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/out/contact_communities/members").count() == 8
    )
