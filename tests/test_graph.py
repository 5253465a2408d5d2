"""Test the graph jobs against brute-force reference implementations."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import pytest

from grouplect.graph.communities import repost_communities
from grouplect.graph.components import find_repost_components
from grouplect.graph.influence import compute_repost_influence
from grouplect.graph.mentions import build_mention_graph
from grouplect.graph.spreading import propagate_groups
from grouplect.operators.ingest import parse_posts
from grouplect.plans import graph
from tests import brute_force
from tests.captures import sql_rows
from tests.helpers import (
    assert_same_rows,
    at,
    make_lines_df,
    make_membership_df,
    make_post_line,
    rows,
    make_df,
)


def make_edges_df(spark, edges):
    return make_df(spark, edges, "user_id STRING, source_user_id STRING, weight BIGINT")


def make_chain_edges(prefix, length):
    return [(f"{prefix}{i}", f"{prefix}{i + 1}", 1) for i in range(length)]


@pytest.fixture(scope="module")
def edges():
    """Return a random subgraph, star, chain, reciprocal pair and IDs that sort differently as text."""
    rng = random.Random(5)
    random_edges = {tuple(rng.sample(range(60), 2)) for _ in range(110)}
    return [
        *[(str(a), str(b), rng.randint(1, 3)) for a, b in sorted(random_edges)],
        *[(f"fan{i}", "star", 1) for i in range(100)],
        *make_chain_edges("link", 4),
        ("ü", "", 2),
        ("", "ü", 1),
        ("900", "1000", 1),
    ]


def test_influence_matches_brute_force_pagerank(spark, edges):
    scores = rows(compute_repost_influence(make_edges_df(spark, edges)))
    assert_same_rows(scores, list(brute_force.page_rank(edges).items()))


def test_connected_components_handle_long_chains(spark, edges):
    edges = edges + make_chain_edges("far", 700)
    component_by_user = brute_force.connected_components(edges)
    sizes = Counter(component_by_user.values())
    expected = sorted(
        (user, label, sizes[label]) for user, label in component_by_user.items()
    )
    assert rows(find_repost_components(make_edges_df(spark, edges))) == expected


@pytest.mark.parametrize(
    "membership",
    [
        {
            "1": 3,
            "2": 1,
            "3": 1,
            "4": 0,
            "5": 2,
            "fan1": 5,
            "fan2": 4,
            "link0": 6,
            "absent": 0,
        },
        {},
    ],
)
def test_propagate_groups_matches_brute_force(spark, edges, membership):
    labeled_df = propagate_groups(
        make_edges_df(spark, edges), make_membership_df(spark, membership)
    )
    expected = brute_force.propagate_labels(edges, membership)
    assert rows(labeled_df) == sorted(
        (user, *result) for user, result in expected.items()
    )


def test_detects_one_community_per_clique_in_ring_of_cliques(spark):
    cliques = [[f"{prefix}{i}" for i in range(6)] for prefix in "abcde"]
    edges = [(a, b, 1) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(cliques[i][1], cliques[i - 1][2], 1) for i in range(5)] + [("x", "y", 1)]
    expected = [
        (user, clique[0]) for clique in [*cliques, ["x", "y"]] for user in clique
    ]
    assert rows(repost_communities(make_edges_df(spark, edges))) == expected


def test_communities_do_not_depend_on_partitioning(spark, edges):
    edges_df = make_edges_df(spark, edges)
    with ThreadPoolExecutor() as pool:
        baseline_df, repartitioned_df = pool.map(
            repost_communities, [edges_df, edges_df.repartition(5)]
        )
    assert rows(baseline_df) == rows(repartitioned_df)


def test_communities_reach_planted_partition_modularity(spark):
    def assert_reaches_planted_modularity(n_users, n_reposts, in_group_prob):
        rng = random.Random(1)

        def sample_source_user(user):
            is_in_group = rng.random() < in_group_prob
            return (
                rng.randrange(user % 7, n_users, 7)
                if is_in_group
                else rng.randrange(n_users)
            )

        reposts = Counter(
            (user, sample_source_user(user))
            for user in range(n_users)
            for _ in range(n_reposts)
        )
        edges = [
            (str(a), str(b), weight) for (a, b), weight in reposts.items() if a != b
        ]
        community_by_user = dict(rows(repost_communities(make_edges_df(spark, edges))))
        planted_modularity = brute_force.modularity(edges, lambda user: int(user) % 7)
        assert (
            brute_force.modularity(edges, community_by_user.get)
            >= planted_modularity - 1e-12
        )

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                assert_reaches_planted_modularity, [1400, 2100], [8, 5], [0.6, 0.8]
            )
        )


def test_graph_queries_match_brute_force(spark, odd_capture):
    edges = sql_rows("repost_graph", odd_capture)
    membership = dict(sql_rows("load_membership", odd_capture))
    assert_same_rows(
        rows(graph.repost_influence(spark, odd_capture)),
        [
            (u, membership.get(u, 7), score)
            for u, score in brute_force.page_rank(edges).items()
        ],
    )
    component_by_user = brute_force.connected_components(edges)
    sizes = Counter(component_by_user.values())
    assert rows(graph.repost_components(spark, odd_capture)) == sorted(
        (user, label, sizes[label]) for user, label in component_by_user.items()
    )
    assert rows(graph.spread_groups(spark, odd_capture)) == sorted(
        (user, *result)
        for user, result in brute_force.propagate_labels(edges, membership).items()
    )


def test_mentions_resolve_screen_names_as_of_post_time(spark):
    def make_line(user, second, text="", name=None, **kwargs):
        author = {"id_str": user, "screen_name": name}
        return make_post_line(user, text, second=second, user=author, **kwargs)

    lines = [
        make_line("old", 100, name="Ann"),
        *[make_line("new", 90_000, name="ANN"), make_line("z", 90_000, name="ann")],
        *[
            make_line("fan", second, "@ann &#64;Ann @nobody")
            for second in (0, 89_999, 90_000, 900_000)
        ],
        *[
            make_line("old", 200, "@ann"),
            make_line("fan", None, "@ann"),
            make_line("rt", 5, "@ann", source="12"),
        ],
    ]
    fields = ["user_id", "text", "created_at", "screen_name", "source_post_id"]
    assert rows(
        build_mention_graph(parse_posts(make_lines_df(spark, lines), fields))
    ) == [
        ("fan", "new", 2, at(90_000), at(900_000)),
        ("fan", "old", 2, at(0), at(89_999)),
    ]


def test_communities_exceed_membership_modularity_and_stay_within_components(
    spark, sample_capture
):
    edges = sql_rows("repost_graph", sample_capture)
    membership = dict(sql_rows("load_membership", sample_capture))
    community_by_user = dict(rows(graph.repost_communities(spark, sample_capture)))
    component_by_user = brute_force.connected_components(edges)

    assert community_by_user.keys() == component_by_user.keys()
    assert all(
        component_by_user[user] == component_by_user[label]
        for user, label in community_by_user.items()
    )
    assert all(
        label <= user and community_by_user[label] == label
        for user, label in community_by_user.items()
    )
    baseline_modularity = brute_force.modularity(
        edges, lambda user: membership.get(user, 7)
    )
    assert brute_force.modularity(edges, community_by_user.get) > max(
        baseline_modularity, 0.65
    )


@pytest.mark.parametrize(
    "query",
    [
        graph.repost_influence,
        graph.repost_components,
        graph.repost_communities,
        graph.spread_groups,
    ],
)
def test_empty_graph_returns_no_rows(spark, empty_capture, query):
    assert query(spark, empty_capture).isEmpty()
