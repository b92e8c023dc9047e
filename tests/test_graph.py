"""Test the graph jobs against brute-force reference implementations in plain Python."""

import json
from collections import Counter, defaultdict
from random import Random

import pytest
from forgelake.graph.communities import detect_communities
from forgelake.graph.components import find_collaboration_components
from forgelake.graph.core import find_collaboration_core
from forgelake.graph.forks import build_fork_lineage
from forgelake.graph.influence import compute_influence_rank
from forgelake.session import create_small_df
from tests.builders import event, silver
from tests.comparison import assert_same_rows, collect_tuples

EDGE_CASE_EDGES = [
    ("", ""),
    ("same", "same"),
    ("other", "same"),
    ("ci[bot]", "user1/app"),
    ("ci[bot]", "only/bots"),
]


def generate_random_edges(
    seed: int, num_users: int, num_edges: int
) -> list[tuple[str, str]]:
    rng = Random(seed)
    return [
        (f"user{rng.randrange(num_users)}", f"user{rng.randrange(num_users)}/app")
        for _ in range(num_edges)
    ]


def build_events_from_edges(spark, edges):
    return silver(
        spark,
        [
            event(*edge)
            for edge in [*edges, *edges[:9], (None, "user1/app"), ("user1", None)]
        ],
    )


def build_adjacency(edges) -> dict[tuple, set]:
    adjacency = defaultdict(set)
    for actor, repo in edges:
        adjacency["actor", actor].add(("repo", repo))
        adjacency["repo", repo].add(("actor", actor))
    return adjacency


def reference_components(edges) -> list[set]:
    adjacency, components = build_adjacency(edges), []
    unvisited = set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        unvisited -= component
        components.append(component)
    return components


def exclude_bot_edges(edges) -> set:
    return {(actor, repo) for actor, repo in edges if not actor.endswith("[bot]")}


def compute_modularity(communities_df, edges) -> float:
    """Return the modularity, after asserting that every node is assigned and no community spans components."""
    rows = collect_tuples(communities_df)
    adjacency = build_adjacency(edges)
    assert sorted(row[:3] for row in rows) == sorted(
        (*node, len(neighbours)) for node, neighbours in adjacency.items()
    )
    labels = {(kind, name): community for kind, name, _, community in rows}
    assert sum(
        len({labels[node] for node in nodes}) for nodes in reference_components(edges)
    ) == len(set(labels.values()))
    volumes = Counter(
        labels[node] for neighbours in adjacency.values() for node in neighbours
    )
    internal_edge_count = sum(
        labels["actor", actor] == labels["repo", repo] for actor, repo in edges
    )
    return internal_edge_count / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def test_influence_matches_pagerank_after_twenty_iterations(spark):
    pairs = (
        generate_random_edges(1, 40, 70)
        + EDGE_CASE_EDGES
        + [("user0", f"user{i}/app") for i in range(45)]
    )
    edges = {
        (actor, repo.split("/")[0])
        for actor, repo in pairs
        if actor != repo.split("/")[0]
    }
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    scores = dict.fromkeys(out_degree | in_degree, 1 / len(out_degree | in_degree))
    for _ in range(20):
        contribs = dict.fromkeys(
            scores,
            sum(scores[name] for name in scores if not out_degree[name]) / len(scores),
        )
        for source, target in edges:
            contribs[target] += scores[source] / out_degree[source]
        scores = {name: 0.15 / len(scores) + 0.85 * contribs[name] for name in scores}

    ranks_df = compute_influence_rank(
        build_events_from_edges(spark, pairs), shard_links=8
    )

    assert_same_rows(
        collect_tuples(ranks_df),
        [(name, in_degree[name], out_degree[name], scores[name]) for name in scores],
    )


def test_connected_components_handle_long_chains(spark):
    chain = [
        (f"link{i}", f"chain/{i + offset}") for i in range(150) for offset in (0, 1)
    ]
    edges = generate_random_edges(2, 80, 90) + chain + EDGE_CASE_EDGES
    expected = []
    for component in reference_components(exclude_bot_edges(edges)):
        repos = [name for kind, name in component if kind == "repo"]
        expected += [
            (name, min(repos), len(repos), len(component) - len(repos))
            for name in repos
        ]
    assert_same_rows(
        collect_tuples(
            find_collaboration_components(build_events_from_edges(spark, edges))
        ),
        expected,
    )


@pytest.mark.parametrize(
    "count, ladder_rungs, has_core", [(220, 0, True), (90, 0, False), (220, 400, True)]
)
def test_k_core_matches_iterative_pruning(spark, count, ladder_rungs, has_core):
    ladder = [
        (f"rung{i}", f"ladder/{i + offset}")
        for i in range(ladder_rungs)
        for offset in range(3)
    ]
    ring = [
        (f"arc{i}", f"ring/{(i + offset) % 400}")
        for i in range(ladder_rungs)
        for offset in range(3)
    ]
    edges = generate_random_edges(3, 55, count) + EDGE_CASE_EDGES + ladder + ring
    core = build_adjacency(edges)
    while low_degree_nodes := {
        node for node, neighbours in core.items() if len(neighbours) < 3
    }:
        core = {
            node: neighbours - low_degree_nodes
            for node, neighbours in core.items()
            if node not in low_degree_nodes
        }
    assert bool(core) == has_core
    expected = [(*node, len(neighbours)) for node, neighbours in core.items()]
    assert_same_rows(
        collect_tuples(find_collaboration_core(build_events_from_edges(spark, edges))),
        expected,
    )


def test_community_detection_recovers_planted_partition(spark):
    team_edges = [
        (f"{team}{actor}", f"{team}/{repo}")
        for team in "abcdef"
        for actor in range(5)
        for repo in range(4)
    ]
    edges = team_edges + [("a0", "b/0"), ("b1", "c/1"), ("d2", "e/2")] + EDGE_CASE_EDGES
    communities_df = detect_communities(build_events_from_edges(spark, edges))
    assert compute_modularity(communities_df, exclude_bot_edges(edges)) > 0.8
    team_communities = {
        (row.name[0], row.community)
        for row in communities_df.filter("name RLIKE '^[a-f]'").collect()
    }
    assert (
        len(team_communities)
        == len({community for _, community in team_communities})
        == 6
    )


def test_fork_lineage_handles_long_chains_and_cycles(spark):
    fork_edges = [(i, i + 1) for i in range(37)]
    fork_edges += [
        (100, 101),
        (101, 102),
        (102, 100),
        (102, 103),
        (200, 201),
        (300, 201),
        (400, 400),
        ("5", 500),
        (0, 1),
    ]
    lines = [
        (
            json.dumps(
                {
                    "type": "ForkEvent",
                    "repo": {"id": parent},
                    "payload": {"forkee": {"id": fork}},
                }
            ),
        )
        for parent, fork in fork_edges
    ]
    expected = [(i + 1, i, 0, i + 1, 37) for i in range(37)] + [(201, 200, 200, 1, 1)]
    expected += [(fork, parent, None, None, None) for parent, fork in fork_edges[37:41]]
    assert_same_rows(
        collect_tuples(
            build_fork_lineage(create_small_df(spark, lines, "line string"))
        ),
        expected,
    )
