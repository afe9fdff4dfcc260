"""Identity resolution tests, checked against an in-memory breadth-first search."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tallyhouse.operators.identity import connected_components
from tallyhouse.queries.behaviour import linked_user_groups
from tallyhouse.queries.shared_sql import STAGED
from tallyhouse.sources.inputs import create_literal_df
from tests.comparison import fetch_sql_rows, collect_rows


def find_connected_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        components.append(sorted(component))
    return sorted(components)


def test_users_are_linked_transitively_by_shared_sessions(spark, any_dir):
    users_by_session, edges = defaultdict(list), []
    for row in fetch_sql_rows(
        any_dir, f"{STAGED} SELECT DISTINCT user_id, session_id FROM staged"
    ):
        edges.append((row["user_id"], row["user_id"]))
        if row["session_id"] not in (None, "no_session"):
            users_by_session[row["session_id"]].append(row["user_id"])
    edges += [
        pair for users in users_by_session.values() for pair in zip(users, users[1:])
    ]
    shared_session_counts = Counter(
        user for users in users_by_session.values() if len(users) > 1 for user in users
    )

    expected = [
        (user, group[0], len(group), shared_session_counts[user])
        for group in find_connected_components(edges)
        for user in group
    ]
    assert sorted(map(tuple, linked_user_groups(spark, any_dir).collect())) == sorted(
        expected
    )


random = Random(0)
GRAPHS = {
    "chain": [(node, node + 1) for node in random.sample(range(600), 600)],
    "star": [(2**63 - 1, node) for node in (-(2**63), *range(500))],
    "sparse": [(random.randrange(600), random.randrange(600)) for _ in range(350)] * 2,
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("shape", GRAPHS)
def test_finds_components_spanning_many_chunks(spark, shape):
    edges_df = create_literal_df(
        spark, GRAPHS[shape], {"one": "bigint", "other": "bigint"}
    )
    nodes_by_component = defaultdict(list)
    for row in collect_rows(connected_components(edges_df, edges_per_chunk=40), "node"):
        nodes_by_component[row["component"]].append(row["node"])
    assert sorted(nodes_by_component.values()) == find_connected_components(
        GRAPHS[shape]
    )
