import random
from collections import defaultdict
from itertools import pairwise

from swipewatch.operators.graph import connected_components, find_nearest_sources
from tests.builders import make_df, values


def make_memberships_df(spark, groups):
    rows = [
        {"user_id": user, "link": link}
        for link, users in enumerate(groups)
        for user in users
    ]
    return make_df(spark, rows, "user_id string, link int")


def distances_from(start, groups):
    neighbours = defaultdict(set)
    for users in groups:
        for user in users:
            neighbours[user].update(users)
    distances, queue = {start: 0}, [start]
    for user in queue:
        for neighbour in neighbours[user] - distances.keys():
            distances[neighbour] = distances[user] + 1
            queue.append(neighbour)
    return distances


def make_graph_groups(chain_length):
    """Build a shuffled chain, a large group, small random groups, duplicates and an isolated user."""
    rng = random.Random(5)
    chain = [f"c{n}" for n in rng.sample(range(chain_length), chain_length)]
    users = [f"u{n}" for n in range(300)]
    small_groups = [rng.sample(users, rng.choice([2, 3])) for _ in range(120)]
    return [
        *pairwise(chain),
        users[100:200],
        *small_groups,
        ["", "霧", "霧"],
        ["alone", "alone"],
    ]


def test_connected_components_match_bfs(spark):
    groups = make_graph_groups(chain_length=200)
    distances = {user: distances_from(user, groups) for user in set().union(*groups)}
    expected = [
        (user, min(reachable), len(reachable))
        for user, reachable in distances.items()
        if len(reachable) > 1
    ]
    components_df = connected_components(make_memberships_df(spark, groups))
    assert sorted(values(components_df, "user_id", "component", "size")) == sorted(
        expected
    )


def test_nearest_sources_match_bfs(spark):
    groups = make_graph_groups(chain_length=12)
    sources = ["c3", "c7", "u5", "u150", "u151", "alone", "unlinked"]
    candidates_by_user = defaultdict(list)
    for source in sources:
        for user, hops in distances_from(source, groups).items():
            candidates_by_user[user].append((hops, source))
    sources_df = make_df(
        spark, [{"user_id": user} for user in sources * 2], "user_id string"
    )
    nearest_df = find_nearest_sources(make_memberships_df(spark, groups), sources_df)
    expected = [
        (user, *min(candidates)) for user, candidates in candidates_by_user.items()
    ]
    assert sorted(values(nearest_df, "user_id", "hops", "source_user_id")) == sorted(
        expected
    )


def test_results_are_empty_without_links_or_sources(spark):
    empty_df = make_memberships_df(spark, [])
    assert connected_components(empty_df).isEmpty()
    assert find_nearest_sources(
        make_memberships_df(spark, [["a", "b"]]), empty_df
    ).isEmpty()
