"""Connected components of links against a union-find over the same links."""

import random

from qualitygate.operators.components import connected_components


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def components(spark, nodes, links):
    nodes_df = spark.createDataFrame([(n,) for n in nodes], "node long")
    links_df = spark.createDataFrame(links, "src long, dst long")
    return {r.node: r.component for r in connected_components(nodes_df, links_df).collect()}


def test_a_long_chain_is_one_component(spark):
    order = [1, *range(200, 1, -1)]
    found = components(spark, order, list(zip(order, order[1:])))
    assert set(found.values()) == {1} and len(found) == 200


def test_random_links_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(300))
    links = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    assert components(spark, nodes, links) == union_find(nodes, links)


def test_no_links_leave_every_node_alone(spark):
    assert components(spark, [3, 4], []) == {3: 3, 4: 4}
