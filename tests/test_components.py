"""Connected components against union-find, and the number of rounds on a long chain."""

import logging
import random

from newsflow.operators.components import connected_components, linked_components


def _union_find(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_long_chain_ends_in_few_rounds(spark, caplog):
    order = list(range(1000))
    random.Random(3).shuffle(order)
    links = list(zip(order, order[1:]))
    with caplog.at_level(logging.INFO, logger="newsflow"):
        got = {r.node: r.component for r in linked_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {x: 0 for x in range(1000)}
    assert sum("components round" in m for m in caplog.messages) <= 20


def test_random_links_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(7, 7), (1, 2), (1, 2)]
    rows = links + [(None, 4)]
    got = {r.node: r.component for r in linked_components(spark.createDataFrame(rows, "x long, y long")).collect()}
    assert got == _union_find(links)


def test_nodes_without_links_and_without_keys(spark):
    edges = spark.createDataFrame([("a", "k"), ("b", "k"), ("c", None)], "node string, key string")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "node string")
    got = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "d"}
    assert connected_components(edges.limit(0), nodes.limit(0)).collect() == []
