"""Connected components against a search from every node."""

import random

from loglens.operators import connected_components


def _expected(edges):
    near: dict = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out, seen = {}, set()
    for start in sorted(near):
        if start in seen:
            continue
        found, queue = {start}, [start]
        while queue:
            for node in near[queue.pop()] - found:
                found.add(node)
                queue.append(node)
        seen |= found
        out |= {node: start for node in found}
    return out


def test_components_of_chains_hubs_and_random_edges(spark):
    draw = random.Random(0)
    edges = [(i, i + 1) for i in range(100, 160)]  # a chain
    edges += [(1000 + i, 5000) for i in range(400)] + [(5000, 5000)]  # a hub
    edges += [(draw.randrange(10_000, 10_300), draw.randrange(10_000, 10_300)) for _ in range(140)]
    found = connected_components(spark.createDataFrame(edges * 2, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == _expected(edges)


def test_components_of_text_nodes_and_of_nothing(spark):
    found = connected_components(spark.createDataFrame([("b", "c"), ("c", "a"), ("x", "x")], "a string, b string"))
    assert sorted(map(tuple, found.collect())) == [("a", "a"), ("b", "a"), ("c", "a")]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
