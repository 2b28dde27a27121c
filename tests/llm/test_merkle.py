"""The manifest against a tree built node by node; all rows are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from loglens.llm import merkle

SCHEMA = "group string, id long, leaf string, offered string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]):
    """The root and, for every leaf, the (left, right) digests on its way up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for i in runs:
            for k, node_members in enumerate(members[i:i + 3]):
                for m in node_members:
                    paths[m].append(("".join(nodes[i:i + k]), "".join(nodes[i + k + 1:i + 3])))
        nodes, members = [_hash("".join(nodes[i:i + 3])) for i in runs], [sum(members[i:i + 3], []) for i in runs]
    return nodes[0], paths


def _expected(rows):
    groups: dict = {}
    for group, number, leaf, offered in rows:
        groups.setdefault(group, {}).setdefault(number, []).append((leaf, offered))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        numbers = sorted(groups[g], key=lambda i: (i is not None, i or 0))
        trees[g] = numbers, _tree([min(groups[g][i])[0] for i in numbers])
    root, tops = _tree([trees[g][1][0] for g in order])
    out = []
    for g, top in zip(order, tops):
        numbers, (subroot, paths) = trees[g]
        for number, path in zip(numbers, paths):
            copies = groups[g][number]
            leaf, offered = min(copies, key=lambda x: x[0])
            node, proof = offered or leaf, ""
            for left, right in path + top:
                node, proof = _hash(left + node + right), proof + left + right
            alike = len({x for x, _ in copies}) == 1
            out += [(g, number, leaf, subroot, root, _hash(proof), node, alike and node == root)] * len(copies)
    return out


def test_manifest_equals_a_tree_built_node_by_node(spark):
    rows = [(g, 7 * i - 40_000, _hash(f"{g}{i}"), _hash("changed") if i % 5 == 0 else None)
            for g, n in ((None, 1), ("", 2), ("b", 9), ("B", 28), ("é", 100), ("hot", 700)) for i in range(n)]
    rows += [("hot", 1 << 40, _hash("far"), None), ("hot", None, _hash("no id"), None), ("b", -40_000, _hash("b0"), _hash("changed")),
             ("b", -39_993, _hash("other content"), None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    key = lambda r: tuple((v is not None, v if v is not None else 0) for v in r)
    expected = sorted(_expected(rows), key=key)
    for most in (2, merkle.LEVELS):  # in several stages and in one
        assert sorted(map(tuple, merkle.check_against_manifest(table, most).collect()), key=key) == expected
    found = merkle.check_against_manifest(table)
    assert found.count() == len(rows) and found.where("verified").count() == sum(r[-1] for r in expected)


def test_manifest_of_nothing_is_empty(spark):
    assert merkle.check_against_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fields_of_a_leaf_cannot_run_together(spark):
    table = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("é", None), ("-", ""), (None, "")], "x string, y string")
    found = [r[0] for r in table.select(merkle.leaf_digest(F.col("x"), F.col("y"))).collect()]
    assert found == [_hash("2:ab1:c"), _hash("1:a2:bc"), _hash("2:é-"), _hash("1:-0:"), _hash("-0:")]
