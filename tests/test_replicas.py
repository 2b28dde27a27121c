"""Block replicas against a replay of the log in plain Python."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from loglens.functions import rules
from loglens.operators.replicas import block_replicas
from loglens.queries import patterns
from tests.conftest import data_root

BLOCK = r"blk_-?\d+"


def _replay(rows):
    held, lost = {}, {}
    for r in sorted({tuple(r) for r in rows if r[0]}):
        time, message = r[0], r[3]
        gone = []
        if m := re.search(rf"blockMap updated: (\S+) is added to ({BLOCK})", message):
            held.setdefault(m[2], set()).add(m[1])
        if m := re.search(rf"({BLOCK}) is added to invalidSet of (\S+)", message):
            gone.append((m[2], m[1]))
        if m := re.search(r"ask (\S+) to delete (.*)", message, re.S):
            gone += [(m[1], b) for b in re.findall(BLOCK, m[2])]
        if m := re.search(r"lost heartbeat from (\S+)", message):
            gone += [(m[1], b) for b in held]
        for node, block in gone:
            if node in held.get(block, ()):
                held[block].remove(node)
                lost[block] = time
    return sorted((b, len(n), sorted(n), None if n else lost[b]) for b, n in held.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replicas_equal_a_replay_of_the_log(spark, folder):
    rows = patterns._timed(spark, str(data_root() / folder), rules.HDFS_SOURCE, ("file", "line_no")).select(
        "event_time", "file", "line_no", "message").collect()
    expected = _replay(rows)
    found = patterns.block_replicas(spark, str(data_root() / folder)).collect()
    assert sorted(map(tuple, found)) == expected and any(x[3] for x in expected) and any(x[1] > 1 for x in expected)


def test_blocks_removed_lost_and_added_again(spark):
    add = "blockMap updated: {} is added to {} size 1"
    messages = [add.format("n1", "blk_1"), add.format("n2", "blk_1"), add.format("n1", "blk_-2"), "lost heartbeat from n1",
                add.format("n1", "blk_1"), "ask n2 to delete  blk_1 blk_-2", "blk_3 is added to invalidSet of n1",
                add.format("n3", "blk_3"), "blk_3 is added to invalidSet of n3", "lost heartbeat from n3", "lost heartbeat from n9"]
    at = lambda i: dt.datetime(2024, 3, 1, 0, i)
    rows = [("f", i, at(i), m) for i, m in enumerate(messages)] * 2 + [("f", 99, None, add.format("n5", "blk_1"))]
    table = spark.createDataFrame(rows, "file string, line_no long, event_time timestamp_ntz, message string")
    assert sorted(map(tuple, block_replicas(table).collect())) == [
        ("blk_-2", 0, [], at(3)), ("blk_1", 1, ["n1"], None), ("blk_3", 0, [], at(8))]
    assert block_replicas(table.limit(0)).count() == 0
