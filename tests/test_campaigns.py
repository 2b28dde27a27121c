"""Attack campaigns against a comparison of all pairs of addresses."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from loglens.operators.campaigns import attack_campaigns
from loglens.queries import attacks
from tests.conftest import data_root


def _campaigns(rows):
    names = defaultdict(set)
    for ip, name in rows:
        if ip is not None:
            names[ip].add(name)
    names = {ip: x for ip, x in names.items() if len(x) > 1}
    group = {ip: {ip} for ip in names}
    for a in names:
        for b in names:
            if a < b and 3 * len(names[a] & names[b]) >= 2 * len(names[a] | names[b]) and group[a] is not group[b]:
                group[a] |= group[b]
                for ip in group[b]:
                    group[ip] = group[a]
    return sorted((ip, min(g), len(g), len(set().union(*(names[x] for x in g)))) for ip, g in group.items() if len(g) > 1)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_campaigns_equal_a_comparison_of_all_pairs(spark, folder):
    rows = attacks.login_failures(spark, str(data_root() / folder)).distinct().collect()
    found = attacks.attack_campaigns(spark, str(data_root() / folder)).collect()
    assert sorted(map(tuple, found)) == _campaigns(rows)


def test_campaigns_of_made_up_lists(spark):
    draw, rows = random.Random(3), []
    base = [f"user{i}" for i in range(30)]
    for ip in range(150):  # made-up lists: short ones from few names, and long ones that drift apart
        size = draw.choice([1, 2, 3, 4, 5, 6, 12, 20])
        start = draw.randrange(0, 30 - size)
        own = base[start:start + size] if ip % 2 else draw.sample(base[:8], min(size, 8))
        rows += [(f"10.0.0.{ip}", name) for name in own]
    rows += [(f"10.0.1.{i}", name) for i in range(200) for name in ("root", "")] + [(None, "root"), (None, "x")]
    found = attack_campaigns(spark.createDataFrame(rows * 2, "source_ip string, user_name string")).collect()
    expected = _campaigns(rows)
    assert sorted(map(tuple, found)) == expected and len({x[1] for x in expected}) > 3


def test_no_failures_give_no_campaigns(spark):
    assert attack_campaigns(spark.createDataFrame([("a", "root")], "source_ip string, user_name string")).count() == 0
