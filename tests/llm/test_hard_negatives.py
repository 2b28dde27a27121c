"""Hard negatives against brute force; all vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from loglens.llm import hard_negatives

SCHEMA = "vec_id long, vector array<long>, label int, id string, part int"
LAST = 1 << 62


def _expected(rows):
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    width = max(len(v) for _, v, _ in rows)
    full = [list(v) + [0] * (width - len(v)) for _, v, _ in rows]
    out = []
    for a, (anchor, _, label) in enumerate(rows):
        if anchor is None or anchor % 10:
            continue
        scores = [sum(x * y for x, y in zip(full[a], v)) for v in full]
        order = sorted(range(len(rows)), key=lambda n: (-scores[n], LAST if rows[n][0] is None else rows[n][0]))
        positives = [n for n in order if n != a and rows[n][2] == label][:5]
        for p in positives:
            fits = [n for n in order if rows[n][2] != label and 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]][:10]
            out += [(anchor, rows[p][0], r + 1, rows[n][0], scores[p], scores[n]) for r, n in enumerate(fits)]
    return out


def _sorted(found):
    return sorted(tuple(LAST if x is None else x for x in r) for r in found)


def test_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    for scale, width in ((100, 12), (40_000_000, 70)):  # scores that single precision holds, and that only whole numbers hold
        vectors = (draw.normal(size=(400, width)) * scale).astype(int)
        vectors[200:260] = vectors[200]  # many ties
        rows = [(i, v.tolist(), int(draw.integers(3))) for i, v in enumerate(vectors)]
        rows += [(None, vectors[7].tolist(), 1), (410, [0] * width, 1), (420, [scale], 2), (430, None, 1),
                 (440, vectors[9].tolist(), None), (450, vectors[9].tolist(), 99)]
        table = spark.createDataFrame([(*r, "x", 5) for r in rows], SCHEMA).repartition(3)
        found = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0, part_rows=150)
        expected = _expected(rows)
        assert _sorted(found.collect()) == _sorted(expected)
        assert found.count() == len(expected)
        assert found.where("rank = 1").count() == sum(r[2] == 1 for r in expected)


def test_intervals_hold_the_products(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(500, 33)) * 50).astype(np.int64)
    vectors[0] = 0
    codes = hard_negatives.Codes(vectors)
    for query in (vectors[0], vectors[1], vectors[2] * 1000):
        low, high = codes.intervals(query)
        assert ((low <= vectors @ query) & (vectors @ query <= high)).all()
    low, high = codes.intervals(vectors[1])
    assert (high[2:] < vectors[1] @ vectors[1]).mean() > 0.9  # and tell other vectors from the query itself


def test_nothing_to_mine(spark):
    assert hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    lone = spark.createDataFrame([(0, [1, 2], 1, "", 0)], SCHEMA)
    assert hard_negatives.mine_negatives(lone, F.col("vec_id") == 0).count() == 0
