"""Links between near vectors against brute force; all vectors are made up for the tests."""

import numpy as np

from loglens.llm import range_join

SCHEMA = "vec_id long, embedding array<double>, key string"
_key = lambda row: tuple((v is not None, v if v is not None else 0) for v in row)


def _expected(rows, cosine):
    width = max((len(v) for _, v in rows if v), default=0)
    usable = [v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    full = np.array([(list(v) + [0] * width)[:width] if ok else [0] * width for (_, v), ok in zip(rows, usable)], float)
    full /= np.where(np.array(usable)[:, None], np.abs(full).max(1, keepdims=True), 1)
    full /= np.maximum(np.linalg.norm(full, axis=1, keepdims=True), 1)
    near = full @ full.T >= cosine
    own = np.arange(len(rows))
    for i, j in np.argwhere(near):
        own[own == max(own[i], own[j])] = min(own[i], own[j])
    least = lambda c: min((r[0] for r, x in zip(rows, own) if x == c and r[0] is not None), default=None)
    names = {c: least(c) for c in set(own.tolist())}
    return sorted(((r[0], max(0, int(near[n].sum()) - 1) if usable[n] else 0, names[c])
                   for n, (r, c) in enumerate(zip(rows, own.tolist()))), key=_key)


def _rows():
    draw = np.random.default_rng(1)
    unit = lambda n: draw.normal(size=(n, 16))
    hub, chain = unit(1), unit(2)
    vectors = [*unit(150), *(hub + 0.05 * unit(120)), *(hub + 0.3 * unit(40)),
               *(chain[:1] * np.cos(t) + chain[1:] * np.sin(t) for t in np.linspace(0, 2, 12)[:, None])]
    vectors = [np.ravel(v).tolist() for v in vectors] + [[3 * x for x in np.ravel(hub).tolist()]] * 30
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] + [0.0] * 15, [2.0], [5.0], [1e200, 1e200], [1e-200, 1e-200]]
    return [(1000 - i, v) for i, v in enumerate(vectors + odd)] + [(1000, vectors[3]), (None, vectors[4]), (None, None), (None, [-1.0])]


def test_links_equal_brute_force(spark):
    rows = _rows()
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    for cosine, block_rows in ((0.95, 8192), (0.95, 25), (0.7, 40)):  # few cells, many blocks, wide borders
        found = range_join.link_near_vectors(table, cosine=cosine, block_rows=block_rows)
        assert sorted(map(tuple, found.collect()), key=_key) == _expected(rows, cosine)
    assert found.count() == len(rows) and found.where("vec_id = 1000").count() == 2


def test_no_vectors_and_no_usable_vectors(spark):
    assert range_join.link_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    found = range_join.link_near_vectors(spark.createDataFrame([(1, None, ""), (2, [0.0], "")], SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 1), (2, 0, 2)]


def test_a_dense_group_is_counted_without_comparing(spark):
    draw = np.random.default_rng(2)
    group = np.eye(1, 8) + 0.01 * draw.normal(size=(500, 8))
    cells = range_join.Cells(range_join.choose_pivots(range_join.unit(group), 4, 0.2), 0.1 ** 0.5)
    assert set(cells.place(cells.distances(range_join.unit(group))).tolist()) == {0}
