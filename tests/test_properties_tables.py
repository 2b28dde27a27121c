"""Table-level operators against brute-force Python on generated rows.

Label rows, block ids and counts below are made up for the tests; they mix
repeated blocks, NULL ids and labels, odd spellings and leading spaces.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens import functions as LF
from loglens.operators import Centres, attach_labels, dedupe_labels, nearest_centre, with_position

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

BLOCKS = st.sampled_from(["blk_1", "blk_-1", "blk_2", " blk_2", "BLK_2", "blk_33", None])
LABELS = st.sampled_from(["Normal", "Anomaly", "anomaly", "Anomaly ", " Normal", "NA", None])


@SETTINGS
@given(rows=st.lists(st.tuples(BLOCKS, LABELS), min_size=1, max_size=40),
       events=st.lists(BLOCKS, min_size=1, max_size=40))
def test_labels_match_brute_force(spark, rows, events):
    labels = spark.createDataFrame([(i + 1, b, lab) for i, (b, lab) in enumerate(rows)],
                                   "row_no bigint, block_id string, label string")
    winners = {}
    for b, lab in rows:
        winners[b] = lab
    got = {r.block_id: r.label for r in dedupe_labels(labels).collect()}
    assert got == winners
    ev = spark.createDataFrame([(i, b) for i, b in enumerate(events)], "i bigint, block_id string")
    out = {r.i: (r.true_label, r.is_anomaly) for r in attach_labels(ev, labels).collect()}
    for i, b in enumerate(events):
        want = winners[b] if (b is not None and b in winners) else "Normal"
        assert out[i] == (want, want == "Anomaly")


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=50))
def test_percent_matches_exact_fractions(spark, pairs):
    pairs = [(min(p, t), t) for p, t in pairs]
    df = spark.createDataFrame(pairs, "p bigint, t bigint")
    got = [r[0] for r in df.select(LF.percent_half_up("p", "t")).collect()]
    for (p, t), value in zip(pairs, got):
        exact = Fraction(100 * p, t)
        hundredths = int(exact * 100 + Fraction(1, 2))
        assert value == hundredths / 100


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", "é", "Z", "10.0.0.1"]),
                               st.sampled_from(["SSH", "Linux"])), min_size=1, max_size=60, unique=True))
def test_positions_follow_the_total_order(spark, rows):
    df = spark.createDataFrame(rows, "s bigint, ip string, src string")
    out = with_position(df, [F.col("s").desc(), F.col("ip").asc(), F.col("src").asc()]).collect()
    got = sorted((r.position, r.s, r.ip, r.src) for r in out)
    want = sorted(rows, key=lambda r: (-r[0], r[1].encode("utf-8"), r[2].encode("utf-8")))
    assert got == [(i + 1, *r) for i, r in enumerate(want)]


@SETTINGS
@given(points=st.lists(st.tuples(*[st.floats(-5, 5, allow_nan=False)] * 3), min_size=1, max_size=40))
def test_nearest_centre_matches_numpy(spark, points):
    centres = Centres({0: (2.0, 2.0, 0.5), 1: (-0.3, -0.3, -0.5), 2: (-0.2, 0.2, 1.2)})
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "i bigint, z_a double, z_b double, z_c double")
    got = {r.i: r.c for r in df.select("i", nearest_centre(["a", "b", "c"], centres).alias("c")).collect()}
    grid = np.array([centres.points[k] for k in (0, 1, 2)])
    for i, p in enumerate(points):
        d = ((grid - np.array(p)) ** 2).sum(axis=1)
        best = int(np.argmin(d))
        assert got[i] == best or abs(d[got[i]] - d[best]) < 1e-9


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(1, 400),
                               st.one_of(st.none(), st.integers(0, 500))), min_size=1, max_size=300))
def test_late_lines_match_brute_force(spark, rows):
    import datetime as dt

    from loglens.operators import late_lines

    base = dt.datetime(2024, 3, 1)
    # Rows with the same file and line number are copies, equal in every column.
    first = {}
    for f, n, m in rows:
        first.setdefault((f, n), m)
    data = [("SSH", f, n, None if first[(f, n)] is None else base + dt.timedelta(minutes=first[(f, n)]))
            for f, n, _ in rows]
    df = spark.createDataFrame(data, "log_source string, file string, line_no bigint, event_time timestamp_ntz")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted((r.file, r.line_no, r.event_time, r.previous_latest, r.seconds_late) for r in late_lines(df).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = []
    for _, f, n, t in data:
        earlier = [t2 for _, f2, n2, t2 in data if f2 == f and n2 < n and t2 is not None]
        if t is not None and earlier and t < max(earlier):
            want.append((f, n, t, max(earlier), int((max(earlier) - t).total_seconds())))
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.integers(1, 120)), min_size=1, max_size=300))
def test_repeated_line_runs_match_brute_force(spark, rows):
    from collections import Counter

    from loglens.operators import repeated_line_runs

    df = spark.createDataFrame([("SSH", f, n) for f, n in rows], "log_source string, file string, line_no bigint")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(tuple(r) for r in repeated_line_runs(df).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    counts = Counter(rows)
    want = []
    for f in sorted({f for f, _ in rows}):
        lines = sorted(n for (g, n), c in counts.items() if g == f and c > 1)
        run = []
        for n in lines + [None]:
            if run and (n is None or n != run[-1] + 1):
                want.append(("SSH", f, run[0], run[-1], len(run), sum(counts[(f, m)] for m in run)))
                run = []
            if n is not None:
                run.append(n)
    assert got == sorted(want)
