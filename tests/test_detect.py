"""Standardization, k-means tiers, scoring and the detection reports."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loglens import operators as ops
from loglens.operators import Centres
from loglens.plans import hdfs as hdfs_jobs
from loglens.plans import syslog as syslog_jobs


def test_standardize_sample_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = ops.standardize(df, ["a", "b"]).orderBy("a").toPandas()
    assert out.z_a.round(12).tolist() == [-1.0, 0.0, 1.0]
    assert out.z_b.tolist() == [0.0, 0.0, 0.0]


def test_standardize_single_row_gives_zero(spark):
    out = ops.standardize(spark.createDataFrame([(7.0,)], "a double"), ["a"]).first()
    assert out.z_a == 0.0


def test_tier_names_rank_by_first_coordinate():
    centres = Centres({0: (4.0, 0.0), 1: (-0.5, 9.0), 2: (1.2, 1.0)})
    assert centres.ranked() == {0: "CRITIQUE", 1: "NORMAL", 2: "SUSPECT"}
    tied = Centres({0: (1.0, 5.0), 1: (1.0, 0.0), 2: (0.0, 0.0)})
    assert tied.ranked() == {2: "NORMAL", 0: "SUSPECT", 1: "CRITIQUE"}


def test_nearest_centre_ties_go_to_lower_id(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (-1.0, 0.0)], "z_a double, z_b double")
    centres = Centres({0: (1.0, 0.0), 1: (-1.0, 0.0), 2: (5.0, 5.0)})
    got = [r[0] for r in df.select(ops.nearest_centre(["a", "b"], centres)).collect()]
    assert got == [0, 0, 1]
    labels = df.select(ops.tier_name(F.lit(7), centres)).first()[0]
    assert labels == "UNKNOWN"


def _mart(spark, rows):
    pdf = pd.DataFrame(rows, columns=["total_events", "suspicious_events", "suspicion_rate"])
    pdf.insert(0, "source_ip", [f"10.0.0.{i}" for i in range(len(pdf))])
    pdf.insert(1, "log_source", "SSH")
    pdf.insert(2, "attack_type", "OTHER")
    pdf["risk_level"] = "LOW"
    return spark.createDataFrame(pdf)


def test_planted_clusters_are_recovered(spark):
    rows = [(2, 0, 0.0)] * 20 + [(50, 25, 50.0)] * 20 + [(500, 500, 100.0)] * 20
    result = syslog_jobs.detect_source_anomalies(_mart(spark, rows), table=None)
    out = result.results.toPandas()
    assert len(out) == 60
    tiers = out.groupby("total_events").anomaly_label.agg(set).to_dict()
    assert tiers == {2.0: {"NORMAL"}, 50.0: {"SUSPECT"}, 500.0: {"CRITIQUE"}}
    sizes = {r.anomaly_label: r.rows for r in result.tier_sizes.collect()}
    assert sizes == {"NORMAL": 20, "SUSPECT": 20, "CRITIQUE": 20}
    assert result.critical_sample.count() == 10


def test_two_distinct_points_give_two_tiers(spark):
    rows = [(1, 0, 0.0)] * 5 + [(9, 9, 100.0)] * 5
    out = syslog_jobs.detect_source_anomalies(_mart(spark, rows), table=None).results.toPandas()
    assert set(out.anomaly_label) == {"NORMAL", "SUSPECT"}


def test_empty_mart_gives_typed_empty_result(spark):
    empty = _mart(spark, [(1, 0, 0.0)]).limit(0)
    result = syslog_jobs.detect_source_anomalies(empty, table=None).results
    assert result.count() == 0
    assert result.columns[-2:] == ["anomaly_label", "cluster_id"]


def test_accuracy_counts_suspect_as_wrong(spark):
    rows = [(label, truth) for label in ("NORMAL", "SUSPECT", "CRITIQUE") for truth in (0, 1)]
    df = spark.createDataFrame(rows, "anomaly_label string, is_truly_anomaly int")
    score = ops.score_against_truth(ops.with_correct_flag(df)).first()
    assert (score.correct_blocks, score.total_blocks, score.accuracy_pct) == (2, 6, 33.33)
    none = ops.score_against_truth(ops.with_correct_flag(df.limit(0))).first()
    assert (none.correct_blocks, none.total_blocks, none.accuracy_pct) == (0, 0, None)


def test_detection_quality_cells_and_nulls(spark):
    rows = [("CRITIQUE", 1), ("CRITIQUE", 0), ("NORMAL", 1), ("NORMAL", 0), ("SUSPECT", 0)]
    q = ops.detection_quality(spark.createDataFrame(rows, "anomaly_label string, is_truly_anomaly int")).first()
    assert (q.blocks, q.anomalous_blocks, q.tp, q.fp, q.fn, q.tn) == (5, 2, 1, 1, 1, 2)
    assert (q.precision, q.recall, q.f1) == (0.5, 0.5, 0.5)
    none = ops.detection_quality(spark.createDataFrame([("NORMAL", 1)], "anomaly_label string, is_truly_anomaly int")).first()
    assert (none.precision, none.recall, none.f1) == (None, 0.0, None)


def test_top_critical_blocks_order(spark):
    rows = [(f"blk_{i}", 10, a, 0, r, 1, "CRITIQUE", 2) for i, (a, r) in
            enumerate([(5, 100.0), (9, 100.0), (9, 100.0), (1, 0.0)] + [(1, 50.0)] * 10)]
    rows.append(("blk_x", 10, 99, 0, 100.0, 1, "NORMAL", 0))
    df = spark.createDataFrame(rows, "block_id string, total_events bigint, anomaly_events bigint, error_events bigint, "
                                     "anomaly_rate double, is_truly_anomaly int, anomaly_label string, cluster_id int")
    top = ops.top_critical_blocks(df).orderBy("position").collect()
    assert [r.position for r in top] == list(range(1, 11))
    assert [r.block_id for r in top[:3]] == ["blk_1", "blk_2", "blk_0"]
    assert all(r.block_id != "blk_x" for r in top)


def test_source_detection_laws(spark, sf001):
    from loglens.queries import syslog

    mart = syslog.mart(spark, sf001)
    result = syslog_jobs.detect_source_anomalies(mart, table=None)
    out = result.results.toPandas()
    assert len(out) == mart.count()
    assert out.groupby("cluster_id").anomaly_label.nunique().max() == 1
    assert set(out.anomaly_label) <= {"NORMAL", "SUSPECT", "CRITIQUE"}
    scaling = ops.fit_scaling(mart, ["total_events"])
    z = (out.total_events - scaling.means[0]) / scaling.stds[0]
    means = z.groupby(out.anomaly_label).mean()
    order = [t for t in ("NORMAL", "SUSPECT", "CRITIQUE") if t in means.index]
    assert list(means[order]) == sorted(means[order])


def test_block_detection_laws(spark, sf001):
    from loglens.queries import hdfs

    events = hdfs.labelled_events(spark, sf001, keep=())
    result = hdfs_jobs.detect_block_anomalies(events, table=None)
    out = result.results.toPandas()
    assert len(out) == out.block_id.nunique() == hdfs.activity(spark, sf001).count()
    assert out.groupby("cluster_id").anomaly_label.nunique().max() == 1
    acc = result.accuracy.first()
    assert acc.total_blocks == len(out)
    assert 0 <= acc.accuracy_pct <= 100
    assert result.top_blocks.count() <= 10


def test_fitted_centres_are_member_means(spark, sf001):
    from loglens.queries import detection

    centres = detection.fit_block_centres(spark, sf001).toPandas()
    assert centres.members.sum() == detection.standardize_block_features(spark, sf001).count()
    assert len(centres) <= 3
    assert list(centres.sort_values("c1", kind="stable").anomaly_label)[0] == "NORMAL"


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_rank_positions_are_consecutive(spark, request, folder_fixture):
    from loglens.queries import syslog

    ranked = syslog.rank_candidates(spark, request.getfixturevalue(folder_fixture)).toPandas()
    assert sorted(ranked.position) == list(range(1, len(ranked) + 1))
    ordered = ranked.sort_values("position")
    assert ordered.suspicious_events.is_monotonic_decreasing


def test_suspicious_bursts_window_and_threshold(spark):
    import datetime as dt

    # Made-up events: six failures from one address inside 10:00-10:09,
    # four from another, and failures split across a window edge.
    base = dt.datetime(2024, 3, 5, 10, 0, 0)
    rows = [("192.0.2.1", "SSH", True, base + dt.timedelta(minutes=m)) for m in (0, 1, 2, 5, 8, 9)]
    rows += [("192.0.2.2", "SSH", True, base + dt.timedelta(minutes=m)) for m in (0, 1, 2, 3)]
    rows += [("192.0.2.3", "SSH", True, base + dt.timedelta(minutes=m)) for m in (7, 8, 9, 10, 11, 12)]
    rows += [("192.0.2.1", "SSH", False, base + dt.timedelta(minutes=1)), (None, "SSH", True, base),
             ("192.0.2.1", "Linux", True, None)]
    df = spark.createDataFrame(rows, "source_ip string, log_source string, is_suspicious boolean, event_time timestamp_ntz")
    got = [tuple(r) for r in ops.suspicious_bursts(df, 10, 5).collect()]
    assert got == [("192.0.2.1", "SSH", dt.datetime(2024, 3, 5, 10, 0, 0), 6)]
    assert ops.suspicious_bursts(df, 60, 5).count() == 2


def test_block_detection_removes_its_saved_activity(spark, sf0001, scratch):
    import os

    from loglens.queries import hdfs

    folder = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    table = f"blocks_{os.getpid()}"
    result = hdfs_jobs.detect_block_anomalies(None, table=table, activity=hdfs.activity(spark, sf0001))
    assert result.results.count() == hdfs.activity(spark, sf0001).count()
    after = set(os.listdir(folder))
    assert not any(name.startswith("block-activity") for name in after - before)
    assert result.accuracy.first().total_blocks == result.results.count()


def test_converged_centres_are_member_means(spark, sf001):
    from loglens.functions import rules
    from loglens.queries import hdfs

    feats = rules.BLOCK_FEATURES
    activity = hdfs.activity(spark, sf001)
    scaled = ops.standardize(activity, feats)
    centres = ops.fit_centres(scaled, feats, key=["block_id"], rows=activity.count())
    assert centres.iterations is not None and centres.iterations <= rules.KMEANS_MAX_ITER
    assigned = ops.assign_tiers(scaled, feats, centres).toPandas()
    if centres.iterations < rules.KMEANS_MAX_ITER:
        for cid, point in centres.points.items():
            members = assigned[assigned.cluster_id == cid]
            if len(members):
                means = [members[ops.z_name(f)].mean() for f in feats]
                assert max(abs(m - c) for m, c in zip(means, point)) < 1e-3


def test_detection_queries_log_their_reports(spark, sf0001, caplog):
    from loglens.queries import detection

    with caplog.at_level("INFO", logger="loglens"):
        sources = detection.detect_source_anomalies(spark, sf0001)
        blocks = detection.detect_block_anomalies(spark, sf0001)
    for found, tiers, row in ((sources, "source tiers", "critical source:"), (blocks, "block tiers", "critical block:")):
        critical = found.where("anomaly_label = 'CRITIQUE'").count()
        assert tiers in caplog.text and caplog.text.count(row) == min(10, critical) > 0
    assert "block accuracy" in caplog.text
