"""Golden cases for line formats, keyword rules, entities and numbers.

The log lines below are made up for the tests; addresses are from the
documentation ranges.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens import functions as LF
from loglens.operators import parse_hdfs, parse_linux, parse_ssh, raw_syslog_events, staged_events
from loglens.plans.syslog import build_candidates

SSH_PREFIX = "Mar 12 08:00:01 gate sshd[101]: "
SSH_CASES = [
    ("Failed password for root from 192.0.2.1 port 22", "WARNING", True, "192.0.2.1", "FAILED_PASSWORD"),
    ("Failed password for invalid user bob from 192.0.2.1", "WARNING", True, "192.0.2.1", "INVALID_USER"),
    ("lookup of [192.0.2.2] - POSSIBLE BREAK-IN ATTEMPT!", "WARNING", True, "192.0.2.2", "BREAK_IN"),
    ("pam_unix(sshd:auth): authentication failure; rhost=192.0.2.3", "WARNING", True, "192.0.2.3", "AUTH_FAILURE"),
    ("Accepted password for ann from 192.0.2.4", "INFO", False, "192.0.2.4", "ACCEPTED"),
    ("Accepted publickey for ann from 192.0.2.4", "INFO", False, "192.0.2.4", "OTHER"),
    ("Illegal user eve from 192.0.2.4", "DEBUG", True, "192.0.2.4", "OTHER"),
    ("error: session setup", "WARNING", False, None, "OTHER"),
    ("Connection closed by 1234.5.6.7890", "DEBUG", False, "234.5.6.789", "OTHER"),
]


def lines_frame(spark, lines):
    return spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)],
                                 "file string, line_no bigint, line string")


def test_ssh_golden_cases(spark):
    lines = lines_frame(spark, [SSH_PREFIX + m for m, *_ in SSH_CASES])
    raw = raw_syslog_events(parse_ssh(lines, keep=("line_no",)).drop("line_no"), "SSH")
    staged = staged_events(raw, LF.ssh_attack_type).toPandas()
    assert len(staged) == len(SSH_CASES)
    by_msg = {r.message: r for r in staged.itertuples()}
    for message, level, suspicious, ip, attack in SSH_CASES:
        row = by_msg[message]
        assert (row.log_level, bool(row.is_suspicious), row.attack_type) == (level, suspicious, attack), message
        assert (None if row.source_ip is None else row.source_ip) == ip, message
        assert row.time_of_day == "08:00:01"
        assert (row.hostname, row.process, row.pid) == ("gate", "sshd", 101)


def test_ssh_golden_mart(spark):
    lines = lines_frame(spark, [SSH_PREFIX + m for m, *_ in SSH_CASES])
    staged = staged_events(raw_syslog_events(parse_ssh(lines, keep=()), "SSH"), LF.ssh_attack_type)
    empty = staged.limit(0)
    mart = build_candidates(staged, empty).toPandas()
    assert len(mart) == 7
    assert set(mart.risk_level) == {"LOW"}
    row = mart[(mart.source_ip == "192.0.2.4") & (mart.attack_type == "OTHER")].iloc[0]
    assert (row.total_events, row.suspicious_events, row.suspicion_rate) == (2, 1, 50.0)


LINUX_PREFIX = "Apr 15 10:00:01 box "
LINUX_CASES = [
    ("sshd(pam_unix)[7]: authentication failure; rhost=198.51.100.1", "sshd(pam_unix)", 7, "WARNING", True, "AUTH_FAILURE"),
    ("sshd(pam_unix)[7]: check pass; user unknown", "sshd(pam_unix)", 7, "DEBUG", True, "CHECK_PASS"),
    ("login[8]: user unknown from 198.51.100.2", "login", 8, "DEBUG", False, "UNKNOWN_USER"),
    ("su[9]: session opened via sudo", "su", 9, "INFO", False, "SUDO_EVENT"),
    ("sudo[10]: ann : COMMAND=/bin/ls", "sudo", 10, "DEBUG", False, "OTHER"),
    ("app[1]: child[2]: exited", "app[1]: child", 2, "DEBUG", False, "OTHER"),
]


def test_linux_golden_cases(spark):
    lines = lines_frame(spark, [LINUX_PREFIX + rest for rest, *_ in LINUX_CASES])
    raw = raw_syslog_events(parse_linux(lines, keep=()), "Linux")
    staged = staged_events(raw, LF.linux_attack_type).orderBy("pid", "process").toPandas()
    got = {(r.process, r.pid, r.log_level, bool(r.is_suspicious), r.attack_type) for r in staged.itertuples()}
    want = {(p, pid, lvl, s, a) for _, p, pid, lvl, s, a in LINUX_CASES}
    assert got == want


def test_ssh_format_binds_process_to_first_pid(spark):
    df = parse_ssh(lines_frame(spark, [LINUX_PREFIX + "app[1]: child[2]: exited"])).toPandas()
    assert (df.process[0], df.pid[0], df.message[0]) == ("app", 1, "child[2]: exited")


@pytest.mark.parametrize("line,ssh_ok,linux_ok", [
    ("Jul  1 09:00:55 box cron[3]: tick", True, True),
    ("Apr 15 10:00:01 box kernel: out of memory", False, False),
    ("Apr 15 10:00:01 box my app[4]: up", False, True),
    ("Apr 15 10:00:01 box app[4]:", False, False),
    ("", False, False),
    ("   \t ", False, False),
    ("\t Apr 15 10:00:01 box app[4]: up \r", True, True),
    ("\ufeffApr 15 10:00:01 box app[4]: up", False, False),
    (" Apr 15 10:00:01 box app[4]: up ", True, True),
    ("Apr 15 10:00:01 box app[4]: junk more junk", True, True),
])
def test_line_edge_cases(spark, line, ssh_ok, linux_ok):
    lines = lines_frame(spark, [line])
    assert parse_ssh(lines).count() == int(ssh_ok)
    assert parse_linux(lines).count() == int(linux_ok)


def test_space_padded_day_gives_day_as_time_of_day(spark):
    df = parse_ssh(lines_frame(spark, ["Jul  1 09:00:55 box cron[3]: tick"]))
    assert df.select(LF.time_of_day("timestamp_raw")).first()[0] == "1"
    assert df.select(LF.syslog_event_time("timestamp_raw", 2024)).first()[0].isoformat() == "2024-07-01T09:00:55"


def test_strip_keeps_inner_text_and_byte_order_mark(spark):
    df = spark.createDataFrame([(" \t\u3000a  b\u200b\r\n",), ("\ufeff x ",)], "s string")
    got = [r[0] for r in df.select(LF.strip_outer_whitespace("s")).collect()]
    assert got == ["a  b\u200b", "\ufeff x"]


HDFS_LINES = [
    "240105 101500 17 INFO dfs.DataNode$DataXceiver: Receiving blk_-11 src: /10.0.0.1:5000 dest: /10.0.0.2:50010",
    "240105 101501 17 ERROR dfs.DataNode: write of blk_-11 failed on 10.0.0.2:50010",
    "240105 101502 018 WARN dfs.FSNamesystem: delete blk_22 blk_-11",
    "240105 101503 19 INFO dfs.DataBlockScanner: verified blk_33",
    "240105 101504 19 INFO dfs.NameNode: safe mode off",
    "240105 101505 19 INFO dfs.DataNode: deleting blk_44",
    "240105  101506 19 INFO dfs.DataNode: two spaces before the time, blk_22",
]


def test_hdfs_parse_and_entities(spark):
    df = parse_hdfs(lines_frame(spark, HDFS_LINES)).select(
        "line_no", "thread", LF.block_id("message").alias("b"), LF.slash_ipv4("message").alias("ip")).orderBy("line_no")
    got = [tuple(r) for r in df.collect()]
    assert got == [(1, "17", "blk_-11", "10.0.0.1"), (2, "17", "blk_-11", None), (3, "018", "blk_22", None),
                   (4, "19", "blk_33", None), (5, "19", None, None), (6, "19", "blk_44", None)]


@pytest.mark.parametrize("counts,levels", [((5, 6, 20, 21, 100, 101), ("LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL"))])
def test_risk_levels(spark, counts, levels):
    df = spark.createDataFrame([(c,) for c in counts], "total_events bigint")
    assert tuple(r[0] for r in df.select(LF.risk_level("total_events")).collect()) == levels


def test_percent_half_up(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 32), (0, 7), (1, 8), (3, 20000), (5, 0)], "p bigint, t bigint")
    got = [r[0] for r in df.select(LF.percent_half_up("p", "t")).collect()]
    assert got == [33.33, 66.67, 3.13, 0.0, 12.5, 0.02, None]


def test_percent_half_even(spark):
    df = spark.createDataFrame([(2, 6), (1, 8), (0, 0)], "p bigint, t bigint")
    assert [r[0] for r in df.select(LF.percent_half_even("p", "t")).collect()] == [33.33, 12.5, None]


@pytest.mark.parametrize("raw,want", [
    ("Mar  1 09:00:55", "2024-03-01T09:00:55"),
    ("Mar 1 09:00:55", "2024-03-01T09:00:55"),
    ("mar\t12 23:59:59", "2024-03-12T23:59:59"),
    ("Feb 29 00:00:00", "2024-02-29T00:00:00"),
    ("Feb 30 09:00:00", None),
    ("Mar 1 25:00:00", None),
    ("Mar 1 09:00", None),
    ("Mar 1 09:00:60", None),
    ("Foo 1 09:00:00", None),
])
def test_syslog_event_time(spark, raw, want):
    value = spark.createDataFrame([(raw,)], "t string").select(LF.syslog_event_time("t", 2024)).first()[0]
    assert (value.isoformat() if value else None) == want


@pytest.mark.parametrize("d,t,want", [
    ("240301", "000228", "2024-03-01T00:02:28"),
    ("240230", "000000", None),
    ("241301", "000000", None),
    ("240301", "000061", None),
    ("240301", "250000", None),
])
def test_hdfs_event_time(spark, d, t, want):
    value = spark.createDataFrame([(d, t)], "d string, t string").select(LF.hdfs_event_time("d", "t")).first()[0]
    assert (value.isoformat() if value else None) == want


def test_no_python_udf_in_plans(spark, sf0001):
    from loglens.queries import detection, hdfs, syslog

    for df in (syslog.mart(spark, sf0001), hdfs.activity(spark, sf0001),
               detection.score_blocks_with_centres(spark, sf0001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_prunes_columns(spark, sf0001):
    from loglens.queries import hdfs

    plan = hdfs.hdfs_block_id(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file:string,line_no:bigint,line:string>" in plan
    plan = hdfs.read_block_labels(spark, sf0001).select("block_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<block_id:string>" in plan


def test_suspicious_flag_is_never_null(spark):
    df = spark.createDataFrame([(None,), ("x",)], "message string")
    assert [r[0] for r in df.select(LF.is_suspicious("message")).collect()] == [False, False]
    assert df.select(F.count_if(LF.is_suspicious("message").isNull())).first()[0] == 0


def test_a_hot_block_is_split_in_the_label_join(spark):
    from loglens.operators import attach_labels

    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        events = spark.range(0, 60_000, numPartitions=6).selectExpr("if(id % 3 = 0, concat('b', id % 500), 'hot') as block_id", "uuid() as text")
        labels = spark.range(500).selectExpr("id as row_no", "concat('b', id) as block_id", "'Anomaly' as label")
        joined = attach_labels(events, labels)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_fit_layout_depends_only_on_the_rows():
    from loglens.operators.detect import fit_partitions

    assert [fit_partitions(n) for n in (0, 1, 1_000_000, 1_000_001, 10**10)] == [1, 1, 1, 2, 10_000]


def test_hours_ignore_the_session_time_zone(spark):
    from loglens.operators import hourly_events

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(
            [("SSH", "Mar 10 02:30:00", True), ("SSH", "Mar 10 02:59:59", False), ("SSH", "Mar 10 03:00:00", False)],
            "log_source string, timestamp_raw string, is_suspicious boolean",
        ).withColumn("event_time", LF.syslog_event_time("timestamp_raw", 2024))
        got = sorted((r.hour.isoformat(), r.events, r.suspicious_events) for r in hourly_events(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("2024-03-10T02:00:00", 2, 1), ("2024-03-10T03:00:00", 1, 0)]
