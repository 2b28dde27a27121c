"""Properties checked on generated input.

Generated lines are made up for the tests: fragments of the three line
formats glued together with spaces, tabs, wide spaces, brackets and junk,
so most of them are near misses of a format.  The Spark parsers and
classifiers are compared with a brute-force Python version built on the
full line patterns.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglens import functions as LF
from loglens.functions import rules
from loglens.operators import parse_hdfs, parse_linux, parse_ssh

FRAGMENTS = [
    "Mar", "mar", "Jul", "Ab1", "XX", "Mär",
    "1", "12", "01", "8", "08:00:01", "9:0", ":", "23:59:59",
    "gate", "h-1", "é", "box", "大",
    "sshd[12]:", "my app[4]:", "app[1]: child[2]:", "sudo:", "x[]:", "[3]:", "p[12]", "cron[3]:", "[9]:",
    " ", "  ", "\t", "\u3000", "\u2028", "\u00a0", "",
    "Failed password for root from 1.2.3.4", "Invalid user x", "FAILED PASSWORD", "check pass", "sudo",
    "session opened", "Accepted password", "break-in attempt", "authentication failure", "user unknown",
    "x", "ab\u2028cd", "é中", "1234.5.6.7890", "blk_-12", "BLK_3", "/10.0.0.1:5", "10.0.0.2",
    "240105", "24010", "101500", "17", "018", "INFO", "WARN", "ERROR", "dfs.DataNode$X:", "dfs:", "a_b.c",
    "\ufeff", "]", "[", ":\t",
]

lines_strategy = st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=20, max_size=80)


def strip(s: str) -> str:
    return s.strip(rules.UNICODE_WHITESPACE)


def brute_force(lines, pattern, fields):
    compiled = re.compile(pattern, re.DOTALL)
    out = {}
    for i, line in enumerate(lines):
        m = compiled.fullmatch(strip(line))
        if m:
            values = list(m.groups())
            if "pid" in fields:
                values[fields.index("pid")] = int(values[fields.index("pid")])
            out[i] = tuple(values)
    return out


def spark_rows(spark, lines, parse, fields):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string")
    return {r.line_no: tuple(r[f] for f in fields) for r in parse(df, keep=("line_no",)).collect()}


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines=lines_strategy)
def test_ssh_parse_matches_brute_force(spark, lines):
    fields = list(rules.SYSLOG_FIELDS)
    assert spark_rows(spark, lines, parse_ssh, fields) == brute_force(lines, rules.SSH_LINE_PATTERN, fields)


@SETTINGS
@given(lines=lines_strategy)
def test_linux_parse_matches_brute_force(spark, lines):
    fields = list(rules.SYSLOG_FIELDS)
    assert spark_rows(spark, lines, parse_linux, fields) == brute_force(lines, rules.LINUX_LINE_PATTERN, fields)


@SETTINGS
@given(lines=lines_strategy)
def test_hdfs_parse_matches_brute_force(spark, lines):
    fields = list(rules.HDFS_FIELDS)
    assert spark_rows(spark, lines, parse_hdfs, fields) == brute_force(lines, rules.HDFS_LINE_PATTERN, fields)


good_ssh = st.tuples(st.sampled_from(["Mar", "Jul"]), st.sampled_from([" 1", "12", "  3"]),
                     st.sampled_from(["08:00:01", "9:00"]), st.sampled_from(["gate", "h-1"]),
                     st.sampled_from(["sshd", "a[1]:b", "cron"]), st.integers(0, 99999),
                     st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=6).map("".join)).map(
    lambda t: f"{t[0]} {t[1]} {t[2]} {t[3]} {t[4]}[{t[5]}]: {t[6]}")


@SETTINGS
@given(lines=st.lists(good_ssh, min_size=20, max_size=60))
def test_well_formed_ssh_lines(spark, lines):
    fields = list(rules.SYSLOG_FIELDS)
    got = spark_rows(spark, lines, parse_ssh, fields)
    assert got == brute_force(lines, rules.SSH_LINE_PATTERN, fields)
    assert spark_rows(spark, lines, parse_linux, fields) == brute_force(lines, rules.LINUX_LINE_PATTERN, fields)


def py_level(message: str) -> str:
    low = message.lower()
    for level, words in rules.LOG_LEVEL_RULES:
        if any(w in low for w in words):
            return level
    return rules.DEFAULT_LOG_LEVEL


def py_attack(message: str, rule_list) -> str:
    low = message.lower()
    for phrase, name in rule_list:
        if phrase in low:
            return name
    return rules.OTHER_ATTACK_TYPE


def py_first(pattern: str, text: str, group: int = 0):
    m = re.search(pattern, text, re.DOTALL)
    return m.group(group) if m else None


@SETTINGS
@given(messages=st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join), min_size=20, max_size=80))
def test_classifiers_and_entities_match_brute_force(spark, messages):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "i bigint, message string")
    rows = df.select(
        "i", LF.log_level("message").alias("level"), LF.is_suspicious("message").alias("susp"),
        LF.ssh_attack_type("message").alias("ssh"), LF.linux_attack_type("message").alias("linux"),
        LF.first_ipv4("message").alias("ip"), LF.slash_ipv4("message").alias("hip"),
        LF.block_id("message").alias("blk"), LF.time_of_day("message").alias("tod")).collect()
    for r in rows:
        m = messages[r.i]
        assert r.level == py_level(m)
        assert r.susp == any(p in m.lower() for p in rules.SUSPICIOUS_PHRASES)
        assert r.ssh == py_attack(m, rules.SSH_ATTACK_RULES)
        assert r.linux == py_attack(m, rules.LINUX_ATTACK_RULES)
        assert r.ip == py_first(rules.IPV4_PATTERN, m)
        assert r.hip == py_first(rules.HDFS_IP_PATTERN, m, 1)
        assert r.blk == py_first(rules.BLOCK_ID_PATTERN, m)
        parts = m.split(" ")
        assert r.tod == (parts[2] if len(parts) > 2 else "")


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from loglens.plans import syslog as jobs
    from loglens.queries import _inputs
    from tests.conftest import canonical

    def mart(n):
        ssh = _inputs.ssh_lines(spark, sf001).repartition(n)
        linux = _inputs.linux_lines(spark, sf001).repartition(n)
        return jobs.build_candidates(jobs.stage_ssh(jobs.ssh_events(ssh), view=None),
                                     jobs.stage_linux(jobs.linux_events(linux), view=None)).toPandas()

    assert canonical(mart(1)) == canonical(mart(7))


def test_load_laws(spark, odd):
    from loglens.plans import hdfs as hdfs_jobs
    from loglens.plans import syslog as jobs
    from loglens.queries import _inputs, syslog

    for lines, fmt_parse in ((_inputs.ssh_lines(spark, odd), parse_ssh), (_inputs.linux_lines(spark, odd), parse_linux),
                             (_inputs.hdfs_lines(spark, odd), parse_hdfs)):
        from loglens.operators import reject_lines
        from loglens.operators.parse import FORMATS

        source = {parse_ssh: "SSH", parse_linux: "Linux", parse_hdfs: "HDFS"}[fmt_parse]
        assert fmt_parse(lines).count() + reject_lines(lines, FORMATS[source], source).count() == lines.count()
    parsed_hdfs = parse_hdfs(_inputs.hdfs_lines(spark, odd))
    labelled = hdfs_jobs.hdfs_events(_inputs.hdfs_lines(spark, odd), _inputs.block_labels(spark, odd))
    assert labelled.count() == parsed_hdfs.count()
    staged = jobs.staged_union(*syslog.staged(spark, odd))
    mart = syslog.mart(spark, odd)
    total = mart.agg({"total_events": "sum"}).first()[0]
    assert total == staged.where("source_ip IS NOT NULL").count()
