"""Jobs whose rows carry a load time are compared with SQL on every other
column; the load time is one value per run."""

from __future__ import annotations

import pytest

from loglens.functions import rules
from loglens.queries import hdfs, sql_parts as q, syslog
from tests.conftest import canonical, data_root, duck

RAW = ["timestamp_raw", "hostname", "process", "pid", "message", "log_level", "is_suspicious", "source_ip", "log_source"]
STAGED = RAW + ["attack_type", "time_of_day"]
HDFS_RAW = ["date_raw", "time_raw", "thread", "log_level", "component", "message", "block_id", "source_ip",
            "true_label", "is_anomaly", "log_source"]

CASES = {
    "ingest_syslog": (syslog.ingest_syslog, RAW, f"({q.raw_syslog('ssh_log', q.SSH_RE, rules.SSH_SOURCE)}) "
                      f"UNION ALL ({q.raw_syslog('linux_log', q.LINUX_RE, rules.LINUX_SOURCE)})"),
    "refresh_ssh_logs": (syslog.refresh_ssh_logs, RAW, q.raw_syslog("ssh_log", q.SSH_RE, rules.SSH_SOURCE)),
    "stage_ssh": (syslog.stage_ssh, STAGED, q.STAGED_SSH),
    "stage_linux": (syslog.stage_linux, STAGED, q.STAGED_LINUX),
    "staged_syslog_union": (syslog.staged_syslog_union, STAGED, q.STAGED_BOTH),
    "ingest_hdfs": (hdfs.ingest_hdfs, HDFS_RAW, q.LABELLED_HDFS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_rows_match_sql(spark, name, folder):
    query, columns, sql = CASES[name]
    data_dir = str(data_root() / folder)
    got = query(spark, data_dir)
    assert got.columns == [c for c in got.columns if c in columns or c == "ingested_at"]
    assert "ingested_at" in got.columns
    assert got.select("ingested_at").distinct().count() <= 1
    want = duck(data_dir).execute(f"SELECT {', '.join(columns)} FROM ({sql})").df()
    assert canonical(got.select(*columns).toPandas()) == canonical(want)
