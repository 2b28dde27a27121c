"""The reports that loads log, against counts in DuckDB."""

from __future__ import annotations

import logging

from loglens.queries import hdfs, sql_parts as q, syslog
from tests.conftest import duck


def test_ingest_logs_stored_rows_and_labels(spark, odd, caplog):
    con = duck(odd)
    count = lambda sql: con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
    with caplog.at_level(logging.INFO, logger="loglens"):
        syslog.ingest_syslog(spark, odd)
        hdfs.ingest_hdfs(spark, odd)
    assert f"raw_ssh_logs: {count(q.parsed_syslog('ssh_log', q.SSH_RE))} rows stored" in caplog.text
    assert f"raw_linux_logs: {count(q.parsed_syslog('linux_log', q.LINUX_RE))} rows stored" in caplog.text
    rows, blocks, anomalous = con.execute(hdfs.LABEL_STATS_SQL).fetchone()
    assert f"block labels: {rows} rows read, {blocks} blocks, {anomalous} of them Anomaly" in caplog.text
