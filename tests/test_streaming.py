"""Streams reach the batch results, file by file and across a restart."""

from __future__ import annotations

import uuid

import pyarrow.parquet as pq

from loglens import schemas
from loglens.functions import rules
from loglens.operators.parse import FORMATS
from loglens.plans import hdfs as hdfs_jobs
from loglens.plans import syslog as syslog_jobs
from loglens.queries import _inputs
from loglens.streaming import (
    log_line_stream,
    read_appended,
    read_mart,
    start_block_activity,
    start_candidate_mart,
    start_hdfs_ingest,
    start_rejected_lines,
    start_syslog_ingest,
)
from tests.conftest import canonical


def split_table(src: str, folder, parts: int, name: str) -> list:
    """Write the rows of a Parquet table as ``parts`` files, in reverse row
    order so later lines arrive first."""
    table = pq.read_table(src)
    n = table.num_rows
    folder.mkdir(parents=True, exist_ok=True)
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in reversed(range(parts)):
        path = folder / f"{name}-{i:03d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return paths


def fresh(scratch, label):
    return scratch / f"{label}-{uuid.uuid4().hex[:8]}"


def test_syslog_stream_matches_batch_across_restart(spark, scratch, sf001):
    root = fresh(scratch, "stream-syslog")
    src = root / "in"
    files = split_table(_inputs.table_path(sf001, "ssh_log"), root / "all", 6, "ssh_log")
    src.mkdir(parents=True)
    for path in files[:3]:
        path.rename(src / path.name)
    out, ck = str(root / "raw"), str(root / "ck")

    def run():
        q = start_syslog_ingest(log_line_stream(spark, str(src), max_files_per_trigger=1), rules.SSH_SOURCE,
                                out, ck, quarantine_dir=str(root / "rejected"), report_dir=str(root / "reports"))
        q.awaitTermination()

    run()
    for path in files[3:]:
        path.rename(src / path.name)
    run()
    got = read_appended(spark, out, schemas.RAW_SYSLOG).drop("ingested_at").toPandas()
    want = syslog_jobs.ssh_events(_inputs.ssh_lines(spark, sf001)).drop("ingested_at").toPandas()
    assert canonical(got) == canonical(want[list(got.columns)])
    reports = spark.read.parquet(str(root / "reports" / "SSH")).toPandas()
    assert len(reports) == 6
    assert reports.parsed.sum() == len(want)
    assert reports.parsed.sum() + reports.rejected.sum() == _inputs.ssh_lines(spark, sf001).count()


def test_replayed_batch_is_not_written_twice(spark, scratch, sf001):
    from loglens.streaming.ingest import _syslog_batch_writer

    root = fresh(scratch, "replay")
    lines = _inputs.ssh_lines(spark, sf001)
    write = _syslog_batch_writer(rules.SSH_SOURCE, FORMATS[rules.SSH_SOURCE], syslog_jobs.ssh_events,
                                 str(root / "raw"), None, None)
    write(lines, 0)
    write(lines, 0)
    assert read_appended(spark, str(root / "raw"), schemas.RAW_SYSLOG).count() == syslog_jobs.ssh_events(lines).count()


def test_candidate_mart_stream_counts_late_rows(spark, scratch, sf001):
    root = fresh(scratch, "stream-mart")
    ssh_dir, linux_dir = root / "ssh", root / "linux"
    split_table(_inputs.table_path(sf001, "ssh_log"), ssh_dir, 4, "ssh_log")
    split_table(_inputs.table_path(sf001, "linux_log"), linux_dir, 3, "linux_log")
    q = start_candidate_mart(log_line_stream(spark, str(ssh_dir), max_files_per_trigger=1),
                             log_line_stream(spark, str(linux_dir), max_files_per_trigger=1),
                             str(root / "mart"), str(root / "ck"))
    q.awaitTermination()
    from loglens.queries import syslog

    got = read_mart(spark, str(root / "mart")).toPandas()
    want = syslog.mart(spark, sf001).toPandas()
    assert canonical(got) == canonical(want[list(got.columns)])


def test_block_activity_and_hdfs_ingest_streams(spark, scratch, sf001):
    root = fresh(scratch, "stream-hdfs")
    hdfs_dir = root / "hdfs"
    split_table(_inputs.table_path(sf001, "hdfs_log"), hdfs_dir, 5, "hdfs_log")
    labels = _inputs.block_labels(spark, sf001)
    q = start_block_activity(log_line_stream(spark, str(hdfs_dir), max_files_per_trigger=2), labels,
                             str(root / "activity"), str(root / "ck-activity"))
    q.awaitTermination()
    from loglens.queries import hdfs

    got = read_mart(spark, str(root / "activity")).toPandas()
    assert canonical(got) == canonical(hdfs.activity(spark, sf001).toPandas()[list(got.columns)])
    q = start_hdfs_ingest(log_line_stream(spark, str(hdfs_dir), max_files_per_trigger=2), labels,
                          str(root / "raw"), str(root / "ck-raw"), quarantine_dir=str(root / "rejected"),
                          report_dir=str(root / "reports"))
    q.awaitTermination()
    reports = spark.read.parquet(str(root / "reports" / "HDFS")).toPandas()
    assert len(reports) == 3
    assert reports.parsed.sum() + reports.rejected.sum() == _inputs.hdfs_lines(spark, sf001).count()
    assert spark.read.parquet(str(root / "rejected")).count() == reports.rejected.sum()
    got = read_appended(spark, str(root / "raw"), schemas.RAW_HDFS).drop("ingested_at").toPandas()
    want = hdfs_jobs.hdfs_events(_inputs.hdfs_lines(spark, sf001), labels).drop("ingested_at").toPandas()
    assert canonical(got) == canonical(want[list(got.columns)])


def test_rejected_line_stream(spark, scratch, sf001):
    root = fresh(scratch, "stream-rejected")
    dirs = {}
    for source, table in ((rules.SSH_SOURCE, "ssh_log"), (rules.HDFS_SOURCE, "hdfs_log")):
        dirs[source] = root / table
        split_table(_inputs.table_path(sf001, table), dirs[source], 3, table)
    streams = {s: log_line_stream(spark, str(d), max_files_per_trigger=1) for s, d in dirs.items()}
    q = start_rejected_lines(streams, str(root / "out"), str(root / "ck"))
    q.awaitTermination()
    from loglens.operators import reject_lines

    got = spark.read.parquet(str(root / "out")).select("log_source", "file", "line_no", "line").toPandas()
    want = reject_lines(_inputs.ssh_lines(spark, sf001), FORMATS["SSH"], "SSH").unionByName(
        reject_lines(_inputs.hdfs_lines(spark, sf001), FORMATS["HDFS"], "HDFS")).toPandas()
    assert canonical(got) == canonical(want)


def test_session_stream_equals_the_batch_result_after_a_restart(spark, scratch, sf001):
    from loglens.queries import attacks
    from loglens.streaming import start_attack_sessions

    root = fresh(scratch, "stream-sessions")
    for table in ("ssh_log", "linux_log"):
        split_table(_inputs.table_path(sf001, table), root / "all" / table, 4, table)
        (root / table).mkdir()

    def run():
        start_attack_sessions(log_line_stream(spark, str(root / "ssh_log"), max_files_per_trigger=1),
                              log_line_stream(spark, str(root / "linux_log"), max_files_per_trigger=1),
                              str(root / "sessions"), str(root / "ck"), 2024).awaitTermination()

    # Half of the files arrive before the stream stops, the others after it.
    for half in (slice(0, None, 2), slice(1, None, 2)):
        for table in ("ssh_log", "linux_log"):
            for file in sorted((root / "all" / table).iterdir())[half]:
                (root / table / file.name).write_bytes(file.read_bytes())
        run()
    got = read_mart(spark, str(root / "sessions")).toPandas()
    assert canonical(got) == canonical(attacks.attack_sessions(spark, sf001).toPandas()[list(got.columns)])


def test_marts_and_hdfs_rows_equal_the_batch_results_after_a_restart(spark, scratch, sf001):
    from loglens.queries import hdfs, syslog

    root = fresh(scratch, "stream-restart")
    tables = ("ssh_log", "linux_log", "hdfs_log")
    for table in tables:
        split_table(_inputs.table_path(sf001, table), root / "all" / table, 4, table)
        (root / table).mkdir()
    lines = lambda table: log_line_stream(spark, str(root / table), max_files_per_trigger=1)
    for half in (slice(0, None, 2), slice(1, None, 2)):
        for table in tables:
            for file in sorted((root / "all" / table).iterdir())[half]:
                (root / table / file.name).write_bytes(file.read_bytes())
        start_candidate_mart(lines("ssh_log"), lines("linux_log"), str(root / "mart"), str(root / "ck-mart")).awaitTermination()
        start_block_activity(lines("hdfs_log"), _inputs.block_labels(spark, sf001), str(root / "blocks"),
                             str(root / "ck-blocks")).awaitTermination()
        start_hdfs_ingest(lines("hdfs_log"), _inputs.block_labels(spark, sf001), str(root / "raw"),
                          str(root / "ck-raw")).awaitTermination()
        start_rejected_lines({rules.HDFS_SOURCE: lines("hdfs_log")}, str(root / "rejected"),
                             str(root / "ck-rejected")).awaitTermination()
    for name, want in (("mart", syslog.mart(spark, sf001)), ("blocks", hdfs.activity(spark, sf001))):
        got = read_mart(spark, str(root / name)).toPandas()
        assert canonical(got) == canonical(want.toPandas()[list(got.columns)])
    got = read_appended(spark, str(root / "raw"), schemas.RAW_HDFS).drop("ingested_at").toPandas()
    want = hdfs_jobs.hdfs_events(_inputs.hdfs_lines(spark, sf001), _inputs.block_labels(spark, sf001)).toPandas()
    assert canonical(got) == canonical(want[list(got.columns)])
    rejected = spark.read.parquet(str(root / "rejected")).count()
    assert rejected + len(got) == _inputs.hdfs_lines(spark, sf001).count()


def test_a_batch_leaves_other_buckets_of_the_mart_alone(spark, scratch):
    from loglens import schemas
    from loglens.sources.keyed import KeyedTable

    root = fresh(scratch, "stream-buckets")
    line = "Mar  1 10:00:00 host sshd[1]: Failed password for root from 10.0.0.{} port 22 ssh2"
    table = KeyedTable(spark, str(root / "mart"), schemas.CANDIDATE_KEY)
    versions = []
    (root / "linux").mkdir(parents=True)
    for number, addresses in enumerate((range(1, 200), [7])):
        rows = spark.createDataFrame([("f", i, line.format(i)) for i in addresses], "file string, line_no long, line string")
        rows.coalesce(1).write.mode("append").parquet(str(root / "ssh"))
        start_candidate_mart(log_line_stream(spark, str(root / "ssh")), log_line_stream(spark, str(root / "linux")),
                             str(root / "mart"), str(root / "ck")).awaitTermination()
        versions.append(table._version()["buckets"])
    assert len(versions[0]) > 20 and len([b for b in versions[1] if versions[1][b] != versions[0][b]]) == 1
    assert table.read().where("source_ip = '10.0.0.7'").first()["total_events"] == 2
