"""Readers and writers: tables, batch loads, reloads, label files and raw
log files, each written and read back in a scratch folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from loglens import sources
from loglens.plans import hdfs as hdfs_jobs
from loglens.plans import syslog as syslog_jobs
from tests.test_rules import HDFS_LINES, lines_frame


def name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_replace_table_replaces(spark):
    t = name("t")
    sources.replace_table(spark.range(5), t)
    assert sources.replace_table(spark.range(3), t).count() == 3


def test_load_batches_first_replaces_then_appends(spark, scratch):
    t = name("batches")
    sources.load_batches(spark.range(25).repartition(1), t, first=True, rows_per_file=10)
    files = [f for f in spark.table(t).inputFiles()]
    assert len(files) == 3
    sources.load_batches(spark.range(5), t, first=False, rows_per_file=10)
    assert spark.table(t).count() == 30
    sources.load_batches(spark.range(2), t, first=True)
    assert spark.table(t).count() == 2


def test_truncate_and_load_keeps_definition(spark):
    t = name("reload")
    spark.sql(f"CREATE TABLE {t} (id BIGINT, note STRING) USING parquet")
    spark.createDataFrame([(1, "old")], "id bigint, note string").write.insertInto(t)
    out = sources.truncate_and_load(spark.range(3), t).toPandas()
    assert sorted(out.id) == [0, 1, 2]
    assert out.note.isna().all()
    assert spark.table(t).columns == ["id", "note"]


def test_refresh_twice_gives_same_rows(spark):
    lines = lines_frame(spark, ["Mar 12 08:00:01 gate sshd[101]: Failed password for root from 192.0.2.1",
                                "junk", "Mar 12 08:00:02 gate sshd[102]: Accepted password for a from 192.0.2.2"])
    t = name("raw_ssh")
    first = syslog_jobs.refresh_ssh_logs(spark, lines, t).drop("ingested_at").collect()
    second = syslog_jobs.refresh_ssh_logs(spark, lines, t).drop("ingested_at").collect()
    assert sorted(first) == sorted(second) and len(first) == 2


def test_ingest_syslog_reports_and_empty_input(spark):
    lines = lines_frame(spark, ["Mar 12 08:00:01 gate sshd[101]: Failed password for root from 192.0.2.1",
                                "Mar 12 08:00:01 box kernel: tick", ""])
    empty = lines.limit(0)
    at = F.lit(dt.datetime(2024, 3, 1, 0, 0, 0))
    load = syslog_jobs.ingest_syslog(spark, lines, empty, name("s"), name("l"), ingested_at=at)
    stats = {r.log_source: (r.lines_read, r.parsed, r.rejected, r.suspicious) for r in load.stats.collect()}
    assert stats == {"SSH": (3, 1, 2, 1), "Linux": (0, 0, 0, 0)}
    assert load.linux.count() == 0 and len(load.linux.columns) == 10
    assert {r.row_count for r in load.counts.collect()} == {1, 0}
    assert load.ssh.first().ingested_at == dt.datetime(2024, 3, 1, 0, 0, 0)


def _labels_csv(scratch, text):
    path = scratch / f"labels-{uuid.uuid4().hex[:8]}.csv"
    path.write_text(text)
    return str(path)


def test_hdfs_golden_load(spark, scratch):
    labels = sources.read_block_labels_csv(spark, _labels_csv(
        scratch, "BlockId,Label\nblk_-11,Normal\nblk_22,Normal\nblk_-11,Anomaly\nblk_44,\nblk_55,Anomaly\n"))
    t = name("raw_hdfs")
    load = hdfs_jobs.ingest_hdfs(spark, lines_frame(spark, HDFS_LINES), labels, table=t)
    assert load.load_report == {"lines_read": 7, "rows_loaded": 6, "rejected": 1, "anomalous_rows": 2}
    assert tuple(load.label_report.first()) == (5, 4, 2)
    rows = {(r.message[:12], r.block_id, r.true_label, r.is_anomaly) for r in load.events.collect()}
    assert ("Receiving bl", "blk_-11", "Anomaly", True) in rows
    assert ("delete blk_2", "blk_22", "Normal", False) in rows
    assert ("verified blk", "blk_33", "Normal", False) in rows
    assert ("safe mode of", None, "Normal", False) in rows
    assert ("deleting blk", "blk_44", None, False) in rows
    from loglens.operators import block_activity

    act = {r.block_id: r for r in block_activity(load.events).collect()}
    assert len(act) == 4
    b = act["blk_-11"]
    assert (b.total_events, b.anomaly_events, b.error_events, b.anomaly_rate, b.is_truly_anomaly) == (2, 2, 1, 100.0, 1)


def test_no_matching_hdfs_line_keeps_previous_table(spark, scratch):
    labels = sources.read_block_labels_csv(spark, _labels_csv(scratch, "block_id,label\nblk_1,Anomaly\n"))
    t = name("raw_hdfs")
    hdfs_jobs.ingest_hdfs(spark, lines_frame(spark, HDFS_LINES[:2]), labels, table=t)
    load = hdfs_jobs.ingest_hdfs(spark, lines_frame(spark, ["java.io.IOException: x", ""]), labels, table=t)
    assert not load.written
    assert spark.table(t).count() == 2


def test_label_header_without_known_pair_lists_nothing(spark, scratch):
    labels = sources.read_block_labels_csv(spark, _labels_csv(scratch, "id,class\nblk_-11,Anomaly\n"))
    assert labels.count() == 0
    events = hdfs_jobs.hdfs_events(lines_frame(spark, HDFS_LINES), labels)
    assert {r.true_label for r in events.collect()} == {"Normal"}


def test_label_headers_are_case_sensitive_pairs(spark, scratch):
    assert sources.read_block_labels_csv(spark, _labels_csv(scratch, "blockid,label\nblk_1,Anomaly\n")).count() == 0
    both = sources.read_block_labels_csv(spark, _labels_csv(scratch, "block_id,label,BlockId,Label\nx,y,blk_1,Anomaly\n"))
    assert [tuple(r)[1:] for r in both.collect()] == [("blk_1", "Anomaly")]


def test_read_raw_log_files_drops_bad_bytes(spark, scratch):
    folder = scratch / f"raw-{uuid.uuid4().hex[:8]}"
    folder.mkdir()
    # Made-up log lines: CRLF endings, outer tabs, one invalid byte and a bare CR.
    (folder / "auth.log").write_bytes(
        b"\tMar 12 08:00:01 gate sshd[1]: Failed password for root\xff from 192.0.2.1\r\n"
        b"Mar 12 08:00:02 gate sshd[2]: ok \xe2\x80\xa8 x\r\n\r\nlast\rline")
    df = sources.read_raw_log_files(spark, str(folder), "SSH").toPandas()
    assert list(df.line) == ["Mar 12 08:00:01 gate sshd[1]: Failed password for root from 192.0.2.1",
                             "Mar 12 08:00:02 gate sshd[2]: ok   x", "", "last", "line"]
    assert set(df.log_source) == {"SSH"}


def test_publish_view(spark):
    sources.publish_view(spark.range(2), "a_view")
    assert spark.sql("SELECT count(*) FROM a_view").first()[0] == 2


def test_replace_table_leaves_foreign_folders_alone(spark):
    from pathlib import Path

    t = name("foreign")
    folder = Path(sources.table_location(spark, t).replace("file:", ""))
    folder.mkdir(parents=True)
    (folder / "notes.txt").write_text("made up for the test\n")
    assert sources.replace_table(spark.range(3), t).count() == 3
    assert [x.name for x in folder.iterdir()] == ["notes.txt"]


def test_rows_survive_a_failed_load(spark):
    import pytest
    from pyspark.sql import functions as F

    t = name("survives")
    sources.replace_table(spark.range(5), t)
    failing = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    for load in (sources.replace_table, sources.truncate_and_load):
        with pytest.raises(Exception, match="stopped"):
            load(failing, t)
        assert spark.table(t).count() == 5
    assert sources.truncate_and_load(spark.range(7), t).count() == spark.table(t).count() == 7


def test_only_undecodable_bytes_are_dropped(spark):
    from loglens.functions.text import drop_undecodable_bytes

    # Deliberately corrupted text, made up for the test.
    raw = [b"a\xffb", "kept \ufffd".encode(), "\ufffd x".encode() + b"\xc3", b"\x010\xfe\x011", b"plain"]
    df = spark.createDataFrame([(bytearray(x),) for x in raw], "b binary").selectExpr("cast(b as string) as s")
    got = [bytes(r[0]).decode() for r in df.select(drop_undecodable_bytes("s").cast("binary")).collect()]
    assert got == [x.decode(errors="ignore") for x in raw]


def test_database_block_activity_sql_states_block_activity(spark, sf001):
    import duckdb

    from loglens.operators import block_activity
    from loglens.queries import _inputs
    from loglens.sources.jdbc import BLOCK_ACTIVITY_SQL
    from tests.conftest import canonical

    events = hdfs_jobs.hdfs_events(_inputs.hdfs_lines(spark, sf001), _inputs.block_labels(spark, sf001))
    raw = events.drop("ingested_at").toPandas()
    con = duckdb.connect()
    con.register("raw_hdfs_logs", raw)
    pushed = con.execute(BLOCK_ACTIVITY_SQL.format(table="raw_hdfs_logs")).df()
    pushed = pushed.astype({"total_events": "int64", "is_truly_anomaly": "int32", "anomaly_events": "int64",
                            "error_events": "int64", "anomaly_rate": "float64"})
    want = block_activity(events).toPandas()
    assert canonical(pushed[list(want.columns)]) == canonical(want)


def test_command_line_runs_a_query(scratch, sf0001):
    import os
    import subprocess
    import sys
    import tempfile

    work = tempfile.mkdtemp(prefix="cli-", dir=str(scratch))
    env = dict(os.environ, PYTHONPATH=str(__import__("pathlib").Path(__file__).resolve().parents[1]))
    done = subprocess.run([sys.executable, "-m", "loglens", "--master", "local[2]", "query", "label_stats",
                           "--data", sf0001], cwd=work, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "label_rows" in done.stdout and "anomaly_blocks" in done.stdout


def test_replaced_folders_of_this_run_are_removed_after_a_while(spark, monkeypatch):
    from pathlib import Path

    from loglens import session
    from loglens.sources import replace_table

    folders = lambda: len(list(Path(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")).glob("replaced_often-*")))
    for number in range(3):
        replace_table(spark.range(number), "replaced_often")
    assert folders() == 3
    monkeypatch.setattr(session, "KEEP_SECONDS", 0)
    assert replace_table(spark.range(9), "replaced_often").count() == 9 and folders() == 1
    spark.sql("DROP TABLE replaced_often")
