"""Streaming queries: each runs its stream over all files present under
the data folder's tables until they are consumed, then returns the final
stored result.  Every run uses fresh output and checkpoint folders under
the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens import schemas
from loglens.functions import rules
from loglens.queries import _inputs
from loglens.queries.syslog import EVENT_YEAR
from loglens.sources import shared_folder
from loglens.streaming import (
    log_line_stream,
    read_appended,
    read_mart,
    start_attack_sessions,
    start_block_activity,
    start_candidate_mart,
    start_hdfs_ingest,
    start_rejected_lines,
    start_syslog_ingest,
)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The line table ``name`` of the data folder, read as a file stream: a
    table stored as a folder of files is streamed file by file; a table
    stored as one file is picked out of the data folder by its name."""
    path = _inputs.table_path(data_dir, name)
    if _is_folder(spark, path):
        return log_line_stream(spark, path)
    return log_line_stream(spark, data_dir, f"{name}.parquet")


def stream_ingest_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental SSH and Linux ingest; the raw rows once all have arrived."""
    root = shared_folder(spark, "stream-ingest-syslog")
    out = []
    for source, table in ((rules.SSH_SOURCE, "ssh_log"), (rules.LINUX_SOURCE, "linux_log")):
        name = source.lower()
        query = start_syslog_ingest(_lines(spark, data_dir, table), source,
                                    f"{root}/raw_{name}_logs", f"{root}/_checkpoints/{name}",
                                    quarantine_dir=f"{root}/rejected/{name}", report_dir=f"{root}/batch_reports")
        query.awaitTermination()
        out.append(read_appended(spark, f"{root}/raw_{name}_logs", schemas.RAW_SYSLOG))
    return out[0].unionByName(out[1]).select(*schemas.RAW_SYSLOG_COLUMNS)


def stream_ingest_hdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental labelled HDFS ingest; the raw rows once all have arrived."""
    root = shared_folder(spark, "stream-ingest-hdfs")
    query = start_hdfs_ingest(_lines(spark, data_dir, "hdfs_log"), _inputs.block_labels(spark, data_dir),
                              f"{root}/raw_hdfs_logs", f"{root}/_checkpoints/hdfs",
                              quarantine_dir=f"{root}/rejected/hdfs", report_dir=f"{root}/batch_reports")
    query.awaitTermination()
    return read_appended(spark, f"{root}/raw_hdfs_logs", schemas.RAW_HDFS).select(*schemas.RAW_HDFS_COLUMNS)


def stream_anomaly_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The continuously maintained risk mart, once all lines have arrived."""
    root = shared_folder(spark, "stream-candidates")
    query = start_candidate_mart(_lines(spark, data_dir, "ssh_log"),
                                 _lines(spark, data_dir, "linux_log"),
                                 f"{root}/mart_anomaly_candidates", f"{root}/_checkpoints/mart")
    query.awaitTermination()
    return read_mart(spark, f"{root}/mart_anomaly_candidates")


def stream_block_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The continuously maintained per-block activity, once all lines have
    arrived."""
    root = shared_folder(spark, "stream-blocks")
    query = start_block_activity(_lines(spark, data_dir, "hdfs_log"),
                                 _inputs.block_labels(spark, data_dir),
                                 f"{root}/block_activity", f"{root}/_checkpoints/blocks")
    query.awaitTermination()
    return read_mart(spark, f"{root}/block_activity")


def stream_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The continuous quarantine of lines that fit no format."""
    root = shared_folder(spark, "stream-rejected")
    streams = {rules.SSH_SOURCE: _lines(spark, data_dir, "ssh_log"),
               rules.LINUX_SOURCE: _lines(spark, data_dir, "linux_log"),
               rules.HDFS_SOURCE: _lines(spark, data_dir, "hdfs_log")}
    query = start_rejected_lines(streams, f"{root}/rejected_lines", f"{root}/_checkpoints/rejected")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/rejected_lines").select("log_source", "file", "line_no", "line")


def stream_attack_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The continuously maintained attack sessions, once all lines have arrived."""
    root = shared_folder(spark, "stream-sessions")
    query = start_attack_sessions(_lines(spark, data_dir, "ssh_log"), _lines(spark, data_dir, "linux_log"),
                                  f"{root}/attack_sessions", f"{root}/_checkpoints/sessions", EVENT_YEAR)
    query.awaitTermination()
    return read_mart(spark, f"{root}/attack_sessions")
