"""Column layouts of the inputs and of every stored relation."""

from __future__ import annotations

from pyspark.sql import types as T

LOG_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

BLOCK_LABEL_ROWS = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("block_id", T.StringType()),
    T.StructField("label", T.StringType()),
])

RAW_SYSLOG = T.StructType([
    T.StructField("timestamp_raw", T.StringType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("process", T.StringType()),
    T.StructField("pid", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("log_level", T.StringType()),
    T.StructField("is_suspicious", T.BooleanType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("log_source", T.StringType()),
])

STAGED_SYSLOG = T.StructType(RAW_SYSLOG.fields + [
    T.StructField("attack_type", T.StringType()),
    T.StructField("time_of_day", T.StringType()),
])

RAW_HDFS = T.StructType([
    T.StructField("date_raw", T.StringType()),
    T.StructField("time_raw", T.StringType()),
    T.StructField("thread", T.StringType()),
    T.StructField("log_level", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("block_id", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("true_label", T.StringType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("log_source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_SYSLOG_COLUMNS = [f.name for f in RAW_SYSLOG.fields]
STAGED_SYSLOG_COLUMNS = [f.name for f in STAGED_SYSLOG.fields]
RAW_HDFS_COLUMNS = [f.name for f in RAW_HDFS.fields]

CANDIDATE_KEY = ["source_ip", "log_source", "attack_type"]
CANDIDATE_COLUMNS = CANDIDATE_KEY + [
    "total_events", "suspicious_events", "suspicion_rate", "risk_level",
]
SOURCE_RESULT_COLUMNS = CANDIDATE_COLUMNS + ["anomaly_label", "cluster_id"]

BLOCK_ACTIVITY_COLUMNS = [
    "block_id", "total_events", "is_truly_anomaly", "anomaly_events", "error_events", "anomaly_rate",
]
BLOCK_RESULT_COLUMNS = [
    "block_id", "total_events", "anomaly_events", "error_events", "anomaly_rate",
    "is_truly_anomaly", "anomaly_label", "cluster_id",
]
