"""Queries that find patterns in log messages: kinds of messages, unusual
sequences, predicted anomalies, and logins that follow failed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import block_id, hdfs_event_time, is_exact_label, rules, syslog_event_time
from loglens.operators import dedupe_labels, parse_hdfs, parse_linux, parse_ssh
from loglens.operators import logins, predict, replicas, sequences, templates
from loglens.queries import _inputs
from loglens.queries.syslog import EVENT_YEAR
from loglens.session import checkpointed


def _timed(spark: SparkSession, data_dir: str, source: str, keep=()) -> DataFrame:
    """Parsed rows of one log with ``log_source`` and ``event_time``."""
    lines, parse = {rules.SSH_SOURCE: (_inputs.ssh_lines, parse_ssh), rules.LINUX_SOURCE: (_inputs.linux_lines, parse_linux),
                    rules.HDFS_SOURCE: (_inputs.hdfs_lines, parse_hdfs)}[source]
    time = hdfs_event_time() if source == rules.HDFS_SOURCE else syslog_event_time("timestamp_raw", EVENT_YEAR)
    return parse(lines(spark, data_dir), keep).withColumns({"log_source": F.lit(source), "event_time": time})


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kinds of messages in all three logs, with how often and when each occurs."""
    frames = [_timed(spark, data_dir, s).select("log_source", "message", "event_time")
              for s in (rules.SSH_SOURCE, rules.LINUX_SOURCE, rules.HDFS_SOURCE)]
    return templates.log_templates(frames[0].unionByName(frames[1]).unionByName(frames[2]))


def block_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """HDFS events that name a block, with ``kind``, a 64-bit hash of the message's template (stored)."""
    parsed = _timed(spark, data_dir, rules.HDFS_SOURCE, ("file", "line_no")).select(
        "file", "line_no", "log_source", "event_time", "log_level", "component", block_id("message").alias("block_id"),
        templates.masked_message("message").alias("masked"))
    events = checkpointed(parsed, "hdfs-events")
    kinds = templates.message_templates(events).select("masked", F.xxhash64("template").alias("kind"))
    return events.where("block_id is not null").join(kinds, "masked").drop("masked", "log_source")


def block_sequence_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per HDFS block, how unusual the order of its events is among all blocks."""
    events = block_events(spark, data_dir).where("event_time is not null").select(
        "file", "line_no", "event_time", "block_id", "kind").dropDuplicates(["file", "line_no"])
    return sequences.sequence_surprise(events, "block_id", ["event_time", "file", "line_no"])


def predict_block_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each held-out HDFS block is anomalous, learned from the events of all others.

    Blocks whose id ends in 0 or 5 are held out.
    """
    terms = predict.block_terms(block_events(spark, data_dir), ["log_level", "component", "kind"])
    labels = dedupe_labels(_inputs.block_labels(spark, data_dir)).where(F.col("label").isin(rules.NORMAL_LABEL, rules.ANOMALY_LABEL))
    blocks = terms.join(labels, "block_id").select("block_id", "terms", is_exact_label("label").cast("int").alias("is_truly_anomaly"))
    return predict.predict_anomalies(blocks, F.col("block_id").rlike("[05]$"))[0]


def logins_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each accepted SSH login, the failed attempts on its account since the login before."""
    return logins.logins_after_failures(_timed(spark, data_dir, rules.SSH_SOURCE, ("file", "line_no")))


def block_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The datanodes that hold each HDFS block after the last event, to find lost and under-replicated blocks."""
    return replicas.block_replicas(_timed(spark, data_dir, rules.HDFS_SOURCE, ("file", "line_no")))
