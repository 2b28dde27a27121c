"""Incremental ingestion: parse lines as files arrive and append the rows.

Every stream keeps its progress in a checkpoint folder, so a stop and a
restart resume after the last committed batch.  Rows are written per batch
into a ``batch_id=<n>`` folder that a replayed batch overwrites, which
makes each append idempotent: no row is lost or written twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import rules
from loglens.operators import dedupe_labels, reject_lines
from loglens.operators.parse import FORMATS
from loglens.plans import hdfs as hdfs_jobs
from loglens.plans import syslog as syslog_jobs
from loglens.session import checkpointed

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_id"


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_appended(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All rows appended under ``folder`` by a stream, batch column dropped;
    an empty frame of ``schema`` before the first batch."""
    try:
        return spark.read.parquet(folder).drop(BATCH_COLUMN)
    except Exception as err:  # the folder holds no batch yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _syslog_batch_writer(log_source: str, fmt, build, table_dir: str, quarantine_dir: str | None,
                         report_dir: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed_obs = Observation(f"{log_source}_parsed_{batch_id}")
        events = build(batch, F.current_timestamp()).observe(parsed_obs, F.count(F.lit(1)).alias("n"))
        _write_batch(events, table_dir, batch_id)
        rejected = reject_lines(batch, fmt, log_source)
        if quarantine_dir:
            rejected_obs = Observation(f"{log_source}_rejected_{batch_id}")
            _write_batch(rejected.observe(rejected_obs, F.count(F.lit(1)).alias("n")), quarantine_dir, batch_id)
            n_rejected = int(rejected_obs.get.get("n", 0))
        else:
            n_rejected = rejected.count()
        n_parsed = int(parsed_obs.get.get("n", 0))
        log.info("%s batch %d: %d parsed, %d rejected", log_source, batch_id, n_parsed, n_rejected)
        if report_dir:
            report = batch.sparkSession.createDataFrame(
                [(log_source, batch_id, n_parsed, n_rejected)],
                "log_source string, batch bigint, parsed bigint, rejected bigint")
            _write_batch(report, f"{report_dir}/{log_source}", batch_id)
    return write


def start_syslog_ingest(lines: DataFrame, log_source: str, table_dir: str, checkpoint_dir: str,
                        quarantine_dir: str | None = None, report_dir: str | None = None,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start appending parsed SSH or Linux rows from a line stream.

    Each batch writes its raw events under ``table_dir``, its rejected
    lines under ``quarantine_dir`` and its parsed and rejected counts under
    ``report_dir``.
    """
    if log_source == rules.SSH_SOURCE:
        fmt, build = FORMATS[log_source], syslog_jobs.ssh_events
    elif log_source == rules.LINUX_SOURCE:
        fmt, build = FORMATS[log_source], syslog_jobs.linux_events
    else:
        raise ValueError(f"not a syslog source: {log_source}")
    writer = (lines.writeStream.queryName(f"ingest_{log_source.lower()}")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_syslog_batch_writer(log_source, fmt, build, table_dir, quarantine_dir, report_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def fixed_label_lookup(labels: DataFrame) -> DataFrame:
    """The label file read whole and de-duplicated once, before a stream
    starts, and kept as a fixed lookup for every batch."""
    return checkpointed(dedupe_labels(labels))


def labelled_hdfs_stream(lines: DataFrame, lookup: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Parsed and labelled HDFS rows of a line stream (stream-static join on
    the fixed label lookup)."""
    return hdfs_jobs.hdfs_events(lines, lookup, ingested_at, unique_labels=True)


def start_hdfs_ingest(lines: DataFrame, labels: DataFrame, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True, processing_time: str | None = None,
                      quarantine_dir: str | None = None, report_dir: str | None = None) -> StreamingQuery:
    """Start appending labelled HDFS rows from a line stream to ``table_dir``.

    The label file is read and de-duplicated once, before the stream starts.
    With ``quarantine_dir`` each batch also keeps its rejected lines, and
    with ``report_dir`` its parsed and rejected counts.
    """
    lookup = fixed_label_lookup(labels)
    fmt = FORMATS[rules.HDFS_SOURCE]

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed_obs = Observation(f"hdfs_parsed_{batch_id}")
        events = labelled_hdfs_stream(batch, lookup, F.current_timestamp()).observe(
            parsed_obs, F.count(F.lit(1)).alias("n"))
        _write_batch(events, table_dir, batch_id)
        if quarantine_dir or report_dir:
            rejected = reject_lines(batch, fmt, rules.HDFS_SOURCE)
            if quarantine_dir:
                rejected_obs = Observation(f"hdfs_rejected_{batch_id}")
                _write_batch(rejected.observe(rejected_obs, F.count(F.lit(1)).alias("n")), quarantine_dir, batch_id)
                n_rejected = int(rejected_obs.get.get("n", 0))
            else:
                n_rejected = rejected.count()
            n_parsed = int(parsed_obs.get.get("n", 0))
            log.info("HDFS batch %d: %d parsed, %d rejected", batch_id, n_parsed, n_rejected)
            if report_dir:
                report = batch.sparkSession.createDataFrame(
                    [(rules.HDFS_SOURCE, batch_id, n_parsed, n_rejected)],
                    "log_source string, batch bigint, parsed bigint, rejected bigint")
                _write_batch(report, f"{report_dir}/{rules.HDFS_SOURCE}", batch_id)

    writer = (lines.writeStream.queryName("ingest_hdfs")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def start_rejected_lines(streams: dict[str, DataFrame], folder: str, checkpoint_dir: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append every arriving line that fits no format to a quarantine folder.

    The Parquet file sink commits each batch in its own log, so readers of
    ``folder`` see every rejected line exactly once.
    """
    frames = [reject_lines(df, FORMATS[source], source) for source, df in streams.items()]
    rejected = frames[0]
    for frame in frames[1:]:
        rejected = rejected.unionByName(frame)
    writer = (rejected.writeStream.queryName("rejected_lines").format("parquet")
              .option("path", folder).option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()

