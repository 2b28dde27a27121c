"""Continuously maintained aggregates: the risk mart and block activity.

Counts live in Spark's state store and are updated by each batch; there is
no watermark, so a late row is never dropped and every row counts however
late it arrives.  Each batch brings only the keys it changed into the stored
mart, with rates and levels recomputed from the current counts; buckets
without such a key are not written again, and readers see each batch whole or
not at all (``read_mart``).  Restarting from the checkpoint resumes with the
saved state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglens import schemas
from loglens.functions import syslog_event_time
from loglens.operators import combine_sources, parse_hdfs, with_hdfs_entities
from loglens.operators.aggregate import (
    candidate_counts,
    finish_blocks,
    finish_candidates,
    label_block_counts,
    unlabelled_block_counts,
)
from loglens.operators.sessions import activity_slots, attack_sessions
from loglens.plans import syslog as syslog_jobs
from loglens.session import remove_saved, save_for_reuse
from loglens.sources.keyed import KeyedTable
from loglens.streaming.ingest import fixed_label_lookup


def read_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a mart as the latest batch left them."""
    return KeyedTable(spark, folder, []).read()


def _start(counts: DataFrame, finish, key: list[str], folder: str, checkpoint_dir: str, name: str,
           available_now: bool, processing_time: str | None, whole: bool = False) -> StreamingQuery:
    """Start the stream; ``whole`` replaces the mart with each batch, for results that changed counts alone don't give."""
    spark = counts.sparkSession
    mart = KeyedTable(spark, folder, key)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, saved = save_for_reuse(finish(batch), name)
        mart.update(spark.read.schema(rows.schema).parquet(saved), batch_id, fresh=whole or batch_id == 0)
        remove_saved(spark, saved)

    writer = (counts.writeStream.queryName(name).outputMode("complete" if whole else "update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def start_candidate_mart(ssh_lines: DataFrame, linux_lines: DataFrame, folder: str, checkpoint_dir: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the risk mart under ``folder`` current as SSH and Linux lines
    arrive."""
    staged = combine_sources(syslog_jobs.stage_ssh(syslog_jobs.ssh_events(ssh_lines), view=None),
                             syslog_jobs.stage_linux(syslog_jobs.linux_events(linux_lines), view=None))
    return _start(candidate_counts(staged), finish_candidates, schemas.CANDIDATE_KEY, folder, checkpoint_dir, "candidate_mart",
                  available_now, processing_time)


def start_block_activity(hdfs_lines: DataFrame, labels: DataFrame, folder: str, checkpoint_dir: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep per-block activity under ``folder`` current as HDFS lines
    arrive, labelled with the label file as read before the start.

    The state holds plain per-block counts; labels are attached to the
    counts when the result is written, so arriving events are never joined
    row by row with the label file."""
    lookup = fixed_label_lookup(labels)
    parsed = with_hdfs_entities(parse_hdfs(hdfs_lines, keep=()))

    def finish(counts: DataFrame) -> DataFrame:
        return finish_blocks(label_block_counts(counts, lookup, unique=True))

    return _start(unlabelled_block_counts(parsed), finish, ["block_id"], folder, checkpoint_dir, "block_activity",
                  available_now, processing_time)


def start_attack_sessions(ssh_lines: DataFrame, linux_lines: DataFrame, folder: str, checkpoint_dir: str, year: int,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the attack sessions under ``folder`` current as SSH and Linux lines arrive.

    The state holds activity by time slot, from which sessions are put together
    after each batch.  A late line may so join two sessions into one.
    """
    events = combine_sources(syslog_jobs.ssh_events(ssh_lines), syslog_jobs.linux_events(linux_lines))
    slots = activity_slots(events.withColumn("event_time", syslog_event_time("timestamp_raw", year)))
    return _start(slots, attack_sessions, ["source_ip", "session_start"], folder, checkpoint_dir, "attack_sessions",
                  available_now, processing_time, whole=True)
