"""Structured Streaming versions of the ingest jobs and marts."""

from loglens.streaming.ingest import (
    fixed_label_lookup,
    read_appended,
    start_hdfs_ingest,
    start_rejected_lines,
    start_syslog_ingest,
)
from loglens.streaming.marts import read_mart, start_attack_sessions, start_block_activity, start_candidate_mart
from loglens.streaming.sources import log_line_stream

__all__ = [
    "fixed_label_lookup", "log_line_stream", "read_appended", "read_mart", "start_attack_sessions", "start_block_activity",
    "start_candidate_mart", "start_hdfs_ingest", "start_rejected_lines", "start_syslog_ingest",
]
