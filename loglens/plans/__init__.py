"""End-to-end jobs: ingestion, staging, the risk mart and detection."""

from loglens.plans.hdfs import (
    block_tiers_from_lines,
    detect_block_anomalies,
    detect_blocks_without_labels,
    hdfs_events,
    hdfs_ingest_stats,
    ingest_hdfs,
)
from loglens.plans.syslog import (
    anomaly_candidates,
    build_candidates,
    detect_source_anomalies,
    ingest_syslog,
    linux_events,
    refresh_ssh_logs,
    source_tiers_from_lines,
    ssh_events,
    stage_linux,
    stage_ssh,
    staged_union,
    syslog_ingest_stats,
)

__all__ = [name for name in dir() if not name.startswith("_")]
