"""DataFrame-to-DataFrame operators that the jobs are built from."""

from loglens.operators.aggregate import (
    block_activity,
    candidate_activity,
    candidate_order,
    combine_sources,
    label_free_block_activity,
)
from loglens.operators.detect import (
    Centres,
    Scaling,
    Tiering,
    assign_tiers,
    centre_table,
    detect_tiers,
    fit_centres,
    fit_scaling,
    nearest_centre,
    standardize,
    tier_name,
    z_name,
)
from loglens.operators.enrich import (
    raw_syslog_events,
    staged_events,
    with_attack_type,
    with_hdfs_entities,
    with_lineage,
    with_log_level,
    with_risk_level,
    with_source_ip,
    with_suspicious_flag,
    with_time_of_day,
)
from loglens.operators.graph import connected_components
from loglens.operators.labels import attach_labels, dedupe_labels, keep_anomalous
from loglens.operators.parse import (
    parse_hdfs,
    parse_linux,
    parse_lines,
    parse_ssh,
    reject_lines,
    rejected_lines,
)
from loglens.operators.report import (
    attack_source_spread,
    attack_type_counts,
    block_error_components,
    block_lifecycle,
    daily_attack_trend,
    component_error_rates,
    host_activity,
    critical_sources,
    detection_quality,
    filter_by_label,
    host_first_contact,
    hourly_events,
    label_distribution,
    label_stats,
    label_value_counts,
    late_lines,
    repeated_line_runs,
    running_max_per_file,
    line_counts,
    risk_level_counts,
    score_against_truth,
    suspicious_bursts,
    table_counts,
    top_attack_sources,
    top_critical_blocks,
    with_correct_flag,
    with_position,
)

__all__ = [name for name in dir() if not name.startswith("_")]
