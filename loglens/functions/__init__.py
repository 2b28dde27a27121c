"""Column expressions: the rules of parsing, classifying and scoring."""

from loglens.functions.classify import (
    attack_type,
    is_exact_label,
    is_suspicious,
    linux_attack_type,
    log_level,
    risk_level,
    ssh_attack_type,
    time_of_day,
)
from loglens.functions.extract import block_id, first_ipv4, slash_ipv4
from loglens.functions.numeric import percent_half_even, percent_half_up
from loglens.functions.text import drop_undecodable_bytes, matches, strip_outer_whitespace
from loglens.functions.time import hdfs_event_time, syslog_event_time

__all__ = [
    "attack_type", "block_id", "drop_undecodable_bytes", "first_ipv4", "hdfs_event_time",
    "is_exact_label", "is_suspicious", "linux_attack_type", "log_level", "matches",
    "percent_half_even", "percent_half_up", "risk_level", "slash_ipv4", "ssh_attack_type",
    "strip_outer_whitespace", "syslog_event_time", "time_of_day",
]
