"""Parsing and classification rules, stated as data.

Every value here decides results, so each one is written out in full, in the
order in which it is applied.  Jobs take these as defaults and accept others.
"""

from __future__ import annotations

# Characters with the Unicode White_Space property, in code-point order:
# U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.  U+FEFF and U+200B are not among them.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex flags for every pattern below: (?s) lets "." match any character,
# including U+2028 inside a line; (?U) makes \w, \d and \s cover Unicode.
REGEX_FLAGS = "(?sU)"

# Line formats.  Groups of the syslog formats: timestamp_raw, hostname,
# process, pid, message.  The Linux format differs only in its greedy third
# group, so a process may hold spaces and binds to the last "[digits]:".
SSH_LINE_PATTERN = r"^(\w{3}\s+\d+\s+[\d:]+)\s+(\S+)\s+(\S+)\[(\d+)\]:\s+(.+)$"
LINUX_LINE_PATTERN = r"^(\w{3}\s+\d+\s+[\d:]+)\s+(\S+)\s+(.+)\[(\d+)\]:\s+(.+)$"
SYSLOG_FIELDS = ("timestamp_raw", "hostname", "process", "pid", "message")

# HDFS groups: date_raw, time_raw, thread, log_level, component, message.
# Each \s stands for exactly one whitespace character.
HDFS_LINE_PATTERN = r"^(\d{6})\s(\d{6})\s(\d+)\s(\w+)\s([\w\.\$]+):\s(.+)$"
HDFS_FIELDS = ("date_raw", "time_raw", "thread", "log_level", "component", "message")

# The same formats as anchored prefixes that end where the message begins.
# Every field before the message ends at a fixed delimiter, so the prefix
# captures exactly the groups of the full format; "(?=.)" requires the
# non-empty message that the format's final "(.+)$" demands.  Matching the
# prefix never scans an SSH or HDFS message, which may be very long.
SSH_HEAD_PATTERN = r"^(\w{3}\s+\d+\s+[\d:]+)\s+(\S+)\s+(\S+)\[(\d+)\]:\s+(?=.)"
LINUX_HEAD_PATTERN = r"^(\w{3}\s+\d+\s+[\d:]+)\s+(\S+)\s+(.+)\[(\d+)\]:\s+(?=.)"
HDFS_HEAD_PATTERN = r"^(\d{6})\s(\d{6})\s(\d+)\s(\w+)\s([\w\.\$]+):\s(?=.)"

# Entities found in a message; the leftmost match wins.
IPV4_PATTERN = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
HDFS_IP_PATTERN = r"/(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})"
BLOCK_ID_PATTERN = r"blk_-?\d+"

# Syslog level: the first level whose keywords occur in the lower-cased
# message; DEBUG when none does.
LOG_LEVEL_RULES = (
    ("WARNING", ("error", "failed", "failure", "invalid", "break-in")),
    ("INFO", ("accepted", "opened", "session")),
)
DEFAULT_LOG_LEVEL = "DEBUG"

# Phrases that mark a syslog event as suspicious (any one is enough).
SUSPICIOUS_PHRASES = (
    "failed password",
    "invalid user",
    "break-in",
    "authentication failure",
    "check pass",
    "illegal user",
)

# Attack types, tested case-insensitively in this order; the first hit wins.
SSH_ATTACK_RULES = (
    ("invalid user", "INVALID_USER"),
    ("failed password", "FAILED_PASSWORD"),
    ("break-in attempt", "BREAK_IN"),
    ("authentication failure", "AUTH_FAILURE"),
    ("accepted password", "ACCEPTED"),
)
LINUX_ATTACK_RULES = (
    ("authentication failure", "AUTH_FAILURE"),
    ("check pass", "CHECK_PASS"),
    ("user unknown", "UNKNOWN_USER"),
    ("sudo", "SUDO_EVENT"),
)
OTHER_ATTACK_TYPE = "OTHER"

# Risk level by event count: up to 5 LOW, up to 20 MEDIUM, up to 100 HIGH,
# above that CRITICAL.
RISK_THRESHOLDS = (5, 20, 100)
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")

# Log source names, as stored in log_source.
SSH_SOURCE = "SSH"
LINUX_SOURCE = "Linux"
HDFS_SOURCE = "HDFS"

# Block labels: the only value that marks a block anomalous, and the label of
# a line whose block is missing or unlisted.
ANOMALY_LABEL = "Anomaly"
NORMAL_LABEL = "Normal"
# Header spellings of the label file, tried in this order.
LABEL_HEADERS = (("BlockId", "Label"), ("block_id", "label"))

# Severity tiers, from the centre with the smallest first coordinate up.
TIER_NAMES = ("NORMAL", "SUSPECT", "CRITIQUE")
UNKNOWN_TIER = "UNKNOWN"

# Clustering settings of both detectors.
KMEANS_K = 3
KMEANS_SEED = 42
KMEANS_MAX_ITER = 20
KMEANS_TOL = 1e-4

# Features, in vector order.  Sources are ranked by volume first; blocks by
# anomaly rate first.
SOURCE_FEATURES = ("total_events", "suspicious_events", "suspicion_rate")
BLOCK_FEATURES = ("anomaly_rate", "anomaly_events", "total_events")
LABEL_FREE_BLOCK_FEATURES = (
    "error_events",
    "warn_events",
    "total_events",
    "components",
    "addresses",
)

# English month abbreviations, January first, for syslog event times.
MONTH_ABBREVIATIONS = (
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
)

# Rows per written file when the HDFS table is loaded in batches.
LOAD_BATCH_ROWS = 100_000
