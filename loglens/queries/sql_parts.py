"""Building blocks of the SQL (DuckDB dialect) that states query results.

DuckDB's RE2 gives ``\\w``, ``\\d`` and ``\\s`` ASCII meaning, so the same
formats are spelt with Unicode classes here.  Keyword lists and thresholds
come from the rules module, so the SQL states the same rules.
"""

from __future__ import annotations

from loglens.functions import rules

# Unicode classes in RE2 syntax for \w, \d, \s and \S.
W = r"[\p{L}\p{Nl}\p{M}\p{Nd}\p{Pc}\x{200C}\x{200D}]"
D = r"\p{Nd}"
_WS = r"\t-\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
S = f"[{_WS}]"
NS = f"[^{_WS}]"

SSH_RE = rf"(?s)^({W}{{3}}{S}+{D}+{S}+[{D}:]+){S}+({NS}+){S}+({NS}+)\[({D}+)\]:{S}+(.+)$"
LINUX_RE = rf"(?s)^({W}{{3}}{S}+{D}+{S}+[{D}:]+){S}+({NS}+){S}+(.+)\[({D}+)\]:{S}+(.+)$"
HDFS_RE = (rf"(?s)^({D}{{6}}){S}({D}{{6}}){S}({D}+){S}({W}+){S}"
           rf"((?:{W}|[.$])+):{S}(.+)$")
IPV4_RE = rf"({D}{{1,3}}\.{D}{{1,3}}\.{D}{{1,3}}\.{D}{{1,3}})"
HDFS_IP_RE = rf"/({D}{{1,3}}\.{D}{{1,3}}\.{D}{{1,3}}\.{D}{{1,3}})"
BLOCK_RE = rf"(blk_-?{D}+)"

WHITESPACE_CHARS = "(" + " || ".join(f"chr({ord(c)})" for c in rules.UNICODE_WHITESPACE) + ")"


def stripped(column: str = "line") -> str:
    return f"trim({column}, {WHITESPACE_CHARS})"


def _any(lowered: str, words) -> str:
    return "(" + " OR ".join(f"contains({lowered}, '{w}')" for w in words) + ")"


def log_level(message: str = "message") -> str:
    lowered = f"lower({message})"
    whens = " ".join(f"WHEN {_any(lowered, words)} THEN '{level}'" for level, words in rules.LOG_LEVEL_RULES)
    return f"CASE {whens} ELSE '{rules.DEFAULT_LOG_LEVEL}' END"


def suspicious(message: str = "message") -> str:
    return f"coalesce({_any(f'lower({message})', rules.SUSPICIOUS_PHRASES)}, false)"


def attack_type(rule_list, message: str = "message") -> str:
    whens = " ".join(f"WHEN contains(lower({message}), '{p}') THEN '{n}'" for p, n in rule_list)
    return f"CASE {whens} ELSE '{rules.OTHER_ATTACK_TYPE}' END"


def risk_level(total: str = "total_events") -> str:
    bands = " ".join(f"WHEN {total} <= {b} THEN '{lvl}'" for b, lvl in zip(rules.RISK_THRESHOLDS, rules.RISK_LEVELS))
    return f"CASE {bands} ELSE '{rules.RISK_LEVELS[-1]}' END"


def percent_half_up(part: str, total: str) -> str:
    return f"CAST(((20000 * ({part}) + ({total})) // (2 * ({total}))) AS DOUBLE) / 100.0"


def parsed_syslog(table: str, regex: str) -> str:
    """SELECT of the parsed rows of a syslog table, with file and line_no."""
    return f"""
    SELECT file, line_no,
           regexp_extract(t, '{regex}', 1) AS timestamp_raw,
           regexp_extract(t, '{regex}', 2) AS hostname,
           regexp_extract(t, '{regex}', 3) AS process,
           TRY_CAST(regexp_extract(t, '{regex}', 4) AS BIGINT) AS pid,
           regexp_extract(t, '{regex}', 5) AS message
    FROM (SELECT file, line_no, {stripped()} AS t FROM {table})
    WHERE regexp_matches(t, '{regex}')"""


def raw_syslog(table: str, regex: str, source: str) -> str:
    """SELECT of raw syslog events (without ingested_at) with file, line_no."""
    return f"""
    SELECT file, line_no, timestamp_raw, hostname, process, pid, message,
           {log_level()} AS log_level,
           {suspicious()} AS is_suspicious,
           NULLIF(regexp_extract(message, '{IPV4_RE}', 1), '') AS source_ip,
           '{source}' AS log_source
    FROM ({parsed_syslog(table, regex)})"""


def staged_syslog(table: str, regex: str, source: str, rule_list) -> str:
    return f"""
    SELECT *, {attack_type(rule_list)} AS attack_type,
           split_part(timestamp_raw, ' ', 3) AS time_of_day
    FROM ({raw_syslog(table, regex, source)})"""


STAGED_SSH = staged_syslog("ssh_log", SSH_RE, rules.SSH_SOURCE, rules.SSH_ATTACK_RULES)
STAGED_LINUX = staged_syslog("linux_log", LINUX_RE, rules.LINUX_SOURCE, rules.LINUX_ATTACK_RULES)
STAGED_BOTH = f"({STAGED_SSH}) UNION ALL BY NAME ({STAGED_LINUX})"

CANDIDATES = f"""
    SELECT source_ip, log_source, attack_type,
           CAST(count(*) AS BIGINT) AS total_events,
           CAST(count_if(is_suspicious) AS BIGINT) AS suspicious_events,
           {percent_half_up('count_if(is_suspicious)', 'count(*)')} AS suspicion_rate,
           {risk_level('count(*)')} AS risk_level
    FROM ({STAGED_BOTH})
    WHERE source_ip IS NOT NULL
    GROUP BY source_ip, log_source, attack_type"""

PARSED_HDFS = f"""
    SELECT file, line_no,
           regexp_extract(t, '{HDFS_RE}', 1) AS date_raw,
           regexp_extract(t, '{HDFS_RE}', 2) AS time_raw,
           regexp_extract(t, '{HDFS_RE}', 3) AS thread,
           regexp_extract(t, '{HDFS_RE}', 4) AS log_level,
           regexp_extract(t, '{HDFS_RE}', 5) AS component,
           regexp_extract(t, '{HDFS_RE}', 6) AS message
    FROM (SELECT file, line_no, {stripped()} AS t FROM hdfs_log)
    WHERE regexp_matches(t, '{HDFS_RE}')"""

WINNING_LABELS = """
    SELECT block_id, arg_max_null(label, row_no) AS label, true AS listed
    FROM (SELECT block_id, label, row_no FROM block_labels)
    GROUP BY block_id"""

HDFS_WITH_ENTITIES = f"""
    SELECT *, NULLIF(regexp_extract(message, '{BLOCK_RE}', 1), '') AS block_id,
           NULLIF(regexp_extract(message, '{HDFS_IP_RE}', 1), '') AS source_ip
    FROM ({PARSED_HDFS})"""

LABELLED_HDFS = f"""
    SELECT e.*,
           CASE WHEN w.listed THEN w.label ELSE '{rules.NORMAL_LABEL}' END AS true_label,
           coalesce(CASE WHEN w.listed THEN w.label ELSE '{rules.NORMAL_LABEL}' END = '{rules.ANOMALY_LABEL}', false)
               AS is_anomaly,
           '{rules.HDFS_SOURCE}' AS log_source
    FROM ({HDFS_WITH_ENTITIES}) e
    LEFT JOIN ({WINNING_LABELS}) w ON w.block_id = e.block_id"""

BLOCK_ACTIVITY = f"""
    SELECT block_id,
           CAST(count(*) AS BIGINT) AS total_events,
           CAST(max(CASE WHEN is_anomaly THEN 1 ELSE 0 END) AS INTEGER) AS is_truly_anomaly,
           CAST(count_if(is_anomaly) AS BIGINT) AS anomaly_events,
           CAST(count_if(log_level = 'ERROR') AS BIGINT) AS error_events,
           {percent_half_up('count_if(is_anomaly)', 'count(*)')} AS anomaly_rate
    FROM ({LABELLED_HDFS})
    WHERE block_id IS NOT NULL
    GROUP BY block_id"""
