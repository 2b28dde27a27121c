"""Syslog queries: parsing, classification, staging, the risk mart and its
reports, over the ``ssh_log`` and ``linux_log`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import rules, syslog_event_time as event_time_col
from loglens.operators import (
    attack_type_counts as count_attack_types,
    candidate_order,
    hourly_events,
    parse_linux as parse_linux_lines,
    parse_ssh as parse_ssh_lines,
    raw_syslog_events,
    rejected_lines as reject_all,
    risk_level_counts as count_risk_levels,
    with_position,
)
from loglens.plans import syslog as jobs
from loglens.queries import _inputs, sql_parts as q
from loglens.sources import read_log_lines as read_lines, replace_table

QUARANTINE_TABLE = "rejected_log_lines"
EVENT_YEAR = 2024


def _events_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    from loglens.operators.enrich import with_log_level, with_source_ip, with_suspicious_flag

    keep = ("file", "line_no")
    frames = []
    for lines, parse, source in ((_inputs.ssh_lines(spark, data_dir), parse_ssh_lines, rules.SSH_SOURCE),
                                 (_inputs.linux_lines(spark, data_dir), parse_linux_lines, rules.LINUX_SOURCE)):
        parsed = parse(lines, keep).transform(with_log_level).transform(with_suspicious_flag) \
            .transform(with_source_ip).withColumn("log_source", F.lit(source))
        frames.append(parsed)
    return frames[0].unionByName(frames[1])


def staged(spark: SparkSession, data_dir: str):
    """Both staging relations (SSH, Linux) over the line tables, unstored."""
    ssh = jobs.stage_ssh(jobs.ssh_events(_inputs.ssh_lines(spark, data_dir)), view=None)
    linux = jobs.stage_linux(jobs.linux_events(_inputs.linux_lines(spark, data_dir)), view=None)
    return ssh, linux


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk mart as a lazy plan over the line tables (nothing stored)."""
    return jobs.build_candidates(*staged(spark, data_dir))


# --- reading and parsing -------------------------------------------------

def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw lines of the three log tables, stripped, with their origin."""
    return read_lines(spark, _inputs.log_table_paths(data_dir))


READ_LOG_LINES_SQL = f"""
SELECT 'SSH' AS log_source, file, line_no, {q.stripped()} AS line FROM ssh_log
UNION ALL SELECT 'Linux', file, line_no, {q.stripped()} FROM linux_log
UNION ALL SELECT 'HDFS', file, line_no, {q.stripped()} FROM hdfs_log
"""


def parse_ssh(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSH lines split into timestamp, host, process, pid and message."""
    return parse_ssh_lines(_inputs.ssh_lines(spark, data_dir))


PARSE_SSH_SQL = q.parsed_syslog("ssh_log", q.SSH_RE)


def parse_linux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linux syslog lines split into timestamp, host, process, pid and message."""
    return parse_linux_lines(_inputs.linux_lines(spark, data_dir))


PARSE_LINUX_SQL = q.parsed_syslog("linux_log", q.LINUX_RE)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line that fits none of its table's format, stored in the
    quarantine table and returned from it."""
    rejected = reject_all({
        rules.SSH_SOURCE: _inputs.ssh_lines(spark, data_dir),
        rules.LINUX_SOURCE: _inputs.linux_lines(spark, data_dir),
        rules.HDFS_SOURCE: _inputs.hdfs_lines(spark, data_dir),
    })
    return replace_table(rejected, QUARANTINE_TABLE)


REJECTED_LINES_SQL = f"""
SELECT 'SSH' AS log_source, file, line_no, line FROM ssh_log WHERE NOT regexp_matches({q.stripped()}, '{q.SSH_RE}')
UNION ALL
SELECT 'Linux', file, line_no, line FROM linux_log WHERE NOT regexp_matches({q.stripped()}, '{q.LINUX_RE}')
UNION ALL
SELECT 'HDFS', file, line_no, line FROM hdfs_log WHERE NOT regexp_matches({q.stripped()}, '{q.HDFS_RE}')
"""

# --- per-event classification -------------------------------------------

_RAW_BOTH = (f"({q.raw_syslog('ssh_log', q.SSH_RE, rules.SSH_SOURCE)}) UNION ALL "
             f"({q.raw_syslog('linux_log', q.LINUX_RE, rules.LINUX_SOURCE)})")


def syslog_log_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity level of every parsed SSH and Linux event."""
    return _events_with_position(spark, data_dir).select("log_source", "file", "line_no", "message", "log_level")


SYSLOG_LOG_LEVEL_SQL = f"SELECT log_source, file, line_no, message, log_level FROM ({_RAW_BOTH})"


def syslog_suspicious_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intrusion flag of every parsed SSH and Linux event."""
    return _events_with_position(spark, data_dir).select(
        "log_source", "file", "line_no", "message", "is_suspicious")


SYSLOG_SUSPICIOUS_FLAG_SQL = f"SELECT log_source, file, line_no, message, is_suspicious FROM ({_RAW_BOTH})"


def syslog_source_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """First dotted-quad address of every parsed SSH and Linux message."""
    return _events_with_position(spark, data_dir).select("log_source", "file", "line_no", "message", "source_ip")


SYSLOG_SOURCE_IP_SQL = f"SELECT log_source, file, line_no, message, source_ip FROM ({_RAW_BOTH})"


def syslog_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging views' time-of-day field of every parsed syslog event."""
    from loglens.functions import time_of_day

    return _events_with_position(spark, data_dir).select(
        "log_source", "file", "line_no", "timestamp_raw", time_of_day("timestamp_raw").alias("time_of_day"))


SYSLOG_TIME_OF_DAY_SQL = (f"SELECT log_source, file, line_no, timestamp_raw, "
                          f"split_part(timestamp_raw, ' ', 3) AS time_of_day FROM ({_RAW_BOTH})")


def ssh_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack type of every parsed SSH event."""
    from loglens.functions import ssh_attack_type as classify

    return parse_ssh_lines(_inputs.ssh_lines(spark, data_dir)).select(
        "file", "line_no", "message", classify("message").alias("attack_type"))


SSH_ATTACK_TYPE_SQL = (f"SELECT file, line_no, message, {q.attack_type(rules.SSH_ATTACK_RULES)} AS attack_type "
                       f"FROM ({q.parsed_syslog('ssh_log', q.SSH_RE)})")


def linux_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack type of every parsed Linux syslog event."""
    from loglens.functions import linux_attack_type as classify

    return parse_linux_lines(_inputs.linux_lines(spark, data_dir)).select(
        "file", "line_no", "message", classify("message").alias("attack_type"))


LINUX_ATTACK_TYPE_SQL = (f"SELECT file, line_no, message, {q.attack_type(rules.LINUX_ATTACK_RULES)} AS attack_type "
                         f"FROM ({q.parsed_syslog('linux_log', q.LINUX_RE)})")

# --- jobs: ingest, staging, mart -----------------------------------------


def ingest_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace raw_ssh_logs and raw_linux_logs; returns both stored tables."""
    load = jobs.ingest_syslog(spark, _inputs.ssh_lines(spark, data_dir), _inputs.linux_lines(spark, data_dir))
    return load.ssh.unionByName(load.linux)


def stage_ssh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SSH staging view stg_ssh_logs over freshly ingested SSH events."""
    return jobs.stage_ssh(jobs.ssh_events(_inputs.ssh_lines(spark, data_dir)))


def stage_linux(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Linux staging view stg_linux_logs over freshly ingested Linux events."""
    return jobs.stage_linux(jobs.linux_events(_inputs.linux_lines(spark, data_dir)))


def staged_syslog_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both staging views in one bag union."""
    return jobs.staged_union(*staged(spark, data_dir))


def anomaly_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk mart, stored as mart_anomaly_candidates and returned from it."""
    return jobs.anomaly_candidates(*staged(spark, data_dir))


ANOMALY_CANDIDATES_SQL = q.CANDIDATES


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk mart in its total order with positions 1..n."""
    return with_position(mart(spark, data_dir), candidate_order())


RANK_CANDIDATES_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY suspicious_events DESC, source_ip COLLATE "C",
                                  log_source COLLATE "C", attack_type COLLATE "C") AS INTEGER) AS position
FROM ({q.CANDIDATES})
"""


def refresh_ssh_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily full reload of raw_ssh_logs; returns the stored table."""
    return jobs.refresh_ssh_logs(spark, _inputs.ssh_lines(spark, data_dir))


# --- reports ---------------------------------------------------------------


def syslog_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, parsed, rejected and suspicious per syslog source."""
    return jobs.syslog_ingest_stats(_inputs.ssh_lines(spark, data_dir), _inputs.linux_lines(spark, data_dir))


SYSLOG_INGEST_STATS_SQL = f"""
WITH r AS (
  SELECT 'SSH' AS log_source, (SELECT count(*) FROM ssh_log) AS lines_read,
         (SELECT count(*) FROM ({q.raw_syslog('ssh_log', q.SSH_RE, 'SSH')})) AS parsed,
         (SELECT count_if(is_suspicious) FROM ({q.raw_syslog('ssh_log', q.SSH_RE, 'SSH')})) AS suspicious
  UNION ALL
  SELECT 'Linux', (SELECT count(*) FROM linux_log),
         (SELECT count(*) FROM ({q.raw_syslog('linux_log', q.LINUX_RE, 'Linux')})),
         (SELECT count_if(is_suspicious) FROM ({q.raw_syslog('linux_log', q.LINUX_RE, 'Linux')})))
SELECT log_source, CAST(lines_read AS BIGINT) AS lines_read, CAST(parsed AS BIGINT) AS parsed,
       CAST(lines_read - parsed AS BIGINT) AS rejected, CAST(suspicious AS BIGINT) AS suspicious
FROM r
"""


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates and events per log source and risk level."""
    return count_risk_levels(mart(spark, data_dir))


RISK_LEVEL_COUNTS_SQL = f"""
SELECT log_source, risk_level, CAST(count(*) AS BIGINT) AS candidates,
       CAST(sum(total_events) AS BIGINT) AS events, CAST(sum(suspicious_events) AS BIGINT) AS suspicious_events
FROM ({q.CANDIDATES}) GROUP BY log_source, risk_level
"""


def critical_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows at the CRITICAL risk level."""
    return mart(spark, data_dir).where(F.col("risk_level") == rules.RISK_LEVELS[-1])


CRITICAL_CANDIDATES_SQL = f"SELECT * FROM ({q.CANDIDATES}) WHERE risk_level = '{rules.RISK_LEVELS[-1]}'"


def attack_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events per log source and attack type."""
    return count_attack_types(jobs.staged_union(*staged(spark, data_dir)))


ATTACK_TYPE_COUNTS_SQL = f"""
SELECT log_source, attack_type, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(is_suspicious) AS BIGINT) AS suspicious_events,
       CAST(count_if(source_ip IS NULL) AS BIGINT) AS events_without_address
FROM ({q.STAGED_BOTH}) GROUP BY log_source, attack_type
"""


def syslog_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """A real timestamp (year 2024) for every parsed syslog event."""
    return _events_with_position(spark, data_dir).select(
        "log_source", "file", "line_no", "timestamp_raw",
        event_time_col("timestamp_raw", EVENT_YEAR).alias("event_time"))


_STAMP_SQL = (f"CASE WHEN regexp_matches(ts1, '^[A-Za-z]{{3}} {q.D}{{1,2}} {q.D}{{2}}:{q.D}{{2}}:{q.D}{{2}}$') "
              f"THEN try_strptime('{EVENT_YEAR} ' || ts1, '%Y %b %d %H:%M:%S') END")

SYSLOG_EVENT_TIME_SQL = f"""
SELECT log_source, file, line_no, timestamp_raw, CAST({_STAMP_SQL} AS TIMESTAMP) AS event_time
FROM (SELECT *, regexp_replace(timestamp_raw, '{q.S}+', ' ', 'g') AS ts1 FROM ({_RAW_BOTH}))
"""


def hourly_suspicious_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and suspicious events per syslog source and event hour."""
    events = _events_with_position(spark, data_dir).withColumn(
        "event_time", event_time_col("timestamp_raw", EVENT_YEAR))
    return hourly_events(events)


HOURLY_SUSPICIOUS_EVENTS_SQL = f"""
SELECT log_source, date_trunc('hour', event_time) AS hour, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(is_suspicious) AS BIGINT) AS suspicious_events
FROM (SELECT *, CAST({_STAMP_SQL} AS TIMESTAMP) AS event_time
      FROM (SELECT *, regexp_replace(timestamp_raw, '{q.S}+', ' ', 'g') AS ts1 FROM ({_RAW_BOTH})))
WHERE event_time IS NOT NULL
GROUP BY log_source, date_trunc('hour', event_time)
"""


# --- further views of the syslog events -------------------------------------


def _events_for_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events_with_position(spark, data_dir).withColumn(
        "event_time", event_time_col("timestamp_raw", EVENT_YEAR))


def host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log source and host: events, suspicious events, distinct source
    addresses and the span of event times (year 2024)."""
    from loglens.operators import host_activity as per_host

    return per_host(_events_for_views(spark, data_dir))


_TIMED_BOTH = f"""SELECT *, CAST({_STAMP_SQL} AS TIMESTAMP) AS event_time
      FROM (SELECT *, regexp_replace(timestamp_raw, '{q.S}+', ' ', 'g') AS ts1 FROM ({_RAW_BOTH}))"""

HOST_ACTIVITY_SQL = f"""
SELECT log_source, hostname, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(is_suspicious) AS BIGINT) AS suspicious_events,
       CAST(count(DISTINCT source_ip) AS BIGINT) AS source_addresses,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM ({_TIMED_BOTH}) GROUP BY log_source, hostname
"""


def attack_source_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source address with suspicious events: how many hosts and log
    sources its suspicious events reached, and all its events."""
    from loglens.operators import attack_source_spread as spread

    return spread(_events_with_position(spark, data_dir))


ATTACK_SOURCE_SPREAD_SQL = f"""
SELECT source_ip, CAST(count_if(is_suspicious) AS BIGINT) AS suspicious_events,
       CAST(count(DISTINCT CASE WHEN is_suspicious THEN hostname END) AS BIGINT) AS hosts,
       CAST(count(DISTINCT CASE WHEN is_suspicious THEN log_source END) AS BIGINT) AS log_sources,
       CAST(count(*) AS BIGINT) AS events
FROM ({_RAW_BOTH}) WHERE source_ip IS NOT NULL
GROUP BY source_ip HAVING count_if(is_suspicious) > 0
"""


def daily_attack_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events per day of event time (year 2024), log source and
    attack type, with suspicious events and distinct source addresses."""
    from loglens.operators import daily_attack_trend as per_day

    union = jobs.staged_union(*staged(spark, data_dir))
    return per_day(union.withColumn("event_time", event_time_col("timestamp_raw", EVENT_YEAR)))


DAILY_ATTACK_TREND_SQL = f"""
SELECT date_trunc('day', event_time) AS day, log_source, attack_type, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(is_suspicious) AS BIGINT) AS suspicious_events,
       CAST(count(DISTINCT source_ip) AS BIGINT) AS source_addresses
FROM (SELECT *, CAST({_STAMP_SQL} AS TIMESTAMP) AS event_time
      FROM (SELECT *, regexp_replace(timestamp_raw, '{q.S}+', ' ', 'g') AS ts1 FROM ({q.STAGED_BOTH})))
WHERE event_time IS NOT NULL
GROUP BY date_trunc('day', event_time), log_source, attack_type
"""


BURST_MINUTES = 10
BURST_THRESHOLD = 5


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source addresses with at least 5 suspicious events in one 10-minute
    window of event time (year 2024), per log source."""
    from loglens.operators import suspicious_bursts

    return suspicious_bursts(_events_for_views(spark, data_dir), BURST_MINUTES, BURST_THRESHOLD)


FAILED_LOGIN_BURSTS_SQL = f"""
SELECT source_ip, log_source,
       make_timestamp(year(event_time), month(event_time), day(event_time), hour(event_time),
                      CAST(floor(minute(event_time) / {BURST_MINUTES}) * {BURST_MINUTES} AS BIGINT), 0) AS window_start,
       CAST(count_if(is_suspicious) AS BIGINT) AS suspicious_events
FROM ({_TIMED_BOTH})
WHERE source_ip IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
HAVING count_if(is_suspicious) >= {BURST_THRESHOLD}
"""


TOP_SOURCES = 20


def top_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 source addresses with the most suspicious events over SSH and
    Linux, with all their events and the attack types of their suspicious
    events."""
    from loglens.operators import top_attack_sources as top

    return top(jobs.staged_union(*staged(spark, data_dir)), TOP_SOURCES)


TOP_ATTACK_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY suspicious_events DESC, source_ip) AS INTEGER) AS position,
       source_ip, suspicious_events, events, attack_types
FROM (SELECT source_ip, CAST(count_if(is_suspicious) AS BIGINT) AS suspicious_events,
             CAST(count(*) AS BIGINT) AS events,
             array_to_string(list_sort(list(DISTINCT attack_type) FILTER (WHERE is_suspicious)), ',') AS attack_types
      FROM ({q.STAGED_BOTH}) WHERE source_ip IS NOT NULL GROUP BY source_ip HAVING count_if(is_suspicious) > 0)
ORDER BY position LIMIT {TOP_SOURCES}
"""


def host_first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and source address with suspicious events there: first
    contact, first suspicious event (year 2024) and the seconds between."""
    from loglens.operators import host_first_contact as first_contact

    return first_contact(_events_for_views(spark, data_dir))


HOST_FIRST_CONTACT_SQL = f"""
SELECT log_source, hostname, source_ip, min(event_time) AS first_contact,
       min(event_time) FILTER (WHERE is_suspicious) AS first_suspicious,
       CAST(date_diff('second', min(event_time), min(event_time) FILTER (WHERE is_suspicious)) AS BIGINT)
           AS seconds_before_attack
FROM ({_TIMED_BOTH}) WHERE source_ip IS NOT NULL
GROUP BY log_source, hostname, source_ip
HAVING min(event_time) FILTER (WHERE is_suspicious) IS NOT NULL
"""
