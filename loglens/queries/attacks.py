"""Queries that follow attacks over time, hosts and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import rules, syslog_event_time
from loglens.operators import campaigns, combine_sources, exposure, hours, logins, sessions
from loglens.plans import risk_history
from loglens.queries import patterns
from loglens.queries.syslog import EVENT_YEAR, _events_with_position, staged
from loglens.session import checkpointed
from loglens.sources import shared_folder
from loglens.sources.keyed import KeyedTable


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events_with_position(spark, data_dir).withColumn("event_time", syslog_event_time("timestamp_raw", EVENT_YEAR))


def attack_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source address's activity until it pauses for more than 30 minutes, where it is suspicious."""
    return sessions.attack_sessions(sessions.activity_slots(_events(spark, data_dir)))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a program logged far more or far less than at that hour on other days."""
    frames = []
    for source in (rules.SSH_SOURCE, rules.LINUX_SOURCE, rules.HDFS_SOURCE):
        program = "component" if source == rules.HDFS_SOURCE else "process"
        frames.append(patterns._timed(spark, data_dir, source, ("file", "line_no")).select(
            "log_source", "file", "line_no", F.col(program).alias("program"), "event_time").dropDuplicates(["file", "line_no"]))
    return hours.unusual_hours(frames[0].unionByName(frames[1]).unionByName(frames[2]))


def rolling_host_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and day, about how many addresses contacted it in the last 7 and 30 days."""
    return exposure.rolling_host_addresses(checkpointed(exposure.daily_addresses(_events(spark, data_dir)), "daily-addresses"))


def attacking_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest networks that each send at least 1 % of the suspicious syslog events."""
    return exposure.attacking_networks(_events_with_position(spark, data_dir))


def login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source_ip`` and ``user_name`` of refused SSH logins."""
    attempts = logins.login_attempts(patterns._timed(spark, data_dir, rules.SSH_SOURCE), ("event_time",))
    return attempts.where("event_time is not null and not accepted").select("source_ip", "user_name")


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source addresses grouped by the user names they try, to find attacks spread over many machines."""
    return campaigns.attack_campaigns(login_failures(spark, data_dir))


def risk_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each row of the risk mart reached which risk level, from a mart brought up to date day by day."""
    events = combine_sources(*staged(spark, data_dir)).withColumn("event_time", syslog_event_time("timestamp_raw", EVENT_YEAR))
    mart = KeyedTable(spark, shared_folder(spark, "risk-history"), schemas.CANDIDATE_KEY)
    risk_history.update_risk_history(risk_history.daily_candidates(events), mart)
    return risk_history.risk_periods(mart.read())
