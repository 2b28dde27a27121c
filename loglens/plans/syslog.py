"""Syslog jobs: ingest SSH and Linux lines, stage them, build the risk mart
and group the mart into severity tiers."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import linux_attack_type, rules, ssh_attack_type
from loglens.functions.text import strip_outer_whitespace
from loglens.operators import (
    candidate_activity,
    candidate_order,
    combine_sources,
    critical_sources,
    detect_tiers,
    label_distribution,
    parse_linux,
    parse_ssh,
    raw_syslog_events,
    staged_events,
    table_counts,
)
from loglens.sources import materialize, publish_view, replace_table, truncate_and_load

log = logging.getLogger(__name__)

RAW_SSH_TABLE = "raw_ssh_logs"
RAW_LINUX_TABLE = "raw_linux_logs"
SSH_VIEW = "stg_ssh_logs"
LINUX_VIEW = "stg_linux_logs"
MART_TABLE = "mart_anomaly_candidates"
SOURCE_RESULTS_TABLE = "ml_anomaly_results"


def ssh_events(lines: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Raw SSH events from a table of lines (lazy, nothing stored)."""
    return raw_syslog_events(parse_ssh(lines, keep=()), rules.SSH_SOURCE, ingested_at)


def linux_events(lines: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Raw Linux syslog events from a table of lines (lazy, nothing stored)."""
    return raw_syslog_events(parse_linux(lines, keep=()), rules.LINUX_SOURCE, ingested_at)


@dataclass
class SyslogLoad:
    ssh: DataFrame
    linux: DataFrame
    stats: DataFrame
    counts: DataFrame


def _load_observed(lines: DataFrame, build, table: str, ingested_at) -> dict:
    """Write one raw table while counting lines read, parsed and suspicious
    in the same pass over the input."""
    name = table
    read_obs, parsed_obs = Observation(f"{name}_read"), Observation(f"{name}_parsed")
    observed_lines = lines.observe(read_obs, F.count(F.lit(1)).alias("lines_read"))
    events = build(observed_lines, ingested_at).observe(
        parsed_obs, F.count(F.lit(1)).alias("parsed"),
        F.count_if(F.col("is_suspicious")).alias("suspicious"))
    replace_table(events, table)
    read, parsed = read_obs.get, parsed_obs.get
    stats = {"lines_read": int(read.get("lines_read", 0)), "parsed": int(parsed.get("parsed", 0)),
             "suspicious": int(parsed.get("suspicious", 0))}
    stats["rejected"] = stats["lines_read"] - stats["parsed"]
    return stats


def ingest_syslog(spark: SparkSession, ssh_lines: DataFrame, linux_lines: DataFrame,
                  ssh_table: str = RAW_SSH_TABLE, linux_table: str = RAW_LINUX_TABLE,
                  ingested_at: Column | None = None) -> SyslogLoad:
    """Parse, classify and store both raw syslog tables, replacing them.

    Load counts are observed during the writes, so each input is read once.
    A source without one matching line still gets a table, empty and typed.
    """
    if ingested_at is None:
        ingested_at = F.lit(spark.range(1).select(F.current_timestamp()).first()[0])
    ssh_stats = _load_observed(ssh_lines, ssh_events, ssh_table, ingested_at)
    linux_stats = _load_observed(linux_lines, linux_events, linux_table, ingested_at)
    stats = spark.createDataFrame(
        [(rules.SSH_SOURCE, ssh_stats["lines_read"], ssh_stats["parsed"], ssh_stats["rejected"], ssh_stats["suspicious"]),
         (rules.LINUX_SOURCE, linux_stats["lines_read"], linux_stats["parsed"], linux_stats["rejected"],
          linux_stats["suspicious"])],
        "log_source string, lines_read bigint, parsed bigint, rejected bigint, suspicious bigint")
    for source, s in ((rules.SSH_SOURCE, ssh_stats), (rules.LINUX_SOURCE, linux_stats)):
        log.info("%s: %d lines read, %d parsed, %d rejected, %d suspicious", source,
                 s["lines_read"], s["parsed"], s["rejected"], s["suspicious"])
    counts = table_counts(spark, [ssh_table, linux_table])
    for row in counts.collect():
        log.info("%s: %d rows stored", row["table_name"], row["row_count"])
    return SyslogLoad(spark.table(ssh_table), spark.table(linux_table), stats, counts)


def syslog_ingest_stats(ssh_lines: DataFrame, linux_lines: DataFrame) -> DataFrame:
    """Lines read, parsed, rejected and suspicious per syslog source, as a
    query over the line tables (both sources always present)."""
    from loglens.functions import is_suspicious
    from loglens.operators.parse import FORMATS

    def one(lines, source):
        fmt = FORMATS[source]
        text = strip_outer_whitespace("line")
        ok = fmt.matches(text)
        message = fmt.columns(text)[-1]
        agg = lines.agg(F.count(F.lit(1)).alias("lines_read"), F.count_if(ok).alias("parsed"),
                        F.count_if(ok & is_suspicious(message)).alias("suspicious"))
        return agg.select(F.lit(source).alias("log_source"), "lines_read", "parsed",
                          (F.col("lines_read") - F.col("parsed")).alias("rejected"), "suspicious")

    return one(ssh_lines, rules.SSH_SOURCE).unionByName(one(linux_lines, rules.LINUX_SOURCE))


def stage_ssh(raw: DataFrame, view: str | None = SSH_VIEW) -> DataFrame:
    """SSH staging view: raw SSH events plus attack_type and time_of_day."""
    staged = staged_events(raw, ssh_attack_type)
    return publish_view(staged, view) if view else staged


def stage_linux(raw: DataFrame, view: str | None = LINUX_VIEW) -> DataFrame:
    """Linux staging view: raw Linux events plus attack_type and time_of_day."""
    staged = staged_events(raw, linux_attack_type)
    return publish_view(staged, view) if view else staged


def staged_union(ssh_staged: DataFrame, linux_staged: DataFrame) -> DataFrame:
    """Both staging views in one bag union, as the mart reads them."""
    return combine_sources(ssh_staged, linux_staged)


def build_candidates(ssh_staged: DataFrame, linux_staged: DataFrame, thresholds=None) -> DataFrame:
    """The risk mart as a lazy plan."""
    return candidate_activity(staged_union(ssh_staged, linux_staged), thresholds)


def anomaly_candidates(ssh_staged: DataFrame, linux_staged: DataFrame, table: str | None = MART_TABLE,
                       thresholds=None) -> DataFrame:
    """Build the risk mart and store it, rebuilt in full, most suspicious
    first; returns the stored table."""
    mart = build_candidates(ssh_staged, linux_staged, thresholds)
    return materialize(mart, table, candidate_order()) if table else mart


@dataclass
class SourceDetection:
    results: DataFrame
    tier_sizes: DataFrame
    critical_sample: DataFrame
    centres: object


def detect_source_anomalies(mart: DataFrame, table: str | None = SOURCE_RESULTS_TABLE,
                            writer=None, log_reports: bool = False, **fit_options) -> SourceDetection:
    """Group mart rows into three tiers by k-means on their standardized
    total events, suspicious events and suspicion rate.

    Results replace ``table`` (or go to ``writer``, such as a JDBC writer);
    the tier sizes and ten CRITIQUE rows are returned as reports, and
    logged when ``log_reports`` is set.
    """
    features = rules.SOURCE_FEATURES
    typed = mart.select(*schemas.CANDIDATE_KEY,
                        *[F.col(c).cast("double").alias(c) for c in features], "risk_level")
    tiering = detect_tiers(typed, features, key=schemas.CANDIDATE_KEY, **fit_options)
    results = tiering.rows.select(*schemas.SOURCE_RESULT_COLUMNS)
    if writer is not None:
        writer(results)
    elif table:
        results = replace_table(results, table)
    sizes = label_distribution(results)
    sample = critical_sources(results, schemas.CANDIDATE_KEY)
    if log_reports:
        # At most one row per tier.
        log.info("source tiers: %s", {r.anomaly_label: r.rows for r in sizes.collect()})
        for row in sample.collect():
            log.info("critical source: %s", row.asDict())
    return SourceDetection(results, sizes, sample, tiering.centres)


def refresh_ssh_logs(spark: SparkSession, ssh_lines: DataFrame, table: str = RAW_SSH_TABLE,
                     ingested_at: Column | None = None) -> DataFrame:
    """Daily full reload of the raw SSH table in one overwrite.

    The table is created when missing and keeps its definition otherwise.
    Every run replaces all rows, so a rerun after a stop leaves the same
    rows (apart from ingested_at).  Returns the stored table.
    """
    stored = truncate_and_load(ssh_events(ssh_lines, ingested_at), table)
    log.info("%s: %d rows stored", table, stored.count())
    return stored


def source_tiers_from_lines(spark: SparkSession, ssh_lines: DataFrame, linux_lines: DataFrame,
                            **fit_options) -> SourceDetection:
    """Lines to raw tables, staging views, the stored mart and the tiers."""
    load = ingest_syslog(spark, ssh_lines, linux_lines)
    mart = anomaly_candidates(stage_ssh(load.ssh), stage_linux(load.linux))
    return detect_source_anomalies(mart, **fit_options)
