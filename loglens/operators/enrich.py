"""Row-for-row enrichment of parsed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens import functions as LF
from loglens import schemas


def with_lineage(df: DataFrame, log_source: str, ingested_at: Column | None = None) -> DataFrame:
    """Add ``log_source`` and ``ingested_at``.

    ``current_timestamp()`` is fixed once per query, so every row of a run
    carries the same load time; pass a literal to pin it.
    """
    at = F.current_timestamp() if ingested_at is None else ingested_at.cast("timestamp")
    return df.withColumns({"ingested_at": at, "log_source": F.lit(log_source)})


def with_log_level(df: DataFrame) -> DataFrame:
    return df.withColumn("log_level", LF.log_level("message"))


def with_suspicious_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("is_suspicious", LF.is_suspicious("message"))


def with_source_ip(df: DataFrame) -> DataFrame:
    return df.withColumn("source_ip", LF.first_ipv4("message"))


def raw_syslog_events(parsed: DataFrame, log_source: str,
                      ingested_at: Column | None = None) -> DataFrame:
    """Parsed syslog rows in the raw table layout: level, suspicion flag,
    source address and lineage added."""
    return (parsed
            .transform(with_log_level)
            .transform(with_suspicious_flag)
            .transform(with_source_ip)
            .transform(lambda d: with_lineage(d, log_source, ingested_at))
            .select(*schemas.RAW_SYSLOG_COLUMNS))


def with_attack_type(df: DataFrame, classify=LF.ssh_attack_type) -> DataFrame:
    return df.withColumn("attack_type", classify("message"))


def with_time_of_day(df: DataFrame) -> DataFrame:
    return df.withColumn("time_of_day", LF.time_of_day("timestamp_raw"))


def staged_events(raw: DataFrame, classify) -> DataFrame:
    """A raw syslog relation with attack_type and time_of_day, as the staging
    views define them."""
    return (raw.transform(lambda d: with_attack_type(d, classify))
               .transform(with_time_of_day)
               .select(*schemas.STAGED_SYSLOG_COLUMNS))


def with_hdfs_entities(df: DataFrame) -> DataFrame:
    """Add block_id (first block named) and source_ip (first address after a
    slash) to parsed HDFS rows."""
    return df.withColumns({"block_id": LF.block_id("message"), "source_ip": LF.slash_ipv4("message")})


def with_risk_level(df: DataFrame, thresholds=None) -> DataFrame:
    kwargs = {} if thresholds is None else {"thresholds": thresholds}
    return df.withColumn("risk_level", LF.risk_level("total_events", **kwargs))
