"""Unions and per-entity aggregates: the risk mart and block activity.

All aggregates are hash aggregates of combinable functions (count, sum,
max), so Spark reduces each key inside every map task before the shuffle;
a hot address or block that holds a large share of the rows costs one row
per task in the exchange, not one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import percent_half_up
from loglens.operators.enrich import with_risk_level


def combine_sources(*frames: DataFrame) -> DataFrame:
    """Bag union by column name: repeated rows and rows equal across the
    inputs all stay."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _keyed(key: str):
    return F.count(F.col(key)).alias("_keyed")


def _only_keyed(counts: DataFrame) -> DataFrame:
    """Drop the groups of rows whose key was NULL.

    Rows without the key all fall into groups with a NULL key, whose count
    of keyed rows is 0.  Dropping them after the aggregate, rather than
    filtering rows before it, keeps the optimizer from pushing the filter
    down to the scan, where the key (a regular-expression extraction) would
    be computed a second time for every line.
    """
    return counts.where(F.col("_keyed") > 0).drop("_keyed")


def candidate_counts(staged: DataFrame) -> DataFrame:
    """Total and suspicious events per (source_ip, log_source, attack_type),
    with the keyed-row count that marks groups without an address."""
    return (staged.groupBy(*schemas.CANDIDATE_KEY)
                  .agg(F.count(F.lit(1)).alias("total_events"),
                       F.count_if(F.col("is_suspicious")).alias("suspicious_events"),
                       _keyed("source_ip")))


def finish_candidates(counts: DataFrame, thresholds=None) -> DataFrame:
    """Suspicion rate and risk level from the counts; groups without an
    address are dropped."""
    return (_only_keyed(counts)
            .withColumn("suspicion_rate", percent_half_up("suspicious_events", "total_events"))
            .transform(lambda d: with_risk_level(d, thresholds))
            .select(*schemas.CANDIDATE_COLUMNS))


def candidate_activity(staged: DataFrame, thresholds=None) -> DataFrame:
    """Per (source_ip, log_source, attack_type): total and suspicious events,
    the suspicion rate (percent, two places, halves up) and the risk level.

    Rows without an address are left out; each repeated row counts.
    """
    return finish_candidates(candidate_counts(staged), thresholds)


def candidate_order() -> list:
    """Most suspicious first; ties broken by the key so the order is total."""
    return [F.col("suspicious_events").desc(), *[F.col(c).asc() for c in schemas.CANDIDATE_KEY]]


def block_counts(labelled: DataFrame) -> DataFrame:
    """Events, anomalous events and ERROR events per block, with the
    keyed-row count that marks the group of events without a block."""
    return (labelled.groupBy("block_id")
                    .agg(F.count(F.lit(1)).alias("total_events"),
                         F.count_if(F.col("is_anomaly")).alias("anomaly_events"),
                         F.count_if(F.col("log_level") == "ERROR").alias("error_events"),
                         _keyed("block_id")))


def finish_blocks(counts: DataFrame) -> DataFrame:
    """Truth flag and anomaly rate from the counts; the group of events
    without a block is dropped."""
    return (_only_keyed(counts)
            .withColumn("is_truly_anomaly", (F.col("anomaly_events") > 0).cast("int"))
            .withColumn("anomaly_rate", percent_half_up("anomaly_events", "total_events"))
            .select(*schemas.BLOCK_ACTIVITY_COLUMNS))


def block_activity(labelled: DataFrame) -> DataFrame:
    """Per block: events, anomalous events, ERROR events, the truth flag and
    the anomaly rate (percent, two places, halves up).

    Events without a block are left out; each repeated row counts.
    """
    return finish_blocks(block_counts(labelled))


def label_free_block_activity(labelled: DataFrame) -> DataFrame:
    """Per block: ERROR, WARN and all events, distinct components and
    distinct addresses; the truth flag is carried along but is no feature."""
    counts = (labelled.groupBy("block_id")
              .agg(F.count_if(F.col("log_level") == "ERROR").alias("error_events"),
                   F.count_if(F.col("log_level") == "WARN").alias("warn_events"),
                   F.count(F.lit(1)).alias("total_events"),
                   F.count_distinct("component").alias("components"),
                   F.count_distinct("source_ip").alias("addresses"),
                   F.max(F.col("is_anomaly").cast("int")).alias("is_truly_anomaly"),
                   _keyed("block_id")))
    return _only_keyed(counts)


def unlabelled_block_counts(parsed: DataFrame) -> DataFrame:
    """Events and ERROR events per block of parsed HDFS rows that carry no
    label yet, with the keyed-row count."""
    return (parsed.groupBy("block_id")
                  .agg(F.count(F.lit(1)).alias("total_events"),
                       F.count_if(F.col("log_level") == "ERROR").alias("error_events"),
                       _keyed("block_id")))


def label_block_counts(counts: DataFrame, labels: DataFrame, unique: bool = False) -> DataFrame:
    """Attach each block's label to its counts: a block's label is the same
    for all its events, so anomaly_events is all of its events when the
    label is exactly Anomaly and 0 otherwise.

    Joining the per-block counts instead of the events keeps the label
    lookup's shuffle to one row per block, however many events a block has
    and however large the label file is.
    """
    from loglens.operators.labels import attach_labels

    labelled = attach_labels(counts, labels, unique=unique)
    return labelled.withColumn(
        "anomaly_events", F.when(F.col("is_anomaly"), F.col("total_events")).otherwise(F.lit(0)).cast("long"))


def block_activity_from_parsed(parsed: DataFrame, labels: DataFrame, unique_labels: bool = False) -> DataFrame:
    """Per-block activity of parsed, not yet labelled HDFS rows: counted per
    block first, then labelled per block."""
    return finish_blocks(label_block_counts(unlabelled_block_counts(parsed), labels, unique_labels))


def label_free_activity_from_parsed(parsed: DataFrame, labels: DataFrame) -> DataFrame:
    """Label-free block features of parsed HDFS rows, with the truth flag
    attached per block after counting."""
    counts = (parsed.groupBy("block_id")
              .agg(F.count_if(F.col("log_level") == "ERROR").alias("error_events"),
                   F.count_if(F.col("log_level") == "WARN").alias("warn_events"),
                   F.count(F.lit(1)).alias("total_events"),
                   F.count_distinct("component").alias("components"),
                   F.count_distinct("source_ip").alias("addresses"),
                   _keyed("block_id")))
    from loglens.operators.labels import attach_labels

    labelled = attach_labels(_only_keyed(counts), labels)
    return labelled.withColumn("is_truly_anomaly", F.col("is_anomaly").cast("int")).select(
        "block_id", "error_events", "warn_events", "total_events", "components", "addresses", "is_truly_anomaly")


def component_counts(parsed: DataFrame, labels: DataFrame) -> DataFrame:
    """Per HDFS component: events, WARN and ERROR events, distinct blocks and
    events of truly anomalous blocks.  Rows are first counted per
    (component, block), then labelled per block, then summed per component."""
    from loglens.operators.labels import attach_labels

    pairs = parsed.groupBy("component", "block_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("log_level") == "WARN").alias("warn_events"),
        F.count_if(F.col("log_level") == "ERROR").alias("error_events"))
    labelled = attach_labels(pairs, labels)
    return labelled.groupBy("component").agg(
        F.sum("events").cast("long").alias("events"),
        F.sum("warn_events").cast("long").alias("warn_events"),
        F.sum("error_events").cast("long").alias("error_events"),
        F.count(F.col("block_id")).alias("blocks"),
        F.sum(F.when(F.col("is_anomaly"), F.col("events")).otherwise(F.lit(0))).cast("long")
         .alias("anomalous_block_events"))


def block_time_span(parsed_with_time: DataFrame, labels: DataFrame) -> DataFrame:
    """Per block of parsed HDFS rows: first and last event time, events and
    distinct components, with the truth flag attached per block after
    counting.  Rows without a block are left out."""
    from loglens.operators.labels import attach_labels

    counts = (parsed_with_time.groupBy("block_id")
              .agg(F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
                   F.count(F.lit(1)).alias("events"), F.count_distinct("component").alias("components"),
                   _keyed("block_id")))
    labelled = attach_labels(_only_keyed(counts), labels)
    return labelled.withColumn("is_truly_anomaly", F.col("is_anomaly").cast("int")).select(
        "block_id", "first_event", "last_event", "events", "components", "is_truly_anomaly")
