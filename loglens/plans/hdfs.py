"""HDFS jobs: parse and label HDFS lines, aggregate per block, group blocks
into severity tiers and score the tiers against the block labels."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import block_id, is_exact_label, rules
from loglens.functions.text import strip_outer_whitespace
from loglens.operators import (
    attach_labels,
    block_activity,
    dedupe_labels,
    detect_tiers,
    label_distribution,
    label_free_block_activity,
    label_stats,
    parse_hdfs,
    score_against_truth,
    top_critical_blocks,
    with_correct_flag,
    with_hdfs_entities,
    with_lineage,
)
from loglens.operators.parse import HDFS_FORMAT
from loglens.session import checkpointed, remove_saved, save_for_reuse
from loglens.sources import load_batches, replace_table

log = logging.getLogger(__name__)

RAW_HDFS_TABLE = "raw_hdfs_logs"
BLOCK_RESULTS_TABLE = "ml_hdfs_results"


def hdfs_events(lines: DataFrame, labels: DataFrame, ingested_at: Column | None = None,
                unique_labels: bool = False) -> DataFrame:
    """Labelled raw HDFS events from tables of lines and label rows (lazy).

    Parsing is a narrow stage over the line splits; the only shuffle is the
    label lookup, a many-to-one left join that keeps every event.
    """
    parsed = with_hdfs_entities(parse_hdfs(lines, keep=()))
    labelled = attach_labels(parsed, labels, unique=unique_labels)
    return with_lineage(labelled, rules.HDFS_SOURCE, ingested_at).select(*schemas.RAW_HDFS_COLUMNS)


@dataclass
class HdfsLoad:
    events: DataFrame
    label_report: DataFrame
    load_report: dict
    written: bool


def ingest_hdfs(spark: SparkSession, lines: DataFrame, labels: DataFrame, table: str = RAW_HDFS_TABLE,
                ingested_at: Column | None = None, rows_per_file: int = rules.LOAD_BATCH_ROWS,
                first: bool = True) -> HdfsLoad:
    """Parse, label and store the raw HDFS table.

    The first load replaces the table and later ones append, in files of at
    most ``rows_per_file`` rows.  When no line matches, the previous table
    is left in place.  Lines read, rows loaded, rejected and anomalous rows
    are observed during the write.
    """
    read_obs, loaded_obs = Observation("hdfs_read"), Observation("hdfs_loaded")
    observed = lines.observe(read_obs, F.count(F.lit(1)).alias("lines_read"))
    events = hdfs_events(observed, labels, ingested_at).observe(
        loaded_obs, F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.col("is_anomaly")).alias("anomalous_rows"))
    deduped = dedupe_labels(labels)
    label_report = label_stats(labels, deduped)
    log.info("block labels: %(label_rows)d rows read, %(labelled_blocks)d blocks, %(anomaly_blocks)d of them Anomaly",
             label_report.first().asDict())
    if parse_hdfs(lines, keep=()).isEmpty():
        log.warning("no HDFS line matched the format; %s left as it was", table)
        n = lines.count()
        report = {"lines_read": n, "rows_loaded": 0, "rejected": n, "anomalous_rows": 0}
        stored = spark.table(table) if spark.catalog.tableExists(table) else events.limit(0)
        return HdfsLoad(stored, label_report, report, False)
    stored = load_batches(events, table, first=first, rows_per_file=rows_per_file)
    read, loaded = read_obs.get, loaded_obs.get
    report = {"lines_read": int(read.get("lines_read", 0)), "rows_loaded": int(loaded.get("rows_loaded", 0)),
              "anomalous_rows": int(loaded.get("anomalous_rows", 0))}
    report["rejected"] = report["lines_read"] - report["rows_loaded"]
    log.info("HDFS: %(lines_read)d lines read, %(rows_loaded)d loaded, %(rejected)d rejected, "
             "%(anomalous_rows)d anomalous", report)
    return HdfsLoad(stored, label_report, report, True)


def hdfs_ingest_stats(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Lines read, rows loaded, rejected and anomalous rows as one query.

    One scan counts the lines of every block, and labels are looked up for these
    counts instead of for every event.
    """
    text = strip_outer_whitespace("line")
    fits = HDFS_FORMAT.matches(text)
    # Lines that do not fit have no message, and so no block.
    message = F.when(fits, HDFS_FORMAT.columns(text)[-1])
    counts = lines.groupBy(block_id(message).alias("block_id")).agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if(fits).alias("rows_loaded"))
    anomalous = checkpointed(dedupe_labels(labels), "labels").where(is_exact_label("label")).select("block_id", F.lit(True).alias("_anomalous"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    summed = counts.join(anomalous, "block_id", "left").agg(
        total("lines_read").alias("lines_read"), total("rows_loaded").alias("rows_loaded"),
        total(F.when(F.col("_anomalous"), F.col("rows_loaded"))).alias("anomalous_rows"))
    return summed.select("lines_read", "rows_loaded",
                         (F.col("lines_read") - F.col("rows_loaded")).alias("rejected"), "anomalous_rows")


@dataclass
class BlockDetection:
    results: DataFrame
    tier_sizes: DataFrame
    accuracy: DataFrame
    top_blocks: DataFrame
    centres: object


def detect_block_anomalies(events: DataFrame | None, table: str | None = BLOCK_RESULTS_TABLE,
                           writer=None, activity: DataFrame | None = None, log_reports: bool = False,
                           **fit_options) -> BlockDetection:
    """Aggregate labelled events per block and group blocks into three tiers
    by k-means on anomaly rate, anomaly events and total events.

    The anomaly rate comes from the block labels themselves (it is 0 or 100),
    so the accuracy against those labels does not measure detection; the
    label-free variant is ``detect_blocks_without_labels``.
    """
    features = rules.BLOCK_FEATURES
    activity, saved = save_for_reuse(activity if activity is not None else block_activity(events), "block-activity")
    tiering = detect_tiers(activity, features, key=["block_id"], **fit_options)
    results = tiering.rows.select(*schemas.BLOCK_RESULT_COLUMNS)
    if writer is not None:
        writer(results)
    elif table:
        results = replace_table(results, table)
        # The stored results no longer read the saved activity.
        remove_saved(results.sparkSession, saved)
    scored = with_correct_flag(results)
    detection = BlockDetection(results, label_distribution(results), score_against_truth(scored),
                               top_critical_blocks(results), tiering.centres)
    if log_reports:
        # At most one row per tier, and one accuracy row.
        log.info("block tiers: %s", {r.anomaly_label: r.rows for r in detection.tier_sizes.collect()})
        log.info("block accuracy: %s", detection.accuracy.first().asDict())
        for row in detection.top_blocks.collect():
            log.info("critical block: %s", row.asDict())
    return detection


def block_tiers_from_lines(spark: SparkSession, lines: DataFrame, labels: DataFrame,
                           **fit_options) -> BlockDetection:
    """Lines and label rows to the stored labelled table, block tiers, score
    and top blocks in one run."""
    load = ingest_hdfs(spark, lines, labels)
    return detect_block_anomalies(load.events, **fit_options)


def detect_blocks_without_labels(events: DataFrame | None, activity: DataFrame | None = None, **fit_options):
    """Tiers from ERROR, WARN and total events, distinct components and
    distinct addresses per block; the truth flag is kept only to score.
    Takes labelled events, or their per-block features as ``activity``."""
    features = rules.LABEL_FREE_BLOCK_FEATURES
    activity = checkpointed(activity if activity is not None else label_free_block_activity(events))
    tiering = detect_tiers(activity, features, key=["block_id"], **fit_options)
    cols = ["block_id", *features, "is_truly_anomaly", "anomaly_label", "cluster_id"]
    return tiering.rows.select(*cols), tiering
