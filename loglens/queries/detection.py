"""Detection queries: standardized features, k-means tiers, scoring with
saved centres and the reports printed after each detection run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import rules
from loglens.operators import (
    Centres,
    assign_tiers,
    centre_table,
    critical_sources,
    detection_quality,
    fit_centres,
    fit_scaling,
    score_against_truth,
    standardize,
    top_critical_blocks,
    with_correct_flag,
    z_name,
)
from loglens.plans import hdfs as hdfs_jobs
from loglens.plans import syslog as syslog_jobs
from loglens.queries import _inputs, hdfs as hdfs_queries, sql_parts as q, syslog as syslog_queries
from loglens.session import checkpointed

# Centres of a saved source model, by cluster id, in standardized
# (total_events, suspicious_events, suspicion_rate) space.
SAVED_SOURCE_CENTRES = Centres({0: (2.0, 2.0, 0.5), 1: (-0.3, -0.3, -0.5), 2: (-0.2, 0.2, 1.2)})
# Centres of a saved block model, by cluster id, in standardized
# (anomaly_rate, anomaly_events, total_events) space.
SAVED_BLOCK_CENTRES = Centres({0: (3.0, 3.0, 3.0), 1: (-0.2, -0.2, -0.2), 2: (3.5, 0.5, 0.0)})


def _typed_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart, computed once, with its measures as doubles."""
    mart = checkpointed(syslog_queries.mart(spark, data_dir))
    return mart.select(*schemas.CANDIDATE_KEY,
                       *[F.col(c).cast("double").alias(c) for c in rules.SOURCE_FEATURES], "risk_level")


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(hdfs_queries.activity(spark, data_dir))


def _scaled(df: DataFrame, features) -> DataFrame:
    filled = df.na.fill(0, subset=list(features))
    return standardize(filled, features, fit_scaling(filled, features))


# --- standardized features ---------------------------------------------------


def standardize_source_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized total events, suspicious events and suspicion rate of
    every mart row."""
    feats = rules.SOURCE_FEATURES
    return _scaled(_typed_mart(spark, data_dir), feats).select(*schemas.CANDIDATE_KEY, *[z_name(f) for f in feats])


def _z_sql(source: str, key: str, features) -> str:
    zs = ", ".join(
        f"CASE WHEN coalesce(stddev_samp({f}) OVER (), 0) = 0 OR isnan(stddev_samp({f}) OVER ()) THEN 0.0 "
        f"ELSE ({f} - avg({f}) OVER ()) / stddev_samp({f}) OVER () END AS z_{f}" for f in features)
    return f"SELECT {key}, {zs} FROM ({source})"


_MART_D = f"""SELECT source_ip, log_source, attack_type, CAST(total_events AS DOUBLE) AS total_events,
       CAST(suspicious_events AS DOUBLE) AS suspicious_events, suspicion_rate, risk_level FROM ({q.CANDIDATES})"""
STANDARDIZE_SOURCE_FEATURES_SQL = _z_sql(_MART_D, "source_ip, log_source, attack_type", rules.SOURCE_FEATURES)


def standardize_block_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized anomaly rate, anomaly events and total events per block."""
    feats = rules.BLOCK_FEATURES
    return _scaled(_activity(spark, data_dir), feats).select("block_id", *[z_name(f) for f in feats])


STANDARDIZE_BLOCK_FEATURES_SQL = _z_sql(q.BLOCK_ACTIVITY, "block_id", rules.BLOCK_FEATURES)

# --- fitted centres ---------------------------------------------------------------


def _fit_table(spark: SparkSession, rows: DataFrame, features, key) -> DataFrame:
    filled = rows.na.fill(0, subset=list(features))
    scaling = fit_scaling(filled, features)
    if scaling.rows == 0:
        dims = ", ".join(f"c{i + 1} double" for i in range(len(features)))
        return spark.createDataFrame([], f"anomaly_label string, cluster_id int, {dims}, members bigint")
    scaled = standardize(filled, features, scaling)
    centres = fit_centres(scaled, features, key=key, rows=scaling.rows)
    return centre_table(spark, centres, assign_tiers(scaled, features, centres))


def fit_source_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three k-means centres of the source tiers, named by rank."""
    return _fit_table(spark, _typed_mart(spark, data_dir), rules.SOURCE_FEATURES, schemas.CANDIDATE_KEY)


def fit_block_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three k-means centres of the block tiers, named by rank."""
    return _fit_table(spark, _activity(spark, data_dir), rules.BLOCK_FEATURES, ["block_id"])

# --- detection jobs -----------------------------------------------------------------


def detect_source_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mart, fit the source tiers and store ml_anomaly_results."""
    ssh, linux = syslog_queries.staged(spark, data_dir)
    stored_mart = syslog_jobs.anomaly_candidates(ssh, linux)
    return syslog_jobs.detect_source_anomalies(stored_mart, log_reports=True).results


def detect_block_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the block tiers over labelled HDFS events and store ml_hdfs_results."""
    return hdfs_jobs.detect_block_anomalies(None, activity=hdfs_queries.activity(spark, data_dir),
                                            log_reports=True).results


def source_tiers_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw syslog lines to stored raw tables, mart and source tiers."""
    return syslog_jobs.source_tiers_from_lines(
        spark, _inputs.ssh_lines(spark, data_dir), _inputs.linux_lines(spark, data_dir),
        log_reports=True).results


def block_tiers_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw HDFS lines and label rows to the stored table and block tiers."""
    return hdfs_jobs.block_tiers_from_lines(
        spark, _inputs.hdfs_lines(spark, data_dir), _inputs.block_labels(spark, data_dir),
        log_reports=True).results


def label_free_block_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block tiers from activity counts that do not use the labels."""
    from loglens.operators.aggregate import label_free_activity_from_parsed

    activity = label_free_activity_from_parsed(hdfs_queries.parsed_events(spark, data_dir),
                                               _inputs.block_labels(spark, data_dir))
    rows, _ = hdfs_jobs.detect_blocks_without_labels(None, activity=activity)
    return rows


def block_detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix, precision, recall and F1 of the label-free CRITIQUE
    tier against the block truth."""
    return detection_quality(label_free_block_detection(spark, data_dir))

# --- scoring with saved centres ------------------------------------------------------


def score_sources_with_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mart row assigned to the nearest saved source centre."""
    feats = rules.SOURCE_FEATURES
    scored = assign_tiers(_scaled(_typed_mart(spark, data_dir), feats), feats, SAVED_SOURCE_CENTRES)
    return scored.select(*schemas.SOURCE_RESULT_COLUMNS)


def score_blocks_with_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every block assigned to the nearest saved block centre, with the
    agreement of its tier with the truth."""
    feats = rules.BLOCK_FEATURES
    scored = assign_tiers(_scaled(_activity(spark, data_dir), feats), feats, SAVED_BLOCK_CENTRES)
    return with_correct_flag(scored.select(*schemas.BLOCK_RESULT_COLUMNS))


def tier_counts_with_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier sizes of sources and blocks under the saved centres."""
    sources = score_sources_with_centres(spark, data_dir).select(F.lit("source").alias("entity"), "anomaly_label")
    blocks = score_blocks_with_centres(spark, data_dir).select(F.lit("block").alias("entity"), "anomaly_label")
    return sources.unionByName(blocks).groupBy("entity", "anomaly_label").agg(F.count(F.lit(1)).alias("rows"))


def block_accuracy_with_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct blocks, all blocks and accuracy under the saved centres."""
    return score_against_truth(score_blocks_with_centres(spark, data_dir))


def top_critical_blocks_with_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most anomalous CRITIQUE blocks under the saved centres."""
    return top_critical_blocks(score_blocks_with_centres(spark, data_dir))


def critical_sources_with_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten CRITIQUE source rows, by key order, under the saved centres."""
    return critical_sources(score_sources_with_centres(spark, data_dir), schemas.CANDIDATE_KEY)


def _assign_sql(z_source: str, centres: Centres, features) -> str:
    dists = []
    for cid in sorted(centres.points):
        terms = " + ".join(f"(z_{f} - ({x}))*(z_{f} - ({x}))" for f, x in zip(features, centres.points[cid]))
        dists.append(f"({terms})")
    ids = sorted(centres.points)
    pick = "CASE " + " ".join(
        f"WHEN " + " AND ".join(f"{dists[i]} <= {dists[j]}" if j > i else f"{dists[i]} < {dists[j]}"
                                for j in range(len(ids)) if j != i) + f" THEN {ids[i]}"
        for i in range(len(ids))) + " END"
    ranked = centres.ranked()
    label = "CASE cluster_id " + " ".join(f"WHEN {cid} THEN '{n}'" for cid, n in ranked.items()) + " ELSE 'UNKNOWN' END"
    return f"SELECT *, {label} AS anomaly_label FROM (SELECT *, CAST({pick} AS INTEGER) AS cluster_id FROM ({z_source}))"


_MART_Z = f"SELECT m.*, z.* EXCLUDE (source_ip, log_source, attack_type) FROM ({_MART_D}) m JOIN ({STANDARDIZE_SOURCE_FEATURES_SQL}) z USING (source_ip, log_source, attack_type)"
SCORE_SOURCES_WITH_CENTRES_SQL = f"""
SELECT source_ip, log_source, attack_type, total_events, suspicious_events, suspicion_rate, risk_level,
       anomaly_label, cluster_id
FROM ({_assign_sql(_MART_Z, SAVED_SOURCE_CENTRES, rules.SOURCE_FEATURES)})
"""

_BLOCK_Z = f"SELECT a.*, z.* EXCLUDE (block_id) FROM ({q.BLOCK_ACTIVITY}) a JOIN ({STANDARDIZE_BLOCK_FEATURES_SQL}) z USING (block_id)"
SCORE_BLOCKS_WITH_CENTRES_SQL = f"""
SELECT block_id, total_events, anomaly_events, error_events, anomaly_rate, is_truly_anomaly, anomaly_label,
       cluster_id,
       CASE WHEN anomaly_label = 'CRITIQUE' AND is_truly_anomaly = 1 THEN 1
            WHEN anomaly_label = 'NORMAL' AND is_truly_anomaly = 0 THEN 1 ELSE 0 END AS correct
FROM ({_assign_sql(_BLOCK_Z, SAVED_BLOCK_CENTRES, rules.BLOCK_FEATURES)})
"""

TIER_COUNTS_WITH_CENTRES_SQL = f"""
SELECT 'source' AS entity, anomaly_label, CAST(count(*) AS BIGINT) AS rows FROM ({SCORE_SOURCES_WITH_CENTRES_SQL}) GROUP BY anomaly_label
UNION ALL
SELECT 'block', anomaly_label, CAST(count(*) AS BIGINT) FROM ({SCORE_BLOCKS_WITH_CENTRES_SQL}) GROUP BY anomaly_label
"""

BLOCK_ACCURACY_WITH_CENTRES_SQL = f"""
SELECT CAST(coalesce(sum(correct), 0) AS BIGINT) AS correct_blocks, CAST(count(*) AS BIGINT) AS total_blocks,
       CASE WHEN count(*) > 0 THEN round_even(CAST(sum(correct) AS DOUBLE) * 100.0 / count(*), 2) END AS accuracy_pct
FROM ({SCORE_BLOCKS_WITH_CENTRES_SQL})
"""

TOP_CRITICAL_BLOCKS_WITH_CENTRES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY anomaly_rate DESC, anomaly_events DESC, block_id COLLATE "C") AS INTEGER)
           AS position, block_id, total_events, anomaly_events, anomaly_rate
FROM ({SCORE_BLOCKS_WITH_CENTRES_SQL}) WHERE anomaly_label = 'CRITIQUE'
ORDER BY position LIMIT 10
"""

CRITICAL_SOURCES_WITH_CENTRES_SQL = f"""
SELECT * FROM ({SCORE_SOURCES_WITH_CENTRES_SQL}) WHERE anomaly_label = 'CRITIQUE'
ORDER BY source_ip COLLATE "C", log_source COLLATE "C", attack_type COLLATE "C" LIMIT 10
"""


def source_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows whose tier changed from one stored detection run to the next."""
    from loglens.operators.history import tier_changes

    return tier_changes(_inputs.source_tier_runs(spark, data_dir))


SOURCE_TIER_CHANGES_SQL = """
WITH latest AS (
  SELECT * FROM source_tier_runs
  QUALIFY row_number() OVER (PARTITION BY run_date, source_ip, log_source, attack_type ORDER BY row_no DESC) = 1),
dates AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run_date
          FROM (SELECT DISTINCT run_date FROM source_tier_runs))
SELECT n.run_date, d.previous_run_date, n.source_ip, n.log_source, n.attack_type, p.anomaly_label AS previous_label,
       n.anomaly_label, n.total_events, n.suspicious_events, n.suspicion_rate, n.risk_level
FROM latest n JOIN dates d USING (run_date)
JOIN latest p ON p.run_date = d.previous_run_date AND p.source_ip = n.source_ip AND p.log_source = n.log_source
              AND p.attack_type = n.attack_type
WHERE p.anomaly_label IS DISTINCT FROM n.anomaly_label
"""
