"""HDFS queries: parsing, block labels, per-block activity and load reports,
over the ``hdfs_log`` and ``block_labels`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import rules
from loglens.functions import block_id as block_id_col, hdfs_event_time as event_time_col, slash_ipv4
from loglens.operators import (
    attach_labels,
    dedupe_labels,
    label_stats as summarize_labels,
    label_value_counts as count_label_values,
    parse_hdfs as parse_hdfs_lines,
    table_counts as count_tables,
    with_hdfs_entities,
)
from loglens.plans import hdfs as jobs
from loglens.plans import syslog as syslog_jobs
from loglens.queries import _inputs, sql_parts as q


def labelled_events(spark: SparkSession, data_dir: str, keep=("file", "line_no")) -> DataFrame:
    """Parsed HDFS rows with block, address and the block's label (lazy)."""
    parsed = with_hdfs_entities(parse_hdfs_lines(_inputs.hdfs_lines(spark, data_dir), keep))
    return attach_labels(parsed, _inputs.block_labels(spark, data_dir))


def parsed_events(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Parsed HDFS rows with block and address, not yet labelled (lazy)."""
    return with_hdfs_entities(parse_hdfs_lines(_inputs.hdfs_lines(spark, data_dir), keep))


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-block activity as a lazy plan over the input tables: events are
    counted per block first and the labels are attached per block."""
    from loglens.operators.aggregate import block_activity_from_parsed

    return block_activity_from_parsed(parsed_events(spark, data_dir), _inputs.block_labels(spark, data_dir))


def read_block_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label file's rows, header spelling chosen, nothing merged."""
    return _inputs.block_labels(spark, data_dir)


READ_BLOCK_LABELS_SQL = "SELECT row_no, block_id, label FROM block_labels"


def parse_hdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """HDFS lines split into date, time, thread, level, component, message."""
    return parse_hdfs_lines(_inputs.hdfs_lines(spark, data_dir))


PARSE_HDFS_SQL = q.PARSED_HDFS


def hdfs_block_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """First block named in every parsed HDFS message."""
    return parse_hdfs(spark, data_dir).select("file", "line_no", "message", block_id_col("message").alias("block_id"))


HDFS_BLOCK_ID_SQL = f"SELECT file, line_no, message, block_id FROM ({q.HDFS_WITH_ENTITIES})"


def hdfs_source_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """First slash-prefixed address in every parsed HDFS message."""
    return parse_hdfs(spark, data_dir).select("file", "line_no", "message", slash_ipv4("message").alias("source_ip"))


HDFS_SOURCE_IP_SQL = f"SELECT file, line_no, message, source_ip FROM ({q.HDFS_WITH_ENTITIES})"


def dedupe_block_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per block: the last row of the label file wins."""
    return dedupe_labels(_inputs.block_labels(spark, data_dir))


DEDUPE_BLOCK_LABELS_SQL = "SELECT block_id, arg_max_null(label, row_no) AS label FROM block_labels GROUP BY block_id"


def attach_block_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed HDFS event with its block's label and anomaly flag."""
    return labelled_events(spark, data_dir).select("file", "line_no", "block_id", "true_label", "is_anomaly")


ATTACH_BLOCK_LABELS_SQL = f"SELECT file, line_no, block_id, true_label, is_anomaly FROM ({q.LABELLED_HDFS})"


def anomalous_hdfs_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled HDFS events of truly anomalous blocks."""
    from loglens.operators import keep_anomalous

    cols = [c for c in schemas.RAW_HDFS_COLUMNS if c != "ingested_at"]
    events = keep_anomalous(parsed_events(spark, data_dir), _inputs.block_labels(spark, data_dir))
    return events.withColumn("log_source", F.lit(rules.HDFS_SOURCE)).select(*cols)


ANOMALOUS_HDFS_EVENTS_SQL = f"""
SELECT date_raw, time_raw, thread, log_level, component, message, block_id, source_ip, true_label,
       is_anomaly, log_source
FROM ({q.LABELLED_HDFS}) WHERE is_anomaly
"""


def block_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-block events, anomalous events, errors, truth flag and rate."""
    return activity(spark, data_dir)


BLOCK_ACTIVITY_SQL = q.BLOCK_ACTIVITY


def ingest_hdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw_hdfs_logs in batches; returns the stored table."""
    return jobs.ingest_hdfs(spark, _inputs.hdfs_lines(spark, data_dir), _inputs.block_labels(spark, data_dir)).events


def hdfs_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, rows loaded, rejected and anomalous rows of the HDFS load."""
    return jobs.hdfs_ingest_stats(_inputs.hdfs_lines(spark, data_dir), _inputs.block_labels(spark, data_dir))


HDFS_INGEST_STATS_SQL = f"""
SELECT CAST(r AS BIGINT) AS lines_read, CAST(l AS BIGINT) AS rows_loaded, CAST(r - l AS BIGINT) AS rejected,
       CAST(a AS BIGINT) AS anomalous_rows
FROM (SELECT (SELECT count(*) FROM hdfs_log) AS r,
             (SELECT count(*) FROM ({q.PARSED_HDFS})) AS l,
             (SELECT count_if(is_anomaly) FROM ({q.LABELLED_HDFS})) AS a)
"""


def label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows, distinct blocks listed and blocks finally labelled Anomaly."""
    labels = _inputs.block_labels(spark, data_dir)
    return summarize_labels(labels, dedupe_labels(labels))


LABEL_STATS_SQL = f"""
SELECT CAST((SELECT count(*) FROM block_labels) AS BIGINT) AS label_rows,
       CAST(count(*) AS BIGINT) AS labelled_blocks,
       CAST(count_if(label = 'Anomaly') AS BIGINT) AS anomaly_blocks
FROM ({DEDUPE_BLOCK_LABELS_SQL})
"""


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each label spelling occurs, in the file and as winner."""
    labels = _inputs.block_labels(spark, data_dir)
    return count_label_values(labels, dedupe_labels(labels))


LABEL_VALUE_COUNTS_SQL = f"""
SELECT f.label, CAST(f.n AS BIGINT) AS label_rows, CAST(coalesce(w.n, 0) AS BIGINT) AS final_blocks,
       coalesce(f.label = 'Anomaly', false) AS counts_as_anomaly
FROM (SELECT label, count(*) AS n FROM block_labels GROUP BY label) f
LEFT JOIN (SELECT label, count(*) AS n FROM ({DEDUPE_BLOCK_LABELS_SQL}) GROUP BY label) w
  ON f.label IS NOT DISTINCT FROM w.label
"""


def hdfs_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """A real timestamp for every parsed HDFS event."""
    return parse_hdfs(spark, data_dir).select(
        "file", "line_no", "date_raw", "time_raw", event_time_col("date_raw", "time_raw").alias("event_time"))


HDFS_EVENT_TIME_SQL = f"""
SELECT file, line_no, date_raw, time_raw,
       CASE WHEN regexp_matches(date_raw || time_raw, '^[0-9]{{12}}$')
            THEN try_strptime('20' || date_raw || ' ' || time_raw, '%Y%m%d %H%M%S') END AS event_time
FROM ({q.PARSED_HDFS})
"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both syslog tables and the HDFS table, then count each stored
    table."""
    syslog_jobs.ingest_syslog(spark, _inputs.ssh_lines(spark, data_dir), _inputs.linux_lines(spark, data_dir))
    jobs.ingest_hdfs(spark, _inputs.hdfs_lines(spark, data_dir), _inputs.block_labels(spark, data_dir))
    return count_tables(spark, [syslog_jobs.RAW_SSH_TABLE, syslog_jobs.RAW_LINUX_TABLE, jobs.RAW_HDFS_TABLE])


TABLE_COUNTS_SQL = f"""
SELECT 'raw_ssh_logs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({q.parsed_syslog('ssh_log', q.SSH_RE)})
UNION ALL
SELECT 'raw_linux_logs', CAST(count(*) AS BIGINT) FROM ({q.parsed_syslog('linux_log', q.LINUX_RE)})
UNION ALL
SELECT 'raw_hdfs_logs', CAST(count(*) AS BIGINT) FROM ({q.PARSED_HDFS})
"""


def component_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per HDFS component: events, warnings, errors, distinct blocks, events
    of anomalous blocks and the error share."""
    from loglens.operators import component_error_rates as per_component

    from loglens.operators.aggregate import component_counts

    return per_component(component_counts(parsed_events(spark, data_dir), _inputs.block_labels(spark, data_dir)))


COMPONENT_ERROR_RATES_SQL = f"""
SELECT component, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(log_level = 'WARN') AS BIGINT) AS warn_events,
       CAST(count_if(log_level = 'ERROR') AS BIGINT) AS error_events,
       CAST(count(DISTINCT block_id) AS BIGINT) AS blocks,
       CAST(count_if(is_anomaly) AS BIGINT) AS anomalous_block_events,
       {q.percent_half_up("count_if(log_level = 'ERROR')", 'count(*)')} AS error_rate
FROM ({q.LABELLED_HDFS}) GROUP BY component
"""


def block_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per HDFS block: first and last event time, seconds between them,
    events, components and the truth flag."""
    from loglens.operators import block_lifecycle as lifecycle
    from loglens.operators.aggregate import block_time_span

    parsed = parsed_events(spark, data_dir).withColumn("event_time", event_time_col("date_raw", "time_raw"))
    return lifecycle(block_time_span(parsed, _inputs.block_labels(spark, data_dir)))


BLOCK_LIFECYCLE_SQL = f"""
SELECT block_id, min(event_time) AS first_event, max(event_time) AS last_event,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT component) AS BIGINT) AS components,
       CAST(max(CASE WHEN is_anomaly THEN 1 ELSE 0 END) AS INTEGER) AS is_truly_anomaly,
       CAST(date_diff('second', min(event_time), max(event_time)) AS BIGINT) AS lifetime_seconds
FROM (SELECT *, CASE WHEN regexp_matches(date_raw || time_raw, '^[0-9]{{12}}$')
                     THEN try_strptime('20' || date_raw || ' ' || time_raw, '%Y%m%d %H%M%S') END AS event_time
      FROM ({q.LABELLED_HDFS}))
WHERE block_id IS NOT NULL
GROUP BY block_id
"""


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed syslog and HDFS lines whose event time is earlier than that of
    an earlier line of the same file (syslog times in year 2024)."""
    from loglens.functions import syslog_event_time
    from loglens.operators import late_lines as find_late
    from loglens.queries import syslog as syslog_queries

    syslog_rows = syslog_queries._events_with_position(spark, data_dir).select(
        "log_source", "file", "line_no", syslog_event_time("timestamp_raw", syslog_queries.EVENT_YEAR).alias("event_time"))
    hdfs_rows = parse_hdfs(spark, data_dir).select(
        F.lit(rules.HDFS_SOURCE).alias("log_source"), "file", "line_no",
        event_time_col("date_raw", "time_raw").alias("event_time"))
    return find_late(syslog_rows.unionByName(hdfs_rows))


def _late_sql() -> str:
    from loglens.queries import syslog as syslog_queries

    timed = (f"SELECT log_source, file, line_no, CAST({syslog_queries._STAMP_SQL} AS TIMESTAMP) AS event_time "
             f"FROM (SELECT *, regexp_replace(timestamp_raw, '{q.S}+', ' ', 'g') AS ts1 "
             f"FROM ({syslog_queries._RAW_BOTH}))")
    hdfs_timed = (f"SELECT 'HDFS' AS log_source, file, line_no, "
                  f"CASE WHEN regexp_matches(date_raw || time_raw, '^[0-9]{{12}}$') "
                  f"THEN try_strptime('20' || date_raw || ' ' || time_raw, '%Y%m%d %H%M%S') END AS event_time "
                  f"FROM ({q.PARSED_HDFS})")
    return f"""
SELECT log_source, file, line_no, event_time, previous_latest,
       CAST(date_diff('second', event_time, previous_latest) AS BIGINT) AS seconds_late
FROM (SELECT *, max(event_time) OVER (PARTITION BY log_source, file ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_latest
      FROM (({timed}) UNION ALL ({hdfs_timed})))
WHERE event_time < previous_latest
"""


LATE_LINES_SQL = _late_sql()


def block_error_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truly anomalous HDFS block: WARN and ERROR events, the first of
    them, and the components that logged them in order of first appearance."""
    from loglens.operators import block_error_components as trouble

    parsed = parsed_events(spark, data_dir).withColumn("event_time", event_time_col("date_raw", "time_raw"))
    return trouble(parsed, _inputs.block_labels(spark, data_dir))


BLOCK_ERROR_COMPONENTS_SQL = f"""
SELECT block_id, CAST(sum(events) AS BIGINT) AS trouble_events, min(first_seen) AS first_trouble,
       string_agg(component, ',' ORDER BY first_seen NULLS FIRST, component) AS components
FROM (SELECT block_id, component, min(event_time) AS first_seen, count(*) AS events
      FROM (SELECT *, CASE WHEN regexp_matches(date_raw || time_raw, '^[0-9]{{12}}$')
                           THEN try_strptime('20' || date_raw || ' ' || time_raw, '%Y%m%d %H%M%S') END AS event_time
            FROM ({q.LABELLED_HDFS}))
      WHERE is_anomaly AND log_level IN ('WARN', 'ERROR')
      GROUP BY block_id, component)
GROUP BY block_id
"""


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive line numbers delivered more than once, per log
    table and file, over the raw line tables."""
    from loglens.operators import repeated_line_runs as runs

    tables = ((rules.SSH_SOURCE, _inputs.ssh_lines), (rules.LINUX_SOURCE, _inputs.linux_lines),
              (rules.HDFS_SOURCE, _inputs.hdfs_lines))
    frames = [read(spark, data_dir).select(F.lit(source).alias("log_source"), "file", "line_no")
              for source, read in tables]
    return runs(frames[0].unionByName(frames[1]).unionByName(frames[2]))


REPEATED_LINE_RUNS_SQL = """
WITH r AS (
  SELECT log_source, file, line_no, count(*) AS copies
  FROM (SELECT 'SSH' AS log_source, file, line_no FROM ssh_log
        UNION ALL SELECT 'Linux', file, line_no FROM linux_log
        UNION ALL SELECT 'HDFS', file, line_no FROM hdfs_log)
  GROUP BY log_source, file, line_no HAVING count(*) > 1),
g AS (SELECT *, line_no - row_number() OVER (PARTITION BY log_source, file ORDER BY line_no) AS grp FROM r)
SELECT log_source, file, min(line_no) AS first_line, max(line_no) AS last_line,
       CAST(count(*) AS BIGINT) AS positions, CAST(sum(copies) AS BIGINT) AS rows
FROM g GROUP BY log_source, file, grp
"""
