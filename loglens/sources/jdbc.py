"""Relational database reads and writes over JDBC.

Connection settings (URL, user, password, driver class) always come from the
caller; nothing here names a server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """Scan a database table, split over ``num_partitions`` ranges of
    ``partition_column`` when one is given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def read_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict) -> DataFrame:
    """Scan the result of ``sql`` as evaluated by the database itself."""
    return spark.read.jdbc(url, f"({sql}) AS pushed_query", properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10000) -> None:
    """Replace a database table with the rows of ``df``."""
    (df.write.option("batchsize", batch_size)
       .jdbc(url, table, mode="overwrite", properties=properties))


#: The inner query counts the events of each block; flag and rate follow from the counts.
BLOCK_ACTIVITY_SQL = """
SELECT counted.*,
       CASE WHEN anomaly_events > 0 THEN 1 ELSE 0 END AS is_truly_anomaly,
       ROUND(100.0 * anomaly_events / total_events, 2) AS anomaly_rate
FROM (SELECT block_id,
             COUNT(block_id) AS total_events,
             COUNT(NULLIF(is_anomaly, FALSE)) AS anomaly_events,
             COUNT(CASE log_level WHEN 'ERROR' THEN block_id END) AS error_events
      FROM {table}
      GROUP BY block_id) AS counted
WHERE total_events > 0
"""


def read_block_activity_from_database(spark: SparkSession, url: str, table: str,
                                      properties: dict) -> DataFrame:
    """Per-block activity aggregated by the database that holds the labelled
    HDFS events, read into the job with types fixed."""
    df = read_jdbc_query(spark, url, BLOCK_ACTIVITY_SQL.format(table=table), properties)
    return df.selectExpr(
        "CAST(block_id AS STRING) AS block_id",
        "CAST(total_events AS BIGINT) AS total_events",
        "CAST(is_truly_anomaly AS INT) AS is_truly_anomaly",
        "CAST(anomaly_events AS BIGINT) AS anomaly_events",
        "CAST(error_events AS BIGINT) AS error_events",
        "CAST(anomaly_rate AS DOUBLE) AS anomaly_rate",
    )
