"""Where the input tables of a data folder are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.functions import rules
from loglens.sources import read_block_labels, read_log_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def ssh_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_table(spark, table_path(data_dir, "ssh_log"))


def linux_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_table(spark, table_path(data_dir, "linux_log"))


def hdfs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_table(spark, table_path(data_dir, "hdfs_log"))


def block_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_block_labels(spark, table_path(data_dir, "block_labels"))


def source_tier_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "source_tier_runs"))


def log_table_paths(data_dir: str) -> dict[str, str]:
    return {
        rules.SSH_SOURCE: table_path(data_dir, "ssh_log"),
        rules.LINUX_SOURCE: table_path(data_dir, "linux_log"),
        rules.HDFS_SOURCE: table_path(data_dir, "hdfs_log"),
    }
