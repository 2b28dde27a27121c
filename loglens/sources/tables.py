"""Readers for log lines and block labels kept as columnar tables."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens import schemas
from loglens.functions import rules
from loglens.functions.text import strip_outer_whitespace


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a table of raw log lines (file, line_no, line) stored as Parquet,
    in the splits that the scan gives."""
    return spark.read.schema(schemas.LOG_LINES).parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table or view by name, such as a stored raw table or a
    published staging view."""
    return spark.table(name)


def read_log_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All lines of several log tables as clean text, tagged with their source.

    ``paths`` maps a log source name (SSH, Linux, HDFS) to its table.  Each
    line is stripped of outer Unicode whitespace; repeated and blank lines
    stay, one output row per input row.
    """
    frames = [
        read_log_table(spark, path).select(
            F.lit(source).alias("log_source"), "file", "line_no",
            strip_outer_whitespace("line").alias("line"),
        )
        for source, path in paths.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def choose_label_columns(df: DataFrame, headers=rules.LABEL_HEADERS) -> DataFrame:
    """Keep the block id and label columns under the first header pair found.

    Names are case-sensitive and must come as a pair; with no pair the label
    file counts as empty, so every block reads as unlisted.
    """
    names = set(df.columns)
    order = F.col("row_no") if "row_no" in names else F.monotonically_increasing_id()
    for id_col, label_col in headers:
        if id_col in names and label_col in names:
            return df.select(
                order.cast("long").alias("row_no"),
                F.col(f"`{id_col}`").cast("string").alias("block_id"),
                F.col(f"`{label_col}`").cast("string").alias("label"),
            )
    return df.select(order.cast("long").alias("row_no"),
                     F.lit(None).cast("string").alias("block_id"),
                     F.lit(None).cast("string").alias("label")).where(F.lit(False))


def read_block_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet label table: one row per file row, nothing merged.

    ``row_no`` is the row's position in the label file and decides which of
    several rows for one block wins.
    """
    return choose_label_columns(spark.read.parquet(path))


def read_block_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a label CSV file with a header, keeping every cell as text.

    The header names are taken exactly as written (case-sensitive, even when
    two differ only in case) and the label pair is picked by position.
    ``row_no`` is taken right after the scan from the row's place in its
    split; splits of one file are numbered in file order, so a later row in
    the file gets a larger number.
    """
    first = spark.read.text(path).first()
    names = next(csv.reader([first[0]])) if first is not None else []
    positional = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    raw = spark.read.option("header", True).schema(positional).csv(path)
    order = F.monotonically_increasing_id().alias("row_no")
    for id_col, label_col in rules.LABEL_HEADERS:
        if id_col in names and label_col in names:
            return raw.select(order, F.col(f"_c{names.index(id_col)}").alias("block_id"),
                              F.col(f"_c{names.index(label_col)}").alias("label"))
    return raw.select(order, F.lit(None).cast("string").alias("block_id"),
                      F.lit(None).cast("string").alias("label")).where(F.lit(False))
