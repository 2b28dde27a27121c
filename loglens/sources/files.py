"""Readers for raw log files in folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import drop_undecodable_bytes, strip_outer_whitespace


def read_raw_log_files(spark: SparkSession, folder: str, log_source: str,
                       pattern: str | None = None) -> DataFrame:
    """Read every text file under ``folder`` as lines, one row per line.

    Lines end at \\n, \\r\\n or \\r.  Bytes that are not valid UTF-8 are
    dropped, then outer Unicode whitespace is stripped.  ``file`` is the path
    of the file a line came from.  A byte-order mark at the start of a file is
    removed by the reader.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    raw = reader.text(folder)
    return raw.select(
        F.lit(log_source).alias("log_source"),
        F.col("_metadata.file_path").alias("file"),
        strip_outer_whitespace(drop_undecodable_bytes("value")).alias("line"),
    )
