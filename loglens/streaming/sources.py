"""Streaming readers: log line tables that grow file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens import schemas


#: Files taken by one batch, so that a large backlog is worked off in many.
FILES_PER_BATCH = 1000


def log_line_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of (file, line_no, line) rows from Parquet files arriving
    in ``folder`` (only names matching ``file_pattern``, when given); each
    file is read once, tracked by the query checkpoint."""
    reader = spark.readStream.schema(schemas.LOG_LINES).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)
