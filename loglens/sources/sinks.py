"""Writers: catalog tables, views, batch loads and quarantine folders.

Every load of a table writes a new Parquet folder under the session's warehouse
folder, so a stopped run leaves the earlier rows readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loglens.functions import rules
from loglens.session import ReplacedFolders

_folders = ReplacedFolders()
#: The folder that this run last wrote for each table.
_latest: dict[str, str] = {}


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of table ``name`` under ``spark.sql.warehouse.dir``."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/{name}"


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's side output, under the cluster's shared
    ``spark.checkpoint.dir`` (never a machine-local temporary folder)."""
    from loglens.session import ensure_checkpoint_dir

    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, name: str, rows_per_file: int | None = None) -> DataFrame:
    """Let table ``name`` hold the rows of ``df``; returns a scan of it.

    Every run writes a new folder, and the table points there only when the
    write is complete.  After a run that failed or was stopped, readers still
    see the earlier rows, and the next run is not in its way.  Folders that this
    run wrote are removed an hour after they were replaced; those of other runs
    are left for the warehouse's own clean-up.
    """
    spark = df.sparkSession
    base = table_location(spark, name)
    location = f"{base}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(location)
    schema = spark.read.parquet(location).schema
    if spark.catalog.tableExists(name) and spark.table(name).schema == schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    _folders.written(location)
    if base in _latest:
        _folders.replaced(spark, _latest[base])
    _latest[base] = location
    return spark.table(name)


def load_batches(df: DataFrame, name: str, first: bool = True,
                 rows_per_file: int = rules.LOAD_BATCH_ROWS) -> DataFrame:
    """Bulk load: the first batch replaces the table, later ones append.

    The load is one distributed write; each task splits its rows into files
    of at most ``rows_per_file`` rows.
    """
    spark = df.sparkSession
    if first or not spark.catalog.tableExists(name):
        return replace_table(df, name, rows_per_file)
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).insertInto(name)
    return spark.table(name)


def truncate_and_load(df: DataFrame, name: str) -> DataFrame:
    """Replace the rows of table ``name`` in one overwrite, keeping its
    definition; the table is created from ``df`` when it is missing.

    Columns are matched by name, and target columns that ``df`` lacks are
    filled with NULL.  A rerun after a failed or stopped run leaves the same
    rows, because every run overwrites all of them.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return replace_table(df, name)
    return replace_table(df.to(spark.table(name).schema), name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize(df: DataFrame, name: str, order_by: list | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, rebuilt in full, written in the given
    order; the returned scan sorts again, as files are read in any order."""
    if not order_by:
        return replace_table(df, name)
    return replace_table(df.orderBy(*order_by), name).orderBy(*order_by)
