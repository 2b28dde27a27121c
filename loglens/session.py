"""Session helpers: a sensibly configured session and the shared folder
used for checkpoints and side outputs."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession

#: Seconds that replaced folders stay for readers that began before.
KEEP_SECONDS = 3600


def build_session(master: str | None = None, app_name: str = "loglens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC session time and no web UI.

    On a cluster leave ``master`` empty and let the submitter decide; size
    ``shuffle_partitions`` so each shuffle partition holds about 100-200 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Streaming marts keep one state row per key; RocksDB holds large
        # state off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder in use, taken from the session.

    It is the folder already set on the context, else the cluster's
    ``spark.checkpoint.dir``; only when neither is set does it fall back to
    a ``_checkpoints`` folder under the warehouse, which is shared storage
    wherever tables are.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def save_for_reuse(df, purpose: str = "saved", compression: str = "snappy"):
    """Like ``checkpointed``, and also returns the folder written, so the
    job that made it can remove it when done (``remove_saved``)."""
    from loglens.sources.sinks import shared_folder

    spark = df.sparkSession
    folder = shared_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder), folder


def remove_saved(spark, folder: str) -> None:
    """Delete a folder written by ``save_for_reuse`` in the same run."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def checkpointed(df, purpose: str = "saved"):
    """``df`` computed once, written as Parquet to a new folder under the
    shared checkpoint folder, and read back with its lineage cut.

    Later passes (such as k-means iterations) read the saved rows instead of
    recomputing them from the raw logs, and a lost executor costs a re-read.
    Writing a table computes the input once; ``Dataset.checkpoint`` would
    compute it twice.
    """
    return save_for_reuse(df, purpose)[0]


class ReplacedFolders:
    """Folders that this run wrote and later replaced; each is removed
    ``KEEP_SECONDS`` after that, when the next one is replaced.  Folders that
    other runs wrote are never touched."""

    def __init__(self):
        self._written: set[str] = set()
        self._replaced: list[tuple[float, str]] = []

    def written(self, *folders: str) -> None:
        self._written.update(folders)

    def replaced(self, spark: SparkSession, *folders: str) -> None:
        now = time.monotonic()
        self._replaced += [(now, x) for x in folders if x in self._written]
        self._written.difference_update(folders)
        while self._replaced and now - self._replaced[0][0] >= KEEP_SECONDS:
            remove_saved(spark, self._replaced.pop(0)[1])
