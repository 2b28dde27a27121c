"""Stored tables with one row per key, of which an update rewrites only the buckets it changes."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.session import ReplacedFolders

#: Buckets of a table; each should hold no more than a few hundred MB.
BUCKETS = 32

_BUCKET = "_bucket"


class KeyedTable:
    """A table under ``folder`` in buckets of its ``key``, for one writer and any number of readers.

    Every update writes the changed buckets to a new folder, then a small version
    file that names the folder of each bucket.  The table changes at once when
    that file appears; after a stopped update, readers and the next writer find
    the version before.  Buckets that this object wrote and later replaced are
    removed an hour after that.
    """

    def __init__(self, spark: SparkSession, folder: str, key: list[str], buckets: int = BUCKETS):
        self.spark, self.folder, self.key, self.buckets = spark, folder.rstrip("/"), key, buckets
        self._folders = ReplacedFolders()

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _version(self) -> dict:
        files, path = self._path("versions")
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        latest = max((x for x in names if x.endswith(".json")), default=None)
        if latest is None:
            return {"number": 0, "step": None, "schema": None, "buckets": {}}
        return json.loads(self.spark.read.text(f"{self.folder}/versions/{latest}", wholetext=True).first()[0])

    def _commit(self, version: dict) -> None:
        name = f"versions/{version['number']:012d}.json"
        files, draft = self._path(f"{name}.{uuid.uuid4().hex[:8]}")
        out = files.create(draft)
        out.write(bytearray(json.dumps(version).encode()))
        out.close()
        if not files.rename(draft, self._path(name)[1]):
            raise RuntimeError(f"another writer stored version {version['number']} of {self.folder}")

    def _rows(self, version: dict, buckets: list[str]) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        folders = [f"{self.folder}/{version['buckets'][b]}" for b in buckets if b in version["buckets"]]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    @property
    def step(self) -> int | None:
        """The ``step`` of the latest update, None before the first."""
        return self._version()["step"]

    def read(self) -> DataFrame:
        """All rows of the latest version."""
        version = self._version()
        if version["schema"] is None:
            raise ValueError(f"nothing was stored in {self.folder} yet")
        return self._rows(version, list(version["buckets"]))

    def update(self, changes: DataFrame, step: int,
               merge: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None, fresh: bool = False) -> list[int]:
        """Bring the rows of ``changes`` in, and return the buckets written.

        ``merge`` makes the new rows of the changed buckets from their stored ones
        (None before the first update) and the changes; without it, changed rows
        replace those with the same key.  ``fresh`` starts from an empty table.
        ``changes`` is read twice, so it should be a stored table.
        """
        before = self._version()
        if fresh:
            before = {**before, "schema": None, "buckets": {}}
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())
        if not touched and before["schema"]:
            self._commit({**before, "number": before["number"] + 1, "step": step})
            return []
        stored = self._rows(before, [str(b) for b in touched]) if before["schema"] else None
        rows = (merge or self._replace)(stored, changes)
        target = f"data/{uuid.uuid4().hex}"
        rows.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.folder}/{target}")
        new = {str(b): f"{target}/{_BUCKET}={b}" for b in touched}
        self._commit({"number": before["number"] + 1, "step": step, "schema": rows.schema.jsonValue(),
                      "buckets": before["buckets"] | new})
        self._folders.written(*(f"{self.folder}/{x}" for x in new.values()))
        self._folders.replaced(self.spark, *(f"{self.folder}/{x}" for b, x in before["buckets"].items() if b in new))
        return touched

    def _replace(self, stored: DataFrame | None, changes: DataFrame) -> DataFrame:
        return changes if stored is None else stored.join(changes.select(*self.key), self.key, "left_anti").unionByName(changes)
