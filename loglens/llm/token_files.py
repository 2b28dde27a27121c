"""Corpora stored as token ids: one wavelet matrix per shard.

``write_token_shards`` puts the documents in ascending id order over range
partitions and stores shards of a bounded number of ids as Parquet rows: bit
planes, and the ids and lengths of the documents.  Spark's own committer
makes the files appear only when a task is done, so a lost executor leaves no
half a shard, in any store that Spark writes.  ``open_shard`` gives the
lookups of one shard without unpacking it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.tokens import ENCODED_AT_ONCE, TextEncoder
from loglens.llm.wavelet import WaveletMatrix

#: A shard is closed when it holds this many ids.
SHARD_TOKENS = 1 << 21
#: Ends every document.
END_ID = 0

_END = np.array([END_ID], dtype="<u4").tobytes()
_SHARD = ("part int, before long, n_tokens long, doc_ids array<long>, "
          "doc_lengths array<long>, planes array<binary>")


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id",
                       text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of every text, with an end id after each, to ``folder``.

    A null text counts as empty, a null document id comes first, and repeated
    ids are ordered by a hash of their text.  Other columns are not read.
    """
    wanted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    tie = F.xxhash64("text")

    def shards(batches):
        encoder, part, before = TextEncoder.of(tokenizer), TaskContext.get().partitionId(), 0
        ids, doc_ids, lengths, size = [], [], [], 0

        def row():
            planes = WaveletMatrix.build(np.frombuffer(b"".join(ids), dtype="<u4"))
            return pa.RecordBatch.from_pylist([{
                "part": part, "before": before, "n_tokens": size, "doc_ids": doc_ids,
                "doc_lengths": lengths, "planes": planes}], schema=_arrow_schema())

        for batch in batches:
            names = batch.column(0).to_pylist()
            for at in range(0, len(names), ENCODED_AT_ONCE):
                texts = [x or "" for x in batch.column(1).slice(at, ENCODED_AT_ONCE).to_pylist()]
                for name, found in zip(names[at:at + ENCODED_AT_ONCE], encoder.encode(texts)):
                    ids.append(found + _END)
                    doc_ids.append(name)
                    lengths.append(len(found) // 4 + 1)
                    size += lengths[-1]
                    if size >= shard_tokens:
                        yield row()
                        before += size
                        ids, doc_ids, lengths, size = [], [], [], 0
        if lengths:
            yield row()

    (wanted.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
     .mapInArrow(shards, _SHARD).write.parquet(folder))


def _arrow_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                      ("planes", pa.list_(pa.binary()))])


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The stored shards with ``start``, the ids of all shards before each."""
    shards = spark.read.schema(_SHARD).parquet(folder)
    # One row for each range partition, however large the corpus is.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("base"))
    return shards.join(F.broadcast(parts), "part").withColumn("start", F.col("base") + F.col("before")).drop("base")


def open_shard(row) -> WaveletMatrix:
    """The wavelet matrix of a row of ``read_token_shards``."""
    return WaveletMatrix(list(row["planes"]), row["n_tokens"])


def document_digests(shards: DataFrame) -> DataFrame:
    """Place, length and CRC-32 of each document's ids, read from the shards."""

    def digests(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = open_shard(row).decode().astype("<u4")
                sizes = np.array(row["doc_lengths"], dtype=np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start"] + ends - sizes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array([zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, sizes)], pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.select("start", "n_tokens", "doc_ids", "doc_lengths", "planes")
            .mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long"))
