"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept.  Every stage but the last returns the columns of
``documents``.  ``run`` writes each stage's result as Parquet under the shared
checkpoint folder and reads it back for the next one, so a lost executor costs
no more than the stage it was lost in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, language_id, packing, secret_scan, similarity_join
from loglens.llm.queries import table
from loglens.llm.tokens import default_tokenizer
from loglens.session import save_for_reuse

#: So many ids (8 bytes each) are sent to every task instead of moving texts.
BROADCAST_IDS = 4_000_000
#: What a stage finds is kept under this name, which no column of the documents should have.
FOUND = "_found_by_stage"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those between two languages; the language found replaces the stated one."""
    found = language_id.identify_language(docs, language_id.language_samples(docs), out_col=FOUND)
    return found.where(F.col(FOUND)["accepted"]).withColumn("lang", F.col(FOUND)["lang"]).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates.

    Rows with the same id and text count as one document.  Documents without
    words stay, and so do those without an id.  Only ids are gathered: texts
    move to other tasks only where an id is repeated, or where the ids to drop
    are too many for every task to hold.
    """
    classes, _ = save_for_reuse(similarity_join.link_similar(docs, size=5, percent=80), "classes")
    dropped = classes.where("doc_id != component_id").select("doc_id").distinct()
    repeated = classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    small = lambda ids: F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    left, repeated = docs.join(small(dropped), "doc_id", "left_anti"), small(repeated)
    once = left.join(repeated, "doc_id", "left_anti")
    return once.unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist to at least a twentieth of benchmark passages."""
    found = decontamination.find_passages(docs, table(spark, data_dir, "benchmark"), out_col=FOUND)
    return found.where(~decontamination.is_contaminated(FOUND)).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; no document is dropped."""
    found = secret_scan.find_secrets(docs, out_col=FOUND)
    text = secret_scan.redact(F.col("text"), F.col(FOUND))
    return found.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs, _ = save_for_reuse(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
