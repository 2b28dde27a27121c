"""Queries over the text tables of a data folder, one for each operator.

Each takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet``.  Where
a model is learned, rows are held out by the CRC-32 of their id's digits, so
the same rows are held out on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (decontamination, language_id, lm_scoring, packing, range_join, secret_scan,
                         similarity_join, token_files, toxicity, vector_search, warc)
from loglens.llm.tokens import default_tokenizer
from loglens.sources.sinks import shared_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document; one without an id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    samples = language_id.language_samples(docs.where(~held_out))
    found = language_id.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), samples)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score",
                        "language.accepted")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a language model learned from six of seven folds."""
    scored = lm_scoring.score_texts(table(spark, data_dir, "documents"), _fold(7) != 2, default_tokenizer())
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four of five folds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = _fold(5) == 0
    words = docs.where(~held_out).withColumn("text", toxicity.text_words())
    model = toxicity.learn_toxicity(toxicity.draw_labelled(words, labels.where(~held_out)))
    scored = toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), default_tokenizer())


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "passages.n_words", decontamination.hit_words().alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least 0.9 of their 3-word shingles."""
    return similarity_join.link_similar(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    pages = warc.with_revisits(table(spark, data_dir, "pages"))
    archives = warc.write_archives(pages, shared_folder(spark, "warc"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the certain ones and all spans."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(secret_scan.of_kinds(F.col("secrets"), [kind])).cast("long").alias(f"n_{kind}")
    base = secret_scan.of_kinds(F.col("secrets"), secret_scan.BASE_KINDS)
    return found.select("doc_id", *map(count, secret_scan.BASE_KINDS),
                        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantized(F.col("embedding")).alias("vector"))
    return vector_search.top_by_product(vectors, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token shards, then place and check each one's ids from the files."""
    folder = shared_folder(spark, "token-shards")
    token_files.write_token_shards(table(spark, data_dir, "documents"), folder, default_tokenizer())
    return token_files.document_digests(token_files.read_token_shards(spark, folder))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all vectors with a cosine of at least 0.95; one vector of each component is kept."""
    found = range_join.link_near_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
