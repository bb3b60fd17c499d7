"""The operators applied to a folder of tables (``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages``).

Each job takes (spark, root) and returns one row per document, piece, vector or
page.  Models learn only from a fixed share of the labelled rows; ``held_out``
marks the others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm import (
    archive,
    contamination,
    language,
    merkle,
    packing,
    quality,
    repeats,
    search,
    sharding,
    simhash,
    toxicity,
    vector_search,
    vectors,
)
from firmlake.llm.common import crc_of_id, table, training_sample

ROWS_PER_CLASS = 1500
TRAINING_BYTES = 20_000


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_labels(spark: SparkSession, root: str) -> DataFrame:
    docs = table(spark, root, "documents")
    held_out = crc_of_id() % 4 == 2
    languages, net = language.fit_language_model(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_languages(rows, languages, net)


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return vectors.link_vectors(table(spark, root, "embeddings"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    docs = table(spark, root, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).drop("text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file(), with_ids=False)


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return simhash.simhash_groups(table(spark, root, "documents"), words=3, max_bits=2)


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ConvolutionalClassifier | None:
    labels = table(spark, root, "labels").where(crc_of_id() % 5 != 0)
    docs = table(spark, root, "documents")
    return toxicity.fit_toxicity_model(training_sample(docs, labels, "toxic", ROWS_PER_CLASS, TRAINING_BYTES))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    rows = table(spark, root, "documents").select("doc_id", (crc_of_id() % 5 == 0).alias("held_out"), "text")
    return toxicity.score_toxicity(rows, toxicity_model(spark, root))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    pages = table(spark, root, "pages")
    files = archive.write_archives(pages, archive.archive_folder(spark))
    return archive.read_captures(files, pages)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    shards = sharding.kd_shards(table(spark, root, "documents"), 40)
    return shards.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_text(docs, table(spark, root, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    labels = table(spark, root, "labels").where(crc_of_id() % 5 != 0)
    docs = table(spark, root, "documents")
    model = quality.fit_quality_model(training_sample(docs, labels, "quality", ROWS_PER_CLASS, TRAINING_BYTES))
    return quality.score_quality(docs.select("doc_id", (crc_of_id() % 5 == 0).alias("held_out"), "text"), model)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    return search.search_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), 50)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    vectors = table(spark, root, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), 10)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of ``documents``, checked against a copy in which every seventh id (by checksum) has one character more."""

    def leaf(n_chars):
        return merkle.leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.when(crc_of_id() % 7 == 0, leaf(F.try_add("n_chars", F.lit(1)))).otherwise(F.col("leaf"))
    docs = table(spark, root, "documents").withColumn("leaf", leaf(F.col("n_chars")))
    return merkle.dataset_manifest(docs.select("doc_id", "lang", "leaf", changed.alias("presented")))
