"""Prepares documents for training: drop toxic texts and near copies, cut repeats, drop leaked benchmarks, pack.

Every stage takes null and empty texts, ids that are missing or repeat, and empty
tables: a null text counts as empty, and each row is a document of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm import contamination, jobs, packing, repeats, simhash, toxicity
from firmlake.llm.common import saved, table, with_own_ids


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents the toxicity classifier accepts; it learns from the labelled documents of ``sf_dir``."""
    scored = toxicity.score_toxicity(docs.withColumn("_text", F.col("text")), jobs.toxicity_model(spark, sf_dir))
    return scored.where("predicted = 0").withColumnRenamed("_text", "text").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each SimHash group; texts without words are one group."""
    numbered = with_own_ids(docs)
    groups = simhash.simhash_groups(numbered.select(F.col("_id").alias("doc_id"), "text"), words=3, max_bits=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_id"))
    return numbered.join(first, "_id", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the bytes that repeat 100-byte strings from before."""
    kept = repeats.remove_repeats(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = contamination.find_benchmark_text(docs, table(spark, sf_dir, "benchmark"))
    return found.where("not contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of up to 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_leaked_benchmarks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
