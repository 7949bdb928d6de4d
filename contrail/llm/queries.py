"""The corpus operators over whole tables: functions of a session and the folder with the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    contamination,
    fingerprints,
    importance,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    secrets,
    toxicity,
    vector_search,
)
from contrail.operators.lineage import cut_lineage


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, how many go because other documents repeat them, and what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.deduplicated_lines(docs).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its expected toxicity severity and whether it is toxic."""
    return toxicity.severity_of_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )


def near_duplicates_by_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of documents with nearly the same word pairs."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), size=2)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what is left without the byte strings of 400 that occur elsewhere as well."""
    docs = read_table(spark, tables_dir, "documents")
    return repeated_passages.digest_of_kept(repeated_passages.without_repeated_passages(docs))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vector_search.nearest_of_every_nth(read_table(spark, tables_dir, "embeddings"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.fingerprints_of_documents(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its quality by the nearest labelled documents."""
    return quality.quality_of_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    return packing.packed_documents(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the places of its secrets."""
    return secrets.secrets_of_documents(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words the mix of sources takes."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = cut_lineage(docs.select("doc_id", "source", mixing.word_count("text").alias("size")))
    return mixing.mix(sizes).select(
        "item.doc_id", "item.size", "source_size", "target", (F.col("copies") * F.col("item.size")).alias("taken")
    )


def sample_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its weight by how much its words resemble the benchmark's, and its rank in the draw."""
    docs, target = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return importance.importance_sample(docs, target, percent=10, longest=1)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words that stand in passages of the benchmark, and from which items."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return contamination.contamination(docs, items, size=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
