"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept. Its result is stored as Parquet in the
cluster's shared folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm.line_dedup import without_repeated_lines
from contrail.llm.mixing import mixed_documents
from contrail.llm.near_duplicates import without_near_duplicates
from contrail.llm.packing import packed_documents
from contrail.llm.queries import read_table
from contrail.llm.toxicity import without_toxic
from contrail.operators.lineage import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the severity model, fitted on ``labels``, does not reject."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the long lines that five or more of them share."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with nearly the same five-word shingles."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the weights of their sources ask for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns what the last one returns."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
