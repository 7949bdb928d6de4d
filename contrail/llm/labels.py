"""Labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """``text`` (null as empty) and ``label`` of at most ``most_rows`` labelled documents.

    The labels with the smallest hash of their ``doc_id`` are taken: a random sample that reruns
    repeat. Labels other than 0 and 1 take no part. Only the sampled ids are broadcast.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "text", "label"
    )
