"""Delivered flight files as a stream, accepting only each file name's first delivery.

Deliveries land as Parquet files with the ``flight_lines`` columns in a landing folder and
are read with Spark's file source in arrival order, ``files_per_trigger`` files per
micro-batch. Every micro-batch goes through ``DeliveredFeed``, a ``foreachBatch`` handler:

1. it looks up each file name of the batch in the registry of accepted deliveries
   (file name and delivery time, written by earlier batches);
2. it keeps the lines of a name's accepted delivery, or, for a new name, of the name's
   earliest delivery in this batch, and drops later copies, also when they arrive after a
   restart;
3. it hands the accepted, split data lines to its outputs, then records the new names.

The registry holds one row per file name, about two thousand times fewer rows than the
lines themselves, so remembering every delivery ever accepted stays cheap; the per-batch
lookup joins the batch's few file names against it. Each output writes with
overwrite to a folder named by the batch (``contrail.streaming.store``), so a replayed batch changes nothing, and
Spark's checkpoint of source offsets gives restart with no line lost or written twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.sources.feed import split_data_lines
from contrail.sources.tables import FLIGHT_LINES_SCHEMA
from contrail.streaming.store import VersionStore

DELIVERIES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("ingest_ts", T.TimestampType())]
)


def read_delivered_lines(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The landing folder of delivered lines as a streaming DataFrame, oldest files first."""
    return (
        spark.readStream.schema(FLIGHT_LINES_SCHEMA)
        .option("maxFilesPerTrigger", int(files_per_trigger))
        .parquet(landing_dir)
    )


def first_deliveries(batch: DataFrame, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of ``batch`` from the first delivery of their file name, and the new names.

    ``accepted`` is the registry (file_name, ingest_ts) of earlier batches. A known name
    keeps only lines of its registered delivery (so a delivery split over two batches
    stays whole); a new name keeps its earliest delivery in the batch.
    """
    in_batch = batch.groupBy("file_name").agg(F.min("ingest_ts").alias("_batch_first"))
    known = accepted.select("file_name", F.col("ingest_ts").alias("_known"))
    firsts = in_batch.join(known, "file_name", "left").select(
        "file_name",
        F.coalesce("_known", "_batch_first").alias("_first"),
        F.col("_known").isNull().alias("_new"),
    )
    lines = batch.join(firsts, "file_name").where(F.col("ingest_ts") == F.col("_first"))
    new_names = firsts.where("_new").select("file_name", F.col("_first").alias("ingest_ts"))
    return lines.drop("_first", "_new"), new_names


class BatchOutput(Protocol):
    """One output of the feed: receives the accepted, split data lines of each batch."""

    def write_batch(self, split: DataFrame, batch_id: int) -> None: ...


class DeliveredFeed:
    """``foreachBatch`` handler passing each file's first delivery to ``outputs``.

    State lives under ``state_root``: the registry of accepted deliveries in
    ``<state_root>/deliveries``. A batch adds its names to the registry last, so a
    batch whose outputs were interrupted is replayed whole.
    """

    def __init__(self, state_root: str, outputs: Sequence[BatchOutput]):
        self.registry = VersionStore(f"{state_root.rstrip('/')}/deliveries", DELIVERIES_SCHEMA)
        self.outputs = list(outputs)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = self.registry.read_version(spark, batch_id - 1)
        lines, new_names = first_deliveries(batch, accepted)
        split = split_data_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for output in self.outputs:
                output.write_batch(split, batch_id)
            self.registry.write(accepted.unionByName(new_names), batch_id)
        finally:
            split.unpersist()


def start_feed_stream(
    lines: DataFrame,
    handler: DeliveredFeed,
    checkpoint_dir: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the stream of ``lines`` through ``handler``, with offsets in ``checkpoint_dir``.

    ``available_now`` processes what has landed and stops (a scheduled incremental run);
    otherwise the query keeps running and picks up new deliveries as they land.
    """
    writer = lines.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
