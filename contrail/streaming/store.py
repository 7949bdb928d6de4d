"""Tables that ``foreachBatch`` handlers keep on shared storage, safe under replay.

Spark replays micro-batch ``n`` when its output was written but its offsets were not yet
committed. Every table here writes batch ``n`` to a folder that ``n`` alone names, with
overwrite, and never reads that folder while doing so. A replay therefore puts the same rows in
the same place. Batch ids count up from 0 without gaps.

``BatchStore`` keeps a folder per batch, for rows that are only added to. ``VersionStore`` rewrites a small
table in every batch, so it stays in two folders however long the job runs. ``BucketStore`` does so
for a large table, which it keeps in Spark's buckets.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Store:
    """Parquet folders ``<root>/<folder>=<number>`` that share a schema."""

    root: str
    schema: T.StructType
    folder = "part"

    def path(self, number: int) -> str:
        return f"{self.root.rstrip('/')}/{self.folder}={int(number)}"

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of all folders; none before the first write."""
        rows = self._with_folder(spark)
        return spark.createDataFrame([], self.schema) if rows is None else rows.select(*self.schema.fieldNames())

    def _with_folder(self, spark: SparkSession) -> DataFrame | None:
        """The rows of all folders with the number of their folder, None before the first write."""
        try:
            return spark.read.schema(self.schema).parquet(self.root)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _write(self, df: DataFrame, number: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path(number))

    def _read(self, spark: SparkSession, numbers: list[int]) -> DataFrame:
        """The rows of folders that must exist: lost state is an error, not an empty table."""
        if not numbers:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*map(self.path, numbers))


class BatchStore(Store):
    """A table that grows by one folder per micro-batch."""

    folder = "batch_id"

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._write(df, batch_id)

    def read_between(self, spark: SparkSession, after: int, before: int) -> DataFrame:
        """The rows of the batches in between, both ends left out; other folders are not read."""
        return self._read(spark, list(range(after + 1, before)))

    def last_batch(self, spark: SparkSession) -> int:
        """The newest batch with rows, -1 when there is none."""
        rows = self._with_folder(spark)
        return -1 if rows is None else rows.agg(F.coalesce(F.max(self.folder), F.lit(-1))).first()[0]


class VersionStore(Store):
    """A table rewritten whole each time; the last two versions take turns in two folders."""

    folder = "turn"

    def __init__(self, root: str, schema: T.StructType):
        super().__init__(root, T.StructType([*schema.fields, T.StructField("version", T.LongType())]))

    def write(self, df: DataFrame, version: int) -> None:
        self._write(df.withColumn("version", F.lit(int(version)).cast("long")), version % 2)

    def read_version(self, spark: SparkSession, version: int) -> DataFrame:
        """The rows of ``version``, one of the last two; none for versions below 0."""
        rows = self._read(spark, [version % 2] if version >= 0 else [])
        return rows.where(F.col("version") == version).drop("version")

    def newest(self, spark: SparkSession) -> int:
        """The last version with rows, -1 when there is none."""
        found = self.read(spark).agg(F.max("version")).first()[0]
        return -1 if found is None else found


class BucketStore(VersionStore):
    """A large table rewritten whole each time, in buckets by ``key``.

    Joined by key with as many partitions of other rows, a version is read bucket by bucket and not
    shuffled. Spark knows the buckets of catalog tables only, so a folder is one while it is written
    or looked up; dropping such a table leaves its files.
    """

    def __init__(self, root: str, schema: T.StructType, key: str):
        super().__init__(root, T.StructType([*schema.fields, T.StructField("buckets", T.IntegerType())]))
        self.key = key

    def write(self, df: DataFrame, version: int, buckets: int) -> None:
        numbers = {"version": F.lit(int(version)).cast("long"), "buckets": F.lit(int(buckets))}
        rows = df.withColumns(numbers).select(*self.schema.fieldNames())
        writer = rows.write.mode("overwrite").format("parquet").bucketBy(buckets, self.key).sortBy(self.key)
        table = f"version_{uuid.uuid4().hex}"
        writer.options(path=self.path(version % 2), compression="zstd").saveAsTable(table)
        df.sparkSession.sql(f"DROP TABLE {table}")

    def read_buckets(self, spark: SparkSession, version: int, buckets: int) -> DataFrame:
        """The rows of ``version``, the newest, as partitioned by the ``buckets`` it was written in."""
        table = f"version_{uuid.uuid4().hex}"
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in self.schema)
        layout = f"CLUSTERED BY ({self.key}) INTO {int(buckets)} BUCKETS"
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {layout} LOCATION :path", {"path": self.path(version % 2)})
        rows = spark.table(table)
        spark.sql(f"DROP TABLE {table}")
        return rows
