"""Tab-separated report output.

Values are written verbatim: no quoting, escaping or trimming and no header, one tab
between columns and ``\\n`` after every line. Spark's CSV writer would trim values, escape
quotes and write ``""`` for an empty string, so lines are built with ``concat_ws`` and
written with the text writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F


def tsv_line(columns: Sequence[str]) -> Column:
    """One tab-separated line of the given columns; numbers in decimal, text as stored."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("value")


def write_tsv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] | None = None,
    single_file: bool = True,
) -> None:
    """Write ``df`` as tab-separated text at ``path``, replacing what was there.

    With ``order_by`` the lines are globally sorted (a range shuffle, sorted in parallel).
    With ``single_file`` one task sorts and writes every line;
    use it for bounded report outputs only.
    """
    columns = df.columns
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
    lines = df.select(tsv_line(columns))
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def written_files(spark: SparkSession, paths: Sequence[str], growing: Sequence[str] = ()) -> DataFrame:
    """One row per text written: ``file_name``, ``bytes``, ``lines`` and ``content``.

    ``content`` is the whole text of the bounded single files at ``paths``, and null for those at
    ``growing``, which may have many parts. All files are read together, however many there are.
    """

    def by_name(parts: DataFrame) -> GroupedData:
        return parts.groupBy(F.element_at(F.split("_metadata.file_path", "/"), -2).alias("file_name"))

    names = [(path.rstrip("/").rsplit("/", 1)[-1], path in paths) for path in (*paths, *growing)]
    parts = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load([*paths, *growing])
    sizes = by_name(parts).agg(F.sum("length").alias("bytes"))
    lines = by_name(spark.read.text([*paths, *growing], lineSep="\n")).agg(F.count(F.lit(1)).alias("lines"))
    texts = by_name(spark.read.text([*paths], wholetext=True)).agg(F.max("value").alias("content"))
    files = spark.createDataFrame(names, "file_name string, bounded boolean")
    for read in (sizes, lines, texts):
        files = files.join(F.broadcast(read), "file_name", "left")
    return files.select(
        "file_name",
        *[F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias(count) for count in ("bytes", "lines")],
        F.when(F.col("bounded"), F.coalesce(F.col("content"), F.lit(""))).alias("content"),
    )
