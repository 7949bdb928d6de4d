"""Per-column profile of a table: rows, nulls, empty strings and distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``rows``, ``nulls``, ``empties`` ('' values) and ``distinct_values``.

    The table is unpivoted to (column, value) and counted per pair with a map-side partial
    aggregate, then summarised per column, so every column is profiled in one scan and one
    shuffle of distinct pairs. Values are compared exactly, as stored. Non-string columns are
    compared through their text form and have no empties.
    """
    pairs = []
    for field in df.schema.fields:
        as_text = F.col(field.name).cast("string")
        is_text = isinstance(field.dataType, T.StringType)
        pairs.append(
            F.struct(
                F.lit(field.name).alias("column"),
                as_text.alias("value"),
                F.lit(is_text).alias("is_text"),
            )
        )
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    counted = long.groupBy("column", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    profile = counted.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("is_text") & (F.col("value") == ""), F.col("n"))), F.lit(0)).alias("empties"),
        F.count("value").alias("distinct_values"),
    )
    # An empty table has a row for each column as well.
    names = df.sparkSession.createDataFrame([(name,) for name in df.columns], "column string")
    return names.join(profile, "column", "left").fillna(0)
