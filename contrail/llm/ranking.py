"""Numbering the rows of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(
    rows: DataFrame, group: str, order: str | None = None, slices: int = 64, item: str | None = None
) -> DataFrame:
    """``rows`` with ``position``, the row's number within its ``group``, from 0 without gaps.

    A plain ``row_number`` puts a whole group into one task. Here a group is cut into slices by a
    hash of the row: the slices are counted, each slice starts where the ones before it end, and
    only the rows of one slice are sorted together. ``order`` names an integer column to number
    by first; rows equal in it keep a fixed but arbitrary order. With ``item``, a column that tells apart
    the rows of a group, all groups have their common items in the same order. ``group`` must not be null.
    Equal rows are interchangeable. ``rows`` is read twice, so pass a stored frame.
    """
    chunk = F.col(order) if order else F.lit(0)
    cut = rows.withColumns(
        {"_chunk": chunk, "_slice": F.pmod(F.xxhash64(*([item] if item else rows.columns)), F.lit(slices)).cast("int")}
    )
    keys = [group, "_chunk", "_slice"]
    before = Window.partitionBy(group).orderBy("_chunk", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys).orderBy(*rows.columns)
    return cut.join(starts, keys).select(
        *rows.columns, (F.col("_start") + F.row_number().over(within) - 1).alias("position")
    )
