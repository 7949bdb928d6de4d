"""Top-k per group and ordered text lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import aircraft_label, bracketed_list


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_cols`` order, numbered 1..n.

    ``row_number`` never lets ties add rows. Spark plans the filter as a
    ``WindowGroupLimit`` on both sides of the shuffle, so each task keeps at most ``n``
    rows per group before sending them.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def ranked_text_list(df: DataFrame, group_cols: Sequence[str], rank_col: str, label: Column, out_col: str) -> DataFrame:
    """One ``[a, b, c]`` string per group, items in ``rank_col`` order.

    ``collect_list`` alone guarantees no order, so items are collected with their rank and
    sorted. Use it after ``top_n_per_group``: a list holds at most ``n`` items.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), label.alias("label"))))
    return df.groupBy(*group_cols).agg(bracketed_list(F.transform(items, lambda x: x["label"])).alias(out_col))


def top_aircraft_lists(type_counts: DataFrame, group_cols: Sequence[str], n: int = 5) -> DataFrame:
    """The ``n`` most-flown aircraft types per group as ``[manufacturer model count, ...]``.

    Ties are broken by manufacturer, then model, ascending.
    """
    top = top_n_per_group(type_counts, group_cols, [F.desc("flights"), "manufacturer", "model"], n, "_rank")
    label = aircraft_label("manufacturer", "model", "flights")
    return ranked_text_list(top, group_cols, "_rank", label, "top_aircraft")
