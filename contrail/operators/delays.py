"""Delay aggregates: truncated means, bands and exact percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import blank, flight_delay, is_present, year_is, year_of

# Delay bands in minutes: (label, lowest delay in the band).
DELAY_BANDS = (("0", 0), ("1-15", 1), ("16-60", 16), ("61-180", 61), ("181+", 181))


def scheduled_flights(
    flights: DataFrame, year: int | None = None, carry: Sequence[str | Column] = ()
) -> DataFrame:
    """Flights kept by the delay reports, with ``flight_year``, ``carrier_code`` and ``delay``.

    Kept: a readable year (equal to ``year`` when given) and a non-empty scheduled departure.
    Cancelled flights stay and add 0 to the sum and 1 to the count. ``carry`` names extra
    flights columns (or expressions) to keep; it must not repeat ``carrier_code``.
    """
    df = flights
    if year is not None:
        df = df.where(year_is("flight_date", year))
    df = df.where(is_present("sched_dep"))
    out = df.select(
        *carry,
        year_of("flight_date").alias("flight_year"),
        blank("carrier_code").alias("carrier_code"),
        flight_delay().alias("delay"),
    )
    return out.where(F.col("flight_year").isNotNull())


def truncated_mean_delay(df: DataFrame, group_cols: Sequence[str | Column], delay: str = "delay") -> DataFrame:
    """Per group: ``flights``, ``total_delay`` and ``avg_delay_minutes`` = floor(total / flights).

    Sums and counts are 64-bit; the division is integral, not a rounded average.
    """
    return (
        df.groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("flights"), F.sum(delay).cast("bigint").alias("total_delay"))
        .withColumn("avg_delay_minutes", F.expr("total_delay div flights"))
    )


def delay_band(delay: Column | str) -> Column:
    d = F.col(delay) if isinstance(delay, str) else delay
    expr = None
    for label, low in reversed(DELAY_BANDS):
        expr = F.when(d >= low, F.lit(label)) if expr is None else expr.when(d >= low, F.lit(label))
    return expr


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Exact percentiles per group: the value at 1-based position ceil(p * n) in ascending order.

    Values are first counted per (group, value) with a map-side partial aggregate, so the
    shuffle carries one row per distinct value instead of one per flight, and a hot group
    never lands whole in one task. A running sum over each group's distinct values then
    finds the position. Columns: ``group_cols``..., ``n`` and one per percentile name.
    """
    hist = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*group_cols))
    )
    aggs = [F.first("_n").alias("n")]
    for name, p in percentiles.items():
        frac = Fraction(str(p))
        target = F.expr(f"(_n * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}")
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return hist.groupBy(*group_cols).agg(*aggs)
