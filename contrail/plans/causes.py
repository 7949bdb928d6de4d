"""Reported causes of delays and cancellations, per year and carrier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import blank, year_of

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def cleaned_cause() -> Column:
    """The cause without outer blanks, in capitals; null reads as ''."""
    return F.translate(F.trim(blank("cause")), LOWER, UPPER)


def flights_with_year(flights: DataFrame, *more: str) -> DataFrame:
    """``flight_id``, ``year``, ``carrier_code`` and ``more`` of the flights with a year, copies once."""
    year = year_of("flight_date").alias("year")
    return flights.select("flight_id", year, blank("carrier_code").alias("carrier_code"), *more).where("year is not null").distinct()


def delay_causes_by_carrier(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """How many minutes of delay each cause accounts for, and its share of the carrier's year.

    A later report on the same flight and cause replaces the earlier one. Minutes that are not one
    to nine digits count as 0. Reports on flights that are unknown or have no year are left out.
    """
    minutes = F.when(F.col("minutes").rlike(r"^[0-9]{1,9}\z"), F.col("minutes").cast("bigint")).otherwise(0)
    last = (
        reports.where("kind = 'delay'")
        .groupBy("flight_id", cleaned_cause().alias("cause"))
        .agg(F.max(F.struct("report_id", minutes.alias("minutes"))).alias("last"))
    )
    sums = (
        last.join(flights_with_year(flights), "flight_id")
        .groupBy("year", "carrier_code", "cause")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("last.minutes").alias("minutes"))
    )
    total = F.sum("minutes").over(Window.partitionBy("year", "carrier_code"))
    return sums.withColumn("minutes_share", F.when(total > 0, F.col("minutes") / total))


def cancellation_reasons_by_carrier(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """Cancelled flights by the reason last reported for them, '' where there is none.

    Every flight with a year that never departed counts once.
    """
    cancelled = flights_with_year(flights.where(blank("actual_dep") == ""))
    last = (
        reports.where("kind = 'cancellation'")
        .groupBy("flight_id")
        .agg(F.max(F.struct("report_id", cleaned_cause().alias("reason"))).alias("last"))
    )
    reason = F.coalesce("last.reason", F.lit("")).alias("reason")
    return cancelled.join(last, "flight_id", "left").groupBy("year", "carrier_code", reason).agg(
        F.count(F.lit(1)).alias("cancelled")
    )
