"""Delay analytics: means by year, month, hour, origin and route, bands, percentiles, trends.

All of them use the delay rules of ``contrail.functions.clocks`` and the flight selection of
``contrail.operators.delays.scheduled_flights`` (a readable year and a scheduled departure;
cancelled flights stay and add 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import (
    arrival_lateness,
    blank,
    clock_minutes,
    departure_lateness,
    flight_delay,
    is_present,
    iso_year_month,
    year_of,
)
from contrail.operators.delays import delay_band, exact_percentiles, scheduled_flights, truncated_mean_delay


def average_delay_per_year(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Truncated mean delay per airline name for every year, computed in one pass."""
    per_code = truncated_mean_delay(scheduled_flights(flights), ["flight_year", "carrier_code"])
    names = airlines.select("carrier_code", "airline_name")
    return per_code.join(names, "carrier_code").select(
        F.col("flight_year").alias("year"), "airline_name", "avg_delay_minutes"
    )


def monthly_average_delay(flights: DataFrame) -> DataFrame:
    """Truncated mean delay per carrier and calendar month (dates starting ``YYYY-MM``)."""
    year, month = iso_year_month("flight_date")
    kept = flights.where(is_present("sched_dep")).select(
        blank("carrier_code").alias("carrier_code"), year.alias("year"), month.alias("month"), flight_delay().alias("delay")
    )
    return truncated_mean_delay(kept.where(F.col("year").isNotNull()), ["carrier_code", "year", "month"]).select(
        "carrier_code", "year", "month", "flights", "avg_delay_minutes"
    )


def carrier_on_time_by_route_month(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """The monthly punctuality scorecard of every carrier and route.

    Per carrier, origin, destination and month: flights, the share of them delayed more than
    ``threshold`` minutes and the truncated mean delay. Counted in one pass.
    """
    year, month = iso_year_month("flight_date")
    codes = ["carrier_code", "origin", "destination"]
    kept = flights.where(is_present("sched_dep")).select(
        *(blank(code).alias(code) for code in codes), year.alias("year"), month.alias("month"), flight_delay().alias("delay")
    )
    return kept.where(F.col("year").isNotNull()).groupBy(*codes, "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg((F.col("delay") > threshold).cast("int")).alias("late_share"),
        F.expr("cast(sum(delay) as bigint) div count(1)").alias("avg_delay_minutes"),
    )


def delay_distribution_by_carrier(flights: DataFrame, year: int) -> DataFrame:
    """Per carrier, the year's scheduled flights in each delay band present."""
    kept = scheduled_flights(flights, year)
    return kept.groupBy("carrier_code", delay_band("delay").alias("band")).agg(F.count(F.lit(1)).alias("flights"))


def flight_delay_minutes(flights: DataFrame) -> DataFrame:
    """Every flights row with its year, departure and arrival lateness and total delay."""
    return flights.select(
        "flight_id",
        "carrier_code",
        year_of("flight_date").alias("flight_year"),
        departure_lateness().alias("dep_late"),
        arrival_lateness().alias("arr_late"),
    ).withColumn("delay", F.col("dep_late") + F.col("arr_late"))


def late_flight_rate_by_carrier(flights: DataFrame, year: int, threshold: int = 15) -> DataFrame:
    """Per carrier, the share of the year's scheduled flights delayed more than ``threshold`` minutes."""
    kept = scheduled_flights(flights, year)
    return (
        kept.groupBy("carrier_code")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum((F.col("delay") > threshold).cast("int")).cast("bigint").alias("late"),
        )
        .withColumn("late_share", F.col("late") / F.col("flights"))
    )


def delay_by_departure_hour(flights: DataFrame, year: int) -> DataFrame:
    """Truncated mean delay by scheduled departure hour (hours above 23 are kept as read)."""
    kept = scheduled_flights(flights, year, carry=[F.floor(clock_minutes("sched_dep") / 60).cast("int").alias("hour")])
    return truncated_mean_delay(kept, ["hour"]).select("hour", "flights", "avg_delay_minutes")


def delay_by_origin(flights: DataFrame, year: int) -> DataFrame:
    """Truncated mean delay per departure airport for ``year``."""
    kept = scheduled_flights(flights, year, carry=[blank("origin").alias("origin")])
    return truncated_mean_delay(kept, ["origin"]).select("origin", "flights", "avg_delay_minutes")


def route_average_delay(flights: DataFrame, year: int) -> DataFrame:
    """Truncated mean delay per origin-destination route for ``year``, with its flights."""
    kept = scheduled_flights(
        flights, year, carry=[blank("origin").alias("origin"), blank("destination").alias("destination")]
    )
    return truncated_mean_delay(kept, ["origin", "destination"]).select(
        "origin", "destination", "flights", "avg_delay_minutes"
    )


def carrier_delay_rank_per_year(flights: DataFrame) -> DataFrame:
    """Each year, carriers ranked by truncated mean delay, least first; ties share a rank."""
    per = truncated_mean_delay(scheduled_flights(flights), ["flight_year", "carrier_code"])
    w = Window.partitionBy("flight_year").orderBy("avg_delay_minutes")
    return per.select(
        F.col("flight_year").alias("year"), "carrier_code", "avg_delay_minutes", F.rank().over(w).cast("int").alias("rank")
    )


def delay_percentiles_by_carrier(flights: DataFrame, year: int) -> DataFrame:
    """Exact median and 90th percentile of delay per carrier (value at position ceil(p * n))."""
    pct = exact_percentiles(scheduled_flights(flights, year), ["carrier_code"], "delay", {"p50": 0.5, "p90": 0.9})
    return pct.select("carrier_code", F.col("n").alias("flights"), F.col("p50").cast("int"), F.col("p90").cast("int"))


def overnight_schedules(flights: DataFrame) -> DataFrame:
    """Per carrier, flights scheduled to arrive before they depart on the clock.

    Their delays are distorted because midnight is not handled.
    """
    both = flights.where(is_present("sched_dep") & is_present("sched_arr"))
    return both.groupBy(blank("carrier_code").alias("carrier_code")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum((clock_minutes("sched_arr") < clock_minutes("sched_dep")).cast("int")).cast("bigint").alias("overnight"),
    )


def delay_hour_regression(flights: DataFrame, year: int) -> DataFrame:
    """Per carrier, the least-squares line of delay against scheduled departure hour.

    ``x`` is fractional hours of the scheduled departure; slope and intercept are null when
    all ``x`` are equal. The fit uses Spark's streaming covariance aggregates, so it combines
    map-side and never holds a carrier's flights in memory.
    """
    kept = scheduled_flights(flights, year, carry=[(clock_minutes("sched_dep") / F.lit(60.0)).alias("x")])
    return kept.groupBy("carrier_code").agg(
        F.count(F.lit(1)).alias("flights"),
        F.regr_slope(F.col("delay").cast("double"), "x").alias("slope"),
        F.regr_intercept(F.col("delay").cast("double"), "x").alias("intercept"),
    )


def yearly_delay_trend(flights: DataFrame) -> DataFrame:
    """Per carrier, the least-squares slope of its yearly mean delay (not truncated) over years.

    Each year weighs the same; the slope is null with fewer than two years.
    """
    per_year = (
        scheduled_flights(flights)
        .groupBy("carrier_code", "flight_year")
        .agg((F.sum("delay") / F.count(F.lit(1))).alias("mean"))
    )
    return per_year.groupBy("carrier_code").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.regr_slope("mean", F.col("flight_year").cast("double")).alias("slope"),
    )


def monthly_mean_delay(flights: DataFrame) -> DataFrame:
    """Exact (not truncated) mean delay per carrier and month, with the month index ``t``.

    ``t`` counts months from year 0 (``12 * year + month - 1``), so consecutive months differ
    by one across year ends.
    """
    year, month = iso_year_month("flight_date")
    kept = flights.where(is_present("sched_dep")).select(
        blank("carrier_code").alias("carrier_code"), year.alias("year"), month.alias("month"), flight_delay().alias("delay")
    )
    monthly = (
        kept.where(F.col("year").isNotNull())
        .groupBy("carrier_code", "year", "month")
        .agg((F.sum("delay") / F.count(F.lit(1))).alias("mean"))
    )
    return monthly.withColumn("t", (F.col("year") * 12 + F.col("month") - 1).cast("double"))


def delay_forecast_by_carrier(flights: DataFrame, horizon: int = 12) -> DataFrame:
    """Each carrier's monthly mean delay forecast for the ``horizon`` months after the data ends.

    The model is an additive decomposition fitted per carrier: a least-squares line through
    its monthly means over the month index, plus a calendar-month offset, the mean residual
    of the carrier's past months with that calendar month (0 for a month it never flew).
    A carrier with one month of history gets a flat line. The data ends at the last month
    any carrier flew. Everything is a grouped aggregate over at most one row per carrier
    and month, so the fit costs one pass over the flights and two small shuffles.

    Columns: ``carrier_code``, ``year``, ``month``, ``forecast_delay_minutes``,
    ``trend_per_month`` and ``history_months``.
    """
    monthly = monthly_mean_delay(flights)
    lines = monthly.groupBy("carrier_code").agg(
        F.count(F.lit(1)).cast("int").alias("history_months"),
        F.coalesce(F.regr_slope("mean", "t"), F.lit(0.0)).alias("trend_per_month"),
        F.avg("mean").alias("_mean_y"),
        F.avg("t").alias("_mean_t"),
    )
    lines = lines.withColumn("_intercept", F.col("_mean_y") - F.col("trend_per_month") * F.col("_mean_t"))
    fitted = F.col("_intercept") + F.col("trend_per_month") * F.col("t")
    offsets = (
        monthly.join(lines, "carrier_code")
        .groupBy("carrier_code", "month")
        .agg(F.avg(F.col("mean") - fitted).alias("_offset"))
    )
    # The last month of the data, as a scalar subquery evaluated once by Spark.
    end = monthly.agg(F.max("t").cast("int")).scalar()
    future = lines.select(
        "carrier_code",
        "trend_per_month",
        "history_months",
        "_intercept",
        F.explode(F.sequence(end + 1, end + int(horizon))).alias("t"),
    ).withColumn("t", F.col("t").cast("double"))
    future = future.withColumn("year", F.floor(F.col("t") / 12).cast("int")).withColumn(
        "month", (F.col("t") - F.col("year") * 12 + 1).cast("int")
    )
    return future.join(offsets, ["carrier_code", "month"], "left").select(
        "carrier_code",
        "year",
        "month",
        (fitted + F.coalesce("_offset", F.lit(0.0))).alias("forecast_delay_minutes"),
        "trend_per_month",
        "history_months",
    )
