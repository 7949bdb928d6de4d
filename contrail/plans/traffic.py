"""Traffic reports: departures and arrivals by airport, route, carrier and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import blank, digits_value, is_present, iso_date_prefix, year_is, year_of
from contrail.operators.topk import top_n_per_group
from contrail.plans.reports import departed_in_year, departures_by_airport


def departed_with_year(flights: DataFrame) -> DataFrame:
    """Flights that actually departed and have a readable year, with column ``year``."""
    return flights.where(is_present("actual_dep")).withColumn("year", year_of("flight_date")).where(
        F.col("year").isNotNull()
    )


def busiest_routes(flights: DataFrame, year: int, n: int = 10) -> DataFrame:
    """The ``n`` origin-destination routes with most departed flights in ``year``.

    A route and its reverse are different; ties go to origin, then destination.
    """
    counts = (
        departed_in_year(flights, year)
        .groupBy(blank("origin").alias("origin"), blank("destination").alias("destination"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    return counts.orderBy(F.desc("departures"), "origin", "destination").limit(n)


def arrivals_by_airport(flights: DataFrame, year: int) -> DataFrame:
    """Flights that actually arrived per destination in ``year`` (diverted and cancelled drop out)."""
    return (
        flights.where(year_is("flight_date", year) & is_present("actual_arr"))
        .groupBy(blank("destination").alias("destination"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Per year and airport, departures (from origins) and arrivals (at destinations).

    Each flight row is turned into at most two airport events in the same scan, then all
    events are counted in one aggregate, so both ends share one shuffle.
    """
    dated = flights.select(
        year_of("flight_date").alias("year"),
        F.array(
            F.struct(blank("origin").alias("airport"), is_present("actual_dep").cast("int").alias("dep"), F.lit(0).alias("arr")),
            F.struct(blank("destination").alias("airport"), F.lit(0).alias("dep"), is_present("actual_arr").cast("int").alias("arr")),
        ).alias("events"),
    ).where(F.col("year").isNotNull())
    events = dated.select("year", F.explode("events").alias("e")).select("year", "e.*").where(
        (F.col("dep") + F.col("arr")) > 0
    )
    return events.groupBy("year", "airport").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )


def carrier_airport_departures(flights: DataFrame, year: int) -> DataFrame:
    """Departed flights per carrier and origin in ``year``, with the share of the carrier's total."""
    counts = (
        departed_in_year(flights, year)
        .groupBy(blank("carrier_code").alias("carrier_code"), blank("origin").alias("origin"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    carrier_total = F.sum("departures").over(Window.partitionBy("carrier_code"))
    return counts.withColumn("carrier_share", F.col("departures") / carrier_total)


def airport_departure_share(flights: DataFrame, year: int) -> DataFrame:
    """Each origin's share of the year's departed flights.

    The total is a scalar subquery over the per-origin counts, evaluated once and shared by
    every task; no row is gathered into a single partition.
    """
    counts = departures_by_airport(flights, year)
    total = counts.agg(F.sum("departures")).scalar()
    return counts.select("origin", "departures", (F.col("departures") / total).alias("share"))


def top_airports_per_year(flights: DataFrame, n: int = 3) -> DataFrame:
    """For every year, the ``n`` origins with most departed flights, ranked 1..n."""
    counts = (
        departed_with_year(flights)
        .groupBy("year", blank("origin").alias("origin"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    top = top_n_per_group(counts, ["year"], [F.desc("departures"), F.asc("origin")], n, "rank")
    return top.select("year", "rank", "origin", "departures")


def year_over_year_departures(flights: DataFrame) -> DataFrame:
    """Per origin and year, departures next to the previous year's (0 if none) and the change."""
    counts = (
        departed_with_year(flights)
        .groupBy(blank("origin").alias("origin"), "year")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    year_before = Window.partitionBy("origin").orderBy("year").rangeBetween(-1, -1)
    return (
        counts.withColumn("prev_departures", F.coalesce(F.sum("departures").over(year_before), F.lit(0)))
        .withColumn("change", F.col("departures") - F.col("prev_departures"))
        .select("origin", "year", "departures", "prev_departures", "change")
    )


def daily_cumulative_departures(flights: DataFrame, year: int) -> DataFrame:
    """Per origin and day of ``year``, the day's departures and the running total since 1 January.

    Days come from dates whose first ten characters name a real ``YYYY-MM-DD`` day. The
    running sum runs over per-day counts, at most 366 rows per origin.
    """
    day = iso_date_prefix("flight_date")
    counts = (
        flights.where(year_is("flight_date", year) & is_present("actual_dep"))
        .select(blank("origin").alias("origin"), day.alias("day"))
        .where(F.year("day") == year)
        .groupBy("origin", "day")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    running = Window.partitionBy("origin").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("cumulative", F.sum("departures").over(running))


def departures_rollup(flights: DataFrame) -> DataFrame:
    """Departed flights per (year, carrier), per year (carrier null) and in total (both null)."""
    counts = (
        departed_with_year(flights)
        .groupBy("year", blank("carrier_code").alias("carrier_code"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    years = counts.groupBy("year").agg(F.sum("departures").alias("departures"))
    total = counts.agg(F.coalesce(F.sum("departures"), F.lit(0)).alias("departures"))
    return counts.unionByName(years, allowMissingColumns=True).unionByName(total, allowMissingColumns=True)


def cancelled_flights_by_carrier(flights: DataFrame) -> DataFrame:
    """Per year and carrier, all flights and how many never departed."""
    dated = flights.withColumn("year", year_of("flight_date")).where(F.col("year").isNotNull())
    return dated.groupBy("year", blank("carrier_code").alias("carrier_code")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum((~is_present("actual_dep")).cast("int")).cast("bigint").alias("cancelled"),
    )


def diverted_flights_by_carrier(flights: DataFrame) -> DataFrame:
    """Per year and carrier, departed flights and those of them that never arrived."""
    return (
        departed_with_year(flights)
        .groupBy("year", blank("carrier_code").alias("carrier_code"))
        .agg(
            F.count(F.lit(1)).alias("departed"),
            F.sum((~is_present("actual_arr")).cast("int")).cast("bigint").alias("diverted"),
        )
    )


def carrier_distance_flown(flights: DataFrame) -> DataFrame:
    """Per year and carrier: departed flights, miles flown and flights lacking a usable distance."""
    miles = digits_value("distance")
    return (
        departed_with_year(flights)
        .groupBy("year", blank("carrier_code").alias("carrier_code"))
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.coalesce(F.sum(miles), F.lit(0)).cast("bigint").alias("miles"),
            F.sum(miles.isNull().cast("int")).cast("bigint").alias("missing_distance"),
        )
    )


def route_distance_conflicts(flights: DataFrame) -> DataFrame:
    """Routes whose flights disagree on distance: the usual value, the number of values and
    how many rows differ from it. Ties for the usual value go to the smaller distance.
    """
    values = (
        flights.select(
            blank("origin").alias("origin"), blank("destination").alias("destination"), digits_value("distance").alias("v")
        )
        .where(F.col("v").isNotNull())
        .groupBy("origin", "destination", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    routes = values.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("n").alias("usable"),
        F.max(F.struct(F.col("n"), (-F.col("v")).alias("neg_v"))).alias("best"),
    )
    return routes.where(F.col("distinct_values") >= 2).select(
        "origin",
        "destination",
        (-F.col("best.neg_v")).alias("distance"),
        "distinct_values",
        (F.col("usable") - F.col("best.n")).alias("off_rows"),
    )


def flight_number_collisions(flights: DataFrame) -> DataFrame:
    """(carrier, flight number, date, origin) keys used by more than one flight id.

    Counted in two steps, per (key, flight id) then per key, so both steps combine map-side.
    """
    key = ["carrier_code", "flight_number", "flight_date", "origin"]
    per_id = flights.select(*[blank(c).alias(c) for c in key], "flight_id").groupBy(*key, "flight_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_id.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("flight_ids"), F.sum("n").alias("rows"))
        .where(F.col("flight_ids") >= 2)
    )
