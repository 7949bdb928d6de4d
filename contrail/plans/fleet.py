"""Aircraft and tail reports: credited tails, fleet mix, registrations and rotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import (
    arrival_lateness,
    blank,
    clock_minutes,
    departure_lateness,
    is_present,
    year_is,
    year_of,
)
from contrail.operators.tails import aircraft_types, credited_tails, type_counts
from contrail.operators.topk import top_aircraft_lists
from contrail.sources.tables import AIRCRAFT_FIELDS, FLIGHT_FIELDS


def flights_per_tail(flights: DataFrame) -> DataFrame:
    """Flights per tail over all years with the carrier each tail is credited to.

    Null and '' tails form one group ''. The credited carrier is the greatest code among
    the tail's rows.
    """
    return credited_tails(flights).select("tail_number", "carrier_code", "flights")


def shared_tails(flights: DataFrame) -> DataFrame:
    """Non-empty tails flown by more than one carrier, with the carrier credited in reports."""
    return (
        credited_tails(flights)
        .where((F.col("tail_number") != "") & (F.col("carriers") > 1))
        .select("tail_number", "carriers", "flights", F.col("carrier_code").alias("credited_carrier"))
    )


def fleet_type_counts(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Per credited carrier and aircraft type: matched tails and the flights they flew."""
    tails = credited_tails(flights).select("tail_number", "carrier_code", "flights")
    return type_counts(tails, aircrafts).select("carrier_code", "manufacturer", "model", "tails", "flights")


def popular_aircraft_by_carrier_per_year(flights: DataFrame, aircrafts: DataFrame, n: int = 5) -> DataFrame:
    """Per year and carrier, the ``n`` most-flown aircraft types as a text list.

    Within each year a tail is credited to the greatest carrier code among its rows of
    that year; rows without a readable year are left out.
    """
    dated = flights.select(year_of("flight_date").alias("year"), "tail_number", "carrier_code").where(
        F.col("year").isNotNull()
    )
    tails = credited_tails(dated, by=["year"]).select("year", "tail_number", "carrier_code", "flights")
    types = type_counts(tails, aircrafts, by=["year"])
    return top_aircraft_lists(types, ["year", "carrier_code"], n)


def manufacturer_share(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Per year, each manufacturer's share of the flights that have a registered aircraft.

    Flights are counted per (year, tail) before the join, so the join carries one row per
    tail and year instead of one per flight; heavily used tails collapse map-side.
    """
    per_tail = (
        flights.select(year_of("flight_date").alias("year"), blank("tail_number").alias("tail_number"))
        .where(F.col("year").isNotNull())
        .groupBy("year", "tail_number")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    makers = aircraft_types(aircrafts).select("tail_number", "manufacturer")
    per_maker = per_tail.join(makers, "tail_number").groupBy("year", "manufacturer").agg(F.sum("n").alias("flights"))
    year_total = F.sum("flights").over(Window.partitionBy("year"))
    return per_maker.select("year", "manufacturer", "flights", (F.col("flights") / year_total).alias("share"))


def busiest_tails(flights: DataFrame, year: int, n: int = 10) -> DataFrame:
    """The ``n`` tails with most flights in ``year`` (cancelled included), ranked 1..n."""
    counts = (
        flights.where(year_is("flight_date", year) & is_present("tail_number"))
        .groupBy("tail_number")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    order = [F.desc("flights"), F.asc("tail_number")]
    top = counts.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one window partition is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "tail_number", "flights")


def tail_rotation_delay_carryover(flights: DataFrame, year: int) -> DataFrame:
    """For consecutive same-day flights of one aircraft, the previous arrival lateness next to
    the next departure lateness.

    Exact repeated rows count once. Flights are ordered within (tail, date as stored) by
    scheduled departure minutes, then flight id, then the remaining columns.
    """
    kept = (
        flights.where(year_is("flight_date", year) & is_present("tail_number") & is_present("actual_dep"))
        .distinct()
        .withColumn("_sched", clock_minutes("sched_dep"))
        .withColumn("_dep_late", departure_lateness())
        .withColumn("_arr_late", arrival_lateness())
    )
    rest = [c for c in FLIGHT_FIELDS if c not in ("flight_id", "tail_number", "flight_date")]
    w = Window.partitionBy("tail_number", "flight_date").orderBy(
        "_sched", "flight_id", *[F.col(c).asc_nulls_first() for c in rest]
    )
    return (
        kept.select(
            "tail_number",
            "flight_date",
            "flight_id",
            F.lag("flight_id").over(w).alias("prev_flight_id"),
            F.lag("_arr_late").over(w).alias("prev_arr_late"),
            F.col("_dep_late").alias("dep_late"),
            F.row_number().over(w).alias("_pos"),
        )
        .where(F.col("_pos") > 1)
        .drop("_pos")
    )


def idle_aircraft(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Registered tails that never appear in flights, with their smallest manufacturer and model."""
    flown = flights.select("tail_number").where(F.col("tail_number").isNotNull()).distinct()
    return (
        aircrafts.join(flown, "tail_number", "left_anti")
        .groupBy("tail_number")
        .agg(F.min("manufacturer").alias("manufacturer"), F.min("model").alias("model"))
    )


def unknown_tails(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Non-empty tails flown but never registered, with their flights and distinct carriers."""
    registered = aircrafts.select("tail_number").distinct()
    return (
        credited_tails(flights)
        .where(F.col("tail_number") != "")
        .join(registered, "tail_number", "left_anti")
        .select("tail_number", "flights", "carriers")
    )


def duplicate_tail_registrations(aircrafts: DataFrame) -> DataFrame:
    """Tails registered more than once, with the number of distinct (manufacturer, model) pairs."""
    return (
        aircrafts.groupBy("tail_number")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count_distinct(F.struct(blank("manufacturer"), blank("model"))).cast("int").alias("types"),
        )
        .where(F.col("registrations") > 1)
    )


def _issue_date(c: str) -> F.Column:
    text = F.col(c)
    return F.when(
        text.rlike(r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"), F.try_to_date(text, "MM/dd/yyyy")
    )


def current_aircraft_registry(aircrafts: DataFrame) -> DataFrame:
    """One current registration per tail, with how many distinct registrations it has.

    The current row has the latest readable ``MM/DD/YYYY`` issue date (unreadable dates rank
    lowest); remaining ties go to the greatest (model, manufacturer, aircraft_type, status,
    year, engine_type, aircraft_category, issue_date), nulls lowest. Exact repeats count once.
    """
    tie_break = ["model", "manufacturer", "aircraft_type", "status", "year", "engine_type", "aircraft_category", "issue_date"]
    rows = aircrafts.select(*AIRCRAFT_FIELDS).distinct()
    # Structs compare field by field with nulls lowest, so the greatest struct is the pick.
    ranked = F.struct(_issue_date("issue_date").alias("_issued"), *[F.col(c) for c in tie_break])
    picked = rows.groupBy("tail_number").agg(
        F.max(ranked).alias("_best"), F.count(F.lit(1)).alias("registrations")
    )
    return picked.select(
        *[F.col(c) if c == "tail_number" else F.col("_best")[c].alias(c) for c in AIRCRAFT_FIELDS], "registrations"
    )


def write_registry(registry: DataFrame, path: str) -> DataFrame:
    """Write the registry as a Parquet table at ``path``, replacing any previous run, and read it back."""
    registry.write.mode("overwrite").parquet(path)
    return registry.sparkSession.read.schema(registry.schema).parquet(path)
