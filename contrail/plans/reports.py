"""The airline reports: busiest airports, average delay and most popular aircraft types.

Each function maps input DataFrames to the report DataFrame and does no I/O; the
``write_*`` functions write the tab-separated report files.

The reports keep some statistical quirks on purpose, so that their figures stay comparable
with earlier runs:

* the year test reads only the first four characters of the date, so an impossible date
  such as ``1997-13-45`` still counts for 1997;
* the delay report keeps cancelled flights (they add 0 minutes and 1 flight) and drops
  flights without a scheduled departure;
* the clock rules of ``contrail.functions.clocks`` apply (no midnight handling, a clock
  without three tokens is 0 minutes);
* the aircraft report credits each tail's flights to one carrier, the greatest code among
  its rows, and counts all years and cancelled flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import blank, is_present, two_digit_year, year_is, year_of
from contrail.operators.delays import scheduled_flights, truncated_mean_delay
from contrail.operators.tails import credited_tails, type_counts
from contrail.operators.topk import top_aircraft_lists
from contrail.sinks import tsv_line, write_tsv, written_files


def departed_in_year(flights: DataFrame, year: int) -> DataFrame:
    """Flights of ``year`` that actually departed (non-empty actual departure)."""
    return flights.where(year_is("flight_date", year) & is_present("actual_dep"))


def departures_by_airport(flights: DataFrame, year: int) -> DataFrame:
    """Departed flights per origin in ``year``; '' (or null) is an origin like any other."""
    return (
        departed_in_year(flights, year)
        .groupBy(blank("origin").alias("origin"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def top_airports(flights: DataFrame, year: int, n: int = 3) -> DataFrame:
    """The ``n`` origins with most departed flights in ``year``, ties by origin ascending.

    Planned as a partial count per task, one shuffle of per-origin counts and a top-n
    merge (``TakeOrderedAndProject``); a hot origin is collapsed before the shuffle.
    """
    return departures_by_airport(flights, year).orderBy(F.desc("departures"), F.asc("origin")).limit(n)


def average_delay_by_carrier_code(flights: DataFrame, year: int) -> DataFrame:
    """Truncated mean delay per carrier code of ``year``'s scheduled flights."""
    kept = scheduled_flights(flights, year)
    return truncated_mean_delay(kept, ["carrier_code"]).select(
        "carrier_code", "flights", "total_delay", "avg_delay_minutes"
    )


def average_delay(flights: DataFrame, airlines: DataFrame, year: int) -> DataFrame:
    """Truncated mean delay per airline name, sorted by name then value.

    The mean is computed per carrier code before the name lookup, so the join sees one row
    per code. Codes without an airlines row vanish; a code listed twice gives two rows, and
    two codes sharing a name give two rows.
    """
    per_code = average_delay_by_carrier_code(flights, year).select("carrier_code", "avg_delay_minutes")
    names = airlines.select("carrier_code", "airline_name")
    return (
        per_code.join(names, "carrier_code")
        .select("airline_name", "avg_delay_minutes")
        .orderBy("airline_name", "avg_delay_minutes")
    )


def popular_aircraft_by_carrier(flights: DataFrame, aircrafts: DataFrame, n: int = 5) -> DataFrame:
    """Per credited carrier, its ``n`` most-flown aircraft types over all years as one text.

    Items read ``manufacturer model count``; ties go to manufacturer, then model. Carriers
    missing from airlines are kept; carriers with no registered tail have no row.
    """
    tails = credited_tails(flights.select("tail_number", "carrier_code"))
    types = type_counts(tails.select("tail_number", "carrier_code", "flights"), aircrafts)
    return top_aircraft_lists(types, ["carrier_code"], n)


def popular_aircraft_named(lists: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per-carrier aircraft lists keyed by airline name, sorted by name then list."""
    names = airlines.select("carrier_code", "airline_name")
    return (
        lists.join(names, "carrier_code")
        .select("airline_name", "top_aircraft")
        .orderBy("airline_name", "top_aircraft")
    )


def popular_aircraft(flights: DataFrame, aircrafts: DataFrame, airlines: DataFrame, n: int = 5) -> DataFrame:
    """Per airline name, its ``n`` most-flown aircraft types over all years, sorted by name.

    The top-n cut happens per carrier code before the name lookup.
    """
    return popular_aircraft_named(popular_aircraft_by_carrier(flights, aircrafts, n), airlines)


def flight_dates(flights: DataFrame, year: int) -> DataFrame:
    """Every flights row dated in ``year``: the date as stored and its year.

    Repeats and cancelled flights stay; rows whose date gives no year are left out (see
    ``rejected_dates``).
    """
    return flights.where(year_is("flight_date", year)).select(
        "flight_date", year_of("flight_date").alias("flight_year")
    )


def rejected_dates(flights: DataFrame) -> DataFrame:
    """Flights rows whose date gives no year, for inspection."""
    return flights.where(year_of("flight_date").isNull()).select("flight_id", "flight_date")


def two_digit_year_dates(flights: DataFrame, yy: int = 17) -> DataFrame:
    """Flights rows whose date ends in the two-digit year ``yy`` (no century, format unchecked)."""
    y2 = two_digit_year("flight_date")
    return flights.where(y2 == yy).select("flight_date", y2.alias("flight_year2"))


def write_top_airports(flights: DataFrame, year: int, out_dir: str, n: int = 3) -> str:
    path = f"{out_dir.rstrip('/')}/TopThreeAirportsFinal-{year}.txt"
    write_tsv(top_airports(flights, year, n), path, order_by=[F.desc("departures"), "origin"])
    return path


def write_average_delay(flights: DataFrame, airlines: DataFrame, year: int, out_dir: str) -> str:
    path = f"{out_dir.rstrip('/')}/AverageFlightDelayPerAirline-{year}.txt"
    write_tsv(average_delay(flights, airlines, year), path, order_by=["airline_name", "avg_delay_minutes"])
    return path


def write_popular_aircraft(
    flights: DataFrame, aircrafts: DataFrame, airlines: DataFrame, out_dir: str, n: int = 5
) -> tuple[str, str]:
    """Write the per-carrier lists and the per-airline report from one computation.

    The per-carrier lists are persisted, written, then joined to airline names and written
    again, so the flights scan and aggregation run once for both files.
    """
    out = out_dir.rstrip("/")
    lists = popular_aircraft_by_carrier(flights, aircrafts, n).persist()
    try:
        by_carrier = f"{out}/MostPopularAircraftTypeTest.txt"
        write_tsv(lists, by_carrier, order_by=["carrier_code", "top_aircraft"])
        by_name = f"{out}/MostPopularAircraftType.txt"
        write_tsv(popular_aircraft_named(lists, airlines), by_name, order_by=["airline_name", "top_aircraft"])
    finally:
        lists.unpersist()
    return by_carrier, by_name


def write_flight_dates(flights: DataFrame, year: int, out_dir: str) -> str:
    """Write the year's flight dates; the output grows with the input, so it keeps many files."""
    path = f"{out_dir.rstrip('/')}/TestingDates-{year}.txt"
    write_tsv(flight_dates(flights, year), path, single_file=False)
    return path


def write_reports(flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame, year: int, out_dir: str) -> DataFrame:
    """Write every report file, replacing those of an earlier run, and read them back.

    One row per file: ``file_name``, ``bytes``, ``lines`` and ``content`` (null for the flight
    dates, which grow with the input).
    """
    bounded = [
        write_top_airports(flights, year, out_dir),
        write_average_delay(flights, airlines, year, out_dir),
        *write_popular_aircraft(flights, aircrafts, airlines, out_dir),
    ]
    return written_files(flights.sparkSession, bounded, growing=[write_flight_dates(flights, year, out_dir)])


def report_lines(flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame, year: int) -> DataFrame:
    """The text lines of the three sorted reports as they are written to their files.

    One row per line: ``report``, ``line_no`` (from 1, in file order) and ``line``. Every
    report is bounded by the number of airlines, so numbering them in one window is cheap.
    """
    parts = [
        ("top_airports", top_airports(flights, year), [F.desc("departures"), F.asc("origin")]),
        ("average_delay", average_delay(flights, airlines, year), [F.asc("airline_name"), F.asc("avg_delay_minutes")]),
        ("popular_aircraft", popular_aircraft(flights, aircrafts, airlines), [F.asc("airline_name"), F.asc("top_aircraft")]),
    ]
    frames = []
    for name, df, order in parts:
        w = Window.partitionBy(F.lit(name)).orderBy(*order)
        frames.append(
            df.select(
                F.lit(name).alias("report"),
                F.row_number().over(w).cast("int").alias("line_no"),
                tsv_line(df.columns).alias("line"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
