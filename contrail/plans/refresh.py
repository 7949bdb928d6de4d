"""Bringing the written report files up to date after a delivery of flight files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.plans.feed import write_flights_snapshot
from contrail.plans.reports import write_average_delay, write_flight_dates, write_popular_aircraft, write_top_airports
from contrail.sinks import written_files


def affected_years(merged: DataFrame) -> list[int]:
    """The years that delivered flights have in the snapshot ``merged``, or had before.

    A correction can move a flight to another year, and both years' reports then change. Years
    come from four characters, so there are few, however many flights were delivered.
    """
    years = merged.where("delivered").select(F.explode(F.array("report_year", "replaced_year")).alias("year"))
    return sorted(row.year for row in years.where("year is not null").distinct().collect())


def refresh_report_files(
    flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame, lines: DataFrame, snapshot_path: str, out_dir: str
) -> DataFrame:
    """Merge delivered ``lines`` into ``flights`` and rewrite the report files that they affect.

    The merged table is written once, to the new folder ``snapshot_path``; it is the ``flights`` of the
    next refresh. In ``out_dir`` the three yearly files of every affected year and the two files over all
    years are replaced; files of other years stay as they are. Delivering the same files again
    writes the same bytes. Returns one row per file written, as ``write_reports`` does.
    """
    merged = write_flights_snapshot(flights, lines, snapshot_path)
    bounded, dates = [*write_popular_aircraft(merged, aircrafts, airlines, out_dir)], []
    for year in affected_years(merged):
        of_year = merged.where(F.col("report_year") == year)
        bounded += [write_top_airports(of_year, year, out_dir), write_average_delay(of_year, airlines, year, out_dir)]
        dates.append(write_flight_dates(of_year, year, out_dir))
    return written_files(flights.sparkSession, bounded, growing=dates)
