"""Runnable jobs: one function per query, taking a session and the folder of the tables.

Each job reads ``<tables_dir>/<table>.parquet`` and returns the result DataFrame lazily;
parameters take their documented defaults. These are the entry points a scheduler calls;
the functions they wrap take DataFrames and can be composed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.lineage import scratch_path
from contrail.plans import (
    approximate,
    causes,
    connections,
    delays,
    feed,
    fleet,
    history,
    models,
    network,
    quality,
    refresh,
    reports,
    traffic,
    wide,
)
from contrail.sources.tables import AirlineTables

# The year the yearly reports use when none is given: the last full year of the data.
DEFAULT_YEAR = 2019


def airline_tables(spark: SparkSession, tables_dir: str) -> AirlineTables:
    return AirlineTables(spark, tables_dir)


def top_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_airports(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR, 3)


def average_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return reports.average_delay(t.flights, t.airlines, DEFAULT_YEAR)


def popular_aircraft_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return reports.popular_aircraft_by_carrier(t.flights, t.aircrafts, 5)


def popular_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return reports.popular_aircraft(t.flights, t.aircrafts, t.airlines, 5)


def flight_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flight_dates(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def rejected_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rejected_dates(airline_tables(spark, tables_dir).flights)


def two_digit_year_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.two_digit_year_dates(airline_tables(spark, tables_dir).flights, 17)


def average_delay_by_carrier_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_delay_by_carrier_code(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def departures_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.departures_by_airport(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def report_lines_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return reports.report_lines(t.flights, t.airlines, t.aircrafts, DEFAULT_YEAR)


def flights_per_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.flights_per_tail(airline_tables(spark, tables_dir).flights)


def shared_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.shared_tails(airline_tables(spark, tables_dir).flights)


def fleet_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return fleet.fleet_type_counts(t.flights, t.aircrafts)


def popular_aircraft_by_carrier_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return fleet.popular_aircraft_by_carrier_per_year(t.flights, t.aircrafts)


def manufacturer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return fleet.manufacturer_share(t.flights, t.aircrafts)


def busiest_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.busiest_tails(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR, 10)


def tail_rotation_delay_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.tail_rotation_delay_carryover(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def idle_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return fleet.idle_aircraft(t.flights, t.aircrafts)


def unknown_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return fleet.unknown_tails(t.flights, t.aircrafts)


def duplicate_tail_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.duplicate_tail_registrations(airline_tables(spark, tables_dir).aircrafts)


def current_aircraft_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry as written to a new folder on the cluster's shared storage."""
    registry = fleet.current_aircraft_registry(airline_tables(spark, tables_dir).aircrafts)
    return fleet.write_registry(registry, scratch_path(spark, "registry"))


def busiest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.busiest_routes(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR, 10)


def arrivals_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.arrivals_by_airport(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def airport_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.airport_traffic(airline_tables(spark, tables_dir).flights)


def carrier_airport_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.carrier_airport_departures(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def airport_departure_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.airport_departure_share(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def top_airports_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_airports_per_year(airline_tables(spark, tables_dir).flights, 3)


def year_over_year_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.year_over_year_departures(airline_tables(spark, tables_dir).flights)


def daily_cumulative_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_cumulative_departures(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def departures_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.departures_rollup(airline_tables(spark, tables_dir).flights)


def cancelled_flights_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.cancelled_flights_by_carrier(airline_tables(spark, tables_dir).flights)


def diverted_flights_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.diverted_flights_by_carrier(airline_tables(spark, tables_dir).flights)


def carrier_distance_flown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.carrier_distance_flown(airline_tables(spark, tables_dir).flights)


def route_distance_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.route_distance_conflicts(airline_tables(spark, tables_dir).flights)


def flight_number_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.flight_number_collisions(airline_tables(spark, tables_dir).flights)


def average_delay_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return delays.average_delay_per_year(t.flights, t.airlines)


def monthly_average_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.monthly_average_delay(airline_tables(spark, tables_dir).flights)


def delay_distribution_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_distribution_by_carrier(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def flight_delay_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.flight_delay_minutes(airline_tables(spark, tables_dir).flights)


def late_flight_rate_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.late_flight_rate_by_carrier(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def delay_by_departure_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_by_departure_hour(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def delay_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_by_origin(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def route_average_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.route_average_delay(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def carrier_delay_rank_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.carrier_delay_rank_per_year(airline_tables(spark, tables_dir).flights)


def delay_percentiles_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_percentiles_by_carrier(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def overnight_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.overnight_schedules(airline_tables(spark, tables_dir).flights)


def delay_hour_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_hour_regression(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def yearly_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.yearly_delay_trend(airline_tables(spark, tables_dir).flights)


def profile_flights_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.profile_flights_columns(airline_tables(spark, tables_dir).flights)


def airline_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.airline_code_conflicts(airline_tables(spark, tables_dir).airlines)


def unknown_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return quality.unknown_carriers(t.flights, t.airlines)


def duplicate_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_flight_rows(airline_tables(spark, tables_dir).flights)


def date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.date_format_profile(airline_tables(spark, tables_dir).flights)


def clock_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clock_format_profile(airline_tables(spark, tables_dir).flights)


def typed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.typed_flights(airline_tables(spark, tables_dir).flights)


def ingest_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed rows as written to a new folder on the cluster's shared storage."""
    return feed.write_flight_lines(airline_tables(spark, tables_dir).flight_lines, scratch_path(spark, "feed"))[0]


def quarantine_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected lines as written to a new folder on the cluster's shared storage."""
    return feed.write_flight_lines(airline_tables(spark, tables_dir).flight_lines, scratch_path(spark, "feed"))[1]


def upsert_flight_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return feed.upsert_flight_corrections(t.flights, t.flight_lines)


def refresh_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report files after all deliveries, in a new folder on the cluster's shared storage."""
    t, root = airline_tables(spark, tables_dir), scratch_path(spark, "refresh")
    return refresh.refresh_report_files(
        t.flights, t.airlines, t.aircrafts, t.flight_lines, f"{root}/flights", f"{root}/reports"
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.redelivered_files(airline_tables(spark, tables_dir).flight_lines)


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_file_summary(airline_tables(spark, tables_dir).flight_lines)


def late_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.late_flight_lines(airline_tables(spark, tables_dir).flight_lines)


def approx_distinct_tails_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_tails_per_carrier(airline_tables(spark, tables_dir).flights)


def approx_median_delay_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_median_delay_by_carrier(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def approx_top_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_top_airports(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def sampled_average_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.sampled_average_delay(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def approx_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_delay_histogram(airline_tables(spark, tables_dir).flights, DEFAULT_YEAR)


def approx_distinct_origins_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_origins_per_year(airline_tables(spark, tables_dir).flights)


def approx_distinct_routes_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_routes_per_carrier(airline_tables(spark, tables_dir).flights)


def tail_sharing_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.tail_sharing_groups(airline_tables(spark, tables_dir).flights)


def airport_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.airport_network_rank(airline_tables(spark, tables_dir).flights)


def airport_hops_from_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hops from the year's busiest departure airport (the start is read from the data)."""
    flights = airline_tables(spark, tables_dir).flights
    busiest = reports.top_airports(flights, DEFAULT_YEAR, 1).first()
    start = busiest["origin"] if busiest else ""
    return network.airport_hops_from_origin(flights, start, DEFAULT_YEAR)


def delay_forecast_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve months of forecast mean delay per carrier after the data ends."""
    return delays.delay_forecast_by_carrier(airline_tables(spark, tables_dir).flights, 12)


def carrier_on_time_by_route_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.carrier_on_time_by_route_month(airline_tables(spark, tables_dir).flights)


def flight_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return history.flight_version_history(t.flights, t.flight_lines)


def restated_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return history.restated_delay_report(t.flights, t.flight_lines)


def flights_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table as written to a new folder on the cluster's shared storage."""
    t = airline_tables(spark, tables_dir)
    table = wide.flights_wide_table(t.flights, t.airlines, t.aircrafts)
    return wide.write_flights_wide_table(table, scratch_path(spark, "flights-wide"))


def inherited_delay_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connections.inherited_delay_by_carrier(airline_tables(spark, tables_dir).flights)


def connections_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connections.connections_by_airport(airline_tables(spark, tables_dir).flights)


def rebooking_after_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connections.rebooking_after_cancellation(airline_tables(spark, tables_dir).flights)


def same_day_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys from the busiest departure airport of the default year."""
    flights = airline_tables(spark, tables_dir).flights
    busiest = reports.top_airports(flights, DEFAULT_YEAR, 1).first()
    return connections.same_day_journeys(flights, busiest["origin"] if busiest else "")


def delay_causes_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return causes.delay_causes_by_carrier(t.flights, t.cause_reports)


def cancellation_reasons_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = airline_tables(spark, tables_dir)
    return causes.cancellation_reasons_by_carrier(t.flights, t.cause_reports)


def cancellation_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.cancellation_classifier(airline_tables(spark, tables_dir).flights)


def airport_delay_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.airport_delay_clusters(airline_tables(spark, tables_dir).flights)


def carrier_similarity_by_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.carrier_similarity_by_routes(airline_tables(spark, tables_dir).flights)
