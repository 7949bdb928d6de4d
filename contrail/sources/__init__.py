"""Readers: the Parquet airline tables, delimited text files and delivered flight files."""

from contrail.sources.delimited import (
    read_aircrafts_csv,
    read_airlines_csv,
    read_delimited,
    read_flights_csv,
    read_lines,
    split_fields,
)
from contrail.sources.feed import earliest_delivery, invalid_feed_lines, valid_feed_rows
from contrail.sources.tables import (
    AIRCRAFTS_SCHEMA,
    AIRLINES_SCHEMA,
    FLIGHT_FIELDS,
    FLIGHT_LINES_SCHEMA,
    FLIGHTS_SCHEMA,
    AirlineTables,
    read_table,
)

__all__ = [
    "AIRCRAFTS_SCHEMA",
    "AIRLINES_SCHEMA",
    "FLIGHTS_SCHEMA",
    "FLIGHT_FIELDS",
    "FLIGHT_LINES_SCHEMA",
    "AirlineTables",
    "earliest_delivery",
    "invalid_feed_lines",
    "read_aircrafts_csv",
    "read_airlines_csv",
    "read_delimited",
    "read_flights_csv",
    "read_lines",
    "read_table",
    "split_fields",
    "valid_feed_rows",
]
