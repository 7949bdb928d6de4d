"""Schemas of the airline tables and their Parquet readers.

Every field except ids, line numbers and delivery times is text exactly as it arrived;
parsing and checking belong to the jobs. Reading with an explicit schema avoids inference
and keeps column pruning: each job selects only the fields it uses, and Spark reads only
those Parquet columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLIGHT_FIELDS = (
    "flight_id",
    "carrier_code",
    "flight_number",
    "flight_date",
    "origin",
    "destination",
    "tail_number",
    "sched_dep",
    "sched_arr",
    "actual_dep",
    "actual_arr",
    "distance",
)

FLIGHTS_SCHEMA = T.StructType(
    [T.StructField("flight_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in FLIGHT_FIELDS[1:]]
)

AIRLINES_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("carrier_code", "airline_name", "country", "callsign")]
)

AIRCRAFT_FIELDS = (
    "tail_number",
    "aircraft_type",
    "manufacturer",
    "issue_date",
    "model",
    "status",
    "aircraft_category",
    "engine_type",
    "year",
)

AIRCRAFTS_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in AIRCRAFT_FIELDS])

FLIGHT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

CAUSE_REPORTS_SCHEMA = T.StructType(
    [T.StructField("report_id", T.LongType()), T.StructField("flight_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in ("kind", "cause", "minutes")]
)

SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
    "aircrafts": AIRCRAFTS_SCHEMA,
    "flight_lines": FLIGHT_LINES_SCHEMA,
    "cause_reports": CAUSE_REPORTS_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one airline table from Parquet at ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class AirlineTables:
    """The airline tables stored as ``<root>/<name>.parquet``.

    Each property builds a fresh lazy scan, so a job pays only for the tables and columns
    it touches.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @cached_property
    def flights(self) -> DataFrame:
        return self.table("flights")

    @cached_property
    def airlines(self) -> DataFrame:
        return self.table("airlines")

    @cached_property
    def aircrafts(self) -> DataFrame:
        return self.table("aircrafts")

    @cached_property
    def flight_lines(self) -> DataFrame:
        return self.table("flight_lines")

    @cached_property
    def cause_reports(self) -> DataFrame:
        return self.table("cause_reports")
