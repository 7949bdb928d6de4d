"""One wide, typed flights table, so that reports need no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.plans.fleet import current_aircraft_registry
from contrail.plans.quality import typed_flights, write_typed_flights


def flights_wide_table(flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """The typed flights with ``airline_name``, ``manufacturer`` and ``model``.

    Both listings are first brought to one row per key: the least name of a carrier code, and the
    current registration of a tail. So a flight stays one row, and one with an unknown carrier or
    tail stays with nulls.
    """
    names = airlines.groupBy("carrier_code").agg(F.min("airline_name").alias("airline_name"))
    aircraft = current_aircraft_registry(aircrafts).select("tail_number", "manufacturer", "model")
    typed = typed_flights(flights)
    joined = typed.join(names, "carrier_code", "left").join(aircraft, "tail_number", "left")
    return joined.select(*typed.columns, "airline_name", "manufacturer", "model")


def write_flights_wide_table(wide: DataFrame, path: str) -> DataFrame:
    """Write the table by ``flight_year``, in place of any earlier one at ``path``, and read it back."""
    write_typed_flights(wide, path)
    return wide.sparkSession.read.schema(wide.schema).parquet(path).select(*wide.columns)
