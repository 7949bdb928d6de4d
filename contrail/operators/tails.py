"""Crediting tails to carriers and counting flights per aircraft type.

Flights are grouped by tail alone. All of a tail's flights go to one carrier, the greatest
``carrier_code`` (binary order) among its rows, so an aircraft flown by two carriers counts
entirely for one of them. Empty and null tails form one group ``''``.

The count runs in two steps. The first groups by (tail, carrier) with a map-side partial
aggregate, which collapses the heavily used tails before any shuffle. The second picks the
greatest carrier per tail on that small result. Taking ``max(carrier_code)`` directly over
the flights would plan a sort-based aggregate over the whole fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import blank


def credited_tails(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (``by``..., tail_number): the credited carrier, flight count and carrier count.

    Columns: ``by``..., ``tail_number``, ``carrier_code`` (greatest code), ``flights`` (rows,
    repeats counted), ``carriers`` (distinct codes, null read as '').
    """
    pairs = (
        flights.select(*by, blank("tail_number").alias("tail_number"), blank("carrier_code").alias("carrier_code"))
        .groupBy(*by, "tail_number", "carrier_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy(*by, "tail_number").agg(
        F.max("carrier_code").alias("carrier_code"),
        F.sum("n").alias("flights"),
        F.count(F.lit(1)).cast("int").alias("carriers"),
    )


def aircraft_types(aircrafts: DataFrame) -> DataFrame:
    """``(tail_number, manufacturer, model)`` per aircrafts row, nulls read as ''."""
    return aircrafts.select(
        "tail_number", blank("manufacturer").alias("manufacturer"), blank("model").alias("model")
    )


def type_counts(tails: DataFrame, aircrafts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flights and matched tails per (``by``..., carrier, manufacturer, model).

    Tails without an aircrafts row vanish; a tail registered twice counts once per
    registration. Both inputs grow with the data, so the join is left to the planner
    (sort-merge, or broadcast when the runtime size of a side is small).
    """
    joined = tails.join(aircraft_types(aircrafts), "tail_number", "inner")
    return joined.groupBy(*by, "carrier_code", "manufacturer", "model").agg(
        F.sum("flights").alias("flights"), F.count(F.lit(1)).alias("tails")
    )
