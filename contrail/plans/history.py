"""What deliveries changed: the dated versions of every flight, and restated delay figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import blank
from contrail.operators.delays import scheduled_flights, truncated_mean_delay
from contrail.plans.feed import feed_corrections, upsert_flight_corrections
from contrail.sources.tables import FLIGHT_FIELDS

DELIVERY = ("ingest_ts", "file_name", "line_no")


def flight_version_history(flights: DataFrame, lines: DataFrame) -> DataFrame:
    """Every flight record as it first was and after each delivered correction.

    A flight starts with its flights row, if it has one, and each delivery that changes a field
    opens a new ``version``, valid from its delivery until the next one's. Of several lines for a
    flight in one delivery time only the last by file name and line number counts. A line that
    repeats the version before it, null and '' being the same, opens none.

    Flights and lines meet in one shuffle by flight id, and all steps use its order. Copies of
    a flights row fall away like unchanged deliveries.
    """
    fields = FLIGHT_FIELDS[1:]
    corrections = feed_corrections(lines)
    unset = {name: F.lit(None).cast(corrections.schema[name].dataType) for name in DELIVERY}
    rows = flights.select(*FLIGHT_FIELDS).withColumns(unset).unionByName(corrections)

    in_order = Window.partitionBy("flight_id").orderBy(*DELIVERY)
    superseded = F.lead("ingest_ts").over(in_order) == F.col("ingest_ts")
    rows = rows.withColumn("_superseded", superseded).where("not coalesce(_superseded, false)")

    content = F.struct(*[blank(c).alias(c) for c in fields])
    rows = rows.withColumn("_content", content).withColumn("_before", F.lag("_content").over(in_order))
    rows = rows.where(~F.col("_content").eqNullSafe(F.col("_before")))
    return rows.select(
        "flight_id",
        F.row_number().over(in_order).alias("version"),
        F.col("ingest_ts").alias("valid_from"),
        F.lead("ingest_ts").over(in_order).alias("valid_to"),
        *fields,
    )


def restated_delay_report(flights: DataFrame, lines: DataFrame) -> DataFrame:
    """The published average delay per year and carrier next to the figure after all deliveries.

    Published figures count the flights table as it stands, copies included; restated ones count
    each flight once, corrected, with the flights that were delivered later. A side without
    flights has 0 and a null average. Both sides are summed up before they are joined.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        means = truncated_mean_delay(scheduled_flights(rows), ["flight_year", "carrier_code"])
        return means.select(
            F.col("flight_year").alias("year"),
            "carrier_code",
            F.col("flights").alias(f"{name}_flights"),
            F.col("avg_delay_minutes").alias(f"{name}_avg_delay"),
        )

    published, restated = side(flights, "published"), side(upsert_flight_corrections(flights, lines), "restated")
    return published.join(restated, ["year", "carrier_code"], "full").select(
        "year",
        "carrier_code",
        F.coalesce("published_flights", F.lit(0)).alias("published_flights"),
        "published_avg_delay",
        F.coalesce("restated_flights", F.lit(0)).alias("restated_flights"),
        "restated_avg_delay",
    )
