"""Batch jobs over delivered flight files: parsing, quarantine, corrections and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import iso_date_prefix, utc_date, year_of
from contrail.operators.merge import latest_changes, latest_wins, one_per_key, parts_by_size
from contrail.sources.feed import (
    MIN_FIELDS,
    earliest_delivery,
    invalid_feed_lines,
    valid_feed_rows,
    with_fields,
)
from contrail.sources.tables import FLIGHT_FIELDS

DELIVERY_ORDER = ("ingest_ts", "file_name", "line_no")


def ingest_flight_lines(lines: DataFrame) -> DataFrame:
    """Parsed rows of the valid data lines of each file's earliest delivery.

    Re-delivered files add nothing. Fields are text exactly as split.
    """
    return valid_feed_rows(lines)


def quarantine_flight_lines(lines: DataFrame) -> DataFrame:
    """Data lines with fewer than twelve fields, with the reason: ``blank`` or ``short``."""
    return invalid_feed_lines(lines)


def write_flight_lines(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the parsed rows to ``<root>/rows`` and the rejected lines to ``<root>/quarantine``.

    Both tables are replaced, so a rerun or a file delivered again changes nothing. Returns the
    two tables as read back.
    """
    tables = []
    for name, rows in (("rows", ingest_flight_lines(lines)), ("quarantine", quarantine_flight_lines(lines))):
        rows.write.mode("overwrite").parquet(f"{root}/{name}")
        tables.append(lines.sparkSession.read.schema(rows.schema).parquet(f"{root}/{name}"))
    return tables[0], tables[1]


def feed_corrections(lines: DataFrame) -> DataFrame:
    """Valid feed rows that can be applied to flights: a flight id of ASCII digits.

    Columns: the twelve flights fields (``flight_id`` as BIGINT) and the delivery order
    ``ingest_ts``, ``file_name``, ``line_no``.
    """
    rows = valid_feed_rows(lines, keep=("file_name", "line_no", "ingest_ts"))
    flight_id = F.when(F.col("flight_id").rlike(r"^[0-9]+\z"), F.col("flight_id").try_cast("bigint"))
    return rows.withColumn("flight_id", flight_id).where(F.col("flight_id").isNotNull())


def upsert_flight_corrections(flights: DataFrame, lines: DataFrame) -> DataFrame:
    """Flights with delivered rows merged in by flight id, the latest delivery winning.

    The winner per id is the latest applying line by ingest time, then file name, then line
    number; ids the feed never mentions keep their flights row. Replaying the same
    deliveries gives the same table.
    """
    base = flights.select(*FLIGHT_FIELDS)
    return latest_wins(base, feed_corrections(lines), "flight_id", DELIVERY_ORDER, FLIGHT_FIELDS[1:])


def write_flights_snapshot(flights: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Write the rows of ``upsert_flight_corrections`` as a new Parquet snapshot at ``path`` and read it back.

    Spark cannot overwrite a table it is reading, so the merged table goes to a new path;
    readers switch to it once the write has succeeded. Folders are named by ``report_year``, the
    year of the flight date, so that a yearly report reads its own year only. Rows are written
    where they were merged, so the flights are shuffled once, by id. ``delivered`` marks the rows that
    a delivery set, and ``replaced_year`` is the year of the row it replaced.
    """
    parts, fields = parts_by_size(flights), FLIGHT_FIELDS[1:]
    stored = one_per_key(flights.select(*FLIGHT_FIELDS), "flight_id", parts)
    latest = latest_changes(feed_corrections(lines), "flight_id", DELIVERY_ORDER, fields).repartition(parts, "flight_id")
    delivered = F.col("latest").isNotNull()
    merged = stored.join(latest, "flight_id", "full_outer").select(
        "flight_id",
        *[F.when(delivered, F.col("latest")[name]).otherwise(F.col(name)).alias(name) for name in fields],
        delivered.alias("delivered"),
        F.when(delivered, year_of("flight_date")).alias("replaced_year"),
    )
    dated = merged.withColumn("report_year", year_of("flight_date"))
    dated.write.mode("error").partitionBy("report_year").option("compression", "zstd").parquet(path)
    return flights.sparkSession.read.schema(dated.schema).parquet(path)


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, with their first and last delivery times."""
    per_delivery = lines.groupBy("file_name", "ingest_ts").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_delivery.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).cast("int").alias("deliveries"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
            F.min_by("n", "ingest_ts").alias("lines_per_delivery"),
        )
        .where(F.col("deliveries") > 1)
    )


def feed_file_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file (earliest delivery): data lines, valid, short and blank, and CRLF endings."""
    split = with_fields(earliest_delivery(lines))
    data = F.col("line_no") != 1
    n = F.size("fields")
    return split.groupBy("file_name").agg(
        F.min("ingest_ts").alias("ingest_ts"),
        F.sum(data.cast("int")).cast("bigint").alias("data_lines"),
        F.sum((data & (n >= MIN_FIELDS)).cast("int")).cast("bigint").alias("valid"),
        F.sum((data & (n < MIN_FIELDS) & (F.col("text") != "")).cast("int")).cast("bigint").alias("short"),
        F.sum((data & (F.col("text") == "")).cast("int")).cast("bigint").alias("blank"),
        F.max(F.when(~data, F.col("line").endswith("\r"))).alias("crlf"),
    )


def late_flight_lines(lines: DataFrame, days: int = 30) -> DataFrame:
    """Delivered rows whose flight date lies more than ``days`` days before the UTC delivery date."""
    rows = valid_feed_rows(lines, keep=("file_name", "line_no", "ingest_ts"))
    flown = iso_date_prefix("flight_date")
    late = F.datediff(utc_date("ingest_ts"), flown)
    return (
        rows.select("file_name", "line_no", "flight_date", "ingest_ts", late.cast("int").alias("days_late"))
        .where(F.col("days_late") > days)
    )
