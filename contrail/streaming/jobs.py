"""Streaming jobs over a landing folder of delivered flight files.

Each job keeps everything it needs under one ``root`` folder on shared storage:
``checkpoint`` (Spark's offsets and commits), ``state`` (the registry of accepted
deliveries) and its outputs. ``run_*`` processes whatever has landed since the last run and
returns when it is done, so calling it again later, after a stop, a crash or a lost
executor, continues where the checkpoint left off. The ``read_*`` functions give the
job's current result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from contrail.streaming.feed import BatchOutput, DeliveredFeed, read_delivered_lines, start_feed_stream
from contrail.streaming.outputs import (
    CorrectedTotals,
    FlightChanges,
    ParsedRows,
    RunningTotals,
    running_average_delay,
    running_departures,
)
from contrail.streaming.windows import start_daily_departures


def _paths(root: str) -> tuple[str, str]:
    root = root.rstrip("/")
    return f"{root}/checkpoint", f"{root}/state"


def run_feed(
    spark: SparkSession, landing_dir: str, root: str, outputs: Sequence[BatchOutput], files_per_trigger: int = 1
) -> None:
    """Run the landed deliveries through ``outputs`` and wait for the run to finish."""
    checkpoint, state = _paths(root)
    lines = read_delivered_lines(spark, landing_dir, files_per_trigger)
    query = start_feed_stream(lines, DeliveredFeed(state, outputs), checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"feed stream failed: {query.exception()}")


def parsed_rows(root: str) -> ParsedRows:
    return ParsedRows(f"{root.rstrip('/')}/parsed")


def run_ingest(spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int = 1) -> None:
    """Parse delivered lines into flight rows of text, invalid lines into quarantine."""
    run_feed(spark, landing_dir, root, [parsed_rows(root)], files_per_trigger)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Rows parsed so far: file_name, line_no and the twelve flights fields as text."""
    return parsed_rows(root).read_rows(spark)


def read_quarantined(spark: SparkSession, root: str) -> DataFrame:
    return parsed_rows(root).read_quarantine(spark)


def departures_totals(root: str) -> RunningTotals:
    return running_departures(f"{root.rstrip('/')}/departures")


def run_departures(spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int = 1) -> None:
    """Keep running departures per year and origin."""
    run_feed(spark, landing_dir, root, [departures_totals(root)], files_per_trigger)


def read_departures(spark: SparkSession, root: str) -> DataFrame:
    return departures_totals(root).read(spark).select("year", "origin", "departures")


def delay_totals(root: str) -> RunningTotals:
    return running_average_delay(f"{root.rstrip('/')}/delay")


def run_average_delay(spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int = 1) -> None:
    """Keep running flights, total delay and truncated mean delay per year and carrier."""
    run_feed(spark, landing_dir, root, [delay_totals(root)], files_per_trigger)


def read_average_delay(spark: SparkSession, root: str) -> DataFrame:
    return delay_totals(root).read(spark).select("year", "carrier_code", "flights", "total_delay", "avg_delay_minutes")


def flight_changes(root: str) -> FlightChanges:
    return FlightChanges(f"{root.rstrip('/')}/changes")


def run_upsert(spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int = 1) -> None:
    """Log each batch's applying rows as changes to the flights table."""
    run_feed(spark, landing_dir, root, [flight_changes(root)], files_per_trigger)


def read_upserted(flights: DataFrame, root: str) -> DataFrame:
    """``flights`` with every change logged so far merged in, latest delivery per id winning."""
    return flight_changes(root).merged_flights(flights)


def fold_changes(flights: DataFrame, root: str) -> None:
    """Fold the changes logged so far into a new snapshot of ``flights``, on which later ones apply."""
    flight_changes(root).fold(flights)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return flight_changes(root).snapshot(spark)


def corrected_totals(flights: DataFrame, root: str) -> CorrectedTotals:
    return CorrectedTotals(f"{root.rstrip('/')}/totals", flights)


def run_corrected_totals(flights: DataFrame, landing_dir: str, root: str, files_per_trigger: int = 1) -> None:
    """Bring the stored totals over ``flights`` up to date with what has been delivered."""
    run_feed(flights.sparkSession, landing_dir, root, [corrected_totals(flights, root)], files_per_trigger)


def read_corrected_totals(flights: DataFrame, root: str) -> DataFrame:
    return corrected_totals(flights, root).read(flights.sparkSession)


def run_daily_departures(
    spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int = 1, lateness: str = "14 days"
) -> None:
    """Count departures per origin and flight day in event-time windows, late lines dropped."""
    root = root.rstrip("/")
    lines = read_delivered_lines(spark, landing_dir, files_per_trigger)
    query = start_daily_departures(lines, f"{root}/days", f"{root}/checkpoint", lateness)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"daily departures stream failed: {query.exception()}")


def read_daily_departures(spark: SparkSession, root: str) -> DataFrame:
    """Days finished so far (the watermark has passed them)."""
    return spark.read.parquet(f"{root.rstrip('/')}/days")
