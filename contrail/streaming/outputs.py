"""Outputs of the delivered-file stream: parsed rows, running totals and flight corrections.

Each output receives the accepted, split data lines of a micro-batch and writes them to a
folder that the batch id names, so every output is idempotent under replay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import blank, digits_value, flight_delay, is_present, year_of
from contrail.operators.delays import scheduled_flights
from contrail.operators.merge import latest_changes, latest_wins, one_per_key, parts_by_size
from contrail.sources.feed import invalid_lines_of, valid_rows_of
from contrail.sources.tables import FLIGHT_FIELDS, FLIGHTS_SCHEMA
from contrail.streaming.store import BatchStore, BucketStore, VersionStore

PARSED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in FLIGHT_FIELDS]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

CHANGE_ORDER = ("ingest_ts", "file_name", "line_no")

CHANGES_SCHEMA = T.StructType(
    list(FLIGHTS_SCHEMA.fields)
    + [
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType([*CHANGES_SCHEMA.fields, T.StructField("last_batch", T.LongType())])

TOTAL_KEYS = ("year", "carrier_code", "origin")
TOTAL_SUMS = ("flights", "departures", "scheduled", "delay_minutes")
TOTALS_SCHEMA = T.StructType(
    [T.StructField("year", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in TOTAL_KEYS[1:]]
    + [T.StructField(name, T.LongType()) for name in TOTAL_SUMS]
)


class ParsedRows:
    """Valid lines as flight rows of text under ``<root>/rows``, invalid ones under ``<root>/quarantine``."""

    def __init__(self, root: str):
        self.rows = BatchStore(f"{root.rstrip('/')}/rows", PARSED_SCHEMA)
        self.quarantine = BatchStore(f"{root.rstrip('/')}/quarantine", QUARANTINE_SCHEMA)

    def write_batch(self, split: DataFrame, batch_id: int) -> None:
        self.rows.write(valid_rows_of(split), batch_id)
        self.quarantine.write(invalid_lines_of(split), batch_id)

    def read_rows(self, spark: SparkSession) -> DataFrame:
        return self.rows.read(spark)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return self.quarantine.read(spark)


class RunningTotals:
    """Running sums per key, rewritten by every micro-batch.

    ``measure`` turns a batch's valid flight rows into ``keys`` and ``sums`` columns. The
    batch is summed per key (a map-side partial aggregate, so a hot key costs one row per
    task), added to the previous version and written as the batch's version. A version is
    a small table of one row per key, so the state read back each batch is bounded by the
    number of keys, not by the lines seen. ``finish`` adds derived columns on read.
    """

    def __init__(
        self,
        root: str,
        measure: Callable[[DataFrame], DataFrame],
        keys: Sequence[tuple[str, T.DataType]],
        sums: Sequence[str],
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.keys = [k for k, _ in keys]
        self.sums = list(sums)
        schema = T.StructType(
            [T.StructField(k, t) for k, t in keys] + [T.StructField(s, T.LongType()) for s in self.sums]
        )
        self.versions = VersionStore(root, schema)
        self.measure = measure
        self.finish = finish

    def write_batch(self, split: DataFrame, batch_id: int) -> None:
        spark = split.sparkSession
        partial = self.measure(valid_rows_of(split, keep=()))
        partial = partial.unionByName(self.versions.read_version(spark, batch_id - 1))
        totals = partial.groupBy(*self.keys).agg(*[F.sum(s).cast("bigint").alias(s) for s in self.sums])
        self.versions.write(totals, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The totals after the last completed batch."""
        return self.finish(self.versions.read_version(spark, self.versions.newest(spark)))


def departures_measure(rows: DataFrame) -> DataFrame:
    """One count per (year, origin) of departed rows with a readable year."""
    kept = rows.where(year_of("flight_date").isNotNull() & is_present("actual_dep"))
    return kept.groupBy(year_of("flight_date").alias("year"), F.col("origin")).agg(
        F.count(F.lit(1)).alias("departures")
    )


def running_departures(root: str) -> RunningTotals:
    """Running departed flights per year and origin."""
    return RunningTotals(
        root, departures_measure, [("year", T.IntegerType()), ("origin", T.StringType())], ["departures"]
    )


def delay_measure(rows: DataFrame) -> DataFrame:
    """Flights and total delay per (year, carrier) of rows with a year and a scheduled departure."""
    kept = scheduled_flights(rows)
    return kept.groupBy(F.col("flight_year").alias("year"), "carrier_code").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("delay").cast("bigint").alias("total_delay")
    )


def running_average_delay(root: str) -> RunningTotals:
    """Running flights, total delay and truncated mean delay per year and carrier."""
    return RunningTotals(
        root,
        delay_measure,
        [("year", T.IntegerType()), ("carrier_code", T.StringType())],
        ["flights", "total_delay"],
        finish=lambda df: df.withColumn("avg_delay_minutes", F.expr("total_delay div flights")),
    )


def applying_rows(split: DataFrame) -> DataFrame:
    """The delivered rows that can be applied to flights (an id of ASCII digits), with their delivery order."""
    rows = valid_rows_of(split, keep=CHANGE_ORDER)
    return rows.withColumn("flight_id", digits_value("flight_id")).where("flight_id is not null")


class FlightChanges:
    """Delivered rows that correct or add flights: a log of changes, folded into snapshots.

    Each batch logs its applying rows with their delivery order; ``merged_flights`` applies the log to
    the flights table, latest delivery per id winning (merge on read). Rewriting the whole flights
    table per micro-batch would cost a full table write every few seconds, so ``fold`` does it only
    when asked: it writes the merged table as a new snapshot, which is the base from then on. A
    snapshot remembers the last batch in it, so the log before it is never read again, and
    which delivery set each row, so a change that arrives after a newer one was folded still loses.
    Snapshots are bucketed by flight id: the first fold shuffles the flights, later ones only the changes.
    """

    def __init__(self, root: str):
        self.log = BatchStore(f"{root}/log", CHANGES_SCHEMA)
        self.snapshots = BucketStore(f"{root}/snapshots", SNAPSHOT_SCHEMA, "flight_id")

    def write_batch(self, split: DataFrame, batch_id: int) -> None:
        self.log.write(applying_rows(split), batch_id)

    def merged_flights(self, flights: DataFrame) -> DataFrame:
        """The last snapshot, or ``flights`` before the first, with every later change applied.

        One row per flight id.
        """
        spark = flights.sparkSession
        merged, _ = self._merged(flights, self.snapshots.newest(spark), self.log.last_batch(spark))
        return merged.select(*FLIGHT_FIELDS)

    def _merged(self, flights: DataFrame, version: int, last_batch: int) -> tuple[DataFrame, int]:
        """The merged flights with the delivery that set them, and the number of their partitions by id."""
        spark, folded = flights.sparkSession, -1
        if version < 0:
            buckets = parts_by_size(flights)
            unset = {name: F.lit(None).cast(CHANGES_SCHEMA[name].dataType) for name in CHANGE_ORDER}
            base = one_per_key(flights.select(*FLIGHT_FIELDS), "flight_id", buckets).withColumns(unset)
        else:
            folded, buckets = self.snapshots.read_version(spark, version).select("last_batch", "buckets").first()
            base = self.snapshots.read_buckets(spark, version, buckets)
        changes = self.log.read_between(spark, folded, last_batch + 1)
        latest = latest_changes(changes, "flight_id", CHANGE_ORDER, FLIGHT_FIELDS[1:]).repartition(buckets, "flight_id")
        # Without a delivery the order is null, which is less than any other.
        stored = F.struct(*CHANGE_ORDER, *FLIGHT_FIELDS[1:])
        merged = base.join(latest, "flight_id", "full_outer").select("flight_id", F.greatest("latest", stored).alias("row"))
        return merged.select("flight_id", "row.*"), buckets

    def fold(self, flights: DataFrame) -> None:
        """Write a new snapshot; call it between runs of the stream."""
        spark = flights.sparkSession
        version, last_batch = self.snapshots.newest(spark), self.log.last_batch(spark)
        merged, buckets = self._merged(flights, version, last_batch)
        self.snapshots.write(merged.withColumn("last_batch", F.lit(last_batch).cast("long")), version + 1, buckets)

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """The flights table as last folded."""
        return self.snapshots.read_version(spark, self.snapshots.newest(spark)).select(*FLIGHT_FIELDS)


def flight_totals(flights: DataFrame) -> DataFrame:
    """Per year, carrier and origin: flights, departures, scheduled flights and their minutes of delay."""
    scheduled = is_present("sched_dep").cast("int")
    rows = flights.select(
        year_of("flight_date").alias("year"),
        blank("carrier_code").alias("carrier_code"),
        blank("origin").alias("origin"),
        F.lit(1).alias("flights"),
        is_present("actual_dep").cast("int").alias("departures"),
        scheduled.alias("scheduled"),
        F.when(scheduled == 1, flight_delay()).otherwise(0).alias("delay_minutes"),
    )
    return summed_totals(rows.where("year is not null"))


def summed_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*TOTAL_KEYS).agg(*[F.sum(name).cast("bigint").alias(name) for name in TOTAL_SUMS])


class CorrectedTotals:
    """Totals over ``flights``, kept current as corrections are delivered.

    The first batch counts the whole table once. From then on only the flights that a batch
    mentions are counted: as they were before it, to be taken away, and as they are after it, to be
    added. A correction can so move a flight to another row, and a row left without flights is not read.
    """

    def __init__(self, root: str, flights: DataFrame):
        self.log = BatchStore(f"{root}/log", CHANGES_SCHEMA)
        self.totals = VersionStore(f"{root}/totals", TOTALS_SCHEMA)
        self.flights = flights.select(*FLIGHT_FIELDS)

    def write_batch(self, split: DataFrame, batch_id: int) -> None:
        spark = split.sparkSession
        self.log.write(applying_rows(split), batch_id)
        changes = self.log.read_between(spark, batch_id - 1, batch_id + 1)
        mentioned = changes.select("flight_id").distinct()
        earlier = self.log.read_between(spark, -1, batch_id).join(mentioned, "flight_id", "left_semi")
        stored = self.flights.join(mentioned, "flight_id", "left_semi")

        def merged(delivered: DataFrame) -> DataFrame:
            return flight_totals(latest_wins(stored, delivered, "flight_id", CHANGE_ORDER, FLIGHT_FIELDS[1:]))

        gone = merged(earlier).withColumns({name: -F.col(name) for name in TOTAL_SUMS})
        known = self.totals.read_version(spark, batch_id - 1) if batch_id else flight_totals(one_per_key(self.flights, "flight_id"))
        totals = summed_totals(known.unionByName(gone).unionByName(merged(earlier.unionByName(changes))))
        self.totals.write(totals, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The totals after the last completed batch, or those of ``flights`` before the first."""
        version = self.totals.newest(spark)
        totals = flight_totals(one_per_key(self.flights, "flight_id")) if version < 0 else self.totals.read_version(spark, version)
        return totals.where("flights > 0")
