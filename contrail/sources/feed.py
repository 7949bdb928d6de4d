"""Parsing of delivered flight files (the ``flight_lines`` table).

A delivered file is a CSV text: line 1 is a header naming the twelve flights fields, and
each other line is the fields in table order joined by ``,`` with no quoting. Files can be
delivered again later under the same name; only the earliest delivery of a name counts, so
re-delivery never adds rows.

A line is parsed by removing one trailing ``\\r``, splitting at every ``,`` and keeping
empty fields. It is valid with at least twelve fields (extra fields are ignored); shorter
lines, blank lines included, go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.sources.tables import FLIGHT_FIELDS

MIN_FIELDS = len(FLIGHT_FIELDS)
FEED_KEY = ("file_name", "line_no")


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def earliest_delivery(lines: DataFrame) -> DataFrame:
    """Lines of each file name's earliest delivery only.

    All lines of one delivery share ``ingest_ts``, so the earliest delivery is the set of
    lines at the minimum ``ingest_ts`` of the name. The minimum is an aggregate (combined
    per task, one row per file name) joined back on (file name, delivery time);
    if that takes a shuffle, its key also spreads the
    many deliveries of one often re-delivered name over tasks.
    """
    firsts = lines.groupBy("file_name").agg(F.min("ingest_ts").alias("ingest_ts"))
    return lines.join(firsts, ["file_name", "ingest_ts"]).select(*lines.columns)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without its trailing CR) and ``fields`` (the split) columns."""
    text = strip_carriage_return(F.col("line"))
    return lines.withColumn("text", text).withColumn("fields", F.split(F.col("text"), ",", -1))


def split_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (header excluded) with their ``text`` and ``fields``, deliveries as given."""
    return with_fields(lines.where(F.col("line_no") != 1))


def data_lines(lines: DataFrame) -> DataFrame:
    """Split data lines (header excluded) of the earliest delivery of every file."""
    return split_data_lines(earliest_delivery(lines))


def parsed_fields(fields: Column) -> list[Column]:
    """The twelve flights fields of a split line, named in table order, as text."""
    return [F.get(fields, i).alias(name) for i, name in enumerate(FLIGHT_FIELDS)]


def valid_rows_of(split: DataFrame, keep: tuple[str, ...] = FEED_KEY) -> DataFrame:
    """The valid lines of already split data lines: ``keep`` columns and the twelve fields."""
    return split.where(F.size("fields") >= MIN_FIELDS).select(*keep, *parsed_fields(F.col("fields")))


def invalid_lines_of(split: DataFrame) -> DataFrame:
    """The invalid lines of already split data lines, with field count and reason."""
    return split.where(F.size("fields") < MIN_FIELDS).select(
        "file_name",
        "line_no",
        "line",
        F.size("fields").cast("int").alias("n_fields"),
        F.when(F.col("text") == "", F.lit("blank")).otherwise(F.lit("short")).alias("reason"),
    )


def valid_feed_rows(lines: DataFrame, keep: tuple[str, ...] = FEED_KEY) -> DataFrame:
    """One row per valid data line: ``keep`` columns and the twelve fields as split."""
    return valid_rows_of(data_lines(lines), keep)


def invalid_feed_lines(lines: DataFrame) -> DataFrame:
    """One row per data line with fewer than twelve fields, with its field count and reason."""
    return invalid_lines_of(data_lines(lines))
