"""Tolerant reader for delimited text files with a header line.

The files are read leniently: split at every delimiter with no
quote handling or trimming, the header line of each file skipped, empty fields kept as ''
and a line dropped only when it has too few fields to reach the last selected position.
That makes validity depend on the selected positions, so each report scans with its own
field list instead of sharing one full-width scan.

Spark's CSV parser with ``mode=DROPMALFORMED`` would not give these semantics (which rows
survive depends on the selected columns, empty fields become null and quotes are
interpreted), so the parser is used only to cut the input into lines: a single string
column, a separator that never occurs, quotes off and ``header`` on, which skips each
file's first line and handles CRLF endings.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import AIRCRAFT_FIELDS, FLIGHT_FIELDS

NEVER_SEPARATOR = "\u0001\u0002\u0003"

AIRLINE_CSV_FIELDS = ("carrier_code", "airline_name", "country", "callsign")


def read_lines(spark: SparkSession, path: str | Sequence[str], header: bool = True) -> DataFrame:
    """One row per text line (column ``line``), skipping each file's first line if ``header``."""
    return (
        spark.read.schema("line string")
        .option("header", header)
        .option("quote", "")
        .option("escape", "")
        .option("sep", NEVER_SEPARATOR)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .csv(path)
    )


def split_fields(
    lines: DataFrame,
    fields: Sequence[tuple[int, str]],
    delimiter: str = ",",
    line_column: str = "line",
) -> DataFrame:
    """Pick fields by 0-based position from each line; drop lines too short for them."""
    parts = F.split(F.col(line_column), re.escape(delimiter), -1)
    last = max(pos for pos, _ in fields)
    return lines.where(F.size(parts) > last).select(*[F.get(parts, pos).alias(name) for pos, name in fields])


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    all_fields: Sequence[str],
    delimiter: str = ",",
) -> DataFrame:
    """Read the named columns of a delimited file whose positions follow ``all_fields``."""
    fields = [(all_fields.index(name), name) for name in columns]
    return split_fields(read_lines(spark, path), fields, delimiter)


def read_flights_csv(
    spark: SparkSession, path: str | Sequence[str], columns: Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Selected flights columns from delimited files in the flights field order.

    ``flight_id`` is cast to a 64-bit integer when it is made of digits, else null.
    """
    df = read_delimited(spark, path, columns, FLIGHT_FIELDS, delimiter)
    if "flight_id" in columns:
        df = df.withColumn(
            "flight_id", F.when(F.col("flight_id").rlike(r"^[0-9]+\z"), F.col("flight_id").try_cast("bigint"))
        )
    return df


def read_airlines_csv(
    spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] = ("carrier_code", "airline_name"),
    delimiter: str = ",",
) -> DataFrame:
    return read_delimited(spark, path, columns, AIRLINE_CSV_FIELDS, delimiter)


def read_aircrafts_csv(
    spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] = ("tail_number", "manufacturer", "model"),
    delimiter: str = ",",
) -> DataFrame:
    return read_delimited(spark, path, columns, AIRCRAFT_FIELDS, delimiter)
