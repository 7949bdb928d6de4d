"""Event-time windows over the delivered-file stream, with Spark's own streaming state.

Departures are counted per origin and flight day. The event time is the flight's date, so
a line dated long before the stream's newest flights is late: once the watermark (newest
flight day seen minus ``lateness``) has passed its day, the line is dropped, and a day's
count is final and emitted when the watermark passes the day's end. Copies of a
re-delivered file are removed by ``dropDuplicatesWithinWatermark`` on (file name, line
number); its state is purged as the watermark advances, so state stays bounded by the
lines of the open days, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions import is_present, iso_date_prefix
from contrail.sources.feed import split_data_lines, valid_rows_of


def daily_departures_watermarked(lines: DataFrame, lateness: str = "14 days") -> DataFrame:
    """Streaming departures per (origin, flight_day); days behind the watermark are dropped.

    Kept lines: valid data lines whose flight date starts with a real ``YYYY-MM-DD`` day and
    whose actual departure is not empty. Columns: ``origin``, ``flight_day``, ``departures``.
    """
    rows = valid_rows_of(split_data_lines(lines), keep=("file_name", "line_no"))
    departed = rows.where(is_present("actual_dep")).select(
        "file_name",
        "line_no",
        "origin",
        iso_date_prefix("flight_date").alias("flight_day"),
    )
    departed = departed.withColumn("flight_ts", F.to_timestamp("flight_day"))
    departed = departed.where(F.col("flight_ts").isNotNull()).withWatermark("flight_ts", lateness)
    once = departed.dropDuplicatesWithinWatermark(["file_name", "line_no"])
    counts = once.groupBy(F.window("flight_ts", "1 day"), "origin", "flight_day").agg(F.count(F.lit(1)).alias("departures"))
    return counts.select("origin", "flight_day", "departures")


def start_daily_departures(
    lines: DataFrame, output_dir: str, checkpoint_dir: str, lateness: str = "14 days", available_now: bool = True
) -> StreamingQuery:
    """Write finished days to Parquet at ``output_dir`` with the exactly-once file sink."""
    writer = (
        daily_departures_watermarked(lines, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
