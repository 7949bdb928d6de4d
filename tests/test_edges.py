"""Edges of the reports: empty tables, year 0, line breaks after values, reruns and time zones."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from contrail.functions import year_is, year_of
from contrail.operators.graph import pagerank
from contrail.plans.delays import carrier_on_time_by_route_month
from contrail.plans.traffic import departures_rollup, year_over_year_departures
from contrail.sources.feed import earliest_delivery
from contrail.sources.tables import FLIGHT_FIELDS, FLIGHT_LINES_SCHEMA, FLIGHTS_SCHEMA
from contrail.streaming.windows import daily_departures_watermarked


def flights(spark, *rows):
    """Flights made up for the test, with the fields that are given."""
    return spark.createDataFrame([tuple(r.get(f) for f in FLIGHT_FIELDS) for r in rows], FLIGHTS_SCHEMA)


def test_year_zero_and_line_breaks(spark):
    dates = spark.createDataFrame([("-000-01-01",), ("+000",), ("0000-01-01",), ("2019-01-01",)], "d string")
    assert dates.where(year_is("d", 0)).count() == dates.where(year_of("d") == 0).count() == 3


def test_year_over_year(spark):
    rows = [{"flight_date": f"{y}-05-01", "origin": "AAA", "actual_dep": "10:00:00"} for y in (2016, 2016, 2017, 2019)]
    got = {tuple(r) for r in year_over_year_departures(flights(spark, *rows)).collect()}
    assert got == {("AAA", 2016, 2, 0, 2), ("AAA", 2017, 1, 2, -1), ("AAA", 2019, 1, 0, 1)}


def test_scorecard(spark):
    base = {"flight_date": "2019-03-05", "carrier_code": "ZZ", "origin": "AAA", "destination": "BBB", "sched_dep": "10:00:00", "sched_arr": "11:00:00"}
    late = base | {"actual_dep": "10:20:00", "actual_arr": "11:05:00"}
    exact = base | {"actual_dep": "10:15:00", "actual_arr": "11:00:00", "carrier_code": None}
    got = carrier_on_time_by_route_month(
        flights(spark, base, late, late, exact, late | {"flight_date": "2019-13-05"}, late | {"sched_dep": ""})
    )
    assert {tuple(r) for r in got.collect()} == {
        ("ZZ", "AAA", "BBB", 2019, 3, 3, 2 / 3, 16),
        ("", "AAA", "BBB", 2019, 3, 1, 0.0, 15),
    }


def test_ranks_that_do_not_settle_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("a", "c", 2)], "src string, dst string, weight int")
    nodes = edges.select(F.col("src").alias("node"))
    with pytest.raises(RuntimeError):
        pagerank(nodes, edges, max_rounds=2, rounds_per_check=1)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_flight_days_do_not_depend_on_the_time_zone(spark, tmp_path, zone):
    header = ",".join(FLIGHT_FIELDS)
    row = "{},ZZ,1,2019-11-{},AAA,BBB,N1,10:00:00,11:00:00,10:00:00,11:00:00,100"
    lines = [header, row.format(1, "05"), row.format(2, "05"), row.format(3, "30")]
    arrived = datetime.datetime(2019, 12, 1)
    feed = [(i, "ontime_20191201_000001.csv", i + 1, line, arrived) for i, line in enumerate(lines)]
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    spark.createDataFrame(feed, FLIGHT_LINES_SCHEMA).write.parquet(landed)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        stream = spark.readStream.schema(FLIGHT_LINES_SCHEMA).parquet(landed)
        writer = daily_departures_watermarked(stream).writeStream.option("checkpointLocation", str(tmp_path / "state"))
        writer.trigger(availableNow=True).start(out).awaitTermination()
        assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("AAA", datetime.date(2019, 11, 5), 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_building_a_feed_query_starts_no_job(spark):
    spark.sparkContext.setJobGroup("plan", "building a query")
    earliest_delivery(spark.createDataFrame([], FLIGHT_LINES_SCHEMA))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
