"""Refreshed report files equal files written anew, and other years' files are not touched."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrameWriter

from contrail.plans.feed import upsert_flight_corrections, write_flight_lines
from contrail.plans.refresh import refresh_report_files
from contrail.plans.reports import write_reports
from contrail.sources.tables import FLIGHT_FIELDS, FLIGHT_LINES_SCHEMA, FLIGHTS_SCHEMA, AirlineTables
from tests.test_feed import HEADER, deliveries, line


def rows_of(df):
    return {r.file_name: r for r in df.collect()}


def parts_of(folder):
    """Names and times of change of all part files: any rewrite gives new ones."""
    return {(e.name, e.stat().st_mtime_ns) for e in os.scandir(folder)}


def test_only_affected_years_are_rewritten(spark, tmp_path):
    """Made-up flights of four years; the delivery moves the only one of 2016 to 2018."""
    flights = [
        tuple([i, *line(i, date=date, origin=origin).split(",")[1:]])
        for i, date, origin in [(1, "2016-05-01", "AAA"), (2, "2017-05-01", "BBB"), (3, "2018-05-01", "CCC"), (4, "2019-05-01", "")]
    ]
    flights = spark.createDataFrame(flights, FLIGHTS_SCHEMA)
    airlines = spark.createDataFrame([("XX", "Exämple, \"Air\"")], "carrier_code string, airline_name string")
    aircrafts = spark.createDataFrame([("N1", "MAKER", "M-1")], "tail_number string, manufacturer string, model string")
    sent = [(n, "a.csv", n, text, datetime.datetime(2020, 1, 1)) for n, text in enumerate([HEADER, line(1, date="2018-06-01"), "bad"], 1)]
    lines = spark.createDataFrame(sent, FLIGHT_LINES_SCHEMA)
    out = str(tmp_path / "out")
    for year in (2016, 2017, 2018, 2019):
        write_reports(flights, airlines, aircrafts, year, out)
    untouched = {name: parts_of(f"{out}/{name}") for name in os.listdir(out) if "2017" in name or "2019" in name}
    assert len(untouched) == 6

    first = rows_of(refresh_report_files(flights, airlines, aircrafts, lines, str(tmp_path / "v1"), out))
    assert untouched == {name: parts_of(f"{out}/{name}") for name in untouched}
    yearly = ("TopThreeAirportsFinal", "AverageFlightDelayPerAirline", "TestingDates")
    assert set(first) == {f"{name}-{year}.txt" for name in yearly for year in (2016, 2018)} | {
        "MostPopularAircraftTypeTest.txt", "MostPopularAircraftType.txt"
    }
    assert first["TopThreeAirportsFinal-2018.txt"].content == "AAA\t1\nCCC\t1\n"
    assert first["MostPopularAircraftType.txt"].content == 'Exämple, "Air"\t[MAKER M-1 4]\n'
    assert tuple(first["TopThreeAirportsFinal-2016.txt"])[1:] == (0, 0, "")
    assert tuple(first["TestingDates-2016.txt"])[1:] == (0, 0, None)
    assert first["TestingDates-2018.txt"].lines == 2

    merged = spark.read.parquet(str(tmp_path / "v1")).select(*FLIGHT_FIELDS)
    again = rows_of(refresh_report_files(merged, airlines, aircrafts, lines, str(tmp_path / "v2"), out))
    assert again == {name: row for name, row in first.items() if "2016" not in name}


def test_equals_reports_over_the_merged_table(spark, data_root, tmp_path):
    t = AirlineTables(spark, f"{data_root}/odd")
    tables = (t.airlines, t.aircrafts)
    got = rows_of(refresh_report_files(t.flights, *tables, t.flight_lines, str(tmp_path / "v1"), str(tmp_path / "out")))
    merged = upsert_flight_corrections(t.flights, t.flight_lines)
    expected = rows_of(write_reports(merged, *tables, 2019, str(tmp_path / "whole")))
    assert {name: got[name] for name in expected} == expected


def test_whole_flights_are_shuffled_by_id_only(spark, data_root, tmp_path, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    t = AirlineTables(spark, f"{data_root}/odd")
    refresh_report_files(t.flights, t.airlines, t.aircrafts, t.flight_lines, str(tmp_path / "v1"), str(tmp_path / "out"))
    assert len(plans) == 1 and "Exchange hashpartitioning(flight_id" in plans[0]
    assert "hashpartitioning(report_year" not in plans[0]


def test_written_feed_tables_do_not_grow(spark, tmp_path):
    lines, root = spark.createDataFrame(deliveries(), FLIGHT_LINES_SCHEMA), str(tmp_path)
    for sent in (lines.where("ingest_ts < timestamp'2019-11-03 00:00:00'"), lines, lines):
        parsed, rejected = write_flight_lines(sent, root)
        counts = parsed.count(), rejected.count()
    assert counts == (8, 2)
