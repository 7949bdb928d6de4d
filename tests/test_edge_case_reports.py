"""The four yearly reports on a small hand-made feed that pins down every lenient reading.

The rows are made up for the test. Each report reads the CSV files with only the columns it
uses, so a short row counts for a report exactly when it reaches that report's last column.
"""

from __future__ import annotations

import glob

from contrail.plans import reports
from contrail.sources.delimited import read_aircrafts_csv, read_airlines_csv, read_flights_csv

FLIGHTS = """c0,carrier_code,c2,flight_date,origin,c5,tail_number,sched_dep,sched_arr,actual_dep,actual_arr,c11
1,AA,,1997-01-05,JFK,,N1,08:00:00,10:00:00,08:10:00,10:25:00,x
2,AA,,1997-01-05,JFK,,N1,09:00:00,11:00:00,08:55:00,10:50:00,x
3,AA,,1997-03-07,ORD,,N2,12:00:00,14:00:00,,,x
4,AA,,1997-04-08,LAX,,N3,23:50:00,01:30:00,00:20:00,02:00:59,x
5,AA,,1998-01-01,ORD,,N4,08:00:00,10:00:00,09:00:00,11:00:00,x
6,AA,,14/10/97,ORD,,N5,08:00:00,10:00:00,09:00:00,11:00:00,x
7,AA,,97,ORD,,N6,08:00:00,10:00:00,09:00:00,11:00:00,x
8,AA,,1997-05-09,LAX,,N7,,10:00:00,08:30:00,10:30:00,x
9,BB,,1997-06-10,JFK,,N7,07:00:00,,07:05:00,09:00:00,x
10,BB,,1997-07-11,ORD,,N8,00:05:00,02:00:00,23:58:00,01:55:00,x
11,BB,,1997-08-12,ATL,,,10:00:00,12:00:00,10:30,12:07:00:,x
12,ZZ,,1997-09-13,ATL,,N9,23:00:00,23:50:00,23:10:00,24:00:00,x
13,CC,,1997-13-45,ORD,,N404,06:00:00,07:00:00,06:00:00,07:00:00,x
14,AA,,1997-10-14,JFK
15,AA,,1998-02-02,ORD,,N10,08:00:00,10:00:00,08:00:00,10:00:00,x,extra
"""

AIRLINES = """carrier_code,airline_name,c2,c3
AA,Zephyr Air,x,x
BB,Beta Lines,x,x
CC,alto charter,x,x
DD,Dormant Air,x,x
"""

AIRCRAFTS = """tail_number,c1,manufacturer,c3,model,c5,c6,c7,c8
N1,,ACME,,A1,,,,x
N2,,ACME,,A1,,,,x
N3,,BOLT,,B1,,,,x
N4,,BOLT,,B2,,,,x
N5,,DART,,D1,,,,x
N6,,,,,,,,x
N7,,ACME,,A2,,,,x
N8
N9,,DART,,D1,,,,x
N10,,CORE,,C1,,,,x
"""

YEAR = 1997


def lines_of(path: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, encoding="utf-8") as f:
            out += f.read().splitlines()
    return out


def feed(tmp_path, airlines_extra: str = ""):
    for name, text in (("flights", FLIGHTS), ("airlines", AIRLINES + airlines_extra), ("aircrafts", AIRCRAFTS)):
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(tmp_path / "flights.csv"), str(tmp_path / "airlines.csv"), str(tmp_path / "aircrafts.csv")


def test_reports_on_the_edge_case_feed(spark, tmp_path):
    flights_csv, airlines_csv, aircrafts_csv = feed(tmp_path)
    out = str(tmp_path / "out")

    q1 = read_flights_csv(spark, flights_csv, ["flight_date", "origin", "actual_dep"])
    assert lines_of(reports.write_top_airports(q1, YEAR, out)) == ["JFK\t3", "ATL\t2", "LAX\t2"]

    q2 = read_flights_csv(
        spark, flights_csv, ["carrier_code", "flight_date", "sched_dep", "sched_arr", "actual_dep", "actual_arr"]
    )
    airlines = read_airlines_csv(spark, airlines_csv)
    assert lines_of(reports.write_average_delay(q2, airlines, YEAR, out)) == [
        "Beta Lines\t661",
        "Zephyr Air\t16",
        "alto charter\t0",
    ]

    q3 = read_flights_csv(spark, flights_csv, ["carrier_code", "tail_number"])
    aircrafts = read_aircrafts_csv(spark, aircrafts_csv)
    by_carrier, by_name = reports.write_popular_aircraft(q3, aircrafts, airlines, out)
    assert lines_of(by_name) == [
        "Beta Lines\t[ACME A2 2]",
        "Zephyr Air\t[ACME A1 3,   1, BOLT B1 1, BOLT B2 1, CORE C1 1]",
    ]
    assert sorted(lines_of(by_carrier)) == [
        "AA\t[ACME A1 3,   1, BOLT B1 1, BOLT B2 1, CORE C1 1]",
        "BB\t[ACME A2 2]",
        "ZZ\t[DART D1 1]",
    ]

    q5 = read_flights_csv(spark, flights_csv, ["flight_date"])
    assert reports.flight_dates(q5, YEAR).count() == 11
    assert sorted(r.flight_date for r in reports.rejected_dates(read_flights_csv(spark, flights_csv, ["flight_id", "flight_date"])).collect()) == ["14/10/97", "97"]
    assert sorted(r.flight_date for r in reports.two_digit_year_dates(q5, 97).collect()) == ["14/10/97", "97"]


def test_a_code_listed_twice_adds_one_row_to_each_named_report(spark, tmp_path):
    flights_csv, airlines_csv, aircrafts_csv = feed(tmp_path, airlines_extra="BB,Beta Cargo,x,x\n")
    airlines = read_airlines_csv(spark, airlines_csv)
    q2 = read_flights_csv(
        spark, flights_csv, ["carrier_code", "flight_date", "sched_dep", "sched_arr", "actual_dep", "actual_arr"]
    )
    assert reports.average_delay(q2, airlines, YEAR).count() == 4
    q3 = read_flights_csv(spark, flights_csv, ["carrier_code", "tail_number"])
    named = reports.popular_aircraft(q3, read_aircrafts_csv(spark, aircrafts_csv), airlines)
    assert sorted(r.airline_name for r in named.collect()) == ["Beta Cargo", "Beta Lines", "Zephyr Air"]
