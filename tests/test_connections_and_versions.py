"""Connections, chains and journeys on small made-up timetables, against following every flight."""

from __future__ import annotations

import datetime
import random
from contrail.plans.history import flight_version_history
from contrail.plans.wide import flights_wide_table, write_flights_wide_table
from contrail.sources.tables import AIRCRAFTS_SCHEMA, AIRLINES_SCHEMA, FLIGHT_LINES_SCHEMA, FLIGHTS_SCHEMA


def flight(number, origin, destination, dep, arr, day="2019-05-01", flown="x", carrier="AA", tail="N1"):
    return (number, carrier, "1", day, origin, destination, tail, dep, arr, flown, flown, "100")


def earliest(rows, start, wait):
    """Arrivals by trying all legs again until nothing changes."""
    times = {r[0]: [int(c[:2]) * 60 + int(c[3:5]) for c in r[7:9]] for r in rows}
    reached, before = {}, None
    while before != reached:
        before = dict(reached)
        for r in rows:
            dep, arr = times[r[0]]
            ready = -wait if r[4] == start else reached.get((r[3], r[4]), 9999)
            if arr >= dep >= ready + wait and r[5] != start:
                reached[r[3], r[5]] = min(arr, reached.get((r[3], r[5]), 9999))
    return reached


def test_versions_open_only_for_changes_and_the_last_line_of_a_delivery(spark):
    first = flight(1, "A", "B", "10:00:00", "11:00:00", flown=None)
    changed = ["1", "AA", "1", "2019-05-01", "A", "B", "N1", "10:00:00", "11:00:00", "10:05:00", "11:05:00", "100"]
    same = [str(v or "") for v in first]
    times = [datetime.datetime(2019, 10, day) for day in (1, 2, 3, 4)]
    delivered = [(times[0], "a", [same]), (times[1], "b", [same, changed]), (times[2], "c", [changed]), (times[3], "d", [same])]
    lines = [(0, name, i, ",".join(fields), at) for at, name, rows in delivered for i, fields in enumerate([["h"], *rows], 1)]
    history = flight_version_history(
        spark.createDataFrame([first, first], FLIGHTS_SCHEMA), spark.createDataFrame(lines, FLIGHT_LINES_SCHEMA)
    )
    got = [(r["version"], r["valid_from"], r["valid_to"], r["actual_dep"]) for r in history.orderBy("version").collect()]
    assert got == [(1, None, times[1], None), (2, times[1], times[3], "10:05:00"), (3, times[3], None, "")]


def test_writing_the_wide_table_again_replaces_it(spark, tmp_path):
    airlines = spark.createDataFrame([("AA", "Beta", "", ""), ("AA", "Alpha", "", "")], AIRLINES_SCHEMA)
    aircrafts = spark.createDataFrame([], AIRCRAFTS_SCHEMA)
    path = str(tmp_path / "wide")
    for rows in ([flight(1, "A", "B", "", ""), flight(2, "A", "B", "", "", day="x")], [flight(3, "A", "B", "", "", carrier=None)]):
        table = flights_wide_table(spark.createDataFrame(rows, FLIGHTS_SCHEMA), airlines, aircrafts)
        stored = write_flights_wide_table(table, path)
        assert stored.schema == table.schema
        got = {(r["flight_id"], r["airline_name"]) for r in stored.collect()}
        assert got == {(r[0], "Alpha" if r[1] else None) for r in rows}
