"""Delimited-text readers: no quote handling, header skipped, validity by selected positions."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.sources.delimited import read_airlines_csv, read_flights_csv
from contrail.sources.tables import FLIGHT_FIELDS, AirlineTables


def write_text(path, lines, ending="\n"):
    path.write_text(ending.join(lines) + ending, encoding="utf-8")
    return str(path)


def test_fields_split_verbatim_and_short_lines_drop_by_selection(spark, tmp_path):
    lines = [
        ",".join(FLIGHT_FIELDS),
        "1,AA,10,2019-01-02,JFK,LAX,N1,10:00:00,12:00:00,10:05:00,12:10:00,2475",
        '2,"B,B",11,2019-01-03, SFO ,ORD,N2,,,,,',  # a quote does not protect its comma
        "3,CC,12,2019-01-04,BOS",  # reaches origin (position 4) but not actual_dep (position 9)
        "",
        "4,DD,13",
    ]
    path = write_text(tmp_path / "flights.csv", lines)
    origins = read_flights_csv(spark, path, ["flight_id", "origin"]).collect()
    assert sorted((r.flight_id, r.origin) for r in origins) == [(1, "JFK"), (2, "2019-01-03"), (3, "BOS")]
    departed = read_flights_csv(spark, path, ["origin", "actual_dep"]).collect()
    assert sorted((r.origin, r.actual_dep) for r in departed) == [("2019-01-03", ""), ("JFK", "10:05:00")]


def test_crlf_endings_and_blanks_are_kept_as_text(spark, tmp_path):
    lines = ["carrier_code,airline_name,country,callsign", "AA,American ,US,AMERICAN", "BB,,,", "CC,Comma, Inc,X,Y"]
    path = write_text(tmp_path / "airlines.csv", lines, ending="\r\n")
    got = sorted(map(tuple, read_airlines_csv(spark, path).collect()))
    assert got == [("AA", "American "), ("BB", ""), ("CC", "Comma")]


def test_round_trip_of_the_flights_table(spark, data_root, tmp_path):
    flights = AirlineTables(spark, f"{data_root}/odd").flights
    text = flights.select(
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in FLIGHT_FIELDS]).alias("value")
    )
    header = spark.createDataFrame([(",".join(FLIGHT_FIELDS),)], "value string")
    out = str(tmp_path / "flights_csv")
    header.union(text).coalesce(1).write.text(out)
    back = read_flights_csv(spark, out, list(FLIGHT_FIELDS))
    expected = flights.select(
        "flight_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in FLIGHT_FIELDS[1:]]
    )
    # no field of the table holds a comma, so every row comes back whole
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
