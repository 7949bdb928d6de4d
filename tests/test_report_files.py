"""The written report files hold exactly the lines that ``report_lines`` lists."""

from __future__ import annotations

import glob

from contrail.plans import reports
from contrail.sources.tables import AirlineTables

YEAR = 2019


def read_text(path: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, encoding="utf-8", newline="") as f:
            text = f.read()
        assert text == "" or text.endswith("\n")
        lines += text.split("\n")[:-1]
    return lines


def test_written_reports_round_trip(spark, data_root, tmp_path):
    t = AirlineTables(spark, f"{data_root}/odd")
    out = str(tmp_path)
    files = {
        "top_airports": reports.write_top_airports(t.flights, YEAR, out),
        "average_delay": reports.write_average_delay(t.flights, t.airlines, YEAR, out),
    }
    _, files["popular_aircraft"] = reports.write_popular_aircraft(t.flights, t.aircrafts, t.airlines, out)
    listed = reports.report_lines(t.flights, t.airlines, t.aircrafts, YEAR).collect()
    for name, path in files.items():
        expected = [r.line for r in sorted((r for r in listed if r.report == name), key=lambda r: r.line_no)]
        assert read_text(path) == expected, name
        assert expected, name
