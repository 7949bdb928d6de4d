"""Parsing of delivered flight files, batch and streaming, on hand-built deliveries."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from contrail.plans.feed import ingest_flight_lines, quarantine_flight_lines, upsert_flight_corrections
from contrail.sources.tables import FLIGHT_FIELDS, FLIGHT_LINES_SCHEMA, FLIGHTS_SCHEMA
from contrail.streaming import jobs
from contrail.streaming.feed import DeliveredFeed
from contrail.streaming.outputs import ParsedRows, flight_totals

HEADER = ",".join(FLIGHT_FIELDS)
T0 = datetime.datetime(2019, 11, 1, 8, 0, 0)


def line(fid, dep="10:05:00", date="2019-10-30", origin="AAA", carrier="XX"):
    return ",".join([str(fid), carrier, "12", date, origin, "BBB", "N1", "10:00:00", "12:00:00", dep, "12:10:00", "300"])


def deliveries():
    """Made-up deliveries: a CRLF file, its later copy, short, blank, quoted and long lines."""
    a = [HEADER + "\r", line(1) + "\r", line(2, dep="") + "\r", "1,2,3,4\r", "\r"]
    b = [HEADER, line(3, origin="CCC"), '"' + line(4) + '"', line(1, dep="10:45:00") + ",extra,fields", line(5, date="n/a")]
    c = [HEADER, line("x9"), line(2, dep="11:00:00")]
    out = []
    lid = 0
    for name, ts, lines in (
        ("ontime_20191101_000001.csv", T0, a),
        ("ontime_20191102_000002.csv", T0 + datetime.timedelta(days=1), b),
        ("ontime_20191101_000001.csv", T0 + datetime.timedelta(days=2), a),  # re-delivered copy
        ("ontime_20191103_000003.csv", T0 + datetime.timedelta(days=3), c),
    ):
        for no, text in enumerate(lines, start=1):
            lid += 1
            out.append((lid, name, no, text, ts))
    return out


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, FLIGHT_LINES_SCHEMA)


def test_batch_ingest_keeps_first_delivery_and_valid_lines(spark):
    lines = lines_frame(spark, deliveries())
    got = sorted((r.file_name, r.line_no, r.flight_id, r.actual_dep) for r in ingest_flight_lines(lines).collect())
    assert got == [
        ("ontime_20191101_000001.csv", 2, "1", "10:05:00"),
        ("ontime_20191101_000001.csv", 3, "2", ""),
        ("ontime_20191102_000002.csv", 2, "3", "10:05:00"),
        ("ontime_20191102_000002.csv", 3, '"4', "10:05:00"),
        ("ontime_20191102_000002.csv", 4, "1", "10:45:00"),
        ("ontime_20191102_000002.csv", 5, "5", "10:05:00"),
        ("ontime_20191103_000003.csv", 2, "x9", "10:05:00"),
        ("ontime_20191103_000003.csv", 3, "2", "11:00:00"),
    ]
    bad = sorted((r.line_no, r.n_fields, r.reason) for r in quarantine_flight_lines(lines).collect())
    assert bad == [(4, 4, "short"), (5, 1, "blank")]


def land_each(spark, rows, landing):
    """Append each delivery to the landing folder as its own file, in arrival order."""
    df = lines_frame(spark, rows)
    keys = sorted({(r[1], r[4]) for r in rows}, key=lambda k: (k[1], k[0]))
    for name, ts in keys:
        df.where((F.col("file_name") == name) & (F.col("ingest_ts") == F.lit(ts))).coalesce(1).write.mode(
            "append"
        ).parquet(landing)


def test_stream_ingest_survives_restart_and_matches_batch(spark, tmp_path):
    rows = deliveries()
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    first_two = [r for r in rows if r[4] <= T0 + datetime.timedelta(days=1)]
    land_each(spark, first_two, landing)
    jobs.run_ingest(spark, landing, root)
    land_each(spark, [r for r in rows if r not in first_two], landing)
    jobs.run_ingest(spark, landing, root)  # a new run from the checkpoint

    batch = ingest_flight_lines(lines_frame(spark, rows))
    streamed = jobs.read_ingested(spark, root)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert jobs.read_quarantined(spark, root).count() == 2


def test_replayed_batch_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "job")
    handler = DeliveredFeed(f"{root}/state", [ParsedRows(f"{root}/parsed")])
    rows = deliveries()
    first = lines_frame(spark, [r for r in rows if r[4] == T0])
    copy = lines_frame(spark, [r for r in rows if r[4] == T0 + datetime.timedelta(days=2)])
    handler(first, 0)
    handler(copy, 1)
    once = sorted(map(tuple, ParsedRows(f"{root}/parsed").read_rows(spark).collect()))
    handler(copy, 1)  # batch 1 replayed after a failure
    handler(first, 0)  # and batch 0
    again = sorted(map(tuple, ParsedRows(f"{root}/parsed").read_rows(spark).collect()))
    assert once == again and len(once) == 2


def test_stream_running_totals_and_upsert(spark, tmp_path):
    rows = deliveries()
    landing = str(tmp_path / "landing")
    land_each(spark, rows, landing)
    jobs.run_departures(spark, landing, str(tmp_path / "dep"))
    departures = sorted(map(tuple, jobs.read_departures(spark, str(tmp_path / "dep")).collect()))
    # departed first-delivery lines with a year: ids 1, 3, "4, 1 (again), x9, 2 (second time)
    assert departures == [(2019, "AAA", 5), (2019, "CCC", 1)]

    jobs.run_average_delay(spark, landing, str(tmp_path / "delay"))
    delay = [tuple(r) for r in jobs.read_average_delay(spark, str(tmp_path / "delay")).collect()]
    # per line with a year: 5+10, 0+10, 15, 15, 45+10, 15, 60+10 (the n/a-dated line has no year)
    assert delay == [(2019, "XX", 7, 195, 195 // 7)]

    flights = spark.createDataFrame(
        [(1, "XX", "12", "2019-10-30", "AAA", "BBB", "N1", "10:00:00", "12:00:00", "", "", "300")] * 2
        + [(7, "YY", "3", "2019-10-01", "DDD", "EEE", None, None, None, None, None, None)],
        FLIGHTS_SCHEMA,
    )
    root = str(tmp_path / "upsert")
    jobs.run_upsert(spark, landing, root)
    streamed = sorted(map(tuple, jobs.read_upserted(flights, root).collect()), key=repr)
    batch = sorted(map(tuple, upsert_flight_corrections(flights, lines_frame(spark, rows)).collect()), key=repr)
    assert streamed == batch
    by_id = {r[0]: r for r in streamed}
    assert by_id[1][9] == "10:45:00" and by_id[2][9] == "11:00:00" and by_id[7][1] == "YY"
    assert set(by_id) == {1, 2, 3, 5, 7}


def test_watermark_drops_days_far_behind(spark, tmp_path):
    base = datetime.datetime(2019, 12, 1)
    rows, lid = [], 0
    plan = [
        ("f1.csv", ["2019-11-20", "2019-11-20", "2019-11-21"]),
        ("f2.csv", ["2019-12-20", "2019-12-21"]),
        ("f3.csv", ["2019-10-01", "2019-12-22"]),  # the October line arrives after the watermark passed it
        ("f4.csv", ["2020-01-30"]),
    ]
    for i, (name, dates) in enumerate(plan):
        texts = [HEADER] + [line(100 + j, date=d) for j, d in enumerate(dates)]
        for no, text in enumerate(texts, start=1):
            lid += 1
            rows.append((lid, name, no, text, base + datetime.timedelta(hours=i)))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "days")
    land_each(spark, rows, landing)
    jobs.run_daily_departures(spark, landing, root, lateness="5 days")
    got = sorted((r.origin, str(r.flight_day), r.departures) for r in jobs.read_daily_departures(spark, root).collect())
    assert ("AAA", "2019-11-20", 2) in got and ("AAA", "2019-11-21", 1) in got
    assert all(day != "2019-10-01" for _, day, _ in got)
    assert all(day < "2020-01-30" for _, day, _ in got)


def test_ingest_keys_are_unique_per_line(spark):
    df = ingest_flight_lines(lines_frame(spark, deliveries()))
    assert df.count() == df.select("file_name", "line_no").distinct().count()


def test_folding_changes_no_row_and_later_changes_apply(spark, tmp_path):
    rows = deliveries()
    landing, root = str(tmp_path / "landing"), str(tmp_path / "upsert")
    flights = spark.createDataFrame(
        [(1, "XX", "12", "2019-10-30", "AAA", "BBB", "N1", "10:00:00", "12:00:00", "", "", "300")] * 2
        + [(7, "YY", "3", "2019-10-01", "DDD", "EEE", None, None, None, None, None, None)],
        FLIGHTS_SCHEMA,
    )
    # The newest file comes first, so its change is folded before an older one arrives.
    for part in ([r for r in rows if r[4] > T0 + datetime.timedelta(days=2)], [r for r in rows if r[4] <= T0]):
        land_each(spark, part, landing)
        jobs.run_upsert(spark, landing, root)
        merged = sorted(map(tuple, jobs.read_upserted(flights, root).collect()), key=repr)
        for _ in range(2):
            jobs.fold_changes(flights, root)
            assert sorted(map(tuple, jobs.read_snapshot(spark, root).collect()), key=repr) == merged
    land_each(spark, [r for r in rows if r[4] == T0 + datetime.timedelta(days=1)], landing)
    jobs.run_upsert(spark, landing, root)
    expected = upsert_flight_corrections(flights, lines_frame(spark, rows))
    assert sorted(map(tuple, jobs.read_upserted(flights, root).collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_state_stays_in_few_folders_and_replay_changes_nothing(spark, tmp_path):
    names = [f"ontime_{i}.csv" for i in range(9)]
    batches = [[(i, name, 1, HEADER, T0), (i, name, 2, line(i), T0)] for i, name in enumerate(names)]
    totals = jobs.departures_totals(str(tmp_path))
    handler = DeliveredFeed(str(tmp_path / "state"), [totals])
    for batch_id, batch in enumerate(batches):
        for _ in range(2):  # the second time is a replay
            handler(lines_frame(spark, batch), batch_id)
        assert [tuple(r) for r in totals.read(spark).collect()] == [(2019, "AAA", batch_id + 1)]
        known = handler.registry.read_version(spark, batch_id)
        assert sorted(r.file_name for r in known.collect()) == names[: batch_id + 1]
    assert len(list((tmp_path / "state" / "deliveries").glob("turn=*"))) == 2
    assert len(list((tmp_path / "departures").glob("turn=*"))) == 2


def test_a_delivery_split_over_two_batches_is_taken_whole(spark, tmp_path):
    root = str(tmp_path / "job")
    rows = deliveries()
    first_file = [r for r in rows if r[4] == T0]
    copy = [r for r in rows if r[4] == T0 + datetime.timedelta(days=2)]
    handler = DeliveredFeed(f"{root}/state", [ParsedRows(f"{root}/parsed")])
    handler(lines_frame(spark, first_file[:2]), 0)
    handler(lines_frame(spark, first_file[2:] + copy), 1)
    got = sorted((r.file_name, r.line_no) for r in ParsedRows(f"{root}/parsed").read_rows(spark).collect())
    expected = sorted((r.file_name, r.line_no) for r in ingest_flight_lines(lines_frame(spark, first_file)).collect())
    assert got == expected and len(got) == 2


def test_corrected_totals_equal_a_full_count_after_every_batch(spark, tmp_path):
    root = str(tmp_path)
    flights = [(i, "XX", "1", "2019-10-30", "AAA", "BBB", "N1", "10:00:00", "12:00:00", "10:07:00", None, "9") for i in range(12)]
    flights = spark.createDataFrame(flights + flights[:5], FLIGHTS_SCHEMA)
    batches = [
        [line(i, origin=origin, date=date, dep=dep, carrier=carrier) for i in some]
        for some, origin, date, dep, carrier in (
            (range(3), "CCC", "2019-10-30", "", "XX"),  # cancelled, from another airport
            (range(2, 14), "AAA", "2018-01-01", "11:00:00", "YY"),  # another year, and new flights
            (range(14), "CCC", "n/a", "11:00:00", "YY"),  # without a year they leave the totals
            (range(1), "AAA", "2019-01-01", "11:00:00", ""),
        )
    ]
    totals = jobs.corrected_totals(flights, root)
    handler = DeliveredFeed(f"{root}/state", [totals])
    assert sorted(totals.read(spark).collect()) == sorted(flight_totals(flights.distinct()).collect())
    delivered = []
    for batch_id, texts in enumerate(batches):
        at = T0 + datetime.timedelta(days=batch_id)
        own = [(0, f"{batch_id}.csv", no, text, at) for no, text in enumerate([HEADER, *texts], 1)]
        again = [(0, "0.csv", no, text, at) for no, text in enumerate([HEADER, *batches[0]], 1)] if batch_id else []
        for _ in range(2):  # the second time is a replay
            handler(lines_frame(spark, own + again), batch_id)
        delivered += own + again
        merged = upsert_flight_corrections(flights, lines_frame(spark, delivered))
        assert sorted(totals.read(spark).collect()) == sorted(flight_totals(merged).collect())
