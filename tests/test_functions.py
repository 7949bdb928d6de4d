"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from contrail.functions import (
    clock_minutes,
    date_text_kind,
    flight_delay,
    iso_date_prefix,
    parse_flight_date,
    two_digit_year,
    year_is,
    year_of,
)


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_year_of_reads_only_a_four_character_prefix(spark):
    values = ["1997-01-05", "+199-01-01", "-099-xx", "1997-13-45", " 1997-01-01", "199", "14/10/97", "", None, "n/a"]
    got = [r[0] for r in one_column(spark, values).select(year_of("v")).collect()]
    assert got == [1997, 199, -99, 1997, None, None, None, None, None, None]


def test_year_is_agrees_with_year_of(spark):
    values = ["2019-01-01", "2019-02-30", "2018-12-31", "+019-01-01", "0019-05-05", "-019-01-01", "", None, "19/01/19"]
    df = one_column(spark, values)
    for year in (2019, 19, -19, 2018):
        by_prefix = [r[0] for r in df.select(year_is("v", year)).collect()]
        by_value = [r[0] for r in df.select(F.coalesce(year_of("v") == year, F.lit(False))).collect()]
        assert [bool(x) for x in by_prefix] == by_value, year


def test_two_digit_year_takes_the_last_two_characters(spark):
    values = ["14/10/97", "2019-03-17", "7", "", None, "abc-5", "10/10/+1"]
    got = [r[0] for r in one_column(spark, values).select(two_digit_year("v")).collect()]
    assert got == [97, 17, None, None, None, -5, 1]


def test_clock_minutes_needs_three_tokens(spark):
    values = ["10:30:00", "9:5:0", "10:30", "10:30:00:", "24:00:00", "", None, "1:2:3:4"]
    got = [r[0] for r in one_column(spark, values).select(clock_minutes("v")).collect()]
    assert got == [630, 545, 0, 630, 1440, 0, 0, 0]


def test_flight_delay_is_clamped_lateness_with_no_midnight_handling(spark):
    rows = [
        ("10:00:00", "12:00:00", "10:15:00", "12:30:00"),  # 15 + 30
        ("10:00:00", "12:00:00", "09:50:00", "11:55:00"),  # early: 0
        ("23:50:00", "00:40:00", "00:10:00", "01:00:00"),  # crosses midnight: 0 + 20
        ("10:00:00", "12:00:00", "", ""),  # cancelled: 0
        ("10:00:00", "12:00:00", None, "12:10"),  # a two-token clock counts as 0 minutes: 0
    ]
    df = spark.createDataFrame(rows, "sched_dep string, sched_arr string, actual_dep string, actual_arr string")
    assert [r[0] for r in df.select(flight_delay()).collect()] == [45, 0, 20, 0, 0]


def test_parse_flight_date_accepts_three_spellings(spark):
    values = ["2019-03-17", "2019-03-17 00:00:00", "17/03/19", "2019-02-30", "31/02/19", "n/a", "", None, "0000-01-01"]
    got = [r[0] for r in one_column(spark, values).select(parse_flight_date("v")).collect()]
    d = datetime.date
    assert got == [d(2019, 3, 17), d(2019, 3, 17), d(2019, 3, 17), None, None, None, None, None, None]


def test_iso_date_prefix_and_kinds(spark):
    values = ["2019-03-17", "2019-03-17 00:00:00", "2019-13-01", "17/03/19", "", None, "junk"]
    df = one_column(spark, values)
    prefixes = [r[0] for r in df.select(iso_date_prefix("v")).collect()]
    assert prefixes == [datetime.date(2019, 3, 17), datetime.date(2019, 3, 17), None, None, None, None, None]
    kinds = [r[0] for r in df.select(date_text_kind("v")).collect()]
    assert kinds == ["iso", "year_prefix", "year_prefix", "day_month_year", "empty", "empty", "other"]


def test_a_three_token_clock_that_is_not_numeric_raises(spark):
    import pytest

    df = one_column(spark, ["1a:00:00"])  # a made-up corrupted clock
    with pytest.raises(Exception, match="not an integer"):
        df.select(clock_minutes("v")).collect()


def test_more_year_prefixes(spark):
    got = [r[0] for r in one_column(spark, ["1997", "0097-01", "1/1/7"]).select(year_of("v"), two_digit_year("v")).collect()]
    assert got == [1997, 97, None]


def test_malformed_three_token_clocks_raise(spark):
    import pytest

    for clock in ["10::00", "ab:10:00", " 8:10:00"]:  # made-up corrupted clocks
        with pytest.raises(Exception, match="not an integer"):
            one_column(spark, [clock]).select(clock_minutes("v")).collect()
    ok = [r[0] for r in one_column(spark, ["08:10:59", "8:5:0", "99:99:zz"]).select(clock_minutes("v")).collect()]
    assert ok == [490, 485, 6039]
