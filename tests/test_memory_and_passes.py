"""Jobs over all flights collapse copies by id alone, move only what they need and read the table no more than they must."""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql import functions as F
from contrail.plans.feed import upsert_flight_corrections
from contrail.plans.models import cancellation_classifier
from contrail.sources.tables import FLIGHT_LINES_SCHEMA, FLIGHTS_SCHEMA
from contrail.streaming.jobs import read_corrected_totals
from tests.test_feed import HEADER, line


def made_up_flights(spark, n=40):
    rows = [(i, "XX", "1", "2019-10-30", "AAA", "BBB", "N1", "10:00:00", "12:00:00", "10:07:00" if i % 4 else None, None, "9") for i in range(n)]
    return spark.createDataFrame(rows + rows[:5], FLIGHTS_SCHEMA)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def merged(flights, tmp_path):
    sent = [(n, "a.csv", n, text, datetime.datetime(2020, 1, 1)) for n, text in enumerate([HEADER, line(1)], 1)]
    return upsert_flight_corrections(flights, flights.sparkSession.createDataFrame(sent, FLIGHT_LINES_SCHEMA))


def test_the_cancellation_model_is_fitted_in_one_pass_over_the_flights(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(code):
        read.add(1)
        return code

    flights = made_up_flights(spark)
    cancellation_classifier(flights.withColumn("carrier_code", counted("carrier_code")))
    assert read.value == flights.count()
