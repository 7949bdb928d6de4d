"""The models find what is planted in made-up flights."""

from __future__ import annotations

import math
import random

import pytest

from contrail.plans.models import airport_delay_clusters, cancellation_classifier, carrier_similarity_by_routes
from contrail.sources.tables import FLIGHTS_SCHEMA


def clock(minutes):
    return f"{minutes // 60:02}:{minutes % 60:02}:00"


def flights(spark, rows):
    """From (carrier, origin, scheduled departure, delay or None for cancelled, date)."""
    full = []
    for i, (carrier, origin, dep, delay, date) in enumerate(rows):
        actual = None if delay is None else clock(dep + delay)
        full.append((i, carrier, "1", date, origin, "ZZZ", "N1", clock(dep), clock(dep + 60), actual, actual and clock(dep + 60), "9"))
    return spark.createDataFrame(full + full[:100], FLIGHTS_SCHEMA)


@pytest.fixture(scope="module")
def scheduled():
    rng = random.Random(6)
    return [
        (rng.choice("ABC"), rng.choice(["P", "Q", "R", "S", "", None]), 60 * rng.randint(5, 20), f"2019-{rng.randint(1, 12):02}-15", rng.random())
        for _ in range(20_000)
    ]


def test_cancellations_of_flights_never_seen_are_foretold_better_than_by_their_rate(spark, scheduled):
    def risk(carrier, origin, date):
        return 0.02 + 0.2 * (carrier == "A") * (date[5:7] in ("01", "02")) + 0.1 * (origin == "P")

    rows = [(c, o, dep, None if luck < risk(c, o, date) else 0, date) for c, o, dep, date, luck in scheduled]
    got = cancellation_classifier(flights(spark, rows)).toPandas()
    assert sorted(got.flight_id) == list(range(len(rows)))
    rate = got.cancelled[~got.held_out].mean()
    assert got.probability[~got.held_out].mean() == pytest.approx(rate, abs=0.002)

    def loss(probability):
        return sum(-math.log(p if cancelled else 1 - p) for p, cancelled in zip(probability, got.cancelled[got.held_out]))

    held_out = got.probability[got.held_out]
    assert loss(held_out) < 0.95 * loss([rate] * len(held_out))


def test_airports_with_the_same_habits_share_a_cluster(spark, scheduled):
    def delay(carrier, origin, dep):
        """P and Q are late in the evening, R is late with carrier B, S and the rest never."""
        return 60 * ((origin in ("P", "Q") and dep > 900) or (origin == "R" and carrier == "B"))

    table = flights(spark, [(c, o, dep, delay(c, o, dep), date) for c, o, dep, date, _ in scheduled])
    got = [tuple(r) for r in airport_delay_clusters(table, clusters=3).orderBy("airport").collect()]
    assert [(airport, cluster) for airport, _, cluster in got] == [("", 1), ("P", 2), ("Q", 2), ("R", 3), ("S", 1)]
    again = airport_delay_clusters(table.repartition(7), clusters=3).orderBy("airport").collect()
    assert [tuple(r) for r in again] == got
    assert airport_delay_clusters(table.limit(0)).count() == 0


def test_carriers_that_fly_from_the_same_airports_are_alike(spark):
    rows = [(c, o, 600, 0, "x") for c, o, n in (("A", "P", 300), ("B", "P", 20), ("B", "Q", 10), ("C", "Q", 90)) for _ in range(n)]
    got = {(r[0], r[2]): r[3] for r in carrier_similarity_by_routes(flights(spark, rows), most=1).collect()}
    counts = {"B": (20, 10, 30), "C": (0, 90, 90)}
    dot = sum(x * y for x, y in zip(*counts.values()))
    assert got["C", "B"] == pytest.approx(dot / math.prod(math.hypot(*v) for v in counts.values()))
    assert set(got) == {("A", "B"), ("B", "A"), ("C", "B")}
