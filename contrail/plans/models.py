"""Models of the flights: cancellations to expect, airports with alike delays, carriers alike by network.

All three first reduce the flights to counts per combination of carriers, airports and calendar
fields. What is fitted or compared then has a size that no longer grows with the flights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import blank, is_present, parse_flight_date, strict_clock_minutes
from contrail.operators.delays import scheduled_flights
from contrail.operators.merge import one_per_key

SCHEDULE = ["carrier", "origin", "month", "weekday", "hour"]
HOLD_OUT = 5


def schedule_features(flights: DataFrame) -> DataFrame:
    """What is known of each flight beforehand, as text, and whether it was ``cancelled``.

    Copies of a flight count once. ``held_out`` marks every fifth flight by a hash of its id. The
    actual clocks tell the outcome only; no feature reads them.
    """
    date = parse_flight_date("flight_date")
    known = {
        "carrier": F.col("carrier_code"),
        "origin": F.col("origin"),
        "month": F.month(date).cast("string"),
        "weekday": F.weekday(date).cast("string"),
        "hour": F.floor(strict_clock_minutes("sched_dep") / 60).cast("string"),
    }
    rows = flights.select(
        "flight_id",
        (F.pmod(F.xxhash64("flight_id"), F.lit(HOLD_OUT)) == 0).alias("held_out"),
        (blank("actual_dep") == "").alias("cancelled"),
        *[blank(value).alias(name) for name, value in known.items()],
    )
    return one_per_key(rows, "flight_id")


def cancellation_classifier(flights: DataFrame, penalty: float = 1e-3) -> DataFrame:
    """The ``probability`` that each flight is cancelled, next to whether it was.

    A logistic regression on carrier, origin, month, weekday and hour of departure, fitted to the
    flights that are not ``held_out``. Flights alike in all five are fitted as one weighted row, so
    the fit costs the same however many there are; these rows are kept while it goes over them
    again and again. Missing values are a category of their own.
    Flights must include some that were cancelled and some that were not.
    """
    rows = schedule_features(flights)
    fitted = rows.where("not held_out").groupBy(*SCHEDULE, F.col("cancelled").cast("double").alias("label"))
    hasher = FeatureHasher(inputCols=SCHEDULE, outputCol="features", numFeatures=1 << 14)
    regression = LogisticRegression(weightCol="weight", regParam=penalty, standardization=False)
    weighted = fitted.agg(F.count("*").cast("double").alias("weight")).persist()
    try:
        model = Pipeline(stages=[hasher, regression]).fit(weighted)
    finally:
        weighted.unpersist()
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(rows).select("flight_id", "held_out", "cancelled", probability)


def airport_delay_profiles(flights: DataFrame, steady: int = 20) -> DataFrame:
    """Per origin, its ``flights`` and ``profile``: mean delay per hour of departure and per carrier.

    Each mean is the difference from the mean of all flights, with ``steady`` average flights added, so
    that hours and carriers with few flights stay near 0. All profiles list the same hours and carriers.
    """
    hour = F.floor(strict_clock_minutes("sched_dep") / 60)
    rows = scheduled_flights(flights, carry=[blank("origin").alias("airport"), hour.alias("hour")])
    sums = rows.groupBy("airport", "hour", "carrier_code").agg(F.count("*").alias("n"), F.sum("delay").alias("delay"))
    parts = F.array(
        F.struct(F.lit("hour").alias("kind"), F.col("hour").cast("string").alias("value")),
        F.struct(F.lit("carrier").alias("kind"), F.col("carrier_code").alias("value")),
    )
    cells = sums.select("airport", "n", "delay", F.explode(parts).alias("part")).where("part.value is not null")
    cells = cells.groupBy("airport", "part").agg(F.sum("n").alias("n"), F.sum("delay").alias("delay"))
    overall = sums.agg(F.sum("delay") / F.sum("n")).scalar()
    excess = (F.col("delay") - F.col("n") * overall) / (F.col("n") + steady)
    cells = cells.withColumn("excess", excess)
    everywhere = cells.select("part").distinct().crossJoin(sums.select("airport").distinct())
    profile = everywhere.join(cells, ["airport", "part"], "left").groupBy("airport").agg(
        F.array_sort(F.collect_list(F.struct("part", F.coalesce("excess", F.lit(0.0)).alias("excess")))).alias("cells")
    )
    counts = sums.groupBy("airport").agg(F.sum("n").alias("flights"))
    return profile.join(counts, "airport").select("airport", "flights", F.col("cells.excess").alias("profile"))


def airport_delay_clusters(flights: DataFrame, clusters: int = 8, seed: int = 1) -> DataFrame:
    """The ``cluster`` of every departure airport, by how its delays go with the hour and the carrier.

    k-means on the profiles. Airports are few and their number does not grow with the flights, so they
    are put in one sorted partition, which makes reruns agree. Clusters are numbered by their first
    airport. With no more airports than clusters, some clusters stay empty.
    """
    profiles = airport_delay_profiles(flights).withColumn("features", array_to_vector("profile"))
    profiles = profiles.repartition(1).sortWithinPartitions("airport").persist()
    try:
        if profiles.isEmpty():
            return profiles.select("airport", "flights", F.lit(None).cast("int").alias("cluster"))
        found = KMeans(k=clusters, seed=seed, maxIter=100).fit(profiles).transform(profiles)
        first = F.min("airport").over(Window.partitionBy("prediction"))
        named = found.select("airport", "flights", first.alias("first"))
        return named.select("airport", "flights", F.dense_rank().over(Window.orderBy("first")).alias("cluster"))
    finally:
        profiles.unpersist()


def carrier_similarity_by_routes(flights: DataFrame, most: int = 5) -> DataFrame:
    """For each carrier the ``most`` carriers that serve the most similar mix of airports.

    ``similarity`` is the cosine between the numbers of departed flights from or to each airport.
    Flights are counted per carrier and airport first, so an airport joins at most its carriers
    with each other, never its flights. Carriers that share no airport are not listed.
    """
    ends = F.explode(F.array("origin", "destination")).alias("airport")
    served = flights.where(is_present("actual_dep") & is_present("carrier_code")).select("carrier_code", ends)
    counts = served.where(is_present("airport")).groupBy("carrier_code", "airport").agg(F.count("*").cast("double").alias("n"))
    norms = counts.groupBy("carrier_code").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
    one = counts.join(norms, "carrier_code").select("airport", "carrier_code", "n", "norm")
    other = one.toDF("airport", "similar_carrier", "m", "other_norm")
    dots = one.join(other, "airport").where("carrier_code != similar_carrier").groupBy("carrier_code", "similar_carrier")
    cosine = F.sum(F.col("n") * F.col("m")) / (F.first("norm") * F.first("other_norm"))
    order = Window.partitionBy("carrier_code").orderBy(F.desc("similarity"), "similar_carrier")
    ranked = dots.agg(F.round(cosine, 9).alias("similarity")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("carrier_code", "rank", "similar_carrier", "similarity")
