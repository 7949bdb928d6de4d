"""The tree search returns what comparing everything returns."""

from __future__ import annotations

import math

import numpy as np

from contrail.llm.vector_search import nearest_of_every_nth


def expected(rows, step=50, k=5):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in usable if i % step == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_matches_comparing_all(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    vectors = (centres[rng.integers(0, 6, 900)] + 0.2 * rng.normal(size=(900, 12))).round(2).tolist()
    vectors[100] = vectors[101] = vectors[102] = vectors[50]
    rows = list(enumerate(vectors))
    rows += [(1000, None), (1050, [1.0, None]), (1100, [math.nan] * 12), (1150, [math.inf]), (1200, []), (1250, [0.5]), (1300, [0.0] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_of_every_nth(df)
    assert {tuple(r) for r in got.collect()} == expected(rows)


def test_few_or_no_rows(spark):
    schema = "vec_id long, embedding array<float>, slice string"
    assert nearest_of_every_nth(spark.createDataFrame([], schema)).count() == 0
    assert nearest_of_every_nth(spark.createDataFrame([(0, [1.0], "a")], schema)).count() == 0
    two = spark.createDataFrame([(0, [1.0], "a"), (1, [2.0], None), (None, [1.0], None)], schema)
    assert [tuple(r) for r in nearest_of_every_nth(two).collect()] == [(0, 1, 1, 256 * 512)]
