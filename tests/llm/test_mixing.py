"""The mix meets its targets, and the targets follow the weights and limits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Row

from contrail.llm.mixing import mix, mixed_documents
from contrail.operators.lineage import cut_lineage


def expected_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return {**full, **share}
        full.update({s: most * sizes[s] for s in above})


@pytest.fixture(scope="module")
def items(spark):
    rng = random.Random(3)
    shares = {"a": 4000, "b": 60, "c": 900, None: 300, "Z": 5, "é": 40}
    rows = [(i, s, rng.randint(0, 400)) for i, s in enumerate(s for s, n in shares.items() for _ in range(n))]
    return rows, cut_lineage(spark.createDataFrame(rows, "doc_id long, source string, size long"))


def test_taken_words_come_near_the_targets(items):
    rows, df = items
    got = mix(df).collect()
    assert sorted(r["item"]["doc_id"] for r in got) == [i for i, _, _ in rows]
    sizes: dict = {}
    for _, s, n in rows:
        sizes[s] = sizes.get(s, 0) + n
    targets, taken = expected_targets(sizes), dict.fromkeys(sizes, 0)
    for r in got:
        s = r["item"]["source"]
        assert r["target"] == pytest.approx(targets[s]) and r["source_size"] == sizes[s]
        assert 0 <= r["copies"] <= 3
        taken[s] += r["copies"] * r["item"]["size"]
    for s, n in taken.items():
        assert abs(n - targets[s]) <= max(0.03 * targets[s], 800), s


def test_reruns_agree_and_do_not_depend_on_partitions(items):
    _, df = items
    first = sorted((r["item"]["doc_id"], r["copies"]) for r in mix(df).collect())
    again = sorted((r["item"]["doc_id"], r["copies"]) for r in mix(cut_lineage(df.repartition(7))).collect())
    assert first == again


def test_odd_documents(spark):
    schema = "doc_id long, text string, source string, size string, target int"
    rows = [(1, None, None, "x", 1), (None, "", "s", None, None), (2, "a b", "s", "x", 2), (2, "a b", "s", "x", 2)]
    got = mixed_documents(spark.createDataFrame(rows, schema))
    assert got.columns == ["doc_id", "text", "source", "size", "target"]
    assert {Row(*r) for r in got.collect()} <= {Row(*r) for r in rows}
    assert mixed_documents(spark.createDataFrame([], schema)).count() == 0
