"""Queries without a SQL statement, checked against brute force or exact counterparts."""

from __future__ import annotations

import math
from collections import deque

import numpy as np
from pyspark.sql import functions as F
from contrail.operators.graph import pagerank, shortest_hops
from contrail.plans import network
from contrail.sources.tables import FLIGHTS_SCHEMA, AirlineTables

YEAR = 2019


def flights_at(spark, data_root, folder="sf0.001"):
    return AirlineTables(spark, f"{data_root}/{folder}").flights


def test_pagerank_matches_power_iteration(spark):
    edges = [("A", "B", 3.0), ("B", "C", 1.0), ("C", "A", 2.0), ("A", "C", 1.0), ("D", "A", 1.0)]
    names = ["A", "B", "C", "D", "E"]  # E has no out-edges (dangling) and no in-edges
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    got = {r.node: r.rank for r in pagerank(nodes, spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}

    n, d = len(names), 0.85
    idx = {k: i for i, k in enumerate(names)}
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = r[out == 0].sum()
        spread = np.divide(m, out, out=np.zeros_like(m), where=out > 0) @ r
        r = (1 - d) / n + d * (spread + dangling / n)
    for k in names:
        assert abs(got[k] - r[idx[k]]) < 1e-9, k
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_shortest_hops_matches_breadth_first_search(spark):
    edges = [("A", "B"), ("B", "C"), ("C", "D"), ("A", "C"), ("D", "A"), ("E", "F"), ("B", "B"), ("C", "D")]
    got = {r.node: r.hops for r in shortest_hops(spark.createDataFrame(edges, "src string, dst string"), "A").collect()}
    adjacency: dict[str, list[str]] = {}
    for s, t in edges:
        adjacency.setdefault(s, []).append(t)
    seen, queue = {"A": 0}, deque(["A"])
    while queue:
        u = queue.popleft()
        for v in adjacency.get(u, []):
            if v not in seen:
                seen[v] = seen[u] + 1
                queue.append(v)
    assert got == seen


def test_tail_sharing_groups_match_union_find(spark):
    rows = [  # made-up flights: carrier, tail
        ("AA", "N1"), ("BB", "N1"), ("BB", "N2"), ("CC", "N2"), ("DD", "N3"), ("EE", ""), ("EE", None),
        ("FF", "N4"), ("FF", "N4"), (None, "N5"), ("GG", "N5"),
    ]
    full = [(i, c, "1", "2019-01-01", "AAA", "BBB", t, None, None, None, None, None) for i, (c, t) in enumerate(rows)]
    got = {r.carrier_code: (r.group_id, r.group_size) for r in network.tail_sharing_groups(spark.createDataFrame(full, FLIGHTS_SCHEMA)).collect()}

    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_tail: dict[str, str] = {}
    for c, t in rows:
        c = c or ""
        find(c)
        if t:
            if t in by_tail:
                a, b = find(by_tail[t]), find(c)
                parent[max(a, b)] = min(a, b)
            else:
                by_tail[t] = c
    groups: dict[str, list[str]] = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    assert got == expected


def test_delay_forecast_matches_numpy_decomposition(spark, data_root):
    from contrail.plans import delays

    flights = flights_at(spark, data_root, "odd")
    monthly = delays.monthly_mean_delay(flights).toPandas()
    got = delays.delay_forecast_by_carrier(flights, horizon=6).toPandas()
    end = int(monthly["t"].max())
    assert len(got) == 6 * monthly["carrier_code"].nunique()
    for code, hist in monthly.groupby("carrier_code"):
        t, y = hist["t"].to_numpy(), hist["mean"].to_numpy()
        slope, intercept = np.polyfit(t, y, 1) if len(t) > 1 else (0.0, y.mean())
        resid = y - (intercept + slope * t)
        offset = {m: resid[hist["month"].to_numpy() == m].mean() for m in set(hist["month"])}
        rows = got[got["carrier_code"] == code].sort_values(["year", "month"])
        for k, r in enumerate(rows.itertuples(), start=1):
            future = end + k
            assert (r.year, r.month) == (future // 12, future % 12 + 1)
            expected = intercept + slope * future + offset.get(r.month, 0.0)
            assert abs(r.forecast_delay_minutes - expected) < 1e-6 * max(1.0, abs(expected)), (code, r)
        assert r.history_months == len(t)
