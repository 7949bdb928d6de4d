"""Groups of near duplicates against comparing all pairs."""

from __future__ import annotations

import random
import re

from contrail.llm.components import link_components
from contrail.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(edges, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def expected(rows, size):
    sets = [(i, shingles(t, size)) for i, t in rows]
    edges = [(i, j) for n, (i, a) in enumerate(sets) for j, b in sets[:n] if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    return {i: (len(s), c) for (i, s), c in zip(sets, groups(edges, [i for i, _ in rows]).values())}


def corpus():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéfgh", k=5)) for _ in range(2000)]
    rows = []
    for _ in range(25):  # families whose members differ more from each other than from the first text
        base = rng.choices(words, k=rng.choice([3, 8, 12, 30, 120]))
        for _ in range(rng.randint(1, 9)):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(own) // 20))):
                own[rng.randrange(len(own))] = rng.choice(words)
            rows.append(rng.choice([" ", "\n", " \t"]).join(own).upper() if rng.random() < 0.2 else " ".join(own))
    rows += ["", None, " \n", "one", "ONE", "é", "É", "long text " * 50_000]
    rng.shuffle(rows)
    return list(enumerate(rows, 10))


def test_matches_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (2, 5):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs, size).collect()}
        assert got == expected(rows, size)


def test_large_family_around_the_limit(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for doc_id in range(150):  # some are linked to the rest only through a few others, some to none
        own = list(base)
        for place in rng.sample(range(100), rng.randint(2, 9)):
            own[place] = f"v{rng.randrange(40)}"
        rows.append((doc_id, " ".join(own[: rng.randint(88, 100)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs, 2).collect()}
    assert got == expected(rows, 2)
    assert 1 < len({component for _, component in got.values()}) < 150


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(1, 60)]
    got = {r["node"]: r["component"] for r in link_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == groups(edges, {n for e in edges for n in e})


def test_odd_rows(spark):
    schema = "doc_id long, text string, node string, band int"
    rows = [(1, "a b c", "x", 1), (1, "a b c", "x", 1), (None, "a b c", None, None), (2, "a b c", "y", 2), (3, None, None, 3)]
    docs = spark.createDataFrame(rows, schema)
    got = without_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted((r["doc_id"] or 0 for r in got.collect())) == [0, 1, 1, 3]
    assert without_near_duplicates(spark.createDataFrame([], schema)).count() == 0
