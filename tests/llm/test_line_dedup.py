"""Shared lines go from all documents but one; documents can leave the index again."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from contrail.llm import cuckoo
from contrail.llm.line_dedup import LineIndex, deduplicated_lines, drop_repeated_lines, without_repeated_lines


def expected(rows, least=5):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return line.translate({c: c + 32 for c in range(65, 91)}) if len(line) >= 40 else None

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) is None or len(holders[key(x)]) < least or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def corpus(n=300):
    rng = random.Random(2)
    shared = [f"A shared Line number {i} ÄÉ that is rather long, é" + "x" * (i % 3) for i in range(40)]
    rows = []
    for i in range(n):
        lines = [rng.choice(["", " ", "\t", "\r"]) + rng.choice([str.upper, str.lower, str])(rng.choice(shared)) + " "
                 for _ in range(rng.randint(0, 6))]
        rows.append((i, "\n".join([*lines, "short", f"own line {i} " * 5, *lines[:1]])))
    return [*rows, (n, None), (n + 1, ""), (n + 2, "\n\n"), (n + 3, "long " * 200_000)]


def result(df):
    return {r["document"]["doc_id"]: (r["kept"], r["n_lines"], r["n_dropped"]) for r in df.collect()}


def test_matches_a_plain_count(spark):
    rows = corpus()
    assert result(deduplicated_lines(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_deleting_documents_brings_their_lines_back(spark):
    rows = corpus(60)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first, second = docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 != 0")
    index = LineIndex.empty(spark, shards=4).insert(first).insert(second)
    assert result(drop_repeated_lines(docs, index)) == expected(rows)
    index = index.delete(second)
    left = [r for r in rows if r[0] % 3 == 0]
    assert result(drop_repeated_lines(first, index)) == expected(left)


def test_odd_rows(spark):
    line = "the same line in every one of these documents"
    schema = "doc_id long, text string, keys string, kept int, high double"
    rows = [(i, line, None, i, 1.0) for i in range(6)] + [(None, line, "k", None, None), (5, line, None, 5, 1.0), (7, None, "", 0, 0.0)]
    got = without_repeated_lines(spark.createDataFrame(rows, schema))
    assert got.columns == ["doc_id", "text", "keys", "kept", "high"]
    assert sorted(got.collect(), key=repr) == sorted([(i, line if i in (5, None) else t and "", *r) for i, t, *r in rows], key=repr)
    assert without_repeated_lines(spark.createDataFrame([], schema)).count() == 0


def test_filters_grow_and_forget():
    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 2**63, (2, 3000), dtype=np.uint64)
    tables = cuckoo.insert(cuckoo.insert([], high[:500], low[:500]), high[500:], low[500:])
    assert len(tables) > 1 and cuckoo.contains(tables, high, low).all()
    tables = cuckoo.remove(tables, high[:2000], low[:2000])
    assert cuckoo.contains(tables, high[2000:], low[2000:]).all()
    assert cuckoo.contains(tables, high[:2000], low[:2000]).mean() < 0.01
