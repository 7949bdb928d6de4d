"""Importance resampling against the same definition worked out n-gram by n-gram."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np

from contrail.llm.importance import importance_sample, ngram_crcs, shifted

ODD = [None, "", " .,- ", "one", "Ünïcode WORDS x 42nd", "a" * 300 + " b", "x y " * 40_000]


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def grams(text, longest):
    own = words(text)
    return [" ".join(own[i : i + n]) for n in range(1, longest + 1) for i in range(len(own) - n + 1)]


def expected(rows, target, percent, longest, buckets, min_words):
    def bucket(gram):
        return crc32(gram.encode()) % buckets

    corpus = Counter(bucket(g) for _, t in rows for g in grams(t, longest))
    wanted = Counter(bucket(g) for t in target for g in grams(t, longest))
    sizes = corpus.total() + buckets, wanted.total() + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((n + 1) * sizes[1]))) for b, n in corpus.items()}
    scored = []
    for doc_id, text in rows:
        own = grams(text, longest)
        weight = sum(gain[bucket(g)] for g in own) // len(own) if own else 0
        uniform = (int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(uniform)))])
    drawable = sorted((-r[3], r[0]) for r, (_, t) in zip(scored, rows) if len(words(t)) >= min_words)
    rank = {doc_id: i for i, (_, doc_id) in enumerate(drawable[: len(drawable) * percent // 100], 1)}
    return {tuple(r) + (rank.get(r[0]),) for r in scored}


def test_crcs_of_ngrams_equal_those_of_the_joined_words():
    for text in ODD + ["The cat, the CAT; and thé cat"]:
        for longest in (1, 2, 5):
            count, crcs = ngram_crcs(text and text.encode(), longest)
            assert count == len(words(text))
            assert crcs.tolist() == [crc32(g.encode()) for g in grams(text, longest)]


def test_shifting_appends_bytes():
    tail = b"z" * 100_001
    got = shifted(np.array([crc32(b"abc")], np.uint32), np.array([len(tail)]))
    assert got[0] ^ crc32(tail) == crc32(b"abc" + tail)


def test_matches_plain_count(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    target = [" ".join(rng.choices(vocabulary[:60], k=30)) for _ in range(20)]
    texts = [" ".join(rng.choices(vocabulary[: rng.choice([60, 300])], k=rng.randint(1, 80))) for _ in range(400)]
    rows = list(enumerate(ODD + texts + texts[:50]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for longest, percent in ((1, 10), (3, 50)):
        got = importance_sample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest, 1000)
        assert {tuple(r) for r in got.collect()} == expected(rows, target, percent, longest, 1000, 20)


def test_odd_tables(spark):
    schema = "doc_id long, text string, score string, rank int, bucket string"
    text = "a b " * 20
    rows = [(None, text, None, None, None), (1, text, "x", 1, "y"), (1, text, "x", 1, "y"), (2, None, None, 2, None)]
    docs, none = spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)
    got = importance_sample(docs, none, percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert [(r["n_features"], r["weight"]) for r in got if r["doc_id"] == 2] == [(0, 0)]
    assert importance_sample(none, docs).count() == 0
