"""Repeated strings against a plain count of all strings."""

from __future__ import annotations

import random
from collections import Counter

from contrail.llm.repeated_passages import LENGTH, digest_of_kept, without_repeated_passages


def expected(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[p : p + LENGTH] for _, t in texts for p in range(len(t) - LENGTH + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - LENGTH + 1):
            if seen[t[p : p + LENGTH]] > 1:
                gone[p : p + LENGTH] = b"\1" * LENGTH
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def test_matches_a_plain_count(spark):
    rng = random.Random(11)
    own = lambda n: "".join(rng.choices("abcdé fgh\n", k=n))
    passages = [own(n) for n in (330, 350, 380, 399, 400, 420, 700, 1500)]
    texts = []
    for _ in range(70):
        parts = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 60) if rng.random() < 0.5 else 0
            parts += [own(rng.choice([0, 1, 50, 500])), passage[cut:], own(rng.choice([0, 3]))]
        texts.append("".join(parts))
    texts += ["x" * 399, "x" * 400, "y" * 401, "z" * 3000, "ab" * 900, own(450) * 3, texts[3], texts[3], "", None, None]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[6])]
    got = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((*r[:4], bytes(r[4])) for r in got.collect()), key=repr) == expected(rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string, doc string, whole int"
    assert without_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    one = spark.createDataFrame([(None, None, "x", 1), (1, "word " * 100_000, None, None)], schema)
    assert {r["n_removed"] for r in without_repeated_passages(one).collect()} == {0, 500_000}


def test_ids_of_any_size_and_many_without_one(spark):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh ", k=500))
    texts = ["".join(rng.choices("abcdefgh ", k=rng.choice([10, 450, 900]))) + passage * (rng.random() < 0.1) for _ in range(2000)]
    ids = [*(n << 48 for n in range(1, 999)), -(1 << 63), (1 << 63) - 1]
    rows = list(zip(ids + [None] * 1000, texts))
    got = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((*r[:4], bytes(r[4])) for r in got.collect()), key=repr) == expected(rows)


def test_what_is_left_reads_as_text(spark):
    texts = ["é" + "x" * 399 + "end", "é" + "x" * 399 + "other", "start" + "é" + "x" * 398]
    got = digest_of_kept(without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    # The common 400 bytes end within the run of x, or begin with the second byte of a character.
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == [
        bytes(kept).decode(errors="replace") for *_, kept in expected(list(enumerate(texts)))
    ]
