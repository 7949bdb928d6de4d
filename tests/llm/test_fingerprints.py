"""Prefix hashes against plain comparisons, and edited copies against plain slicing."""

from __future__ import annotations

import hashlib
import os.path
import random

from contrail.llm.fingerprints import PrefixHashes, fingerprints_of_documents, likeness


def test_spans_and_common_lengths():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ("".join(rng.choices("aé🙂 ", k=rng.randint(0, 30))) for _ in range(2))
        one, other = PrefixHashes(a), PrefixHashes(b)
        i, j = rng.randint(0, len(a)), rng.randint(0, len(b))
        assert one.common_length(i, other, j) == len(os.path.commonprefix([a[i:], b[j:]]))
        n = rng.randint(0, min(len(a) - i, len(b) - j))
        assert (one.spans(i, i + n) == other.spans(j, j + n)) == (a[i : i + n] == b[j : j + n])


def test_likeness_follows_what_texts_share():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    text, other = " ".join(words[:1000]), " ".join(words[1000:2000])
    mark = lambda t: PrefixHashes(t).fingerprint()
    assert likeness(mark(text), mark(text)) == 1
    assert likeness(mark(text), mark(other)) < 0.05
    assert 0.3 < likeness(mark(text), mark(" ".join(words[:500] + words[2000:2500]))) < 0.7
    assert mark("") != mark(" ") != mark("  ")


def test_likeness_of_texts_without_spaces():
    rng = random.Random(5)
    text, other = ("".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(5000)) for _ in range(2))
    mark = lambda t: PrefixHashes(t).fingerprint()
    assert 0.3 < likeness(mark(text), mark(text[:2500] + other[2500:])) < 0.7
    assert likeness(mark(text), mark(text[:24] + other[24:])) < 0.1
    assert likeness(mark(text), mark("x" + text[1:])) > 0.9


def test_edited_copies_without_spaces(spark):
    rng = random.Random(7)
    rows = [(i, "".join(rng.choices("abcdefgh", k=5000))) for i in range(6)]
    got = fingerprints_of_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(0.3 < r["near_edited"] < 0.7 and r["near_next"] < 0.1 for r in got)


def test_edited_copies(spark):
    rng = random.Random(3)
    texts = {i * 3: "".join(rng.choices("ab é🙂\n", k=rng.choice([0, 1, 2, 9, 300]))) for i in range(150)}
    texts[4] = texts[33] = "long words " * 50_000
    rows = [(i, t if i % 4 else t or None) for i, t in texts.items()]
    got = {r["doc_id"]: r for r in fingerprints_of_documents(spark.createDataFrame(rows, "doc_id long, text string"), 9).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(got, reverse=True) == order
    for i, n in zip(order, order[1:] + order[:1]):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[: len(text) - half] + texts[n][:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["fingerprint"] == PrefixHashes(text).fingerprint()
        assert got[i]["edited_fingerprint"] == PrefixHashes(edited).fingerprint()
        assert got[i]["common_chars"] == len(os.path.commonprefix([text, edited]))


def test_odd_rows(spark):
    one = spark.createDataFrame([(None, "abcd", "x")], "doc_id long, text string, bucket string")
    assert [r["n_chars"] for r in fingerprints_of_documents(one).collect()] == [4]
    assert fingerprints_of_documents(one.union(one)).count() == 2
    assert fingerprints_of_documents(one.limit(0)).count() == 0
