"""Test passages in training documents, against a search of every window in every text."""

from __future__ import annotations

import random
import re

import pytest

from contrail.llm.contamination import contamination, phrase_matches, positional_index, proximity_matches, stored, terms_of

SCHEMAS = "doc_id long, text string", "item_id long, text string"


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(own, window):
    return [i for i in range(len(own) - len(window) + 1) if own[i : i + len(window)] == window]


def expected(docs, items, size):
    rows = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, test in items:
            test = words(test)
            for start in range(max(1, len(test) - size + 1)) if test else ():
                for place in places(own, test[start : start + size]):
                    hit.update(range(place, place + len(test[start : start + size])))
                    found |= {str(item_id)} - {"None"}
        rows.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    vocabulary = [f"é{i}" for i in range(40)] + ["the"] * 30
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))) for i in range(30)]
    items += [(3, items[4][1]), (None, "one without id, of ten words and a few more"), (40, None), (41, "the the the the"), (42, "É. x")]
    docs = []
    for doc_id in range(200):
        parts = []
        for _ in range(rng.randint(0, 6)):
            test = words(rng.choice(items)[1])
            start = rng.randint(0, len(test))
            parts += rng.choices(vocabulary, k=rng.randint(0, 30)) + test[start : start + rng.randint(0, 30)]
        docs.append((doc_id, rng.choice([" ", ", ", "\n"]).join(parts).replace("t", "T")))
    long = " ".join(vocabulary * 3000)
    docs += [(900, None), (901, " ."), (902, long + " " + items[0][1]), (7, docs[7][1]), (None, items[0][1]), (None, items[1][1])]
    return docs, items


def test_matches_a_search_of_every_window(spark, corpus):
    docs, items = corpus
    tables = [spark.createDataFrame(rows, schema).repartition(3) for rows, schema in zip(corpus, SCHEMAS)]
    for size in (10, 3):
        got = [tuple(r) for r in contamination(*tables, size).collect()]
        assert sorted(got, key=str) == expected(docs, items, size)


def test_terms_near_each_other(spark, corpus):
    docs, _ = corpus
    phrases = [["é1", "é2"], ["é3", "the", "é4"], ["é5", "missing"]]
    index = stored(positional_index(spark.createDataFrame(docs, SCHEMAS[0])), "index")
    items = stored(terms_of(spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(phrases)], SCHEMAS[1])), "items")
    asked = items.select(items.terms.alias("phrase"))
    names = {tuple(r["terms"]): phrases[int(r["item_id"])] for r in items.collect()}

    def matched(found):
        return sorted(len(names[tuple(r["phrase"])]) for r in found.collect())

    texts = [words(t) for _, t in docs]
    exact = [len(p) for p in phrases for own in texts for _ in places(own, p)]
    assert matched(phrase_matches(index, asked)) == sorted(exact)
    count = {w: sum(own.count(w) for own in texts) for p in phrases for w in p}
    near = []
    for phrase in phrases:
        rarest = min(phrase, key=lambda w: (count[w], phrase.index(w)))
        for own in texts:
            near += [len(phrase) for i in places(own, [rarest]) if set(phrase) <= set(own[max(0, i - 4) : i + 5])]
    assert matched(proximity_matches(index, asked, within=4)) == sorted(near)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 2, "y")], "doc_id long, text string, term string, places int, segment string")
    none = spark.createDataFrame([], SCHEMAS[1])
    assert [tuple(r) for r in contamination(docs, none).collect()] == [(1, 2, 0, [])]
    assert contamination(spark.createDataFrame([], SCHEMAS[0]), none).count() == 0
    both = spark.createDataFrame([(1, "B, A", 1, "x")], "item_id long, text string, phrase int, term string")
    assert [tuple(r) for r in contamination(docs.withColumn("text", docs.text), both).collect()] == [(1, 2, 0, [])]
