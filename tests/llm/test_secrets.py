"""Secret spans against a plain scan. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest

from contrail.llm.secrets import secrets_of_documents, with_secrets

PLAIN = {
    "assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def plain_spans(text):
    spans = []
    for n, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or "", re.I | re.A if kind == "assign" else 0):
            if len(m.group(2 if kind == "assign" else 0)) >= LEAST[kind]:
                spans.append((m.start(), n, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(spans)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    hexes = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    parts = ["token: ", 'API_KEY="', "passwd=", "secret: token: abcdefg", "tokenſ=", "AKIA", "über", "🙂", "\n", "'", " ",
             "Donaudampfschifffahrtsgesellschaft", "some/path/to-a-file/that/is-long", "AKIAAKIA" + "Z9" * 9, "abcdef"]
    out = []
    for _ in range(400):
        more = [hexes(rng.choice([8, 23, 24, 40])), "AKIA" + "".join(rng.choices(string.ascii_uppercase + string.digits, k=16))]
        out.append("".join(rng.choices(parts + more, k=rng.randint(0, 12))))
    return [*out, None, "", "token=abcdef", "word " * 100_000 + "token=abcdef"]


def test_fixed_kinds_match_a_plain_scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secrets_of_documents(docs).collect():
        expected = plain_spans(texts[r["doc_id"]])
        assert [s for s in r["spans"].split(",") if s and not s.startswith("random")] == expected
        assert r["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(sum(s.startswith(k) for s in expected) for k in PLAIN)


def test_random_strings_are_found_and_words_are_not(spark):
    rng = random.Random(9)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=36)) for _ in range(50)]
    words = ["internationalization-of-services", "Rechtsschutzversicherungsgesellschaften", "g1h1i1j1k1l1g1h1i1j1k1l1g1h1i1",
             "ABABABABABababababab1212121212", "docs/guide/chapter/section/index"]
    rows = [(i, f"see {k} there") for i, k in enumerate(keys)] + [(100 + i, w) for i, w in enumerate(words * 20)]
    got = {r[0]: r[1] for r in secrets_of_documents(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "spans").collect()}
    assert sum(got[i] == "random:4:40" for i in range(50)) >= 47
    assert not any(got[i] for i in got if i >= 100)


def test_keys_of_every_encoding_are_found_among_prose(spark):
    rng = random.Random(10)
    prose = (
        "The night train to the harbour was late again, and the passengers were waiting on the platform with their "
        "luggage. Nobody knew whether another one would come before the morning, so some of them went back to the town."
    )
    names = ["internationalization", "GetCustomerAccountByIdentifier", "MAXIMUM_CONNECTION_TIMEOUT", "the/harbour/trains/2024/05/17/late.html"]
    encodings = [string.ascii_lowercase, string.ascii_uppercase, string.ascii_uppercase + "234567",
                 string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "+/"]
    keys = ["".join(rng.choices(e, k=32)) for e in encodings for _ in range(20)]
    rows = [(i, f"see {k} there") for i, k in enumerate(keys)] + [(1000 + i, f"{prose} {names[i % 4]}") for i in range(2000)]
    got = {r["doc_id"]: r["spans"] for r in secrets_of_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for first in range(0, len(keys), 20):
        assert sum(got[i] == "random:4:36" for i in range(first, first + 20)) >= 18
    assert not any(got[i] for i in got if i >= 1000)


def test_keys_are_found_whatever_stands_before_them(spark):
    rng = random.Random(12)
    keys = ["".join(rng.choices(string.ascii_lowercase, k=40)) for _ in range(40)]
    prose = "the morning train was late again and nobody on the platform knew when another one would come "
    rows = [(i, "12 34 " * 500 + f"{prose}{k} there") for i, k in enumerate(keys)]
    rows += [(100 + i, "12 34 " * 500 + prose + "Donaudampfschifffahrtsgesellschaft") for i in range(500)]
    got = {r["doc_id"]: r["spans"] for r in secrets_of_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    start = 3000 + len(prose)
    assert sum(got[i] == f"random:{start}:{start + 40}" for i in range(40)) >= 36
    assert not any(got[i] for i in got if i >= 100)


def test_odd_rows(spark):
    schema = "doc_id long, text string, base string, random int, document int"
    got = with_secrets(spark.createDataFrame([(None, None, None, None, None), (1, "", "b", 1, 2), (1, "", "b", 1, 2)], schema))
    assert sorted(((*r["document"], r["secrets"]) for r in got.collect()), key=repr) == [
        (1, "", "b", 1, 2, []), (1, "", "b", 1, 2, []), (None, None, None, None, None, [])]
    assert with_secrets(spark.createDataFrame([], schema)).count() == 0
