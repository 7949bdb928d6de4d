"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from contrail.llm.spelling import pivots, spelling_variants, word_occurrences


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(texts, min_length, min_count, times):
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def corpus():
    """Made-up words of few letters, misspelt again and again so that variants form chains."""
    rng = random.Random(2)
    frequency = {"".join(rng.choices("abné", k=rng.randint(4, 9))): rng.choice([1, 5, 30, 700]) for _ in range(150)}
    for _ in range(600):
        word, n = rng.choice(list(frequency.items()))
        at = rng.randrange(len(word))
        frequency.setdefault(word[:at] + rng.choice(["", "a", "n", "é"]) + word[at + rng.randint(0, 1) :], max(1, n // rng.randint(2, 9)))
    words = [rng.choice([w, w.upper().replace("É", "é")]) for w, n in frequency.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "1", ". "]).join(words[i : i + 50]) for i in range(0, len(words), 50)]
    return texts + [None, "", "123", "Ÿ ÿ Ā", "aaaaaaa " * 30_000]


def test_matches_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for limits in ((6, 5, 5), (4, 1, 2)):
        got = {tuple(r) for r in spelling_variants(word_occurrences(docs), *limits).collect()}
        assert got == expected(texts, *limits)
    assert any(form != root for _, form, root, *_ in got if form)


def test_pivots_are_the_best_disjoint_pair():
    rng = random.Random(1)
    for _ in range(500):
        prefix = [(at, rng.randint(0, 9)) for at in rng.sample(range(8), rng.randint(3, 6))]
        pairs = [(x + y, a, b) for a, x in prefix for b, y in prefix if b > a + 1]
        a, b = pivots(prefix)
        assert dict(prefix)[a] + dict(prefix)[b] == min(pairs)[0] and b > a + 1


def test_odd_tables(spark):
    schema = "doc_id long, text string, word string, n int, near string"
    docs = spark.createDataFrame([(1, "Hello hello", "x", 1, "y"), (1, "hellos", None, None, None), (None, None, None, 1, None)], schema)
    got = spelling_variants(word_occurrences(docs), 4, 1, 2)
    assert {tuple(r) for r in got.collect()} == {("hello", None, "hello", 2, 1, None), ("hellos", "hello", "hello", 1, 1, 2)}
    assert spelling_variants(word_occurrences(docs.limit(0))).count() == 0
