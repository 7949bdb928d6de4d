"""Secrets in texts: fixed patterns, and strings that pass for random ones.

Tokens of 20 and more characters go through a battery of tests. Their characters suggest an encoding,
such as base32 or small letters only. In ordinary words, names and paths the kind of character
(letter, digit, capital) seldom changes, and letters follow each other as in the rest of the texts.
Both tell how much likelier a token is as a random string of its encoding than as an ordinary one.
It must also use the characters of its encoding evenly (chi-squared), without a pattern from one to
the next (serial correlation). A false-discovery limit on the combined value, set for each class of
lengths from the tokens of all documents, picks the random ones.

All of it runs as built-in expressions, and no text is shuffled.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WORD = "(?<![A-Za-z0-9])([A-Za-z][a-z]+|[A-Z]+)(?![A-Za-z0-9])"
LETTERS = string.ascii_lowercase
SYMBOLS = string.digits + string.ascii_letters
USUAL = 0.1
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _located(found: Column, text: Column, pattern: str, kind: str) -> Column:
    """Where the matches ``found`` lie in ``text``, from the lengths of what is between them."""
    between = F.split(text, pattern, -1)

    def step(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.get(state["between"], i))
        value = F.get(found, i)
        end = start + F.length(value)
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), value.alias("value")
        )
        return F.struct(end.alias("at"), state["between"].alias("between"), F.concat(state["spans"], F.array(span)).alias("spans"))

    empty = F.array().cast(SPANS)
    begin = F.struct(F.lit(0).alias("at"), between.alias("between"), empty.alias("spans"))
    numbers = F.sequence(F.lit(0), F.size(found) - 1)
    return F.when(F.size(found) > 0, F.aggregate(numbers, begin, step, lambda s: s["spans"])).otherwise(empty)


def _length_class(token: Column) -> Column:
    return F.floor(F.log2(F.length(token)) * 2).cast("int")


def _encodings() -> list[tuple[str, int, float, float]]:
    """The encodings a token may have, the narrowest first, without signs.

    Each has a pattern, how many characters it uses, and how much its random strings speak against
    ordinary ones, in decades: for a place where the kind of character changes and for one where
    it stays. ``USUAL`` is the share of places where it changes in ordinary tokens. A capital
    before a small letter is no change, as names have it. One kind alone says nothing.
    """
    found = []
    for pattern, small, capital, digits in (
        ("[0-9]*", 0, 0, 10), ("[0-9a-f]*", 6, 0, 10), ("[0-9A-F]*", 0, 6, 10), ("[a-z]*", 26, 0, 0), ("[A-Z]*", 0, 26, 0),
        ("[a-z2-7]*", 26, 0, 6), ("[A-Z2-7]*", 0, 26, 6), ("[0-9a-z]*", 26, 0, 10), ("[0-9A-Z]*", 0, 26, 10),
        ("[0-9A-Za-z]*", 26, 26, 10),
    ):
        n = small + capital + digits
        change = 1 - (small**2 + capital**2 + digits**2 + capital * small) / n**2
        weights = (math.log10(change / USUAL), math.log10((1 - change) / (1 - USUAL))) if change else (0.0, 0.0)
        found.append((f"^{pattern}$", n, *weights))
    return found


ENCODINGS = _encodings()


def _by_encoding(bare: Column, values: list[float]) -> Column:
    """The one of ``values`` that belongs to the encoding of ``bare``, a token without signs."""
    chosen = F.lit(values[-1])
    for (pattern, *_), value in reversed(list(zip(ENCODINGS[:-1], values))):
        chosen = F.when(bare.rlike(pattern), F.lit(value)).otherwise(chosen)
    return chosen


def letter_pairs(texts: DataFrame, strange: float = 0.1) -> list[float]:
    """How much each pair of letters speaks for a random string, in decades; ``aa`` first, ``zz`` last.

    That is the chance of the second letter after the first in a random string against that in
    the words of all ``texts``; strings with digits or capitals inside are no words. Words are
    counted first, so each is taken apart once. ``strange`` is the share of letters in ordinary
    tokens that follow no habit, as in names and abbreviations.
    """
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    pair = F.explode(F.regexp_extract_all(F.lower("word"), F.lit("(?=([a-z][a-z]))"), F.lit(1))).alias("pair")
    pairs = words.groupBy("word").count().select(pair, "count").groupBy("pair").agg(F.sum("count"))
    counts = dict(pairs.collect())
    scores = []
    for a in LETTERS:
        after = [counts.get(a + b, 0) + 0.5 for b in LETTERS]
        scores += [-math.log10(strange + (1 - strange) * len(LETTERS) * n / sum(after)) for n in after]
    return scores


def _surprise(token: Column, pairs: list[float]) -> Column:
    """How much likelier a token is as a random string than as an ordinary one, in tenths of decades.

    Random strings are those of the encoding that the token's characters suggest. The changes of
    character kind and the pairs of letters count. Tokens that fail ``_looks_random`` have 0.
    """
    bare = F.regexp_replace(token, "[^A-Za-z0-9]", "")
    changes = F.length(F.regexp_replace(bare, "[A-Z]+[a-z]*|[a-z]+|[0-9]+", ".")) - 1
    stays = F.length(bare) - 1 - changes
    kinds = changes * _by_encoding(bare, [e[2] for e in ENCODINGS]) + stays * _by_encoding(bare, [e[3] for e in ENCODINGS])
    table = F.split(F.lit(",".join(f"{p:.3f}" for p in pairs)), ",").cast("array<double>")
    places = F.transform(F.split(F.lower(token), ""), lambda c: F.when(c != "", F.instr(F.lit(LETTERS), c)).otherwise(0))
    letters = F.aggregate(
        places,
        F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")),
        lambda s, x: F.struct(
            x.alias("last"),
            (s["sum"] + F.when((s["last"] > 0) & (x > 0), F.get(table, s["last"] * 26 + x - 27)).otherwise(0.0)).alias("sum"),
        ),
        lambda s: s["sum"],
    )
    # The encoding was chosen to fit, which may raise the chance by their number.
    surprise = F.floor(10 * (kinds + letters - math.log10(len(ENCODINGS)))).cast("int")
    return F.when(F.length(bare) < 2, 0).when(surprise <= 0, 0).when(_looks_random(bare), surprise).otherwise(0)


def _looks_random(bare: Column) -> Column:
    """Whether the characters are used evenly for their encoding and follow each other without a pattern.

    The limits are those that about one random string in a thousand passes by chance.
    """
    n = F.length(bare).cast("double")
    letters = _by_encoding(bare, [float(e[1]) for e in ENCODINGS])
    squares = F.aggregate(
        F.array(*map(F.lit, SYMBOLS)),
        F.lit(0.0),
        lambda total, s: total + F.pow(n - F.length(F.replace(bare, s, F.lit(""))), F.lit(2.0)),
    )
    uneven = (letters * squares / n - n - (letters - 1)) / F.sqrt(2 * (letters - 1))
    places = F.transform(F.filter(F.split(bare, ""), lambda c: c != ""), lambda c: F.instr(F.lit(SYMBOLS), c) / 62.0)
    zero = F.lit(0.0)
    sums = F.aggregate(
        places,
        F.struct(zero.alias("x"), zero.alias("xx"), zero.alias("xy"), F.element_at(places, -1).alias("last")),
        lambda s, x: F.struct(
            (s["x"] + x).alias("x"), (s["xx"] + x * x).alias("xx"), (s["xy"] + s["last"] * x).alias("xy"), x.alias("last")
        ),
        lambda s: (s["xy"] - s["x"] * s["x"] / n) / F.greatest(s["xx"] - s["x"] * s["x"] / n, F.lit(1e-9)) * F.sqrt(n),
    )
    return (uneven < 5.0) & (F.abs(sums) < 3.5)


def surprise_limits(texts: DataFrame, pairs: list[float], false_share: float = 0.001) -> dict[int, int]:
    """From which surprise on tokens of each length class are picked, over all ``texts``.

    The limit is the lowest one at which the tokens expected by chance are at most ``false_share``
    of those picked. The driver gets one row per length class and step of surprise.
    """
    tokens = texts.select(F.explode(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).alias("token"))
    steps = tokens.groupBy(_length_class(F.col("token")).alias("size"), F.least(_surprise(F.col("token"), pairs), F.lit(400)).alias("step"))
    limits: dict[int, int] = {}
    counts: dict[int, dict[int, int]] = {}
    for size, step, count in steps.count().collect():
        counts.setdefault(size, {})[step] = count
    for size, by_step in counts.items():
        total, picked = sum(by_step.values()), 0
        for step in sorted(by_step, reverse=True):
            picked += by_step[step]
            if step and total * 10 ** (-step / 10) <= false_share * picked:
                limits[size] = step
    return limits


def with_secrets(docs: DataFrame, false_share: float = 0.001) -> DataFrame:
    """The secrets of every document's ``text``; null and empty texts have none.

    Returns ``document`` (the input row) and ``secrets``, an array of ``start``, ``kind`` (a place
    in ``KINDS``), ``end`` (exclusive) and ``value`` by start and kind; places are code points.
    ``assign`` is a value of six and more characters given to a name such as ``token``, ``access``
    an access key, ``hex`` a run of hexadecimal digits. ``random`` spans don't overlap others.
    ``docs`` is read three times.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(text.alias("text"))
    pairs = letter_pairs(texts)
    limits = surprise_limits(texts, pairs, false_share)
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": TOKEN}
    found = docs.select(F.struct("*").alias("document"), text.alias("text")).select(
        "document", "text", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items())
    )
    spans = found.select(
        "document", *(_located(F.col(k), F.col("text"), p, k).alias(k) for k, p in patterns.items())
    )
    least = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else None

    def is_value(span: Column) -> Column:
        return F.length(F.regexp_extract(span["value"], ASSIGN, 1)) >= 6

    def is_random(span: Column) -> Column:
        if least is None:
            return F.lit(False)
        return _surprise(span["value"], pairs) >= F.element_at(least, _length_class(span["value"]))

    def free(span: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    base = F.concat(F.filter("assign", is_value), "access", "hex")
    return spans.select("document", base.alias("base"), F.filter("random", is_random).alias("random")).select(
        "document", F.array_sort(F.concat("base", F.filter("random", free))).alias("secrets")
    )


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def secrets_of_documents(docs: DataFrame) -> DataFrame:
    """Per document, how many secrets of each fixed kind it has, a digest of these and all spans."""
    found = with_secrets(docs.select("doc_id", "text")).select("document.doc_id", "secrets")
    fixed = F.filter("secrets", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id",
        *map(count, range(3)),
        F.sha2(span_list(fixed), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )
