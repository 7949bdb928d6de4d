"""Grouping spelling variants: words one edit apart, joined through rare bigrams.

One inserted, deleted or replaced character can spoil only one of two disjoint bigrams of a word. So
each word picks two disjoint pivots among its rarest bigrams, and the words within one edit of it
must hold one of them, nearly at the same place. Which of two words has to look for the other's pivots
depends on how far their rarest bigrams reach, so that it is enough to search those: the prefix.
Pairs that meet this way are confirmed by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.lineage import cut_lineage

RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX = 3
"""Of three bigrams at different places of a word, two are disjoint."""


def word_occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in the texts, with A-Z lower-cased.

    Letters are A-Z and those from U+00C0 to U+00FF. Null and empty texts have none.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    return runs.select("doc_id", F.translate("run", CAPITALS, CAPITALS.lower()).alias("word"))


def frequent_words(occurrences: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and ``n``, its number of occurrences."""
    long = occurrences.where(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def bigram_ranks(words: DataFrame) -> dict[str, int]:
    """The place of each bigram in an order from the rarest to the most common.

    Collected: words of the 90 letters that ``word_occurrences`` finds have at most 8,100 bigrams.
    """
    places = F.sequence(F.lit(1), F.length("word") - 1)
    bigrams = F.transform(places, lambda at: F.substring("word", at, F.lit(2)))
    counts = words.select(F.explode(bigrams).alias("bigram")).groupBy("bigram").count()
    ordered = sorted((row["count"], row["bigram"]) for row in counts.collect())
    return {bigram: rank for rank, (_, bigram) in enumerate(ordered)}


def pivots(prefix: list[tuple[int, int]]) -> tuple[int, ...]:
    """The places of the two disjoint bigrams with the smallest sum of ranks; ``prefix`` has (place, rank).

    Going through the places in order, the best pair that ends at a bigram joins it to the best one
    that ended before it began.
    """
    best_pair, best_one, waiting = None, None, None
    for at, rank in sorted(prefix):
        if waiting and waiting[1] < at - 1:
            best_one, waiting = min(filter(None, (best_one, waiting))), None
        if best_one:
            best_pair = min(filter(None, (best_pair, (best_one[0] + rank, best_one[1], at))))
        if waiting:
            best_one = min(filter(None, (best_one, waiting)))
        waiting = rank, at
    return best_pair[1:]


def bigram_index(words: DataFrame) -> DataFrame:
    """The prefix bigrams of each word: ``word``, ``n``, ``reach``, ``bigram``, ``at`` and ``pivot``.

    ``bigram`` is a rank, ``at`` its place in the word, and ``reach`` the highest rank in the prefix. Ranks
    that tie with the last one belong to the prefix. Words have at least four characters.
    """
    ranks = bigram_ranks(words)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                own = [ranks[word[at : at + 2]] for at in range(len(word) - 1)]
                reach = sorted(own)[PREFIX - 1]
                prefix = [(at, rank) for at, rank in enumerate(own) if rank <= reach]
                chosen = pivots(prefix)
                rows += [(word, n, len(word), reach, rank, at, at in chosen) for at, rank in prefix]
            columns = [pa.array(column) for column in zip(*rows)]
            if rows:
                yield pa.record_batch(columns, ["word", "n", "length", "reach", "bigram", "at", "pivot"])

    columns = "word string, n long, length long, reach long, bigram long, at long, pivot boolean"
    return words.select("word", "n").mapInArrow(entries, columns)


def one_edit_apart(words: DataFrame) -> DataFrame:
    """All ordered pairs of ``words`` at edit distance 1: ``word``, ``n``, ``near``, ``near_n``.

    The edit lies before an untouched pivot or after it. So the pivot is found at its own place, or
    one further on in a word longer by one, or one earlier in a shorter word.
    """
    index = cut_lineage(bigram_index(words))
    moves = F.expr("explode(array((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)))").alias("move")
    asking = index.where("pivot").select("word", "n", "reach", "bigram", "length", "at", moves).select(
        "word", "n", "reach", "bigram",
        (F.col("length") + F.col("move.col1")).alias("length"), (F.col("at") + F.col("move.col2")).alias("at"),
    )
    held = index.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("reach").alias("far"), "bigram", "length", "at")
    met = asking.join(held, ["bigram", "length", "at"]).where("reach <= far and word != near")
    pairs = met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")
    turned = F.array(F.struct("word", "n", "near", "near_n"), F.struct(*(F.col(c).alias(a) for c, a in TURNED)))
    return pairs.select(F.explode(turned).alias("pair")).select("pair.*").distinct()


TURNED = [("near", "word"), ("near_n", "n"), ("word", "near"), ("n", "near_n")]


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Each round joins every word to what its present root leads to, so the steps taken double. ``forms``
    (``word``, ``form``) must not lead back to a word.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(further, "root", "left"))
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Which frequent words are variants of much more frequent ones.

    ``occurrences`` has one ``word`` per row. Words of ``min_length`` characters (4 or more) and ``min_count``
    occurrences are compared. Returns per word: ``word``; ``form``, the most frequent word one edit away
    (ties: the smallest), if it is at least ``times`` as frequent (2 or more), else null; ``root``, the last
    word that forms lead to, or the word itself; ``n``; ``n_near``, how many words are one edit away; and
    ``form_n``. Null words take no part.
    """
    words = cut_lineage(frequent_words(occurrences, min_length, min_count))
    near = one_edit_apart(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    near = cut_lineage(near.select("word", "n_near", F.when(-F.col("best.n") >= times * F.col("n"), F.col("best")).alias("best")))
    roots = last_forms(near.where("best is not null").select("word", F.col("best.near").alias("form")))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word",
        F.col("best.near").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-F.col("best.n")).alias("form_n"),
    )
