"""Importance resampling towards a target text collection, by hashed n-grams.

Each document is scanned once. Its separator-normalised form (words with one space before each) is
never built: only the running CRC-32 after every word is kept. The CRC of any n-gram follows from the
two running values around it, because CRCs are linear over GF(2): moving the first value past the
n-gram's bytes and adding it to the second cancels all that came before.

The CRCs name the buckets of a hashed bag of n-grams. How much more common a bucket is in the target
than in the corpus is its gain; a document's weight is the mean gain of its n-grams, and documents
are drawn without replacement by adding Gumbel noise to their weights and taking the highest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.words import FOLD
from contrail.operators.lineage import cut_lineage

NEXT_WORD = re.compile(rb" [^ ]+")
SPACE = np.uint32(crc32(b" "))
ONES = 0xFFFFFFFF
BYTE = np.arange(4, dtype=np.uint32) * np.uint32(8)


def _moved(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    moved = table[0][crcs & np.uint32(255)]
    for i in (1, 2, 3):
        moved = moved ^ table[i][crcs >> BYTE[i] & np.uint32(255)]
    return moved


def _shift_tables() -> list[np.ndarray]:
    """For each power of two, what every byte of a CRC becomes after that many zero bytes."""
    one = [[crc32(b"\0", (value << 8 * place) ^ ONES) ^ ONES for value in range(256)] for place in range(4)]
    tables = [np.array(one, dtype=np.uint32)]
    for _ in range(31):
        tables.append(_moved(tables[-1], tables[-1]))
    return tables


SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Each CRC moved past ``n_bytes`` further bytes: ``crc(a + b) == shifted(crc(a), len(b)) ^ crc(b)``."""
    result = crcs.copy()
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        odd = np.flatnonzero(n_bytes >> power & 1)
        result[odd] = _moved(result[odd], SHIFTS[power])
    return result


def ngram_crcs(text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
    """How many words a text has, and the CRC-32 of each run of 1 to ``longest`` words, joined by one space."""
    words = NEXT_WORD.findall(b" " + (text or b"").translate(FOLD))
    running = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc), initial=0), np.uint32, len(words) + 1)
    ends = np.fromiter(accumulate(map(len, words), initial=0), np.int64, len(words) + 1)
    before = shifted(running, np.ones(len(running), np.int64)) ^ SPACE
    grams = [running[n:] ^ shifted(before[:-n], ends[n:] - ends[:-n] - 1) for n in range(1, longest + 1)]
    return len(words), np.concatenate(grams)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``bucket`` and ``n``, how many n-grams of all ``texts`` fall into it; each task sends one row a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                _, crcs = ngram_crcs(text.as_py(), longest)
                np.add.at(total, crcs % np.uint32(buckets), 1)
        filled = np.flatnonzero(total)
        yield pa.record_batch([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much more common it is in ``target`` than in ``docs``.

    Every count is raised by one, so no bucket is without. The result has ``buckets`` numbers
    however large the tables are.
    """
    counts = np.zeros((2, buckets))
    for row, texts in enumerate((docs, target)):
        found = bucket_counts(texts, longest, buckets).toPandas()
        counts[row, found["bucket"]] = found["n"]
    corpus, wanted = counts
    ratio = (wanted + 1) * (corpus.sum() + buckets) / ((corpus + 1) * (wanted.sum() + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio])


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), dtype=np.int64)
            for row, text in enumerate(batch["text"]):
                n_words, crcs = ngram_crcs(text.as_py(), longest)
                gain = gains[crcs % np.uint32(len(gains))].sum()
                rows[:, row] = n_words, len(crcs), gain // max(1, len(crcs))
            yield pa.record_batch([batch["doc_id"], *map(pa.array, rows)], ["doc_id", "n_words", "n_features", "weight"])

    columns = "doc_id long, n_words long, n_features long, weight long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(weigh, columns)


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """1000 times a standard Gumbel variate, floored; it depends on the document's id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Which documents to take so that their n-grams look like those of the ``target`` texts.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features`` (its n-grams, repeats counted),
    ``weight``, ``score`` (weight plus noise) and ``rank``: 1, 2, 3... for the ``percent`` per cent of
    documents with the highest scores, null for the others. Only documents of ``min_words`` words or
    more can be drawn. Ties go to the smaller ``doc_id``, null ids last; equal rows are numbered
    in any order. Null texts are empty texts, with weight 0. With an empty target or no documents
    nothing fails; all gains then only reflect the corpus.

    Scores are whole numbers, and the noise spreads even identical documents over thousands of
    them, so one score never holds more than a small fraction of all rows: counting rows per score
    gives the rank at which each score starts, and only the rows of one score are sorted together.
    """
    gains = bucket_gains(docs, target, longest, buckets)
    weighed = document_weights(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
    scored = cut_lineage(weighed.withColumn("drawable", F.col("n_words") >= min_words))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = scored.where("drawable").groupBy("score").count()
    starts = starts.select(
        "score",
        F.lit(True).alias("drawable"),
        F.coalesce(F.sum("count").over(above), F.lit(0)).alias("start"),
        F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100).alias("wanted"),
    )
    place = F.row_number().over(Window.partitionBy("score", "drawable").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = scored.join(starts, ["score", "drawable"], "left").withColumn("rank", F.col("start") + place)
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")).alias("rank")
    )
