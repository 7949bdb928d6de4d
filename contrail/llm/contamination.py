"""Finding test passages in training documents by a positional inverted index.

The index lists, for each term, the places where it occurs. It is cut into segments of a bounded size:
one row holds the places of one term in one segment, so a word in every document is spread over as
many rows as there are segments, and no row outgrows a segment. Terms are the 64-bit hashes of words.

A phrase is looked up from its rarest term on: the places of that term are the candidates, and each
further term keeps those that have it at the right distance. Few candidates outlive the second
term, so the long lists of common words are only read where a phrase very likely stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.shingles import SpanHashes
from contrail.llm.words import FOLD
from contrail.operators.lineage import scratch_path

SEGMENT_BYTES = 1 << 20
ROW_BITS = 32
DIRECTORY = 0
"""Under this term a segment lists its documents."""


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read again, so Spark knows their size."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def located_terms(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The term and the place of every word: the text's number in the upper 32 bits, the word's below."""
    data = np.frombuffer(b" ".join([b"", *(t or b"" for t in texts), b""]).translate(FOLD), np.uint8)
    edges = np.flatnonzero(np.diff(data != ord(" "))) + 1
    starts, ends = edges[::2], edges[1::2]
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    text = np.searchsorted(np.cumsum(lengths), starts, side="left")
    first = np.searchsorted(text, np.arange(len(texts)))
    return SpanHashes(data).of(starts, ends).view(np.int64), (text << ROW_BITS) + np.arange(len(text)) - first[text]


def positional_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (``doc_id``, ``text``): ``segment``, ``term``, ``places``, ``doc_ids``.

    A place is ``row << 32 | position``, where ``row`` numbers the documents of the segment. The row of
    the term ``DIRECTORY`` has the segment's ``doc_ids`` in order, and their numbers of words as
    ``places``. Null texts are empty; rows with equal or null ids are documents of their own.
    """

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << ROW_BITS
        for batch in batches:
            texts, ids = batch["text"].to_pylist(), batch["doc_id"].to_pylist()
            sizes = np.cumsum([len(t or b"") for t in texts]) // SEGMENT_BYTES
            for own in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
                terms, places = located_terms([texts[i] for i in own])
                counts = np.bincount(places >> ROW_BITS, minlength=len(own))
                order = np.argsort(terms, kind="stable")
                first = np.flatnonzero(np.diff(terms[order], prepend=terms[order[:1]] + 1))
                offsets = np.concatenate([[0, len(own)], len(own) + np.append(first[1:], len(order))])[: len(first) + 2]
                listed = [[ids[i] for i in own]] + [None] * len(first)
                columns = [
                    pa.array(np.full(len(listed), segment)),
                    pa.array(np.append(DIRECTORY, terms[order][first])),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.append(counts, places[order]))),
                    pa.array(listed, pa.list_(pa.int64())),
                ]
                yield pa.record_batch(columns, ["segment", "term", "places", "doc_ids"])
                segment += 1

    columns = "segment long, term long, places array<long>, doc_ids array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(invert, columns)


def terms_of(items: DataFrame) -> DataFrame:
    """``item_id`` and ``terms``, the terms of each item's text in order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [located_terms([text.as_py()])[0] for text in batch["text"]]
            yield pa.record_batch([batch["item_id"], pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])

    texts = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    return texts.mapInArrow(read, "item_id string, terms array<long>")


def windows_of(items: DataFrame, size: int) -> DataFrame:
    """``item_id`` and ``phrase``: every run of ``size`` terms, or all terms of an item that has fewer."""
    last = F.greatest(F.size("terms") - size, F.lit(0))
    starts = F.when(F.size("terms") > 0, F.sequence(F.lit(1), last + 1))
    return items.select("item_id", "terms", F.explode(starts).alias("start")).select(
        "item_id", F.slice("terms", F.col("start"), F.lit(size)).alias("phrase")
    ).distinct()


def rarest_first(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """``phrase`` and ``steps``, its terms with their offsets from the rarest to the most common.

    Phrases with a term that the index lacks are left out. ``phrases`` has distinct ``phrase`` arrays.
    """
    counts = index.groupBy("term").agg(F.sum(F.size("places")).alias("n"))
    terms = phrases.select("phrase", F.posexplode("phrase").alias("offset", "term")).join(counts, "term")
    steps = terms.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("steps"))
    return steps.where(F.size("steps") == F.size("phrase"))


def _search(index: DataFrame, phrases: DataFrame, candidates: Column, kept: Column) -> DataFrame:
    """``segment``, ``phrase`` and ``place`` of the ``candidates`` that every term of a phrase keeps.

    ``candidates`` is worked out from the ``places`` of the rarest term, ``kept`` thins them (``at``) by the
    ``places`` of another one; both may use the ``step``. The second rarest term is asked first and
    alone, so the lists of the others are read for the few candidates that are left.
    """
    postings = index.where(F.col("term") != DIRECTORY).select("segment", "term", "places")
    ordered = rarest_first(phrases, index)
    rarest = ordered.withColumn("step", F.col("steps")[0]).withColumn("term", F.col("step.term")).join(postings, "term")
    second = F.col("steps")[F.least(F.size("steps") - 1, F.lit(1))]
    asked = rarest.select("segment", "phrase", "steps", candidates.alias("at"), second.alias("step"))
    place = ["segment", "term"]
    left = asked.withColumn("term", F.col("step.term")).join(postings, place).withColumn("at", kept).where(F.size("at") > 0)
    every = left.select("segment", "phrase", "at", F.explode("steps").alias("step")).withColumn("term", F.col("step.term"))
    found = every.join(postings, place).select("segment", "phrase", F.explode(kept).alias("place"))
    return found.groupBy("segment", "phrase", "place").count().where(F.col("count") == F.size("phrase")).drop("count")


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Where the ``phrases`` occur word for word: ``segment``, ``phrase`` and ``place``, that of the first word.

    Both tables are read several times, so pass stored ones.
    """
    moved = F.transform("at", lambda place: place + F.col("step.offset"))
    kept = F.transform(F.array_intersect("places", moved), lambda place: place - F.col("step.offset"))
    return _search(index, phrases, F.transform("places", lambda place: place - F.col("step.offset")), kept)


def proximity_matches(index: DataFrame, phrases: DataFrame, within: int) -> DataFrame:
    """Where all terms of a phrase stand near its rarest term, in any order.

    Columns: ``segment``, ``phrase`` and ``place``, that of the rarest term; each other term occurs at most
    ``within`` words before or after it. Both tables are read several times, so pass stored ones.
    """
    near = F.filter("at", lambda place: F.exists("places", lambda other: F.abs(other - place) <= within))
    return _search(index, phrases, F.col("places"), near)


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document also stands in the test ``items`` (``item_id``, ``text``).

    A window is ``size`` consecutive words of an item, or all words of a shorter one. Returns one row per
    row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window) and
    ``item_ids``, the sorted items with such windows, as text. Items without an id count as hits but are
    not listed. Null and empty texts have no words and match nothing, and either table may be empty.

    Only the terms of the items are indexed: no other can be part of a match.
    """
    windows = stored(windows_of(terms_of(items), size), "windows")
    directory = docs.sparkSession.createDataFrame([(DIRECTORY,)], "term long")
    wanted = stored(windows.select(F.explode("phrase").alias("term")).union(directory).distinct(), "terms")
    index = stored(positional_index(docs).join(wanted, "term", "left_semi"), "index")
    matches = phrase_matches(index, windows.select("phrase").distinct())
    matches = stored(matches.withColumn("row", F.shiftright("place", ROW_BITS)), "matches")

    document = ["segment", "row"]
    earlier = Window.partitionBy(*document).orderBy("place", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.withColumn("end", F.col("place") + F.size("phrase"))
    new = F.col("end") - F.greatest("place", F.coalesce(F.max("end").over(earlier), "place"))
    hits = spans.select(*document, F.greatest(new, F.lit(0)).alias("new")).groupBy(*document).agg(F.sum("new").alias("n_hit"))
    items_found = matches.select(*document, "phrase").distinct().join(windows, "phrase")
    items_found = items_found.groupBy(*document).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))

    listed = index.where(F.col("term") == DIRECTORY).select("segment", F.posexplode(F.arrays_zip("doc_ids", "places")))
    listed = listed.select("segment", F.col("pos").cast("long").alias("row"), "col.doc_ids", "col.places")
    return listed.join(hits, document, "left").join(items_found, document, "left").select(
        F.col("doc_ids").alias("doc_id"),
        F.col("places").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
