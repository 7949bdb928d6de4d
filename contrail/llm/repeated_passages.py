"""Removing long byte strings that occur more than once, by ranks of growing prefixes.

As in prefix doubling, positions are ranked by a short prefix, those whose rank is unique drop out,
and the rest are ranked again by longer prefixes until the threshold is reached. A rank is a hash of
the prefix itself, not a number built from two shorter ranks, and Spark sorts rank and position pairs.

Not every position is sorted. Each string of ``LENGTH`` bytes is led by the smallest 32-byte hash
among its first ``REACH`` places, and strings in a row with the same leader form a run, about one
for 75 bytes. Equal strings have equal leaders at the same distance. The first rounds therefore
sort one pair per run: by the 251 bytes from the leader on, which all its strings share, then by
all the bytes it covers. A run repeated as a whole needs no more work. Only the other runs, at the
edges of repeated passages, go through the last round position by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.shingles import SpanHashes
from contrail.operators.lineage import cut_lineage

LENGTH = 400
SEED = 32
REACH = 150
DOCUMENT = ["doc", "digest"]
"""The key of a document: its id, and a hash of its text."""


@dataclass(frozen=True)
class Runs:
    """The runs of one text: first and last string start, hashes of what all share and of all."""

    hashes: SpanHashes
    first: np.ndarray
    last: np.ndarray
    core: np.ndarray
    whole: np.ndarray


def runs_of(data: bytes) -> Runs | None:
    """The runs of a text; None if it has fewer than ``LENGTH`` bytes."""
    if len(data) < LENGTH:
        return None
    hashes = SpanHashes(np.frombuffer(data, np.uint8))
    count = len(data) - LENGTH + 1
    places = np.arange(count + REACH - 1)
    # Half of the hash, then the place: the minimum tells the first place of the smallest hash.
    low = np.uint64(0xFFFFFFFF)
    least, reach = hashes.of(places, places + SEED) & ~low | places.astype(np.uint64), 1
    while reach * 2 <= REACH:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    least = np.minimum(least[:count], least[REACH - reach : REACH - reach + count])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], count) - 1
    leader = (least[first] & low).astype(np.int64)
    core = hashes.of(leader, leader + LENGTH - REACH + 1)
    return Runs(hashes, first, last, core, hashes.of(first, last + LENGTH))


def _bytes(text: pa.StringScalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def repeated(rows: DataFrame, rank: str) -> DataFrame:
    """The ``rows`` whose ``rank`` occurs more than once.

    Sorted by rank, a row is repeated when the one before or after it has the same. That needs no
    memory for a group, however many rows share a rank.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far: it waits for the one after it
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            ranks = table[rank].to_numpy()
            same = np.zeros(len(ranks) + 1, dtype=bool)
            same[0] = before is not None and before == ranks[0]
            same[1:-1] = ranks[1:] == ranks[:-1]
            keep = (same[1:] | same[:-1])[:-1]
            yield from table.slice(0, len(ranks) - 1).filter(pa.array(keep)).to_batches()
            held = table.slice(len(ranks) - 1).to_batches()[0]
            before = ranks[-2] if len(ranks) > 1 else before
        if held is not None and before == held[rank][0].as_py():
            yield held

    return rows.repartition(rank).sortWithinPartitions(rank).mapInArrow(neighbours, rows.schema)


def _runs_to_look_at(runs: DataFrame) -> DataFrame:
    """The key of the document, ``number`` and ``whole``: the runs that repeat as a whole, and those to go through.

    What goes through position by position are the runs that may repeat in part, and of each whole
    run with the same core one copy, for these to be compared with.
    """
    alive = cut_lineage(repeated(runs, "core"))
    totals = alive.groupBy("whole").agg(F.count("*").alias("copies"), F.min(F.struct(*DOCUMENT, "number")).alias("one"))
    ranked = cut_lineage(alive.join(totals, "whole"))
    partly, entire = ranked.where("copies = 1"), ranked.where("copies > 1")
    partners = entire.where(F.col("one") == F.struct(*DOCUMENT, "number"))
    partners = partners.join(partly.select("core").distinct(), "core", "left_semi")
    look = partly.select(*DOCUMENT, "number").unionByName(partners.select(*DOCUMENT, "number"))
    whole = entire.select(*DOCUMENT, "number", F.lit(True).alias("whole"))
    return whole.unionByName(look.withColumn("whole", F.lit(False)))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of every text without the strings of 400 bytes that start anywhere else as well.

    Texts are UTF-8 bytes, null counts as empty, and strings don't cross documents. Every byte of a
    repeated string goes, in all places; overlaps count. Columns: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (stretches removed) and ``kept`` (the bytes left). Each row counts
    as a document of its own, with or without an id.
    """
    # Ids are unique as a rule, so half of the hash tells apart their texts, and compresses better.
    digest = F.xxhash64("text")
    half = digest.bitwiseAND(F.lit(0xFFFFFFFF))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
        F.when(F.col("doc_id").isNull(), digest).otherwise(half).alias("digest"),
        F.col("doc_id").cast("long"),
        "text",
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, digest, text in zip(batch["doc"].to_pylist(), batch["digest"].to_pylist(), batch["text"]):
                if (runs := runs_of(_bytes(text))) is not None:
                    n = len(runs.first)
                    ranks = [pa.array(x.view(np.int64)) for x in (runs.core, runs.whole)]
                    own = [pa.array(np.full(n, key)) for key in (doc, digest)]
                    columns = [*own, pa.array(np.arange(n, dtype=np.int32)), *ranks]
                    yield pa.record_batch(columns, [*DOCUMENT, "number", "core", "whole"])

    schema = "doc long, digest long, number int, core long, whole long"
    chosen = cut_lineage(_runs_to_look_at(texts.select(*DOCUMENT, "text").mapInArrow(find, schema)))
    lists = chosen.groupBy(*DOCUMENT).agg(
        F.collect_list(F.when(F.col("whole"), F.col("number"))).alias("whole"),
        F.collect_list(F.when(~F.col("whole"), F.col("number"))).alias("look"),
    )
    # Both joins below read the same shuffled texts, as long as they take the same columns of them
    # and the keys can't be null, which would add a filter to one.
    placed = texts.repartition(*DOCUMENT)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, digest, text, look in zip(*(batch[c].to_pylist() for c in DOCUMENT), batch["text"], batch["look"].to_pylist()):
                runs = runs_of(_bytes(text))
                starts = np.concatenate([np.arange(runs.first[i], runs.last[i] + 1) for i in sorted(set(look))])
                ranks = runs.hashes.of(starts, starts + LENGTH).view(np.int64)
                columns = [np.full(len(starts), doc), np.full(len(starts), digest), starts.astype(np.int32), ranks]
                yield pa.record_batch([pa.array(c) for c in columns], [*DOCUMENT, "start", "rank"])

    looked = placed.join(lists.where(F.size("look") > 0), DOCUMENT).select(*DOCUMENT, "doc_id", "text", "look")
    last_round = repeated(looked.mapInArrow(strings, "doc long, digest long, start int, rank long"), "rank")
    starts = last_round.groupBy(*DOCUMENT).agg(F.collect_list("start").alias("starts"))
    found = placed.join(lists.select(*DOCUMENT, "whole"), DOCUMENT, "left").join(starts, DOCUMENT, "left")
    return found.select("doc_id", "text", "whole", "starts").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, whole, starts in zip(*(batch[c] for c in ("text", "whole", "starts"))):
            data, edges = _bytes(text), np.zeros(0, dtype=np.int64)
            change = np.zeros(len(data) + 1, dtype=np.int32)
            if whole.is_valid and len(whole):
                runs, numbers = runs_of(data), np.unique(whole.values.to_numpy())
                np.add.at(change, runs.first[numbers], 1)
                np.add.at(change, runs.last[numbers] + LENGTH, -1)
            if starts.is_valid and len(starts):
                own = starts.values.to_numpy()
                np.add.at(change, own, 1)
                np.add.at(change, own + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.diff(np.concatenate([[False], gone]).astype(np.int8))
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), int((edges == 1).sum()), kept))
        columns = zip(*rows) if rows else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.record_batch(
            [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def digest_of_kept(passages: DataFrame) -> DataFrame:
    """The counts of ``without_repeated_passages``, a SHA-256 of the bytes left, and these as ``text``.

    A cut can split a character beyond ASCII; its bytes show as replacement characters in ``text``.
    """
    digest, text = F.sha2("kept", 256), F.make_valid_utf8(F.col("kept").cast("string"))
    return passages.select("doc_id", "n_bytes", "n_removed", "n_spans", digest.alias("kept_sha256"), text.alias("text"))
