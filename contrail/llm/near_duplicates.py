"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped links.

Each shingle is hashed once; the hash names one of the signature's bins and competes for its
minimum. Empty bins copy a filled one chosen by a hash of the bin alone, which keeps the chance
that two signatures agree in a bin at their sets' similarity. Documents that agree in a whole band
of bins meet in a bucket. There they are compared with a centre, not with each other, and every
link is confirmed on the full sets.

A star can miss a link between two documents that are both too far from the centre. So buckets
whose members are not yet in one component get further centres, many times as many each time,
until every member has been one. How each member differs from the first centre is kept as a small
bitmap. Two bitmaps bound what their sets can share, which rules out nearly all pairs that are not
links before their full sets are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import link_components
from contrail.llm.ranking import number_within
from contrail.llm.shingles import mix, shingle_set
from contrail.operators.lineage import cut_lineage

BANDS = 32
ROWS = 5
BINS = BANDS * ROWS
WORDS = 4


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The densified one-permutation signatures of non-empty sets of hashes, one per row."""
    bins = np.zeros((len(sets), BINS), dtype=np.uint64)
    filled = np.zeros((len(sets), BINS), dtype=bool)
    for row, hashes in enumerate(sets):
        own = (hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        bins[row, own[first]] = hashes[first]
        filled[row, own[first]] = True
    row, column = np.nonzero(~filled)
    attempt = 0
    while len(row):
        attempt += 1
        donor = mix(column.astype(np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)
        found = filled[row, donor]
        bins[row[found], column[found]] = bins[row[found], donor[found]]
        row, column = row[~found], column[~found]
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature; equal keys mean an equal band."""
    grouped = bins.reshape(len(bins), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), grouped.shape[:2])
    for i in range(ROWS):
        keys = mix(keys * np.uint64(31) + grouped[:, :, i])
    return keys


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the shingle set, and the band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sets = [shingle_set(t.as_py(), size) for t in batch["text"]]
                keys = iter(band_keys(signatures([s for s in sets if len(s)])).view(np.int64))
                columns = [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "high", "low", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, high long, low long, bands array<long>")


def shingles_of(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the hashes of the full shingle set."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), size).view(np.int64) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.mapInArrow(shingle, "doc_id long, shingles array<long>")


def _bits(hashes: str, word: int) -> Column:
    """One of the ``WORDS`` 64-bit words of a bitmap with a bit for each of the ``hashes``."""
    bit = "shiftleft(1L, cast(x & 63 as int))"
    return F.expr(f"aggregate({hashes}, 0L, (bits, x) -> bits | if((x >> 6) & {WORDS - 1} = {word}, {bit}, 0L))")


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) with ``linked``: are their full sets ``percent`` per cent alike?

    The other columns tell how ``a`` differs from ``b``: the sizes ``size`` and ``size_b``, and the
    hashes that only ``a`` has (``extra``) or lacks (``lacks``).
    """
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    met = pairs.join(first, "a").join(second, "b").select(
        *pairs.columns, F.size("of_a").alias("size"), F.size("of_b").alias("size_b"),
        F.array_except("of_a", "of_b").alias("extra"), F.array_except("of_b", "of_a").alias("lacks"),
    )
    common = F.col("size") - F.size("extra")
    return met.withColumn("linked", 100 * common >= percent * (F.col("size_b") + F.size("extra")))


def differences(stars: DataFrame) -> DataFrame:
    """``compared`` stars (with a ``position``) with the hashes as bitmaps, and ``hidden``: how many share a bit in ``extra``."""
    names = [(f"{kind}{word}", _bits(kind, word)) for kind in ("extra", "lacks") for word in range(WORDS)]
    bits = stars.select("a", "b", "position", "linked", "size", "size_b", F.size("extra").alias("hidden"), *(c.alias(n) for n, c in names))
    shown = sum((F.bit_count(f"extra{word}") for word in range(WORDS)), F.lit(0))
    return bits.withColumn("hidden", F.col("hidden") - shown)


def may_be_linked(x: str, y: str, percent: int) -> Column:
    """False only for rows that can't be linked, judged by how both differ from the same centre.

    They share at most the part of the centre that neither lacks, and the extra hashes whose bits
    agree. Colliding bits only make the bound more careful.
    """
    lacking = sum((F.bit_count(F.col(f"{x}.lacks{w}").bitwiseOR(F.col(f"{y}.lacks{w}"))) for w in range(WORDS)), F.lit(0))
    extra = sum((F.bit_count(F.col(f"{x}.extra{w}").bitwiseAND(F.col(f"{y}.extra{w}"))) for w in range(WORDS)), F.lit(0))
    most = F.col(f"{x}.size_b") - lacking + extra + F.least(f"{x}.hidden", f"{y}.hidden")
    return (100 + percent) * most >= percent * (F.col(f"{x}.size") + F.col(f"{y}.size"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Which documents are linked, directly or through others, by nearly the same shingles.

    Two documents are linked when their sets of shingles of ``size`` words have at least ``percent``
    per cent in common. Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    can be reached) and ``kept`` (whether that is the document itself). Texts without words are
    linked with nothing. Rows with the same id are the same document; rows with a null id stand
    alone and are kept. Documents with equal sets are compared once.
    """
    drawn = cut_lineage(sketches(docs, size))
    sets = drawn.where("n_shingles > 0").groupBy("high", "low", "n_shingles").agg(F.min("doc_id").alias("node"))
    placed = drawn.join(sets, ["high", "low", "n_shingles"], "left").select("doc_id", "n_shingles", "node", "bands")
    placed = cut_lineage(placed.withColumn("bands", F.when(F.col("doc_id") == F.col("node"), F.col("bands"))))
    in_bands = placed.select("node", F.explode("bands").alias("band")).distinct()
    shared = in_bands.groupBy("band").count().where("count > 1").select("band")
    # In the same order everywhere, so that the bands of a family mostly have the same centre.
    in_order = number_within(cut_lineage(in_bands.join(shared, "band").select("band", "node")), "band", item="node")
    members = cut_lineage(in_order)
    versions = placed.groupBy("doc_id").agg(F.min("node").alias("a"), F.collect_set("node").alias("nodes"))
    same_id = versions.where(F.size("nodes") > 1).select("a", F.explode("nodes").alias("b"))
    labels = _linked(docs, members, same_id, size, percent)
    component = F.coalesce("component", "node", "doc_id")
    found = placed.join(labels, "node", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _linked(docs: DataFrame, members: DataFrame, links: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all linked nodes; ``members`` has ``band``, ``node``, ``position``."""
    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(nodes, "doc_id")
    sets = cut_lineage(shingles_of(texts, size).withColumnRenamed("doc_id", "node"))
    centre = members.where("position = 0").select("band", F.col("node").alias("b"))
    rest = members.where("position > 0").withColumnRenamed("node", "a").join(centre, "band")
    pairs = rest.groupBy("a", "b").agg(F.min("position").alias("position"))
    stars = cut_lineage(differences(compared(pairs, sets, percent)))
    labels = link_components(links.unionByName(stars.where("linked").select("a", "b")))
    # Whoever met the same centre, in whichever band, is one group from here on.
    rest, done, centres = stars.drop("linked").withColumnRenamed("b", "centre"), 1, 8
    tested = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    while True:
        known = labels.select(F.col("node").alias("a"), "component")
        own = rest.join(known, "a", "left").withColumn("component", F.coalesce("component", "a"))
        ends = own.groupBy("centre").agg(F.min("component").alias("x"), F.max("component").alias("y"))
        rest = cut_lineage(own.join(ends.where("x != y").select("centre"), "centre"))
        if rest.isEmpty():
            return labels
        is_centre = F.col("position") < done + centres
        once = (F.col("x.position") >= done + centres) | (F.col("x.a") < F.col("y.a"))  # of two centres, one looks
        apart = (F.col("x.centre") == F.col("y.centre")) & (F.col("x.component") != F.col("y.component")) & once
        met = rest.alias("x").join(rest.where(is_centre).alias("y"), apart & may_be_linked("x", "y", percent))
        pairs = met.select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct()
        pairs = cut_lineage(pairs.join(tested, ["a", "b"], "left_anti"))
        tested = tested.unionByName(pairs)
        found = compared(pairs, sets, percent).where("linked").select("a", "b")
        labels = link_components(known.withColumnRenamed("component", "b").unionByName(found))
        rest = rest.where(~is_centre).drop("component")
        done, centres = done + centres, centres * 64


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest id, with the columns of ``docs``."""
    dropped = near_duplicate_groups(docs, size, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
