"""Mixing sources to target weights by systematic sampling.

Each source gets a share of all words by its weight. Every document of a source is then expected
``target / source size`` times; the expected copies are summed up along the source, a random
offset is added, and a document is emitted once for each whole number that its stretch crosses.
Of several offsets the one whose documents come nearest to the target is used, which matters for
small sources with some long documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.ranking import number_within
from contrail.operators.lineage import cut_lineage, scratch_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
OFFSETS = 16


def word_count(text: str) -> Column:
    """Words of a text column, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES
) -> DataFrame:
    """The words wanted of each source: columns ``source_key``, ``source_size``, ``target``.

    Sources in code point order, null last, take the ``weights`` in turn and share the total of
    all sizes by them. A target ends at ``most_copies`` times its source's size; what is above is
    shared again by weight among the others until none is above. That is the level at which
    ``min(most_copies * size, level * weight)`` adds up to the total. Going through the sources by
    how soon they are full, the level left for the rest rises until the last full source and falls
    from there. Works on one row per source.
    """
    per_source = sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    full = F.lit(float(most_copies)) * F.col("source_size")
    everything = Window.partitionBy()
    by_fill = Window.orderBy("full_at", "source_key")
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))
    return (
        per_source.withColumn("weight", weight)
        .withColumn("full", full)
        .withColumn("full_at", F.col("full") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(later))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select(
            "source_key",
            "source_size",
            F.least("full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))).alias("target"),
        )
    )


def mix(
    items: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """How often the mix takes each item.

    ``items`` has ``source`` and ``size`` (a count of words, not null) besides any other columns.
    Returns one row per item: ``item`` (the whole input row), ``source_size``, ``target`` and
    ``copies`` (0 to ``most_copies``). Along a source, items go by size class, so the words taken
    stay near the target. ``OFFSETS`` offsets, evenly spaced from a random one, are compared by the
    words they take. They depend on ``seed`` and the source only, so reruns agree.
    Items of size 0 count as expected like the others of their source; a source without any words
    has target 0 and no copies. An empty table gives an empty result. Memory: a task holds one
    slice of one size class of a source. ``items`` is read several times, so pass a stored frame.
    """
    keyed = items.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        (F.log2(F.col("size") + 1.0) * 8).cast("int").alias("size_class"),
        F.col("size").alias("size"),
        F.xxhash64(F.struct("*")).alias("digest"),
        F.col("source").alias("source"),
        F.struct("*").alias("item"),
    )
    targets = source_targets(keyed, weights, most_copies)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    first = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)

    def placed(rows: DataFrame, sources: DataFrame) -> DataFrame:
        return number_within(rows.drop("source"), "source_key", "size_class", item="digest").join(sources, "source_key")

    def copies(offset: Column) -> Column:
        crossed = F.floor((F.col("position") + 1) * F.col("each") + offset) - F.floor(F.col("position") * F.col("each") + offset)
        return F.least(crossed, F.lit(most_copies)).cast("int")

    def tried(offset: Column) -> Column:
        missed = F.abs(F.sum(F.col("size") * copies(offset)) - F.col("target"))
        return F.struct(missed.alias("missed"), offset.alias("offset"))

    # Items get the same positions without their contents, so finding the offsets moves numbers only.
    sources = placed(keyed.drop("item"), targets.withColumn("each", each)).groupBy("source_key", "source_size", "target", "each")
    offsets = [tried(F.pmod(first + i / OFFSETS, F.lit(1.0))) for i in range(OFFSETS)]
    chosen = sources.agg(F.array_min(F.array(*offsets))["offset"].alias("offset"))
    # Read from files, the table has a known size, by which Spark decides whether to broadcast it.
    path = scratch_path(items.sparkSession, "mix-offsets")
    chosen.write.parquet(path)
    chosen = items.sparkSession.read.schema(chosen.schema).parquet(path)
    return placed(keyed, chosen).select("item", "source_size", "target", copies(F.col("offset")).alias("copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    sized = docs.select(F.struct("*").alias("document"), "source", word_count("text").alias("size"))
    taken = mix(cut_lineage(sized), weights, seed=seed).where("copies > 0")
    return taken.select("item.document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
