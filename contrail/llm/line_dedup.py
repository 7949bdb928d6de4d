"""Removing lines that many documents share, with an index that documents can enter and leave.

The index is a table of references, one row per document and distinct long line, which gives the
exact number of documents of every line. Cuckoo filters, one per shard of the keys, hold the
lines that enough documents have. Lines are asked of the filters first, and only what passes is
looked up in the exact counts. Deleting documents removes their references, and lines that fall
below the limit leave the filters, so nothing is rebuilt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import cuckoo
from contrail.operators.lineage import cut_lineage

SPACES = " \t\n\v\f\r"
KEY = ["high", "low"]


def line_key(line: str, least_chars: int) -> bytes | None:
    """128 bits for a line stripped of white space with A-Z lower-cased; None for a short line."""
    line = line.strip(SPACES)
    if len(line) < least_chars:
        return None
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest()


def line_references(docs: DataFrame, least_chars: int = 40) -> DataFrame:
    """``doc_id``, ``high``, ``low``: each document's distinct long lines. Null ids have none."""

    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = {line_key(line, least_chars) for line in (text.as_py() or "").split("\n")} - {None}
                ids += [doc_id] * len(own)
                keys += own
            halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            yield pa.record_batch([pa.array(ids, pa.int64()), *map(pa.array, halves.T.copy())], ["doc_id", *KEY])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(refer, "doc_id long, high long, low long")


@dataclass(frozen=True)
class LineIndex:
    """References and filters of the documents held; every change returns a new index."""

    references: DataFrame
    filters: DataFrame
    least_documents: int = 5
    least_chars: int = 40
    shards: int = 1024

    @classmethod
    def empty(cls, spark: SparkSession, **options: int) -> LineIndex:
        references = spark.createDataFrame([], "doc_id long, high long, low long")
        return cls(references, spark.createDataFrame([], "shard int, tables array<binary>"), **options)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with ``docs`` added; their ids must not be in it yet."""
        added = line_references(docs, self.least_chars).distinct()
        return self._changed(cut_lineage(self.references.unionByName(added)))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents in ``doc_ids``."""
        return self._changed(cut_lineage(self.references.join(doc_ids.select("doc_id"), "doc_id", "left_anti")))

    def repeated(self) -> DataFrame:
        """The lines that at least ``least_documents`` have, with the largest id among these."""
        counts = self.references.groupBy(*KEY).agg(F.count("*").alias("n"), F.max("doc_id").alias("last_doc"))
        return counts.where(F.col("n") >= self.least_documents).drop("n")

    def _shard(self) -> Column:
        return F.pmod(F.shiftrightunsigned("low", 16), F.lit(self.shards)).cast("int")

    def _changed(self, references: DataFrame) -> LineIndex:
        index = replace(self, references=references)
        now, before = index.repeated().select(*KEY), self.repeated().select(*KEY)
        changes = (
            now.withColumn("change", F.lit(1))
            .unionByName(before.withColumn("change", F.lit(-1)))
            .groupBy(*KEY)
            .agg(F.sum("change").alias("change"))
            .where("change != 0")
            .withColumn("shard", self._shard())
        )
        filters = changes.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return replace(index, filters=cut_lineage(filters.applyInPandas(_update, "shard int, tables array<binary>")))

    def repeats(self, copies: int = 8) -> DataFrame:
        """``doc_id`` and ``keys``: the lines that each document loses to one with a larger id.

        Filters and repeated lines are sent ``copies`` times, each to a part of the documents, so that
        the references of a very common line spread over as many tasks.
        """
        passed = self._ask_filters(copies).withColumn("copy", _copy(copies))
        lost = passed.join(self.repeated().withColumn("copy", _every_copy(copies)), [*KEY, "copy"]).where("doc_id != last_doc")
        return lost.groupBy("doc_id").agg(F.collect_list(F.struct(*KEY)).alias("keys"))

    def _ask_filters(self, copies: int) -> DataFrame:
        """The references whose lines the filters may hold; they go to a copy of their shard's filter."""
        lines = self.references.select(
            self._shard().alias("shard"),
            _copy(copies).alias("copy"),
            "doc_id", *KEY, F.lit(None).cast("array<binary>").alias("tables"),
        )
        filters = self.filters.select(
            "shard", _every_copy(copies).alias("copy"),
            *(F.lit(None).cast("long").alias(c) for c in ("doc_id", *KEY)), "tables",
        )
        met = lines.unionByName(filters).repartition("shard", "copy")
        return met.sortWithinPartitions(F.col("tables").isNull()).mapInArrow(_ask, "doc_id long, high long, low long")


def _copy(copies: int) -> Column:
    """Which of the copies a document's references meet."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(copies)).cast("int")


def _every_copy(copies: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))


def _unpack(tables) -> list[np.ndarray]:
    return [np.frombuffer(t, np.uint16).reshape(-1, cuckoo.SLOTS) for t in tables]


def _update(changes: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """One shard's filter with the changed lines added or removed."""
    shard = (changes if len(changes) else filters)["shard"].iloc[0]
    tables = _unpack(filters["tables"].iloc[0]) if len(filters) else []
    for step, change in ((cuckoo.insert, 1), (cuckoo.remove, -1)):
        own = changes[changes["change"] == change]
        if len(own):
            tables = step(tables, *(own[half].to_numpy().view(np.uint64) for half in KEY))
    return pd.DataFrame({"shard": [shard], "tables": [[t.tobytes() for t in tables]]})


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The references that pass their filter; the filters of a task come before its references."""
    filters: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        is_filter = batch["tables"].is_valid()
        for row in batch.filter(is_filter).select(["shard", "tables"]).to_pylist():
            filters[row["shard"]] = _unpack(row["tables"])
        lines = batch.filter(pa.compute.invert(is_filter))
        shard = lines["shard"].to_numpy()
        high, low = (lines[half].to_numpy().view(np.uint64) for half in KEY)
        order = np.argsort(shard, kind="stable")
        own, starts = np.unique(shard[order], return_index=True)
        passed = np.zeros(len(shard), dtype=bool)
        for number, rows in zip(own, np.split(order, starts[1:])):
            if number in filters:
                passed[rows] = cuckoo.contains(filters[number], high[rows], low[rows])
        yield lines.filter(pa.array(passed)).select(["doc_id", *KEY])


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the lines that other documents of ``index`` repeat.

    A line found in at least ``least_documents`` documents stays only in the one with the largest
    id. Returns ``document`` (the input row), ``kept`` (the text that is left, lines joined again),
    ``n_lines`` and ``n_dropped``. A null or empty text is one empty line. Documents with a null id
    stay whole; rows with the same id count as one document and lose the same lines.
    """
    least = index.least_chars

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, before, dropped = [], [], []
            for text, keys in zip(batch["text"], batch["keys"]):
                lines = (text.as_py() or "").split("\n")
                before.append(len(lines))
                if keys.is_valid:
                    lost = {np.array([k["high"], k["low"]], "<i8").tobytes() for k in keys.as_py()}
                    lines = [line for line in lines if line_key(line, least) not in lost]
                dropped.append(before[-1] - len(lines))
                kept.append("\n".join(lines))
            columns = [batch["document"], pa.array(kept, pa.string()), pa.array(before), pa.array(dropped)]
            yield pa.record_batch(columns, ["document", "kept", "n_lines", "n_dropped"])

    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long"))
    schema = f"document {rows.schema['document'].dataType.simpleString()}, kept string, n_lines long, n_dropped long"
    return rows.join(index.repeats(), "doc_id", "left").select("document", "document.text", "keys").mapInArrow(drop, schema)


def deduplicated_lines(docs: DataFrame, least_documents: int = 5, least_chars: int = 40) -> DataFrame:
    """``drop_repeated_lines`` over the lines of ``docs`` themselves."""
    index = LineIndex.empty(docs.sparkSession, least_documents=least_documents, least_chars=least_chars)
    return drop_repeated_lines(docs, index.insert(docs))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with the text that is left, with the columns of ``docs``; null texts stay null."""
    kept = F.when(F.col("document.text").isNotNull(), F.col("kept"))
    return deduplicated_lines(docs).select(F.col("document").withField("text", kept).alias("d")).select("d.*")
