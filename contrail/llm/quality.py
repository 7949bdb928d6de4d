"""Text quality by a vote of the nearest labelled texts in a latent-semantic space.

Terms say what a text is made of: the shapes of its words (``Aa``, ``a,``, ``A!``), how often words
follow themselves, how varied they are and how long the lines run. A singular value decomposition
of the labelled texts' weighted term counts gives the space. The labelled vectors are broadcast,
and every document is compared with all of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.labels import labelled_sample

# Byte classes of word shapes: lower-case letters and all bytes beyond ASCII, capitals, digits,
# white space; any other byte stands for itself.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[ord("a") : ord("z") + 1] = SHAPES[128:] = ord("a")
SHAPES[ord("A") : ord("Z") + 1] = ord("A")
SHAPES[ord("0") : ord("9") + 1] = ord("0")
SHAPES[[9, 10, 11, 12, 13]] = ord(" ")


@dataclass(frozen=True)
class QualityModel:
    """The terms with their weights, the space, and the labelled vectors in it."""

    terms: dict[bytes, int]
    weights: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def terms_of(text: str | None) -> Counter:
    """How often a text has each term; an empty text has none but its measures."""
    text = text or ""
    kinds = SHAPES[np.frombuffer(text.encode(), np.uint8)]
    turns = np.ones(len(kinds), dtype=bool)
    turns[1:] = kinds[1:] != kinds[:-1]
    terms = Counter(kinds[turns].tobytes().split())
    words = text.split()
    n = max(1, len(words))
    for name, value in (
        (b"same as before", sum(map(eq, words, words[1:])) / n),
        (b"different", len(set(words)) / n ** 0.9),
        (b"line length", math.log2(n / (text.count("\n") + 1) + 1) / 10),
    ):
        terms[b"%s %d" % (name, min(10, round(10 * value)))] = n
    return terms


def _matrix(found: list[dict[bytes, int]], terms: dict[bytes, int], weights: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(found), len(terms)), dtype=np.float32)
    for row, own in enumerate(found):
        total = sum(own.values())
        for term in own.keys() & terms.keys():
            counts[row, terms[term]] = math.sqrt(own[term] / total)
    return counts * weights


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit_quality(sample: DataFrame, most_terms: int = 1000, dimensions: int = 24) -> QualityModel:
    """Fit on ``sample``, a bounded frame of ``text`` and ``label`` (1: good, 0: not).

    Executors count the terms; the driver gets the counts of the ``most_terms`` terms that most
    texts have. Without labelled texts every document scores 0.5.
    """
    counted = sample.mapInArrow(_counted, "label int, terms array<binary>, counts array<long>").toArrow()
    rows = [(r["label"], dict(zip(r["terms"], r["counts"]))) for r in counted.to_pylist()]
    held = Counter(term for _, terms in rows for term in terms)
    chosen = sorted(held, key=lambda t: (-held[t], t))[:most_terms]
    terms = {term: i for i, term in enumerate(chosen)}
    weights = np.array([math.log(1 + len(rows) / held[t]) for t in chosen], dtype=np.float32)
    counts = _matrix([found for _, found in rows], terms, weights)
    _, directions = np.linalg.eigh(counts.T @ counts)
    space = np.ascontiguousarray(directions[:, ::-1][:, :dimensions])
    return QualityModel(terms, weights, space, _unit(counts @ space), np.array([r[0] for r in rows], np.float32))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [terms_of(t) for t in batch["text"].to_pylist()]
        terms = pa.array([list(f) for f in found], pa.list_(pa.binary()))
        counts = pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))
        yield pa.record_batch([batch["label"], terms, counts], ["label", "terms", "counts"])


def with_quality(docs: DataFrame, model: QualityModel, neighbours: int = 15, column: str = "score") -> DataFrame:
    """``docs`` with the quality of ``text``, 0 to 1: the label of its nearest labelled texts.

    Neighbours vote with the eighth power of their cosine, so close ones decide. Null texts score
    as empty ones. ``column`` must be new.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        m, out, all_texts = shared.value, [], texts.tolist()
        k = min(neighbours, len(m.labels))
        for start in range(0, len(all_texts), 256):
            block = all_texts[start : start + 256]
            if not k:
                out.append(np.full(len(block), 0.5))
                continue
            alike = _unit(_matrix([terms_of(t) for t in block], m.terms, m.weights) @ m.space) @ m.vectors.T
            nearest = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(alike, nearest, 1).astype(float), 1e-3) ** 8
            out.append((votes * m.labels[nearest]).sum(axis=1) / votes.sum(axis=1))
        return texts.__class__(np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0))

    return docs.withColumn(column, score("text"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a quarter of all, by a hash of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def quality_of_documents(
    docs: DataFrame, labels: DataFrame, good_from: float = 0.7, most_labelled: int = 6000
) -> DataFrame:
    """Every document's quality ``score`` and whether it is good (``predicted`` 1) from ``good_from``.

    Learns from at most ``most_labelled`` labels that are not ``held_out``.
    """
    model = fit_quality(labelled_sample(docs, labels.where(~held_out()), "quality", most_labelled))
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= good_from).cast("int").alias("predicted")
    )
