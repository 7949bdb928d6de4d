"""Toxicity severity by cumulative-link ordinal regression over a text's word stems.

One weight per stem is shared by all severity thresholds: a document with total weight ``s`` has
grade ``k`` or above with probability ``sigmoid(s - threshold_k)``. The sum of these
probabilities is the expected severity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.labels import labelled_sample

GRADES = 3
# Thai to Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: a weight for each stem that counts, and the rising thresholds."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]


def stems_of(text: str | None) -> set[str]:
    """The first four and six letters of a text's words, and pieces of all of a longer word.

    Case and the punctuation around a word don't count. Stems catch inflected and compound forms,
    which whole words miss in most languages. Words of more than six letters also give every four
    letters in a row, so their later parts count as well. In scripts that put no spaces between
    words, a "word" is a whole sentence and its words are short: there, every two letters count.
    """
    words = {w.strip(".,;:!?\"'()[]*") for w in (text or "").lower().split()}
    stems = {w[:4] for w in words} | {w[:6] for w in words}
    stems.update(w[i : i + 4] for w in words if len(w) > 6 for i in range(1, len(w) - 3))
    if UNSPACED.search(text or ""):
        stems.update(w[i : i + 2] for w in words if UNSPACED.search(w) for i in range(len(w) - 1))
    return stems


def telling_stems(row: np.ndarray, column: np.ndarray, toxic: np.ndarray, least: float = 25.0) -> np.ndarray:
    """1 for stems that toxic texts use more, -1 for those they use less, 0 where it may be chance.

    ``row`` and ``column`` say which document holds which stem. ``least`` is the chi-squared value
    of a stem's two-by-two table that counts; 25 lets about one chance stem in two million pass.
    """
    n, n_toxic = len(toxic), toxic.sum()
    held = np.bincount(column)
    bad = np.bincount(column, toxic[row], len(held))
    excess = bad * n - held * n_toxic
    spread = np.maximum(1.0, held * (n - held) * float(n_toxic * (n - n_toxic)))
    return np.sign(excess) * (n * excess**2 / spread >= least)


def severity_grades(held: np.ndarray, toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Grades for labels that only say toxic or not: 0 for clean texts, 1 to ``grades`` for toxic.

    A toxic text's grade is its place among the toxic ones by ``held``, how many stems it holds
    that toxic texts use more, in ``grades`` equal parts; ties share the lower grade.
    """
    ranked = np.sort(held[toxic == 1])
    place = np.searchsorted(ranked, held, "left") / max(1, len(ranked))
    return np.where(toxic == 1, 1 + np.minimum(grades - 1, (place * grades).astype(int)), 0)


def fit_severity(sample: DataFrame, rounds: int = 300, penalty: float = 1e-4) -> SeverityModel:
    """Fit on ``sample``, a bounded frame of ``text`` and ``label`` (1: toxic, 0: not).

    Features are the telling stems, as 1 or 0. Executors find the stems; the driver fits. Without
    any toxic text, every severity is 0.
    """
    table = sample.mapInArrow(_stems, "stems array<string>, label int").toArrow().combine_chunks()
    toxic = table["label"].to_numpy()
    if not toxic.any():
        return SeverityModel({}, (50.0,) * GRADES)
    lists = table["stems"].combine_chunks()
    stems = lists.flatten().dictionary_encode()
    row, column = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy()), stems.indices.to_numpy()
    side = telling_stems(row, column, toxic)
    grade = severity_grades(np.bincount(row, side[column] > 0, len(toxic)), toxic)
    names = stems.dictionary.filter(pa.array(side != 0)).to_pylist()
    used, index = side[column] != 0, np.cumsum(side != 0) - 1
    weights, thresholds = _fit(row[used], index[column[used]], len(names), grade, rounds, penalty)
    return SeverityModel(dict(zip(names, weights.tolist())), tuple(thresholds.tolist()))


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stems = pa.array([list(stems_of(t)) for t in batch["text"].to_pylist()], pa.list_(pa.string()))
        yield pa.record_batch([stems, batch["label"]], ["stems", "label"])


def _fit(row, column, n_stems, grade, rounds, penalty):
    """Adam on the likelihood of the grades: each threshold is one logistic model on shared weights."""
    above = grade[:, None] > np.arange(GRADES)  # whether the grade passes each threshold
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    first = -np.log(share / (1 - share))
    # The first threshold and the steps between them: steps stay positive, so grades stay ordered.
    steps = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 0.05))])
    state = np.concatenate([np.zeros(n_stems), steps])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for t in range(1, rounds + 1):
        weights, steps = state[:n_stems], state[n_stems:]
        gaps = np.concatenate([steps[:1], np.exp(steps[1:])])
        score = np.bincount(row, weights[column], len(grade))
        error = 1 / (1 + np.exp(-(score[:, None] - np.cumsum(gaps)))) - above
        by_stem = np.bincount(column, error.sum(axis=1)[row], n_stems) / len(grade) + penalty * weights
        by_gap = -np.cumsum(error.mean(axis=0)[::-1])[::-1]
        gradient = np.concatenate([by_stem, by_gap * np.concatenate([[1.0], gaps[1:]])])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        state = state - 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return state[:n_stems], np.cumsum(np.concatenate([state[n_stems : n_stems + 1], np.exp(state[n_stems + 1 :])]))


def with_severity(docs: DataFrame, model: SeverityModel, column: str = "severity") -> DataFrame:
    """``docs`` with the expected severity of ``text``, from 0 (clean) to the highest grade.

    Null and empty texts score as texts without any known stem. ``column`` must be new.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def severity(texts):
        weights, thresholds = shared.value.weights, np.array(shared.value.thresholds)
        known = weights.keys()
        score = np.array([sum(map(weights.__getitem__, stems_of(t) & known)) for t in texts], dtype=float)
        return texts.__class__((1 / (1 + np.exp(np.minimum(thresholds - score[:, None], 500)))).sum(axis=1))

    return docs.withColumn(column, severity("text"))


def severity_of_documents(
    docs: DataFrame, labels: DataFrame, reject_at: float = 0.4, most_labelled: int = 8000
) -> DataFrame:
    """Every document's ``severity``, nearest ``grade`` and whether it is ``toxic``.

    Fits on at most ``most_labelled`` documents with a ``toxic`` label, then scores all documents.
    A document is toxic from an expected severity of ``reject_at``.
    """
    model = fit_severity(labelled_sample(docs, labels, "toxic", most_labelled))
    return with_severity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        "severity",
        F.round("severity").cast("int").alias("grade"),
        (F.col("severity") >= reject_at).alias("toxic"),
    )


def without_toxic(
    docs: DataFrame, labels: DataFrame, reject_at: float = 0.4, most_labelled: int = 8000
) -> DataFrame:
    """The documents below ``reject_at``, with the columns of ``docs``."""
    model = fit_severity(labelled_sample(docs, labels, "toxic", most_labelled))
    rows = docs.select(F.struct("*").alias("document"), "text")
    return with_severity(rows, model).where(F.col("severity") < reject_at).select("document.*")
