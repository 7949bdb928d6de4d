"""Toxicity and quality on held-out texts, and on odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm.quality import quality_of_documents
from contrail.llm.toxicity import _fit, severity_of_documents, without_toxic


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    docs, labels = [], []
    for i in range(900):
        text, toxic, good = rng.choices(words, k=rng.randint(5, 80)), int(rng.random() < 0.2), int(rng.random() < 0.8)
        if toxic:
            for _ in range(rng.randint(2, 6)):
                text.insert(rng.randrange(len(text)), "zork" + rng.choice(["", "s", "ing"]))
        docs.append((i, " ".join(text if good else [w + "%%%" for w in text])))
        labels.append((i, good, toxic))
    docs += [(900, None), (901, ""), (902, "word " * 200_000), (None, "zork zork")]
    labels += [(900, None, None), (None, 1, 1)]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxic_documents_are_found(tables):
    docs, labels = tables
    known = labels.where("doc_id % 2 = 0")
    got = severity_of_documents(docs, known)
    assert got.count() == docs.count()
    other = got.join(labels.where("doc_id % 2 = 1").withColumnRenamed("toxic", "label"), "doc_id")
    right = other.agg(F.avg((F.col("toxic") == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.97
    left = without_toxic(docs.withColumn("severity", F.lit("x")), known)
    assert left.columns == ["doc_id", "text", "severity"]
    assert {900, 901, 902} <= {r["doc_id"] for r in left.collect()}


@pytest.mark.parametrize("alphabet, bad", [("天地人山川日月水火木金土", "毒罵"), ("abcdefgh", "zork")])
def test_toxic_words_inside_unspaced_sentences_are_found(spark, alphabet, bad):
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(600):
        sentence, toxic = "".join(rng.choices(alphabet, k=60)), int(i % 4 < 2)
        place = rng.randint(20, 40)
        docs.append((i, sentence[:place] + bad * toxic + sentence[place:]))
        labels.append((i, toxic))
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = severity_of_documents(docs, labels.where("doc_id % 2 = 0")).join(labels.withColumnRenamed("toxic", "label"), "doc_id")
    assert got.where("doc_id % 2 = 1 and toxic != (label = 1)").count() == 0


def test_quality_of_held_out_documents(tables):
    docs, labels = tables
    got = quality_of_documents(docs, labels)
    assert got.count() == docs.count() and got.where("score is null or score < 0 or score > 1").count() == 0
    tested = got.where("held_out").join(labels, "doc_id").where("quality is not null")
    assert tested.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97


def test_without_labels_or_documents(tables):
    docs, labels = tables
    assert without_toxic(docs, labels.limit(0)).count() == docs.count()
    assert {r["score"] for r in quality_of_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert severity_of_documents(docs.limit(0), labels).count() == quality_of_documents(docs.limit(0), labels).count() == 0


def test_thresholds_rise_with_the_grades():
    grade = np.repeat([0, 1, 2, 3], 50)
    row = np.repeat(np.arange(200), grade)
    _, thresholds = _fit(row, np.concatenate([np.arange(g) for g in grade]).astype(int), 3, grade, 200, 1e-4)
    assert (np.diff(thresholds) > 0).all()
