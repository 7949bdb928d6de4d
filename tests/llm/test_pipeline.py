"""The stages run one after the other, on the sample tables and on odd ones."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns_of_documents(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        assert 0.5 * n < docs.count() <= n
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
