from __future__ import annotations

import corpus_pipeline
from conftest import data_dir


def test_stages_filter_and_keep_columns(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == [*docs.columns, "ids"]
    assert 0.6 * docs.count() < got.count() < docs.count()
    assert got.filter("octet_length(ids) = 0 and text <> ''").count() == 0
