"""Every text operator on nulls, empty and long texts, repeated rows, clashing column names and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardstream.llm import byte_bpe, decontamination, kneser_ney, pii, secret_scan, simhash, substring_dedup, token_files, toxicity
from cardstream.llm.storage import shared_folder

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen " * 3000
# the address is made up for the test
ROWS = [
    (1, "a plain text with a few words in it", 0.5, "x", 1),
    (1, "a plain text with a few words in it", 0.5, "x", 1),
    (2, None, None, None, None),
    (3, "", 0.0, "", 0),
    (4, " \n\t ", 0.0, "", 0),
    (5, LONG, 1.0, "y", 2),
    (None, "a row without an id, ada@example.org", 1.0, "z", 3),
    (None, None, None, None, None),
]
SCHEMA = "doc_id long, text string, score double, ids string, label int"


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    df = spark.createDataFrame(ROWS if request.param == "odd" else [], SCHEMA)
    for name in ("spans", "start", "fingerprint", "component_id", "n_tokens", "leaks", "value", "kept", "id", "key", "a", "b", "_hash", "_spans", "_kept", "_root", "_rows"):
        df = df.withColumn(name, F.lit("taken"))
    return df


def _tokens(docs):
    folder = shared_folder(docs.sparkSession, "test-tokens")
    token_files.write_tokens(byte_bpe.encode(docs, byte_bpe.vocabulary_file()), folder, end_id=2)
    return token_files.read_tokens(docs.sparkSession, folder)


@pytest.mark.parametrize(
    "operator",
    [
        simhash.near_duplicates,
        secret_scan.find_secrets,
        lambda d: toxicity.score(d, toxicity.train(d, label_column="label")),
        lambda d: decontamination.find_leaks(d, d.select(F.lit(1).alias("item_id"), "text")),
        lambda d: byte_bpe.decode(byte_bpe.encode(d, byte_bpe.vocabulary_file()), byte_bpe.vocabulary_file()),
        _tokens,
        lambda d: kneser_ney.score(d, kneser_ney.train(d)),
        substring_dedup.remove_repeats,
        pii.find_personal_data,
        pii.redact,
    ],
    ids=["simhash", "secrets", "toxicity", "leaks", "bpe", "token_files", "language_model", "passages", "personal_data", "redaction"],
)
def test_one_result_per_row(docs, operator):
    assert len(operator(docs).collect()) == docs.count()


def test_one_row_of_each_group_stays(docs):
    left = simhash.one_of_each_group(docs)
    assert left.columns == docs.columns
    # null, empty and blank texts are one group; the row without an id has a text of its own
    assert sorted((r.doc_id for r in left.collect()), key=str) == ([1, 2, 5, None] if docs.count() else [])


def test_redaction_changes_only_texts(docs):
    got = pii.redact(docs)
    assert got.columns == docs.columns
    want = [r.asDict() | {"text": r.text and r.text.replace("ada@example.org", "<email>")} for r in docs.collect()]
    assert sorted(map(str, want)) == sorted(str(r.asDict()) for r in got.collect())
