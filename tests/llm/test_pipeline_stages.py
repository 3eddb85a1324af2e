"""What each stage of the corpus pipeline keeps, cuts and returns, on made-up documents."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghij", k=5)) for _ in range(3000)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


PASSAGE = prose(60)
# The key is made up for the test.
KEY = "AKIA" + "Q7XJ2MZP4LKD9TRW"
TEXTS = {1: prose(80), 3: f"{prose(50)} {PASSAGE} {prose(50)}", 4: f"{prose(50)} {PASSAGE} {prose(50)}", 5: f"{prose(30)} {KEY} {prose(30)}",
         6: None, 7: "", 8: " \n ", 9: prose(3000)}
TEXTS[2] = TEXTS[1] + " end"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a column named like one of the labels."""
    rows = [(i, text, "en", "site", len(text or ""), "own") for i, text in sorted(TEXTS.items())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxic string")


def texts(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_one_of_similar_documents_stays(spark, docs):
    out = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert out.columns == docs.columns
    assert texts(out) == {i: t for i, t in TEXTS.items() if i != 2}


def test_later_copies_of_a_passage_are_cut(spark, docs):
    out = corpus_pipeline.cut_repeats(spark, docs.where("doc_id != 2"), "")
    got = texts(out)
    assert out.columns == docs.columns and PASSAGE in got[3] and PASSAGE not in got[4]
    assert len(got[4]) <= len(TEXTS[4]) - len(PASSAGE)
    assert all((got[i] or "") == (TEXTS[i] or "") for i in TEXTS if i not in (2, 4))


def test_secrets_are_hidden_and_all_else_stays(spark, docs):
    out = corpus_pipeline.hide_secrets(spark, docs, "")
    got, (before, after) = texts(out), TEXTS[5].split(KEY)
    assert out.columns == docs.columns
    assert KEY not in got[5] and got[5].startswith(before) and got[5].endswith(after)
    assert all((got[i] or "") == (TEXTS[i] or "") for i in TEXTS if i != 5)


def test_every_document_is_packed(spark, docs):
    rows = corpus_pipeline.pack(spark, docs, "").collect()
    assert {r["doc_id"] for r in rows} == set(TEXTS)
    filled = {}
    for r in rows:
        filled[r["sequence_id"]] = filled.get(r["sequence_id"], 0) + r["length"]
    assert max(filled.values()) <= 2048


def test_toxic_documents_go_whatever_other_columns_say(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("toxic", F.lit("own"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    gone = docs.select("doc_id").subtract(kept.select("doc_id")).join(labels, "doc_id")
    toxic, clean = gone.where("label = 1").count(), gone.where("label = 0").count()
    assert toxic > 0.5 * labels.where("label = 1").count() and clean < 0.05 * labels.where("label = 0").count()
