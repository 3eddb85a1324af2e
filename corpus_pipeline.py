"""Clean a document corpus and pack it into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table that is written
and read again before the next one: toxic documents go, one document of every
group of near duplicates stays, passages that occurred before are cut, secrets
are replaced, and what is left is packed into sequences of 2048 tokens.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import packing, repeats, secrets, shingle_join, toxicity
from basketry.llm.queries import read, vocabulary
from basketry.llm.staging import small_side, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; null and empty texts stay."""
    network = toxicity.train(docs, read(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(docs, network) < toxicity.THRESHOLD)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of similar ones, and all documents without words."""
    groups = shingle_join.similar_components(docs)
    copies = stage(groups.filter(groups["doc_id"] != groups["component_id"]).select("doc_id"), "copies")
    return docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that occurred before."""
    return repeats.with_length(repeats.remove_repeats(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets replaced by a mark."""
    return repeats.with_length(secrets.redact_secrets(docs, vocabulary("byte_bpe_50k.tiktoken")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document piece with its place in a sequence."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
