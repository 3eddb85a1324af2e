"""One report per text operator, each over the whole tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (byte_pieces, divergence, embedding_forest, language_model, packing, quality, repeats, secrets, shared_lines,
                          shingle_join, token_alignment, token_files, toxicity)
from basketry.llm.staging import in_training
from basketry.session import new_run_dir
from basketry.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and verdict of every embedding."""
    return embedding_forest.link_embeddings(read(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of the ids."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").filter(in_training("doc_id", 4))
    return toxicity.score_documents(docs, toxicity.train(docs, labels)).select(
        "doc_id", (~in_training("doc_id", 4)).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, by pattern and by token count."""
    return secrets.find_secrets(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, its host's record included."""
    return quality.apply_rules(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without bytes covered by earlier strings of 100 bytes."""
    return repeats.digest_remains(read(spark, folder, "documents"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by similar sets of five-word shingles."""
    return shingle_join.similar_components(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def byte_codec_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    return byte_pieces.digest_documents(read(spark, folder, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as wavelet matrices and read every document back."""
    path = new_run_dir(spark, "token-shards")
    token_files.write_shards(read(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), path)
    return token_files.read_documents(spark.read.schema(token_files.SHARD).parquet(path))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of the ids."""
    return language_model.score_documents(read(spark, folder, "documents"), in_training("doc_id", 7))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how common their pairs are."""
    return token_alignment.rate_links(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def shared_line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without long lines that at least five documents hold."""
    return shared_lines.drop_shared_lines(read(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Every source's distance from its language's other sources, and the terms that set it apart."""
    return divergence.compare_sources(read(spark, folder, "documents"))
