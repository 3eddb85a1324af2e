"""Document quality rules judged per document and per host.

Texts are measured in one pass.  A document fails on its own when it is very
short or mostly repeats itself.  Beyond that, rule failures are added up per
host, each host's failure rate is shrunk towards the rate of all hosts with a
beta prior fitted to them, and documents of hosts that fail too often go.

Null texts count as empty and fail; documents without a host are judged on
their own.  Repeated rows give repeated results; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import bounded_batches, stage
from basketry.llm.wordhash import WordHasher, mix, slices

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
#: A host goes when its shrunk failure rate is above this.
MAX_HOST_RATE = 0.5
#: Prior strength is kept in this range when hosts hardly differ or are very few.
PRIOR_STRENGTH = (2.0, 1000.0)

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeat_words(words: np.ndarray, width: int = WINDOW) -> int:
    """Words inside windows of ``width`` words that occur at least twice in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    h = np.zeros(n, np.uint64)
    for k in range(width):
        h = mix(h + words[k:k + n])
    order = np.argsort(h)
    same = h[order[1:]] == h[order[:-1]]
    if not same.any():
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts = np.flatnonzero(twice)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + width, -1)
    return int((np.cumsum(edge) > 0).sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher(lower=False)
    for batch in batches:
        texts = [t or "" for t in batch.pop("_text")]
        words, repeats = [], []
        for first, last in slices(texts):
            hashes, bounds = hasher(texts[first:last])
            words.append(np.diff(bounds))
            repeats += [repeat_words(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        batch["n_words"] = np.concatenate(words) if words else []
        batch["word_chars"] = [len(t) - sum(map(t.count, SPACES)) for t in texts]
        batch["n_symbols"] = [sum(map(t.count, SYMBOLS)) for t in texts]
        batch["n_dup_lines"] = [duplicate_lines(t) for t in texts]
        batch["n_repeat_words"] = repeats
        yield batch


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """``doc_id, host`` and the measures of each text."""
    bounded_batches(docs.sparkSession)
    kept = docs.select(F.col(key).alias("doc_id"), F.col(host).cast("string").alias("host"), F.col(text).alias("_text"))
    return kept.mapInPandas(_measure, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, host string, {MEASURES}")


def host_verdicts(judged: DataFrame) -> DataFrame:
    """Shrunk failure rate per host of ``(host, failed)`` rows.

    The beta prior has the mean of all documents and the strength that
    explains how far hosts' rates spread beyond sampling noise.
    """
    hosts = judged.filter("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    overall = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
                        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
                        F.avg(1 / F.col("n_docs")).alias("noise"))
    p, low, high = F.col("mean"), *PRIOR_STRENGTH
    between = F.col("spread") - p * (1 - p) * F.col("noise")
    strength = F.when(between > 0, F.least(F.greatest(p * (1 - p) / between - 1, F.lit(low)), F.lit(high))).otherwise(high)
    prior = overall.select(p, strength.alias("strength"))
    return hosts.crossJoin(F.broadcast(prior)).select(  # the prior is one row
        "host", "n_docs", "n_failed",
        ((F.col("n_failed") + p * F.col("strength")) / (F.col("n_docs") + F.col("strength"))).alias("host_rate"))


def apply_rules(docs: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures, ``base_failed``, the host's rate and ``kept`` for every document."""
    words = F.col("n_words")
    own = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words)
    symbols = F.col("n_symbols") > 0.1 * F.col("word_chars")
    lengths = ~(F.col("word_chars") / F.greatest(words, F.lit(1))).between(2, 20)
    measured = stage(measure(docs).withColumn("base_failed", own)
                     .withColumn("failed", F.col("base_failed") | symbols | lengths), "quality")
    hosts = host_verdicts(measured).select("host", "host_rate")
    return (measured.join(hosts, "host", "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("host_rate") > max_host_rate, F.lit(False))))
