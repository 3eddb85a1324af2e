"""Drop lines that many documents share, and keep each of them in one document.

Lines are compared without white space at their ends and without the case of
A to Z.  A first reading of the texts fills two Bloom filters, one for lines
seen once and one for lines seen again.  The second reading asks the latter:
only lines that were probably seen again are shuffled, as 128-bit
cryptographic digests, and counted exactly.

The filters are made in segments, each merged by its own task, and grow with
the number of lines up to ``MOST_BITS``, so the broadcast is bounded.  Beyond
about that many lines they let more single lines through to the exact count,
which then carries the load with 16 bytes a line; results stay the same.

Null and empty texts are one empty line.  Rows with the same id count as
documents of their own, and all of them keep a line if their id is the
largest.  Documents without an id keep their lines.  An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import bounded_batches, small_side, stage

#: Lines of at least this many characters go if at least this many documents hold them.
LETTERS, DOCUMENTS = 40, 5

#: Bits of filter for every long line, at most in all, and in one segment.
LINE_BITS, MOST_BITS, SEGMENT_BITS = 16, 1 << 30, 1 << 23

SPACES = " \t\n\v\f\r"


def digest(line: str) -> bytes | None:
    """What tells a long line from others; none for a short one."""
    line = line.strip(SPACES)
    return blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= LETTERS else None


def digests(texts: pd.Series) -> tuple[np.ndarray, list[bytes]]:
    """Row numbers and digests of all long lines, each once a text."""
    rows, found = [], []
    for row, text in enumerate(texts):
        if text and len(text) >= LETTERS:
            own = set(map(digest, text.split("\n")))
            own.discard(None)
            rows += [row] * len(own)
            found += own
    return np.array(rows, np.int64), found


def places(found: list[bytes], bits: int) -> np.ndarray:
    """Two different bits of the filter, as a row, for every digest."""
    halves = np.frombuffer(b"".join(found), "<u8").reshape(-1, 2)
    first = halves[:, 0] % np.uint64(bits)
    # The second stays in the segment of the first.
    step = halves[:, 1] % np.uint64(SEGMENT_BITS - 1) + np.uint64(1)
    start = first - first % np.uint64(SEGMENT_BITS)
    return np.stack([first, start + (first - start + step) % np.uint64(SEGMENT_BITS)], 1).astype(np.int64)


def seen_again(texts: DataFrame, bits: int) -> np.ndarray:
    """The filter of lines that at least two documents hold, eight bits a byte."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, times = np.unique(places(digests(batch["_text"])[1], bits), return_counts=True)
            segment = at // SEGMENT_BITS
            cuts = np.flatnonzero(np.diff(segment)) + 1
            at = (at % SEGMENT_BITS).astype("<u4")
            yield pd.DataFrame([(int(s[0]), a.tobytes(), a[t > 1].tobytes())
                                for s, a, t in zip(np.split(segment, cuts), np.split(at, cuts), np.split(times, cuts)) if len(s)],
                               columns=["segment", "once", "again"])

    def merge(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, again = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
        for batch in batches:
            for held, repeated in zip(batch["once"], batch["again"]):
                held = np.frombuffer(held, "<u4")
                again[held[once[held]]] = True
                again[np.frombuffer(repeated, "<u4")] = True
                once[held] = True
        yield pd.DataFrame({"segment": [int(key[0])], "bits": [np.packbits(again).tobytes()]})

    marks = texts.select("_text").mapInPandas(mark, "segment int, once binary, again binary")
    filled = np.zeros(bits // 8, np.uint8)
    for row in marks.groupBy("segment").applyInPandas(merge, "segment int, bits binary").toLocalIterator():
        first = row["segment"] * SEGMENT_BITS // 8
        filled[first:first + SEGMENT_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return filled


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: what is left of every text, and its lines before and gone."""
    spark = docs.sparkSession
    bounded_batches(spark)
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    lines = texts.agg(F.sum(F.expr(f"size(filter(split(_text, '\\n'), x -> char_length(x) >= {LETTERS}))"))).first()[0] or 0
    segments = -(-min(max(lines, 1) * LINE_BITS, MOST_BITS) // SEGMENT_BITS)
    shared = spark.sparkContext.broadcast(seen_again(texts, segments * SEGMENT_BITS))

    def suspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        again = shared.value
        for batch in batches:
            rows, found = digests(batch["_text"])
            at = places(found, len(again) * 8)
            hit = (again[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(1)
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[rows[hit]].to_numpy(), "line": [found[i] for i in np.flatnonzero(hit)]})

    suspects = stage(texts.filter("doc_id IS NOT NULL").mapInPandas(suspect, f"doc_id {id_type}, line binary"), "suspected-lines")
    repeated = stage(suspects.groupBy("line").agg(F.count(F.lit(1)).alias("_n"), F.max("doc_id").alias("_keeper"))
                     .filter(F.col("_n") >= DOCUMENTS).select("line", "_keeper"), "shared-lines")
    gone = stage(suspects.join(small_side(repeated), "line").filter("doc_id != _keeper")
                 .groupBy("doc_id").agg(F.collect_set("line").alias("_gone")), "lines-to-drop")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rest(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for text, lines_gone in zip(texts, gone):
            text = text or ""
            if lines_gone is None:
                out.append((text, text.count("\n") + 1, 0))
                continue
            lines, lines_gone = text.split("\n"), set(lines_gone)
            left = [line for line in lines if digest(line) not in lines_gone]
            out.append(("\n".join(left), len(lines), len(lines) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return texts.join(small_side(gone, "size(_gone)"), "doc_id", "left").select("doc_id", rest("_text", "_gone").alias("_rest")).select("doc_id", "_rest.*")
