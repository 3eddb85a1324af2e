"""Pack tokenised documents into fixed-length training sequences.

Documents are encoded whole and closed with an end id.  Only documents longer
than a sequence are cut: every piece but the first fills a sequence, and the
first holds the rest.  Pieces are then packed by vector best fit: each
sequence has room for so many tokens, so many documents and so much attention
(the sum of squared lengths), and a piece goes to the open sequence with the
smallest weighted residual that can take it in every respect.

Pieces are dealt to groups of bounded size that are packed side by side; each
group leaves at most a few sequences partly empty.  Null and empty texts hold
only the end id.  Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import bounded_batches, groups_for, lean, stage
from basketry.llm.tokens import byte_level_encoder, pack_ids

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces packed together in one task.
GROUP_PIECES = 8_000
#: Most documents and most attention of one sequence, as shares of what the tokens alone would allow.
DOCUMENT_SHARE, ATTENTION_SHARE = 1.0, 1.0
#: Weights of the residual tokens, documents and attention.
WEIGHTS = (1.0, 1e-3, 1e-3)

PIECES = "piece int, start long, length long, ids_crc32 long"


def cut(n: int, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """Start and length of the pieces of ``n`` tokens; only the first may be shorter than ``size``."""
    first = n % size or min(n, size)
    return [(0, first), *((start, size) for start in range(first, n, size))]


def best_fit(lengths: np.ndarray, size: int = SEQUENCE_TOKENS, max_documents: int | None = None,
             max_attention: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first."""
    room = np.array([size, max_documents or int(size * DOCUMENT_SHARE), max_attention or int(size**2 * ATTENTION_SHARE)], float)
    scale = np.sqrt(WEIGHTS) / room
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    shortest = lengths.min(initial=size)
    left = np.empty((len(lengths), 3))  # of the open sequences
    number = np.empty(len(lengths), np.int64)
    open_, made = 0, 0
    for i in order:
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        after = left[:open_] - need
        norm = np.where((after >= 0).all(1), ((after * scale) ** 2).sum(1), np.inf)
        best = int(norm.argmin()) if open_ else 0
        if not open_ or norm[best] == np.inf:
            best, open_ = open_, open_ + 1
            left[best], number[best] = room, made
            made += 1
        sequence[i], offset[i] = number[best], size - left[best, 0]
        left[best] -= need
        if left[best, 0] < shortest or left[best, 1] < 1:  # closed: the last open one takes its place
            open_ -= 1
            left[best], number[best] = left[open_], number[open_]
    return sequence, offset


def cut_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                  size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document, with the CRC-32 of their ids."""
    bounded_batches(docs.sparkSession)

    @lean
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = byte_level_encoder(vocabulary), pack_ids([END_ID])
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch["doc_id"], batch["_text"]):
                ids = (encoder(value) if value else b"") + end
                rows += [(doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                         for piece, (start, length) in enumerate(cut(len(ids) // 4, size))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kept = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text"))
    return kept.mapInPandas(encode, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, {PIECES}")


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``."""
    pieces = stage(cut_documents(docs, vocabulary, key, text, size), "pieces")
    groups = groups_for(pieces.count(), GROUP_PIECES)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)  # the same on every attempt
        sequence, offset = best_fit(group["length"].to_numpy(), size)
        first = group["_group"].to_numpy(np.int64) << 32
        return group.drop(columns="_group").assign(sequence_id=first + sequence, offset=offset)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    schema = f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, {PIECES}, sequence_id long, offset long"
    return dealt.groupBy("_group").applyInPandas(pack, schema)
