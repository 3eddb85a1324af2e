"""Store token ids as wavelet matrices and answer queries from the stored form.

A shard holds the ids of consecutive documents.  Its ids are written bit by
bit, highest bit first: each plane holds one bit of every id, in an order in
which ids that agree so far stand together.  With counts of ones every 512
bits, single ids can be read, occurrences of an id counted and found, without
unpacking the shard.

Spark writes the shards as rows of a Parquet table, so a lost executor leaves
no partial file.  Documents are stored in ascending id order, each closed by
an end id; null and empty texts hold only that.  Repeated ids keep all their
rows; an empty table gives an empty table.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.staging import bounded_batches
from basketry.llm.tokens import pack_ids, word_encoder

END_ID = 2
#: A shard is closed after the document that takes it to this many tokens.
SHARD_TOKENS = 1 << 20

_HEADER = "<4sIQQ"  # mark, planes, tokens, documents
_MARK = b"WMT1"
_WORDS = 8  # 64-bit words between two counts
SHARD = "part int, tokens_before long, n_tokens long, first_doc long, content binary"


class TokenShard:
    """Ids and documents of one shard, read from its stored form."""

    def __init__(self, content: bytes):
        mark, planes, self.size, documents = struct.unpack_from(_HEADER, content)
        if mark != _MARK:
            raise ValueError("not a token shard")
        at = struct.calcsize(_HEADER)

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(content, kind, count, at)
            at += out.nbytes
            return out

        self.doc_ids, self.doc_tokens = take("<i8", documents), take("<i8", documents)
        self.zeros = take("<i8", planes)
        blocks = self.size // (64 * _WORDS) + 1
        self.planes = [(take("<u8", blocks * _WORDS), take("<u4", blocks)) for _ in range(planes)]

    @staticmethod
    def write(ids: np.ndarray, doc_ids: list[int], doc_tokens: list[int]) -> bytes:
        planes = max(1, int(ids.max(initial=0)).bit_length())
        blocks = len(ids) // (64 * _WORDS) + 1
        zeros, parts = [], []
        ids = ids.astype(np.uint16 if planes <= 16 else np.uint32)
        for plane in reversed(range(planes)):
            bits = (ids & ids.dtype.type(1 << plane)) != 0
            packed = np.zeros(blocks * _WORDS * 8, np.uint8)
            packed[:-(-len(ids) // 8)] = np.packbits(bits, bitorder="little")
            words = packed.view("<u8")
            ones = np.bitwise_count(words).reshape(-1, _WORDS).sum(1, dtype=np.uint32)
            parts += [words.tobytes(), (np.cumsum(ones, dtype=np.uint32) - ones).astype("<u4").tobytes()]
            zeros.append(len(ids) - int(ones.sum()))
            ids = np.concatenate([ids.take(np.flatnonzero(~bits)), ids.take(np.flatnonzero(bits))])
        head = struct.pack(_HEADER, _MARK, planes, len(ids), len(doc_ids))
        return b"".join([head, *(np.array(x, "<i8").tobytes() for x in (doc_ids, doc_tokens, zeros)), *parts])

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane][0].view(np.uint8), count=self.size, bitorder="little").view(bool)

    def _ones(self, plane: int, before: np.ndarray) -> np.ndarray:
        """Ones of the plane before each position."""
        words, counts = self.planes[plane]
        word = before >> 6
        first = word // _WORDS * _WORDS
        total = counts[word // _WORDS].astype(np.int64)
        for k in range(_WORDS):
            total += np.where(first + k < word, np.bitwise_count(words[np.minimum(first + k, len(words) - 1)]), 0)
        rest = words[word] & ((np.uint64(1) << (before & 63).astype(np.uint64)) - np.uint64(1))
        return total + np.bitwise_count(rest)

    def _select(self, plane: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Position of the nth bit of that value, from 0."""
        words, counts = self.planes[plane]
        before = counts.astype(np.int64)
        if not bit:
            before = np.arange(len(counts)) * 64 * _WORDS - before
        block = np.searchsorted(before, nth, "right") - 1
        inside = np.unpackbits(words.reshape(-1, _WORDS)[block].view(np.uint8), axis=1, bitorder="little") == bit
        return block * 64 * _WORDS + (np.cumsum(inside, 1) > (nth - before[block])[:, None]).argmax(1)

    def all(self) -> np.ndarray:
        """All ids in order, by undoing the planes from the last to the first."""
        ids = np.zeros(self.size, np.uint32)
        for place, plane in enumerate(reversed(range(len(self.planes)))):
            bits, zeros, above = self._bits(plane), self.zeros[plane], np.empty_like(ids)
            above[~bits] = ids[:zeros]
            above[bits] = ids[zeros:] | np.uint32(1 << place)
            ids = above
        return ids

    def read(self, positions: np.ndarray) -> np.ndarray:
        """The ids at some positions."""
        at, ids = np.asarray(positions, np.int64), np.zeros(len(positions), np.int64)
        for plane, (words, _) in enumerate(self.planes):
            bit = (words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._ones(plane, at)
            at, ids = np.where(bit, self.zeros[plane] + ones, at - ones), ids << 1 | bit
        return ids

    def _range(self, token: int) -> tuple[int, int]:
        low, high = 0, self.size
        if token >> len(self.planes):
            return 0, 0
        for plane, place in enumerate(reversed(range(len(self.planes)))):
            ones = self._ones(plane, np.array([low, high]))
            low, high = self.zeros[plane] + ones if token >> place & 1 else (low, high) - ones
        return int(low), int(high)

    def count(self, token: int) -> int:
        """Occurrences of an id."""
        low, high = self._range(token)
        return high - low

    def find(self, token: int) -> np.ndarray:
        """Positions of all occurrences of an id, ascending."""
        at = np.arange(*self._range(token))
        for place, plane in enumerate(reversed(range(len(self.planes)))):
            bit = token >> place & 1
            at = self._select(plane, bit, at - (self.zeros[plane] if bit else 0))
        return at


def write_shards(docs: DataFrame, vocabulary: str, path: str, key: str = "doc_id", text: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` and write their shards as a table at ``path``."""
    bounded_batches(docs.sparkSession)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, part = word_encoder(vocabulary), pack_ids([END_ID]), TaskContext.get().partitionId()
        doc_ids, ids, held, before = [], [], 0, 0

        def close() -> pd.DataFrame:
            content = TokenShard.write(np.frombuffer(b"".join(ids), "<u4"), doc_ids, [len(x) // 4 for x in ids])
            return pd.DataFrame({"part": [part], "tokens_before": before, "n_tokens": held, "first_doc": doc_ids[0], "content": [content]})

        for batch in batches:
            for doc_id, value in zip(batch["doc_id"].tolist(), batch["_text"]):
                doc_ids.append(doc_id)
                ids.append((encoder(value) if value else b"") + end)
                held += len(ids[-1]) // 4
                if held >= shard_tokens:
                    yield close()
                    doc_ids, ids, held, before = [], [], 0, before + held
        if doc_ids:
            yield close()

    kept = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("_text"))
    ordered = kept.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("_text"))
    ordered.mapInPandas(build, SHARD).write.parquet(path)


def read_documents(shards: DataFrame) -> DataFrame:
    """Every stored document with its place among all ids, its length and the CRC-32 of its ids."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for before, content in zip(batch["before"], batch["content"]):
                shard = TokenShard(content)
                ids, ends = shard.all().astype("<u4").tobytes(), np.cumsum(shard.doc_tokens)
                starts = ends - shard.doc_tokens
                yield pd.DataFrame({"doc_id": shard.doc_ids, "start": before + starts, "n_tokens": shard.doc_tokens,
                                    "ids_crc32": [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)]})

    return with_offsets(shards).select("before", "content").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def with_offsets(shards: DataFrame) -> DataFrame:
    """``shards`` with ``before``, the ids of all earlier shards."""
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))  # one row per writing task
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_parts"))
    return shards.join(F.broadcast(parts), "part").withColumn("before", F.col("_parts") + F.col("tokens_before"))
