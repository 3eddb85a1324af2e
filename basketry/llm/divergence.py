"""Compare the words of every source with those of its language's other sources.

A term counts if enough documents of its language hold it; that is found by an
exact count over all texts.  The kept terms are cut into shards, and a task per
shard gives its terms dense slots with a minimal perfect hash, which stores the
terms themselves so that unknown words are told apart.  The hashes are
broadcast, at most ``ROUND_TERMS`` terms at a time, and the texts are read again
to count the terms of every source by slot.  Each further round costs one more
reading of the texts, not more memory.

Shares are whole billionths with one occurrence added to every kept term.  Two
sources diverge by the sum, over all kept terms, of the squared difference of
their shares over the other's share.

Null texts, languages and sources count as empty ones.  Repeated rows count
repeatedly; an empty table gives none.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.staging import bounded_batches, stage

#: Documents of a language that must hold a term, and terms reported for a source.
LEAST_DOCUMENTS, TOP_TERMS = 3, 200
SCALE = 1_000_000_000

#: Terms broadcast at a time, counts (terms times sources) of one shard, and terms a task remembers before it passes them on.
ROUND_TERMS, SHARD_COUNTS, REMEMBERED = 8_000_000, 2_000_000, 400_000

#: Lower-cases A to Z and turns every other ASCII character into a space.
LETTERS = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and of characters outside ASCII, in UTF-8."""
    return text.encode().translate(LETTERS).split() if text else []


def hashes(words: list[bytes]) -> np.ndarray:
    """Two 64-bit numbers for every word, as rows."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), "<u8").reshape(-1, 2)


class PerfectHash:
    """Gives n known words the slots 0 to n - 1, and any other word -1.

    Words that are alone at their bit of a level take it; the others go on to
    the next, smaller level.  A slot is the number of bits taken before it.
    """

    def __init__(self, words: list[bytes]):
        left, self.levels = hashes(words), []
        while len(left):
            at = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            self.levels.append(alone)
            left = left[~alone[at]]
        self._count()
        self.words = [b""] * len(words)
        for slot, word in zip(self._slots(words), words):
            self.words[slot] = word

    @staticmethod
    def _places(pairs: np.ndarray, level: int, size: int) -> np.ndarray:
        h = pairs[:, 0] + np.uint64(2 * level + 1) * pairs[:, 1]
        return ((h ^ (h >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _count(self) -> None:
        ends = np.cumsum([0, *(int(level.sum()) for level in self.levels)])
        self._before = [np.cumsum(level, dtype=np.int32) + (end - 1) for level, end in zip(self.levels, ends)]

    def _slots(self, words: list[bytes]) -> np.ndarray:
        pairs, slots = hashes(words), np.full(len(words), -1, np.int64)
        left = np.arange(len(words))
        for number, (level, before) in enumerate(zip(self.levels, self._before)):
            at = self._places(pairs[left], number, len(level))
            hit = level[at]
            slots[left[hit]] = before[at[hit]]
            left = left[~hit]
        return slots

    def __call__(self, words: list[bytes]) -> np.ndarray:
        slots = self._slots(words)
        return np.array([slot if slot >= 0 and self.words[slot] == word else -1 for slot, word in zip(slots.tolist(), words)], np.int64)

    def dump(self) -> tuple[bytes, bytes, bytes]:
        """The levels' sizes, their bits and the words by slot."""
        return (np.array([len(level) for level in self.levels], "<i8").tobytes(), np.packbits(np.concatenate(self.levels)).tobytes(), b" ".join(self.words))

    @classmethod
    def load(cls, sizes: bytes, bits: bytes, words: bytes) -> PerfectHash:
        table, sizes = cls.__new__(cls), np.frombuffer(sizes, "<i8")
        table.levels = np.split(np.unpackbits(np.frombuffer(bits, np.uint8), count=sizes.sum()).view(bool), np.cumsum(sizes)[:-1])
        table._count()
        table.words = words.split(b" ")
        return table


def shard_of(words: list[bytes], shards: int) -> np.ndarray:
    return (hashes(words)[:, 1] >> np.uint64(20)).astype(np.int64) % shards


def shares(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / (total + kept)), by long division so that nothing overflows."""
    whole, rest = np.divmod(counts + 1, total + kept)
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, total + kept)
        whole = whole * 1000 + step
    return whole + 1


def squared_gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def kept_terms(texts: DataFrame) -> DataFrame:
    """``lang, term`` for every term in enough documents of its language."""
    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                documents.update([(lang, term) for term in set(terms(text))])
                if len(documents) > REMEMBERED:
                    yield flat(documents)
                    documents.clear()
        yield flat(documents)

    def flat(documents: Counter) -> pd.DataFrame:
        return pd.DataFrame([(*key, n) for key, n in documents.items()], columns=["lang", "term", "n"])

    return (texts.select("lang", "text").mapInPandas(held, "lang string, term binary, n long")
            .groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_DOCUMENTS).select("lang", "term"))


def count_slots(texts: DataFrame, tables: DataFrame, shards: int) -> DataFrame:
    """``lang, source, shard, slots, counts``: packed counts of the given shards' terms, several rows a source."""
    rows = {(r["lang"], r["shard"]): (r["sizes"], r["bits"], r["words"]) for r in tables.toLocalIterator()}
    shared = texts.sparkSession.sparkContext.broadcast(rows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = {key: PerfectHash.load(*table) for key, table in shared.value.items()}
        found = defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                found[lang, source].update(terms(text))
            if sum(map(len, found.values())) > REMEMBERED:
                yield from slotted(found, tables)
                found.clear()
        yield from slotted(found, tables)

    def slotted(found: dict, tables: dict) -> Iterator[pd.DataFrame]:
        out = []
        for (lang, source), counter in found.items():
            words, counts = np.array(list(counter), object), np.fromiter(counter.values(), np.int64, len(counter))
            shard = shard_of(list(counter), shards)
            order = np.argsort(shard, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                if len(rows) and (table := tables.get((lang, int(shard[rows[0]])))):
                    slots = table(words[rows].tolist())
                    known = slots >= 0
                    out.append((lang, source, int(shard[rows[0]]), slots[known].astype("<u4").tobytes(), counts[rows][known].astype("<i8").tobytes()))
        yield pd.DataFrame(out, columns=["lang", "source", "shard", "slots", "counts"])

    return texts.mapInPandas(count, "lang string, source string, shard int, slots binary, counts binary")


def compare_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank``.

    Part ``pair`` ranks every other source of the language by divergence, and
    part ``term`` the terms that a source uses more than its language does.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    texts = docs.select(*[F.coalesce(F.col(column), F.lit("")).alias(name) for column, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    groups = stage(texts.select("lang", "source").distinct(), "sources")
    kept = stage(kept_terms(texts), "kept-terms")
    sizes = stage(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept")), "kept-sizes")
    total, largest = sizes.agg(F.coalesce(F.sum("kept"), F.lit(0)), F.coalesce(F.max("kept"), F.lit(0))).first()
    widest = groups.groupBy("lang").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    shards = max(1, -(-largest * widest // SHARD_COUNTS))

    @F.pandas_udf("int")
    def shard(words: pd.Series) -> pd.Series:
        return pd.Series(shard_of(words.tolist(), shards))

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, len(group), *PerfectHash(group["term"].tolist()).dump())], columns=["lang", "shard", "terms", "sizes", "bits", "words"])

    tables = stage(kept.withColumn("shard", shard("term")).groupBy("lang", "shard")
                   .applyInPandas(build, "lang string, shard int, terms int, sizes binary, bits binary, words binary"), "term-shards")

    def add_up(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dense = None
        for batch in batches:
            for terms_here, slots, counts in zip(batch["terms"], batch["slots"], batch["counts"]):
                dense = np.zeros(terms_here, np.int64) if dense is None else dense
                dense[np.frombuffer(slots, "<u4")] += np.frombuffer(counts, "<i8")
        yield pd.DataFrame([(*key, dense.tobytes(), int(dense.sum()))], columns=["lang", "source", "shard", "counts", "total"])

    each = max(1, ROUND_TERMS * shards // max(1, total))
    counted = None
    for first in range(0, shards if total else 0, each):
        part = count_slots(texts, tables.filter(F.col("shard").between(first, first + each - 1)), shards)
        counted = part if counted is None else counted.unionByName(part)
    if counted is None:
        counted = spark.createDataFrame([], "lang string, source string, shard int, slots binary, counts binary")
    counts = stage(counted.join(tables.select("lang", "shard", "terms"), ["lang", "shard"]).groupBy("lang", "source", "shard")
                   .applyInPandas(add_up, "lang string, source string, shard int, counts binary, total long"), "source-counts")
    totals = (groups.join(counts.groupBy("lang", "source").agg(F.sum("total").alias("total")), ["lang", "source"], "left")
              .join(sizes, "lang").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "kept"))
    # Every source of a language meets every shard, also those of whose terms it has none.
    dense = (totals.join(tables.select("lang", "shard"), "lang").join(counts.drop("total"), ["lang", "source", "shard"], "left")
             .unionByName(tables.selectExpr("lang", "CAST(NULL AS STRING) AS source", "0L AS total", "0L AS kept", "shard", "words AS counts")))

    def gaps(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lang, own = key[0], group["source"].isna()
        words = group["counts"][own].iloc[0].split(b" ")
        group = group[~own]
        kept, totals = int(group["kept"].iloc[0]), group["total"].astype(np.int64).tolist()
        counts = [np.zeros(len(words), np.int64) if c is None else np.frombuffer(c, np.int64) for c in group["counts"]]
        everyone = shares(sum(counts), sum(totals), kept)
        own = [shares(c, n, kept) for c, n in zip(counts, totals)]
        out = []
        for i, (source, p) in enumerate(zip(group["source"], own)):
            out += [(lang, source, "pair", other.encode(), int(squared_gap(p, q).sum())) for j, (other, q) in enumerate(zip(group["source"], own)) if i != j]
            more = np.flatnonzero((counts[i] > 0) & (p > everyone))
            value = squared_gap(p[more], everyone[more])
            best = sorted(zip((-value).tolist(), map(words.__getitem__, more)))[:TOP_TERMS]
            out += [(lang, source, "term", word, -gap) for gap, word in best]
        return pd.DataFrame(out, columns=["lang", "source", "part", "item", "value"])

    found = stage(dense.groupBy("lang", "shard").applyInPandas(gaps, "lang string, source string, part string, item binary, value long"), "gaps")
    found = found.withColumn("item", F.col("item").cast("string"))
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.join(other, "lang").filter("source != item")
             .join(found.filter("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    ranked = pairs.unionByName(found.filter("part = 'term'")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
