"""Join documents whose word-shingle sets are similar, exactly and without all pairs.

Two sets with a Jaccard similarity of at least 75 percent differ in at most a
seventh of their summed sizes.  The sketch of a set divides all possible
shingles into parts and keeps, for every part, the exclusive-or of its
shingles' hashes.  One differing shingle changes one part, so the number of
differing parts is at most the number of differing shingles.  With more parts
than similar sets can differ in, similar sets agree on some part.  The number
of parts follows the size: sets are sketched for their own size band and for
the next smaller one, where their smaller partners are.

Sets often agree on more parts than they must.  Every set therefore drops its
most frequent parts, as many as it can spare; what a stock phrase contributes
goes, and no similar pair is lost.  The few sets that fill too few parts also
bring their first single shingles, of which similar sets always share one.

What agrees is gathered into clusters, and inside a cluster sets are compared
exactly, after a cheap test with short parity sketches.  Copies within a batch
are collapsed beforehand, and clusters too large for one task are compared in
pairs of blocks.

Null and empty texts have no shingles and link with nothing.  Rows that repeat
an id are one document to the links and stay rows of the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.llm.staging import bounded_batches, deal, groups_for, lean, small_side, stage
from basketry.llm.wordhash import WordHasher, mix, shingles, slices

SHINGLE_WORDS = 5
#: Similar: 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Parts per possible difference; more parts leave more frequent ones to drop.
SPARE_PARTS = 1.5
#: Part values that meet in one group, and characters of text compared in one task.
GROUP_KEYS, GROUP_CHARS = 3_000_000, 8 << 20
#: Bits of the sketches compared inside clusters.
SKETCH_BITS = 1024


def bands(longest: int) -> np.ndarray:
    """First size of every band; a set's similar sets are in its own band and the two beside it."""
    starts = [1]
    while starts[-1] <= longest:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * 100 // PERCENT + 1))
    return np.array(starts)


def differences(smaller: int) -> int:
    """Most shingles by which a set of this size and a similar one of at least its size differ."""
    total = smaller + smaller * 100 // PERCENT
    return total * (100 - PERCENT) // (100 + PERCENT)


def part_keys(shingle_set: np.ndarray, band: int, starts: np.ndarray) -> tuple[np.ndarray, int]:
    """Keys of a set for one band, and how many of them it may drop."""
    most = differences(int(starts[band + 1]) - 1)
    parts = max(1, int(SPARE_PARTS * (most + 1)))
    if most == 0:
        return mix(np.bitwise_xor.reduce(shingle_set, keepdims=True) + np.uint64(band)), 0
    part = (shingle_set >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)  # ascending, as the set is
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    keys = mix(np.bitwise_xor.reduceat(shingle_set, first) + (part[first] << np.uint64(10)) + np.uint64(band))
    spare = len(keys) - most - 1
    if spare < 0:
        prefix = shingle_set[:len(shingle_set) - -(-len(shingle_set) * PERCENT // 100) + 1]
        keys = np.concatenate([keys, mix(prefix ^ np.uint64(2**63 + band))])
    return keys, max(spare, 0)


def sets_of(hasher: WordHasher, texts: list[str | None]) -> Iterator[np.ndarray]:
    for first, last in slices(texts):
        hashes, bounds = hasher(texts[first:last])
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield shingles(hashes[a:b], SHINGLE_WORDS)


DOCUMENT = "doc_id long, n_shingles long, twin long"
#: ``level`` is a band and, from the seventh bit on, how many of its keys the document may drop.
KEYS = "part int, keys binary, docs binary, level binary"
BAND_BITS = 6


def describe(texts: DataFrame) -> DataFrame:
    """Set size of every document and the first document of its batch with the same set."""
    @lean
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            seen, rows = {}, []
            for doc_id, found in zip(batch["doc_id"].tolist(), sets_of(hasher, batch["_text"].tolist())):
                mark = (len(found), int(np.bitwise_xor.reduce(found)), int(found.sum())) if len(found) else doc_id
                rows.append((doc_id, len(found), seen.setdefault(mark, doc_id)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "twin"])

    return texts.mapInPandas(read, DOCUMENT)


def shared_keys(texts: DataFrame, longest: int, groups: int) -> DataFrame:
    """``key, doc_id, level, times`` for every key that several documents have.

    Groups are bounded, so half of a key is enough to tell keys apart in one:
    a rare mistake only adds a comparison.
    """
    starts = bands(longest * 100 // PERCENT + 2)

    @lean
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            seen, keys, docs, levels = set(), [], [], []
            for doc_id, found in zip(batch["doc_id"].tolist(), sets_of(hasher, batch["_text"].tolist())):
                mark = (len(found), int(np.bitwise_xor.reduce(found)), int(found.sum()))
                if len(found) == 0 or mark in seen:
                    continue
                seen.add(mark)
                own = int(np.searchsorted(starts, len(found), "right")) - 1
                for band in (own, own - 1):
                    if band == own or band >= 0 and 100 * (starts[own] - 1) >= PERCENT * len(found):
                        values, spare = part_keys(found, band, starts)
                        keys.append(values)
                        docs.append(np.full(len(values), doc_id, "<i8"))
                        levels.append(np.full(len(values), spare << BAND_BITS | band, "<u4"))
            if keys:
                keys, docs, levels = map(np.concatenate, (keys, docs, levels))
                yield deal(keys, groups, {"keys": keys.astype("<u4"), "docs": docs, "level": levels})

    @lean
    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        keys, docs, level = (np.concatenate([np.frombuffer(x, kind) for x in group[name]])
                             for name, kind in (("keys", "<u4"), ("docs", "<i8"), ("level", "<u4")))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        times = np.repeat(np.diff(np.append(first, len(keys))), np.diff(np.append(first, len(keys))))
        kept = times > 1
        return pd.DataFrame({"key": keys[kept].astype(np.int64) | int(group["part"].iloc[0]) << 32, "doc_id": docs[order][kept],
                             "level": level[order][kept], "times": times[kept]})

    return texts.mapInPandas(spread, KEYS).groupBy("part").applyInPandas(repeated, "key long, doc_id long, level long, times long")


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For every set, the index of the first set it is connected to by similar pairs."""
    sizes, label = np.array([len(s) for s in sets]), np.arange(len(sets))
    sketch = np.zeros((len(sets), SKETCH_BITS // 8), np.uint8)
    for row, found in zip(sketch, sets):
        bits = np.bincount((found % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
        row[:] = np.packbits(bits.astype(np.uint8))
    sketch = sketch.view(np.uint64)
    for i in range(1, len(sets)):
        most = (sizes[:i] + sizes[i]) * (100 - PERCENT) // (100 + PERCENT)
        open_ = np.flatnonzero((label[:i] != label[i]) & (np.abs(sizes[:i] - sizes[i]) <= most))
        near = open_[np.bitwise_count(sketch[open_] ^ sketch[i]).sum(1) <= most[open_]]
        for j in near:
            if label[j] != label[i]:
                place = np.searchsorted(sets[j], sets[i])
                both = int((sets[j][np.minimum(place, len(sets[j]) - 1)] == sets[i]).sum())
                if 100 * both >= PERCENT * (sizes[i] + sizes[j] - both):
                    label[label == max(label[i], label[j])] = min(label[i], label[j])
    return label


def compare(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar documents within ``clusters (id, component)``."""
    members = stage(texts.join(small_side(clusters), texts["doc_id"] == clusters["id"]).select("doc_id", "component", "_text"), "clusters")
    sizes = members.groupBy("component").agg(F.sum(F.length("_text")).alias("_chars"))
    total = sizes.agg(F.coalesce(F.sum("_chars"), F.lit(0))).first()[0]
    blocks = F.ceil(F.col("_chars") / GROUP_CHARS).cast("int")
    dealt = members.join(sizes.select("component", blocks.alias("_blocks")), "component")
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int")
    # A small cluster shares its task with others; a large one has a task for every pair of its blocks.
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    dealt = dealt.withColumn("_own", own).withColumn("_other", other).withColumn("task", F.when(
        F.col("_blocks") <= 1, F.pmod(F.xxhash64("component"), F.lit(groups_for(total, GROUP_CHARS)))).otherwise(
        F.xxhash64("component", F.least("_own", "_other"), F.greatest("_own", "_other"))))

    @lean
    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["component", "doc_id"], ignore_index=True)
        sets, a, b = list(sets_of(WordHasher(), group["_text"].tolist())), [], []
        ids, cluster = group["doc_id"].to_numpy(), group["component"].to_numpy()
        first = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1]]))
        for start, end in zip(first, np.append(first[1:], len(cluster))):
            root = linked(sets[start:end])
            a.append(ids[start:end])
            b.append(ids[start:end][root])
        a, b = np.concatenate(a), np.concatenate(b)
        return pd.DataFrame({"a": a[a != b], "b": b[a != b]})

    return dealt.select("task", "component", "doc_id", "_text").groupBy("task").applyInPandas(link, "a long, b long")


def similar_components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document; a component is named by its smallest id."""
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("_text"))
    described = stage(describe(texts), "shingle-sets")
    size = described.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)).alias("all"), F.coalesce(F.max("n_shingles"), F.lit(1)).alias("longest")).first()
    shared = shared_keys(texts, size["longest"], groups_for(size["all"], GROUP_KEYS))

    # Of the parts that a document can spare in a band, the most frequent go.
    by_band = Window.partitionBy("doc_id", "level").orderBy(F.desc("times"), "key")
    needed = stage(shared.withColumn("_rank", F.row_number().over(by_band))
                   .filter(F.col("_rank") > F.shiftright("level", BAND_BITS)).select("key", "doc_id"), "shingle-keys")
    hub = needed.groupBy("key").agg(F.min("doc_id").alias("b"))
    near = components(needed.join(hub, "key").filter("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct())
    links = compare(texts, near)
    twins = described.filter("doc_id != twin").select(F.col("doc_id").alias("a"), F.col("twin").alias("b"))
    found = components(links.unionByName(twins))
    return described.join(found, described["doc_id"] == found["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
