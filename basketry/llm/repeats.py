"""Remove long passages that already occurred, byte by byte, over a whole corpus.

A byte goes if some string of 100 bytes around it also starts earlier: in a
document with a smaller id, or further up in the same one.

Every window of 100 bytes is assigned to its smallest 32-byte hash, so equal
windows meet in one group, and runs of neighbouring windows share one.  Runs
with equal text are collapsed first: all but the earliest are repeats whole.
Where different runs share a hash, or a text repeats inside a run, the stretches
of their texts that recur are sorted as suffixes, and windows that begin
neighbouring suffixes and are equal are repeats of the earliest.  Texts that are too much for one sort, as
around a passage that very many documents share, are compared window by window
over all tasks instead.

Null and empty texts have no windows.  An id stands for one text: rows that
repeat it with the same text are one document, and all of them stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import bounded_batches, deal, groups_for, lean, small_side, stage
from basketry.llm.suffixes import suffix_array
from basketry.llm.wordhash import _powers, mix, slices

WINDOW = 100
#: Bytes of the hashes that windows choose from, a power of two.
SAMPLE = 32
#: Characters of text hashed at a time.
SLICE_CHARS = 1 << 19
#: Text bytes whose runs meet in one group, and bytes of text sorted in one task.
GROUP_BYTES, SORT_BYTES = 16 << 20, 1 << 20
#: Windows digested at a time.
DIGESTS = 50_000

_ODD = 0x9E3779B97F4A7C15
_TABLE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD)) | np.uint64(1)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours."""
    rows = np.concatenate([values, np.full(-len(values) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    head = np.minimum.accumulate(rows, 1).ravel()
    tail = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(tail[:len(values) - width + 1], head[width - 1:len(values)])


def sample_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of every ``SAMPLE`` neighbouring bytes."""
    h, step, factor = _TABLE[data], 1, _ODD
    while step < SAMPLE:
        h = h[:-step] * np.uint64(factor) + h[step:]
        step, factor = 2 * step, factor * factor & (2**64 - 1)
    return mix(h)


class Runs:
    """Runs of windows with one smallest hash, for batches of texts."""

    def __init__(self):
        self._up = self._down = np.ones(0, np.uint64)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Text, start, number of windows, smallest hash, text hash and inner repeats of every run."""
        sizes = np.array([len(t) for t in texts])
        data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes)
        n = len(data) - WINDOW + 1
        if n < 1:
            return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
        if len(self._up) < len(data):
            self._up = _powers(_ODD, len(data))
            self._down = _powers(pow(_ODD, -1, 2**64), len(data))
        hashes = sample_hashes(data)
        least = sliding_min(hashes, WINDOW - SAMPLE + 1)
        text = np.repeat(np.arange(len(texts)), sizes)[:n]
        inside = np.arange(WINDOW, len(data) + 1) <= ends[text]
        new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])]))
        last = np.append(new[1:], n)
        start, last = new[inside[new]], last[inside[new]]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_TABLE[data] * self._up[:len(data)])])
        marks = mix((total[last + WINDOW - 1] - total[start]) * self._down[start] + (last - start).astype(np.uint64))
        # A window recurs within a run only if its smallest hash does.  The first place of that hash then begins
        # a window of the run and the last one ends another, so it is the least there whatever lies around the run.
        reach = WINDOW - SAMPLE
        first = np.append(np.flatnonzero(hashes[:n] == least), len(hashes) - 1)
        final = np.insert(np.flatnonzero(hashes[reach:] == least) + reach, 0, 0)
        first = first[np.searchsorted(first[:-1], start)]
        final = final[np.searchsorted(final[1:], last + reach - 1, side="right")]
        inner = (first < final) & (hashes[first] == least[start]) & (hashes[final] == least[start])
        return text[start], start - (ends - sizes)[text[start]], last - start, least[start], marks, inner


BLOCK = "part int, hashes binary, marks binary, docs binary, starts binary, windows binary"
FOUND = "doc_id long, start long, windows long, hub long"


def find_runs(texts: DataFrame, groups: int) -> DataFrame:
    """Runs that repeat an earlier one whole, and those still to compare, with a ``hub`` that they share."""
    @lean
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = Runs()
        for batch in batches:
            ids, listed, found = batch["doc_id"].to_numpy("<i8"), batch["_text"].tolist(), []
            for a, b in slices(listed, SLICE_CHARS):
                text, start, windows, least, marks, inner = runs([(t or "").encode() for t in listed[a:b]])
                found.append((mix(least), marks, ids[a:b][text], start.astype("<u4"), (windows << 1 | inner).astype("<u4")))
            # Smallest hashes are small numbers: mixed again, they spread over all groups.
            columns = [np.concatenate(x) for x in zip(*found)]
            if columns:
                yield deal(columns[0], groups, dict(zip(("hashes", "marks", "docs", "starts", "windows"), columns)))

    @lean
    def match(group: pd.DataFrame) -> pd.DataFrame:
        least, marks, docs, start, windows = (np.concatenate([np.frombuffer(x, kind) for x in group[name]]) for name, kind in (
            ("hashes", "<u8"), ("marks", "<u8"), ("docs", "<i8"), ("starts", "<u4"), ("windows", "<u4")))
        # Most hashes occur once: only the others are put in order.
        by_hash = np.argsort(least, kind="stable")
        same = least[by_hash[1:]] == least[by_hash[:-1]]
        kept = by_hash[np.append(same, False) | np.insert(same, 0, False) | (windows[by_hash] & 1 > 0)] if len(least) else by_hash
        order = kept[np.lexsort((start[kept], docs[kept], marks[kept], least[kept]))]
        least, marks, docs, start, windows = (x[order] for x in (least, marks, docs, start, windows))
        if len(least) == 0:
            return pd.DataFrame({"doc_id": docs, "start": start, "windows": windows, "hub": docs})
        new_hash = np.concatenate([[True], least[1:] != least[:-1]])
        new_text = new_hash | np.concatenate([[True], marks[1:] != marks[:-1]])
        first = np.flatnonzero(new_text)[np.cumsum(new_text) - 1]
        twin = ~new_text & (docs == docs[first]) & (start == start[first])  # the same row again
        of = np.cumsum(new_hash) - 1
        hub = np.minimum.reduceat(docs, np.flatnonzero(new_hash))[of]
        open_ = new_text & ((np.bincount(of, new_text)[of] > 1) | (windows & 1 > 0))
        keep = (~new_text & ~twin) | open_
        return pd.DataFrame({"doc_id": docs, "start": start, "windows": windows >> 1,
                             "hub": pd.arrays.IntegerArray(hub, ~open_)})[keep]

    return texts.mapInPandas(spread, BLOCK).groupBy("part").applyInPandas(match, FOUND)


def recurring_stretches(texts: list[bytes], places: list[tuple[int, int]]) -> dict[bytes, list[tuple[int, int]]]:
    """The stretches of ``texts`` whose windows seem to occur more than once, each with its places in order.

    Windows are counted by a 64-bit hash: no window that recurs is left out,
    and one that only shares a hash does no harm.
    """
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(text) for text in texts])
    n = len(data) - WINDOW + 1
    if n < 1:
        return {}
    samples, hashes = sample_hashes(data), np.zeros(n, np.uint64)
    for at in (*range(0, WINDOW - SAMPLE, SAMPLE), WINDOW - SAMPLE):  # together they cover the window
        hashes = hashes * np.uint64(_ODD) + samples[at:at + n]
    owner = np.searchsorted(ends, np.arange(n), side="right")
    inside = np.flatnonzero(np.arange(WINDOW, len(data) + 1) <= ends[owner])
    order = inside[np.argsort(hashes[inside], kind="stable")]
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(n + 2, bool)
    again[order[1:][same] + 1] = again[order[:-1][same] + 1] = True
    edges = np.flatnonzero(again[1:] != again[:-1])
    found: dict[bytes, set[tuple[int, int]]] = {}
    for k, start, end in zip(owner[edges[::2]].tolist(), edges[::2].tolist(), edges[1::2].tolist()):
        first = start - int(ends[k]) + len(texts[k])
        found.setdefault(texts[k][first:first + end - start + WINDOW - 1], set()).add((places[k][0], places[k][1] + first))
    return {text: sorted(at) for text, at in found.items()}


def repeated_windows(texts: list[bytes], places: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """``(doc, start, windows)`` of all windows that start at a later place than an equal one.

    ``places`` holds the document and start of each text.  Of equal stretches
    only the earliest is sorted, as the others are repeats whole; suffixes never
    run past a stretch's end because a symbol of its own class closes it.
    """
    stretches = recurring_stretches(texts, places)
    copies = [(doc, start, len(text) - WINDOW + 1) for text, at in stretches.items() for doc, start in at[1:]]
    texts, places = list(stretches), [at[0] for at in stretches.values()]
    joined, owner = [], []
    for k, text in enumerate(texts):
        joined += text
        joined.append(-1)
        owner += [k] * (len(text) + 1)
    base = np.cumsum([0] + [len(t) + 1 for t in texts]).tolist()
    found, equal, before = [], [], b""
    for i in [*suffix_array(joined), -1]:
        if i >= 0:
            k = owner[i]
            window = texts[k][i - base[k]:i - base[k] + WINDOW]
            if len(window) < WINDOW:
                continue
        if i >= 0 and window == before:
            equal.append(i)
            continue
        if len(equal) > 1:
            at = sorted((places[owner[j]][0], places[owner[j]][1] + j - base[owner[j]]) for j in equal)
            found += [place for place in at if place != at[0]]
        if i >= 0:
            equal, before = [i], window
    runs: list[tuple[int, int, int]] = []
    for doc, start in sorted(set(found)):
        if runs and runs[-1][0] == doc and runs[-1][1] + runs[-1][2] == start:
            runs[-1] = doc, runs[-1][1], runs[-1][2] + 1
        else:
            runs.append((doc, start, 1))
    return runs + copies


def compare_windows(pieces: DataFrame) -> DataFrame:
    """The same as ``repeated_windows`` for pieces of any total size: equal windows meet as 128-bit digests.

    Only the earliest place of each repeated window is looked up, so no task
    holds all copies of one.
    """
    @lean
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = ((doc_id, start + i, hashlib.blake2b(piece[i:i + WINDOW], digest_size=16).digest())
                    for doc_id, start, piece in zip(batch["doc_id"], batch["start"], batch["piece"])
                    for i in range(len(piece) - WINDOW + 1))
            while some := list(islice(rows, DIGESTS)):
                yield pd.DataFrame(some, columns=["doc_id", "start", "window"])

    windows = pieces.select("doc_id", "start", "piece").mapInPandas(digest, "doc_id long, start long, window binary")
    place = F.struct("doc_id", "start")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = small_side(stage(first.filter("first < last").drop("last"), "repeated-windows"))
    return windows.join(first, "window").filter(place > F.col("first")).select("doc_id", "start", F.lit(1).cast("long").alias("windows"))


def compare_runs(texts: DataFrame, open_runs: DataFrame) -> DataFrame:
    """Repeats among runs of different texts that share a hash."""
    listed = open_runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("hub", "start", "windows"))).alias("runs"))
    listed = small_side(stage(listed, "open-runs"), "size(runs)")

    @lean
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(batch["doc_id"], batch["_text"], batch["runs"]):
                data, joined = text.encode(), []
                for run in runs:  # neighbouring runs of one hub are one text
                    hub, start, windows = run["hub"], run["start"], run["windows"]
                    if joined and joined[-1][0] == hub and joined[-1][1] + joined[-1][2] == start:
                        joined[-1][2] += windows
                    else:
                        joined.append([hub, start, windows])
                rows += [(hub, doc_id, start, data[start:start + windows + WINDOW - 1]) for hub, start, windows in joined]
            yield pd.DataFrame(rows, columns=["hub", "doc_id", "start", "piece"])

    pieces = stage(texts.join(listed, "doc_id").mapInPandas(cut, "hub long, doc_id long, start long, piece binary"), "pieces")
    hubs = stage(pieces.groupBy("hub").agg(F.sum(F.length("piece")).alias("size")), "hubs")
    large = small_side(hubs.filter(F.col("size") > SORT_BYTES).select("hub"))
    total = hubs.filter(F.col("size") <= SORT_BYTES).agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    @lean
    def sort(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, own in group.sort_values(["hub", "doc_id", "start"]).groupby("hub"):
            rows += repeated_windows(own["piece"].tolist(), list(zip(own["doc_id"], own["start"])))
        return pd.DataFrame(rows, columns=["doc_id", "start", "windows"])

    task = F.pmod(F.xxhash64("hub"), F.lit(groups_for(total, SORT_BYTES)))
    repeats = pieces.join(large, "hub", "left_anti").withColumn("task", task).groupBy("task").applyInPandas(
        sort, "doc_id long, start long, windows long")
    return repeats.unionByName(compare_windows(pieces.join(large, "hub", "left_semi")))


def removed_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Texts, and the byte ranges to remove, ``removed``, of every document that has any."""
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("_text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("_text")), F.lit(0))).first()[0]
    found = stage(find_runs(texts, groups_for(size, GROUP_BYTES)), "window-runs")
    open_runs = found.filter("hub IS NOT NULL").dropDuplicates(["doc_id", "start"])
    repeats = found.filter("hub IS NULL").drop("hub").unionByName(compare_runs(texts, open_runs))
    listed = repeats.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("runs"))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "removed": [
                [{"start": a, "end": b} for a, b in spans(runs)] for runs in batch["runs"]]})

    removed = stage(listed.mapInPandas(join, "doc_id long, removed array<struct<start: long, end: long>>"), "removed-spans")
    return texts, small_side(removed, "size(removed)")


def spans(runs) -> list[tuple[int, int]]:
    """Byte ranges covered by sorted runs of windows."""
    out: list[tuple[int, int]] = []
    for run in runs:
        start, end = run["start"], run["start"] + run["windows"] + WINDOW - 1
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def kept_bytes(data: bytes, removed) -> bytes:
    bounds = [0, *(x for span in removed for x in (span["start"], span["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; characters cut in half at an edge go."""
    _, repeats = removed_spans(docs, key, text)

    @lean
    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in batches:
            yield pd.Series([t if r is None else kept_bytes(t.encode(), r).decode(errors="ignore")
                             for t, r in zip(texts, found)], dtype=object)

    repeats = repeats.withColumnRenamed("doc_id", "_repeats_of").withColumnRenamed("removed", "_repeats")
    joined = docs.join(repeats, docs[key] == repeats["_repeats_of"], "left")
    return joined.withColumn(text, F.pandas_udf(clean, "string")(text, "_repeats")).select(docs.columns)


def with_length(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with the length column, if it has one, brought up to date."""
    return docs.withColumn(length, F.length(text).cast(docs.schema[length].dataType)) if length in docs.columns else docs


def digest_remains(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Sizes, removed spans and the SHA-256 of what stays of every document."""
    texts, repeats = removed_spans(docs, key, text)

    @lean
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, value, removed in zip(batch["doc_id"], batch["_text"], batch["removed"]):
                data, removed = (value or "").encode(), () if removed is None else removed
                rows.append((doc_id, len(data), sum(span["end"] - span["start"] for span in removed), len(removed),
                             hashlib.sha256(kept_bytes(data, removed)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return texts.join(repeats, "doc_id", "left").mapInPandas(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
