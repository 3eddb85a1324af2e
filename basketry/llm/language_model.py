"""Score texts with a hashed maximum-entropy language model.

A word's probability has two factors: that of its class given the words
before it, and its share of the class.  Classes come from word endings, so
unseen words have one too.  The class factor is a softmax over hashed
features: the previous word, the pair of the two previous classes, and the
word before the previous one with a gap.  The share is an add-one estimate
from counts over all training documents.

The softmax is trained over all training documents: every task runs gradient
steps on its own documents, the tasks' weights are averaged, and the next
round starts from the average.  The weight table grows with the text as the
number of distinct words does, about with its square root.

Counts never meet in one place.  Word occurrences travel, packed and sorted,
to groups of words; a group counts its words and answers with one sum for
each document that holds any of them.  A very frequent word is one entry per
document at most.

A null or empty text holds only the end mark.  Repeated rows are scored alike
and each counts; with no training text every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import bounded_batches, groups_for, stage
from basketry.llm.wordhash import WordHasher, mix, slices

#: Word classes; the last one is the end mark's own.
CLASSES = 64
#: Fewest and most rows of the weight table; every task holds the whole table, 64 MB at most.
ROWS = 1 << 10, 1 << 18
#: Bytes of text that a task learns from for every byte of the weight table it sends.
TEXT_PER_WEIGHT = 8
ROUNDS, RATE, STEP_WORDS = 2, 0.5, 8192
#: Text bytes whose distinct words meet in one group.
GROUP_BYTES = 48 << 20
#: Characters of text read at a time.
SLICE_CHARS = 1 << 20
#: Weight rows averaged together, and groups that average first when tasks are many.
SLAB, FANOUT = 256, 64

END = np.uint64(CLASSES - 1)  # word id of the end mark: class in the low bits, nothing else


class Reader:
    """Turns texts into word ids whose low bits are the word's class; every text ends with the end mark."""

    def __init__(self):
        self._hasher = WordHasher()

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        hashes, bounds, endings = self._hasher.with_endings(texts)
        classes = mix(endings.astype(np.uint64)) % np.uint64(CLASSES - 1)
        ids = np.insert(hashes & ~np.uint64(CLASSES - 1) | classes, bounds[1:], END)
        return ids, bounds + np.arange(len(bounds))


def table_rows(size: int) -> int:
    """Rows of the weight table for ``size`` bytes of text: a power of two, up to four times the root of the size."""
    return min(max(1 << int(4 * size**0.5).bit_length() >> 1, ROWS[0]), ROWS[1])


def features(ids: np.ndarray, bounds: np.ndarray, table: int) -> np.ndarray:
    """Rows of the three features of every word in a weight table of ``table`` rows."""
    def before(gap: int) -> np.ndarray:
        out = np.full(len(ids), END)
        out[gap:] = ids[:-gap]
        for k in range(gap):
            at = bounds[:-1] + k
            out[at[at < bounds[1:]]] = END
        return out

    one, two, low = before(1), before(2), np.uint64(CLASSES - 1)
    kinds = one, (one & low) << np.uint64(8) | two & low, two
    return np.stack([mix(x + np.uint64(k << 60)) % np.uint64(table) for k, x in enumerate(kinds)]).astype(np.int64)


def _scores(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Score of every class at every position; the greatest is 0."""
    z = weights.take(rows[0], 0)
    z += weights.take(rows[1], 0)
    z += weights.take(rows[2], 0)
    top = z
    while top.shape[1] > 1:  # halving CLASSES, a power of two, is faster than max() over short rows
        top = np.maximum(*np.split(top, 2, 1))
    z -= top
    return z


def log_classes(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Log probability of each position's class."""
    z = _scores(weights, rows)
    own = z[np.arange(len(classes)), classes]
    return own - np.log(np.exp(z, out=z).sum(1))


def update(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step with rates that fall as a weight's gradients add up."""
    slope = _scores(weights, rows)
    np.exp(slope, out=slope)
    slope /= slope.sum(1, keepdims=True)
    slope[np.arange(len(classes)), classes] -= 1
    for feature in rows:
        order = np.argsort(feature)
        at, first, times = np.unique(feature[order], return_index=True, return_counts=True)
        total = slope.take(order[first], 0)
        many = times > 1  # most rows occur once in a step and need no sum
        if many.any():
            total[many] = np.add.reduceat(slope.take(order[np.repeat(many, times)], 0), np.cumsum(times[many]) - times[many])
        rate = squares.take(at, 0)
        rate += total * total
        squares[at] = rate
        total *= RATE
        total /= np.sqrt(rate + 1)
        weights[at] -= total


def train(texts: DataFrame, size: int) -> np.ndarray:
    """Weights after all rounds; ``texts`` has ``doc_id, _text`` of about ``size`` bytes, and every row is used in one round."""
    spark, table = texts.sparkSession, table_rows(size)
    weights = np.zeros((table, CLASSES), np.float32)
    # Every task sends a whole table, so more text a task keeps what travels in proportion to the text.
    tasks = max(spark.sparkContext.defaultParallelism, groups_for(size, TEXT_PER_WEIGHT * weights.nbytes))
    for turn in range(ROUNDS):
        start = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, squares, reader, seen = start.value.copy(), np.zeros_like(start.value), Reader(), 0
            for batch in batches:
                listed = batch["_text"].tolist()
                for a, b in slices(listed, SLICE_CHARS):
                    ids, bounds = reader(listed[a:b])
                    rows, classes, seen = features(ids, bounds, table), (ids & END).astype(np.int64), seen + len(ids)
                    for first in range(0, len(ids), STEP_WORDS):
                        update(own, squares, rows[:, first:first + STEP_WORDS], classes[first:first + STEP_WORDS])
            if seen:
                yield pd.DataFrame({"slab": np.arange(0, table, SLAB), "task": TaskContext.get().partitionId() % FANOUT,
                                    "seen": float(seen), "total": [(own[i:i + SLAB] * seen).astype("<f4").tobytes()
                                                                   for i in range(0, table, SLAB)]})

        def add(group: pd.DataFrame) -> pd.DataFrame:
            total = np.zeros(SLAB * CLASSES, np.float64)
            for part in group["total"]:
                total += np.frombuffer(part, "<f4")
            return pd.DataFrame({"slab": group["slab"].iloc[:1], "task": 0, "seen": group["seen"].sum(),
                                 "total": [total.astype("<f4").tobytes()]})

        schema = "slab int, task int, seen double, total binary"
        share = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("_text").coalesce(tasks)
        learned = share.mapInPandas(learn, schema)
        parts = learned.groupBy("slab", "task").applyInPandas(add, schema).groupBy("slab").applyInPandas(add, schema)
        for row in parts.collect():  # the weight table, of ROWS[1] rows at most
            mean = np.frombuffer(row["total"], "<f4") / row["seen"]
            weights[row["slab"]:row["slab"] + SLAB] = mean.reshape(-1, CLASSES)
        start.unpersist()
    return weights


OCCURRENCES = "part int, slice long, docs int, words binary, pairs binary, doc binary, times binary, learn binary, keys binary"
SUMS = "slice long, docs int, keys binary, doc binary, logs binary, known binary, class_tokens array<long>, class_words array<long>"


def count_words(texts: DataFrame, groups: int) -> DataFrame:
    """Sums over each document's words of log10(count + 1) and of known words, per slice of documents and group of words."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, number = Reader(), TaskContext.get().partitionId() << 32
        cuts = np.array([i * 2**64 // groups for i in range(1, groups)], np.uint64)
        for batch in batches:
            listed, learn, keys = batch["_text"].tolist(), batch["learn"].to_numpy(), batch["doc_id"].to_numpy("<i8")
            for a, b in slices(listed, SLICE_CHARS):
                ids, bounds = reader(listed[a:b])
                order = np.argsort(ids, kind="stable")
                word, doc = ids[order], np.repeat(np.arange(b - a, dtype="<u4"), np.diff(bounds))[order]
                new = np.concatenate([[True], word[1:] != word[:-1]])
                pair = np.flatnonzero(new | np.concatenate([[True], doc[1:] != doc[:-1]]))
                times = np.diff(np.append(pair, len(word))).astype("<u4")
                word, doc, first = word[pair], doc[pair], np.flatnonzero(new[pair])
                marks = _text_marks(ids, bounds)
                at = np.concatenate([[0], np.searchsorted(word, cuts), [len(word)]])
                # Groups without words get nothing; one group, another for each slice, passes the documents' ids on.
                home = int(mix(np.uint64([number]))[0] % np.uint64(groups))
                for part in np.union1d(home, np.flatnonzero(np.diff(at))).tolist():
                    low, high = at[part], at[part + 1]
                    heads = first[np.searchsorted(first, low):np.searchsorted(first, high)]
                    yield pd.DataFrame([(
                        part, number, b - a, word[heads].astype("<u8").tobytes(), np.diff(np.append(heads, high)).astype("<u4").tobytes(),
                        doc[low:high].tobytes(), times[low:high].tobytes(), learn[a:b].astype(np.uint8).tobytes(),
                        np.stack([keys[a:b], marks]).tobytes() if part == home else b"")], columns=[c.split()[0] for c in OCCURRENCES.split(", ")])
                number += 1

    def count(group: pd.DataFrame) -> pd.DataFrame:
        read = lambda name, kind: [np.frombuffer(x, kind) for x in group[name]]
        words, pairs, docs, times, learn = read("words", "<u8"), read("pairs", "<u4"), read("doc", "<u4"), read("times", "<u4"), read("learn", np.uint8)
        counts = [np.bincount(np.repeat(np.arange(len(p)), p), t * l[d], len(p)) for p, d, t, l in zip(pairs, docs, times, learn)]
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(place, np.concatenate(counts), len(distinct))
        classes, logs = (distinct & END).astype(np.int64), np.log10(total + 1)
        rows, at = [], 0
        for n, p, d, t, slice_, keys in zip(group["docs"], pairs, docs, times, group["slice"], group["keys"]):
            own, at = np.repeat(place[at:at + len(p)], p), at + len(p)
            held = np.flatnonzero(np.bincount(d, minlength=n))
            rows.append((slice_, n, keys, held.astype("<u4").tobytes(), np.bincount(d, t * logs[own], n)[held].tobytes(),
                         np.bincount(d, t * (total[own] > 0), n)[held].astype("<u4").tobytes(), None, None))
        rows.append((-1, 0, b"", b"", b"", b"", np.bincount(classes, total, CLASSES).astype(int).tolist(),
                     np.bincount(classes, total > 0, CLASSES).astype(int).tolist()))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SUMS.split(", ")])

    return texts.mapInPandas(spread, OCCURRENCES).groupBy("part").applyInPandas(count, SUMS)


def _text_marks(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number per text that equal texts share."""
    places = np.arange(len(ids), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
    return np.add.reduceat(mix(ids + places), bounds[:-1]).astype("<i8")


def score_documents(docs: DataFrame, learn_from, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, the unigram ``base_score`` and the model's ``score`` of every document, both in log10.

    ``learn_from`` is a condition on ``doc_id``: documents that may be learned from.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("_text")).withColumn("learn", learn_from)
    size = texts.agg(F.coalesce(F.sum(F.octet_length("_text")), F.lit(0))).first()[0]
    sums = stage(count_words(texts, groups_for(size, GROUP_BYTES)), "word-sums")
    weights = train(texts.filter("learn"), size)

    totals = sums.filter("slice = -1").select(F.posexplode(F.arrays_zip("class_tokens", "class_words")).alias("class", "n"))
    totals = {r["class"]: r for r in totals.groupBy("class").agg(F.sum("n.class_tokens").alias("tokens"), F.sum("n.class_words").alias("words")).collect()}
    tokens, words = (np.array([totals[k][name] if k in totals else 0 for k in range(CLASSES)]) for name in ("tokens", "words"))
    train_tokens, base = int(tokens.sum()), float(np.log10(tokens.sum() + words.sum() + 1))
    shares = np.log10(tokens + words + 1)

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        n, held = group["docs"].iloc[0], np.frombuffer(b"".join(group["doc"]), "<u4")
        add = lambda name, kind: np.bincount(held, np.frombuffer(b"".join(group[name]), kind), n)
        doc_id, mark = np.frombuffer(max(group["keys"], key=len), "<i8").reshape(2, -1)
        return pd.DataFrame({"doc_id": doc_id, "mark": mark, "logs": add("logs", "<f8"), "n_known": add("known", "<u4").astype(np.int64)})

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, reader = shared.value, Reader()
        for batch in batches:
            listed = batch["_text"].tolist()
            for a, b in slices(listed, SLICE_CHARS):
                ids, bounds = reader(listed[a:b])
                rows, classes = features(ids, bounds, len(own)), (ids & END).astype(np.int64)
                logs = np.concatenate([log_classes(own, rows[:, i:i + STEP_WORDS], classes[i:i + STEP_WORDS])
                                       for i in range(0, len(ids), STEP_WORDS)])
                total = np.add.reduceat(logs.astype(float) / np.log(10) - shares[classes], bounds[:-1])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b], "mark": _text_marks(ids, bounds),
                                    "n_tokens": np.diff(bounds), "class_logs": total, "learn": batch["learn"].iloc[a:b]})

    shared = docs.sparkSession.sparkContext.broadcast(weights)
    # Rows that repeat an id and a text have equal sums.
    counted = sums.filter("slice >= 0").groupBy("slice").applyInPandas(gather, "doc_id long, mark long, logs double, n_known long")
    scored = texts.mapInPandas(score, "doc_id long, mark long, n_tokens long, class_logs double, learn boolean")
    return scored.join(counted.dropDuplicates(["doc_id", "mark"]), ["doc_id", "mark"]).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * base).alias("base_score"), (F.col("logs") + F.col("class_logs")).alias("score"))
