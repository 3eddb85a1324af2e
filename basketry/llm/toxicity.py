"""Score texts for toxicity with a small convolutional network in NumPy.

Words are hashed to embeddings; filters over one, two and three neighbouring
words run along the whole text, each keeps its strongest response, and a
logistic unit turns the responses into a probability.  Words not seen in
several training texts have no embedding and cannot raise a score.

The network is fitted to all labelled documents: every task takes gradient
steps on its own documents, the tasks' weights are averaged, and the next round
starts from the average.  Each half of the documents is also scored by a
network fitted to the other half; these scores set a threshold per language.
Final scores are stretched so that every language's threshold is 0.3.  The
language is guessed from function words in the text itself.

Null and empty texts get the score of a text without known words.  Documents
with several labels count once per label; repeated rows are scored
repeatedly; without labels of both kinds nothing is learned and every score is 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import bounded_batches, groups_for, lean, small_side, stage
from basketry.llm.tokens import forget_words
from basketry.llm.wordhash import WordHasher, slices

#: Toxic documents that a language needs for a threshold of its own.
LEAST_TOXIC = 15
#: Texts that a word must occur in to get an embedding.
LEAST_TEXTS = 3
THRESHOLD = 0.3

WIDTHS, FILTERS, SIZE = (1, 2, 3), 8, 16
ROUNDS, PASSES, BATCH, RATE, DECAY = 3, 2, 32, 0.01, 1e-4
#: Words are told apart by so many bits of their hash; every task holds an embedding for each, 16 MB at most.
WORD_BITS = 18
#: Words of text that a task learns from at a time, and positions that the filters see at a time.
TASK_WORDS, SEEN = 4_000_000, 8192
#: Weight rows averaged together.
SLAB = 2048

#: Rows of the weight matrix: one per filter and word it covers, two for the output unit, one that stays zero, then the embeddings.
FILTER_ROWS = FILTERS * sum(WIDTHS)
BLANK = FILTER_ROWS + 2
POOLED = FILTERS * len(WIDTHS)

#: Frequent words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was with this",
    "de": "der die und den das ist ein zu von dem nicht mit",
    "fr": "le les et des du une pour dans est qui au sur",
    "es": "el los las y del una por con para como se su",
}


@dataclass
class Texts:
    """Weight rows of the words of several texts, with blanks behind each text for the filters to run into."""

    rows: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, bounds: np.ndarray) -> Texts:
        blanks = np.full(max(WIDTHS), BLANK, np.int32)
        spaced = np.concatenate([x for text in np.split(rows, bounds[1:-1]) for x in (text, blanks)])
        start = bounds[:-1] + len(blanks) * np.arange(len(bounds) - 1)
        return cls(spaced, start, start + np.maximum(np.diff(bounds), 1))  # an empty text is one blank

    def pick(self, chosen: np.ndarray) -> Texts:
        gap = max(WIDTHS)
        rows = [self.rows[a:b + gap] for a, b in zip(self.start[chosen], self.end[chosen])]
        first = np.cumsum([0] + [len(r) for r in rows])
        return Texts(np.concatenate(rows), first[:-1], first[1:] - gap)


@dataclass
class Network:
    """Row of every word, all weights as one matrix, and the threshold of every language."""

    table: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray = field(default_factory=lambda: np.full(len(FUNCTION_WORDS) + 1, THRESHOLD))

    def __reduce__(self):
        return unpack, (self.table, self.weights.astype(np.float16), self.thresholds)

    def strongest(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter in every text, and its position."""
        top, at = np.full((len(texts.start), POOLED), -np.inf, np.float32), np.zeros((len(texts.start), POOLED), np.int64)
        each, text = np.arange(POOLED), 0
        for low in range(0, len(texts.rows), SEEN):
            rows = texts.rows[low:low + SEEN + max(WIDTHS) - 1]
            words = self.weights[:FILTER_ROWS] @ self.weights.take(rows, 0).T
            found, first = np.zeros((POOLED, len(rows)), np.float32), 0
            for i, width in enumerate(WIDTHS):
                for k in range(width):
                    found[i * FILTERS:(i + 1) * FILTERS, :len(rows) - k] += words[first:first + FILTERS, k:]
                    first += FILTERS
            while text < len(texts.start) and texts.start[text] < low + SEEN:
                a, b = max(texts.start[text], low), min(texts.end[text], low + SEEN)
                if a < b:
                    best = found[:, a - low:b - low].argmax(1)
                    value = found[each, best + (a - low)]
                    more = value > top[text]
                    top[text, more], at[text, more] = value[more], best[more] + a
                if texts.end[text] > low + SEEN:
                    break  # the text goes on in the next piece
                text += 1
        return top, at

    def output(self, top: np.ndarray) -> np.ndarray:
        unit = self.weights[FILTER_ROWS:BLANK].ravel()
        return 1 / (1 + np.exp(-(np.maximum(top, 0) @ unit[:POOLED] + unit[POOLED])))

    def probability(self, texts: Texts) -> np.ndarray:
        return self.output(self.strongest(texts)[0])


def unpack(table: np.ndarray, weights: np.ndarray, thresholds: np.ndarray) -> Network:
    """A network whose weights have travelled in half precision."""
    return Network(table, weights.astype(np.float32), thresholds)


def new_network(known: np.ndarray, seed: int = 7) -> Network:
    """An untrained network for the ``known`` words."""
    table = np.full(1 << WORD_BITS, BLANK, np.int32)
    table[known] = BLANK + 1 + np.arange(len(known))
    weights = np.random.default_rng(seed).normal(0, 0.1, (BLANK + 1 + len(known), SIZE)).astype(np.float32)
    weights[BLANK] = 0
    unit = weights[FILTER_ROWS:BLANK].reshape(-1)
    unit[:POOLED] = np.abs(unit[:POOLED]) + 0.1
    unit[POOLED:] = 0
    return Network(table, weights)


def fit(net: Network, texts: Texts, labels: np.ndarray, part: np.ndarray, seed: int = 7) -> np.ndarray:
    """Take gradient steps on the texts in ``part``, ``PASSES`` times; returns which weight rows have changed."""
    rng, step = np.random.default_rng(seed), 0
    mean, square, changed = np.zeros_like(net.weights), np.zeros_like(net.weights), np.zeros(len(net.weights), bool)
    head, rate = np.arange(BLANK), np.clip(labels[part].mean(), 0.01, 0.99)
    weights = np.where(labels > 0, 0.5 / rate, 0.5 / (1 - rate))  # toxic documents are rare, and count as much as the others together
    for _ in range(PASSES):
        order = rng.permutation(part)
        for first in range(0, len(order), BATCH):
            chosen, step = order[first:first + BATCH], step + 1
            batch = texts.pick(chosen)
            top, at = net.strongest(batch)
            error = ((net.output(top) - labels[chosen]) * weights[chosen] / len(chosen)).astype(np.float32)
            slope = np.zeros((BLANK, SIZE), np.float32)
            slope[FILTER_ROWS:].reshape(-1)[:POOLED + 1] = np.append(error @ np.maximum(top, 0), error.sum())
            back = error[:, None] * net.weights[FILTER_ROWS:BLANK].ravel()[:POOLED] * (top > 0)
            words, into, row = [], [], 0
            for i, width in enumerate(WIDTHS):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                for k in range(width):
                    seen = batch.rows[at[:, own] + k]
                    slope[row:row + FILTERS] = (back[:, own, None] * net.weights[seen]).sum(0)
                    words.append(seen.ravel())
                    into.append((back[:, own, None] * net.weights[row:row + FILTERS]).reshape(-1, SIZE))
                    row += FILTERS
            words, into = np.concatenate(words), np.concatenate(into)
            by_word = np.argsort(words, kind="stable")
            used, starts = np.unique(words[by_word], return_index=True)
            sums = np.add.reduceat(into[by_word], starts)
            rows, g = np.concatenate([head, used[used > BLANK]]), np.concatenate([slope, sums[used > BLANK]])
            g += DECAY * net.weights[rows]
            mean[rows] = m = 0.9 * mean[rows] + 0.1 * g
            square[rows] = s = 0.999 * square[rows] + 0.001 * g * g
            net.weights[rows] -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-6)
            changed[rows] = True
    return changed


def best_threshold(scores: np.ndarray, toxic: np.ndarray, total: np.ndarray) -> float:
    """The cut with the best F1, midway between two scores; each score comes with its numbers of toxic and of all documents."""
    order = np.argsort(-scores)
    hits, taken = np.cumsum(toxic[order]), np.cumsum(total[order])
    i = int((2 * hits / (taken + hits[-1])).argmax())
    after = scores[order[i + 1]] if i + 1 < len(order) else 0.0
    return float(np.clip((scores[order[i]] + after) / 2, 0.02, 0.98))


class Reader:
    """Hashes the words of texts and guesses the texts' languages."""

    def __init__(self):
        self._hasher = WordHasher(letters=True)
        function = self._hasher([" ".join(FUNCTION_WORDS.values())])[0]
        order = np.argsort(function)
        self._function = function[order]
        self._language = np.repeat(np.arange(len(FUNCTION_WORDS)), [len(x.split()) for x in FUNCTION_WORDS.values()])[order]

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words as numbers of ``WORD_BITS`` bits, the bounds of each text among them, and languages, for some texts at a time."""
        for first, last in slices(texts):
            hashes, bounds = self._hasher(texts[first:last])
            yield (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32), bounds, self.languages(hashes, bounds)

    def languages(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Index of the language with the most function words, or one past the last if there are none."""
        near = np.minimum(np.searchsorted(self._function, hashes), len(self._function) - 1)
        hit = np.flatnonzero(self._function[near] == hashes)
        text, kinds = np.searchsorted(bounds, hit, "right") - 1, len(FUNCTION_WORDS)
        votes = np.bincount(text * kinds + self._language[near[hit]], minlength=kinds * (len(bounds) - 1)).reshape(-1, kinds)
        return np.where(votes.any(1), votes.argmax(1), kinds)


def read_labelled(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """``mark, label, language, words`` of every labelled document, dealt at random; ``mark`` is a hash of the id."""
    @lean
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()  # learning needs the room
        reader = Reader()
        for batch in batches:
            first = 0
            for words, bounds, languages in reader(batch["_text"].tolist()):
                own = batch.iloc[first:first + len(languages)]
                first += len(languages)
                yield pd.DataFrame({"mark": own["mark"].to_numpy(), "label": own["_label"].to_numpy(), "language": languages,
                                    "words": np.split(words, bounds[1:-1])})

    known = stage(labels.select(F.col(key).alias("_id"), (F.col(label) > 0).cast("int").alias("_label"))
                  .filter("_id IS NOT NULL AND _label IS NOT NULL"), "toxicity-labels")
    found = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(small_side(known), "_id")
    read = found.select(F.xxhash64("_id").alias("mark"), "_label", "_text").mapInPandas(
        encode, "mark long, label int, language int, words array<int>")
    return stage(read.repartition("mark"), "toxicity-words")


def fit_round(texts: DataFrame, nets: list[Network], tasks: int) -> None:
    """Fit the networks for one half of the documents, the other half and all of them, each task on its own texts, and average."""
    shared = texts.sparkSession.sparkContext.broadcast(pickle.dumps(nets))

    @lean
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        own, held, size = pickle.loads(shared.value), [], 0
        changed, seen = [np.zeros(len(net.weights), bool) for net in own], [0] * len(own)

        def learn_held() -> None:
            rows = sorted(held, key=lambda r: (r[0], r[1], len(r[2]), r[2].tobytes()))  # the order of arrival may vary
            bounds = np.cumsum([0] + [len(r[2]) for r in rows])
            texts = Texts.of(own[0].table[np.concatenate([r[2] for r in rows])], bounds)
            half, labels = np.array([r[0] & 1 for r in rows]), np.array([r[1] for r in rows], np.float32)
            for i, net in enumerate(own):
                part = np.flatnonzero(half == i) if i < 2 else np.arange(len(rows))
                if len(part):
                    changed[i] |= fit(net, texts, labels, part)
                    seen[i] += len(part)

        for batch in batches:
            for row in zip(batch["mark"].tolist(), batch["label"].tolist(), batch["words"]):
                held.append(row)
                size += len(row[2])
                if size >= TASK_WORDS:
                    learn_held()
                    held, size = [], 0
        if held:
            learn_held()
        for i, net in enumerate(own):
            rows = np.flatnonzero(changed[i]).astype(np.int32)
            for part in np.split(rows, np.flatnonzero(np.diff(rows // SLAB)) + 1):
                if len(part):
                    yield pd.DataFrame({"net": [i], "slab": part[:1] // SLAB, "seen": [float(seen[i])],
                                        "rows": [part.tobytes()], "weights": [net.weights[part].astype(np.float16).tobytes()]})

    def average(group: pd.DataFrame) -> pd.DataFrame:
        """Means over the tasks that changed a row, so that words of few tasks count in full."""
        total, seen = np.zeros((SLAB, SIZE)), np.zeros(SLAB)
        for n, rows, weights in sorted(zip(group["seen"], group["rows"], group["weights"])):
            at = np.frombuffer(rows, np.int32) % SLAB
            total[at] += n * np.frombuffer(weights, np.float16).reshape(-1, SIZE).astype(float)
            seen[at] += n
        at = np.flatnonzero(seen)
        return pd.DataFrame({"net": group["net"].iloc[:1], "slab": group["slab"].iloc[:1], "seen": 0.0,
                             "rows": [(at + SLAB * group["slab"].iloc[0]).astype(np.int32).tobytes()],
                             "weights": [(total[at] / seen[at, None]).astype(np.float16).tobytes()]})

    schema = "net int, slab int, seen double, rows binary, weights binary"
    for row in texts.coalesce(tasks).mapInPandas(learn, schema).groupBy("net", "slab").applyInPandas(average, schema).collect():
        nets[row["net"]].weights[np.frombuffer(row["rows"], np.int32)] = np.frombuffer(row["weights"], np.float16).reshape(-1, SIZE)
    shared.unpersist()


def set_thresholds(texts: DataFrame, nets: list[Network]) -> None:
    """Thresholds of the last network, from the scores that each half of the documents gets from the other half's network."""
    shared = texts.sparkSession.sparkContext.broadcast(pickle.dumps(nets[:2]))

    @lean
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        halves = pickle.loads(shared.value)
        for batch in batches:
            for half, net in enumerate(halves):
                part = batch[batch["mark"] & 1 != half]
                if len(part):
                    words = Texts.of(net.table[np.concatenate(part["words"].tolist())], np.cumsum([0, *map(len, part["words"])]))
                    yield pd.DataFrame({"language": part["language"], "label": part["label"],
                                        "score": net.probability(words).astype(float).round(4)})

    counted = texts.mapInPandas(score, "language int, label int, score double").groupBy("language", "score").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("total"))
    found = pd.DataFrame(counted.collect(), columns=counted.columns)  # 10,001 scores a language at most
    pooled = found.groupby("score", as_index=False)[["toxic", "total"]].sum()
    nets[-1].thresholds[:] = best_threshold(*(pooled[c].to_numpy() for c in ("score", "toxic", "total")))
    for language, own in found.groupby("language"):
        if own["toxic"].sum() >= LEAST_TOXIC:  # fewer say too little about one language
            nets[-1].thresholds[language] = best_threshold(*(own[c].to_numpy() for c in ("score", "toxic", "total")))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Network | None:
    """A network fitted to all documents in ``labels``."""
    bounded_batches(docs.sparkSession)
    texts = read_labelled(docs, labels, key, text, label)
    halves = texts.groupBy(F.col("mark").bitwiseAND(1)).agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("total"), F.sum(F.size("words")).alias("words")).collect()
    if len(halves) < 2 or not all(0 < half["toxic"] < half["total"] for half in halves):
        return None
    known = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().filter(F.col("count") >= LEAST_TEXTS)
    packed = known.select("word").mapInPandas(
        lambda batches: (pd.DataFrame({"words": [batch["word"].to_numpy(np.int32).tobytes()]}) for batch in batches), "words binary")
    start = new_network(np.sort(np.frombuffer(b"".join(row["words"] for row in packed.collect()), np.int32)))  # 2**WORD_BITS words at most
    nets = [Network(start.table, start.weights.copy()) for _ in range(3)]
    for _ in range(ROUNDS):
        fit_round(texts, nets, groups_for(sum(half["words"] for half in halves), TASK_WORDS))
    set_thresholds(texts, nets)
    return nets[-1]


def toxicity(docs: DataFrame, net: Network | None, text: str = "text") -> Column:
    """The score of every whole text, from 0 to 1."""
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(net))

    @F.pandas_udf("double")
    @lean
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own, reader = pickle.loads(shared.value), Reader()
        for batch in batches:
            if own is None:
                yield pd.Series(np.zeros(len(batch)))
                continue
            scores = [np.zeros(0)]
            for words, bounds, languages in reader(batch.tolist()):
                p, cut = own.probability(Texts.of(own.table[words], bounds)).astype(float), own.thresholds[languages]
                scores.append(np.where(p < cut, p / cut * THRESHOLD, THRESHOLD + (p - cut) / (1 - cut) * (1 - THRESHOLD)))
            yield pd.Series(np.concatenate(scores))

    return score(docs[text])


def score_documents(docs: DataFrame, net: Network | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    return docs.select(F.col(key).alias("doc_id"), toxicity(docs, net, text).alias("score"))
