"""Link embeddings by cosine similarity with a forest of random-projection trees.

Each tree splits the vectors at random directions, near the median of every
node; vectors close to a split go to both sides.  Similar vectors then share a
leaf in most trees.  Leaves are compared in full, in double precision, and a
pair counts only in the first leaf that both share, so links are counted once
without listing pairs.

Split points are fitted to a bounded sample; every vector is put into leaves.
Trees deepen with the number of vectors, also by what goes to both sides, so
leaves keep their size.  Below the nodes that the sample can tell apart, all
nodes of a level share the split of the whole sample along its direction.
Equal vectors are compared once and counted as often as they occur.  A leaf
too large for one task is compared in pairs of blocks.

Vectors that are null, zero, or hold a null or non-finite component link with
nothing.  Repeated ids are separate vectors; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.llm.staging import bounded_batches, stage

MIN_COSINE = 0.9
TREES = 16
#: Split points are fitted to this many vectors, in nodes of at least 32; trees stop splitting at about this many vectors a leaf.
SAMPLE_VECTORS, LEAF_VECTORS = 8192, 256
#: Share of a node's vectors, on each side of its split, that go to both sides.
OVERLAP = 0.04
#: Most vectors compared with each other in one piece.
BLOCK_VECTORS = 4096

LEAVES = "id long, copies long, vector binary, leaves array<long>"


class Forest:
    """Directions per tree and level, and per node the bounds between which vectors go both ways."""

    def __init__(self, sample: np.ndarray, vectors: int, trees: int = TREES, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.depth = min(30, int(np.ceil(np.log2(max(1, vectors / LEAF_VECTORS)) / np.log2(2 / (1 + 2 * OVERLAP)))))
        self.fitted = min(self.depth, int(np.log2(max(1, len(sample) / 32))))
        self.directions = rng.normal(size=(trees, self.depth, sample.shape[1]))
        self.bounds = np.zeros((trees, 2 ** self.fitted, 2))  # nodes numbered from 1, row by row
        self.deeper = np.zeros((trees, self.depth, 2))
        for tree in range(trees):
            heights, nodes = sample @ self.directions[tree].T, [np.arange(len(sample))]
            self.deeper[tree] = np.quantile(heights, [0.5 - OVERLAP, 0.5 + OVERLAP], 0).T if len(sample) else 0
            for level in range(self.fitted):
                below = []
                for k, rows in enumerate(nodes):
                    h = heights[rows, level]
                    low, middle, high = np.quantile(h, [0.5 - OVERLAP, 0.5, 0.5 + OVERLAP]) if len(h) else (0, 0, 0)
                    self.bounds[tree, 2 ** level + k] = low, high
                    below += [rows[h < middle], rows[h >= middle]]
                nodes = below

    def leaves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Ascending leaf numbers of every vector, over all trees."""
        rows, leaves = [], []
        for tree, (directions, bounds, deeper) in enumerate(zip(self.directions, self.bounds, self.deeper)):
            heights, row, node = vectors @ directions.T, np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                h, (low, high) = heights[row, level], bounds[node].T if level < self.fitted else deeper[level]
                left, right = h < high, h >= low
                right |= ~left
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(tree << 32 | node)
        rows, leaves = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaves, rows))
        return np.split(leaves[order], np.searchsorted(rows[order], np.arange(1, len(vectors))))


def first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest number in both rows; rows ascend and are filled up with -1 at the end."""
    out = np.full(len(a), -1, np.int64)
    for column in a.T[::-1]:
        hit = (column >= 0) & (b == column[:, None]).any(1)
        out[hit] = column[hit]
    return out


def compare(leaf: int, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, leaves: np.ndarray, own: np.ndarray,
            mixed: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links of every vector that count in this leaf, and for each the first vector it is connected to here.

    ``own`` tells two blocks apart; if ``mixed``, only pairs across them count.
    """
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for first in range(0, len(ids), 512):
        i, j = np.nonzero(vectors[first:first + 512] @ vectors.T >= MIN_COSINE)
        i += first
        kept = (i < j) & ((own[i] != own[j]) if mixed else True)
        i, j = i[kept], j[kept]
        for k in range(0, len(i), 100_000):
            a, b = i[k:k + 100_000], j[k:k + 100_000]
            counts = first_shared(leaves[a], leaves[b]) == leaf
            a, b = a[counts], b[counts]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
            while len(a):
                low = np.minimum(label[a], label[b])
                np.minimum.at(label, label[a], low)
                np.minimum.at(label, label[b], low)
                label = label[label]
                apart = label[a] != label[b]
                a, b = a[apart], b[apart]
    while (label[label] != label).any():
        label = label[label]
    return links, ids[label]


def link_embeddings(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row."""
    spark = embeddings.sparkSession
    bounded_batches(spark)
    values = F.col("_vector")
    usable = F.exists(values, lambda x: x != 0) & ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = embeddings.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("_vector"))
    rows = stage(rows.withColumn("mark", F.when(usable, F.sha2(F.to_json("_vector"), 256))), "vectors")
    distinct = stage(rows.filter("mark IS NOT NULL").groupBy("mark").agg(
        F.min(F.struct("vec_id", "_vector")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("mark", F.col("first.vec_id").alias("id"), "copies", F.col("first._vector").alias("_vector")), "distinct-vectors")

    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("_vector").toPandas()["_vector"]
    if total == 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    size = max(map(len, sample))
    forest = Forest(unit(sample, size), total)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = unit(batch["_vector"], size)
            yield pd.DataFrame({"id": batch["id"], "copies": batch["copies"], "vector": [v.tobytes() for v in vectors],
                                "leaves": forest.leaves(vectors)})

    placed = stage(distinct.select("id", "copies", "_vector").mapInPandas(place, LEAVES), "leaves")
    dealt = placed.withColumn("leaf", F.explode("leaves"))
    sizes = dealt.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    dealt = (dealt.join(sizes, "leaf").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        longest = max(map(len, group["leaves"]))
        leaves = np.array([np.append(x, np.full(longest - len(x), -1)) for x in group["leaves"]]).astype(np.int64)
        links, root = compare(int(group["leaf"].iloc[0]), group["id"].to_numpy(), group["copies"].to_numpy(),
                              np.stack([np.frombuffer(v) for v in group["vector"]]), leaves, group["own"].to_numpy(),
                              group["low"].iloc[0] != group["high"].iloc[0])
        return pd.DataFrame({"id": group["id"], "links": links, "root": root})[links > 0]

    found = stage(dealt.groupBy("leaf", "low", "high").applyInPandas(link, "id long, links long, root long"), "leaf-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    together = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = (distinct.select("mark", "id", "copies").join(links, "id", "left").join(together, "id", "left")
               .select("mark", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return rows.join(counted, "mark", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def unit(vectors, size: int) -> np.ndarray:
    """Vectors of length one, as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    out /= np.abs(out).max(1, keepdims=True)  # keeps very large and very small components from overflowing
    return out / np.linalg.norm(out, axis=1, keepdims=True)
