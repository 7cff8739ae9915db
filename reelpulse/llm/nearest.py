"""Nearest neighbours by inner product from a forest of random-projection trees.

Trees are fitted on a bounded sample and divide all vectors into leaves. A
query searches the trees of the forest together: one priority queue holds the
branches not taken, and the one nearest to the query is opened next. The number
of leaves opened is the least that finds the wanted share of the true
neighbours within the sample. The vectors in those leaves are then compared
with the query exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.vectors import matrix, usable_vectors

TREES = 8
LEAVES = 32
SAMPLE = 10_000
RECALL = 0.96
_BLOCK = 4096
_WAVE = 16_384
_TEST_QUERIES = 200


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order: node i splits into 2 i + 1 and 2 i + 2."""

    directions: np.ndarray  # tree, inner node, dimension
    borders: np.ndarray  # tree, inner node
    visits: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of every vector in every tree (vector, tree)."""
        out = np.zeros((len(vectors), len(self.borders)), dtype=np.int64)
        inner = self.borders.shape[1]
        for tree, (directions, borders) in enumerate(zip(self.directions, self.borders, strict=True)):
            right = vectors @ directions.T >= borders
            node = np.zeros(len(vectors), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + right[np.arange(len(node)), node]
            out[:, tree] = node - inner
        return out

    def search(self, query: np.ndarray, visits: int | None = None) -> list[tuple[int, int]]:
        """(tree, leaf) of the leaves to look into, the most promising first."""
        inner = self.borders.shape[1]
        margins = (self.directions @ query - self.borders).tolist()
        queue = [(0.0, tree, 0) for tree in range(len(margins))]
        found = []
        while queue and len(found) < (visits or self.visits):
            distance, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = margins[tree][node]
                near, far = (2 * node + 2, 2 * node + 1) if margin >= 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(distance, abs(margin)), tree, far))
                node = near
            found.append((tree, node - inner))
        return found


def fit_forest(sample: np.ndarray, k: int, recall: float = RECALL, trees: int = TREES, leaves: int = LEAVES, seed: int = 3) -> Forest:
    """Split the sample at medians between random pairs of its vectors, then measure how many leaves to open."""
    rng = np.random.default_rng(seed)
    inner = leaves - 1
    directions, borders = np.zeros((trees, inner, sample.shape[1])), np.zeros((trees, inner))
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(inner):
            rows = members.pop(node)
            if len(rows) > 1:
                a, b = sample[rng.choice(rows, 2, replace=False)]
                directions[tree, node] = (a - b) / max(float(np.linalg.norm(a - b)), 1e-12)
            places = sample[rows] @ directions[tree, node]
            borders[tree, node] = np.median(places) if len(rows) else 0.0
            right = places >= borders[tree, node]
            members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
    forest = Forest(directions, borders, trees * leaves)
    own = forest.leaves(sample)
    hits, wanted = np.zeros(trees * leaves), 0
    for q in rng.permutation(len(sample))[:_TEST_QUERIES]:
        scores = sample @ sample[q]
        scores[q] = -np.inf
        best = np.argsort(-scores)[:min(k, len(sample) - 1)]
        first = np.full((trees, leaves), trees * leaves)
        for turn, (tree, leaf) in enumerate(forest.search(sample[q])):
            first[tree, leaf] = turn
        hits += np.bincount(first[np.arange(trees), own[best]].min(axis=1), minlength=trees * leaves)[:trees * leaves]
        wanted += len(best)
    visits = int(np.searchsorted(np.cumsum(hits), recall * wanted)) + 1 if wanted else 1
    return Forest(directions, borders, min(max(visits, trees), trees * leaves))


def nearest_neighbours(table: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Return (query_id, rank, key, score): the ``k`` nearest found for each row that ``queries`` selects.

    A query's own row is no candidate. Ties go to the smaller key. Unusable
    vectors (see ``vectors``) take no part. Keys must be distinct. Of equal
    vectors only the ``k + 1`` with the smallest keys are indexed, since no
    others can be among the results.
    """
    rows = usable_vectors(table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks")), "v")
    sample = rows.orderBy(F.xxhash64(F.lit(1), "id"), "id").select("v").limit(SAMPLE).collect()
    schema = f"query_id long, rank int, `{key}` long, score double"
    if len(sample) < 2:
        return table.sparkSession.createDataFrame([], schema)
    forest = fit_forest(np.array([r.v for r in sample]), k)
    equal = Window.partitionBy("v").orderBy("id")
    indexed = rows.withColumn("turn", F.row_number().over(equal)).where(F.col("turn") <= k + 1)
    # A leaf's vectors are dealt into blocks and its queries into waves; each block meets each wave in a group of bounded size.
    held, waiting = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, waves = max(1, -(-held // (LEAVES * _BLOCK))), max(1, -(-waiting // _WAVE))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(matrix(batch.column("v"))) if len(batch) else np.zeros((0, TREES), np.int64)
            cells = (np.arange(leaves.shape[1]) * LEAVES + leaves).ravel()
            at = pa.array(np.repeat(np.arange(len(batch)), leaves.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(cells), batch.column("id").take(at), batch.column("v").take(at)], names=["cell", "id", "v"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[tree * LEAVES + leaf for tree, leaf in forest.search(q)] for q in matrix(batch.column("v"))]
            at = pa.array(np.repeat(np.arange(len(batch)), [len(x) for x in found]), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([c for x in found for c in x], pa.int64()), batch.column("id").take(at), batch.column("v").take(at)],
                                             names=["cell", "id", "v"])

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
        held = held.sort_values("id")
        ids, candidates = held.id.to_numpy(), np.stack(held.v.to_numpy())
        out = []
        for low in range(0, len(asked), 256):
            part = asked.iloc[low:low + 256]
            own, vectors = part.id.to_numpy(), np.stack(part.v.to_numpy())
            scores = vectors @ candidates.T
            scores[own[:, None] == ids] = -np.inf
            most = min(k, len(ids))
            last = -np.partition(-scores, most - 1, axis=1)[:, most - 1]
            near, at = np.nonzero((scores >= (last - 1e-9 * (1 + np.abs(last)))[:, None]) & np.isfinite(scores))
            exact = (vectors[near] * candidates[at]).sum(axis=1)  # the same for equal vectors, wherever they stand
            order = np.lexsort((ids[at], -exact, near))
            near, at, exact = near[order], at[order], exact[order]
            turn = np.arange(len(near)) - np.searchsorted(near, near)
            keep = turn < k
            out.append(pd.DataFrame({"query_id": own[near[keep]], "id": ids[at[keep]], "score": exact[keep]}))
        return pd.concat(out)

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count))

    def copied(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    cells = indexed.select("id", "v").mapInArrow(index, "cell long, id long, v array<double>").withColumn(
        "block", dealt(blocks)).withColumn("wave", copied(waves))
    asked = rows.where("asks").select("id", "v").mapInArrow(ask, "cell long, id long, v array<double>").withColumn(
        "block", copied(blocks)).withColumn("wave", dealt(waves))
    group = ["cell", "block", "wave"]
    found = asked.groupBy(*group).cogroup(cells.groupBy(*group)).applyInPandas(compare, "query_id long, id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")


def search_every_twentieth(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20."""
    return nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0)
