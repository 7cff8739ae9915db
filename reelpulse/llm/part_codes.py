"""Compression of vectors into codes of parts, by codebooks fitted to all vectors.

Each component x becomes the integer floor(scale * x), and each vector is cut
into equal parts. Every part position has a codebook of entries, and a part's
code is the number of its nearest entry, the lower one among equals.

Fitting needs each distinct part only once, with the number of vectors that
have it. Sorted parts are the leaves of a trie in which parts that begin with
the same components share a path. A task walks its share of the trie depth
first, one block of neighbouring leaves at a time: a node takes the squared
distances to all entries from its parent and adds its own component's, so a
common beginning is computed once for all the parts below it. At the leaves
the nearest entry collects the part, as often as it stands in the data. Only
the entries and their sums pass through the driver. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.llm.hashtables import run_folder
from reelpulse.llm.vectors import finite, integers, integer_matrix

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6


@dataclass(frozen=True)
class Codebooks:
    """``entries[p, e]`` is entry ``e`` of part position ``p``."""

    entries: np.ndarray
    scale: int


def trie_distances(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of each distinct part to all entries, and the leaf of each row of sorted ``parts``."""
    branches = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    distances, above = np.zeros((1, len(entries)), dtype=np.int64), np.zeros(len(parts), dtype=np.int64)
    for level in range(parts.shape[1]):
        first = np.flatnonzero(np.r_[True, branches[:, level]])
        distances = distances[above[first]] + (parts[first, level, None] - entries[:, level]) ** 2
        above = np.r_[0, np.cumsum(branches[:, level])]
    return distances, above


def fit(table: DataFrame, vector: str = "embedding", key: str = "vec_id", scale: int = SCALE, parts: int = PARTS,
        entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Fit codebooks to all vectors but those that are null or hold null or non-finite components.

    The entries start as the parts of the vectors with the smallest ``key``, so
    there are fewer if the table has fewer vectors. Each round gives every part
    to its nearest entry and moves the entry to the floor of their mean; an entry
    without parts stays. Vectors of different lengths, and lengths that ``parts``
    doesn't divide, are errors.
    """
    spark = table.sparkSession
    rows = table.where(finite(vector)).select(F.col(key).alias("key"), integers(vector, scale).alias("values"))
    first = np.array([r["values"] for r in rows.orderBy("key").limit(entries).collect()], dtype=np.int64)
    if not len(first):
        return Codebooks(np.zeros((parts, 0, 0), dtype=np.int64), scale)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components can't be cut into {parts} equal parts")
    size = first.shape[1] // parts
    books = first.reshape(-1, parts, size).transpose(1, 0, 2).copy()

    folder = run_folder(spark, "part-codes")
    cut = F.array(*(F.slice("values", 1 + p * size, size) for p in range(parts)))
    rows.select(F.posexplode(_checked(F.col("values"), parts * size, cut)).alias("position", "part")).groupBy("position", "part").agg(
        F.count("*").alias("n")).sortWithinPartitions("position", "part").write.parquet(f"{folder}/parts")
    distinct = spark.read.parquet(f"{folder}/parts")
    for _ in range(rounds):
        collected = distinct.mapInArrow(_collect(books), "position int, entry int, n long, sums array<long>")
        sums = collected.groupBy("position", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(size))).alias("sums"))
        books = books.copy()
        for r in sums.collect():
            books[r.position, r.entry] = np.array(r.sums) // r.n
    return Codebooks(books, scale)


def _checked(values: Column, size: int, result: Column) -> Column:
    """``result``, or an error where the vector has another length than the codebooks."""
    return F.when(F.size(values) == size, result).otherwise(F.raise_error(F.lit(f"all vectors must have {size} components")))


def _collect(books: np.ndarray):
    """Sum up the parts that fall to each entry within a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(books.shape[:2], dtype=np.int64), np.zeros_like(books)
        for batch in batches:
            positions, weights = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("position", "n"))
            parts = integer_matrix(batch.column("part"))
            for p in np.unique(positions).tolist():
                own, weight = parts[positions == p], weights[positions == p]
                distances, leaves = trie_distances(own, books[p])
                nearest = distances.argmin(axis=1)[leaves]
                np.add.at(n[p], nearest, weight)
                np.add.at(sums[p], nearest, own * weight[:, None])
        position, entry = np.nonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(position, pa.int32()), pa.array(entry, pa.int32()), pa.array(n[position, entry]), pa.array(sums[position, entry].tolist(), pa.list_(pa.int64()))],
            names=["position", "entry", "n", "sums"])

    return run


def encode(table: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Return the usable rows of ``table`` with ``code``, one byte for each part, and ``error``.

    ``error`` is the squared distance between the integer vector and the entries
    that its code names. Columns already named ``code`` or ``error`` are replaced.
    """
    columns = [c for c in table.columns if c not in ("code", "error")]
    schema = T.StructType([*table.select(*columns).schema.fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    parts, _, size = books.entries.shape
    values = _checked(F.col(vector), parts * size, integers(vector, books.scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = integer_matrix(batch.column(len(columns))).reshape(len(batch), parts, size)
            codes, error = np.zeros((len(batch), parts), dtype=np.uint8), np.zeros(len(batch), dtype=np.int64)
            for p in range(parts if len(batch) else 0):
                order = np.lexsort(whole[:, p].T[::-1])
                distances, leaves = trie_distances(whole[order, p], books.entries[p])
                codes[order, p] = distances.argmin(axis=1)[leaves]
                error[order] += distances.min(axis=1)[leaves]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                             names=[*columns, "code", "error"])

    return table.where(finite(vector)).select(*columns, values.alias("_values")).mapInArrow(run, schema)
