"""Clustering of vectors around centroids, with most comparisons made on compressed vectors.

Each component x becomes the integer floor(scale * x). A *block* is a batch of
vectors: its full vectors lie in a file of the shared folder, and a table row
holds for each of them one small cell number per dimension. Each dimension's
cells divide the block's own range evenly, so an extreme value elsewhere
doesn't make them coarser.

A round reads the cells only. Tables of each cell's share in the distance to
each centroid add up to an interval that holds the true distance. Where one
centroid's interval lies below all others the nearest centroid is certain. A
full vector is fetched where intervals overlap, to compare just those
centroids, or where it moves to another cluster, whose sum it then joins.
Sums are kept from round to round, so the vectors that stay are never read.
All arithmetic is exact, and only sums per cluster pass through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.llm.hashtables import map_array, run_folder, write_bucket
from reelpulse.llm.vectors import finite, integer_matrix, integers

SCALE, DIMENSIONS, CENTROIDS, ROUNDS, CELL_BITS = 256, 64, 40, 5, 6


def first_by_hash(key: str, seed: int = 2) -> Column:
    """Order that draws the first centroids at random, the same in every run."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256)


def cluster(table: DataFrame, vector: str = "embedding", key: str = "vec_id", scale: int = SCALE, dimensions: int = DIMENSIONS,
            centroids: int = CENTROIDS, rounds: int = ROUNDS, bits: int = CELL_BITS) -> tuple[DataFrame, np.ndarray]:
    """Return (key, cluster, distance) of every usable vector, and the integer centroids.

    Vectors that are null, of another length than ``dimensions`` or hold null or
    non-finite components take no part. Centroids start as the vectors that
    ``first_by_hash`` puts first; fewer vectors give fewer centroids. Each round
    gives every vector to its nearest centroid, the lower number among equals,
    and moves the centroid to the floor of the mean; one without vectors stays.
    ``distance`` is squared and belongs to the final centroids.
    """
    spark, folder = table.sparkSession, run_folder(table.sparkSession, "clusters")
    rows = table.where(finite(vector) & (F.size(vector) == dimensions)).select(F.col(key).alias("key"), integers(vector, scale).alias("values"))
    first = rows.orderBy(first_by_hash("key"), "key").limit(centroids).collect()
    places = np.array([r["values"] for r in first], dtype=np.int64).reshape(-1, dimensions)
    kind = T.ArrayType(table.schema[key].dataType)
    schema = T.StructType([
        T.StructField("file", T.StringType()), T.StructField("keys", kind), T.StructField("low", T.BinaryType()), T.StructField("step", T.BinaryType()),
        T.StructField("cells", T.BinaryType()), T.StructField("clusters", T.BinaryType()),
        T.StructField("moved", T._parse_datatype_string("array<struct<cluster:int,n:bigint,sums:array<bigint>>>"))])

    def stored(blocks: DataFrame, name: str) -> DataFrame:
        blocks.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = stored(rows.mapInArrow(_compress(folder, bits), schema), "cells")
    n, sums = np.zeros(len(places), dtype=np.int64), np.zeros_like(places)
    for step in range(rounds if len(places) else 0):
        blocks = stored(blocks.mapInArrow(_assign(folder, places), schema), f"round-{step}")
        moved = blocks.select(F.explode("moved").alias("m")).select("m.*").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(dimensions))).alias("sums"))
        for r in moved.collect():
            n[r.cluster] += r.n
            sums[r.cluster] += np.array(r.sums)
        places = np.where(n[:, None] > 0, sums // np.maximum(n, 1)[:, None], places)
    result = T.StructType([table.schema[key], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    return blocks.mapInArrow(_measure(folder, places), result), places


def _compress(folder: str, bits: int):
    """Write each batch of full vectors to a file and pass on its cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors, file = integer_matrix(batch.column(1)), uuid.uuid4().hex
            low = vectors.min(axis=0)
            step = (vectors.max(axis=0) - low >> bits) + 1
            write_bucket(folder, file, 0, {"vectors": vectors.astype("<i4")})
            yield _block(batch.schema.field(0).type, file, batch.column(0), low, step,
                         ((vectors - low) // step).astype(np.uint8), np.full(len(batch), -1, dtype="<i4"), [])

    return run


def _block(key: pa.DataType, file: str, keys: pa.Array, low: np.ndarray, step: np.ndarray, cells: np.ndarray, clusters: np.ndarray,
           moved: list[dict]) -> pa.RecordBatch:
    sums = pa.list_(pa.struct([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))
    return pa.RecordBatch.from_arrays(
        [pa.array([file]), pa.array([keys.to_pylist()], pa.list_(key)), *(pa.array([x.tobytes()], pa.binary()) for x in (low, step, cells, clusters)),
         pa.array([moved], sums)], names=["file", "keys", "low", "step", "cells", "clusters", "moved"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            low, step = (np.frombuffer(batch.column(c)[row].as_py(), dtype=np.int64) for c in ("low", "step"))
            cells = np.frombuffer(batch.column("cells")[row].as_py(), dtype=np.uint8).reshape(-1, len(low))
            yield (batch.column("file")[row].as_py(), batch.column("keys")[row].values, low, step, cells,
                   np.frombuffer(batch.column("clusters")[row].as_py(), dtype="<i4"))


def nearest(cells: np.ndarray, low: np.ndarray, step: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids may be the nearest of each compressed vector.

    The bounds leave out the vector's own squared length, which is the same for
    all centroids: the rest is c * c - 2 * c * x in each dimension, and a cell
    holds the values from its lower end to ``step - 1`` above it.
    """
    ends = low + np.arange(cells.max(initial=0) + 1)[:, None] * step
    shares = (centroids * centroids)[:, None] - 2 * centroids[:, None] * ends
    shares = np.ascontiguousarray(shares.transpose(2, 1, 0))
    at_end = np.zeros((len(cells), len(centroids)), dtype=np.int64)
    for dimension, table in enumerate(shares):
        at_end += table[cells[:, dimension]]
    reach = 2 * centroids * (step - 1)
    least, most = at_end - np.maximum(reach, 0).sum(axis=1), at_end - np.minimum(reach, 0).sum(axis=1)
    return least <= most.min(axis=1, keepdims=True)


def _assign(folder: str, centroids: np.ndarray):
    """Give each vector of a block to its nearest centroid, and report the sums that change."""
    squares = (centroids * centroids).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, keys, low, step, cells, before in _blocks(batches):
            open_to = nearest(cells, low, step, centroids)
            now = open_to.argmax(axis=1).astype("<i4")
            unsure = open_to.sum(axis=1) > 1
            fetched = np.flatnonzero(unsure | (now != before))
            vectors = map_array(folder, file, "vectors", 0, "<i4").reshape(-1, len(low))[fetched].astype(np.int64)
            exact = np.where(open_to[fetched], squares - 2 * _products(vectors, centroids), np.iinfo(np.int64).max)
            now[fetched] = exact.argmin(axis=1)
            changed = now[fetched] != before[fetched]
            old, new, vectors = before[fetched][changed], now[fetched][changed], vectors[changed]
            n, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
            for clusters, sign in ((old, -1), (new, 1)):
                known = clusters >= 0
                np.add.at(n, clusters[known], sign)
                np.add.at(sums, clusters[known], sign * vectors[known])
            touched = np.union1d(old[old >= 0], new).tolist()
            yield _block(keys.type, file, keys, low, step, cells, now,
                         [{"cluster": c, "n": int(n[c]), "sums": sums[c].tolist()} for c in touched])

    return run


def _products(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, in doubles where these hold them exactly."""
    largest = int(np.abs(vectors).max(initial=0)) * int(np.abs(centroids).max(initial=0)) * centroids.shape[1]
    if largest < 1 << 53:
        return (vectors.astype(np.float64) @ centroids.T.astype(np.float64)).astype(np.int64)
    return vectors @ centroids.T


def _measure(folder: str, centroids: np.ndarray):
    """Assign once more and measure the distances to the final centroids."""
    assign = _assign(folder, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, keys, low, _, _, clusters in _blocks(assign(batches)):
            vectors = map_array(folder, file, "vectors", 0, "<i4").reshape(-1, len(low)).astype(np.int64)
            distances = ((vectors - centroids[clusters]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([keys, pa.array(clusters, pa.int32()), pa.array(distances)], names=["key", "cluster", "distance"])

    return run
