"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by three rounds of random signs and a fast Hadamard
transform, and hashed to the axis it then lies closest to. Each vector also
probes its second closest axis. Vectors at a cosine of 0.93 share one of these
buckets with a probability of 88 % for each rotation; enough independent tables
are made that fewer than one such pair in a million is missed. Pairs that share
a bucket are verified exactly.

Equal vectors take part once, with their number as weight. Large buckets are
compared in blocks, so no bucket has to fit one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.cells import whole_cells
from reelpulse.llm.components import connected_components
from reelpulse.llm.hashtables import run_folder
from reelpulse.llm.textbytes import mix
from reelpulse.llm.vectors import matrix, usable_vectors

COSINE = 0.93
#: Probability that two vectors at COSINE share one of their two nearest axes after one rotation.
_SHARED = 0.88
_MISSED = 1e-6
_BUCKET = 1024
_PAIRS = 1 << 17


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rounds of sign flips and normalized Hadamard transforms; the width must be a power of two."""
    size = vectors.shape[1]
    for flip in signs:
        vectors = vectors * flip
        step = 1
        while step < size:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), size)
            step *= 2
        vectors = vectors / math.sqrt(size)
    return vectors


def bucket_codes(vectors: np.ndarray, labels: np.ndarray, tables: int, rotations: int, seed: int = 9) -> np.ndarray:
    """Buckets (vector, table * 2 ** rotations): one for each choice of a nearest or second nearest axis per rotation."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    rng = np.random.default_rng(seed)
    rows, out = np.arange(len(vectors)), []
    for table in range(tables):
        codes = [mix(labels.astype(np.int64).view(np.uint64) ^ np.uint64((table + 1) << 40))]
        for _ in range(rotations):
            turned = rotate(padded, rng.choice([-1.0, 1.0], size=(3, width)))
            size = np.abs(turned)
            nearest = size.argmax(axis=1)
            size[rows, nearest] = -1
            axes = [2 * a + (turned[rows, a] > 0) for a in (nearest, size.argmax(axis=1))]
            codes = [mix(code + a.astype(np.uint64) + np.uint64(1)) for code in codes for a in axes]
        out += codes
    return np.stack(out, axis=1).view(np.int64) if len(vectors) else np.zeros((0, len(out)), np.int64)


def embedding_groups(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Return (key, n_links, component_id, kept) for every row.

    Rows with equal labels are linked from a cosine of 0.93. ``component_id`` is
    the smallest key that links lead to. Rows with a null label or an unusable
    vector (see ``vectors``) are linked with nothing. Keys must be distinct
    integers.
    """
    spark, folder = table.sparkSession, run_folder(table.sparkSession, "embedding-duplicates")
    rows = usable_vectors(table.where(F.col(label).isNotNull()).select(
        F.col(key).alias("id"), F.xxhash64(label).alias("label"), F.col(vector).cast("array<double>").alias("v")), "v")
    classes = rows.groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("weight"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    rotations = max(1, math.ceil(math.log(max(2, classes.count()) / (64 * _BUCKET), 64))) if classes.count() > 64 * _BUCKET else 1
    tables = math.ceil(math.log(_MISSED) / math.log(1 - _SHARED ** rotations))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = bucket_codes(matrix(batch.column("v")), batch.column("label").to_numpy(), tables, rotations)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * codes.shape[1], pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("first", "weight", "v")), lists], names=["id", "weight", "v", "codes"])

    placed = classes.mapInArrow(place, "id long, weight long, v array<double>, codes array<long>")
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    sizes = placed.select(F.explode("codes").alias("bucket")).groupBy("bucket").count().where("count > 1").select(
        "bucket", F.ceil(F.col("count") / _BUCKET).alias("blocks"))
    members = placed.select("id", F.explode("codes").alias("bucket")).join(sizes, "bucket")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.select("id", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    spread = members.join(placed, "id").withColumn("cell", F.xxhash64("bucket", "low", "high"))
    found = spread.repartition("cell").sortWithinPartitions("cell", "bucket", "low", "high", "id").select(
        "cell", "bucket", (F.col("own") == F.col("low")).alias("left"), (F.col("low") == F.col("high")).alias("inner"), "id", "weight", "codes", "v")
    found.mapInArrow(_compare, "a long, b long, links long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.where("links > 0").groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("links = 0").select("a", "b"))
    classes = classes.join(counts, classes["first"] == counts["a"], "left").join(groups, classes["first"] == groups["id"], "left").select(
        "label", "v", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component"))
    linked = rows.join(classes, ["label", "v"]).select("id", "n_links", "component")
    component = F.coalesce("component", key)
    return table.select(key).join(linked, F.col(key) == F.col("id"), "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"), (component == F.col(key)).alias("kept"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify the pairs of every cell.

    Returns (id, id, weight of its links) sums, and (id, smaller id, 0) links
    that join each group of a cell. A pair that shares several buckets counts
    in the smallest of them.
    """
    for table in whole_cells(batches):
        table = table.combine_chunks()
        column = {name: table.column(name).to_numpy() for name in ("cell", "bucket", "left", "inner", "id", "weight")}
        vectors, codes = matrix(_flat(table, "v")), matrix_of_longs(_flat(table, "codes"))
        vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        starts = np.searchsorted(column["cell"], column["cell"])
        ends = np.searchsorted(column["cell"], column["cell"], side="right")
        later = ends - np.arange(len(ends)) - 1
        done, row = [], 0
        total = np.cumsum(later)
        while row < len(starts):
            stop = max(row + 1, int(np.searchsorted(total, (total[row - 1] if row else 0) + _PAIRS, side="right")))
            i = np.repeat(np.arange(row, stop), later[row:stop])
            j = np.arange(len(i)) - np.repeat(np.cumsum(later[row:stop]) - later[row:stop], later[row:stop]) + i + 1
            row = stop
            fits = (column["inner"][i] | (column["left"][i] != column["left"][j])) & (column["bucket"][i] == column["bucket"][j])
            i, j = i[fits], j[fits]
            near = np.einsum("nd,nd->n", vectors[i], vectors[j]) >= COSINE
            i, j = i[near], j[near]
            for low in range(0, len(i), 1 << 14):
                x, y = i[low:low + (1 << 14)], j[low:low + (1 << 14)]
                first = np.full(len(x), np.iinfo(np.int64).max)
                for k in range(codes.shape[1]):
                    shared = (codes[y] == codes[x, k][:, None]).any(axis=1)
                    first = np.where(shared, np.minimum(first, codes[x, k]), first)
                counts = first == column["bucket"][x]
                done.append((x[counts], y[counts]))
        if done:
            i, j = (np.concatenate(x) for x in zip(*done, strict=True))
            links = np.bincount(i, column["weight"][j], len(starts)) + np.bincount(j, column["weight"][i], len(starts))
            root = column["id"].copy()
            while True:
                low = np.minimum(root[i], root[j])
                before = root.copy()
                np.minimum.at(root, i, low)
                np.minimum.at(root, j, low)
                if (before == root).all():
                    break
            some, moved = np.flatnonzero(links), np.flatnonzero(root != column["id"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[column["id"][some], column["id"][moved]]), pa.array(np.r_[column["id"][some], root[moved]]),
                 pa.array(np.r_[links[some], np.zeros(len(moved))].astype(np.int64))], names=["a", "b", "links"])


def _flat(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name)
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)


def matrix_of_longs(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)
