"""Vector codes, vector clusters and byte-level tokens against plain versions, on rows made up for the tests."""

from __future__ import annotations

import base64
import math
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from reelpulse.llm import byte_pairs, cell_clusters, part_codes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vectors(spark):
    """Rounded values, so that parts share beginnings and distances tie; copies, an outlier and unusable vectors."""
    rng = np.random.default_rng(3)
    values = [np.round(rng.normal(size=16), 1).tolist() for _ in range(300)]
    rows = [(i, v, int(i % 3) or None, "x") for i, v in enumerate(values)]
    rows += [(400 + i, values[5], 2, "x") for i in range(120)] + [(600, [900.0] * 16, 2, "x"), (601, [0.0] * 16, 2, "x")]
    rows += [(-3, None, 1, "x"), (-2, [1.0, None] * 8, 1, "x"), (-1, [float("nan")] * 16, 1, "x"), (700, [float("inf")] * 16, 1, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(5)


def _integers(table, scale):
    rows = {r.vec_id: r.embedding for r in table.collect()}
    return {i: [math.floor(scale * x) for x in v] for i, v in sorted(rows.items()) if v and all(x is not None and math.isfinite(x) for x in v)}


def _squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def _lloyd(points, centres, rounds):
    """Plain exact rounds of assigning and averaging; returns the centres and each point's nearest one."""
    for step in range(rounds + 1):
        nearest = [min(range(len(centres)), key=lambda k: (_squared(p, centres[k]), k)) for p in points]
        if step == rounds:
            return centres, nearest
        members = [[p for p, k in zip(points, nearest, strict=True) if k == c] for c in range(len(centres))]
        centres = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centres, strict=True)]


def test_part_codes_match_plain_codebooks(vectors):
    whole = _integers(vectors, 64)
    books = part_codes.fit(vectors, scale=64, parts=4, entries=5, rounds=3)
    coded = {r.vec_id: r for r in part_codes.encode(vectors, books).collect()}
    assert coded.keys() == whole.keys()
    errors = dict.fromkeys(whole, 0)
    for p in range(4):
        points = [v[4 * p:4 * p + 4] for v in whole.values()]
        centres, nearest = _lloyd(points, points[:5], 3)
        assert books.entries[p].tolist() == centres
        for i, point, k in zip(whole, points, nearest, strict=True):
            assert coded[i]["code"][p] == k
            errors[i] += _squared(point, centres[k])
    assert {i: r.error for i, r in coded.items()} == errors


def test_part_codes_of_odd_tables(spark, vectors):
    empty = vectors.where("false")
    assert part_codes.encode(empty, part_codes.fit(empty)).count() == 0
    few = part_codes.fit(vectors.where("vec_id in (1, 2)"), parts=2)
    assert few.entries.shape == (2, 2, 8)
    with pytest.raises(ValueError, match="equal parts"):
        part_codes.fit(vectors, parts=3)
    with pytest.raises(Exception, match="must have 16 components"):
        part_codes.fit(vectors.union(spark.createDataFrame([(900, [1.0] * 8, 1, "x")], vectors.schema)))


@pytest.mark.parametrize("bits", [1, 6])
def test_clusters_match_plain_centroids(vectors, bits):
    whole = _integers(vectors, 32)
    first = [r.vec_id for r in vectors.where(F.col("vec_id").isin(*whole)).orderBy(cell_clusters.first_by_hash("vec_id")).limit(7).collect()]
    centres, nearest = _lloyd(list(whole.values()), [whole[i] for i in first], 4)
    found, centroids = cell_clusters.cluster(vectors, scale=32, dimensions=16, centroids=7, rounds=4, bits=bits)
    assert centroids.tolist() == centres
    expected = {(i, k, _squared(v, centres[k])) for (i, v), k in zip(whole.items(), nearest, strict=True)}
    assert {tuple(r) for r in found.collect()} == expected


def test_clusters_of_odd_tables(vectors):
    found, centroids = cell_clusters.cluster(vectors.where("vec_id < 3"), dimensions=16)
    assert found.count() == len(centroids) == 3
    assert found.agg(F.sum("distance")).first()[0] == 0
    found, centroids = cell_clusters.cluster(vectors, dimensions=17)
    assert found.count() == len(centroids) == 0


def test_cells_leave_few_centroids_open():
    """On grouped vectors the cells alone settle the nearest centroid of most, and never rule out the true one."""
    rng = np.random.default_rng(8)
    centroids = rng.integers(-100, 100, (20, 32))
    true = rng.integers(0, 20, 2000)
    values = centroids[true] + rng.integers(-20, 20, (2000, 32))
    low = values.min(axis=0)
    step = (values.max(axis=0) - low >> 6) + 1
    open_to = cell_clusters.nearest((values - low) // step, low, step, centroids)
    exact = ((values[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert open_to[np.arange(2000), exact].all()
    assert (open_to.sum(axis=1) == 1).mean() > 0.9


@pytest.fixture(scope="module")
def library():
    with open(byte_pairs.default_vocabulary(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _texts():
    """Invented texts of signs at which words start or end in different ways."""
    rng = random.Random(5)
    signs = ["'", "s", "t", "re", "v", "e", "ll", "d", " ", "  ", "\n", "\t", " ", "　", "\x1c", "é", "é", "中", "9", "٣", "!", "’", "\U0001f600", "S"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(4000)]
    return [*texts, "".join(rng.choices(signs, k=60_000)), "a" * 70_000, "<|endoftext|> it's", None, "", " ", "it's\r\n"]


@pytest.mark.parametrize("window", [40, byte_pairs.WINDOW])
def test_tokens_equal_the_library(library, monkeypatch, window):
    monkeypatch.setattr(byte_pairs, "WINDOW", window)
    texts = _texts()
    data, offsets = byte_pairs.text_bytes(pa.array(texts))
    ids, _, bounds = byte_pairs.vocabulary(byte_pairs.default_vocabulary()).encode(data, offsets)
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == library.encode_ordinary(text or ""), text and text[:40]


def test_tokens_decode_to_the_text(spark):
    texts = _texts()
    table = spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    encoded = byte_pairs.encode(table)
    assert {r.doc_id: bytes(r.decoded).decode() for r in byte_pairs.decode(encoded).collect()} == {i: text or "" for i, text in enumerate(texts)}
    middle = encoded.where("length(ids) >= 40").select("text", *(F.expr(f"substring({c}, 9, 24)").alias(c) for c in ("ids", "starts")))
    for r in byte_pairs.decode(middle).collect():
        start = int.from_bytes(r.starts[:4], "little")
        assert r.text.encode()[start:start + len(r.decoded)] == r.decoded
    assert byte_pairs.decode(byte_pairs.encode(table.where("false"))).count() == 0
