"""Removal of long byte strings that stand more than once in a corpus.

A byte is removed if a string of ``length`` bytes that covers it also starts
anywhere else, in the same document or another one. Writing out every string
of a corpus takes many times its size, so repeats are found by names of three
sizes, each level looking only at what the one before left open:

1. Every string of ``length`` bytes holds one *anchor*: the shorter string in
   it with the smallest hash. Equal strings choose equal anchors. Neighbouring
   strings mostly share an anchor, and together form a *run*.
2. A run that stands twice as a whole is repeated. A run whose anchor stands in
   no other run has no repeated string.
3. Only where an anchor stands in different runs (at the edges of a copied
   passage) are the single strings named and counted.

Names are 64-bit hashes, counted by hash range, so that no frequent passage
gathers in one task and each count is exact over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.llm.hashtables import HashTable, bucket_bits, run_folder, split_sorted, write_bucket
from reelpulse.llm.textbytes import Chunk, _INVERSE, _power, chunks, mix, substring_hashes

LENGTH = 200
_CHUNK = 1 << 17
_HELD = 1 << 21
SPANS = "array<struct<start:bigint,end:bigint>>"


def remove_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text") -> DataFrame:
    """Return ``docs`` with ``kept`` (the remaining bytes) and ``removed`` (spans of removed bytes).

    Spans are maximal, in order, with an exclusive end. A null text counts as
    empty. Rows are independent documents even if their ids repeat. Columns of
    ``docs`` already named ``kept`` or ``removed`` are replaced.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text"))
    bits, folder = bucket_bits(texts, "text"), run_folder(spark, "repeats")

    runs = texts.mapInArrow(_emit(lambda chunk: _named_runs(chunk, length, bits), bits), _PAIRS)
    sizes = runs.repartition(1 << bits, "bucket").groupBy("bucket").applyInPandas(_find_runs(folder), "bucket int, runs long, anchors long").collect()
    repeated = HashTable(folder, "runs", bits, {r.bucket: r.runs for r in sizes})
    open_anchors = HashTable(folder, "anchors", bits, {r.bucket: r.anchors for r in sizes})

    strings = texts.mapInArrow(_emit(lambda chunk: _open_strings(chunk, length, bits, open_anchors), bits), _PAIRS)
    sizes = strings.repartition(1 << bits, "bucket").groupBy("bucket").applyInPandas(_find_strings(folder), "bucket int, strings long").collect()
    repeated_strings = HashTable(folder, "strings", bits, {r.bucket: r.strings for r in sizes})

    columns = [c for c in docs.columns if c not in ("kept", "removed")]
    schema = T.StructType([*docs.select(*columns).schema.fields, T.StructField("kept", T.BinaryType()),
                           T.StructField("removed", T._parse_datatype_string(SPANS))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, starts, ends = [], [0], [], []
            for chunk in chunks(batch.column(columns.index(text)), _CHUNK):
                gone = _covered(chunk, length, bits, repeated, open_anchors, repeated_strings)
                for low, high in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist(), strict=True):
                    own = gone[low:high]
                    kept.append(chunk.data[low:high][~own].tobytes())
                    turns = np.flatnonzero(np.diff(np.r_[False, own, False]))
                    starts.append(turns[::2])
                    ends.append(turns[1::2])
                    counts.append(counts[-1] + len(turns) // 2)
            spans = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (starts, ends)], ["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(kept, pa.binary()), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)],
                names=[*batch.schema.names, "kept", "removed"])

    return docs.select(*columns).mapInArrow(cut, schema)


def _runs(chunk: Chunk, length: int, bits: int) -> tuple[np.ndarray, ...]:
    """First and last string start of every run, its anchor's name, its own name, and the prefix hashes.

    Both names start with the same bits, so that they lie in the same bucket.
    """
    n, gram = len(chunk.data), (length + 1) // 2
    prefix = chunk.prefix_hashes()
    if n < length:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64), prefix
    grams = mix((prefix[gram:] - prefix[:-gram]) * _power(_INVERSE, n - gram + 1))
    place = np.uint64((1 << n.bit_length()) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width, most = 1, length - gram + 1
    while 2 * width <= most:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < most:
        least = np.minimum(least[:width - most], least[most - width:])
    anchor = (least & place).astype(np.int64)
    valid = np.zeros(len(anchor) + 2, dtype=bool)
    for low, high in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist(), strict=True):
        valid[low + 1:max(low, high - length + 1) + 1] = True
    turn = np.r_[True, anchor[1:] != anchor[:-1], True]
    first = np.flatnonzero(valid[1:-1] & (turn[:-1] | ~valid[:-2]))
    last = np.flatnonzero(valid[1:-1] & (turn[1:] | ~valid[2:]))
    anchors = grams[anchor[first]]
    own = substring_hashes(prefix, first, last + length)
    top = ~np.uint64((1 << (64 - bits)) - 1)
    return first, last, anchors, (anchors & top) | (own >> np.uint64(bits)), prefix


def _expand(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each first to its last."""
    counts = last - first + 1
    return np.repeat(first - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum()) if len(first) else first


def _named_runs(chunk: Chunk, length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    _, _, anchors, names, _ = _runs(chunk, length, bits)
    return names, anchors


def _open_strings(chunk: Chunk, length: int, bits: int, anchors: HashTable) -> tuple[np.ndarray, np.ndarray]:
    first, last, keys, names, prefix = _runs(chunk, length, bits)
    rows = np.flatnonzero(anchors.find(keys)[0])
    rows = rows[np.unique(names[rows], return_index=True)[1]]  # a run that repeats as a whole is known already
    starts = _expand(first[rows], last[rows])
    return substring_hashes(prefix, starts, starts + length), np.zeros(0, dtype=np.uint64)


def _covered(chunk: Chunk, length: int, bits: int, runs: HashTable, anchors: HashTable, strings: HashTable) -> np.ndarray:
    """Which bytes of the chunk some repeated string covers."""
    first, last, keys, names, prefix = _runs(chunk, length, bits)
    whole = runs.find(names)[0]
    rest = np.flatnonzero(~whole)
    rest = rest[anchors.find(keys[rest])[0]]
    starts = _expand(first[rest], last[rest])
    starts = starts[strings.find(substring_hashes(prefix, starts, starts + length))[0]]
    cover = np.zeros(len(chunk.data) + 1, dtype=np.int32)
    np.add.at(cover, np.r_[first[whole], starts], 1)
    np.add.at(cover, np.r_[last[whole] + length, starts + length], -1)
    return np.cumsum(cover[:-1]) > 0


#: once, more: names that a task met once and several times; keys: a second name for each, first those of ``once``.
_PAIRS = "bucket int, once binary, more binary, keys binary"


def _emit(names_of, bits: int):
    """Send the names that ``names_of`` gives for each chunk to their buckets, each name once per flush."""

    def rows(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        names, keys = (np.concatenate(x) for x in zip(*held, strict=True))
        unique, at, counts = np.unique(names, return_index=True, return_counts=True)
        out = []
        for bucket, start, end in split_sorted(unique, bits):
            single = counts[start:end] == 1
            own = at[start:end]
            out.append((bucket, unique[start:end][single].tobytes(), unique[start:end][~single].tobytes(),
                        np.r_[keys[own[single]], keys[own[~single]]].tobytes() if len(keys) else b""))
        columns = list(zip(*out, strict=True)) or [[], [], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(x, pa.binary()) for x in columns[1:])],
                                          names=["bucket", "once", "more", "keys"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for chunk in chunks(batch.column(0), _CHUNK):
                held.append(names_of(chunk))
                size += len(held[-1][0])
                if size > _HELD:
                    yield rows(held)
                    held, size = [], 0
        if held:
            yield rows(held)

    return emit


def _joined(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint64)


def _repeated(group: pd.DataFrame) -> np.ndarray:
    """Sorted names that stand more than once in all."""
    more = _joined(group.more)
    names = np.sort(np.concatenate([_joined(group.once), more, more]))
    return np.unique(names[1:][names[1:] == names[:-1]])


def _find_runs(folder: str):
    def find(group: pd.DataFrame) -> pd.DataFrame:
        bucket = int(group.bucket.iloc[0])
        runs = _repeated(group)
        names = np.concatenate([np.frombuffer(x, dtype=np.uint64) for pair in zip(group.once, group.more, strict=True) for x in pair])
        anchors = _joined(group["keys"])[np.unique(names, return_index=True)[1]]
        anchors, counts = np.unique(anchors, return_counts=True)
        anchors = anchors[counts > 1]
        write_bucket(folder, "runs", bucket, {"hash": runs})
        write_bucket(folder, "anchors", bucket, {"hash": anchors})
        return pd.DataFrame({"bucket": [bucket], "runs": [len(runs)], "anchors": [len(anchors)]})

    return find


def _find_strings(folder: str):
    def find(group: pd.DataFrame) -> pd.DataFrame:
        bucket, strings = int(group.bucket.iloc[0]), _repeated(group)
        write_bucket(folder, "strings", bucket, {"hash": strings})
        return pd.DataFrame({"bucket": [bucket], "strings": [len(strings)]})

    return find
