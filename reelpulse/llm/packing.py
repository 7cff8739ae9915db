"""Packing of tokenized documents into training sequences by fitted patterns.

Documents are tokenized and cut into pieces no longer than a sequence. Which
pieces share a sequence depends on their lengths alone, so the plan is made
from the histogram of lengths, which is no longer than a sequence has tokens:

1. List every pattern of up to three lengths that fills a sequence exactly.
2. Fit how often each pattern repeats by non-negative least squares, so that
   together they use up the histogram, and round down.
3. Place the lengths left over by best fit, longest first.

Each piece then finds its sequence from its rank among the pieces of its
length. Ranks are counted in blocks, so a length that many pieces share is not
gathered in one task.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.hashtables import run_folder

CAPACITY = 1024
END_ID = 2
_ITERATIONS = 400
_CACHED_WORDS = 400_000
#: How this vocabulary splits text before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordTokenizer(dict):
    """Token ids of a text, as little-endian 32-bit numbers, from a byte-level BPE vocabulary file.

    The split pattern always parts a text before a space that a non-space
    follows. Ids of the parts are remembered, since most words come back.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self._added = {token: int(i).to_bytes(4, "little") for token, i in added.items()}
        self._added_tokens = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token) and token not in added}
        self._encoding = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        ids = self[word] = self._ids(" " + word)
        return ids

    def _ids(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text; a token that the file adds to the vocabulary is one id wherever its name stands."""
        if not self._added_tokens or not any(token in text for token in self._added):
            return self._encode(text)
        return b"".join(self._added.get(part) or self._encode(part) for part in self._added_tokens.split(text) if part)

    def _encode(self, text: str) -> bytes:
        first, *rest = re.split(r" (?=\S)", text) if _WIDE_SPACE.search(text) else text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


_WIDE_SPACE = re.compile(r" (?:\s|$)")
_tokenizers: dict[str, WordTokenizer] = {}


def _document_ids(text: str | None, path: str) -> bytes:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path].encode(text or "") + END_ID.to_bytes(4, "little")


def _cuts(length: int, capacity: int) -> list[int]:
    """Bounds of a document's pieces; only the first may be shorter than a sequence."""
    return [0, *range((length - 1) % capacity + 1, length + 1, capacity)]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return one row per piece: (key, piece, start, length, ids_crc32, sequence_id, offset).

    ``start`` and ``length`` give the piece's ids within its document, and
    ``offset`` its place in the sequence; pieces lie there without gaps. Every
    document ends with id 2, so a null or empty text is one piece of one id.
    ``tokenizer`` is a path that every worker can open. The number of patterns
    grows with the square of ``capacity`` (87,000 at 1,024).
    """
    spark = docs.sparkSession
    path, folder = tokenizer or default_tokenizer(), run_folder(spark, "packing")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = _document_ids(text.as_py(), path)
                cuts = _cuts(len(ids) // 4, capacity)
                rows += [(row, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()), *(pa.array(x, pa.int64()) for x in columns[2:])],
                names=[key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long").write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64(key, "piece"), F.lit(blocks)))
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = Slots(plan_patterns(lengths, capacity))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "block").orderBy(key, "piece")) - 1)
    ranked = ranked.join(before, ["length", "block"]).select(
        key, "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.find(*(batch.column(c).to_numpy() for c in ("length", "rank")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def training_sequences(docs: DataFrame, placed: DataFrame, tokenizer: str | None = None,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (sequence_id, input_ids) for the pieces that ``pack_documents`` placed.

    ``docs`` are the same documents. An id may stand several times, as after mixing, if its text is the same each time.
    """
    path = tokenizer or default_tokenizer()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.frombuffer(_document_ids(t, path), dtype="<u4")[s:s + n].astype("int32")
                   for t, s, n in zip(batch[text], batch.start, batch.length, strict=True)]
            yield pd.DataFrame({"sequence_id": batch.sequence_id, "offset": batch.offset, "ids": ids})

    found = docs.select(key, text).dropDuplicates([key]).join(placed.select(key, "start", "length", "sequence_id", "offset"), key)
    parts = found.mapInPandas(pieces, "sequence_id long, offset long, ids array<int>")
    return parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("input_ids"))


def plan_patterns(lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that share a sequence and how often each repeats; together they use every length up."""
    have = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in lengths.items():
        have[length] = count
    plan = [((capacity,), int(have[capacity]))] if have[capacity] else []
    have[capacity] = 0
    patterns = _full_patterns(np.flatnonzero(have), capacity)
    repeats = _fit(patterns, have).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        pattern = Counter(int(x) for x in patterns[i] if x)
        times = min(int(repeats[i]), *(int(have[x]) // n for x, n in pattern.items()))
        if times:
            plan.append((tuple(pattern.elements()), times))
            for x, n in pattern.items():
                have[x] -= n * times
    return plan + _best_fit(have, capacity)


def _full_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Every a <= b <= c of present lengths (0 for none) that add up to ``capacity``."""
    known = np.zeros(capacity + 1, dtype=bool)
    known[present] = True
    known[0] = True
    out = [np.zeros((0, 3), dtype=np.int64)]
    for a in np.flatnonzero(known[:capacity // 3 + 1]):
        b = np.arange(max(a, 1), (capacity - a) // 2 + 1)
        b = b[known[b] & known[capacity - a - b]]
        out.append(np.stack([np.full(len(b), a), b, capacity - a - b], axis=1))
    return np.concatenate(out)


def _fit(patterns: np.ndarray, have: np.ndarray) -> np.ndarray:
    """Repeats x >= 0 that bring the lengths used closest to ``have`` (accelerated projected gradient)."""
    target = have.astype(np.float64)
    target[0] = 0
    x = np.zeros(len(patterns))
    if not len(x):
        return x

    def used(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(patterns[:, k], weights=x, minlength=len(have)) for k in range(3))
        out[0] = 0
        return out

    def gradient(x: np.ndarray) -> np.ndarray:
        error = used(x) - target
        return error[patterns].sum(axis=1)

    step = 1 / (3 * max(1.0, used(np.ones(len(x))).max()))
    ahead, speed = x, 1.0
    for _ in range(_ITERATIONS):
        new = np.maximum(ahead - step * gradient(ahead), 0)
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead = new + (speed - 1) / faster * (new - x)
        x, speed = new, faster
    return x + 1e-6


def _best_fit(have: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Place the remaining lengths, longest first, each where it leaves the least space."""
    open_by_space: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)

    def put(pattern: tuple[int, ...], space: int, count: int) -> None:
        open_by_space[space][pattern] = open_by_space[space].get(pattern, 0) + count

    for length in np.flatnonzero(have)[::-1].tolist():
        left = int(have[length])
        while left:
            space = next((s for s in range(length, capacity) if open_by_space.get(s)), None)
            if space is None:
                each = min(capacity // length, left)
                put((length,) * each, capacity - each * length, left // each)
                left %= each
                continue
            pattern, count = open_by_space[space].popitem()
            each = min(space // length, left)
            times = min(count, left // each)
            put(pattern + (length,) * each, space - each * length, times)
            if count > times:
                put(pattern, space, count - times)
            left -= each * times
    return [(pattern, count) for patterns in open_by_space.values() for pattern, count in patterns.items()]


class Slots:
    """Where the n-th piece of each length goes."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        rows, taken, sequence = [], Counter(), 0
        for pattern, times in plan:
            offset = 0
            for length in pattern:
                rows.append((length, taken[length], sequence, offset))
                taken[length] += times
                offset += length
            sequence += times
        rows.sort()
        self._length, self._first, self._sequence, self._offset = np.array(rows, dtype=np.int64).reshape(-1, 4).T.copy()

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset for pieces given by length and rank."""
        at = np.searchsorted((self._length << 40) + self._first, (lengths << 40) + ranks, side="right") - 1
        return self._sequence[at] + ranks - self._first[at], self._offset[at]
