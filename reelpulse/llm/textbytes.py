"""Whole-array hashing of text, shared by the operators that compare or count text.

Texts arrive in Arrow batches. Their UTF-8 bytes already lie end to end in
one buffer, so words, shingles and byte strings of all documents of a chunk
are hashed with a few numpy operations instead of one Python call per word.

Words are the runs matched by ``[^\\x20\\x09-\\x0D]+`` after lower-casing A-Z.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_ONE = np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; only what usual chunks need is kept."""
    if len(_powers[base]) >= n:
        return _powers[base][:n]
    steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
    steps[0] = _ONE
    powers = np.multiply.accumulate(steps)
    if len(powers) == CHUNK_BYTES + 1:
        _powers[base] = powers
    return powers[:n]


class Chunk:
    """Consecutive documents: their bytes end to end and where each one starts and ends."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hashes(self, lower: bool = False) -> np.ndarray:
        """Polynomial hash of every prefix of the chunk; substrings follow by subtraction."""
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data]
        values *= _power(_BASE, len(values))
        np.cumsum(values, out=out[1:])
        return out

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and for each document the range of its words (n + 1 bounds)."""
        n = len(self.data)
        if not n:
            return np.zeros(0, dtype=np.uint64), np.zeros(len(self) + 1, dtype=np.int64)
        inside = ~_SPACE[self.data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.empty(n, dtype=bool)
        before[0], before[1:] = False, inside[:-1]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.empty(n, dtype=bool)
        after[-1], after[:-1] = False, inside[1:]
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        prefix = self.prefix_hashes(lower=True)
        hashes = substring_hashes(prefix, starts, ends)
        return hashes, np.searchsorted(starts, self.offsets)


def substring_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte string [start, end); equal strings have equal hashes wherever they stand."""
    raw = (prefix[ends] - prefix[starts]) * _power(_INVERSE, len(prefix))[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow text column end to end, and where each text starts and ends; a null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def parts(batches: Iterator[pa.RecordBatch], most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes, so that what a task makes of a batch stays small."""
    for batch in batches:
        rows = max(1, len(batch) * most // max(batch.nbytes, 1))
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split an Arrow text column into chunks of about ``most`` bytes; a longer text is one chunk."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield Chunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last
