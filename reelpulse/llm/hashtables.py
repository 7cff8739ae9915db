"""Sorted hash arrays that tasks write to the shared folder and workers map into memory.

A table maps 64-bit hashes to small values. It is split into buckets by the
leading bits of the hash, one file of sorted hashes and one file per value
column for each bucket. Workers map the files of a shared file system straight
into memory, so a table takes no heap and all workers of a machine share its
pages; from an object store or HDFS a worker first copies the bucket to an
unnamed temporary file, which vanishes with the process. The number of buckets
follows the size of the texts, so that one bucket stays small however large
they are. A worker lets go of a task's maps when another task opens a table.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.session import checkpoint_root

BUCKET_BYTES = 8 << 20


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder the session names."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"


def bucket_bits(texts: DataFrame, text: str) -> int:
    """Bits of a hash that choose its bucket: one bucket for about ``BUCKET_BYTES`` of text, eight at least."""
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(3, math.ceil(math.log2(max(size, 1) / BUCKET_BYTES)))


def buckets_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def split_sorted(hashes: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(bucket, start, end) of every bucket present in sorted ``hashes``."""
    if not len(hashes):
        return []
    buckets = buckets_of(hashes, bits)
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    return list(zip(buckets[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(hashes)], strict=True))


def filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system of a path or URI, and the path within it."""
    return pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
        else (pafs.LocalFileSystem(), os.path.abspath(folder))


def write_bucket(folder: str, name: str, bucket: int, columns: dict[str, np.ndarray]) -> None:
    """Write one bucket; a repeated task replaces the files with equal ones in one step each."""
    system, root = filesystem(folder)
    system.create_dir(root, recursive=True)
    for column, values in columns.items():
        final = f"{root}/{name}-{column}-{bucket}"
        draft = f"{final}.{uuid.uuid4().hex}"
        with system.open_output_stream(draft) as out:
            out.write(np.ascontiguousarray(values).data)
        system.move(draft, final)


def map_array(folder: str, name: str, column: str, bucket: int, kind: str) -> np.ndarray:
    """Map one written column into memory for as long as the array is used."""
    system, root = filesystem(folder)
    path = f"{root}/{name}-{column}-{bucket}"
    if isinstance(system, pafs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with tempfile.TemporaryFile() as local, system.open_input_stream(path) as remote:
        while block := remote.read(1 << 22):
            local.write(block)
        local.flush()
        return np.memmap(local, dtype=kind, mode="r")


_maps: dict[tuple, np.ndarray] = {}
_task: list[int | None] = [None]
_MOST_MAPS = 1024


def open_array(folder: str, name: str, column: str, bucket: int, kind: str) -> np.ndarray:
    """Map one written column into memory, once for all that a task asks of it."""
    task = TaskContext.get()
    attempt = task.taskAttemptId() if task else None
    if attempt != _task[0] or len(_maps) >= _MOST_MAPS:
        _maps.clear()
        _task[0] = attempt
    key = (folder, name, column, bucket, kind)
    if key not in _maps:
        _maps[key] = map_array(*key)
    return _maps[key]


def narrow(values: np.ndarray) -> np.ndarray:
    """The same counts in the fewest bytes that hold the largest of them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<"))


@dataclass(frozen=True)
class HashTable:
    """A written table: ``sizes`` holds the number of hashes of each bucket that has any.

    ``columns`` are counts, written by ``narrow`` for each bucket.
    """

    folder: str
    name: str
    bits: int
    sizes: dict[int, int]
    columns: tuple[str, ...] = ()

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Which hashes the table has, and their values (0 where it has none)."""
        found = np.zeros(len(hashes), dtype=bool)
        values = {column: np.zeros(len(hashes), dtype=np.int64) for column in self.columns}
        order = np.argsort(hashes)
        wanted = hashes[order]
        for bucket, start, end in split_sorted(wanted, self.bits):
            if not self.sizes.get(bucket):
                continue
            stored = open_array(self.folder, self.name, "hash", bucket, "<u8")
            at = np.minimum(np.searchsorted(stored, wanted[start:end]), len(stored) - 1)
            hit = stored[at] == wanted[start:end]
            rows = order[start:end][hit]
            found[rows] = True
            for column in self.columns:
                counts = open_array(self.folder, self.name, column, bucket, "u1")
                values[column][rows] = counts.view(f"<u{len(counts) // len(stored)}")[at[hit]]
        return found, values
