"""Near-duplicate documents by a chosen-path join on word shingles.

Two documents are linked if the sets of their five-word shingles have a
Jaccard similarity of at least 75 %. Candidates come from independent trees:

* A document's *minwise tokens* are its shingles with the smallest value under
  each of many hash functions. Similar documents mostly agree on them.
* In every tree a document follows the path of two such tokens. Documents on
  the same path share a node, and each is compared with the node's first one.
* Nodes that still hold documents of different groups are searched on: small
  ones are compared exhaustively, large ones branch along two further tokens,
  of which a similar pair shares one with a probability of at least 94 %. What
  is still large after the last branching is compared block by block.

An exhaustive comparison counts the common shingles of all documents of a cell
with a matrix product and returns one row per document that joins another
group, so neither pairs nor links of a large family are ever written out.

With 16 trees a pair at the threshold misses all common nodes about twice in a
million. Every link is confirmed on the full shingle sets, which scanning tasks
leave as sorted arrays in the shared folder. Documents with equal sets are one
class and take part once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.cells import whole_cells
from reelpulse.llm.components import connected_components
from reelpulse.llm.hashtables import open_array, run_folder, write_bucket
from reelpulse.llm.textbytes import Chunk, chunks, mix

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TREES = 16
LEAF = 1024
LEVELS = 3
_FEW_PAIRS = 200
_SLICE_SHINGLES = 1 << 21
_SLICE_COLUMNS = 4096
_FUNCTIONS = 2 * TREES
_SEEDS = mix(np.arange(1, 2 * _FUNCTIONS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_FILE_SHINGLES = 1 << 22
_PLACES = mix(np.arange(11, 11 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, n_shingles, component_id, kept) for every row.

    ``component_id`` is the smallest id that links lead to, the document's own
    included; ``kept`` marks the document that bears it. A text of fewer than
    five words has one shingle, the whole sequence; a null text or one without
    words has none and is linked with nothing. Ids must be distinct integers.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    _sketch(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), folder).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    classes = sketches.where("size > 0").groupBy("set_a", "set_b").agg(F.min("doc").alias("first"))
    sketches.where("size > 0").join(classes, ["set_a", "set_b"]).select("doc", "first").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    first = sketches.join(members.where("doc = first").select("doc"), "doc")

    nodes = _shared(first.select("doc", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda t: F.xxhash64(t, F.get("tokens", 2 * t), F.get("tokens", 2 * t + 1)))).alias("tree", "path")))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    pairs = nodes.where("doc > pivot").select(F.col("doc").alias("a"), F.col("pivot").alias("b")).distinct()
    _confirmed(pairs, sketches, folder).write.parquet(f"{folder}/links-0")

    groups, links = connected_components(spark.read.parquet(f"{folder}/links-0")), []
    nodes = nodes.join(groups, nodes["doc"] == groups["id"], "left").select("path", "tree", "doc", F.coalesce("component", "doc").alias("group"))
    for level in range(LEVELS):
        _undecided(nodes).withColumn("large", F.col("members") > LEAF).write.partitionBy("large").parquet(f"{folder}/open-{level}")
        open_nodes = spark.read.schema("path long, tree int, doc long, group long, members long, large boolean").parquet(f"{folder}/open-{level}")
        _compared(open_nodes.where("not large"), sketches, folder).write.parquet(f"{folder}/links-{level + 1}")
        links.append(f"{folder}/links-{level + 1}")
        if open_nodes.where("large").isEmpty():
            break
        # Read by itself, so that Spark knows its size and need not shuffle all sketches to join a few.
        large = spark.read.parquet(f"{folder}/open-{level}/large=true")
        if level == LEVELS - 1:
            _compared_in_blocks(large, sketches, folder).write.parquet(f"{folder}/links-{level + 2}")
            links.append(f"{folder}/links-{level + 2}")
            break
        large = large.join(sketches.select("doc", "tokens"), "doc")
        branches = [F.xxhash64("path", F.lit(k), F.get("tokens", (2 * F.col("tree") + 2 * level + 2 + k) % _FUNCTIONS)) for k in (0, 1)]
        nodes = large.select(F.explode(F.array(*branches)).alias("path"), "tree", "doc", "group")

    # Later links join groups, so the groups found so far stand for the first links.
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(spark.read.parquet(*links)))
    found = members.join(groups, members["first"] == groups["id"], "left").select(
        "doc", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc")
    return sketches.select("doc", "size").join(found, "doc", "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"),
        (component == F.col("doc")).alias("kept"))


def _shared(nodes: DataFrame) -> DataFrame:
    """Nodes of two documents or more, with their size and first document."""
    sizes = nodes.groupBy("path").agg(F.count("*").alias("members"), F.min("doc").alias("pivot")).where("members > 1")
    return nodes.join(sizes, "path")


def _undecided(nodes: DataFrame) -> DataFrame:
    """Nodes whose documents belong to different groups so far, with their size."""
    mixed = nodes.groupBy("path").agg(F.count("*").alias("members"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return nodes.join(mixed.select("path", "members"), "path")


def _confirmed(pairs: DataFrame, sketches: DataFrame, folder: str) -> DataFrame:
    """The pairs (a, b) that are similar enough on their full shingle sets."""
    place = sketches.select("doc", "size", "file", "start")
    for side in ("a", "b"):
        own = place.select(F.col("doc").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("size", "file", "start")))
        pairs = pairs.join(own, side)
    pairs = pairs.where(100 * F.least("a_size", "b_size") >= SIMILARITY_PERCENT * F.greatest("a_size", "b_size"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            keep = []
            for a, i, m, b, j, n in zip(*(rows[f"{s}_{c}"] for s in "ab" for c in ("file", "start", "size")), strict=True):
                x = open_array(folder, "sets", "shingles", a, "<u8")[i:i + m]
                y = open_array(folder, "sets", "shingles", b, "<u8")[j:j + n]
                common = common_shingles(x, y)
                keep.append(100 * common >= SIMILARITY_PERCENT * (m + n - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(compare, "a long, b long")


def _compared(nodes: DataFrame, sketches: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) that join the groups within each node of up to LEAF documents."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members in _cells(batches):
            yield _links(members, folder)

    return _by_cell(nodes, sketches, F.col("path")).mapInArrow(compare, "a long, b long")


def _compared_in_blocks(nodes: DataFrame, sketches: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) that join the groups within each larger node.

    A node is split into blocks of half of LEAF. Each block's list of members is
    written to the shared folder once, and a row for every two blocks names the
    lists to compare, so members aren't copied for each comparison.
    """
    spark, lists = nodes.sparkSession, f"{folder}/blocks"
    block = F.xxhash64("path", F.pmod(F.xxhash64("doc"), F.ceil(2 * F.col("members") / LEAF)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, members in _cells(batches):
            write_bucket(lists, "members", block, {"places": members[1:]})
            yield pa.RecordBatch.from_arrays([pa.array(members[0, :1]), pa.array([block])], names=["path", "block"])

    _by_cell(nodes, sketches, block).mapInArrow(write, "path long, block long").write.parquet(f"{folder}/block-names")
    blocks = spark.read.parquet(f"{folder}/block-names")
    pairs = blocks.join(blocks.select("path", F.col("block").alias("other")), "path").where("block < other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for both in zip(*(batch.column(c).to_pylist() for c in ("block", "other")), strict=True):
                yield _links(np.concatenate([open_array(lists, "members", "places", b, "<i8").reshape(4, -1) for b in both], axis=1), folder)

    spread = pairs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "block", "other")
    return spread.mapInArrow(compare, "a long, b long")


def _by_cell(nodes: DataFrame, sketches: DataFrame, cell: Column) -> DataFrame:
    """Members of nodes with the place of their shingle sets, those of a cell together."""
    members = nodes.select(cell.alias("cell"), "path", "doc", "group").join(sketches.select("doc", "size", "file", "start"), "doc")
    return members.repartition("cell").sortWithinPartitions("cell", "doc").select("cell", "path", "group", "size", "file", "start")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with its members as columns: path, then group, size, file and start."""
    for table in whole_cells(batches):
        cells = table.column("cell").to_numpy()
        members = np.stack([table.column(c).to_numpy() for c in ("path", "group", "size", "file", "start")])
        bounds = np.r_[np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]), len(cells)]
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield int(cells[low]), members[:, low:high]


def _links(members: np.ndarray, folder: str) -> pa.RecordBatch:
    """Links between the groups of members (the last rows: group, size, file and start) whose sets are similar."""
    group, sizes, files, starts = members[-4:]
    moved, joined = np.zeros(0, dtype=np.int64), group
    if (group != group[0]).any():
        sets = [open_array(folder, "sets", "shingles", f, "<u8")[i:i + n] for f, i, n in zip(files.tolist(), starts.tolist(), sizes.tolist(), strict=True)]
        joined = _joined_groups(sets, group)
        moved = np.flatnonzero(joined != group)
    return pa.RecordBatch.from_arrays([pa.array(group[moved]), pa.array(joined[moved])], names=["a", "b"])


def _joined_groups(sets: list[np.ndarray], group: np.ndarray) -> np.ndarray:
    """The smallest group that similar sets lead to from each set's own group."""
    sizes = np.array([len(x) for x in sets])
    i, j = np.triu_indices(len(sets), 1)
    few = len(i) <= _FEW_PAIRS
    fits = (group[i] != group[j]) & (100 * np.minimum(sizes[i], sizes[j]) >= SIMILARITY_PERCENT * np.maximum(sizes[i], sizes[j]))
    i, j = i[fits], j[fits]
    if few:
        common = np.array([common_shingles(sets[x], sets[y]) for x, y in zip(i.tolist(), j.tolist(), strict=True)], dtype=np.int64)
    else:
        common = common_counts(sets)[i, j]
    near = 100 * common >= SIMILARITY_PERCENT * (sizes[i] + sizes[j] - common)
    names, own = np.unique(group, return_inverse=True)
    i, j = own[i[near]], own[j[near]]
    root = np.arange(len(names))
    while (root[i] != root[j]).any():
        low = np.minimum(root[i], root[j])
        for side in (i, j):
            np.minimum.at(root, root[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
    return names[root[own]]


def common_shingles(x: np.ndarray, y: np.ndarray) -> int:
    """Size of the intersection of two sorted sets, neither of them empty."""
    return int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sorted sets, counted over slices of the hash range."""
    n, total = len(sets), sum(len(x) for x in sets)
    slices = -(-total // _SLICE_SHINGLES)
    edges = (np.arange(1, slices, dtype=np.float64) * (2.0 ** 64 / slices)).astype(np.uint64)
    cuts = [np.r_[0, np.searchsorted(x, edges), len(x)] for x in sets]
    counts = np.zeros((n, n), dtype=np.float32)
    for k in range(slices):
        parts = [x[c[k]:c[k + 1]] for x, c in zip(sets, cuts, strict=True)]
        _, column, seen = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(n), [len(x) for x in parts])
        shared = seen > 1
        place = np.cumsum(shared) - 1
        owner, column = owner[shared[column]], place[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for first in range(0, int(shared.sum()), _SLICE_COLUMNS):
            low, high = np.searchsorted(column, [first, first + _SLICE_COLUMNS])
            has = np.zeros((n, _SLICE_COLUMNS), dtype=np.float32)
            has[owner[low:high], column[low:high] - first] = 1
            counts += has @ has.T
    return counts.astype(np.int64)


def shingle_sets(chunk: Chunk) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every document."""
    words, bounds = chunk.words()
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(count, dtype=np.uint64)
    for k in range(SHINGLE_WORDS if count else 0):
        shingles += words[k:k + count] * _PLACES[k]
    shingles = mix(shingles)
    out = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if high - low >= SHINGLE_WORDS:
            own = np.sort(shingles[low:high - SHINGLE_WORDS + 1])
            out.append(own[np.r_[True, own[1:] != own[:-1]]])
        elif high > low:
            with np.errstate(over="ignore"):
                out.append(mix(np.array([(words[low:high] * _PLACES[:high - low]).sum() + np.uint64(high - low)])))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def _sketch(docs: DataFrame, folder: str) -> DataFrame:
    """Minwise tokens of every document, a hash of its shingle set, and where the set is written."""

    def rows(ids: list, sets: list[np.ndarray], file: int) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in sets])
        every = np.concatenate(sets)
        write_bucket(folder, "sets", file, {"shingles": every})
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        full = sizes > 0
        tokens = np.zeros((len(sets), _FUNCTIONS), dtype=np.uint64)
        names = np.zeros((2, len(sets)), dtype=np.uint64)
        if len(every):
            for k in range(_FUNCTIONS):
                values = (every ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | np.uint64(1))
                tokens[full, k] = np.minimum.reduceat(values, starts[full])
            names[0, full] = np.add.reduceat(every, starts[full])
            names[1, full] = np.add.reduceat(mix(every), starts[full])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *(pa.array(x.view(np.int64)) for x in names),
             pa.array(np.full(len(sets), file)), pa.array(starts, pa.int64()),
             pa.ListArray.from_arrays(pa.array(np.arange(0, tokens.size + 1, _FUNCTIONS), pa.int32()), pa.array(tokens.ravel().view(np.int64)))],
            names=["doc", "size", "set_a", "set_b", "file", "start", "tokens"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, held, file = [], [], 0, TaskContext.get().partitionId() << 24
        for batch in batches:
            own = batch.column(0).to_pylist()
            for chunk in chunks(batch.column(1)):
                sets += shingle_sets(chunk)
                ids += own[chunk.first:chunk.first + len(chunk)]
                held += len(chunk.data) // 6
                if held > _FILE_SHINGLES:
                    yield rows(ids, sets, file)
                    ids, sets, held, file = [], [], 0, file + 1
        if ids:
            yield rows(ids, sets, file)

    return docs.mapInArrow(sketch, "doc long, size long, set_a long, set_b long, file long, start long, tokens array<long>")
