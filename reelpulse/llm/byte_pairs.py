"""Byte-level BPE encoding and decoding, with words found by array operations.

The vocabulary file lists tokens in the order in which they merge. Before
merging, a text is split into words: contraction endings, letters, digits or
other signs with at most one space before them, and white space. Where a word
starts depends on the characters before it, so the rules form an automaton:

1. Every character becomes a symbol: its Unicode class, whether it ends white
   space, and how many letters of a contraction follow an apostrophe.
2. A symbol maps the automaton's states to states. Such maps can be joined in
   any grouping, so whole stretches of text are joined side by side, and then
   all stretches are walked at once from the states in which they begin.
3. Words are cut out of the bytes there and merged. Ids of words already met
   are remembered.

Every token keeps the byte at which it starts, so any range of a text can be
decoded by itself.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelpulse.llm.textbytes import parts, text_bytes

WINDOW = 1 << 19
_CACHED_WORDS, _LONGEST_CACHED = 200_000, 200
_STRETCH = 64

#: Endings that a word leaves to the next one after an apostrophe: 's 't 'm 'd and 're 've 'll.
_ENDINGS = [ord(c) for c in "stmd"], [ord(a) * 0x10000 + ord(b) for a, b in ("re", "ve", "ll")]
_LETTER, _NUMBER, _OTHER, _BLANK = range(4)
#: Symbols beyond the classes: apostrophe before a one- or two-letter ending, and a blank before a non-blank.
_ONE_FOLLOWS, _TWO_FOLLOW, _LAST_SPACE, _LAST_BLANK, _SYMBOLS = range(4, 9)
#: States after a character: in letters, digits, other signs or white space, after a space that the next word takes,
#: inside an ending, or at a point where a word must start.
_IN_LETTERS, _IN_NUMBERS, _IN_OTHERS, _IN_BLANKS, _JOINED, _ONE_LEFT, _TWO_LEFT, _FRESH = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a word starts, for every symbol and state; the second half of the symbols begins a text."""
    move = np.zeros((2 * _SYMBOLS, 8), dtype=np.int64)
    starts = np.ones((2 * _SYMBOLS, 8), dtype=bool)
    move[:_SYMBOLS] = np.array([_IN_LETTERS, _IN_NUMBERS, _IN_OTHERS, _IN_BLANKS, _ONE_LEFT, _TWO_LEFT, _JOINED, _FRESH, _FRESH])[:_SYMBOLS, None]
    move[_LETTER, [_TWO_LEFT, _ONE_LEFT]] = _ONE_LEFT, _FRESH
    starts[_LETTER, [_IN_LETTERS, _JOINED, _TWO_LEFT, _ONE_LEFT]] = False
    starts[_NUMBER, [_IN_NUMBERS, _JOINED]] = False
    for sign in (_OTHER, _ONE_FOLLOWS, _TWO_FOLLOW):
        move[sign, [_IN_OTHERS, _JOINED]] = _IN_OTHERS
        starts[sign, [_IN_OTHERS, _JOINED]] = False
    starts[_BLANK, _IN_BLANKS] = False
    move[_SYMBOLS:] = move[:_SYMBOLS, _FRESH, None]
    return move, starts


def _closure(generators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All maps that chains of ``generators`` give, those first, and the number of each two of them joined."""
    maps = list(dict.fromkeys([tuple(range(8)), *map(tuple, generators.tolist())]))
    for first in maps:
        for then in generators.tolist():
            joined = tuple(then[state] for state in first)
            if joined not in maps:
                maps.append(joined)
    number = {m: i for i, m in enumerate(maps)}
    table = [[number[tuple(then[state] for state in first)] for then in maps] for first in maps]
    return np.array(maps), np.array(table)


_MOVE, _STARTS = _automaton()
_MAPS, _JOIN = _closure(_MOVE)
_MAP_OF = np.array([_MAPS.tolist().index(m) for m in _MOVE.tolist()])


def _states_before(maps: np.ndarray, state: int) -> np.ndarray:
    """State before each of the maps, applied in order from ``state``."""
    if len(maps) <= _STRETCH:
        before = []
        for m in maps.tolist():
            before.append(state)
            state = int(_MAPS[m, state])
        return np.array(before, dtype=np.int64)
    stretches = np.zeros(-len(maps) % _STRETCH + len(maps), dtype=np.int64)
    stretches[:len(maps)] = maps
    stretches = np.ascontiguousarray(stretches.reshape(-1, _STRETCH).T)
    whole = stretches[0]
    for column in stretches[1:]:
        whole = _JOIN[whole, column]
    current, before = _states_before(whole, state), np.empty_like(stretches)
    for k, column in enumerate(stretches):
        before[k] = current
        current = _MAPS[column, current]
    return before.T.ravel()[:len(maps)]


@functools.cache
def character_classes() -> np.ndarray:
    """Letter, number, blank or other for every code point, by the Unicode tables of the tiktoken library."""
    import tiktoken

    points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    single = {bytes([b]): b for b in range(256)}
    classes = np.full(0x110000, _OTHER, dtype=np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_BLANK, r"\s")):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(points)
        classes[np.frombuffer(bytes(found).decode().encode("utf-32-le"), dtype="<u4")] = kind
    return classes


def word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Byte at which every word of UTF-8 ``data`` starts; a text starts at each byte of ``texts``."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype="<u4")
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(points) + 3, dtype=bool)
    first[np.searchsorted(at, texts[texts < len(data)])] = True
    first[len(points):] = True
    symbols = character_classes()[points].astype(np.int64)
    inside = ~first[1:len(points) + 1]
    blank = symbols == _BLANK
    last = blank & inside & ~np.r_[blank[1:], True]
    symbols[last] = np.where(points[last] == ord(" "), _LAST_SPACE, _LAST_BLANK)
    quotes = np.flatnonzero((points == ord("'")) & inside)
    one, two = points[np.minimum(quotes + 1, len(points) - 1)], points[np.minimum(quotes + 2, len(points) - 1)]
    symbols[quotes[np.isin(one, _ENDINGS[0])]] = _ONE_FOLLOWS
    symbols[quotes[np.isin(one * 0x10000 + two, _ENDINGS[1]) & ~first[quotes + 2]]] = _TWO_FOLLOW
    symbols[first[:len(points)]] += _SYMBOLS
    return at[_STARTS[symbols, _states_before(_MAP_OF[symbols], _FRESH)]]


class Vocabulary(dict):
    """Ids of each word met so far, as little-endian 32-bit numbers, from a file of base64 tokens and their ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(token) for token in tokens])
        self.places = np.r_[0, np.cumsum(self.lengths)]
        self.letters = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    @functools.cached_property
    def _merges(self):
        import tiktoken

        return tiktoken.Encoding("merges", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        ids = np.array(self._merges.encode_ordinary(word.decode()), dtype="<u4").tobytes()
        if len(word) <= _LONGEST_CACHED:
            self[word] = ids
        return ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of texts that lie end to end, the byte at which each token starts, and each text's range of tokens."""
        ids = []
        for low, high, texts in _windows(data, offsets):
            starts, raw = word_starts(data[low:high], texts - low).tolist(), data[low:high].tobytes()
            ids += [self[raw[a:b]] for a, b in zip(starts, [*starts[1:], high - low], strict=True)]
        ids = np.frombuffer(b"".join(ids), dtype="<u4")
        ends = np.cumsum(self.lengths[ids])
        starts = ends - self.lengths[ids]
        return ids, starts, np.searchsorted(starts, offsets)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bytes of consecutive tokens, given the byte at which each one starts."""
        lengths = self.lengths[ids]
        return self.letters[np.repeat(self.places[ids] - starts + starts[:1], lengths) + np.arange(lengths.sum())]


def _windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Ranges of about ``WINDOW`` bytes and where texts start in them.

    A longer text is cut before spaces that follow a visible ASCII character,
    where a word always starts; the rest of it then counts as a text.
    """
    cuts = [offsets[:-1]]
    for text in np.flatnonzero(np.diff(offsets) > WINDOW).tolist():
        low, high = offsets[text:text + 2].tolist()
        spaces = np.flatnonzero((data[low + 1:high] == 0x20) & (data[low:high - 1] > 0x20) & (data[low:high - 1] < 0x7F)) + low + 1
        near = np.searchsorted(spaces, np.arange(low + WINDOW, high, WINDOW))
        cuts.append(spaces[near[near < len(spaces)]])
    starts = np.unique(np.concatenate(cuts))
    first, end = 0, int(offsets[-1])
    while first < len(starts) and starts[first] < end:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + WINDOW, side="right")) - 1)
        last = len(starts) if end - starts[first] <= WINDOW else last
        yield int(starts[first]), int(starts[last]) if last < len(starts) else end, starts[first:last]
        first = last


@functools.lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(docs: DataFrame, ranks: str | None = None, text: str = "text") -> DataFrame:
    """Return ``docs`` with ``ids`` and ``starts``: each token's id and the byte of the text at which it starts.

    Both are little-endian unsigned 32-bit numbers end to end, as training jobs
    map them into memory. No special tokens are added, and their names in a text
    are ordinary text. A null text counts as empty and has no tokens. Columns of
    ``docs`` already named ``ids`` or ``starts`` are replaced. ``ranks`` is the
    path of a vocabulary file that every worker can open.
    """
    path = ranks or default_vocabulary()
    columns = [c for c in docs.columns if c not in ("ids", "starts")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            data, offsets = text_bytes(batch.column(columns.index(text)))
            ids, starts, bounds = vocabulary(path).encode(data, offsets)
            starts = (starts - np.repeat(offsets[:-1], np.diff(bounds))).astype("<u4")
            yield pa.RecordBatch.from_arrays([*batch.columns, _binaries(ids, bounds), _binaries(starts, bounds)],
                                             names=[*batch.schema.names, "ids", "starts"])

    schema = T.StructType([*docs.select(*columns).schema.fields, T.StructField("ids", T.BinaryType()), T.StructField("starts", T.BinaryType())])
    return docs.select(*columns).mapInArrow(run, schema)


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each range of 32-bit numbers."""
    return pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.binary())


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Return ``encoded`` with ``decoded``, the bytes that its ``ids`` and ``starts`` stand for; null ids give null.

    Ids may be any run of a text's tokens with the starts of just those tokens.
    """
    path = ranks or default_vocabulary()
    columns = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            decoded = [
                None if ids is None else vocabulary(path).decode(*(np.frombuffer(x, dtype="<u4").astype(np.int64) for x in (ids, starts))).tobytes()
                for ids, starts in zip(*(batch.column(columns.index(c)).to_pylist() for c in ("ids", "starts")), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.select(*columns).mapInArrow(run, T.StructType([*encoded.select(*columns).schema.fields, T.StructField("decoded", T.BinaryType())]))
