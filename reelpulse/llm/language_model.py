"""Interpolated modified Kneser-Ney word model, counted over a whole corpus.

The model has two levels: pairs of neighbouring words and single words.
Counts are kept as sorted hash arrays in the shared folder, which scoring
tasks map into memory. A pair's hash is its second word's hash combined with
its first word's in a way that can be undone, so the counts by first and by
second word follow from the pairs without another pass over the texts.

Every text is read as its words (see ``textbytes``) followed by one end token;
a null or empty text is the end token alone. A pair begins with the word
before, or with a start mark at the first token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.hashtables import HashTable, bucket_bits, narrow, run_folder, split_sorted, write_bucket
from reelpulse.llm.textbytes import Chunk, chunks, mix

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
_HELD = 1 << 21
_SCORED = 1 << 20
_WORD_COLUMNS = ("count", "before", "once", "twice", "often")


@dataclass(frozen=True)
class LanguageModel:
    """Counts of a training corpus.

    ``pairs`` holds how often each pair stands; ``words`` holds for each token
    its occurrences (``count``), the different tokens before it (``before``)
    and the different tokens after it that follow once, twice and more often.
    """

    pairs: HashTable
    words: HashTable
    tokens: int
    distinct: int
    documents: int
    pair_types: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_spread: float

    def base_score(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of each token by its own frequency with one added."""
        return np.log10((counts + 1.0) / (self.tokens + 1.0 * (self.distinct + 1)))

    def score(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token after the one before it, and each token's count in training.

        ``first`` marks the tokens that begin a text. The probabilities of all
        known tokens and one unknown one after any given token sum to 1.
        """
        contexts = np.r_[START, tokens[:-1]]
        contexts[first] = START
        # A pair that stands many times in these texts is looked up once.
        _, at, place = np.unique(pair_hashes(contexts, tokens), return_index=True, return_inverse=True)
        logs, counts = self._score_pairs(contexts[at], tokens[at])
        return logs[place], counts[place]

    def _score_pairs(self, contexts: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token after its context, and each token's count in training."""
        words, place = np.unique(np.r_[tokens, contexts], return_inverse=True)
        _, word = self.words.find(words)
        word["count"][words == START] = self.documents
        as_token, as_context = place[:len(tokens)], place[len(tokens):]
        follow = {c: word[c][as_context].astype(np.float64) for c in ("count", "once", "twice", "often")}
        before = word["before"][as_token].astype(np.float64)
        single = (before - _discount(before, self.word_discounts)) / max(self.pair_types, 1)
        single += self.word_spread / (self.distinct + 1)
        _, pair = self.pairs.find(pair_hashes(contexts, tokens))
        count = pair["count"].astype(np.float64)
        seen = np.maximum(follow["count"], 1)
        one, two, more = self.pair_discounts
        spread = (one * follow["once"] + two * follow["twice"] + more * follow["often"]) / seen
        both = (count - _discount(count, self.pair_discounts)) / seen + spread * single
        return np.log10(np.where(follow["count"] > 0, both, single)), word["count"][as_token]


def pair_hashes(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return tokens ^ mix(contexts)


def _discount(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)]


def _discounts(of: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of 1, 2 and more, from the number of items counted 1, 2, 3 and 4 times.

    A corpus too small to have all four uses one half, one and one and a half.
    """
    if min(of) == 0:
        return 0.5, 1.0, 1.5
    scale = of[0] / (of[0] + 2 * of[1])
    raw = [k - (k + 1) * scale * of[k] / of[k - 1] for k in (1, 2, 3)]
    return tuple(min(max(x, 0.05), k - 0.05) for k, x in zip((1, 2, 3), raw, strict=True))


def _tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a chunk, and where each document's tokens start (n + 1 bounds)."""
    words, bounds = chunk.words()
    starts = bounds + np.arange(len(bounds))
    tokens = np.full(starts[-1], END, dtype=np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(chunk)), np.diff(bounds))] = words
    return tokens, starts


def _planes(numbers: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second ones and so on: bytes that are alike stand together and compress well."""
    return np.ascontiguousarray(numbers).view("u1").reshape(-1, numbers.itemsize).T.tobytes()


def _from_planes(planes: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``_planes`` wrote, however wide they were."""
    width = len(planes) // size
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(width, size).T).view(f"<u{width}").ravel()


_PAIR_ROWS = "bucket int, words binary, followers binary, token binary, count binary"
_WORD_ROWS = "bucket int, hash binary, values binary, pairs_by_count array<long>"


def train(texts: DataFrame, text: str = "text") -> LanguageModel:
    """Count the whole column ``text`` and return the model; an empty table gives a model without words."""
    spark = texts.sparkSession
    bits, folder = bucket_bits(texts, text), run_folder(spark, "language-model")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                tokens, starts = _tokens(chunk)
                contexts = np.r_[START, tokens[:-1]]
                contexts[starts[:-1]] = START
                held.append((pair_hashes(contexts, tokens), contexts))
                size += len(tokens)
                if size > _HELD:
                    yield _pair_rows(held, bits)
                    held, size = [], 0
        if held:
            yield _pair_rows(held, bits)

    pairs = texts.select(text).mapInArrow(count_pairs, _PAIR_ROWS)
    merged = pairs.repartition(1 << bits, "bucket").groupBy("bucket").applyInPandas(_merge_pairs(folder, bits), _WORD_ROWS)
    sizes = merged.repartition(1 << bits, "bucket").groupBy("bucket").applyInPandas(
        _merge_words(folder), "bucket int, size long, tokens long, distinct long, documents long, pairs array<array<long>>, words array<long>").collect()
    pair_buckets = [of for r in sizes for of in r.pairs]
    pairs_of = [sum(of[k] for of in pair_buckets) for k in range(1, 6)]
    words_of = [sum(r.words[k] for r in sizes) for k in range(5)]
    word_discounts = _discounts(words_of[:4])
    often = words_of[4] - words_of[0] - words_of[1]
    spread = word_discounts[0] * words_of[0] + word_discounts[1] * words_of[1] + word_discounts[2] * often
    return LanguageModel(
        pairs=HashTable(folder, "pairs", bits, {of[0]: of[5] for of in pair_buckets}, ("count",)),
        words=HashTable(folder, "words", bits, {r.bucket: r.size for r in sizes}, _WORD_COLUMNS),
        tokens=sum(r.tokens for r in sizes), distinct=sum(r.distinct for r in sizes),
        documents=sum(r.documents for r in sizes), pair_types=pairs_of[4], pair_discounts=_discounts(pairs_of[:4]),
        word_discounts=word_discounts, word_spread=spread / pairs_of[4] if pairs_of[4] else 1.0)


def _pair_rows(held: list[tuple[np.ndarray, np.ndarray]], bits: int) -> pa.RecordBatch:
    """The different pairs of some texts, a row for each bucket.

    A row names each of its words once. ``followers`` holds how many pairs each
    of them begins, and ``token`` the places of these pairs' second words.
    """
    hashes, contexts = (np.concatenate(x) for x in zip(*held, strict=True))
    unique, at, counts = np.unique(hashes, return_index=True, return_counts=True)
    contexts = contexts[at]
    tokens = unique ^ mix(contexts)
    rows = []
    for bucket, start, end in split_sorted(unique, bits):
        words, place = np.unique(np.r_[contexts[start:end], tokens[start:end]], return_inverse=True)
        first, second = place[:end - start], place[end - start:]
        order = np.argsort(first * len(words) + second)
        followers = np.bincount(first, minlength=len(words))
        rows.append((bucket, _planes(words), *(_planes(narrow(x)) for x in (followers, second[order], counts[start:end][order]))))
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(x, pa.binary()) for x in columns[1:])],
                                      names=["bucket", "words", "followers", "token", "count"])


def _pairs_of_row(words: bytes, followers: bytes, token: bytes, count: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, second words and counts of the pairs in one row of ``_pair_rows``."""
    known = _from_planes(words, len(words) // 8)
    contexts = np.repeat(known, _from_planes(followers, len(known)))
    return contexts, known[_from_planes(token, len(contexts))], _from_planes(count, len(contexts)).astype(np.int64)


def _merge_pairs(folder: str, bits: int):
    """Write a bucket of pairs, and pass on what it says about single words."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        bucket = int(group.bucket.iloc[0])
        rows = [_pairs_of_row(*row) for row in zip(group.words, group.followers, group.token, group["count"], strict=True)]
        contexts, tokens, counts = (np.concatenate(x) for x in zip(*rows, strict=True))
        unique, at, inverse = np.unique(pair_hashes(contexts, tokens), return_index=True, return_inverse=True)
        total = np.bincount(inverse, weights=counts).astype(np.int64)
        write_bucket(folder, "pairs", bucket, {"hash": unique, "count": narrow(total)})
        words, inverse = np.unique(np.r_[tokens[at], contexts[at]], return_inverse=True)
        as_token, as_context = inverse[:len(at)], inverse[len(at):]
        values = np.stack([
            np.bincount(as_token, weights=total, minlength=len(words)), np.bincount(as_token, minlength=len(words)),
            *(np.bincount(as_context[which], minlength=len(words)) for which in (total == 1, total == 2, total > 2))]).astype("<i8")
        by_count = [bucket, *(int((total == k).sum()) for k in (1, 2, 3, 4)), len(total)]
        return pd.DataFrame(
            [(target, _planes(words[start:end]), _planes(narrow(values[:, start:end])), by_count if k == 0 else None)
             for k, (target, start, end) in enumerate(split_sorted(words, bits))],
            columns=["bucket", "hash", "values", "pairs_by_count"])

    return merge


def _merge_words(folder: str):
    """Write a bucket of words, and return its sizes along with those of the pair buckets that came with it."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        bucket = int(group.bucket.iloc[0])
        hashes = [_from_planes(h, len(h) // 8) for h in group["hash"]]
        unique, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
        parts = np.concatenate([_from_planes(v, len(_WORD_COLUMNS) * len(h)).reshape(len(_WORD_COLUMNS), -1)
                                for h, v in zip(hashes, group["values"], strict=True)], axis=1)
        values = [np.bincount(inverse, weights=part, minlength=len(unique)).astype("<i8") for part in parts]
        write_bucket(folder, "words", bucket, {"hash": unique, **{c: narrow(v) for c, v in zip(_WORD_COLUMNS, values, strict=True)}})
        count, before = values[:2]
        return pd.DataFrame({
            "bucket": [bucket], "size": [len(unique)], "tokens": [count.sum()], "distinct": [(count > 0).sum()],
            "documents": [count[unique == END].sum()], "pairs": [[list(of) for of in group.pairs_by_count if of is not None]],
            "words": [[*(int((before == k).sum()) for k in (1, 2, 3, 4)), int((before > 0).sum())]]})

    return merge


def _held_tokens(texts: pa.Array) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """The tokens of consecutive chunks, about ``_SCORED`` at a time.

    The counts of a large corpus fill many files, and the words of any chunk are
    spread over all of them: the more tokens are looked up together, the less
    often each file is opened.
    """
    held, size = [], 0
    for chunk in chunks(texts):
        held.append(_tokens(chunk))
        size += len(held[-1][0])
        if size >= _SCORED:
            yield held
            held, size = [], 0
    if held:
        yield held


def _score_texts(model: LanguageModel, held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Tokens, known tokens, base score and score of each text."""
    tokens, sizes = np.concatenate([t for t, _ in held]), np.concatenate([np.diff(starts) for _, starts in held])
    first = np.cumsum(sizes) - sizes
    logs, counts = model.score(tokens, first)
    return sizes, *(np.add.reduceat(x, first) for x in ((counts > 0).astype(np.int64), model.base_score(counts), logs))


def score(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, n_tokens, n_known, base_score, score) for every row; scores are log10 probabilities of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_score_texts(model, held) for held in _held_tokens(batch.column(1))]
            columns = [np.concatenate(x) for x in zip(*parts, strict=True)] or [np.zeros(0)] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True))],
                names=[key, "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double")


def score_held_out(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Train on all documents outside fold ``held_out`` of ``doc_id`` and score every document.

    A document's fold is the CRC-32 of its id as text, modulo ``folds``; a null
    id is never held out. ``train_tokens`` is the size of the training corpus.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False))
    model = train(docs.where(~fold).select("text"))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", fold.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
