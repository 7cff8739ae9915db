"""Text operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelpulse.llm import components, hashtables, language_id, language_model, mixing, near_duplicates, packing, repeats
from reelpulse.llm.textbytes import chunks

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score int"


def words(text: str | None) -> list[bytes]:
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    return WORDS.findall((text or "").encode().translate(lower))


def made_up_texts() -> list[str | None]:
    """Prose, copies, near copies, shared passages, repeats within a text, and odd values."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(draw.choices(vocabulary, k=n))

    base, passage = prose(200), prose(70)
    near = [" ".join(w if draw.random() > 0.02 else "edit" for w in base.split(" ")) for _ in range(12)]
    return [None, "", " \t\n", "one", "One two THREE four", "one two three four", base, base, base.upper(), *near,
            prose(60) + " " + passage + " " + prose(50), passage + prose(30), prose(20) + "  " + passage, "a" * 700, "ab" * 50,
            prose(9000), "x  y   z \n w ", "don't  's <|x|> 12", *(prose(draw.randint(1, 90)) for _ in range(25))]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names clash with results."""
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 2}", None, "extra", i) for i, t in enumerate(made_up_texts(), 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs, none):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for row in repeats.remove_repeats(docs).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert row.kept == bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert sum(s.end - s.start for s in row.removed) == gone.sum()
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:], strict=False))
    assert repeats.remove_repeats(none).count() == 0


def test_near_duplicate_groups_match_brute_force(docs, none):
    sets = {}
    for row in docs.collect():
        own = words(row.text)
        sets[row.doc_id] = {tuple(own[i:i + 5]) for i in range(len(own) - 4)} if len(own) > 4 else {tuple(own)} if own else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (i == group[i]) for i, r in found.items())
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_components_take_few_shuffles_a_round(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 52), (51, 52), (52, 50), (60, 60)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys(range(50, 53), 50)
    one_round = components._small_star(components._large_star(links))
    assert one_round._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 5


def test_large_families_of_near_copies_lose_no_link(spark, monkeypatch):
    """Copies that share 60 to 90 % of their shingles, compared in blocks and in slices of the hash range."""
    monkeypatch.setattr(near_duplicates, "LEAF", 16)
    draw = random.Random(8)
    base = [f"w{i}" for i in range(240)]
    texts = []
    for _ in range(150):
        own = list(base)
        for place in draw.sample(range(240), draw.randint(3, 9)):
            own[place] = f"edit{draw.random()}"
        texts.append(own)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(sets)))
    for _ in range(4):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == dict(enumerate(group))
    assert 1 < len(set(group)) < len(group)


def test_common_shingles_are_counted_in_slices(monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SLICE_SHINGLES", 500)
    monkeypatch.setattr(near_duplicates, "_SLICE_COLUMNS", 7)
    rng = np.random.default_rng(3)
    every = rng.integers(0, 2 ** 64, 90, dtype=np.uint64)
    sets = [np.unique(rng.choice(every, rng.integers(1, 80))) for _ in range(40)]
    counts = near_duplicates.common_counts(sets)
    assert all(counts[i, j] == len(np.intersect1d(x, y)) for i, x in enumerate(sets) for j, y in enumerate(sets))


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """A lower bound: pieces over half a sequence never share one, and those of k or more only fit beside pieces up to capacity - k."""
    bounds = []
    for k in range(capacity // 2 + 1):
        alone = [x for x in lengths if x > capacity - k]
        large = [x for x in lengths if capacity // 2 < x <= capacity - k]
        small = sum(x for x in lengths if k <= x <= capacity // 2)
        bounds.append(len(alone) + len(large) + max(0, math.ceil((small - sum(capacity - x for x in large)) / capacity)))
    return max(bounds)


def test_packing_places_every_token_once(docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    placed = packing.pack_documents(docs).cache()
    pieces = placed.toPandas().sort_values(["doc_id", "piece"])
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        own = pieces[pieces.doc_id == row.doc_id]
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 1024).all() and own.length.max() <= 1024
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length, strict=True)]
    by_place = pieces.sort_values(["sequence_id", "offset"])
    assert (by_place.offset == by_place.groupby("sequence_id").length.cumsum() - by_place.length).all()
    sizes = pieces.groupby("sequence_id").length.sum()
    assert sizes.max() <= 1024 and len(sizes) == fewest_sequences(pieces.length.tolist(), 1024)
    sequences = packing.training_sequences(docs, placed).collect()
    assert {r.sequence_id: len(r.input_ids) for r in sequences} == sizes.to_dict()
    assert packing.pack_documents(none).count() == 0


def test_pattern_plan_uses_every_length_up():
    rng = np.random.default_rng(2)
    lengths = Counter(rng.integers(1, 257, 20_000).tolist())
    plan = packing.plan_patterns(dict(lengths), 256)
    used = Counter()
    for pattern, times in plan:
        assert sum(pattern) <= 256 and times > 0
        for length in pattern:
            used[length] += times
    assert used == lengths
    assert sum(times for _, times in plan) <= 1.01 * sum(x * n for x, n in lengths.items()) / 256


def test_language_model_counts_and_probabilities(docs, none):
    rows = {r.doc_id: r for r in language_model.score_held_out(docs).collect()}
    texts = {r.doc_id: [*words(r.text), b" end"] for r in docs.collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held[i] for w in t)
    total = sum(counts.values())
    for i, text in texts.items():
        row = rows[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(text), sum(w in counts for w in text), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text))
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())
    assert language_model.score_held_out(none).count() == 0


def test_language_model_probabilities_sum_to_one(spark):
    texts = spark.createDataFrame([("a b a c a b",), ("b b c d",), ("d a b",), (None,)], "text string")
    model = language_model.train(texts)
    hashes = next(chunks(pa.array(["a b c d unseen"]))).words()[0]
    for context in hashes:
        outcomes = [*hashes, language_model.END]
        tokens = np.array([x for w in outcomes for x in (context, w)], dtype=np.uint64)
        logs, _ = model.score(tokens, np.arange(0, 0))
        assert (10 ** logs[1::2]).sum() == pytest.approx(1)


def test_training_stores_nothing_but_the_counts(spark):
    texts = [" ".join(f"w{(i * j) % 997}" for j in range(60)) for i in range(100)]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {name.split("-")[0] for name in os.listdir(model.pairs.folder.removeprefix("file:"))} == {"pairs", "words"}


def test_pairs_are_sent_in_fewer_bytes_than_their_hashes():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 63, 5000).astype(np.uint64)
    tokens, contexts = words[rng.integers(0, 5000, (2, 100_000))]
    row = language_model._pair_rows([(language_model.pair_hashes(contexts, tokens), contexts)], 3).to_pylist()
    assert sum(len(x) for r in row for x in r.values() if isinstance(x, bytes)) < 8 * 100_000
    sent = Counter()
    for r in row:
        for context, token, count in zip(*language_model._pairs_of_row(r["words"], r["followers"], r["token"], r["count"]), strict=True):
            sent[int(context), int(token)] += int(count)
    assert sent == Counter(zip(contexts.tolist(), tokens.tolist(), strict=True))


def test_scoring_opens_each_file_of_counts_once_for_many_chunks(spark, monkeypatch):
    texts = [" ".join(f"w{(i * j) % 997}" for j in range(60)) for i in range(400)]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    looked_up = []
    find = hashtables.HashTable.find
    monkeypatch.setattr(hashtables.HashTable, "find", lambda table, hashes: looked_up.append(hashes) or find(table, hashes))
    monkeypatch.setattr(language_model, "chunks", lambda column: chunks(column, 1000))
    held = list(language_model._held_tokens(pa.array(texts)))
    sizes, *_, scores = language_model._score_texts(model, held[0])
    assert len(held) == 1 and len(held[0]) > 100 and len(looked_up) == 2
    assert all(len(np.unique(hashes)) == len(hashes) for hashes in looked_up)
    alone = [language_model._score_texts(model, next(language_model._held_tokens(pa.array([t]))))[-1][0] for t in texts[:20]]
    assert sizes.tolist() == [61] * 400 and scores[:20] == pytest.approx(alone)


def test_language_network_gradient():
    rng = np.random.default_rng(0)
    network = language_id.Network.new(["a", "b", "c"], rng)
    network.inputs, network.states, network.outputs, network.output_bias = (w.astype(float) for w in network.weights())
    windows, labels = rng.integers(0, 257, (6, 5)), rng.integers(0, 3, 5)

    def loss() -> float:
        shown = windows != language_id.PAD
        return -(np.log(network.forward(windows)[:, np.arange(5), labels]) * shown).sum() / shown.sum()

    for weight, gradient in zip(network.weights(), network.gradients(windows, labels), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), weight.shape)
        weight[at] += 1e-4
        above = loss()
        weight[at] -= 2e-4
        assert (above - loss()) / 2e-4 == pytest.approx(gradient[at], rel=1e-4)
        weight[at] += 1e-4


def test_languages_of_held_out_texts(spark, none):
    draw = random.Random(1)
    syllables = {"en": ["the", "th", "ing", "wh", "of"], "fr": ["é", "eau", "qu", "le", "è"], None: ["zz"]}
    rows = [(i, " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(draw.randint(8, 60))), lang)
            for i, lang in enumerate(draw.choices([*syllables], [5, 5, 1], k=400))]
    rows += [(1000, None, "en"), (1001, "12 %% 3", "fr"), (1002, "", "en")]
    found = {r.doc_id: r for r in language_id.identify_held_out(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    held = [i for i, _, lang in rows if lang and i < 1000 and found[i].held_out]
    right = sum(found[i].lang_pred == dict((r[0], r[2]) for r in rows)[i] for i in held)
    assert len(held) > 50 and right / len(held) > 0.97
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (1000, 1001, 1002))
    assert language_id.identify_held_out(none).count() == 0


def test_mixture_meets_targets_and_repeats_scarce_sources(spark, none):
    rows = [(i, "w " * 20, lang, "s") for lang, n, start in (("en", 3000, 0), ("de", 300, 5000), ("fr", 40, 9000)) for i in range(start, start + n)]
    rows += [(20_000, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, repeats string")
    tree = {"lang": table["lang"]}
    mixed = mixing.mix_sources(table, tree, {"lang": {"en": 0.5, "de": 0.3, "fr": 0.2}}, budget=40_000, max_epochs=4).collect()
    tokens = Counter()
    for row in mixed:
        tokens[row.lang] += 20 * row.repeats if row.text else row.repeats
    # French has 800 tokens: four epochs give 3,200 of its 8,000, and German fills up at 24,000 only.
    assert tokens["fr"] == 3200 and tokens[None] == 0
    assert tokens["en"] == pytest.approx(36_800 * 5 / 8, abs=20) and tokens["de"] == pytest.approx(36_800 * 3 / 8, abs=20)
    assert max(r.repeats for r in mixed if r.lang == "de") - min(r.repeats for r in mixed if r.lang == "de") == 1
    assert mixing.mix_sources(none, mixing.document_tree(), mixing.TARGETS).count() == 0


def test_digests_follow_from_kept_bytes(spark, docs, tmp_path):
    from reelpulse.llm import jobs

    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    kept = {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in repeats.remove_repeats(docs).collect()}
    assert {r.doc_id: r.kept_sha256 for r in jobs.repeated_bytes(spark, str(tmp_path)).collect()} == kept
