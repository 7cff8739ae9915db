"""Rules of single operators that plain versions or hand-written cases state, and the whole pipeline, on invented rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from reelpulse.llm import extraction, language_id, language_model, packing, page_blocks, vectors

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def _plain_discounts(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    if 0 in n:
        return [0, 0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))]


def test_scores_match_a_plain_model(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choices("abcdefghijklmnop", weights=range(1, 17), k=draw.randint(0, 30))) for _ in range(60)]
    asked = [*texts[:20], "a zz b", "zz", "", None]
    follows = Counter(pair for t in texts for pair in zip(["<s>", *t.split()], [*t.split(), "</s>"], strict=True))
    by_first, before = defaultdict(list), Counter(word for _, word in follows)
    for (first, _), n in follows.items():
        by_first[first].append(n)
    pair_off, word_off = _plain_discounts(follows.values()), _plain_discounts(before.values())
    spread = sum(word_off[min(n, 3)] for n in before.values()) / len(follows)

    def probability(first, word):
        single = (before[word] - word_off[min(before[word], 3)]) / len(follows) + spread / (len(before) + 1)
        if first not in by_first:
            return single
        total, n = sum(by_first[first]), follows[first, word]
        return (n - pair_off[min(n, 3)]) / total + sum(pair_off[min(k, 3)] for k in by_first[first]) / total * single

    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4))
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    for row in language_model.score(rows, model).collect():
        own = (asked[row.doc_id] or "").split()
        expected = sum(math.log10(probability(*pair)) for pair in zip(["<s>", *own], [*own, "</s>"], strict=True))
        assert row.score == pytest.approx(expected)


def test_added_tokens_are_one_id_and_repeated_documents_fill_sequences(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    texts = ["before <|endoftext|> after", "<|endoftext|><|endoftext|>", "<|endoftext |>", "word " * 1500]
    rows = [(i, text) for i, text in enumerate(texts) for _ in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    placed = packing.pack_documents(docs)
    found = Counter(i for r in packing.training_sequences(docs, placed).collect() for i in r.input_ids)
    assert found == Counter(i for _, text in rows for i in [*tokenizer.encode(text, add_special_tokens=False).ids, 2])


@pytest.mark.parametrize("page, texts", [
    ("<html><body><p>one<br>two<br/>three</p></body></html>", ["one two three"]),
    ("<title>T</title><h1>Head</h1><p>Text", ["Head", "Text"]),
    ("<html><head><title>T</title><meta charset=utf-8><p>First<p>Second</html>", ["First", "Second"]),
    ("<head><style>p {}</style> loose text <p>more", ["loose text", "more"]),
])
def test_blocks_of_pages_with_breaks_and_left_out_tags(page, texts):
    assert [b.text for b in page_blocks.page_blocks(page)] == texts


#: Pages written by hand, in other layouts than those the field is trained on, with the text a reader would take as the article.
HAND_WRITTEN = [
    ("""<!doctype html><title>Tides</title><div id=top><a href=/>Start</a> <a href=/a>About</a> <a href=/c>Contact</a></div>
     <main><h1>How tides work</h1><p>The moon pulls the sea towards it, and the water rises twice a day on most coasts.</p>
     <p>Where a bay is narrow the water has nowhere to go,<br>so it climbs much higher than elsewhere.</p></main>
     <footer><p>&copy; 2026 Coast Notes</p></footer>""",
     "How tides work\nThe moon pulls the sea towards it, and the water rises twice a day on most coasts.\n"
     "Where a bay is narrow the water has nowhere to go, so it climbs much higher than elsewhere."),
    ("""<html><head><title>Bread</title></head><body><nav><ul><li><a href=/>Home</a><li><a href=/r>Recipes</a></ul></nav>
     <article><h2>A simple loaf</h2><p>Mix flour, water, salt and yeast, and let the dough rest for twelve hours.</p>
     <p>Bake it in a hot pot until the crust is dark brown and sounds hollow.</p></article>
     <div class="comments"><h3>Comments</h3><p>Worked well for me, thank you!</p></div></body></html>""",
     "A simple loaf\nMix flour, water, salt and yeast, and let the dough rest for twelve hours.\n"
     "Bake it in a hot pot until the crust is dark brown and sounds hollow."),
]


@pytest.mark.parametrize("page, text", HAND_WRITTEN)
def test_main_text_of_hand_written_pages(page, text):
    assert extraction.main_text(page, extraction.default_field()) == text


def test_every_language_is_learned_from_all_over_its_texts(spark, monkeypatch):
    seen = {}
    monkeypatch.setattr(language_id, "fit", lambda texts, labels: seen.update(texts=texts, labels=labels))
    rows = [(i, "x" * 50_000 + f"end{i:02d}", f"l{i:02d}") for i in range(70)] + [(100, None, "none"), (101, "short", "l00")]
    language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), places=400)
    assert set(seen["labels"]) == {f"l{i:02d}" for i in range(70)}
    assert any(b"end" in text for text in seen["texts"])


def test_vectors_of_different_lengths_are_an_error(spark):
    table = spark.createDataFrame([([1.0, 2.0],), ([1.0],), (None,), ([],)], "v array<double>")
    with pytest.raises(ValueError, match="can't be compared"):
        vectors.usable_vectors(table, "v")
    assert vectors.usable_vectors(table.where("size(v) <> 1"), "v").count() == 1


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose in two invented languages, with exact copies, near copies, a shared passage and texts without words."""
    draw = random.Random(9)
    syllables = {"en": ["the", "ing", "wh", "of", "and"], "fr": ["é", "eau", "qu", "le", "è"]}

    def prose(lang, n):
        return " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(n))

    shared = prose("en", 60)
    rows = [(i, prose(lang, draw.randint(30, 90)), lang, "web") for i, lang in enumerate(["en", "fr"] * 60)]
    rows += [(200 + i, rows[0][1], "en", "web") for i in range(5)] + [(210, rows[2][1] + " edited", "en", "web")]
    rows += [(220 + i, f"{prose('en', 50)} {shared} {prose('en', 50)}", "en", "books") for i in range(2)]
    rows += [(300, None, "en", "web"), (301, "", None, None), (302, "123 456", "en", "web")]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCUMENT)


def test_pipeline_stages_decide_and_end_in_sequences(corpus):
    spark, docs, after = corpus.sparkSession, corpus, {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "").cache()
        after[name] = docs
        if name != "sequence_packing":
            assert docs.columns == corpus.columns
    ids = {name: {r.doc_id for r in rows.select("doc_id").collect()} for name, rows in after.items()}
    assert {r.doc_id for r in corpus.collect()} - ids["language_id"] == {300, 301, 302}
    assert ids["language_id"] - ids["near_duplicates"] == {*range(200, 205), 210}
    lengths = [{r.doc_id: len(r.text) for r in after[name].collect()} for name in ("near_duplicates", "repeated_passages")]
    assert {i for i in lengths[1] if lengths[1][i] < lengths[0][i]} == {220, 221}
    assert after["source_mixing"].count() > len(ids["source_mixing"])  # scarce sources repeat
    sequences = packing.training_sequences(before, docs).collect()
    assert sum(len(r.input_ids) for r in sequences) == docs.agg({"length": "sum"}).first()[0]
    assert ids["sequence_packing"] == ids["source_mixing"]


def test_pipeline_of_an_empty_table(corpus, tmp_path):
    corpus.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(corpus.sparkSession, str(tmp_path)).count() == 0
