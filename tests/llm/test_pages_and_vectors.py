"""Page and embedding operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelpulse.llm import embedding_duplicates, extraction, nearest, warc


def test_field_finds_main_text_on_unseen_layouts():
    field = extraction.default_field()
    wrong = total = 0
    for page in extraction.layout_pages(100, seed=77):
        blocks = extraction.page_blocks(page)
        wrong += sum(bool(b.label) != main for b, main in zip(blocks, field.decode(blocks), strict=True))
        total += len(blocks)
    assert wrong < 0.02 * total


def test_extraction_keeps_text_whole(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<article><h1>A  &amp;\n B</h1><p>First <b>bo</b>ld&nbsp;line, long enough to read.<p>" + "Word " * 30_000 + "end.</p></article>"
            "<div class=comments><p>Nice article, thanks for that.</p></div><footer>&copy; Site</footer></body></html>")
    rows = spark.createDataFrame([(1, "u", page, 5), (2, None, None, 5), (3, "u", "", 5)], "page_id long, url string, html string, n_chars int")
    found = {r.page_id: r for r in extraction.extract_text(rows).collect()}
    assert found[1].text == "A & B\nFirst bold line, long enough to read.\n" + "Word " * 30_000 + "end."
    assert found[1].n_chars == len(found[1].text) and found[2].text == found[3].text == ""
    assert extraction.extract_text(rows.where("false")).count() == 0


def test_archives_round_trip(spark):
    pages = ["<p>a</p>", "b\r\n\r\nWARC/1.1\r\n", "<p>a</p>", None, "", "é" * 100_000, "<p>a</p>"]
    table = spark.createDataFrame([(10 - i, "x\r\ny" if i else None, html, "extra") for i, html in enumerate(pages)],
                                  "page_id long, url string, html string, payload string").repartition(3)
    first = {}
    for i in reversed(range(len(pages))):
        first.setdefault(pages[i] or "", 10 - i)
    found = {r.page_id: r for r in warc.archive_pages(table).collect()}
    for i, html in enumerate(pages):
        row, payload = found[10 - i], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = first[html or ""]
        assert (row.record_type, row.refers_to) == (("response", None) if original == 10 - i else ("revisit", original))
    assert warc.archive_pages(table.where("false")).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Random directions, copies, near copies and unusable vectors."""
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=16).tolist(), int(i % 3)) for i in range(600)]
    rows += [(600 + i, rows[7][1], 1) for i in range(40)]
    rows += [(700 + i, (np.array(rows[9][1]) + rng.normal(0, 0.12, 16)).tolist(), 0) for i in range(60)]
    rows += [(800, None, 1), (801, [0.0] * 16, 1), (802, [1.0, None] * 8, 1), (803, [float("nan")] * 16, 1), (804, [float("inf")] * 16, 1),
             (805, rows[7][1], None), (806, [], 1), (820, None, None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3).cache()


def usable(vectors):
    rows = [r for r in vectors.collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    return sorted(rows, key=lambda r: r.vec_id)


def test_nearest_neighbours_recall_and_ties(vectors):
    rows = usable(vectors)
    ids, matrix = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    found = nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20).toPandas()
    hits = []
    for query in ids[ids % 20 == 0]:
        own = found[found.query_id == query].sort_values("rank")
        scores = (matrix * matrix[ids == query]).sum(axis=1)
        best = [i for _, i in sorted((-s, i) for s, i in zip(scores, ids, strict=True) if i != query)][:20]
        hits.append(len({*best} & {*own.vec_id}) / 20)
        assert own["rank"].tolist() == [*range(1, 21)]
        assert own.score.tolist() == pytest.approx([scores[ids == i][0] for i in own.vec_id])
        assert own[["score", "vec_id"]].apply(lambda r: (-r.score, r.vec_id), axis=1).is_monotonic_increasing
    assert np.mean(hits) > 0.9
    assert nearest.search_every_twentieth(vectors.where("false")).count() == 0


def test_neighbours_are_the_same_in_small_groups(vectors, monkeypatch):
    whole = nearest.search_every_twentieth(vectors).collect()
    monkeypatch.setattr(nearest, "_BLOCK", 5)
    monkeypatch.setattr(nearest, "_WAVE", 10)
    assert sorted(whole) == sorted(nearest.search_every_twentieth(vectors).collect())


def test_embedding_groups_match_brute_force(vectors, monkeypatch):
    rows = [r for r in usable(vectors) if r.label is not None]
    ids, labels = np.array([r.vec_id for r in rows]), np.array([r.label for r in rows])
    unit = np.array([r.embedding for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    group = ids.copy()
    for _ in ids:
        group = np.where(near, group, 10_000).min(axis=1)
    monkeypatch.setattr(embedding_duplicates, "_BUCKET", 16)  # so that buckets are compared in blocks
    found = {r.vec_id: r for r in embedding_duplicates.embedding_groups(vectors).collect()}
    assert len(found) == vectors.count()
    for i, links, component in zip(ids, near.sum(axis=1) - 1, group, strict=True):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links, component, i == component)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in (800, 801, 802, 803, 804, 805, 806, 820))
    assert embedding_duplicates.embedding_groups(vectors.where("false")).count() == 0
