"""Main text of web pages by a linear-chain conditional random field over their text blocks.

Each block of a page is either main text or not. The field weighs the features
of a block (the elements around it, the names they bear, its length and links)
and how its state follows the state of the block before; the best sequence for
a page is found by the Viterbi algorithm.

Training needs labelled pages: HTML in which ``data-main`` attributes mark what
is main text. ``layout_pages`` makes such pages in the layouts that news sites,
blogs, shops and forums use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reelpulse.llm.page_blocks import Block, page_blocks

TRAINING_PAGES = 600


@dataclass(frozen=True)
class ChainField:
    """Weight of every feature for main text (over other text), and of each state after each other."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most probable states of a page's blocks."""
        (stay_out, enter), (leave, stay_in) = self.moves
        out, inside, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in block.features)
            if i:
                from_out = (out + stay_out >= inside + leave, out + enter > inside + stay_in)
                out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
                back.append(from_out)
            inside += score
        states = [inside > out] if blocks else []
        for from_out in reversed(back):
            states.append(not from_out[states[-1]])
        return states[::-1]


def fit_field(pages: list[str], steps: int = 400, rate: float = 0.15, shrink: float = 1e-4) -> ChainField:
    """Fit a field to labelled pages by gradient ascent on the probability of their states; unlabelled blocks count as other text."""
    chains = [blocks for blocks in map(page_blocks, pages) if blocks]
    names = {f: i for i, f in enumerate(sorted({f for blocks in chains for b in blocks for f in b.features}))}
    longest = max(map(len, chains))
    features = np.zeros((len(chains), longest, len(names)), np.float32)
    truth, present = np.zeros((len(chains), longest), int), np.zeros((len(chains), longest), bool)
    for i, blocks in enumerate(chains):
        for j, block in enumerate(blocks):
            features[i, j, [names[f] for f in block.features]] = 1
            truth[i, j], present[i, j] = bool(block.label), True
    flat = features[present]
    rows = np.arange(len(chains))
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    first, second = np.zeros(len(names) + 4), np.zeros(len(names) + 4)
    for step in range(1, steps + 1):
        scores = np.zeros((len(chains), longest, 2))
        scores[present, 1] = flat @ weights.astype(np.float32)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for j in range(1, longest):
            ahead[:, j] = np.where(present[:, j, None], np.logaddexp.reduce(ahead[:, j - 1, :, None] + moves, axis=1) + scores[:, j], ahead[:, j - 1])
        for j in range(longest - 2, -1, -1):
            behind[:, j] = np.where(present[:, j + 1, None], np.logaddexp.reduce(moves + (scores + behind)[:, j + 1, None, :], axis=2), 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        inside = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
        by_weights = (truth - inside)[present].astype(np.float32) @ flat
        by_moves = np.zeros((2, 2))
        for j in range(1, longest):
            pair = np.exp(ahead[:, j - 1, :, None] + moves + (scores + behind)[:, j, None, :] - total[:, None, None])
            by_moves -= pair[present[:, j]].sum(axis=0)
            np.add.at(by_moves, (truth[rows, j - 1][present[:, j]], truth[rows, j][present[:, j]]), 1)
        gradient = np.r_[by_weights, by_moves.ravel()] / len(flat) - shrink * np.r_[weights, moves.ravel()]
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        change = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights += change[:-4]
        moves += change[-4:].reshape(2, 2)
    return ChainField({f: float(weights[i]) for f, i in names.items()}, tuple(map(tuple, moves.tolist())))


#: Names that sites give to the parts of a page.
_MAIN = ("article", "main", "div class=content", "div class='post entry-content'", "div id=main-content", "section class='story body'", "div class=article-body",
         "div role=main", "div class=text", "td class=content")
_ASIDE = ("aside", "div class=sidebar", "div class='widget related'", "section class='related links'", "div id=secondary", "aside class='recommended popular'",
          "div class='share social'", "div class='tags meta'", "section class='trending more'")
_HEADER = ("header", "div class=header", "div id=masthead", "header class='site top'", "div class='topbar brand'", "div role=banner")
_MENU = ("nav", "div class='menu navigation'", "ul class=nav", "nav class=breadcrumb", "div id=navbar", "div role=navigation", "ul class=breadcrumbs")
_FOOTER = ("footer", "div class=footer", "div id=site-footer", "footer class=copyright", "div class='legal bottom'", "div role=contentinfo")
_NOTICE = ("div class='cookie notice'", "div id=consent", "div class='alert banner'", "div role=dialog", "div class='popup modal'", "section class='gdpr privacy'",
           "div class=notice", "p class=notice", "div class='message warning'", "div role=alert")
_ADVERT = ("div class=ad", "div class='ads advert'", "div id=sponsor", "aside class=promo", "div class=advertisement", "section class='sponsored promotion'",
           "p class=ad", "div class=banner", "div class='commercial offer'")
_COMMENTS = ("section class=comments", "div id=comments", "ol class='comment list'", "div class='replies discussion'", "div class='reader comment'",
             "section id=responses", "div class=disqus", "ul class=feedback")
_FORM = ("form", "form class=search", "div class='newsletter subscribe signup'", "form id=login", "form class=contact")


def layout_pages(count: int = TRAINING_PAGES, seed: int = 11) -> list[str]:
    """Labelled pages with made-up words in common layouts."""
    rng = np.random.default_rng(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choice(list("abcdefghilmnoprstu"), rng.integers(2, 9))) for _ in range(rng.integers(low, high)))

    def prose() -> str:
        text = ". ".join(words(4, 16) for _ in range(rng.integers(1, 6))).capitalize()
        return text + ("." if rng.random() < 0.85 else "")

    def wrap(kind: str, inner: str, main: int | None = None) -> str:
        tag = kind.split()[0]
        return f"<{kind}{'' if main is None else f' data-main={main}'}>{inner}</{tag}>"

    def links(low: int, high: int) -> str:
        return "<ul>" + "".join(f"<li><a href=/x>{words(1, 4)}</a></li>" for _ in range(rng.integers(low, high))) + "</ul>"

    def some(names: tuple[str, ...], inner, chance: float, main: int | None = 0) -> str:
        return wrap(str(rng.choice(names)), inner(), main) if rng.random() < chance else ""

    def short() -> str:
        return prose() if rng.random() < 0.5 else f"<p>{prose()}</p>" if rng.random() < 0.5 else words(1, 8)

    def remarks() -> str:
        return f"<h3>{words(1, 3)}</h3>" + "".join(f"<div><b>{words(1, 3)}</b><p>{prose()}</p></div>" for _ in range(rng.integers(1, 5)))

    def fields() -> str:
        return f"<label>{words(1, 4)}</label><input><select><option>{words(1, 2)}</select><p>{prose()}</p><button>{words(1, 3)}</button>"

    def body() -> str:
        parts = [f"<h1>{words(2, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.integers(1, 9)):
            kind = rng.random()
            parts.append(f"<p>{prose()}</p>" if kind < 0.7 else f"<h2>{words(1, 7)}</h2><p>{prose()}</p>" if kind < 0.8 else
                         f"<ul><li>{prose()}</li><li>{words(2, 9)}</li></ul>" if kind < 0.87 else f"<blockquote>{prose()}</blockquote>" if kind < 0.92 else
                         f"<div>{prose()}</div>" if kind < 0.96 else f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>")
            parts.append(some(_ADVERT, short, 0.08) + some(_ASIDE, lambda: links(1, 4), 0.04) + some(_FORM, fields, 0.03) + some(_NOTICE, short, 0.03))
        return "".join(parts) + some(_COMMENTS, remarks, 0.1)

    pages = []
    for _ in range(count):
        page = some(_NOTICE, short, 0.3) + some(_HEADER, lambda: words(1, 4) + some(_MENU, lambda: links(2, 7), 0.5), 0.5)
        page += some(_MENU, lambda: links(2, 9), 0.6) + some(_ADVERT, short, 0.4) + some(_ASIDE, lambda: links(1, 6) + short(), 0.2)
        page += wrap(str(rng.choice(_MAIN)), body(), 1) if rng.random() < 0.9 else f"<div data-main=1>{body()}</div>"
        page += some(_COMMENTS, remarks, 0.35) + some(_ASIDE, lambda: links(1, 6) + short(), 0.3) + some(_FORM, fields, 0.25) + some(_ADVERT, short, 0.2)
        page += some(_FOOTER, lambda: ("&copy; " if rng.random() < 0.6 else "") + short() + (links(1, 5) if rng.random() < 0.4 else ""), 0.8)
        outer = "<div class=wrapper>" if rng.random() < 0.3 else "<div>" if rng.random() < 0.3 else ""
        pages.append(f"<html><body>{outer}{page}</body></html>")
    return pages


@lru_cache(maxsize=1)
def default_field() -> ChainField:
    return fit_field(layout_pages())


def main_text(html: str | None, field: ChainField) -> str:
    """Main blocks of a page in order, one per line; empty if it has none."""
    blocks = page_blocks(html)
    return "\n".join(b.text for b, main in zip(blocks, field.decode(blocks), strict=True) if main)


def extract_text(pages: DataFrame, field: ChainField | None = None) -> DataFrame:
    """Return (page_id, url, text, n_chars) for every page; a null html gives an empty text."""
    field = field or default_field()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, field) for html in batch.html]
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": texts, "n_chars": [len(t) for t in texts]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars long")
