"""Text blocks of a web page and the features that tell article text from its surroundings."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements inside a line of text; all others end the block before and after them.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text isn't shown as part of the page.
HIDDEN = frozenset("head iframe math noscript object script style svg template title".split())
#: Elements that end an open element of the same kind.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())
#: Elements that can stand in a page's head; any other one, or text, ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
_SCOPE = frozenset("article aside body div dl fieldset footer form header main nav ol section table ul".split())
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    features: list[str]
    label: bool | None


class PageReader(HTMLParser):
    """Collects the blocks of one page in order.

    An attribute ``data-main`` with the value 1 or 0 labels the blocks inside
    its element for training; it is no feature.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, frozenset[str], bool, bool | None]] = [("", frozenset(), False, None)]
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
        if self._open[-1][0] == "head" and tag not in IN_HEAD:
            self._open.pop()
        if tag in SELF_CLOSING:
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth][0] == tag:
                    del self._open[depth:]
                    break
                if self._open[depth][0] in _SCOPE:
                    break
        if tag == "body":
            del self._open[1:]
        if tag in VOID:
            return
        _, above, hidden, label = self._open[-1]
        own = set() if tag in INLINE else {f"in {tag}"}
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                own.update(f"named {word}" for word in _WORD.findall(value.lower()))
            elif name == "data-main":
                label = value == "1"
        self._open.append((tag, above if own <= above else above | own, hidden or tag in HIDDEN, label))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                break
            if tag in INLINE and self._open[depth][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and data.strip():
            self._open.pop()
        if not self._open[-1][2]:
            self._parts.append(data)
            if any(entry[0] == "a" for entry in self._open[-3:]):
                self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if not self._parts:
            return
        text = " ".join("".join(self._parts).split())
        if text:
            block = next((entry[0] for entry in reversed(self._open) if entry[0] not in INLINE), "")
            above, label = self._open[-1][1], self._open[-1][3]
            self.blocks.append(Block(text, [*above, f"block {block}", *_text_features(text, self._linked)], label))
        self._parts, self._linked = [], 0


def _text_features(text: str, linked: int) -> list[str]:
    words = text.count(" ") + 1
    size = "word" if words < 3 else "phrase" if words < 10 else "sentence" if words < 30 else "paragraph"
    out = ["any", f"length {size}", "ends a sentence" if text[-1] in ".!?…\"”»" else "ends openly"]
    if 2 * linked > len(text):
        out.append("mostly links")
    if text[0] in "©®" or "©" in text[:40]:
        out.append("copyright")
    return out


def page_blocks(html: str | None) -> list[Block]:
    """Blocks of a whole page; none for a null one."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return reader.blocks
