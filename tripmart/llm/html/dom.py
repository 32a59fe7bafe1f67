"""Parse an HTML page into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by how they are rendered.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary"
    " table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
FORM_CONTROL_TAGS = frozenset("button input select textarea".split())

# Maps a start tag to the open elements it implicitly closes. Every block also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("p", *HEADING_TAGS), HEADING_TAGS),
}
_NAMING_ATTRIBUTES = frozenset("class id role itemprop aria-label".split())
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python's int() rejects strings with thousands of digits. No valid code point needs 100 or more.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """A block element, or a text block if `text` is set. Text blocks inherit the parent's `tag`."""

    parent: int
    tag: str
    tokens: frozenset[str] = frozenset()
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse(html: str | None) -> list[Node]:
    """Return the nodes in document order, root first. Malformed HTML is parsed best-effort."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("&#0", html or ""))
    builder.close()
    builder.end_block()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(0, "body")]
        # Stack of open elements: (tag, index of the node receiving text, whether text is hidden).
        self._open = [("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._inline_tokens: frozenset[str] = frozenset()
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in BLOCK_TAGS and not self._open_tags["template"]:
            while (open_tag := self.nodes[self._open[-1][1]].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(open_tag)
        _, node_index, is_hidden = self._open[-1]
        self.nodes[node_index].controls += tag in FORM_CONTROL_TAGS
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return

        is_hidden = is_hidden or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS:
            self.end_block()
            self.nodes.append(Node(node_index, tag, _tokenize_attributes(attributes)))
            node_index = len(self.nodes) - 1
        elif attributes and not self._texts and not is_hidden:
            self._inline_tokens |= _tokenize_attributes(attributes)
        self._open.append((tag, node_index, is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag = self._open[-1][0]
            if closed_tag in BLOCK_TAGS:
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, text: str) -> None:
        tag, _, is_hidden = self._open[-1]
        is_blank = text.isspace()
        if is_hidden or (is_blank and not self._texts):
            return
        self._texts.append(text)
        if not is_blank:
            self._after_break = False
            self._link_chars += len(text) if self._open_tags["a"] else 0
            # An inline element's tokens apply only if it wraps the entire text block.
            if tag in BLOCK_TAGS:
                self._inline_tokens = frozenset()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do, since the base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            parent = self._open[-1][1]
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    parent,
                    self.nodes[parent].tag,
                    self._inline_tokens,
                    text,
                    link_chars,
                )
            )
        self._texts, self._inline_tokens, self._link_chars = [], frozenset(), 0


def _tokenize_attributes(attributes: list[tuple[str, str | None]]) -> frozenset[str]:
    values = " ".join(
        value for name, value in attributes if value and name in _NAMING_ATTRIBUTES
    )
    return frozenset(map(str.lower, _TOKEN_PATTERN.findall(values)))


def _is_hidden(attributes: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or (name == "style" and _HIDDEN_STYLE_PATTERN.search(value or ""))
        for name, value in attributes
    )
