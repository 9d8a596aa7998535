"""Parse HTML into a tree of block elements whose leaves are text runs with their inline markup.

Parsing never fails on malformed input: unclosed elements are closed implicitly, and unmatched end tags are
ignored. A single ``<br>`` becomes a space, and two consecutive ones end a text run.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML tags grouped by parsing and layout behavior. All other tags are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(("p", *HEADING_TAGS), HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>? | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Very long numeric character references can exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{64,};?")


@dataclass(eq=False, slots=True)
class Node:
    """An element, or a text run if ``tag`` is empty. Text runs track their own character and inline tag counts."""

    tag: str
    parent: Node | None
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    tags: int = 0
    links: int = 0


def parse(page: str) -> list[Node]:
    """Return all nodes in document order, body first. Skips scripts, styles, controls and hidden inline elements."""
    builder, position = _TreeBuilder(), 0
    page = page.removeprefix("\ufeff")
    while markup := _MARKUP.search(page, position):
        builder.add_text(page[position : markup.start()])
        position = markup.end()
        tag = (markup[2] or "").lower()
        if markup[1]:
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS and not markup[3].endswith("/"):
            position = _END_TAGS[tag].search(page, position).end()
        elif tag:
            builder.start(tag, markup[3])
    builder.add_text(page[position:])
    builder.end_run()
    return builder.nodes


def is_hidden(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))


class _TreeBuilder:
    def __init__(self) -> None:
        self._current = Node("body", None)
        self.nodes = [self._current]
        self._open: Counter[str] = Counter()
        self._run, self._parts = Node("", None), []
        self._in_link = self._after_break = False
        # Stack holding the tag of the open hidden or skipped element, one entry per nesting level.
        self._unseen: list[str] = []
        self._unseen_within = self._current

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._unseen:
            text = (
                html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._in_link:
                self._run.link_chars += len(" ".join(text.split()))

    def start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes.lower())
        }
        if tag in _BLOCK_TAGS:
            self.end_run()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICIT_CLOSE_RULES.get(tag, ())
            ):
                self._close()
            self._current = self._attach(Node(tag, self._current, attributes))
            self._open[tag] += 1
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.end_run()
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        elif (
            tag not in _VOID_TAGS
            and not raw_attributes.endswith(("'/", '"/', " /"))
            and raw_attributes != "/"
        ):
            if self._unseen:
                self._unseen += [tag] * (tag == self._unseen[0])
            elif tag in _SKIPPED_TAGS or (
                is_hidden(attributes) and tag not in ("html", "body")
            ):
                self._unseen, self._unseen_within = [tag], self._current
            elif tag == "a":
                self._in_link = "href" in attributes
                self._run.links += self._in_link
            self._run.tags += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
            target_depth = max(self._open[tag] - 1, 0)
            while self._open[tag] > target_depth:
                self._close()
        elif self._unseen[:1] == [tag]:
            self._unseen.pop()
        elif tag == "a":
            self._in_link = False

    def end_run(self) -> None:
        if self._parts:
            run, self._run = self._run, Node("", None)
            run.text, run.parent, self._parts = (
                " ".join("".join(self._parts).split()),
                self._current,
                [],
            )
            if run.text:
                self._attach(run)

    def _attach(self, node: Node) -> Node:
        self._current.children.append(node)
        self.nodes.append(node)
        return node

    def _close(self) -> None:
        """Close the current block, along with any link, hidden or skipped element left open inside it."""
        if self._current is self._unseen_within:
            self._unseen = []
        self._open[self._current.tag] -= 1
        self._current, self._in_link = self._current.parent, False
