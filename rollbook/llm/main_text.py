"""Main content extraction using composite text density (Sun, Song and Liao, SIGIR 2011).

Each node is scored by characters per tag, with a penalty for links. The container with the highest sum of child
densities is the core of the article. The minimum density on its path to the body is the threshold for
including siblings along that path. Text that the markup identifies as boilerplate, such as a menu,
a notice or a comment, counts as link text and is never extracted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.html_tree import HEADING_TAGS, Node, is_hidden, parse
from rollbook.llm.tasks import map_text_column

# Tags, ARIA roles, class or id keywords, and headings that indicate boilerplate.
_NOISE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_NOISE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_NOISE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments
    consent cookie cookies copyright discussion footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_NOISE_HEADING = re.compile(
    r"(?i)(?:\d+ |reader |readers' )?(?:comments|replies|responses)(?: \(\d+\))?|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisement"
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+|comments-(?:open|closed)"
)
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
_LAYOUT_MARKERS = frozenset(["form", "sidebar"])
_NAME_WORD = re.compile("[a-z]+")

# Elements that can contain an entire article, unlike a paragraph, a list or a quotation.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_ARTICLE_TAGS = frozenset(["article", "main"])
_PROSE_TAGS = frozenset(["", "blockquote", "dl", "figure", "ol", "p", "pre", "ul"])

_MAX_LINK_DENSITY = 0.5
# Share of the page's non-link text that a headline's ancestor needs to be treated as the article.
_HEADLINE_PART_SHARE = 0.15
# Share of the core's non-link text that a sibling needs when only its tag relates it to the core.
_NAMELESS_PART_SHARE = 0.3
_MAX_BYLINE_LENGTH = 60


def with_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from ``html`` into ``text``: one line per block, whitespace collapsed, in document order.

    Character references are decoded. Each page is parsed independently and in full, however long, deeply nested
    or malformed. A null page, or one without an article, yields an empty string. Density ties for the core go to
    the first node. Duplicate rows are preserved, and empty input yields empty output. An existing ``text`` column
    is overwritten; all other columns are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html or "") for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", map_text_column(pages.sparkSession, "html", extract_batch, "STRING")
    )


def extract_main_text(html: str) -> str:
    return "\n".join(_Page(parse(html)).article())


@dataclass(slots=True)
class NodeStats:
    """Statistics for a node's subtree. ``paragraph_chars`` counts only direct child paragraphs."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    headlines: int = 0
    paragraph_chars: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars


def composite_density(node: NodeStats, body: NodeStats) -> float:
    """Compute composite text density as defined in the paper, replacing zero denominators with one."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    plain_chars = max(node.plain_chars, 1)
    link_penalty = (
        node.chars / plain_chars * node.link_chars
        + max(body.link_chars, 1) / body.chars * node.chars
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    )
    return (
        node.chars
        / tags
        * math.log(max(inverse_link_ratio, 1))
        / math.log(math.log(link_penalty + math.e))
    )


class _Page:
    def __init__(self, nodes: list[Node]):
        self._nodes, self._body = nodes, nodes[0]
        self._noise: set[Node] = set()
        self._figures = self._count()
        self._noise = self._find_noise()
        self._figures = self._count()
        for node, stats in self._figures.items():
            if node not in self._noise:
                stats.density = composite_density(stats, self._figures[self._body])
                if node.parent:
                    self._figures[node.parent].density_sum += stats.density

    def article(self) -> Iterator[str]:
        selected = set(self._article_parts())
        for node in self._nodes:
            if node in selected or (node.parent in selected and self._is_content(node)):
                selected.add(node)
                if node.text:
                    yield node.text

    def _count(self) -> dict[Node, NodeStats]:
        stats_by_node = {
            node: NodeStats(
                len(node.text), node.link_chars, node.tags, node.links, node.tag == "h1"
            )
            for node in self._nodes
        }
        for node in reversed(self._nodes[1:]):
            stats = stats_by_node[node]
            parent_stats = stats_by_node[node.parent]
            if node in self._noise:
                stats.link_chars, stats.links, stats.headlines = (
                    stats.chars,
                    stats.tags,
                    0,
                )
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.tags += stats.tags + bool(node.tag)
            parent_stats.links += stats.links
            parent_stats.headlines += stats.headlines
            parent_stats.paragraph_chars += stats.plain_chars if node.tag == "p" else 0
        return stats_by_node

    def _find_noise(self) -> set[Node]:
        noise, article_nodes = set(), set()
        for node in self._nodes[1:]:
            name_words = _name_words(node)
            if (
                node.tag in _ARTICLE_TAGS
                or name_words & _ARTICLE_WORDS
                or node.parent in article_nodes
            ):
                article_nodes.add(node)
            if node.parent in noise or is_hidden(node.attributes):
                noise.add(node)
            elif (
                node.tag
                and (markers := _find_noise_markers(node, name_words))
                and not self._wraps_article(node, markers)
            ):
                if markers == {"header"} and node in article_nodes:
                    noise.update(
                        child
                        for child in node.children
                        if child.tag not in (*HEADING_TAGS, "hgroup")
                    )
                else:
                    noise.add(node)
        return noise

    def _wraps_article(self, node: Node, markers: set[str]) -> bool:
        """Check whether apparent boilerplate, such as a form or a "sidebar-left" element, contains the article."""
        stats = self._figures[node]
        body_stats = self._figures[self._body]
        if node.tag not in _CONTAINER_TAGS:
            return False
        if stats.headlines and node.tag in _ARTICLE_TAGS:
            return True
        is_candidate = stats.headlines or (
            not body_stats.headlines
            and markers <= _LAYOUT_MARKERS
            and not stats.paragraph_chars
        )
        return bool(is_candidate) and 2 * stats.plain_chars > body_stats.plain_chars > 0

    def _core(self) -> Node:
        """Return the container with the highest density sum, searching the headline's section if there is one."""
        scope = self._headline_parts() or {self._body}
        for node in self._nodes:
            if node.parent in scope and node not in self._noise:
                scope.add(node)
        densest = max(
            filter(scope.__contains__, self._nodes),
            key=lambda node: self._figures[node].density_sum,
        )
        # Treat a text-only element as a paragraph, regardless of its tag.
        candidates = (
            node for node in _path(densest) if any(child.tag for child in node.children)
        )
        return next(
            (node for node in candidates if node.tag in _CONTAINER_TAGS), self._body
        )

    def _headline_parts(self) -> set[Node]:
        def plain_chars(node: Node) -> int:
            return self._figures[node].plain_chars

        sections = set()
        for headline in (
            node for node in self._nodes if node.tag == "h1" and node not in self._noise
        ):
            threshold = _HEADLINE_PART_SHARE * plain_chars(self._body) + plain_chars(
                headline
            )
            candidates = (
                ancestor
                for ancestor in _path(headline)
                if ancestor.tag == "article" or plain_chars(ancestor) > threshold
            )
            sections.add(next(candidates, self._body))
        return {node for node in sections if node.tag == "article"} or sections

    def _article_parts(self) -> Iterator[Node]:
        """Yield the core or its enclosing article element, then siblings along its ancestor path that continue it."""
        path = list(_path(self._core()))
        threshold = min(self._figures[node].density for node in path)
        path = path[
            next((i for i, node in enumerate(path) if node.tag == "article"), 0) :
        ]
        yield path[0]
        has_headline = self._figures[path[0]].headlines
        for node in path[:-1]:
            siblings = node.parent.children
            if node.tag in _ARTICLE_TAGS and has_headline:
                return
            # Once the headline is included, accept only siblings that are further sections of the article.
            checks = (
                [self._is_section]
                if has_headline
                else [self._is_section, self._continues]
            )
            candidates = (
                sibling
                for sibling in siblings
                if sibling is not node and self._is_content(sibling)
            )
            yield from (
                sibling
                for sibling in candidates
                if any(check(node, sibling, threshold) for check in checks)
            )
            if not has_headline and (
                headline := self._last_headline(siblings[: siblings.index(node)])
            ):
                has_headline = True
                yield headline

    def _is_section(self, node: Node, sibling: Node, threshold: float) -> bool:
        is_section_like = node.tag == "section" or (
            "class" in node.attributes and node.tag != "article"
        )
        return (
            is_section_like
            and _node_signature(sibling) == _node_signature(node)
            and self._figures[sibling].density_sum >= threshold
        )

    def _continues(self, node: Node, sibling: Node, threshold: float) -> bool:
        """Check whether a sibling is a subheading, dense prose, or a large, dense block with the same tag and class."""
        stats = self._figures[node]
        sibling_stats = self._figures[sibling]
        if sibling.tag in HEADING_TAGS:
            return sibling.tag != "h1" and node.parent is not self._body
        is_large = (
            sibling_stats.plain_chars >= _NAMELESS_PART_SHARE * stats.plain_chars
            and len(sibling.children) > 1
        )
        return sibling_stats.density >= threshold and (
            sibling.tag in _PROSE_TAGS
            or (is_large and _node_signature(sibling) == _node_signature(node))
        )

    def _last_headline(self, nodes: list[Node]) -> Node | None:
        while nodes := [
            node
            for node in nodes
            if self._figures[node].headlines and self._is_content(node)
        ]:
            if nodes[-1].tag == "h1":
                return nodes[-1]
            nodes = nodes[-1].children
        return None

    def _is_content(self, node: Node) -> bool:
        """Accept paragraphs with links, but reject link lists (menus) and sparse divs with links amid prose (ads)."""
        stats = self._figures[node]
        if node in self._noise:
            return False
        if not stats.links or node.tag in _ARTICLE_TAGS:
            return True
        if (
            node.tag in ("", "p", "li", "td", "th", "tr", *HEADING_TAGS)
            and node.parent is not self._body
        ):
            return True
        parent_stats = self._figures[node.parent]
        parent_is_prose = 2 * parent_stats.paragraph_chars > parent_stats.plain_chars
        is_inline_ad = (
            node.tag == "div"
            and parent_is_prose
            and stats.density < parent_stats.density
        )
        return not is_inline_ad and stats.link_chars <= _MAX_LINK_DENSITY * stats.chars


def _name_words(node: Node) -> set[str]:
    if not node.attributes:
        return set()
    class_and_id = f"{node.attributes.get('class', '')} {node.attributes.get('id', '')}"
    return set(_NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", class_and_id)))


def _find_noise_markers(node: Node, name_words: set[str]) -> set[str]:
    markers = (
        ({node.tag} & _NOISE_TAGS)
        | (name_words & _NOISE_WORDS)
        | ({node.attributes.get("role")} & _NOISE_ROLES)
    )
    if node.children and (first_child := node.children[0]).tag in HEADING_TAGS - {"h1"}:
        markers |= {
            text_node.text
            for text_node in first_child.children
            if _NOISE_HEADING.fullmatch(text_node.text)
        }
    if _is_comment_thread(node):
        markers.add("comments")
    return markers - {"header"} if node.tag in HEADING_TAGS else markers


def _is_comment_thread(node: Node) -> bool:
    """Check whether an element contains only entries that share a tag and class and start with a byline."""
    entries = [
        child for child in node.children if child.tag not in HEADING_TAGS - {"h1"}
    ]
    if len(entries) < 2 or entries[0].tag not in _CONTAINER_TAGS - {"section", "td"}:
        return False
    return all(
        _node_signature(entry) == _node_signature(entries[0]) and _has_byline(entry)
        for entry in entries
    )


def _has_byline(entry: Node) -> bool:
    if (
        len(entry.children) < 2
        or (first_child := entry.children[0]).tag in HEADING_TAGS
    ):
        return False
    text_node = first_child.children[0] if first_child.children else first_child
    return 0 < len(text_node.text) <= _MAX_BYLINE_LENGTH and (
        text_node.tags > 0
        or _node_signature(first_child) != _node_signature(entry.children[1])
    )


def _node_signature(node: Node) -> tuple[str, str | None]:
    return node.tag, node.attributes.get("class")


def _path(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
