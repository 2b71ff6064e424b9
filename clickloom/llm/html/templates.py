"""Infer a site's template from equivalence classes of tokens (Arasu and Garcia-Molina, 2003).

A token is an element or text block at a given path. Its occurrence vector holds its count on each of
the host's pages. Tokens with the same vector were generated by the same part of the template, and form
an equivalence class. A class is valid if it is frequent, contains markup, and is nested under a single
element of another class. The valid classes make up the template; all other text fills its data slots.

The article is the part of the template whose slots contain most of the host's prose.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from clickloom.llm.html.blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    ROOT,
    Page,
)

# Roles a template can assign to a token. Within the article, text in slots with no role is kept.
ARTICLE, FIXED_TEXT, RECORD, STOCK_SLOT = range(4)

LANDMARKS = ("article", "main", "h1")
LANDMARK_WEIGHT = 3
RECORD_WEIGHT = 0.1
DOMINANT_SHARE = 0.8
TEXT = ""


class TokenCounts(NamedTuple):
    """Statistics for one token over a set of pages. Fields from `pages` onward can be summed in any order.

    `name` is the tag name, or `TEXT` for a text block. `vector` is a fingerprint of the occurrence
    vector: the sum of the page hash over all occurrences. `text` and `linked` are character counts.
    """

    token: int
    parent: int | None
    name: str
    labelled: bool
    pages: int
    occurrences: int
    vector: int
    text: int
    linked: int


def count_tokens(page: Page, page_hash: int) -> Iterator[TokenCounts]:
    """Yield the counts for each distinct token on a page."""
    elements_by_token = defaultdict(list)
    for element in page.elements:
        elements_by_token[element.token].append(element)
    for token, elements in elements_by_token.items():
        first, count = elements[0], len(elements)
        parent = first.parent.token if first.parent else None
        lengths = sum(element.text for element in elements), sum(
            element.linked for element in elements
        )
        yield TokenCounts(
            token,
            parent,
            first.name,
            bool(first.label),
            1,
            count,
            count * page_hash,
            *lengths,
        )
    block_counts = Counter(
        (block.token, block.element.token, len(block.text)) for block in page.blocks
    )
    for (token, parent, length), count in block_counts.items():
        yield TokenCounts(
            token, parent, TEXT, False, 1, count, count * page_hash, count * length, 0
        )


@dataclass(eq=False)
class _Node:
    """A template element. `prose` (weighted slot text length) and `landmarks` are totals for its subtree."""

    counts: TokenCounts
    parent: _Node | None
    texts: list[TokenCounts]
    children: list[_Node] = field(default_factory=list)
    fixed: list[TokenCounts] = field(default_factory=list)
    prose: float = 0.0
    landmarks: int = 0


def infer_template(tokens: Iterable[TokenCounts]) -> dict[int, int]:
    """Infer a token-to-role mapping from a host's frequent token counts. Empty input gives an empty mapping."""
    nodes = _build_element_tree(tokens)
    _mark_fixed_text(nodes)
    roles = {text.token: FIXED_TEXT for node in nodes for text in node.fixed}
    roles |= {node.counts.token: STOCK_SLOT for node in nodes if _is_boilerplate(node)}
    for members in _find_equivalence_classes(nodes):
        if _is_record(members):
            roles |= {
                node.counts.token: RECORD
                for node in members
                if node.parent not in members
            }

    for node in reversed(nodes):
        role = roles.get(node.counts.token)
        if role != STOCK_SLOT and node.counts.name != "h1":
            node.prose += max(
                0,
                node.counts.text - node.counts.linked - _total_text_length(node.fixed),
            )
        node.landmarks += node.counts.name in LANDMARKS
        if role == RECORD:
            node.prose, node.landmarks = node.prose * RECORD_WEIGHT, 0
        if node.parent:
            node.parent.prose += node.prose
            node.parent.landmarks += node.landmarks

    queue = nodes[:1]
    for node in queue:
        main_children = _find_main_children(node)
        queue.extend(main_children)
        if not main_children:
            records = [
                child
                for child in node.children
                if roles.get(child.counts.token) == RECORD
            ]
            if sum(child.prose for child in records) > DOMINANT_SHARE * node.prose:
                # Treat records as content when they hold nearly all the prose, as in a thread or listing.
                for child in records:
                    del roles[child.counts.token]
            roles[node.counts.token] = ARTICLE
    return roles


def infer_single_page_template(page: Page) -> dict[int, int]:
    """Infer a template from one page's markup. Fixed text cannot be detected from a single page."""
    return infer_template(
        counts for counts in count_tokens(page, 1) if counts.name != TEXT
    )


def extract_article_text(page: Page, roles: Mapping[int, int]) -> str:
    """Return the text in the article's slots, prepending the nearest preceding <h1> if it has no headline."""
    article_elements = set()
    for element in page.elements:
        role = roles.get(element.token)
        if role == ARTICLE or (element.parent in article_elements and role != RECORD):
            article_elements.add(element)

    headline, article_blocks = [], []
    for block in page.blocks:
        if (
            roles.get(block.token) == FIXED_TEXT
            or roles.get(block.element.token) == STOCK_SLOT
        ):
            continue
        if block.element in article_elements:
            article_blocks.append(block)
        elif block.element.name == "h1" and not article_blocks:
            headline = [block]
    if article_blocks and not any(
        block.element.name == "h1" for block in article_blocks
    ):
        article_blocks = headline + article_blocks
    return " ".join(block.text for block in article_blocks)


def _occurrence_vector(counts: TokenCounts) -> tuple[int, int, int]:
    return counts.pages, counts.occurrences, counts.vector


def _total_text_length(texts: Iterable[TokenCounts]) -> int:
    return sum(text.text for text in texts)


def _build_element_tree(tokens: Iterable[TokenCounts]) -> list[_Node]:
    """Build the element tree and return its nodes in breadth-first order, parents before children."""
    elements = defaultdict(list)
    texts = defaultdict(list)
    for counts in sorted(tokens):
        (texts if counts.name == TEXT else elements)[counts.parent].append(counts)
    nodes = [_Node(root, None, texts[ROOT]) for root in elements[None]]
    for node in nodes:
        node.children = [
            _Node(child, node, texts[child.token])
            for child in elements[node.counts.token]
        ]
        nodes.extend(node.children)
    return nodes


def _find_equivalence_classes(nodes: list[_Node]) -> Iterable[set[_Node]]:
    """Group elements by occurrence vector and anchor, the nearest ancestor from another class.

    Equal vectors under different anchors are treated as coincidental.
    """
    anchors: dict[_Node, _Node | None] = {}
    classes = defaultdict(set)
    for node in nodes:
        matches_parent = node.parent and _occurrence_vector(
            node.parent.counts
        ) == _occurrence_vector(node.counts)
        anchors[node] = anchors[node.parent] if matches_parent else node.parent
        classes[anchors[node], _occurrence_vector(node.counts)].add(node)
    return classes.values()


def _mark_fixed_text(nodes: list[_Node]) -> None:
    """Mark text as fixed if its occurrence vector matches that of its element or the element's parent.

    Text that shares a vector only with other text, such as the paragraphs of a republished article,
    forms no valid class. If a host's paragraphs are mostly constant, it is assumed to serve a single
    article and no text is marked as fixed.
    """
    for node in nodes:
        vectors = {
            _occurrence_vector(ancestor.counts)
            for ancestor in (node, node.parent)
            if ancestor
        }
        node.fixed = [
            text for text in node.texts if _occurrence_vector(text) in vectors
        ]
    paragraphs = [node for node in nodes if node.counts.name == "p"]
    fixed_chars = sum(_total_text_length(node.fixed) for node in paragraphs)
    variable_chars = sum(
        node.counts.text - node.counts.linked - _total_text_length(node.fixed)
        for node in nodes
    )
    if (
        fixed_chars > DOMINANT_SHARE * sum(node.counts.text for node in paragraphs)
        and fixed_chars > variable_chars
    ):
        for node in nodes:
            node.fixed, node.texts = [], []


def _is_boilerplate(node: _Node) -> bool:
    """Return whether a non-heading slot is mostly links, or a labelled container of mostly recurring text."""
    counts = node.counts
    is_link_dense = counts.linked > DOMINANT_SHARE * counts.text
    is_labelled_container = counts.labelled and counts.name not in PARAGRAPH_TAGS
    is_recurring = (
        is_labelled_container
        and _total_text_length(node.texts) > DOMINANT_SHARE * counts.text
    )
    return counts.name not in HEADING_TAGS and (is_link_dense or is_recurring)


def _is_record(members: set[_Node]) -> bool:
    """Return whether a class is a multi-field record that repeats within a page, such as a comment or teaser."""
    fields = [node.counts for node in members if node.counts.text]
    return (
        len(members) >= 3
        and len(fields) >= 2
        and fields[0].occurrences > fields[0].pages
        and any(counts.labelled for counts in fields)
        and not any(
            counts.name in ("h1", "h2", "td", "pre", "figcaption") for counts in fields
        )
    )


def _find_main_children(node: _Node) -> list[_Node]:
    """Return the child containers that hold most of a node's prose, at most one per page layout."""
    direct_prose = node.prose - sum(
        child.prose
        for child in node.children
        if child.counts.name not in PARAGRAPH_TAGS
    )
    min_share = DOMINANT_SHARE if node.counts.name == "article" else 0.5
    main_children = []
    remaining_pages = node.counts.pages
    for child in sorted(node.children, key=_content_score, reverse=True):
        counts = child.counts
        is_container = counts.name in CONTAINER_TAGS and (
            child.children or counts.labelled or counts.name != "div"
        )
        is_once_per_page = counts.occurrences < 1.1 * counts.pages
        is_dominant = (
            _content_score(child) / counts.pages
            > min_share * node.prose / node.counts.pages
        )
        covers_article = (
            child.landmarks or direct_prose < (1 - DOMINANT_SHARE) / 2 * node.prose
        )
        if (
            is_container
            and is_once_per_page
            and is_dominant
            and covers_article
            and counts.pages <= remaining_pages
        ):
            main_children.append(child)
            remaining_pages -= counts.pages
        elif not main_children:
            break
    return main_children


def _content_score(node: _Node) -> float:
    return node.prose * (LANDMARK_WEIGHT if node.landmarks else 1)
