"""Parse an HTML page into a tree of block elements and the text blocks between their tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption summary".split()
)
CONTAINER_TAGS = frozenset(
    "div section article main center details table thead tbody tfoot tr td th".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form fieldset menu dialog address label".split()
)
BREAK_TAGS = frozenset("br hr".split())
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
SKIPPED_TAGS = "script style title textarea noscript template svg iframe object select button video audio".split()

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar
    signup social sponsor sponsored subscribe toolbar""".split())

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
            | ({"|".join(SKIPPED_TAGS)})(?=[\s>]) [^<>]* (?<!/)> .*? (?:</\1\s*>|\Z)
            | (/?[a-z] (?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) (?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_NUMBER = re.compile(r"(?<=&#)0*(\d{1,8})\d*")
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})
_TAG_CACHE_SIZE = 50_000
ROOT = 0


class Tag(NamedTuple):
    """A parsed HTML tag. `label` is its first class, falling back to its id or role, with digits removed."""

    name: str
    closes: bool
    is_block: bool
    label: str
    is_furniture: bool
    is_hidden: bool


@dataclass(eq=False)
class Element:
    """A page element. `token` is a hash of its path, so it is stable across pages with the same layout.

    `parent` is the nearest ancestor that is not boilerplate (`is_furniture`). `text` counts the
    characters directly inside the element, and `linked` counts how many of those are link text.
    """

    token: int
    parent: Element | None
    name: str
    label: str
    is_furniture: bool
    in_article: bool
    text: int = 0
    linked: int = 0
    plain_boxes: int = 0


class Block(NamedTuple):
    """A contiguous block of text. `token` is a hash of the text and its element's path."""

    token: int
    element: Element
    text: str


class Page(NamedTuple):
    """A page's elements and text blocks in document order, excluding those marked as boilerplate."""

    elements: list[Element]
    blocks: list[Block]


class PageParser:
    """A lenient HTML parser that tolerates unclosed, unmatched and truncated tags."""

    def __init__(self):
        self._tags: dict[str, Tag] = {}

    def read(self, html: str) -> Page:
        """Parse HTML into a `Page`, decoding character references and collapsing whitespace."""
        if len(self._tags) > _TAG_CACHE_SIZE:
            self._tags.clear()
        builder = _PageBuilder()
        parts = _MARKUP.split(html)
        builder.add_text(parts[0])
        for raw_tag, text in zip(parts[2::3], parts[3::3]):
            if raw_tag:
                builder.add_tag(self._tags.get(raw_tag) or self._parse(raw_tag))
            if text:
                builder.add_text(text)
        builder.end_block()
        return builder.page

    def _parse(self, raw_tag: str) -> Tag:
        name_match = _TAG_NAME.match(raw_tag)
        name = name_match[1].lower()
        raw_attrs = raw_tag[name_match.end() :]
        attrs = {
            key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
        label_parts = [
            [part.lower() for part in _NAME_PARTS.findall(label)] for label in labels
        ]
        # Skip modifiers such as "has-sidebar", which describe the layout rather than the element itself.
        keywords = {
            word
            for parts in label_parts
            if parts[:1] not in (["has"], ["with"], ["no"])
            for word in parts
        }
        tag = Tag(
            name,
            closes=raw_tag[0] == "/",
            is_block=name in PARAGRAPH_TAGS
            or name in CONTAINER_TAGS
            or name in BOILERPLATE_TAGS,
            label="-".join(label_parts[0]) if label_parts else "",
            is_furniture=name in BOILERPLATE_TAGS
            or not keywords.isdisjoint(BOILERPLATE_NAMES),
            is_hidden="hidden" in attrs
            or "display:none" in attrs.get("style", "").replace(" ", ""),
        )
        if len(raw_tag) < 200:
            self._tags[raw_tag] = tag
        return tag


class _PageBuilder:
    """Builds a `Page` incrementally from a stream of tags and text."""

    def __init__(self):
        self._current = Element(
            ROOT, None, "html", "", is_furniture=False, in_article=False
        )
        self._outer: list[Element] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self.page = Page([self._current], [])

    def add_text(self, text: str) -> None:
        if not self._current.is_furniture:
            if "&#" in text:
                text = _OVERLONG_NUMBER.sub(r"\1", text)
            self._pieces.append(unescape(text))
            self._linked += len(text) if self._in_link else 0

    def add_tag(self, tag: Tag) -> None:
        if tag.name == "a":
            self._in_link = not tag.closes
        if tag.name in BREAK_TAGS:
            self._pieces.append(" ")
        elif tag.closes:
            if tag.is_block or self._open[tag.name]:
                self._close(tag.name)
        elif tag.is_block:
            self._close("p")
            while self._current.name in _IMPLIED_END_TAGS.get(tag.name, ()):
                self._close(self._current.name)
            self._enter(tag)
        elif tag.is_hidden or (
            tag.is_furniture and self._current.name not in PARAGRAPH_TAGS
        ):
            if tag.name not in VOID_TAGS and tag.name not in ("html", "body"):
                self._enter(tag)
        elif self._open[tag.name]:
            self._enter(tag)

    def end_block(self) -> None:
        if not self._pieces:
            return
        element = self._current
        text = " ".join("".join(self._pieces).split())
        if text:
            self.page.blocks.append(
                Block(_hash_token(text, element.token), element, text)
            )
            element.text += len(text)
            element.linked += min(self._linked, len(text))
        self._pieces, self._linked = [], 0

    def _enter(self, tag: Tag) -> None:
        self.end_block()
        parent = self._current
        path_segment = f"<{tag.name}.{tag.label}"
        if tag.name in ("div", "td") and not tag.label and not parent.in_article:
            # Distinguish unlabelled layout containers by their position among siblings.
            parent.plain_boxes += 1
            path_segment += f"#{parent.plain_boxes}"
        # An article's header contains its headline, and <main> is content even inside boilerplate.
        is_boilerplate = tag.is_hidden or (
            tag.name != "main"
            and (
                parent.is_furniture
                or tag.is_furniture
                and not (tag.name == "header" and parent.in_article)
            )
        )
        in_article = parent.in_article or tag.name == "article"
        token = _hash_token(path_segment, parent.token + 1)
        content_parent = parent.parent if parent.is_furniture else parent
        self._outer.append(parent)
        self._current = Element(
            token, content_parent, tag.name, tag.label, is_boilerplate, in_article
        )
        self._open[tag.name] += 1
        if not is_boilerplate:
            self.page.elements.append(self._current)

    def _close(self, name: str) -> None:
        """Flush the current text block, then close the innermost open `name` element and its descendants."""
        self.end_block()
        target_depth = self._open[name] - 1
        while self._open[name] > max(0, target_depth):
            self._open[self._current.name] -= 1
            self._current, self._in_link = self._outer.pop(), False


def _hash_token(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
