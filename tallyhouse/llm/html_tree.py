"""Parse possibly malformed HTML into elements and text blocks."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Matches a tag (capturing its closing slash, name and attributes), a comment or a declaration.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Element categories from the HTML standard: void (no content), raw text (content is not markup) and block-level.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}

# Maps a start tag to (sibling tags it implicitly closes, tags that open a new scope for those siblings).
_IMPLICIT_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` is the index of an earlier element; the root, at index 0, is its own parent."""

    tag: str
    attributes: dict[str, str]
    parent: int


@dataclass(slots=True)
class TextBlock:
    """Text between two block boundaries, as ``(element index, text)`` runs inside the block element ``holder``."""

    holder: int
    runs: list[tuple[int, str]]


class HtmlPage:
    """A page's elements and text blocks in document order. Parses any string, at any depth, without recursion."""

    def __init__(self, markup: str) -> None:
        self.elements = [Element("body", {}, 0)]
        self.blocks: list[TextBlock] = []
        self._open, self._holders = [0], [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(lambda: [0])
        self._runs: list[tuple[int, str]] = []
        self._after_break = False

        position = 0
        while match := _MARKUP.search(markup, position):
            self._text(markup[position : match.start()])
            position, (closing_slash, tag, attributes) = match.end(), match.groups()
            if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if closing_slash:
                self._end(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
        self._text(markup[position:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text:
            self._runs.append((self._open[-1], _decoded(text)))
            self._after_break &= text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._runs.append((self._open[-1], " "))
            self._after_break = True
        if tag in _IMPLICIT_CLOSE_RULES:
            sibling_index, scope_index = map(
                self._innermost, _IMPLICIT_CLOSE_RULES[tag]
            )
            if sibling_index > scope_index:
                self._close(sibling_index)
        if tag in _BLOCK_TAGS:
            self._end_block()
            block_tag = self.elements[self._holders[-1]].tag
            if (
                block_tag == "p"
                or block_tag in HEADING_TAGS
                and (tag == "p" or tag in HEADING_TAGS)
            ):
                self._close(self._holders[-1])
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        parsed_attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        self.elements.append(Element(tag, parsed_attributes, self._open[-1]))
        self._open.append(len(self.elements) - 1)
        self._open_by_tag[tag].append(self._open[-1])
        if tag in _BLOCK_TAGS:
            self._holders.append(self._open[-1])

    def _end(self, tag: str) -> None:
        if tag == "p":
            self._end_block()
        if index := self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,)):
            self._close(index)

    def _innermost(self, tags: frozenset[str] | tuple[str, ...]) -> int:
        return max((self._open_by_tag[tag][-1] for tag in tags), default=0)

    def _close(self, index: int) -> None:
        """Close an element and its open descendants. An inline element cannot close a block element."""
        if self.elements[index].tag not in _BLOCK_TAGS and index < self._holders[-1]:
            return
        while self._open[-1] >= index:
            if self._open[-1] == self._holders[-1]:
                self._end_block()
                self._holders.pop()
            self._open_by_tag[self.elements[self._open.pop()].tag].pop()

    def _end_block(self) -> None:
        if self._runs:
            self.blocks.append(TextBlock(self._holders[-1], self._runs))
            self._runs = []


def _decoded(text: str) -> str:
    """Decode character references. Overlong decimal references, which Python may reject, become U+FFFD."""
    if "&#" in text:
        text = re.sub(
            r"&#0*([0-9]+)",
            lambda match: "&#" + (match[1] if len(match[1]) < 8 else "65533"),
            text,
        )
    return html.unescape(text)
