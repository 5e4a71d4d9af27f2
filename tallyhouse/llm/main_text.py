"""Extract the article text from a web page by scoring its element tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.html_tree import HEADING_TAGS, Element, HtmlPage
from tallyhouse.llm.steps import sanitize_text

# Tags, ARIA roles and class/id words that indicate boilerplate, followed by words that indicate article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object search select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright discussion foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond responses share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# A class such as "has-sidebar" or "tag-social" describes the layout or the topic, not the element.
_QUALIFIERS = frozenset("category has no tag with without".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMAS = ",،、，"

# Candidate article containers. Paragraph and list scores propagate to one of these.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())

# Weights for propagating a paragraph's score to its own container and then to successive ancestor containers.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_CHARACTERS_PER_POINT, _LABEL_CHARACTERS = 100, 20
_ARTICLE_FACTOR, _ARTICLE_BONUS = 1.5, 5
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.6


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the article from each full HTML page, one line per block. Requires no shuffle.

    Character references are decoded and whitespace within a block is collapsed to one space. A single ``<br>`` also
    becomes a space, while two in a row end the block. Null or empty HTML and pages without an article produce an
    empty string. Score ties go to the first container. All rows and columns are preserved, including duplicate rows;
    an existing ``text`` column is replaced.
    """

    @arrow_udf("string")
    def extract_articles(markups: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(markup.as_py()) for markup in markups], pa.string()
        )

    # Mark the UDF nondeterministic so it runs once instead of being inlined into every expression that reads the text.
    return pages.withColumn(
        "text", extract_articles.asNondeterministic()(sanitize_text(html))
    )


def extract_article_text(markup: str) -> str:
    """Return the text of the highest-scoring container and its related siblings, one line per block."""
    tree = _ScoredTree(HtmlPage(markup))
    keep_mask = tree.article_elements()
    return "\n".join(
        paragraph.text for paragraph in tree.paragraphs if keep_mask[paragraph.holder]
    )


@dataclass(slots=True)
class _Paragraph:
    holder: int
    text: str
    linked: int

    @property
    def points(self) -> float:
        return (
            1
            + sum(map(self.text.count, _COMMAS))
            + len(self.text) / _CHARACTERS_PER_POINT
        )


class _ScoredTree:
    """A scored page with boilerplate removed. Metrics are indexed by element, and totals cover its whole subtree."""

    def __init__(self, page: HtmlPage) -> None:
        self.elements = page.elements
        self.words = [_extract_name_words(element) for element in self.elements]
        self.paragraphs = self._paragraphs(page)
        self.length = self._totals(
            (paragraph.holder, len(paragraph.text)) for paragraph in self.paragraphs
        )
        self.linked = self._totals(
            (paragraph.holder, paragraph.linked) for paragraph in self.paragraphs
        )
        self.points = self._totals(
            (paragraph.holder, paragraph.points) for paragraph in self.paragraphs
        )
        self.titled, self.loose = self._length_held_by(
            HEADING_TAGS
        ), self._length_held_by(_CONTAINER_TAGS)
        self.nearest = [0]
        for index, element in enumerate(self.elements[1:], 1):
            self.nearest.append(
                index
                if element.tag in _CONTAINER_TAGS
                else self.nearest[element.parent]
            )
        self.own = self._own_points()
        self.boxes = self._totals(
            (index, 1) for index, score in enumerate(self.own) if score
        )

    def article_elements(self) -> list[bool]:
        scores = self._scores()
        best = max(range(len(scores)), key=scores.__getitem__)
        selected = self._with_siblings(best) if scores[best] > 0 else set()
        keep_mask = [0 in selected]
        uses_paragraphs = self.loose[best] < self.length[best] / 4
        for index, element in enumerate(self.elements[1:], 1):
            is_boilerplate = (
                self._is_menu(index) or uses_paragraphs and self._is_label(index)
            )
            keep_mask.append(
                index in selected
                or index == best
                or keep_mask[element.parent]
                and not is_boilerplate
            )
        return keep_mask

    def _paragraphs(self, page: HtmlPage) -> list[_Paragraph]:
        marker_counts = self._totals(
            (index, 1)
            for index, element in enumerate(self.elements)
            if _is_article_marker(element)
        )
        dropped = [False]
        in_link = [False]
        in_article = [False]
        for index, element in enumerate(self.elements[1:], 1):
            words, parent = self.words[index], element.parent
            dropped.append(
                dropped[parent]
                or _is_boilerplate(
                    element, words, marker_counts[index] > 0, in_article[parent]
                )
            )
            in_link.append(
                in_link[parent] or element.tag == "a" and "href" in element.attributes
            )
            in_article.append(in_article[parent] or self._is_named_article(index))
        paragraphs = []
        for block in page.blocks:
            runs = [(index, text) for index, text in block.runs if not dropped[index]]
            if text := " ".join("".join(text for _, text in runs).split()):
                link_text = " ".join(
                    " ".join(text for index, text in runs if in_link[index]).split()
                )
                paragraphs.append(
                    _Paragraph(block.holder, text, min(len(link_text), len(text)))
                )
        return paragraphs

    def _totals(self, values: Iterable[tuple[int, float]]) -> list[float]:
        totals = [0.0] * len(self.elements)
        for index, value in values:
            totals[index] += value
        for index in range(len(totals) - 1, 0, -1):
            totals[self.elements[index].parent] += totals[index]
        return totals

    def _length_held_by(self, tags: frozenset[str]) -> list[float]:
        matching = (
            paragraph
            for paragraph in self.paragraphs
            if self.elements[paragraph.holder].tag in tags
        )
        return self._totals(
            (paragraph.holder, len(paragraph.text)) for paragraph in matching
        )

    def _own_points(self) -> list[float]:
        """Sum the scores of the paragraphs that belong directly to each container.

        A single-paragraph wrapper counts as part of that paragraph, unless it is marked as article content or its
        attributes distinguish it from its siblings.
        """
        sibling_keys = [
            (element.parent, element.tag, element.attributes.get("class"))
            for element in self.elements
        ]
        key_counts = Counter(sibling_keys)
        direct_scores = [0.0] * len(self.elements)
        for paragraph in self.paragraphs:
            container = self.nearest[paragraph.holder]
            while (
                container
                and self.length[container] == len(paragraph.text)
                and not self._is_named_article(container)
            ):
                if (
                    self.elements[container].attributes
                    and key_counts[sibling_keys[container]] == 1
                ):
                    break
                container = self.nearest[self.elements[container].parent]
            direct_scores[container] += paragraph.points
        return direct_scores

    def _scores(self) -> list[float]:
        """Score each container from its descendant paragraphs, discounted by its link density."""
        scores = [0.0] * len(self.elements)
        for container, direct_score in enumerate(self.own):
            for weight in _ANCESTOR_WEIGHTS if direct_score else ():
                scores[container] += weight * direct_score
                if not container:
                    break
                container = self.nearest[self.elements[container].parent]
        for h1_container in {
            self.nearest[index]
            for index, element in enumerate(self.elements)
            if element.tag == "h1"
        }:
            scores[h1_container] += (_ARTICLE_FACTOR - 1) * self.own[h1_container]
        return [
            (
                score * _ARTICLE_FACTOR + _ARTICLE_BONUS
                if score and self._is_named_article(index)
                else score
            )
            * (1 - self._link_density(index))
            for index, score in enumerate(scores)
        ]

    def _with_siblings(self, best: int) -> set[int]:
        """Return the best container's enclosing ``<article>`` if any, otherwise the container and related siblings."""
        ancestor = best
        while ancestor and self.elements[ancestor].tag != "article":
            ancestor = self.elements[ancestor].parent
        if ancestor:
            return {ancestor}
        while best and self.length[self.elements[best].parent] == self.length[best]:
            best = self.elements[best].parent
        if not best or self.elements[best].tag == "main":
            return {best}
        parent = self.elements[best].parent
        siblings = (
            index
            for index, element in enumerate(self.elements)
            if index and element.parent == parent
        )
        return {
            index for index in siblings if index == best or self._continues(index, best)
        }

    def _continues(self, sibling: int, best: int) -> bool:
        """Return whether a sibling is the article's title, one of its paragraphs or another part of it."""
        element = self.elements[sibling]
        best_element = self.elements[best]
        if (
            not self.length[sibling]
            or self._link_density(sibling) > _PROSE_LINK_DENSITY
        ):
            return False
        if self.titled[sibling] == self.length[sibling]:
            return sibling < best or element.tag in HEADING_TAGS
        if element.tag in ("blockquote", "ol", "p", "pre", "ul"):
            return self.points[sibling] >= 2
        same_class = element.tag == best_element.tag and element.attributes.get(
            "class"
        ) == best_element.attributes.get("class")
        if same_class and (element.tag == "section" or "class" in element.attributes):
            return True
        # Text split across several containers is treated as a comment thread or a list of teasers.
        is_single_container = self.boxes[sibling] <= 1
        return is_single_container and self.points[sibling] >= max(
            _SIBLING_POINTS, _SIBLING_SHARE * self.points[best]
        )

    def _is_menu(self, index: int) -> bool:
        is_grouping_tag = self.elements[index].tag in (
            "div",
            "dl",
            "ol",
            "section",
            "table",
            "ul",
        )
        return is_grouping_tag and self._link_density(index) > _MENU_LINK_DENSITY

    def _is_label(self, index: int) -> bool:
        """Return whether the element is a styled ``<div>`` with only short, unwrapped text, such as "Advertisement"."""
        is_styled_div = (
            self.elements[index].tag == "div"
            and self.words[index]
            and not self._is_named_article(index)
        )
        return (
            is_styled_div
            and self.loose[index] == self.length[index] < _LABEL_CHARACTERS
        )

    def _is_named_article(self, index: int) -> bool:
        element = self.elements[index]
        has_article_role = not {element.tag, element.attributes.get("role")}.isdisjoint(
            ("article", "main")
        )
        return has_article_role or not _ARTICLE_WORDS.isdisjoint(self.words[index])

    def _link_density(self, index: int) -> float:
        return self.linked[index] / (self.length[index] or 1)


def _extract_name_words(element: Element) -> set[str]:
    words = set()
    for (
        name
    ) in f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split():
        parts = {part.lower() for part in _NAME_WORD.findall(name)}
        if _QUALIFIERS.isdisjoint(parts):
            words |= parts
    return words


def _is_article_marker(element: Element) -> bool:
    return element.tag in ("h1", "main") or element.attributes.get("role") == "main"


def _is_boilerplate(
    element: Element, words: set[str], contains_article: bool, in_article: bool
) -> bool:
    """Return whether an element is boilerplate.

    Forms and elements with a boilerplate class or id are exempt if they contain the page's headline or main content.
    """
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]):
        return True
    if (element.tag == "header" or "header" in words) and not in_article:
        return _ARTICLE_WORDS.isdisjoint(words - {"main"})
    return not contains_article and (
        element.tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
