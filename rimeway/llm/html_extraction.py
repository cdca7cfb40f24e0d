"""Extract the main text of web pages by scoring the element tree.

Elements marked as navigation, advertising or comments are removed first as boilerplate. Each
remaining paragraph is scored by length and comma count, and the score propagates to its ancestors
with decreasing weight. Container scores are penalized by link density. The article consists of the
highest-scoring container and any siblings that appear to continue it.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from rimeway.llm.batches import build_udf_column
from rimeway.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    TextRun,
    parse_html,
)

# Tags, ARIA roles, and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object search select svg "
    "template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond share sharing sidebar sidenav signup social sponsor sponsored subscribe "
    "toolbar topbar topnav".split()
)
# schema.org microdata types that indicate boilerplate.
_BOILERPLATE_TYPES = frozenset(
    "BreadcrumbList Comment SiteNavigationElement UserComments WPAdBlock WPFooter WPHeader "
    "WPSideBar".split()
)
# A class that starts with one of these describes the layout or topic, as in "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_CHECK_EXEMPT_TAGS = HEADING_TAGS | {"body", "html"}
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS, _NAME_FACTOR = 25, 1.5
_WRAPPER_CHARS = 250
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 5
# These tags are embedded in body text, so sibling paragraphs belong to the same article.
_INSET_TAGS = frozenset("blockquote dl ol ul".split())
_PROSE_TAGS = PARAGRAPH_TAGS | _INSET_TAGS | {"table"}
_PROSE_LINK_DENSITY, _PROSE_CHARS = 0.25, 80
_MENU_LINK_DENSITY, _MENU_LINKS = 0.7, 3

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of each row's ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Malformed markup and arbitrarily deep nesting are
    supported. Null, empty and boilerplate-only pages produce an empty string. Ties go to the first
    container, and duplicate pages get the same text. Pages are never truncated, all columns other
    than ``text`` are preserved, and empty input produces empty output.
    """
    text = build_udf_column(
        pages.sparkSession, lambda: _extract_page_text, "string", "html"
    )
    return pages.withColumn("text", text)


class _Paragraph(NamedTuple):
    element: Element
    text: str
    link_chars: int


class _ElementScores:
    """Text length, link statistics and content score for each element's subtree."""

    def __init__(self, elements: list[Element], paragraphs: list[_Paragraph]) -> None:
        self.chars, self.link_chars, self.links, self.points = (
            Counter() for _ in range(4)
        )
        self.sentences = set()
        for element, text, link_chars in paragraphs:
            self.chars[element] += len(text)
            self.link_chars[element] += link_chars
            if text.endswith((".", "!", "?", "。")):
                self.sentences.add(element)
            comma_count = text.count(",") + text.count("，") + text.count("、")
            score = min(1, len(text) / 25) + comma_count + min(3, len(text) / 100)
            container = element.parent if element.tag in PARAGRAPH_TAGS else element
            for ancestor, weight in zip(
                _iter_self_and_ancestors(container), _ANCESTOR_WEIGHTS
            ):
                self.points[ancestor] += score * weight
        for element in reversed(elements[1:]):
            self.links[element] += element.tag == "a"
            for totals in (self.chars, self.link_chars, self.links):
                totals[element.parent] += totals[element]

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(1, self.chars[element])

    def plain(self, element: Element) -> float:
        return self.points[element] * (1 - self.link_density(element))

    def with_hints(self, element: Element, article: Element | None) -> float:
        """Score with markup hints. Containers in one article share a bonus, so keep their order."""
        factor = (
            1
            if _ARTICLE_WORDS.isdisjoint(_class_and_id_words(element))
            else _NAME_FACTOR
        )
        bonus = _ARTICLE_BONUS * (1 - self.link_density(article)) if article else 0
        return factor * self.plain(element) + bonus

    def is_menu(self, element: Element) -> bool:
        is_list_of_links = (
            element.tag in CONTAINER_TAGS and self.links[element] >= _MENU_LINKS
        )
        return is_list_of_links and self.link_density(element) > _MENU_LINK_DENSITY


def _extract_page_text(page: str | None) -> str:
    elements, blocks = parse_html(page or "")
    articles = {None: None}
    for element in elements:
        articles[element] = (
            element if _is_article(element) else articles[element.parent]
        )

    wrappers = _find_content_wrappers(elements, blocks)
    boilerplate = set()
    for element in elements:
        is_boilerplate = element not in wrappers and _has_boilerplate_attributes(
            element, articles[element]
        )
        if is_boilerplate or element.parent in boilerplate:
            boilerplate.add(element)
    paragraphs = [
        paragraph
        for runs in blocks
        if (paragraph := _build_paragraph(runs, boilerplate))
    ]
    if not paragraphs:
        return ""

    scores = _ElementScores(
        [element for element in elements if element not in boilerplate], paragraphs
    )
    best = max(
        scores.points, key=lambda element: scores.with_hints(element, articles[element])
    )
    article_elements = _collect_article_elements(
        _expand_to_article(best, scores), elements, scores
    )
    return "\n\n".join(
        paragraph.text
        for paragraph in paragraphs
        if paragraph.element in article_elements
    )


def _collect_article_elements(
    best: Element, elements: list[Element], scores: _ElementScores
) -> set[Element]:
    """Collect all non-menu elements in the best container and the siblings that continue it."""
    siblings = [element for element in elements if element.parent is best.parent]
    indices = [
        i
        for i, sibling in enumerate(siblings)
        if _is_article_continuation(best, sibling, scores)
    ]
    roots = {siblings[i] for i in indices}
    # Include paragraphs between the selected siblings regardless of their length.
    roots.update(
        sibling
        for sibling in siblings[indices[0] : indices[-1]]
        if sibling.tag in _PROSE_TAGS
    )

    article_elements = set()
    for element in elements:
        is_candidate = element.parent in article_elements or element in roots
        if is_candidate and (_is_article(element) or not scores.is_menu(element)):
            article_elements.add(element)
    return article_elements


def _build_paragraph(
    runs: list[TextRun], boilerplate: set[Element]
) -> _Paragraph | None:
    runs = [(element, text) for element, text in runs if element not in boilerplate]
    text = " ".join("".join(text for _, text in runs).split())
    link_chars = sum(
        len(" ".join(text.split())) for element, text in runs if element.in_link
    )
    return _Paragraph(runs[0][0].block, text, link_chars) if text else None


def _find_content_wrappers(
    elements: list[Element], blocks: list[list[TextRun]]
) -> set[Element]:
    """Find elements that contain the main article, or a headline and most of the text.

    A form or layout class often wraps the whole page and must not be treated as boilerplate.
    """
    char_counts = Counter()
    for element, text in chain.from_iterable(blocks):
        char_counts[element] += 0 if element.in_link else len(text.strip())
    threshold = max(_WRAPPER_CHARS, char_counts.total() / 2)

    h1_ancestors, wrappers = set(), set()
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        is_main = element in h1_ancestors and (
            _is_article(element) or char_counts[element] > threshold
        )
        if is_main or element.tag == "main" or element in wrappers:
            wrappers.update((element, element.parent))
    return wrappers


def _has_boilerplate_attributes(element: Element, article: Element | None) -> bool:
    markers = ({element.tag} & _BOILERPLATE_TAGS) | (
        _class_and_id_words(element) & _BOILERPLATE_WORDS
    )
    # Keep a header inside an article because it contains the headline.
    if markers - ({"header"} if article else set()):
        return True
    attributes = element.attributes
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or attributes.get("itemtype", "").rpartition("/")[2] in _BOILERPLATE_TYPES
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )


def _class_and_id_words(element: Element) -> set[str]:
    """Tokenize an element's classes and id, skipping ``html``, ``body``, headings and code."""
    if (
        not element.attributes
        or element.tag in _NAME_CHECK_EXEMPT_TAGS
        or element.block.tag == "pre"
    ):
        return set()
    names = [
        *element.attributes.get("class", "").split(),
        element.attributes.get("id", ""),
    ]
    split_names = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return {
        word
        for words in split_names
        if _QUALIFIERS.isdisjoint(words[:1])
        for word in words
    }


def _is_article(element: Element) -> bool:
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def _expand_to_article(best: Element, scores: _ElementScores) -> Element:
    """Expand the selection to its enclosing article, or to wrappers with no additional text."""
    best = next(
        (
            element
            for element in _iter_self_and_ancestors(best)
            if element.tag == "article"
        ),
        best,
    )
    while (
        not _is_article(best)
        and best.parent
        and scores.chars[best.parent] == scores.chars[best]
    ):
        best = best.parent
    return best


def _is_article_continuation(
    best: Element, sibling: Element, scores: _ElementScores
) -> bool:
    """Return whether a sibling of the best container belongs to the article."""
    if sibling is best:
        return True
    if scores.link_density(sibling) > _PROSE_LINK_DENSITY:
        return False
    meets_threshold = scores.plain(sibling) >= max(
        _SIBLING_POINTS, _SIBLING_SHARE * scores.plain(best)
    )
    if _is_article(best):
        return sibling.tag == "h1" or (sibling.tag == best.tag and meets_threshold)
    has_same_markup = (sibling.tag, _attributes_without_id(sibling)) == (
        best.tag,
        _attributes_without_id(best),
    )
    is_similar = has_same_markup and (
        best.tag == "section" or bool(_attributes_without_id(best))
    )
    is_prose = scores.chars[sibling] > _PROSE_CHARS or sibling in scores.sentences
    is_body_text = sibling.tag in _PROSE_TAGS and (is_prose or best.tag in _INSET_TAGS)
    return meets_threshold or is_similar or is_body_text or sibling.tag in HEADING_TAGS


def _attributes_without_id(element: Element) -> dict[str, str]:
    return {name: value for name, value in element.attributes.items() if name != "id"}


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent
