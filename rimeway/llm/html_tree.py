"""A lenient HTML parser that returns elements and text in document order."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Standard HTML tags, grouped by how they affect text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header "
    "hgroup hr html main menu nav ol search section table tbody td tfoot th thead tr ul".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps each start tag to the enclosing block tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""
      <!(?=--) .*? (?: --> | \Z )
    | <(?P<raw> script | style | title | textarea | iframe | noscript )(?=[\s/>])
      (?: [^<>]*/> | .*? (?: </(?P=raw)\s*> | \Z ) )
    | <(?P<end> /? )(?P<tag> [a-z][^\s/>]*+ )
      (?P<attributes> (?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+ ) (?: > | \Z )
    | <[!?/] [^>]*+ (?: > | \Z )
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python refuses to parse integers with thousands of digits; no code point needs more than seven.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``block`` is the element itself, or its enclosing block if it is inline."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block: "Element | None" = None
    in_link: bool = False


# The innermost enclosing element and its text, with character references decoded.
TextRun = tuple[Element, str]


def parse_html(page: str) -> tuple[list[Element], list[list[TextRun]]]:
    """Parse a page into its elements, in preorder from the root, and the text runs of each block.

    Comments, scripts and styles are skipped. One line break becomes a space, and two in a row end
    the block. Unmatched end tags are ignored, and an end tag also closes any open descendants.
    """
    builder, offset = _HtmlTreeBuilder(), 0
    page = _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", page)
    for match in _MARKUP_PATTERN.finditer(page):
        builder.add_text(page[offset : match.start()])
        offset = match.end()
        if match["end"]:
            builder.end(match["tag"].lower())
        elif match["tag"]:
            builder.start(match["tag"].lower(), match["attributes"])
    builder.add_text(page[offset:])
    return builder.elements, builder.blocks


class _HtmlTreeBuilder:
    def __init__(self) -> None:
        self.current = Element("", {}, None)
        self.current.block = self.current
        self.elements = [self.current]
        self.blocks: list[list[TextRun]] = [[]]
        self.open_tags: Counter[str] = Counter()
        self.after_line_break = False

    def add_text(self, text: str) -> None:
        if text:
            self.blocks[-1].append((self.current, html.unescape(text)))
            self.after_line_break &= text.isspace()

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS or (tag == "br" and self.after_line_break):
            self._end_block()
        if tag == "br":
            self.add_text(" ")
            self.after_line_break = True
        elif tag == "a":
            self.end("a")
        elif tag in BLOCK_TAGS:
            self.end("p")
            while self.current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(self.current.block.tag)
        if (
            tag in _VOID_TAGS
            or attribute_text == "/"
            or attribute_text.endswith((" /", '"/', "'/"))
        ):
            return

        matches = _ATTRIBUTE_PATTERN.findall(attribute_text)
        attributes = {name.lower(): "".join(values) for name, *values in matches}
        element = Element(tag, attributes, self.current)
        element.block = element if tag in BLOCK_TAGS else self.current.block
        element.in_link = self.current.in_link or (tag == "a" and "href" in attributes)
        self.elements.append(element)
        self.open_tags[tag] += 1
        self.current = element

    def end(self, tag: str) -> None:
        open_count = self.open_tags[tag]
        while open_count and self.open_tags[tag] == open_count:
            if self.current.tag in BLOCK_TAGS:
                self._end_block()
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])
