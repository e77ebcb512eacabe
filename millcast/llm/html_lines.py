"""Parse HTML into lines, one per block of visible text, using the standard library's HTML parser.

Lines follow the page's block elements rather than the newlines in its source, which minified pages lack.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements, void elements (no end tag), and elements whose content isn't rendered as text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Elements used for page layout rather than text structure.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form main nav td".split()
)
# Maps a start tag to the open elements that it implicitly closes when their end tags are missing.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments consent
    cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_TAG_START = re.compile("<[A-Za-z/!?]")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element that spans the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``furniture`` is set if its tag or role marks it as boilerplate, and ``suspect`` if a weaker heuristic does.
    """

    tag: str
    classes: str = ""
    container: "Element | None" = None
    block: "Element | None" = None
    first: int = 0
    end: int = 0
    has_bare_text: bool = False
    unseen: bool = False
    furniture: bool = False
    suspect: bool = False


@dataclass
class Line:
    """A block's text, with the number of ``tags`` in and before it and of characters inside links (``linked``)."""

    text: str
    tags: int
    linked: int
    tag: str
    container: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the page's lines and its known or suspected boilerplate blocks. Malformed markup is parsed leniently."""
    # Drop tags truncated by the end of the page, as browsers do. The parser emits them as text, and is slow on many.
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _LineParser()
    # Cap numeric references at eight digits: that is already beyond Unicode, and thousands would exceed Python's
    # integer conversion limit.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    parser.close()
    return parser.lines, [
        element for element in parser.marked if element.furniture or element.suspect
    ]


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.marked: list[Element] = []
        self._open = [Element("body")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._tags = self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._block().tag == "p":
            self.handle_endtag("p")
        while (
            innermost_tag := (self._open[-1] if tag == "a" else self._block()).tag
        ) in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(innermost_tag)
        self._count(tag)
        if tag == "main" and not self._open_tags["main"]:
            for ancestor in self._open:
                ancestor.suspect = False
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._count(tag)
        if self._open_tags[tag]:
            while self._leave().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. Some versions of ``HTMLParser`` raise an error instead."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._leave()

    def _block(self) -> Element:
        """Return the innermost open block element."""
        return (
            self._open[-1]
            if self._open[-1].tag in _BLOCK_TAGS
            else self._open[-1].block
        )

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        classes = attributes.get("class", "")
        container = parent if parent.tag in _CONTAINER_TAGS else parent.container
        element = Element(tag, classes, container, self._block(), first=len(self.lines))
        keywords = {
            word.lower()
            for word in _NAME_WORD.findall(f"{classes} {attributes.get('id', '')}")
        }
        in_article = self._open_tags["article"] or self._open_tags["main"]
        element.furniture = (
            tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES
        )
        element.suspect = tag == "form" or not keywords.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )
        # Treat a nested article as a reader comment, unless it is later found to hold the page's main text.
        element.suspect |= tag == "article" and self._open_tags["article"] > 0
        if not in_article:
            element.furniture |= tag == "header"
            element.suspect |= "header" in keywords
        is_flagged = element.furniture or element.suspect
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        )
        element.unseen = (
            parent.unseen
            or is_hidden
            or tag in _NON_TEXT_TAGS
            or (is_flagged and tag not in _BLOCK_TAGS)
        )
        if is_flagged and not element.unseen:
            self.marked.append(element)
        return element

    def _count(self, tag: str) -> None:
        if not self._open[-1].unseen:
            if tag in _BLOCK_TAGS:
                self._end_line()
            self._tags += 1

    def _leave(self) -> Element:
        if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
        element = self._open.pop()
        element.end = len(self.lines)
        self._open_tags[element.tag] -= 1
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._block()
            container = block if block.tag in _CONTAINER_TAGS else block.container
            self.lines.append(
                Line(text, self._tags, self._linked, block.tag, container)
            )
            block.has_bare_text, self._tags = True, 0
        self._pieces, self._linked = [], 0
