"""Parse an HTML page into a sequence of text blocks annotated with markup features."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntFlag, auto
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Elements whose content is never rendered as body text.
_SKIPPED_TAGS = _name_set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video"
)
# Elements without content or end tag.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements that begin and end a block.
_BLOCK_TAGS = _name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul"
)
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th tr"),
    "th": _name_set("td th tr"),
    "tr": _name_set("tr"),
}
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav")
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsense advert advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer disqus foot footer gdpr legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget"
)
_HEADER_WORDS = _name_set("head header")
# Keywords that indicate main content, and keywords that mark a class as only a layout modifier.
_MAIN_WORDS = _name_set("article content entry main post story")
_LAYOUT_WORDS = _name_set("category has no tag with without")

_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Region(IntFlag):
    """Page region flags that an element applies to all of its content."""

    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FORM = auto()
    FURNITURE = auto()


_REGION_OF_TAG = {
    "article": Region.ARTICLE,
    "main": Region.MAIN,
    "header": Region.HEADER,
    "form": Region.FORM,
    **dict.fromkeys(_BOILERPLATE_TAGS, Region.FURNITURE),
}


class Block(NamedTuple):
    """A run of text between block tags.

    ``path`` holds the ids of the nearest enclosing block elements, innermost first. ``article`` is
    the id of the outermost enclosing article, or 0 if there is none. ``regions_in_article`` holds
    only the region flags set within that article.
    """

    text: str
    linked_share: float
    tag: str
    regions: int
    path: tuple[int, int, int]
    article: int
    regions_in_article: int


@dataclass(slots=True)
class _OpenElement:
    """An open element, including the state inherited from its ancestors."""

    tag: str
    is_unseen: bool = False
    is_link: bool = False
    regions: int = 0
    regions_in_article: int = 0
    article: int = 0
    block_tag: str = "body"
    path: tuple[int, int, int] = (0, -1, -2)


@lru_cache(maxsize=4096)
def _infer_region(tag: str, labels: str) -> int:
    region = _REGION_OF_TAG.get(tag, 0)
    for label in () if tag in ("html", "body", "main") else labels.split():
        words = {word.lower() for word in _WORDS.findall(label)}
        if words.isdisjoint(_LAYOUT_WORDS):
            region |= Region.FURNITURE if words & _BOILERPLATE_WORDS else 0
            region |= Region.HEADER if words & _HEADER_WORDS else 0
            region |= Region.MAIN if words & _MAIN_WORDS else 0
    return int(region)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("")]
        self._open_tags: Counter[str] = Counter()
        self._elements = 0
        self._pieces: list[str] = []
        self._linked = 0
        self._regions = self._regions_in_article = -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block_tag, ()):
                self.handle_endtag(self._stack[-1].block_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._stack.append(
                self._child(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def _child(self, tag: str, attributes: dict[str, str]) -> _OpenElement:
        parent, get_attr = self._stack[-1], attributes.get
        own_regions = _infer_region(
            tag, f"{get_attr('class', '')} {get_attr('id', '')} {get_attr('role', '')}"
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(get_attr("style", ""))
        )
        child = _OpenElement(
            tag,
            parent.is_unseen or is_hidden or tag in _SKIPPED_TAGS,
            parent.is_link or tag == "a" and "href" in attributes,
            # Some sites wrap the page in a form or layout container, so <main> resets the regions.
            own_regions if tag == "main" else own_regions | parent.regions,
            own_regions | parent.regions_in_article,
            parent.article,
            parent.block_tag,
            parent.path,
        )
        if tag in _BLOCK_TAGS:
            self._elements += 1
            child.block_tag, child.path = tag, (self._elements, *parent.path[:2])
        if tag == "article" and not parent.article:
            child.article, child.regions_in_article = self._elements, int(
                Region.ARTICLE
            )
        return child

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def _close_innermost(self) -> str:
        tag = self._stack[-1].tag
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._open_tags[self._stack.pop().tag] -= 1
        return tag

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            if not data.isspace():
                self._regions &= element.regions
                self._regions_in_article &= element.regions_in_article
                self._linked += len(data.strip()) if element.is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush any buffered text into a new block."""
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1]
            link_density = min(self._linked / len(text), 1.0)
            location = element.path, element.article, self._regions_in_article
            self.blocks.append(
                Block(text, link_density, element.block_tag, self._regions, *location)
            )
        self._pieces, self._linked = [], 0
        self._regions = self._regions_in_article = -1


def read_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Python rejects integers with thousands of digits, and such references are not valid characters.
    parser.feed(re.sub(r"&#[0-9]{100,};?", "\ufffd", html))
    # Discard an unterminated tag or comment at the end of the input, as browsers do.
    if not re.match("<[!/?a-zA-Z]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks
