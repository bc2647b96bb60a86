"""Strip HTML markup and boilerplate from a page, producing one line per text block along with its layout metadata."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they affect line extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p"}
LAYOUT_TAGS = frozenset(
    "html body main article section div center header footer nav aside form fieldset dialog".split()
)
BLOCK_TAGS = (
    PROSE_TAGS
    | LAYOUT_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt figcaption figure hgroup hr li menu ol pre summary "
        "table tbody td tfoot th thead tr ul".split()
    )
)
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
# Landmark levels: a higher value is a stronger signal that the element holds the main content.
MAIN, ARTICLE = 1, 2
LANDMARKS = {"main": MAIN, "article": ARTICLE}

# Boilerplate is detected by tag, ARIA role, class or id, and its text is stripped with the markup.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label legend menu nav noscript object script select style svg "
    "template textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement breadcrumb breadcrumbs comment commentlist comments consent "
    "cookie cookies footer gdpr masthead modal nav navbar navigation newsletter pagination popup promo replies sidebar "
    "signup sponsored subscribe toolbar".split()
)
BOILERPLATE_WORDS = STRONG_BOILERPLATE_WORDS | frozenset(
    "banner menu notice related reply respond share social sponsor".split()
)
# Boilerplate that often uses its own name as a heading. For other words, a matching heading marks an article section.
SELF_TITLED_WORDS = frozenset(
    "ad ads advert adverts advertisement comment comments newsletter promo related replies reply share sidebar signup "
    "sponsor sponsored subscribe".split()
)
# Neutral words allowed in a boilerplate name, as in "comment-list". Any other, as in "market-share", prevents a match.
FILLER_WORDS = frozenset(
    "area article articles bar block bottom box buttons container entry form icons inline item left links list main "
    "page post posts primary reader right section site slot stories thread tools top unit user widget wrap "
    "wrapper".split()
)
CONTENT_WORDS = frozenset("article body content entry post story".split())
# Class names such as "has-sidebar" or "tag-social" describe the content instead of naming the element.
MODIFIER_NAME_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits. Eight already exceed the Unicode range, so truncating is safe.
LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element, with references to its nearest ancestor-or-self of several kinds.

    ``box`` is the nearest layout element, ``frame`` the body or a landmark, and ``suspect`` an element that could be
    either boilerplate or a content wrapper. Elements share a ``layout`` id if their paths of layout elements have the
    same tags and classes. ``number`` follows document order. ``furniture`` is the nearest boilerplate element, which
    records the length and leading heading of the text stripped from it.
    """

    tag: str = ""
    kind: str = ""
    parent: Element | None = None
    depth: int = 0
    landmark: int = 0
    layout: int = 0
    number: int = 0
    stripped_size: int = 0
    stripped_heading: str = ""
    furniture: Element | None = None
    block: Element | None = None
    box: Element | None = None
    frame: Element | None = None
    suspect: Element | None = None


class Line(NamedTuple):
    """A line of extracted text.

    ``links`` is nonzero only if all its words are link text. ``shared`` is the depth of its lowest common ancestor with
    the previous line.
    """

    text: str
    block: Element
    links: int
    shared: int
    follows_menu: bool


def extract_page_lines(html: str, min_content_chars: int) -> list[Line]:
    """Extract the text lines outside obvious boilerplate. Splits on tags, since many pages are served as one line.

    An element marked as boilerplate may turn out to contain the article, or a section of it, with at least
    ``min_content_chars`` characters. In that case the page is parsed again with that element preserved.
    """
    stripper = _BoilerplateStripper().read(html)
    wrappers = stripper.wrappers(min_content_chars)
    if wrappers:
        stripper = _BoilerplateStripper(wrappers).read(html)
    sections = stripper.chapters(min_content_chars)
    return (
        _BoilerplateStripper(wrappers | sections).read(html) if sections else stripper
    ).lines


class _BoilerplateStripper(HTMLParser):
    def __init__(self, preserved_elements: Collection[int] = ()) -> None:
        super().__init__()
        self.spared = preserved_elements
        self.stripped_openings: list[Element] = []
        self.anchored: list[tuple[Element, set[str]]] = []
        self.elements = self.last_title = 0
        root = Element()
        root.block = root.box = root.frame = root
        self.open = [root]
        self.lines: list[Line] = []
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.layouts: dict[tuple[int, str, str], int] = {}
        self.pieces: list[str] = []
        self.links = self.shared = 0
        self.has_own_words = self.follows_menu = False

    def read(self, html: str) -> _BoilerplateStripper:
        self.feed(LONG_CHARREF_PATTERN.sub(r"&#\1", html))
        # Unparsed input is either text or a truncated tag or comment. Flush it only if it is text.
        if not re.match(r"<[!?/a-zA-Z]", self.rawdata):
            self.close()
        self.end_line()
        return self

    def wrappers(self, min_content_chars: int) -> set[int]:
        """Return the numbers of the boilerplate elements wrapping the article, if no article was found outside them.

        A wrapper must hold at least as much text as the rest of the page. If it has no title, the rest of the page must
        also be shorter than ``min_content_chars``.
        """
        retained_chars = sum(len(line.text) for line in self.lines if not line.links)
        if any(
            line.block.landmark == ARTICLE
            or line.block.tag == "h1"
            and retained_chars >= min_content_chars
            for line in self.lines
        ):
            return set()
        candidates = (
            element.furniture
            for element in self.stripped_openings
            if element.tag == "h1" or retained_chars < min_content_chars
        )
        wrapper_chain = [
            max(candidates, key=lambda wrapper: wrapper.stripped_size, default=None)
        ]
        if not wrapper_chain[0] or wrapper_chain[0].stripped_size < max(
            retained_chars, min_content_chars
        ):
            return set()
        while ancestor := wrapper_chain[-1].parent.furniture:
            wrapper_chain.append(ancestor)
        has_non_content_tag = any(
            wrapper.tag in BOILERPLATE_TAGS - LAYOUT_TAGS for wrapper in wrapper_chain
        )
        return (
            set()
            if has_non_content_tag
            else {wrapper.number for wrapper in wrapper_chain}
        )

    def chapters(self, min_content_chars: int) -> set[int]:
        """Return the numbers of stripped sections whose id just repeats their heading as a table-of-contents anchor."""
        return {
            section.number
            for section, id_words in self.anchored
            if section.stripped_size >= min_content_chars
            and id_words <= set().union(*_tokenize_names(section.stripped_heading))
        }

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            block = self.open[-1].block
            if (
                tag in IMPLICITLY_CLOSED_BY.get(block.tag, ())
                or block.tag == "p"
                and tag != "br"
            ):
                self._close_from(block.depth)
        if tag in VOID_TAGS:
            return
        parent = self.open[-1]
        attributes = {name: value or "" for name, value in attrs}
        landmark = max(
            LANDMARKS.get(tag) or LANDMARKS.get(attributes.get("role"), 0),
            parent.landmark,
        )
        self.elements += 1
        kind = (
            ""
            if self.elements in self.spared
            else _classify_element(tag, attributes, parent)
        )
        element = Element(
            tag, kind, parent, len(self.open), landmark, parent.layout, self.elements
        )
        element.furniture = (
            None
            if tag == "main"
            else element if kind == "furniture" else parent.furniture
        )
        if element.furniture:
            self._note_doubts(element, attributes)
        elif tag == "h1":
            self.last_title = element.number
        element.block, element.box = element if tag in BLOCK_TAGS else parent.block, (
            element if tag in LAYOUT_TAGS else parent.box
        )
        element.frame = (
            element
            if landmark > parent.landmark or tag in ("html", "body")
            else parent.frame
        )
        element.suspect = (
            element if element.kind in ("doubtful", "header") else parent.suspect
        )
        if tag in LAYOUT_TAGS:
            layout_key = parent.layout, tag, attributes.get("class", "")
            element.layout = self.layouts.setdefault(layout_key, len(self.layouts) + 1)
        self.follows_menu |= tag == "nav"
        self.depths[tag].append(element.depth)
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        depths = self.depths[tag]
        # An unmatched inline end tag must not close its enclosing block.
        if depths and (
            tag in BLOCK_TAGS
            or tag in BOILERPLATE_TAGS
            or depths[-1] > self.open[-1].block.depth
        ):
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        if boilerplate := self.open[-1].furniture:
            if self.open[-1].block.tag in HEADING_TAGS:
                boilerplate.stripped_heading += (
                    "" if boilerplate.stripped_size else data
                )
            elif not self.depths["a"]:
                boilerplate.stripped_size += len(data.strip())
            return
        self.pieces.append(data)
        if self.depths["a"]:
            self.links += not data.isspace()
        elif not self.has_own_words:
            self.has_own_words = any(map(str.isalnum, data))

    def end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            block = self.open[-1].block
            link_count = (
                0 if self.has_own_words or block.tag in PROSE_TAGS else self.links
            )
            self.lines.append(
                Line(text, block, link_count, self.shared, self.follows_menu)
            )
            self.shared, self.follows_menu = block.depth, False
        self.pieces, self.links, self.has_own_words = [], 0, False

    def _note_doubts(self, element: Element, attributes: dict[str, str]) -> None:
        """Record possible false positives: a stripped title or article, or content marked as boilerplate only by id."""
        parent = element.parent
        if element.tag in ("h1", "article"):
            self.stripped_openings.append(element)
        is_in_content = (
            parent.landmark
            or parent is not parent.frame
            and self.last_title > parent.number
        )
        if (
            is_in_content
            and not parent.furniture
            and not _classify_element(element.tag, attributes | {"id": ""}, parent)
        ):
            id_words = set().union(*_tokenize_names(attributes.get("id", "")))
            if not id_words & SELF_TITLED_WORDS:
                self.anchored.append((element, id_words))

    def _close_from(self, depth: int) -> None:
        self.shared = min(self.shared, depth - 1)
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()


def _classify_element(tag: str, attributes: dict[str, str], parent: Element) -> str:
    """Classify an element as "furniture" (boilerplate), "doubtful" (ambiguous), "header", "content" or "" (none)."""
    landmark = parent.landmark
    if tag in BOILERPLATE_TAGS:
        # A blockquote's footer holds its attribution.
        return "" if (parent.tag, tag) == ("blockquote", "footer") else "furniture"
    if tag in ("html", "body") or not attributes and tag not in ("form", "header"):
        return ""
    classes = _tokenize_names(attributes.get("class", ""))
    # Ignore heading ids, which are only anchors.
    names = (
        classes
        if tag in HEADING_TAGS
        else classes + _tokenize_names(attributes.get("id", ""))
    )
    has_boilerplate_name = any(
        words & BOILERPLATE_WORDS and words - BOILERPLATE_WORDS <= FILLER_WORDS
        for words in names
    )
    is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    # Syntax highlighters use the "comment" class for code comments.
    is_code_comment = tag not in BLOCK_TAGS and {"comment"} in names
    if (
        has_boilerplate_name
        and not is_code_comment
        or is_hidden
        or attributes.get("role") in BOILERPLATE_ROLES
    ):
        return "furniture"
    if tag not in BLOCK_TAGS:
        return ""
    if not landmark and (tag == "header" or any("header" in words for words in names)):
        return "header"
    if tag != "form" and any(words and words <= CONTENT_WORDS for words in names):
        return "content"
    if (
        tag == "form"
        or tag not in PROSE_TAGS
        and any(words & STRONG_BOILERPLATE_WORDS for words in classes)
    ):
        return "furniture" if landmark == ARTICLE else "doubtful"
    return ""


def _tokenize_names(value: str) -> list[set[str]]:
    return [
        {word.lower() for word in NAME_WORD_PATTERN.findall(name)}
        for name in MODIFIER_NAME_PATTERN.sub("", value).split()
    ]
