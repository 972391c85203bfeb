"""Parse HTML into a region tree: the DOM without inline markup, paragraphs merged into parents."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from xxhash import xxh64_intdigest

# HTML tags grouped by role: prose, containers, and boilerplate that is never article text.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption caption "
    "address details summary".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main header center table thead tbody tfoot tr td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu footer aside form fieldset button select label dialog noscript template iframe "
    "object svg canvas audio video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tokens in a class, id or role attribute that indicate boilerplate around an article.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (script|style|title|textarea)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
        | !-- .*? (?:-->|\Z)
        | [!?] [^>]* >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PATTERN = re.compile("[a-z]+")


class Region:
    """A subtree of a page. Regions with the same path across a site share a ``node`` hash."""

    def __init__(
        self, parent: Region | None, tag: str, names: tuple[str, ...], node: int
    ) -> None:
        self.parent = parent
        self.tag = tag
        self.names = names
        self.node = node
        self.is_landmark = tag in ("article", "main") or "articlebody" in names
        self.in_landmark = self.is_landmark or bool(parent and parent.in_landmark)
        self.is_furniture = False
        self.layout: list[str] = []
        self.seen: dict[str, int] = {}
        self.texts: list[str] = []
        self.chars = self.link_chars = 0


class Page:
    """A parsed page: its ``regions`` in pre-order, and its text ``runs`` with their regions.

    Like a browser, the parser tolerates unclosed and unmatched tags. A run whose region is None
    marks a block boundary.
    """

    def __init__(self, site: str, html: str) -> None:
        root = Region(None, "body", (), xxh64_intdigest(site.encode()) >> 1)
        self.regions = [root]
        self.runs: list[tuple[Region | None, str]] = []
        self._open = [("", root)]
        self._open_tags = Counter()
        self._in_link = False
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if position < match.start():
                self._text(html[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(html[position:])

    def _text(self, raw_text: str) -> None:
        region = self._open[-1][1]
        text = unescape(raw_text)
        self.runs.append((region, text))
        if stripped := text.strip():
            region.texts.append(stripped)
            region.chars += len(stripped)
            region.link_chars += len(stripped) * self._in_link

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.runs.append((None, " "))
            return
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        is_block = tag in _PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block or tag in _BOILERPLATE_TAGS:
            self.runs.append((None, " "))
        if not is_block and attributes.endswith("/"):
            return
        while is_block and self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._open_tags[self._open.pop()[0]] -= 1

        parent_tag, region = self._open[-1]
        is_boilerplate = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or not (_BOILERPLATE_NAMES.isdisjoint(names) or self._open_tags["pre"])
            or (tag == "header" or "header" in names)
            and not region.in_landmark
        )
        if not (is_block or is_boilerplate or self._open_tags[tag]):
            return
        key = ".".join((tag, *names))
        region.layout.append(key)
        in_prose = parent_tag != region.tag or parent_tag in _PROSE_TAGS
        is_prose = tag in _PROSE_TAGS or in_prose or tag == "table" and region.chars
        if is_boilerplate or is_block and (names or not is_prose or not region.parent):
            region.seen[key] = ordinal = (
                0 if tag in _PROSE_TAGS else region.seen.get(key, 0) + 1
            )
            node = xxh64_intdigest(f"{key} {ordinal}".encode(), region.node) >> 1
            region = Region(region, tag, names, node)
            region.is_furniture = is_boilerplate
            self.regions.append(region)
        self._open.append((tag, region))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        is_block = tag in _PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self.runs.append((None, " "))
        if is_block or tag == "a":
            self._in_link = False
        closed_tag = None if self._open_tags.get(tag) else tag
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's class, id, role and itemprop tokens, and whether it is hidden."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    name_text = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return tuple(_NAME_PATTERN.findall(name_text)), is_hidden
