"""Parse a web page into text blocks and a tree of elements annotated with markup features."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from string import digits

HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

# Void elements, elements whose content isn't page text, and block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and words in role, class and id attributes, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog discussion disqus foot footer gdpr legal login masthead menu menubar
    modal nav navbar navigation newsletter notice overlay pager pagination popup promo recommended
    related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe tags toolbar topbar widget""".split()
)
# Words that describe an element's position or layout rather than its subject.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box btn button buttons col column container
    content form global group icons inner item items left link links list main outer page panel post
    posts primary reader right row secondary section site slot stories text thread top unit user
    wrap wrapper""".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" don't identify the element's type.
_MODIFIER_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|no|with|without)[-_]|^(?:tag|category)-"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element containing the page's blocks from ``first`` to ``end`` (exclusive).

    Three flags indicate boilerplate. ``is_furniture`` is based on the tag. ``is_named`` is a strong
    signal: a role, class or id made up only of boilerplate and layout words, like "comment-list".
    ``is_hinted`` is a weak signal: any name containing a boilerplate word, like "side-effects".
    ``anchor`` holds the tokens of the element's id.
    """

    tag: str
    parent: Element | None = None
    depth: int = 0
    first: int = 0
    end: int = 0
    is_furniture: bool = False
    is_named: bool = False
    is_hinted: bool = False
    anchor: frozenset[str] = frozenset()
    is_header: bool = False
    is_article: bool = False
    is_main: bool = False


@dataclass(frozen=True)
class Block:
    """The text between two block boundaries, with its link density."""

    text: str
    link_share: float
    element: Element


def _tokenize_name(name: str) -> frozenset[str]:
    return frozenset(
        word.lower().rstrip(digits) for word in _WORD_PATTERN.findall(name)
    ) - {""}


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element, first_block: int
) -> Element:
    names = " ".join(
        attributes.get(key) or "" for key in ("role", "class", "id")
    ).split()
    type_names = (
        []
        if tag in ("html", "body")
        else [n for n in names if not _MODIFIER_PATTERN.search(n)]
    )
    words = _tokenize_name(" ".join(type_names))
    hint_qualifiers = [
        tokens - _BOILERPLATE_WORDS
        for tokens in map(_tokenize_name, type_names)
        if tokens & _BOILERPLATE_WORDS
    ]
    return Element(
        tag,
        parent,
        parent.depth + 1,
        first_block,
        is_furniture=tag in _BOILERPLATE_TAGS,
        is_named=any(qualifiers <= _LAYOUT_WORDS for qualifiers in hint_qualifiers),
        is_hinted=bool(hint_qualifiers),
        anchor=_tokenize_name(attributes.get("id") or ""),
        is_header=tag == "header"
        or "header" in words
        and not words & {"article", "entry", "post"},
        is_article="article" in (tag, attributes.get("role")),
        is_main="main" in (tag, attributes.get("role")),
    )


class _BlockParser(HTMLParser):
    """Single-pass, non-recursive block parser that tolerates unclosed and unmatched tags."""

    def __init__(self) -> None:
        super().__init__()
        self.current = Element("")
        self.elements, self.blocks = [self.current], []
        self._open: list[tuple[str, bool]] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = self._unseen = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self._ends_current(tag):
                self.handle_endtag(self.current.tag)
            self._end_block()
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        if tag == "a":
            self.handle_endtag(tag)
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_skipped = (
            tag in _SKIPPED_TAGS or bool(is_hidden) and tag not in ("html", "body")
        )
        self._places[tag].append(len(self._open))
        self._open.append((tag, is_skipped))
        self._unseen += is_skipped
        if tag in _BLOCK_TAGS:
            self.current = _build_element(
                tag, attributes, self.current, len(self.blocks)
            )
            self.elements.append(self.current)

    def handle_endtag(self, tag: str) -> None:
        if not self._places[tag]:
            return
        stack_index = self._places[tag][-1]
        block_indices = self._places[self.current.tag]
        if (
            tag in _BLOCK_TAGS
            or self._open[stack_index][1]
            or not block_indices
            or stack_index > block_indices[-1]
        ):
            self.close_down_to(stack_index)
        else:
            # Closing an inline element doesn't close the block elements opened inside it.
            self._open[self._places[tag].pop()] = ("", False)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._places["a"]:
                self._linked += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def close_down_to(self, stack_index: int) -> None:
        """Close the open element at ``stack_index`` and every element nested inside it."""
        while len(self._open) > stack_index:
            tag, is_skipped = self._open.pop()
            del self._places[tag][-1:]
            self._unseen -= is_skipped
            if tag in _BLOCK_TAGS:
                self._end_block()
                self.current.end, self.current = len(self.blocks), self.current.parent

    def close(self) -> None:
        super().close()
        self.close_down_to(0)
        self._end_block()
        self.current.end = len(self.blocks)

    def _ends_current(self, tag: str) -> bool:
        if self.current.tag != "p" and self.current.tag not in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            return False
        return not (self._unseen and self._open[-1][0] in _SKIPPED_TAGS)

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            link_density = self._linked / sum(map(len, words))
            self.blocks.append(Block(" ".join(words), link_density, self.current))
            if self.current.tag in HEADING_TAGS:
                # An id that matches the heading text is a link target, not a boilerplate label.
                for element in (self.current, self.current.parent):
                    if element.anchor and element.anchor == _tokenize_name(
                        self.blocks[-1].text
                    ):
                        element.is_named = False
        self._pieces, self._linked = [], 0


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the page's text blocks and block-level elements in document order, root first."""
    parser = _BlockParser()
    # Python refuses to parse integers with thousands of digits, and they are invalid as character
    # references anyway.
    parser.feed(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.blocks, parser.elements
