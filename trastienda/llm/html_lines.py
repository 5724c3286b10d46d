"""Extract text lines from a web page, dropping content that its markup identifies as boilerplate.

Only unambiguous boilerplate is removed here: elements such as ``nav``, and elements whose class, ID
or role consists entirely of boilerplate keywords. A partial match could be either "site-footer" or
"related-work", so its lines are kept but not marked as prose. The later differencing step decides
whether to remove them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

# Unterminated markup matches to the end of the page, so no input can cause backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s/>]) .*? (?:</(?P=raw)\b[^>]*+>?|\Z)
           | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body br center details dialog div dl fieldset figure footer form "
    "header hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_SIBLING_CLOSED_TAGS = set("dd dt li td th".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg "
    "template video".split()
)
_FORM_CAPTION_TAGS = set("label legend".split())
_CODE_TAGS = set("code pre".split())

# ARIA roles and class or ID keywords that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related search share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Modifier classes such as "has-sidebar" or "tag-ads" do not make the element itself boilerplate.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MENU_LINK_DENSITY = 0.8


class Line(NamedTuple):
    """The text of one block. ``is_prose`` marks article paragraphs, headings and list items."""

    text: str
    is_prose: bool


def extract_page_lines(html: str) -> list[Line]:
    """Return text lines in document order, limited to the main content if the page marks it."""
    blocks = _select_main_content(_drop_boilerplate_containers(_parse_blocks(html)))
    return [Line(block.text, block.element.holds_prose) for block in blocks]


class _Element(NamedTuple):
    """An open element and the parsing context that applies to its text.

    A *container* is a form, or a block element whose class, ID or role marks it as boilerplate.
    ``box`` identifies the innermost container and ``article`` the outermost article within it;
    each is 0 if there is none.
    """

    tag: str = ""
    block: str = ""
    box: int = 0
    box_tag: str = ""
    article: int = 0
    in_main: bool = False
    in_link: bool = False
    in_code: bool = False
    is_hidden: bool = False
    is_doubtful: bool = False

    @property
    def holds_prose(self) -> bool:
        return self.article > 0 and self.block in _PROSE_TAGS and not self.is_doubtful

    @property
    def marks_main_text(self) -> bool:
        return self.in_main or (self.article > 0 and self.block == "h1")

    @property
    def may_wrap_main_text(self) -> bool:
        is_titled_article = self.box_tag == "article" and self.block in _HEADING_TAGS
        return self.box_tag == "form" or self.block == "h1" or is_titled_article


class _Block(NamedTuple):
    text: str
    element: _Element


def _drop_boilerplate_containers(blocks: list[_Block]) -> list[_Block]:
    """Drop boilerplate containers, except one that wraps the page's main content.

    Some layouts wrap the whole page in a form or a misleadingly named container. It is kept only
    if it has more text than lies outside all containers, and none of that outside text is marked
    as main content.
    """
    outside_blocks = [block for block in blocks if not block.element.box]
    if any(block.element.marks_main_text for block in outside_blocks):
        return outside_blocks
    text_lengths = _weights((element.box, text) for text, element in blocks)
    wrapper_ids = (element.box for _, element in blocks if element.may_wrap_main_text)
    largest_id = max(
        [0, *wrapper_ids], key=lambda container_id: text_lengths[container_id]
    )
    return [block for block in blocks if block.element.box in (0, largest_id)]


def _select_main_content(blocks: list[_Block]) -> list[_Block]:
    """Keep the articles marked as main content, or all articles if none is marked.

    Any other article, or the text outside articles, is also kept if it is longer than those
    combined, because an article may be just a teaser next to an unmarked story. If an article is
    marked as main content, text outside articles must also have a heading to qualify.
    """
    text_lengths = _weights((element.article, text) for text, element in blocks)
    main_ids = {element.article for _, element in blocks if element.marks_main_text}
    selected_ids = main_ids or set(text_lengths) - {0}
    if main_ids and not any(
        not e.article and e.block in _HEADING_TAGS for _, e in blocks
    ):
        del text_lengths[0]
    threshold = sum(text_lengths[article] for article in selected_ids)
    selected_ids |= {
        article for article, length in text_lengths.items() if length > threshold
    }
    return [block for block in blocks if block.element.article in selected_ids]


def _weights(texts: Iterable[tuple[int, str]]) -> Counter[int]:
    text_lengths: Counter[int] = Counter()
    for element_id, text in texts:
        text_lengths[element_id] += len(text)
    return text_lengths


def _parse_blocks(html: str) -> list[_Block]:
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match["closes"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"].lower(), position)
    parser.add_text(html[position:])
    parser.end_line()
    return parser.blocks


class _PageParser:
    """Accumulates text blocks while tracking the stack of open elements."""

    def __init__(self) -> None:
        self.blocks: list[_Block] = []
        self._open = [_Element()]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            block_tag = self._open[-1].block
            if (block_tag == "p" and tag != "br") or {
                tag,
                block_tag,
            } <= _SIBLING_CLOSED_TAGS:
                self.close(block_tag)
        if tag not in _VOID_TAGS and not _SELF_CLOSING_PATTERN.search(attributes):
            parsed_attributes = dict(_ATTRIBUTE_PATTERN.findall(attributes))
            self._open.append(
                _create_element(tag, parsed_attributes, element_id, self._open[-1])
            )
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self.end_line()
        remaining = self._n_open[tag] - 1
        while 0 <= remaining < self._n_open[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_line()
            self._n_open[self._open.pop().tag] -= 1

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if text and not element.is_hidden:
            self._parts.append(unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text)))
            self._link_chars += element.in_link and sum(
                map(str.isalnum, self._parts[-1])
            )

    def end_line(self) -> None:
        if not self._parts:
            return
        element = self._open[-1]
        text = " ".join("".join(self._parts).split())
        is_menu = self._link_chars and (
            self._link_chars >= _MENU_LINK_DENSITY * sum(map(str.isalnum, text))
        )
        is_title = element.article > 0 and element.block in _HEADING_TAGS
        if text and (not is_menu or element.holds_prose or is_title):
            self.blocks.append(_Block(text, element))
        self._parts, self._link_chars = [], 0


def _create_element(
    tag: str, attributes: dict[str, str], element_id: int, parent: _Element
) -> _Element:
    element = _Element(tag, tag if tag in _BLOCK_TAGS else parent.block, *parent[2:])
    if tag == "main" or "main" in attributes.get("role", ""):
        return _Element(tag, element.block, article=element_id, in_main=True)
    if _is_hidden(tag, attributes, parent):
        return element._replace(is_hidden=True)
    if tag in _CODE_TAGS or parent.in_code:
        return element._replace(in_code=True)

    keyword_ratio = (
        _boilerplate_keyword_ratio(tag, attributes, parent) if attributes else 0
    )
    if keyword_ratio == 1 and tag not in _BLOCK_TAGS:
        return element._replace(is_hidden=True)
    if keyword_ratio == 1 or tag == "form":
        element = element._replace(
            box=element_id, box_tag=tag, article=0, in_main=False
        )
    if tag == "article":
        return element._replace(
            article=element.article or element_id, is_doubtful=False
        )
    if tag == "a" and "href" in attributes:
        return element._replace(in_link=True)
    return (
        element._replace(is_doubtful=True)
        if keyword_ratio and tag in _BLOCK_TAGS
        else element
    )


def _is_hidden(tag: str, attributes: dict[str, str], parent: _Element) -> bool:
    return bool(
        tag in _BOILERPLATE_TAGS
        or (tag == "header" and not parent.article)
        or (tag in _FORM_CAPTION_TAGS and parent.box_tag == "form")
        or (attributes and tag not in ("html", "body") and _is_invisible(attributes))
    )


def _is_invisible(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "")
    return "hidden" in attributes or bool(re.search(r"display\s*:\s*none", style))


def _boilerplate_keyword_ratio(
    tag: str, attributes: dict[str, str], parent: _Element
) -> float:
    """Return the highest fraction of boilerplate keywords in any class, ID or role of an element.

    Heading IDs are ignored because they are generated from the heading text.
    """
    if tag in ("html", "body"):
        return 0
    attribute_names = (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    )
    ratios = [0.0]
    for name in " ".join(
        attributes.get(attr, "").strip("\"'") for attr in attribute_names
    ).split():
        words = re.findall("[a-z]+", name)
        is_keyword = [
            w in _BOILERPLATE_KEYWORDS or (w == "header" and not parent.article)
            for w in words
        ]
        if any(is_keyword) and not name.startswith(_MODIFIER_PREFIXES):
            ratios.append(sum(is_keyword) / len(is_keyword))
    return max(ratios)
