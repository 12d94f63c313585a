"""Parse a web page into text blocks and the tree of block-level elements that contains them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tags grouped by role: layout containers, headings and text blocks, boilerplate, inline elements with no
# article text, raw text elements (whose content is not markup), and void elements (which have no content).
CONTAINER_TAGS = frozenset("article center div main section td th".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS | BOILERPLATE_TAGS
_IGNORED_TAGS = frozenset("html head body thead tbody tfoot".split())
# Open elements that each start tag implicitly closes, matching browser behaviour.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class, id and role attributes that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
ARTICLE_WORDS = frozenset(
    "article content entry intro lead main para paragraph post quote standfirst story".split()
)
# Classes such as "has-sidebar" or "tag-social" describe an element's context or topic, not its role.
_QUALIFIER = re.compile(
    r"(?<!\S)(?:category|tag)[-_]\S*|(?<![a-zA-Z])(?:has|no|with|without)[-_A-Z]\S*"
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ElementTraits(NamedTuple):
    """Properties of an element, derived from its HTML attributes."""

    name: str = ""
    is_furniture: bool = False
    is_article: bool = False
    is_hidden: bool = False
    is_link: bool = False

    @classmethod
    def of(cls, tag: str, raw_attrs: str) -> ElementTraits:
        attrs = {
            name.lower(): "".join(value_groups)
            for name, *value_groups in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag in HEADING_TAGS:
            # Ignore a heading's id, which is an anchor generated from the heading text.
            attrs.pop("id", None)
        labels = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words = {
            part.lower() for part in _NAME_PARTS.findall(_QUALIFIER.sub("", labels))
        }
        if tag in ("tr", "th"):
            words.discard("header")
        return cls(
            name=attrs.get("class") or attrs.get("id") or attrs.get("role", ""),
            is_furniture=not words.isdisjoint(BOILERPLATE_WORDS),
            is_article=not words.isdisjoint(ARTICLE_WORDS),
            is_hidden="hidden" in attrs
            or bool(_INVISIBLE.search(attrs.get("style", ""))),
            is_link="href" in attrs,
        )


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with statistics for its subtree. Headings are excluded from the prose and link counts."""

    tag: str = ""
    traits: ElementTraits = ElementTraits()
    parent: Element | None = field(default=None, repr=False)
    first_block: Block | None = field(default=None, repr=False)
    has_headline: bool = False
    prose_blocks: int = 0
    link_blocks: int = 0


class Block(NamedTuple):
    """A run of text between block-level tags."""

    element: Element
    text: str
    link_chars: int

    @property
    def is_link(self) -> bool:
        return self.link_chars >= len(self.text)


class _OpenElement(NamedTuple):
    """An entry in the stack of open elements. `block` is the stack index of the nearest block-level element."""

    tag: str
    element: Element
    block: int
    in_link: bool
    is_muted: bool


class PageOutline:
    """A page's text `blocks` and block-level `elements`, both in document order. The first element is the root.

    Malformed HTML is repaired as far as text extraction requires: missing end tags are inferred and unmatched ones are
    ignored.
    """

    def __init__(self, html: str):
        self.elements = [Element()]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", self.elements[0], 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._read(html)
        for element in reversed(self.elements[1:]):
            element.parent.has_headline |= element.has_headline
            element.parent.prose_blocks += element.prose_blocks
            element.parent.link_blocks += element.link_blocks

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, raw_attrs = markup.groups()
            if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag in VOID_TAGS:
                self._void(tag)
            elif is_end_tag:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not raw_attrs.endswith("/"):
                position = _RAW_END[tag].search(html, position).end()
            elif tag in _BLOCK_TAGS or tag == "a" or not raw_attrs.endswith("/"):
                self._start(
                    tag,
                    ElementTraits.of(tag, raw_attrs) if raw_attrs else ElementTraits(),
                )
        self._text(html[position:])
        self._flush()

    def _text(self, raw_text: str) -> None:
        top = self._stack[-1]
        if not top.is_muted:
            self._pieces.append(text := _decode_entities(raw_text))
            self._after_break &= text.isspace()
            if top.in_link:
                self._link_chars += len(text.strip())

    def _void(self, tag: str) -> None:
        """Treat a single `<br>` as whitespace, and end the block on a second consecutive `<br>` or an `<hr>`."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self._flush()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _start(self, tag: str, traits: ElementTraits) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (open_tag := self._stack[-1].element.tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in tags_to_close
            ):
                self._close(self._stack[-1].block)
            top = self._stack[-1]
            self.elements.append(element := Element(tag, traits, top.element))
            self._stack.append(
                _OpenElement(
                    tag,
                    element,
                    len(self._stack),
                    top.in_link,
                    top.is_muted or traits.is_hidden,
                )
            )
        else:
            if tag == "a":
                self._end(tag)
            top = self._stack[-1]
            # In headings and code, names such as "comment" indicate anchors or syntax highlighting, not boilerplate.
            in_heading_or_code = (
                top.element.tag in HEADING_TAGS
                or self._open_tags["pre"]
                or self._open_tags["code"]
            )
            skip_text = (
                top.is_muted
                or traits.is_hidden
                or tag in CONTROL_TAGS
                or (traits.is_furniture and not in_heading_or_code)
            )
            self._stack.append(
                _OpenElement(
                    tag,
                    top.element,
                    top.block,
                    top.in_link or traits.is_link,
                    skip_text,
                )
            )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
        if self._open_tags[tag]:
            # An inline end tag cannot close a block-level element.
            stop_index = (
                0
                if tag in _BLOCK_TAGS or tag in CONTROL_TAGS
                else self._stack[-1].block
            )
            for index in range(len(self._stack) - 1, stop_index, -1):
                if self._stack[index].tag == tag:
                    return self._close(index)

    def _close(self, index: int) -> None:
        while len(self._stack) > index:
            self._open_tags[self._stack.pop().tag] -= 1

    def _add(self, block: Block) -> None:
        self.blocks.append(block)
        element = block.element
        if element.tag in HEADING_TAGS:
            element.has_headline = element.tag == "h1"
        elif block.is_link:
            element.link_blocks += 1
        else:
            element.prose_blocks += 1
        while element and not element.first_block:
            element.first_block, element = block, element.parent

    def _flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._add(
                Block(self._stack[-1].element, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _decode_entities(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # Raised for a numeric character reference with thousands of digits, far beyond the maximum code point.
        return unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text)
        )
