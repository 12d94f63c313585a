"""Group a page's text blocks by root-to-leaf tag path and aggregate statistics per path."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from cohortcast.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Block,
    Element,
    PageOutline,
    ElementTraits,
)

# Sentence and clause punctuation in Latin, Arabic, Indic and East Asian scripts.
PUNCTUATION = re.compile("[.,;:!?…،؛؟।。、，；：！？]")
# Headings for comment, advertising and related-content sections, in English, German, French and Spanish.
BOILERPLATE_TITLES = frozenset(
    (
        "comment, comments, reader comments, replies, responses, leave a comment, leave a reply, advertisement, "
        "sponsored, related articles, related posts, related stories, kommentare, anzeige, werbung, commentaires, "
        "publicité, comentarios, publicidad"
    ).split(", ")
)
# Each layout region gets its own path. Regions are unnamed containers that are top-level, siblings of the element
# containing a headline and its text, or, down to this depth, next to a menu.
_LAYOUT_DEPTH = 2
_REGION_TAGS = CONTAINER_TAGS - {"section"}


@dataclass(eq=False)
class TagPath:
    """A sequence of block-level tags from the root, with aggregate statistics for the text blocks at that path."""

    tag: str = ""
    traits: ElementTraits = ElementTraits()
    parent: TagPath | None = field(default=None, repr=False)
    depth: int = 0
    elements: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0


class Page:
    """A parsed page. `blocks` holds (path, text) pairs in document order; `paths` lists parents before children."""

    def __init__(self, html: str):
        self.paths = [TagPath()]
        self._known: dict[tuple, TagPath] = {}
        outline = PageOutline(html)
        root = outline.elements[0]
        path_by_element = {root: self.paths[0]}
        article_parents = {
            element.parent
            for element in outline.elements
            if element.has_headline and element.prose_blocks > 1
        }
        for element in outline.elements[1:]:
            parent = path_by_element[element.parent]
            traits = _infer_traits(element)
            if _is_page_wrapper(element, root):
                path_by_element[element] = parent
                continue
            is_unnamed = (
                element.tag in _REGION_TAGS and not traits.name and not traits.is_link
            )
            in_layout = parent.depth < (
                _LAYOUT_DEPTH if _contains_menu(element.parent) else 1
            )
            is_region = is_unnamed and (in_layout or element.parent in article_parents)
            path = path_by_element[element] = self._step(
                parent, element.tag, traits, is_single=is_region
            )
            path.elements += 1
        self.blocks = [
            (self._file(block, path_by_element[block.element]), block.text)
            for block in outline.blocks
        ]

    def _step(
        self,
        parent: TagPath,
        tag: str,
        traits: ElementTraits = ElementTraits(),
        is_single: bool = False,
    ) -> TagPath:
        key = (parent, tag, traits, len(self.paths) if is_single else 0)
        if key not in self._known:
            self._known[key] = TagPath(
                tag, traits, parent, parent.depth + (tag in CONTAINER_TAGS)
            )
            self.paths.append(self._known[key])
        return self._known[key]

    def _file(self, block: Block, path: TagPath) -> TagPath:
        if path.tag not in TEXT_BLOCK_TAGS:
            path = self._step(path, "#text")
        path.blocks += 1
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.marks += len(PUNCTUATION.findall(block.text))
        return path


def _contains_menu(element: Element) -> bool:
    return element.link_blocks > 1


def _is_page_wrapper(element: Element, root: Element) -> bool:
    """Return whether a container only wraps the whole page, including menus. Wrappers are omitted from tag paths."""
    contains_all_blocks = (element.prose_blocks, element.link_blocks) == (
        root.prose_blocks,
        root.link_blocks,
    )
    if (
        element.tag != "div"
        or element.traits.is_furniture
        or not contains_all_blocks
        or not _contains_menu(root)
    ):
        return False
    return element.first_block.element.tag != "h1"


def _infer_traits(element: Element) -> ElementTraits:
    """Return an element's traits, using a container's heading and links to infer what its name does not indicate.

    A container is boilerplate if it has a known boilerplate heading or is a list of links with a heading. An article
    whose heading is a link is itself treated as a link.
    """
    title = element.first_block
    if (
        element.tag not in CONTAINER_TAGS
        or element.has_headline
        or title is None
        or title.element.tag not in HEADING_TAGS
    ):
        return element.traits
    is_own_title = element in (
        title.element.parent,
        _parent_if_header(title.element.parent),
    )
    has_boilerplate_title = (
        is_own_title
        and title.text.strip("0123456789():. ").lower() in BOILERPLATE_TITLES
    )
    if has_boilerplate_title or (_contains_menu(element) and not element.prose_blocks):
        return element.traits._replace(is_furniture=True)
    return element.traits._replace(is_link=element.tag == "article" and title.is_link)


def _parent_if_header(element: Element) -> Element:
    return element.parent if element.tag in ("header", "hgroup") else element
