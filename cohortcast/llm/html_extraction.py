"""Extract the main text of web pages using tag-path ratios.

Article paragraphs share a tag path and, unlike menus and notices, are long and rich in punctuation. Text length and
punctuation counts are therefore summed per path and normalized by the path's block count. Both ratios are smoothed
over the path tree, so that headings, lists and tables inherit the scores of neighbouring paragraphs. The ratios are
then combined, and the blocks of all paths that reach a given fraction of the highest score are kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from cohortcast.llm.html_blocks import CONTAINER_TAGS, BOILERPLATE_TAGS, HEADING_TAGS
from cohortcast.llm.tag_paths import Page, TagPath

# Weight multipliers for text in an article element, in a container with an article-like name, and beside the headline.
_GAINS = {"element": 20.0, "name": 3.0, "headline": 4.0}
# The fraction of a container's ratio that propagates to its parent.
_CONTAINER_PROPAGATION_WEIGHT = 0.1
# The headline may precede the article's first block by at most this many blocks.
_MAX_HEADLINE_DISTANCE = 3
# On a page without a headline, a form with more characters than this is assumed to wrap the whole page.
_MAX_FORM_LENGTH = 500


def extract_main_text(
    pages: DataFrame, html: str = "html", threshold: float = 0.4
) -> DataFrame:
    """Add or replace the `text` column with each page's `main_text`. Requires no shuffle.

    Null, empty and contentless pages yield an empty string. Each row is processed independently, regardless of its
    other columns, and pages are never truncated.
    """

    def extract(column: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(_decode_html(page.as_py()), threshold) for page in column],
            pa.string(),
        )

    return pages.withColumn(
        "text", arrow_udf(extract, "string")(col(html).cast("binary"))
    )


def main_text(html: str, threshold: float = 0.4) -> str:
    """Return the blocks whose paths score at least `threshold` times the page maximum, newline-joined in page order.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    """
    page = Page(html)
    tree = _PathTree(page.paths)
    length = tree.smoothed(lambda path: path.chars - path.link_chars)
    punctuation = tree.smoothed(lambda path: path.marks + 1)
    scores = {
        path: math.sqrt(length[path] * punctuation[path])
        for path in page.paths
        if path.blocks
    }
    min_score = threshold * max(scores.values(), default=0.0)
    selected = [
        i
        for i, (path, _) in enumerate(page.blocks)
        if scores[path] > 0 and scores[path] >= min_score
    ]
    return "\n".join(
        page.blocks[i][1] for i in [*_find_headline(page, tree, selected), *selected]
    )


def _decode_html(content: bytes | None) -> str:
    return (content or b"").decode("utf-8-sig", errors="replace")


def _find_headline(page: Page, tree: _PathTree, selected: list[int]) -> list[int]:
    """Find the block index of a headline just before the article, if any. Headings other than h1 must be adjacent."""
    if not selected or any(page.blocks[i][0].tag == "h1" for i in selected):
        return []
    nearby = {
        i: page.blocks[i][0]
        for i in range(max(selected[0] - _MAX_HEADLINE_DISTANCE, 0), selected[0])
    }
    tags = {
        i: path.tag
        for i, path in nearby.items()
        if tree.gain[path] and not path.link_chars
    }
    adjacent = [selected[0] - 1] if tags.get(selected[0] - 1) in HEADING_TAGS else []
    return [i for i, tag in tags.items() if tag == "h1"][-1:] or adjacent


class _PathTree:
    """Computes each path's text weight (`gain`, 0 for boilerplate) and propagates ratios between paths."""

    def __init__(self, paths: list[TagPath]):
        self._paths, root = paths, paths[0]
        self._chars: Counter[TagPath] = Counter()
        self._landmarks: set[TagPath] = set()
        for path in reversed(paths[1:]):
            self._chars[path] += path.chars - path.link_chars
            self._chars[path.parent] += self._chars[path]
            if path.tag in ("h1", "main") or path in self._landmarks:
                self._landmarks.update((path, path.parent))

        self._headed = {
            path.parent for path in paths if path.tag == "h1" and not path.link_chars
        } - {root}
        self._titled = {path.parent for path in paths if path.tag in HEADING_TAGS}
        self._signs: dict[TagPath, frozenset[str]] = {root: frozenset()}
        self.gain = {root: 1.0}
        for path in paths[1:]:
            are_teasers = path.traits.is_link and path.elements > 1
            own_signals = {
                "element": path.tag == "article" and not are_teasers,
                "name": (path.tag == "main" or path.traits.is_article)
                and not are_teasers,
                "headline": path in self._headed,
            }
            signals = self._signs[path] = self._signs[path.parent].union(
                filter(own_signals.get, own_signals)
            )
            is_content = self.gain[path.parent] and not self._is_furniture(path)
            self.gain[path] = math.prod(map(_GAINS.get, signals)) if is_content else 0.0

        # Some sites wrap every paragraph in its own text-only container.
        text_only = [
            path.parent
            for path in paths
            if path.tag == "#text" and self._chars[path] == self._chars[path.parent]
        ]
        unnamed = [
            container
            for container in text_only
            if container.depth > 1 and not container.traits.name
        ]
        sibling_counts: Counter[TagPath] = Counter()
        for container in unnamed:
            sibling_counts[container.parent] += container.elements
        self._paragraph_boxes = {
            container for container in unnamed if sibling_counts[container.parent] > 2
        }

    def _is_furniture(self, path: TagPath) -> bool:
        """Return whether a path is marked as boilerplate and does not merely wrap the article or its headline."""
        if path.tag not in BOILERPLATE_TAGS and not path.traits.is_furniture:
            return False
        if path in self._landmarks and self._signs[path.parent] & {"element", "name"}:
            return False
        if (
            path.tag == "header"
            and path in self._titled
            and "element" in self._signs[path.parent]
        ):
            return False
        has_most_text = 2 * self._chars[path] > self._chars[self._paths[0]]
        if path.tag == "form":
            wraps_page = (
                path in self._landmarks
                if self._landmarks
                else self._chars[path] > _MAX_FORM_LENGTH
            )
            return not (has_most_text and wraps_page)
        return path.tag in BOILERPLATE_TAGS or not (
            has_most_text and path in self._landmarks
        )

    def _is_open(self, path: TagPath) -> bool:
        """Return whether a path propagates its full ratio. Containers must be in an article or repeat like paragraphs."""
        if (
            path.tag not in CONTAINER_TAGS
            or "element" in self._signs[path.parent]
            or path in self._paragraph_boxes
        ):
            return True
        return path.elements > 2 or (
            path.parent in self._headed and not path.traits.name
        )

    def smoothed(self, metric: Callable[[TagPath], float]) -> dict[TagPath, float]:
        """Return each path's ratio, aggregated up the tree and propagated back down.

        The ratio normalizes `metric` by the number of blocks and parents, penalizing scattered text such as reader
        comments. Taking the fourth root lets a long article of short paragraphs still outweigh one long notice.
        """
        pooled = dict.fromkeys(self._paths, 0.0)
        link_lists = {
            path
            for path in self._paths
            if 2 * path.link_chars > path.chars and path.tag not in HEADING_TAGS
        }
        paragraph_ratios: Counter[TagPath] = Counter()
        for path in reversed(self._paths[1:]):
            if path.blocks and path not in link_lists:
                ancestor = (
                    path.parent.parent
                    if path.parent in self._paragraph_boxes
                    else path.parent
                )
                pooled[path] += (
                    self.gain[path]
                    * metric(path)
                    / (path.blocks * max(ancestor.elements, 1)) ** 0.25
                )
            pooled[path.parent] += (
                pooled[path]
                if self._is_open(path)
                else _CONTAINER_PROPAGATION_WEIGHT * pooled[path]
            )
            paragraph_ratios[path.parent] += (
                pooled[path] if path.tag == "p" else paragraph_ratios[path]
            )
        ratios = dict(pooled)
        for path in self._paths[1:]:
            container = path.parent
            if (
                path.tag == "#text"
                and _is_generic_container(container)
                and paragraph_ratios[container.parent] > pooled[container]
            ):
                # Bare text in a container among real paragraphs is an inset, so it does not inherit their ratio.
                ratios[path] = pooled[container]
            elif self.gain[path] and not (
                _is_generic_container(path) and path.depth == 1 and path.elements == 1
            ):
                ratios[path] = max(pooled[path], ratios[container])
        return ratios | dict.fromkeys(link_lists, 0.0)


def _is_generic_container(path: TagPath) -> bool:
    """Return whether a path ends in a container that is not marked as article content."""
    return path.tag in ("div", "section", "center") and not path.traits.is_article
