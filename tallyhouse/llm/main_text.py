"""Extract the main text from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011):

1. Compute each node's density: characters per tag, penalised by its proportion of links.
2. Sum the densities of each node's children. The node with the highest density sum is the core.
3. Use the minimum density on the path from the body to the core as the threshold. A branch off
   that path which meets it contributes its maximum-sum subtree, if that continues the article.
   Link-heavy containers inside the article that do not exceed it are dropped.

Density cannot distinguish a long notice or comment from prose, so nodes identified as boilerplate
by their names, labels or bylines are ignored, and an explicit article element limits the search.
Pages are processed independently, with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tallyhouse.llm.batches import make_batch_udf
from tallyhouse.llm.frames import text_or_empty
from tallyhouse.llm.furniture import children, mark_boilerplate
from tallyhouse.llm.page_tree import CONTAINERS, HEADINGS, TEXT, Node, parse_page

# Minimum fraction of the core's density sum for a dissimilar branch to count as a continuation.
_CONTINUATION_SHARE = 0.3


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add each page's main text as `text_col`, replacing any existing column with that name.

    Blocks are joined by blank lines in document order, with character references decoded and
    whitespace collapsed. Pages of any length or depth are parsed in full, and malformed markup is
    repaired. Null, empty and boilerplate-only pages give an empty string. Ties for the core go to
    the first subtree. Duplicate rows are preserved, and empty input gives empty output.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, batch.to_pylist()), pa.string())

    html = make_valid_utf8(text_or_empty(html_col))
    return pages.withColumn(text_col, make_batch_udf(lambda: extract, "string")(html))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    return "\n\n".join(_ScoredPage(parse_page(html)).blocks())


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that penalises links.

    Zero denominators are replaced with 1.
    """
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    plain_chars = max(node.chars - node.link_chars, 1)
    base = math.log(
        node.chars / plain_chars * link_chars + page_link_ratio * node.chars + math.e
    )
    return (
        node.chars
        / tags
        * math.log(node.chars / link_chars * tags / max(node.links, 1), base)
    )


def _is_mostly_links(node: Node) -> bool:
    return 2 * node.link_chars > node.chars


class _ScoredPage:
    """A parsed page with each node's density, density sum and maximum-sum subtree."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        page_chars = sum(node.chars for node in nodes)
        link_ratio = sum(node.link_chars for node in nodes) / max(page_chars, 1)
        mark_boilerplate(nodes)
        self.density = [0.0] * len(nodes)
        self.sums = [0.0] * len(nodes)
        self.best: list[int | None] = [None] * len(nodes)
        for idx in reversed(range(len(nodes))):
            node = nodes[idx]
            self.density[idx] = composite_density(node, link_ratio)
            if node.tag in CONTAINERS or idx == 0:
                self._offer(idx, idx)
            if idx and not node.furniture:
                parent = nodes[node.parent]
                parent.chars += node.chars
                parent.link_chars += node.link_chars
                parent.links += node.links
                parent.tags += node.tags + (node.tag != TEXT)
                self.sums[node.parent] += self.density[idx]
                self._offer(node.parent, self.best[idx])

    def _offer(self, idx: int, subtree: int | None) -> None:
        current = self.best[idx]
        if subtree is not None and (
            current is None or self.sums[subtree] >= self.sums[current]
        ):
            self.best[idx] = subtree

    def blocks(self) -> Iterator[str]:
        """Yield the article's text blocks in document order."""
        path = self._path_to_core()
        threshold = min(self.density[idx] for idx in path)
        for root in sorted([path[-1], *self._continuations(path, threshold)]):
            idx = root
            while idx < self.nodes[root].stop:
                node = self.nodes[idx]
                is_container = node.tag in CONTAINERS or node.tag in ("ul", "ol")
                is_link_block = is_container and _is_mostly_links(node)
                if node.furniture or (is_link_block and self.density[idx] <= threshold):
                    idx = node.stop
                    continue
                if node.text:
                    yield node.text
                idx += 1

    def _path_to_core(self) -> list[int]:
        """Return the path from the body to the core, ending at its enclosing `article`, if any."""
        path = self._ancestry(self.best[self._scope()])
        article_pos = next(
            (pos for pos, idx in enumerate(path) if self.nodes[idx].tag == "article"), 0
        )
        return path[article_pos:][::-1]

    def _scope(self) -> int:
        """Return the subtree to search for the core: the body, unless the markup narrows it down.

        Without narrowing, a few unmarked notices or comments would outscore a very short article.
        """
        nodes_by_tag = {tag: [] for tag in ("h1", "article", "main")}
        for idx, node in enumerate(self.nodes):
            if node.tag in nodes_by_tag and node.chars and not node.furniture:
                nodes_by_tag[node.tag].append(idx)
        h1_ancestors = (
            self._ancestry(nodes_by_tag["h1"][0])[1:] if nodes_by_tag["h1"] else [0]
        )
        container = h1_ancestors[0]
        has_prose = not {"p", TEXT}.isdisjoint(self._child_tags(container))
        is_content = container > 0 and self.best[container] is not None and has_prose
        for tag in ("article", "main"):
            matching_ancestors = [
                idx for idx in h1_ancestors if self.nodes[idx].tag == tag
            ]
            if matching_ancestors or (len(nodes_by_tag[tag]) == 1 and not is_content):
                return (matching_ancestors or nodes_by_tag[tag])[0]
        return container if is_content and self._frames(self.best[0], container) else 0

    def _frames(self, outer: int, content: int) -> bool:
        """Return whether `outer` is the body or a page wrapper.

        A wrapper has a menu before `content`, and no container of paragraphs after it that could
        be a continuation.
        """
        nodes = self.nodes
        preceding = (node for node in nodes[outer:content] if node.stop <= content)
        has_menu = any(
            n.tag == "nav" or (n.links > 2 and _is_mostly_links(n)) for n in preceding
        )
        has_continuation = any(
            self._paragraphs(idx) for idx in children(nodes, outer) if idx > content
        )
        return outer == 0 or (
            content < nodes[outer].stop and has_menu and not has_continuation
        )

    def _ancestry(self, idx: int) -> list[int]:
        path = [idx]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def _continuations(self, path: list[int], threshold: float) -> Iterator[int]:
        """Yield the subtrees branching off `path` that belong to the article."""
        core = path[-1]
        article_depths = [
            depth
            for depth, idx in enumerate(path)
            if self.nodes[idx].tag in ("article", "main")
        ]
        first_tag = self._opening(core).tag
        for parent, path_child in pairwise(path[max(article_depths, default=0) :]):
            wraps_only_core = (
                parent > 0 and self.nodes[path_child].chars == self.nodes[core].chars
            )
            needs_title = wraps_only_core and first_tag not in HEADINGS
            article_parts = (
                self._under_one_title(parent, path_child) if needs_title else set()
            )
            for idx in children(self.nodes, parent):
                node, best = self.nodes[idx], self.best[idx]
                if idx == path_child or _is_mostly_links(node):
                    continue
                may_be_headline = idx < core and first_tag != "h1"
                is_intro = may_be_headline and "h1" in self._child_tags(idx)
                is_sibling_content = (
                    parent > 0
                    and path_child == core
                    and (is_intro or self._is_prose(idx))
                )
                is_headline = may_be_headline and self._is_headline(idx)
                if (
                    idx in article_parts
                    or is_sibling_content
                    or is_headline
                    or self._alike(idx, path_child)
                ):
                    yield idx
                elif best is not None and self.density[idx] >= threshold:
                    meets_min_sum = (
                        self.sums[best] >= _CONTINUATION_SHARE * self.sums[core]
                    )
                    if meets_min_sum and self._paragraphs(best) > 1:
                        yield best

    def _under_one_title(self, container: int, body: int) -> set[int]:
        """Return the siblings of `body` that belong to the same article.

        Applies only if `container` starts with a title and has no menu before the body. The result
        is the title, all nodes between it and the body, and later containers of the body's type.
        """
        nodes = self.nodes
        non_empty = [idx for idx in children(nodes, container) if nodes[idx].chars]
        preceding = [idx for idx in non_empty if idx < body]
        if not preceding or any(_is_mostly_links(nodes[idx]) for idx in preceding):
            return set()
        title = self._opening(preceding[0])
        if title.tag not in HEADINGS or title.chars < nodes[preceding[0]].chars:
            return set()
        body_type = nodes[body].tag, nodes[body].style
        following = (
            idx
            for idx in non_empty
            if idx > body and (nodes[idx].tag, nodes[idx].style) == body_type
        )
        return {
            *preceding,
            *(idx for idx in following if self._opening(idx).tag in ("h2", "p")),
        }

    def _opening(self, idx: int) -> Node:
        """Return the innermost element containing a subtree's first text node."""
        while True:
            first_child = next(
                (n for n in children(self.nodes, idx) if self.nodes[n].chars), None
            )
            if first_child is None or self.nodes[first_child].tag == TEXT:
                return self.nodes[idx]
            idx = first_child

    def _child_tags(self, parent: int) -> list[str]:
        return [self.nodes[idx].tag for idx in children(self.nodes, parent)]

    def _paragraphs(self, parent: int) -> int:
        return self._child_tags(parent).count("p")

    def _is_prose(self, idx: int) -> bool:
        return self.best[idx] is None

    def _is_headline(self, idx: int) -> bool:
        return self.nodes[idx].tag == "h1" or self._child_tags(idx) == ["h1"]

    def _alike(self, first: int, second: int) -> bool:
        """Return whether two siblings are the same type of block, such as article sections."""
        left = self.nodes[first]
        right = self.nodes[second]
        same_type = (left.tag, left.style) == (right.tag, right.style)
        return (
            same_type
            and self._paragraphs(first) > 0
            and bool(left.style or left.tag == "section")
        )
