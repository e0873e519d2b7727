"""Text and DOM heuristics to detect boilerplate that text density misclassifies as content."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import dropwhile, takewhile
from typing import NamedTuple

from tallyhouse.llm.page_tree import CONTAINERS, HEADINGS, TEXT, Node

# Advert labels and headings of comment or link sections, in English, German, Spanish and French.
_ADVERT_LABEL = re.compile(
    "advertisement|sponsored(?: content)?|anzeige|werbung|publicidad|publicité",
    re.IGNORECASE,
)
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories)?|share this|you (?:may|might) also like"
    r"|kommentare?|comentarios?|commentaires?)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
# In a table, a list or a heading, the same words are content.
_LABEL_CONTAINER_TAGS = CONTAINERS - {"td"} | {"p"}
# A page wrapper must exceed this ratio of paragraph text inside it to paragraph text outside it.
_WRAPPER_RATIO = 3
_MAX_LEAD_CHARS = 400
_BYLINE_CHARS = range(4, 81)


class _MainContent(NamedTuple):
    """Location of the main content.

    `box` is the smallest container with the headline and paragraphs, and `article` is its
    enclosing article element. Both fall back to the body (node 0).
    """

    box: int
    article: int
    is_more_than_a_lead: bool


def mark_boilerplate(nodes: list[Node]) -> None:
    """Update boilerplate flags in place, refining the initial flags set from tags and names."""
    if any(node.tag in ("h1", "main") for node in nodes):
        _unmark_headline_containers(nodes)
    else:
        _unmark_sole_content_container(nodes)
    _propagate_to_descendants(nodes)
    content = _find_main_content(nodes)
    for idx in [
        *_find_labeled_boilerplate(nodes),
        *_find_unlabeled_comments(nodes, content),
        *_find_sidebars(nodes, content),
    ]:
        nodes[idx].furniture = True
    _propagate_to_descendants(nodes)


def children(nodes: list[Node], parent: int) -> Iterator[int]:
    """Iterate over the indices of a node's children, skipping boilerplate."""
    return _siblings_from(nodes, parent + 1, parent)


def _siblings_from(nodes: list[Node], idx: int, parent: int) -> Iterator[int]:
    while idx < nodes[parent].stop:
        if not nodes[idx].furniture:
            yield idx
        idx = nodes[idx].stop


def _propagate_to_descendants(nodes: list[Node]) -> None:
    for node in nodes[1:]:
        node.furniture |= nodes[node.parent].furniture


def _subtree_totals(nodes: list[Node], values: list[int]) -> list[int]:
    """Sum `values` over each node's subtree in place, excluding boilerplate descendants."""
    for idx in reversed(range(1, len(nodes))):
        if not nodes[idx].furniture:
            values[nodes[idx].parent] += values[idx]
    return values


def _paragraph_char_counts(nodes: list[Node]) -> list[int]:
    return _subtree_totals(
        nodes, [node.chars * (nodes[node.parent].tag == "p") for node in nodes]
    )


def _unmark_headline_containers(nodes: list[Node]) -> None:
    """Unmark likely false positives when every headline is inside boilerplate.

    This covers elements containing a headline, such as an article with class "comments-open", a
    form or div like "sidebar-layout" that wraps nearly all paragraphs, and a header with no links
    that has paragraphs as siblings.
    """
    headline_counts = _subtree_totals(
        nodes, [node.tag in ("h1", "main") for node in nodes]
    )
    if headline_counts[0]:
        return
    paragraph_chars = _paragraph_char_counts(nodes)
    link_counts = _subtree_totals(nodes, [node.links for node in nodes])
    paragraph_parents = {node.parent for node in nodes if node.tag == "p"} - {0}
    for idx, node in enumerate(nodes):
        wraps_page = (
            node.tag in ("div", "form")
            and paragraph_chars[idx] > _WRAPPER_RATIO * paragraph_chars[0]
        )
        is_article_header = (
            node.tag == "header"
            and node.parent in paragraph_parents
            and not link_counts[idx]
        )
        if headline_counts[idx] and (
            wraps_page or is_article_header or node.tag in ("article", "main")
        ):
            node.furniture = False


def _unmark_sole_content_container(nodes: list[Node]) -> None:
    """On a page with no headline, unmark an element containing an `h2` if no other prose remains.

    The element must be the page's only article, or a form or div that wraps the whole page.
    """
    if _subtree_totals(nodes, [node.chars - node.link_chars for node in nodes])[0]:
        return
    h2_counts = _subtree_totals(nodes, [node.tag == "h2" for node in nodes])
    text_nodes = [idx for idx, node in enumerate(nodes) if node.text]
    articles = [idx for idx, node in enumerate(nodes) if node.tag == "article"]
    for idx, node in enumerate(nodes):
        spans_page = (
            bool(text_nodes) and idx < text_nodes[0] and text_nodes[-1] < node.stop
        )
        if h2_counts[idx] and (
            articles == [idx] or (spans_page and node.tag in ("div", "form"))
        ):
            node.furniture = False


def _find_main_content(nodes: list[Node]) -> _MainContent:
    paragraph_chars = _paragraph_char_counts(nodes)
    container = next(
        (idx for idx, n in enumerate(nodes) if n.tag == "h1" and not n.furniture), 0
    )
    while container and not paragraph_chars[container]:
        container = nodes[container].parent
    article = container
    while article and nodes[article].tag != "article":
        article = nodes[article].parent
    return _MainContent(
        container, article, paragraph_chars[container] > _MAX_LEAD_CHARS
    )


def _find_sidebars(nodes: list[Node], content: _MainContent) -> Iterator[int]:
    """Yield sibling containers of a full-length article that start with an `h3` or lower heading.

    Sections of the article itself would use `h2`.
    """
    content_node = nodes[content.box]
    if not content.box or content.article or not content.is_more_than_a_lead:
        return
    for idx in children(nodes, content_node.parent):
        sibling = nodes[idx]
        first_child = next(children(nodes, idx), idx)
        if idx > content.box and "h2" in (sibling.tag, nodes[first_child].tag):
            return
        has_same_style = (
            bool(content_node.style) and sibling.style == content_node.style
        )
        is_column = (
            sibling.tag in ("div", "td") and idx != content.box and not has_same_style
        )
        if is_column and nodes[first_child].tag in HEADINGS - {"h1", "h2"}:
            yield idx


def _find_labeled_boilerplate(nodes: list[Node]) -> Iterator[int]:
    """Yield advert labels, and headings like "12 Comments" along with their sections.

    A section ends at the next heading of the same or a higher level. Among an article's own
    paragraphs or sections, a matching heading followed by paragraphs is treated as content.
    """
    sibling_counts = defaultdict(int)
    for node in nodes:
        sibling_counts[node.parent, node.tag, node.style] += bool(
            node.style or node.tag == "section"
        )
    for idx, node in enumerate(nodes):
        heading = nodes[node.parent]
        if node.tag != TEXT or heading.tag == "h1":
            continue
        if heading.tag in _LABEL_CONTAINER_TAGS and _ADVERT_LABEL.fullmatch(node.text):
            yield idx
        elif heading.tag in HEADINGS and _BOILERPLATE_HEADING.fullmatch(node.text):
            stop_tags = {tag for tag in HEADINGS if tag <= heading.tag}
            next_siblings = _siblings_from(nodes, heading.stop, heading.parent)
            section_nodes = list(
                takewhile(lambda n: nodes[n].tag not in stop_tags, next_siblings)
            )
            container = nodes[heading.parent]
            is_first_child = node.parent == heading.parent + 1 > 1
            is_standalone = (
                is_first_child
                and sibling_counts[container.parent, container.tag, container.style] < 2
            )
            if is_standalone or all(nodes[n].tag != "p" for n in section_nodes):
                yield from (node.parent, *section_nodes)


def _find_unlabeled_comments(nodes: list[Node], content: _MainContent) -> Iterator[int]:
    """Yield reader comments that have no identifying label and contain no heading.

    These are articles nested in the main article after its first paragraph, or repeated containers
    after the main content. After only a lead or tagline, two such containers may be page columns.
    """
    heading_counts = _subtree_totals(nodes, [node.tag in HEADINGS for node in nodes])
    if article := content.article:
        body = dropwhile(
            lambda idx: nodes[idx].tag != "p", range(article, nodes[article].stop)
        )
        yield from (
            idx
            for idx in body
            if nodes[idx].tag == "article" and not heading_counts[idx]
        )

    candidates = (
        idx
        for idx in range(nodes[article or content.box].stop, len(nodes))
        if not heading_counts[idx]
    )
    min_group_size = 2 if article or content.is_more_than_a_lead else 3
    for group in _find_byline_groups(nodes, candidates):
        if len(group) >= min_group_size:
            yield from group


def _find_byline_groups(
    nodes: list[Node], candidates: Iterable[int]
) -> Iterable[list[int]]:
    """Group sibling containers that start with the same structure: a short byline, then a body."""
    char_counts = _subtree_totals(nodes, [node.chars for node in nodes])
    groups = defaultdict(list)
    for idx in candidates:
        container = nodes[idx]
        if container.tag not in ("article", "div", "li") or container.stop <= idx + 2:
            continue
        byline = nodes[idx + 1]
        is_short = (
            byline.tag in (TEXT, "div", "address")
            and char_counts[idx + 1] in _BYLINE_CHARS
        )
        if is_short and byline.stop < container.stop:
            structure = (
                (part.tag, part.style)
                for part in (container, byline, nodes[byline.stop])
            )
            groups[container.parent, *structure].append(idx)
    return groups.values()
