"""Parse HTML into a flattened tree of blocks, with the counts needed to compute text density."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT = "#text"
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Containers can hold a whole article, while passages are only ever part of one.
CONTAINERS = set(
    "article aside center div footer form header main nav section td".split()
)
PASSAGES = HEADINGS | set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p "
    "pre summary table tbody tfoot th thead tr ul".split()
)
# Elements whose content is not rendered as body text.
_NON_CONTENT_TAGS = set(
    "audio button canvas datalist dialog iframe menu noembed noframes noscript object script "
    "select style svg template textarea title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
# Maps a start tag to the elements it implicitly closes and the elements that bound that scope.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags, roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "footer", "form", "nav"}
_PROMOTION_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts consent cookie cookies gdpr "
    "newsletter promo share sharing signup sponsor sponsored subscribe".split()
)
_BOILERPLATE_WORDS = _PROMOTION_WORDS | set(
    "alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "contentinfo dialog disqus footer masthead menu menubar modal nav navbar navigation notice "
    "pager pagination popup related replies reply search sidebar social submenu subnav "
    "toolbar".split()
)
# Names like "topnav" or "adbox" combine a keyword with a position prefix or layout suffix.
_COMPOUND_NAME = re.compile(
    "(?:bottom|left|main|right|side|site|top)?(.+?)(?:area|bar|box|container|slot|unit|wrapper)?"
)
# Modifier classes such as "has-sidebar" or "tag-social" don't identify the element's own role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*|-with-\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Node:
    """A block element or text run. Its descendants follow it in the list, up to index `stop`."""

    tag: str
    parent: int
    stop: int
    style: str = ""
    furniture: bool = False
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


def parse_page(html: str) -> list[Node]:
    """Return a page's nodes in document order, body first. Counts do not yet include children."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown ones.
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-["))
    builder.close()
    builder.close_to(1)
    builder.end_run()
    builder.nodes[0].stop = len(builder.nodes)
    return builder.nodes


class _TreeBuilder(HTMLParser):
    """Builds the tree without recursion, implicitly closing elements where a browser would."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", -1, 1)]
        self._open = [("body", 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = self._links = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_run()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        is_block = _is_block(tag)
        if is_block:
            self._end_implied(("p",), ("template", "noscript", "button", "object"))
            self._end_implied(*_IMPLIED_END_TAGS.get(tag, ((), ())))
        elif tag == "a":
            self.handle_endtag("a")

        attr_map = {name: value or "" for name, value in attrs}
        _, block_index, skip = self._open[-1]
        skip = (
            skip
            or tag in _NON_CONTENT_TAGS
            or _is_hidden(attr_map)
            or _is_inline_advert(tag, attr_map)
        )
        if is_block and not skip:
            self.end_run()
            is_boilerplate = self._is_furniture(tag, attr_map)
            normalized_tag = "div" if "-" in tag else tag
            role = (
                attr_map["role"]
                if attr_map.get("role") in ("article", "main")
                else normalized_tag
            )
            self.nodes.append(
                Node(role, block_index, 0, attr_map.get("class", ""), is_boilerplate)
            )
            block_index = len(self.nodes) - 1
        if tag == "a" and "href" not in attr_map:
            return
        self._links += tag == "a" and not skip
        self._depths[tag].append(len(self._open))
        self._open.append((tag, block_index, skip))

    def handle_endtag(self, tag):
        depth = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        if not depth:
            return
        # Closing an inline element does not close blocks that were opened inside it.
        if _is_block(tag) or self._open[depth][1] == self._open[-1][1]:
            self.close_to(depth)
        else:
            self._depths[tag].pop()

    def handle_data(self, data):
        if not self._open[-1][2]:
            self._run.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._depths["a"]:
                self._link_chars += len(data.strip())

    def close_to(self, depth: int) -> None:
        """Close the open element at `depth` and all elements nested inside it."""
        while len(self._open) > depth:
            tag, block_index, _ = self._open[-1]
            if block_index != self._open[-2][1]:
                self.end_run()
                self.nodes[block_index].stop = len(self.nodes)
            self._open.pop()
            if self._depths[tag][-1:] == [len(self._open)]:
                self._depths[tag].pop()

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self._run).split()):
            node = Node(
                TEXT, self._open[-1][1], len(self.nodes) + 1, text=text, chars=len(text)
            )
            node.link_chars = min(self._link_chars, node.chars)
            node.tags = node.links = self._links
            self.nodes.append(node)
        self._run, self._link_chars, self._links = [], 0, 0

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end_implied(self, tags_to_close, scope_tags) -> None:
        if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
            scope_tags
        ):
            self.close_to(depth)

    def _is_furniture(self, tag: str, attr_map: dict[str, str]) -> bool:
        # A heading's id is generated from its text, so it says nothing about the element's role.
        attr_names = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
        words = _name_words(
            " ".join(attr_map[name] for name in attr_names if name in attr_map)
        )
        words |= {
            *(tag.split("-") if "-" in tag else ()),
            attr_map.get("aria-label", "").lower(),
        }
        is_page_header = (tag == "header" or "header" in words) and not (
            self._innermost(("article", "main"))
            or words & {"article", "entry", "post", "section", "story"}
            or (tag in HEADINGS and "site" not in words)
        )
        return (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or not words.isdisjoint(_BOILERPLATE_WORDS)
        )


def _is_block(tag: str) -> bool:
    """Return whether a tag is block-level.

    Custom elements are inline unless their name indicates boilerplate, such as "cookie-banner".
    """
    if "-" in tag:
        return any(
            word == "header" or word in _BOILERPLATE_WORDS for word in tag.split("-")
        )
    return tag in CONTAINERS or tag in PASSAGES


def _name_words(names: str) -> set[str]:
    words = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
    }
    return words | {_COMPOUND_NAME.fullmatch(word)[1] for word in words}


def _is_inline_advert(tag: str, attr_map: dict[str, str]) -> bool:
    """Return whether an inline element's class contains a promotional keyword.

    Other boilerplate keywords don't apply: a span with class "comment" is syntax-highlighted code.
    """
    is_candidate = tag in ("a", "ins", "small", "span") and "class" in attr_map
    return is_candidate and not _PROMOTION_WORDS.isdisjoint(
        _name_words(attr_map["class"])
    )


def _is_hidden(attr_map: dict[str, str]) -> bool:
    return "hidden" in attr_map or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
