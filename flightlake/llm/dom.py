"""Parse web pages into block-level trees annotated with semantic cues from the markup.

Nodes are block elements and the inline text runs within them. The nodes for a batch of pages are
stored in one flat list in document order, so each subtree is a contiguous slice.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level HTML tags grouped by layout role. All other tags are treated as inline.
BLOCK_KINDS = (
    "div section body html center details dialog fieldset hgroup address nav aside footer form",
    "article",
    "main",
    "header",
    "h1",
    "h2 h3 h4 h5 h6 summary legend",
    "p",
    "ul ol dl menu",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th caption",
    "blockquote pre figure figcaption",
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = set(
    "script style title template noscript svg iframe object canvas audio video select textarea"
    " button".split()
)
# Maps a start tag to the open elements it implicitly closes. Other block tags only close <p>.
IMPLIED_END_TAGS = {
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    **dict.fromkeys(["dt", "dd"], {"p", "dt", "dd"}),
    "tr": {"p", "td", "th", "tr"},
    "li": {"p", "li"},
}
# Tag names and class, id and role tokens that indicate main content or a type of boilerplate.
CUES = {
    "content": "article main content post entry story",
    "header": "header masthead topbar logo",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tags toc",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side widget widgets complementary rail",
    "notice": "cookie cookies consent gdpr notice alert banner popup modal dialog disclaimer",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "form": "form newsletter subscribe signup login search",
    "comment": "comment comments commentlist reply replies respond discussion disqus",
    "related": "related recommended teaser trending popular share sharing social",
}

# Cues embedded in compound tokens, such as "mainnav" and "adslot".
COMPOUND_CUE_PATTERN = re.compile(
    "(?:comment|footer|sidebar|advert|cookie|newsletter|breadcrumb|menu|nav)(?=s?$|box|bar|area)"
    "|^ad(?=slot|box|unit)"
)
# Modifier classes that describe the page or its topic, such as "has-sidebar" and "tag-advertising".
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|tag|category)-\S+")
# Captions of common boilerplate sections, matched against an entire text run.
CAPTION_PATTERN = re.compile(
    r"(?P<comment>(?:\d+ |reader |user )?comments(?: \(\d+\))?|leave a (?:comment|reply))"
    r"|(?P<related>related (?:articles|posts|stories)|you (?:may|might) also like|share this)"
    r"|(?P<advert>advertisement|sponsored(?: content)?)",
    re.IGNORECASE,
)

TAG_TO_KIND = {
    tag: kind for kind, tags in enumerate(BLOCK_KINDS) for tag in tags.split()
}
TOKEN_TO_CUE = {
    token: 1 << bit
    for bit, tokens in enumerate(CUES.values())
    for token in tokens.split()
}

_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Node:
    """A block element or text run.

    Cue fields are bitmasks of ``TOKEN_TO_CUE`` values. A page's root is its own parent.
    """

    parent: int
    end: int = 0  # exclusive end index of the subtree
    depth: int = 0
    kind: int = 0  # text runs inherit the kind of their block
    tag_cues: int = 0
    name_cues: int = 0
    all_cues: int = 0  # cues of this node and all its ancestors
    inner_cues: int = (
        0  # like all_cues, but only up to the nearest node marked as content
    )
    linked: int = 0  # number of characters inside links
    text: str = ""


def parse_pages(pages: Iterable[str]) -> tuple[list[Node], list[int]]:
    """Parse ``pages`` into a flat node list and the offsets that delimit each page."""
    nodes, offsets = [], [0]
    for html in pages:
        parser = _BlockParser(nodes)
        parser.feed(html.removeprefix("\ufeff"))
        parser.close()
        offsets.append(len(nodes))
    return nodes, offsets


def _extract_attribute_cues(attributes: dict[str, str]) -> int:
    attr_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    tokens = [
        token.lower()
        for token in _TOKEN.findall(MODIFIER_CLASS_PATTERN.sub("", attr_text))
    ]
    tokens += [part for token in tokens for part in COMPOUND_CUE_PATTERN.findall(token)]
    return sum({TOKEN_TO_CUE.get(token, 0) for token in tokens})


@dataclass
class _OpenElement:
    tag: str
    node: int  # index of the element's own block node, or of its enclosing block
    is_hidden: bool


class _BlockParser(HTMLParser):
    """Parser that appends one page's nodes to ``nodes`` and closes any unclosed elements."""

    def __init__(self, nodes: list[Node]):
        super().__init__()
        self._nodes = nodes
        self._run = []
        self._linked = 0
        self._open = [_OpenElement("", len(nodes), False)]
        # Indices into the open-element stack, for block elements and for each tag.
        self._blocks = [0]
        self._places = defaultdict(list, {"": [0]})
        nodes.append(Node(parent=len(nodes)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].is_hidden:
                self._end_run()
            return
        while tag in TAG_TO_KIND and self._open[
            self._blocks[-1]
        ].tag in IMPLIED_END_TAGS.get(tag, {"p"}):
            self._close_from(self._blocks[-1])

        attributes = (
            {}
            if tag in ("html", "body")
            else {name: value or "" for name, value in attrs}
        )
        node = self._open[-1].node
        cues = _extract_attribute_cues(attributes) if attributes else 0
        is_hidden = (
            self._open[-1].is_hidden or tag in SKIPPED_TAGS or "hidden" in attributes
        )
        is_hidden |= bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        # Treat boilerplate between blocks as its own block, regardless of tag.
        is_standalone = not self._run and self._nodes[node].kind <= TAG_TO_KIND["main"]
        if tag in TAG_TO_KIND or cues > TOKEN_TO_CUE["content"] and is_standalone:
            self._blocks.append(len(self._open))
            if not is_hidden:
                self._end_run()
                node = self._add(
                    node, TAG_TO_KIND.get(tag, 0), TOKEN_TO_CUE.get(tag, 0), cues
                )
        self._places[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, node, is_hidden))

    def handle_endtag(self, tag: str) -> None:
        """Close the matching element, unless it is inline, visible and contains an open block."""
        for stack_idx in self._places[tag][-1:]:
            if (
                tag in TAG_TO_KIND
                or self._open[stack_idx].is_hidden
                or stack_idx >= self._blocks[-1]
            ):
                self._close_from(stack_idx)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden and (self._run or not data.isspace()):
            self._run.append(data)
            self._linked += len(data) if self._places["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class can raise on it."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._close_from(0)

    def _close_from(self, stack_idx: int) -> None:
        while len(self._open) > stack_idx:
            element = self._open[-1]
            if self._blocks[-1] == len(self._open) - 1:
                self._blocks.pop()
                if not element.is_hidden:
                    self._end_run()
                    self._nodes[element.node].end = len(self._nodes)
            self._places[element.tag].pop()
            self._open.pop()

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            block_idx = self._open[-1].node
            caption_match = CAPTION_PATTERN.fullmatch(text)
            kind, cue = self._nodes[block_idx].kind, 0
            if caption_match and kind != TAG_TO_KIND["td"]:
                cue = TOKEN_TO_CUE[caption_match.lastgroup]
                self._name_box(block_idx, cue)
            text_node = self._nodes[self._add(block_idx, kind, 0, cue)]
            text_node.text, text_node.linked = text, self._linked
        self._run, self._linked = [], 0

    def _name_box(self, block_idx: int, cue: int) -> None:
        """Propagate a leading heading's caption cue to its container, if that has no cues."""
        heading = self._nodes[block_idx]
        container = self._nodes[heading.parent]
        has_no_cues = not container.tag_cues | container.name_cues
        if (
            heading.kind == TAG_TO_KIND["h2"]
            and heading.parent == block_idx - 1
            and has_no_cues
        ):
            container.name_cues = cue
            for node in (container, heading):
                node.all_cues, node.inner_cues = (
                    node.all_cues | cue,
                    node.inner_cues | cue,
                )

    def _add(self, parent_idx: int, kind: int, tag_cues: int, name_cues: int) -> int:
        parent = self._nodes[parent_idx]
        own_cues = tag_cues | name_cues
        node_idx = len(self._nodes)
        inner_cues = (
            own_cues
            if own_cues & TOKEN_TO_CUE["content"]
            else own_cues | parent.inner_cues
        )
        cues = tag_cues, name_cues, own_cues | parent.all_cues, inner_cues
        self._nodes.append(
            Node(parent_idx, node_idx + 1, parent.depth + 1, kind, *cues)
        )
        return node_idx
