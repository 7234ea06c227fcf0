"""Parse HTML into trees of block elements with text leaves, and compute per-node features."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Block-level elements, grouped by role.
_BLOCK_TAG_GROUPS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6 hgroup",
    "article",
    "main",
    "html body div section center details summary",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr caption",
    "td th",
    "blockquote pre figure figcaption",
    "header",
    "nav menu aside footer address dialog",
    "form fieldset legend",
)
# Keywords in an element's class, id, role or aria-label that hint at its purpose, grouped by
# meaning. The groups from "footer" onwards also form one combined boilerplate signal.
_HINT_GROUPS = (
    "article content entry main post story text body prose",
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager topbar toolbar tags",
    "header head masthead",
    "footer foot contentinfo copyright legal colophon",
    "sidebar side aside widget rail complementary related popular recommended trending teaser",
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner",
    "cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay",
    "newsletter subscribe signup login search share sharing social",
    "comment comments reply replies responses discussion thread",
)
# Phrases and symbols that are common in page boilerplate.
_BOILERPLATE_PHRASES = (
    "©, cookie, privacy, rights reserved, subscribe, newsletter, advertisement, sponsored, "
    "sign in, sign up, log in, comment, reply, related, share, read more"
).split(", ")
# Elements whose text is not page content, and void elements, which have no content.
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas audio video select textarea "
    "button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("input button select textarea".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(_BLOCK_TAG_GROUPS) for tag in tags.split()
}
_HINT_BIT_BY_WORD = {
    word: 1 << bit for bit, words in enumerate(_HINT_GROUPS) for word in words.split()
}
_TEXT_NODE_KIND = len(_BLOCK_TAG_GROUPS)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# As in browsers, elements nested beyond this depth become siblings. No text is lost.
_MAX_DEPTH = 256

# Fields recorded for each node. All but the first four are summed over subtrees.
_NODE_FIELDS = (
    "parent depth kind hints chars linked sentences furniture controls".split()
)


class _TreeBuilder(HTMLParser):
    """HTML parser that records each node's `_NODE_FIELDS` row and text, in document order."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [[-1, 0, _KIND_BY_TAG["html"], 0, 0, 0, 0, 0, 0]]
        self.texts = [""]
        # Stack of open elements: (tag, node that receives its content, whether it is hidden).
        self._open = [("", 0, False)]
        self._open_tags = Counter()
        self._run, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._open[-1][1]][-1] += 1
        if tag in _KIND_BY_TAG or tag in ("br", "hr"):
            self._end_run()
        if tag in _VOID_TAGS:
            return
        if tag in _KIND_BY_TAG:
            self._end_implied(tag)
        _, node, hidden = self._open[-1]
        hidden = (
            hidden
            or tag in _NON_CONTENT_TAGS
            or (bool(attrs) and _is_hidden(dict(attrs)))
        )
        if tag in _KIND_BY_TAG and not hidden:
            node = self._add(
                _KIND_BY_TAG[tag], _get_hint_bitmask(attrs) if attrs else 0
            )
        self._open.append((tag, node, hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _KIND_BY_TAG:
            self._end_run()
        if self._open_tags[tag]:
            closed_tag = None
            while closed_tag != tag:
                if self._open[-1][0] in _KIND_BY_TAG:
                    self._end_run()
                closed_tag = self._open.pop()[0]
                self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._run.append(data)
            self._linked += len(data) if self._open_tags["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![` as a comment, as HTML does. The base class raises on most such sections."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> None:
        """Flush the remaining text, discarding any unterminated trailing tag or comment."""
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        del self._open[sum(not hidden for _, _, hidden in self._open) :]
        self._end_run()

    def _end_implied(self, tag: str) -> None:
        if self._open_tags["p"] and not (
            self._open[-1][2] and self._open[-1][0] != "p"
        ):
            self.handle_endtag("p")
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1][0])

    def _end_run(self) -> None:
        if not self._run or self._open[-1][2]:
            return
        if text := " ".join("".join(self._run).split()):
            boilerplate = any(map(text.lower().__contains__, _BOILERPLATE_PHRASES))
            counts = (
                len(text),
                min(self._linked, len(text)),
                text[-1] in ".!?。",
                boilerplate,
            )
            self._add(_TEXT_NODE_KIND, 0, text, counts)
        self._run, self._linked = [], 0

    def _add(
        self, kind: int, hints: int, text: str = "", counts: tuple = (0, 0, 0, 0)
    ) -> int:
        parent = self._open[-1][1]
        if self.nodes[parent][1] == _MAX_DEPTH:
            parent = self.nodes[parent][0]
        self.nodes.append([parent, self.nodes[parent][1] + 1, kind, hints, *counts, 0])
        self.texts.append(text)
        return len(self.nodes) - 1


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _get_hint_bitmask(attrs: list) -> int:
    names = (
        value or ""
        for name, value in attrs
        if name in ("class", "id", "role", "aria-label")
    )
    return sum(
        {
            _HINT_BIT_BY_WORD.get(token.lower(), 0)
            for token in _NAME_TOKEN_PATTERN.findall(" ".join(names))
        }
    )


class Forest(NamedTuple):
    """Flattened DOM trees for a batch of pages, with one entry or row per node in document order.

    `levels` lists the nodes at each depth, roots first. Only leaf nodes have non-empty text.
    """

    pages: np.ndarray
    parents: np.ndarray
    levels: list[np.ndarray]
    texts: list[str]
    features: np.ndarray


def group_nodes_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each depth, roots first."""
    return np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )


def subtree_sums(
    values: np.ndarray, parents: np.ndarray, levels: list[np.ndarray]
) -> np.ndarray:
    """Sum `values` over each node and all of its descendants."""
    sums = values.astype(float)
    for level in reversed(levels[1:]):
        np.add.at(sums, parents[level], sums[level])
    return sums


def parse_pages(pages: list[str]) -> Forest:
    """Parse one or more HTML pages, tolerating malformed markup."""
    nodes, texts, node_counts = [], [], []
    for html in pages:
        builder = _TreeBuilder()
        builder.feed(html)
        builder.finish()
        nodes += builder.nodes
        texts += builder.texts
        node_counts.append(len(builder.nodes))
    fields = dict(zip(_NODE_FIELDS, np.array(nodes, np.int64).T))
    page_indices = np.repeat(np.arange(len(pages)), node_counts)
    roots = np.flatnonzero(fields["depth"] == 0)[page_indices]
    parents = roots + np.maximum(fields["parent"], 0)
    levels = group_nodes_by_depth(fields["depth"])
    return Forest(
        page_indices, parents, levels, texts, _features(fields, roots, parents, levels)
    )


def _features(
    fields: dict, roots: np.ndarray, parents: np.ndarray, levels: list
) -> np.ndarray:
    """Build the feature matrix from each node's tag, hints, subtree statistics and position."""
    node = np.arange(len(parents))
    kind = fields["kind"]
    counts = [fields[name] for name in _NODE_FIELDS[4:]] + [
        kind == _TEXT_NODE_KIND,
        kind == _KIND_BY_TAG["h1"],
        node >= 0,
    ]
    sums = subtree_sums(np.column_stack(counts), parents, levels)
    (
        chars,
        link_chars,
        sentences,
        boilerplate,
        controls,
        text_runs,
        titles,
        subtree_size,
    ) = sums.T
    non_link_chars = chars - link_chars

    # Flag boilerplate by tag or hints, except for wrappers that contain an <h1> or all the text.
    is_boilerplate = (kind == _KIND_BY_TAG["nav"]) | (
        fields["hints"] >= _HINT_BIT_BY_WORD["footer"]
    )
    is_boilerplate &= (titles == 0) & (chars < chars[roots])
    in_boilerplate = is_boilerplate.copy()
    for level in levels[1:]:
        in_boilerplate[level] |= in_boilerplate[parents[level]]

    # The core is the element with the most non-link text, directly or in its child paragraphs.
    in_paragraph = (kind[parents] == _KIND_BY_TAG["p"]) | (text_runs[parents] == 1)
    container = np.where(in_paragraph, parents[parents], parents)
    text_score = np.bincount(
        container,
        (fields["chars"] - fields["linked"]) / (1 + 9 * in_boilerplate),
        len(node),
    )
    core = _argmax_per_page(text_score, roots)
    # The title is the last <h1> before or inside the core that has non-link text.
    is_title = (
        (kind == _KIND_BY_TAG["h1"])
        & (node < core + subtree_size[core])
        & (non_link_chars > 0)
    )
    title = _argmax_per_page(np.where(is_title, node, 0), roots)
    contains_core = (node <= core) & (core < node + subtree_size)
    contains_title = is_title[title] & (node <= title) & (title < node + subtree_size)
    in_core = (core < node) & (node < core + subtree_size[core])

    features = [
        np.ones(len(node)),
        np.log1p(chars) / 5,
        np.log1p(chars / np.maximum(text_runs, 1)) / 5,
        np.log1p(text_runs) / 3,
        link_chars / np.maximum(chars, 1),
        link_chars > 0.6 * chars,
        sentences / np.maximum(text_runs, 1),
        boilerplate
        / np.maximum(text_runs, 1)
        / (1 + chars / np.maximum(text_runs, 1) / 200),
        controls > 0,
        non_link_chars / np.maximum(non_link_chars[roots], 1),
        text_score / np.maximum(text_score[core], 1),
        titles > 0,
        contains_title,
        contains_core,
        contains_core & contains_title,
        node == core,
        in_core,
        is_title[title] & (title < node) & (node + subtree_size <= core),
        is_title[title] & (node + subtree_size <= title),
        node >= core + subtree_size[core],
        is_title[title] & (title < node) & contains_title[parents],
        (subtree_size == 2)
        & (kind == np.roll(kind, 2))
        & (parents == np.roll(parents, 2)),
        is_boilerplate,
    ]
    hints = fields["hints"][:, None] >> np.arange(len(_HINT_GROUPS)) & 1
    return np.column_stack(
        [*features, np.eye(_TEXT_NODE_KIND + 1)[kind], hints]
    ).astype(np.float32)


def _argmax_per_page(scores: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """For each node, return the highest-scoring node on its page, taking the first on ties."""
    return np.lexsort((-scores, roots))[roots]
