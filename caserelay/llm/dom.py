"""Parse a batch of HTML pages into DOM trees stored as flat arrays, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np

# Bit flags for the cues derived from an element's tag and attributes.
ARTICLE, NAMED_CONTENT, BOILERPLATE, HEADER, HIDDEN, HEADLINE, MAIN = (
    1 << bit for bit in range(7)
)
SUBHEADING, CODE, NAMED_INLINE, NAMED_PART, ANCHOR = (1 << bit for bit in range(7, 12))

# Raw text elements hold no page text, void elements have no end tag, and block elements end a line.
_RAW_TEXT_TAGS = "script style title textarea noscript template iframe".split()
_VOID_TAGS = set(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Open elements that a start tag implicitly closes, in order, after closing any open paragraph.
_IMPLIED_END_TAGS = {
    "li": [{"li"}],
    "dt": [{"dt", "dd"}],
    "dd": [{"dt", "dd"}],
    "td": [{"td", "th"}],
    "th": [{"td", "th"}],
    "tr": [{"td", "th"}, {"tr"}],
}
_TAG_CUES = {
    "article": ARTICLE,
    "main": ARTICLE | MAIN,
    "header": HEADER,
    "h1": HEADLINE,
    "pre": CODE,
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), SUBHEADING),
    **dict.fromkeys("aside dialog footer form menu nav".split(), BOILERPLATE),
    **dict.fromkeys("audio button canvas object select svg video".split(), HIDDEN),
}
# Keywords commonly found in the class, id or role of content and boilerplate elements.
_CONTENT_NAMES = set("article body content entry main post story text".split())
_BOILERPLATE_NAMES = set(
    """ad adbox ads adsense adslot advert advertisement advertising adverts alert announcement aside
    banner breadcrumb breadcrumbs byline comment commentlist comments complementary consent
    contentinfo cookie cookiebar cookies copyright cta dialog disclaimer discussion foot footer gdpr
    legal login logo mainmenu masthead menu menubar meta modal nav navbar navigation newsletter
    notice notification overlay pager pagination paywall popular popup promo rail recommended
    related replies reply respond responses search share sharing side sidebar signup skip social
    sponsor sponsored submenu subscribe tags toolbar topbar trending widget""".split()
)
# Boilerplate keywords that mark an ad even inline, and those not expected in a heading-derived id.
_ADVERT_NAMES = set(
    "ad adbox ads adsense adslot advert advertisement promo sponsored".split()
)
_TECHNICAL_NAMES = _ADVERT_NAMES | set(
    """breadcrumb breadcrumbs byline comment commentlist comments cookie cookiebar cta footer login
    mainmenu masthead menubar modal nav navbar newsletter pager pagination paywall popup replies
    respond sidebar signup submenu subscribe toolbar topbar widget""".split()
)
_TABLE_PARTS = set("td th thead tr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/$""")
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class DomForest:
    """DOM nodes in document order: page roots, block elements, elements with cues and text nodes.

    Text nodes are leaves, and those with the same ``block`` id belong on one line. Nesting depth is
    unlimited, and a traversal takes one vectorized step per tree level.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        nodes: list[tuple] = []
        for html in pages:
            _parse_page(html, nodes)
        parent, depth, cues, self.text, block, link_chars, links = zip(*nodes)
        self.parent = np.array(parent)
        self.cues = np.array(cues)
        self.block = np.array(block)
        self.link_chars = np.array(link_chars)
        self.links = np.array(links)
        self.chars = np.array([len(text.strip()) for text in self.text])
        self.is_text = self.block >= 0
        self.page = np.cumsum(self.parent < 0) - 1
        level_order = np.argsort(depth, kind="stable")
        self.roots, *self.levels = np.split(
            level_order, np.cumsum(np.bincount(depth))[:-1]
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node's subtree."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes selected by ``mask`` and all their descendants."""
        mask = mask.copy()
        for level in self.levels:
            mask[level] |= mask[self.parent[level]]
        return mask

    def lines(self, mask: np.ndarray) -> Iterator[tuple[list[int], str]]:
        """Yield each block's selected text nodes and their text, with whitespace collapsed."""
        blocks: dict[int, list[int]] = {}
        for node in np.flatnonzero(self.is_text & (mask | (self.chars == 0))).tolist():
            blocks.setdefault(self.block[node], []).append(node)
        for nodes in blocks.values():
            if words := "".join(self.text[node] for node in nodes).split():
                yield nodes, " ".join(words)

    def texts(self, mask: np.ndarray) -> list[str]:
        """Return the text of each page's selected nodes, one line per block."""
        pages = [[] for _ in self.roots]
        for nodes, line in self.lines(mask):
            pages[self.page[nodes[0]]].append(line)
        return ["\n".join(lines) for lines in pages]


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (text, is_end_tag, tag, attributes) for each text segment and the tag following it."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        text = html[pos : markup.start()]
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if (
            tag in _RAW_TEXT_END_PATTERNS
            and not closing_slash
            and not attributes.endswith("/")
        ):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            pos = end_match.start() if end_match else len(html)
            tag = ""
        yield text, bool(closing_slash), tag, attributes
    yield html[pos:], False, "br", ""


def _parse_page(html: str, nodes: list[tuple]) -> None:
    """Append a page's nodes as (parent, depth, cues, text, block, link_chars, links) tuples."""
    block = len(nodes)
    # Stack of open elements as (tag, node, stack index of the innermost block), and indices by tag.
    stack = [("", len(nodes), 0)]
    open_by_tag = defaultdict(list)
    nodes.append((-1, 0, 0, "", -1, 0, 0))
    text_buffer, link_lengths = [], []

    def flush_text() -> None:
        if text_buffer:
            parent = stack[-1][1]
            nodes.append(
                (
                    parent,
                    nodes[parent][1] + 1,
                    0,
                    "".join(text_buffer),
                    block,
                    sum(link_lengths),
                    len(link_lengths),
                )
            )
            text_buffer.clear()
            link_lengths.clear()

    def close_element(tags: set[str], across_blocks: bool) -> None:
        """Close the innermost open element in ``tags``, if any, along with its open descendants."""
        stack_idx = max(
            (open_by_tag[tag][-1] for tag in tags if open_by_tag[tag]), default=0
        )
        if stack_idx and (across_blocks or stack[-1][2] <= stack_idx):
            if stack[stack_idx - 1][1] != stack[-1][1]:
                flush_text()
            while len(stack) > stack_idx:
                open_by_tag[stack.pop()[0]].pop()

    for text, is_end_tag, tag, attributes in _tokenize_html(html):
        if text:
            text_buffer.append(unescape(text))
            if open_by_tag["a"]:
                link_lengths.append(len(text_buffer[-1].strip()))
        if tag in _BLOCK_TAGS:
            flush_text()
            block = len(nodes)
        if is_end_tag:
            close_element({tag}, across_blocks=tag in _BLOCK_TAGS)
            continue
        if tag in _BLOCK_TAGS and tag != "br":
            for tags in ({"p"}, *_IMPLIED_END_TAGS.get(tag, ())):
                close_element(tags, across_blocks=False)
        is_empty = tag in _VOID_TAGS or _SELF_CLOSING.search(attributes)
        if tag and not is_empty:
            node = stack[-1][1]
            cues = _get_element_cues(tag, attributes)
            if cues or tag in _BLOCK_TAGS:
                flush_text()
                nodes.append((node, nodes[node][1] + 1, cues, "", -1, 0, 0))
                node = len(nodes) - 1
            open_by_tag[tag].append(len(stack))
            stack.append(
                (tag, node, len(stack) if tag in _BLOCK_TAGS else stack[-1][2])
            )


def _get_element_cues(tag: str, attributes: str) -> int:
    cues = _TAG_CUES.get(tag, 0)
    for name, value in _ATTRIBUTE.findall(
        "" if tag in ("html", "body") else attributes
    ):
        name = name.lower()
        if name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            cues |= HIDDEN
        elif name in ("class", "id", "role", "itemprop"):
            words = {word.lower() for word in _NAME_WORD.findall(value)}
            if words & _BOILERPLATE_NAMES:
                cues |= _get_name_cue(tag, name, words)
            elif "header" in words:
                cues |= (
                    NAMED_PART if tag in _TABLE_PARTS or cues & SUBHEADING else HEADER
                )
            elif words & _CONTENT_NAMES and tag in _BLOCK_TAGS:
                cues |= NAMED_CONTENT
    return cues


def _get_name_cue(tag: str, attribute: str, words: set[str]) -> int:
    """Classify a boilerplate-like name, which may only be inline styling or a section anchor."""
    if tag not in _BLOCK_TAGS:
        return BOILERPLATE if words & _ADVERT_NAMES else NAMED_INLINE
    if attribute != "id":
        return BOILERPLATE
    if _TAG_CUES.get(tag) in (HEADLINE, SUBHEADING):
        return BOILERPLATE if words <= _TECHNICAL_NAMES else NAMED_PART
    return BOILERPLATE if words & _TECHNICAL_NAMES else ANCHOR
