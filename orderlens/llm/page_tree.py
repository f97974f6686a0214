"""HTML pages as trees of blocks, with the figures by which a model tells articles from the rest."""

from __future__ import annotations

import re
from html import unescape

import numpy as np

#: Quotes enclose a value only right behind its equals sign and if they are closed; others are plain characters.
_ATTRIBUTES = r"""(?:[\s/]+|[^\s/>][^\s/>=]*+(?:\s*=\s*+(?:"[^"]*"|'[^']*'|[^\s>]+)?)?)*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page. The head is none of them: its end tag may be
#: missing, and text that stands in it outside these elements belongs to the body.
SILENT = frozenset("script style template title textarea noscript iframe svg select button object audio video canvas annotation datalist".split())
#: Of these, the ones in which markup is plain characters.
RAW = frozenset("script style title textarea iframe noscript".split())
#: Block elements by what they usually are; all other elements are part of the text around them.
KINDS = {
    "paragraph": "p",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "group": "div section center details summary body html",
    "article": "article main",
    "navigation": "nav",
    "aside": "aside dialog",
    "header": "header",
    "footer": "footer address",
    "form": "form fieldset legend label",
    "quote": "blockquote pre figure figcaption",
}
BLOCKS = {tag: kind for kind, tags in enumerate(KINDS.values()) for tag in tags.split()}
#: What a new element closes if it is open: (tags, up to the nearest of).
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Words in class, id and role that speak for the article, and against it.
FOR = frozenset("article articlebody body content entry main post prose story text".split())
AGAINST = frozenset(
    "ad ads adsense advert advertisement alert archive author avatar banner bar breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright discussion disqus feedback footer form gdpr header login masthead menu meta metadata modal "
    "nav navbar navigation newsletter notice pager pagination popup promo promoted promotion recommended related replies reply responses rss "
    "search share sharing sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar trending widget widgets".split()
)

FIGURES = [
    *KINDS, "words_for", "words_against", "above_for", "above_against", "above_kind_against", "own_chars", "chars", "link_share", "chars_per_block",
    "marks", "depth", "siblings", "place", "same_siblings", "page_share", "page_place",
]


class PageTree:
    """A page's blocks in page order: each one's descendants follow it, up to its end.

    runs: the page's text as (block, text), text broken wherever the block changes.
    """

    def __init__(self, html: str):
        self.parent, self.end, self.kind, self.depth = [-1], [0], [BLOCKS["html"]], [0]
        self.words, self.above = [(0, 0)], [(0, 0, 0)]
        self.runs: list[tuple[int, str]] = []
        self.links: list[tuple[int, int]] = []
        self._read(html)
        self.end[0] = len(self.parent)

    def _read(self, html: str) -> None:
        stack: list[tuple[str, int]] = [("html", 0)]
        block, silent, linked, at = 0, 0, 0, 0
        texts: list[str] = []

        def flush() -> None:
            if texts:
                text = "".join(texts)
                if text and not text.isspace():
                    self.runs.append((block, unescape(text)))
                texts.clear()

        def pop(depth: int) -> None:
            nonlocal block, silent, linked
            flush()
            while len(stack) > depth:
                tag, node = stack.pop()
                if node >= 0:
                    self.end[node] = len(self.parent)
                silent -= tag in SILENT
                linked -= tag == "a"
            block = next(node for _, node in reversed(stack) if node >= 0)

        while token := _TOKEN.search(html, at):
            if token.start() > at and not silent:
                texts.append(html[at : token.start()])
                if linked:
                    self.links.append((block, token.start() - at))
            at = token.end()
            closing, name, attributes, ended = token.groups()
            if not name or not ended:
                continue
            tag = name.lower()
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth and (tag in BLOCKS or all(t not in BLOCKS for t, _ in stack[depth:])):
                    if tag in BLOCKS:
                        pop(depth)
                    else:
                        for t, _ in stack[depth:]:
                            silent -= t in SILENT
                            linked -= t == "a"
                        del stack[depth:]
                continue
            if tag in VOID:
                if tag in ("br", "hr"):
                    texts.append(" ")
                continue
            if tag in BLOCKS:
                if tag in _CLOSES:
                    own, limits = _CLOSES[tag]
                    for i in range(len(stack) - 1, 0, -1):
                        if stack[i][0] in own:
                            pop(i)
                            break
                        if stack[i][0] in limits:
                            break
                else:
                    depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == "p"), 0)
                    if depth:
                        pop(depth)
                flush()
                stack.append((tag, self._add(block, tag, attributes)))
                block = stack[-1][1]
            else:
                stack.append((tag, -1))
                silent += tag in SILENT
                linked += tag == "a"
                if tag in RAW:
                    close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
                    at = close.start() if close else len(html)
        if at < len(html) and not silent:
            texts.append(html[at:])
        pop(1)

    def _add(self, block: int, tag: str, attributes: str) -> int:
        good = bad = 0
        for values in _ATTRIBUTE.findall(attributes) if attributes else ():
            for word in _WORD.findall("".join(values).lower()):
                good += word in FOR
                bad += word in AGAINST
        above, words, kind = self.above[block], self.words[block], self.kind[block]
        self.parent.append(block)
        self.end.append(len(self.parent))
        self.kind.append(BLOCKS[tag])
        self.depth.append(self.depth[block] + 1)
        self.words.append((good, bad))
        self.above.append((above[0] + words[0], above[1] + words[1], above[2] + (kind in _KINDS_AGAINST)))
        return len(self.parent) - 1


_KINDS_AGAINST = {list(KINDS).index(k) for k in ("navigation", "aside", "footer", "form")}


def figures(page: PageTree) -> np.ndarray:
    """One row of FIGURES per block."""
    n = len(page.parent)
    parent, end, kind = np.array(page.parent), np.array(page.end), np.array(page.kind)
    own, marks, links = np.zeros(n), np.zeros(n), np.zeros(n)
    for block, text in page.runs:
        own[block] += len(text)
        marks[block] += text.count(",") + text.count(".")
    for block, size in page.links:
        links[block] += size
    at = np.arange(n)

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[at]

    chars, filled = below(own), below(own > 0)
    siblings = np.bincount(parent + 1, minlength=n + 1)
    first = np.full(n + 1, n)
    np.minimum.at(first, parent + 1, at)
    alike = (parent + 1) * len(KINDS) + kind
    total = max(chars[0], 1)
    before = np.concatenate([[0], np.cumsum(own)])[at]
    words, above = np.array(page.words).reshape(n, 2), np.array(page.above).reshape(n, 3)
    columns = [
        *(kind == k for k in range(len(KINDS))), *np.minimum(words, 3).T, *np.minimum(above, 3).T, np.log1p(own), np.log1p(chars),
        below(links) / np.maximum(chars, 1), chars / np.maximum(filled, 1), below(marks) / np.maximum(chars, 1) * 100, np.minimum(page.depth, 20),
        siblings[parent + 1], (at - first[parent + 1]) / n, np.bincount(alike)[alike] / siblings[parent + 1], chars / total, before / total,
    ]
    return np.stack([np.asarray(c, np.float64) for c in columns], axis=1)
