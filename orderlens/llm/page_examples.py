"""Example pages of known layout that teach a model which blocks are the article.

The pages are drawn from a small grammar: usual page furniture around an article, under the
element names and class names that web sites use. Their words are random letters, so nothing
about a language is learnt.
"""

from __future__ import annotations

import random

#: Stands before each stretch of article text, so that its blocks can be labelled.
MARK = "\ue000"

_ARTICLES = [
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>', '<div id="main-content"><div>{}</div></div>',
    '<div class="post"><div class="entry-content">{}</div></div>', '<article class="post hentry">{}</article>', '<section class="story">{}</section>', "<div>{}</div>",
    '<div class="wrapper"><div class="article-body">{}</div></div>', "<table><tr><td>{}</td></tr></table>", '<div id="content" role="main">{}</div>', "<section>{}</section>",
]
_BEFORE = [
    "<nav>{links}</nav>", "<header>{short}{links}</header>", '<div class="menu">{links}</div>', '<div id="header">{short}{links}</div>', '<ul class="breadcrumb">{items}</ul>',
    '<div class="ad">{text}</div>', '<div class="advert banner">{text}</div>', '<div class="cookie-notice">{text}<button>ok</button></div>', '<div role="alert" class="notice">{text}</div>',
    '<form class="search"><label>{short}</label><input name="q"></form>', '<aside class="sidebar">{links}{text}</aside>', "<div>{links}</div>", '<div class="topbar">{short}</div>',
]
_AFTER = [
    "<footer>{short}</footer>", "<footer>{links}{text}</footer>", '<div class="footer">{short}{links}</div>', '<section class="comments"><h3>{short}</h3>{comments}</section>',
    '<div id="comments">{comments}</div>', '<ol class="comment-list">{replies}</ol>', '<aside>{text}{links}</aside>', '<div class="sidebar widget">{text}{links}</div>', '<div class="related">{teasers}</div>',
    '<div class="share social">{links}</div>', '<form id="newsletter"><p>{text}</p><input type="email"></form>', '<div class="sponsored">{text}</div>', '<div class="ad">{text}</div>', '<aside class="promo">{teasers}</aside>',
    '<div class="author-bio">{text}</div>', '<div class="disclaimer notice">{text}</div>',
]


class _Writer:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        draw = self.draw
        text = [("".join(draw.choices("abcdefghijklmnoprstuvé", k=draw.randint(1, 11)))) for _ in range(draw.randint(low, high))]
        for i in range(0, len(text), draw.randint(6, 18)):
            text[i - 1] += draw.choice(".,.")
        return " ".join(text).capitalize() + draw.choice(["", ".", ".", "."])

    def many(self, pattern: str, low: int, high: int, words: tuple[int, int]) -> str:
        return "".join(pattern.replace("{}", self.words(*words)) for _ in range(self.draw.randint(low, high)))

    def furniture(self, pattern: str) -> str:
        parts = {
            "links": lambda: "<ul>" + self.many('<li><a href="/x">{}</a></li>', 2, 9, (1, 3)) + "</ul>",
            "items": lambda: self.many('<li><a href="/x">{}</a></li>', 2, 5, (1, 2)),
            "short": lambda: self.words(1, 16),
            "text": lambda: self.draw.choice(["{}", "<p>{}</p>", "<p>{}</p><p>{}</p>"]).replace("{}", self.words(3, 45)),
            "comments": lambda: self.many(self.draw.choice(['<div class="comment"><b>x</b><p>{}</p></div>', "<div><p>{}</p></div>"]), 1, 7, (4, 90)),
            "replies": lambda: self.many("<li><p>{}</p></li>", 1, 7, (4, 90)),
            "teasers": lambda: self.many('<div><h4><a href="/x">{}</a></h4><p>{}</p></div>', 1, 5, (4, 25)),
        }
        for name, part in parts.items():
            if f"{{{name}}}" in pattern:
                pattern = pattern.replace(f"{{{name}}}", part())
        return pattern

    def article(self) -> str:
        draw = self.draw
        parts = [f"<h1>{MARK}{self.words(2, 14)}</h1>"] if draw.random() < 0.8 else []
        paragraph = draw.choice(["<p>{}</p>"] * 4 + ["<p>{}", "<div>{}</div>", "{}<br><br>"])
        for _ in range(draw.choice([1, 2, 3, 5, 8, 14])):
            kind, text = draw.random(), self.words(*draw.choice([(2, 12), (10, 60), (40, 160), (100, 300)]))
            if kind < 0.75:
                parts.append(paragraph.replace("{}", MARK + text))
            elif kind < 0.82:
                parts.append(f"<h2>{MARK}{self.words(1, 8)}</h2>")
            elif kind < 0.9:
                parts.append("<ul>" + self.many(f"<li>{MARK}{{}}</li>", 2, 7, (2, 25)) + "</ul>")
            elif kind < 0.96:
                parts.append(f"<blockquote>{MARK}{text}</blockquote>")
            else:
                parts.append(self.furniture(draw.choice(['<div class="ad">{text}</div>', '<aside class="related">{teasers}</aside>'])))
        return draw.choice(_ARTICLES).replace("{}", "".join(parts))

    def page(self) -> str:
        draw = self.draw
        before = "".join(self.furniture(p) for p in draw.sample(_BEFORE, draw.randint(0, 4)))
        after = "".join(self.furniture(p) for p in draw.sample(_AFTER, draw.randint(0, 5)))
        body = before + self.article() + after
        if draw.random() < 0.4:
            body = f'<div class="{draw.choice(["page", "container", "wrap", "site"])}">{body}</div>'
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{body}</body></html>"


def example_pages(count: int, seed: int) -> list[str]:
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
