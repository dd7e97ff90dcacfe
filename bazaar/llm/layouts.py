"""Made-up web pages whose main text is known, to learn page structure from.

The words are nonsense. What matters is the markup: which elements and
attribute names sites put around an article and around everything else, how
long each part is, and how much of it is links.
"""

from __future__ import annotations

import numpy as np

MAIN = "\ue000"

#: Elements and attribute words of the parts around an article, with the kind of content they hold.
SURROUNDINGS = (
    ("nav", "nav navbar menu main-menu navigation primary", "links"),
    ("ul", "menu nav tabs breadcrumb breadcrumbs", "links"),
    ("div", "menu nav navbar topnav toolbar breadcrumbs pagination pager", "links"),
    ("header", "header site-header masthead banner top", "brand"),
    ("div", "header masthead topbar logo banner branding", "brand"),
    ("footer", "footer site-footer bottom colophon", "small"),
    ("div", "footer copyright legal bottom credits", "small"),
    ("aside", "sidebar widget related complementary rail", "teasers"),
    ("div", "sidebar widget related recommended popular trending more-stories", "teasers"),
    ("section", "related recommended newsletter promo", "teasers"),
    ("div", "ad ads advert advertisement sponsored promo banner-ad", "notice"),
    ("aside", "ad advert sponsored", "notice"),
    ("div", "cookie cookies consent gdpr notice popup modal alert subscribe newsletter paywall", "notice"),
    ("section", "cookie-notice consent notice alert", "notice"),
    ("div", "share social sharing follow toolbar", "links"),
    ("form", "search login signup subscribe newsletter contact", "form"),
    ("div", "comments comment-list responses discussion disqus replies", "comments"),
    ("section", "comments discussion reader-comments", "comments"),
    ("ol", "comment-list comments", "comments"),
)
#: The same for what holds an article.
HOLDERS = (
    ("article", "post article story entry hentry"),
    ("main", "main content"),
    ("section", "content article story"),
    ("div", "content article post entry-content story body text main article-body post-content"),
)


class _Page:
    """Writes one page; every choice comes from ``draws``."""

    def __init__(self, draws: np.random.Generator) -> None:
        self.draws = draws

    def words(self, least: int, most: int, mark: str = "") -> str:
        count = int(np.exp(self.draws.uniform(np.log(least), np.log(most + 1))))  # short ones are frequent
        syllables = self.draws.choice(["ka", "lo", "mi", "ren", "su", "ta", "vor", "ne", "be", "shi"], (count, 3))
        said = [("".join(s[: self.draws.integers(1, 4)])) + ("." if self.draws.random() < 0.12 else "," if self.draws.random() < 0.06 else "") for s in syllables]
        return mark + " ".join(said).capitalize() + ("." if count > 6 else "")

    def element(self, tag: str, names: str, inner: str) -> str:
        style = self.draws.random()
        name = self.draws.choice(names.split()) if names else ""
        given = "" if not name or style < 0.12 else f' class="{name}"' if style < 0.8 else f' id="{name}"'
        return f"<{tag}{given}>{inner}</{tag}>"

    def links(self, least: int, most: int) -> str:
        items = [f'<a href="/x">{self.words(1, 3)}</a>' for _ in range(self.draws.integers(least, most + 1))]
        return "".join(f"<li>{a}</li>" for a in items) if self.draws.random() < 0.6 else " | ".join(items)

    def surrounding(self) -> str:
        tag, names, kind = SURROUNDINGS[self.draws.integers(len(SURROUNDINGS))]
        if kind == "links":
            inner = self.links(2, 12)
            inner = f"<ul>{inner}</ul>" if tag != "ul" and inner.startswith("<li>") else inner
        elif kind == "brand":
            inner = f"<h1>{self.words(1, 4)}</h1>" + (f"<p>{self.words(3, 9)}</p>" if self.draws.random() < 0.5 else self.links(2, 6))
        elif kind == "small":
            inner = "© " + self.words(2, 50) + (self.links(0, 8) if self.draws.random() < 0.5 else "")
        elif kind == "teasers":
            inner = "".join(f"<div><h3><a>{self.words(3, 9)}</a></h3><p>{self.words(5, 30)}</p></div>" for _ in range(self.draws.integers(1, 6)))
        elif kind == "notice":
            inner = self.words(3, 45)
            inner = f"<p>{inner}</p><button>{self.words(1, 2)}</button>" if self.draws.random() < 0.4 else inner
        elif kind == "form":
            inner = f"<label>{self.words(1, 4)}</label><input><select><option>{self.words(1, 2)}</option></select><button>{self.words(1, 2)}</button>"
        else:
            inner = "".join(self.element("li" if tag == "ol" else "div", "comment reply response", f"<b>{self.words(1, 2)}</b><p>{self.words(4, 60)}</p>") for _ in range(self.draws.integers(1, 8)))
        return self.element(tag, names, inner)

    def block(self) -> str:
        kind = self.draws.random()
        if kind < 0.72:
            return f"<p>{self.words(3, 200, MAIN)}</p>"
        if kind < 0.8:
            return f"<h2>{self.words(2, 8, MAIN)}</h2>"
        if kind < 0.86:
            return "<ul>" + "".join(f"<li>{self.words(3, 25, MAIN)}</li>" for _ in range(self.draws.integers(2, 7))) + "</ul>"
        if kind < 0.9:
            return f"<blockquote>{self.words(5, 50, MAIN)}</blockquote>"
        if kind < 0.94:
            return "<table>" + "".join(f"<tr><td>{self.words(1, 4, MAIN)}</td><td>{self.words(1, 4, MAIN)}</td></tr>" for _ in range(self.draws.integers(2, 6))) + "</table>"
        if kind < 0.97:
            return f"<pre>{self.words(5, 40, MAIN)}</pre>"
        return f"<div>{self.words(5, 80, MAIN)}</div>"

    def article(self) -> str:
        tag, names = HOLDERS[self.draws.integers(len(HOLDERS))]
        blocks = [self.block() for _ in range(1 + int(self.draws.geometric(0.15)))]
        if self.draws.random() < 0.12:
            blocks = [self.words(8, 200, MAIN)]
        if self.draws.random() < 0.35:
            blocks.insert(int(self.draws.integers(len(blocks) + 1)), self.surrounding())
        title = f"<h1>{self.words(2, 12, MAIN)}</h1>" if self.draws.random() < 0.8 else ""
        if title and self.draws.random() < 0.2:
            title = f"<header>{title}</header>"
        inner = title + "".join(blocks)
        return inner if self.draws.random() < 0.08 else self.element(tag, names, inner)

    def page(self) -> str:
        before, after = ([self.surrounding() for _ in range(self.draws.integers(0, 5))] for _ in range(2))
        inner = self.article()
        for _ in range(int(self.draws.integers(0, 4))):
            inner = self.element("div", "wrapper container page row col inner layout", inner + (self.surrounding() if self.draws.random() < 0.4 else ""))
        return f"<html><body>{''.join(before)}{inner}{''.join(after)}</body></html>"


def example_pages(count: int, seed: int = 0) -> list[str]:
    """Pages in which ``MAIN`` stands before each piece of main text."""
    draws = np.random.default_rng(seed)
    return [_Page(draws).page() for _ in range(count)]
