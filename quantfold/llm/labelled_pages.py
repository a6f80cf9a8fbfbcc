"""Labelled web pages to train main-text extraction on.

The pages are put together from common layouts.  Each part below is one piece of
markup with ``{}`` for text and says whether that text belongs to the article.
The text is filler made up for training; only its shape matters.
"""

from __future__ import annotations

import random

BEFORE = [
    '<nav><ul><li><a href="/">{s}</a></li><li><a href="/a">{s}</a></li><li><a href="/b">{s}</a></li></ul></nav>',
    '<header><div class="logo">{s}</div><div class="menu"><a href="/">{s}</a> <a href="/x">{s}</a></div></header>',
    '<div id="header"><h2><a href="/">{s}</a></h2></div><div class="navbar"><ul><li><a href="/n">{s}</a></li><li><a href="/m">{s}</a></li></ul></div>',
    '<div class="cookie-notice">{l} <button>{s}</button></div>',
    '<div class="ad">{l}</div>',
    '<div class="banner advert">{m}</div>',
    '<form class="search"><label>{s}</label><input name="q"><button>{s}</button></form>',
    '<div class="breadcrumb"><a href="/">{s}</a> &gt; <a href="/c">{s}</a></div>',
]
AFTER = [
    "<footer>&copy; {m}</footer>",
    '<div id="footer"><p>&copy; {m}</p><ul><li><a href="/t">{s}</a></li><li><a href="/p">{s}</a></li></ul></div>',
    '<aside class="sidebar"><h3>{s}</h3><ul><li><a href="/r">{m}</a></li><li><a href="/q">{m}</a></li></ul></aside>',
    '<div class="related"><h3>{s}</h3><p><a href="/r">{m}</a></p></div>',
    '<section id="comments" class="comments"><h3>{s}</h3><div class="comment"><p>{l}</p></div><div class="comment"><p>{m}</p></div></section>',
    '<div class="newsletter"><form><p>{m}</p><input type="email"><button>{s}</button></form></div>',
    '<div class="ad">{l}</div>',
    '<div class="share"><a href="#">{s}</a> <a href="#">{s}</a></div>',
]
INSIDE = ["<p>{l}</p>", "<p>{l}</p>", "<p>{m}</p>", "<p>{s}.</p>", "<h2>{m}</h2>", "<ul><li>{m}</li><li>{l}</li></ul>", "<blockquote>{l}</blockquote>", "<p><b>{m}<br><p>{l}</p>", "<pre>{l}</pre>", "<table><tr><td>{s}</td><td>{m}</td></tr></table>"]
BETWEEN = ['<div class="ad">{m}</div>', '<aside>{m}</aside>', '<div class="share"><a href="#">{s}</a></div>', '<form><input><button>{s}</button></form>']
FRAMES = [
    ("<article>", "</article>"), ("<main><article>", "</article></main>"), ('<div class="content">', "</div>"), ('<div id="main-content"><div class="post-body">', "</div></div>"),
    ("<main>", "</main>"), ('<div class="article-text">', "</div>"), ('<section class="entry">', "</section>"), ("<div>", "</div>"),
]


def labelled_pages(count: int = 600, seed: int = 1) -> list[list[tuple[str, bool]]]:
    """Pages as lists of (markup, belongs to the article)."""
    chance = random.Random(seed)

    def text(low: int, high: int) -> str:
        words = ["".join(chance.choice("aeioulnrst") for _ in range(chance.randint(1, 9))) for _ in range(chance.randint(low, high))]
        marks = [w + ("." if chance.random() < 0.12 else "," if chance.random() < 0.06 else "") for w in words]
        return " ".join(marks).capitalize()

    def fill(part: str) -> str:
        for mark, (low, high) in (("{s}", (1, 3)), ("{m}", (3, 14)), ("{l}", (10, 90))):
            while mark in part:
                part = part.replace(mark, text(low, high), 1)
        return part

    pages = []
    for _ in range(count):
        opening, closing = chance.choice(FRAMES)
        page = [(fill(p), False) for p in chance.sample(BEFORE, chance.randint(1, 4))]
        page += [(opening, True), (fill("<h1>{m}</h1>"), True)]
        for _ in range(chance.randint(1, 12)):
            page.append((fill(chance.choice(INSIDE)), True))
            if chance.random() < 0.06:
                page.append((fill(chance.choice(BETWEEN)), False))
        page += [(closing, True), *((fill(p), False) for p in chance.sample(AFTER, chance.randint(1, 4)))]
        pages.append(page)
    return pages
