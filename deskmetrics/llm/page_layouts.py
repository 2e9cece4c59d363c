"""Labelled pages to learn from: texts of real pages, laid out anew with known articles and surroundings."""

from __future__ import annotations

import random

#: Marks the article's text in a labelled page; a private character that stands in no text.
MARK = ""

ARTICLES = (
    "<article>{}</article>", '<main><article class="post">{}</article></main>', '<div id="content">{}</div>', "<main>{}</main>",
    '<div class="entry-content">{}</div>', '<div class="page"><div class="story-body">{}</div></div>', "<div><div>{}</div></div>",
    '<section class="article-text">{}</section>', '<div role="main"><section>{}</section></div>',
)
PARTS = ("<p>{}</p>",) * 8 + ("<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>",
                              "<div>{}</div>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<figure><figcaption>{}</figcaption></figure>")
_LINK = '<li><a href="/l">{}</a></li>'
BEFORE = (
    f"<nav><ul>{_LINK * 6}</ul></nav>",
    '<nav><ul><li><a href="/a">{}</a></li><li><a href="/b">{}</a></li></ul></nav>', '<div class="menu"><a href="/">{}</a> <a href="/c">{}</a></div>',
    "<header><p>{}</p></header>", '<div id="header"><h2>{}</h2><p>{}</p></div>', '<div class="cookie-notice"><p>{}</p><button>{}</button></div>',
    '<div class="ad">{}</div>', '<div class="banner promo">{}</div>', '<form class="search"><label>{}</label><button>{}</button></form>',
    '<div class="breadcrumbs"><a href="/">{}</a></div>', '<div class="alert">{}</div>', '<div role="navigation"><ul><li><a href="/x">{}</a></li></ul></div>',
)
AFTER = (
    "<footer>&copy; {}</footer>", '<div id="footer"><p>{}</p><p>{}</p></div>', "<aside><h3>{}</h3><p>{}</p></aside>",
    '<div class="sidebar"><ul><li><a href="/y">{}</a></li></ul><p>{}</p></div>', '<section id="comments"><h3>{}</h3><div class="comment"><p>{}</p></div></section>',
    '<div class="comments"><ul><li><p>{}</p></li><li><p>{}</p></li></ul></div>', '<div class="related"><h3>{}</h3><a href="/z">{}</a></div>',
    '<form action="/go"><p>{}</p><button>{}</button></form>', '<div class="newsletter"><p>{}</p></div>', '<div class="advertisement"><p>{}</p></div>',
    '<div class="share social"><a href="/s">{}</a></div>', '<div class="widget"><p>{}</p></div>', '<div class="copyright">{}</div>',
)


def labelled_page(texts: list[str], seed: int) -> str:
    """A page whose article holds some of ``texts`` in order, marked, among other parts that repeat pieces of them."""
    draw = random.Random(seed)

    def other(kinds: tuple[str, ...], most: int) -> str:
        out = []
        for kind in draw.sample(kinds, draw.randint(1, most)):
            pieces = []
            for _ in range(kind.count("{}")):
                words = draw.choice(texts).split()
                start = draw.randrange(len(words))
                pieces.append(" ".join(words[start : start + draw.choice((1, 3, 10, 40))]))
            out.append(kind.format(*pieces))
        return "".join(out)

    start = draw.randrange(len(texts))
    texts = texts[start : start + draw.choice((1, 2, 5, 12, 30))]
    texts = [" ".join(text.split()[: draw.choice((1, 3, 8, 20, None, None, None))]) for text in texts]
    parts = [draw.choice(PARTS).format(MARK + text) for text in texts]
    if draw.random() < 0.7:
        parts.insert(0, f"<h1>{MARK}{' '.join(texts[0].split()[:10])}</h1>")
    if draw.random() < 0.3:
        parts.insert(draw.randrange(len(parts)) + 1, other(AFTER[4:], 1))
    body = draw.choice(ARTICLES).format("".join(parts))
    return f"<html><body>{other(BEFORE, 4)}{body}{other(AFTER, 4)}</body></html>"
