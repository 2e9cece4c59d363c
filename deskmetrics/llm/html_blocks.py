"""Reading a web page as a tree of blocks, with the features that tell articles from their surroundings."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-zA-Z!?/][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role|aria-label|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Their content is never text of the page.
SKIPPED = {"script", "style", "template", "title", "textarea", "iframe", "svg", "noscript", "select", "object", "canvas", "math"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meta link q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr input embed source track area base param picture".split())
_REPEATED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Names of elements and words of their attributes that models may look at, in a block or around it.
TOKENS = ("article main section div p h ul ol li table td pre blockquote figure nav header footer aside form button "
          "content post entry story body text page title "
          "menu sidebar side bar ad advert advertisement sponsor promo banner notice cookie consent alert popup modal comment reply "
          "respond discussion related recommended share social widget breadcrumb newsletter subscribe login search copyright legal "
          "navigation complementary contentinfo author meta tag").split()
_TOKEN = {token: k for k, token in enumerate(TOKENS)}
SHAPES = ("is_text depth characters page_share text_per_tag link_share punctuation digits children siblings place_among_siblings "
          "place_in_page sibling_mean heading_before").split()
FEATURES = len(TOKENS) + len(SHAPES)


class Page(NamedTuple):
    """Blocks in page order: parent number (-1: none), text (None for elements), and a row of features each."""

    parents: list[int]
    texts: list[str | None]
    features: np.ndarray


def read_page(source: str | None) -> Page:
    """The blocks of a page. Unclosed, misplaced and cut-off tags are taken as browsers do, roughly."""
    source = source or ""
    parents, texts, tokens, links, tags = [-1], [None], [0], [0], ["body"]
    open_blocks, run, linked, in_link, at = [0], [], 0, False, 0

    def end_text() -> None:
        nonlocal linked
        if run and (text := " ".join(html.unescape("".join(run)).split())):
            parents.append(open_blocks[-1])
            texts.append(text)
            tokens.append(tokens[open_blocks[-1]])
            links.append(min(linked, len(text)))
            tags.append("")
        run.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            run.append(text)
            linked += in_link * len(text)

    while (m := _MARKUP.search(source, at)) is not None:
        add(source[at : m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag in SKIPPED:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(source, at)
                at = end.end() if end else len(source)
        elif tag == "br":
            run.append(" ")
        elif tag == "a":
            in_link = not m[1]
        elif tag in INLINE:
            continue
        else:
            end_text()
            if m[1]:
                k = next((k for k in range(len(open_blocks) - 1, 0, -1) if tags[open_blocks[k]] == tag), 0)
                if k:
                    del open_blocks[k:]
                continue
            if tag in ("html", "head", "body"):
                continue
            if tags[open_blocks[-1]] == "p":
                open_blocks.pop()
            while len(open_blocks) > 1 and tags[open_blocks[-1]] in _REPEATED.get(tag, ()):
                open_blocks.pop()
            own = {"h" if re.fullmatch("h[1-6]", tag) else tag}
            for value in _ATTRIBUTE.findall(m[3]):
                own.update(word.lower() for word in _WORD.findall(value))
            seen = tokens[open_blocks[-1]]
            for word in own:
                if (k := _TOKEN.get(word, _TOKEN.get(word.removesuffix("s")))) is not None:
                    seen |= 1 << k
            parents.append(open_blocks[-1])
            texts.append(None)
            tokens.append(seen)
            links.append(0)
            tags.append(tag)
            if tag != "hr" and not m[3].endswith("/"):
                open_blocks.append(len(parents) - 1)
    add(source[at:])
    end_text()
    return Page(parents, texts, _features(parents, texts, tokens, links, tags))


def _features(parents: list[int], texts: list[str | None], tokens: list[int], links: list[int], tags: list[str]) -> np.ndarray:
    n = len(parents)
    chars, linked, inner = [len(x or "") for x in texts], list(links), [1] * n
    stops = [sum(map(x.count, ".,;:!?")) if x else 0 for x in texts]
    depth, children, place, before = [0] * n, [0] * n, [0] * n, [0] * n
    heading = start = 0
    for k in range(1, n):
        up = parents[k]
        depth[k], place[k], before[k] = depth[up] + 1, children[up], start
        children[up] += 1
        start += chars[k]
    for k in range(n - 1, 0, -1):
        for sums in (chars, linked, inner, stops):
            sums[parents[k]] += sums[k]
    up = np.array([0, *parents[1:]])
    chars, linked, inner, stops, depth, children, place, before = np.array([chars, linked, inner, stops, depth, children, place, before], float)
    is_text = np.array([x is not None for x in texts])
    digits = np.array([sum(map(x.count, "0123456789")) / len(x) if x else 0 for x in texts])
    heading = np.cumsum([tag in ("h1", "h2") for tag in tags]) > 0
    page = max(chars[0], 1)
    shapes = [is_text, depth, np.log1p(chars), chars / page, np.log1p(chars / inner), linked / np.maximum(chars, 1), stops / np.maximum(chars, 1),
              digits, np.log1p(children), np.log1p(children[up]), place / np.maximum(children[up], 1), before / page,
              np.log1p(chars[up] / np.maximum(children[up], 1)), heading]
    packed = np.frombuffer(b"".join(x.to_bytes(16, "little") for x in tokens), np.uint8).reshape(n, 16)
    return np.hstack([np.unpackbits(packed, axis=1, bitorder="little")[:, : len(TOKENS)], np.stack(shapes, axis=1)]).astype(np.float32)
