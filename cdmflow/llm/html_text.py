"""The main text of web pages, found by text and punctuation per tag path."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Comments, elements whose content is no text, other declarations, and tags.
#: No part but a quoted value runs past the next "<", so damaged tags cost no more than whole ones.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg(?![^<>]*/>)|textarea|select|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)|<[!?][^<>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[\s/](?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)?)>",
    re.S | re.I,
)
#: Tags inside a block of text; all others begin a new block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source svg track wbr".split())
#: Tags of running text, so a heading is judged with its paragraphs.
FLOW = set("blockquote dd dl dt h1 h2 h3 h4 h5 h6 p pre".split())
#: Lists and tables, which count as running text unless they mostly hold links.
LISTS = set("caption dl figcaption figure li ol table tbody td tfoot th thead tr ul".split())
#: An open paragraph ends where one of these begins.
ENDS_P = FLOW | set("address article aside details div fieldset figure footer form header hr main menu nav ol section table ul".split())
#: Tags, and words in class, id or role, of what surrounds an article.
ASIDE_TAGS = set("aside button dialog footer form head menu nav".split())
ASIDE = set("alert complementary contentinfo footer masthead menu modal nav navbar navigation notice popup sidebar".split())
#: Words that tell so in any name, as "ad" in "ad-slot", unless the element holds most of the article.
STRONG = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus gdpr newsletter promo related share sharing signup social sponsor sponsored subscribe".split()
)
#: Words that a name of such surroundings may have besides.
PLACE = set(
    "area articles bar block bottom box button buttons container form global items left links list main page posts primary reader readers right secondary section site slot thread top unit user users widget wrapper".split()
)
#: Names of an article that isn't marked by its tag; a header in it is its own.
ARTICLE = set("article content entry main post story".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
#: Weights of a path's neighbours when scores are smoothed, and the share of the best score that makes a path content.
SMOOTH, SHARE = (0.1, 0.8, 0.1), 0.2


def _surrounds(name: str) -> int:
    """Whether a class, id or role names surroundings: 2 if all of it does ("site-footer"), 1 if a strong word does, else 0 ("with-sidebar")."""
    words = set(WORDS.findall(name))
    strong = not words.isdisjoint(STRONG)
    return 2 if (strong or not words.isdisjoint(ASIDE)) and words <= ASIDE | STRONG | PLACE else int(strong)


@dataclass
class Open:
    """An open element: its tag, number, whether it is in an article, and the paths of blocks in it.

    Running text has one kind of leaf for all of an element (``text``); lists of
    links keep their own path (``links``). Inside an article, divisions without
    a name are mere layout and don't count.
    """

    tag: str
    element: int
    in_article: bool
    path: int
    text: int
    links: int


def blocks(html: str) -> tuple[list[tuple[int, str, int, int]], list[tuple[int, str, int]]]:
    """The page's blocks and its elements, both in order.

    A block has the number of its tag path, decoded text with single spaces,
    characters outside links, and element. An element has its parent, its tag,
    and how surely tag or names mark it as surroundings of an article (0 to 2).
    Element 0 is the page.

    Tags may be missing or badly nested: a new block ends an open paragraph, and
    an end tag closes all that was opened inside its element.
    """
    stack, is_open, elements, paths = [Open("", 0, False, 0, 0, 0)], Counter(), [(0, "", 0)], {}
    found, text, linked, in_link, at = [], [], 0, False, 0

    def flush():
        nonlocal text, linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            free = max(0, len(joined) - linked)
            found.append((stack[-1].links if 2 * free < len(joined) else stack[-1].text, joined, free, stack[-1].element))
        text, linked = [], 0

    def close(tag):
        while (last := stack.pop().tag) != tag:
            is_open[last] -= 1
        is_open[tag] -= 1

    for m in TOKEN.finditer(html):
        if m.start() > at:
            text.append(html[at : m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            in_link = not m[2] if tag == "a" else in_link
            if tag == "br":
                text.append(" ")
            continue
        flush()
        in_link = False
        if m[2]:
            if is_open[tag]:
                close(tag)
            continue
        if tag in ENDS_P and is_open["p"]:
            close("p")
        elif tag in ("li", "tr", "td", "dt", "dd") and stack[-1].tag == tag:
            close(tag)
        if tag not in VOID:
            up = stack[-1]
            names = " ".join("".join(n) for n in NAMES.findall(m[4])).lower() if m[4] else ""
            marked = 0 if tag in ("html", "body", "article", "main") else max(map(_surrounds, names.split()), default=0)
            if tag in ASIDE_TAGS or tag == "header" and not up.in_article:
                marked = 2
            elements.append((up.element, tag, marked))
            name = ".".join([tag, *sorted(set(WORDS.findall(names)))])
            tagged = is_open["article"] or is_open["main"]
            path = up.path if tagged and name in ("div", "section") else paths.setdefault((up.path, name), len(paths) + 1)
            flow = tag in FLOW
            stack.append(Open(tag, len(elements) - 1, up.in_article or tag in ("article", "main") or not ARTICLE.isdisjoint(names.split()), path, up.text if flow or tag in LISTS else path, up.links if flow else path))
            is_open[tag] += 1
    text.append(html[at:])
    flush()
    return found, elements


def _sums(elements: list[tuple[int, str, int]], values: list[tuple[int, int]]) -> list[int]:
    """For each element the sum of the values (element, value) in it."""
    size = [0] * len(elements)
    for element, value in values:
        size[element] += value
    for k in range(len(elements) - 1, 0, -1):
        size[elements[k][0]] += size[k]
    return size


def _outside(found: list[tuple[int, str, int, int]], elements: list[tuple[int, str, int]]) -> list[bool]:
    """Whether each element belongs to the article's surroundings.

    An element around the largest article never does, whatever its names say,
    nor does one with most of its text unless all of a name says so. On pages
    without an article, neither does a form or named element with most of the text.
    """
    size = _sums(elements, [(element, free) for _, _, free, element in found])
    articles = [k for k, (_, tag, _) in enumerate(elements) if tag in ("article", "main") and size[k]]
    around, most = set(), size[0]
    if articles:
        k = max(articles, key=size.__getitem__)
        most = size[k]
        while k:
            around.add(k)
            k = elements[k][0]
    out = [False]
    for k, (parent, tag, marked) in enumerate(elements[1:], 1):
        large = 2 * size[k] > most and (marked < 2 or not articles and (tag == "form" or tag not in ASIDE_TAGS))
        out.append(out[parent] or marked > 0 and k not in around and not large)
    return out


def _container(elements: list[tuple[int, str, int]], content: list[int]) -> int:
    """The article around all ``content`` elements, or else the smallest element around them."""
    inside = _sums(elements, [(k, 1) for k in content])
    smallest = max(k for k, n in enumerate(inside) if n == len(content))
    while elements[smallest][1] in FLOW | LISTS:
        smallest = elements[smallest][0]
    k = smallest
    while k and elements[k][1] not in ("article", "main"):
        k = elements[k][0]
    return k or smallest


def main_text(html: str | None) -> str:
    """The blocks on content paths and all others in their container, joined by line breaks.

    A path's score is its text per block times its punctuation per block. Scores
    are smoothed over neighbouring paths; those near the best one are content. So
    is whatever stands in the smallest element around them. Where that is
    the whole page, lists of links may be menus and count only by their path.
    """
    found, elements = blocks(html or "")
    out = _outside(found, elements)
    found = [b for b in found if not out[b[3]]]
    if not found:
        return ""
    paths = {p: k for k, p in enumerate(dict.fromkeys(p for p, _, _, _ in found))}
    at = np.array([paths[p] for p, _, _, _ in found])
    n = np.bincount(at)
    length = np.bincount(at, [free for _, _, free, _ in found]) / n
    marks = np.bincount(at, [len(PUNCTUATION.findall(t)) for _, t, _, _ in found]) / n
    score = np.convolve(length * (1 + marks), SMOOTH)[1:-1]
    keep = score >= SHARE * score.max()
    container = _container(elements, [element for k, (_, _, _, element) in zip(at, found) if keep[k]])
    whole = elements[container][1] in ("", "html", "body")
    inside = [container == 0]
    for k, (parent, _, _) in enumerate(elements[1:], 1):
        inside.append(k == container or inside[parent])
    return "\n".join(t for k, (_, t, free, element) in zip(at, found) if keep[k] or inside[element] and (not whole or 2 * free >= len(t)))


def extract(html: Column) -> Column:
    """Main text of whole pages; null and empty pages give an empty text."""

    @arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return of(html)
