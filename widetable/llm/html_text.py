"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block element becomes a line. Text lengths are summed over a
sliding window of lines; running text lies between a line where the sum surges and the line where
it dives back to nothing. The main text is the heaviest such run and all others in its container.
Lines of menus, notices, forms and the like carry no weight; lines of articles carry more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3  # lines summed on either side of a line's start
SURGE = 80  # characters in a window that mark the start of running text

# Comments, elements without text, and tags with their attributes.
_OTHER = (
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)"
)
_TOKEN = re.compile(_OTHER + r"((?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^>\"'])*+)(>|\Z)", re.I | re.S)
_BROKEN = re.compile(_OTHER + r"([^>]*)(>|\Z)", re.I | re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

# Elements that end a line.
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main "
    "menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out, and that a new element of the same list closes.
_CLOSED_BY_NEXT = frozenset("p li dt dd option tr td th".split())

# Elements that never hold main text, and words in class, id or role that say the same. Names such as
# "no-sidebar" tell of something else on the page.
_ASIDE = frozenset("head title nav aside footer form button select dialog menu".split())
_ASIDE_WORDS = re.compile(
    r"(?:^|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|"
    r"newsletter|subscribe|share|social|related|recommended|sidebar|side|nav\w*|menu|breadcrumbs?|"
    r"pagination|footer|comments?|disqus|replies|reply|discussion|widget|search|"
    r"contentinfo|complementary|alert|toolbar|skip)(?=$|[\s_-])",
    re.I,
)
# These hold a site's header, but inside an article they hold its headline.
_HEADER_WORDS = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?=$|[\s_-])", re.I)
# These may stand in the name of a wrapper that holds the whole page; the other words name a text.
_LAYOUT_WORDS = re.compile(
    r"(?:sidebar|side|widget|banner|nav\w*|menu|search|social|toolbar|skip|header|masthead)\Z", re.I
)
_ARTICLE = ("article", "main")
# Elements that hold the parts of a text together.
_CONTAINERS = frozenset("article main section div td".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Line(NamedTuple):
    """One block's text, the characters of it inside links, and where it stands."""

    text: str
    linked: int
    aside: bool
    article: bool
    heading: bool
    container: int
    title: bool  # the page's first-level heading


class _Element(NamedTuple):
    """An open element and what holds for the text in it. Numbers are 0 where there is none."""

    name: str = ""
    aside: bool = False
    article: int = 0  # the innermost article
    mark: int = 0  # the innermost block whose name speaks of an aside
    container: int = 0


def _summed_up(sizes: Counter[int], parents: list[int]) -> list[int]:
    """For each node the sizes of itself and all below it. A node's parent has a smaller number."""
    out = [sizes[i] for i in range(len(parents))]
    for i in range(len(parents) - 1, 0, -1):
        out[parents[i]] += out[i]
    return out


def _named_asides(
    blocks: list[tuple[str, int, _Element]], articles: list[int], marks: list[int], layout: set[int]
) -> list[bool]:
    """For each marked block whether its text is an aside. ``articles`` has the marked block around
    each article, ``marks`` the one around each marked block; layout words alone mark ``layout``.

    A wrapper may be named like an aside, too. So a name does not count for a block beside which the
    page has less than a tenth as much unlinked text; nor a layout word for a block with most of the
    text that is left then; nor any name around an article that outweighs all text outside asides. If
    hardly any text would be left, layout words do not count at all.
    """
    sizes, in_articles, by_article = Counter(), Counter(), Counter()
    for text, linked, at in blocks:
        if not at.aside:
            size = max(0, len(text) - linked)
            sizes[at.mark] += size
            if at.article:
                in_articles[at.mark] += size
                by_article[at.article] += size
    inside = _summed_up(sizes, marks)
    named = [m not in layout and 10 * (inside[0] - n) >= n for m, n in enumerate(inside)]
    named[0] = False

    def asides() -> list[bool]:
        out = named[:]
        for m in range(1, len(marks)):
            out[m] = out[m] or out[marks[m]]
        return out

    rest = _summed_up(Counter({m: sizes[m] for m, aside in enumerate(asides()) if not aside}), marks)
    for m in layout:
        named[m] = 2 * rest[m] <= rest[0]
    left = lambda sizes: sum(sizes[m] for m, aside in enumerate(asides()) if not aside)
    for article, size in by_article.most_common(1):
        if size > left(sizes):
            mark = articles[article]
            while mark:
                named[mark], mark = False, marks[mark]
    if left(sizes) < SURGE and not left(in_articles):
        named = [x and m not in layout for m, x in enumerate(named)]
    return asides()


def _tokens(html: str) -> Iterator[re.Match]:
    """The markup of a page. From a tag on whose quotes never close, quotes are taken as text."""
    at, pattern = 0, _TOKEN
    while m := pattern.search(html, at):
        if m[3] and not m[5] and pattern is _TOKEN:
            at, pattern = m.start(), _BROKEN
            continue
        yield m
        at = m.end()


def page_lines(html: str) -> tuple[list[Line], list[tuple[int, str]]]:
    """The non-empty text blocks of a page in order, and its containers: the number of the one around
    each and its own name. Containers named alike in the same place are one. Unclosed elements end
    with their parent."""
    blocks: list[tuple[str, int, _Element]] = []
    parts: list[str] = []
    linked = 0
    articles, marks = [0], [0]  # the marked block around each article and around each marked block
    containers: dict[tuple[int, str], int] = {}
    layout: set[int] = set()
    stack = [_Element()]
    opened = Counter()  # elements in the stack by name

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append((text, linked, stack[-1]))
            parts.clear()
        linked = 0

    at, in_link = 0, False
    for m in _tokens(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            if in_link:
                linked += len(unescape(html[at : m.start()]))
        at = m.end()
        if not m[3]:
            continue
        name, closing = m[3].lower(), bool(m[2])
        if name == "br":
            parts.append(" ")
            continue
        if name == "a":
            in_link = not closing
        if name not in _BLOCKS:
            continue
        flush()
        if name in _VOID:
            continue
        if closing:
            while opened[name]:
                ended = stack.pop().name
                opened[ended] -= 1
                if ended == name:
                    break
            continue
        if name in _CLOSED_BY_NEXT and stack[-1].name == name:
            opened[stack.pop().name] -= 1
        _, aside, article, mark, container = stack[-1]
        named = " ".join(x.strip("\"'") for x in _ATTRIBUTE.findall(m[4])) if m[4] else ""
        if name in _ARTICLE:
            articles.append(mark)
            article = len(articles) - 1
        elif name not in ("html", "body"):
            aside = aside or name in _ASIDE or not article and name == "header"
            words = _ASIDE_WORDS.findall(named) + ([] if article else _HEADER_WORDS.findall(named))
            if words:
                marks.append(mark)
                mark = len(marks) - 1
                if all(map(_LAYOUT_WORDS.search, words)):
                    layout.add(mark)
        if name in _CONTAINERS:
            key = (container, name if name in _ARTICLE else f"{name} {named}")
            container = containers.setdefault(key, len(containers) + 1)
        stack.append(_Element(name, aside, article, mark, container))
        opened[name] += 1
    if at < len(html):
        parts.append(html[at:])
    flush()
    asides = _named_asides(blocks, articles, marks, layout)
    lines = [
        Line(text, linked, x.aside or asides[x.mark], x.article > 0, x.name in _HEADINGS, x.container,
             x.name == "h1")
        for text, linked, x in blocks
    ]
    return lines, [(0, ""), *containers]


def _text_runs(weights: list[int], surge: int) -> list[tuple[int, int]]:
    """Ranges of lines from where the window's sum reaches ``surge`` to where it falls to zero."""
    sums = [sum(weights[i : i + WINDOW]) for i in range(len(weights))]
    runs, i = [], 0
    while i < len(sums):
        if sums[i] < surge:
            i += 1
            continue
        start = i
        while i < len(sums) and sums[i]:
            i += 1
        runs.append((start, i))
    return runs


def _home(
    lines: list[Line], sizes: list[int], containers: list[tuple[int, str]], start: int, end: int
) -> list[bool]:
    """For each container whether it lies in the one that holds a run together: the outermost article
    around most of the run's text, or else the innermost container around most of it."""
    n_lines, inside = Counter(x.container for x in lines), Counter()
    for x, size in zip(lines[start:end], sizes[start:end]):
        parent, name = containers[x.container]
        # A container of one line is a paragraph.
        inside[parent if n_lines[x.container] == 1 and name not in _ARTICLE else x.container] += size
    summed = _summed_up(inside, [parent for parent, _ in containers])
    at = home = max(i for i, size in enumerate(summed) if not i or 2 * size > summed[0])
    while at:
        if containers[at][1] in _ARTICLE:
            home = at
        at = containers[at][0]
    found = [not home]
    for i, (parent, _) in enumerate(containers[1:], 1):
        found.append(i == home or found[parent])
    return found


def main_text(html: str | None) -> str:
    """The main text of a page, one block a line; empty if it has none.

    It is made of the run with the most text outside links, where text in articles counts double,
    and of all runs in the same container or in one named alike. The lines that lead up to a run,
    such as a headline and a date, belong to it. Other text beside the container is left out; only
    the page's title and what follows it may stand before it. If no run surges, every line outside
    asides is taken. White space inside a block becomes one space.
    """
    lines, containers = page_lines(html or "")
    sizes = [0 if x.aside else max(0, len(x.text) - x.linked) * (1 + x.article) for x in lines]
    # Every line of an article surges, however short.
    weights = [n + SURGE * (x.article and not x.aside) for n, x in zip(sizes, lines)]
    runs = _text_runs(weights, SURGE)
    if not runs:
        return "\n".join(x.text for x in lines if not x.aside)
    best = max(runs, key=lambda r: sum(sizes[r[0] : r[1]]))
    home = _home(lines, sizes, containers, *best)
    first = next(i for i, x in enumerate(lines) if home[x.container] and weights[i])
    titles = [i for i, x in enumerate(lines[:first]) if x.title and not x.aside]
    lead = range(titles[-1] if titles else first, first)
    kept: list[str] = []
    last = 0  # end of the run before
    for start, end in runs:
        if (start, end) != best and not any(
            w and home[x.container] for x, w in zip(lines[start:end], weights[start:end])
        ):
            last = end
            continue
        while start > last and not lines[start - 1].aside:
            start -= 1
        # Links before the first line of text or headline are a menu.
        while not kept and not weights[start] and not lines[start].heading:
            start += 1
        inside = [i for i in range(start, end) if home[lines[i].container] or i in lead]
        kept += [lines[i].text for i in inside if not lines[i].aside]
        last = end
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` without the html column, with the main text as column ``name``. A null page has an
    empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    kept = [pages[c] for c in pages.columns if c not in (html, name)]
    return pages.select(*kept, extract(pages[html]).alias(name))
