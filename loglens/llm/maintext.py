"""Extract the main text of web pages with a minimum cut.

A page is read as a row of text blocks.  Where a block stands, what its elements are
called and how much of it is links make it look like content or like boilerplate;
that evidence is the capacity of its edge to the source or the sink.  Blocks next to
each other, and blocks of the same parent, are tied together by further edges.  The
maximum flow gives the cheapest way to part content from boilerplate, so a short line
inside an article stays with it and a long one inside a menu goes.

Names such as "search" or "related" mark boilerplate around an article, but inside one they
may as well name its subject.  There they count only if the element also looks like
boilerplate: mostly links, no text of some length, or a form with little text.

Character references are decoded, white space inside a block becomes one space, and
blocks are joined by line breaks.  Defined cases: a null, empty or text-free page has
an empty text; unclosed and stray tags are tolerated; a comment, script or attribute
left open at the end of the page runs to its end; repeated rows are extracted alike.
"""

from __future__ import annotations

import html
import re
from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loglens.sources.tables import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:"[^"]*"|'[^']*'|[^>"'])*/>"""
                    r"""|<(script|style|noscript|template|textarea|title|svg|select|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]|=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S | re.I)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|[^\s]*))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base col embed hr img input link meta param source track wbr br".split())
CONTENT_TAGS = {"article": 4.0, "main": 3.0}
BOILERPLATE_TAGS = dict.fromkeys("nav footer aside form menu dialog button fieldset header head".split(), -9.0)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())


def _named(words: str) -> re.Pattern[str]:
    return re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])", re.I)


CONTENT_NAMES = _named("article|content|post|entry|story|main|body|text")
# Text by others than the author, which may read like the article itself.
FOREIGN = r"ads?|advert\w*|sponsor\w*|promo\w*|side-?bar|comments?|repl(?:y|ies)|newsletter"
DOUBTFUL = (rf"{FOREIGN}|banner|nav\w*|menu|masthead|footer|aside|cookies?|consent|notice|alert|popup|modal|disqus|share|sharing|social|related|recommend\w*|"
            r"breadcrumbs?|pagination|login|search|subscribe|widget|complementary|contentinfo|navigation")
BOILERPLATE_NAMES, DOUBTFUL_NAMES = _named(f"{DOUBTFUL}|header"), _named(DOUBTFUL)
FOREIGN_CLASSES = re.compile(rf"(?:^|\s)(?:{FOREIGN})(?:[_-]?(?:list|area|section|thread|body|content|text|wrapper|container|box|item|slot|unit|\d+))*(?:$|\s)", re.I)
# An element looks like boilerplate with a larger share of links, or if its longest text has fewer words (with a form, without one).
LINK_SHARE, FORM_WORDS, FEW_WORDS = 1 / 3, 30, 8
NEXT_TO, SAME_PARENT = 0.5, 1.0


def blocks(page: str) -> list[tuple[str, float, int]]:
    """The text blocks of a page in order: text, evidence for content, parent element."""
    out: list[tuple[str, float, int]] = []
    stack: list[tuple[str, float, int, bool, int]] = [("", 0.0, 0, False, 0)]  # element, evidence, number, inside an article, innermost doubt
    doubts = [[0, 0, 0, 0, 0]]  # elements with a doubtful name: doubt around it, characters, those in links, words of the longest text, forms
    doubt_of: list[int] = []
    sectioned = re.search(r"<(?:article|main)(?=[\s/>])", page, re.I) is not None
    pieces: list[str] = []
    linked = in_link = 0
    elements = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            tag, evidence, number, inside, doubt = stack[-1]
            words = text.count(" ") + 1
            doubt_of.append(doubt)
            seen = doubts[doubt]
            seen[1:4] = seen[1] + len(text), seen[2] + min(linked, len(text)), max(seen[3], words)
            evidence += min(words / 10, 2.0) - 4.0 * min(linked / len(text), 1.0) - (4.0 if sectioned and not inside else 0.0)
            parent = stack[-2][2] if len(stack) > 1 and (tag in HEADINGS or tag in ("p", "li", "td", "dd", "dt")) else number
            out.append((text, evidence + (1.0 if tag == "h1" else 0.0), parent))
        pieces.clear()
        linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            pieces.append(page[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = int(not m[2])
        if tag == "br":
            pieces.append(" ")
        if not tag or tag in INLINE:
            continue
        close()
        if tag in ("form", "input", "button"):
            doubts[stack[-1][4]][4] = 1
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if tag in ("p", "li") and stack[-1][0] == tag:
                stack.pop()
            _, evidence, _, inside, doubt = stack[-1]
            # Ids of headings and paragraphs are made from their text.
            attributes = {name.lower(): value.strip("\"'") for name, value in reversed(ATTRIBUTE.findall(m[4]))} if m[4] else {}
            named = [(kind, n) for kind, n in attributes.items() if kind in ("class", "id", "role") and n]
            names = " ".join(n for kind, n in named if kind != "id" or tag != "p" and tag not in HEADINGS)
            own = CONTENT_TAGS.get(tag, 0.0) + (0.0 if tag == "header" and inside else BOILERPLATE_TAGS.get(tag, 0.0))
            if names and tag not in ("html", "body", "article", "main") or "comment" in names:
                if not (DOUBTFUL_NAMES if inside else BOILERPLATE_NAMES).search(names):
                    own += 2.0 if CONTENT_NAMES.search(names) else 0.0
                elif not inside or any(kind == "class" and FOREIGN_CLASSES.search(n) for kind, n in named):
                    own -= 9.0
                elif tag not in HEADINGS:
                    doubts.append([doubt, 0, 0, 0, 0])
                    doubt = len(doubts) - 1
            if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or NOT_SHOWN.search(attributes.get("style", "")):
                own -= 9.0
            elements += 1
            stack.append((tag, evidence + own, elements, inside or tag in CONTENT_TAGS, doubt))
    pieces.append(page[at:])
    close()
    for around, length, links, longest, form in reversed(doubts[1:]):
        outer = doubts[around]
        outer[1:] = outer[1] + length, outer[2] + links, max(outer[3], longest), outer[4] | form
    against = [0.0]
    for around, length, links, longest, form in doubts[1:]:
        against.append(against[around] + (9.0 if links > LINK_SHARE * length or longest < (FORM_WORDS if form else FEW_WORDS) else 0.0))
    return [(text, evidence - against[doubt], parent) for (text, evidence, parent), doubt in zip(out, doubt_of)]


def content_side(evidence: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Which blocks stay with the source after a minimum cut.

    Each pass measures how far blocks lie from supply and then fills all paths that lead
    away from it at once, so few passes over the page are enough.
    """
    n, least = len(evidence), 1e-9
    if min(evidence) >= 0 or max(evidence) <= 0:
        return [e > 0 or min(evidence) >= 0 for e in evidence]
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for (a, b), weight in ties.items():
        room[a][b] = room[b][a] = weight
    near = [list(own) for own in room]
    supply, demand = [max(e, 0.0) for e in evidence], [max(-e, 0.0) for e in evidence]
    while True:
        sources = [i for i in range(n) if supply[i] > least]
        far, queue = [-1] * n, deque(sources)
        for i in sources:
            far[i] = 0
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > least and far[b] < 0:
                    far[b] = far[a] + 1
                    queue.append(b)
        if not any(d > least and f >= 0 for d, f in zip(demand, far)):
            return [f >= 0 for f in far]
        tried = [0] * n
        for source in sources:
            path = [source]
            while path and supply[source] > least:
                a = path[-1]
                if demand[a] > least:
                    steps = list(zip(path, path[1:]))
                    flow = min(demand[a], supply[source], *(room[x][y] for x, y in steps))
                    demand[a] -= flow
                    supply[source] -= flow
                    for x, y in steps:
                        room[x][y] -= flow
                        room[y][x] += flow
                    del path[next((i for i, (x, y) in enumerate(steps) if room[x][y] <= least), len(steps)) + 1:]
                elif tried[a] == len(near[a]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                else:
                    b = near[a][tried[a]]
                    if far[b] == far[a] + 1 and room[a][b] > least:
                        path.append(b)
                    else:
                        tried[a] += 1


def main_text(page: str | None) -> str:
    found = blocks(page) if page else []
    if not found:
        return ""
    ties = {(i, i + 1): NEXT_TO for i in range(len(found) - 1)}
    last: dict[int, int] = {}
    for i, (_, _, parent) in enumerate(found):
        if parent in last:
            ties[last[parent], i] = ties.get((last[parent], i), 0.0) + SAME_PARENT
        last[parent] = i
    keep = content_side([evidence for _, evidence, _ in found], ties)
    return "\n".join(text for (text, _, _), kept in zip(found, keep) if kept)


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(p) for p in pages], dtype=object)


def extract(pages: DataFrame, page: str = "html") -> DataFrame:
    """``row`` (all columns of ``pages``) with ``text``, the page's main text."""
    return pages.select(F.struct("*").alias("row"), _main_texts(page).alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, with its length."""
    found = extract(read_table(spark, tables_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
