"""Main text of web pages by the distribution of text over lines.

The markup is stripped and every block of text becomes a line.  Text lengths are
summed over a sliding window of lines.  Where the sums surge the article begins,
where they dive it ends, and the text between is kept.  Links and blocks that
their markup marks as menus, adverts and the like weigh nothing; lines that it
marks as article weigh more, so that short ones count too.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags that an open svg or select can't hold, so that it ends there.
CONTENT = (
    r"/?(?:address|article|aside|b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|fieldset|figure|footer|form|h[1-6]|"
    r"header|hr|i|img|li|main|nav|ol|p|pre|s|section|small|span|strong|sub|sup|table|tbody|td|th|tr|u|ul)(?=[\s/>])"
)
# What is no text at all.  As in browsers, comments and elements of raw text reach
# to the end of the page if nothing ends them, and so does a tag without its end;
# an svg can close itself.  Repeats are possessive, so that a page is read once.
UNSEEN = re.compile(
    r"(?is)<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|noscript|template|iframe|textarea)(?=[\s/>])[^>]*+(?:>.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|\Z)"
    r"|<title(?=[\s/>])[^>]*+(?:(?<!/)>.*?(?:</title(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|\Z)"
    r"|<svg(?=[\s/>])[^>]*+(?:\Z|(?<=/)>|>(?:[^<]++|<foreignobject(?=[\s>]).*?(?:</foreignobject\s*>|(?=</svg)|\Z)"
    rf"|<(?!/svg\b|{CONTENT}))*+(?:</svg\s*>)?)"
    rf"|<select(?=[\s/>])[^>]*+(?:\Z|>(?:[^<]++|<(?!/select\b|{CONTENT}))*+(?:</select\s*>)?)"
)
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:"[^"<]*+"|'[^'<]*+'|[^"'<>]++)*+)>|<[!?/][^<>]*+>""")
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ASIDE = frozenset("nav footer aside form menu button dialog header".split())
ARTICLE = frozenset(("article", "main"))

# Words that mark what stands beside an article, if a name in class, id or role has
# one and otherwise only words of the layout: "share-bar" does, "share-price" not.
# A header is only known by the whole name, as articles have headers too.
BESIDE = (
    r"ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notices?|popup|modal|nav[a-z]*|menu|"
    r"breadcrumbs?|sidebar|footer|masthead|comments?|disqus|replies|related|share|sharing|social|subscribe|newsletter|"
    r"login|search|complementary|contentinfo"
)
LAYOUT = (
    r"site|page|main|global|top|bottom|left|right|side|sticky|fixed|primary|secondary|mobile|desktop|post|posts|article|"
    r"articles|entry|stories|news|user|reader|bar|box|block|slot|unit|widget|list|links?|buttons?|icons?|media|section|"
    r"wrap|wrapper|container|inner|content|area|items?|row|column|col|panel|form|text|thread|header|overlay|message|[0-9]*"
)
BESIDE_NAME = re.compile(rf"(?i)(?:(?:{LAYOUT})[_-])*(?:{BESIDE})(?:[_-](?:{BESIDE}|{LAYOUT}))*|(?:(?:site|page|top)[_-]?)?header")
CAPITAL = re.compile("(?<=[a-z])(?=[A-Z])")

# Lines in a window, and the sum at which text surges or dives: a share of the
# largest sum, but no more than a printed line, however long the longest block is.
WINDOW = 3
SURGE = 0.1
PRINTED = 80


class Line(NamedTuple):
    text: str
    weight: int
    beside: bool
    article: bool


def lines(page: str) -> list[Line]:
    """The blocks of text of a page, in order."""
    out: list[Line] = []
    parts: list[str] = []
    linked = 0
    open_tags: list[tuple[str, bool]] = []  # blocks that are open, and whether they stand beside the article
    around: tuple[list[tuple[str, bool]], int] | None = None  # the same around the first article, and how many do
    in_article = links = beside = 0
    seen_article = beside_paragraph = False

    def end() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            aside = beside > 0 or beside_paragraph
            weight = 0 if aside or 2 * linked > len(text) else len(text)
            out.append(Line(text, weight, aside, in_article > 0))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * (links > 0)

    page = UNSEEN.sub(" ", page)
    at = 0
    for tag in TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        closes, name = bool(tag[1]), tag[2].lower()
        if name == "a":
            links = 0 if closes else 1
        if name in INLINE:
            continue
        end()
        if name in VOID:
            continue
        beside_paragraph = False  # any block ends a paragraph
        first_article = name in ARTICLE and not closes and not seen_article
        if first_article:
            around = open_tags, beside
            open_tags, beside, seen_article = [], 0, True  # what was left open before doesn't reach into the article
        if closes:
            while any(n == name for n, _ in open_tags):
                closed, was = open_tags.pop()
                beside -= was
                in_article -= closed in ARTICLE
                if closed == name:
                    break
            if around and not open_tags and not in_article:
                (open_tags, beside), around = around, None
            continue
        names = " ".join(CAPITAL.sub("-", m.strip("\"'")) for m in NAMES.findall(tag[3])).split()
        aside = name in ASIDE and not (name == "header" and in_article) or any(map(BESIDE_NAME.fullmatch, names))
        if name == "p":  # paragraphs are often left open
            beside_paragraph = aside
            continue
        aside = aside and name not in ("html", "head", "body") and not first_article
        open_tags.append((name, aside))
        beside += aside
        in_article += name in ARTICLE
    add(page[at:])
    end()
    return out


def main_text(page: str | None) -> str:
    """The text between the surge and the dive, its blocks joined by spaces.

    A window doesn't reach across the border of a marked article: what stands
    outside counts by its own length.
    """
    found = lines(page or "")

    def near(i: int) -> int:
        window = found[max(0, i - WINDOW // 2) : i + WINDOW // 2 + 1]
        return sum(x.weight for x in window if x.article == found[i].article)

    marked = [x.article and not x.beside for x in found]
    sums = [near(i) + PRINTED * marked[i] for i in range(len(found))]
    bound = min(PRINTED, SURGE * max(sums, default=0))
    high = [i for i, x in enumerate(found) if sums[i] >= bound and (x.weight or marked[i])]
    if not high:
        return ""
    between = found[high[0] : high[-1] + 1]
    return " ".join(x.text for x in between if not x.beside and (x.weight or x.article))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, from its whole ``html``.

    A row per input row.  A null or empty page, or one without text, gives an
    empty text of 0 characters.  Other columns are ignored.
    """

    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(t) for t in texts], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
