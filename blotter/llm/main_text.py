"""The main text of web pages.

A page's tags are followed in order: text counts where it stands in the article (or the main part,
or, on pages that mark neither, the body) and outside everything that is furniture by its tag, its
role or the words of its class and id: menus, headers, footers, sidebars, notices, adverts, forms
and reader comments. Unclosed tags end with the element around them.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrow import with_computed
from blotter.sources.files import read_table

# Comments and declarations; elements whose content is no markup; any other tag.
TAG = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>"
    r"|<(script|style|textarea|title|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
FURNITURE_TAGS = frozenset("head nav footer aside form button select dialog menu object audio video canvas".split())
# Words of a class, an id or a role that mark furniture.
FURNITURE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies dialog disqus footer form gdpr masthead menu modal nav navbar navigation newsletter notice popup promo promotion related
    replies respond search share sharing sidebar skip social sponsor sponsored subscribe toolbar widget""".split()
)


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE_TAGS or (tag == "header" and not in_article) or HIDDEN.search(attributes):
        return True
    if tag in ("html", "body", "main", "article") and "comment" not in attributes:
        return False
    return any(w in FURNITURE_WORDS for value in NAMED.findall(attributes) for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))


def main_text(page: str | None) -> str:
    """The article's blocks, one a line, with white space inside a block as single spaces; empty if there is none."""
    if not page:
        return ""
    open_tags: list[tuple[str, bool, int]] = []  # tag, furniture or inside it, how deep in article (2) or main part (1)
    blocks: list[tuple[int, list[str]]] = [(0, [])]
    dropped, place, at = False, 0, 0

    def text(until: int) -> None:
        if until > at and not dropped:
            blocks[-1][1].append(page[at:until])

    def enter() -> None:
        nonlocal dropped, place
        _, dropped, place = open_tags[-1] if open_tags else ("", False, 0)

    def new_block() -> None:
        if blocks[-1][1]:
            blocks.append((place, []))
        else:
            blocks[-1] = (place, [])

    for m in TAG.finditer(page):
        text(m.start())
        at = m.end()
        raw = m[3]
        if not raw:
            continue
        tag = raw.lower()
        if m[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), -1)
            if depth >= 0:
                block = any(t not in INLINE for t, *_ in open_tags[depth:])
                del open_tags[depth:]
                enter()
                if block:
                    new_block()
            continue
        if tag == "br" and not dropped:
            blocks[-1][1].append(" ")
        if tag in ENDS_PARAGRAPH and (p := next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] not in INLINE), -1)) >= 0 and open_tags[p][0] == "p":
            del open_tags[p:]
            enter()
        if tag not in VOID:
            inside = 2 if tag == "article" else max(place, int(tag == "main"))
            open_tags.append((tag, dropped or is_furniture(tag, m[4], place > 0), inside))
            enter()
        if tag not in INLINE:
            new_block()
    text(len(page))
    kept = [(place, " ".join(html.unescape("".join(parts)).split())) for place, parts in blocks]
    best = max((place for place, block in kept if block), default=0)
    return "\n".join(block for place, block in kept if block and place == best)


def with_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the column ``page``.

    Null and empty pages, and pages without text of their own, have an empty text. Every row stays;
    a column named ``text`` is replaced.
    """
    return with_computed(pages, page, "text string", lambda: lambda texts: [[main_text(t) for t in texts]])


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for every crawled page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
