"""The main text of web pages by two passes of block rules.

A page falls into blocks of text between block-level tags. The first pass looks
at each block by itself: what stands in navigation, forms, adverts or comments
is bad, as is a block that is mostly links; a block of some length with enough
stop words is good. Short blocks and odd ones (headings, tables, one-word
paragraphs) stay open, and the second pass gives them the label of the nearest
decided block of the same section.

Defined results: a NULL or empty page gives an empty text; markup that never
ends is read to the end of the page; unclosed paragraphs end where the next
block begins. A page that marks an article or main part has its text there;
a page without such marks and without any decided block keeps all open blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.shared import read

# Comments, elements whose content is not text, and single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that stand within a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                   "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold the article's text.
ASIDE = frozenset("nav footer aside form menu button dialog head fieldset".split())
MAIN = frozenset(("article", "main"))
# Elements that hold an article; their names tell about the page ("no-sidebar") and never make them an aside.
HOLDERS = MAIN | {"html", "body"}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out: a start tag named here ends the open ones behind it. Any block ends a "p".
ENDS = {"li": {"li"}, "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"td", "th", "tr"}} | dict.fromkeys(("thead", "tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody", "tfoot"})
LOOSE = frozenset(ENDS) | {"p"}
HREF = re.compile(r"(?:^|\s)href\s*=", re.I)
# Whole names in class, id and role attributes that stand for what surrounds an article.
SIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer menu nav navbar navigation newsletter notice notices pagination popup promo related reply "
    "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comment-respond comments-area "
    "comments-section cookie-banner cookie-consent cookie-notice footer-widgets left-sidebar main-menu main-nav "
    "main-navigation nav-links nav-menu newsletter-signup page-footer post-navigation related-articles related-posts "
    "right-sidebar share-buttons sidebar-left sidebar-right site-footer site-navigation social-links social-share "
    "widget-area".split())
# Frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au avec ce dans de des du elle en est et il la le les ne pas par pour que qui sur un une "
    "auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "al como con del el en es las lo los no para por que se su una y".split())

MOST_LINKS = 0.5
MIN_WORDS = 8
MIN_STOP_WORDS = 0.15


@dataclass
class Block:
    """A stretch of text between block-level tags."""

    text: str
    linked: int  # characters inside links
    section: int  # 0 outside of articles and main parts
    aside: bool


def _is_aside(name: str, attributes: str, section: int) -> bool:
    """Whether an element stands beside the article, by its name and what it is called."""
    if name in ASIDE or name == "header" and not section:
        return True
    called = {w for m in NAMING.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split()}
    return name not in HOLDERS and bool(called & SIDE_NAMES)


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order."""
    blocks: list[Block] = []
    regions: list[tuple[str, int, bool]] = []  # open elements: name, section, aside
    open_names: Counter[str] = Counter()
    pieces: list[str] = []
    sections = linked = 0
    link: int | None = None  # blocks that began inside the open link

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            section, aside = regions[-1][1:] if regions else (0, False)
            blocks.append(Block(text, linked, section, aside))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if regions and regions[-1][0] in INLINE:  # an aside within a line
            return
        text = html.unescape(text)
        pieces.append(text)
        if link is not None:
            linked += len("".join(text.split()))

    def leave(depth: int) -> None:
        open_names.subtract(name for name, *_ in regions[depth:])
        del regions[depth:]

    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        if not tag[3]:
            if tag[1] and tag[1].lower() in ("textarea", "select", "title"):
                close()
            continue
        name, ends = tag[3].lower(), bool(tag[2])
        inline = name in INLINE
        if name == "br":
            pieces.append(" ")
        elif not inline:
            close()
            if link is not None and name not in VOID:
                # A link that was never closed ends with the block around it.
                link = link + 1 if not ends else link - 1 if link else None
        if name == "a":
            link = 0 if not ends and HREF.search(tag[4]) else None
        if name in VOID:
            continue
        if not inline and (ends or name in LOOSE):
            while regions and regions[-1][0] in INLINE:
                leave(len(regions) - 1)
        if ends:
            depth = len(regions) - 1 if open_names[name] else -1
            while depth >= 0 and regions[depth][0] != name:
                # The end of a list item or cell reaches no further than its list or table.
                depth = -1 if name in LOOSE and regions[depth][0] not in LOOSE else depth - 1
            if depth >= 0:
                leave(depth)
            continue
        while not inline and regions and (regions[-1][0] == "p" or regions[-1][0] in ENDS.get(name, ())):
            leave(len(regions) - 1)
        section, aside = regions[-1][1:] if regions else (0, False)
        if name in MAIN:
            sections += 1
            section = sections
        within = bool(regions) and regions[-1][0] in INLINE
        aside = aside or _is_aside(name, tag[4], section)
        # Lines and loose elements only matter where an aside begins.
        if not inline and name not in LOOSE or within or aside and not (regions and regions[-1][2]):
            regions.append((name, section, aside))
            open_names[name] += 1
    if at < len(page):
        add(page[at:])
    close()
    return blocks


def _first_pass(block: Block) -> bool | None:
    """Good, bad, or None while open."""
    if block.aside or block.linked > MOST_LINKS * len(block.text.replace(" ", "")):
        return False
    words = [w.strip(".,;:!?()\"'").lower() for w in block.text.split()]
    if len(words) >= MIN_WORDS and sum(w in STOP_WORDS for w in words) >= MIN_STOP_WORDS * len(words):
        return True
    return None


def _nearest(blocks: list[Block], labels: list[bool | None]) -> list[tuple[int, bool] | None]:
    """For each block the last decided one of its section before it, as place and label; asides decide nothing."""
    found, last, section = [], None, None
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if block.section != section:
            last, section = None, block.section
        found.append(last)
        if label is not None and not block.aside:
            last = (i, label)
    return found


def main_text(page: str | None) -> str:
    """The article of a page, its blocks parted by an empty line."""
    blocks = blocks_of(page or "")
    if any(b.section for b in blocks if not b.aside):
        blocks = [b for b in blocks if b.section]
    labels = [_first_pass(b) for b in blocks]
    before, behind = _nearest(blocks, labels), _nearest(blocks[::-1], labels[::-1])[::-1]
    kept = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label is None:
            # The nearer one decides, a good one if both are as near.
            near = [(i - n[0], not n[1]) for n in (before[i],) if n] \
                + [(len(blocks) - 1 - n[0] - i, not n[1]) for n in (behind[i],) if n]
            label = not min(near)[1] if near else True
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(page: Column) -> Column:
    """The main text of a column of pages."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)
    return extract(page)


def page_texts(pages: DataFrame, html_col: str = "html", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``pages`` with their main text and its length in place of the markup.

    New columns replace those of the same name.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col, length_col)]
    return pages.select(*kept, extract_text(F.col(html_col)).alias(text_col)) \
        .withColumn(length_col, F.length(text_col).cast("long"))


def page_texts_table(spark: SparkSession, root: str) -> DataFrame:
    """The main text of ``pages``: page_id, url, text, n_chars."""
    return page_texts(read(spark, root, "pages")).select("page_id", "url", "text", "n_chars")
