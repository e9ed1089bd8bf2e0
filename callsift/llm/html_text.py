"""Main text of web pages by two passes over their blocks.

The first pass decides what it can: blocks in menus, forms and other page
furniture, or mostly made of links, are boilerplate; long blocks with many stop
words are text. The second pass gives each block left over, usually a short one,
the label of the nearest decided blocks: those in its own section before others,
and those that lie in an article, or outside, as it does before the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The commonest words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from he in is it of on or that the this to was which with
    au aux avec ce dans de des du elle en est et il la le les ne pas par pour que qui sur un une
    als auf aus das dem den der die ein eine er es für ist mit nicht sich sie und von zu zum
    al como con del el esta las lo los más no para pero por se si sin su una y
""".split())

# Elements whose content is never shown as text.
UNSEEN = frozenset("script style noscript template title textarea select option svg annotation annotation-xml iframe object canvas audio video".split())
# Elements, and words in class names and ids, that hold page furniture.
FURNITURE = frozenset("nav aside footer form button menu dialog".split())
FURNITURE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner
    cookie cookies consent gdpr notice popup modal overlay newsletter subscribe subscription signup login
    comment comments disqus replies respond sidebar widget widgets menu nav navbar navigation breadcrumb breadcrumbs
    header masthead footer share sharing social related recommended search toolbar pagination pager copyright
""".split())
# Inside an article a name says less: these tell of its own parts, and any other word beside one of the rest, as in
# "search-methods", makes it a subject. Only the words below leave it a name of furniture.
ARTICLE_PARTS = frozenset("header masthead search notice menu".split())
PLAIN_NAMES = frozenset("""
    area aside bar block body bottom box btn button buttons container content form inline inner item items left link links list main
    more new news panel post posts right row section site slot text thread title top unit wrap wrapper
""".split())
# Elements that start a block of their own.
BLOCKS = frozenset("""
    html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th
    blockquote pre figure figcaption header address fieldset details summary hr center
""".split()) | FURNITURE
SECTIONS = frozenset("body main article section div aside nav header footer form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements closed by the start of the next one of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

LINK_DENSITY = 0.5
LONG_CHARS = 70
STOP_WORD_DENSITY = 0.2
# With fewer stop words on the whole page, it is in none of their languages, and length and links alone must do.
KNOWN_LANGUAGE = 0.03

_NAME_WORD = re.compile(r"[a-z]+")
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    section: int
    furniture: bool
    article: bool
    # The article around it that itself lies in furniture; 0 for none.
    enclosed: int
    heading: bool
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""

    def mostly_links(self) -> bool:
        return self.link_chars > LINK_DENSITY * len(self.text)

    def decide(self, known_language: bool) -> bool | None:
        """Whether this is text, or None where its own features don't tell."""
        if self.furniture:
            return False
        if self.mostly_links():
            # A list within an article may be all links; its neighbours there tell.
            return None if self.article else False
        if len(self.text) < LONG_CHARS or self.heading:
            return None
        if not known_language:
            return True
        words = _LETTERS.findall(self.text.lower())
        return True if sum(w in STOP_WORDS for w in words) >= STOP_WORD_DENSITY * len(words) else None


class _Blocks(HTMLParser):
    """Collects the blocks of a page, whatever is left open or closed twice."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements: name, section, in furniture, in an article, the enclosed article.
        self.open: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
        # How many elements were open when the current link began; 0 outside links.
        self.unseen, self.link, self.sections = "", 0, 0
        self.names = Counter({"": 1})
        self.start_block(False)

    def start_block(self, heading: bool) -> None:
        self.blocks.append(Block(*self.open[-1][1:], heading))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
        elif tag == "a":
            self.link = len(self.open) if any(key == "href" for key, _ in attrs) else 0
        elif tag == "br":
            self.blocks[-1].parts.append(" ")
        elif tag in BLOCKS:
            if tag in SELF_CLOSING and self.open[-1][0] == tag or self.open[-1][0] == "p":
                self._close(len(self.open) - 1)
            parent, section, furniture, article, enclosed = self.open[-1]
            if tag in ("article", "main"):
                # A form or wrapper around the whole page is no furniture. Around an article, its share of the text will tell.
                if furniture and parent in ("form", "div", "section"):
                    furniture, enclosed = False, self.sections + 1 if tag == "article" and parent != "form" else 0
                article = True
            furniture = furniture or tag in FURNITURE or tag == "header" and not article or _named_furniture(tag, attrs, article)
            if tag in SECTIONS:
                self.sections += 1
                section, self.link = self.sections, 0
            if tag not in VOID:
                self.open.append((tag, section, furniture, article, enclosed))
                self.names[tag] += 1
            self.start_block(tag in HEADINGS)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in UNSEEN and self.unseen == tag:
            self.unseen = ""

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
        elif tag == "a":
            self.link = 0
        elif tag in BLOCKS:
            if self.names[tag]:
                at = len(self.open) - 1
                while self.open[at][0] != tag:
                    at -= 1
                self._close(at)
            self.start_block(False)

    def _close(self, at: int) -> None:
        """Close the elements from this one on, and a link that began in them."""
        for name, *_ in self.open[at:]:
            self.names[name] -= 1
        del self.open[at:]
        if self.link > at:
            self.link = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers take ``<![...`` for a comment, whatever follows; the parser would refuse most of it."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.blocks[-1].parts.append(data)
            if self.link:
                self.blocks[-1].link_chars += len(data.strip())


def _named_furniture(tag: str, attrs: list[tuple[str, str | None]], article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    for key, value in attrs:
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value or ""):
            return True
        if key in ("class", "id", "role"):
            for name in (value or "").lower().split():
                # "has-sidebar" tells of the page's layout, not of this element.
                words = set() if name.startswith(("has-", "with-", "no-")) else set(_NAME_WORD.findall(name))
                furniture = words & FURNITURE_NAMES
                if article and not (furniture - ARTICLE_PARTS and words <= FURNITURE_NAMES | PLAIN_NAMES):
                    continue
                if furniture:
                    return True
    return False


def main_text(html: str | None) -> str:
    """The text blocks of a page, in page order with an empty line between; empty for NULL or a page without text."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
    blocks = [block for block in parser.blocks if block.text]
    if any(block.enclosed for block in blocks):
        _judge_enclosed(blocks)
    return "\n\n".join(block.text for block, keep in zip(blocks, _labels(blocks)) if keep)


def _judge_enclosed(blocks: list[Block]) -> None:
    """An article in furniture is furniture, unless it holds most of the page's text."""
    held: Counter = Counter()
    for block in blocks:
        held[0 if block.furniture else block.enclosed] += len(block.text) - min(block.link_chars, len(block.text))
    for block in blocks:
        if block.enclosed and 2 * held[block.enclosed] <= held.total():
            block.furniture = True


def _labels(blocks: list[Block]) -> list[bool]:
    words = _LETTERS.findall(" ".join(block.text for block in blocks).lower())
    known_language = sum(w in STOP_WORDS for w in words) >= KNOWN_LANGUAGE * len(words)
    decided = [block.decide(known_language) for block in blocks]
    before = _nearest(blocks, decided, range(len(blocks)))
    after = _nearest(blocks, decided, range(len(blocks) - 1, -1, -1))
    labels = []
    for block, label, previous, following in zip(blocks, decided, before, after):
        if label is None:
            # A heading belongs to what follows it.
            near = [x for x in ((following,) if block.heading and following else (previous, following)) if x]
            if block.mostly_links():
                near = [x for x in near if x[0] == 2] or [(0, 0, False)]
            # The most alike first, then the nearest; text wins a tie, and a page of short blocks alone is text.
            label = min(near, key=lambda x: (-x[0], x[1], not x[2]))[2] if near else True
        labels.append(label)
    return labels


def _nearest(blocks: list[Block], decided: list[bool | None], order: range) -> list[tuple[int, int, bool] | None]:
    """Per block the closest decided one met before it in this order: how alike its place is, how far, its label."""
    found: list[tuple[int, int, bool] | None] = [None] * len(blocks)
    last, in_section, in_article = None, {}, {}
    for i in order:
        at = in_section.get(blocks[i].section, in_article.get(blocks[i].article, last))
        if at is not None:
            alike = (blocks[at].section == blocks[i].section) + (blocks[at].article == blocks[i].article)
            found[i] = (alike, abs(i - at), bool(decided[at]))
        # Furniture says nothing about the blocks beside it.
        if decided[i] is not None and not blocks[i].furniture:
            last = in_section[blocks[i].section] = in_article[blocks[i].article] = i
    return found


@pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) for page in pages], dtype=object)


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with ``into`` in place of the HTML. Every row stays; ``into`` is empty where nothing is text."""
    return pages.withColumn(into, _main_text(F.col(html))).drop(*{html} - {into})
