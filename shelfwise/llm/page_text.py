"""Main text of web pages, with each site's templates removed.

A page is read as a tree of elements. Every menu, panel or other part that may
belong to the site rather than to the page gets a hash of its whole subtree.
Spark counts on how many different pages of the host each subtree occurs; those
that recur are deleted. What remains of the article (or of the body, where a
page marks no article) is the text. Parts that their markup names as menus,
adverts, forms and the like go even where they occur once.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_table, stored
from shelfwise.operators.broadcast import broadcast_if_small

MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>""", re.DOTALL
)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|\b(hidden)\b""", re.IGNORECASE)
TOKEN = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
RAW = frozenset("script style noscript template textarea title iframe svg object select button".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements inside an article that hold its own words; other parts there may be panels of the site.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr tbody thead tfoot figcaption summary".split())
SITE_PARTS = frozenset("nav aside footer form dialog head".split())
#: Words in a class, id or role that name a part of the site, a notice, an advert or reader comments.
SITE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer menu navbar navigation newsletter notice popup promo promoted related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
PARSED = "blocks array<string>, body long, parts array<struct<hash: long, first: int, last: int>>"


@dataclass
class _Element:
    tag: str
    first: int
    site: bool
    article: bool
    digest: xxhash.xxh64 = field(default_factory=xxhash.xxh64)


def _names_site_part(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in SITE_PARTS or (tag == "header" and not in_article):
        return True
    for _, a, b, c, hidden in MARKS.findall(attributes):
        if hidden or not SITE_WORDS.isdisjoint(TOKEN.findall((a or b or c).lower())):
            return True
    return False


class PageReader:
    """Blocks of text of one page, and the parts that may belong to its site."""

    def __init__(self, page: str):
        self.blocks: list[tuple[str, int]] = []
        self.parts: list[tuple[int, int, int]] = []
        self.text: list[str] = []
        self.stack: list[_Element] = []
        self.open: dict[str, int] = {}
        at = 0
        while at < len(page):
            m = MARKUP.search(page, at)
            self._words(page[at : m.start() if m else len(page)])
            if not m:
                break
            at = m.end()
            if m[2]:
                tag = m[2].lower()
                if m[1]:
                    self._end(tag)
                elif tag in RAW:
                    close = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(page, at)
                    at = close.end() if close else len(page)
                else:
                    self._start(tag, m[3])
        while self.stack:
            self._pop()
        self._flush()

    def _words(self, raw: str) -> None:
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            self.text.append(text)
            if self.stack:
                self.stack[-1].digest.update(text.encode(errors="replace"))

    def _flush(self) -> None:
        block = " ".join("".join(self.text).split())
        self.text = []
        top = self.stack[-1] if self.stack else None
        if block and not (top and top.site):
            self.blocks.append((block, 2 if top and top.article else 1 if self.open.get("main") else 0))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag in BLOCKS:
            self._flush()
            if self.open.get("p"):
                self._close_inline_until("p")
            if tag in ("li", "td", "th", "tr", "dt", "dd") and self.open.get(tag):
                self._close_inline_until(tag)
            if tag == "hr":
                return
        above = self.stack[-1] if self.stack else None
        article = bool(above and above.article) or tag == "article"
        site = bool(above and above.site) or (bool(attributes) or tag in SITE_PARTS or tag == "header") and _names_site_part(
            tag, attributes, article
        )
        self.stack.append(_Element(tag, len(self.blocks), site, article))
        self.open[tag] = self.open.get(tag, 0) + 1

    def _close_inline_until(self, tag: str) -> None:
        """Close an open ``tag`` that only inline elements lie in."""
        depth = len(self.stack) - 1
        while depth >= 0 and self.stack[depth].tag not in BLOCKS:
            depth -= 1
        if depth >= 0 and self.stack[depth].tag == tag:
            while len(self.stack) > depth:
                self._pop()

    def _end(self, tag: str) -> None:
        if self.open.get(tag):
            if tag in BLOCKS:
                self._flush()
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        if self.stack[-1].tag in BLOCKS:
            self._flush()
        element = self.stack.pop()
        self.open[element.tag] -= 1
        value = element.digest.intdigest()
        above = self.stack[-1] if self.stack else None
        if above:
            above.digest.update(f"<{element.tag} {value}>")
        whole = element.tag in ("html", "body", "main", "article")
        own_words = element.article and (element.tag in PROSE or element.tag not in BLOCKS)
        if not whole and (element.site and not (above and above.site) or not element.site and not own_words):
            self.parts.append((value - (1 << 63), element.first, len(self.blocks)))
        return element.tag


def read_page(page: str | None) -> tuple[list[str], int, list[dict]]:
    """Text blocks of the page's main scope, a hash of them, and the parts with the range of blocks each holds."""
    reader = PageReader(page or "")
    scope = max((s for _, s in reader.blocks), default=0)
    place, blocks = [0], []
    for block, s in reader.blocks:
        if s == scope:
            blocks.append(block)
        place.append(len(blocks))
    # A part may stand in several places; those without blocks count as one.
    parts = dict.fromkeys((h, place[a], place[b]) if place[a] < place[b] else (h, 0, 0) for h, a, b in reader.parts)
    listed = [{"hash": h, "first": first, "last": last} for h, first, last in parts]
    return blocks, xxhash.xxh64_intdigest("\n".join(blocks)) - (1 << 63), listed


def _parsed(page: Column) -> Column:
    @F.pandas_udf(PARSED)
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([read_page(p) for p in batch], columns=["blocks", "body", "parts"])

    return parse(page)


def url_host(url: Column) -> Column:
    """What follows ``://`` up to the path, in lower case; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def main_text(spark: SparkSession, pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` and ``n_templates`` (site parts deleted) of every row of ``pages``.

    A subtree is a site template if it occurs with at least ``min_pages``
    different main texts on its host, so copies of one page do not turn it into
    a template. Null and empty pages give the empty text; rows without a url
    share the empty host; repeated rows get equal results.
    """
    read = pages.select(
        "page_id", "url", url_host(F.col("url")).alias("host"), F.xxhash64("page_id", "url", "html").alias("row_key"),
        _parsed(F.col("html")).alias("page"),
    )
    parts = stored(
        spark, read.select("host", "row_key", "page.body", F.explode("page.parts").alias("part")).select("*", "part.*").drop("part"), "parts"
    )
    templates = (
        parts.select("host", "hash", "body").distinct().groupBy("host", "hash").count().where(F.col("count") >= min_pages)
    )
    gone = F.collect_set(F.struct("first", "last"))
    deleted = (
        parts.join(templates, ["host", "hash"])
        .groupBy("row_key")
        .agg(gone.alias("gone"), F.count_distinct("hash").alias("n_templates"))
    )
    joined = read.join(broadcast_if_small(stored(spark, deleted, "deleted")), "row_key", "left")
    inside = lambda i: F.exists(F.coalesce("gone", F.array()), lambda r: (i >= r["first"]) & (i < r["last"]))
    text = F.array_join(F.filter("page.blocks", lambda b, i: ~inside(i)), "\n")
    out = joined.select("page_id", "url", text.alias("text"), F.coalesce("n_templates", F.lit(0)).alias("n_templates"))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_templates")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(spark, read_table(spark, data_dir, "pages"))
