"""Main text of web pages, by removing what recurs across the pages of a site.

A site repeats its menus, notices and footers on page after page. So every
element's subtree is hashed, the pages of each host that hold the same subtree
are counted, and subtrees that many pages share are deleted. Pages of one
article count once, so that a copied article does not look like a template.
What recurs too rarely to tell, as on a host's only page, is judged by the
element's own name: a footer is a footer on a single page too.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import slices, stored
from patronage.llm.url_filter import url_parts
from patronage.sources.tables import read_table

#: Elements whose text is never shown as text of the page.
UNSEEN = {"script", "style", "head", "template", "noscript", "iframe", "object", "svg", "canvas", "select", "textarea", "button"}
#: Elements that hold the article.
REGIONS = {"article", "main"}
#: Elements of running text; within an article they are never a template, however many articles share them.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "table", "tbody",
         "thead", "tr", "figure", "figcaption"}
#: Parts of lists and tables; they go or stay with the whole of it.
LIST_PARTS = {"li", "dt", "dd", "tr", "tbody", "thead", "tfoot"}
#: Other elements that start and end a block of text.
BLOCKS = REGIONS | PROSE | {"html", "body", "div", "section", "nav", "aside", "header", "footer", "form", "fieldset", "dialog",
                            "menu", "address", "details", "summary", "center", "hr", "tfoot", "caption"}
#: Elements that are not the article by their meaning.
ASIDES = {"nav", "aside", "footer", "form", "dialog", "menu"}
#: Words of a class, id or role that say the same of any element.
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "cookie", "cookies", "consent", "notice",
               "notices", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "comment",
               "comments", "reply", "replies", "newsletter", "subscribe", "share", "social", "related", "popup", "modal",
               "contentinfo", "complementary", "search"}
#: A start tag of the key ends an open element of the values right above it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}

SUBTREE_SCHEMA = "page binary, host string, article long, subtree long, first int, last int"
_WORD = re.compile(r"[a-z]+")


def _digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


class _Element:
    """An open element: where its blocks start, the hashes of what it holds, and what its name says."""

    __slots__ = ("tag", "first", "parts", "aside", "region", "holds_region")

    def __init__(self, tag: str, first: int, aside: bool, region: bool):
        self.tag, self.first, self.aside, self.region = tag, first, aside, region
        self.parts, self.holds_region = [tag.encode()], False


class PageBlocks(HTMLParser):
    """The blocks of text of one page in order, its subtrees, and the blocks that element names rule out.

    Works in time linear in the page. White space within a block is one space;
    tags that are never closed end with the element around them.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.subtrees: list[tuple[int, int, int]] = []  # hash, first and last block
        self._asides: list[tuple[int, int]] = []
        self._regions: list[tuple[int, int]] = []
        self._stack = [_Element("", 0, False, False)]
        self._open: Counter[str] = Counter()
        self._unseen: list[str] = []
        self._run: list[str] = []
        self.feed(html)
        self.close()
        while len(self._stack) > 1:
            self._pop()
        self._flush()

    def _flush(self) -> None:
        if self._run:
            text = " ".join("".join(self._run).split())
            self._run.clear()
            if text:
                self.texts.append(text)
                self._stack[-1].parts.append(_digest(text.encode("utf-8", "surrogatepass")).to_bytes(8, "little", signed=True))

    def _pop(self) -> None:
        self._flush()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        first, last, above = element.first, len(self.texts) - 1, self._stack[-1]
        subtree = _digest(b"\0".join(element.parts))
        above.parts.append(subtree.to_bytes(8, "little", signed=True))
        above.holds_region |= element.holds_region or element.region
        if last < first:
            return
        if element.region:
            self._regions.append((first, last))
        elif element.aside and not element.holds_region:
            self._asides.append((first, last))
        prose = element.tag in PROSE and any(self._open[r] for r in REGIONS)
        if not (prose or element.region or element.holds_region or element.tag in LIST_PARTS or element.tag in ("html", "body")):
            self.subtrees.append((subtree, first, last))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            self._unseen.append(tag)
        if self._unseen:
            if tag in BLOCKS and self._unseen[-1] == "head":  # a head that was never closed
                self._unseen.pop()
            else:
                return
        if tag in ("br", "td", "th"):
            self._run.append(" ")
        if tag not in BLOCKS:
            return
        self._flush()
        if self._stack[-1].tag == "p":
            self._pop()
        if self._stack[-1].tag in ENDED_BY.get(tag, ()):
            self._pop()
        if tag == "hr":
            return
        names = dict(attrs)
        words = set(_WORD.findall(" ".join(names.get(k) or "" for k in ("class", "id", "role")).lower()))
        hidden = "hidden" in names or "display:none" in (names.get("style") or "").replace(" ", "").lower()
        in_region = any(self._open[r] for r in REGIONS)
        aside = tag in ASIDES or bool(words & ASIDE_WORDS) or hidden or (tag == "header" and not in_region)
        region = tag in REGIONS and not in_region and not aside
        self._stack.append(_Element(tag, len(self.texts), aside and tag not in ("html", "body"), region))
        self._open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # "<div/>" opens an element in HTML; only foreign elements such as <svg/> close themselves.
        if tag not in UNSEEN or tag in ("script", "style"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag in self._unseen:
                while self._unseen.pop() != tag:
                    pass
            return
        if tag in BLOCKS and self._open[tag]:
            while self._stack[-1].tag != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._run.append(data)

    def ruled_out(self) -> list[int]:
        """Numbers of the blocks outside the article, or in an element whose name says it is not part of it."""
        out = {i for first, last in self._asides for i in range(first, last + 1)}
        inside = {i for first, last in self._regions for i in range(first, last + 1)}
        if inside - out:
            out |= set(range(len(self.texts))) - inside
        return sorted(out)

    def article(self) -> int:
        """Hash of the longest block that the names leave in: equal for pages that show the same article."""
        out = set(self.ruled_out())
        return _digest(max((t for i, t in enumerate(self.texts) if i not in out), key=len, default="").encode("utf-8", "surrogatepass"))


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[PageBlocks]]]:
    for batch in batches:
        for part in slices(batch["html"].str.len().tolist(), 4_000_000):
            rows = batch.iloc[part]
            yield rows, [PageBlocks(html) for html in rows["html"]]


def page_subtrees(pages: DataFrame) -> DataFrame:
    """Every subtree of ``pages`` (``page, host, html``) that may be a template: its hash and range of blocks."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, parsed in _parsed(batches):
            found = [
                (page, host, article, *subtree)
                for page, host, blocks in zip(rows["page"], rows["host"], parsed)
                for article in [blocks.article()]
                for subtree in blocks.subtrees
            ]
            yield pd.DataFrame(found, columns=["page", "host", "article", "subtree", "first", "last"])

    return pages.mapInPandas(find, SUBTREE_SCHEMA)


def page_blocks(pages: DataFrame) -> DataFrame:
    """The blocks of text of ``pages``, one to a line of ``lines``, and the numbers of those ruled out by name."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, parsed in _parsed(batches):
            yield pd.DataFrame({
                "page": rows["page"],
                "page_id": rows["page_id"],
                "url": rows["url"],
                "lines": ["\n".join(b.texts).encode("utf-8", "replace").decode() for b in parsed],
                "ruled_out": [b.ruled_out() for b in parsed],
            })

    return pages.mapInPandas(read, "page binary, page_id long, url string, lines string, ruled_out array<int>")


def extract_page_text(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id, url, html``): ``page_id, url, text, n_chars``.

    An element goes when ``min_pages`` pages of its host with different
    articles hold the same subtree, or when its name says that it is not part of the
    article. Running text within an article always stays. Blocks are joined by
    a line break, with every run of white space inside as one space. NULL and
    empty pages, and pages without an article, have an empty text. Pages whose URL has no host
    are compared with each other. Rows that repeat a page give the same text
    each; an empty table gives no rows; other columns are ignored.
    """
    host, _ = url_parts(F.col("url"))
    html = F.coalesce("html", F.lit(""))
    # Rows equal in all three columns have the same blocks, so they may share a key.
    key = F.unhex(F.md5(F.concat_ws("\0", F.col("page_id").cast("string"), "url", html)))
    keyed = pages.select(key.alias("page"), host.alias("host"), F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))

    subtrees = stored(page_subtrees(keyed.select("page", "host", "html")), "subtrees")
    templates = (
        subtrees.select("host", "subtree", "article").distinct()
        .groupBy("host", "subtree").count().where(F.col("count") >= min_pages)
    )
    removed = (
        subtrees.join(templates, ["host", "subtree"], "left_semi")
        .groupBy("page").agg(F.collect_set(F.struct("first", "last")).alias("templates"))  # at most a page's elements
    )

    def stays(block, number):
        in_template = F.exists("templates", lambda t: number.between(t["first"], t["last"]))
        return ~F.coalesce(in_template, F.lit(False)) & ~F.array_contains("ruled_out", number)

    text = F.array_join(F.filter(F.split("lines", "\n"), stays), "\n")
    return (
        page_blocks(keyed).join(removed, "page", "left")
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_page_text(read_table(spark, root, "pages"))
