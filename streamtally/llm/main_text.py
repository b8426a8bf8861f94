"""Main text of web pages by site style trees.

The pages of one host share templates.  Merging their element trees gives the host's style
'style tree: each node is a path of tags with their classes, and knows on how many pages its
texts occur.  Two entropies make up its importance:

* Presentation: entropy of the number of texts that the node has on a page.  A template has as many on
  every page, an article as many as it needs.
* Content: one minus the mean entropy of its texts over the host's pages.  A text that occurs
  on all pages alike has entropy one, a text of one page zero.  Copies of a page count as one.

Names come first where a page gives them, as articles may quote each other and adverts may differ on every
page.  Articles and main parts are content; menus, headers, footers, side bars, notices, adverts, forms
and comments are not.  An element around an article is a wrapper, whatever its name, unless it holds
comments, navigation or an aside.  The header of an article is its headline, and content.

Branches of low importance are removed from every page of the host,
and the text that remains is the page's main text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.frames import land, read_table, row_key
from streamtally.llm.url_filter import url_host

LEAST_IMPORTANCE = 0.3
PRESENTATION_SHARE = 0.1  # of a node's importance; its texts make up the rest
LEAST_PAGES = 5  # pages of a host that a node needs before its texts are compared

# HTML elements by what they do to text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style noscript template iframe object svg canvas math audio video".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
BOILERPLATE = frozenset("nav aside footer form button select option textarea menu dialog search".split())
CONTENT = frozenset(("article", "main"))
# Words of classes, ids and roles that name boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion promoted nav navbar navigation menu breadcrumb breadcrumbs"
    " header masthead footer sidebar aside widget related recommended cookie cookies consent notice alert popup modal overlay newsletter subscribe"
    " subscription signup login share sharing social comment comments reply replies discussion disqus respond form search pagination pager contentinfo"
    " complementary".split()
)
# Tags and words of boilerplate in which articles are comments or links to other pages.
FIRM = frozenset("aside nav menu navbar navigation breadcrumb breadcrumbs related recommended comment comments reply replies discussion disqus respond".split())
HEADERS = frozenset(("header", "masthead"))  # of a site, unless they belong to an article
ARTICLE_WORDS = frozenset("article entry post story".split())
# An opening tag of the first kind ends an open element of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"[a-z]+")


@lru_cache(1 << 16)
def _node(parent: int, style: str) -> int:
    """Number of a style node, the same in every process."""
    return int.from_bytes(blake2b(f"{parent} {style}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _inner_role(outer: int, mark: int | None) -> int:
    """Role of an element: only an article or main part ends boilerplate, and nothing ends firm boilerplate."""
    return outer if mark is None or outer == -2 else mark


class PageText(HTMLParser):
    """Collects the text blocks of a page, each with the number of its element.

    Unclosed and wrongly nested elements are closed where the next block or end tag needs it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []  # tag and number of each open element
        self.tags: defaultdict[str, int] = defaultdict(int)  # open elements by tag
        self.nodes: list[int] = [0]  # each element's style node; elements inside a block share its node
        self.outer: list[int] = [-1]  # number of each element's parent; the first element stands for the page
        self.marks: list[int | None] = [0]  # what each element says of its role; null if it follows its parent
        self.roles: list[int] = [0]  # roles as far as the page is read
        self.loose: list[tuple[int, int]] = []  # depth and number of open boilerplate that may be a wrapper
        self.hidden = 0
        self.parts: list[str] = []
        self.blocks: list[tuple[int, str]] = []  # number of the element, text

    def _flush(self) -> None:
        if not self.parts:
            return
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        self.parts.clear()
        if text:
            self.blocks.append((next((element for tag, element in reversed(self.open) if tag in BLOCKS), 0), text))

    def _close(self, depth: int) -> None:
        tags = [tag for tag, _ in self.open[depth:]]
        if not BLOCKS.isdisjoint(tags):
            self._flush()
        for tag in tags:
            self.tags[tag] -= 1
            self.hidden -= tag in HIDDEN
        del self.open[depth:]
        while self.loose and self.loose[-1][0] >= depth:
            self.loose.pop()

    def _mark(self, tag: str, words: str, outer: int) -> int | None:
        """1 for articles and main parts, -2 for firm and -1 for other boilerplate, null for all else."""
        if tag in CONTENT:
            return 1
        names = frozenset(_WORD.findall(words.lower())) if tag not in ("html", "body", "h1") else frozenset()
        named = names & BOILERPLATE_WORDS
        if outer == 1 or names & ARTICLE_WORDS:
            named -= HEADERS
        if tag in FIRM or named & FIRM:
            return -2
        return -1 if named or tag in BOILERPLATE or tag == "header" and outer == 0 and not names & ARTICLE_WORDS else None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br" or tag == "hr" and self.hidden == 0:
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag == "body" and self.hidden:  # a head that was not closed
            self._close(next(i for i, e in enumerate(self.open) if e[0] in HIDDEN))
        if tag in BLOCKS and not self.hidden:
            for depth in range(len(self.open) - 1, -1, -1):
                other = self.open[depth][0]
                if other == "p" or other in _ENDS.get(tag, ()):
                    self._close(depth)
                elif other in BLOCKS:
                    break
            self._flush()
        given = dict(attrs)
        words = " ".join(filter(None, (given.get("class"), given.get("id"), given.get("role"))))
        outer = self.open[-1][1] if self.open else 0
        mark = self._mark(tag, words, self.roles[outer])
        if mark == 1 and self.roles[outer] > -2:
            for _, wrapper in self.loose:
                self.marks[wrapper] = None
            self.loose.clear()
        elif mark == -1:
            self.loose.append((len(self.open), len(self.marks)))
        self.outer.append(outer)
        self.marks.append(mark)
        self.roles.append(_inner_role(self.roles[outer], mark))
        style = tag + "".join(f".{w}" for w in sorted((given.get("class") or "").split()))
        self.nodes.append(_node(self.nodes[outer], style) if tag in BLOCKS else self.nodes[outer])
        self.open.append((tag, len(self.marks) - 1))
        self.tags[tag] += 1
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.tags[tag]:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                return
            if self.open[depth][0] in ("article", "body") and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)

    @classmethod
    def read(cls, html: str | None, removed: frozenset[int] = frozenset()) -> list[tuple[int, int, str]]:
        """Style node, role and text of each block.

        The role is 1 in an article or main part, negative in boilerplate and 0 elsewhere.  Neutral blocks in
        or under one of the style nodes ``removed`` are left out.
        """
        page = cls()
        page.feed(html or "")
        page.close()
        page._flush()
        roles, cut = [0], [False]
        for outer, mark, node in zip(page.outer[1:], page.marks[1:], page.nodes[1:], strict=True):
            roles.append(_inner_role(roles[outer], mark))
            cut.append(cut[outer] or node in removed)
        return [(page.nodes[e], roles[e], text) for e, text in page.blocks if roles[e] != 0 or not cut[e]]


def _text_blocks(pages: DataFrame) -> DataFrame:
    """A row for each text block of a neutral element: ``host, page, node, text_hash``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, key, html in zip(*batch.columns, strict=True):  # one page at a time
                found = [(node, text) for node, role, text in PageText.read(html.as_py()) if role == 0]
                columns = [pa.array([value.as_py()] * len(found), value.type) for value in (host, key)]
                columns += [pa.array([node for node, _ in found], pa.int64()), pa.array([text for _, text in found], pa.string())]
                if found:
                    yield pa.RecordBatch.from_arrays(columns, names=["host", "page", "node", "text"])

    return pages.select("host", "key", "html").mapInArrow(read, "host string, page long, node long, text string").select(
        "host", "page", "node", F.xxhash64("text").alias("text_hash")
    )


def unimportant_nodes(blocks: DataFrame) -> DataFrame:
    """Style nodes of each host that look and read mostly the same on all pages: ``host, nodes``.

    Entropies are taken over the pages with the node, to the base of their number; a text found on n of
    them has log(n) / log(pages).  A node that n pages each have k times adds n to the pages that agree on k.
    """
    once = blocks.groupBy("host", "node", "text_hash", "page").agg(F.count("*").alias("times"))
    by_page = once.groupBy("host", "node", "page").agg(F.sum("times").alias("times"))
    alike = by_page.groupBy("host", "node", "times").agg(F.count("*").alias("n"))
    looks = (
        alike.groupBy("host", "node")
        .agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("agreed"))
        .where(f"pages >= {LEAST_PAGES}")
        .select("host", "node", "pages", (1 - F.col("agreed") / (F.col("pages") * F.log("pages"))).alias("presentation"))
    )
    texts = once.groupBy("host", "node", "text_hash").agg(F.count("*").alias("found"))
    entropy = F.sum(F.col("found") * F.log("found") / F.log("pages")) / F.sum("found")
    nodes = texts.join(looks, ["host", "node"]).groupBy("host", "node").agg((1 - entropy).alias("content"), F.first("presentation").alias("presentation"))
    importance = PRESENTATION_SHARE * F.col("presentation") + (1 - PRESENTATION_SHARE) * F.col("content")
    return nodes.where(importance < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_set("node").alias("nodes"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id, url, text``, one row for each row of ``pages``.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line feeds in page order.  Null and empty pages, and pages without main text, give
    an empty string.  Pages without a host share one style tree.
    """
    source = pages.select(
        F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html"),
        row_key(html_col).alias("key"), F.coalesce(url_host(url_col), F.lit("")).alias("host"),
    )
    judged = source.join(unimportant_nodes(land(_text_blocks(source), "blocks")), "host", "left").select("page_id", "url", "html", "nodes")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, removed in zip(batch.column(2), batch.column(3), strict=True):
                kept = PageText.read(html.as_py(), frozenset(removed.as_py() or ()))
                texts.append("\n".join(text for _, role, text in kept if role >= 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = source.schema["page_id"].dataType.simpleString()
    return judged.mapInArrow(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page: page_id, url, text and n_chars."""
    return extract_main_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
