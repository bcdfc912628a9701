"""Main text of web pages, freed from what a site repeats on its pages.

Every element outside the article is hashed with all it holds.  Subtrees that recur
on many pages of a host are the site's template and are deleted there.  Elements
whose tag, role or class says that they are no main text go as well, which covers
hosts with too few pages to count.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.llm.broadcasts import broadcast_if_few
from cardlens.llm.url_rules import host_of
from cardlens.session import cut_lineage

# A subtree is template if it stands on this many different pages and this share of its host's.
MIN_PAGES = 5
MIN_SHARE = 0.01
BROADCAST_HOSTS = 100_000

ARTICLE = frozenset({"article", "main"})
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
NOT_SHOWN = frozenset("head script style template noscript iframe object svg canvas audio video select textarea button title".split())
NOT_MAIN_TAGS = frozenset("nav header footer aside form dialog menu".split())
NOT_MAIN_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
NOT_MAIN_CLASSES = frozenset(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer menu modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split()
)


# Why an element is no main text.  A form may wrap a whole page, so an article inside it still counts.
MAIN, IN_FORM, NOT_MAIN = 0, 1, 2


class _Element:
    __slots__ = ("tag", "digest", "status", "block_status", "shown", "article", "place")

    def __init__(self, tag: str, outer: _Element | None, status: int, place: int):
        self.tag, self.status, self.place = tag, status, place
        self.digest = xxhash.xxh64(tag)
        self.shown = tag not in NOT_SHOWN and (outer is None or outer.shown)
        self.article = tag in ARTICLE or (outer is not None and outer.article)
        self.block_status = status if tag in BLOCKS or outer is None else outer.block_status


class _PageReader(HTMLParser):
    """Collects each block of a page as (text, no main text by itself, enclosing subtrees)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.subtrees: list[int] = []
        self.blocks: list[tuple[str, bool, list[int]]] = []
        self.pieces: list[str] = []

    def read(self, html: str) -> list[tuple[str, bool, list[int]]]:
        self.feed(html)
        self.close()
        self._end_block()
        self._close_down_to(0)
        return [(text, dropped, [self.subtrees[k] for k in inside]) for text, dropped, inside in self.blocks]

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if not text:
            return
        inner = self.open[-1] if self.open else None
        inside = [] if inner is None or inner.article else [e.place for e in self.open if e.tag not in ("html", "body")]
        self.blocks.append((text, inner is not None and inner.block_status != MAIN, inside))

    def _close_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            digest = element.digest.digest()
            self.subtrees[element.place] = int.from_bytes(digest, "big", signed=True)
            if self.open:
                self.open[-1].digest.update(digest)

    def _close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, and a new list item the one before it."""
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag in ("p", tag if tag == "li" else "p"):
                self._close_down_to(depth)
                return
            if self.open[depth].tag in BLOCKS:
                return

    def _status(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        outer = self.open[-1].status if self.open else MAIN
        # An article's header holds its headline.
        headline = tag == "header" and bool(self.open) and self.open[-1].article
        if outer == NOT_MAIN or (tag in NOT_MAIN_TAGS and not headline):
            return NOT_MAIN
        if tag in ("html", "body") or (tag in ARTICLE and not (self.open and self.open[-1].article)):
            return MAIN
        named = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role")}
        words = f"{named.get('class', '')} {named.get('id', '')}".replace("-", " ").replace("_", " ").split()
        if named.get("role") in NOT_MAIN_ROLES or not NOT_MAIN_CLASSES.isdisjoint(words):
            return NOT_MAIN
        return IN_FORM if tag == "form" else outer

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close_implied(tag)
        if tag in VOID:
            self.pieces.append(" " if tag == "br" else "")
            return
        outer = self.open[-1] if self.open else None
        self.open.append(_Element(tag, outer, self._status(tag, attrs), len(self.subtrees)))
        self.subtrees.append(0)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                self._close_down_to(depth)
                return
            if tag not in BLOCKS and self.open[depth].tag in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if self.open:
            inner = self.open[-1]
            inner.digest.update(data.encode("utf-8", "replace"))
            if not inner.shown or inner.status != inner.block_status:
                return
        self.pieces.append(data)


_BLOCK = T.StructType().add("text", "string").add("dropped", "boolean").add("inside", T.ArrayType(T.LongType()))


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        others, pages = [batch.column(k) for k in range(batch.num_columns - 1)], batch.column(batch.num_columns - 1)
        for row in range(0, batch.num_rows, 256):
            blocks = [
                [{"text": t, "dropped": d, "inside": i} for t, d, i in _PageReader().read(page.as_py() or "")]
                for page in pages.slice(row, 256)
            ]
            kind = pa.list_(pa.struct([("text", pa.string()), ("dropped", pa.bool_()), ("inside", pa.list_(pa.int64()))]))
            yield pa.RecordBatch.from_arrays(
                [*(x.slice(row, 256) for x in others), pa.array(blocks, type=kind)], names=[*batch.schema.names[:-1], "blocks"]
            )


def _host_templates(read: DataFrame) -> DataFrame:
    """For each host, the subtrees that recur on many of its pages.

    Pages with the same text count once, so an article does not become a template by
    having several addresses.  A page holds few subtrees and each template needs its share
    of the pages, so the list of a host stays short however many pages it has.
    """
    subtrees = F.array_sort(F.array_distinct(F.flatten(F.col("blocks.inside")))).alias("subtrees")
    pages = read.select("host", F.xxhash64("blocks.text").alias("content"), subtrees)
    pages = cut_lineage(pages.groupBy("host", "content").agg(F.min("subtrees").alias("subtrees")))
    hosts = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    counted = pages.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("pages"))
    return (
        counted.where(F.col("pages") >= MIN_PAGES)
        .join(hosts, "host")
        .where(F.col("pages") >= MIN_SHARE * F.col("host_pages"))
        .groupBy("host")
        .agg(F.collect_list("subtree").alias("templates"))
    )


def _letters(blocks: Column) -> Column:
    return F.aggregate(blocks, F.lit(0), lambda total, b: total + F.length(b["text"]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every whole page.

    Returns one row per input row: ``page_id``, ``url``, ``text``, ``n_chars`` and
    ``template_blocks`` (blocks found on many pages of the host).  Blocks are joined by
    line feeds, white space inside them is one space, and character references are
    decoded.  Null and empty pages give an empty text.  Text inside ``article`` and
    ``main`` is never taken for a template, even if many pages repeat it; nor is a part
    that holds most of a page's text.  Repeated rows count as one page of their host but
    are all returned.  Pages with a null url or one without a host count as one host.
    """
    page = F.struct("page_id", "url").alias("page")
    rows = pages.select(page, host_of(F.col("url")).alias("host"), F.col("html"))
    blocks = T.StructField("blocks", T.ArrayType(_BLOCK))
    read = rows.mapInArrow(_read_pages, T.StructType([*rows.schema.fields[:2], blocks]))

    templates = broadcast_if_few(cut_lineage(_host_templates(read)), BROADCAST_HOSTS)
    recurring = F.array_intersect(F.flatten("blocks.inside"), F.coalesce("templates", F.array().cast("array<long>")))
    # A recurring part that holds most of what a page says is its article.
    main = F.filter("blocks", lambda b: ~b["dropped"])
    article = F.filter(
        "known", lambda part: 2 * _letters(F.filter("main", lambda b: F.array_contains(b["inside"], part))) > _letters(F.col("main"))
    )
    kept = F.filter(
        "main", lambda b: ~F.arrays_overlap(b["inside"], F.col("known")) | F.arrays_overlap(b["inside"], F.col("article"))
    )
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    recurring_blocks = F.filter("blocks", lambda b: F.arrays_overlap(b["inside"], F.col("known")))
    return (
        read.join(templates, "host", "left")
        .withColumns({"known": recurring, "main": main})
        .withColumn("article", article)
        .select("page.*", text.alias("text"), F.size(recurring_blocks).alias("template_blocks"))
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "template_blocks")
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every row of ``pages``; see :func:`extract_main_text`."""
    return extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
