"""Main text of web pages, by markup and by what a host repeats.

A page is cut into blocks of text. Menus, headers, footers, sidebars, notices,
adverts, forms, comments of readers and code are left out by their elements.
Where a page marks its article, that is the main text, and passages it shares
with other articles stay. On pages without such a mark the host decides:
passages found on several of its pages are boilerplate and are cut out; the
runs of words between them stay.

Repeated passages come from a suffix array of each host: what follows each word
of its pages, in order, so that equal passages stand side by side. All pages of
the host are in it with all their text but that of articles, so a notice that
most pages show in their footer is found on a page without any marks as well.
Spark sorts the array in ranges, whatever the size of the host. Copies of a page
count once, so a page is not boilerplate for being there several times.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.llm.urls import url_host
from tillmatch.llm.words import ranges, runs
from tillmatch.session import fresh_dir, ship_package

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
LEFT_OUT = frozenset(
    "head nav header footer aside menu dialog form button select textarea script style noscript template iframe object svg canvas".split()
)
# Those of them whose content nobody reads as text.
CODE = frozenset("head select textarea script style noscript template iframe object svg canvas".split())
# Class names and ids of such parts on any element, inside an article as well.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comments cookies footer menu nav navbar navigation newsletter popup "
    "sidebar sponsored toolbar".split()
)
# Outside articles these count too, and names that end in one of all these: site-header, cookie-notice.
PAGE_NAMES = LEFT_OUT_NAMES | frozenset("banner comment cookie header modal notice promo related sharing social subscribe widget".split())
# Optional end tags: one of these closes an open one of the same name.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())

# A repeated passage has so many words or is a whole block, and is on so many pages.
PASSAGE_WORDS = 8
PASSAGE_PAGES = 3


class _Blocks(HTMLParser):
    """Collects the blocks of a page, each with whether it is in an article, and
    those of the parts left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # element and whether it is left out
        self.count: Counter[str] = Counter()  # open elements by name
        self.hidden = self.articles = self.code = 0
        self.parts: list[str] = []
        self.blocks: list[tuple[str, bool]] = []
        self.left_out_parts: list[str] = []
        self.left_out: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.articles > 0))
        self.parts = []
        if self.left_out_parts:
            self.left_out.append(" ".join("".join(self.left_out_parts).split()))
            self.left_out_parts = []

    def _close_last(self) -> None:
        tag, left_out = self.open.pop()
        self.count[tag] -= 1
        self.hidden -= left_out
        self.articles -= tag in ("article", "main")
        self.code -= tag in CODE

    def _is_left_out(self, tag, attrs) -> bool:
        if tag in ("html", "body", "article", "main"):
            return False
        if tag in LEFT_OUT:
            return not (tag == "header" and self.articles)  # an article's own header holds its title
        names = {w for k, v in attrs if k in ("class", "id") and v for w in v.lower().split()}
        if self.articles:
            return not names.isdisjoint(LEFT_OUT_NAMES)
        return any(re.split("[_-]", name)[-1] in PAGE_NAMES for name in names)

    def handle_starttag(self, tag, attrs) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        if tag in CLOSES_ITSELF and self.open and self.open[-1][0] == tag:
            self._close_last()
        self.open.append((tag, left_out := self._is_left_out(tag, attrs)))
        self.count[tag] += 1
        self.hidden += left_out
        self.articles += tag in ("article", "main")
        self.code += tag in CODE

    def handle_endtag(self, tag) -> None:
        if tag not in INLINE:
            self._end_block()
        if self.count[tag]:
            while self.open[-1][0] != tag:
                self._close_last()
            self._close_last()

    def handle_data(self, data) -> None:
        if not self.hidden:
            self.parts.append(data)
        elif not self.code:
            self.left_out_parts.append(data)


def _closed(html: str) -> str:
    """The page with comments and tags that never end turned into text. The parser
    would look for the end of each through all of the page."""
    end = html.rfind("-->") + 1
    html = html[:end] + html[end:].replace("<!--", "&lt;!--")
    end = html.rfind(">") + 1
    return html[:end] + html[end:].replace("<", "&lt;")


def page_blocks(html: str | None) -> tuple[list[str], bool, list[str]]:
    """The blocks of a page that may be main text, whether an article marks them,
    and the other blocks that are long enough for a passage."""
    parser = _Blocks()
    parser.feed(_closed(html or ""))
    parser.close()
    parser._end_block()
    marked = [text for text, in_article in parser.blocks if in_article]
    plain = [text for text, in_article in parser.blocks if not in_article]
    # A menu's short entries say nothing about equal headings elsewhere.
    around = [text for text in parser.left_out + (plain if marked else []) if text.count(" ") >= PASSAGE_WORDS - 1]
    return marked or plain, bool(marked), around


def _parsed(html: pa.Array) -> pa.Array:
    blocks, marked, around = zip(*(page_blocks(page.as_py()) for page in html)) if len(html) else ((), (), ())
    texts = pa.list_(pa.string())
    return pa.StructArray.from_arrays([pa.array(blocks, texts), pa.array(marked, pa.bool_()), pa.array(around, texts)], ["blocks", "marked", "around"])


SUFFIXES = "host long, suffix binary, page long, block int, word int"


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each place of a page where a passage can begin, with the codes of the words
    from there on, as many as a passage has. Zeros follow the end of a block."""
    for batch in batches:
        hosts, pages, texts = batch.columns
        sizes = texts.value_lengths().to_numpy(zero_copy_only=False)
        page_of, block_of = np.repeat(np.arange(len(sizes)), sizes), ranges(np.zeros(len(sizes), np.int64), sizes)
        for run in runs(texts.flatten()):
            words = np.diff(run.words)
            places = np.where(words > 0, np.maximum(words - PASSAGE_WORDS + 1, 1), 0)
            at = ranges(run.words[:-1], places)
            codes = np.append((run.word_hashes() >> np.uint64(32)).astype(">u4") | 1, np.zeros(PASSAGE_WORDS, ">u4"))
            following = at[:, None] + np.arange(PASSAGE_WORDS)
            suffixes = np.where(following < np.repeat(run.words[1:], places)[:, None], codes[following], 0).astype(">u4")
            ends = np.arange(len(at) + 1, dtype=np.int32) * suffixes.itemsize * PASSAGE_WORDS
            block = run.first + np.repeat(np.arange(len(run)), places)
            owner = pa.array(page_of[block])
            yield pa.RecordBatch.from_arrays(
                [
                    hosts.take(owner),
                    pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(suffixes.tobytes())]),
                    pages.take(owner),
                    pa.array(block_of[block], pa.int32()),
                    pa.array(at - np.repeat(run.words[:-1], places), pa.int32()),
                ],
                ["host", "suffix", "page", "block", "word"],
            )


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walks along sorted suffixes and counts the pages of each run of equal ones.
    A run that touches the end of a batch may go on in the next and comes in parts."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        hosts, pages = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        suffixes = np.array(batch.column(1).to_pylist(), f"V{4 * PASSAGE_WORDS}")
        begins = np.append(True, (hosts[1:] != hosts[:-1]) | (suffixes[1:] != suffixes[:-1]))
        fresh = begins | np.append(True, pages[1:] != pages[:-1])
        fresh[0] = last != (hosts[0], suffixes[0].tobytes(), pages[0])
        last = (hosts[-1], suffixes[-1].tobytes(), pages[-1])
        first = np.flatnonzero(begins)
        counts = np.add.reduceat(fresh.astype(np.int64), first)
        told = counts >= PASSAGE_PAGES
        told[[0, -1]] = True
        runs_told = batch.select([0, 1]).take(pa.array(first[told]))
        yield pa.RecordBatch.from_arrays([*runs_told.columns, pa.array(counts[told])], ["host", "suffix", "pages"])


def repeated_passages(streams: DataFrame) -> DataFrame:
    """The passages on several pages of a host, as ``host`` and ``suffix``.

    ``streams`` has the columns host, page and blocks. A passage that most pages
    share may reach over several ranges of the array, so its parts are summed.
    """
    order = ["host", "suffix", "page"]
    array = streams.mapInArrow(_suffixes, SUFFIXES).select(order).repartitionByRange(*order).sortWithinPartitions(*order)
    found = array.mapInArrow(_equal_neighbours, "host long, suffix binary, pages long").groupBy("host", "suffix").agg(F.sum("pages").alias("pages"))
    return found.where(F.col("pages") >= PASSAGE_PAGES).select("host", "suffix")


def _without(pages: pa.Array, repeated: pa.Array) -> pa.Array:
    """The text of each page less the words that its repeated passages cover."""
    texts = []
    for blocks, gone in zip(pages.to_pylist(), repeated.to_pylist()):
        words = [block.split(" ") for block in blocks]
        covered = [np.zeros(len(w) + PASSAGE_WORDS, bool) for w in words]
        for place in gone or ():
            covered[place["block"]][place["word"] : place["word"] + PASSAGE_WORDS] = True
        texts.append(" ".join(w for some, out in zip(words, covered) for w, cut in zip(some, out) if not cut))
    return pa.array(texts, pa.string())


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` and ``n_chars``.

    A page without main text, or without html, has an empty text. Pages with a
    null url count as one host. Ids may be null or repeated, and each row counts;
    further columns of ``pages`` are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    work = fresh_dir(spark, "page-blocks")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    parse = F.arrow_udf(_parsed, "blocks array<string>, marked boolean, around array<string>")
    parsed = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), parse(html_col).alias("p")).select("id", "url", "p.*")
    # Read several times below, so written once instead of parsed again each time.
    parsed = written(parsed, "parsed")
    marked = parsed.where("marked or size(blocks) = 0").select("id", "url", F.array_join("blocks", " ").alias("text"))

    # Pages of a host with the same blocks are one page.
    host = F.xxhash64(url_host(F.col("url")))
    keyed = parsed.withColumns({"host": host, "page": F.xxhash64(host, "blocks")})
    others = keyed.where(~F.col("marked") & (F.size("blocks") > 0))
    own = others.select("host", "page", "blocks").dropDuplicates(["page"])
    around = keyed.where(F.size("around") > 0).select("host", "page", F.col("around").alias("blocks")).distinct()
    # Written, so that the joins with them can split what many pages share.
    repeated = written(repeated_passages(own.union(around)), "repeated")
    places = own.mapInArrow(_suffixes, SUFFIXES).join(repeated, ["host", "suffix"])
    gone = written(places.groupBy("page").agg(F.collect_list(F.struct("block", "word")).alias("gone")), "gone")
    cut = F.arrow_udf(_without, "string")
    others = others.join(gone, "page", "left").select("id", "url", cut("blocks", "gone").alias("text"))
    return marked.union(others).select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
