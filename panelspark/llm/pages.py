"""The main text of web pages: the article, without what surrounds it.

A page is read into blocks (paragraphs, headings, list items, ...) in page order. Where the markup declares an
article, its blocks are the text, but for the parts that are marked as something else: adverts, forms,
reader comments and the like. Text that two pages share stays there, since copied articles are articles.

A page that declares none is told apart from its frame by the other pages of its host. The word streams of all
that stands outside of articles are put together for each host, and their suffixes are sorted to a depth of
``RUN`` words: suffixes that agree so far are neighbours, and if they come from distinct pages, the run belongs
to the host's frame. Runs are grouped by host and hash, so a host with any share of all pages spreads over all
tasks. Blocks that such runs cover by half or more go, unique ones stay.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import textblocks as tb
from panelspark.llm.documents import stored, table

#: Words that distinct pages of a host must share in a row; a shorter stream is compared whole.
RUN = 8

#: Comments, elements whose content is no text, tags, and what else starts like a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
#: Elements that can hold blocks of their own.
HOLDERS = {"body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "dialog", "fieldset", "figure", "details", "center"}
#: Elements that end the block before them.
BREAKS = HOLDERS | set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre address hr figcaption summary legend option button".split())
#: Elements and words in class or id that mark a part as no article text, wherever they stand.
ASIDE = {"nav", "aside", "footer", "dialog"}
ASIDE_WORDS = set("ad ads advert adverts advertisement sponsored promo cookie cookies consent notice newsletter subscribe popup modal comment comments respond disqus share social login".split())
#: The same outside of an article only: inside, a header holds the headline.
FRAME_WORDS = set("header masthead banner footer menu navbar nav navigation breadcrumb breadcrumbs sidebar widget search pagination pager related".split())

OPEN, ARTICLE, FORM, FRAME = range(4)


class Block(NamedTuple):
    """A paragraph or the like: its text, what it belongs to, and the number of the element that holds it."""

    text: str
    role: int
    holder: int


def role_within(outer: int, name: str, attributes: str) -> int:
    """What an element is, given what it stands in."""
    if outer == FRAME or name in ASIDE or (name == "header" and outer != ARTICLE):
        return FRAME
    named = " ".join("".join(x) for x in re.findall(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", attributes, re.IGNORECASE))
    words = set(re.findall(r"[a-z]+", named.lower())) if named and name not in ("body", "main") else set()
    if name in ("article", "main"):
        return FRAME if words & {"comment", "comments"} else ARTICLE
    if words & ASIDE_WORDS or (outer != ARTICLE and words & FRAME_WORDS):
        return FRAME
    return FORM if name == "form" else outer


def blocks(page: str) -> list[Block]:
    """The blocks of a page with any text: character references decoded, white space runs as one space."""
    found, pieces, place, holders = [], [], 0, 0
    stack = [("", OPEN, 0)]

    def finish() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            found.append(Block(text, *stack[-1][1:]))
        pieces.clear()

    for tag in MARKUP.finditer(page):
        if tag.start() > place:
            pieces.append(html.unescape(page[place : tag.start()]))
        place = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            pieces.append(" ")
        if name not in BREAKS:
            continue
        finish()
        if name not in HOLDERS:
            continue
        if not tag["end"]:
            holders += 1
            stack.append((name, role_within(stack[-1][1], name, tag["rest"]), holders))
        elif any(name == held[0] for held in stack):
            while stack.pop()[0] != name:
                pass
    pieces.append(html.unescape(page[place:]))
    finish()
    if any(block.role == ARTICLE for block in found):
        return [block if block.role == ARTICLE else block._replace(role=FRAME) for block in found]
    return found


def streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words outside of articles, one row for each element that holds some: ``heads``, a hash for each run of
    RUN words, and for pages without an article ``ends``, the number of each block and where its words end."""
    for batch in batches:
        rows = []
        for page, host, text in zip(*(batch.column(name).to_pylist() for name in ("page", "host", "html"))):
            held: dict[tuple[int, int], list[tuple[int, str]]] = {}
            for number, block in enumerate(blocks(text or "")):
                if block.role != ARTICLE:
                    held.setdefault(block[1:], []).append((number, block.text))
            for (role, _), parts in held.items():
                ends = np.cumsum([len(text.split(" ")) for _, text in parts]).tolist() if role == OPEN else None
                rows.append((page, host, " ".join(text for _, text in parts), ends and [{"block": n, "end": end} for (n, _), end in zip(parts, ends)]))
        if not rows:
            continue
        page, host, text, ends = zip(*rows)
        kind = pa.list_(pa.struct([("block", pa.int32()), ("end", pa.int32())]))
        table = pa.record_batch([pa.array(page), pa.array(host), pa.array(text), pa.array(ends, kind)], ["page", "host", "text", "ends"])
        for block in tb.blocks([table]):
            starts, stops, doc = tb.runs(block.data != 32, block.offsets)
            prefix, back = tb.prefix_polynomial(tb.word_hashes(block.data, starts, stops))
            count = np.bincount(doc, minlength=block.rows.num_rows)
            last = np.cumsum(count)[doc]
            first = np.arange(len(doc))
            # The last words of a stream start no run of their own, but a short stream is one run.
            runs = np.flatnonzero((first + RUN <= last) | (first + count[doc] == last))
            stop = np.minimum(runs + RUN, last[runs])
            heads = tb.mix((prefix[stop] - prefix[runs]) * back[runs] + (stop - runs).astype(np.uint64)).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(doc[runs], minlength=block.rows.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(block.rows.column(name) for name in ("page", "host", "ends")), pa.ListArray.from_arrays(pa.array(offsets), pa.array(heads))], ["page", "host", "ends", "heads"])


def unique_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From streams with the places of their shared runs (``shared``): page and number of each block covered by less than half."""
    for batch in batches:
        pages, kept = [], []
        for page, ends, shared in zip(*(batch.column(name).to_pylist() for name in ("page", "ends", "shared"))):
            steps = np.zeros(ends[-1]["end"] + RUN + 1, np.int64)
            steps[shared] += 1
            steps[np.array(shared, np.int64) + RUN] -= 1
            covered = np.concatenate([[0], np.cumsum(np.cumsum(steps) > 0)])
            start = 0
            for block in ends:
                if 2 * (covered[block["end"]] - covered[start]) < block["end"] - start:
                    pages.append(page)
                    kept.append(block["block"])
                start = block["end"]
        yield pa.RecordBatch.from_arrays([pa.array(pages, pa.int64()), pa.array(kept, pa.int32())], ["page", "block"])


def own_blocks(pages: DataFrame) -> DataFrame:
    """Columns page and ``own``, for pages without an article: the numbers of the blocks that are not their host's frame."""
    found = stored(pages.select("page", "host", "html").mapInArrow(streams, "page long, host string, ends array<struct<block int, end int>>, heads array<long>"), "streams")
    runs = found.select("host", "page", F.explode("heads").alias("head"))
    shared = runs.groupBy("host", "head").agg(F.min("page").alias("one"), F.max("page").alias("other")).where("one < other").select("host", "head", F.lit(True).alias("common"))
    open_runs = found.where("ends is not null").select("host", "page", "ends", F.posexplode("heads").alias("place", "head")).join(shared, ["host", "head"], "left")
    places = open_runs.groupBy("page", "ends").agg(F.collect_set(F.when(F.col("common"), F.col("place"))).alias("shared"))
    return places.mapInArrow(unique_blocks, "page long, block int").groupBy("page").agg(F.collect_set("block").alias("own"))


def main_text(pages: DataFrame) -> DataFrame:
    """Columns page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    Blocks are joined by line breaks. A page without main text, and a null one, has an empty text. Repeated
    rows count as one page when runs are compared, and each gets its text. Pages without a host are compared
    with each other.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    pages = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("page"), host.alias("host"))
    own = stored(own_blocks(pages), "own-blocks")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, kept in zip(batch.column("html").to_pylist(), batch.column("own").to_pylist()):
                kept = set(kept or ())
                texts.append("\n".join(b.text for n, b in enumerate(blocks(page or "")) if b.role == ARTICLE or n in kept))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = dict(pages.dtypes)["page_id"]
    texts = pages.join(own, "page", "left").select("page_id", "url", "html", "own").mapInArrow(extract, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of the pages table."""
    return main_text(table(spark, tables_dir, "pages"))
