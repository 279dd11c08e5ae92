"""The main text of web pages: what markup names, without what repeats on the host.

Elements that are named as navigation, adverts, comments and the like are
dropped, and what stands in an ``article`` (or else ``main``) element is kept.
Every page is then compared with the other pages of its host. Every block of
text begins a suffix of its page, and suffixes with equal first words are brought
together. On pages without an article, long runs of text that other pages have
too are boilerplate, and only unique runs stay. Articles may quote each other,
so there a run must stand in most of the host's articles to be boilerplate. An
article that consists mostly of such runs is a version of the others and stays whole.

Pages whose whole text is equal count as one page there, so copies of an
article don't delete each other. A null or empty page has no text. Pages
without a host in their url are not compared with others. Repeated page ids and
rows are kept, and columns other than page_id, url and html are not looked at.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.store import saved, table

#: Words that a run of blocks needs, for its repetition to count.
MIN_WORDS = 5
#: Different articles that must share a run, for it to be boilerplate.
MIN_ARTICLES = 5

_VALUE = r"""(?:[^>"']++|"[^"]{0,4096}+"|'[^']{0,4096}+')*+"""
#: Comments; elements whose content is no text; tags; and a tag that the page's end cuts off.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe|noscript|template|svg|math|select|object)\b(?:{_VALUE}|[^>]*+)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_VALUE}|[^>]*+)>|<[!?/][^>]*>|<[a-z/!?][^>]*\Z", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph, and those that end an open one of their own kind.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}, "body": {"head"}}
#: No end tag reaches beyond these for an element that may lack one.
SCOPES = frozenset("article aside body div footer form header main nav ol section table td th ul".split())
#: Elements that are never main text.
DROPPED = frozenset("aside audio button canvas dialog footer form head menu nav video".split())
#: Words in class, id and role that name a part which isn't main text.
PARTS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promotion recommended related replies reply respond search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
#: With these beside them, such words describe a page's layout: "has-sidebar", "no-comments".
LAYOUT = frozenset("has no with without".split())
OTHER, MAIN, ARTICLE = range(3)


def _part(tag: str, attributes: str, inside: int) -> int | None:
    """What an element's own text counts as, or None if it isn't main text."""
    if tag in DROPPED or (tag == "header" and inside < ARTICLE):
        return None
    named = ARTICLE if tag == "article" else MAIN if tag == "main" else OTHER
    if attributes:
        if tag not in ("html", "body", "main"):
            for found in _NAMES.findall(attributes):
                words = {w.lower() for w in _WORD.findall("".join(found))}
                if words & PARTS and not words & LAYOUT:
                    return None
                if "articlebody" in "".join(found).lower():
                    named = ARTICLE
        if _HIDDEN.search(attributes):
            return None
    return max(named, inside)


def text_blocks(html: str) -> tuple[list[str], int]:
    """The page's candidate blocks in page order, and the kind of element that vouches for them.

    If articles have text, only theirs counts; else that of ``main``; else all
    text that no element's name rules out.
    """
    out: tuple[list[str], ...] = ([], [], [])
    stack: list[tuple[str, int | None]] = [("", OTHER)]
    pending: list[str] = []
    part: int | None = OTHER
    at = 0

    def flush():
        if pending:
            text = " ".join(unescape("".join(pending)).split())
            if text:
                out[part].append(text)
            pending.clear()

    for found in _MARKUP.finditer(html):
        start = found.start()
        if part is not None and start > at:
            pending.append(html[at:start])
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in VOID:
            if part is not None and tag in ("br", "hr"):
                pending.append(" ")
            continue
        if tag not in INLINE and part is not None:
            flush()
        if found[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    if part is not None and stack[i - 1][1] != part:
                        flush()
                    del stack[i:]
                    break
                if stack[i][0] in SCOPES and tag not in SCOPES:
                    break
        else:
            closed = ITEMS.get(tag) or (("p",) if tag not in INLINE else ())
            for i in range(len(stack) - 1, 0, -1) if closed else ():
                if stack[i][0] in closed:
                    del stack[i:]
                    break
                if stack[i][0] in SCOPES and tag not in ("tr", "body"):
                    break
            inside = stack[-1][1]
            own = None if inside is None else _part(tag, found[4].strip(), inside)
            if part is not None and own is not None and own != part:
                flush()
            if not found[4].endswith("/"):
                stack.append((tag, own))
        part = stack[-1][1]
    if part is not None:
        pending.append(html[at:])
        flush()
    kind = next((k for k in (ARTICLE, MAIN) if out[k]), OTHER)
    return out[kind], kind


def _runs(blocks: list[str]) -> list[tuple[int, int]]:
    """From every block on, and up to every block, the shortest run of blocks with ``MIN_WORDS`` words."""
    ends = np.cumsum([b.count(" ") + 1 for b in blocks])
    starts = np.concatenate([[0], ends[:-1]])
    n = np.arange(len(blocks))
    last = np.searchsorted(ends, starts + MIN_WORDS)
    first = np.searchsorted(starts, ends - MIN_WORDS, side="right") - 1
    return sorted({(a, b) for a, b in [*zip(n.tolist(), last.tolist()), *zip(first.tolist(), n.tolist())]
                   if 0 <= a and b < len(blocks)})


def _digest(texts: list[str]) -> bytes:
    return blake2b("\n".join(texts).encode(errors="replace"), digest_size=16).digest()


def _suffixes(host: str | None, blocks: list[str]) -> list[tuple[bytes, int, int]]:
    """The first words of the page's suffixes, as digests that only pages of one host share, and the blocks they cover."""
    return [(_digest([host, *blocks[a:b + 1]]), a, b) for a, b in _runs(blocks)] if host and blocks else []


def _parse(batches):
    for batch in batches:
        found = [text_blocks(h) if h else ([], ARTICLE) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), batch.column("host"), pa.array([b for b, _ in found], pa.list_(pa.string())),
             pa.array([kind == ARTICLE for _, kind in found], pa.bool_()),
             pa.array([int.from_bytes(_digest(b)[:8], "big", signed=True) for b, _ in found], pa.int64()),
             pa.array([_suffixes(host, b) for host, (b, _) in zip(batch.column("host").to_pylist(), found)],
                      pa.list_(pa.struct([("head", pa.binary()), ("first", pa.int32()), ("last", pa.int32())])))],
            ["page_id", "url", "host", "blocks", "article", "page", "suffixes"])


def _unique(batches):
    """Take the repeated runs out of each page's blocks."""
    for batch in batches:
        texts = []
        for blocks, article, repeats in zip(*(batch.column(c).to_pylist() for c in ("blocks", "article", "repeats"))):
            cover = np.zeros(len(blocks) + 1, np.int64)
            for run in repeats or ():
                cover[run["first"]] += 1
                cover[run["last"] + 1] -= 1
            kept = " ".join(b for b, c in zip(blocks, np.cumsum(cover)) if not c)
            whole = " ".join(blocks)
            texts.append(whole if article and 2 * len(kept) < len(whole) else kept)
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; the text is empty if there is none."""
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    key = f"page_id {kinds['page_id']}, url string"
    host = F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1))
    parsed = saved(pages.select("page_id", "url", "html", host.alias("host")).mapInArrow(
        _parse, f"{key}, host string, blocks array<string>, article boolean, page bigint, "
                "suffixes array<struct<head: binary, first: int, last: int>>")
        .withColumn("row", F.monotonically_increasing_id()), "page-blocks")
    suffixes = parsed.select("host", "row", "article", "page", F.explode("suffixes").alias("s")).select(
        "host", "row", "article", "page", "s.*")
    # Few suffixes are shared. Saved, their size is known, so Spark need not shuffle the others again.
    shared = saved(suffixes.groupBy("head", "article").agg(F.min("page").alias("a"), F.max("page").alias("b"))
                   .where("a != b").select("head", "article"), "shared-suffixes")
    met = suffixes.join(shared, ["head", "article"], "left_semi")
    articles = parsed.where("article").groupBy("host").agg(F.count_distinct("page").alias("articles"))
    usual = (met.where("article").groupBy("host", "head").agg(F.count_distinct("page").alias("n"))
             .where(F.col("n") >= MIN_ARTICLES).join(articles, "host").where("2 * n > articles"))
    repeats = saved(met.where("not article").unionByName(met.where("article").join(usual.select("head"), "head", "left_semi"))
                    .groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("repeats")), "repeated-runs")
    return parsed.select("row", "page_id", "url", "blocks", "article").join(repeats, "row", "left").select(
        "page_id", "url", "blocks", "article", "repeats").mapInArrow(_unique, f"{key}, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return main_text(table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
