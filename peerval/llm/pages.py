"""Main text of web pages by site style trees.

The pages of a host share templates. Merging their element trees shows, for
every branch, how its layout and its content vary over the pages: what looks
and reads the same everywhere belongs to the site, what varies is the page's
own. Branch importance combines the entropy of layouts with how few pages share
each piece of content, from 0 to 1, and branches of low importance are removed.

Markup that states its purpose overrides the statistics: menus, footers, forms,
adverts, reader comments and the like have importance 0 wherever they stand, and
where a page marks its article, so has everything outside it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval.llm.text import extended, reliable_checkpoint, slices

LEAST_IMPORTANCE = 0.2
LEAST_PAGES = 8  # different pages that must show a branch before its statistics count
LAYOUT_DECAY = 0.9  # each child element takes a tenth of the remaining weight from content to layout
BROADCAST_HOSTS = 20_000  # up to so many hosts with removed branches, their list goes to every task

_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg math select".split())
_FURNITURE = frozenset("nav footer aside form button menu dialog head".split()) | _RAW
_ARTICLE = frozenset(("article", "main"))
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_PARAGRAPH_ENDS = frozenset("p div ul ol dl table h1 h2 h3 h4 h5 h6 section article main aside nav header footer form blockquote pre hr figure address fieldset".split())
_NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|disqus|respond|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|"
    r"side-?bar|menu|nav\w*|breadcrumbs?|footer|masthead|site-header|page-header|share|sharing|social|related|widget|toolbar|pagination)(?:$|[\s_-])", re.I
)
_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>?", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Element(NamedTuple):
    tag: str
    path: str
    furniture: bool  # this element or one around it states that it is not content
    article: bool  # this element or one around it is the article
    children: list[str]


class Block(NamedTuple):
    """A stretch of text between block elements, with the paths of the elements around it, outermost first."""

    text: str
    paths: tuple[str, ...]
    furniture: bool
    article: bool


def parse(page: str) -> tuple[list[Block], list[Element]]:
    """The text blocks and the elements of a page; unclosed and stray tags are taken as browsers take them."""
    blocks, elements, pending = [], [], []
    root = Element("", "", False, False, [])
    stack, at = [root], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            inner = stack[-1]
            blocks.append(Block(text, tuple(e.path for e in stack[1:]), inner.furniture, inner.article))

    while at < len(page):
        found = _MARKUP.search(page, at)
        pending.append(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        closing, tag = found[1], found[2].lower()
        if tag in _INLINE:
            if tag == "br":
                pending.append(" ")
            continue
        end_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in _RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>?", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if stack[-1].tag == "p" and tag in _PARAGRAPH_ENDS or stack[-1].tag in _CLOSED_BY.get(tag, ()):
            stack.pop()
        names = " ".join(filter(None, (x for m in _NAMES.findall(found[3]) for x in m)))
        around = stack[-1]
        article = around.article or tag in _ARTICLE
        furniture = around.furniture or tag in _FURNITURE or (tag == "header" and not article) or bool(tag not in ("html", "body", *_ARTICLE) and _NAMED.search(names))
        element = Element(tag, f"{around.path}/{tag}.{re.sub(r'[0-9]+', '#', names)}", furniture, article, [])
        around.children.append(tag)
        elements.append(element)
        if tag not in _VOID:
            stack.append(element)
    end_block()
    return blocks, elements


@lru_cache(1 << 16)
def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def host_of(url: str | None) -> str | None:
    try:
        return urlsplit(url or "").hostname
    except ValueError:
        return None


_BRANCHES = "host string, page long, branches array<struct<branch: long, layout: boolean, value: long, children: int>>"


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page with a host its hash, and the layouts and the content of its branches."""
    kind = pa.list_(pa.struct([("branch", pa.int64()), ("layout", pa.bool_()), ("value", pa.int64()), ("children", pa.int32())]))
    for batch in slices(batches, "html"):
        hosts, numbers, branches = [], [], []
        for url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist()):
            if not page or not (host := host_of(url)):
                continue
            blocks, elements = parse(page)
            found = {(_number(e.path), True, _number(" ".join(e.children)), len(e.children)) for e in elements}
            found.update((_number(path), False, value, 0) for b in blocks for value in [_number.__wrapped__(b.text)] for path in b.paths)
            hosts.append(host)
            numbers.append(_number.__wrapped__(page))
            branches.append([dict(zip(("branch", "layout", "value", "children"), x)) for x in found])
        yield pa.record_batch({"host": pa.array(hosts, pa.string()), "page": pa.array(numbers, pa.int64()), "branches": pa.array(branches, kind)})


def branch_importance(pages: DataFrame) -> DataFrame:
    """The merged tree of each host: host, branch, n_pages and importance; equal pages count once.

    A layout that all pages share has entropy 0, and content found on all pages
    shares nothing with a page's own; both make a branch unimportant.
    """
    seen = pages.select("url", "html").mapInArrow(_branches, _BRANCHES).dropDuplicates(["host", "page"]).select("host", F.inline("branches"))
    shared = seen.groupBy("host", "branch", "layout", "value").agg(F.count("*").alias("n"), F.max("children").alias("children"))
    total = F.sum(F.when(F.col("layout"), F.col("n")))
    spread = F.sum(F.when(F.col("layout"), F.col("n") * F.log("n")))
    merged = shared.groupBy("host", "branch").agg(
        total.alias("n_pages"), spread.alias("spread"), F.max("children").alias("children"), F.avg(F.when(~F.col("layout"), F.log("n"))).alias("content"),
    )
    size = F.log(F.greatest("n_pages", F.lit(2)))
    entropy = (F.log("n_pages") - F.col("spread") / F.col("n_pages")) / size
    own = 1 - F.least(F.coalesce(F.col("content"), F.lit(0.0)) / size, F.lit(1.0))
    weight = F.pow(F.lit(LAYOUT_DECAY), F.col("children"))
    return merged.select("host", "branch", "n_pages", ((1 - weight) * entropy + weight * own).alias("importance"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``url`` and ``html``) with each page's main text in the column ``text``.

    Blocks are joined by one line feed, white space within a block is one space.
    The text is empty where ``html`` is null, empty or all furniture. Pages
    without a host are judged by their markup alone. An existing column ``text``
    is replaced.
    """
    weak = branch_importance(pages).where((F.col("n_pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
    weak = reliable_checkpoint(weak.groupBy("host").agg(F.collect_list("branch").alias("_removed")))
    few = weak.count() <= BROADCAST_HOSTS

    def host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("_host", pa.array([host_of(url) for url in batch.column("url").to_pylist()], pa.string()))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = []
            for page, removed in zip(batch.column("html").to_pylist(), batch.column("_removed").to_pylist()):
                blocks, _ = parse(page or "")
                marked, removed = any(b.article for b in blocks), set(removed or ())
                kept = (b for b in blocks if not b.furniture and (b.article if marked else not removed or removed.isdisjoint(map(_number, b.paths))))
                texts.append("\n".join(b.text for b in kept))
            yield batch.drop_columns(["_host", "_removed"]).append_column("text", pa.array(texts, pa.string()))

    pages = pages.drop("text", "_host", "_removed")
    hosted = pages.mapInArrow(host, extended(pages, "_host string"))
    found = hosted.join(F.broadcast(weak) if few else weak, hosted["_host"] == weak["host"], "left").drop("host")
    return found.mapInArrow(extracted, extended(pages, "text string"))
