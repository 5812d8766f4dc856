"""The main text of web pages, without what their site repeats around it.

Every element's subtree is hashed and counted over the different pages of its host.  Subtrees that
recur on many are the site's template and are deleted.  Menus, adverts and the like that are too rare
to be counted are recognised by their elements, roles and class names.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<skipped>script|style|template|noscript|svg|iframe|select|textarea|button)\b.*?(?:</(?P=skipped)\s*>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>[^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*)>
  | <[a-z/!?][^>]*(?:>|\Z)
  | (?P<text>[^<]+|<)""", re.S | re.I | re.X)

_LABELS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
MAIN = {"article", "main"}
AROUND = set("head nav header footer aside form dialog menu".split())
AROUND_LABELS = set("ad ads advert adverts advertisement sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb "
                    "breadcrumbs footer cookie cookies consent notice popup modal newsletter subscribe share social related "
                    "comment comments contentinfo complementary search alert".split())
# Inside an article only these are marked by their id; on headings, sections and paragraphs ids are link targets.
BOXES = {"div", "ul", "ol"}
# An element in the first column ends when one of its second column begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class _Element:
    __slots__ = ("tag", "around", "main", "content", "begin", "encloses_main")

    def __init__(self, tag, around, main, begin):
        self.tag, self.around, self.main, self.begin = tag, around, main, begin
        self.content, self.encloses_main = [], False


def _is_around(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element is marked as something other than main text.

    Outside an article each word of a label counts (``top-menu``), inside one only whole names do, since
    an author's own labels hold such words too (``ad-hoc``).  Labels of the whole page mark nothing.
    """
    if tag in ("html", "body"):
        return False
    if tag in AROUND and not (in_main and tag == "header"):
        return True
    if not attributes.strip():
        return False
    between = r"\s+" if in_main else r"[^a-z]+"
    labels = {word for found in _LABELS.finditer(attributes) if not in_main or tag in BOXES or found[1].lower() != "id"
              for word in re.split(between, (found[2] or found[3] or found[4] or "").lower())}
    return bool(labels & AROUND_LABELS) or bool(_HIDDEN.search(attributes))


def read_page(source: str) -> tuple[list[str], list[bool], list[tuple[int, int, int]]]:
    """A page's text blocks in order, whether each can be main text, and the page's subtrees.

    A subtree is its digest and the numbers of its first block and of the one after its last.  What an author
    repeats inside an article is no template, so subtrees within or around one are left out.  An element's digest is
    made of those of its children, so the time taken grows with the page's length alone, however deep it is.
    """
    opened: list[_Element] = []
    depth: Counter[str] = Counter()
    texts: list[str] = []
    inside: list[tuple[bool, bool]] = []
    pending: list[str] = []
    subtrees: list[tuple[int, int, int]] = []

    def flush():
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            around, main = (opened[-1].around, opened[-1].main) if opened else (False, False)
            texts.append(text)
            inside.append((main, around))
            if opened:
                opened[-1].content.append(text)
                opened[-1].encloses_main |= main and not around

    def close(count: int):
        flush()
        for _ in range(count):
            element = opened.pop()
            depth[element.tag] -= 1
            digest = xxhash.xxh3_64_intdigest("\0".join([f"<{element.tag}>", *element.content]))
            if opened:
                opened[-1].content.append(f"<{digest}>")
                opened[-1].encloses_main |= element.encloses_main
            if element.content and not element.encloses_main and not element.main and element.tag not in ("html", "body"):
                subtrees.append((digest - (1 << 63), element.begin, len(texts)))

    for token in _TOKEN.finditer(source):
        if token["text"]:
            pending.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                pending.append(" ")
            continue
        flush()
        if tag in VOID:
            continue
        if token["end"]:
            if depth[tag]:
                close(next(n for n, element in enumerate(reversed(opened), 1) if element.tag == tag))
            continue
        if opened and (opened[-1].tag == "p" or tag in ENDED_BY.get(opened[-1].tag, ())):
            close(1)
        outer = opened[-1] if opened else None
        main = tag in MAIN or bool(outer and outer.main)
        around = bool(outer and outer.around) or _is_around(tag, token["attributes"], main)
        opened.append(_Element(tag, around, main, len(texts)))
        depth[tag] += 1
    close(len(opened))
    has_main = any(main and not around for main, around in inside)
    return texts, [not around and (main or not has_main) for main, around in inside], subtrees


def _main_blocks(source: str | None) -> tuple[list[str | None], list[tuple[int, int, int]]]:
    """A page's blocks, null where they can't be main text, and its subtrees."""
    texts, main, subtrees = read_page(source or "")
    return [text if kept else None for text, kept in zip(texts, main)], subtrees


def _subtrees(sources: pd.Series) -> pd.DataFrame:
    """A digest of each page's possible main text, by which copies are known, and its subtrees."""
    found = []
    for source in sources:
        blocks, subtrees = _main_blocks(source)
        own = "\0".join(text for text in blocks if text)
        found.append((xxhash.xxh3_64_intdigest(own) - (1 << 63),
                      [{"digest": digest, "begin": begin, "end": end} for digest, begin, end in subtrees]))
    return pd.DataFrame(found, columns=["content", "subtrees"])


def _blocks(sources: pd.Series) -> pd.Series:
    return sources.map(lambda source: _main_blocks(source)[0])


def _join(pages: pd.Series, deleted: pd.Series) -> pd.Series:
    """The text of each page's blocks outside its deleted subtrees."""
    texts = []
    for blocks, ranges in zip(pages, deleted):
        change = [0] * (len(blocks) + 1)
        for subtree in ranges if ranges is not None else ():
            change[subtree["begin"]] += 1
            change[subtree["end"]] -= 1
        texts.append("\n\n".join(text for text, around in zip(blocks, itertools.accumulate(change)) if text and not around))
    return pd.Series(texts, dtype=object)


def main_text(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    A subtree that occurs on ``min_pages`` or more pages of a host is deleted as template, unless it
    lies in an article or encloses one.  Pages of equal content, such as one page under several urls,
    count once.  Of the rest, text in an article or main element is taken; on a page without
    one, all that is not marked as menu, header, footer, sidebar, advert, form, notice or comments.
    Blocks are joined by an empty line, white space within them is a single space.

    Null or empty pages give an empty text.  Pages without a url count as one host.  Each row gives
    one row, repeated rows and null ids included; other columns are left out.
    """
    source, key = F.col("html").cast("string"), F.xxhash64("url", "html").alias("key")
    find_subtrees = F.pandas_udf(_subtrees, "content bigint, subtrees array<struct<digest: bigint, begin: int, end: int>>")
    find_blocks, join = F.pandas_udf(_blocks, "array<string>"), F.pandas_udf(_join, "string")
    host = F.lower(F.coalesce(F.regexp_extract(F.col("url").cast("string"), r"^\w+://([^/?#]*)", 1), F.lit("")))
    # Only digests are kept for the two uses below; the texts are read again at the end, which takes less room.
    found = pages.select(F.xxhash64(host).alias("host"), key, find_subtrees(source).alias("page")).checkpoint()
    subtrees = (found.select("host", "key", "page.content", F.inline("page.subtrees"))
                .select(F.xxhash64("host", "digest").alias("subtree"), "content", "key", "begin", "end"))
    template = subtrees.groupBy("subtree").agg(F.count_distinct("content").alias("count")).where(F.col("count") >= min_pages).drop("count")
    deleted = subtrees.join(template, "subtree").groupBy("key").agg(F.collect_set(F.struct("begin", "end")).alias("deleted"))
    return (pages.select("page_id", "url", key, find_blocks(source).alias("blocks")).join(deleted.hint("shuffle_hash"), "key", "left")
            .select("page_id", "url", join("blocks", "deleted").alias("text")))
