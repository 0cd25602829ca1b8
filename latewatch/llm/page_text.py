"""Main text of web pages.

The template of a site shows by comparison: pages of a host are ordered by URL
path, each page is aligned with its neighbours line by line, and lines that
both have in common are deleted.  Markup then corrects the outcome where it
names an article: text elsewhere goes, and paragraphs, headings and the like
inside it stay even if a neighbour quotes the same words.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from latewatch.llm.stored import stored

_TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))|[^<]+|<""",
    re.DOTALL)
_ATTRIBUTES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_ARTICLE = frozenset("article main".split())
#: Elements that hold running text; inside an article it is the article's own.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th caption figcaption".split())
#: What markup says of a line: not in the page's article, nothing certain, or text of the article.
_OUTSIDE, _OPEN, _OWN = range(3)
#: Elements that never hold main text.
_ASIDE = frozenset(
    "head title nav header footer aside form script style noscript template svg button select option textarea iframe "
    "object canvas audio video dialog menu".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title noscript iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark menus, notices, adverts and comments.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu nav navbar navigation newsletter notice pager pagination popup promo related "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Those of them that rule out an article inside, too; the others also name wrappers around the whole content.
_NEVER_AROUND_ARTICLE = frozenset("comment comments disqus related".split())


def _aside(name: str, attributes: str) -> int:
    """2 if an element and all in it is an aside, 1 if an article in it is not, 0 if it is none."""
    if name in _ASIDE:
        return 2
    if name in ("body", "html") or "=" not in attributes:
        return 0
    values = " ".join("".join(found) for found in _ATTRIBUTES.findall(attributes)).lower()
    if name in _ARTICLE:
        # Templates describe the page here ("has-sidebar", "comments-open"); only a plain name says what it is.
        return 2 if _NEVER_AROUND_ARTICLE.intersection(values.split()) else 0
    words = _ASIDE_NAMES.intersection(re.split(r"[^a-z]+", values))
    return 2 if words & _NEVER_AROUND_ARTICLE else int(bool(words))


def page_blocks(page: str | None) -> tuple[list[str], list[int]]:
    """Text blocks of a page outside menus, notices and the like, and what markup says of each."""
    page = page or ""
    blocks: list[tuple[str, int]] = []
    parts: list[str] = []
    open_elements: list[tuple[str, int, int]] = []  # name, in what kind of aside, what markup says of text here
    open_names: Counter = Counter()
    aside, article = 0, _OUTSIDE

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((text, article))
            parts.clear()

    at = 0
    while match := _TOKENS.match(page, at):
        at = match.end()
        name = match[2]
        if name is None:
            if not aside and not match[0].startswith(("<!", "<?")):
                parts.append(match[0])
            continue
        name = name.lower()
        if name in _INLINE and name not in ("a", "span", "label"):
            if name == "br" and not aside:
                parts.append(" ")
            continue
        inline = name in _INLINE
        if not inline:
            end_block()
        if match[1]:
            while open_names[name]:
                closed = open_elements.pop()[0]
                open_names[closed] -= 1
                if closed == name:
                    break
        elif name not in _VOID and not match[3].endswith("/>"):
            if name in ("p", "li", "tr", "td", "th", "dd", "dt", "option") and open_elements and open_elements[-1][0] == name:
                open_names[open_elements.pop()[0]] -= 1  # these end where the next one starts
                aside, article = open_elements[-1][1:] if open_elements else (0, _OUTSIDE)
            if name in _RAW:
                close = re.compile(rf"</{name}", re.IGNORECASE).search(page, at)
                at = close.start() if close else len(page)
            around = 0 if aside == 1 and name in _ARTICLE else aside
            open_names[name] += 1
            if name in _ARTICLE:
                article = max(article, _OPEN)
            elif article and name in _PROSE:
                article = _OWN
            open_elements.append((name, max(around, _aside(name, match[3])), article))
        aside, article = open_elements[-1][1:] if open_elements else (0, _OUTSIDE)
    end_block()
    return [text for text, _ in blocks], [place for _, place in blocks]


def page_lines(page: str | None) -> tuple[list[str], bool]:
    """Text blocks of a page that markup allows to be main text, and whether it names them the article."""
    lines, says = page_blocks(page)
    named = any(says)
    return [line for line, place in zip(lines, says, strict=True) if place or not named], named


def common_lines(one: list[str], other: list[str]) -> set[int]:
    """Positions in ``one`` of a longest common subsequence with ``other``.

    Repeated lines are told apart by their count so far, so that every line
    has one partner at most and the alignment takes n log n steps.
    """
    def numbered(lines: list[str]) -> list[tuple[str, int]]:
        seen: Counter = Counter()
        found = []
        for line in lines:
            found.append((line, seen[line]))
            seen[line] += 1
        return found

    partner = {line: i for i, line in enumerate(numbered(other))}
    ends: list[int] = []  # smallest end in ``other`` of a common subsequence of each length
    last: list[int] = []  # where in ``one`` it ends
    before: dict[int, int | None] = {}
    for i, line in enumerate(numbered(one)):
        if (j := partner.get(line)) is not None:
            length = bisect_left(ends, j)
            before[i] = last[length - 1] if length else None
            ends[length : length + 1], last[length : length + 1] = [j], [i]
    found, i = set(), last[-1] if last else None
    while i is not None:
        found.add(i)
        i = before[i]
    return found


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [page_blocks(page.as_py()) for page in batch.column(2)]
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array([lines for lines, _ in found], pa.list_(pa.string())),
             # Without an article, comparison alone decides.
             pa.array([says if any(says) else [_OPEN] * len(says) for _, says in found], pa.list_(pa.int8()))],
            ["page_id", "url", "lines", "says"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pages in host and path order, which lines each shares with the page before or after.

    Pages marked ``copied`` are only there to be compared with.  Pages without
    a shared line that could go are left out.
    """

    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def shared_lines(page: dict, *neighbours: dict | None) -> list[bool]:
        shared: set[int] = set()
        for other in neighbours:
            # A page with the same lines throughout is a copy: it says nothing about the template.
            if other and other["host"] == page["host"] and other["lines"] != page["lines"]:
                shared |= common_lines(page["lines"], other["lines"])
        return [place == _OPEN and i in shared for i, place in enumerate(page["says"])]

    def found() -> Iterator[dict]:
        before = page = None
        for after in chain(rows(), [None]):
            if page and not page["copied"] and any(shared := shared_lines(page, before, after)):
                yield {"page_id": page["page_id"], "url": page["url"], "content": page["content"], "shared": shared}
            before, page = page, after

    pages = found()
    while some := list(islice(pages, 500)):
        yield pa.RecordBatch.from_pylist(some)


def _with_neighbours(pages: DataFrame) -> DataFrame:
    """``pages`` in host and path order, each partition between copies of the pages before and after it."""
    order = ["host", "path", "page_id"]
    placed = stored(pages.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "page_order")
    page = F.struct(*pages.columns)
    edges = placed.groupBy("part").agg(
        F.min_by(page, F.struct(*order)).alias("first"), F.max_by(page, F.struct(*order)).alias("last"))
    by_part = Window.orderBy("part")
    parts = placed.select("part").distinct().select(
        "part", F.lag("part").over(by_part).alias("before"), F.lead("part").over(by_part).alias("after"))
    edges = edges.join(parts, "part")
    copies = edges.select("first.*", F.col("before").alias("part")).union(edges.select("last.*", F.col("after").alias("part")))
    return (
        placed.withColumn("copied", F.lit(False))
        .union(copies.filter("part is not null").withColumn("copied", F.lit(True)))
        .repartition("part").sortWithinPartitions("part", *order)
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages`` (``page_id, url, html``): ``page_id, url, text, n_chars``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks in page order.  A null or
    empty page gives an empty text; repeated rows give repeated results.

    Every page is compared with its nearest neighbours by URL path within its
    host, by hashes of its lines, so that texts needn't move for it.  A host of
    any size is spread over many tasks, which share the pages at their edges.
    Shared lines go, except for paragraphs, headings and the like in what
    markup names the article.  A page that is alone on its host, or has no
    URL, keeps all lines that markup doesn't rule out.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    address = r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)([^?#]*)"
    split = pages.select("page_id", "url", "html").mapInArrow(
        _split, f"page_id {kind}, url string, lines array<string>, says array<tinyint>")
    split = split.withColumn("content", F.xxhash64("lines", "says"))
    hashed = split.select(
        "page_id", "url", "content", F.transform("lines", lambda line: F.xxhash64(line)).alias("lines"), "says",
        F.lower(F.regexp_extract("url", address, 1)).alias("host"), F.regexp_extract("url", address, 2).alias("path"))
    ordered = _with_neighbours(stored(hashed.filter("host != '' and size(lines) > 0"), "page_lines").distinct())
    key = ["page_id", "url", "content"]
    shared = stored(
        ordered.mapInArrow(_compared, f"page_id {kind}, url string, content long, shared array<boolean>"), "shared_lines")
    same_page = reduce(and_, [split[name].eqNullSafe(shared[name]) for name in key])
    kept = F.filter("lines", lambda line, i: (F.get("says", i) != _OUTSIDE) & ~F.coalesce(F.get("shared", i), F.lit(False)))
    return split.join(shared, same_page, "left").select(
        split["page_id"], split["url"], F.array_join(kept, "\n").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
