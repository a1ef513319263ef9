"""The main text of web pages, found by holding each page against its nearest neighbour.

Pages of one site share their menus, notices and other furniture. Within a
host, each page is paired with the page whose URL path is nearest and that is
no near-copy of it; their text lines are aligned by a longest common
subsequence, and lines that both pages have are deleted. Where the page itself tells what a line is, by an element
or a class name, that decides: marked furniture goes and the lines of a
marked article stay, because articles on one site may well share sentences.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.llm.url_rules import host_of, path_of
from replaylab.sources.sinks import cut_lineage

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
CLASSES = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_WORDS = re.compile("[a-z]+")

# Elements whose content is no text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "object", "select"}
FURNITURE = {"nav", "footer", "aside", "form", "menu", "button", "dialog", "head"}
ARTICLES = {"article", "main"}
PROSE = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre", "figure", "figcaption", "table"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr", "math", "mfrac", "mi", "mn", "mo", "mrow", "msqrt", "msub", "msubsup", "msup", "mtext", "semantics"}
# Words in class names, ids and roles that mark furniture.
MARKS = {"ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
         "comments", "consent", "cookie", "cookies", "disclaimer", "disqus", "footer", "form", "masthead", "menu", "modal", "nav",
         "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "related",
         "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}

FREE, KEPT, DROPPED = 0, 1, 2
TABLE_CELLS = 4_000_000


def _names(attributes: str, pattern: re.Pattern = NAMES) -> str:
    return " ".join(a or b or c for a, b, c in pattern.findall(attributes)).lower() if "=" in attributes else ""


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    if name in ("html", "body") or in_article and name in PROSE:
        return False
    if in_article or name in ARTICLES:
        # Ids and longer names in an article tell what it is about, such as "related-work", "category-notices" or "comments-open".
        return not MARKS.isdisjoint(_names(attributes, CLASSES).split())
    return not MARKS.isdisjoint(NAME_WORDS.findall(_names(attributes)))


def _ends_furniture(name: str, attributes: str) -> bool:
    """Whether an element that opens in furniture is an article, and no single comment such as "comment-body"."""
    return name in ARTICLES and "comment" not in NAME_WORDS.findall(_names(attributes))


def page_lines(source: str) -> list[tuple[str, int]]:
    """The text of each block in page order, and whether the page keeps it, drops it or leaves it open."""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    # Open articles, and the furniture that is open with how many of its name are.
    articles, furniture, depth = 0, "", 0
    state, at = FREE, 0
    # Behind the last ">" no element begins. What an open comment there says is no text.
    last = source.rfind(">") + 1
    comment = source.find("<!--", last)
    source = source if comment < 0 else source[:comment]
    unclosed: set[str] = set()

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and state != DROPPED:
            lines.append((text, state))

    while True:
        tag = MARKUP.search(source, at, max(at, last))
        parts.append(source[at:tag.start() if tag else len(source)])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                break
            continue
        name, closing = tag[2].lower(), tag[1] == "/"
        if name in RAW and not closing:
            end = None if name in unclosed else re.compile(f"</{re.escape(name)}\\b[^>]*>", re.IGNORECASE).search(source, at, last)
            if not end:
                unclosed.add(name)
            at = end.end() if end else at if name == "title" else len(source)
            parts.append(" ")
            continue
        if name in VOID or name in INLINE and not furniture and not _is_furniture(name, tag[3], articles > 0):
            if name in ("br", "hr"):
                parts.append(" ")
            continue
        if furniture and name != furniture and (closing or articles or not _ends_furniture(name, tag[3])):
            continue
        close_block()
        if furniture and name == furniture:
            depth += -1 if closing else 1
            if depth == 0:
                furniture = ""
        elif not closing and _is_furniture(name, tag[3], articles > 0):
            furniture, depth = name, 1
        elif name in ARTICLES:
            # An article ends furniture that was never closed.
            furniture, depth = "", 0
            articles = max(0, articles + (-1 if closing else 1))
        state = DROPPED if furniture else KEPT if articles else FREE
    close_block()
    # Beside a marked article, other lines are not part of it.
    marked = any(kind == KEPT for _, kind in lines)
    return [(text, kind) for text, kind in lines if kind == KEPT or not marked]


def _common_lengths(a: np.ndarray, b: np.ndarray, table: list[np.ndarray] | None = None) -> np.ndarray:
    """Lengths of the longest common subsequences of ``a`` and each beginning of ``b``; rows for shorter ``a`` go to ``table``."""
    row = np.zeros(len(b) + 1, np.int32)
    for line in a:
        if table is not None:
            table.append(row)
        step = np.where(b == line, row[:-1] + 1, row[1:])
        row = np.concatenate([row[:1], np.maximum.accumulate(np.maximum(step, row[1:]))])
    return row


def _common_places(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Places in ``a`` of a longest common subsequence, in memory that grows with the lengths, not with their product."""
    if not len(a) or not len(b):
        return []
    if len(a) > 1 and len(a) * len(b) > TABLE_CELLS:
        middle = len(a) // 2
        cut = int(np.argmax(_common_lengths(a[:middle], b) + _common_lengths(a[middle:][::-1], b[::-1])[::-1]))
        return _common_places(a[:middle], b[:cut]) + [middle + i for i in _common_places(a[middle:], b[cut:])]
    table: list[np.ndarray] = []
    table.append(_common_lengths(a, b, table))
    found, i, j = [], len(a), len(b)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append(i)
    return found[::-1]


def shared_lines(own: list[int], other: list[int]) -> list[int]:
    """Places in ``own`` of a longest common subsequence of the two."""
    start = 0
    while start < min(len(own), len(other)) and own[start] == other[start]:
        start += 1
    a, b = np.array(own[start:], np.int64), np.array(other[start:], np.int64)
    # Lines that only one of them has can't be part of it.
    places = np.flatnonzero(np.isin(a, b))
    return [*range(start), *(start + places[_common_places(a[places], b[np.isin(b, a)])]).tolist()]


def _path_overlap(a: str, b: str) -> int:
    """Signs that two paths share from the start."""
    for n, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return n
    return min(len(a), len(b))


# The low bits of a line's key tell its length, the others what it says.
LENGTH = 0xFFFF


class Page(NamedTuple):
    page: int
    host: str
    path: str
    lines: list[int]


def _line_keys(lines: list[str]) -> np.ndarray:
    keys = pd.util.hash_array(np.array(lines, object), categorize=False).view(np.int64)
    return keys & ~LENGTH | np.array([min(len(x), LENGTH) for x in lines], np.int64)


def _near_copies(a: Page, b: Page) -> bool:
    """Whether nine tenths of the text of each page also stand in the other."""
    if a.lines == b.lines:
        return True
    one, two = np.array(a.lines, np.int64), np.array(b.lines, np.int64)
    return all(10 * (x[np.isin(x, y)] & LENGTH).sum() >= 9 * (x & LENGTH).sum() for x, y in ((one, two), (two, one)))


def _open_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages with lines that their markup leaves open, and keys of these lines."""
    for batch in batches:
        rows, keys = [], []
        for row, source in enumerate(batch.column(3).to_pylist()):
            lines = [text for text, kind in page_lines(source) if kind == FREE] if source else []
            if lines:
                rows.append(row)
                keys.append(_line_keys(lines))
        taken = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*taken.columns[:3], pa.array(keys, pa.list_(pa.int64()))], ["page", "host", "path", "lines"])


def _shared_with_nearest(page: Page, before: Page | None, after: Page | None) -> list[int]:
    """Places of the lines that a page shares with the nearer of two pages, near-copies of it left aside."""
    near = [x for x in (before, after) if x and not _near_copies(x, page)]
    best = max(near, key=lambda x: _path_overlap(x.path, page.path), default=None)
    return shared_lines(page.lines, best.lines) if best else []


PAGE_TYPE = "struct<page:bigint,host:string,path:string,lines:array<bigint>>"
HELD_TYPE = f"page bigint, shared array<bigint>, task int, run int, own {PAGE_TYPE}, ends array<{PAGE_TYPE}>"
ARROW_PAGE = pa.struct([("page", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("lines", pa.list_(pa.int64()))])
ARROW_HELD = pa.schema([("page", pa.int64()), ("shared", pa.list_(pa.int64())), ("task", pa.int32()), ("run", pa.int32()),
                        ("own", ARROW_PAGE), ("ends", pa.list_(ARROW_PAGE))])


def _held_against_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the lines that a page shares with its nearest neighbour, from pages in order of host and path.

    Near-copies that follow one another are a run, held against the pages
    before and after it. The first and the last run of a task may have their
    neighbour in another task: their pages are passed on as ``own``, with one
    row of ``ends``: the page before the run, its first and last, the one after.
    """
    task = TaskContext.get().partitionId()
    run: list[Page] = []
    before, number = None, 0

    def held(after: Page | None, last: bool) -> pa.RecordBatch:
        if number and not last:
            rows = [{"page": x.page, "shared": _shared_with_nearest(x, before, after)} for x in run]
        else:
            ends = [x and x._asdict() for x in (before, run[0], run[-1], after)]
            rows = [{"task": task, "run": number, "own": x._asdict()} for x in run] + [{"task": task, "run": number, "ends": ends}]
        return pa.RecordBatch.from_pylist(rows, ARROW_HELD)

    for batch in batches:
        for now in map(Page, *(x.to_pylist() for x in batch.columns)):
            beside = bool(run) and run[-1].host == now.host
            if beside and _near_copies(run[-1], now):
                run.append(now)
                continue
            if run:
                yield held(now if beside else None, False)
                before, number = run[-1] if beside else None, number + 1
            run = [now]
    if run:
        yield held(None, True)


def _neighbours_of_runs(ends: list[tuple[int, int, list]]) -> dict[tuple[int, int], tuple[Page | None, Page | None]]:
    """The pages before and after each run at the edge of a task, across all tasks."""
    runs = [(task, run, [x and Page(*x) for x in pages]) for task, run, pages in sorted(ends, key=lambda x: x[:2])]
    joints = [(a, b, _near_copies(a[2], b[1])) for (s, _, a), (t, _, b) in zip(runs, runs[1:]) if s != t and a[2].host == b[1].host]
    for a, b, one_run in joints:
        b[0] = a[0] if one_run else a[2]
    for a, b, one_run in reversed(joints):
        a[3] = b[3] if one_run else b[1]
    return {(task, run): (pages[0], pages[3]) for task, run, pages in runs}


def _shared_lines_of(opened: DataFrame) -> DataFrame:
    """``page`` and the places of its lines that are ``shared`` with its nearest neighbour on the host."""
    order = ["host", "path", "page"]
    held = cut_lineage(opened.sparkSession, opened.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _held_against_nearest, HELD_TYPE), "held-pages")
    # At most two rows a task.
    neighbours = _neighbours_of_runs([tuple(x) for x in held.where("ends is not null").select("task", "run", "ends").collect()])

    def at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(Page(**x["own"]), neighbours[x["task"], x["run"]]) for x in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([x.page for x, _ in rows], pa.int64()), pa.array(
                [_shared_with_nearest(x, *beside) for x, beside in rows], pa.list_(pa.int64()))], ["page", "shared"])

    edges = held.where("own is not null").select("task", "run", "own").mapInArrow(at_edges, "page bigint, shared array<bigint>")
    return held.where("page is not null").select("page", "shared").union(edges).where(F.size("shared") > 0)


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the main text of each page from its whole ``html``; blocks are lines of it.

    A null or empty page has an empty text. Only lines that the markup leaves
    open are held against the nearest page, and only their keys travel.
    Hosts are spread over many tasks by path; pages at the edge of a task are
    held against their neighbours in the next one. A page whose host has only
    near-copies of it keeps all open lines, as nothing tells its furniture.
    Equal pages at one URL count once. A column of ``pages`` named ``text`` is replaced.
    """
    spark = pages.sparkSession
    keyed = pages.drop("text").withColumn("page_key", F.xxhash64("url", "html"))
    opened = cut_lineage(spark, keyed.select("page_key", host_of(F.col("url")), path_of(F.col("url")), "html").mapInArrow(
        _open_lines, "page bigint, host string, path string, lines array<bigint>"), "open-lines").dropDuplicates(["page"])
    shared = cut_lineage(spark, _shared_lines_of(opened), "shared-lines")

    @F.pandas_udf("string")
    def text_of(sources: pd.Series, shared_places: pd.Series) -> pd.Series:
        texts = []
        for source, places in zip(sources, shared_places):
            lines = page_lines(source) if source else []
            free = [i for i, (_, kind) in enumerate(lines) if kind == FREE]
            gone = {free[i] for i in places} if places is not None else ()
            texts.append("\n".join(text for i, (text, _) in enumerate(lines) if i not in gone))
        return pd.Series(texts, dtype=object)

    return (keyed.join(shared.withColumnRenamed("page", "page_key"), "page_key", "left")
            .withColumn("text", text_of("html", "shared")).select(*[c for c in pages.columns if c != "text"], "text"))
