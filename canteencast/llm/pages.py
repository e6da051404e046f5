"""Main text of web pages.

Tags, roles and class names mark most of a page's furniture (menus, footers, adverts, forms,
comments), and ``article`` or ``main`` mark the text itself.  Where a page marks no such element, its
remaining lines are compared with the page of the nearest URL on the same host: both are
aligned by their longest common subsequence, and the lines they share are the site's, not the page's.

Names and forms may also enclose a whole page.  So text in furniture is read too, with the number of
furniture elements around it: an article inside such a container, or a form with most of the text, is the page's.

Pages are sorted by host and URL path over the whole cluster, so near URLs are neighbours and
a host with very many pages spreads over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteencast.llm.text import text_slices

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small strike strong sub sup "
                    "time tt u var".split())
_BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
                    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
                    "thead tr ul".split())
_MAIN = frozenset(["article", "main"])
_UNSEEN = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
_FURNITURE = frozenset("aside dialog footer menu nav".split())
_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: Whole words of class names and ids that mark furniture; "has-sidebar" tells of a layout, and page builders call any block a widget.
_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?<!\bwithout[_-])(?<!\belementor-(?=widget))(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|notification|popup|promo\w*|related|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)

#: Words that go with those in furniture's names; "share-price" is a subject, "share-buttons" is furniture.
_PARTS = frozenset("area articles bar block body bottom box btn button buttons container count form group icons inline inner item items left "
                   "link links list outer posts primary reply respond right row secondary section signup site slot stories thread top unit "
                   "wrap wrapper".split())


def _is_furniture_name(names: str, in_main: bool) -> bool:
    """Whether class names and ids mark furniture; within the text itself all words of a name have to."""
    if not in_main:
        return bool(_NAMES.search(names))
    return any(_NAMES.search(name) and all(word.lower() in _PARTS or word[:1].isdigit() or _NAMES.search(word)
                                           for word in re.split("[_-]+", name.strip("_-"))) for name in names.split())


class Line(NamedTuple):
    """A text block: whether it stands in an article or main element or in a form, and how many furniture elements enclose it."""

    text: str
    main: bool
    form: bool
    depth: int


class _Open(NamedTuple):
    tag: str = ""
    unseen: bool = False
    main: bool = False
    form: bool = False
    depth: int = 0


class _Lines(HTMLParser):
    """Text blocks in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Open] = []
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.at = _Open()

    def _enter(self) -> None:
        self.at = self.stack[-1] if self.stack else _Open()

    def end_block(self) -> None:
        line = " ".join("".join(self.parts).split())
        if line:
            self.lines.append(Line(line, self.at.main, self.at.form, self.at.depth))
        self.parts = []

    def _close(self, tag: str) -> None:
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at].tag == tag:
                del self.stack[at:]
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_block()
            if self.stack and self.stack[-1].tag == "p":  # a block ends an open paragraph
                self.stack.pop()
                self._enter()
        elif tag == "br":
            self.parts.append(" ")
        if tag in _VOID or tag in _INLINE:
            return
        values = dict(attrs)
        names = f"{values.get('class') or ''} {values.get('id') or ''}"
        main = tag in _MAIN or values.get("role") == "main"
        furniture = tag not in ("html", "body", *_MAIN) and (
            tag in _FURNITURE or tag == "header" and not self.at.main
            or (values.get("role") or "").lower() in _ROLES or _is_furniture_name(names, self.at.main))
        unseen = tag in _UNSEEN or "hidden" in values and tag not in ("html", "body", *_MAIN)
        self.stack.append(_Open(tag, self.at.unseen or unseen, self.at.main or main, not main and (self.at.form or tag == "form"),
                                self.at.depth + furniture))
        self._enter()

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        if tag not in _VOID and tag not in _INLINE:
            self._close(tag)
            self._enter()

    def handle_data(self, data: str) -> None:
        if not self.at.unseen:
            self.parts.append(data)


class Page(NamedTuple):
    """Lines outside furniture; ``marked`` if they come from an ``article`` or ``main`` element."""

    lines: list[str]
    marked: bool


def _size(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)


def _without_forms(lines: list[Line]) -> list[Line]:
    """The lines outside forms, or all if forms hold most of the text."""
    outside = [line for line in lines if not line.form]
    return outside if 2 * _size(outside) >= _size(lines) else lines


def read_page(html: str | None) -> Page:
    reader = _Lines()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    main = [line for line in reader.lines if line.main]
    depth = min((line.depth for line in main), default=0)
    main = _without_forms([line for line in main if line.depth == depth])
    rest = _without_forms([line for line in reader.lines if not line.main and not line.depth])
    # An article in furniture may be a teaser; then there is more text outside.
    sure = not depth and any(not line.form for line in main)
    marked = bool(main) and (sure or _size(main) > _size(rest))
    return Page([line.text for line in (main if marked else rest)], marked)


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Bit-parallel: one integer holds a whole row of the alignment.
    """
    common = set(a) & set(b)
    at, other = [i for i, x in enumerate(a) if x in common], [x for x in b if x in common]
    where: dict[str, int] = {}
    for j, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1
    row, rows = full, [full]
    for i in at:
        match = row & where[a[i]]
        row = (row + match | row - match) & full
        rows.append(row)
    # A zero bit j in row i: the common length of the first i and j + 1 lines exceeds that of j.
    found, j = set(), len(other) - 1
    for i in range(len(at), 0, -1):
        while j >= 0 and rows[i] >> j & 1:
            j -= 1
        if j < 0:
            break
        if rows[i - 1] >> j & 1:
            found.add(at[i - 1])
            j -= 1
    return found


def without_shared(page: Page, url: str, others: Iterable[tuple[str, Page]]) -> str:
    """Text of a page, its lines compared with the neighbour whose URL agrees longest, if need be.

    A copy of the page tells nothing about which lines are the site's, so it is no neighbour.
    """
    near = max((o for o in others if o[1].lines != page.lines), key=lambda o: len(commonprefix([o[0], url])), default=None)
    if page.marked or near is None:
        return "\n".join(page.lines)
    shared = shared_lines(page.lines, near[1].lines)
    return "\n".join(line for i, line in enumerate(page.lines) if i not in shared)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    Blocks are lines; white space within a block is one space.  Null or empty pages have the text
    ``""``.  Pages without a URL form a host of their own.  Neighbours are sought within a
    task's part of the sorted pages: the last page before with other lines, and the next page.  A page
    without either is not compared.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*:", "")
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (pages.select(F.col("page_id").cast("long"), "url", "html",
                           F.lower(F.regexp_extract(address, "^//([^/?#]*)", 1)).alias("host"),
                           F.regexp_extract(address, "^(?://[^/?#]*)?(.*)", 1).alias("path"))
              .repartitionByRange(parts, "host", "path", "page_id").sortWithinPartitions("host", "path", "page_id"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: tuple | None = None  # the last finished row whose lines differ from those of the row after it

        def finished(rows: list[tuple], last: bool) -> pa.RecordBatch:
            nonlocal before
            out = []
            for i in range(len(rows) if last else len(rows) - 1):  # the last row waits for its successor
                page_id, url, host, path, page = rows[i]
                near = [(r[3], r[4]) for r in [before, *rows[i + 1:i + 2]] if r and r[2] == host]
                out.append((page_id, url, without_shared(page, path, near)))
                if i + 1 < len(rows) and rows[i + 1][4].lines != page.lines:
                    before = rows[i]
            columns = list(zip(*out)) or [[], [], []]
            return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                    pa.array(columns[2], pa.string())], ["page_id", "url", "text"])

        rows: list[tuple] = []
        for part in text_slices(batches, "html"):
            rows += [(p, u, h, path, read_page(html)) for p, u, html, h, path in zip(*(c.to_pylist() for c in part.columns))]
            yield finished(rows, last=False)
            rows = rows[-1:]
        yield finished(rows, last=True)

    return placed.mapInArrow(extract, "page_id long, url string, text string")
