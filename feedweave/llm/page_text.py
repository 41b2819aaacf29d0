"""Main text of web pages: markup tells what it can, the page next door the rest.

Pages of a host are put in order of their URL paths, and each is compared with the neighbour
whose path is nearest.  Text lines of both are aligned by their longest common subsequence;
lines that both have belong to the site's frame, not to the page, and are deleted.

Where a page marks its article, lines outside it are frame even if they change from page to page.
There the comparison aligns what both pages show around their articles.  Templates repeat some of
these lines at the ends of the article itself, and they are deleted there.  Other lines of the
article stay, even if a neighbour quotes the same passage.

Blocks in an article that are named as adverts, comments, notices and the like go, and so do forms.
Such names also stand on wrappers of the text itself: if little but headings would be left, on
pages without a marked article, and for vaguer names such as ``share``, they are a hint only.  A
line below a hint goes if the neighbour has it too, wherever it stands there.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.llm.neighbours import GUEST, PART, in_parts
from feedweave.llm.storage import tasks

#: Elements that never hold main text.
FRAME = frozenset(
    "nav header footer aside script style noscript template iframe object svg button select textarea "
    "dialog menu title annotation annotation-xml".split()
)
#: Those of them that a browser shows as part of the page, and that may hold an article by mistake.
_SHOWN = frozenset("nav header footer aside dialog menu".split())
#: Words in the class, id or role of a block that name it as frame.
FRAME_NAMES = frozenset(
    "ad ads advert advertisement adverts sponsored cookie cookies consent notice notices popup modal nav navbar "
    "navigation menu breadcrumb breadcrumbs footer sidebar newsletter subscribe comment comments disqus".split()
)
#: Words that only hint at it.
HINTS = frozenset("promo banner header aside widget related share social complementary contentinfo search".split())
#: Words beside a name that tell of a setting, as in ``has-sidebar`` or ``comment-open``, which is a hint at most.
_SETTINGS = frozenset("has with without no is open closed enabled disabled".split())
ARTICLE = frozenset(("article", "main"))
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr math semantics annotation annotation-xml mrow mi mn mo ms mtext mspace msup msub msubsup "
    "mfrac msqrt mroot mover munder munderover mstyle mpadded menclose".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HINTED, NAMED = 1, 2


class Line(NamedTuple):
    """A text block, and what its elements say of it.

    ``hint`` is ``NAMED`` below a block named as frame, ``HINTED`` below a vaguer name, else 0.
    ``frame`` marks text in elements such as ``nav``, which is never main text.
    """

    text: str
    article: bool = False
    hint: int = 0
    frame: bool = False
    heading: bool = False


def _hint(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """What a block's tag, classes, id and role say about it."""
    found = NAMED if tag == "form" else 0
    for name in " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role")).split():
        words = set(re.split(r"[_-]+", name))
        if words & FRAME_NAMES:
            found = max(found, HINTED if words & _SETTINGS else NAMED)
        elif words & HINTS:
            found = max(found, HINTED)
    return found


class _Open(NamedTuple):
    """An open element, and what holds for the text in it; ``frame`` names the element that hides it."""

    tag: str = ""
    frame: str = ""
    article: bool = False
    hint: int = 0


class _Lines(HTMLParser):
    """Collects the text blocks that a page shows."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open: list[_Open] = [_Open()]
        self._block: list[str] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if x]>`` are comments in HTML, whatever they say."""
        if self.rawdata.startswith("<![CDATA[", i):
            return super().parse_marked_section(i, report)
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        text = " ".join("".join(self._block).split())
        if text:
            _, frame, article, hint = self._open[-1]
            heading = any(e.tag in _HEADINGS for e in self._open[-4:])
            self.lines.append(Line(text, article, hint, bool(frame), heading))
        self._block = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_block()
        if tag in _VOID:
            return
        _, frame, article, hint = self._open[-1]
        if tag in ARTICLE and (not frame or frame in _SHOWN):
            # Inside a frame element it may be a teaser, so there the neighbour has to decide.
            article, hint, frame = not frame, HINTED if frame else 0, ""
        elif tag in FRAME:
            frame = tag if not frame or frame in _SHOWN else frame
        elif tag not in _INLINE and tag not in ("html", "body"):
            hint = max(hint, _hint(tag, attrs))
        self._open.append(_Open(tag, frame, article, hint))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                del self._open[i:]
                return
            if tag in _INLINE and self._open[i].tag not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].frame or self._open[-1].frame in _SHOWN:
            self._block.append(data)


def page_lines(html: str | None) -> list[Line]:
    """Text blocks of a page in order, those of its frame included."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.lines


def common_lines(one: list[str], other: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence of two lists of lines."""
    first, last, last_there = 0, len(one), len(other)
    while first < min(last, last_there) and one[first] == other[first]:
        first += 1
    while first < min(last, last_there) and one[last - 1] == other[last_there - 1]:
        last, last_there = last - 1, last_there - 1
    places: dict[str, list[int]] = {}
    for j in range(last_there - 1, first - 1, -1):
        places.setdefault(other[j], []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(first, last):
        for j in places.get(one[i], ()):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            else:
                ends[k], chains[k] = j, link
    found, link = {*range(first), *range(last, len(one))}, chains[-1] if chains else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _without_template(own: list[Line], around: list[str], around_there: list[str]) -> list[Line]:
    """An article without lines at its ends that both pages also show around their articles."""
    template = {around[i] for i in common_lines(around, around_there)}
    kept = [not (line.text in template and not line.heading) for line in own]
    if not any(kept):
        return own
    return own[kept.index(True) : len(own) - kept[::-1].index(True)]


def main_text(lines: list[Line], neighbour: list[Line] | None) -> str:
    """A page's own lines, given those of its nearest neighbour if it has one.

    If the neighbour has every line, or if every line is hinted at, that tells nothing.
    """
    marked = [line for line in lines if line.article and not line.frame]
    own = marked or [line for line in lines if not line.frame]
    unnamed = [line for line in own if line.hint < NAMED]
    if marked and not all(line.heading for line in unnamed):
        own = unnamed
    there = [line.text for line in neighbour or () if not line.frame]
    known = set(there)
    if not all(line.text in known for line in own):
        shared = set() if marked else common_lines([line.text for line in own], there)
        if not all(line.hint for line in own):
            shared |= {i for i, line in enumerate(own) if line.hint and line.text in known}
        own = [line for i, line in enumerate(own) if i not in shared]
    if marked and neighbour:
        around, around_there = ([line.text for line in page if not line.article] for page in (lines, neighbour))
        own = _without_template(own, around, around_there)
    return "\n".join(line.text for line in own)


def _nearness(one: str, other: str) -> int:
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(one, other)))


def extract_text(pages: DataFrame) -> DataFrame:
    """Every page's ``page_id``, ``url``, main ``text`` and its length ``n_chars`` in code points.

    A null html has no text.  A page that repeats its neighbour line by line keeps its lines,
    and so does the only page of a host.  Pages without a host are compared with each other.
    """
    parts = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    keyed = pages.select(
        "page_id",
        "url",
        "html",
        F.regexp_extract(url, parts, 1).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
    ).withColumn("place", F.concat_ws(" ", "host", "path", F.coalesce(F.col("page_id").cast("string"), F.lit(""))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (dict(zip(batch.schema.names, (v.as_py() for v in row))) for batch in batches for row in zip(*batch.columns))
        out, size = [], 0
        for _, part in groupby(rows, key=lambda r: r[PART]):
            before = page = None
            for after in _with_end(part):
                if after:
                    after["lines"] = page_lines(after.pop("html"))
                if page and page[GUEST] == 0:
                    near = [p for p in (before, after) if p and p["host"] == page["host"]]
                    best = max(near, key=lambda p: _nearness(p["path"], page["path"]), default=None)
                    text = main_text(page["lines"], best and best["lines"])
                    out.append({"page_id": page["page_id"], "url": page["url"], "text": text, "n_chars": len(text)})
                    size += len(text) + 100
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(out, types)
                        out, size = [], 0
                before, page = page, after
        if out:
            yield pa.RecordBatch.from_pylist(out, types)

    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])
    return (
        in_parts(keyed, "place")
        .repartitionById(tasks(pages), F.col(PART))
        .sortWithinPartitions(PART, GUEST, "place")
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
    )


def _with_end(rows: Iterator[dict]) -> Iterator[dict | None]:
    yield from rows
    yield None
