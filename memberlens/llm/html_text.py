"""Visible text of web pages, laid out as a reader sees it.

A tree builder follows HTML's rules for tags that authors leave out, and opens
and closes elements on a layout that collapses white space, separates blocks,
marks list items and aligns table cells. Elements that a browser doesn't show
are left out with all they contain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import corpus_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset(
    "head script style template title noscript iframe noembed noframes object audio video canvas svg datalist select".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table ul".split()
)
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
# Start tags that end an open element, and the elements beyond which they don't look for it.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption"}, {"table"})),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, {"select", "datalist"})),
    "body": ({"head"}, set()),
}
# What a head can hold; anything else begins the body.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
CLOSES_PARAGRAPH = BLOCKS - {"body", "html"}
SCOPES = frozenset("table td th caption button html template object".split())

# Where markup can begin; any other "<" is text.
_MARKUP = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>", re.DOTALL)
# A quote only opens a value right after "="; elsewhere it is a character like any other.
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)>")
# Elements nested deeper than browsers allow are siblings.
MAX_DEPTH = 512

_MAY_HIDE = re.compile(r"hidden|display", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?")
_HIDING_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)


def hides(attributes: str) -> bool:
    """Whether the attributes of a start tag hide its element: ``hidden``, or a ``style`` that does so."""
    if not _MAY_HIDE.search(attributes):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and _HIDING_STYLE.search(unescape("".join(values))):
            return True
    return False


class Layout:
    """Lines of text under construction; table cells are laid out on their own and joined at the table's end."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0  # line breaks due before the next text
        self.space = False  # a collapsed space is due before the next text
        self.outer: list[tuple] = []
        self.tables: list[list[list[str]]] = []
        self.lists: list[list] = []
        self.marked = False  # a list mark waits for its text on the same line

    def text(self, text: str, kept: bool) -> None:
        if kept:
            self._put(text)
            return
        words = text.split()
        if not words:
            self.space = self.space or bool(text)
            return
        self.space = self.space or text[0].isspace()
        self._put(" ".join(words))
        self.space = text[-1].isspace()

    def _put(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " * self.space)
        self.breaks, self.space, self.marked = 0, False, False
        self.parts.append(text)

    def line_break(self, count: int) -> None:
        if self.marked:
            return
        self.breaks, self.space = max(self.breaks, count), False

    def _begin_part(self) -> None:
        self.outer.append((self.parts, self.breaks, self.space))
        self.parts, self.breaks, self.space = [], 0, False

    def _end_part(self) -> str:
        text = "".join(self.parts)
        self.parts, self.breaks, self.space = self.outer.pop()
        return text

    def enter(self, tag: str) -> None:
        if tag in BLOCKS:
            self.line_break(2 if tag in SPACED and not self.lists else 1)
        if tag in ("ul", "ol", "menu"):
            self.lists.append([tag, 0])
        elif tag == "li":
            here = self.lists[-1] if self.lists else ["ul", 0]
            here[1] += 1
            mark = f"{here[1]}." if here[0] == "ol" else "-"
            self._put("  " * (len(self.lists) - 1) + mark)
            self.space = self.marked = True
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self._begin_part()

    def leave(self, tag: str) -> None:
        if tag == "li":
            self.marked = False
        if tag in ("ul", "ol", "menu") and self.lists:
            self.lists.pop()
        elif tag in ("td", "th") and self.tables:
            self.tables[-1][-1].append(" ".join(self._end_part().split()))
        elif tag == "table" and self.tables:
            self._table(self.tables.pop())
        if tag in BLOCKS:
            self.line_break(2 if tag in SPACED and not self.lists else 1)

    def _table(self, rows: list[list[str]]) -> None:
        widths: list[int] = []
        for row in rows:
            widths += [0] * (len(row) - len(widths))
            for column, cell in enumerate(row[:-1]):
                widths[column] = max(widths[column], len(cell))
        for row in rows:
            if any(row):
                self._put("  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip())
                self.line_break(1)


class TreeBuilder:
    """Keeps the open elements and passes what is visible to a layout."""

    def __init__(self) -> None:
        self.layout = Layout()
        self.open: list[str] = []
        self.counts: Counter[str] = Counter()
        self.unseen_from: int | None = None
        self.preformatted = 0

    def _close_last(self) -> None:
        tag = self.open.pop()
        self.counts[tag] -= 1
        if self.unseen_from is not None:
            if len(self.open) == self.unseen_from:
                self.unseen_from = None
            return
        self.preformatted -= tag == "pre"
        self.layout.leave(tag)

    def _close(self, tags: set[str] | frozenset, within: set[str] | frozenset) -> None:
        """Close the nearest open element of ``tags`` that lies inside the nearest of ``within``."""
        if not any(self.counts[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] in tags:
                while len(self.open) > at:
                    self._close_last()
                return
            if self.open[at] in within:
                return

    def _end_head(self) -> None:
        if self.open and self.open[-1] == "head":
            self._close_last()

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in CLOSES_PARAGRAPH:
            self._close({"p"}, SCOPES)
        if tag in ENDS:
            self._close(*ENDS[tag])
        if tag not in VOID and len(self.open) >= MAX_DEPTH:
            self._close_last()
        seen = self.unseen_from is None
        if tag in VOID:
            if seen and tag == "br":
                self.layout.line_break(self.layout.breaks + 1)
            elif seen and tag == "hr":
                self.layout.line_break(2)
            return
        if seen and (tag in UNSEEN or attributes and hides(attributes)):
            self.unseen_from = len(self.open)
        self.open.append(tag)
        self.counts[tag] += 1
        if self.unseen_from is None:
            self.preformatted += tag == "pre"
            self.layout.enter(tag)

    def end(self, tag: str) -> None:
        self._close({tag}, SCOPES - {tag} if tag not in ("table", "html", "body") else frozenset())

    def text(self, text: str) -> None:
        if text.strip():
            self._end_head()
        if text and self.unseen_from is None:
            self.layout.text(unescape(text) if "&" in text else text, self.preformatted > 0)

    def finish(self) -> str:
        while self.open:
            self._close_last()
        return "".join(self.layout.parts).strip()


def visible_text(html: str) -> str:
    """The text of a page as laid out by its blocks, lists and tables."""
    builder, at = TreeBuilder(), 0
    while begin := _MARKUP.search(html, at):
        builder.text(html[at : begin.start()])
        at = begin.start()
        tag = (_COMMENT if html[at + 1] in "!?" else _TAG).match(html, at)
        if not tag:  # it never ends, and neither would any markup after it
            break
        at = tag.end()
        if tag.re is _COMMENT:
            continue
        name = tag[2].lower()
        if tag[1]:
            builder.end(name)
            continue
        builder.start(name, tag[3])
        if name in RAW:  # no tags inside; a missing end tag leaves the rest to it
            close = re.compile(f"</{re.escape(name)}", re.IGNORECASE).search(html, at)
            builder.text(html[at : close.start() if close else len(html)])
            at = close.start() if close else len(html)
    builder.text(html[at:])
    return builder.finish()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [None if html is None else visible_text(html) for html in batch.column("html").to_pylist()]
        yield batch.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and visible ``text`` of every page.

    A null page has a null text and an empty one an empty text; text outside
    any element counts as visible. Markup that never ends is kept as text.
    Other columns are not read.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(_texts, "page_id long, url string, text string")


def page_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every page."""
    return page_texts(corpus_table(spark, source_dir, "pages"))
