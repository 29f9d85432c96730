"""Visible text of HTML pages, laid out the way a browser would.

The parser keeps a stack of open elements, closes those whose end tags may be
left out, and writes text into flows: one for the page and one for each table
cell.  It also knows where each kind of element is open, so no tag searches
the stack and the time stays in proportion to the page's length.  Every page
is handled on its own where it lies.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trackbase.llm.common import table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INVISIBLE = set("""head script style template noscript title datalist iframe object video audio canvas
    annotation annotation-xml desc defs metadata""".split())
#: Blocks with an empty line around them, and blocks that just begin a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre figure ul ol dl table hr".split())
LINED = set("""html body div section article header footer main nav aside address form fieldset li dt dd tr caption
    details summary figcaption legend option center""".split())
#: Parts of diagrams and formulas with a line of their own; unlike blocks, they end no paragraph.
PLACED = {"text", "mtr"}
#: What a start tag ends when it is still open, and the elements that shield it.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}),
        "th": ({"td", "th"}, {"table", "tr"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
        **{t: ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")}}
#: What can stand in a head; any other start tag, and text, ends one that is still open.
HEAD = set("title meta link style script base noscript template".split())
SHIELDS = {"table", "td", "th", "li", "body"}
#: Parts of a table, whose end tags also end the cell that they stand in.
TABLE_PARTS = set("tr table tbody thead tfoot body html".split())
STYLES = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)")
NUMBER = re.compile(r"[ \t\n\r\f]*([+-]?[0-9]{1,9})")
BLANKS = re.compile(r"[ \t\n\r\f]+")
#: Columns grow no wider than this; what follows a longer cell in its row begins below it.
WIDEST_CELL = 80
#: Lists and tables inside more than this many others are indented and aligned no further.
DEEPEST = 20
#: A cell spans at most this many columns; cells from above hold no places beyond them.
MOST_COLUMNS = 1000


class Flow:
    """Text with pending line breaks and spaces, so that they never pile up."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.lead = 0, False, ""

    def end_line(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def add(self, text: str, kept: bool = False) -> None:
        if not kept:
            text = BLANKS.sub(" ", text)
            self.space |= text.startswith(" ")
            trailing, text = text.endswith(" "), text.strip(" ")
            if not text:
                return
        if self.parts:
            self.parts.append("\n" * self.breaks or " " * self.space)
        self.parts += [self.lead, text]
        self.breaks, self.lead, self.space = 0, "", not kept and trailing

    def text(self) -> str:
        return "".join(self.parts)


@dataclass(slots=True)
class Element:
    """An open element; what holds for its content is inherited from its parent."""

    tag: str
    #: Neither it nor its content is laid out.
    gone: bool = False
    #: Laid out, but its text can't be seen; an element inside may be visible again.
    unseen: bool = False
    #: Blanks are kept.
    kept: bool = False
    #: A closed ``details`` element: its first summary is all that shows.
    closed: bool = False
    #: What it opened: a list, a table or a cell.
    opened: str = ""


@dataclass(slots=True)
class Cell:
    text: str
    columns: int
    rows: int


def number(text: str | None, default: int) -> int:
    found = NUMBER.match(text or "")
    return int(found[1]) if found else default


class Renderer(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = [Element("")]
        #: Where the open elements of each tag are in ``open``.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.flows, self.tables, self.lists, self.spans = [Flow()], [], [], []

    def last(self, tags) -> int:
        """Place of the innermost open element with one of these tags, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD:
            self.end_head()
        if tag in ENDS:
            self.end_implied(*ENDS[tag])
        elif tag in SPACED or tag in LINED:
            self.end_implied({"p"}, SHIELDS)
        attrs = dict(attrs)
        parent = self.open[-1]
        away = parent.gone
        if parent.closed and tag == "summary" and parent.opened != "summary":
            away, parent.opened = False, "summary"
        elif parent.closed:
            away = True
        style = dict(STYLES.findall(attrs["style"].lower())) if attrs.get("style") else {}
        gone = (away or tag in INVISIBLE or "hidden" in attrs or style.get("display") == "none"
                or tag == "dialog" and "open" not in attrs)
        flow = self.flows[-1]
        if tag in VOID:
            if not gone and tag in ("br", "hr"):
                flow.end_line(min(flow.breaks + 1, 2) if tag == "br" else 2)
            return
        unseen = style["visibility"] in ("hidden", "collapse") if "visibility" in style else parent.unseen
        element = Element(tag, gone, unseen, tag == "pre" or parent.kept, tag == "details" and "open" not in attrs)
        self.places[tag].append(len(self.open))
        self.open.append(element)
        if tag in ("td", "th") and not away and self.in_table():
            # A hidden cell keeps its place, so that the others stay under their headings.
            element.opened = "cell"
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(Flow())
            self.spans.append((min(max(number(attrs.get("colspan"), 1), 1), MOST_COLUMNS), number(attrs.get("rowspan"), 1)))
        if gone:
            return
        self.edge(tag)
        if parent.tag in ("mfrac", "mtr"):
            flow.space = True
        elif tag == "tspan" and "x" in attrs:
            flow.end_line(1)
        if tag in ("ul", "ol"):
            element.opened = "list"
            self.lists.append(number(attrs.get("start"), 1) if tag == "ol" else None)
        elif tag == "li":
            mark = "- "
            if self.lists and self.lists[-1] is not None:
                item = number(attrs.get("value"), self.lists[-1])
                self.lists[-1] = item + 1
                mark = f"{item}. "
            flow.lead = "" if unseen else "  " * min(max(len(self.lists) - 1, 0), DEEPEST) + mark
        elif tag == "table" and len(self.tables) < DEEPEST:
            element.opened = "table"
            self.tables.append([])
        elif tag == "tr" and self.in_table():
            self.tables[-1].append([])

    def handle_endtag(self, tag):
        at = self.last((tag,))
        if at and (tag in TABLE_PARTS or at >= self.last(("td", "th"))):
            self.end_from(at)

    def handle_data(self, data):
        if data.strip(" \t\n\r\f"):
            self.end_head()
        inside = self.open[-1]
        if not (inside.gone or inside.unseen or inside.closed):
            self.flows[-1].add(data, inside.kept)

    def in_table(self) -> bool:
        """Whether the innermost open table is one whose cells are aligned."""
        return self.open[self.last(("table",))].opened == "table"

    def end_head(self):
        if self.open[-1].tag == "head":
            self.end_from(len(self.open) - 1)

    def edge(self, tag):
        nested = tag in ("ul", "ol") and len(self.lists) > 0
        if tag in SPACED or tag in LINED:
            self.flows[-1].end_line(2 if tag in SPACED and not nested else 1)
        elif tag in PLACED:
            self.flows[-1].end_line(1)

    def end_implied(self, ended, shields):
        while (at := self.last(ended)) and at > self.last(shields):
            self.end_from(at)

    def end_from(self, at):
        """End the open element at this place and all inside it."""
        while len(self.open) > at:
            element = self.open.pop()
            self.places[element.tag].pop()
            self.leave(element)

    def leave(self, element):
        if element.opened == "cell":
            self.tables[-1][-1].append(Cell(self.flows.pop().text(), *self.spans.pop()))
        if element.gone:
            return
        if element.opened == "table":
            for line in table_lines(self.tables.pop()):
                self.flows[-1].add(line, kept=True)
                self.flows[-1].end_line(1)
        elif element.opened == "list":
            self.lists.pop()
        elif element.tag == "li":
            self.flows[-1].lead = ""
        elif element.tag in ("td", "th") and element.opened != "cell":
            self.flows[-1].end_line(1)
        self.edge(element.tag)


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Every cell with its column, past those that cells from rows above reach into."""
    out = []
    above: list[tuple[int, int, int]] = []
    for at, row in enumerate(rows):
        above = sorted(a for a in above if a[2] > at)
        column, taken, line, begun = 0, iter(above), [], []
        start, end, _ = next(taken, (MOST_COLUMNS, 0, 0))
        for cell in row:
            while start <= column < MOST_COLUMNS:
                column = max(column, end)
                start, end, _ = next(taken, (MOST_COLUMNS, 0, 0))
            line.append((column, cell))
            if cell.rows != 1 and column < MOST_COLUMNS:
                begun.append((column, column + cell.columns, at + cell.rows if cell.rows > 0 else len(rows)))
            column += cell.columns
        above += begun
        out.append(line)
    return out


def table_lines(rows: list[list[Cell]]) -> list[str]:
    """Rows with every cell at its column's place, on as many lines as it has.

    Columns in which no text begins take no room.  A table of one column is
    page layout: its cells just follow each other.
    """
    table = [[(column, cell) for column, cell in row if cell.text] for row in placed(rows)]
    columns = sorted({column for row in table for column, _ in row})
    if len(columns) < 2:
        return [cell.text for row in table for _, cell in row]
    grid = [[(bisect_left(columns, column), bisect_left(columns, column + cell.columns), cell.text.split("\n"))
             for column, cell in row] for row in table if row]
    widths = [0] * len(columns)
    for row in grid:
        for first, end, cell in row:
            if end == first + 1:
                widths[first] = max(widths[first], *(len(line) for line in cell if len(line) <= WIDEST_CELL), 0)
    places = [0, *accumulate(width + 2 for width in widths)]
    return [line for row in grid for line in row_lines([(places[first], places[end] - 2, cell) for first, end, cell in row])]


def row_lines(row: list[tuple[int, int, list[str]]]) -> list[str]:
    """The lines of one row, whose cells have a first and a last place on them."""
    lines: list[list[str]] = []
    ends: list[int] = []
    top = 0
    for place, end, cell in row:
        for at, text in enumerate(cell, top):
            if at == len(lines):
                lines.append([])
                ends.append(0)
            if text:
                lines[at] += [" " * (place - ends[at]), text]
                ends[at] = place + len(text)
        if any(place + len(text) > end for text in cell):
            top = len(lines)
    return ["".join(line).rstrip() for line in lines]


def render(html: str | None) -> str:
    """All visible text of a page.

    Null and empty pages have none.  Stray end tags are ignored, open elements
    end with the page, and a tag that the page breaks off in counts as text.
    A hidden table cell leaves its place empty.
    """
    renderer = Renderer()
    renderer.feed(html or "")
    renderer.close()
    renderer.end_from(1)
    return renderer.flows[0].text()


@F.arrow_udf(StringType())
def visible_text(pages: pa.Array) -> pa.Array:
    """``render`` as a column function."""
    return pa.array([render(page.as_py()) for page in pages], pa.string())


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page, over the whole table."""
    return table(spark, root, "pages").select("page_id", "url", visible_text("html").alias("text"))
