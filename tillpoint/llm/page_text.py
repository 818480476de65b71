"""Visible text of web pages, laid out as a browser would show it.

Tags open and close elements on a stack, with the end tags that HTML lets
authors leave out supplied; hidden elements show nothing.  Block elements start
on lines of their own, lists get markers and indentation, and the cells of a
table stand in aligned columns.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.llm.common import read_documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Their content is text, up to their own end tag.
RAW = set("script style textarea title xmp iframe noembed noframes noscript".split())
HIDDEN = set("head script style template noscript iframe noembed noframes title audio video canvas object datalist".split())
# What can stand in a head; anything else ends it.
IN_HEAD = set("html head base basefont bgsound link meta title noscript noframes style script template".split())
# Blocks with an empty line around them, and other blocks.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure fieldset".split())
BLOCKS = SPACED | set(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header hgroup hr html legend li main menu nav optgroup option search section summary".split()
)
# A start tag closes these open elements, up to the nearest of the second set.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"td", "th", "tr"}, {"table"}),
    **{name: ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"}) for name in ("thead", "tbody", "tfoot")},
}
WIDEST = 60  # characters to which table columns are aligned; longer lines stand out of their column
MOST_COLUMNS, MOST_ROWS = 1000, 65534  # that a cell may span by the HTML standard


class _Flow:
    """Lines of text in the making."""

    def __init__(self):
        self.lines: list[str] = []
        self.run: list[str] = []
        self.gap = False
        self.marker = self.indent = ""

    def text(self, text: str, kept: bool) -> None:
        if kept:
            first, *more = text.split("\n")
            self.run.append(first)
            for line in more:
                self.end_line(force=True)
                self.run.append(line)
        else:
            self.run.append(SPACE.sub(" ", text))

    def end_line(self, force: bool = False, kept: bool = False) -> None:
        line = "".join(self.run)
        self.run = []
        if not (kept or force):
            line = re.sub(" {2,}", " ", line).strip(" ")
        if line or force:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines.append((self.indent + self.marker + line).rstrip(" "))
            if self.marker:
                self.indent += " " * len(self.marker)
                self.marker = ""


class _Table:
    """Cells of a table: each with its lines and the columns and rows that it spans."""

    def __init__(self, outer: _Flow):
        self.outer, self.rows = outer, []

    def close(self) -> None:
        """Put the rows into the outer flow, cells aligned in columns."""
        taken: dict[int, int] = {}  # columns that cells from above reach into, and for how many more rows
        widths, placed = Counter(), []
        for row in self.rows:
            free, cells = 0, []
            for flow, columns, rows in row:
                while taken.get(free):
                    free += 1
                cells.append((free, columns, flow.lines))
                for column in range(free, free + columns):
                    taken[column] = rows
                free += columns
            taken = {column: rows - 1 for column, rows in taken.items() if rows > 1}
            placed.append(cells)
        for at, columns, lines in (cell for row in placed for cell in row):
            if columns == 1:
                widths[at] = max([widths[at], *(len(line) for line in lines if len(line) <= WIDEST)])
        for row in placed:
            for n in range(max((len(lines) for *_, lines in row), default=0)):
                line, end = "", 0
                for at, columns, lines in row:
                    line += "".join(" " * widths[column] + "  " for column in range(end, at))
                    end = at + columns
                    width = sum(widths[column] + 2 for column in range(at, end)) - 2
                    line += (lines[n] if n < len(lines) else "").ljust(width) + "  "
                self.outer.run = [line]
                self.outer.end_line(kept=True)


class _Layout:
    def __init__(self):
        self.flow = _Flow()
        self.stack: list[tuple] = []  # name, hidden, undo
        self.open = Counter()
        self.hidden = self.kept = 0
        self.tables: list[_Table] = []
        self.lists: list[int | None] = []  # next number, None for bullets

    def start(self, name: str, attributes: str) -> None:
        if name not in IN_HEAD:
            self._end_head()
        if name in BLOCKS and self.open["p"]:
            self._close({"p"}, {"table", "button"})
        if name in IMPLIED:
            self._close(*IMPLIED[name])
        if name == "br":
            if not self.hidden:
                self.flow.end_line(force=not "".join(self.flow.run).strip() and bool(self.flow.lines) and not self.flow.gap)
            return
        if name in BLOCKS:
            self._block(name, bool(self.lists))
        if name in VOID:
            return
        given = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes.strip(" /") else {}
        hidden = int(name in HIDDEN or "hidden" in given or bool(INVISIBLE_STYLE.search(given.get("style", ""))))
        if name in ("dialog", "details") and "open" not in given:
            hidden += 1
        elif name == "summary" and self.stack and self.stack[-1][0] == "details" and self.stack[-1][1]:
            hidden -= 1  # all that a closed details element shows
        self.hidden += hidden
        self.kept += name in ("pre", "textarea")
        self.open[name] += 1
        undo = None
        if name in ("ul", "ol", "menu"):
            self.lists.append(int(given["start"]) if re.fullmatch(r"-?\d{1,9}", given.get("start", "")) else 1 if name == "ol" else None)
        elif name == "li" and not self.hidden:
            undo = self.flow, self.flow.indent
            number = self.lists[-1] if self.lists else None
            self.flow.marker = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1] += 1
        elif name == "table":
            self.tables.append(_Table(self.flow))
        elif name == "tr" and self.tables and not self.hidden:
            self.tables[-1].rows.append([])
        elif name in ("td", "th") and self.tables and not self.hidden:
            undo = self.flow, self.flow.indent
            self.flow = _Flow()
            if not self.tables[-1].rows:
                self.tables[-1].rows.append([])
            self.tables[-1].rows[-1].append((self.flow, _span(given.get("colspan"), MOST_COLUMNS), _span(given.get("rowspan"), MOST_ROWS)))
        self.stack.append((name, hidden, undo))

    def end(self, name: str) -> None:
        if self.open[name]:
            self._close({name}, {"table"} - {name} if name not in ("body", "html") else set())

    def text(self, text: str) -> None:
        if self.hidden and SPACE.sub("", text):
            self._end_head()
        if not self.hidden:
            self.flow.text(html.unescape(text), self.kept > 0)

    def finish(self) -> str:
        while self.stack:
            self._pop()
        self.flow.end_line()
        return "\n".join(self.flow.lines)

    def _end_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self._pop()

    def _close(self, names: set[str], barriers: set[str]) -> None:
        """Close elements up to the outermost one of ``names`` inside the nearest barrier."""
        if not any(self.open[n] for n in names):
            return
        found = None
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in barriers:
                break
            if self.stack[i][0] in names:
                found = i
                if len(names) == 1:
                    break
        while found is not None and len(self.stack) > found:
            self._pop()

    def _pop(self) -> None:
        name, hidden, undo = self.stack.pop()
        if name in BLOCKS or name in ("td", "th"):
            self._block(name, len(self.lists) > 1)
        self.hidden -= hidden
        self.kept -= name in ("pre", "textarea")
        self.open[name] -= 1
        if name in ("ul", "ol", "menu"):
            self.lists.pop()
        elif name == "table":
            self.tables.pop().close()
            self.flow.gap |= not self.hidden
        if undo:
            self.flow, self.flow.indent = undo
            self.flow.marker = ""

    def _block(self, name: str, nested: bool) -> None:
        if not self.hidden:
            self.flow.end_line(kept=self.kept > 0)
            self.flow.gap |= name in SPACED and not (nested and name in ("ul", "ol"))


def _span(given: str | None, most: int) -> int:
    found = re.match(r"\s*(\d{1,9})", given or "")
    return min(max(int(found[1]), 1), most) if found else 1


def render(page: str | None) -> str | None:
    """The visible text of a page; None for None."""
    if page is None:
        return None
    layout, at = _Layout(), 0
    while token := TOKEN.search(page, at):
        if token.start() > at:
            layout.text(page[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if token[1]:
            layout.end(name)
            continue
        layout.start(name, token[3])
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            stop = end.start() if end else len(page)
            layout.text(page[at:stop])
            at = stop
    layout.text(page[at:])
    return layout.finish()


def visible_text(page: Column | str) -> Column:
    """The visible text of a column of pages; NULL for NULL."""

    def render_all(pages: pa.Array) -> pa.Array:
        return pa.array([render(page) for page in pages.to_pylist()], pa.string())

    return F.arrow_udf(render_all, "string")(page)


def page_texts(spark, data_dir):
    """The visible text of every crawled page."""
    return read_documents(spark, data_dir, "pages").select("page_id", "url", visible_text("html").alias("text"))
