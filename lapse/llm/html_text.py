"""Visible text of web pages, laid out as a browser would: blocks, lists and tables.

Tags build the path of open elements, closing those whose end tag may be left
out.  What each element shows goes straight into a flow of lines, so deep or
broken nesting costs no more than the page's length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import escape, unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lapse.llm.tables import read_table
from lapse.llm.text_arrays import slices
from lapse.llm.text_tables import Cell, table_lines

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    | <(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*+)(?P<attributes2>[^>]*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is text up to their own end tag, whatever it looks like.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset(
    "head title script style template noscript iframe noembed noframes object audio video canvas datalist".split()
)
# Parts of drawings (SVG) and formulas (MathML) that don't show.
UNSEEN_PARTS = {
    "svg": frozenset("title desc defs metadata symbol clippath mask marker pattern style script".split()),
    "math": frozenset(("annotation", "annotation-xml")),
}
# Parts whose content is HTML again.
HTML_PARTS = {"svg": frozenset(("title", "desc", "foreignobject")), "math": frozenset("mi mo mn ms mtext".split())}
HTML_WITHIN = HTML_PARTS["svg"] | HTML_PARTS["math"] | {"annotation-xml"}
# Parts that begin a line and end it.
LINE_PARTS = frozenset("text foreignobject mtr mlabeledtr".split())
# These tags end a drawing or formula that was left open.
ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p "
    "pre ruby s small span strong strike sub sup table tt u ul var".split()
)
# A slash before the end of a tag that isn't the end of an unquoted value.
CLOSED = re.compile(r"""(?:^|[\s"'])[^\s"'=]*/$""")
# What may stand in a head; any other start tag ends it.
IN_HEAD = frozenset("head base basefont bgsound link meta title noscript noframes style script template".split())
# Blocks, with whether a blank line sets them apart.
BLOCKS = dict.fromkeys(
    "address article aside body center details dialog dd div dt fieldset figcaption footer form header hgroup html legend "
    "li main nav option search section summary caption".split(),
    False,
) | dict.fromkeys("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), True)
CELLS, ROWS, PARTS = frozenset(("td", "th")), frozenset(("tr",)), frozenset(("thead", "tbody", "tfoot", "caption", "colgroup"))
# A start tag ends these open elements, if no element of the second set stands between.
IMPLIED_ENDS = (
    {"li": ({"li"}, {"ul", "ol", "menu"})}
    | dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"}))
    | dict.fromkeys(("option", "optgroup"), ({"option"}, {"select", "datalist"}))
    | dict.fromkeys(CELLS, (CELLS | {"caption"}, {"table", "tr"}))
    | dict.fromkeys(ROWS, (ROWS | CELLS | {"caption"}, {"table"}))
    | dict.fromkeys(PARTS, (PARTS | ROWS | CELLS, {"table"}))
    | {"body": ({"head"}, set())}
)
SCOPES = frozenset(("table", "td", "th", "caption", "html"))
# The most columns and rows that browsers let a cell cover.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
# As in browsers, an element nested deeper than this ends those around it first.
DEEPEST = 500


@dataclass
class Flow:
    """Lines being filled with text."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    space: bool = False
    blank: bool = False
    indents: list[str] = field(default_factory=list)
    marker: str = ""
    # Lines with white space that was kept, by number, and whether the open one is such a line.
    whole: set[int] = field(default_factory=set)
    keeps: bool = False

    def add(self, text: str) -> None:
        """Add text whose white space only parts words."""
        words = text.split()
        if self.line and (self.space or text[:1].isspace()):
            self.space = True
        if words:
            self._put((" " if self.space and self.line else "") + " ".join(words))
            self.space = text[-1:].isspace()

    def add_kept(self, text: str) -> None:
        """Add text with its white space and line breaks."""
        first, *others = text.split("\n")
        if first:
            self._put(first)
            self.keeps = True
        for line in others:
            self.end_line(keep=True)
            if line:
                self._put(line)
                self.keeps = True

    def _put(self, text: str) -> None:
        if not self.line:
            if self.blank and self.lines:
                self.lines.append("")
            self.blank = False
            indent = "".join(self.indents)
            if self.marker:
                indent = indent[: -len(self.marker)] + self.marker
                self.marker = ""
            self.line.append(indent)
        self.line.append(text)

    def end_line(self, blank: bool = False, keep: bool = False) -> None:
        """Break the line if anything is on it; ``blank`` sets the next one apart, ``keep`` breaks an empty one too."""
        if self.keeps:
            self.whole.add(len(self.lines))
            self.keeps = False
        if self.line or keep:
            self.lines.append("".join(self.line).rstrip())
            self.line = []
        self.space = False
        self.blank |= blank

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")

    def cell(self, columns: int, rows: int) -> Cell:
        """The text as a table's cell."""
        self.end_line()
        filled = [k for k, line in enumerate(self.lines) if line] or [0]
        first, last = filled[0], filled[-1]
        return Cell(self.lines[first : last + 1], {k - first for k in self.whole}, columns, rows)


@dataclass
class Element:
    """An open element: whether its content shows, and what its kind needs."""

    name: str
    gone: bool
    hidden: bool
    flow: Flow
    # A table's rows, and the first row of each of its groups.
    rows: list[list[Cell]] | None = None
    groups: set[int] = field(default_factory=set)
    # Columns and rows that a cell covers.
    covers: tuple[int, int] = (1, 1)
    numbers: int | None = None
    indented: bool = False
    # Kind of the markup in it, "svg" or "math"; empty for HTML.
    inside: str = ""
    # Whether it is a drawing's label or in one: other text in drawings doesn't show.
    label: bool = False
    ends_line: bool = False
    # Whether white space and line breaks in it stay.
    kept: bool = False


def _span(value: str | None, most: int) -> int:
    """How many columns or rows a cell covers; 0 stands for all that follow."""
    found = re.match(r"\s*\+?([0-9]{1,9})", value or "")
    return min(int(found[1]), most) if found else 1


def _values(attributes: str) -> dict[str, str]:
    return {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)}


class Page:
    """Builds the path of open elements and lays out what they show."""

    def __init__(self):
        self.open = [Element("", False, False, Flow())]
        self.names: Counter[str] = Counter()

    def start(self, name: str, attributes: str) -> bool:
        """Open an element; true if all up to its end tag is text."""
        if len(self.open) > DEEPEST:
            self._close_to(DEEPEST)
        if name not in IN_HEAD:
            self._leave_head()
        if name in ENDS_DRAWING or name == "font" and _values(attributes).keys() & {"color", "face", "size"}:
            while self.open[-1].inside:
                self._close_to(len(self.open) - 1)
        if self.open[-1].inside:
            self._start_part(name, attributes)
            return False
        if name in IMPLIED_ENDS:
            self._close_implied(*IMPLIED_ENDS[name])
        if name in BLOCKS and name != "option":
            self._close_implied({"p"}, SCOPES)
        parent = self.open[-1]
        element = Element(name, parent.gone or name in UNSEEN, parent.hidden, parent.flow)
        element.kept = parent.kept or name in ("pre", "textarea", "xmp")
        self._read_style(element, attributes)
        if parent.name == "details" and name != "summary" and parent.numbers != 1:
            element.gone = True
        if name == "details":
            element.numbers = int(re.search(r"(^|\s)open\b", attributes) is not None)
        if name == "dialog" and not re.search(r"(^|\s)open\b", attributes):
            element.gone = True
        flow = element.flow
        if element.gone:
            pass
        elif name == "br":
            flow.end_line(keep=True)
        elif name in CELLS and (table := self._table_open()):
            if not table.rows:
                table.rows.append([])
            element.flow = Flow()
            if "span" in attributes.lower():
                values = _values(attributes)
                element.covers = _span(values.get("colspan"), MOST_COLUMNS) or 1, _span(values.get("rowspan"), MOST_ROWS) or MOST_ROWS
        elif name == "tr" and (table := self._table_open()):
            table.rows.append([])
        elif name in ("thead", "tbody", "tfoot") and (table := self._table_open()):
            table.groups.add(len(table.rows))
        elif name in BLOCKS:
            inner = self.names["li"] > 0 and name in ("ul", "ol", "menu")
            flow.end_line(BLOCKS[name] and not inner)
            if name == "table":
                element.rows = []
            elif name in ("ul", "ol", "menu"):
                element.numbers = 0
            elif name == "li":
                self._begin_item(element)
            elif name in ("blockquote", "dd"):
                flow.indents.append("    ")
                element.indented = True
        elif name in ("svg", "math"):
            element.ends_line = name == "math" and _values(attributes).get("display") == "block"
            if element.ends_line:
                flow.end_line()
        if name in ("svg", "math"):
            element.inside = name
        if name not in VOID:
            self._open(element)
            if element.inside and CLOSED.search(attributes):
                self._close_to(len(self.open) - 1)
        return name in RAW

    def _open(self, element: Element) -> None:
        self.open.append(element)
        self.names[element.name] += 1

    def _read_style(self, element: Element, attributes: str) -> None:
        if attributes and ("hidden" in attributes.lower() or "none" in attributes.lower() or "visib" in attributes.lower()):
            values = _values(attributes)
            style = unescape(values.get("style", ""))
            if element.inside or element.name == "svg":  # there, attributes can give a style's values
                style = "".join(f"{k}:{values[k]};" for k in ("display", "visibility") if k in values and k not in style) + style
            element.gone |= "hidden" in values or bool(NO_DISPLAY.search(style))
            if found := VISIBILITY.search(style):
                element.hidden = found[1].lower() in ("hidden", "collapse")

    def _start_part(self, name: str, attributes: str) -> None:
        """Open a part of a drawing or formula."""
        parent = self.open[-1]
        kind, flow = parent.inside, parent.flow
        parent.numbers = (parent.numbers or 0) + 1
        element = Element(name, parent.gone or name in UNSEEN_PARTS[kind], parent.hidden or name == "mphantom", flow, inside=kind)
        element.label = parent.label or name == "text"
        element.kept = parent.kept
        self._read_style(element, attributes)
        # Of these, browsers show the first part only.
        element.gone |= parent.name in ("switch", "maction") and parent.numbers > 1
        if name in HTML_PARTS[kind] or name == "annotation-xml" and "html" in attributes.lower():
            element.inside = ""
        if not element.gone:
            moved = _values(attributes).keys() & {"x", "y", "dy"} if name == "tspan" else set()
            element.ends_line = name in LINE_PARTS
            if element.ends_line or "x" in moved and len(moved) > 1:
                flow.end_line()
            elif name == "mtd" or "x" in moved:
                flow.space = bool(flow.line)
            elif parent.name == "mfrac" and parent.numbers == 2 and not element.hidden:
                flow.add(" / ")
        self._open(element)
        if CLOSED.search(attributes):
            self._close_to(len(self.open) - 1)

    def takes_cdata(self) -> bool:
        """Whether the open element is part of a drawing or formula, where <![CDATA[ begins text."""
        return bool(self.open[-1].inside) or self.open[-1].name in HTML_WITHIN

    def _leave_head(self) -> None:
        while self.open[-1].name == "head":
            self._close_to(len(self.open) - 1)

    def _begin_item(self, element: Element) -> None:
        marker = "- "
        for above in reversed(self.open):
            if above.numbers is not None and above.name in ("ul", "ol", "menu"):
                above.numbers += 1
                if above.name == "ol":
                    marker = f"{above.numbers}. "
                break
        element.flow.indents.append(" " * len(marker))
        element.flow.marker = marker
        element.indented = True

    def _table_open(self) -> Element | None:
        return next((e for e in reversed(self.open) if e.rows is not None), None)

    def _close_implied(self, names, until) -> None:
        """Close the innermost open element of ``names``, and all in it, unless one of ``until`` comes first."""
        if not any(self.names[name] for name in names):
            return None
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].name in names:
                while k > 1 and self.open[k - 1].name in names:
                    k -= 1
                return self._close_to(k)
            if self.open[k].name in until or self.open[k].name in HTML_WITHIN:
                return None
        return None

    def end(self, name: str) -> None:
        """Close the innermost element of that name; a cell is only left by its own or its table's tags."""
        if not self.names[name]:
            return None
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].name == name:
                return self._close_to(k)
            if self.open[k].name in CELLS and name not in ("tr", "table", "tbody", "thead", "tfoot", "td", "th", "body", "html"):
                return None
        return None

    def _close_to(self, k: int) -> None:
        while len(self.open) > k:
            element = self.open.pop()
            self.names[element.name] -= 1
            if element.gone:
                continue
            flow = element.flow
            if element.name in CELLS and flow is not self.open[-1].flow:
                self._table_open().rows[-1].append(flow.cell(*element.covers))
                continue
            if element.rows is not None:
                flow.end_line(True)
                for line in table_lines(element.rows, element.groups):
                    flow.add_kept(line)
                    flow.end_line()
            if element.name in BLOCKS:
                flow.end_line(BLOCKS[element.name] and not (element.numbers is not None and self.names["li"]))
            if element.ends_line:
                flow.end_line()
            if element.indented:
                flow.indents.pop()
                flow.marker = ""

    def text(self, raw: str) -> None:
        if not raw.isspace():
            self._leave_head()
        element = self.open[-1]
        if element.gone or element.hidden or element.inside == "svg" and not element.label:
            return
        if (element.inside == "math" or element.name in ("table", "tr", "tbody", "thead", "tfoot")) and not raw.strip():
            return
        raw = unescape(raw) if "&" in raw else raw
        if element.kept:
            element.flow.add_kept(raw)
        else:
            element.flow.add(raw)

    def finish(self) -> str:
        self._close_to(1)
        return self.open[0].flow.text()


def visible_text(html: str) -> str:
    """The text that a page shows, one line for each line of its blocks."""
    page, at = Page(), 0
    while found := TAG.search(html, at):
        if found.start() > at:
            page.text(html[at : found.start()])
        at = found.end()
        name = (found["name"] or found["name2"] or "").lower()
        if not name:
            if html.startswith("<![CDATA[", found.start()) and page.takes_cdata():
                end = html.find("]]>", found.start())
                stop = len(html) if end < 0 else end
                page.text(escape(html[found.start() + 9 : stop], quote=False))
                at = min(stop + 3, len(html))
            continue
        if found["end"] or found["end2"]:
            page.end(name)
            continue
        if page.start(name, found["attributes"] or found["attributes2"] or ""):
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            stop = end.start() if end else len(html)
            if stop > at:
                page.text(html[at:stop])
            at = stop
    if at < len(html):
        page.text(html[at:])
    return page.finish()


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of every page (page_id, html): page_id and text.

    Null and empty pages give empty texts.  Broken markup never fails: unknown
    end tags are ignored and open elements end with the page.  Repeated rows and
    null ids are kept as they are; other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "html"):
                texts = [visible_text(html or "") for html in batch.column("html").to_pylist()]
                yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "text": pa.array(texts, pa.string())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInArrow(extract, f"page_id {kind}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
