"""Tables as lines of text, each cell below the others of its column."""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass, field
from textwrap import wrap

# Columns are as wide as their widest cell, but a cell wider than this is wrapped if another one stands beside it.
WIDEST_COLUMN = 40
# Columns that begin further right follow the one before without padding, or wide tables would be mostly blanks.
WIDEST_PADDED = 1000
GAP = 2
HANGING = re.compile(r" *(?:- |\d+\. )?")


@dataclass
class Cell:
    """A cell's lines, which of them must stay whole, and how many columns and rows it covers."""

    lines: list[str]
    whole: set[int] = field(default_factory=set)
    columns: int = 1
    rows: int = 1
    # Its place in the table: columns from start to before end, rows to the last one.
    start: int = 0
    end: int = 0
    last: int = 0
    # Whether text stands to the right of it.
    beside: bool = False

    def __post_init__(self):
        self.width = max(map(len, self.lines), default=0)


def _place(rows: list[list[Cell]], groups: set[int]) -> None:
    """Give each cell its place, past the columns that cells from rows above still cover."""
    ends, end = [], len(rows)
    for r in range(len(rows) - 1, -1, -1):
        ends.append(end)
        if r in groups:
            end = r
    covers: list[Cell] = []
    covered: list[list[int]] = []
    right = soonest = -1
    for r, row in enumerate(rows):
        if covers and soonest < r:
            covers = [cell for cell in covers if cell.last >= r]
            covered, right, soonest = _covered(covers)
        column = k = 0
        for cell in row:
            while k < len(covered) and covered[k][0] <= column:
                column = max(column, covered[k][1])
                k += 1
            cell.start, cell.end = column, column + cell.columns
            cell.last = min(r + cell.rows, ends[-1 - r]) - 1
            column = cell.end
        rightmost = max((cell.start for cell in row if cell.width), default=-1)
        for cell in row:
            cell.beside = cell.start < max(rightmost, right)
        if tall := [cell for cell in row if cell.last > r]:
            covers += tall
            covered, right, soonest = _covered(covers)
    rightmost = max((cell.start for row in rows for cell in row if cell.width), default=-1)
    for row in rows:
        for cell in row:
            cell.beside |= cell.rows > 1 and cell.start < rightmost


def _covered(covers: list[Cell]) -> tuple[list[list[int]], int, int]:
    """Ranges of columns under these cells, where the last one with text starts, and the first row in which one ends."""
    ranges: list[list[int]] = []
    for start, end in sorted((cell.start, cell.end) for cell in covers):
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    return ranges, max((c.start for c in covers if c.width), default=-1), min((c.last for c in covers), default=-1)


def table_lines(rows: list[list[Cell]], groups: set[int]) -> list[str]:
    """Lay a table out; no cell reaches from one of the row groups, given by their first rows, into the next.

    A line that can't be wrapped may reach into the columns beside it: their text
    then waits for the next line that leaves its place free.
    """
    _place(rows, groups)
    cells = [cell for row in rows for cell in row]
    starts = sorted({cell.start for cell in cells})
    widths = [0] * len(starts)
    spans = {id(cell): (bisect_left(starts, cell.start), bisect_left(starts, cell.end)) for cell in cells}
    for cell in cells:
        i, j = spans[id(cell)]
        if j == i + 1 and (cell.beside or cell.width <= WIDEST_COLUMN):
            widths[i] = max(widths[i], min(cell.width, WIDEST_COLUMN))
    for cell in cells:
        i, j = spans[id(cell)]
        if j > i + 1 and cell.beside:
            room = sum(widths[i:j]) + GAP * (j - i - 1)
            widths[j - 1] += max(0, min(cell.width, WIDEST_COLUMN) - room)
    places = [0]
    for width in widths:
        places.append(places[-1] + width + GAP)

    lines: list[str] = []
    waiting: list[tuple[int, int, list[str]]] = []
    for r, row in enumerate(rows):
        for cell in row:
            i, j = spans[id(cell)]
            text = _wrapped(cell, places[j] - places[i] - GAP) if cell.beside else cell.lines
            waiting.append((places[i], cell.last, text[::-1]))
        waiting.sort(key=lambda cell: cell[0])
        first = bool(row)
        while first or any(last <= r for _, last, _ in waiting):
            line, first = "", False
            for place, _, text in waiting:
                if text and place > WIDEST_PADDED:
                    line += " " * GAP + text.pop()
                elif text and (not line or len(line) + GAP <= place):
                    line = line.ljust(place) + text.pop()
            lines.append(line.rstrip())
            waiting = [cell for cell in waiting if cell[2]]
    return lines


def _wrapped(cell: Cell, room: int) -> list[str]:
    lines: list[str] = []
    for k, line in enumerate(cell.lines):
        if len(line) <= room or k in cell.whole:
            lines.append(line)
        else:
            indent = " " * len(HANGING.match(line)[0])
            lines += wrap(line, room, subsequent_indent=indent, break_long_words=False, break_on_hyphens=False)
    return lines
