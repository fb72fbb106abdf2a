"""Visible text of web pages, laid out in plain text as a reader sees it.

A tree builder applies HTML's implied tags and leaves out what isn't shown; the
renderer keeps block spacing, list markers, preformatted text and table columns.
Pages may be nested to any depth, so its functions are steps on an explicit stack.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Generator, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist iframe object audio video canvas".split())
# Blocks that stand apart by an empty line, and those that only start a new one.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre table blockquote figure hr".split())
BLOCKS = SPACED | frozenset(("html body div section article header footer main nav aside address form fieldset legend "
                             "li dt dd tr td th thead tbody tfoot caption figcaption details summary dialog center").split())
# An opening tag ends these open elements, unless one of the stops lies between.
LIST, TABLE = frozenset(["ul", "ol", "dl"]), frozenset(["table"])
ROW_GROUPS = frozenset("thead tbody tfoot".split())
IMPLIED_END = {"li": ({"li"}, LIST | TABLE), "dt": ({"dt", "dd"}, LIST | TABLE), "dd": ({"dt", "dd"}, LIST | TABLE),
               "td": ({"td", "th"}, TABLE | {"tr"}), "th": ({"td", "th"}, TABLE | {"tr"}),
               "tr": ({"tr"}, TABLE), "option": ({"option"}, frozenset(["select"])),
               **{g: (ROW_GROUPS | {"caption", "tr"}, TABLE) for g in ROW_GROUPS}}
PARAGRAPH_STOPS = TABLE | frozenset("td th caption button object".split())
NOT_SHOWN = {("display", "none"), ("visibility", "hidden"), ("visibility", "collapse")}
# Tables, list items and quotes inside this many others start new lines without a further indent or
# columns: each level copies its lines, so a page of nothing but lists in lists would fill the memory.
MAX_BOXES = 250
# A column is padded to its widest line up to this many characters; longer lines run over.
MAX_PADDING = 60


def is_hiding(style: str) -> bool:
    """Does one of the style's properties hide the element?"""
    pairs = (part.lower().partition(":") for part in style.split(";"))
    return any((name.strip(), value.partition("!")[0].strip()) in NOT_SHOWN for name, _, value in pairs)


class Node:
    __slots__ = ("tag", "attrs", "children", "shown")

    def __init__(self, tag: str, attrs: dict[str, str | None]) -> None:
        self.tag, self.attrs, self.children = tag, attrs, []
        self.shown = not (tag in HIDDEN or "hidden" in attrs or (tag == "dialog" and "open" not in attrs)
                          or is_hiding(attrs.get("style") or ""))


def visible_children(node: Node) -> list:
    """What an element shows; of closed details that is the first summary."""
    if node.tag != "details" or "open" in node.attrs:
        return node.children
    return [c for c in node.children if isinstance(c, Node) and c.tag == "summary"][:1]


class TreeBuilder(HTMLParser):
    """Elements and texts of a page, with missing end tags added."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.tags: Counter[str] = Counter()  # of the open elements

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # "<![...": no markup of HTML

    # Markup that is never closed runs to the end of the page.
    def parse_starttag(self, i: int) -> int:
        return self._whole(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._whole(super().parse_endtag(i))

    def parse_html_declaration(self, i: int) -> int:
        return self._whole(super().parse_html_declaration(i))

    def parse_comment(self, i: int, report: bool = True) -> int:
        return self._whole(super().parse_comment(i, report))

    def parse_pi(self, i: int) -> int:
        return self._whole(super().parse_pi(i))

    def _whole(self, end: int) -> int:
        return len(self.rawdata) if end < 0 else end

    def _end(self, tags, stops) -> None:
        if not any(self.tags[t] for t in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                self.tags.subtract(n.tag for n in self.open[k:])
                del self.open[k:]
                return
            if self.open[k].tag in stops:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._end({"p"}, PARAGRAPH_STOPS)
        if tag in IMPLIED_END:
            self._end(*IMPLIED_END[tag])
        if tag == "body":
            self._end({"head"}, ())
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # "<div/>" opens a div

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, () if tag in ("table", "body", "html") else TABLE | {"td", "th"} - {tag})

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


class Lines:
    """Lines of a block, with at most one empty line between two others."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.inline: list[str] = []
        self.gap = False

    def end_line(self, spaced: bool = False) -> None:
        text = " ".join("".join(self.inline).split())
        self.inline = []
        if text:
            self.add([text])
        self.gap |= spaced

    def add(self, lines: list[str]) -> None:
        if self.gap and self.done and lines:
            self.done.append("")
        self.gap = self.gap and not lines
        self.done += lines


def finish(step: Generator):
    """Result of a step; a step yields those whose results it needs."""
    stack, result = [step], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as end:
            stack.pop()
            result = end.value
    return result


def block_lines(node: Node, boxes: int = 0) -> Generator:
    """The lines of an element inside ``boxes`` tables, list items and quotes."""
    out = Lines()
    yield render(node, out, boxes)
    out.end_line()
    return out.done


def render(node: Node, out: Lines, boxes: int) -> Generator:
    number = 0
    for child in visible_children(node):
        if isinstance(child, str):
            out.inline.append(child)
        elif not child.shown:
            continue
        elif child.tag == "br":
            out.end_line()
        elif child.tag == "option":
            out.end_line()
            yield render(child, out, boxes)
            out.end_line()
        elif child.tag not in BLOCKS:
            yield render(child, out, boxes)
        else:
            spaced = child.tag in SPACED and not (child.tag in LIST and node.tag == "li")
            out.end_line(spaced)
            mark = ""
            if child.tag == "li":
                number += 1
                mark = f"{number}. " if node.tag == "ol" else "- "
            if child.tag == "pre":
                out.add(preformatted(child))
            elif boxes >= MAX_BOXES:
                out.inline.append(mark)
                yield render(child, out, boxes)
            elif child.tag == "table":
                out.add((yield table_lines(child, boxes + 1)))
            elif child.tag == "li":
                own = yield block_lines(child, boxes + 1)
                out.add([(" " * len(mark) if k else mark) + line if line else "" for k, line in enumerate(own)])
            elif child.tag in ("dd", "blockquote"):
                own = yield block_lines(child, boxes + 1)
                out.add(["  " + line if line else "" for line in own])
            else:
                yield render(child, out, boxes)
            out.end_line(spaced)


def preformatted(node: Node) -> list[str]:
    parts, left = [], node.children[::-1]
    while left:
        c = left.pop()
        if isinstance(c, str):
            parts.append(c)
        elif c.shown:
            left += ["\n"] if c.tag == "br" else c.children[::-1]
    return [line.rstrip() for line in "".join(parts).strip("\r\n").splitlines()]


def _span(cell: Node) -> int:
    value = cell.attrs.get("colspan") or "1"
    return min(max(int(value), 1), 100) if value.isascii() and value.isdigit() and len(value) < 5 else 1


def _last_row(cell: Node, row: int) -> float:
    """The last row that a cell of this row takes; a rowspan of 0 goes on to the end of the row group."""
    value = cell.attrs.get("rowspan") or "1"
    if not (value.isascii() and value.isdigit() and len(value) < 6):
        return row
    return row + int(value) - 1 if int(value) else float("inf")


def table_lines(table: Node, boxes: int) -> Generator:
    """Rows line by line with columns aligned; captions and stray content come first."""
    before, rows, groups = Lines(), [], []

    def collect(node: Node) -> Generator:
        for c in node.children:
            if isinstance(c, str):
                before.inline.append(c)
            elif not c.shown:
                continue
            elif c.tag in ROW_GROUPS:
                yield collect(c)
            elif c.tag == "tr":
                groups.append(node)
                rows.append([x for x in c.children if isinstance(x, Node) and x.shown and x.tag in ("td", "th")])
                stray = [x for x in c.children if isinstance(x, str) or x.tag not in ("td", "th")]
                yield render(_holder(stray), before, boxes)
            elif c.tag in ("td", "th"):
                groups.append(node)
                rows.append([c])
            else:
                before.end_line()
                yield render(_holder([c]), before, boxes)
                before.end_line()

    yield collect(table)
    before.end_line()
    cells, widths = [], {}
    taken: dict[int, float] = {}  # last row in which a cell from above takes the column
    for n, row in enumerate(rows):
        if n and groups[n] is not groups[n - 1]:
            taken = {}
        at, own = 0, []
        for cell in row:
            while taken.get(at, -1) >= n:
                at += 1
            lines = yield block_lines(cell, boxes)
            own.append((at, lines))
            if _span(cell) == 1:
                widths[at] = max([widths.get(at, 0), *(min(len(x), MAX_PADDING) for x in lines)])
            for k in range(at, at + _span(cell)):
                taken[k] = max(taken.get(k, -1), _last_row(cell, n))
            at += _span(cell)
        cells.append(own)
    for row, own in zip(rows, cells):
        for cell, (at, lines) in zip(row, own):
            last = at + _span(cell) - 1
            if last > at:  # what a spanning cell needs beyond its columns widens the last of them
                there = sum(widths[k] + 2 for k in range(at, last) if widths.get(k))
                widths[last] = max(widths.get(last, 0), max([0, *(min(len(x), MAX_PADDING) for x in lines)]) - there)
    starts, total = {}, 0
    for k in range(max([0, *widths, *(own[-1][0] for own in cells if own)]) + 1):
        starts[k] = total
        total += widths.get(k, 0) + 2 if widths.get(k) else 0
    out = list(before.done)
    for own in cells:
        for k in range(max([0, *(len(lines) for _, lines in own)])):
            line = ""
            for at, lines in own:
                if k < len(lines) and lines[k]:
                    line = (line + "  " if line else "").ljust(starts[at]) + lines[k]
            out.append(line)
    return out


def _holder(children: list) -> Node:
    node = Node("div", {})
    node.children = children
    return node


def visible_text(html: str | None) -> str:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(finish(block_lines(builder.root)))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: id and text; a null page, or one that shows nothing, has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b["id"], pa.array([visible_text(h) for h in b["html"].to_pylist()], pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, "id long, text string").withColumnRenamed("id", id_col)
