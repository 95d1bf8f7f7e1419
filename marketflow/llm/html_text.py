"""Visible text of web pages, laid out as a reader sees it.

A page's tags are turned into a tree first, with the tags that HTML lets authors
leave out and without what is hidden. The tree is then rendered: blocks stand on
lines of their own, list items have bullets or numbers, and the cells of a table line
up in columns. Tables that hold other tables or paragraphs arrange a page rather
than data, so their cells follow one another as blocks.

Time and output grow in line with the page, however its tags are nested.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.sources.tables import table_path

HIDDEN = frozenset("head script style template noscript title meta link iframe object canvas audio video datalist".split())
# Parts of drawings and formulas that are not drawn.
NOT_DRAWN = frozenset("defs desc metadata symbol annotation annotation-xml".split())
DRAWINGS = frozenset({"svg", "math"})
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# What these hold is text, whatever it looks like.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in "script style textarea title iframe".split()}
# Blocks by the blank lines around them.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | frozenset("address article aside body dd details dialog div dt fieldset figcaption footer form header "
                            "hr html legend li main menu nav section summary tr td th caption option optgroup".split())
# Their end tags change how text looks, but end no block.
INLINE = frozenset("a abbr b big cite code em font i label mark q s small span strike strong sub sup tt u".split())

SECTIONS = frozenset({"thead", "tbody", "tfoot", "colgroup"})
CELLS = frozenset({"td", "th"})
# What each part of a table can stand in, besides the table itself.
PLACES = {"tr": SECTIONS, "td": SECTIONS | {"tr"}, "th": SECTIONS | {"tr"}, "caption": frozenset()} | dict.fromkeys(
    SECTIONS, frozenset())
ROWS = SECTIONS | {"table", "tr"}
# Tags inside these end nothing outside.
BORDER = CELLS | {"table", "caption", "template"}
TABLE_BORDER = frozenset({"table", "template"})
# An opening tag ends open elements of these names, up to a border.
ENDS = {name: frozenset({"p"}) for name in BLOCKS - {"html", "body", "tr", "td", "th", "caption"}} | {
    "li": frozenset({"li", "p"}), "dt": frozenset({"dt", "dd", "p"}), "dd": frozenset({"dt", "dd", "p"}),
    "option": frozenset({"option"}), "optgroup": frozenset({"option", "optgroup"}), "body": frozenset({"head"})}
BORDERS = {"li": BORDER | {"ul", "ol", "menu"}, "dt": BORDER | {"dl"}, "dd": BORDER | {"dl"}}
# Anything else ends the head.
HEAD_PARTS = frozenset("head base link meta noscript script style template title".split())

# Longer cells do not widen their column.
WIDEST = 80
# A table whose columns would take more than this many times its text is not aligned.
MOST_PADDING = 20
DEEPEST_INDENT = 20

_MARKUP = re.compile(r"<(?=[A-Za-z!?/])")
_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*+)"
                  r"((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*+)?+)?+)*+)>")
_ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"'][^\s>]*+))?+)?+")
_COMMENT_END = re.compile("--!?>")
_MAY_HIDE = re.compile(r"hidden|style", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_HUGE_REFERENCE = re.compile(r"&#[0-9]{4000,};?")


@dataclass
class Node:
    name: str
    inside: list = field(default_factory=list)
    # Not shown, nor anything below it.
    gone: bool = False
    # Whether text is shown; elements below may choose otherwise.
    seen: bool = True
    # For tables: holds another table.
    arranges: bool = False


class _Path:
    """The open elements, outermost first, and where each name is among them."""

    def __init__(self, root: Node) -> None:
        self.nodes, self.places = [root], defaultdict(list)

    def push(self, node: Node) -> None:
        self.places[node.name].append(len(self.nodes))
        self.nodes.append(node)

    def cut(self, depth: int) -> None:
        while len(self.nodes) > depth:
            self.places[self.nodes.pop().name].pop()

    def last(self, names: Iterable[str]) -> int:
        """The innermost element of these names; 0 if none is open."""
        return max((self.places[x][-1] for x in names if x in self.places and self.places[x]), default=0)

    def end(self, names: Iterable[str], border: int) -> None:
        """End all elements of these names below a border."""
        for name in names:
            places = self.places.get(name)
            if places and places[-1] > border:
                self.cut(places[bisect_right(places, border)])

    def home(self) -> list:
        """Where text and elements go. Browsers show what stands in a table, but in
        none of its cells, before the table."""
        parent = self.nodes[-1]
        if parent.name in ROWS:
            table = self.last(("table",))
            if table:
                return self.nodes[table].inside[0].inside
        return parent.inside


def _plain(text: str) -> str:
    return html.unescape(_HUGE_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _shown(attributes: str) -> tuple[bool, bool | None]:
    """Whether a tag's attributes take its element off the page, and whether they
    say that its text is visible."""
    if not _MAY_HIDE.search(attributes):
        return False, None
    values: dict[str, str] = {}
    for x in _ATTRIBUTE.finditer(attributes):
        values.setdefault(x[1].lower(), x[2] or x[3] or x[4] or "")
    style = {}
    for rule in _plain(values.get("style", "")).lower().split(";"):
        name, _, value = rule.partition(":")
        style[name.strip()] = value.replace("!important", "").strip()
    visibility = style.get("visibility")
    return (style["display"] == "none" if style.get("display") else "hidden" in values,
            visibility == "visible" if visibility in ("visible", "hidden", "collapse") else None)


def _enter_table_part(path: _Path, name: str) -> bool:
    """End what a table's part cannot stand in, and begin the row that a cell
    lacks. False outside tables."""
    table = path.last(("table",))
    if table <= path.last(("template",)):
        return False
    if name == "table":
        if path.last(("td", "th", "caption")) < table:
            path.cut(table)
        return True
    path.cut(max(table, path.last(PLACES[name])) + 1)
    if name in CELLS and path.nodes[-1].name != "tr":
        parent = path.nodes[-1]
        row = Node("tr", gone=parent.gone, seen=parent.seen)
        parent.inside.append(row)
        path.push(row)
    return True


def _close(path: _Path, name: str) -> None:
    """An end tag ends all that its element holds. It is ignored if there is no
    such element, or only outside the table's cell that the tag stands in."""
    if path.nodes[-1].name == name:
        path.cut(len(path.nodes) - 1)
        return
    depth = path.last((name,))
    border = path.last({"template": (), "table": ("template",)}.get(name, TABLE_BORDER if name in PLACES else BORDER))
    if depth > border and not (name in INLINE and not path.nodes[depth].gone and path.last(BLOCKS) > depth):
        path.cut(depth)
    elif name in ("p", "br") and not path.nodes[-1].gone:
        path.home().append(Node(name))


def _open(path: _Path, name: str, attributes: str) -> Node:
    if path.nodes[-1].name == "head" and name not in HEAD_PARTS:
        path.cut(len(path.nodes) - 1)
    part = (name in PLACES or name == "table") and _enter_table_part(path, name)
    if not part and name in ENDS:
        path.end(ENDS[name], path.last(BORDERS.get(name, BORDER)))
    parent, (gone, seen) = path.nodes[-1], _shown(attributes)
    node = Node(name, gone=parent.gone or gone or name in HIDDEN or name in NOT_DRAWN and path.last(DRAWINGS) > 0,
                seen=parent.seen if seen is None else seen)
    if not node.gone:
        (parent.inside if part and name != "table" else path.home()).append(node)
    if name == "table":
        node.inside.append(Node("div"))
        if not node.gone:
            path.nodes[path.last(("table",))].arranges = True
    # Drawings and formulas have rules of their own.
    drawn = name in DRAWINGS or path.last(DRAWINGS) > 0
    if not attributes.endswith("/") if drawn else name not in VOID and name not in RAW:
        path.push(node)
    return node


def _add_text(node: Node, inside: list, text: str) -> None:
    if text and node.seen and not node.gone:
        inside.append(_plain(text))


def build_tree(page: str) -> Node:
    """The page's visible elements and texts. Wrong or missing tags are mended. A
    tag or comment that the page does not finish is left out, as in browsers."""
    page = page.replace("\r\n", "\n").replace("\r", "\n")
    root, at = Node("root"), 0
    path = _Path(root)
    while at < len(page):
        markup = _MARKUP.search(page, at)
        start = markup.start() if markup else len(page)
        text = page[at:start]
        if text and not text.isspace():
            if path.nodes[-1].name == "head":
                path.cut(len(path.nodes) - 1)
            _add_text(path.nodes[-1], path.home(), text)
        elif text and path.nodes[-1].name not in ROWS:
            _add_text(path.nodes[-1], path.nodes[-1].inside, text)
        if not markup:
            break
        tag = _TAG.match(page, start)
        if not tag:
            if page.startswith("<!--", start):
                end = _COMMENT_END.search(page, start + 2)
                at = end.end() if end else len(page)
            else:
                at = page.find(">", start) + 1 or len(page)
            continue
        at, name = tag.end(), tag[2].lower()
        if tag[1]:
            _close(path, name)
            continue
        node = _open(path, name, tag[3])
        if name in RAW and not path.last(DRAWINGS):
            end = RAW[name].search(page, at)
            if name == "textarea":
                _add_text(node, node.inside, page[at:end.start() if end else len(page)])
            at = end.end() if end else len(page)
    return root


class _Lines:
    """Text that grows piece by piece, with what is due before the next piece."""

    def __init__(self) -> None:
        self.parts, self.breaks, self.gap, self.mark = [], 0, "", ""

    def end_line(self, breaks: int) -> None:
        self.breaks, self.gap = max(min(self.breaks, 2), breaks), ""

    def add(self, text: str) -> None:
        if text:
            self.parts += ["\n" * self.breaks if self.parts else "", self.mark, self.gap, text]
            self.breaks, self.gap, self.mark = 0, "", ""

    def _space(self) -> None:
        if self.parts and not self.breaks and not self.gap:
            self.gap = " "

    def flow(self, text: str) -> None:
        words = _SPACE.sub(" ", text)
        if words.startswith(" "):
            self._space()
        self.add(words.strip(" "))
        if words.endswith(" "):
            self._space()

    def keep(self, text: str) -> None:
        """Text whose spaces and line breaks all count."""
        for i, line in enumerate(text.split("\n")):
            if i:
                self.breaks, self.gap = self.breaks + 1, ""
            if line.strip():
                self.add(line)
            else:
                self.gap += line


def _rows(table: Node) -> Iterator[list[Node]]:
    for x in table.inside[1:]:
        if x.name == "tr":
            yield x.inside
        elif x.name in SECTIONS:
            yield from (row.inside for row in x.inside if row.name == "tr")


def _aligned(table: Node) -> str | None:
    """The table's cells in columns, each as wide as its longest line. None for a
    table that arranges blocks or would consist of padding mostly."""
    if table.arranges:
        return None
    rows = [[render(cell).split("\n") for cell in row] for row in _rows(table)]
    cells = [cell for row in rows for cell in row]
    if any("" in cell and len(cell) > 1 for cell in cells):
        return None
    widths: dict[int, int] = defaultdict(int)
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], *(len(line) for line in cell if len(line) <= WIDEST), 0)
    size = sum(max(map(len, row), default=0) * sum(widths[i] + 3 for i in range(len(row))) for row in rows)
    if size > MOST_PADDING * sum(len(line) + 4 for cell in cells for line in cell):
        return None
    lines = [" | ".join((cell[k] if k < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)).rstrip()
             for row in rows if any(map(any, row)) for k in range(max(map(len, row)))]
    return "\n".join(lines)


def render(root: Node) -> str:
    """The text below a node."""
    out, todo = _Lines(), [(x, root.name == "pre", 0, "") for x in reversed(root.inside)]
    while todo:
        node, kept, depth, mark = todo.pop()
        if node is None:
            out.end_line(depth)
            if mark == "li":
                out.mark = ""
        elif isinstance(node, str):
            (out.keep if kept else out.flow)(node)
        elif node.name == "br":
            out.end_line(min(out.breaks + 1, 2))
        else:
            lists = node.name in ("ul", "ol", "menu")
            breaks = 2 if node.name in SPACED and not (depth and lists) else int(node.name in BLOCKS)
            if breaks:
                out.end_line(breaks)
                todo.append((None, False, breaks, node.name))
            if node.name == "li":
                out.mark = "  " * min(depth - 1, DEEPEST_INDENT) + (mark or "- ")
            inside, kept = node.inside, kept or node.name in ("pre", "textarea")
            if kept and inside and node.name in ("pre", "textarea") and isinstance(inside[0], str):
                inside = [inside[0].removeprefix("\n"), *inside[1:]]
            if node.name == "table":
                inside = [inside[0], *(x for x in inside[1:] if x.name == "caption"), *(x for x in inside[1:] if x.name != "caption")]
                aligned = _aligned(node)
                if aligned is not None:
                    inside = [x for x in inside if x.name in ("div", "caption")] + [Node("pre-line", [aligned])]
            number, below = 0, []
            for x in inside:
                item = isinstance(x, Node) and x.name == "li"
                number += item
                below.append((x, kept or node.name == "pre-line", depth + lists, f"{number}. " if item and node.name == "ol" else ""))
            todo += reversed(below)
    return "".join(out.parts)


def page_text(page: str | None) -> str:
    """All visible text of a page; a null page has none."""
    return render(build_tree(page or ""))


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``page_id`` and ``text`` of every page."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"page_id": batch.column(0), "text": pa.array(
                [page_text(x.as_py()) for x in batch.column(1)], pa.string())})

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col(column).alias("html")).mapInArrow(
        extract, "page_id long, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(spark.read.parquet(table_path(tables, "pages")))
