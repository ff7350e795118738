"""Visible text of web pages, laid out as a browser would show it.

A small tree builder supplies the tags that HTML lets authors omit; a renderer
then walks the tree, leaves out what is hidden, and keeps paragraphs, lists and
table columns apart.
"""

from __future__ import annotations

import re
import sys
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from impressa.llm.common import read_table, slices

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+> |
        </(?P<end>[a-zA-Z][^\s/>]*+)[^>]*+> |
        <(?P<start>[a-zA-Z][^\s/>]*+)(?P<attrs>(?>[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)> |
        (?P<text>[^<]++|<)""",
    re.X | re.S,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
BLANKS = re.compile(r"[ \t\n\r\f]+")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
INTEGER = re.compile(r"[ \t\n\r\f]*([+-]?[0-9]{1,18})")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("script style title head template noscript iframe noembed noframes datalist object audio video canvas".split()) | frozenset(
    f"drawn:{tag}" for tag in "annotation annotation-xml mphantom defs desc metadata symbol clippath mask".split()
)
#: Blocks with a blank line around them, and blocks on lines of their own.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl menu table pre blockquote figure hr fieldset article section".split())
BLOCKS = SPACED | frozenset("address aside body center dd details dialog div dt figcaption footer form header html legend li main nav optgroup option search summary tr caption textarea xmp".split())
CELLS = frozenset(("td", "th"))
TABLE_PARTS = frozenset("tbody thead tfoot caption colgroup tr td th".split())
#: Opening the first closes an open one of the second, unless an element of the third lies between.
IMPLIED_ENDS = (
    ({"li"}, {"li"}, {"ul", "ol", "menu", "table", "td", "th"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl", "table", "td", "th"}),
    ({"option", "optgroup"}, {"option"}, {"select", "datalist"}),
    (CELLS, CELLS, {"tr", "table"}),
    ({"tr"}, {"tr", "caption", "colgroup"}, {"table"}),
    ({"tbody", "thead", "tfoot"}, {"tbody", "thead", "tfoot", "caption", "colgroup"}, {"table"}),
    (BLOCKS - {"html", "body", "option", "optgroup", "tr", "caption"}, {"p"}, {"table", "td", "th", "caption", "button"}),
    ({"body"}, {"head"}, set()),
)
ENDS = {tag: [(closes, stops) for tags, closes, stops in IMPLIED_ENDS if tag in tags] for tag in set().union(*(t for t, _, _ in IMPLIED_ENDS))}
#: Names with a meaning of their own within drawings and formulas; elsewhere they are unknown elements.
DRAWN = {tag[6:]: tag for tag in HIDDEN | {"drawn:text"} if tag.startswith("drawn:")}
#: Parts of drawings and formulas that stand apart without white space between them.
APART = frozenset(("drawn:text", "mtd"))
#: Elements that may end while blocks that began within them go on.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())


class Node:
    """An element; ``seen`` is whether its own text is visible, which its children inherit unless they say otherwise."""

    __slots__ = ("tag", "attrs", "children", "seen")

    def __init__(self, tag: str, attrs: str = "", seen: bool = True):
        self.tag, self.attrs, self.children, self.seen = tag, attrs, [], seen
        if "visibility" in attrs.lower() and (found := VISIBILITY.search(self.attribute("style") or "")):
            self.seen = found[1].lower() == "visible"

    def attribute(self, name: str) -> str | None:
        if name not in self.attrs.lower():
            return None
        found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(self.attrs)}
        return unescape(found[name]) if name in found else None

    def number(self, name: str, default: int) -> int:
        found = INTEGER.match(self.attribute(name) or "")
        return int(found[1]) if found else default

    def displayed(self) -> bool:
        return self.tag not in HIDDEN and self.attribute("hidden") is None and not (self.attrs and NOT_DISPLAYED.search(self.attribute("style") or ""))


def parse(html: str) -> tuple[Node, int]:
    """Element tree with the omitted start and end tags supplied, and how deep it is."""
    root = Node("html")
    stack, deepest = [root], 1

    def close(tags, stops) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in stops:
                return

    def drawn() -> bool:
        """Does the next element belong to a drawing or formula?"""
        return next((n.tag for n in reversed(stack) if n.tag in ("svg", "math", "foreignobject")), "") in ("svg", "math")

    def open_(node: Node) -> None:
        nonlocal deepest
        stack[-1].children.append(node)
        stack.append(node)
        deepest = max(deepest, len(stack))

    def end_formatting(tag: str) -> None:
        """End the element alone if a block began within it: that block and its text go on."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                if any(n.tag in BLOCKS for n in stack[i + 1 :]):
                    del stack[i]
                else:
                    del stack[i:]
                return
            if stack[i].tag in ("table", "td", "th", "caption"):
                return

    at = 0
    while match := TOKEN.match(html, at):
        at = match.end()
        if text := match["text"]:
            stack[-1].children.append(unescape(text) if "&" in text else text)
        elif tag := match["start"]:
            tag = tag.lower()
            closed = match["attrs"].endswith("/") and (tag in ("svg", "math") or drawn())
            if tag in DRAWN and drawn():
                tag = DRAWN[tag]
            for closes, stops in ENDS.get(tag, ()):
                close(closes, stops)
            if tag in CELLS and stack[-1].tag in ("table", "tbody", "thead", "tfoot"):
                open_(Node("tr", seen=stack[-1].seen))
            node = Node(tag, match["attrs"], stack[-1].seen)
            if tag in VOID or closed:
                stack[-1].children.append(node)
            elif tag in RAW:
                end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>", re.I).search(html, at)
                content = html[at : end.start() if end else len(html)]
                node.children.append(unescape(content) if tag in ("textarea", "title") else content)
                stack[-1].children.append(node)
                at = end.end() if end else len(html)
            elif tag != "html":
                open_(node)
        elif tag := match["end"]:
            tag = tag.lower()
            if tag in DRAWN and drawn():
                tag = DRAWN[tag]
            if tag == "br":
                stack[-1].children.append(Node("br"))
            elif tag in FORMATTING:
                end_formatting(tag)
            elif tag in BLOCKS or tag in TABLE_PARTS:
                close({tag}, set() if tag in ("table", "body") else {"table"} if tag in TABLE_PARTS else {"table", "td", "th", "caption"})
            else:  # other elements can't end while a block within them is open
                close({tag}, BLOCKS | TABLE_PARTS)
    return root, deepest


class Page:
    """Text written so far, with the line breaks that are due before the next word."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space = 0, False

    def block(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str) -> None:
        """Text as it stands, after any breaks that are due."""
        if self.parts:
            self.parts.append("\n" * self.breaks or " " * self.space)
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def flow(self, text: str) -> None:
        """Running text: white space counts as one blank."""
        words = BLANKS.sub(" ", text)
        if words.startswith(" "):
            self.space = not self.breaks
        if inner := words.strip(" "):
            self.write(inner)
            self.space = words.endswith(" ")

    def text(self) -> str:
        return "".join(self.parts)


def render(node: Node, page: Page) -> None:
    """Write what ``node`` holds; lists and tables are laid out apart and written whole."""
    # Open elements: what is left of them, the element, whether white space counts, and what is due at their end.
    stack = [(iter(node.children), node, False, 0, False)]
    while stack:
        children, parent, pre, breaks, apart = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if breaks:
                page.block(breaks)
            elif apart:
                page.space = not page.breaks
        elif isinstance(child, str):
            if not parent.seen:
                page.space = page.space or not page.breaks
            elif not pre:
                page.flow(child)
            elif child:
                page.write(child)
        elif child.tag == "br":
            page.breaks, page.space = page.breaks + 1, False
        elif not child.displayed():
            continue
        elif child.tag in ("table", "ul", "ol", "menu"):
            breaks = 1 if parent.tag == "li" and child.tag != "table" else 2
            page.block(breaks)
            if text := _table(child) if child.tag == "table" else _list(child):
                page.write(text)
            page.block(breaks)
        else:
            tag = child.tag
            breaks = 2 if tag in SPACED else 1 if tag in BLOCKS else 0
            apart = tag in APART or tag == "tspan" and child.attribute("x") is not None
            if breaks:
                page.block(breaks)
            elif apart or parent.tag == "mfrac" and child is not parent.children[0]:
                page.space = not page.breaks
            stack.append((iter(child.children), child, pre or tag in ("pre", "textarea", "xmp"), breaks, apart))


def _inner(node: Node) -> str:
    page = Page()
    render(node, page)
    return page.text()


def _loose(children: list, around: Node) -> str:
    """Text of children that stand outside the items, rows or cells of ``around``."""
    wrapper = Node("div", seen=around.seen)
    wrapper.children = children
    return _inner(wrapper)


def _list(node: Node) -> str:
    """Items with a dash or number; their further lines are indented."""
    lines, number = [], node.number("start", 1)
    for child in node.children:
        if isinstance(child, str) or child.tag != "li":
            if text := _loose([child], node):
                lines.append(text)
        elif child.displayed():
            number = child.number("value", number)
            mark = "" if not child.seen else f"{number}. " if node.tag == "ol" else "- "
            number += 1
            if text := _inner(child):
                lines.append(mark + text.replace("\n", "\n" + " " * len(mark)))
    return "\n".join(lines)


def _cell(node: Node) -> str:
    text = _inner(node).strip("\n")
    return text if "\n" in text else BLANKS.sub(" ", text)


def _layout(row: list[tuple[str, int, int]]) -> bool:
    return any("\n" in text for text, *_ in row)


def _columns(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int]]]:
    """Each row's (text, column, columns covered); cells that reach down from earlier rows leave their columns empty."""
    placed, taken = [], {}  # rows that each column is still covered for
    for row in rows:
        column, cells = 0, []
        below = {c: n - 1 for c, n in taken.items() if n > 1}

        def skip() -> None:
            nonlocal column
            while taken.get(column):
                cells.append(("", column, 1))
                column += 1

        for text, span, height in row:
            skip()
            cells.append((text, column, span))
            if height > 1:
                below |= {c: height - 1 for c in range(column, column + span)}
            column += span
        skip()
        taken = below
        placed.append(cells)
    return placed


def _table(node: Node) -> str:
    """Rows as lines, with cells padded to the width of their column.

    A row with a cell of several lines is page layout: its cells follow one
    another as blocks, with all their paragraphs, lists and tables.
    """
    rows: list[list[tuple[str, int, int]]] = []
    around: list[str] = []

    def collect(part: Node) -> None:
        for child in part.children:
            if isinstance(child, str):
                if part.seen and (text := BLANKS.sub(" ", child).strip()):
                    around.append(text)
            elif not child.displayed():
                continue
            elif child.tag == "tr":
                cells = [c for c in child.children if isinstance(c, Node) and c.tag in CELLS and c.displayed()]
                # The limits are those of HTML itself.
                rows.append([(_cell(c), max(1, min(c.number("colspan", 1), 1000)), max(1, min(c.number("rowspan", 1), 65534))) for c in cells])
                if text := _loose([c for c in child.children if isinstance(c, str) or c.tag not in CELLS], child):
                    around.append(text)
            elif child.tag in ("tbody", "thead", "tfoot"):
                collect(child)
            elif text := _inner(child):
                around.append(text)

    collect(node)
    rows = _columns(rows)
    widths: dict[int, int] = {}
    for row in rows:
        for text, column, span in row:
            if span == 1 and not _layout(row):
                widths[column] = max(widths.get(column, 0), len(text))
    lines, open_line = [], False
    for row in rows:
        if _layout(row):
            lines += [*[""] * bool(lines and open_line), "\n\n".join(text for text, *_ in row if text), ""]
            open_line = False
        elif any(text for text, *_ in row):
            # A cell over several columns is as wide as they and the marks between them.
            wide = (sum(widths.get(c, 0) for c in range(column, column + span)) + 3 * (span - 1) for _, column, span in row)
            lines.append(" | ".join(text.ljust(width) for (text, *_), width in zip(row, wide)).rstrip())
            open_line = True
    return "\n".join([*around, *lines]).rstrip("\n")


def html_text(html: str | None) -> str:
    """Visible text of a page; an empty text for NULL."""
    root, depth = parse(html or "")
    # Lists and tables within one another call each other; all other nesting doesn't.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 5 * depth + 1000))
    return _inner(root).strip()


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the column of raw pages by ``text``, their visible text.

    Every row and all other columns stay. NULL, empty and wholly hidden pages
    give an empty text. A column called text is replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*others, html_col)

    def run(batches):
        for batch in batches:
            for part in slices(batch, html_col):
                texts = [html_text(h) for h in part.column(html_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*others, "text"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))
