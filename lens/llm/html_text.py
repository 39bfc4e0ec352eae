"""Visible text of web pages, laid out as a browser would show it.

A page is read into a tree: end tags that authors may leave out are implied, and
unclosed elements end with their parent. Elements that are never shown, or are
hidden by an attribute, a style or a rule of the page's own style sheets, are left
out. All other text is kept: blocks start on new lines, paragraphs are set
apart, list items have their mark, and the cells of a table are aligned in
columns, also where cells span several columns or rows.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.llm.common import read_table

TOKEN = re.compile(r"""(?xs) <!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z) |
    <(/?)([a-zA-Z][^\s/<>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z) | [^<]+ | <""")
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

#: Elements without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = set("script style textarea title".split())
#: Elements that are never shown.
UNSHOWN = set("head title script style template noscript iframe object audio video canvas svg datalist".split())
#: Elements that may lie in the head; any other tag, and any text, ends it.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Elements that stand on lines of their own.
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table ul""".split())
#: Blocks with an empty line before and after.
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: An opening tag ends these open elements, up to the nearest of the elements after them.
IMPLIED_ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "tr": ("tr td th caption", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
    "tbody": ("thead tbody tfoot tr td th caption", "table"), "tfoot": ("thead tbody tr td th", "table"),
    "thead": ("caption", "table"), "body": ("head", "html"),
}
IMPLIED_ENDS = {tag: (set(ends.split()), set(scope.split())) for tag, (ends, scope) in IMPLIED_ENDS.items()}
#: These also end an open paragraph.
ENDS_PARAGRAPH = BLOCKS - {"body", "html"}
NOT_DISPLAYED = re.compile(r"(?i)(?<![\w-])display\s*:\s*none")
VISIBILITY = re.compile(r"(?i)(?<![\w-])visibility\s*:\s*(hidden|collapse|visible)")
STYLE_SHEET = re.compile(r"(?is)<style([^>]*)>(.*?)(?:</style|\Z)")
#: Comments, and rules that only hold for some media or devices.
NOT_ALWAYS = re.compile(r"(?s)/\*.*?(?:\*/|\Z)|@[^{};]*(?:;|\{(?:[^{}]*\{[^{}]*\})*[^{}]*\})")
RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
#: An element's name, classes and id, without any relation to other elements.
SELECTOR = re.compile(r"([a-zA-Z][\w-]*|\*)?((?:[.#][\w-]+)*)")
PRE_SPACE = "\x00"
#: Columns are padded up to this width; in wider ones the spaces would outgrow the text.
WIDEST_COLUMN = 1000
#: The most columns and rows that a cell may span, as HTML defines it.
MOST_SPANNED = {"colspan": 1000, "rowspan": 65534}


def style_rules(page: str) -> list[tuple[str, set[str], str]]:
    """Rules of the page's style sheets that hide or show elements: element name, classes and id, and what they say.

    Only selectors of a single element are read; others don't apply here.
    """
    rules = []
    for attributes, sheet in STYLE_SHEET.findall(page):
        if re.search(r"(?i)media\s*=\s*[\"']?\s*(?!all|screen)\w", attributes):
            continue
        for selectors, style in RULE.findall(NOT_ALWAYS.sub(" ", sheet)):
            if NOT_DISPLAYED.search(style) or VISIBILITY.search(style):
                for selector in selectors.split(","):
                    if (match := SELECTOR.fullmatch(selector.strip())) and match[0]:
                        rules.append(((match[1] or "*").lower(), set(re.findall(r"[.#][\w-]+", match[2])), style))
    return rules


class Node:
    __slots__ = ("tag", "hidden", "visible", "start", "colspan", "rowspan", "children", "lines")

    def __init__(self, tag: str, attributes: str = "", visible: bool = True, rules=()):
        self.tag, self.children, self.lines = tag, [], []
        self.hidden, self.visible, self.start = tag in UNSHOWN, visible, 1
        self.colspan = self.rowspan = 1
        styles, names = [], set()
        if attributes.strip(" /"):
            for name, value in ATTRIBUTE.findall(attributes):
                name, value = name.lower(), value.strip("\"'")
                if name == "hidden" or name == "type" and tag == "input" and value.lower() == "hidden":
                    self.hidden = True
                elif name == "style":
                    styles.append(value)
                elif name == "class":
                    names.update("." + part for part in value.split())
                elif name == "id":
                    names.add("#" + value)
                elif name == "start" and re.fullmatch(r"-?[0-9]{1,18}", value):
                    self.start = int(value)
                elif name in MOST_SPANNED and re.fullmatch("[0-9]{1,9}", value):
                    setattr(self, name, min(max(int(value), 1), MOST_SPANNED[name]))
        for style in [style for of, wanted, style in rules if of in ("*", tag) and wanted <= names] + styles:
            self.hidden |= bool(NOT_DISPLAYED.search(style))
            if match := VISIBILITY.search(style):
                self.visible = match[1].lower() == "visible"


def parse(page: str) -> Node:
    """The tree of a page; any text is accepted."""
    root, rules = Node("html"), style_rules(page)
    stack, at = [root], 0
    opened: Counter[str] = Counter()  # tags on the stack, so that deep pages are only searched for what is there

    def end_from(depth: int) -> None:
        opened.subtract(node.tag for node in stack[depth:])
        del stack[depth:]

    def end_head() -> None:
        while stack[-1].tag == "head":
            end_from(len(stack) - 1)

    while match := TOKEN.match(page, at):
        at = match.end()
        closing, tag, attributes = match.groups()
        if tag is None or match[0][-1] != ">":  # what looks like a tag but never ends is text
            if not match[0].startswith(("<!", "<?")):
                text = html.unescape(match[0])
                if text.strip(" \t\n\r\f"):
                    end_head()
                if stack[-1].visible:
                    stack[-1].children.append(text)
            continue
        tag = tag.lower()
        if closing:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    end_from(depth)
                    break
                if stack[depth].tag in ("table", "td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                    break  # an end tag in a cell ends nothing outside it
            continue
        if tag not in IN_HEAD:
            end_head()
        ends, scope = IMPLIED_ENDS.get(tag, ((), ()))
        if tag in ENDS_PARAGRAPH:
            ends, scope = {*ends, "p"}, {*scope, "td", "th", "table", "li" if tag != "li" else "ul"}
        for depth in range(len(stack) - 1, 0, -1) if any(opened[end] for end in ends) else ():
            if stack[depth].tag in ends:
                end_from(depth)
            elif stack[depth].tag in scope:
                break
        if tag == "html":
            continue
        node = Node(tag, attributes, stack[-1].visible, rules)
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(f"(?i)</{tag}[^>]*>").search(page, at)
            if node.visible:
                node.children.append(html.unescape(page[at:end.start() if end else len(page)]))
            at = end.end() if end else len(page)
        elif tag not in VOID:
            stack.append(node)
            opened[tag] += 1
    return root


class _Lines:
    """Lines of text under way; spaces collapse, and empty lines never double."""

    def __init__(self):
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap = False

    def end_line(self) -> None:
        line = re.sub(r"[ \t\n\r\f]+", " ", "".join(self.words)).strip(" ").replace(PRE_SPACE, " ").rstrip()
        self.words = []
        if line:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append(line)
            self.gap = False

    def block(self, lines: list[str]) -> None:
        self.end_line()
        if lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines += lines
            self.gap = False


def _rows(table: Node) -> list[list[Node]]:
    """The cells of a table's rows; captions and stray content are rows of one cell."""
    rows: list[list[Node]] = []
    for child in table.children:
        if isinstance(child, str):
            if child.strip():
                rows.append([_wrapped(child)])
        elif child.hidden:
            continue
        elif child.tag in ("thead", "tbody", "tfoot"):
            rows += _rows(child)
        elif child.tag == "tr":
            rows.append([c if isinstance(c, Node) else _wrapped(c) for c in child.children
                         if (c.strip() if isinstance(c, str) else not c.hidden)])
        else:
            rows.append([child])
    return rows


def _wrapped(text: str) -> Node:
    node = Node("td")
    node.children.append(text)
    return node


def _table(table: Node) -> list[str]:
    """The lines of a table whose inner tables have theirs."""
    rows, taken = [], {}  # columns that cells of earlier rows still take, with the number of rows left
    for row in _rows(table):
        column, placed = 0, []
        for cell in row:
            while taken.get(column, 0):
                column += 1
            placed.append((column, column + cell.colspan, _layout(cell)))
            for spanned in range(column, column + cell.colspan) if cell.rowspan > 1 else ():
                taken[spanned] = cell.rowspan
            column += cell.colspan
        taken = {spanned: left - 1 for spanned, left in taken.items() if left > 1}
        rows.append(placed)
    # A cell alone in its row, from the first column on, pushes nothing aside.
    aligned = [cell for row in rows if len(row) > 1 or row and row[0][0] for cell in row]
    begins = sorted({column for column, _, _ in aligned})
    offsets = dict.fromkeys(begins, 0)
    ending: dict[int, list[tuple[int, int]]] = {}
    for column, end, lines in aligned:
        after = bisect_left(begins, end)
        if after < len(begins):
            ending.setdefault(begins[after], []).append((column, min(max(map(len, lines), default=0), WIDEST_COLUMN)))
    for before, column in zip(begins, begins[1:]):
        offsets[column] = max([offsets[before], *(offsets[begun] + width + 2 for begun, width in ending.get(column, ()))])
    lines = []
    for row in rows:
        for k in range(max((len(cell) for _, _, cell in row), default=0)):
            line = ""
            for column, _, cell in row:
                if k < len(cell) and cell[k]:
                    line = (line + "  " if line else "").ljust(offsets.get(column, 0)) + cell[k]
            lines.append(line)
    return lines


def _lay_out_tables(root: Node) -> None:
    """Give every shown table its lines, inner tables first, however deep they lie."""
    tables, work = [], [root]
    while work:
        node = work.pop()
        if node.tag == "table":
            tables.append(node)
        work += [child for child in node.children if isinstance(child, Node) and not child.hidden]
    for table in reversed(tables):
        table.lines = _table(table)


def _layout(top: Node) -> list[str]:
    """The lines of a node's content; tables in it have theirs."""
    out = _Lines()
    work = [iter([*top.children])]
    ends: list[Node | None] = [None]
    pre = 0
    while work:
        node = next(work[-1], None)
        if node is None:
            work.pop()
            ended = ends.pop()
            if ended is not None and ended.tag in BLOCKS:
                out.end_line()
                out.gap |= ended.tag in SPACED
                pre -= ended.tag == "pre"
        elif isinstance(node, str):
            if pre:
                first, *rest = node.replace("\t", "    ").replace(" ", PRE_SPACE).split("\n")
                out.words.append(first)
                for line in rest:
                    out.end_line()
                    out.words.append(line)
            else:
                out.words.append(node)
        elif node.hidden:
            continue
        elif node.tag == "br":
            out.end_line()
        elif node.tag == "table":
            out.end_line()
            out.gap = True
            out.block(node.lines)
            out.gap = True
        else:
            if node.tag in BLOCKS:
                out.end_line()
                out.gap |= node.tag in SPACED
                pre += node.tag == "pre"
            if node.tag in ("ul", "ol", "menu"):
                number = node.start
                for child in node.children:
                    if isinstance(child, Node) and child.tag == "li" and not child.hidden and child.visible:
                        child.children.insert(0, f"{number}. " if node.tag == "ol" else "- ")
                        number += 1
            elif node.tag in ("td", "th", "option"):
                out.words.append(" ")
            work.append(iter(node.children))
            ends.append(node)
    out.end_line()
    return out.lines


def render(page: str) -> str:
    """The visible text of a page."""
    root = parse(page)
    _lay_out_tables(root)
    return "\n".join(_layout(root))


def visible_text(page: Column) -> Column:
    """The visible text of a column of pages; null stays null, an empty page has an empty text."""

    @F.pandas_udf("string")
    def rendered(pages: pd.Series) -> pd.Series:
        return pd.Series([None if p is None else render(p) for p in pages], dtype=object)

    return rendered(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its URL and visible text."""
    return read_table(spark, data_dir, "pages").select("page_id", "url", visible_text(F.col("html")).alias("text"))
