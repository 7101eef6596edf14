"""Readable text of web pages, laid out as a browser would show it.

The tree builder keeps a stack of open elements and closes those that HTML lets
authors leave open (``p``, ``li``, ``td`` and others).  When a block closes, its
lines are handed to the block around it, so nesting of any depth needs no
recursion.  Text that a browser does not show is left out: scripts, styles, the
head, and elements hidden by an attribute, an inline style or a plain rule
(``.ad``, ``#menu``, ``nav``) of the page's own style sheet.

Paragraphs and headings stand between blank lines, list items carry their sign
or number and indent, and the cells of a table column begin at one position.
"""

from __future__ import annotations

import re
import unicodedata
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from bazaar.llm.columns import annotate

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object audio video canvas datalist title desc defs metadata".split())
#: All else ends a head that is still open.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote figure article section hr".split())
BLOCKS = SPACED | frozenset(
    "html body address aside center dd details dialog div dt fieldset figcaption footer form header hgroup li legend main menu"
    " nav search summary table caption thead tbody tfoot tr td th".split()
)
#: An opening tag closes open elements of the second group, up to one of the third.
IMPLIED = {
    **dict.fromkeys(BLOCKS - {"html", "body", "tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, ({"p"}, {"button", "td", "th", "li", "table"})),
    "li": ({"li", "p"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd", "p"}, {"dl"}),
    "dd": ({"dt", "dd", "p"}, {"dl"}),
    "td": ({"td", "th", "caption", "p", "li", "ul", "ol"}, {"tr", "table"}),
    "th": ({"td", "th", "caption", "p", "li", "ul", "ol"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "caption", "p", "li", "ul", "ol"}, {"table"}),
    **dict.fromkeys(["thead", "tbody", "tfoot"], ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "p", "li", "ul", "ol"}, {"table"})),
    "body": ({"head"}, set()),
}
#: Parts of a table end all that is open above the nearest of these.
PLACES = {
    **dict.fromkeys(["td", "th"], {"tr"}),
    "tr": {"thead", "tbody", "tfoot"},
}
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
BRACE = re.compile(r"([^{}]*)([{}]|\Z)")
INNERMOST = re.compile(r"\(([^()]*)\)")
#: The screen that pages are laid out for, in pixels, and what it answers to other media features.
SCREEN = {"width": 1280, "height": 800}
ANSWERS = {
    "orientation": "landscape", "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference",
    "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine",
}
UNITS = {"px": 1, "": 1, "em": 16, "rem": 16, "pt": 4 / 3, "in": 96, "cm": 96 / 2.54, "mm": 96 / 25.4}
PLAIN = re.compile(r"[.#]?[\w-]+\Z")
BLANKS = re.compile(r"[ \t\n\r\f]+")


def pixels(text: str) -> float:
    """A length or the name of a side of the screen, in pixels; not a number for others."""
    found = re.fullmatch(r"([0-9]*\.?[0-9]+)([a-z]*)", text)
    return SCREEN.get(text, float("nan")) if not found else float(found[1]) * UNITS.get(found[2], float("nan"))


def has_feature(text: str) -> bool:
    """Whether the screen meets one condition, such as ``max-width: 600px`` or ``width <= 600px``."""
    name, _, value = (part.strip() for part in text.partition(":"))
    if value:
        bound, _, side = name.partition("-")
        if bound in ("min", "max"):
            have, want = pixels(side.removeprefix("device-")), pixels(value)
            return have >= want if bound == "min" else have <= want
        return ANSWERS.get(name) == value or pixels(name) == pixels(value)
    parts = [part.strip() for part in re.split(r"([<>]=?|=)", text)]
    if len(parts) == 1:
        return name in SCREEN or name in ANSWERS or name == "color"
    compare = {"<": float.__lt__, "<=": float.__le__, ">": float.__gt__, ">=": float.__ge__, "=": float.__eq__}
    return all(compare[parts[i]](float(pixels(parts[i - 1])), float(pixels(parts[i + 1]))) for i in range(1, len(parts), 2))


def on_screen(media: str) -> bool:
    """Whether a list of media queries fits a normal screen."""

    def judge(text: str) -> bool:
        text = " ".join(text.split()).removeprefix("only ")
        if text.startswith("not "):
            return not judge(text[4:])
        if " or " in text:
            return any(map(judge, text.split(" or ")))
        if " and " in text:
            return all(map(judge, text.split(" and ")))
        return text in ("", "all", "screen", "true") or text != "false" and has_feature(text)

    def inner(found: re.Match) -> str:
        return " true " if judge(found[1]) else " false "

    media = media.lower()
    while INNERMOST.search(media):
        media = INNERMOST.sub(inner, media)
    return any(map(judge, media.split(",")))


def screen_rules(css: str) -> list[tuple[str, str]]:
    """Selectors and declarations of the rules that apply to a normal screen."""
    rules, around = [], [("", True, "")]  # of each open block: what stands before it, whether it applies, its declarations
    for text, brace in BRACE.findall(COMMENT.sub("", css)):
        before, applies, own = around[-1]
        if brace == "{":
            declared, _, opening = text.rpartition(";")
            around[-1] = before, applies, own + declared + ";"
            opening = opening.strip()
            name = re.match(r"@?[\w-]*", opening)[0].lower()
            condition = opening[len(name) :].strip().lower()
            if name == "@media":
                applies &= on_screen(condition)
            elif name.startswith("@"):
                applies &= name in ("@layer", "@supports") and not condition.startswith("not")
            elif before and not before.startswith("@"):
                applies = False  # a rule within a rule holds for some elements of its name only
            around.append((opening, applies, ""))
        elif len(around) > 1:
            around.pop()
            if applies and not before.startswith("@"):
                rules.append((before, own + text))
    return rules


class Cell(list):
    """The lines of a table cell, which may reach over several columns and rows."""

    columns, rows = 1, 1


#: Columns are padded up to this width; longer cells push what follows to the right.
WIDEST = 80
#: A cell reaches over so many columns or rows at most, as in browsers.
MOST_SPANNED = 1000


class Element:
    """An open element: the lines it has so far and the text of its current line."""

    __slots__ = ("tag", "hidden", "own", "lines", "text", "gap", "items", "rows", "spans")

    def __init__(self, tag: str, hidden: bool, own: Element | None, start: int = 1):
        self.tag, self.hidden = tag, hidden
        self.own = own or self  # the block whose lines it writes to
        self.lines: list[str] = []
        self.text: list[str] = []
        self.gap = False
        self.items = start
        self.rows: list[list[list[str]]] = []
        self.spans = (1, 1)


def spanned(given: str | None) -> int:
    """The number of columns or rows in an attribute, 1 if it is none."""
    text = (given or "").strip()
    return min(int(text), MOST_SPANNED) or 1 if text.isdecimal() and len(text) < 10 else 1


def placed(rows: list[list[list[str]]]) -> list[dict[int, list[str]]]:
    """The cells of each row by column, beside cells that reach down from rows above."""
    taken: dict[int, int] = {}  # column -> rows for which it is still taken
    found = []
    for row in rows:
        column, cells, reaching = 0, {}, {}
        for cell in row:
            while taken.get(column):
                column += 1
            cells[column] = cell
            for _ in range(getattr(cell, "columns", 1)):
                reaching[column] = getattr(cell, "rows", 1)
                column += 1
        taken = {c: left - 1 for c, left in (taken | reaching).items() if left > 1}
        found.append(cells)
    return found


def width(text: str) -> int:
    """Columns that a text takes on a fixed-width display."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """The lines of a table: each cell is a list of lines, each column as wide as its widest."""
    widths: dict[int, int] = {}
    grid = placed(rows)
    for row in grid:
        for column, cell in row.items():
            if getattr(cell, "columns", 1) == 1:
                widths[column] = min(WIDEST, max([widths.get(column, 0), *map(width, cell)]))
    lines = []
    for row in grid:
        for at in range(max(map(len, row.values()), default=0)):
            parts, end = [], 0  # text so far, and the column up to which it is padded
            for column, cell in row.items():
                parts += [" " * widths.get(c, 0) for c in range(end, column)]
                text, end = cell[at] if at < len(cell) else "", column + getattr(cell, "columns", 1)
                room = sum(widths.get(c, 0) for c in range(column, end)) + 2 * (end - column - 1)
                parts.append(text + " " * (room - width(text)))
            lines.append("  ".join(parts).rstrip())
    return lines


class Page(HTMLParser):
    """Builds the lines of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", False, None)
        self.stack = [self.root]
        self.open: dict[str, int] = {}
        self.hiding: set[str] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html" or tag == "head" and self.open.get("head"):
            return
        if self.stack[-1].tag == "head" and tag not in IN_HEAD:
            self.finish()
        if any(self.open.get(x) for x in PLACES.get(tag, ())):
            self.clear_to(PLACES[tag])
        if tag in IMPLIED:
            ends, stops = IMPLIED[tag]
            if any(self.open.get(x) for x in ends):
                self.close_implied(ends, stops)
        around = self.stack[-1]
        if tag == "br" and not around.hidden:
            self.end_line(around.own, keep=True)
        elif tag == "img" and not around.hidden:
            self.handle_data(dict(attrs).get("alt") or "")
        elif tag == "hr":
            self.end_line(around.own)
            around.own.gap = True
        if tag in VOID:
            return
        given = dict(attrs)
        hidden = around.hidden or tag in UNSEEN or bool(attrs) and self.is_hidden(tag, given) or tag in self.hiding
        start = (given.get("start") or "1").strip()
        element = Element(tag, hidden, None if tag in BLOCKS else around.own, int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1)
        if tag in ("td", "th") and attrs:
            element.spans = (spanned(given.get("colspan")), spanned(given.get("rowspan")))
        if tag in BLOCKS and not hidden:
            self.end_line(around.own)
        self.stack.append(element)
        self.open[tag] = self.open.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if self.open.get(tag):
            while self.stack[-1].tag != tag:
                self.finish()
            self.finish()
        elif tag == "p":
            self.end_line(self.stack[-1].own)

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and BLANKS.sub("", data):
            self.finish()
        top = self.stack[-1]
        if top.tag == "style":
            for names, rule in screen_rules(data):
                if HIDING.search(rule):
                    self.hiding.update(x for x in map(str.strip, names.split(",")) if PLAIN.match(x))
        elif not top.hidden:
            if self.open.get("pre"):
                first, *rest = data.split("\n")
                top.own.text.append(first)
                for line in rest:
                    self.end_line(top.own, keep=True)
                    top.own.text.append(line)
            else:
                top.own.text.append(BLANKS.sub(" ", data))

    def is_hidden(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if "hidden" in attrs or HIDING.search(attrs.get("style") or ""):
            return True
        names = {"." + x for x in (attrs.get("class") or "").split()} | {"#" + (attrs.get("id") or "")}
        return bool(names & self.hiding)

    def close_implied(self, ends: set[str], stops: set[str]) -> None:
        """Close the elements of ``ends`` that are open above the nearest of ``stops``."""
        last = None
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].tag in stops:
                break
            if self.stack[at].tag in ends:
                last = at
        while last is not None and len(self.stack) > last:
            self.finish()

    def clear_to(self, places: set[str]) -> None:
        """Close what is open above the nearest of ``places``, if the innermost table has one."""
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].tag in places:
                while len(self.stack) > at + 1:
                    self.finish()
                return
            if self.stack[at].tag == "table":
                return

    def end_line(self, block: Element, keep: bool = False) -> None:
        """End the current line; an empty one counts only where the page asks for it."""
        text = "".join(block.text)
        text = text.rstrip() if self.open.get("pre") else BLANKS.sub(" ", text).strip(" ")
        if text or keep:
            self.add(block, [text])
        block.text.clear()

    def add(self, block: Element, lines: list[str]) -> None:
        if block.gap and block.lines and lines:
            block.lines.append("")
        block.gap = False
        block.lines += lines

    def finish(self) -> None:
        """Close the innermost element and hand its lines to the block around it."""
        done = self.stack.pop()
        self.open[done.tag] -= 1
        if done.own is not done or done.hidden:
            return
        self.open[done.tag] += done.tag == "pre"
        self.end_line(done)
        self.open[done.tag] -= done.tag == "pre"
        around = self.stack[-1].own
        lines = done.lines
        if done.tag in ("td", "th"):
            cell = Cell(lines)
            cell.columns, cell.rows = done.spans
            around.rows.append([cell])
            return
        if done.tag == "tr":
            cells = [cell for row in done.rows for cell in row]
            around.rows.append(cells if cells else [lines])
            if cells and lines:  # text between cells is shown before the table
                self.add(around, lines)
            return
        if done.tag in ("thead", "tbody", "tfoot"):
            around.rows += done.rows
        elif done.rows:
            lines = lines + aligned(done.rows)
        if done.tag == "li":
            sign = f"{around.items}. " if around.tag == "ol" else "- "
            around.items += 1
            lines = [(" " * len(sign) if i else sign) + line if line else "" for i, line in enumerate(lines or [""])]
        elif done.tag == "dd":
            lines = ["    " + line if line else "" for line in lines]
        spaced = done.tag in SPACED and not (done.tag in ("ul", "ol") and self.open.get("li"))
        if lines:
            around.gap |= spaced
            self.add(around, lines)
            around.gap = spaced or done.gap

    def text(self) -> str:
        while len(self.stack) > 1:
            self.finish()
        self.end_line(self.root)
        lines = self.root.lines + aligned(self.root.rows)
        return "\n".join(lines).strip("\n")


def page_text(html: str) -> str:
    """All text that a page shows."""
    page = Page()
    page.feed(html)
    page.close()
    return page.text()


def _texts(piece: pa.RecordBatch) -> dict[str, list]:
    return {"text": [None if html is None else page_text(html) for html in piece.column("html").to_pylist()]}


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the visible ``text`` of each ``html`` (null for null; a column ``text`` is replaced)."""
    return annotate(pages, "text string", _texts, "html")
