"""Visible text of web pages, laid out roughly as a browser would.

Markup is read into a stream of element starts, ends and text. Tags that HTML lets
authors leave out are added (a paragraph ends where the next block begins, a table
row where the next one does), stray end tags are ignored, and open elements are
closed at the end. What a browser does not show is skipped: head, scripts, styles,
templates, closed dialogs, and elements that are hidden by attribute or inline style.

Blocks start on lines of their own, paragraphs and headings are set off by an empty
line, list items are marked and indented, and table cells are padded to line up.

Defined results for odd rows: null stays null, an empty or wholly hidden page gives
an empty text, broken markup is read as far as it makes sense, repeated pages give
the same text and an empty table gives no rows. Pages of any length and depth are
read whole, without recursion.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside details dialog dd div dt fieldset figcaption footer form header hgroup hr li "
    "main menu nav section summary legend center option tr td th caption thead tbody tfoot".split()
)
HIDDEN = frozenset("head title script style template noscript iframe object svg datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What may stand in a head. Anything else ends it, as authors may leave out both its end and the body's start.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
RAW = frozenset("script style textarea title iframe".split())
#: An element's start ends open elements of these kinds, up to the nearest one that holds them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th", "caption"}, {"tr", "table"}),
    "th": ({"td", "th", "caption"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
#: Elements that an end tag inside them cannot close from within.
SCOPES = frozenset("table td th caption html".split())
#: Padding a table's column takes at most so many times the table's text; longer cells push the rest of their line to the right.
MOST_PADDING = 20
#: More columns than a cell in a readable table takes.
MOST_COLUMNS = 100

#: Every alternative takes what it can, also up to the page's end, so that no text is looked at twice. A quote opens a
#: value only after an equals sign.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(/?)([a-zA-Z][^\s/>]*+)
      ((?:[^>=]++ | =\s*+(?:"[^"]*+(?:"|\Z) | '[^']*+(?:'|\Z) | [^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(
    r"([^ \t\n\r\f/>][^ \t\n\r\f/>=]*)(?:[ \t\n\r\f]*=[ \t\n\r\f]*(?:\"([^\"]*)\"|'([^']*)'|([^ \t\n\r\f>]*)))?"
)
_MAY_HIDE = re.compile("hidden|style", re.I)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_SPACE = re.compile(r"[ \t\n\r\f]+")


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """("start" or "end", tag, attributes) and ("text", text, "") in order."""
    at = 0
    while found := _TOKEN.search(html, at):
        if found.start() > at:
            yield "text", html[at : found.start()], ""
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        yield ("end" if found[1] else "start"), tag, found[3]
        if not found[1] and tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
            stop = close.start() if close else len(html)
            yield "text", html[at:stop], ""
            at = stop
    if at < len(html):
        yield "text", html[at:], ""


def elements(html: str) -> Iterator[tuple[str, str, str]]:
    """Tokens with left-out tags filled in and every start matched by an end."""
    open_tags: list[str] = []
    open_counts: Counter[str] = Counter()

    def close(count: int) -> Iterator[tuple[str, str, str]]:
        for _ in range(count):
            open_counts[open_tags[-1]] -= 1
            yield "end", open_tags.pop(), ""

    def depth_of(tags: set[str] | frozenset[str], until: set[str] | frozenset[str]) -> int:
        """How many elements to close so that the outermost of ``tags`` goes, looking no further than ``until``."""
        if not any(open_counts[tag] for tag in tags):
            return 0
        depth = 0
        for i, tag in enumerate(reversed(open_tags), 1):
            if tag in until:
                break
            if tag in tags:
                depth = i
        return depth

    for kind, tag, rest in tokens(html):
        if open_tags[-1:] == ["head"] and (kind == "text" and unescape(tag).strip(" \t\n\r\f") or kind == "start" and tag not in IN_HEAD):
            yield from close(1)
        if kind == "text":
            yield kind, tag, rest
        elif kind == "start":
            if tag in BLOCKS and tag not in ("html", "body"):
                yield from close(depth_of({"p"}, SCOPES))
            if tag in ENDS:
                yield from close(depth_of(*ENDS[tag]))
            if tag in ("td", "th") and open_counts["table"] and depth_of({"tr"}, {"table"}) == 0:
                open_tags.append("tr")
                open_counts["tr"] += 1
                yield "start", "tr", ""
            yield kind, tag, rest
            if tag in VOID:
                yield "end", tag, ""
            else:
                open_tags.append(tag)
                open_counts[tag] += 1
        elif open_counts[tag]:
            for i, other in enumerate(reversed(open_tags), 1):
                if other == tag:
                    yield from close(i)
                    break
                if other in SCOPES and tag not in SCOPES and tag not in ("tr", "tbody", "thead", "tfoot"):
                    break
    yield from close(len(open_tags))


def attributes_of(text: str) -> dict[str, str]:
    """Names and values of a tag's attributes; of repeated ones the first counts."""
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(text):
        values.setdefault(name.lower(), "".join(value))
    return values


def shown(tag: str, attributes: str) -> tuple[bool, bool | None]:
    """Whether an element is laid out, and whether its text is visible (None: as around it).

    Elements inside can be visible again, but not where nothing is laid out.
    """
    if tag in HIDDEN:
        return False, None
    if tag != "dialog" and not _MAY_HIDE.search(attributes):
        return True, None
    values = attributes_of(attributes)
    # Of declarations for one property the last counts, but important ones come before all others.
    declarations = _COMMENT.sub("", unescape(values.get("style", ""))).lower().split(";")
    style = {}
    for declaration in sorted(declarations, key=lambda x: "!" in x):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.partition("!")[0].strip()
    laid_out = "hidden" not in values and style.get("display") != "none" and (tag != "dialog" or "open" in values)
    return laid_out, {"hidden": False, "collapse": False, "visible": True}.get(style.get("visibility", ""))


def _span(attributes: dict[str, str], name: str, most: int) -> int:
    """How many columns or rows a cell takes."""
    value = attributes.get(name, "").strip()
    return min(max(int(value[:9]), 1), most) if value.isascii() and value.isdigit() else 1


#: Text, and how many columns and rows it takes.
Cell = tuple[str, int, int]


class Flow:
    """Text of one block container: white space collapses, breaks come between blocks only."""

    def __init__(self, tag: str = ""):
        self.tag, self.parts, self.breaks, self.space, self.items = tag, [], 0, False, 0
        self.rows: list[list[Cell]] = []
        self.columns, self.lines = 1, 1

    def text(self, text: str, keep_space: bool = False) -> None:
        if not keep_space:
            text = _SPACE.sub(" ", text)
            self.space |= text[:1] == " "
            stripped = text.strip(" ")
            if not stripped:
                return
            self._join()
            self.parts.append(stripped)
            self.space = text[-1] == " "
        elif text:
            self._join()
            self.parts.append(text)

    def _join(self) -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " * self.space)
        self.breaks, self.space = 0, False

    def block(self, breaks: int = 1) -> None:
        self.breaks = max(self.breaks, breaks)

    def add(self, text: str, breaks: int = 1) -> None:
        """A finished block."""
        self.block(breaks)
        self.text(text, True)
        self.block(breaks)

    def result(self) -> str:
        return "".join(self.parts).strip("\n")


def _placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """Each row's cells with their first column, the column after the last, and their lines."""
    taken: dict[int, int] = {}  # columns that a cell from above still takes, and for how many rows
    out = []
    for row in rows:
        column, placed, new = 0, [], {}
        for text, columns, lines in row:
            while taken.get(column, 0):
                column += 1
            placed.append((column, column + columns, text.split("\n")))
            if lines > 1:
                new |= dict.fromkeys(range(column, column + columns), lines)
            column += columns
        taken = {c: n - 1 for c, n in (taken | new).items() if n > 1}
        out.append(placed)
    return out


def _table(rows: list[list[Cell]]) -> str:
    """Cells padded to line up. A cell over several columns widens none of them."""
    placed = [row for row in _placed(rows) if any(any(lines) for *_, lines in row)]
    room = MOST_PADDING * (1000 + sum(len(line) for row in placed for *_, lines in row for line in lines))
    sizes: dict[int, list[int]] = {}
    for row in placed:
        for first, after, lines in row:
            sizes.setdefault(first, []).append(max(map(len, lines)) if after == first + 1 else 0)
    # Padding every row to one very long cell could take far more room than the page.
    widths = {column: max((n for n in some if n * len(some) <= room), default=0) for column, some in sizes.items()}
    begins, at = {}, 0
    for column in sorted(widths):
        begins[column] = at
        at += widths[column] + 2
    out = []
    for row in placed:
        for k in range(max(len(lines) for *_, lines in row)):
            line, end = [], 0
            for first, _, lines in row:
                text = lines[k] if k < len(lines) else ""
                if text:
                    gap = max(begins[first] - end, 2 if end else 0)
                    line.append(" " * gap + text)
                    end += gap + len(text)
            out.append("".join(line).rstrip())
    return "\n".join(out)


def visible_text(html: str) -> str:
    """Render one page."""
    flows, hidden, pre = [Flow()], 0, 0
    hiding: list[bool] = []
    visible = [True]
    for kind, tag, rest in elements(html):
        if kind == "text":
            if not hidden and visible[-1]:
                flows[-1].text(unescape(tag), pre > 0)
            continue
        flow = flows[-1]
        if kind == "start":
            laid_out, seen = shown(tag, rest)
            hiding.append(not laid_out)
            visible.append(visible[-1] if seen is None else seen)
            hidden += hiding[-1]
            if hidden:
                continue
            pre += tag in ("pre", "textarea")
            if tag == "br":
                flow.breaks += 1
            elif tag in ("li", "td", "th", "table"):
                flows.append(Flow(tag))
                if tag in ("td", "th") and "span" in rest.lower():
                    spans = attributes_of(rest)
                    flows[-1].columns, flows[-1].lines = _span(spans, "colspan", MOST_COLUMNS), _span(spans, "rowspan", 65534)
            elif tag == "tr" and flow.tag == "table":
                flow.rows.append([])
            elif tag in BLOCKS:
                flow.block(2 if tag in SPACED and not (tag in ("ul", "ol") and flow.tag == "li") else 1)
                flow.items = 0 if tag in ("ul", "menu") else 1 if tag == "ol" else flow.items
            continue
        was_hidden = hidden > 0
        hidden -= hiding.pop()
        visible.pop()
        if was_hidden:
            continue
        pre -= tag in ("pre", "textarea")
        if tag in ("li", "td", "th", "table"):
            done, flow = flows.pop(), flows[-1]
            text = done.result()
            if tag == "table":
                around = [text] if text else []
                flow.add("\n".join([*around, _table(done.rows)]) if done.rows else text, 2)
            elif tag == "li":
                mark = f"{flow.items}. " if flow.items else "- "
                flow.items += flow.items > 0
                if text:
                    flow.add(mark + text.replace("\n", "\n" + " " * len(mark)))
            elif flow.tag == "table" and flow.rows:
                flow.rows[-1].append((text, done.columns, done.lines))
            else:
                flow.add(text)
        elif tag in BLOCKS and tag != "tr":
            flow.block(2 if tag in SPACED and not (tag in ("ul", "ol") and flow.tag == "li") else 1)
    return flows[0].result()


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the column ``html`` by the page's visible text in ``text``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [None if x is None else visible_text(x) for x in part.column(html).to_pylist()]
                kept = [part.column(c) for c in part.schema.names if c not in (html, text)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], schema.names)

    schema = pages.drop(html, text).withColumn(text, F.lit(None).cast("string")).schema
    return pages.mapInArrow(extract, schema)


def page_texts(pages: DataFrame) -> DataFrame:
    """Visible text of every page, with its length."""
    return extract_text(pages.select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
