"""Page text where markup is broken, hidden, or a table with joined cells."""

from __future__ import annotations

import time

import pytest

from shelfscope.llm import html_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        # Quotes count only where a value begins.
        ("<p don't>Hello</p> <b>big</b> it's > x", "Hello\n\nbig it's > x"),
        ("<a title=\"1 > 0\" href=a='b>one</a> two", "one two"),
        ("<a title = '>'>one</a><a title=x\"y>two</a>", "onetwo"),
        ("one <a href=\"never closed>two", "one"),
        ("a < b </> c </3> d <!x> e", "a < b c d e"),
        # Children can undo visibility, but not display.
        ("<div style=visibility:hidden>a<span style='visibility: visible'>b<i>c</i></span>d</div>", "bc"),
        ("<div style=display:none>a<span style='visibility:visible'>b</span></div>c", "c"),
        ("<ul style=visibility:hidden><li>a<li style=visibility:visible>b</ul>", "- b"),
        ("<dialog>a</dialog><dialog open>b</dialog>", "b"),
    ],
)
def test_visible_text(page, text):
    assert html_text.visible_text(page) == text


def test_joined_cells_keep_columns_in_line():
    page = "<table><tr><td colspan=2>Total<td>9<tr><td>a<td>bbbb<td>c<tr><td rowspan=2>x<td>y<td>1<tr><td>z<td>2</table>"
    assert html_text.visible_text(page).split("\n") == ["Total    9", "a  bbbb  c", "x  y     1", "   z     2"]


def test_wide_cells_line_up():
    wide = "w" * 90
    page = f"<table><tr><td>{wide}<td>1<tr><td>b<td>2</table>"
    assert [line.index(n) for line, n in zip(html_text.visible_text(page).split("\n"), "12")] == [92, 92]


def test_one_long_cell_does_not_blow_up_a_table():
    page = "<table><tr><td>" + "w" * 100_000 + "<td>1" + "<tr><td>b<td>2" * 5000 + "</table>"
    text = html_text.visible_text(page)
    assert len(text) < 30 * len(page) and text.count("2") == 5000


@pytest.mark.parametrize("unit", ['<a "', "<a ='", "<div>", "<p><span>", "</x>", "<li>", "<!", "<td colspan=100 rowspan=9>x", "<script>"])
def test_time_grows_in_line_with_length(unit):
    def seconds(n: int) -> float:
        start = time.process_time()
        html_text.visible_text(unit * n)
        return time.process_time() - start

    seconds(500)
    assert seconds(16_000) < 12 * max(seconds(4000), 0.01)
