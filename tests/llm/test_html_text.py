"""Layout of web pages. All pages are made up for the test."""

import time

import pytest
from pyspark.sql import functions as F

from lens.llm.html_text import render, visible_text

NESTED = "<table><tr><td>" * 25 + "<table><tr><td>a<td>b<tr><td>long<td>c</table>" + "</table>" * 25


@pytest.mark.parametrize("page, text", [
    ("<p title=don't>one<p title='a > b'>two", "one\n\ntwo"),
    ("<a href=\"open>x</a> y", "x y"),
    ("<p>if a <b then", "if a <b then"),
    (NESTED, "a     b\nlong  c"),
    (f"<table><tr><td>{'w' * 100}<td>x<tr><td>s<td>y</table>", "w" * 100 + "  x\n" + "s".ljust(102) + "y"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>22<td>3</table>", "ab     c\n1  22  3"),
    ("<table><tr><td rowspan=2>ab<td>c<tr><td>d<tr><td>e<td>f</table>", "ab  c\n    d\ne   f"),
    ("<table><tr><td>a<td><td>b<tr><td>1<td>2<td>3</table>", "a     b\n1  2  3"),
    ("<style>.no, #x {display: none} @media print {p {display:none}}</style><p class='a no'>1<p id=x>2<p>3", "3"),
    ("<style media=print>p {display:none}</style><p>1", "1"),
    ("<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>d", "b\nd"),
    ("<select><option>1<option>2</select>", "1 2"),
    ("<ol start=12345678901><li>a<li hidden>b<li>c</ol>", "12345678901. a\n12345678902. c"),
    ("<ol start=-1><li>a<li>b</ol>", "-1. a\n0. b"),
])
def test_page_is_laid_out_as_shown(page, text):
    assert render(page) == text


def test_deep_and_broken_pages_take_little_time():
    began = time.monotonic()
    render("<table><tr><td>" * 3000 + "x")
    render("<a b='c' d=\"" * 20000)
    render("<td colspan=1000 rowspan=9>" * 2000)
    assert time.monotonic() - began < 20


def test_odd_pages(spark):
    pages = [None, "", "<p>a", "<p>a", "<", "plain"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: r.text for r in rows.select("page_id", visible_text(F.col("html")).alias("text")).collect()}
    assert got == {0: None, 1: "", 2: "a", 3: "a", 4: "<", 5: "plain"}
    assert rows.limit(0).select(visible_text(F.col("html"))).count() == 0
