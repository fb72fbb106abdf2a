"""Layout of extracted page text, on small made-up pages."""

from __future__ import annotations

import time

import pytest

from keelson.llm.html_text import extract_text, visible_text

PAGES = {
    "<p>One<p>two <b>bo</b>ld<br>three": "One\n\ntwo bold\nthree",
    "<title>t</title><style>p{}</style><script>var a='</p>'</script><!-- c --><div>a</div><div>b</div>": "a\nb",
    "<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>": "- a\n- b\n  1. x\n  2. y\n- c",
    "<table><tr><th>Name<th>Age<tr><td>Ann<td>7<tr><td>Bartholomew<td>12</table>":
        "Name         Age\nAnn          7\nBartholomew  12",
    "<table><tr><td colspan=2>whole<td>z<tr><td>a<td>b<td>c</table>": "whole  z\na  b   c",
    "<table><tr><th rowspan=2>Name<th>Age<th>Town<tr><td>7<td>Ulm<tr><td>Ann<td>8<td>Rom</table>":
        "Name  Age  Town\n      7    Ulm\nAnn   8    Rom",
    "<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    "<p>a</p><p hidden>no</p><p style='color:red; DISPLAY : none'>no</p><p>b &amp; &lt;c&gt;": "a\n\nb & <c>",
    "<pre>  x\n    y  </pre>z": "  x\n    y\n\nz",
    "a<dl><dt>t<dd>d</dl>": "a\n\nt\n  d",
    "<td>stray</td></div></p>end": "stray\nend",
    "<![foo<p>x": "x",
    "<a href=x><div>in a link</div></a> tail": "in a link\ntail",
    "<p style='backface-visibility:hidden'>yes<p style='x:y;visibility: Hidden !important'>no": "yes",
    "<details>no<summary>more</summary><p>no</details><details open><summary>less</summary>yes</details>": "more\nless\nyes",
    "<select><option>one<option>two</select>": "one\ntwo",
    "a<!-- never closed <p>no": "a", "a<b title=\"never closed>no": "a", "a < b <3": "a < b <3",
    "": "", "   ": "", "plain": "plain",
}


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert visible_text(html) == PAGES[html]


@pytest.mark.parametrize("piece", ["<!-- ", '<a b="', "<a b='", "<a ", "</a ", "<?x ", "<!x "])
def test_a_megabyte_of_unclosed_markup_takes_seconds(piece):
    start = time.monotonic()
    assert visible_text("seen " + piece * (1_000_000 // len(piece))).startswith("seen")
    assert time.monotonic() - start < 20


def test_deep_wide_and_long_pages():
    assert visible_text("<div>" * 5000 + "x" + "<i>y") == "xy"
    assert visible_text("<table>" * 400 + "x") == "x"
    rows = "".join(f"<tr><td>{'w' * 5000 if k == 0 else k}<td>v" for k in range(2000))
    assert len(visible_text(f"<table>{rows}</table>")) < 200_000
    assert visible_text("<p>" + "word " * 200_000).count("word") == 200_000


@pytest.mark.parametrize("outer", ["<div>", "<font>", "<a href=x>", "<i><section>"])
def test_layout_and_visibility_below_many_open_elements(outer):
    page = ("<script>var a</script><style>p{}</style><p hidden>no</p><div style='display:none'>no <b>no</b></div>"
            "<table><tr><td>a<td>b<tr><td>long<td>c</table><ol><li>x<li>y</ol><pre> k\n  l</pre>")
    assert visible_text(outer * 3000 + page) == visible_text(page) == "a     b\nlong  c\n\n1. x\n2. y\n\n k\n  l"


def test_lists_tables_and_quotes_in_each_other():
    for level in ("<ul><li>w", "<table><tr><td>w", "<blockquote>w", "<dl><dd>w"):
        text = visible_text(level * 5000 + "<p hidden>no</p>")
        assert text.count("w") == 5000 and "no" not in text


def test_table_of_pages(spark):
    pages = spark.createDataFrame([(1, "<p>a", "t"), (None, None, "t"), (1, "<p>a", "t")], "page_id long, html string, text string")
    assert sorted(map(str, extract_text(pages).collect())) == sorted(map(str, extract_text(pages.select("page_id", "html")).collect()))
    assert {tuple(r) for r in extract_text(pages).collect()} == {(1, "a"), (None, "")}
    assert extract_text(pages.where("false")).count() == 0
