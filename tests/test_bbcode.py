"""BBCode rendering of nested, broken and unknown tags, and tags that callers add."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitewright.functions.bbcode import STANDARD_TAGS, Tag, bbcode_renderer, render

# texts made up for the test
CASES = {
    "[b]a [i]b[/i] c[/b]": "<strong>a <em>b</em> c</strong>",
    "[quote]a[quote]b[/quote]c[/quote]d": "<blockquote>a<blockquote>b</blockquote>c</blockquote>d",
    "[list][*]a[*][b]b[/b] c[list][*]d[/list][*]e[/list]":
        "<ul><li>a</li><li><strong>b</strong> c<ul><li>d</li></ul></li><li>e</li></ul>",
    "[b]never closed\n[i]x[/i]": "[b]never closed<br /><em>x</em>",
    "x[/b] [nothing]y[/nothing] [] [1]": "x[/b] [nothing]y[/nothing] [] [1]",
    "[quote][b]a[/quote]b[/b]": "<blockquote>[b]a</blockquote>b[/b]",
    '[code type="php"]a\n[b]<b>[/CODE]': '<pre class="language-php">a\n[b]&lt;b&gt;</pre>',
    "[code]open": "[code]open",
    "[URL=http://x.org/?a=1&b=2]<x>[/url]": '<a href="http://x.org/?a=1&amp;b=2">&lt;x&gt;</a>',
    "[url]http://x.org[/url]": '<a href="http://x.org">http://x.org</a>',
    "": "",
}


@pytest.mark.parametrize("text", CASES)
def test_render(text):
    assert render(text, STANDARD_TAGS) == CASES[text]


def test_very_deep_tags():
    deep = render("[b]" * 20_000 + "x" + "[/b]" * 20_000, STANDARD_TAGS)
    assert deep == "<strong>" * 20_000 + "x" + "</strong>" * 20_000


def test_columns_with_attachments_and_own_tags(spark):
    rows = spark.createDataFrame([("[attachment]a & b.png[/attachment][attachment]c[/attachment][hr][img]/x.png[/img]",), (None,)], "c string")
    line = bbcode_renderer("k", {"hr": Tag(lambda option, inner: f"<hr/>{inner}")})
    shown = F.create_map(F.lit("a & b.png"), F.lit("<img>"))
    assert [r[0] for r in rows.select(line("c", shown)).collect()] == [
        '<img>[hr]<p><img class="k" src="/x.png" title=""/></p>', None]
    closed = rows.where("c is not null").select(line(F.lit("[hr]a[/hr]"), shown)).first()[0]
    assert closed == "<hr/>a"
