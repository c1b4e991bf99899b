"""Body rewriting checked against a plain-Python rewrite of the same bodies, and BBCode
rendering on made-up rows."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from sitewright.plans import bodies
from sitewright.plans.forum import forum_body
from sitewright.plans.site import Site
from tests.conftest import data_root

SITE = "old.example.org"
SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"
TAG = re.compile(r"(</?[A-Za-z][^>]*>)")
A_HREF = re.compile(r'^(<a\s(?:[^>]*?\s)?)href="([^"]*)"(.*)$', re.I | re.S)
# White space as the JVM regex class \s counts it.
TRAILING_SPACE = re.compile(r"[ \t\n\x0b\f\r]+$")


def kind(url: str) -> str:
    if url.startswith("mailto:"):
        return "mail"
    if url.startswith("#"):
        return "fragment"
    m = re.match(rf"^(?:{SCHEME})?//([^/?#]*)", url)
    if m and m.group(1).lower() != SITE:
        return "external"
    return "internal"


def rewrite_in_python(html: str | None, targets: dict[str, str | None]) -> str | None:
    """Every internal <a href> gets its target, or loses the attribute without one."""
    if html is None or not re.search(r"<(a|img)\s", html, re.I):
        return html
    out = []
    for seg in TAG.split(html):
        m = A_HREF.match(seg)
        if m and kind(m.group(2)) == "internal":
            new = targets.get(m.group(2))
            if new is None:
                seg = TRAILING_SPACE.sub("", m.group(1)) + m.group(3)
            else:
                seg = m.group(1) + 'href="' + new + '"' + m.group(3)
        out.append(seg)
    return "".join(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rewrite_hrefs_equals_a_python_rewrite(spark, folder):
    root = os.path.join(data_root(), folder)
    site = Site(spark, root)
    texts = bodies.content_bodies(site, with_posts=True)
    links = bodies.link_inventory(site, texts).where("tag = 'a' and kind = 'internal'").collect()
    named = bodies.article_link_targets(
        site, spark.createDataFrame([(r.relative,) for r in links] or [("",)], "relative string")).collect()
    sef = {r.relative: r.new_url for r in named}
    address = {r.article_id: r.address for r in bodies.article_addresses(site).collect()}
    moved = {r.relative: address[r.article_id] for r in named if address.get(r.article_id)}
    first: dict[str, tuple[int, str]] = {}
    for r in bodies.url_map(site).collect():
        if r.from_url not in first or r.seq < first[r.from_url][0]:
            first[r.from_url] = (r.seq, r.to_url)
    targets: dict[tuple[str, int], dict[str, str | None]] = {}
    for r in links:
        lookup = sef.get(r.relative) or r.relative
        hit = first.get(lookup)
        targets.setdefault((r.source, r.item_id), {})[r.url] = moved.get(r.relative, hit[1] if hit else None)
    before = {(r.source, r.item_id): r.html for r in texts.collect()}
    want = {k: rewrite_in_python(html, targets.get(k, {})) for k, html in before.items()}
    got = {(r.source, r.item_id): r.html for r in bodies.rewrite_hrefs(spark, root).collect()}
    assert got.keys() == want.keys()
    wrong = [k for k in want if got[k] != want[k]]
    assert not wrong, (len(wrong), wrong[:3])
    # A link to an article that became a page never loses its target.
    pages = {r.article_id for r in bodies.article_targets(site).where("target = 'page'").collect()}
    assert {r.relative for r in named if r.article_id in pages} <= moved.keys()
    # The check is not empty: some links were rewritten and some lost their target.
    assert any(want[k] != before[k] for k in want)
    assert any(v is None for t in targets.values() for v in t.values())
    assert any(v is not None for t in targets.values() for v in t.values())


def test_finishing_gives_bodies_and_missing_redirects(spark):
    root = os.path.join(data_root(), "sf0.001")
    kinds = {r.source: r["count"] for r in bodies.finish_links_and_redirects(spark, root).groupBy("source").count().collect()}
    assert set(kinds) == {"intro", "full", "blog", "post", "redirect"}


def test_bbcode_rendering_on_made_up_posts(spark):
    # Made-up forum bodies: every supported tag once, an HTML body and a missing body.
    body = ('[b]bold[/b] & <x>\nline2\n[code type="python"]a < b\nc[/code]'
            '[img]http://old.example.org/i.png[/img][url=http://a.org]A[/url]'
            '[list][*]one[*]two[/list][attachment]f.pdf[/attachment][quote]q[/quote]'
            '[video]http://v[/video][i]i[/i][u]u[/u][url]http://b.org[/url]')
    rows = spark.createDataFrame([(body, "bbcode"), ("<p>x</p>", "html"), (None, "bbcode")],
                                 "c string, t string")
    out = rows.select(forum_body(F.col("c"), F.col("t"), F.array(F.lit("http://r.org/1")),
                                 "cls").alias("h")).collect()
    ref = '<p><a href="http://r.org/1">http://r.org/1</a></p>'
    assert out[0].h == (
        '<strong>bold</strong> &amp; &lt;x&gt;<br />line2<br />'
        '<pre class="language-python">a &lt; b\nc</pre>'
        '<p><img class="cls" src="http://old.example.org/i.png" title=""/></p>'
        '<a href="http://a.org">A</a><ul><li>one</li><li>two</li></ul>'
        '<blockquote>q</blockquote> http://v <em>i</em><u>u</u>'
        '<a href="http://b.org">http://b.org</a>' + ref)
    assert out[1].h == "<p>x</p>" + ref
    assert out[2].h is None


def test_unmentioned_attachments_are_appended_in_order(spark):
    from sitewright.plans.forum import unreferenced_attachments

    # Made-up body mentioning one of three attachments.
    rows = spark.createDataFrame([("see [attachment]b.png[/attachment]", ["a.pdf", "b.png", "c.txt"]),
                                  ("x", [])], "c string, names array<string>")
    got = [r.c for r in rows.select(unreferenced_attachments(F.col("c"), F.col("names"))
                                    .alias("c")).collect()]
    assert got == ["see [attachment]b.png[/attachment][attachment]a.pdf[/attachment]"
                   "[attachment]c.txt[/attachment]", "x"]


IMG_SRC = re.compile(r'^(<img\s(?:[^>]*?\s)?)src="([^"]*)"(.*)$', re.I | re.S)


def absolute(url: str) -> str:
    if re.match(rf"^{SCHEME}", url):
        return url
    if url.startswith("//"):
        return "http:" + url
    return "http://" + SITE + ("" if url.startswith("/") else "/") + url


def images_in_python(html: str | None, copies: dict[str, str], css: str) -> str | None:
    """Internal images with a fetched copy point at it, external ones keep their URL; both get
    the class; internal images without a copy stay as they are."""
    if html is None or not re.search(r"<(a|img)\s", html, re.I):
        return html
    out = []
    for seg in TAG.split(html):
        m = IMG_SRC.match(seg)
        if m:
            url = m.group(2)
            new = url if kind(url) == "external" else copies.get(absolute(url))
            if new is not None:
                bare = re.sub(r'\sclass="[^"]*"', "", m.group(1) + 'src="' + new + '"' + m.group(3),
                              flags=re.I)
                seg = '<img class="' + css + '"' + bare[4:]
        out.append(seg)
    return "".join(out)


def test_rewrite_images_uses_the_fetched_copies(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    site = Site(spark, root)
    urls = sorted(r.url for r in bodies.manifest(site).collect())
    # A made-up mirror of the old site holding every other manifest file.  A path with '//'
    # cannot be a file name, so such a URL counts as not fetched.
    mirror = tmp_path / "mirror"
    kept = [u for u in urls[::2] if "//" not in u.split("://", 1)[1]]
    for url in kept:
        path = mirror / url.split("://", 1)[1]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"made-up image bytes")
    files = {r.url: r for r in bodies.fetched_files(site, str(mirror)).collect()}
    assert sorted(files) == urls
    assert all(files[u].data is not None for u in kept)
    assert all(files[u].data is None and files[u].attachment_id is None
               for u in urls if u not in kept)
    ids = sorted(files[u].attachment_id for u in kept)
    assert ids == list(range(ids[0], ids[0] + len(ids)))
    copies = {u: f"/web/image/{files[u].attachment_id}/{files[u].file_name}" for u in kept}
    css = site.config.image_class
    want = {(r.source, r.item_id): images_in_python(r.html, copies, css)
            for r in bodies.content_bodies(site).collect()}
    got = {(r.source, r.item_id): r.html
           for r in bodies.rewrite_images(spark, root, mirror=str(mirror)).collect()}
    assert got.keys() == want.keys()
    wrong = [k for k in want if got[k] != want[k]]
    assert not wrong, (len(wrong), wrong[:3])
    assert any("/web/image/" in (v or "") for v in got.values())
