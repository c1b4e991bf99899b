"""Search texts, moved links, server rules, menus and forum upkeep, compared with plain loops."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from sitewright.functions.bbcode import link_places, own_words
from sitewright.plans import aftercare, articles, planning
from sitewright.plans.items import content_items
from sitewright.plans.site import Site
from sitewright.streaming.upkeep import keep_forum_posts, stored_posts
from tests.conftest import data_root

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def test_own_words():
    # texts made up for the test
    cases = {"a[quote]b[quote=x]c[/quote]d[/quote]e": "a e", "a[quote]b[quote]c[/quote]d": "a ", "x[/quote]y [no]": "x y [no]",
             "[b]a[/b][CODE type='x'][quote]q[/quote][/code]z": " a  [quote]q[/quote] z", "[code]a[quote]": " a[quote]",
             "[quote][code][/quote][/code]in[/quote]out": " out", "[*]a[url=http://x]b": " a b"}
    for text, want in cases.items():
        assert " ".join(own_words(text).split()) == " ".join(want.split()), text


@FOLDERS
def test_search_text_has_no_tags(spark, folder):
    root = os.path.join(data_root(), folder)
    posts = {r.id: r for r in Site(spark, root).table("discuss_posts").collect()}
    got = aftercare.forum_search_text(spark, root).collect()
    assert len(got) == len(posts)
    for r in got:
        assert r.own_text == r.own_text.strip() and "\n" not in r.own_text and "[quote" not in r.own_text
        assert posts[r.post_id].content_type == "bbcode" or "<" not in r.own_text


def test_moved_links(spark):
    texts = ["[url=/a]/a[/url] /a [quote][URL]/a[/URL][/quote][code][url=/a]x[/url][/code]", "[url=/b]x[/url]", "/a", "é😀[url]/c[/url]"]
    assert [text[slice(*place)] for text in texts for place in link_places(text)] == ["/a", "/a", "/b", "/c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    moved = spark.createDataFrame([("/a", "/new"), ("/c", "https://x.org/[1")], "address string, final_url string")
    got = {r.post_id: (r.text, r.links) for r in aftercare.refreshed_links(rows, moved).collect()}
    assert got == {0: ("[url=/new]/a[/url] /a [quote][URL]/new[/URL][/quote][code][url=/a]x[/url][/code]", 2),
                   3: ("é😀[url]https://x.org/[1[/url]", 1)}
    again = spark.createDataFrame([(i, text) for i, (text, _) in got.items()], "post_id long, text string")
    assert aftercare.refreshed_links(again, moved).isEmpty()


@FOLDERS
def test_server_rules(spark, folder):
    root = os.path.join(data_root(), folder)
    origins, want = {1: "https://www.new.example.com", 3: "https://shop.example.net:8069"}, set()
    types = {}
    for r in planning.followed_redirects(Site(spark, root)).collect():
        types[r.website_id, r.url_from] = r
        if not r.looped and r.final_type in ("301", "302") and r.final_url:
            url, origin = r.final_url, origins.get(r.website_id)
            if origin and ":" not in url.split("/")[0]:
                url = "https:" + url if url.startswith("//") else origin + "/" + url.removeprefix("/")
            want.add((r.website_id, r.url_from, 302 if r.temporary else 301, url))
    assert all(r.temporary or r.final_type == "301" for r in types.values() if not r.looped)
    got = aftercare.old_server_rules(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


@FOLDERS
def test_menus(spark, folder):
    root = os.path.join(data_root(), folder)
    site = Site(spark, root)
    none = spark.createDataFrame([], "category_id long, language string")
    new = {r.source_id: r.new_url for r in content_items(site, none).where("kind in ('page', 'article')").collect()}
    targets = {r.menu_id: r for r in articles.menu_link_targets(spark, root).collect()}
    menus = {r.id: r for r in site.table("cms_menu").collect()}
    below, urls = {}, {}
    for menu in menus.values():
        below.setdefault(menu.parent_id, []).append(menu.id)
        target, start = targets[menu.id], menu.link.split("/")
        external = menu.link.startswith(("http://", "https://")) and start[2].lower() != "old.example.org"
        urls[menu.id] = new.get(target.article_id) or (
            "https://www.new.example.com/blog/our-blog-1" if target.easyblog else menu.link if external else None)
    want = {}

    def walk(menu_id, parent, visible):
        menu = menus[menu_id]
        visible = visible and menu.published == 1
        leads = [walk(child, menu_id, visible) for child in below.get(menu_id, [])]
        if urls[menu_id] or any(leads):
            want[menu_id] = (parent, menu.title, urls[menu_id], visible)
        return menu_id in want

    for top in below.get(0, []):
        for child in below.get(top, []):
            walk(child, None, True)
    got = aftercare.migrate_menus(spark, root).collect()
    assert {r.menu_id: (r.parent_menu_id, r.name, r.url, r.visible) for r in got} == want and len(got) == len(want) > 0


def test_forum_upkeep_in_any_order_and_after_a_restart(spark, tmp_path):
    pick = random.Random(5)
    posts, forums = {n: 1 for n in range(30)}, {1: "fr_FR", 2: None, 3: "de_AT"}
    day = dt.datetime(2024, 1, 1)
    changes = [(day + dt.timedelta(days=pick.randrange(20)), n, pick.choice([None, pick.randrange(33)]), pick.randrange(1, 4),
                pick.choice([None, "en_US", "vi_VN"])) for n in range(90)]
    schema = "created timestamp_ntz, id long, post_id long, forum_id long, lang string"
    arriving = str(tmp_path / "changes")
    first = (spark.createDataFrame(list(posts.items()), "post_id long, forum_id long"),
             spark.createDataFrame(list(forums.items()), "forum_id long, lang string"))
    for part in (changes[:40], changes[40:]):  # each half in two files, so in two batches
        spark.createDataFrame(part, schema).repartition(2).write.mode("append").parquet(arriving)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(arriving)
        keep_forum_posts(stream, *first, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    for _, _, post, forum, lang in sorted(changes, key=lambda c: c[:2]):
        if post is None:
            forums[forum] = lang
        elif post in posts:
            posts[post] = forum
    got = stored_posts(spark, str(tmp_path / "out")).collect()
    assert {r.post_id: (r.forum_id, r.lang) for r in got} == {post: (forum, forums[forum]) for post, forum in posts.items()}
    assert len(got) == len(posts)
