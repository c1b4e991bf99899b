"""Reports around a migration, compared with plain loops over the same rows."""

from __future__ import annotations

import os

import pytest

from sitewright.operators.chains import chain_ends
from sitewright.plans import planning
from sitewright.plans.site import Site
from tests.conftest import data_root

ACTIVE = ["en_US", "fr_FR", "de_AT", "vi_VN"]


def test_chains_end_or_loop(spark):
    # made-up links: a chain of 40, a loop of three with a tail, a node that leads to itself
    following = {n: n + 1 for n in range(40)} | {40: None, 50: 51, 51: 52, 52: 50, 53: 50, 60: 60, 70: None}
    got = chain_ends(spark.createDataFrame(list(following.items()), "node int, next int")).collect()
    want = {(n, 40, 40 - n) for n in range(41)} | {(70, 70, 0)} | {(n, None, None) for n in (50, 51, 52, 53, 60)}
    assert {tuple(r) for r in got} == want and len(got) == len(following)
    assert chain_ends(spark.createDataFrame([], "node int, next int")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_redirect_chains_equal_a_walk(spark, folder):
    root = os.path.join(data_root(), folder)
    site, ruling = Site(spark, root), {}
    for table in ("site_redirects", "moved_redirects"):
        for r in sorted(site.table(table).where("active").collect(), key=lambda r: r.id):
            ruling.setdefault((r.website_id, r.url_from), r)
    want = set()
    for (website, url), first in ruling.items():
        seen, at = [], first
        while at and at.id not in seen:
            seen.append(at.id)
            last, at = at, None if at.redirect_type == "404" else ruling.get((website, at.url_to))
        end = (True, None, None, None) if at else (False, len(seen), last.url_to, last.redirect_type)
        want.add((website, url, first.id, *end))
    got = planning.redirect_chains(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert folder == "odd" or {r.looped for r in got} == {True, False}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_navigation_equals_a_walk_from_the_roots(spark, folder):
    root = os.path.join(data_root(), folder)
    rows, want = Site(spark, root).table("site_sections").collect(), set()
    for lang in ACTIVE:
        fits = lambda r: r.language in (None, lang)
        want |= {(lang, "forum", r.id, 0, None) for r in rows if r.kind == "forum" and fits(r)}
        waiting = [(0, 0)]
        while waiting:
            parent, depth = waiting.pop()
            below = sorted((r.sequence, r.id) for r in rows
                           if r.kind == "menu" and r.parent_id == parent and (parent == 0 or fits(r)))
            want |= {(lang, "menu", item, depth, pos) for pos, (_, item) in enumerate(below, 1)}
            waiting += [(item, depth + 1) for _, item in below]
    got = planning.site_navigation(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_since_the_migration(spark, folder):
    root = os.path.join(data_root(), folder)
    site, want, latest = Site(spark, root), set(), {}
    for r in sorted(site.table("migration_tracks").collect(), key=lambda r: r.id):
        if r.old_website == site.config.site_url:
            latest[r.old_website_model, r.old_website_record_id] = r.create_date
    chosen = {r.article_id for r in planning.article_targets(site).collect()}
    for dataset, table in planning.RERUN_DATASETS:
        name, rows = site.source_table(dataset), {r.id: r for r in site.table(table).collect()}
        want |= {(name, i, "create") for i in rows if (name, i) not in latest and (table != "cms_content" or i in chosen)}
        want |= {(name, i, "withdraw") for model, i in latest if model == name and i not in rows}
        if table == "discuss_posts":
            want |= {(name, i, "refresh") for i, r in rows.items()
                     if r.modified and (name, i) in latest and r.modified > latest[name, i]}
    got = planning.sync_changes(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_posts_without_a_language_get_the_one_their_author_browses_in(spark):
    root = os.path.join(data_root(), "sf0.01")
    entries = {r.id: r for r in Site(spark, root).table("blog_entries").collect()}
    got = planning.default_post_language(spark, root).collect()
    assert len(got) == len(entries)
    assert all(not r.defaulted or (r.lang in ACTIVE and not entries[r.entry_id].language) for r in got)
    assert all(r.defaulted == (r.lang is not None) for r in got if not entries[r.entry_id].language)
    assert {r.defaulted for r in got} == {True, False}
