"""Whole migration runs: one that stops and goes on, one that finds new content, one with nothing to do."""

from __future__ import annotations

import os
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG
from sitewright.plans.articles import article_languages
from sitewright.plans.publish import blog_contents
from sitewright.plans.run import STAGES, Run, run_migration
from sitewright.plans.site import Site
from sitewright.plans.users import user_dispositions
from tests.conftest import sf_dir


def destination(spark, root, out):
    return Site(spark, root, DEFAULT_CONFIG, out).destination


def test_three_runs(spark, tmp_path):
    root, out = sf_dir("0.001"), str(tmp_path / "new")
    part = tmp_path / "part"  # the old site when it had half of its blog and forum
    part.mkdir()
    for name in os.listdir(root):
        if name not in ("blog_entries.parquet", "discuss_posts.parquet"):
            os.symlink(f"{root}/{name}", part / name)
    for name in ("blog_entries", "discuss_posts"):
        spark.read.parquet(f"{root}/{name}.parquet").where("id % 2 = 0").write.parquet(f"{part}/{name}.parquet")
    categories = spark.createDataFrame([(2, "de-DE"), (4, "de-DE")], "category_id long, language string")

    def stop(rows):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_migration(spark, str(part), out, categories=categories, changes={"forum_posts": stop})
    marked = {"forum_posts": lambda rows: rows.withColumn("name", F.upper("name"))}
    assert run_migration(spark, str(part), out, categories=categories, changes=marked) == ["forum", "redirects"]
    first = destination(spark, root, out)
    assert first.read("forum_posts").where("name <> upper(name)").isEmpty()
    counts = {table: first.read(table).count() for table in ("blog_posts", "forum_posts", "blog_tags", "forum_tags")}
    assert all(counts.values())

    later = replace(DEFAULT_CONFIG, run_id=2)
    assert run_migration(spark, root, out, later, categories) == list(STAGES)
    both = destination(spark, root, out)
    for table in ("blog_posts", "forum_posts", "partners", "attachments", "blog_tags", "forum_tags", "votes", "messages", "pages", "tracks"):
        rows = both.read(table)
        assert rows.count() == rows.select("id").distinct().count() >= counts.get(table, 0), table
    assert both.read("forum_posts").count() > counts["forum_posts"]
    for table in ("blog_tags", "forum_tags"):  # names made by the first run serve the second
        assert both.read(table).count() == both.read(table).select("name").distinct().count()
    for table, tags in (("blog_post_tags", "blog_tags"), ("forum_post_tags", "forum_tags")):
        links = both.read(table)
        assert links.count() == links.distinct().count() > 0
    assert both.read("pages", 2).isEmpty() and both.read("partners", 2).isEmpty()

    files = {r.id for r in both.read("attachments").collect()}
    texts = [r[0] for table, text in (("pages", "arch"), ("blog_posts", "body"), ("forum_posts", "body"))
             for r in both.read(table).select(text).collect()]
    named = {int(number) for text in texts for number in re.findall(r'"/web/(?:image|content)/(\d+)', text)}
    assert named and named <= files
    assert not any(re.search(r'<a\s[^>]*href="(?:(?:https?:)?//old\.example\.org|/?index\.php)', text, re.IGNORECASE) for text in texts)
    assert not any(re.search(r"(?i)<script|<[^>]*\son[a-z]+\s*=", text) for text in texts)
    assert any('href="https://www.new.example.com/' in text for text in texts)

    run_migration(spark, root, out, replace(DEFAULT_CONFIG, run_id=3), categories)
    last = destination(spark, root, out)
    for table in ("tracks", "attachments", "votes", "messages", "blog_tags", "forum_post_tags", "redirects", "logins"):
        assert last.read(table, 3).isEmpty(), table


def test_addresses_are_full_only_between_two_sites():
    here = replace(DEFAULT_CONFIG, destination_domain="old.example.org", destination_scheme="http")
    assert here.address_prefix == ""
    assert replace(here, destination_port=80).address_prefix == ""
    assert replace(here, destination_domain="HTTP://OLD.example.org/").address_prefix == ""
    assert replace(here, destination_port=8080).address_prefix == "http://old.example.org:8080"
    assert replace(here, destination_scheme="https").address_prefix == "https://old.example.org"
    assert replace(here, destination_domain="").address_prefix == ""
    assert DEFAULT_CONFIG.address_prefix == "https://www.new.example.com"


def test_texts_are_derived_once_to_be_relinked(spark):
    derived = spark.sparkContext.accumulator(0)

    def noted(html):
        derived.add(1)
        return html

    run = Run(Site(spark, sf_dir("0.001")), None, None)
    run.site.memo("book", lambda: spark.createDataFrame([("article 7", "/new")], "key string, target string"))
    link = '<a href="index.php?option=com_content&view=article&id=7">x</a>'
    texts = spark.createDataFrame([("page", number, link) for number in range(3)], "source string, item_id long, html string")
    rows = run.relinked(texts.withColumn("html", F.udf(noted, "string")("html"))).collect()
    assert len(rows) == 3 and all('href="/new"' in row.html for row in rows)
    assert derived.value == 3


def test_runs_read_shared_frames_from_files(spark, tmp_path):
    languages = article_languages(Site(spark, sf_dir("0.001"), DEFAULT_CONFIG, str(tmp_path)))
    assert languages.inputFiles() and all("article_languages" in file for file in languages.inputFiles())


def test_rows_are_derived_once_to_be_numbered(spark):
    derived = spark.sparkContext.accumulator(0)

    def noted(number):
        derived.add(1)
        return number

    run = Run(Site(spark, sf_dir("0.001")), None, None)
    rows = spark.createDataFrame([(7,), (3,), (5,)], "id long").withColumn("value", F.udf(noted, "long")("id"))
    numbered = sorted((row.record, row.value, row.id) for row in run.numbered(rows, "none of these", "numbers").collect())
    assert numbered == [(3, 3, 1), (5, 5, 2), (7, 7, 3)]
    assert derived.value == 3


@pytest.mark.parametrize("rows, parser, most", [(user_dispositions, "from_json", 8), (blog_contents, "embed=videolink", 4)])
def test_settings_and_videos_are_read_in_a_step_of_their_own(spark, rows, parser, most):
    plan = rows(Site(spark, sf_dir("0.001")))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count(parser) <= most
