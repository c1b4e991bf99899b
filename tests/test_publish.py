"""The new blog and forum against SQL, and the texts of the blog against their sources."""

from __future__ import annotations

import os
import re

import pytest

from sitewright.plans import publish
from tests.conftest import assert_same_rows, data_root, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forum(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same_rows(publish.migrate_forum(spark, root), *duck_rows(root, publish.MIGRATE_FORUM_SQL))


def visible(html):
    html = re.sub(r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|\[embed=videolink\].*?\[/embed\]", "", html)
    return re.sub(r"<[^>]*>", "", html)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_blog(spark, folder):
    root = os.path.join(data_root(), folder)
    blog = publish.publish_blog(spark, root).persist()
    assert_same_rows(blog.drop("body"), *duck_rows(root, publish.PUBLISH_BLOG_SQL))
    texts = {(source, item): text for source, item, text in duck_rows(root, """
        select 'article', id, coalesce(introtext, '') || coalesce(fulltext, '') from cms_content
        union all select 'entry', id, coalesce(intro, '') || coalesce(content, '') from blog_entries""")[1]}
    for row in blog.collect():
        assert visible(row.body) == visible(texts[row.source, row.item_id])
        assert not re.search(r"(?i)<script|<style|<!--|<[^>]*\son[a-z]+\s*=", row.body)
    blog.unpersist()
