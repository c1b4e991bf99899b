"""Each query against an SQL statement of what it returns, on the sample tables and on the
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from sitewright.plans import articles, authors, blog, bodies, extras, forum, reports, serving, users
from sitewright.sources import staging
from sitewright.streaming import redirects as redirect_stream
from tests.conftest import assert_same_rows, data_root, duck_rows

CASES = [
    (articles.category_ancestors, articles.CATEGORY_ANCESTORS_SQL),
    (articles.menu_ancestors, articles.MENU_ANCESTORS_SQL),
    (articles.category_cycles, articles.CATEGORY_CYCLES_SQL),
    (articles.classify_articles, articles.CLASSIFY_ARTICLES_SQL),
    (articles.content_categories, articles.CONTENT_CATEGORIES_SQL),
    (articles.resolve_article_references, articles.RESOLVE_ARTICLE_REFERENCES_SQL),
    (articles.resolve_tag_links, articles.RESOLVE_TAG_LINKS_SQL),
    (articles.blog_tag_rows, articles.BLOG_TAG_ROWS_SQL),
    (articles.article_intro_image, articles.ARTICLE_INTRO_IMAGE_SQL),
    (articles.language_lookup, articles.LANGUAGE_LOOKUP_SQL),
    (articles.menu_link_targets, articles.MENU_LINK_TARGETS_SQL),
    (articles.first_menu, articles.FIRST_MENU_SQL),
    (articles.article_language, articles.ARTICLE_LANGUAGE_SQL),
    (articles.article_sef_url, articles.ARTICLE_SEF_URL_SQL),
    (articles.page_url, articles.PAGE_URL_SQL),
    (serving.visible_pages, articles.VISIBLE_PAGES_SQL),
    (serving.visible_tags, articles.VISIBLE_TAGS_SQL),
    (articles.migrate_articles_to_pages, articles.MIGRATE_ARTICLES_TO_PAGES_SQL),
    (articles.page_views, articles.PAGE_VIEWS_SQL),
    (articles.migrate_articles_to_blog, articles.MIGRATE_ARTICLES_TO_BLOG_SQL),
    (bodies.body_link_inventory, bodies.BODY_LINK_INVENTORY_SQL),
    (bodies.link_to_sef, bodies.LINK_TO_SEF_SQL),
    (bodies.fetch_manifest, bodies.FETCH_MANIFEST_SQL),
    (bodies.url_map_rows, bodies.URL_MAP_ROWS_SQL),
    (bodies.sanitise_bodies, bodies.SANITISE_BODIES_SQL),
    (staging.stage_source_tables, staging.STAGE_SOURCE_TABLES_SQL),
    (authors.author_resolution, authors.AUTHOR_RESOLUTION_SQL),
    (forum.thread_parent, forum.THREAD_PARENT_SQL),
    (forum.post_references, forum.POST_REFERENCES_SQL),
    (forum.bbcode_to_html_rows, forum.BBCODE_TO_HTML_SQL),
    (forum.thread_summary, forum.THREAD_SUMMARY_SQL),
    (forum.forum_post_url, forum.FORUM_POST_URL_SQL),
    (forum.restore_forum_timestamps, forum.RESTORE_FORUM_TIMESTAMPS_SQL),
    (reports.match_by_provenance, reports.MATCH_BY_PROVENANCE_SQL),
    (reports.migrated_rows, reports.MIGRATED_ROWS_SQL),
    (reports.migration_progress_report, reports.MIGRATION_PROGRESS_REPORT_SQL),
    (extras.post_votes, extras.POST_VOTES_SQL),
    (extras.post_comments, extras.POST_COMMENTS_SQL),
    (extras.entry_meta, extras.ENTRY_META_SQL),
    (reports.site_url_check, reports.SITE_URL_CHECK_SQL),
    (reports.dangling_reference_report, reports.DANGLING_REFERENCE_REPORT_SQL),
    (reports.slug_titles, reports.SLUG_TITLES_SQL),
    (reports.rerun_after_stop, reports.RERUN_AFTER_STOP_SQL),
    (users.user_params, users.USER_PARAMS_SQL),
    (users.match_user_partner, users.MATCH_USER_PARTNER_SQL),
    (users.user_partner_map, users.USER_PARTNER_MAP_SQL),
    (users.users_without_partner, users.USERS_WITHOUT_PARTNER_SQL),
    (users.shared_email_report, users.SHARED_EMAIL_REPORT_SQL),
    (users.staged_display_names, users.STAGED_DISPLAY_NAMES_SQL),
    (users.migrate_users, users.MIGRATE_USERS_SQL),
    (users.invitation_list, users.INVITATION_LIST_SQL),
    (reports.assign_target_ids, reports.ASSIGN_TARGET_IDS_SQL),
    (serving.redirect_requests, serving.REDIRECT_REQUESTS_SQL),
    (redirect_stream.redirect_request_stream, serving.REDIRECT_REQUEST_STREAM_SQL),
    (serving.redirect_hit_report, serving.REDIRECT_HIT_REPORT_SQL),
    (serving.top_unredirected_paths, serving.TOP_UNREDIRECTED_PATHS_SQL),
]
CASES += [(getattr(blog, n), getattr(blog, s)) for n, s in getattr(blog, "SQL_CASES", ())]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    root = os.path.join(data_root(), folder)
    cols, rows = duck_rows(root, sql)
    assert_same_rows(query(spark, root), cols, rows)
