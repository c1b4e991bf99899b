"""Votes, comments and attachments of forum posts, and meta texts of blog entries: one source
table holds them all, a row per piece, told apart by ``kind``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.plans import blog, forum
from sitewright.plans.site import Site

META_TYPES = {"entry_meta": "post", "blogger_meta": "blogger", "category_meta": "category"}


def _of_kind(site: Site, *kinds: str) -> DataFrame:
    return site.table("content_extras").where(F.col("kind").isin(*kinds))


def post_attachments(site: Site) -> DataFrame:
    return _of_kind(site, "attachment").select("id", "post_id", F.col("text").alias("name"), "mime")


def post_votes(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Votes on migrated forum posts, without those of a post's own author."""
    site = Site(spark, root, config)
    return forum.vote_rows(site, _of_kind(site, "vote").select("id", "user_id", "post_id", "value"))


def post_comments(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Comments on migrated forum posts as messages."""
    site = Site(spark, root, config)
    return forum.comment_rows(site, _of_kind(site, "comment").select(
        "id", "post_id", "user_id", F.col("text").alias("comment"), "created"))


def entry_meta(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Blog entries with their meta keywords and description."""
    site = Site(spark, root, config)
    kind = F.create_map(*[F.lit(x) for pair in META_TYPES.items() for x in pair])
    meta = _of_kind(site, *META_TYPES).select(
        "id", kind[F.col("kind")].alias("type"), F.col("entry_id").alias("content_id"), "keywords", "description")
    return blog.attach_blog_meta(site.table("blog_entries").select(F.col("id").alias("entry_id"), "title"), meta)


# What the three queries return, as SQL over the source tables.
_TRACKS_SQL = """with ap as (select old_website_record_id as uid, arg_max(target_id, id) as pid
       from migration_tracks
       where target_model = 'res.partner' and old_website = 'http://old.example.org'
         and old_website_model = 'jos_users' group by 1),
ft as (select old_website_record_id as sid, arg_max(target_id, id) as tid
       from migration_tracks
       where target_model = 'forum.post' and old_website = 'http://old.example.org'
         and old_website_model = 'jos_discuss_posts' group by 1)"""

POST_VOTES_SQL = _TRACKS_SQL + """
select v.id as vote_id, v.post_id as source_post_id, ft.tid as forum_post_id,
       coalesce(a1.pid, 3) as partner_id, cast(v.value as varchar) as vote
from content_extras v join discuss_posts p on p.id = v.post_id join ft on ft.sid = v.post_id
left join ap a1 on a1.uid = v.user_id left join ap a2 on a2.uid = p.user_id
where v.kind = 'vote' and coalesce(a1.pid, 3) <> coalesce(a2.pid, 3)"""

POST_COMMENTS_SQL = _TRACKS_SQL + """
select c.id as comment_id, c.post_id as source_post_id, 'forum.post' as model, ft.tid as res_id,
       regexp_replace(c.text, '\\r\\n|\\r|\\n', '<br/>', 'g') as body,
       'comment' as message_type, coalesce(ap.pid, 3) as author_id, c.created as date
from content_extras c join ft on ft.sid = c.post_id left join ap on ap.uid = c.user_id
where c.kind = 'comment'"""

ENTRY_META_SQL = """
with m as (select entry_id, min(id) as id from content_extras where kind = 'entry_meta' group by 1)
select e.id as entry_id, e.title, x.keywords as meta_keywords, x.description as meta_description
from blog_entries e left join m on m.entry_id = e.id left join content_extras x on x.id = m.id"""
