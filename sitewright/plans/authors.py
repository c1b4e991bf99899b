"""Authors of migrated content: source user → destination partner made from it earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.operators.matching import provenance_map
from sitewright.plans.site import Site


def author_partners(site: Site) -> DataFrame:
    """user_id → partner_id of the latest res.partner track of that user."""
    def build() -> DataFrame:
        tracks = provenance_map(site.table("migration_tracks"), site.config.site_url,
                                site.source_table("users"), "res.partner")
        return tracks.select(F.col("record_id").alias("user_id"),
                             F.col("target_id").alias("partner_id"))
    return site.shared("author_partners", build)


def resolve_authors(site: Site, items: DataFrame) -> DataFrame:
    """items(kind, item_id, user_id) + partner_id, the default partner when untracked."""
    joined = items.join(author_partners(site), "user_id", "left")
    return joined.select("kind", "item_id", "user_id",
                         F.coalesce("partner_id", F.lit(site.config.default_partner_id))
                         .cast("bigint").alias("partner_id"))


def author_resolution(spark: SparkSession, root: str,
                      config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Destination partner of the author of every article, blog entry and forum post."""
    site = Site(spark, root, config)
    items = site.table("cms_content").select(
        F.lit("article").alias("kind"), F.col("id").alias("item_id"),
        F.col("created_by").alias("user_id")).unionByName(
        site.table("blog_entries").select(
            F.lit("blog").alias("kind"), F.col("id").alias("item_id"),
            F.col("created_by").alias("user_id"))).unionByName(
        site.table("discuss_posts").select(
            F.lit("post").alias("kind"), F.col("id").alias("item_id"), "user_id"))
    return resolve_authors(site, items)


# What author_resolution returns, as one SQL statement over the source tables.
AUTHOR_RESOLUTION_SQL = """
with t as (
  select old_website_record_id as uid, arg_max(target_id, id) as pid
  from migration_tracks
  where target_model = 'res.partner' and old_website = 'http://old.example.org'
    and old_website_model = 'jos_users'
  group by 1),
items as (
  select 'article' as kind, id as item_id, created_by as user_id from cms_content
  union all select 'blog', id, created_by from blog_entries
  union all select 'post', id, user_id from discuss_posts)
select kind, item_id, user_id, coalesce(t.pid, 3) as partner_id
from items left join t on t.uid = items.user_id
"""
