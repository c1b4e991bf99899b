"""The list of content that a migration moves: where each item comes from and where it will be.

The list gives every page, blog post and forum post its id, author and address before any of them is
written.  So their texts can link to each other from the start, whatever the order of writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewright.operators.ids import assign_dense_ids
from sitewright.operators.matching import last_per_key, tracks_of
from sitewright.plans.articles import article_languages, article_sef_urls, article_targets, page_urls
from sitewright.plans.blog import blog_languages, destination_post_url, easyblog_url_rows
from sitewright.plans.forum import destination_question_url, discussion_urls
from sitewright.plans.people import partners
from sitewright.plans.site import Site
from sitewright.session import materialise

# Kinds of items in the order of their numbers, with source table and destination model.
KINDS = {
    "page": ("content", "website.page"),
    "article": ("content", "blog.post"),
    "entry": ("easyblog_post", "blog.post"),
    "post": ("discuss_posts", "forum.post"),
}


def _of_kind(values: dict[str, object]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("kind")]


def source_items(site: Site, categories: DataFrame) -> DataFrame:
    """kind, source_id, user_id, title, lang, path (of pages), question and old_url of all content."""
    articles = site.table("cms_content").select(F.col("id").alias("article_id"), F.col("created_by").alias("user_id"), "title") \
        .join(article_targets(site).select("article_id", "target"), "article_id") \
        .join(article_languages(site).select("article_id", "lang"), "article_id", "left") \
        .join(article_sef_urls(site).withColumnRenamed("url", "old_url"), "article_id", "left") \
        .join(page_urls(site).select("article_id", F.col("sef_url").alias("path")), "article_id", "left") \
        .select(F.when(F.col("target") == "page", F.lit("page")).otherwise(F.lit("article")).alias("kind"),
                F.col("article_id").alias("source_id"), "user_id", "title", "lang", "path", "old_url")
    entries = site.table("blog_entries").select(F.col("id").alias("entry_id"), F.col("created_by").alias("user_id"), "title") \
        .join(blog_languages(site), "entry_id", "left").join(easyblog_url_rows(site), "entry_id", "left") \
        .select(F.lit("entry").alias("kind"), F.col("entry_id").alias("source_id"), "user_id", "title", "lang",
                F.col("sef_url").alias("old_url"))
    posts = site.table("discuss_posts").select(F.col("id").alias("post_id"), "user_id", "title", "parent_id") \
        .join(discussion_urls(site, categories).withColumnRenamed("url", "old_url"), "post_id", "left") \
        .select(F.lit("post").alias("kind"), F.col("post_id").alias("source_id"), "user_id", "title", "parent_id", "old_url")
    return articles.unionByName(entries, allowMissingColumns=True).unionByName(posts, allowMissingColumns=True)


def content_items(site: Site, categories: DataFrame) -> DataFrame:
    """kind, source_id, target_id, partner_id, old_url, new_url and fresh for all content.

    Items of earlier runs keep their ids; the others are ``fresh`` and follow after the largest id of
    their model, articles before blog entries, each by source id.  Authors without a partner stand
    under the default one, pages have none.  Replies and untitled questions have no new address.
    """
    cfg, tracks = site.config, site.table("migration_tracks")
    earlier = last_per_key(tracks_of(tracks, cfg.site_url), ["old_website_model", "target_model", "old_website_record_id"],
                           "id", ["target_id"]).select(
        F.col("old_website_model").alias("source_table"), F.col("target_model").alias("model"),
        F.col("old_website_record_id").alias("source_id"), F.col("target_id").alias("earlier"))
    rows = source_items(site, categories).withColumn(
        "source_table", _of_kind({kind: cfg.source_table(table) for kind, (table, _) in KINDS.items()})) \
        .withColumn("model", _of_kind({kind: model for kind, (_, model) in KINDS.items()}))
    rows = materialise(rows.join(earlier, ["source_table", "model", "source_id"], "left")
                       .join(partners(site), "user_id", "left"), "items")

    fresh = rows.where("earlier is null")
    counts = dict(fresh.groupBy("kind").count().collect())  # a row a kind, as below a row a model
    largest = dict(tracks.groupBy("target_model").agg(F.max("target_id")).collect())
    shifts, before, base = {}, 0, 0
    for place, (kind, (_, model)) in enumerate(KINDS.items()):
        if not place or model != list(KINDS.values())[place - 1][1]:
            base = before  # numbers of a model begin anew
        shifts[kind] = (largest.get(model) or 0) - base
        before += counts.get(kind, 0)
    place = _of_kind({kind: number << 48 for number, kind in enumerate(KINDS)}) + F.col("source_id")
    numbered = assign_dense_ids(fresh.select("kind", "source_id", place.alias("place")), "place", 0, "number") \
        .select("kind", "source_id", "number")
    rows = rows.join(numbered, ["kind", "source_id"], "left").withColumn(
        "target_id", F.coalesce("earlier", F.col("number") + _of_kind(shifts)).cast("bigint"))
    path = F.when(F.col("kind") == "page", F.col("path")).when(
        F.col("kind") == "post", destination_question_url(F.col("parent_id"), F.col("title"), F.col("target_id"), cfg)) \
        .otherwise(destination_post_url(F.col("title"), F.col("target_id"), F.col("lang"), cfg))
    return rows.select(
        "kind", "source_id", "target_id",
        F.when(F.col("kind") != "page", F.coalesce("partner_id", F.lit(cfg.default_partner_id))).cast("bigint").alias("partner_id"),
        "old_url", F.concat(F.lit(cfg.address_prefix), path).alias("new_url"), F.col("earlier").isNull().alias("fresh"))
