"""What the new blog and forum say: texts with tags and meta texts, votes and comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.functions.html import embed_video, sanitise
from sitewright.functions.params import article_intro_image, blog_intro_image
from sitewright.functions.urls import absolute_url
from sitewright.plans.articles import (ARTICLE_LANGUAGE_SQL, CLASSIFY_ARTICLES_SQL, RESOLVE_TAG_LINKS_SQL, article_languages,
                                      article_targets, tag_links)
from sitewright.plans.blog import BLOG_LANGUAGE_SQL, attach_blog_meta, blog_languages
from sitewright.plans.bodies import BLOG_INTRO_IMAGE_BLOCK, BLOG_SECTION_HEAD, BLOG_SECTION_TAIL
from sitewright.plans.people import PEOPLE_SQL, partners
from sitewright.plans.site import Site


def extras(site: Site, *kinds: str) -> DataFrame:
    return site.table("content_extras").where(F.col("kind").isin(*kinds))


def joined(*texts: str) -> Column:
    return F.concat(*(F.coalesce(text, F.lit("")) for text in texts))


def blog_contents(site: Site) -> DataFrame:
    """source ('article' or 'entry'), item_id, title, tag_names, meta_keywords, meta_description,
    lang, text and intro_image (its address on the old site) of everything the blog gets.

    Texts are clean HTML with videos in player frames.  Tag names are trimmed, distinct and sorted.
    """
    names = lambda rows, key: rows.groupBy(key).agg(F.array_sort(F.collect_set(F.trim("name"))).alias("tag_names"))
    titles = site.table("cms_tags").select(F.col("id").alias("tag_id"), F.col("title").alias("name"))
    articles = site.table("cms_content").withColumnRenamed("id", "article_id") \
        .join(article_targets(site).where("target = 'blog'").select("article_id"), "article_id", "left_semi") \
        .join(names(tag_links(site).join(titles, "tag_id"), "article_id"), "article_id", "left") \
        .join(article_languages(site).select("article_id", "lang"), "article_id", "left") \
        .select(F.lit("article").alias("source"), F.col("article_id").alias("item_id"), "title", "tag_names",
                F.col("metakey").alias("meta_keywords"), F.col("metadesc").alias("meta_description"), "lang",
                joined("introtext", "fulltext").alias("text"), article_intro_image(F.col("images")).alias("intro_image"))
    entries = site.table("blog_entries").withColumnRenamed("id", "entry_id")
    meta = extras(site, "entry_meta").select("id", F.lit("post").alias("type"), F.col("entry_id").alias("content_id"),
                                             "keywords", "description")
    entries = attach_blog_meta(entries, meta) \
        .join(names(extras(site, "entry_tag").select("entry_id", F.col("text").alias("name")), "entry_id"), "entry_id", "left") \
        .join(blog_languages(site), "entry_id", "left") \
        .select(F.lit("entry").alias("source"), F.col("entry_id").alias("item_id"), "title", "tag_names", "meta_keywords",
                "meta_description", "lang", joined("intro", "content").alias("text"),
                blog_intro_image(F.col("image")).alias("intro_image"))
    # cleaning names the text many times, so the videos are put into it in a step before
    return articles.unionByName(entries) \
        .withColumn("text", embed_video(F.col("text"), site.config.video_host_suffix)["content"]) \
        .withColumn("text", sanitise(F.col("text"))["html"]) \
        .withColumn("tag_names", F.coalesce("tag_names", F.array().cast("array<string>")))


def blog_body(text: Column, intro_image: Column, config: MigrationConfig) -> Column:
    """The text inside its section, the intro image (null: none) centred above it."""
    before, after = BLOG_INTRO_IMAGE_BLOCK.replace("{css}", config.image_class).split("{src}")
    image = F.coalesce(F.concat(F.lit(before), intro_image, F.lit(after)), F.lit(""))
    return F.concat(F.lit(BLOG_SECTION_HEAD), image, text, F.lit(BLOG_SECTION_TAIL))


def publish_blog(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The complete new blog, from articles and blog entries, whether migrated before or not."""
    site = Site(spark, root, config)
    image = absolute_url(F.col("intro_image"), config.site_url)
    return blog_contents(site).select("source", "item_id", "title", "tag_names", "meta_keywords", "meta_description", "lang",
                                      blog_body(F.col("text"), image, config).alias("body"))


def destination_forum(site: Site) -> tuple[int | None, str | None]:
    """Id and language of the first forum of the new site, where all posts go."""
    first = site.table("site_sections").where("kind = 'forum'").orderBy("id").select("id", "language").first()
    return tuple(first) if first else (None, None)


def counted_votes(site: Site) -> DataFrame:
    """id, post_id, partner_id and value of all votes but those for one's own post.

    Users with one partner are one person, and so are all that stand under the default partner.
    """
    default = F.lit(site.config.default_partner_id)
    posts = site.table("discuss_posts").select(F.col("id").alias("post_id"), F.col("user_id").alias("author"))
    owner = partners(site).select(F.col("user_id").alias("author"), F.col("partner_id").alias("owner"))
    return (extras(site, "vote").select("id", "post_id", "user_id", "value", "created").join(posts, "post_id")
            .join(partners(site), "user_id", "left").join(owner, "author", "left")
            .withColumn("partner_id", F.coalesce("partner_id", default).cast("bigint"))
            .where(F.col("partner_id") != F.coalesce("owner", default))
            .select("id", "post_id", "partner_id", "value", "created"))


def message_body(text: Column) -> Column:
    return F.replace(text, F.lit("\n"), F.lit("<br>"))


def forum_contents(site: Site) -> DataFrame:
    """post_id, forum_id, lang, tag_names, votes, score and messages of every forum post."""
    forum_id, lang = destination_forum(site)
    # one row a piece, so that the pieces of a much discussed post are first combined where they are
    pieces = extras(site, "post_tag", "comment").select(
        "post_id", F.when(F.col("kind") == "post_tag", F.trim("text")).alias("tag"),
        F.when(F.col("kind") == "comment", F.struct("created", "id", message_body(F.col("text")).alias("text"))).alias("message"),
        F.lit(None).cast("bigint").alias("value"))
    pieces = pieces.unionByName(counted_votes(site).select("post_id", F.col("value").cast("bigint").alias("value")), allowMissingColumns=True)
    by_post = pieces.groupBy("post_id").agg(
        F.array_sort(F.collect_set("tag")).alias("tag_names"), F.count("value").alias("votes"), F.sum("value").alias("score"),
        F.array_sort(F.collect_list("message")).alias("messages"))
    none, nothing = F.array().cast("array<string>"), F.lit(0).cast("bigint")
    return site.table("discuss_posts").select(F.col("id").alias("post_id")).join(by_post, "post_id", "left").select(
        "post_id", F.lit(forum_id).cast("bigint").alias("forum_id"), F.lit(lang).cast("string").alias("lang"),
        F.coalesce("tag_names", none).alias("tag_names"), F.coalesce("votes", nothing).alias("votes"),
        F.coalesce("score", nothing).alias("score"),
        F.coalesce(F.transform("messages", lambda m: m["text"]), none).alias("messages"))


def migrate_forum(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every forum post in its new forum, with its tags, votes and comments."""
    return forum_contents(Site(spark, root, config))


# What publish_blog returns, but for the bodies.
PUBLISH_BLOG_SQL = f"""
with arts as (select article_id from ({CLASSIFY_ARTICLES_SQL}) where target = 'blog'),
art_tags as (select l.article_id, list_sort(list(distinct trim(t.title))) as tag_names
             from ({RESOLVE_TAG_LINKS_SQL}) l join cms_tags t on t.id = l.tag_id group by 1),
entry_tags as (select entry_id, list_sort(list(distinct trim(text))) as tag_names
               from content_extras where kind = 'entry_tag' group by 1),
first_meta as (select entry_id, min(id) as id from content_extras where kind = 'entry_meta' group by 1)
select 'article' as source, c.id as item_id, c.title, coalesce(t.tag_names, []) as tag_names,
       c.metakey as meta_keywords, c.metadesc as meta_description, l.lang
from cms_content c join arts a on a.article_id = c.id left join art_tags t on t.article_id = c.id
left join ({ARTICLE_LANGUAGE_SQL}) l on l.article_id = c.id
union all
select 'entry', e.id, e.title, coalesce(t.tag_names, []), x.keywords, x.description, l.lang
from blog_entries e left join entry_tags t on t.entry_id = e.id left join first_meta m on m.entry_id = e.id
left join content_extras x on x.id = m.id left join ({BLOG_LANGUAGE_SQL}) l on l.entry_id = e.id"""

# What migrate_forum returns.
MIGRATE_FORUM_SQL = f"""
with people as ({PEOPLE_SQL}),
forum as (select id, language from site_sections where kind = 'forum' order by id limit 1),
tags as (select post_id, list_sort(list(distinct trim(text))) as tag_names
         from content_extras where kind = 'post_tag' group by 1),
votes as (select x.post_id, count(*) as votes, sum(x.value) as score
          from content_extras x join discuss_posts p on p.id = x.post_id
          left join people v on v.user_id = x.user_id left join people a on a.user_id = p.user_id
          where x.kind = 'vote' and coalesce(v.partner_id, 3) <> coalesce(a.partner_id, 3) group by 1),
messages as (select post_id, list(replace(text, chr(10), '<br>') order by created, id) as messages
             from content_extras where kind = 'comment' group by 1)
select p.id as post_id, (select id from forum) as forum_id, (select language from forum) as lang,
       coalesce(t.tag_names, []) as tag_names, coalesce(v.votes, 0) as votes, cast(coalesce(v.score, 0) as bigint) as score,
       coalesce(m.messages, []) as messages
from discuss_posts p left join tags t on t.post_id = p.id left join votes v on v.post_id = p.id
left join messages m on m.post_id = p.id"""
