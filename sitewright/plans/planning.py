"""Questions around a migration: which addresses collide, which links will break, what changed on
the old site since, where redirects lead, and what navigation a visitor sees."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.functions.language import lookup_language
from sitewright.functions.params import user_language_code
from sitewright.operators.chains import chain_ends
from sitewright.operators.matching import last_per_key, tracks_of
from sitewright.plans.articles import article_sef_urls, article_targets, page_urls
from sitewright.plans.blog import easyblog_url_rows
from sitewright.plans.bodies import article_link_targets, link_inventory
from sitewright.plans.forum import discussion_urls
from sitewright.plans.reports import RERUN_DATASETS
from sitewright.plans.site import Site


# ---------------------------------------------------------------- addresses

def old_addresses(site: Site, categories: DataFrame) -> DataFrame:
    """dataset, item_id, url: the friendly old address of all content that moves; questions need
    the discussion ``categories(category_id, language)``."""
    articles = article_sef_urls(site).join(article_targets(site), "article_id", "left_semi")
    questions = site.table("discuss_posts").where("parent_id = 0 and title <> ''").select(F.col("id").alias("post_id"))
    asked = discussion_urls(site, categories).join(questions, "post_id", "left_semi")
    named = lambda rows, dataset, item, url: rows.select(
        F.lit(site.source_table(dataset)).alias("dataset"), F.col(item).alias("item_id"), F.col(url).alias("url"))
    return named(articles, "content", "article_id", "url") \
        .unionByName(named(easyblog_url_rows(site), "easyblog_post", "entry_id", "sef_url")) \
        .unionByName(named(asked, "discuss_posts", "post_id", "url")).where(F.col("url").isNotNull())


def url_collisions(site: Site, categories: DataFrame) -> DataFrame:
    """Items that share their new page address, or their old address, with another item."""
    pages = article_targets(site).where("target = 'page'").join(page_urls(site), "article_id").select(
        F.lit("new").alias("side"), F.lit(site.source_table("content")).alias("dataset"),
        F.col("article_id").alias("item_id"), F.col("sef_url").alias("url"))
    every = pages.unionByName(old_addresses(site, categories).select(F.lit("old").alias("side"), "dataset", "item_id", "url"))
    shared = every.groupBy("side", "url").agg(F.count("*").alias("items")).where("items > 1")
    return every.join(shared, ["side", "url"]).select("side", "dataset", "item_id", "url", "items")


def dead_links(site: Site, categories: DataFrame) -> DataFrame:
    """Internal links of the content that moves for which the new site has no replacement."""
    moving = article_targets(site).select("article_id")
    links = link_inventory(site).where("tag = 'a' and kind = 'internal'")
    kept = links.where("source = 'blog'").unionByName(
        links.where("source <> 'blog'").join(moving.withColumnRenamed("article_id", "item_id"), "item_id", "left_semi")
        .select(links.columns))
    # Counted before any join, so a link that stands in most pages is one row from here on.
    counted = kept.groupBy("relative").agg(F.count("*").alias("links"), F.count_distinct(
        F.col("source") == "blog", F.col("item_id")).alias("items"))
    known = old_addresses(site, categories).select("url").union(easyblog_url_rows(site).select("url"))
    named = article_link_targets(site, counted.select("relative")).select("relative", "article_id")
    survives = moving.withColumn("moves", F.lit(True))
    return counted.join(known.withColumnRenamed("url", "relative"), "relative", "left_anti") \
        .join(named, "relative", "left").join(survives, "article_id", "left") \
        .where(F.col("moves").isNull()).select("relative", "article_id", "links", "items")


# ---------------------------------------------------------------- changes

def sync_changes(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """What to create, refresh or withdraw on the new site after the old one went on changing.

    Only forum posts record when they were modified, so only they can ask for a refresh.
    """
    site = Site(spark, root, config)
    tracks = tracks_of(site.table("migration_tracks"), config.site_url)

    def changes(dataset: str, table: str) -> DataFrame:
        name = site.source_table(dataset)
        tracked = last_per_key(tracks.where(F.col("old_website_model") == name), ["old_website_record_id"], "id",
                               ["create_date"]).select(F.col("old_website_record_id").alias("record_id"), "create_date")
        rows = site.table(table)
        modified = F.col("modified") if "modified" in rows.columns else F.lit(None).cast("timestamp_ntz")
        rows = rows.select(F.col("id").alias("record_id"), modified.alias("modified"), F.lit(True).alias("wanted"))
        if table == "cms_content":
            chosen = article_targets(site).select(F.col("article_id").alias("record_id"), F.lit(True).alias("chosen"))
            rows = rows.join(chosen, "record_id", "left").select("record_id", "modified",
                                                                 F.coalesce("chosen", F.lit(False)).alias("wanted"))
        action = F.when(F.col("wanted").isNull(), "withdraw") \
            .when(F.col("create_date").isNull() & F.col("wanted"), "create") \
            .when(F.col("modified") > F.col("create_date"), "refresh")
        return rows.join(tracked, "record_id", "full").select(F.lit(name).alias("dataset"), "record_id",
                                                              action.alias("action")).where("action is not null")

    return reduce(DataFrame.unionByName, [changes(*pair) for pair in RERUN_DATASETS])


# ---------------------------------------------------------------- redirects, languages, navigation

def followed_redirects(site: Site) -> DataFrame:
    """Final address of every redirect in force, how many redirects lead there, and whether one of
    them is not permanent (``temporary``).

    Redirects written after the migration continue those of the migration.  Of several with the same
    old address, the earliest written table and then the smallest id is in force.
    """
    both = site.table("site_redirects").withColumn("later", F.lit(0)).unionByName(
        site.table("moved_redirects").withColumn("later", F.lit(1)))
    first = F.min_by(F.struct(F.struct("later", "id").alias("node"), "url_to", "redirect_type"), F.struct("later", "id"))
    ruling = both.where("active").groupBy("website_id", "url_from").agg(first.alias("r")) \
        .select("website_id", "url_from", "r.*")
    following = ruling.select("website_id", F.col("url_from").alias("leads_to"), F.col("node").alias("next"))
    leads_to = F.when(F.col("redirect_type") != "404", F.col("url_to"))
    links = ruling.withColumn("leads_to", leads_to).join(following, ["website_id", "leads_to"], "left")
    ends = chain_ends(links.select("node", "next", (F.col("redirect_type") != "301").alias("marked")), "redirects")
    last = ruling.select(F.col("node").alias("last"), F.col("url_to").alias("final_url"),
                         F.col("redirect_type").alias("final_type"))
    return ruling.select("website_id", "url_from", "node").join(ends, "node").join(last, "last", "left").select(
        "website_id", "url_from", F.col("node.id").alias("redirect_id"), F.col("last").isNull().alias("looped"),
        (F.col("hops") + 1).cast("int").alias("hops"), "final_url", "final_type", F.col("marked").alias("temporary"))


def redirect_chains(spark: SparkSession, root: str) -> DataFrame:
    """Final address of every redirect in force, and how many redirects lead there."""
    return followed_redirects(Site(spark, root)).drop("temporary")


def default_post_language(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Language of every blog post: the chosen one, else the one its author browses in if active."""
    site = Site(spark, root, config)
    active = [language.code for language in config.languages if language.active]
    browsing = F.replace(user_language_code(F.col("params")), F.lit("-"), F.lit("_"))
    authors = site.table("cms_users").select(F.col("id").alias("created_by"), browsing.alias("browsing"))
    posts = site.table("blog_entries").select(F.col("id").alias("entry_id"), "created_by", "language")
    chosen = F.coalesce(F.col("language") != "", F.lit(False))
    usual = F.when(F.col("browsing").isin(active), F.col("browsing"))
    return posts.join(authors, "created_by", "left").select(
        "entry_id", F.when(chosen, lookup_language(F.col("language"), config.languages)).otherwise(usual).alias("lang"),
        (~chosen & F.coalesce(F.col("browsing").isin(active), F.lit(False))).alias("defaulted"))


def site_navigation(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Menus and forums that a visitor sees in each active language.

    A menu is seen if it fits the language and its parent is seen; root menus always are.
    """
    active = F.array(*[F.lit(language.code) for language in config.languages if language.active])
    items = Site(spark, root, config).table("site_sections").withColumn("lang", F.explode(active)) \
        .withColumn("fits", F.col("language").isNull() | (F.col("language") == F.col("lang")))
    menus = items.where("kind = 'menu' and (fits or parent_id = 0)").select(
        F.struct("lang", "id").alias("node"), F.struct("lang", F.col("parent_id").alias("id")).alias("parent"), "sequence")
    links = menus.join(menus.select(F.col("node").alias("parent"), F.col("node").alias("next")), "parent", "left")
    # A node with parent 0 is a root even if some menu had the id 0.
    links = links.select("node", F.when(F.col("parent.id") != 0, F.col("next")).alias("next"))
    roots = menus.where("parent.id = 0").select(F.col("node").alias("last"))
    shown = menus.join(chain_ends(links, "navigation").join(roots, "last", "left_semi"), "node")
    place = F.row_number().over(Window.partitionBy("parent").orderBy("sequence", "node.id"))
    return shown.select("node.lang", F.lit("menu").alias("kind"), F.col("node.id").alias("item_id"),
                        F.col("hops").cast("int").alias("depth"), place.alias("pos")).unionByName(
        items.where("kind = 'forum' and fits").select("lang", "kind", F.col("id").alias("item_id"),
                                                      F.lit(0).alias("depth"), F.lit(None).cast("int").alias("pos")))
