"""After the migration: rules for the old server, menus, links that moved again, search texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig, full_origin, origin_key
from sitewright.functions.bbcode import link_places, own_words
from sitewright.functions.language import lookup_language
from sitewright.functions.text import slug
from sitewright.functions.urls import ensure_leading_slash, has_scheme, link_kind
from sitewright.plans.articles import menu_targets, menu_tree
from sitewright.plans.items import content_items
from sitewright.plans.planning import followed_redirects
from sitewright.plans.site import Site


def old_server_rules(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rules for the old site's web server: each old address with its final, full one.

    Addresses of a website that has no domain of its own, or the old site's, stay as they are stored.
    """
    origins = {number: full_origin(domain, "https") for number, domain in config.website_domains}
    other = [(number, origin) for number, origin in origins.items() if origin_key(origin) != origin_key(config.site_url)]
    origin = F.lit(None).cast("string")
    for number, value in other:
        origin = F.when(F.col("website_id") == number, F.lit(value)).otherwise(origin)
    url = F.col("final_url")
    full = F.when(has_scheme(url), url).when(url.startswith("//"), F.concat(F.substring_index(origin, "//", 1), url)) \
        .otherwise(F.concat(origin, ensure_leading_slash(url)))
    ended = followed_redirects(Site(spark, root, config)).where("not looped and final_type in ('301', '302') and final_url <> ''")
    return ended.select("website_id", "url_from", F.when(F.col("temporary"), 302).otherwise(301).alias("status"),
                        F.when(origin.isNull(), url).otherwise(full).alias("location"))


def moved_addresses(site: Site, website_id: int = 1) -> DataFrame:
    """address and final_url of a website's addresses that have moved for good."""
    return followed_redirects(site).where(
        (F.col("website_id") == website_id) & ~F.col("looped") & ~F.col("temporary") & (F.col("final_url") != "")) \
        .select(F.col("url_from").alias("address"), "final_url")


def refreshed_links(texts: DataFrame, moved: DataFrame) -> DataFrame:
    """post_id, text and links of the BBCode ``texts`` (post_id, text) that link to ``moved`` addresses.

    Each such address is replaced by its ``final_url``; ``links`` counts them.  Only addresses are
    shuffled to find the moved ones; a text is joined with its own new addresses once.
    """
    places = F.udf(link_places, "array<struct<start:int,end:int>>", useArrow=True)
    address = lambda place: F.substring(F.col("text"), place["start"] + 1, place["end"] - place["start"])
    linked = texts.where(F.col("text").contains("[")).withColumn("places", places("text")).where(F.size("places") > 0)
    found = linked.select("post_id", F.explode(F.array_distinct(F.transform("places", address))).alias("address")) \
        .join(moved, "address").groupBy("post_id") \
        .agg(F.map_from_entries(F.collect_list(F.struct("address", "final_url"))).alias("final"))

    def changed(state: Column, place: Column) -> Column:
        new = F.try_element_at(F.col("final"), address(place))
        return F.when(new.isNull(), state).otherwise(F.struct(
            F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, place["start"] - state["at"]), new).alias("text"),
            place["end"].alias("at"), (state["links"] + 1).alias("links")))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"), F.lit(0).alias("links"))
    done = linked.join(found, "post_id").withColumn("done", F.aggregate("places", start, changed))
    return done.select("post_id", F.concat("done.text", F.substring(F.col("text"), F.col("done.at") + 1, F.length("text"))).alias("text"), "done.links")


def forum_search_text(spark: SparkSession, root: str) -> DataFrame:
    """What the site search finds in each forum post: its author's own words."""
    posts = Site(spark, root).table("discuss_posts")
    written = F.udf(own_words, "string", useArrow=True)(F.when(F.col("content_type") == "bbcode", F.col("content")))
    text = F.when(F.col("content_type") == "bbcode", written).otherwise(F.regexp_replace("content", "<[^>]*>", " "))
    return posts.select(F.col("id").alias("post_id"), F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")).alias("own_text"))


def migrate_menus(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The old site's menus with links to where their targets live now.

    Menus stay that lead somewhere or have one below them that does; root menus are left out, and so
    is what hangs below none of them.
    """
    site = Site(spark, root, config)
    menus = site.table("cms_menu").withColumnRenamed("id", "menu_id")
    none = site.spark.createDataFrame([], "category_id bigint, language string")
    articles = content_items(site, none).where("kind in ('page', 'article')").select(F.col("source_id").alias("article_id"), "new_url")
    blog = F.concat(F.lit(config.address_prefix + "/blog/"), slug(F.lit(config.destination_blog_name)), F.lit(f"-{config.destination_blog_id}"))
    url = F.coalesce("new_url", F.when(F.col("easyblog"), blog),
                     F.when(link_kind(F.col("link"), config.site_authority) == "external", F.col("link")))
    targets = menus.join(menu_targets(site).select("menu_id", "article_id", "easyblog"), "menu_id") \
        .join(articles, "article_id", "left").select("menu_id", "parent_id", "title", "language", "published", url.alias("url"))

    pairs = menu_tree(site).pairs
    above = menus.select(F.col("menu_id").alias("ancestor"), (F.col("parent_id") == 0).alias("root"), "published")
    placed = pairs.join(above, "ancestor").groupBy(F.col("node").alias("menu_id")).agg(
        F.max("root").alias("rooted"), F.min(F.when(~F.col("root"), F.col("published") == 1)).alias("visible"))
    leading = pairs.join(targets.where("url is not null").select(F.col("menu_id").alias("node")), "node", "left_semi") \
        .select(F.col("ancestor").alias("menu_id")).distinct()
    roots = menus.where("parent_id = 0").select(F.col("menu_id").alias("parent_id"), F.lit(True).alias("top"))
    return targets.where("parent_id <> 0").join(placed.where("rooted"), "menu_id").join(leading, "menu_id", "left_semi") \
        .join(roots, "parent_id", "left").select(
        "menu_id", F.when(F.col("top").isNull(), F.col("parent_id")).alias("parent_menu_id"), F.col("title").alias("name"), "url",
        lookup_language(F.col("language"), config.languages).alias("lang"), "visible")
