"""Links and images in migrated texts, pointed at where their targets are on the new site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewright.functions.html import rewrite_link_segments, tag_segments
from sitewright.functions.urls import absolute_url, link_kind, query_params, url_path
from sitewright.plans.blog import easyblog_url_rows
from sitewright.plans.bodies import link_inventory
from sitewright.plans.files import file_key
from sitewright.plans.site import Site


def linked_article(relative: Column) -> Column:
    """The id in an old ``index.php?option=com_content&view=article&id=N[:slug]`` link, else null."""
    params = query_params(relative, unescape_amp=True)
    head = F.substring_index(params["id"], ":", 1)
    wanted = ((url_path(relative) == "/index.php") & (params["option"] == "com_content") & (params["view"] == "article")
              & head.rlike(r"^[0-9]+$"))
    return F.when(wanted, head.try_cast("bigint"))


def address_pairs(site: Site, items: DataFrame) -> DataFrame:
    """kind, seq, from_url, to_url and redirect: which old address leads where on the new site.

    Blog entries have a plain and a friendly old address; only the friendly one needs a redirect,
    as the other is a page's query.  A smaller ``seq`` wins where items share an address.
    """
    order = F.when(F.col("kind") == "page", 1).when(F.col("kind") == "article", 2).when(F.col("kind") == "entry", 3).otherwise(4)
    known = items.where("new_url is not null").select(
        "kind", "source_id", (order.cast("bigint") * (1 << 48) + F.col("source_id")).alias("seq"), "old_url", "new_url")
    plain = easyblog_url_rows(site).select(F.col("entry_id").alias("source_id"), F.col("url").alias("plain"))
    pairs = known.select("kind", "seq", F.col("old_url").alias("from_url"), F.col("new_url").alias("to_url"), F.lit(True).alias("redirect"))
    return pairs.unionByName(known.where("kind = 'entry'").join(plain, "source_id").select(
        "kind", "seq", F.col("plain").alias("from_url"), F.col("new_url").alias("to_url"), F.lit(False).alias("redirect"))) \
        .where("from_url <> ''")


def address_book(site: Site, items: DataFrame, files: DataFrame) -> DataFrame:
    """key → target, one row a key: articles by id, all items by old address, files by address."""
    articles = items.where("kind in ('page', 'article') and new_url is not null").select(
        F.concat(F.lit("article "), "source_id").alias("key"), F.col("source_id").alias("seq"), F.col("new_url").alias("target"))
    pages = address_pairs(site, items).select(F.concat(F.lit("a "), "from_url").alias("key"), "seq", F.col("to_url").alias("target"))
    images = files.where("found").select(F.concat(F.lit("img "), file_key(F.col("url"))).alias("key"),
                                         F.col("attachment_id").alias("seq"), F.col("target_url").alias("target"))
    # texts may hold the new addresses of files already
    copies = files.where("found").select(
        F.concat(F.when(F.col("target_url").startswith("/web/image/"), F.concat(F.lit("img "), F.lit(site.config.site_url)))
                 .otherwise(F.lit("a ")), "target_url").alias("key"), F.col("attachment_id").alias("seq"), F.col("target_url").alias("target"))
    return articles.unionByName(pages).unionByName(images).unionByName(copies).groupBy("key").agg(F.min_by("target", "seq").alias("target"))


def relinked(site: Site, texts: DataFrame, book: DataFrame) -> DataFrame:
    """``texts`` (source, item_id, html) with links to the old site led to their new targets.

    A link to nothing that moved loses its target.  An image without a copy keeps its address, made
    absolute.  All images get the image class; external links and images keep their addresses.  Only
    references cross the shuffle to the address book, so a much used target is split like any other
    large key of a join.
    """
    cfg = site.config
    refs = link_inventory(site, texts).where("kind = 'internal'").select("source", "item_id", "tag", "url", "relative").distinct()
    article = linked_article(F.col("relative"))
    refs = refs.withColumn("key", F.when(F.col("tag") == "img", F.concat(F.lit("img "), file_key(absolute_url(F.col("url"), cfg.site_url))))
                           .otherwise(F.coalesce(F.concat(F.lit("article "), article), F.concat(F.lit("a "), "relative"))))
    targets = refs.join(book, "key").groupBy("source", "item_id").agg(F.map_from_entries(
        F.collect_list(F.struct(F.concat("tag", F.lit(" "), "url"), "target"))).alias("targets"))

    def target(tag: str, url: Column) -> Column:
        return F.try_element_at(F.col("targets"), F.concat(F.lit(f"{tag} "), url))

    def href(url: Column) -> Column:
        return F.struct((link_kind(url, cfg.site_authority) == "internal").alias("keep"), target("a", url).alias("url"))

    def source(url: Column) -> Column:
        kept = F.when(link_kind(url, cfg.site_authority) == "internal", absolute_url(url, cfg.site_url)).otherwise(url)
        return F.struct(F.lit(True).alias("keep"), F.coalesce(target("img", url), kept).alias("url"),
                        F.lit(cfg.image_class).alias("css_class"))

    changed = F.array_join(rewrite_link_segments(tag_segments(F.col("html")), href, source), "")
    return texts.join(targets, ["source", "item_id"], "left").select(
        "source", "item_id", F.when(F.col("html").rlike(r"(?i)<(a|img)\s"), changed).otherwise(F.col("html")).alias("html"))
