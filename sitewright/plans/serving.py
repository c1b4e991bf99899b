"""Serving migrated content: redirect lookup before routing, traffic reports, language
visibility of pages, tags and forum posts, forum language fallback, and new redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.plans.articles import article_languages, article_targets, tag_links
from sitewright.functions.text import trim_space
from sitewright.plans.site import Site


# ---------------------------------------------------------------- redirects

def redirect_index(redirects: DataFrame) -> DataFrame:
    """Active redirects, one per (website_id, url_from): the smallest redirect id.

    Aggregated before the join, so the lookup side has unique keys and a hot path on the
    request side only ever meets one redirect row.
    """
    best = F.min_by(F.struct("id", "redirect_type", "url_to"), "id").alias("r")
    return redirects.where(F.col("active")).groupBy("website_id", "url_from").agg(best).select(
        "website_id", F.col("url_from").alias("path"), F.col("r.id").alias("redirect_id"),
        F.col("r.redirect_type").try_cast("int").alias("status"),
        F.col("r.url_to").alias("location"))


def lookup_redirects(requests: DataFrame, redirects: DataFrame) -> DataFrame:
    """Every request with the redirect that applies to its exact path on its website."""
    return requests.join(redirect_index(redirects), ["website_id", "path"], "left").select(
        F.col("id").alias("request_id"), "ts", "path", "redirect_id", "status", "location",
        "session_id")


def redirect_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged request looked up in the site's redirects before routing."""
    site = Site(spark, root)
    return lookup_redirects(site.table("request_log"), site.table("site_redirects")) \
        .drop("session_id")


def redirect_hit_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests split into redirected, permanent, not-found and unmatched."""
    site = Site(spark, root)
    hits = lookup_redirects(site.table("request_log"), site.table("site_redirects"))
    status = F.col("status")
    return hits.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status.isNotNull() & (status != 404), 1)).alias("redirected"),
        F.count(F.when(status == 301, 1)).alias("permanent"),
        F.count(F.when(status == 404, 1)).alias("not_found"),
        F.count(F.when(status.isNull(), 1)).alias("unmatched"),
        F.count_distinct("path").alias("distinct_paths"))


def top_unredirected_paths(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k request paths with the most requests that found no redirect."""
    site = Site(spark, root)
    misses = lookup_redirects(site.table("request_log"), site.table("site_redirects")) \
        .where(F.col("status").isNull())
    per_path = misses.groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("session_id").alias("sessions"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    # A top-k report: each partition keeps its k best before the final merge.
    top = per_path.orderBy(F.desc("requests"), F.asc("path")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("requests"), F.asc("path"))).cast("int"))
    return ranked.select("rank", "path", "requests", "sessions", "first_seen", "last_seen")


def redirects_to_create(url_map: DataFrame, redirects: DataFrame) -> DataFrame:
    """url_map(seq, from_url, to_url, redirect) → one 301 per old URL flagged as a redirect
    that has no redirect yet (any website, active or not); the smallest seq wins."""
    pairs = url_map.where(F.col("redirect") & F.col("from_url").isNotNull() &
                          (F.col("from_url") != "") & F.col("to_url").isNotNull() &
                          (F.col("to_url") != ""))
    existing = redirects.select(F.col("url_from").alias("from_url")).where(
        F.col("from_url").isNotNull())
    fresh = pairs.join(existing, "from_url", "left_anti")
    return fresh.groupBy(F.col("from_url").alias("url_from")).agg(
        F.min_by("to_url", "seq").alias("url_to")).select(
        "url_from", "url_to", F.lit("301").alias("type"))


def append_redirects(spark: SparkSession, new: DataFrame, redirects_path: str,
                     website_id: int, run_id: int) -> None:
    """Append new redirects to the redirect table at ``redirects_path``.

    Ids continue after the table's largest id; a rerun finds every URL already present and
    appends nothing.
    """
    from sitewright.operators.ids import assign_dense_ids
    from sitewright.sources.tables import schema_of

    current = spark.read.schema(schema_of("site_redirects")).parquet(redirects_path)
    start = current.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    # Ids follow a hash of the URL: deterministic, and spread evenly for the range cut.
    keyed = new.join(current.select("url_from"), "url_from", "left_anti") \
        .withColumn("_order", F.xxhash64("url_from"))
    numbered = assign_dense_ids(keyed, "_order", start, "id")
    numbered.select("id", F.lit(website_id).cast("bigint").alias("website_id"), "url_from",
                    "url_to", F.col("type").alias("redirect_type"), F.lit(True).alias("active"),
                    F.current_timestamp().cast("timestamp_ntz").alias("create_date"),
                    F.lit(run_id).cast("bigint").alias("migration_id")) \
        .write.mode("append").parquet(redirects_path)


# ---------------------------------------------------------------- visibility

def visible(df: DataFrame, lang: str, column: str = "lang") -> DataFrame:
    """Rows without a language or in exactly ``lang``."""
    return df.where(F.col(column).isNull() | (F.col(column) == lang))


def visible_pages(spark: SparkSession, root: str, lang: str = "de_AT",
                  config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Migrated pages visible to a visitor browsing in ``lang``."""
    site = Site(spark, root, config)
    pages = article_targets(site).where(F.col("target") == "page").select("article_id")
    langs = article_languages(site).select("article_id", "lang")
    return visible(pages.join(langs, "article_id", "left"), lang)


def visible_tags(spark: SparkSession, root: str, lang: str = "fr_FR",
                 config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Blog tags (by trimmed name) with at least one blog post visible in ``lang``."""
    site = Site(spark, root, config)
    posts = article_targets(site).where(F.col("target") == "blog").select("article_id")
    shown = visible(posts.join(article_languages(site).select("article_id", "lang"),
                               "article_id", "left"), lang).select("article_id")
    tags = site.table("cms_tags").select(F.col("id").alias("tag_id"),
                                         trim_space(F.col("title")).alias("tag_name"))
    linked = tag_links(site).join(shown, "article_id", "left_semi").join(tags, "tag_id")
    return linked.groupBy("tag_name").agg(F.count_distinct("article_id").alias("posts"))


def visible_forum_posts(site: Site, categories: DataFrame, lang: str) -> DataFrame:
    from sitewright.plans.forum import discussion_languages

    return visible(discussion_languages(site, categories), lang)


def forum_fallback(requests: DataFrame, forums: DataFrame) -> DataFrame:
    """requests(id, forum_id, lang, path) × forums(forum_id, lang) → served forum and status.

    A forum whose language is unset or equals the request's is served; otherwise the
    smallest forum id in the request's language, else not found.  A question request served
    by another forum shows that forum's question list.
    """
    first_by_lang = forums.where(F.col("lang").isNotNull()).groupBy("lang").agg(
        F.min("forum_id").alias("fallback_id"))
    reqs = requests.where(F.col("forum_id").isNotNull()).select(
        F.col("id").alias("request_id"), "forum_id", "lang", "path")
    joined = reqs.join(forums.select("forum_id", F.col("lang").alias("forum_lang")), "forum_id",
                       "left").join(first_by_lang, "lang", "left")
    fits = F.col("forum_lang").isNull() | (F.col("forum_lang") == F.col("lang"))
    served = F.when(fits, F.col("forum_id")).otherwise(F.col("fallback_id"))
    status = F.when(served.isNull(), F.lit(404)).otherwise(F.lit(200))
    question = F.col("path").contains("/question/")
    return joined.select(
        "request_id", "forum_id", served.alias("served_forum_id"), status.cast("int").alias("status"),
        (question & served.isNotNull() & (served != F.col("forum_id"))).alias("shows_list"))


_REDIRECTED_SQL = """
with r as (
  select website_id, url_from, id as redirect_id, try_cast(redirect_type as integer) as status,
         url_to as location,
         row_number() over (partition by website_id, url_from order by id) as rn
  from site_redirects where active),
hits as (
  select l.id as request_id, l.ts, l.path, r.redirect_id, r.status, r.location, l.session_id
  from request_log l left join r on r.rn = 1 and r.website_id = l.website_id
   and r.url_from = l.path)
"""

# What redirect_requests returns, as one SQL statement over the source tables.
REDIRECT_REQUESTS_SQL = _REDIRECTED_SQL + \
    "select request_id, ts, path, redirect_id, status, location from hits"

# What the streaming lookup holds once drained: the batch lookup without the redirect id.
REDIRECT_REQUEST_STREAM_SQL = _REDIRECTED_SQL + \
    "select request_id, ts, path, status, location from hits"

# What redirect_hit_report returns.
REDIRECT_HIT_REPORT_SQL = _REDIRECTED_SQL + """
select cast(ts as date) as day, count(*) as requests,
       count(*) filter (where status is not null and status <> 404) as redirected,
       count(*) filter (where status = 301) as permanent,
       count(*) filter (where status = 404) as not_found,
       count(*) filter (where status is null) as unmatched,
       count(distinct path) as distinct_paths
from hits group by 1
"""

# What top_unredirected_paths returns (k = 50).
TOP_UNREDIRECTED_PATHS_SQL = _REDIRECTED_SQL + """
select cast(row_number() over (order by requests desc, path) as integer) as rank, *
from (select path, count(*) as requests, count(distinct session_id) as sessions,
             min(ts) as first_seen, max(ts) as last_seen
      from hits where status is null group by path
      order by requests desc, path limit 50)
"""
