"""Bodies of migrated content: link inventory, old article links, sanitising, files to fetch,
URL map, link and image rewriting, and the finishing step with new redirects.

Links are exploded out of the bodies (one row per reference), looked up by equi-joins and
regrouped per body; a body crosses the shuffle once, when its link map is joined back to it.
No body or link list passes through the driver.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.functions.html import embed_video as embed_video_of
from sitewright.functions.html import link_references, rewrite_link_segments, sanitise, tag_segments
from sitewright.functions.params import article_intro_image as article_image_of
from sitewright.functions.params import blog_intro_image as blog_image_of
from sitewright.functions.urls import (absolute_url, host, last_segment, link_kind, query_params,
                                       relative_url, url_path)
from sitewright.operators.ids import assign_dense_ids
from sitewright.operators.matching import provenance_map, untracked
from sitewright.plans.articles import (_ARTICLE_SEF_CTES, ARTICLE_INTRO_IMAGE_SQL,
                                      ARTICLE_SEF_URL_SQL, CLASSIFY_ARTICLES_SQL, PAGE_URL_SQL,
                                      article_languages, article_sef_urls, article_targets,
                                      page_urls)
from sitewright.plans.blog import (BLOG_INTRO_IMAGE_SQL, BLOG_POST_URL_SQL, EASYBLOG_URLS_SQL,
                                  blog_post_urls, destination_post_url, easyblog_url_rows)
from sitewright.plans.forum import forum_post_urls
from sitewright.plans.serving import redirects_to_create
from sitewright.plans.site import Site


def content_bodies(site: Site, with_posts: bool = False) -> DataFrame:
    """source ('intro' | 'full' | 'blog' | 'post'), item_id, html."""
    arts = site.table("cms_content")
    out = arts.select(F.lit("intro").alias("source"), F.col("id").alias("item_id"),
                      F.col("introtext").alias("html")).unionByName(
        arts.select(F.lit("full").alias("source"), F.col("id").alias("item_id"),
                    F.col("fulltext").alias("html"))).unionByName(
        site.table("blog_entries").select(F.lit("blog").alias("source"),
                                          F.col("id").alias("item_id"),
                                          F.col("content").alias("html")))
    if with_posts:
        out = out.unionByName(site.table("discuss_posts").select(
            F.lit("post").alias("source"), F.col("id").alias("item_id"),
            F.col("content").alias("html")))
    return out


# ---------------------------------------------------------------- inventory

def link_inventory(site: Site, bodies: DataFrame | None = None) -> DataFrame:
    bodies = content_bodies(site) if bodies is None else bodies
    refs = bodies.select("source", "item_id",
                         F.posexplode(link_references(F.col("html"))).alias("pos", "ref"))
    url = F.col("ref.url")
    kind = link_kind(url, site.config.site_authority)
    return refs.select("source", "item_id", F.col("pos").cast("int").alias("pos"),
                       F.col("ref.tag").alias("tag"), url.alias("url"), kind.alias("kind"),
                       F.when(kind == "internal", relative_url(url)).alias("relative"))


def body_link_inventory(spark: SparkSession, root: str,
                        config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every link and image reference in article and blog bodies, classified."""
    return link_inventory(Site(spark, root, config))


def article_link_targets(site: Site, relatives: DataFrame) -> DataFrame:
    """relatives(relative) → relative, article_id, new_url for old article links.

    Only '/index.php?…' links are looked at; ``option=com_content&view=article&id=N[:slug]``
    naming an existing article gives that article's friendly URL, anything else the link
    itself.
    """
    links = relatives.where(url_path(F.col("relative")).isin("/index.php", "index.php")).distinct()
    params = query_params(F.col("relative"), unescape_amp=True)
    head = F.substring_index(params["id"], ":", 1)
    wanted = (params["option"] == "com_content") & (params["view"] == "article") & \
        head.rlike(r"^[0-9]+$")
    parsed = links.select("relative", F.when(wanted, head.try_cast("bigint")).alias("_id"))
    arts = site.table("cms_content").select(F.col("id").alias("_id"), F.lit(True).alias("_hit"))
    sef = article_sef_urls(site).select(F.col("article_id").alias("_id"),
                                        F.col("url").alias("_sef"))
    joined = parsed.join(arts, "_id", "left").join(sef, "_id", "left")
    hit = F.col("_hit").isNotNull()
    return joined.select("relative", F.when(hit, F.col("_id")).alias("article_id"),
                         F.when(hit, F.col("_sef")).otherwise(F.col("relative")).alias("new_url"))


def link_to_sef(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Old 'index.php?option=com_content&view=article&id=N' links → friendly URLs."""
    site = Site(spark, root, config)
    internal = link_inventory(site).where(F.col("kind") == "internal").select("relative")
    return article_link_targets(site, internal)


# ---------------------------------------------------------------- sanitising

def sanitise_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Bodies without scripts, styles, comments and event-handler attributes."""
    bodies = content_bodies(Site(spark, root))
    clean = sanitise(F.col("html"))
    return bodies.select("source", "item_id", clean["html"].alias("html"),
                         clean["removed"].alias("removed"))


# ---------------------------------------------------------------- files

def manifest(site: Site) -> DataFrame:
    """Distinct old-site file URLs referenced by images in bodies and intro images."""
    cfg = site.config
    imgs = link_inventory(site).where((F.col("kind") == "internal") & (F.col("tag") == "img")) \
        .select(F.col("url").alias("ref"))
    intro = site.table("cms_content").select(article_image_of(F.col("images")).alias("ref"))
    blog = site.table("blog_entries").select(blog_image_of(F.col("image")).alias("ref"))
    refs = imgs.unionByName(intro).unionByName(blog).where(F.col("ref").isNotNull())
    absolute = refs.select(absolute_url(F.col("ref"), cfg.site_url).alias("url"))
    site_host = cfg.site_authority.split(":", 1)[0]
    own = absolute.where(host(F.col("url")) == site_host)
    return own.groupBy("url").agg(F.count(F.lit(1)).alias("refs")) \
        .select("url", "refs", last_segment(F.col("url")).alias("file_name"))


def fetch_manifest(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Old-site file URLs to fetch once before migration, with reference counts."""
    return manifest(Site(spark, root, config))


def mirrored_files(site: Site, mirror: str | None) -> DataFrame:
    """url, data (base64) of the old site's files: from the table ``site_files``, or from a
    folder ``mirror`` laid out as ``<host>/<path>``, on any storage that Spark reads."""
    if mirror is None:
        return site.table("site_files").groupBy("url").agg(
            F.base64(F.min_by("content", "id")).alias("data"))
    files = site.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(mirror)
    base = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", mirror).rstrip("/") + "/"
    rel = F.expr("substring(path, locate(base, path) + length(base))")
    files = files.withColumn("base", F.lit(base))
    return files.select(F.concat(F.lit("http://"), rel).alias("url"),
                        F.base64("content").alias("data"))


def fetched_files(site: Site, mirror: str | None) -> DataFrame:
    """Manifest URLs with their bytes (null when the file could not be fetched), and the
    attachment id a fetched file gets, after the ids of earlier runs."""
    files = mirrored_files(site, mirror)
    rows = manifest(site).join(files, "url", "left")
    existing = site.table("migration_tracks").where(F.col("target_model") == "ir.attachment") \
        .agg(F.coalesce(F.max("target_id"), F.lit(0))).scalar()
    # Ids follow a hash of the URL: deterministic and independent of partitioning.
    got = assign_dense_ids(rows.where(F.col("data").isNotNull())
                           .withColumn("_order", F.xxhash64("url")), "_order", existing,
                           "attachment_id").select("url", "attachment_id")
    return rows.join(got, "url", "left").select("url", "file_name", "refs", "data", "attachment_id")


def fetch_file_bytes(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG,
                     mirror: str | None = None) -> DataFrame:
    """Bytes of every manifest URL, base64, from a mirror of the old site.

    The mirror is the table ``site_files``, or a folder given as ``mirror``.  A file it lacks has
    null data, which the later steps treat as "not migrated".
    """
    site = Site(spark, root, config)
    return fetched_files(site, mirror)


# ---------------------------------------------------------------- URL map

def _seq(kind: int, item: Column) -> Column:
    """Insertion order of URL-map rows: pages, then blog posts, then forum questions."""
    return F.lit(kind).cast("bigint") * F.lit(1 << 40) + item


def url_map(site: Site, categories: DataFrame | None = None) -> DataFrame:
    """seq, kind, from_url (old site), to_url (destination), redirect.

    Pages: every article the rules send to pages (its destination URL needs no id).  Blog
    posts and forum questions: those migrated earlier, whose destination ids are known; the
    questions need the discussion categories for their old URLs.
    """
    def build() -> DataFrame:
        pages = article_targets(site).where(F.col("target") == "page").select("article_id") \
            .join(article_sef_urls(site).withColumnRenamed("url", "old_url"), "article_id") \
            .join(page_urls(site), "article_id")
        rows = pages.select(_seq(1, F.col("article_id")).alias("seq"), F.lit("page").alias("kind"),
                            F.col("old_url").alias("from_url"), F.col("sef_url").alias("to_url"),
                            F.lit(True).alias("redirect"))
        posts = blog_post_urls(site).join(
            easyblog_url_rows(site).withColumnRenamed("url", "plain"), "entry_id")
        for col, flag in (("plain", False), ("sef_url", True)):
            rows = rows.unionByName(posts.select(
                _seq(2, F.col("entry_id")).alias("seq"), F.lit("blog").alias("kind"),
                F.col(col).alias("from_url"), F.col("url").alias("to_url"),
                F.lit(flag).alias("redirect")))
        if categories is not None:
            from sitewright.plans.forum import discussion_urls

            old = discussion_urls(site, categories).withColumnRenamed("post_id", "source_post_id")
            questions = forum_post_urls(site).where(F.col("url").isNotNull()) \
                .join(old.withColumnRenamed("url", "old_url"), "source_post_id")
            rows = rows.unionByName(questions.select(
                _seq(3, F.col("source_post_id")).alias("seq"), F.lit("question").alias("kind"),
                F.col("old_url").alias("from_url"), F.col("url").alias("to_url"),
                F.lit(True).alias("redirect")))
        return rows.where(F.col("from_url").isNotNull() & (F.col("from_url") != "") &
                          F.col("to_url").isNotNull() & (F.col("to_url") != ""))
    return site.memo(f"url_map-{categories is not None}", build)


def url_map_rows(spark: SparkSession, root: str,
                 config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Old-to-new URL pairs of pages and already migrated blog posts, with redirect flags."""
    return url_map(Site(spark, root, config))


# ---------------------------------------------------------------- rewriting

def article_addresses(site: Site) -> DataFrame:
    """article_id, address: where each migrated article is on the new site, as a page or as a blog
    post that an earlier run tracked."""
    cfg, table = site.config, site.source_table("content")
    pages = page_urls(site).join(article_targets(site).where("target = 'page'"), "article_id", "left_semi") \
        .select("article_id", F.col("sef_url").alias("address"))
    posts = provenance_map(site.table("migration_tracks"), cfg.site_url, table, "blog.post") \
        .select(F.col("record_id").alias("article_id"), F.col("target_id").alias("post_id"))
    texts = site.table("cms_content").select(F.col("id").alias("article_id"), "title") \
        .join(article_languages(site).select("article_id", "lang"), "article_id", "left")
    address = destination_post_url(F.col("title"), F.col("post_id"), F.col("lang"), cfg)
    return pages.unionByName(posts.join(pages, "article_id", "left_anti").join(texts, "article_id")
                             .select("article_id", address.alias("address")))


def href_targets(site: Site, bodies: DataFrame, urls: DataFrame) -> DataFrame:
    """source, item_id → map(href → new URL or null) for the internal links of each body.

    A link that names an article by its id leads to that article's new address.  Any other is
    looked up in the URL map (first pair by seq), old article links by the article's friendly
    URL.  A link that neither finds loses its target.
    """
    links = link_inventory(site, bodies).where((F.col("tag") == "a") & (F.col("kind") == "internal")) \
        .select("source", "item_id", "url", "relative").distinct()
    sef = article_link_targets(site, links.select("relative"))
    first = urls.groupBy(F.col("from_url").alias("lookup")).agg(
        F.min_by("to_url", "seq").alias("to_url"))
    resolved = links.join(sef, "relative", "left") \
        .withColumn("lookup", F.coalesce(F.col("new_url"), F.col("relative"))) \
        .join(first, "lookup", "left").join(article_addresses(site), "article_id", "left") \
        .withColumn("to_url", F.coalesce("address", "to_url"))
    return resolved.groupBy("source", "item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("url", "to_url"))).alias("href_map"))


def image_targets(site: Site, bodies: DataFrame, files: DataFrame) -> DataFrame:
    """source, item_id → map(src → migrated image URL) for internal images whose file was
    fetched."""
    cfg = site.config
    imgs = link_inventory(site, bodies).where((F.col("tag") == "img") & (F.col("kind") == "internal")) \
        .select("source", "item_id", "url").distinct() \
        .withColumn("abs", absolute_url(F.col("url"), cfg.site_url))
    got = files.where(F.col("attachment_id").isNotNull()).select(
        F.col("url").alias("abs"), F.concat(F.lit("/web/image/"), F.col("attachment_id").cast("string"),
                                            F.lit("/"), F.col("file_name")).alias("image_url"))
    return imgs.join(got, "abs").groupBy("source", "item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("url", "image_url"))).alias("src_map"))


def rewrite(site: Site, bodies: DataFrame, urls: DataFrame | None = None,
            files: DataFrame | None = None) -> DataFrame:
    """Bodies with internal hrefs rewritten through the URL map (or removed) and, when
    ``files`` is given, internal images pointed at their migrated copies with the image
    class; external images keep their URL and get the class."""
    cfg = site.config
    out = bodies
    if urls is not None:
        out = out.join(href_targets(site, bodies, urls), ["source", "item_id"], "left")
    else:
        out = out.withColumn("href_map", F.lit(None).cast("map<string,string>"))
    if files is not None:
        out = out.join(image_targets(site, bodies, files), ["source", "item_id"], "left")
    else:
        out = out.withColumn("src_map", F.lit(None).cast("map<string,string>"))

    def new_href(url: Column) -> Column:
        # Links are only looked at when a URL map is given; an image-only pass keeps them.
        internal = (link_kind(url, cfg.site_authority) == "internal") & F.lit(urls is not None)
        return F.struct(internal.alias("keep"),
                        F.element_at(F.coalesce("href_map", F.create_map()), url).alias("url"))

    def new_src(url: Column) -> Column:
        kind = link_kind(url, cfg.site_authority)
        migrated = F.element_at(F.coalesce("src_map", F.create_map()), url)
        target = F.when(kind == "external", url).otherwise(migrated)
        return F.struct(F.lit(files is not None).alias("keep"), target.alias("url"),
                        F.lit(cfg.image_class).alias("css_class"))

    segments = rewrite_link_segments(tag_segments(F.col("html")), new_href,
                                     new_src if files is not None else None)
    has_refs = F.col("html").rlike(r"(?i)<(a|img)\s")
    html = F.when(has_refs, F.array_join(segments, "")).otherwise(F.col("html"))
    return out.select("source", "item_id", html.alias("html"))


def rewrite_hrefs(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Article, blog and forum bodies with internal links rewritten to their new URLs."""
    site = Site(spark, root, config)
    bodies = content_bodies(site, with_posts=True)
    return rewrite(site, bodies, urls=url_map(site))


def rewrite_images(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG,
                   mirror: str | None = None) -> DataFrame:
    """Article and blog bodies with internal images pointed at migrated file copies."""
    site = Site(spark, root, config)
    files = fetched_files(site, mirror)
    return rewrite(site, content_bodies(site), files=files)


# Blog post markup: the intro image centred in a paragraph of its own above the text, and the
# whole body inside a text-block section with a container.
BLOG_INTRO_IMAGE_BLOCK = '<p><img src="{src}" class="d-block mx-auto {css}"/></p>'
BLOG_SECTION_HEAD = '<section class="s_text_block"><div class="container">'
BLOG_SECTION_TAIL = "</div></section>"


def blog_post_body_rows(site: Site, mirror: str | None) -> DataFrame:
    """entry_id, intro_image, body for every blog entry no earlier run migrated: its intro and
    content, with video embeds converted."""
    entries = untracked(site.table("blog_entries").withColumnRenamed("id", "entry_id"),
                        "entry_id", site.table("migration_tracks"), site.config.site_url,
                        site.source_table("easyblog_post"), "blog.post")
    text = F.concat(F.coalesce("intro", F.lit("")), F.coalesce("content", F.lit("")))
    converted = embed_video_of(text, site.config.video_host_suffix)["content"]
    return finished_posts(site, mirror, "blog", entries.select(
        "entry_id", converted.alias("text"), blog_image_of(F.col("image")).alias("ref")))


def finished_posts(site: Site, mirror: str | None, source: str, entries: DataFrame) -> DataFrame:
    """entries(entry_id, text, ref) → entry_id, intro_image, body.

    The text is sanitised, and its internal images point at their migrated copies.  The intro
    image ``ref`` goes above the text when its file was fetched (an external one keeps its URL);
    the result sits in the text-block section.
    """
    cfg = site.config
    texts = entries.select(F.lit(source).alias("source"), F.col("entry_id").alias("item_id"),
                           sanitise(F.col("text"))["html"].alias("html"))
    files = fetched_files(site, mirror).select("url", "file_name", "attachment_id")
    migrated = rewrite(site, texts, files=files) \
        .select(F.col("item_id").alias("entry_id"), F.col("html").alias("text"))
    intro = entries.select("entry_id", "ref").where(F.col("ref").isNotNull())
    copies = files.where(F.col("attachment_id").isNotNull()).select(
        F.col("url").alias("abs"),
        F.concat(F.lit("/web/image/"), F.col("attachment_id").cast("string"), F.lit("/"),
                 F.col("file_name")).alias("copy"))
    intro_src = intro.withColumn("abs", absolute_url(F.col("ref"), cfg.site_url)) \
        .join(copies, "abs", "left") \
        .select("entry_id", F.when(link_kind(F.col("ref"), cfg.site_authority) == "external",
                                   F.col("ref")).otherwise(F.col("copy")).alias("intro_image"))
    src_before, src_after = BLOG_INTRO_IMAGE_BLOCK.split("{src}")
    block = F.concat(F.lit(src_before), F.col("intro_image"),
                     F.lit(src_after.replace("{css}", cfg.image_class)))
    body = F.concat(F.lit(BLOG_SECTION_HEAD), F.coalesce(block, F.lit("")),
                    F.coalesce(F.col("text"), F.lit("")), F.lit(BLOG_SECTION_TAIL))
    return migrated.join(intro_src, "entry_id", "left") \
        .select("entry_id", "intro_image", body.alias("body"))


def blog_post_bodies(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG,
                     mirror: str | None = None) -> DataFrame:
    """Bodies of the blog posts made from blog entries, with migrated images; files come from
    a mirror of the old site, as for ``fetch_file_bytes``."""
    site = Site(spark, root, config)
    return blog_post_body_rows(site, mirror)


class Finished(NamedTuple):
    bodies: DataFrame
    redirects: DataFrame


def finish(site: Site, categories: DataFrame | None = None) -> Finished:
    """Links of every body rewritten, and the 301s still missing."""
    urls = url_map(site, categories)
    return Finished(rewrite(site, content_bodies(site, with_posts=True), urls=urls),
                    redirects_to_create(urls, site.table("site_redirects")))


def finish_links_and_redirects(spark: SparkSession, root: str,
                               config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """What the finishing step writes: bodies with their links rewritten (``source``, ``item_id``,
    ``html``), and the 301s still missing (``source`` 'redirect', ``url_from``, ``url_to``)."""
    done = finish(Site(spark, root, config))
    return done.bodies.unionByName(done.redirects.select(F.lit("redirect").alias("source"), "url_from", "url_to"),
                                   allowMissingColumns=True)


# ---------------------------------------------------------------- SQL statements
# What body_link_inventory returns.  Text with a '%' not starting a two-digit hex escape is
# not decoded at all, as the query keeps text whose escapes do not decode.
_BODIES_SQL = """bodies as (
  select 'intro' as source, id as item_id, introtext as html from cms_content
  union all select 'full', id, fulltext from cms_content
  union all select 'blog', id, content from blog_entries)"""

_LINK_INVENTORY_CTES = _BODIES_SQL + """,
inv_found as (
  select source, item_id,
         regexp_extract_all(html, '(?i)<a\\s(?:[^>]*?\\s)?href="[^"]*"|<img\\s(?:[^>]*?\\s)?src="[^"]*"')
           as m
  from bodies),
inv_refs as (select source, item_id, unnest(m) as ref, unnest(generate_series(0, len(m) - 1)) as pos
             from inv_found),
inv_parts as (select source, item_id, cast(pos as integer) as pos,
                     lower(regexp_extract(ref, '^<([A-Za-z]+)', 1)) as tag,
                     regexp_extract(ref, '"([^"]*)"$', 1) as url
              from inv_refs),
inv_kinds as (
  select *,
         case when starts_with(url, 'mailto:') then 'mail'
              when starts_with(url, '#') then 'fragment'
              when regexp_matches(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//')
                   and lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1))
                       <> 'old.example.org' then 'external'
              else 'internal' end as kind,
         regexp_replace(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//[^/?#]*', '') as bare
  from inv_parts),
inv_decoded as (
  select *,
         case when not contains(bare, '%') then bare
              when regexp_matches(bare, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
                then bare
              else coalesce(try(url_decode(bare)), bare) end as decoded
  from inv_kinds),
inventory as (
  select source, item_id, pos, tag, url, kind,
         case when kind = 'internal' then
           case when starts_with(decoded, '/') then decoded else '/' || decoded end end as relative
  from inv_decoded)"""

BODY_LINK_INVENTORY_SQL = "with " + _LINK_INVENTORY_CTES + \
    " select source, item_id, pos, tag, url, kind, relative from inventory"

# What link_to_sef returns: distinct internal '/index.php?…' links, the article named by
# option=com_content&view=article&id=N[:…] (last repeat of a name wins) giving its friendly URL.
LINK_TO_SEF_SQL = f"""with recursive {_ARTICLE_SEF_CTES},
{_LINK_INVENTORY_CTES},
links as (select distinct relative from inventory
          where kind = 'internal' and split_part(relative, '?', 1) in ('/index.php', 'index.php')),
q as (select relative,
             list_filter(string_split(replace(case when strpos(relative, '?') > 0
                                                   then substr(relative, strpos(relative, '?') + 1)
                                                   else '' end, '&amp;', '&'), '&'),
                         lambda x: strpos(x, '=') > 0) as parts
      from links),
v as (select relative,
             substr(list_reverse(list_filter(parts, lambda x: split_part(x, '=', 1) = 'option'))[1],
                    length('option=') + 1) as opt,
             substr(list_reverse(list_filter(parts, lambda x: split_part(x, '=', 1) = 'view'))[1],
                    length('view=') + 1) as vw,
             split_part(substr(list_reverse(list_filter(parts, lambda x: split_part(x, '=', 1) = 'id'))[1],
                               length('id=') + 1), ':', 1) as head
      from q),
ids as (select relative,
               case when opt = 'com_content' and vw = 'article' and regexp_matches(head, '^[0-9]+$')
                    then try_cast(head as bigint) end as wanted
        from v)
select i.relative, a.id as article_id,
       case when a.id is not null then s.url else i.relative end as new_url
from ids i left join cms_content a on a.id = i.wanted left join sef s on s.article_id = a.id"""

# What fetch_manifest returns: internal images of bodies and the intro images, made absolute
# against the old site, kept when their host is the old site's.
FETCH_MANIFEST_SQL = "with " + _LINK_INVENTORY_CTES + """,
cands as (
  select url as ref from inventory where kind = 'internal' and tag = 'img'
  union all select url from (""" + ARTICLE_INTRO_IMAGE_SQL + """) where url is not null
  union all select url from (""" + BLOG_INTRO_IMAGE_SQL + """) where url is not null),
absolute as (
  select case when regexp_matches(ref, '^[A-Za-z][A-Za-z0-9+.\\-]*:') then ref
              when starts_with(ref, '//') then 'http:' || ref
              when starts_with(ref, '/') then 'http://old.example.org' || ref
              else 'http://old.example.org/' || ref end as url
  from cands)
select url, count(*) as refs, regexp_extract(url, '([^/]*)$', 1) as file_name
from absolute
where regexp_matches(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//')
  and lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)', 1))
      = 'old.example.org'
group by url"""

# What url_map_rows returns: pages (old friendly URL → destination page URL) and blog entries
# migrated earlier (plain URL without redirect, friendly URL with one → blog post URL).
URL_MAP_ROWS_SQL = f"""
with pages as (
  select c.article_id, s.url as old_url, p.sef_url
  from ({CLASSIFY_ARTICLES_SQL}) c
  join ({ARTICLE_SEF_URL_SQL}) s on s.article_id = c.article_id
  join ({PAGE_URL_SQL}) p on p.article_id = c.article_id
  where c.target = 'page'),
posts as (
  select b.entry_id, b.url as to_url, e.url as plain, e.sef_url
  from ({BLOG_POST_URL_SQL}) b join ({EASYBLOG_URLS_SQL}) e on e.entry_id = b.entry_id),
rows as (
  select (1::bigint << 40) + article_id as seq, 'page' as kind, old_url as from_url,
         sef_url as to_url, true as redirect from pages
  union all
  select (2::bigint << 40) + entry_id, 'blog', plain, to_url, false from posts
  union all
  select (2::bigint << 40) + entry_id, 'blog', sef_url, to_url, true from posts)
select seq, kind, from_url, to_url, redirect from rows
where coalesce(from_url, '') <> '' and coalesce(to_url, '') <> ''"""

# What sanitise_bodies returns: scripts, styles and comments removed one kind after the other,
# then on* attributes inside start tags; bodies with nothing removed stay identical.
_SCRIPT_RE = "(?is)<script\\b.*?</script>"
_STYLE_RE = "(?is)<style\\b.*?</style>"
_COMMENT_RE = "(?s)<!--.*?-->"
# Quotes doubled for the SQL literal.
_ON_ATTR_RE = "(?i)(\\s)on[^\\s=>/\"']*\\s*=(?:\"[^\"]*\"|'[^']*'|[^\\s>\"']*)".replace("'", "''")

SANITISE_BODIES_SQL = "with " + _BODIES_SQL + f""",
s1 as (select source, item_id, html, len(regexp_extract_all(html, '{_SCRIPT_RE}')) as n1,
              regexp_replace(html, '{_SCRIPT_RE}', '', 'g') as h1 from bodies),
s2 as (select *, len(regexp_extract_all(h1, '{_STYLE_RE}')) as n2,
              regexp_replace(h1, '{_STYLE_RE}', '', 'g') as h2 from s1),
s3 as (select *, len(regexp_extract_all(h2, '{_COMMENT_RE}')) as n3,
              regexp_replace(h2, '{_COMMENT_RE}', '', 'g') as h3 from s2),
s4 as (select *, list_filter(string_split(regexp_replace(h3, '(</?[A-Za-z][^>]*>)',
                                                         chr(1) || '\\1' || chr(1), 'g'), chr(1)),
                             lambda x: x <> '') as segs from s3),
s5 as (select *,
              list_transform(segs, lambda x: case when regexp_matches(x, '^<[A-Za-z]')
                  then regexp_replace(x, '{_ON_ATTR_RE}', '\\1', 'g') else x end) as cleaned,
              coalesce(list_sum(list_transform(segs, lambda x: case when regexp_matches(x, '^<[A-Za-z]')
                  then len(regexp_extract_all(x, '{_ON_ATTR_RE}')) else 0 end)), 0) as n4
       from s4)
select source, item_id,
       case when n1 + n2 + n3 + n4 > 0 then array_to_string(cleaned, '') else html end as html,
       cast(n1 + n2 + n3 + n4 as integer) as removed
from s5"""
