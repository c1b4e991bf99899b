"""Blog entries of the old site: language, old URLs, video embeds, destination blog posts,
and the serving side of blog posts (language visibility, counts, request gate)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.functions.html import embed_video as embed_video_of
from sitewright.functions.language import lookup_language
from sitewright.functions.params import blog_intro_image as blog_image_of
from sitewright.functions.text import slug
from sitewright.operators.matching import provenance_map, untracked
from sitewright.plans.articles import menu_targets
from sitewright.plans.authors import author_partners
from sitewright.plans.site import Site


def blog_intro_image(spark: SparkSession, root: str) -> DataFrame:
    """Site image path of every blog entry's image reference."""
    entries = Site(spark, root).table("blog_entries")
    return entries.select(F.col("id").alias("entry_id"), blog_image_of(F.col("image")).alias("url"))


def embed_video(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Blog bodies with video embeds of the configured host turned into player frames."""
    entries = Site(spark, root, config).table("blog_entries")
    out = embed_video_of(F.col("content"), config.video_host_suffix)
    return entries.select(F.col("id").alias("entry_id"), out["content"].alias("content"),
                          out["converted"].alias("converted"))


def blog_languages(site: Site) -> DataFrame:
    """entry_id, lang: own code, else the language of the first menu flagged as the blog."""
    def build() -> DataFrame:
        langs = site.config.languages
        blog_menu = menu_targets(site).where(F.col("easyblog")) \
            .agg(F.min_by("language", "menu_id").alias("l"))
        # One value for the whole table, planned as a scalar subquery (run once).
        fallback = lookup_language(blog_menu.scalar(), langs)
        entries = site.table("blog_entries")
        lang = F.coalesce(lookup_language(F.col("language"), langs), fallback)
        return entries.select(F.col("id").alias("entry_id"), lang.alias("lang"))
    return site.shared("blog_languages", build)


def blog_language(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Destination language of every blog entry."""
    return blog_languages(Site(spark, root, config))


def easyblog_url_rows(site: Site) -> DataFrame:
    entries = site.table("blog_entries").select(F.col("id").alias("entry_id"), "permalink")
    joined = entries.join(blog_languages(site), "entry_id", "left")
    prefix = F.when(F.col("lang").isNotNull(),
                    F.concat(F.lit("/"), F.substring("lang", 1, 2), F.lit("/blog"))) \
        .otherwise(F.lit("/blog"))
    return joined.select(
        "entry_id",
        F.concat(prefix, F.lit("?view=entry&id="), F.col("entry_id").cast("string")).alias("url"),
        F.concat(prefix, F.lit("/entry/"), F.col("permalink")).alias("sef_url"))


def easyblog_urls(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plain and friendly old-site URLs of every blog entry."""
    return easyblog_url_rows(Site(spark, root, config))


def visible_entries(site: Site, lang: str) -> DataFrame:
    """Entries a visitor browsing in ``lang`` sees: no language, or exactly that one."""
    langs = blog_languages(site)
    return langs.where(F.col("lang").isNull() | (F.col("lang") == lang))


def visible_blog_posts(spark: SparkSession, root: str, lang: str = "fr_FR",
                       config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Blog posts visible in a language (unpublished ones included)."""
    return visible_entries(Site(spark, root, config), lang)


def blog_counts_by_language(spark: SparkSession, root: str, lang: str = "fr_FR",
                            config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visible blog posts per publication year and published flag; filter before grouping."""
    site = Site(spark, root, config)
    entries = site.table("blog_entries").select(
        F.col("id").alias("entry_id"), F.coalesce("publish_up", "created").alias("post_date"),
        (F.col("published") == 1).alias("published"))
    visible = entries.join(visible_entries(site, lang).select("entry_id"), "entry_id", "left_semi")
    return visible.groupBy(F.year("post_date").cast("int").alias("year"), "published") \
        .agg(F.count(F.lit(1)).alias("posts"))


# Request paths of a single blog post: /blog/<blog>/post/<slug>-<entry id>.
POST_PATH = r"^/blog/(.*)/post/(.*)-([0-9]+)$"


def blog_post_gate(spark: SparkSession, root: str,
                   config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each blog-post request: 200 when the post exists and its language (if any) is the
    request's language, else 404.  Visitors are never designers."""
    site = Site(spark, root, config)
    reqs = site.table("request_log").where(F.col("path").rlike(POST_PATH)).select(
        F.col("id").alias("request_id"), "lang",
        F.regexp_extract("path", POST_PATH, 3).try_cast("bigint").alias("entry_id"))
    posts = blog_languages(site).select("entry_id", F.col("lang").alias("post_lang"),
                                        F.lit(True).alias("exists"))
    joined = reqs.join(posts, "entry_id", "left")
    wrong_lang = F.col("post_lang").isNotNull() & (
        F.col("lang").isNull() | (F.col("post_lang") != F.col("lang")))
    status = F.when(F.col("exists").isNull() | wrong_lang, F.lit(404)).otherwise(F.lit(200))
    return joined.select("request_id", "entry_id", status.cast("int").alias("status"))


def destination_post_url(title: Column, post_id: Column, lang: Column,
                         config: MigrationConfig) -> Column:
    """``[/lang]/blog/<blog slug>-<blog id>/post/<title slug>-<post id>`` on the new site."""
    path = F.concat(F.lit("/blog/"), slug(F.lit(config.destination_blog_name.lower())),
                    F.lit(f"-{config.destination_blog_id}"), F.lit("/post/"), slug(title),
                    F.lit("-"), post_id.cast("string"))
    return F.when(lang.isNotNull(), F.concat(F.lit("/"), lang, path)).otherwise(path)


def blog_post_urls(site: Site) -> DataFrame:
    cfg = site.config
    tracked = provenance_map(site.table("migration_tracks"), cfg.site_url,
                             site.source_table("easyblog_post"), "blog.post") \
        .select(F.col("record_id").alias("entry_id"), F.col("target_id").alias("post_id"))
    entries = site.table("blog_entries").select(F.col("id").alias("entry_id"), "title")
    joined = entries.join(tracked, "entry_id").join(blog_languages(site), "entry_id", "left")
    url = destination_post_url(F.col("title"), F.col("post_id"), F.col("lang"), cfg)
    return joined.select("entry_id", "post_id", url.alias("url"))


def blog_post_url(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Destination URL of every blog entry an earlier run migrated."""
    return blog_post_urls(Site(spark, root, config))


def blog_posts_from_entries(site: Site) -> DataFrame:
    cfg = site.config
    entries = untracked(site.table("blog_entries").withColumnRenamed("id", "entry_id"), "entry_id",
                        site.table("migration_tracks"), cfg.site_url,
                        site.source_table("easyblog_post"), "blog.post")
    authors = author_partners(site).withColumnRenamed("user_id", "created_by")
    embeds = embed_video_of(F.col("content"), cfg.video_host_suffix)
    rows = entries.join(authors, "created_by", "left") \
        .join(blog_languages(site), "entry_id", "left") \
        .join(easyblog_url_rows(site), "entry_id", "left")
    return rows.select(
        "entry_id", F.col("title").alias("name"),
        F.coalesce("partner_id", F.lit(cfg.default_partner_id)).cast("bigint")
        .alias("author_partner_id"),
        embeds["content"].alias("content"), blog_image_of(F.col("image")).alias("intro_image"),
        F.col("lang").alias("language"), (F.col("state") == 0).alias("active"),
        (F.col("published") == 1).alias("published"),
        F.coalesce("publish_up", "created").alias("post_date"), "url", "sef_url")


def migrate_blog_entries(spark: SparkSession, root: str,
                         config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """New destination blog posts from blog entries no earlier run migrated."""
    return blog_posts_from_entries(Site(spark, root, config))


def attach_blog_meta(entries: DataFrame, meta: DataFrame) -> DataFrame:
    """entries(entry_id, …) + meta_keywords, meta_description from meta rows of type 'post'.

    ``meta`` has (id, type, content_id, keywords, description); several 'post' rows for one
    entry: the one with the smallest id.
    """
    posts = meta.where(F.col("type") == "post").groupBy(F.col("content_id").alias("entry_id")) \
        .agg(F.min_by(F.struct("keywords", "description"), "id").alias("m"))
    return entries.join(posts, "entry_id", "left").select(
        *[c for c in entries.columns], F.col("m.keywords").alias("meta_keywords"),
        F.col("m.description").alias("meta_description"))


# ---------------------------------------------------------------- SQL statements
# What the blog queries return, each as one SQL statement over the source tables.

def _blog_language_sql() -> str:
    from sitewright.plans.articles import _MENU_TARGETS_SQL, _lookup_sql

    return "with " + _MENU_TARGETS_SQL + ", " + _lookup_sql(
        "select language as code from blog_entries union all select language from cms_menu") + """,
fb as (select arg_min(language, menu_id) as l from t where easyblog),
bl as (select b.id as entry_id, coalesce(lo.lang, lf.lang) as lang
       from blog_entries b left join lookup lo on lo.code = b.language
       left join fb on true left join lookup lf on lf.code = fb.l)"""


BLOG_INTRO_IMAGE_SQL = """
select id as entry_id,
       case when starts_with(image, 'shared/') then '/images/easyblog_shared/' || substr(image, 8)
            when starts_with(image, 'user:') then '/images/easyblog_images/' || substr(image, 6)
       end as url
from blog_entries"""

BLOG_LANGUAGE_SQL = _blog_language_sql() + " select entry_id, lang from bl"

EASYBLOG_URLS_SQL = _blog_language_sql() + """,
pre as (select entry_id, case when lang is not null then '/' || substr(lang, 1, 2) || '/blog'
                              else '/blog' end as p from bl)
select b.id as entry_id, p || '?view=entry&id=' || b.id as url, p || '/entry/' || b.permalink as sef_url
from blog_entries b join pre on pre.entry_id = b.id"""

VISIBLE_BLOG_POSTS_SQL = _blog_language_sql() + \
    " select entry_id, lang from bl where lang is null or lang = 'fr_FR'"

BLOG_COUNTS_BY_LANGUAGE_SQL = _blog_language_sql() + """
select cast(year(coalesce(b.publish_up, b.created)) as integer) as year,
       (b.published = 1) as published, count(*) as posts
from blog_entries b join bl on bl.entry_id = b.id
where bl.lang is null or bl.lang = 'fr_FR'
group by all"""

BLOG_POST_GATE_SQL = _blog_language_sql() + """,
r as (select id as request_id, lang,
             try_cast(regexp_extract(path, '^/blog/(.*)/post/(.*)-([0-9]+)$', 3) as bigint) as entry_id
      from request_log where regexp_matches(path, '^/blog/(.*)/post/(.*)-([0-9]+)$'))
select r.request_id, r.entry_id,
       case when bl.entry_id is null then 404
            when bl.lang is not null and (r.lang is null or bl.lang <> r.lang) then 404
            else 200 end as status
from r left join bl on bl.entry_id = r.entry_id"""

BLOG_POST_URL_SQL = _blog_language_sql() + """,
tr as (select old_website_record_id as eid, arg_max(target_id, id) as post_id
       from migration_tracks
       where old_website = 'http://old.example.org' and old_website_model = 'jos_easyblog_post'
         and target_model = 'blog.post' group by 1)
select b.id as entry_id, tr.post_id,
       case when bl.lang is not null then '/' || bl.lang else '' end
       || '/blog/our-blog-1/post/'
       || trim(regexp_replace(lower(b.title), '[^\\p{L}\\p{Nd}]+', '-', 'g'), '-')
       || '-' || tr.post_id as url
from blog_entries b join tr on tr.eid = b.id join bl on bl.entry_id = b.id"""

# One piece of a body split at '[embed=videolink]' (the first piece is text before any embed):
# a closed embed whose JSON object names a video on the host with a non-empty 'v' becomes a
# player frame followed by the text after '[/embed]'; any other piece is put back as it was.
_EMBED_INNER = "split_part(p, '[/embed]', 1)"
_EMBED_VIDEO = f"json_extract_string({_EMBED_INNER}, '$.video')"
_EMBED_HOST = ("lower(regexp_extract(" + _EMBED_VIDEO +
               ", '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1))")
_EMBED_V = ("regexp_extract(regexp_extract(" + _EMBED_VIDEO +
            ", '^[^?#]*\\?([^#]*)', 1), '(?:^|&)v=([^&]*)', 1)")
_EMBED_OK = (f"(i > 1 and contains(p, '[/embed]') and coalesce(json_valid({_EMBED_INNER}), false)"
             f" and json_type({_EMBED_INNER}) = 'OBJECT'"
             f" and coalesce(ends_with({_EMBED_HOST}, 'tube.example.com'), false)"
             f" and coalesce({_EMBED_V}, '') <> '')")
_EMBED_FRAME = (f"'<iframe width=\"' || coalesce(json_extract_string({_EMBED_INNER}, '$.width'), 'None')"
                f" || '\" height=\"' || coalesce(json_extract_string({_EMBED_INNER}, '$.height'), 'None')"
                f" || '\" src=\"https://www.tube.example.com/embed/' || {_EMBED_V}"
                f" || '\" frameborder=\"0\" allowfullscreen></iframe>'"
                f" || substr(p, length({_EMBED_INNER}) + 9)")
_EMBED_PIECES_SQL = f"""embeds as (
  select id as entry_id,
         list_transform(string_split(content, '[embed=videolink]'), lambda p, i: struct_pack(
           t := case when {_EMBED_OK} then {_EMBED_FRAME}
                     when i > 1 then '[embed=videolink]' || p else p end,
           n := case when {_EMBED_OK} then 1 else 0 end)) as done
  from blog_entries),
embedded as (
  select entry_id, array_to_string(list_transform(done, lambda d: d.t), '') as content,
         cast(list_sum(list_transform(done, lambda d: d.n)) as integer) as converted
  from embeds)"""

EMBED_VIDEO_SQL = f"with {_EMBED_PIECES_SQL} select entry_id, content, converted from embedded"

# What migrate_blog_entries returns: untracked entries with embeds, image, language and URLs.
MIGRATE_BLOG_ENTRIES_SQL = _blog_language_sql() + f""",
{_EMBED_PIECES_SQL},
ap as (select old_website_record_id as uid, arg_max(target_id, id) as pid
       from migration_tracks
       where target_model = 'res.partner' and old_website = 'http://old.example.org'
         and old_website_model = 'jos_users' group by 1),
pre as (select entry_id, case when lang is not null then '/' || substr(lang, 1, 2) || '/blog'
                              else '/blog' end as p from bl)
select b.id as entry_id, b.title as name, coalesce(ap.pid, 3) as author_partner_id,
       e.content,
       case when starts_with(b.image, 'shared/') then '/images/easyblog_shared/' || substr(b.image, 8)
            when starts_with(b.image, 'user:') then '/images/easyblog_images/' || substr(b.image, 6)
       end as intro_image,
       bl.lang as language, b.state = 0 as active, b.published = 1 as published,
       coalesce(b.publish_up, b.created) as post_date,
       pre.p || '?view=entry&id=' || b.id as url, pre.p || '/entry/' || b.permalink as sef_url
from blog_entries b join bl on bl.entry_id = b.id join pre on pre.entry_id = b.id
join embedded e on e.entry_id = b.id left join ap on ap.uid = b.created_by
where not exists (
  select 1 from migration_tracks t
  where t.old_website = 'http://old.example.org' and t.old_website_model = 'jos_easyblog_post'
    and t.target_model = 'blog.post' and t.old_website_record_id = b.id)"""

SQL_CASES = (
    ("embed_video", "EMBED_VIDEO_SQL"),
    ("migrate_blog_entries", "MIGRATE_BLOG_ENTRIES_SQL"),
    ("blog_intro_image", "BLOG_INTRO_IMAGE_SQL"),
    ("blog_language", "BLOG_LANGUAGE_SQL"),
    ("easyblog_urls", "EASYBLOG_URLS_SQL"),
    ("visible_blog_posts", "VISIBLE_BLOG_POSTS_SQL"),
    ("blog_counts_by_language", "BLOG_COUNTS_BY_LANGUAGE_SQL"),
    ("blog_post_gate", "BLOG_POST_GATE_SQL"),
    ("blog_post_url", "BLOG_POST_URL_SQL"),
)
