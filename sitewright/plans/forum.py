"""Forum questions and replies: thread links, language, URLs, references, bodies,
destination forum posts, votes, comments, attachments and restored timestamps.

Discussion categories, votes, comments and attachment lists are separate source tables of the
forum component; the functions here take them as DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.functions.bbcode import Tag, bbcode_renderer
from sitewright.functions.language import lookup_language
from sitewright.functions.params import post_references as references_of
from sitewright.functions.text import newline_to_br, slug, trim_space
from sitewright.functions.urls import absolute_url
from sitewright.operators.ids import assign_dense_ids
from sitewright.operators.matching import provenance_map, tag_targets, untracked
from sitewright.plans.authors import author_partners
from sitewright.plans.site import Site


# ---------------------------------------------------------------- threads

def thread_parents(site: Site) -> DataFrame:
    """post_id, parent_post_id, parent_lost: parents load before their replies (id order),
    so a parent with a larger id is lost."""
    def build() -> DataFrame:
        posts = site.table("discuss_posts").select(F.col("id").alias("post_id"), "parent_id")
        ids = site.table("discuss_posts").select(F.col("id").alias("parent_id"),
                                                 F.lit(True).alias("_exists"))
        joined = posts.join(ids, "parent_id", "left")
        kept = (F.col("parent_id") != 0) & F.col("_exists").isNotNull() & \
            (F.col("parent_id") < F.col("post_id"))
        parent = F.when(kept, F.col("parent_id"))
        return joined.select("post_id", parent.alias("parent_post_id"),
                             ((F.col("parent_id") != 0) & parent.isNull()).alias("parent_lost"))
    return site.memo("thread_parents", build)


def thread_parent(spark: SparkSession, root: str) -> DataFrame:
    """Parent of every forum reply as loaded in id order, with lost parents flagged."""
    return thread_parents(Site(spark, root))


def thread_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every question with its replies, answered replies, lost replies and last activity."""
    posts = Site(spark, root).table("discuss_posts")
    questions = posts.where(F.col("parent_id") == 0).select(
        F.col("id").alias("question_id"),
        F.greatest("created", "modified").alias("q_last"))
    replies = posts.where(F.col("parent_id") != 0).groupBy(F.col("parent_id").alias("question_id")) \
        .agg(F.count(F.lit(1)).alias("replies"),
             F.count(F.when(F.col("answered") == 1, 1)).alias("answered"),
             F.count(F.when(F.col("id") < F.col("parent_id"), 1)).alias("lost"),
             F.max(F.greatest("created", "modified")).alias("r_last"))
    joined = questions.join(replies, "question_id", "left")
    return joined.select(
        "question_id", F.coalesce("replies", F.lit(0)).alias("replies"),
        F.coalesce("answered", F.lit(0)).alias("answered"), F.coalesce("lost", F.lit(0)).alias("lost"),
        F.greatest("q_last", "r_last").alias("last_activity"))


# ---------------------------------------------------------------- language and URLs

def discussion_languages(site: Site, categories: DataFrame) -> DataFrame:
    """post_id, lang: own code, else the discussion category's (categories: category_id,
    language)."""
    langs = site.config.languages
    posts = site.table("discuss_posts").select(F.col("id").alias("post_id"), "category_id",
                                               "language")
    cats = categories.select("category_id", F.col("language").alias("cat_language"))
    joined = posts.join(cats, "category_id", "left")
    lang = F.coalesce(lookup_language(F.col("language"), langs),
                      lookup_language(F.col("cat_language"), langs))
    return joined.select("post_id", lang.alias("lang"))


def discussion_urls(site: Site, categories: DataFrame) -> DataFrame:
    """Old-site friendly URL of every forum post, null when its language is unknown."""
    posts = site.table("discuss_posts").select(F.col("id").alias("post_id"), "alias")
    joined = posts.join(discussion_languages(site, categories), "post_id", "left")
    url = F.concat(F.lit("/"), F.substring("lang", 1, 2), F.lit("/discussions/"),
                   F.col("post_id").cast("string"), F.lit("-"), F.col("alias"))
    return joined.select("post_id", F.when(F.col("lang").isNotNull(), url).alias("url"))


def forum_tracks(site: Site) -> DataFrame:
    return provenance_map(site.table("migration_tracks"), site.config.site_url,
                          site.source_table("discuss_posts"), "forum.post") \
        .select(F.col("record_id").alias("source_post_id"), F.col("target_id").alias("post_id"))


def destination_question_url(parent_id: Column, title: Column, post_id: Column,
                             config: MigrationConfig) -> Column:
    """``/forum/<forum slug>-<forum id>/question/<title slug>-<post id>`` for a question with a
    title; null for replies and untitled posts."""
    url = F.concat(F.lit("/forum/"), slug(F.lit(config.destination_forum_name)),
                   F.lit(f"-{config.destination_forum_id}/question/"), slug(title),
                   F.lit("-"), post_id.cast("string"))
    return F.when((parent_id == 0) & title.isNotNull() & (title != ""), url)


def forum_post_urls(site: Site) -> DataFrame:
    posts = site.table("discuss_posts").select(F.col("id").alias("source_post_id"), "parent_id",
                                               "title")
    joined = posts.join(forum_tracks(site), "source_post_id")
    url = destination_question_url(F.col("parent_id"), F.col("title"), F.col("post_id"),
                                   site.config)
    return joined.select("source_post_id", "post_id", url.alias("url"))


def forum_post_url(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Destination URL of every migrated forum question (null for replies, untitled posts)."""
    return forum_post_urls(Site(spark, root, config))


# ---------------------------------------------------------------- references and bodies

def post_reference_rows(site: Site) -> DataFrame:
    posts = site.table("discuss_posts").select(F.col("id").alias("post_id"),
                                               references_of(F.col("params")).alias("refs"))
    return posts.select("post_id", F.posexplode("refs").alias("pos", "url")) \
        .select("post_id", F.col("pos").cast("int").alias("pos"), "url")


def post_references(spark: SparkSession, root: str) -> DataFrame:
    """Reference URLs stored in each forum post's params, one row per reference."""
    return post_reference_rows(Site(spark, root))


def forum_body(content: Column, content_type: Column, refs: Column, image_class: str,
               attachments: Column | None = None, more_tags: Mapping[str, Tag] | None = None) -> Column:
    """HTML body of a forum post: BBCode rendered (other bodies as they are), followed by one
    paragraph link per reference.  ``attachments`` maps names to the HTML that shows them."""
    none = F.create_map().cast("map<string,string>")
    # only BBCode goes to the renderer
    rendered = bbcode_renderer(image_class, more_tags)(
        F.when(content_type == "bbcode", content), none if attachments is None else F.coalesce(attachments, none))
    links = F.array_join(F.transform(refs, lambda u: F.concat(
        F.lit('<p><a href="'), u, F.lit('">'), u, F.lit("</a></p>"))), "")
    return F.concat(F.when(content_type == "bbcode", rendered).otherwise(content), links)


def bbcode_bodies(site: Site) -> DataFrame:
    posts = site.table("discuss_posts")
    return posts.select(F.col("id").alias("post_id"), "content_type", forum_body(
        F.col("content"), F.col("content_type"), F.array().cast("array<string>"),
        site.config.image_class).alias("html"))


def bbcode_to_html_rows(spark: SparkSession, root: str,
                        config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every forum body rendered as HTML (BBCode bodies converted, HTML bodies kept)."""
    return bbcode_bodies(Site(spark, root, config))


def forum_sources(site: Site, attachments: DataFrame | None = None) -> DataFrame:
    """post_id, user_id, parent_id, name, body, views, is_correct and dates of all forum posts.

    ``attachments`` (see :func:`attachment_html`) are shown where the text names them, else after it.
    """
    cfg = site.config
    rows = site.table("discuss_posts").withColumnRenamed("id", "post_id")
    attached = None
    content = F.col("content")
    if attachments is not None:
        rows = rows.join(attachment_html(attachments, cfg), "post_id", "left")
        attached = F.col("attachment_html")
        # Attachments the text does not mention are shown after it.
        content = F.when(F.col("content_type") == "bbcode", unreferenced_attachments(
            content, F.coalesce(F.col("attachment_names"), F.array().cast("array<string>")))
        ).otherwise(content)
    body = forum_body(content, F.col("content_type"), references_of(F.col("params")),
                      cfg.image_class, attached)
    return rows.select(
        "post_id", "user_id", "parent_id", F.when(F.col("parent_id") == 0, F.col("title")).alias("name"),
        body.alias("body"), F.col("hits").alias("views"), (F.col("answered") == 1).alias("is_correct"),
        F.col("created").alias("create_date"), F.coalesce("modified", "created").alias("write_date"))


def forum_posts(site: Site, categories: DataFrame) -> DataFrame:
    """Destination forum posts from posts no earlier run migrated."""
    cfg = site.config
    posts = untracked(forum_sources(site), "post_id", site.table("migration_tracks"), cfg.site_url,
                      site.source_table("discuss_posts"), "forum.post")
    rows = posts.join(thread_parents(site), "post_id", "left") \
        .join(discussion_languages(site, categories), "post_id", "left") \
        .join(author_partners(site), "user_id", "left")
    return rows.select(
        "post_id", "name", "parent_post_id", "body", F.col("lang").alias("language"), "views", "is_correct",
        F.coalesce("partner_id", F.lit(cfg.default_partner_id)).cast("bigint").alias("author_partner_id"),
        "create_date", "write_date")


def restore_timestamps(site: Site) -> DataFrame:
    """target_id, create_date, write_date, write_partner_id of every migrated forum post."""
    posts = site.table("discuss_posts").select(F.col("id").alias("source_post_id"), "user_id",
                                               "created", "modified")
    joined = posts.join(forum_tracks(site), "source_post_id") \
        .join(author_partners(site), "user_id", "left")
    return joined.select(F.col("post_id").alias("target_id"), F.col("created").alias("create_date"),
                         F.coalesce("modified", "created").alias("write_date"),
                         F.col("partner_id").alias("write_partner_id"))


def restore_forum_timestamps(spark: SparkSession, root: str,
                             config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Creation/write dates and last writer of migrated forum posts, from the source posts."""
    return restore_timestamps(Site(spark, root, config))


def apply_timestamps(loaded: DataFrame, stamps: DataFrame) -> DataFrame:
    """Loaded forum rows (id, …, create_date, write_date, write_partner_id) with the three
    columns replaced from ``stamps`` where a stamp exists: the in-place update, as a rewrite."""
    s = stamps.select(F.col("target_id").alias("id"), F.col("create_date").alias("_c"),
                      F.col("write_date").alias("_w"), F.col("write_partner_id").alias("_p"),
                      F.lit(True).alias("_hit"))
    joined = loaded.join(s, "id", "left")
    cols = []
    for c in loaded.columns:
        if c == "create_date":
            cols.append(F.when(F.col("_hit"), F.col("_c")).otherwise(F.col(c)).alias(c))
        elif c == "write_date":
            cols.append(F.when(F.col("_hit"), F.col("_w")).otherwise(F.col(c)).alias(c))
        elif c == "write_partner_id":
            cols.append(F.when(F.col("_hit"), F.col("_p")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


# ---------------------------------------------------------------- votes, comments, attachments

def forum_tag_rows(site: Site, tags: DataFrame) -> DataFrame:
    """tag_id, name, forum_tag_id, forum_id, matched_by, creates for the discussion tags
    ``tags(id, title)``: each kept from an earlier run, reused by its trimmed name, or a new
    tag of the run's destination forum (one per name), as
    :func:`sitewright.operators.matching.tag_targets` decides."""
    cfg = site.config
    named = tags.select(F.col("id").alias("tag_id"), trim_space(F.col("title")).alias("name"))
    matched = tag_targets(named, site.table("migration_tracks"), cfg.site_url,
                          site.source_table("discuss_tags"), "forum.tag")
    return matched.select("tag_id", "name", F.col("target_id").alias("forum_tag_id"),
                          F.lit(cfg.destination_forum_id).cast("bigint").alias("forum_id"),
                          "matched_by", "creates")


def vote_rows(site: Site, votes: DataFrame) -> DataFrame:
    """votes(id, user_id, post_id, value) → destination vote rows.

    Votes on posts that the destination does not hold are dropped, and so are votes by the post's own author;
    unknown users on both sides become the default user, so such a vote counts as a self-vote.
    """
    cfg = site.config
    posts = site.table("discuss_posts").select(F.col("id").alias("post_id"),
                                               F.col("user_id").alias("author_id"))
    authors = author_partners(site)
    voter = authors.select(F.col("user_id").alias("v_user"), F.col("partner_id").alias("voter"))
    owner = authors.select(F.col("user_id").alias("author_id"), F.col("partner_id").alias("owner"))
    joined = votes.join(posts, "post_id").join(
        voter, votes["user_id"] == voter["v_user"], "left").join(owner, "author_id", "left")
    voter_id = F.coalesce("voter", F.lit(cfg.default_partner_id))
    owner_id = F.coalesce("owner", F.lit(cfg.default_partner_id))
    target = forum_tracks(site).select(F.col("source_post_id").alias("post_id"),
                                       F.col("post_id").alias("_t"))
    kept = joined.where(voter_id != owner_id).join(target, "post_id")
    return kept.select(F.col("id").alias("vote_id"), F.col("post_id").alias("source_post_id"),
                       F.col("_t").alias("forum_post_id"),
                       voter_id.cast("bigint").alias("partner_id"),
                       F.col("value").cast("string").alias("vote"))


def comment_rows(site: Site, comments: DataFrame) -> DataFrame:
    """comments(id, post_id, user_id, comment, created) → messages on the migrated posts."""
    cfg = site.config
    target = forum_tracks(site).select(F.col("source_post_id").alias("post_id"),
                                       F.col("post_id").alias("res_id"))
    authors = author_partners(site)
    joined = comments.join(target, "post_id").join(authors, "user_id", "left")
    return joined.select(
        F.col("id").alias("comment_id"), F.col("post_id").alias("source_post_id"),
        F.lit("forum.post").alias("model"), "res_id",
        newline_to_br(F.col("comment")).alias("body"), F.lit("comment").alias("message_type"),
        F.coalesce("partner_id", F.lit(cfg.default_partner_id)).cast("bigint").alias("author_id"),
        F.col("created").alias("date"))


def attachment_urls(attachments: DataFrame, languages: DataFrame, site_url: str) -> DataFrame:
    """attachments(id, post_id, name, mime) + download_url on the old site (null without the
    post's language) and the absolute URL to fetch."""
    joined = attachments.join(languages, "post_id", "left")
    download = F.concat(F.lit("/"), F.substring("lang", 1, 2), F.lit(
        "/discussions?controller=attachment&task=download&tmpl=component&id="),
        F.col("id").cast("string"))
    url = F.when(F.col("lang").isNotNull(), download)
    return joined.select("id", "post_id", "name", "mime", url.alias("download_url"),
                         F.when(url.isNotNull(), absolute_url(url, site_url)).alias("fetch_url"))


def attachment_rows(site: Site, attachments: DataFrame, categories: DataFrame,
                    files: DataFrame | None = None) -> DataFrame:
    """Destination attachment rows for forum attachments.

    ``files(url, data)`` holds fetched bytes (base64) by absolute URL; attachments whose
    download failed (no bytes) are not created.  Ids continue after the existing attachment
    ids of earlier runs, in source-id order.
    """
    cfg = site.config
    with_urls = attachment_urls(attachments, discussion_languages(site, categories), cfg.site_url)
    if files is not None:
        with_urls = with_urls.join(files.select(F.col("url").alias("fetch_url"), "data"),
                                   "fetch_url", "left")
    else:
        with_urls = with_urls.withColumn("data", F.lit(None).cast("string"))
    existing = site.table("migration_tracks").where(F.col("target_model") == "ir.attachment") \
        .agg(F.coalesce(F.max("target_id"), F.lit(0))).scalar()
    created = assign_dense_ids(with_urls.where(F.col("data").isNotNull()), "id", existing,
                               "attachment_id")
    rows = with_urls.join(created.select("id", "attachment_id"), "id", "left")
    is_image = F.coalesce(F.col("mime"), F.lit("")).startswith("image")
    return rows.select(
        F.col("id").alias("source_attachment_id"), "post_id", "name", "mime", "download_url",
        "attachment_id",
        F.when(F.col("attachment_id").isNotNull() & is_image, F.concat(
            F.lit("/web/image/"), F.col("attachment_id").cast("string"), F.lit("/"), F.col("name")))
        .alias("image_url"),
        F.when(F.col("attachment_id").isNotNull(), F.concat(
            F.lit("/web/content/"), F.col("attachment_id").cast("string"), F.lit("?download=true")))
        .alias("content_url"),
        F.lit("ir.ui.view").alias("res_model"), F.lit(True).alias("public"),
        F.lit(cfg.site_url).alias("old_website"),
        F.lit(cfg.source_table("discuss_attachments")).alias("old_website_model"),
        F.lit(cfg.run_id).cast("bigint").alias("migration_id"))


def attachment_html(rows: DataFrame, config: MigrationConfig) -> DataFrame:
    """post_id → map(name → HTML block) for ``[attachment]name[/attachment]`` references: an
    image block for images, a link block otherwise; same-name attachments: smallest id.  Also
    the names in attachment order, for the attachments a body does not mention."""
    block = F.when(F.col("image_url").isNotNull(), F.concat(
        F.lit(f'<p><img class="{config.image_class}" src="'), F.col("image_url"),
        F.lit('" title="'), F.col("name"), F.lit('"/></p>'))) \
        .when(F.col("content_url").isNotNull(), F.concat(
            F.lit('<p><a href="'), F.col("content_url"), F.lit('" class="o_image" title="'),
            F.col("name"), F.lit('"></a></p>')))
    usable = rows.where(F.col("attachment_id").isNotNull()).groupBy("post_id", "name") \
        .agg(F.min_by(block, "source_attachment_id").alias("html"),
             F.min("source_attachment_id").alias("first_id"))
    return usable.groupBy("post_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "html"))).alias("attachment_html"),
        F.transform(F.array_sort(F.collect_list(F.struct("first_id", "name"))),
                    lambda a: a["name"]).alias("attachment_names"))


def unreferenced_attachments(content: Column, names: Column) -> Column:
    """Body with ``[attachment]name[/attachment]`` appended for every attachment of the post
    the body does not mention yet (they are shown after the text)."""
    codes = F.transform(names, lambda n: F.concat(F.lit("[attachment]"), n, F.lit("[/attachment]")))
    missing = F.filter(codes, lambda c: ~F.instr(content, c).cast("boolean"))
    return F.concat(content, F.array_join(missing, ""))


# What thread_parent returns, as one SQL statement over the source tables.
THREAD_PARENT_SQL = """
select p.id as post_id,
       case when p.parent_id <> 0 and q.id is not null and p.parent_id < p.id
            then p.parent_id end as parent_post_id,
       (p.parent_id <> 0 and not coalesce(q.id is not null and p.parent_id < p.id, false))
           as parent_lost
from discuss_posts p left join discuss_posts q on q.id = p.parent_id
"""

# What thread_summary returns.
THREAD_SUMMARY_SQL = """
select q.id as question_id,
       count(r.id) as replies,
       count(r.id) filter (where r.answered = 1) as answered,
       count(r.id) filter (where r.id < q.id) as lost,
       greatest(q.created, coalesce(q.modified, q.created),
                coalesce(max(r.created), q.created), coalesce(max(r.modified), q.created))
           as last_activity
from discuss_posts q left join discuss_posts r on r.parent_id = q.id
where q.parent_id = 0
group by q.id, q.created, q.modified
"""

# What forum_post_url returns.
FORUM_POST_URL_SQL = """
with t as (
  select old_website_record_id as pid, arg_max(target_id, id) as target_id
  from migration_tracks
  where old_website = 'http://old.example.org' and old_website_model = 'jos_discuss_posts'
    and target_model = 'forum.post'
  group by 1)
select p.id as source_post_id, t.target_id as post_id,
       case when p.parent_id = 0 and coalesce(p.title, '') <> ''
            then '/forum/help-1/question/'
                 || trim(regexp_replace(lower(p.title), '[^\\p{L}\\p{Nd}]+', '-', 'g'), '-')
                 || '-' || cast(t.target_id as varchar) end as url
from discuss_posts p join t on t.pid = p.id
"""

# What restore_forum_timestamps returns.
RESTORE_FORUM_TIMESTAMPS_SQL = """
with t as (
  select old_website_record_id as pid, arg_max(target_id, id) as target_id
  from migration_tracks
  where old_website = 'http://old.example.org' and old_website_model = 'jos_discuss_posts'
    and target_model = 'forum.post'
  group by 1),
u as (
  select old_website_record_id as uid, arg_max(target_id, id) as partner_id
  from migration_tracks
  where old_website = 'http://old.example.org' and old_website_model = 'jos_users'
    and target_model = 'res.partner'
  group by 1)
select t.target_id, p.created as create_date, coalesce(p.modified, p.created) as write_date,
       u.partner_id as write_partner_id
from discuss_posts p join t on t.pid = p.id left join u on u.uid = p.user_id
"""

# What post_references returns: JSON keys or key=value lines (split like str.splitlines), the
# keys starting 'params_references' numbered by first appearance, each with its last value,
# percent-decoded unless the text holds a '%' that starts no two-digit hex escape.
POST_REFERENCES_SQL = """
with p as (select id as post_id, params from discuss_posts where coalesce(params, '') <> ''),
split_lines as (
  select post_id,
         regexp_split_to_array(params, '\\r\\n|[\\n\\r\\x0B\\f\\x1C\\x1D\\x1E\\x{85}\\x{2028}\\x{2029}]') as ls
  from p where not starts_with(params, '{')),
lines as (select post_id, unnest(ls) as ln, unnest(generate_series(1, len(ls))) as idx
          from split_lines),
kv as (select post_id, idx, split_part(ln, '=', 1) as k, substr(ln, strpos(ln, '=') + 1) as raw
       from lines where contains(ln, '=')),
line_refs as (
  select post_id, k, min(idx) as first_idx,
         arg_max(case when starts_with(raw, '"') then substr(raw, 2, greatest(length(raw) - 2, 0))
                      else raw end, idx) as v
  from kv where starts_with(k, 'params_references') group by post_id, k),
objects as (select post_id, params, json_keys(params) as ks from p
            where starts_with(params, '{') and coalesce(json_valid(params), false)
              and json_type(params) = 'OBJECT'),
keys as (select post_id, params, unnest(ks) as k, unnest(generate_series(1, len(ks))) as idx
         from objects),
json_refs as (
  select post_id, k, min(idx) as first_idx,
         arg_min(json_extract_string(params, '$."' || k || '"'), idx) as v
  from keys where starts_with(k, 'params_references') group by post_id, k),
refs as (select * from line_refs union all select * from json_refs)
select post_id,
       cast(row_number() over (partition by post_id order by first_idx) - 1 as integer) as pos,
       case when v is null or not contains(v, '%') then v
            when regexp_matches(v, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') then v
            else coalesce(try(url_decode(v)), v) end as url
from refs"""


# Patterns that render BBCode without nested tags of one kind.
BBCODE_RULES = (
    (r"(?is)\[b\](.*?)\[/b\]", "<strong>$1</strong>"),
    (r"(?is)\[i\](.*?)\[/i\]", "<em>$1</em>"),
    (r"(?is)\[u\](.*?)\[/u\]", "<u>$1</u>"),
    (r"(?is)\[quote\](.*?)\[/quote\]", "<blockquote>$1</blockquote>"),
    (r"(?is)\[url=([^\]]*)\](.*?)\[/url\]", "<a href=\"$1\">$2</a>"),
    (r"(?is)\[url\](.*?)\[/url\]", "<a href=\"$1\">$1</a>"),
    (r"(?is)\[video\](.*?)\[/video\]", " $1 "),
    (r"(?is)\[\*\]([^\[]*)", "<li>$1</li>"),
    (r"(?is)\[list\]", "<ul>"),
    (r"(?is)\[/list\]", "</ul>"),
)


def _bbcode_sql() -> str:
    """The BBCode rendering of forum bodies as DuckDB SQL, tag rules taken from
    :data:`~sitewright.functions.html.BBCODE_RULES`."""
    def esc(x: str) -> str:
        return (f"replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),"
                f" '\"', '&quot;')")

    text = esc("part")
    for pattern, replacement in BBCODE_RULES:
        sql_pattern = pattern.replace("'", "''")
        sql_replacement = replacement.replace("$1", "\\1").replace("$2", "\\2").replace("'", "''")
        text = f"regexp_replace({text}, '{sql_pattern}', '{sql_replacement}', 'g')"
    css = DEFAULT_CONFIG.image_class
    img = "(?is)^\\[img\\](.*)\\[/img\\]$"
    attachment = "(?is)^\\[attachment\\](.*)\\[/attachment\\]$"
    segment = f"""case when regexp_matches(s, '{img}')
                   then '<p><img class="{css}" src="' || regexp_extract(s, '{img}', 1) || '" title=""/></p>'
                   when regexp_matches(s, '{attachment}') then ''
                   else regexp_replace(s, '\\r\\n|\\r|\\n', '<br />', 'g') end"""
    code_lang = "regexp_extract(part, '(?i)^\\[code(?:\\s+type=\"?([A-Za-z0-9_+\\-]*)\"?)?\\]', 1)"
    code_body = esc("regexp_extract(part, '(?is)^\\[code[^\\]]*\\](.*)\\[/code\\]$', 1)")
    rendered = f"""case when regexp_matches(part, '(?is)^\\[code[^\\]]*\\].*\\[/code\\]$')
      then case when {code_lang} <> ''
                then '<pre class="language-' || {code_lang} || '">' || {code_body} || '</pre>'
                else '<pre>' || {code_body} || '</pre>' end
      else array_to_string(list_transform(string_split(regexp_replace({text},
             '(?is)(\\[img\\].*?\\[/img\\]|\\[attachment\\].*?\\[/attachment\\])',
             chr(1) || '\\1' || chr(1), 'g'), chr(1)), lambda s: {segment}), '') end"""
    return f"""
select id as post_id, content_type,
       case when content_type = 'bbcode' then array_to_string(list_transform(string_split(
              regexp_replace(content, '(?is)(\\[code[^\\]]*\\].*?\\[/code\\])',
                             chr(1) || '\\1' || chr(1), 'g'), chr(1)),
              lambda part: {rendered}), '')
            else content end as html
from discuss_posts"""


# What bbcode_to_html returns: BBCode bodies rendered, other bodies as they are.
BBCODE_TO_HTML_SQL = _bbcode_sql()
