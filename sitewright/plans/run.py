"""One migration run from start to end, its stages in the order in which they need each other.

First come the people, then the files, then the list of all content with its new ids and addresses.
With these, the texts of pages, blog and forum are written once, already linked to each other, and
redirects follow.  Every stage appends a track for each row it creates, from which later runs know
what exists: a stopped run goes on with its first unfinished stage, a second run creates nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.functions.html import sanitise
from sitewright.functions.text import slug
from sitewright.operators.ids import assign_dense_ids
from sitewright.operators.matching import provenance_map, tracks_of
from sitewright.plans import files, forum, links, publish
from sitewright.plans.articles import PAGE_VIEW_HEAD, PAGE_VIEW_TAIL, article_languages, page_urls
from sitewright.plans.items import content_items
from sitewright.plans.people import largest_id, people
from sitewright.plans.serving import redirects_to_create
from sitewright.plans.site import Site
from sitewright.session import materialise
from sitewright.sources.destination import tracked

CATEGORIES = "category_id bigint, language string"


class Run:
    """One run: its site, the discussion categories, and what the stages read of each other."""

    def __init__(self, site: Site, categories: DataFrame | None, user_map: DataFrame | None):
        self.site = site
        self.config = site.config
        self.user_map = user_map
        self.categories = site.spark.createDataFrame([], CATEGORIES) if categories is None else categories

    def written(self, table: str) -> DataFrame:
        """What an earlier stage of this run wrote."""
        return self.site.destination.read(table, self.config.run_id)

    def track(self, rows: DataFrame, model: str, source_table: str, record: str) -> DataFrame:
        return tracked(rows, model, source_table, record, self.config, self.last_track)

    @property
    def last_track(self) -> int:
        return self.site.memo("last_track", lambda: largest_id(self.site.table("migration_tracks")))

    def largest(self, model: str) -> int:
        """The largest id that rows of ``model`` have had in any run."""
        return largest_id(self.site.table("migration_tracks").where(F.col("target_model") == model), "target_id")

    def untracked(self, rows: DataFrame, model: str, source_table: str) -> DataFrame:
        """The rows (``id`` on the old site) that no run has created yet."""
        done = tracks_of(self.site.table("migration_tracks"), self.config.site_url, self.config.source_table(source_table), model)
        return rows.join(done.select(F.col("old_website_record_id").alias("id")), "id", "left_anti")

    def numbered(self, rows: DataFrame, model: str, name: str) -> DataFrame:
        """``rows`` with a new ``id`` in the order of the old one, now ``record``.  Numbering reads them
        several times, so they are written first."""
        rows = materialise(rows.withColumnRenamed("id", "record"), name)
        return materialise(assign_dense_ids(rows, "record", self.largest(model), "id"), name)

    def fresh(self, *kinds: str) -> DataFrame:
        """source_id, id, partner_id of the items that this run creates."""
        return self.written("items").where(F.col("fresh") & F.col("kind").isin(*kinds)).select(
            F.col("kind").alias("source"), F.col("source_id").alias("item_id"), F.col("target_id").alias("id"), "partner_id")

    def relinked(self, texts: DataFrame, stored: bool = False) -> DataFrame:
        """``texts`` with their new links.  They are read twice, for their links and to be rewritten,
        so they are written first, unless they are ``stored`` already."""
        book = self.site.memo("book", lambda: materialise(links.address_book(
            self.site, self.written("items"), self.written("files")), "addresses"))
        return links.relinked(self.site, texts if stored else materialise(texts, "texts"), book)


def write_people(run: Run) -> dict[str, DataFrame]:
    """Where every user lands, and the partners and logins that this creates."""
    known = people(run.site, run.user_map)
    created = known.where("action = 'create'").withColumnRenamed("partner_id", "id")
    logins = known.where("action in ('create', 'attach')").select("partner_id", "user_id", "login", "lang", "tz")
    # users without a track get one, also those who share a partner that was there before
    tracks = run.track(known.where("action <> 'tracked'").withColumnRenamed("partner_id", "id"), "res.partner", "users", "user_id")
    # a partner can stand for several users, so their tracks are numbered by user
    tracks = tracks.withColumn("id", F.lit(run.last_track + 1) + F.col("old_website_record_id"))
    return {"people": known, "partners": created.select("id", "name", "email", "lang", "tz"), "logins": logins, "tracks": tracks}


def write_files(run: Run) -> dict[str, DataFrame]:
    """All files that content uses; attachments with the bytes of those that were found."""
    register = files.file_register(run.site, run.categories)
    rows = files.attachment_rows(run.site, register)
    tracks = run.track(register.where("fresh").select(F.col("attachment_id").alias("id"), F.coalesce("source_id", "file_id").alias("record"), "source_id"),
                       "ir.attachment", "files", "record")
    attached = register.where("fresh and source_id is not null").select(F.col("attachment_id").alias("target_id"), F.lit(True).alias("attached"))
    tracks = tracks.join(attached, "target_id", "left").withColumn("old_website_model", F.when(
        F.col("attached"), F.lit(run.config.source_table("discuss_attachments"))).otherwise(F.col("old_website_model"))).drop("attached")
    return {"files": register, "attachments": rows.drop("record_id", "attached"), "tracks": tracks}


def write_items(run: Run) -> dict[str, DataFrame]:
    """The list of all content, with ids, authors and addresses."""
    return {"items": content_items(run.site, run.categories)}


def write_pages(run: Run) -> dict[str, DataFrame]:
    """Pages with their views: clean texts in the site's layout."""
    site = run.site
    articles = site.table("cms_content").withColumnRenamed("id", "item_id").join(run.fresh("page"), "item_id")
    texts = run.relinked(articles.select("source", "item_id", sanitise(publish.joined("introtext", "fulltext"))["html"].alias("html")))
    key = F.concat(F.lit("website."), F.coalesce(slug(F.col("title")), F.lit("")))
    before, after = PAGE_VIEW_HEAD.split("website.{key}")
    pages = articles.join(texts, ["source", "item_id"]) \
        .join(page_urls(site).select(F.col("article_id").alias("item_id"), "url"), "item_id", "left") \
        .join(article_languages(site).select(F.col("article_id").alias("item_id"), "lang"), "item_id", "left") \
        .select("id", "item_id", F.col("title").alias("name"), "url", "lang", (F.col("state") == 1).alias("published"),
                F.col("state").isin(0, 1).alias("active"), key.alias("view_key"),
                F.concat(F.lit(before), key, F.lit(after), F.lit("<h1>"), F.coalesce("title", F.lit("")), F.lit("</h1>"), "html",
                         F.lit(PAGE_VIEW_TAIL)).alias("arch"),
                F.col("metakey").alias("meta_keywords"), F.col("metadesc").alias("meta_description"))
    pages = materialise(pages, "pages")
    return {"pages": pages.drop("item_id"), "tracks": run.track(pages, "website.page", "content", "item_id")}


def named_tags(run: Run, table: str, model: str, names: DataFrame, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """name and tag_id of all ``names``, and the tags (id, name) to create for names without one.

    ``table`` holds the tags of all runs, ``known(name, tag_id)`` those from before it.  Of several
    tags with one name the newest serves.
    """
    held = run.site.written(table)
    held = None if held is None else held.select("name", F.col("id").alias("tag_id"))
    for more in (known, held):
        if more is not None:
            names = names.join(more.groupBy("name").agg(F.max("tag_id").alias("more")), "name", "left").select(
                "name", F.coalesce("more", *(["tag_id"] if "tag_id" in names.columns else [])).alias("tag_id"))
    if "tag_id" not in names.columns:
        names = names.withColumn("tag_id", F.lit(None).cast("bigint"))
    names = materialise(names, "tag-names")
    start = max(run.largest(model), 0 if held is None else largest_id(held, "tag_id"))
    new = materialise(assign_dense_ids(names.where("tag_id is null").select("name", F.xxhash64("name").alias("order")), "order", start, "id")
                      .select("id", "name"), "tags")
    return names.where("tag_id is not null").unionByName(new.select("name", F.col("id").alias("tag_id"))), new


def write_blog(run: Run) -> dict[str, DataFrame]:
    """Blog posts of articles and entries, in one form, with their tags."""
    site, cfg = run.site, run.config
    contents = publish.blog_contents(site).join(run.fresh("article", "entry"), ["source", "item_id"])
    contents = materialise(contents, "blog-contents")
    found = run.written("files").where("found").select(files.file_key(F.col("url")).alias("key"), "target_url").dropDuplicates(["key"])
    intro = contents.where("intro_image is not null").select("source", "item_id", files.file_key(
        links.absolute_url(F.col("intro_image"), cfg.site_url)).alias("key"), "intro_image")
    external = links.link_kind(F.col("intro_image"), cfg.site_authority) == "external"
    intro = intro.join(found, "key", "left").select("source", "item_id", F.when(external, F.col("intro_image")).otherwise(F.col("target_url")).alias("image"))
    texts = run.relinked(contents.select("source", "item_id", F.col("text").alias("html")), stored=True)
    details = site.table("cms_content").select(
        F.lit("article").alias("source"), F.col("id").alias("item_id"), F.coalesce("publish_up", "created").alias("post_date"),
        (F.col("state") == 1).alias("published"), F.col("state").isin(0, 1).alias("active")).unionByName(
        site.table("blog_entries").select(
            F.lit("entry").alias("source"), F.col("id").alias("item_id"), F.coalesce("publish_up", "created").alias("post_date"),
            (F.col("published") == 1).alias("published"), (F.col("state") == 0).alias("active")))
    key = ["source", "item_id"]
    posts = materialise(contents.join(texts, key).join(intro, key, "left").join(details, key).select(
        "id", "source", "item_id", F.col("title").alias("name"), F.col("partner_id").alias("author_id"), "lang", "post_date",
        "published", "active", "meta_keywords", "meta_description", publish.blog_body(F.col("html"), F.col("image"), cfg).alias("body")), "posts")

    tags = contents.select("id", F.explode("tag_names").alias("name"))
    titles = site.table("cms_tags").select(F.col("id").alias("record_id"), F.trim("title").alias("name"))
    earlier = provenance_map(site.table("migration_tracks"), cfg.site_url, site.source_table("tags"), "blog.tag") \
        .join(titles, "record_id").select("name", F.col("target_id").alias("tag_id"))
    ids, new = named_tags(run, "blog_tags", "blog.tag", tags.select("name").distinct(), earlier)
    tracks = [run.track(posts.where(F.col("source") == kind), "blog.post", table, "item_id")
              for kind, table in (("article", "content"), ("entry", "easyblog_post"))]
    return {"blog_posts": posts.drop("source", "item_id"), "blog_tags": new,
            "blog_post_tags": tags.join(ids, "name").select(F.col("id").alias("post_id"), "tag_id"), "tracks": tracks[0].unionByName(tracks[1])}


def write_forum(run: Run) -> dict[str, DataFrame]:
    """Forum posts with the dates and authors they had, their tags, votes and comments."""
    site, cfg = run.site, run.config
    forum_id, lang = publish.destination_forum(site)
    places = run.written("items").where("kind = 'post'").select(F.col("source_id").alias("post_id"), F.col("target_id").alias("target"))
    attached = run.written("files").where("found and source_id is not null").select(
        "post_id", F.col("source_id").alias("source_attachment_id"), "name", "attachment_id",
        F.when(F.col("target_url").startswith("/web/image/"), F.col("target_url")).alias("image_url"), F.col("target_url").alias("content_url"))
    rows = forum.forum_sources(site, attached).join(run.fresh("post").withColumnRenamed("item_id", "post_id"), "post_id")
    texts = run.relinked(rows.select("source", F.col("post_id").alias("item_id"), sanitise(F.col("body"))["html"].alias("html")))
    parents = forum.thread_parents(site).select("post_id", "parent_post_id") \
        .join(places.select(F.col("post_id").alias("parent_post_id"), F.col("target").alias("parent_id")), "parent_post_id")
    posts = rows.drop("parent_id").join(texts.select(F.col("item_id").alias("post_id"), "html"), "post_id") \
        .join(parents.select("post_id", "parent_id"), "post_id", "left") \
        .select("id", "post_id", F.lit(forum_id).cast("bigint").alias("forum_id"), F.lit(lang).cast("string").alias("lang"), "parent_id",
                "name", F.col("html").alias("body"), "views", "is_correct", F.col("partner_id").alias("author_id"),
                "create_date", "write_date", F.when(F.col("user_id") != 0, F.col("partner_id")).alias("write_partner_id"))
    posts = materialise(posts, "forum-posts")

    tags = publish.extras(site, "post_tag").select("post_id", F.trim("text").alias("name")).distinct() \
        .join(posts.select("id", "post_id"), "post_id")
    ids, new = named_tags(run, "forum_tags", "forum.tag", tags.select("name").distinct())
    votes = run.untracked(publish.counted_votes(site), "forum.post.vote", "discuss_votes").join(places, "post_id")
    votes = run.numbered(votes, "forum.post.vote", "votes")
    comments = run.untracked(publish.extras(site, "comment"), "mail.message", "discuss_comments").join(places, "post_id") \
        .join(run.written("people").select("user_id", "partner_id"), "user_id", "left")
    comments = run.numbered(comments, "mail.message", "comments")
    tracks = run.track(posts, "forum.post", "discuss_posts", "post_id") \
        .unionByName(run.track(votes, "forum.post.vote", "discuss_votes", "record")) \
        .unionByName(run.track(comments, "mail.message", "discuss_comments", "record"))
    return {"forum_posts": posts.drop("post_id"), "forum_tags": new.withColumn("forum_id", F.lit(forum_id).cast("bigint")),
            "forum_post_tags": tags.join(ids, "name").select(F.col("id").alias("post_id"), "tag_id"),
            "votes": votes.select("id", F.col("target").alias("post_id"), "partner_id", "value", "created"),
            "messages": comments.select(
                "id", F.lit("forum.post").alias("model"), F.col("target").alias("res_id"),
                F.coalesce("partner_id", F.lit(cfg.default_partner_id)).cast("bigint").alias("author_id"),
                publish.message_body(F.col("text")).alias("body"), F.col("created").alias("date")),
            "tracks": tracks}


def write_redirects(run: Run) -> dict[str, DataFrame]:
    """Which old address leads where, and the 301s that are still missing."""
    pairs = materialise(links.address_pairs(run.site, run.written("items")), "pairs")
    existing, before = run.site.table("site_redirects"), run.site.written("redirects")
    if before is not None:
        existing = existing.unionByName(before)
    new = redirects_to_create(pairs, existing).withColumn("order", F.xxhash64("url_from"))
    rows = assign_dense_ids(materialise(new, "redirects"), "order", largest_id(existing), "id").select(
        "id", F.lit(1).cast("bigint").alias("website_id"), "url_from", "url_to", F.col("type").alias("redirect_type"),
        F.lit(True).alias("active"), F.current_timestamp().cast("timestamp_ntz").alias("create_date"))
    return {"url_map": pairs, "redirects": rows}


STAGES: dict[str, Callable[[Run], dict[str, DataFrame]]] = {
    "people": write_people, "files": write_files, "items": write_items, "pages": write_pages, "blog": write_blog,
    "forum": write_forum, "redirects": write_redirects}


def run_migration(spark: SparkSession, root: str, out: str, config: MigrationConfig = DEFAULT_CONFIG,
                  categories: DataFrame | None = None, user_map: DataFrame | None = None,
                  changes: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> list[str]:
    """Move everything from the source tables in ``root`` to the destination tables in ``out``.

    ``categories(category_id, language)`` are the discussion categories of the old site, and
    ``user_map(user_id, partner_id)`` is the reviewed list of users (see
    :func:`sitewright.plans.users.read_user_map`).  ``changes`` maps names of destination tables to
    functions that their new rows pass before they are written.  Returns the stages that had to run.
    """
    done = []
    site = Site(spark, root, config, out)
    run = Run(site, categories, user_map)
    for name, stage in STAGES.items():
        if not site.destination.is_done(config.run_id, name):
            tables = stage(run)
            site.destination.write(config.run_id, name, {
                table: (changes or {}).get(table, lambda rows: rows)(rows) for table, rows in tables.items()})
            done.append(name)
    site.release()
    return done


def migrated_content(spark: SparkSession, root: str, out: str, config: MigrationConfig = DEFAULT_CONFIG,
                     categories: DataFrame | None = None) -> DataFrame:
    """Run the migration into ``out`` and return what it created: kind, source_id, target_id,
    partner_id, old_url and new_url of every page and post."""
    run_migration(spark, root, out, config, categories)
    return Site(spark, root, config, out).destination.read("items", config.run_id).where("fresh").drop("fresh")
