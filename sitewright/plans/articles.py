"""Articles, categories and menus of the old site: trees, menu targets, language, URLs,
classification by rules, and the page and blog-post rows built from articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.functions.language import language_is_active, lookup_language
from sitewright.functions.params import article_intro_image as intro_image_of
from sitewright.functions.text import slug, slug_path, trim_space
from sitewright.functions.urls import query_params, url_path
from sitewright.operators.hierarchy import Closure, ancestor_closure
from sitewright.operators.matching import tag_targets, untracked
from sitewright.plans.site import Site


# ---------------------------------------------------------------- trees

def category_tree(site: Site) -> Closure:
    def build() -> Closure:
        tree = site.table("cms_categories").select(F.col("id").alias("node"),
                                                   F.col("parent_id").alias("parent"))
        return ancestor_closure(tree, "categories")
    return site.memo("category_tree", build)


def menu_tree(site: Site) -> Closure:
    def build() -> Closure:
        tree = site.table("cms_menu").select(F.col("id").alias("node"),
                                             F.col("parent_id").alias("parent"))
        return ancestor_closure(tree, "menus")
    return site.memo("menu_tree", build)


def category_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every category with each ancestor up to the root and its distance."""
    pairs = category_tree(Site(spark, root)).pairs
    return pairs.select(F.col("node").alias("category_id"), F.col("ancestor").alias("ancestor_id"),
                        F.col("depth").cast("int").alias("depth"))


def category_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Categories whose parent walk ends in a cycle or at a parent naming no category."""
    problems = category_tree(Site(spark, root)).problems
    return problems.select(F.col("node").alias("category_id"), "problem", "last_id")


def write_category_ancestors(spark: SparkSession, root: str, out: str) -> None:
    """Write the closure and, beside it, the categories on a broken walk as rejects, as new
    folders under ``out`` (an existing folder is an error, never replaced)."""
    tree = category_tree(Site(spark, root))
    category_ancestors(spark, root).write.parquet(f"{out}/category_ancestors")
    tree.problems.write.parquet(f"{out}/category_rejects")


def menu_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every menu item with each ancestor up to the root and its distance."""
    pairs = menu_tree(Site(spark, root)).pairs
    return pairs.select(F.col("node").alias("menu_id"), F.col("ancestor").alias("ancestor_id"),
                        F.col("depth").cast("int").alias("depth"))


# ---------------------------------------------------------------- menus

def menu_targets(site: Site) -> DataFrame:
    def build() -> DataFrame:
        menus = site.table("cms_menu")
        params = query_params(F.col("link"))
        parsed = menus.select(
            F.col("id").alias("menu_id"), "path", "language", "parent_id",
            (url_path(F.col("link")) == "index.php").alias("_index"),
            params["option"].alias("_option"), params["view"].alias("_view"),
            params["id"].try_cast("bigint").alias("_raw"))
        parsed = parsed.select(
            "menu_id", "path", "language", "parent_id", "_option", "_view", "_index",
            F.when(F.col("_index") & (F.col("_raw") != 0), F.col("_raw")).alias("link_id"))
        is_content = F.col("_index") & (F.col("_option") == "com_content")
        want_article = parsed.where(is_content & (F.col("_view") == "article")) \
            .select("menu_id", "link_id")
        want_category = parsed.where(is_content & F.col("_view").isin("category", "categories")) \
            .select("menu_id", "link_id")
        # The menu side is the small one; the semi joins let it be broadcast against the
        # content table instead of shuffling all article ids.
        articles = site.table("cms_content").select(F.col("id").alias("link_id"))
        categories = site.table("cms_categories").select(F.col("id").alias("link_id"))
        art = want_article.join(articles, "link_id", "left_semi") \
            .select("menu_id", F.col("link_id").alias("article_id"))
        cat = want_category.join(categories, "link_id", "left_semi") \
            .select("menu_id", F.col("link_id").alias("category_id"))
        return parsed.join(art, "menu_id", "left").join(cat, "menu_id", "left").select(
            "menu_id", "link_id", "article_id", "category_id",
            (F.col("_index") & (F.col("_option") == "com_easyblog") & (F.col("_view") == "latest"))
            .alias("easyblog"),
            "path", "language", "parent_id")
    return site.shared("menu_targets", build)


def menu_link_targets(spark: SparkSession, root: str) -> DataFrame:
    """Each menu link parsed into article, category or blog targets."""
    return menu_targets(Site(spark, root)).select(
        "menu_id", "link_id", "article_id", "category_id",
        F.coalesce(F.col("easyblog"), F.lit(False)).alias("easyblog"))


def first_menus(site: Site) -> DataFrame:
    """kind ('article' | 'category'), target_id → the smallest menu id pointing at it."""
    def build() -> DataFrame:
        t = menu_targets(site)
        pointed = t.where(F.col("article_id").isNotNull()).select(
            F.lit("article").alias("kind"), F.col("article_id").alias("target_id"),
            "menu_id", "path", "language").unionByName(
            t.where(F.col("category_id").isNotNull()).select(
                F.lit("category").alias("kind"), F.col("category_id").alias("target_id"),
                "menu_id", "path", "language"))
        first = F.min_by(F.struct("menu_id", "path", "language"), F.col("menu_id")).alias("m")
        return pointed.groupBy("kind", "target_id").agg(first).select(
            "kind", "target_id", F.col("m.menu_id").alias("menu_id"),
            F.col("m.path").alias("menu_path"), F.col("m.language").alias("menu_language"))
    return site.shared("first_menus", build)


def first_menu(spark: SparkSession, root: str) -> DataFrame:
    """First menu item of every article and category that has one."""
    return first_menus(Site(spark, root))


# ---------------------------------------------------------------- language

def language_lookup(spark: SparkSession, root: str,
                    config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distinct source language code with its destination language."""
    site = Site(spark, root, config)
    codes = None
    for name in ("cms_content", "cms_categories", "cms_menu", "blog_entries", "discuss_posts"):
        part = site.table(name).select(F.col("language").alias("code"))
        codes = part if codes is None else codes.unionByName(part)
    codes = codes.where(F.col("code").isNotNull()).distinct()
    lang = lookup_language(F.col("code"), config.languages)
    return codes.select("code", lang.alias("lang"),
                        language_is_active(lang, config.languages).alias("lang_active"))


def _menu_chain_language(site: Site) -> DataFrame:
    """menu_id → first language found walking the menu and its ancestors, nearest first,
    looking only at menus that have a parent."""
    menus = site.table("cms_menu").select("id", "parent_id", "language")
    ids = menus.select(F.col("id").alias("parent_id"))
    with_parent = menus.where(F.col("parent_id") != 0).join(ids, "parent_id", "left_semi") \
        .select(F.col("id").alias("ancestor"),
                lookup_language(F.col("language"), site.config.languages).alias("lang")) \
        .where(F.col("lang").isNotNull())
    chain = menu_tree(site).pairs.join(with_parent, "ancestor")
    return site.shared("menu_chain_language", lambda: chain.groupBy(
        F.col("node").alias("menu_id")).agg(F.min_by("lang", "depth").alias("menu_lang")))


def _category_chain_language(site: Site) -> DataFrame:
    """category_id → first language found on its chain, nearest first, root included."""
    cats = site.table("cms_categories").select(
        F.col("id").alias("ancestor"),
        lookup_language(F.col("language"), site.config.languages).alias("lang")) \
        .where(F.col("lang").isNotNull())
    chain = category_tree(site).pairs.join(cats, "ancestor")
    return site.shared("category_chain_language", lambda: chain.groupBy(
        F.col("node").alias("category_id")).agg(F.min_by("lang", "depth").alias("category_lang")))


def article_languages(site: Site) -> DataFrame:
    """article_id, lang, source ('own' | 'menu' | 'category' | null)."""
    def build() -> DataFrame:
        arts = site.table("cms_content").select(
            F.col("id").alias("article_id"), F.col("catid").alias("category_id"),
            lookup_language(F.col("language"), site.config.languages).alias("own"))
        menus = first_menus(site).where(F.col("kind") == "article").select(
            F.col("target_id").alias("article_id"), "menu_id")
        joined = arts.join(menus, "article_id", "left") \
            .join(_menu_chain_language(site), "menu_id", "left") \
            .join(_category_chain_language(site), "category_id", "left")
        has_menu = F.col("menu_id").isNotNull()
        lang = F.coalesce(F.col("own"), F.when(has_menu, F.coalesce("menu_lang", "category_lang")))
        source = (F.when(F.col("own").isNotNull(), F.lit("own"))
                  .when(has_menu & F.col("menu_lang").isNotNull(), F.lit("menu"))
                  .when(has_menu & F.col("category_lang").isNotNull(), F.lit("category")))
        return joined.select("article_id", lang.alias("lang"), source.alias("source"))
    return site.shared("article_languages", build)


def article_language(spark: SparkSession, root: str,
                     config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Destination language of every article: own code, else first menu chain, else
    category chain (the chains only for articles that have a menu)."""
    return article_languages(Site(spark, root, config))


# ---------------------------------------------------------------- URLs

def _category_url_prefix(site: Site) -> DataFrame:
    """category_id → '/' menu path '/' segments of the nearest menu'd category on its chain
    (topmost element of the chain excluded), segments 'id-alias/' of nearer categories."""
    pairs = category_tree(site).pairs
    top = pairs.groupBy("node").agg(F.max("depth").alias("_top"))
    chain = pairs.join(top, "node").where(F.col("depth") < F.col("_top"))
    cat_menus = first_menus(site).where(F.col("kind") == "category").select(
        F.col("target_id").alias("ancestor"), "menu_path")
    found = chain.join(cat_menus, "ancestor").groupBy("node").agg(
        F.min_by(F.struct("depth", "menu_path"), "depth").alias("f")) \
        .select("node", F.col("f.depth").alias("_at"), F.col("f.menu_path").alias("menu_path"))
    cats = site.table("cms_categories").select(
        F.col("id").alias("ancestor"), F.concat_ws("-", F.col("id").cast("string"), "alias")
        .alias("seg"))
    nearer = chain.join(found, "node").where(F.col("depth") < F.col("_at")) \
        .join(cats, "ancestor").groupBy("node").agg(
            F.array_sort(F.collect_list(F.struct("depth", "seg"))).alias("segs"))
    return site.shared("category_url_prefix", lambda: found.join(nearer, "node", "left").select(
        F.col("node").alias("category_id"),
        F.concat(F.lit("/"), F.col("menu_path"), F.lit("/"),
                 F.coalesce(F.array_join(F.transform("segs", lambda s: F.concat(s["seg"], F.lit("/"))), ""),
                            F.lit(""))).alias("prefix")))


def article_sef_urls(site: Site) -> DataFrame:
    def build() -> DataFrame:
        arts = site.table("cms_content").select(
            F.col("id").alias("article_id"), F.col("catid").alias("category_id"), "alias")
        menus = first_menus(site).where(F.col("kind") == "article").select(
            F.col("target_id").alias("article_id"), "menu_path")
        joined = arts.join(menus, "article_id", "left") \
            .join(_category_url_prefix(site), "category_id", "left") \
            .join(article_languages(site).select("article_id", "lang"), "article_id", "left")
        url = F.when(F.col("menu_path").isNotNull(), F.concat(F.lit("/"), F.col("menu_path"))) \
            .when(F.col("prefix").isNotNull(), F.concat(
                F.col("prefix"), F.col("article_id").cast("string"), F.lit("-"), F.col("alias")))
        sef = F.when(F.col("lang").isNotNull() & url.isNotNull(),
                     F.concat(F.lit("/"), F.substring("lang", 1, 2), url)).otherwise(url)
        return joined.select("article_id", sef.alias("url"))
    return site.shared("article_sef_urls", build)


def article_sef_url(spark: SparkSession, root: str,
                    config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Friendly URL of every article on the old site."""
    return article_sef_urls(Site(spark, root, config))


def page_urls(site: Site) -> DataFrame:
    arts = site.table("cms_content").select(F.col("id").alias("article_id"),
                                            F.col("catid").alias("category_id"), "alias")
    cats = site.table("cms_categories").select(F.col("id").alias("category_id"),
                                               F.col("path").alias("cat_path"))
    joined = arts.join(cats, "category_id", "left") \
        .join(article_languages(site).select("article_id", "lang"), "article_id", "left")
    url = F.concat(F.lit("/"), F.coalesce(slug_path(F.col("cat_path")), F.lit("")), F.lit("/"),
                   slug(F.col("alias")))
    sef = F.when(F.col("lang").isNotNull(), F.concat(F.lit("/"), F.col("lang"), url)).otherwise(url)
    return joined.select("article_id", url.alias("url"), sef.alias("sef_url"))


def page_url(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Destination page URL of every article, from its category path and alias."""
    return page_urls(Site(spark, root, config))


# ---------------------------------------------------------------- rules

def article_targets(site: Site) -> DataFrame:
    """article_id, target, rule_seq: the smallest-seq rule whose category is on the chain."""
    def build() -> DataFrame:
        rules = site.spark.createDataFrame(
            [(r.seq, r.category_id, r.target) for r in site.config.article_rules],
            "rule_seq int, ancestor bigint, target string")
        arts = site.table("cms_content").select(F.col("id").alias("article_id"),
                                                F.col("catid").alias("node"))
        # The rule list is configuration: a handful of rows, broadcast by construction.
        hits = category_tree(site).pairs.join(F.broadcast(rules), "ancestor") \
            .groupBy("node").agg(F.min_by(F.struct("rule_seq", "target"), "rule_seq").alias("r"))
        return arts.join(hits, "node").select(
            "article_id", F.col("r.target").alias("target"), F.col("r.rule_seq").alias("rule_seq"))
    return site.shared("article_targets", build)


def classify_articles(spark: SparkSession, root: str,
                      config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Articles sent to pages or the blog by the ordered category rules."""
    return article_targets(Site(spark, root, config))


def content_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories an operator can pick in article rules (system or content extension)."""
    cats = Site(spark, root).table("cms_categories")
    return cats.where(F.col("extension").isin("system", "com_content")).select(
        F.col("id").alias("category_id"), "title", "path")


# ---------------------------------------------------------------- references

def resolve_article_references(spark: SparkSession, root: str) -> DataFrame:
    """Author and category keys of every article resolved to existing source rows."""
    site = Site(spark, root)
    arts = site.table("cms_content").select("id", "created_by", "catid")
    users = site.table("cms_users").select(F.col("id").alias("created_by"),
                                           F.lit(True).alias("author_found"))
    cats = site.table("cms_categories").select(F.col("id").alias("catid"),
                                               F.lit(True).alias("category_found"))
    joined = arts.join(users, "created_by", "left").join(cats, "catid", "left")
    a_found = F.coalesce(F.col("author_found"), F.lit(False)) & (F.col("created_by") != 0)
    c_found = F.coalesce(F.col("category_found"), F.lit(False)) & (F.col("catid") != 0)
    return joined.select(F.col("id").alias("article_id"),
                         F.when(a_found, F.col("created_by")).alias("author_id"),
                         F.when(c_found, F.col("catid")).alias("category_id"),
                         a_found.alias("author_found"), c_found.alias("category_found"))


def tag_links(site: Site) -> DataFrame:
    """Distinct (article_id, tag_id) pairs of the tag map whose two ends exist."""
    def build() -> DataFrame:
        links = site.table("cms_tag_map").select(F.col("content_item_id").alias("article_id"),
                                                 "tag_id")
        arts = site.table("cms_content").select(F.col("id").alias("article_id"))
        tags = site.table("cms_tags").select(F.col("id").alias("tag_id"))
        return links.join(arts, "article_id", "left_semi").join(tags, "tag_id", "left_semi") \
            .select("article_id", "tag_id").distinct()
    return site.shared("tag_links", build)


def resolve_tag_links(spark: SparkSession, root: str) -> DataFrame:
    """Article–tag link pairs whose article and tag both exist, each pair once."""
    return tag_links(Site(spark, root))


def write_tag_links(spark: SparkSession, root: str, out: str) -> None:
    """Write the resolved pairs as the destination's article–tag link table (a new folder)."""
    resolve_tag_links(spark, root).write.parquet(f"{out}/article_tag_links")


def blog_tags_for_source_tags(site: Site) -> DataFrame:
    """tag_id, name, blog_tag_id, matched_by, creates: the destination blog tag of every
    source tag, its name trimmed; kept from an earlier run, reused by name, or new (one per
    name), as :func:`sitewright.operators.matching.tag_targets` decides."""
    tags = site.table("cms_tags").select(F.col("id").alias("tag_id"),
                                         trim_space(F.col("title")).alias("name"))
    return tag_targets(tags, site.table("migration_tracks"), site.config.site_url,
                       site.source_table("tags"), "blog.tag") \
        .withColumnRenamed("target_id", "blog_tag_id")


def blog_tag_rows(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Destination blog tag of every source tag: kept from an earlier run, reused by name, or
    new (one per name)."""
    return blog_tags_for_source_tags(Site(spark, root, config))


def article_intro_image(spark: SparkSession, root: str) -> DataFrame:
    """Intro image path of every article from its images JSON, site-absolute."""
    arts = Site(spark, root).table("cms_content")
    return arts.select(F.col("id").alias("article_id"), intro_image_of(F.col("images")).alias("url"))


# ---------------------------------------------------------------- destination rows

def _untracked_articles(site: Site, target_model: str) -> DataFrame:
    arts = site.table("cms_content").withColumnRenamed("id", "article_id")
    return untracked(arts, "article_id", site.table("migration_tracks"), site.config.site_url,
                     site.source_table("content"), target_model)


def _page_rows(site: Site) -> DataFrame:
    """Page articles no earlier run migrated, with language, old friendly URL and body; the
    meta fields ride along for the page views."""
    arts = _untracked_articles(site, "website.page")
    chosen = article_targets(site).where(F.col("target") == "page").select("article_id")
    rows = arts.join(chosen, "article_id", "left_semi") \
        .join(article_languages(site).select("article_id", "lang"), "article_id", "left") \
        .join(article_sef_urls(site), "article_id", "left")
    body = F.concat(F.lit("<h1>"), F.coalesce("title", F.lit("")), F.lit("</h1>"),
                    F.coalesce("introtext", F.lit("")), F.coalesce("fulltext", F.lit("")))
    return rows.select("article_id", F.col("title").alias("name"), F.col("lang").alias("language"),
                       "url", (F.col("state") == 1).alias("published"),
                       F.col("state").isin(0, 1).alias("active"), body.alias("body"),
                       F.col("metakey").alias("meta_keywords"),
                       F.col("metadesc").alias("meta_description"))


def pages_from_articles(site: Site) -> DataFrame:
    return _page_rows(site).select("article_id", "name", "language", "url", "published",
                                   "active", "body")


# The page view: a QWeb template named 'website.<slug of the page name>' that puts the page
# body inside the site layout, in the wrap area and a container.  Markup of the template:
PAGE_VIEW_HEAD = ('<t t-name="website.{key}"><t t-call="website.layout">'
                  '<div id="wrap" class="oe_structure oe_empty"><div class="container">')
PAGE_VIEW_TAIL = "</div></div></t></t>"


def page_view_rows(site: Site) -> DataFrame:
    """article_id, view_key, name, view_type, arch, meta_keywords, meta_description."""
    rows = _page_rows(site).withColumn("_slug", F.coalesce(slug(F.col("name")), F.lit("")))
    head_before, head_after = PAGE_VIEW_HEAD.split("{key}")
    key = F.concat(F.lit("website."), F.col("_slug"))
    arch = F.concat(F.lit(head_before), F.col("_slug"), F.lit(head_after), F.col("body"),
                    F.lit(PAGE_VIEW_TAIL))
    return rows.select("article_id", key.alias("view_key"), "name",
                       F.lit("qweb").alias("view_type"), arch.alias("arch"),
                       "meta_keywords", "meta_description")


def page_views(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The template view of every page the rules make from articles (not migrated yet): the
    page body inside the site layout, with the article's meta keywords and description."""
    return page_view_rows(Site(spark, root, config))


def migrate_articles_to_pages(spark: SparkSession, root: str,
                              config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """New website pages from the articles the rules send to pages, skipping those that an
    earlier run already migrated."""
    return pages_from_articles(Site(spark, root, config))


def blog_posts_from_articles(site: Site) -> DataFrame:
    from sitewright.plans.authors import author_partners

    arts = _untracked_articles(site, "blog.post")
    chosen = article_targets(site).where(F.col("target") == "blog").select("article_id")
    tags = site.table("cms_tags").select("id", trim_space(F.col("title")).alias("tag_name"))
    names = tag_links(site).join(tags.withColumnRenamed("id", "tag_id"), "tag_id") \
        .groupBy("article_id").agg(F.array_sort(F.collect_set("tag_name")).alias("tag_names"))
    authors = author_partners(site).withColumnRenamed("user_id", "created_by")
    rows = arts.join(chosen, "article_id", "left_semi") \
        .join(names, "article_id", "left") \
        .join(authors, "created_by", "left") \
        .join(article_languages(site).select("article_id", "lang"), "article_id", "left")
    return rows.select(
        "article_id", F.col("title").alias("name"),
        F.coalesce("partner_id", F.lit(site.config.default_partner_id)).cast("bigint")
        .alias("author_partner_id"),
        F.coalesce("tag_names", F.array().cast("array<string>")).alias("tag_names"),
        F.coalesce("publish_up", "created").alias("post_date"),
        (F.col("state") == 1).alias("published"),
        intro_image_of(F.col("images")).alias("intro_image"),
        F.col("lang").alias("language"), F.col("metakey").alias("meta_keywords"),
        F.col("metadesc").alias("meta_description"))


def migrate_articles_to_blog(spark: SparkSession, root: str,
                             config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """New blog posts from the articles the rules send to the blog, not yet migrated."""
    return blog_posts_from_articles(Site(spark, root, config))


# ---------------------------------------------------------------- SQL statements
# What the queries above return, each as one SQL statement over the source tables.  The tree
# walks are recursive with the visited ids carried along, so a cycle stops the walk.

def _walk_sql(table: str, name: str = "walk") -> str:
    return f"""{name}(node, ancestor, depth, seen) as (
  select id, id, 0, [id] from {table}
  union all
  select w.node, c.parent_id, w.depth + 1, list_append(w.seen, c.parent_id)
  from {name} w join {table} c on c.id = w.ancestor join {table} p on p.id = c.parent_id
  where c.parent_id <> 0 and not list_contains(w.seen, c.parent_id))"""


CATEGORY_ANCESTORS_SQL = f"""with recursive {_walk_sql('cms_categories')}
select node as category_id, ancestor as ancestor_id, depth from walk"""

MENU_ANCESTORS_SQL = f"""with recursive {_walk_sql('cms_menu')}
select node as menu_id, ancestor as ancestor_id, depth from walk"""

CATEGORY_CYCLES_SQL = f"""with recursive {_walk_sql('cms_categories')},
last as (select node, arg_max(ancestor, depth) as last_id from walk group by node)
select l.node as category_id,
       case when p.id is not null then 'cycle' else 'missing_parent' end as problem, l.last_id
from last l join cms_categories c on c.id = l.last_id left join cms_categories p on p.id = c.parent_id
where c.parent_id <> 0"""

CLASSIFY_ARTICLES_SQL = f"""with recursive {_walk_sql('cms_categories')},
rules(seq, category_id, target) as (values (1, 5, 'page'), (2, 2, 'blog'), (3, 3, 'page'),
                                           (4, 13, 'blog'))
select a.id as article_id, arg_min(r.target, r.seq) as target, cast(min(r.seq) as integer) as rule_seq
from cms_content a join walk w on w.node = a.catid join rules r on r.category_id = w.ancestor
group by a.id"""

CONTENT_CATEGORIES_SQL = """select id as category_id, title, path from cms_categories
where extension in ('system', 'com_content')"""

RESOLVE_ARTICLE_REFERENCES_SQL = """
select c.id as article_id,
       case when u.id is not null and c.created_by <> 0 then c.created_by end as author_id,
       case when k.id is not null and c.catid <> 0 then c.catid end as category_id,
       (u.id is not null and c.created_by <> 0) as author_found,
       (k.id is not null and c.catid <> 0) as category_found
from cms_content c left join cms_users u on u.id = c.created_by
left join cms_categories k on k.id = c.catid"""

RESOLVE_TAG_LINKS_SQL = """select distinct content_item_id as article_id, tag_id from cms_tag_map
where content_item_id in (select id from cms_content) and tag_id in (select id from cms_tags)"""

ARTICLE_INTRO_IMAGE_SQL = """
select id as article_id,
       case when v is null then null when starts_with(v, '/') then v else '/' || v end as url
from (select id, case when json_valid(images)
                      then nullif(json_extract_string(images, '$.image_intro'), '') end as v
      from cms_content)"""

_LANGS_SQL = """langs(code, active, seq) as (values ('en_US', true, 1), ('en_GB', false, 2),
  ('fr_FR', true, 3), ('de_AT', true, 4), ('de_DE', false, 5), ('vi_VN', true, 6),
  ('pt_BR', false, 7))"""


def _lookup_sql(codes: str) -> str:
    """CTEs mapping the distinct ``code`` values of ``codes`` to ``lang``/``lang_active``."""
    return f"""{_LANGS_SQL},
codes as (select distinct code from ({codes}) where code is not null),
cand as (
  select c.code, l.code as lang, l.active,
         case when l.active and l.code = replace(c.code, '-', '_') then 1
              when l.active and starts_with(l.code, substr(replace(c.code, '-', '_'), 1, 2)) then 2
              when l.code = replace(c.code, '-', '_') then 3
              when starts_with(l.code, substr(replace(c.code, '-', '_'), 1, 2)) then 4 end as phase,
         l.seq
  from codes c, langs l where c.code <> ''),
lookup as (
  select codes.code, p.lang, p.lang_active from codes left join (
    select code, arg_min(lang, phase * 10 + seq) as lang,
           arg_min(active, phase * 10 + seq) as lang_active
    from cand where phase is not null group by code) p on p.code = codes.code)"""


LANGUAGE_LOOKUP_SQL = "with " + _lookup_sql(
    "select language as code from cms_content union all select language from cms_categories "
    "union all select language from cms_menu union all select language from blog_entries "
    "union all select language from discuss_posts") + " select code, lang, lang_active from lookup"

_MENU_TARGETS_SQL = """m as (
  select id, link, path, language,
         split_part(link, '?', 1) = 'index.php' as is_index,
         list_filter(string_split(case when strpos(link, '?') > 0
                                       then substr(link, strpos(link, '?') + 1) else '' end, '&'),
                     lambda x: strpos(x, '=') > 0) as parts
  from cms_menu),
p as (
  select id, path, language, is_index,
         substr(list_reverse(list_filter(parts, lambda x: split_part(x, '=', 1) = 'option'))[1],
                length('option=') + 1) as opt,
         substr(list_reverse(list_filter(parts, lambda x: split_part(x, '=', 1) = 'view'))[1],
                length('view=') + 1) as vw,
         try_cast(substr(list_reverse(list_filter(parts, lambda x: split_part(x, '=', 1) = 'id'))[1],
                         length('id=') + 1) as bigint) as raw_id
  from m),
t as (
  select p.id as menu_id, p.path, p.language,
         case when is_index and raw_id <> 0 then raw_id end as link_id,
         case when is_index and raw_id <> 0 and opt = 'com_content' and vw = 'article'
               and raw_id in (select id from cms_content) then raw_id end as article_id,
         case when is_index and raw_id <> 0 and opt = 'com_content'
               and vw in ('category', 'categories')
               and raw_id in (select id from cms_categories) then raw_id end as category_id,
         coalesce(is_index and opt = 'com_easyblog' and vw = 'latest', false) as easyblog
  from p)"""

MENU_LINK_TARGETS_SQL = "with " + _MENU_TARGETS_SQL + \
    " select menu_id, link_id, article_id, category_id, easyblog from t"

FIRST_MENU_SQL = "with " + _MENU_TARGETS_SQL + """,
pointed as (select 'article' as kind, article_id as target_id, menu_id, path, language from t
            where article_id is not null
            union all
            select 'category', category_id, menu_id, path, language from t
            where category_id is not null)
select kind, target_id, min(menu_id) as menu_id, arg_min(path, menu_id) as menu_path,
       arg_min(language, menu_id) as menu_language
from pointed group by kind, target_id"""

# Article language: own code, else (only with a first menu) the menu chain, where only menus
# having an existing parent count, else the category chain, root included.
_ARTICLE_LANGUAGE_CTES = _walk_sql("cms_categories", "cwalk") + ",\n" + \
    _walk_sql("cms_menu", "mwalk") + ",\n" + _lookup_sql(
        "select language as code from cms_content union all select language from cms_menu "
        "union all select language from cms_categories") + ",\n" + _MENU_TARGETS_SQL + """,
pointed as (select 'article' as kind, article_id as target_id, menu_id, path from t
            where article_id is not null
            union all
            select 'category', category_id, menu_id, path from t where category_id is not null),
firsts as (select kind, target_id, min(menu_id) as menu_id, arg_min(path, menu_id) as menu_path
           from pointed group by kind, target_id),
menu_lang as (
  select w.node as menu_id, arg_min(l.lang, w.depth) as lang
  from mwalk w join cms_menu m on m.id = w.ancestor join lookup l on l.code = m.language
  where m.parent_id <> 0 and m.parent_id in (select id from cms_menu) and l.lang is not null
  group by w.node),
cat_lang as (
  select w.node as category_id, arg_min(l.lang, w.depth) as lang
  from cwalk w join cms_categories c on c.id = w.ancestor join lookup l on l.code = c.language
  where l.lang is not null group by w.node),
al as (
  select a.id as article_id,
         coalesce(o.lang, case when f.menu_id is not null then coalesce(ml.lang, cl.lang) end)
           as lang,
         case when o.lang is not null then 'own'
              when f.menu_id is not null and ml.lang is not null then 'menu'
              when f.menu_id is not null and cl.lang is not null then 'category' end as source
  from cms_content a left join lookup o on o.code = a.language
  left join firsts f on f.kind = 'article' and f.target_id = a.id
  left join menu_lang ml on ml.menu_id = f.menu_id
  left join cat_lang cl on cl.category_id = a.catid)"""

ARTICLE_LANGUAGE_SQL = f"""with recursive {_ARTICLE_LANGUAGE_CTES}
select article_id, lang, source from al"""

# Friendly URL: first menu's path; else the nearest category (topmost chain element left out)
# having a first menu, with 'id-alias/' of the nearer categories and 'id-alias' of the article.
_ARTICLE_SEF_CTES = _ARTICLE_LANGUAGE_CTES + """,
top as (select node, max(depth) as top_depth from cwalk group by node),
chain as (select w.node, w.ancestor, w.depth from cwalk w join top using (node)
          where w.depth < top.top_depth),
found as (select c.node, arg_min(f.menu_path, c.depth) as menu_path, min(c.depth) as at_depth
          from chain c join firsts f on f.kind = 'category' and f.target_id = c.ancestor
          group by c.node),
prefix as (
  select fd.node as category_id,
         '/' || fd.menu_path || '/' || coalesce((
           select string_agg(cast(k.id as varchar) || '-' || k.alias || '/', '' order by ch.depth)
           from chain ch join cms_categories k on k.id = ch.ancestor
           where ch.node = fd.node and ch.depth < fd.at_depth), '') as prefix
  from found fd),
u as (
  select a.id as article_id,
         case when f.menu_path is not null then '/' || f.menu_path
              when p.prefix is not null then p.prefix || cast(a.id as varchar) || '-' || a.alias
         end as url
  from cms_content a left join firsts f on f.kind = 'article' and f.target_id = a.id
  left join prefix p on p.category_id = a.catid),
sef as (
  select u.article_id,
         case when al.lang is not null and u.url is not null
              then '/' || substr(al.lang, 1, 2) || u.url else u.url end as url
  from u join al using (article_id))"""

ARTICLE_SEF_URL_SQL = f"with recursive {_ARTICLE_SEF_CTES} select article_id, url from sef"

_SLUG_SQL = "trim(regexp_replace(lower({}), '[^\\p{{L}}\\p{{Nd}}]+', '-', 'g'), '-')"

PAGE_URL_SQL = f"""with recursive {_ARTICLE_LANGUAGE_CTES},
u as (
  select a.id as article_id,
         '/' || coalesce(array_to_string(list_transform(string_split(k.path, '/'),
                                                        lambda s: {_SLUG_SQL.format('s')}), '/'), '')
             || '/' || {_SLUG_SQL.format('a.alias')} as url
  from cms_content a left join cms_categories k on k.id = a.catid)
select u.article_id, u.url,
       case when al.lang is not null then '/' || al.lang || u.url else u.url end as sef_url
from u join al using (article_id)"""

_CLASSIFY_CTE = """rules(seq, category_id, target) as (values (1, 5, 'page'), (2, 2, 'blog'),
                                                   (3, 3, 'page'), (4, 13, 'blog')),
cls as (select a.id as article_id, arg_min(r.target, r.seq) as target
        from cms_content a join cwalk w on w.node = a.catid join rules r on r.category_id = w.ancestor
        group by a.id)"""

VISIBLE_PAGES_SQL = f"""with recursive {_ARTICLE_LANGUAGE_CTES},
{_CLASSIFY_CTE}
select c.article_id, al.lang from cls c join al using (article_id)
where c.target = 'page' and (al.lang is null or al.lang = 'de_AT')"""

VISIBLE_TAGS_SQL = f"""with recursive {_ARTICLE_LANGUAGE_CTES},
{_CLASSIFY_CTE},
links as (select distinct content_item_id as article_id, tag_id from cms_tag_map
          where content_item_id in (select id from cms_content)
            and tag_id in (select id from cms_tags)),
shown as (select c.article_id from cls c join al using (article_id)
          where c.target = 'blog' and (al.lang is null or al.lang = 'fr_FR'))
select regexp_replace(t.title, '^\\s+|\\s+$', '', 'g') as tag_name,
       count(distinct l.article_id) as posts
from links l join shown s using (article_id) join cms_tags t on t.id = l.tag_id
group by 1"""

_NOT_TRACKED_SQL = """not exists (
  select 1 from migration_tracks t
  where t.old_website = 'http://old.example.org' and t.old_website_model = 'jos_content'
    and t.target_model = '{model}' and t.old_website_record_id = a.id)"""

# What migrate_articles_to_pages returns: untracked page articles with body, URL and flags.
MIGRATE_ARTICLES_TO_PAGES_SQL = f"""with recursive {_ARTICLE_SEF_CTES},
{_CLASSIFY_CTE}
select a.id as article_id, a.title as name, al.lang as language, s.url,
       a.state = 1 as published, a.state in (0, 1) as active,
       '<h1>' || coalesce(a.title, '') || '</h1>' || coalesce(a.introtext, '')
         || coalesce(a."fulltext", '') as body
from cms_content a join cls c on c.article_id = a.id and c.target = 'page'
join al on al.article_id = a.id join sef s on s.article_id = a.id
where {_NOT_TRACKED_SQL.format(model='website.page')}"""

# What blog_tag_rows returns: tracked tags keep their destination tag, then trimmed names
# reuse one, then one new tag per name numbered after the largest destination tag id.
BLOG_TAG_ROWS_SQL = """
with tr as (select old_website_record_id as tag_id, arg_max(target_id, id) as target_id
            from migration_tracks
            where old_website = 'http://old.example.org' and old_website_model = 'jos_tags'
              and target_model = 'blog.tag' group by 1),
t as (select id as tag_id, regexp_replace(title, '^\\s+|\\s+$', '', 'g') as name from cms_tags),
known as (select t.name, max(tr.target_id) as dest from t join tr using (tag_id) group by 1),
fresh as (select t.name, min(t.tag_id) as first_id from t left join known k using (name)
          where k.dest is null group by 1),
numbered as (select name, first_id,
                    (select coalesce(max(target_id), 0) from migration_tracks
                     where target_model = 'blog.tag') + row_number() over (order by first_id) as new_id
             from fresh)
select t.tag_id, t.name, coalesce(tr.target_id, k.dest, n.new_id) as blog_tag_id,
       case when tr.target_id is not null then 'tracked' when k.dest is not null then 'name'
            else 'new' end as matched_by,
       coalesce(n.first_id = t.tag_id, false) as creates
from t left join tr using (tag_id) left join known k using (name) left join numbered n using (name)"""

# What page_views returns: the same articles as migrate_articles_to_pages, their body inside
# the page template.
PAGE_VIEWS_SQL = f"""with recursive {_ARTICLE_SEF_CTES},
{_CLASSIFY_CTE},
pv as (select a.id as article_id, a.title as name, a.metakey, a.metadesc,
              coalesce(trim(regexp_replace(lower(a.title), '[^\\p{{L}}\\p{{Nd}}]+', '-', 'g'), '-'), '')
                as key,
              '<h1>' || coalesce(a.title, '') || '</h1>' || coalesce(a.introtext, '')
                || coalesce(a."fulltext", '') as body
       from cms_content a join cls c on c.article_id = a.id and c.target = 'page'
       where {_NOT_TRACKED_SQL.format(model='website.page')})
select article_id, 'website.' || key as view_key, name, 'qweb' as view_type,
       '<t t-name="website.' || key || '"><t t-call="website.layout">'
         || '<div id="wrap" class="oe_structure oe_empty"><div class="container">'
         || body || '</div></div></t></t>' as arch,
       metakey as meta_keywords, metadesc as meta_description
from pv"""

# What migrate_articles_to_blog returns: untracked blog articles with author, tags and image.
MIGRATE_ARTICLES_TO_BLOG_SQL = f"""with recursive {_ARTICLE_LANGUAGE_CTES},
{_CLASSIFY_CTE},
ap as (select old_website_record_id as uid, arg_max(target_id, id) as pid
       from migration_tracks
       where target_model = 'res.partner' and old_website = 'http://old.example.org'
         and old_website_model = 'jos_users' group by 1),
links as (select distinct content_item_id as article_id, tag_id from cms_tag_map
          where content_item_id in (select id from cms_content)
            and tag_id in (select id from cms_tags)),
names as (select l.article_id,
                 list_sort(list_distinct(list(regexp_replace(t.title, '^\\s+|\\s+$', '', 'g'))))
                   as tag_names
          from links l join cms_tags t on t.id = l.tag_id group by 1),
img as (select id, case when json_valid(images)
                        then nullif(json_extract_string(images, '$.image_intro'), '') end as v
        from cms_content)
select a.id as article_id, a.title as name, coalesce(ap.pid, 3) as author_partner_id,
       coalesce(n.tag_names, []::varchar[]) as tag_names,
       coalesce(a.publish_up, a.created) as post_date, a.state = 1 as published,
       case when img.v is null then null when starts_with(img.v, '/') then img.v
            else '/' || img.v end as intro_image,
       al.lang as language, a.metakey as meta_keywords, a.metadesc as meta_description
from cms_content a join cls c on c.article_id = a.id and c.target = 'blog'
join al on al.article_id = a.id join img on img.id = a.id
left join ap on ap.uid = a.created_by left join names n on n.article_id = a.id
where {_NOT_TRACKED_SQL.format(model='blog.post')}"""
