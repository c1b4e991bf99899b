"""Review reports for operators and provenance queries over earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.functions.text import slug
from sitewright.functions.urls import valid_site_url
from sitewright.operators.ids import assign_dense_ids
from sitewright.operators.matching import last_per_key, tracks_of
from sitewright.plans.articles import _CLASSIFY_CTE, _walk_sql, pages_from_articles
from sitewright.plans.site import Site

# Foreign-key columns of the source tables and the column each one names.
FOREIGN_KEYS = (
    ("cms_content", "created_by", "cms_users", "id"),
    ("cms_content", "catid", "cms_categories", "id"),
    ("cms_categories", "parent_id", "cms_categories", "id"),
    ("cms_menu", "parent_id", "cms_menu", "id"),
    ("cms_tag_map", "content_item_id", "cms_content", "id"),
    ("cms_tag_map", "tag_id", "cms_tags", "id"),
    ("blog_entries", "created_by", "cms_users", "id"),
    ("discuss_posts", "user_id", "cms_users", "id"),
    ("discuss_posts", "parent_id", "discuss_posts", "id"),
)


def dangling_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Per foreign-key column: rows, rows with key 0, rows whose key names no row."""
    site = Site(spark, root)
    parts = []
    for table, column, target, target_col in FOREIGN_KEYS:
        keys = site.table(target).select(F.col(target_col).alias("_k"), F.lit(True).alias("_found")) \
            .distinct()
        rows = site.table(table).select(F.col(column).alias("_k"))
        joined = rows.join(keys, "_k", "left")
        parts.append(joined.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_k") == 0, 1)).alias("zero"),
            F.count(F.when(F.col("_k").isNotNull() & (F.col("_k") != 0) &
                           F.col("_found").isNull(), 1)).alias("dangling"))
            .select(F.lit(f"{table}.{column}").alias("column_name"), "rows", "zero", "dangling"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def match_by_provenance(spark: SparkSession, root: str,
                        config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each source record of the site: the destination row of its latest track."""
    tracks = tracks_of(Site(spark, root, config).table("migration_tracks"), config.site_url)
    return last_per_key(tracks, ["target_model", "old_website_model", "old_website_record_id"],
                        "id", ["target_id"]).withColumnRenamed("rows", "tracks")


def migrated_rows(spark: SparkSession, root: str, site_url: str | None = "http://old.example.org",
                  table: str | None = "jos_content") -> DataFrame:
    """Destination rows from a site (any site when unset) and a source table (any when
    unset), inactive ones included."""
    tracks = tracks_of(Site(spark, root).table("migration_tracks"), site_url, table)
    return tracks.select("id", "target_model", "target_id", "old_website_record_id")


def migration_progress_report(spark: SparkSession, root: str) -> DataFrame:
    """Earlier runs per site, destination model and source table."""
    tracks = Site(spark, root).table("migration_tracks")
    keys = ["old_website", "target_model", "old_website_model"]
    per_record = tracks.groupBy(*keys, "old_website_record_id").agg(
        F.count(F.lit(1)).alias("n"))
    records = per_record.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("n") >= 2, 1)).alias("remigrated"))
    runs = tracks.groupBy(*keys).agg(F.count(F.lit(1)).alias("tracks"),
                                     F.count_distinct("migration_id").alias("runs"),
                                     F.max("migration_id").alias("last_run"))
    return records.join(runs, [records[k].eqNullSafe(runs[k]) for k in keys]).select(
        *[records[k] for k in keys], "records", "tracks", "remigrated", "runs", "last_run")


def site_url_check(spark: SparkSession, root: str) -> DataFrame:
    """Old-site addresses of the provenance rows, checked against the accepted form."""
    tracks = Site(spark, root).table("migration_tracks").where(F.col("old_website").isNotNull())
    return tracks.groupBy("old_website").agg(F.count(F.lit(1)).alias("rows")).select(
        "old_website", valid_site_url(F.col("old_website")).alias("valid"), "rows")


def slug_titles(spark: SparkSession, root: str) -> DataFrame:
    """URL slugs of article, blog and forum titles."""
    site = Site(spark, root)
    out = None
    for source, table in (("article", "cms_content"), ("blog", "blog_entries"),
                          ("post", "discuss_posts")):
        part = site.table(table).select(F.lit(source).alias("source"), F.col("id").alias("item_id"),
                                        slug(F.col("title")).alias("slug"))
        out = part if out is None else out.unionByName(part)
    return out


def assign_target_ids(spark: SparkSession, root: str,
                      config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ids of the new website pages, continuing after the existing page ids."""
    site = Site(spark, root, config)
    existing = site.table("migration_tracks").where(F.col("target_model") == "website.page") \
        .agg(F.coalesce(F.max("target_id"), F.lit(0))).scalar()
    pages = pages_from_articles(site).select("article_id")
    return assign_dense_ids(pages, "article_id", existing, "page_id")


# Source tables whose rows a rerun may have to create, by dataset name (without prefix).
RERUN_DATASETS = (("users", "cms_users"), ("content", "cms_content"),
                  ("easyblog_post", "blog_entries"), ("discuss_posts", "discuss_posts"))


def rerun_after_stop(spark: SparkSession, root: str,
                     config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per source table: records already tracked for the site, and rows still to create."""
    site = Site(spark, root, config)
    tracks = tracks_of(site.table("migration_tracks"), config.site_url)
    parts = []
    for dataset, table in RERUN_DATASETS:
        model = site.source_table(dataset)
        tracked_ids = tracks.where(F.col("old_website_model") == model) \
            .select(F.col("old_website_record_id").alias("id")).distinct()
        todo = site.table(table).select("id").join(tracked_ids, "id", "left_anti")
        flags = tracked_ids.select(F.lit(1).alias("t"), F.lit(0).alias("c")).unionByName(
            todo.select(F.lit(0).alias("t"), F.lit(1).alias("c")))
        parts.append(flags.agg(
            F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("tracked"),
            F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("to_create"))
            .select(F.lit(model).alias("dataset"), "tracked", "to_create"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# What match_by_provenance returns, as one SQL statement over the source tables.
MATCH_BY_PROVENANCE_SQL = """
select target_model, old_website_model, old_website_record_id,
       arg_max(target_id, id) as target_id, count(*) as tracks
from migration_tracks where old_website = 'http://old.example.org'
group by 1, 2, 3
"""

# What migrated_rows returns for the sample site and table.
MIGRATED_ROWS_SQL = """
select id, target_model, target_id, old_website_record_id from migration_tracks
where old_website = 'http://old.example.org' and old_website_model = 'jos_content'
"""

# What migration_progress_report returns.
MIGRATION_PROGRESS_REPORT_SQL = """
with per_record as (
  select old_website, target_model, old_website_model, old_website_record_id, count(*) as n
  from migration_tracks group by all),
a as (
  select old_website, target_model, old_website_model, count(*) as records,
         count(*) filter (where n >= 2) as remigrated
  from per_record group by all),
b as (
  select old_website, target_model, old_website_model, count(*) as tracks,
         count(distinct migration_id) as runs, max(migration_id) as last_run
  from migration_tracks group by all)
select a.old_website, a.target_model, a.old_website_model, records, tracks, remigrated, runs,
       last_run
from a join b on a.old_website is not distinct from b.old_website
  and a.target_model = b.target_model and a.old_website_model = b.old_website_model
"""

# What site_url_check returns.
SITE_URL_CHECK_SQL = """
select old_website, regexp_full_match(old_website, 'https?://[a-zA-Z0-9.\\-:]+') as valid,
       count(*) as rows
from migration_tracks where old_website is not null group by 1
"""

# What dangling_reference_report returns.
DANGLING_REFERENCE_REPORT_SQL = " union all ".join(
    f"""select '{t}.{c}' as column_name, count(*) as rows,
        count(*) filter (where {c} = 0) as zero,
        count(*) filter (where {c} is not null and {c} <> 0
                         and {c} not in (select {tc} from {tt})) as dangling
        from {t}""" for t, c, tt, tc in FOREIGN_KEYS)

# What slug_titles returns.
SLUG_TITLES_SQL = """
select source, item_id,
       trim(regexp_replace(lower(title), '[^\\p{L}\\p{Nd}]+', '-', 'g'), '-') as slug
from (select 'article' as source, id as item_id, title from cms_content
      union all select 'blog', id, title from blog_entries
      union all select 'post', id, title from discuss_posts)
"""

# What rerun_after_stop returns.
RERUN_AFTER_STOP_SQL = " union all ".join(
    f"""select 'jos_{d}' as dataset,
        (select count(distinct old_website_record_id) from migration_tracks
         where old_website = 'http://old.example.org' and old_website_model = 'jos_{d}') as tracked,
        (select count(*) from {t} where id not in (
            select old_website_record_id from migration_tracks
            where old_website = 'http://old.example.org' and old_website_model = 'jos_{d}'))
            as to_create""" for d, t in RERUN_DATASETS)

# What assign_target_ids returns: untracked page articles numbered after the largest page id.
ASSIGN_TARGET_IDS_SQL = f"""with recursive {_walk_sql('cms_categories', 'cwalk')},
{_CLASSIFY_CTE},
m as (select coalesce(max(target_id), 0) as m from migration_tracks
      where target_model = 'website.page'),
fresh as (
  select c.article_id from cls c
  where c.target = 'page' and not exists (
    select 1 from migration_tracks t
    where t.old_website = 'http://old.example.org' and t.old_website_model = 'jos_content'
      and t.target_model = 'website.page' and t.old_website_record_id = c.article_id))
select f.article_id, m.m + row_number() over (order by f.article_id) as page_id
from fresh f, m"""
