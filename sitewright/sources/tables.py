"""Declared schemas of the old site's tables and the destination's tables, and their readers.

Every table is read with its declared schema, so a file whose columns drift fails loudly
instead of silently changing types; Catalyst prunes the columns a job does not use and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, I, B, TS = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


# (column, type, nullable).  Non-nullable columns are the ones every source row must fill.
SCHEMAS: dict[str, T.StructType] = {
    "cms_users": _schema(
        ("id", L, False), ("name", S, False), ("username", S, False), ("email", S, True),
        ("block", I, False), ("register_date", TS, False), ("last_visit_date", TS, True),
        ("params", S, True)),
    "cms_categories": _schema(
        ("id", L, False), ("parent_id", L, False), ("title", S, False), ("alias", S, False),
        ("path", S, False), ("language", S, False), ("extension", S, False),
        ("published", I, False), ("created_time", TS, False)),
    "cms_tags": _schema(
        ("id", L, False), ("parent_id", L, False), ("title", S, False), ("alias", S, False),
        ("language", S, False), ("published", I, False)),
    "cms_menu": _schema(
        ("id", L, False), ("parent_id", L, False), ("menutype", S, False), ("title", S, False),
        ("alias", S, False), ("path", S, False), ("link", S, False), ("language", S, False),
        ("published", I, False)),
    "cms_content": _schema(
        ("id", L, False), ("title", S, False), ("alias", S, False), ("created_by", L, False),
        ("introtext", S, False), ("fulltext", S, False), ("images", S, True),
        ("created", TS, False), ("publish_up", TS, True), ("state", I, False),
        ("catid", L, False), ("language", S, False), ("metakey", S, False),
        ("metadesc", S, False), ("ordering", I, False), ("hits", L, False)),
    "cms_tag_map": _schema(
        ("content_item_id", L, False), ("tag_id", L, False), ("type_alias", S, False),
        ("tag_date", TS, False)),
    "blog_entries": _schema(
        ("id", L, False), ("title", S, False), ("permalink", S, False), ("created_by", L, False),
        ("intro", S, False), ("content", S, False), ("image", S, True), ("created", TS, False),
        ("publish_up", TS, True), ("published", I, False), ("state", I, False),
        ("language", S, False), ("hits", L, False)),
    "discuss_posts": _schema(
        ("id", L, False), ("parent_id", L, False), ("category_id", L, False),
        ("user_id", L, False), ("title", S, False), ("alias", S, False), ("created", TS, False),
        ("modified", TS, True), ("content", S, False), ("content_type", S, False),
        ("params", S, True), ("language", S, False), ("hits", I, False),
        ("answered", I, False), ("published", I, False)),
    "erp_partners": _schema(
        ("id", L, False), ("name", S, False), ("email", S, True), ("is_company", B, False),
        ("user_login", S, True), ("active", B, False), ("create_date", TS, False)),
    "migration_tracks": _schema(
        ("id", L, False), ("target_model", S, False), ("target_id", L, False),
        ("old_website", S, True), ("old_website_model", S, False),
        ("old_website_record_id", L, False), ("migration_id", L, False),
        ("create_date", TS, False)),
    "site_redirects": _schema(
        ("id", L, False), ("website_id", L, False), ("url_from", S, False), ("url_to", S, True),
        ("redirect_type", S, False), ("active", B, False), ("create_date", TS, False)),
    "request_log": _schema(
        ("id", L, False), ("ts", TS, False), ("website_id", L, False), ("host", S, False),
        ("path", S, False), ("query_string", S, True), ("lang", S, True), ("forum_id", L, True),
        ("session_id", S, False), ("user_agent", S, False)),
}

# Source tables of the old site, in load order, with the source-side table name used in
# provenance (without the table prefix).
SCHEMAS |= {
    # votes, comments, tags and attachments of forum posts, tags and meta texts of blog entries
    "content_extras": _schema(
        ("id", L, False), ("kind", S, False), ("post_id", L, False), ("entry_id", L, False),
        ("user_id", L, False), ("value", I, False), ("text", S, False), ("mime", S, True),
        ("keywords", S, True), ("description", S, True), ("created", TS, False)),
    # redirects written after a migration, and the new site's menus and forums
    "moved_redirects": SCHEMAS["site_redirects"],
    "site_sections": _schema(
        ("id", L, False), ("kind", S, False), ("parent_id", L, False), ("name", S, False),
        ("url", S, True), ("sequence", I, True), ("language", S, True)),
    # mirror of the old site's files
    "site_files": _schema(
        ("id", L, False), ("url", S, False), ("mimetype", S, True), ("content", T.BinaryType(), False)),
}

SOURCE_TABLES: dict[str, str] = {
    "cms_users": "users",
    "cms_categories": "categories",
    "cms_tags": "tags",
    "cms_menu": "menu",
    "cms_content": "content",
    "cms_tag_map": "contentitem_tag_map",
    "blog_entries": "easyblog_post",
    "discuss_posts": "discuss_posts",
}


def schema_of(name: str, nullable: bool = True) -> T.StructType:
    """Declared schema; ``nullable=True`` relaxes every column (checks run as rejects)."""
    schema = SCHEMAS[name]
    if not nullable:
        return schema
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table ``root/name.parquet`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one folder; each read is a fresh, pruned scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                    properties: dict[str, str], num_partitions: int = 64,
                    lower_bound: int | None = None, upper_bound: int | None = None) -> DataFrame:
    """Read a source table straight from the old site's database over JDBC.

    Partitioned on ``id`` so that ``num_partitions`` tasks read disjoint id ranges in
    parallel; the bounds only shape the ranges, rows outside them are still read.  Only the
    declared columns are selected, and they are cast to the declared types.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", "id").option("numPartitions", num_partitions)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound))
    df = reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
