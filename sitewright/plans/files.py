"""Files that migrated content needs: one register for images, intro images and attachments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewright.functions.urls import AUTHORITY, ORIGIN
from sitewright.operators.ids import assign_dense_ids
from sitewright.plans.bodies import manifest
from sitewright.plans.extras import post_attachments
from sitewright.plans.forum import attachment_urls, discussion_languages
from sitewright.plans.people import largest_id
from sitewright.plans.site import Site
from sitewright.session import materialise


def file_key(url: Column) -> Column:
    """``url`` with its host in small letters: what two addresses of one file have in common."""
    origin = F.regexp_extract(url, ORIGIN, 0)
    host = F.regexp_extract(url, AUTHORITY, 1)
    return F.concat(F.substring(origin, F.lit(1), F.length(origin) - F.length(host)), F.lower(host),
                    F.substring(url, F.length(origin) + 1, F.length(url)))


def needed_files(site: Site, categories: DataFrame) -> DataFrame:
    """url, name, and the forum attachment (post_id, source_id) that the file is, if it is one."""
    images = manifest(site).select("url", F.col("file_name").alias("name"), F.lit(None).cast("bigint").alias("post_id"),
                                   F.lit(None).cast("bigint").alias("source_id"))
    attached = attachment_urls(post_attachments(site), discussion_languages(site, categories), site.config.site_url)
    return images.unionByName(attached.where("fetch_url is not null").select(
        F.col("fetch_url").alias("url"), "name", "post_id", F.col("id").alias("source_id")))


def file_register(site: Site, categories: DataFrame) -> DataFrame:
    """Every needed file, found or not: url, name, found, size, mimetype, attachment_id, target_url,
    file_id (in the mirror), post_id and source_id (of forum attachments).

    Images and attachments are numbered together, after all attachments of earlier runs.  Only
    sizes are looked at here; :func:`attachment_rows` fetches the bytes.  A file that the
    destination already holds keeps its attachment.
    """
    def build() -> DataFrame:
        mirror = site.table("site_files").groupBy(file_key(F.col("url")).alias("key")).agg(
            F.min(F.struct("id", F.octet_length("content").cast("bigint").alias("size"), "mimetype")).alias("file"))
        held = site.written("attachments")
        held = (site.spark.createDataFrame([], "url string, held bigint") if held is None
                else held.select("url", F.col("id").alias("held")))
        rows = materialise(
            needed_files(site, categories).withColumn("key", file_key(F.col("url"))).join(mirror, "key", "left")
            .join(held, "url", "left").withColumn("found", F.coalesce(F.col("file.size") > 0, F.lit(False)))
            .select("url", "name", "found", F.when(F.col("found"), F.col("file")).alias("file"), "held", "post_id", "source_id"),
            "files")
        tracks = site.table("migration_tracks").where("target_model = 'ir.attachment'")
        new = assign_dense_ids(rows.where("found and held is null").select("url", F.xxhash64("url").alias("order")), "order",
                               largest_id(tracks, "target_id"), "new").select("url", "new")
        number = F.coalesce("held", "new").cast("bigint")
        target = F.when(F.col("file.mimetype").startswith("image"), F.concat(F.lit("/web/image/"), number, F.lit("/"), "name")) \
            .otherwise(F.concat(F.lit("/web/content/"), number, F.lit("?download=true")))
        return materialise(rows.join(new, "url", "left").select(
            "url", "name", "found", "file.size", "file.mimetype", number.alias("attachment_id"),
            F.when(F.col("found"), target).alias("target_url"), F.col("file.id").alias("file_id"), "post_id", "source_id",
            (F.col("found") & F.col("held").isNull()).alias("fresh")), "files")
    return site.memo("file_register", build)


def attachment_rows(site: Site, register: DataFrame) -> DataFrame:
    """The attachments to create, with their bytes in base64."""
    bytes_of = site.table("site_files").select(F.col("id").alias("file_id"), F.base64("content").alias("data"))
    return register.where("fresh").join(bytes_of, "file_id").select(
        F.col("attachment_id").alias("id"), "name", "mimetype", "size", "url", "data", F.lit(True).alias("public"),
        F.coalesce("source_id", "file_id").alias("record_id"), F.col("source_id").isNotNull().alias("attached"))


def migrated_files(site: Site, categories: DataFrame) -> DataFrame:
    """Every file that content uses, with its attachment on the new site; missing files have none."""
    return file_register(site, categories).select("url", "name", "found", "size", "mimetype", "attachment_id", "target_url")
