"""Matching source rows to destination rows: last-wins maps, provenance, e-mail, names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewright.functions.text import normalise_email
from sitewright.operators.ids import assign_dense_ids


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                 values: Sequence[str]) -> DataFrame:
    """One row per key with the values of the row with the largest ``order_col``.

    A plain aggregate (partial aggregation on the map side), so a key holding a large share
    of the rows never reaches one task whole.
    """
    picked = F.max_by(F.struct(*values), F.col(order_col)).alias("_v")
    return df.groupBy(*keys).agg(picked, F.count(F.lit(1)).alias("rows")) \
        .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], "rows")


def tracks_of(tracks: DataFrame, site: str | None, source_table: str | None = None,
              target_model: str | None = None) -> DataFrame:
    """Provenance rows of a site (any non-null site when unset), table and target model."""
    cond = F.col("old_website").isNotNull() if site is None else F.col("old_website") == site
    if source_table is not None:
        cond = cond & (F.col("old_website_model") == source_table)
    if target_model is not None:
        cond = cond & (F.col("target_model") == target_model)
    return tracks.where(cond)


def provenance_map(tracks: DataFrame, site: str, source_table: str,
                   target_model: str) -> DataFrame:
    """source record id → destination id of its latest track (largest track id)."""
    chosen = tracks_of(tracks, site, source_table, target_model)
    return last_per_key(chosen, ["old_website_record_id"], "id", ["target_id"]) \
        .select(F.col("old_website_record_id").alias("record_id"), "target_id",
                F.col("rows").alias("tracks"))


def untracked(rows: DataFrame, id_col: str, tracks: DataFrame, site: str, source_table: str,
              target_model: str) -> DataFrame:
    """Rows that no earlier run created a destination row from (insert-if-unmatched)."""
    done = tracks_of(tracks, site, source_table, target_model) \
        .select(F.col("old_website_record_id").alias(id_col))
    return rows.join(done, id_col, "left_anti")


def partner_by_email(partners: DataFrame) -> DataFrame:
    """Normalised e-mail → chosen partner: the company with the largest id, else the person
    with the smallest id.  Aggregated before any join, one row per address."""
    norm = normalise_email(F.col("email"))
    usable = partners.where(F.col("email").isNotNull() & (F.col("email") != "")) \
        .select(norm.alias("email_norm"), "id", "is_company")
    picked = usable.groupBy("email_norm").agg(
        F.max(F.when(F.col("is_company"), F.col("id"))).alias("_company"),
        F.min(F.when(~F.col("is_company"), F.col("id"))).alias("_person"))
    return picked.select("email_norm", F.coalesce("_company", "_person").alias("partner_id"))


def match_users_to_partners(users: DataFrame, partners: DataFrame) -> DataFrame:
    """user_id, email_norm, partner_id for users with an e-mail (partner null if none)."""
    with_mail = users.where(F.col("email").isNotNull() & (F.col("email") != "")) \
        .select(F.col("id").alias("user_id"), normalise_email(F.col("email")).alias("email_norm"))
    return with_mail.join(partner_by_email(partners), "email_norm", "left") \
        .select("user_id", "email_norm", "partner_id")


def name_match(rows: DataFrame, name_col: Column, existing: DataFrame) -> DataFrame:
    """Match rows to existing (id, name) by exact name, largest existing id winning; unmatched
    names get one new row per distinct name, flagged on the row with the smallest id."""
    best = existing.groupBy("name").agg(F.max("id").alias("target_existing_id"))
    named = rows.withColumn("target_name", name_col)
    joined = named.join(best, named["target_name"] == best["name"], "left").drop("name")
    firsts = joined.where(F.col("target_existing_id").isNull()) \
        .groupBy("target_name").agg(F.min("tag_id").alias("_first"))
    return joined.join(firsts, "target_name", "left").select(
        "tag_id", "target_name",
        F.col("target_existing_id").isNotNull().alias("matched"), "target_existing_id",
        F.coalesce(F.col("_first") == F.col("tag_id"), F.lit(False)).alias("new_tag"))


def tag_targets(tags: DataFrame, tracks: DataFrame, site: str, source_table: str,
                target_model: str) -> DataFrame:
    """tag_id, name, target_id, matched_by, creates: the destination tag of every source tag.

    ``tags(tag_id, name)`` holds the source tags with their names as the destination compares
    them.  A tag an earlier run migrated keeps that destination tag (its latest track,
    ``matched_by = 'tracked'``).  Otherwise a destination tag with the same name is reused
    (``'name'``; destination tags are named after the source tags they came from, the largest
    id winning).  Otherwise the tag needs a new destination tag (``'new'``): one per distinct
    name, created by the source tag with the smallest id of that name (``creates``), numbered
    after the largest destination id of ``target_model`` in the order of those smallest ids.
    Every step is a join or a grouped aggregate, so a name shared by many tags is combined on
    the map side.
    """
    tracked = provenance_map(tracks, site, source_table, target_model) \
        .select(F.col("record_id").alias("tag_id"), F.col("target_id").alias("_tracked"))
    rows = tags.select("tag_id", "name").join(tracked, "tag_id", "left")
    known = rows.where(F.col("_tracked").isNotNull()).groupBy("name") \
        .agg(F.max("_tracked").alias("_by_name"))
    named = rows.join(known, "name", "left")
    fresh = named.where(F.col("_by_name").isNull()).groupBy("name") \
        .agg(F.min("tag_id").alias("_first"))
    largest = tracks.where(F.col("target_model") == target_model) \
        .agg(F.coalesce(F.max("target_id"), F.lit(0))).scalar()
    numbered = assign_dense_ids(fresh, "_first", largest, "_new")
    return named.join(numbered, "name", "left").select(
        "tag_id", "name",
        F.coalesce("_tracked", "_by_name", "_new").cast("bigint").alias("target_id"),
        F.when(F.col("_tracked").isNotNull(), F.lit("tracked"))
        .when(F.col("_by_name").isNotNull(), F.lit("name")).otherwise(F.lit("new"))
        .alias("matched_by"),
        F.coalesce(F.col("_first") == F.col("tag_id"), F.lit(False)).alias("creates"))
