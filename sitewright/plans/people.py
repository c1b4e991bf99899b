"""Which partner of the new site every user of the old one becomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewright.operators.ids import assign_dense_ids
from sitewright.operators.matching import provenance_map
from sitewright.plans.site import Site
from sitewright.plans.users import MATCH_USER_PARTNER_SQL, user_dispositions
from sitewright.session import materialise


def largest_id(rows: DataFrame, column: str = "id") -> int:
    return rows.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]


def people(site: Site, user_map: DataFrame | None = None) -> DataFrame:
    """user_id, partner_id, action and the settings of the login, for every known user.

    A user keeps the partner of an earlier run (action 'tracked'), else gets the one with the same
    e-mail address or, with ``user_map(user_id, partner_id)``, the one that the reviewed list names
    ('reuse', or 'attach' if the partner has no login yet).  Everybody else gets a partner of their
    own ('create'), numbered after all partners by user id.  Users that only earlier runs know are
    listed too, without settings.
    """
    def build() -> DataFrame:
        cfg, tracks = site.config, site.table("migration_tracks")
        earlier = provenance_map(tracks, cfg.site_url, site.source_table("users"), "res.partner").select(
            F.col("record_id").alias("user_id"), F.col("target_id").alias("earlier"))
        users = materialise(user_dispositions(site, user_map).join(earlier, "user_id", "full").withColumn(
            "partner_id", F.coalesce("earlier", "partner_id")), "people")
        start = max(largest_id(site.table("erp_partners")),
                    largest_id(tracks.where("target_model = 'res.partner'"), "target_id"))
        new = assign_dense_ids(users.where("partner_id is null").select("user_id"), "user_id", start, "created")
        return materialise(users.join(new, "user_id", "left").select(
            "user_id", F.coalesce("partner_id", "created").cast("bigint").alias("partner_id"),
            F.when(F.col("earlier").isNotNull(), F.lit("tracked")).otherwise(F.col("action")).alias("action"),
            "name", "email", "login", "lang", "tz"), "people")
    return site.memo("people", build)


def partners(site: Site) -> DataFrame:
    """user_id and partner_id alone, to look up authors."""
    return people(site).select("user_id", "partner_id")


# user_id and partner_id as people() gives them, as SQL over the source tables.
PEOPLE_SQL = f"""
with earlier as (
  select old_website_record_id as user_id, arg_max(target_id, id) as partner_id from migration_tracks
  where target_model = 'res.partner' and old_website = 'http://old.example.org' and old_website_model = 'jos_users' group by 1),
matched as ({MATCH_USER_PARTNER_SQL}),
known as (select u.id as user_id, coalesce(e.partner_id, m.partner_id) as partner_id
          from cms_users u left join earlier e on e.user_id = u.id left join matched m on m.user_id = u.id)
select user_id, partner_id from known where partner_id is not null
union all select * from earlier where user_id not in (select id from cms_users)
union all
select user_id, row_number() over (order by user_id) + greatest(
         coalesce((select max(id) from erp_partners), 0),
         coalesce((select max(target_id) from migration_tracks where target_model = 'res.partner'), 0))
from known where partner_id is null"""
