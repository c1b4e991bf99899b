"""Source users → destination partners and logins, with settings, invitations and reviews."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.functions.language import active_or_default, lookup_language
from sitewright.functions.params import user_language_code, user_timezone
from sitewright.functions.text import display_name, normalise_email
from sitewright.operators.matching import match_users_to_partners
from sitewright.plans.site import Site


def user_params(spark: SparkSession, root: str) -> DataFrame:
    """Language code and time zone from each user's settings text."""
    users = Site(spark, root).table("cms_users")
    return users.select(F.col("id").alias("user_id"),
                        user_language_code(F.col("params")).alias("language_code"),
                        user_timezone(F.col("params")).alias("timezone"))


def user_partner_matches(site: Site) -> DataFrame:
    return site.memo("user_partner_matches", lambda: match_users_to_partners(
        site.table("cms_users"), site.table("erp_partners")))


def match_user_partner(spark: SparkSession, root: str) -> DataFrame:
    """Users with an e-mail matched to destination partners by normalised e-mail."""
    return user_partner_matches(Site(spark, root))


def users_without_partner(spark: SparkSession, root: str) -> DataFrame:
    """Users with an e-mail that match no partner, for review before migrating."""
    return user_partner_matches(Site(spark, root)).where(F.col("partner_id").isNull()) \
        .select("user_id", "email_norm")


def shared_email_report(spark: SparkSession, root: str) -> DataFrame:
    """Normalised addresses held by two or more users and partners together."""
    site = Site(spark, root)
    users = site.table("cms_users").where(F.col("email").isNotNull() & (F.col("email") != "")) \
        .select(normalise_email(F.col("email")).alias("email_norm"), F.lit(1).alias("u"),
                F.lit(0).alias("p"), F.lit(0).alias("c"))
    partners = site.table("erp_partners") \
        .where(F.col("email").isNotNull() & (F.col("email") != "")) \
        .select(normalise_email(F.col("email")).alias("email_norm"), F.lit(0).alias("u"),
                F.lit(1).alias("p"), F.col("is_company").cast("int").alias("c"))
    counts = users.unionByName(partners).groupBy("email_norm").agg(
        F.sum("u").cast("bigint").alias("users"), F.sum("p").cast("bigint").alias("partners"),
        F.sum("c").cast("bigint").alias("companies"))
    return counts.where(F.col("users") + F.col("partners") >= 2)


# ---------------------------------------------------------------- review list

def user_map_rows(site: Site) -> DataFrame:
    """migration_id, user_id, email_norm, partner_id: the review list of one run, every user
    with an e-mail and the partner it would be merged into (null: a new partner)."""
    return user_partner_matches(site).select(
        F.lit(site.config.run_id).cast("bigint").alias("migration_id"), "user_id", "email_norm",
        "partner_id")


def user_partner_map(spark: SparkSession, root: str,
                     config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The run's review list of users and the partners they would be merged into."""
    return user_map_rows(Site(spark, root, config))


def user_map_path(out: str, run_id: int) -> str:
    return os.path.join(out, "user_map", f"migration_id={int(run_id)}")


def write_user_map(spark: SparkSession, root: str, out: str,
                   config: MigrationConfig = DEFAULT_CONFIG) -> None:
    """Store the run's review list under ``out/user_map`` (one folder per run) for operators
    to edit before migrating.  A list already stored for the run is left as it is, so loading
    again never undoes their edits; other runs' lists are not touched."""
    rows = user_map_rows(Site(spark, root, config)).drop("migration_id")
    rows.write.mode("ignore").parquet(user_map_path(out, config.run_id))


def read_user_map(spark: SparkSession, out: str, run_id: int) -> DataFrame:
    """user_id, partner_id of a run's stored (maybe edited) review list."""
    return spark.read.parquet(user_map_path(out, run_id)).select("user_id", "partner_id")


def user_dispositions(site: Site, user_map: DataFrame | None = None) -> DataFrame:
    """user_id, partner_id, action ('reuse' | 'attach' | 'create'), login, lang, tz.

    ``user_map(user_id, partner_id)`` is a run's stored review list as operators left it;
    without one the partners come from matching e-mails now.  Users missing from the list, or
    listed without a partner, get a new partner.
    """
    def build() -> DataFrame:
        langs = site.config.languages
        users = site.table("cms_users")
        partners = site.table("erp_partners")
        if user_map is None:
            matched = user_partner_matches(site).select("user_id", "partner_id")
        else:
            # A user listed twice by mistake takes the larger partner id.
            matched = user_map.groupBy("user_id").agg(F.max("partner_id").alias("partner_id"))
        logins = partners.where(F.col("user_login").isNotNull()) \
            .select(F.col("user_login").alias("username"), F.lit(True).alias("_taken")).distinct()
        has_login = partners.select(F.col("id").alias("partner_id"),
                                    F.col("user_login").isNotNull().alias("_has_login"))
        # The settings are read in a step of their own: the language lookup names its code many times.
        settings = users.withColumnRenamed("id", "user_id") \
            .withColumn("_code", user_language_code(F.col("params"))) \
            .withColumn("_lang", lookup_language(F.col("_code"), langs))
        rows = settings \
            .join(matched, "user_id", "left") \
            .join(logins, "username", "left") \
            .join(has_login, "partner_id", "left")
        action = F.when(F.col("partner_id").isNull(), F.lit("create")) \
            .when(F.col("_has_login"), F.lit("reuse")).otherwise(F.lit("attach"))
        login = F.when(F.col("_taken"), F.col("email")).otherwise(F.col("username"))
        lang = active_or_default(F.col("_lang"), langs)
        return rows.select("user_id", "partner_id", action.alias("action"), login.alias("login"),
                           lang.alias("lang"), user_timezone(F.col("params")).alias("tz"),
                           "name", "email")
    if user_map is not None:
        return build()
    return site.memo("user_dispositions", build)


def migrate_users(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG,
                  user_map: DataFrame | None = None) -> DataFrame:
    """How every source user lands in the destination, with login, language and time zone;
    ``user_map`` is the run's reviewed list (see :func:`read_user_map`)."""
    return user_dispositions(Site(spark, root, config), user_map).drop("name", "email")


def invitations(site: Site) -> DataFrame:
    cfg = site.config
    users = user_dispositions(site).where(F.col("action").isin("create", "attach"))
    email = F.regexp_replace(F.col("email"), r"^\s+|\s+$", "")
    missing = email.isNull() | (email == "")
    rows = users.select("user_id", email.alias("email"), "lang",
                        F.lit(f"http://{cfg.destination_domain}").alias("site_url"),
                        missing.alias("rejected"),
                        F.when(missing, F.lit("no email")).alias("reason"))
    return rows.where(F.lit(not cfg.no_invite))


def invitation_list(spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Migrated users to invite, with address, language and site URL; users without an
    e-mail are flagged as rejected."""
    return invitations(Site(spark, root, config))


def write_invitations(spark: SparkSession, root: str, out: str,
                      config: MigrationConfig = DEFAULT_CONFIG) -> None:
    """Recipients to one table, rejected users (no e-mail) to another; users already listed
    are not added again."""
    from sitewright.sources.destination import append_missing

    rows = invitations(Site(spark, root, config))
    append_missing(spark, rows.where(~F.col("rejected")), f"{out}/invitations", ["user_id"])
    append_missing(spark, rows.where(F.col("rejected")), f"{out}/invitation_rejects", ["user_id"])


def staged_display_names(spark: SparkSession, root: str) -> DataFrame:
    """Operator labels 'name (JID=id)' of staged users and articles."""
    site = Site(spark, root)
    users = site.table("cms_users").select(F.lit("user").alias("source"),
                                           F.col("id").alias("item_id"),
                                           display_name(F.col("name"), F.col("id")).alias("label"))
    arts = site.table("cms_content").select(F.lit("article").alias("source"),
                                            F.col("id").alias("item_id"),
                                            display_name(F.col("title"), F.col("id")).alias("label"))
    return users.unionByName(arts)


# What user_params returns, as one SQL statement over the source tables.
USER_PARAMS_SQL = """
select id as user_id,
       case when json_valid(params) then nullif(json_extract_string(params, '$.language'), '') end
           as language_code,
       case when json_valid(params)
            then nullif(replace(json_extract_string(params, '$.timezone'), '\\', ''), '') end
           as timezone
from cms_users
"""

_PARTNER_CHOICE_SQL = """
with u as (
  select id as user_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) as email_norm
  from cms_users where email is not null and email <> ''),
p as (
  select lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) as e, id, is_company
  from erp_partners where email is not null and email <> ''),
best as (
  select e, coalesce(max(id) filter (where is_company), min(id) filter (where not is_company))
      as partner_id
  from p group by e),
m as (select user_id, email_norm, partner_id from u left join best on best.e = u.email_norm)
"""

# What match_user_partner returns.
MATCH_USER_PARTNER_SQL = _PARTNER_CHOICE_SQL + "select * from m"

# What users_without_partner returns.
USERS_WITHOUT_PARTNER_SQL = _PARTNER_CHOICE_SQL + \
    "select user_id, email_norm from m where partner_id is null"

# What shared_email_report returns.
SHARED_EMAIL_REPORT_SQL = """
with a as (
  select lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) as e, 1 as u, 0 as p, 0 as c
  from cms_users where email is not null and email <> ''
  union all
  select lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), 0, 1, case when is_company then 1 else 0 end
  from erp_partners where email is not null and email <> '')
select e as email_norm, sum(u) as users, sum(p) as partners, sum(c) as companies
from a group by e having count(*) >= 2
"""

# What user_partner_map returns: the matches above as the review list of run 1.
USER_PARTNER_MAP_SQL = f"""
select cast(1 as bigint) as migration_id, user_id, email_norm, partner_id
from ({MATCH_USER_PARTNER_SQL})"""

# What staged_display_names returns.
STAGED_DISPLAY_NAMES_SQL = """
select 'user' as source, id as item_id, coalesce(name, '') || ' (JID=' || id || ')' as label
from cms_users
union all
select 'article', id, coalesce(title, '') || ' (JID=' || id || ')' from cms_content
"""

_LANGUAGES_SQL = """langs(code, active, seq) as (values ('en_US', true, 1), ('en_GB', false, 2),
  ('fr_FR', true, 3), ('de_AT', true, 4), ('de_DE', false, 5), ('vi_VN', true, 6),
  ('pt_BR', false, 7))"""

# What migrate_users returns.
MIGRATE_USERS_SQL = _PARTNER_CHOICE_SQL + ", " + _LANGUAGES_SQL + """,
codes as (
  select id, case when json_valid(params)
                  then nullif(json_extract_string(params, '$.language'), '') end as code
  from cms_users),
cand as (
  select c.id, l.code, l.active,
         case when l.active and l.code = replace(c.code, '-', '_') then 1
              when l.active and starts_with(l.code, substr(replace(c.code, '-', '_'), 1, 2)) then 2
              when l.code = replace(c.code, '-', '_') then 3
              when starts_with(l.code, substr(replace(c.code, '-', '_'), 1, 2)) then 4 end as phase,
         l.seq
  from codes c, langs l where c.code is not null),
pick as (select id, arg_min(code, phase * 10 + seq) as lang, arg_min(active, phase * 10 + seq) as act
         from cand where phase is not null group by id),
logins as (select distinct user_login from erp_partners where user_login is not null)
select u.id as user_id, m.partner_id,
       case when m.partner_id is null then 'create'
            when p.user_login is not null then 'reuse' else 'attach' end as action,
       case when u.username in (select user_login from logins) then u.email else u.username end
           as login,
       case when pick.act then pick.lang when not pick.act then 'en_US' end as lang,
       case when json_valid(u.params)
            then nullif(replace(json_extract_string(u.params, '$.timezone'), '\\', ''), '') end
           as tz
from cms_users u left join m on m.user_id = u.id left join erp_partners p on p.id = m.partner_id
left join pick on pick.id = u.id
"""

# What invitation_list returns: created or attached users with their trimmed address.
INVITATION_LIST_SQL = """
select mu.user_id, e.email, mu.lang, 'http://www.new.example.com' as site_url,
       (e.email is null or e.email = '') as rejected,
       case when e.email is null or e.email = '' then 'no email' end as reason
from (""" + MIGRATE_USERS_SQL + """) mu
join (select id, regexp_replace(email, '^\\s+|\\s+$', '', 'g') as email from cms_users) e
  on e.id = mu.user_id
where mu.action in ('create', 'attach')"""
