"""Jobs that write: staging runs, redirects, and the streaming lookup with restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from sitewright.plans import bodies, serving
from sitewright.plans.site import Site
from sitewright.sources import staging
from sitewright.sources.tables import schema_of
from sitewright.streaming.redirects import run_redirect_stream
from tests.conftest import duck_rows, sf_dir


def test_staging_rerun_replaces_only_its_run_and_unload_drops_it(spark):
    prefix = f"stage_{uuid.uuid4().hex[:8]}"
    root = sf_dir("0.001")
    first = {r.dataset: r.rows for r in staging.write_staging(spark, root, 1, prefix).collect()}
    second = {r.dataset: r.rows for r in staging.write_staging(spark, root, 2, prefix).collect()}
    again = {r.dataset: r.rows for r in staging.write_staging(spark, root, 1, prefix).collect()}
    assert first == second == again
    users = spark.table(f"{prefix}_cms_users")
    assert users.count() == 2 * first["cms_users"]
    run2 = sorted(tuple(r) for r in users.where("migration_id = 2").collect())
    staging.unload(spark, 1, prefix)
    staging.unload(spark, 1, prefix)
    left = spark.table(f"{prefix}_cms_users")
    assert sorted(tuple(r) for r in left.collect()) == run2


def test_staged_counts_match_the_tables(spark):
    root = sf_dir("0.01")
    got = {r.dataset: (r.rows, r.summary) for r in staging.stage_source_tables(spark, root, 5).collect()}
    _, rows = duck_rows(root, "select count(*) from cms_users")
    assert got["cms_users"][0] == rows[0][0]
    _, pairs = duck_rows(root, """select count(*) from (select distinct content_item_id, tag_id
        from cms_tag_map where content_item_id in (select id from cms_content)
        and tag_id in (select id from cms_tags))""")
    assert got["cms_tag_map"][0] == pairs[0][0]
    n = got["cms_content"][0]
    assert got["cms_content"][1] == f"{str(n):<6} cms_content"


def test_new_redirects_are_appended_once(spark):
    root = sf_dir("0.01")
    target = os.path.join(tempfile.mkdtemp(prefix="redirects-"), "site_redirects")
    site = Site(spark, root)
    site.table("site_redirects").withColumn("migration_id", F.lit(0).cast("bigint")) \
        .write.parquet(target)
    current = spark.read.schema(schema_of("site_redirects")).parquet(target)
    new = serving.redirects_to_create(bodies.url_map(site), current)
    wanted = new.count()
    serving.append_redirects(spark, new, target, 1, 9)
    after = spark.read.schema(schema_of("site_redirects")).parquet(target)
    assert after.count() == site.table("site_redirects").count() + wanted
    assert after.select("id").distinct().count() == after.count()
    assert serving.redirects_to_create(bodies.url_map(Site(spark, root)), after).count() == 0


def test_stream_restart_neither_loses_nor_repeats_rows(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    incoming, sink, ckpt = (os.path.join(work, d) for d in ("in", "out", "ckpt"))
    # Made-up requests: one logged twice, one late by three days, one hot path.
    t0 = dt.datetime(2024, 3, 10, 12, 0, 0)
    rows = [(1, t0, 1, "h", "/index.php", None, "en_US", None, "s1", "ua"),
            (2, t0, 1, "h", "/old/a", None, None, None, "s2", "ua"),
            (2, t0, 1, "h", "/old/a", None, None, None, "s2", "ua"),
            (3, t0 - dt.timedelta(days=3), 2, "h", "/old/a", None, None, None, "s3", "ua"),
            (4, t0, 1, "h", "/missing", None, None, None, "s4", "ua")]
    schema = schema_of("request_log")
    redirects = spark.createDataFrame(
        [(1, 1, "/index.php", "/", "301", True, t0), (2, 1, "/old/a", "/new/a", "302", True, t0),
         (3, 1, "/old/a", "/other", "301", True, t0), (4, 2, "/old/a", None, "404", True, t0)],
        schema_of("site_redirects"))
    spark.createDataFrame(rows[:3], schema).coalesce(1).write.parquet(os.path.join(incoming, "a"))
    run_redirect_stream(spark, incoming + "/*", redirects, sink, ckpt, timeout_s=300)
    spark.createDataFrame(rows[3:], schema).coalesce(1).write.parquet(os.path.join(incoming, "b"))
    run_redirect_stream(spark, incoming + "/*", redirects, sink, ckpt, timeout_s=300)
    run_redirect_stream(spark, incoming + "/*", redirects, sink, ckpt, timeout_s=300)
    got = sorted((r.request_id, r.status, r.location)
                 for r in spark.read.parquet(sink).collect())
    assert got == [(1, 301, "/"), (2, 302, "/new/a"), (2, 302, "/new/a"), (3, 404, None),
                   (4, None, None)]


def test_user_migration_follows_the_reviewed_user_map(spark, tmp_path):
    from sitewright.config import MigrationConfig
    from sitewright.plans import users

    root = sf_dir("0.01")
    out = str(tmp_path / "dest")
    users.write_user_map(spark, root, out)
    stored = users.read_user_map(spark, out, 1)
    computed = users.match_user_partner(spark, root).select("user_id", "partner_id")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, computed.collect()))
    rows = sorted(map(tuple, stored.collect()))
    matched = [u for u, p in rows if p is not None]
    unmatched = [u for u, p in rows if p is None]
    assert matched and unmatched
    some_partner = next(p for _, p in rows if p is not None)
    # Made-up operator edits: one match removed, one unmatched user given a partner.
    edits = {matched[0]: None, unmatched[0]: some_partner}
    edited = [(u, edits.get(u, p)) for u, p in rows]
    edited_map = spark.createDataFrame(edited, "user_id bigint, partner_id bigint")
    edited_map.write.mode("overwrite").parquet(users.user_map_path(out, 2))
    # Loading run 2 again leaves the edited list as it is; run 1 stays as stored.
    users.write_user_map(spark, root, out, MigrationConfig(run_id=2))
    assert sorted(map(tuple, users.read_user_map(spark, out, 2).collect())) == sorted(edited)
    assert sorted(map(tuple, users.read_user_map(spark, out, 1).collect())) == rows
    plan = {r.user_id: r for r in users.migrate_users(
        spark, root, user_map=users.read_user_map(spark, out, 2)).collect()}
    before = {r.user_id: r for r in users.migrate_users(spark, root).collect()}
    assert plan[matched[0]].partner_id is None and plan[matched[0]].action == "create"
    assert plan[unmatched[0]].partner_id == some_partner
    assert plan[unmatched[0]].action in ("reuse", "attach")
    assert {u: (r.partner_id, r.action) for u, r in plan.items() if u not in edits} == \
        {u: (r.partner_id, r.action) for u, r in before.items() if u not in edits}
