"""Staging of one migration run: every source table with its declared schema, the run id,
references resolved inside the run, link pairs whose ends exist, and row counts.

Staged rows live in one catalog table per dataset, partitioned by ``migration_id``.  Staging
a run again overwrites that run's partition only; withdrawing a run drops its partition.
Other runs are never read or rewritten.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.sources.tables import SCHEMAS, SOURCE_TABLES, read_table

# Raw foreign keys resolved during staging: (table, column, referenced table, staged name).
REFERENCES = (
    ("cms_categories", "parent_id", "cms_categories", "parent_ref"),
    ("cms_tags", "parent_id", "cms_tags", "parent_ref"),
    ("cms_menu", "parent_id", "cms_menu", "parent_ref"),
    ("cms_content", "created_by", "cms_users", "author_ref"),
    ("cms_content", "catid", "cms_categories", "category_ref"),
    ("blog_entries", "created_by", "cms_users", "author_ref"),
    ("discuss_posts", "user_id", "cms_users", "user_ref"),
    ("discuss_posts", "parent_id", "discuss_posts", "parent_ref"),
)
LINK_TABLE = ("cms_tag_map", "content_item_id", "cms_content", "tag_id", "cms_tags")


class Staged(NamedTuple):
    rows: dict[str, DataFrame]      # dataset → staged rows of the run
    rejects: dict[str, DataFrame]   # dataset → rows that break the declared schema


def schema_violation(name: str) -> Column:
    """True for rows with a null in a column the schema declares as always filled."""
    required = [f.name for f in SCHEMAS[name].fields if not f.nullable]
    cond = F.lit(False)
    for col in required:
        cond = cond | F.col(col).isNull()
    return cond


def stage_tables(spark: SparkSession, root: str, run_id: int) -> Staged:
    """Staged rows of every source table for ``run_id`` (not written)."""
    raw = {name: read_table(spark, root, name) for name in SOURCE_TABLES}
    valid = {name: df.where(~schema_violation(name)) for name, df in raw.items()}
    rejects = {name: df.where(schema_violation(name)) for name, df in raw.items()}
    rows = {name: df.withColumn("migration_id", F.lit(run_id).cast("bigint"))
            for name, df in valid.items() if name != LINK_TABLE[0]}
    for table, column, target, staged_name in REFERENCES:
        ids = rows[target].select(F.col("id").alias(column), F.lit(True).alias("_ref"))
        joined = rows[table].join(ids, column, "left")
        rows[table] = joined.withColumn(
            staged_name, F.when(F.col("_ref") & (F.col(column) != 0), F.col(column))).drop("_ref")
    link, left_col, left_table, right_col, right_table = LINK_TABLE
    pairs = valid[link].select(left_col, right_col).distinct() \
        .join(rows[left_table].select(F.col("id").alias(left_col)), left_col, "left_semi") \
        .join(rows[right_table].select(F.col("id").alias(right_col)), right_col, "left_semi")
    rows[link] = pairs.select(left_col, right_col, F.lit(run_id).cast("bigint").alias("migration_id"))
    return Staged(rows, rejects)


def summary_line(rows: Column, dataset: Column) -> Column:
    """'{rows:<6} dataset': the count left-aligned in six characters (never cut)."""
    text = rows.cast("string")
    pad = F.greatest(F.lit(6) - F.length(text), F.lit(0))
    return F.concat(text, F.repeat(F.lit(" "), pad),
                    F.lit(" "), dataset)


def count_summary(frames: dict[str, DataFrame]) -> DataFrame:
    """dataset, rows, summary for each staged dataset, in load order."""
    out = None
    for name in SOURCE_TABLES:
        part = frames[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows")
        out = part if out is None else out.unionByName(part)
    return out.select("dataset", "rows", summary_line(F.col("rows"), F.col("dataset")).alias("summary"))


def stage_source_tables(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    """Row counts per dataset of one run's staging."""
    return count_summary(stage_tables(spark, root, run_id).rows)


def rejected_rows(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    """Per dataset, how many rows of one run break the declared schema and are not staged."""
    return count_summary(stage_tables(spark, root, run_id).rejects)


def staging_table(prefix: str, dataset: str) -> str:
    return f"{prefix}_{dataset}"


def write_staging(spark: SparkSession, root: str, run_id: int, prefix: str = "staging",
                  rejects_path: str | None = None) -> DataFrame:
    """Stage one run into partitioned catalog tables ``<prefix>_<dataset>``.

    The run's partition is overwritten (other runs stay as they are), rejected rows are
    written beside it when ``rejects_path`` is given, and the counts are read back from the
    written partition.
    """
    staged = stage_tables(spark, root, run_id)
    written = {}
    for dataset, df in staged.rows.items():
        table = staging_table(prefix, dataset)
        if not spark.catalog.tableExists(table):
            df.limit(0).write.partitionBy("migration_id").format("parquet").saveAsTable(table)
        # naming the partition leaves all others as they are, whatever the session's overwrite mode
        columns = ", ".join(f"`{name}`" for name in spark.table(table).columns if name != "migration_id")
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (migration_id = {int(run_id)}) SELECT {columns} FROM {{rows}}", rows=df)
        written[dataset] = spark.table(table).where(F.col("migration_id") == run_id)
    if rejects_path:
        for dataset, df in staged.rejects.items():
            df.withColumn("migration_id", F.lit(run_id).cast("bigint")).write.mode("overwrite") \
                .parquet(f"{rejects_path}/{dataset}/migration_id={run_id}")
    return count_summary(written)


def unload(spark: SparkSession, run_id: int, prefix: str = "staging") -> None:
    """Withdraw one run: drop its partition from every staging table."""
    for dataset in SOURCE_TABLES:
        table = staging_table(prefix, dataset)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (migration_id={int(run_id)})")


def remaining_after_unload(staged: DataFrame, run_id: int) -> DataFrame:
    """Rows that stay when ``run_id`` is withdrawn: those of every other run."""
    return staged.where(F.col("migration_id") != F.lit(run_id))


def _stage_counts_sql() -> str:
    """Staged rows per source table of one run: rows with every declared-required column
    filled; link pairs once, both ends among the staged rows."""
    link, left_col, left_table, right_col, right_table = LINK_TABLE

    def valid(name: str) -> str:
        required = [f.name for f in SCHEMAS[name].fields if not f.nullable]
        cond = " and ".join(f'"{c}" is not null' for c in required) or "true"
        return f"(select * from {name} where {cond})"

    parts = []
    for name in SOURCE_TABLES:
        if name == link:
            body = (f"select count(*) from (select distinct {left_col}, {right_col} "
                    f"from {valid(name)} where {left_col} in (select id from {valid(left_table)}) "
                    f"and {right_col} in (select id from {valid(right_table)}))")
        else:
            body = f"select count(*) from {valid(name)}"
        parts.append(f"select '{name}' as dataset, ({body}) as n")
    return "with c as (" + " union all ".join(parts) + """)
select dataset, n as rows, rpad(cast(n as varchar), cast(greatest(6, length(cast(n as varchar))) as integer), ' ')
       || ' ' || dataset as summary
from c"""


# What stage_source_tables returns.
STAGE_SOURCE_TABLES_SQL = _stage_counts_sql()
