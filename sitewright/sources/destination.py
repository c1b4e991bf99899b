"""Tables of the new site, as the stages of migration runs write them.

A stage writes its tables into a folder of its own and is then entered in the list of finished
stages, in one small file.  Readers only see folders in that list: a stopped stage leaves nothing
visible, and the next run starts it afresh.  No folder is ever changed or removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitewright.config import MigrationConfig
from sitewright.sources.tables import schema_of

FINISHED = "migration_id bigint, number int, stage string, folder string, table string"


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if getattr(err, "getCondition", err.getErrorClass)() == "PATH_NOT_FOUND":
            return None
        raise


def append_missing(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` the table at ``path`` does not hold yet."""
    from sitewright.session import materialise

    existing = read_table(spark, path, rows.schema)
    fresh = rows if existing is None else rows.join(existing.select(*keys).distinct(), keys, "left_anti")
    materialise(fresh, "append").write.mode("append").parquet(path)


class Destination:
    """The tables under ``path``; see :meth:`write` for how a stage adds to them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        listed = read_table(spark, f"{path}/finished", FINISHED)
        # a row for each table of each finished stage
        self.finished = [] if listed is None else sorted(map(tuple, listed.collect()), key=lambda row: row[1])

    def is_done(self, run_id: int, stage: str) -> bool:
        return any(row[0] == run_id and row[2] == stage for row in self.finished)

    def read(self, table: str, run_id: int | None = None) -> DataFrame | None:
        """All rows of ``table`` that finished stages wrote, or those of one run; None without any."""
        folders = [f"{self.path}/{folder}/{name}" for run, _, _, folder, name in self.finished
                   if name == table and run_id in (None, run)]
        return self.spark.read.parquet(*folders) if folders else None

    def write(self, run_id: int, stage: str, tables: dict[str, DataFrame]) -> None:
        """Write the ``tables`` of a stage, then make all of them visible at once."""
        folder = f"{stage}-{run_id}-{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.path}/{folder}/{name}")
        number = 1 + max((row[1] for row in self.finished), default=0)
        rows = [(run_id, number, stage, folder, name) for name in tables]
        self.spark.createDataFrame(rows, FINISHED).coalesce(1).write.mode("append").parquet(f"{self.path}/finished")
        self.finished += rows


def tracked(rows: DataFrame, model: str, source_table: str, record: str, config: MigrationConfig,
            first_id: int) -> DataFrame:
    """A track for each of ``rows`` (destination ``id``): which source record it was made from.

    Track ids start above ``first_id``, the largest one so far, and follow the destination ids, so
    they are the same if a task runs again.
    """
    models = ("res.partner", "ir.attachment", "website.page", "blog.post", "forum.post", "blog.tag", "forum.tag",
              "forum.post.vote", "mail.message")
    return rows.select(
        (F.lit(first_id + 1) + F.col("id") * len(models) + models.index(model)).cast("bigint").alias("id"),
        F.lit(model).alias("target_model"), F.col("id").cast("bigint").alias("target_id"),
        F.lit(config.site_url).alias("old_website"), F.lit(config.source_table(source_table)).alias("old_website_model"),
        F.col(record).cast("bigint").alias("old_website_record_id"), F.lit(config.run_id).cast("bigint").alias("migration_id"),
        F.current_timestamp().cast("timestamp_ntz").alias("create_date")).to(schema_of("migration_tracks"))
