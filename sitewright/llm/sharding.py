"""Contiguous shards of nearly equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewright.llm.tables import materialise, read_table

# Bytes that every stored row takes beside its text.
ROW_BYTES = 16


def shard_by_bytes(docs: DataFrame, shards: int, id_column: str = "doc_id",
                   text_column: str = "text", row_bytes: int = ROW_BYTES) -> DataFrame:
    """Cut ``docs``, in the order of ``id_column``, into ``shards`` runs of nearly equal size.

    A row's size is its text's UTF-8 bytes plus ``row_bytes`` (a null text has none).  Rows are
    range-partitioned by id once; each partition's total gives the sizes before it, so a row
    knows how many bytes stand before it anywhere.  A row goes to the shard in whose equal part
    of all bytes its middle lies.  Shards are therefore off the target by one row at most.

    Returns ``id_column``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (the row's
    place in its shard, gapless from 0).  Repeated rows are rows like any other; null ids come
    first; other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"),
                       (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    rows = materialise(rows.repartitionByRange("id", "text_crc32")
                       .withColumn("part", F.spark_partition_id()), "shard-rows")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
             .select("part", F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"),
                     F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before")))

    inside = Window.partitionBy("part").orderBy("id", "text_crc32", "size")
    placed = (rows.withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("row", F.row_number().over(inside) - 1)
              .join(parts, "part")
              .withColumn("twice_middle", 2 * (F.col("bytes_before") + F.col("upto")) - F.col("size"))
              .select("id", "size", "text_crc32", (F.col("rows_before") + F.col("row")).alias("place"),
                      F.expr(f"least({shards - 1}, twice_middle * {shards} div (2 * all_bytes))")
                      .cast("int").alias("shard")))
    placed = materialise(placed, "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(first, "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard",
        (F.col("place") - F.col("first_place")).alias("slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of 40 shards of nearly equal byte size, with its place there.

    ``law`` names what the shards keep equal; ``grown_shard`` is null, since under this law one
    more shard moves the borders of all.
    """
    return shard_by_bytes(read_table(spark, root, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
