"""Dense, deterministic ids for new rows, continuing after the existing ones.

New destination ids appear in URLs, so they must not depend on partitioning.  Rows are cut
into ranges of the ordering key by approximate quantiles (a few hundred numbers reach the
driver), numbered inside each range by one window partitioned by range, and shifted by the
number of rows in all lower ranges.  No window runs over the whole table in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_dense_ids(df: DataFrame, order_col: str, start: Column | int, id_col: str,
                     ranges: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1-based rank of ``order_col`` (ascending, unique key)."""
    spark = df.sparkSession
    n = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    probs = [i / n for i in range(1, n)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * n)))) if probs else []
    splits = [float("-inf"), *cuts, float("inf")]
    keyed = df.withColumn("_key", F.col(order_col).cast("double"))
    ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(keyed) \
        if len(splits) > 2 else keyed.withColumn("_range", F.lit(0.0))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_range", (F.sum("_n").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    numbered = ranged.withColumn("_rank", F.row_number().over(
        Window.partitionBy("_range").orderBy(order_col)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # offsets has one row per range: a bounded, broadcast side.
    out = numbered.join(F.broadcast(offsets), "_range").withColumn(
        id_col, (start_col + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_rank"))
        .cast("bigint"))
    return out.drop("_key", "_range", "_rank", "_before")
