"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewright.llm.tables import materialise


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest reachable id) of every end of ``links`` (columns a, b).

    In each round every id takes the smallest component among its neighbours and then its
    component's own component, so long chains shrink by half at least.  Rounds are written to
    the checkpoint folder; the loop ends when nothing changes.
    """
    both = materialise(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialise(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                         .select("id", F.least("id", "near").alias("component")), "components")
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        nearer = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("reached"))
        onward = labels.select(F.col("id").alias("reached"), F.col("component").alias("further"))
        moved = materialise(nearer.join(onward, "reached").select(
            "id", "before", F.least("reached", "further").alias("component")), "components")
        labels = moved.select("id", "component")
        if moved.where("component <> before").isEmpty():
            return labels
