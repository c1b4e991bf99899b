"""Following links from row to row until they end, such as redirects or parents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sitewright.session import materialise


def chain_ends(links: DataFrame, name: str = "chain") -> DataFrame:
    """Where the chain from every node ends: ``node``, ``last``, ``hops`` (links
    followed).

    ``links(node, next)`` has one row per node; ``next`` is another row's node, or null where the
    chain ends.  ``last`` and ``hops`` are null for nodes whose chain never ends.  If ``links`` has
    a column ``marked``, the result tells whether any node of the chain has it set.  Every round
    doubles the number of links followed, so long chains take few rounds, and each writes one row
    per node.  A chain that ends passes every smaller distance on its way; so once a round ends no
    further chain, those still open are loops.
    """
    state = links.select("node", F.coalesce("next", "node").alias("last"),
                         F.when(F.col("next").isNull(), 0).otherwise(1).cast("bigint").alias("hops"),
                         F.col("next").isNull().alias("ended"),
                         (F.col("marked") if "marked" in links.columns else F.lit(False)).alias("marked"))
    before = None
    while True:
        watch = Observation()
        state = materialise(state.observe(watch, F.count(F.when(~F.col("ended"), 1)).alias("open")), name)
        still_open = watch.get.get("open") or 0
        if still_open in (0, before):
            break
        before = still_open
        ahead = state.select(F.col("node").alias("last"), F.col("last").alias("_last"),
                             F.col("hops").alias("_hops"), F.col("ended").alias("_ended"), F.col("marked").alias("_marked"))
        moved = state.where(~F.col("ended")).join(ahead, "last").select(
            "node", F.col("_last").alias("last"), (F.col("hops") + F.col("_hops")).alias("hops"),
            F.col("_ended").alias("ended"), (F.col("marked") | F.col("_marked")).alias("marked"))
        state = state.where("ended").unionByName(moved)
    return state.select("node", F.when(F.col("ended"), F.col("last")).alias("last"),
                        F.when(F.col("ended"), F.col("hops")).alias("hops"), *(["marked"] if "marked" in links.columns else []))
