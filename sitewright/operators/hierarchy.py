"""Ancestor closure of a parent-pointer tree by pointer doubling.

A tree (categories, menus) is a table of ``(node, parent)``; parent 0 or a parent that names
no node ends a walk.  The closure holds one row per (node, ancestor) with the number of steps
between them, the node itself at depth 0.  Walks that run into a cycle stop before a node
would be visited a second time, so every cycle member appears once per walk.

Round *r* keeps every ancestor closer than 2^r and a jump table node → its 2^r-th ancestor;
one round joins the jump table with both (doubling the covered distance and the jumps).  A jump that lands on an ancestor already known means the walk has cycled;
the node is complete and its jump is dropped.  The loop ends when no jump is left, after
about log2(depth + cycle length) rounds, whatever the depth.  Each round's tables are written
to the checkpoint folder so the plan of the next round starts from files.

The written closure depends on the tree's rows only, so it is kept for the rest of the
application under a fingerprint of those rows (count and hash sum, one aggregate job): every
later job over the same tree reads the written table instead of walking again, and a changed
tree gets a new fingerprint and a new walk.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sitewright.session import checkpoint_root, materialise


class Closure(NamedTuple):
    pairs: DataFrame      # node, ancestor, depth
    problems: DataFrame   # node, problem ('cycle' | 'missing_parent'), last_id


def _edges(tree: DataFrame) -> DataFrame:
    """node → parent where the parent is not 0 and names a node."""
    ids = tree.select(F.col("node").alias("parent"))
    return tree.where(F.col("parent") != 0).join(ids, "parent", "left_semi") \
        .select("node", F.col("parent").alias("target"))


# Closures written in this application: (application id, checkpoint folder, rows, hash sum)
# of the tree → the table of its last round.
_WRITTEN: dict[tuple, DataFrame] = {}


def tree_fingerprint(tree: DataFrame) -> tuple[int, int]:
    """Row count and sum of the 64-bit row hashes of ``tree(node, parent)``: independent of
    row order and partitioning; summed as a decimal, so it cannot overflow."""
    row = tree.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)


def ancestor_closure(tree: DataFrame, name: str = "tree", max_rounds: int = 64) -> Closure:
    """Closure of ``tree(node, parent)``; see the module text for the rules and the reuse of
    a closure already written for the same rows."""
    tree = tree.select("node", "parent")
    spark = tree.sparkSession
    key = (spark.sparkContext.applicationId, checkpoint_root(spark), *tree_fingerprint(tree))
    state = _WRITTEN.get(key)
    if state is None:
        state = _double_pointers(tree, name, max_rounds)
        _WRITTEN[key] = state
    pairs = state.where(F.col("kind") == "c").select("node", "ancestor", "depth")
    return Closure(pairs, walk_problems(tree, pairs))


def _double_pointers(tree: DataFrame, name: str, max_rounds: int) -> DataFrame:
    """The rounds of pointer doubling; returns the written table of the last round.

    Each round writes one table holding both the closure so far (kind 'c') and the jump table
    (kind 'j'); the number of jumps left is observed during that same write, so a round costs
    one job.
    """
    state = tree.select(F.lit("c").alias("kind"), "node", F.col("node").alias("ancestor"),
                        F.lit(0).alias("depth")).unionByName(
        _edges(tree).select(F.lit("j").alias("kind"), "node",
                            F.col("target").alias("ancestor"), F.lit(1).alias("depth")))
    step = 1
    for rnd in range(1, max_rounds + 1):
        jump = state.where(F.col("kind") == "j").select(
            "node", F.col("ancestor").alias("target"))
        # Whatever the target of a jump has is the node's too: its ancestors, and its jump, which
        # then leads twice as far.
        gained = jump.join(state.withColumnRenamed("node", "target"), "target") \
            .select("kind", "node", "ancestor", (F.col("depth") + F.lit(step)).alias("depth"))
        known = F.col("kind") == "c"
        grown = state.where(known).unionByName(gained).groupBy("node", "ancestor") \
            .agg(F.min(F.when(known, F.col("depth"))).alias("known"))
        # A jump landing on a known ancestor means the walk has cycled: the node is done.
        nxt = grown.select(
            F.when(F.col("known").isNull(), F.lit("j")).otherwise(F.lit("c")).alias("kind"),
            "node", "ancestor", F.coalesce("known", F.lit(2 * step)).alias("depth"))
        watch = Observation(f"{name}-{rnd}")
        nxt = nxt.observe(watch, F.sum(F.when(F.col("kind") == "j", 1).otherwise(0))
                          .alias("jumps"))
        state = materialise(nxt, f"{name}-round-{rnd}")
        if not (watch.get.get("jumps") or 0):
            break
        step *= 2
    else:
        raise RuntimeError(f"{name}: closure did not converge in {max_rounds} rounds")
    return state


def walk_problems(tree: DataFrame, pairs: DataFrame) -> DataFrame:
    """Nodes whose walk does not end at parent 0: a cycle or a parent naming no node."""
    last = pairs.groupBy("node").agg(F.max_by("ancestor", "depth").alias("last_id"))
    parent_of_last = last.join(tree.select(F.col("node").alias("last_id"),
                                           F.col("parent").alias("last_parent")), "last_id")
    ids = tree.select(F.col("node").alias("last_parent"), F.lit(True).alias("parent_exists"))
    judged = parent_of_last.where(F.col("last_parent") != 0) \
        .join(ids, "last_parent", "left")
    return judged.select(
        "node",
        F.when(F.col("parent_exists"), F.lit("cycle")).otherwise(F.lit("missing_parent"))
        .alias("problem"),
        "last_id")
