"""Stored forum posts that follow their forum: posts move, and forums change their language.

Every stored post holds its forum's language, so that it can be filtered without a join.  Changes come
as a stream, in any order.  Post and forum rows remember the time of the change that they show, and a
change from before it does nothing; so late and repeated changes are harmless.  Each micro-batch
writes the tables anew beside the old ones and then makes them the current ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.sources.destination import Destination

STAMP = "struct<created:timestamp_ntz,id:bigint>"


def _latest(state: Destination) -> int | None:
    return max((row[0] for row in state.finished), default=None)


def _updated(rows: DataFrame, changes: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` (key, value, changed) with the last change of each key, if it is newer than the row."""
    last = changes.groupBy(key).agg(F.max(F.struct(F.struct("created", "id").alias("at"), F.col(value).alias("new"))).alias("last"))
    newer = F.col("last").isNotNull() & (F.col("changed").isNull() | (F.col("last.at") > F.col("changed")))
    return rows.join(last, key, "left").select(
        key, F.when(newer, F.col("last.new")).otherwise(F.col(value)).alias(value),
        F.when(newer, F.col("last.at")).otherwise(F.col("changed")).alias("changed"))


def keep_forum_posts(changes: DataFrame, posts: DataFrame, forums: DataFrame, out: str, checkpoint: str) -> None:
    """Apply all ``changes`` that are there now to the posts stored in ``out``, then stop.

    The stream ``changes`` has created, id and either post_id and forum_id (the post moves there) or,
    with post_id null, forum_id and lang (the forum's new language; null: none).  ``posts(post_id,
    forum_id)`` and ``forums(forum_id, lang)`` are stored when ``out`` is empty.  ``checkpoint`` makes
    a restart go on where the last run stopped.  Changes of unknown posts and forums do nothing.
    """
    spark = changes.sparkSession
    never = F.lit(None).cast(STAMP).alias("changed")

    def store(batch: int, places: DataFrame, languages: DataFrame) -> None:
        shown = places.join(languages.select("forum_id", "lang"), "forum_id", "left").select("post_id", "forum_id", "lang", "changed")
        Destination(spark, out).write(batch, "changes", {"posts": shown, "forums": languages})

    def apply(batch: DataFrame, number: int) -> None:
        state = Destination(spark, out)
        if state.is_done(number, "changes"):
            return  # stored before a stop that came ahead of the checkpoint
        before = _latest(state)
        moves, languages = batch.where("post_id is not null"), batch.where("post_id is null")
        store(number, _updated(state.read("posts", before).drop("lang"), moves, "post_id", "forum_id"),
              _updated(state.read("forums", before), languages, "forum_id", "lang"))

    if _latest(Destination(spark, out)) is None:
        store(-1, posts.select("post_id", "forum_id", never), forums.select("forum_id", "lang", never))
    query = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stored_posts(spark: SparkSession, out: str) -> DataFrame:
    """post_id, forum_id and lang of all posts as they are now."""
    state = Destination(spark, out)
    return state.read("posts", _latest(state)).select("post_id", "forum_id", "lang")
