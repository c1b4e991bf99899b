"""Removal of lines that many documents have in common, such as menus, notices and licence texts.

Lines are compared by a key without white space at the ends and without capitals A-Z, hashed to
128 bits.  The documents of every hash are counted; a line held by too many documents is dropped
everywhere but in one.  Only hashes and line numbers are shuffled until a document's remaining
lines are joined again.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.llm.tables import read_table

LEAST_CHARS = 40  # shorter keys never count as repeated
LEAST_DOCUMENTS = 5  # documents that must hold a key
BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as equal."""
    key = F.btrim(line, F.lit(BLANKS))
    # the same for ASCII, but much faster
    return F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(
        F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def drop_common_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop lines whose key has ``least_chars`` characters or more and that ``least_documents``
    documents or more hold, except in the largest id holding them.

    Returns ``id_column``, ``n_lines`` (before dropping), ``n_dropped`` and ``kept`` (the other
    lines, joined by line breaks), one row per row of ``docs``.  A null or empty text is one empty
    line.  Ids must be unique, but for rows repeated as a whole, which count as one document;
    documents without an id keep all their lines.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"),
                       F.split(F.coalesce(F.col(text_column), F.lit("")), "\n", -1).alias("lines"))
    long = (rows.where("id is not null").select("id", F.posexplode("lines").alias("place", "line"))
            .where((F.length("line") >= least_chars) & (F.length(F.btrim("line", F.lit(BLANKS))) >= least_chars))
            .select("id", "place", line_key(F.col("line")).alias("key"))
            # the second hash starts from another seed, so together they have 128 bits
            .select("id", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check")))
    common = (long.groupBy("hash", "check").agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
              .where(F.col("documents") >= least_documents).select("hash", "check", "keeper"))
    dropped = (long.join(common, ["hash", "check"]).where("id <> keeper")
               .groupBy("id").agg(F.collect_set("place").alias("dropped")))
    others = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    left = F.transform(others, lambda place: F.col("lines")[place])
    return (rows.join(dropped, "id", "left")
            .select(F.col("id").alias(id_column), F.size("lines").cast("bigint").alias("n_lines"),
                    F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
                    F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(left), "\n").alias("kept")))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text left after dropping lines that five documents or more hold."""
    return drop_common_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
