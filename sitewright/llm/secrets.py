"""Secrets in texts: known forms, and strings that look random to two character models.

One Markov model describes random strings, one ordinary words and identifiers.  Each gives the
probability of a sign after the one before it; the mean logarithm of their ratio says how random
a string looks.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import json
import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.llm.tables import read_table

# Known forms, in the order in which equal starts are listed: pattern, the group whose length
# counts, and the least length.
FORMS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# What every text with an "assign" form holds, in small letters.  Looking for these costs a fraction of
# looking for the form, and most texts have none.
ASSIGN_NAMES = ("passw", "secret", "token", "apikey", "api_key")
# Strings that the models judge: 20 signs or more, at least one of them a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
# Mean log-likelihood ratio a sign from which a string counts as random.
LEAST_RATIO = 0.7
SIGNS = 128  # the models know ASCII
RANDOM_STRINGS = 20_000  # that teach the model of random strings
MASK = "[secret]"

SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of sign pairs from labelled samples (``text``, ``random`` boolean, and
    how often the text occurs, ``uses``).

    Entry ``128 * a + b`` belongs to sign ``b`` after sign ``a``.  The counts are aggregated
    by Spark; at most one row for each pair and label comes to the driver.
    """
    code = lambda place: F.ascii(F.substring("text", place, 1))
    pairs = (samples.where("text is not null and random is not null and length(text) > 1")
             .select("text", "random", "uses", F.explode(F.expr("sequence(1, length(text) - 1)")).alias("at"))
             .select("random", "uses", code(F.col("at")).alias("a"), code(F.col("at") + 1).alias("b"))
             .where(f"a < {SIGNS} and b < {SIGNS}").groupBy("random", "a", "b").agg(F.sum("uses").alias("uses")).collect())
    counts = {(row["random"], row.a, row.b): row.uses for row in pairs}
    after = {}
    for (random, a, _), count in counts.items():
        after[random, a] = after.get((random, a), 0) + count
    # half a count for each of the 64 signs of usual alphabets, seen or not
    chance = lambda random, a, b: (counts.get((random, a, b), 0) + 0.5) / (after.get((random, a), 0) + 32)
    return [round(math.log(chance(True, a, b) / chance(False, a, b)), 4) for a in range(SIGNS) for b in range(SIGNS)]


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Labelled samples: digests of numbers in common alphabets are random, the words of all
    documents are not.  Equal words are one row, with the number of their ``uses``."""
    digest = F.sha2(F.concat(F.lit("random "), F.col("id").cast("string")), 256)
    random = F.array(digest, F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)),
                     F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(F.sha2(digest, 256))), "+/=", ""))
    words = (docs.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9_-]{4,}"), F.lit(0))).alias("text"))
             .groupBy("text").agg(F.count("*").alias("uses")))
    return (docs.sparkSession.range(RANDOM_STRINGS).select(F.explode(random).alias("text"), F.lit(True).alias("random"), F.lit(1).cast("bigint").alias("uses"))
            .union(words.where(F.length("text").between(4, 60) & ~F.col("text").rlike("[0-9]{4}|AKIA"))
                   .select("text", F.lit(False).alias("random"), "uses")))


def randomness(string: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of ``string``'s sign pairs."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    code = lambda place: F.ascii(F.substring(string, place, 1))
    total = F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0),
                        lambda so_far, at: so_far + F.get(table, code(at) * SIGNS + code(at + 1)))
    return total / (F.length(string) - 1)


def spans(text: Column, pattern: str, kind: str, rank: int, group: int, keep) -> Column:
    """Spans (code points, end exclusive) of the matches of ``pattern`` whose ``group`` passes ``keep``.

    Splitting by the pattern gives the stretches between matches, so lengths add up to positions.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(part["match"].isNotNull() & keep(part["value"]),
                                                F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, ratios: list[float], text_column: str = "text") -> DataFrame:
    """``docs`` with ``known_spans`` (known forms) and ``random_spans`` (strings judged random that
    touch no known one), both sorted by start.  A null or empty text has none."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = [spans(text, pattern, kind, rank, group, lambda value, least=least: F.length(value) >= least)
             for rank, (kind, (pattern, group, least)) in enumerate(FORMS.items())]
    named = reduce(or_, (F.lower(text).contains(name) for name in ASSIGN_NAMES))
    known[0] = F.when(named, known[0]).otherwise(F.array().cast(f"array<{SPAN}>"))
    random = spans(text, CANDIDATE, "random", len(FORMS), 0,
                   lambda value: randomness(value, ratios) >= LEAST_RATIO)
    free = lambda span: ~F.exists("known_spans", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
    return (docs.withColumn("known_spans", F.array_sort(F.concat(*known)))
            .withColumn("random_spans", F.filter(random, free)))


def mask_secrets(docs: DataFrame, ratios: list[float], text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[secret]``; the other columns stay."""
    found = find_secrets(docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")), ratios)
    every = F.array_sort(F.concat("known_spans", "random_spans"))
    text = F.col("text")

    def hide(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(
            state["text"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(MASK)))
            .otherwise(state["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(every, start, hide, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    changed = F.when(F.size(every) > 0, masked).otherwise(text)
    return found.select(*(changed.alias(name) if name == text_column else F.col("row")[name].alias(name) for name in docs.columns))


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document: counts of known forms, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_ratios(labelled_strings(docs)))
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMS), F.sha2(listed("known_spans"), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("known_spans", "random_spans"))).alias("spans"))
