"""Importance resampling: draw the documents that look most like a target collection.

Features are runs of words, counted in hashed buckets over all documents and over the target.  A
bucket's gain is the logarithm of how much more often the target has it.  Documents are drawn
without replacement by their mean gain plus Gumbel noise, which a hash of the document's id gives,
so a repeated run draws the same documents.

Texts repeat few features often.  Each batch therefore interns them in a hash table: a feature is
hashed into its bucket once, and every occurrence is a slot number that gathers its gain.
"""

from __future__ import annotations

import hashlib
import math
import string
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewright.llm.tables import materialise, read_table, text_bytes

BUCKETS = 10_000
TOGETHER = 1 << 21  # bytes of text interned in one table, about
# A-Z become small; all other ASCII signs but digits and letters part words.
SIGNS = bytes.maketrans(
    string.ascii_uppercase.encode() + bytes(b for b in range(128) if not chr(b).isalnum()),
    string.ascii_lowercase.encode() + b" " * (128 - 62))


def features(text: bytes, longest: int) -> list[bytes]:
    """All runs of one to ``longest`` consecutive words, joined by one space, repeats included."""
    words = text.translate(SIGNS).split()
    return words + [b" ".join(run) for size in range(2, longest + 1) for run in zip(*(words[n:] for n in range(size)))]


class FeatureTable:
    """Open-addressed table of distinct features: their hashes, buckets and counts, by slot."""

    def __init__(self, found: list[bytes], buckets: int):
        size = 1 << max(4, (2 * len(found)).bit_length())
        self.keys = np.zeros(size, np.uint64)
        self.owner = np.full(size, -1)  # the occurrence whose bytes the slot stands for
        self.buckets = np.zeros(size, np.int64)
        signs = np.empty(len(found), object)
        signs[:] = found
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
        #: the slot of every occurrence
        self.slots = (hashes & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(found))
        while len(waiting):
            slots = self.slots[waiting]
            free = self.owner[slots] < 0
            self.owner[slots[free]] = waiting[free]  # of several that want a slot, the last gets it
            self.keys[slots[free]] = hashes[self.owner[slots[free]]]
            other = self.keys[slots] != hashes[waiting]
            alike = np.flatnonzero(~other)
            other[alike] = signs[waiting[alike]] != signs[self.owner[slots[alike]]]
            waiting = waiting[other]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        self.counts = np.bincount(self.slots, minlength=size)
        used = np.flatnonzero(self.counts)
        self.buckets[used] = [zlib.crc32(found[first]) % buckets for first in self.owner[used].tolist()]


def interned(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[tuple[pa.Array, np.ndarray, FeatureTable]]:
    """The first column, the number of features of each text, and the features' table, for parts of
    the batches with about ``TOGETHER`` bytes of text."""
    for batch in batches:
        raws = text_bytes(batch.column(1))
        parts = np.cumsum([0, *map(len, raws)]) // TOGETHER
        borders = [*np.flatnonzero(np.diff(parts[:-1], prepend=-1)).tolist(), len(raws)]
        for start, end in zip(borders, borders[1:]):
            found = [features(raw, longest) for raw in raws[start:end]]
            yield (batch.column(0)[start:end], np.array(list(map(len, found)), np.int64),
                   FeatureTable(list(chain.from_iterable(found)), buckets))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for _, _, table in interned(batches, longest, buckets):
            np.add.at(totals, table.buckets, table.counts)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    rows = (texts.select(F.lit(0).alias("id"), "text").mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # one row a bucket at most
    totals = np.zeros(buckets, np.int64)
    totals[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy()
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares; every bucket counts one feature more."""
    all_source, all_target, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number that the document's id decides."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` (a written table) with ``rank``: 1, 2, 3... from the highest score, ties by doc_id.

    Rows are dealt out by ranges of that order; the sizes of the ranges before it give a row's rank.
    """
    order = (F.desc("score"), F.asc("doc_id"))
    dealt = materialise(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return dealt.withColumn("place", inside).join(F.broadcast(sizes), "part").withColumn(
        "rank", F.col("before") + F.col("place")).drop("part", "place", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, as ``target`` (column
    ``text``) would have them.

    Features are runs of up to ``longest`` words.  Returns, per row of ``docs``: doc_id, n_features,
    weight (the mean gain of its features), score (with the noise) and rank (1, 2, 3... of the
    documents drawn, null for the others).  Null and empty texts have no features and weight 0.
    Repeated rows score alike and are drawn each; other columns are ignored; no rows give none.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, table in interned(batches, longest, buckets):
            total = np.concatenate([[0], np.cumsum(shared.value[table.buckets][table.slots])])
            ends = np.cumsum(sizes)
            weight = (total[ends] - total[ends - sizes]) // np.maximum(sizes, 1)
            score = weight + np.array([noise(doc_id, seed) for doc_id in ids.to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (sizes, weight, score))],
                                             ["doc_id", "n_features", "weight", "score"])

    scored = materialise(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {dict(docs.dtypes)['doc_id']}, n_features bigint, weight bigint, score bigint"), "scores")
    # a text of n words has n + (n - 1) + ... features
    least = sum(max(0, least_words - size) for size in range(longest))
    enough = F.col("n_features") >= least
    drawn = scored.where(enough).count() * percent // 100
    return (ranked(scored.where(enough)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("bigint"))))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
