"""Near-duplicate vectors by NN-descent.

A graph links every vector to its nearest ones found so far.  It starts from groups of vectors on
the same side of random planes; then each vector's neighbours are compared with each other, as
a neighbour's neighbour is likely to be near too.  Edges above the threshold give components.  A
list may be full of links and yet not hold all: every group that is compared therefore also tells
which of its vectors links join, however short the lists are, and a full list gets as much room
again for the nearest vectors that links did not reach.  Links are counted inside each component,
block by block.  A sample of vectors is compared with all others to audit which part of its links
each one has; too little calls for another round.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.llm.components import components
from sitewright.llm.tables import materialise, read_table

NEIGHBOURS = 10
PLANES = 8  # divisions by random planes in each round
GROUP = 256  # vectors in a group, about; larger groups are dealt out in parts
BLOCK = 1_000  # vectors of a component compared with as many others in one task
AUDITED = 500  # vectors compared with all others
LEAST_RECALL = 0.98  # mean over the audited vectors that have links
# The nearest vectors found; ``apart``: no links joined the two where they were compared.  Rows without
# a cosine say that links join ``id`` to ``other``.
GRAPH = "id bigint, other bigint, cosine double, apart boolean"


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    return values / np.linalg.norm(values, axis=1)[:, None]


def in_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.Table], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each group; groups must be small enough for one task."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(table: pa.Table) -> pa.Table:
        columns = work(table.combine_chunks())
        return pa.table({name: columns[name] for name in names})

    return rows.groupBy(*keys).applyInArrow(run, schema)


def joined(near: np.ndarray) -> np.ndarray:
    """For each row of the symmetric matrix ``near``: the first row that links reach."""
    reach = np.arange(len(near))
    while True:
        least = np.minimum(reach, np.where(near, reach, len(near)).min(1))
        least = least[least]
        if (least == reach).all():
            return reach
        reach = least


def nearest(rows: DataFrame, threshold: float) -> DataFrame:
    """The graph of the nearest vectors of each one inside its group (column ``part``).

    Groups go to tasks whole and in order, so that one pass over a partition serves them all.
    """
    def best(ids: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, ...]:
        ids, first = np.unique(ids, return_index=True)
        cosine = unit[first] @ unit[first].T
        np.fill_diagonal(cosine, -2)
        count = min(NEIGHBOURS, len(ids) - 1)
        order = np.argpartition(-cosine, count - 1, axis=1)[:, :count] if count else np.zeros((len(ids), 0), int)
        near = cosine >= threshold
        if not near.any():
            return (np.repeat(ids, count), ids[order].ravel(), np.take_along_axis(cosine, order, 1).ravel(),
                    np.ones(order.size, bool))
        reach = joined(near)
        a, b = np.repeat(np.arange(len(ids)), count), order.ravel()
        full = np.flatnonzero(near.sum(1) >= NEIGHBOURS)
        if len(full):
            free = np.where(reach[full][:, None] == reach, -2, cosine[full])
            more = np.argpartition(-free, count - 1, axis=1)[:, :count]
            row, place = np.nonzero(np.take_along_axis(free, more, 1) > -2)
            a, b = np.append(a, full[row]), np.append(b, more[row, place])
        moved = np.flatnonzero(reach != np.arange(len(ids)))
        return (ids[np.append(a, moved)], ids[np.append(b, reach[moved])],
                np.append(cosine[a, b], np.full(len(moved), np.nan)),
                np.append(reach[a] != reach[b], np.zeros(len(moved), bool)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        last = None

        def flush():
            columns = best(*(np.concatenate(x) for x in zip(*held)))
            return pa.RecordBatch.from_arrays([pa.array(c, from_pandas=True) for c in columns],
                                              ["id", "other", "cosine", "apart"])

        for batch in batches:
            if not len(batch):
                continue
            parts, ids, unit = batch.column(0).to_numpy(), batch.column(1).to_numpy(), unit_rows(batch.column(2))
            starts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            for a, b in zip(starts, starts[1:]):
                if held and parts[a] != last:
                    yield flush()
                    held.clear()
                last = parts[a]
                held.append((ids[a:b], unit[a:b]))
        if held:
            yield flush()

    return (rows.select("part", "id", "vector").repartition("part").sortWithinPartitions("part")
            .mapInArrow(run, GRAPH))


def dealt(rows: DataFrame, key: Column, seed: int) -> DataFrame:
    """``rows`` with ``part``: groups of equal ``key``, large ones dealt out at random."""
    rows = rows.withColumn("key", key)
    sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / (2 * GROUP)).cast("bigint").alias("parts"))
    return rows.join(sizes, "key").withColumn(
        "part", F.xxhash64("key", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("parts")), F.lit(seed)))


def by_planes(vectors: DataFrame, count: int, width: int, seed: int) -> DataFrame:
    """Each vector once for every division, keyed by its sides of random planes."""
    bits = max(0, math.ceil(math.log2(max(1, count) / GROUP)))
    planes = np.random.default_rng(seed).standard_normal((width, PLANES * bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sides = (unit_rows(batch.column(1)) @ planes > 0).reshape(len(batch), PLANES, bits)
                codes = sides @ (1 << np.arange(bits)) * PLANES + np.arange(PLANES)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), PLANES))),
                     pa.array(codes.ravel().astype(np.int64))], ["id", "side"])

    sides = vectors.select("id", "vector").mapInArrow(run, "id bigint, side bigint")
    return dealt(sides, F.col("side"), seed).select("id", "part").join(vectors, "id")


def improve(graph: DataFrame, vectors: DataFrame, seed: int, threshold: float) -> DataFrame:
    """Compare the neighbours of each vector, and those it is a neighbour of, with each other."""
    graph = graph.where("cosine is not null")
    around = (graph.select(F.col("id").alias("centre"), F.col("other").alias("id"))
              .union(graph.select(F.col("other").alias("centre"), "id"))
              .union(graph.select(F.col("id").alias("centre"), "id")).distinct())
    return nearest(dealt(around, F.col("centre"), seed).select("id", "part").join(vectors, "id"), threshold)


def best_lists(found: DataFrame, threshold: float) -> DataFrame:
    """The nearest ``NEIGHBOURS`` of each vector among all that were found, and what links join.

    Where all of these are links, as many of the nearest vectors that links did not reach follow.
    """
    pairs = found.groupBy("id", "other", F.col("cosine").isNull().alias("joins")).agg(
        F.max("cosine").alias("cosine"), F.min("apart").alias("apart"))
    edge = F.struct((-F.col("cosine")).alias("far"), "other", "apart")
    ranked = pairs.groupBy("id").agg(F.array_sort(F.collect_list(F.when(~F.col("joins"), edge))).alias("all"),
                                     F.collect_list(F.when(F.col("joins"), edge)).alias("joined"))
    full = F.get("all", F.lit(NEIGHBOURS - 1))["far"] <= -threshold
    more = F.slice(F.filter("all", lambda x: x["apart"]), 1, NEIGHBOURS)
    lists = F.slice("all", 1, NEIGHBOURS)
    lists = F.when(full, F.array_union(lists, more)).otherwise(lists)
    return ranked.select("id", F.explode(F.concat(lists, "joined")).alias("edge")).select(
        "id", "edge.other", (-F.col("edge.far")).alias("cosine"), "edge.apart")


def audit(placed: DataFrame, threshold: float, seed: int) -> tuple[float, DataFrame]:
    """Part of a vector's links whose ends are in one component, and graph rows for the others.

    The part is the mean over a sample of vectors, so that large components count no more than
    their members do.
    """
    sample = (placed.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(AUDITED)
              .select("id", "component", "vector").toArrow().combine_chunks())
    ids, places = sample["id"].to_numpy(), sample["component"].to_numpy()
    unit = unit_rows(sample["vector"].combine_chunks()) if len(sample) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = unit_rows(batch.column(2)) @ unit.T >= threshold
                near &= batch.column(0).to_numpy()[:, None] != ids
                row, asked = np.nonzero(near)
                reached, n = np.unique(np.stack([asked, batch.column(1).to_numpy()[row]]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[reached[0]], places[reached[0]], reached[1], n)],
                                                 ["id", "own", "component", "n"])

    links = materialise(placed.select("id", "component", "vector").mapInArrow(
        run, "id bigint, own bigint, component bigint, n bigint"), "audited")
    apart = F.col("own") != F.col("component")
    recall = links.groupBy("id").agg((F.sum(F.when(apart, 0).otherwise(F.col("n"))) / F.sum("n")).alias("part")).agg(
        F.avg("part").alias("recall")).first().recall
    missed = links.where(apart).select(F.col("own").alias("id"), F.col("component").alias("other"),
                                       F.lit(None).cast("double").alias("cosine"), F.lit(False).alias("apart")).distinct()
    return 1.0 if recall is None else recall, missed


def count_links(placed: DataFrame, threshold: float) -> DataFrame:
    """id and n: copies of all vectors of the same component that are near enough, itself left out."""
    sizes = placed.groupBy("component").agg(F.count("*").alias("size")).where("size > 1")
    members = placed.join(sizes, "component").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = (members.select("component", F.col("block").alias("x"), others.alias("y"), "id", "vector", "copies", F.lit(True).alias("asks"))
            .union(members.select("component", others.alias("x"), F.col("block").alias("y"), "id", "vector", "copies", F.lit(False).alias("asks"))))

    def work(table: pa.Table) -> dict[str, list]:
        asks = table["asks"].to_numpy()
        unit, ids = unit_rows(table["vector"].combine_chunks()), table["id"].to_numpy()
        near = (unit[asks] @ unit[~asks].T >= threshold) & (ids[asks][:, None] != ids[~asks])
        return {"id": ids[asks], "n": near @ table["copies"].to_numpy()[~asks]}

    return in_groups(rows, ["component", "x", "y"], work, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def link_vectors(table: DataFrame, threshold: float = 0.95, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is ``threshold`` or more.

    Returns ``id_column``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    that links reach) and ``kept`` (whether that is the vector itself).  Equal vectors are compared
    once and counted each.  Null, empty and zero vectors, and those with null or non-finite parts,
    link with nothing; so do vectors of another length than the most common one.  Ids must be
    unique; other columns are ignored; no rows give none.
    """
    spark = table.sparkSession
    vector = F.col("vector")
    rows = table.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    width = rows.groupBy(F.size("vector").alias("width")).count().where("width > 0").orderBy(F.desc("count"), "width").first()
    width = width.width if width else 1
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = (F.size(vector) == width) & finite & F.exists(vector, lambda x: x != 0)
    rows = materialise(rows.withColumn("digest", F.when(usable, F.sha2(F.array_join(F.col("vector").cast("array<string>"), ","), 256))), "vectors")
    vectors = materialise(rows.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    count = vectors.count()

    graph = spark.createDataFrame([], GRAPH)
    plain = vectors.select("id", "vector")

    def place(graph: DataFrame) -> DataFrame:
        links = graph.where(F.col("cosine").isNull() | (F.col("cosine") >= threshold)).select(
            F.col("id").alias("a"), F.col("other").alias("b"))
        return materialise(vectors.join(components(links), "id", "left").withColumn(
            "component", F.coalesce("component", "id")), "placed")

    # every audit that fails joins components by the links it missed, so the rounds come to an end
    for number in itertools.count():
        found = graph.union(nearest(by_planes(plain, count, width, number), threshold))
        graph = materialise(best_lists(found, threshold), "neighbours")
        graph = materialise(best_lists(graph.union(improve(graph, plain, number, threshold)), threshold), "neighbours")
        placed = place(graph)
        recall, missed = audit(placed, threshold, number)
        graph = graph.union(missed)
        if recall >= LEAST_RECALL:
            break
    if recall < 1:
        placed = place(graph)

    counted = placed.join(count_links(placed, threshold), "id", "left").select(
        "digest", "component", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("id", "digest").join(counted, "digest", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with the number of links of each."""
    return link_vectors(read_table(spark, root, "embeddings"))
