"""Near-duplicate documents by bottom-k sketches.

A document's set holds its five-word shingles, hashed by one function; its sketch is the k smallest
values.  Documents that retain the same value stand in that value's inverted list.  Two sets that
are similar enough share many retained values, so each document needs to appear in the lists of
its rarest values only: text that many documents have in common finds no partners.  Each list
first compares its members with the most typical one.  Members that this leaves in different
components are then compared with each other, block by block, each pair in the first list that holds
both.  The union of two sketches estimates their similarity, and pairs that may pass are confirmed on
the full sets.  Only rows for members, never for pairs, leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.llm.components import components
from sitewright.llm.tables import map_rows, materialise, read_table, text_bytes

WORDS = 5
SKETCH = 48
# Retained values that two sets of the least similarity share: 36 expected, with a standard
# deviation of 3; fewer than 20 in about one pair of ten million.
SHARED = 20
# Estimates are off by 0.06 (standard deviation); pairs below this are not confirmed.
LEAST_ESTIMATE = 0.45
BLOCK = 500  # members of a list compared with as many others at once
BLOCK_SHINGLES = 2_000_000  # that the members of a block have together
MEMBERS = 2_000  # texts compared with one copy of a list's first member


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z in lower case; a shorter text is
    one run, a text without words has none."""
    split = text.lower().split()
    if not split:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    run = min(words, len(split))
    mixed = np.full(len(hashes) - run + 1, run, np.uint64)
    for place in range(run):
        mixed = (mixed ^ hashes[place:place + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, the sketch, and a 128-bit digest of the whole set."""
    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        sets = [shingles(text) for text in text_bytes(batch.column(1))]
        return {"doc_id": batch.column(0), "n_shingles": [len(s) for s in sets], "sketch": [s[:SKETCH] for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]}

    return map_rows(docs.select("doc_id", "text"), rows,
                    "doc_id bigint, n_shingles bigint, sketch array<bigint>, digest binary")


def inverted_lists(nodes: DataFrame) -> DataFrame:
    """value, id, n, typical: each document under the rarest values of its sketch that others
    retain too.  ``typical`` tells how many documents retain the document's values.

    Of two sketches that share ``SHARED`` values, each may leave out one value less than that and
    they still meet in a list, if both leave out the values that most documents have.
    """
    retained = nodes.select("id", "n", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    common = retained.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    return (retained.join(common, "value").groupBy("id", "n", "size")
            .agg(F.array_sort(F.collect_list(F.struct("documents", "value"))).alias("shared"))
            .withColumn("left_out", F.least(F.lit(SHARED), F.ceil(F.col("size") * 0.75)) - 1)
            .withColumn("typical", F.aggregate("shared", F.lit(0).cast("bigint"), lambda total, x: total + x["documents"]))
            .select("id", "n", "typical", F.explode(F.expr("slice(shared, 1, greatest(0, cast(size(shared) - left_out as int)))"))
                    .alias("kept"))
            .select("kept.value", "id", "n", "typical"))


def estimated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches allow the least similarity."""
    side = lambda name: nodes.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"))

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        keep = []
        for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            least = set(sorted({*a, *b})[:max(len(a), len(b))])
            keep.append(len(least & set(a) & set(b)) >= LEAST_ESTIMATE * len(least))
        kept = batch.filter(pa.array(keep, pa.bool_()))
        return {"a": kept.column(0), "b": kept.column(1)}

    return map_rows(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sketch_a", "sketch_b"),
                    rows, "a bigint, b bigint")


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar.

    The texts that are compared with document ``a`` go to one task, behind a copy of ``a``; a long
    row of them is dealt out in parts, each with its own copy.
    """
    partners = pairs.groupBy("a").agg(F.count("*").alias("partners"))
    dealt = pairs.join(partners, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.ceil(
        F.col("partners") / MEMBERS).cast("bigint")))
    roles = (dealt.select(F.col("b").alias("doc_id"), "a", "part", F.lit(1).alias("role"))
             .union(dealt.select(F.col("a").alias("doc_id"), "a", "part", F.lit(0).alias("role")).distinct()))
    texts = (docs.select("doc_id", "text").hint("merge").join(roles, "doc_id")  # roles grow with the texts: no broadcast
             .repartition("a", "part").sortWithinPartitions("a", "part", "role"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(0, np.int64)
        for batch in batches:
            found = []
            for doc_id, a, role, text in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "a", "role")),
                                             text_bytes(batch.column("text"))):
                if role == 0:
                    first = shingles(text)
                elif similar(first, shingles(text), percent):
                    found.append((a, doc_id))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return texts.mapInArrow(compare, "a bigint, b bigint")


def still_apart(lists: DataFrame, found: DataFrame) -> DataFrame:
    """value, id, n, component: the lists whose members are in several components, with how many of
    them are outside the list's largest one (``minor``), and the sizes of both parts."""
    placed = lists.join(found, "id", "left").select("value", "id", "n", F.coalesce("component", "id").alias("component"))
    counts = placed.groupBy("value", "component").agg(F.count("*").alias("members"), F.sum("n").alias("shingles"))
    mixed = counts.groupBy("value").agg(
        F.max(F.struct("members", "shingles", "component")).alias("major"), F.sum("members").alias("members"),
        F.sum("shingles").alias("shingles")).where("members > major.members")
    return materialise(placed.join(mixed, "value"), "apart")


def in_blocks(apart: DataFrame) -> DataFrame:
    """value, x, y, side, id, n, component: which blocks of a list meet, and who is in them.

    Members of a list's largest component only have to meet the others.  Both parts are dealt into
    blocks that fit in a task's memory.
    """
    blocks = lambda members, shingles: F.greatest(F.ceil(members / BLOCK), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")
    major = F.col("component") == F.col("major.component")
    dealt = apart.select(
        "value", "id", "n", "component", major.alias("in_major"), blocks(F.col("major.members"), F.col("major.shingles")).alias("majors"),
        blocks(F.col("members") - F.col("major.members"), F.col("shingles") - F.col("major.shingles")).alias("minors"))
    block = F.when(F.col("in_major"), F.col("minors") + F.pmod(F.xxhash64("id"), F.col("majors"))) \
        .otherwise(F.pmod(F.xxhash64("id"), F.col("minors"))).cast("int")
    last = F.col("minors") - 1 + F.when(F.col("in_major"), 0).otherwise(F.col("majors"))
    return dealt.withColumn("side", block).withColumn("other", F.explode(F.sequence(F.lit(0), last))).select(
        "value", F.least("side", "other").alias("x"), F.greatest("side", "other").alias("y"), "side", "id", "n", "component")


def groups_of(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys follow each other."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(key).to_numpy() for key in keys]
        starts = np.flatnonzero(np.any([np.diff(column, prepend=column[0]) != 0 for column in columns], axis=0))
        first = tuple(column[0] for column in columns)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        borders = [0, *starts.tolist(), len(batch)]
        for start, end in zip(borders, borders[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
        last = tuple(column[-1] for column in columns)
    if held:
        yield pa.Table.from_batches(held)


def shared_values(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of ``sets`` (without repeats) have in common."""
    _, value, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    place = (np.cumsum(uses > 1) - 1)[value]  # values of one set only are left out
    owner, place = owner[uses[value] > 1], place[uses[value] > 1]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        now = slice(*np.searchsorted(place, (start, start + 4096)))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[now], place[now] - start] = 1
        shared += holds @ holds.T
    return shared


def candidates(rows: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The ``rows`` (see :func:`in_blocks`) that have a partner in their blocks whose sketch allows
    the least similarity; pairs count in the first list only that both are in."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches, ("value", "x", "y")):
            n, component, side = (table[name].to_numpy() for name in ("n", "component", "side"))
            may = (component[:, None] != component) & (100 * np.minimum(n[:, None], n) >= percent * np.maximum(n[:, None], n))
            if side.min() != side.max():
                may &= side[:, None] != side
            if not may.any():
                continue
            sketch = table["sketch"].combine_chunks()
            sizes, flat = sketch.value_lengths().to_numpy(), sketch.flatten().to_numpy()
            ends = np.cumsum(sizes)
            sets = np.split(flat, ends[:-1])
            may &= shared_values(sets) >= LEAST_ESTIMATE * np.maximum(sizes[:, None], sizes)
            if may.any():
                early = table["early"].combine_chunks()
                may &= shared_values(np.split(early.flatten().to_numpy(), np.cumsum(early.value_lengths().to_numpy())[:-1])) == 0
            kept = table.select(["value", "x", "y", "id", "component"]).filter(pa.array(may.any(1)))
            yield from kept.combine_chunks().to_batches()

    # lists before this one that a document is in
    early = F.filter("kept", lambda value: value < F.col("value"))
    return (rows.join(nodes.select("id", "sketch", "kept"), "id").withColumn("early", early).drop("kept")
            .repartition("value", "x", "y").sortWithinPartitions("value", "x", "y")
            .mapInArrow(compare, "value bigint, x int, y int, id bigint, component bigint"))


def joining_links(rows: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of similar texts in the same blocks.

    Full sets are compared, and as many links returned as it takes to join what is similar: no more
    than there are texts.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches, ("value", "x", "y")):
            ids, component = table["id"].to_numpy(), table["component"].to_numpy()
            sets = [shingles(text) for text in text_bytes(table["text"])]
            n, shared = np.array(list(map(len, sets))), shared_values(sets)
            near = (component[:, None] != component) & (100 * shared >= percent * (n[:, None] + n - shared))
            reached, before = np.arange(len(ids)), None
            while not np.array_equal(reached, before):
                before = reached
                reached = np.minimum(reached, np.where(near, reached, len(ids)).min(1))
            moved = np.flatnonzero(reached != np.arange(len(ids)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(ids[reached[moved]]), pa.array(ids[moved])], ["a", "b"])

    return (docs.select(F.col("doc_id").alias("id"), "text").hint("merge").join(rows, "id").repartition("value", "x", "y")
            .sortWithinPartitions("value", "x", "y").mapInArrow(compare, "a bigint, b bigint"))


def link_components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document of ``docs``.

    Documents are linked when their sets' intersection is ``percent`` of their union or more;
    component_id is the smallest doc_id that links reach, and that document is the one kept.
    Texts without words (null ones too) have empty sets and link with nothing.  doc_id must be
    unique; other columns are ignored; no rows give none.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketched = materialise(sketches(docs), "sketches")
    # equal sets are one node, named by the smallest doc_id
    nodes = materialise(sketched.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "nodes")
    lists = materialise(inverted_lists(nodes), "lists")
    fits = f"100 * least(n, first_n) >= {percent} * greatest(n, first_n)"

    # the original of many edited copies is more like each of them than they are like each other,
    # and holds what most of them hold
    firsts = lists.groupBy("value").agg(F.max(F.struct("typical", "id", "n")).alias("first")).select(
        "value", F.col("first.id").alias("a"), F.col("first.n").alias("first_n"))
    tried = materialise(estimated(lists.join(firsts, "value").where(f"id <> a and {fits}")
                                  .select("a", F.col("id").alias("b")).distinct(), nodes), "pairs")
    links = materialise(confirmed(tried, docs, percent), "links")
    found = components(links)

    # members that are still apart meet in blocks
    apart = still_apart(lists, found)
    kept = lists.groupBy("id").agg(F.collect_list("value").alias("kept"))
    rest = materialise(candidates(in_blocks(apart), nodes.join(kept, "id"), percent), "candidates")
    more = materialise(joining_links(rest, docs, percent), "links")
    if not more.isEmpty():
        found = components(links.union(more))

    classes = nodes.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one to keep of each."""
    return link_components(read_table(spark, root, "documents"))
