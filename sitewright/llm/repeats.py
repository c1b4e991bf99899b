"""Removal of passages that occur elsewhere, from maximal repeats.

A suffix array over a whole corpus would move every suffix, so texts are first reduced to what can
repeat.  Each run of ``LEAST`` bytes has an anchor: the place inside it whose next 32 bytes hash
lowest.  Equal runs have equal anchors, so only texts around equal anchors can match.  Runs that
share an anchor lie side by side; if such a stretch occurs twice as a whole, all of it repeats.  The
others, which lie where repeats begin or end, are compared in enhanced suffix arrays: a stack scan
over common-prefix lengths gives the intervals of suffixes that begin alike, and those that more than
one byte precedes are the maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewright.llm.tables import map_rows, materialise, read_table, text_bytes

LEAST = 200  # bytes that must repeat
GRAM = 32  # bytes hashed at each place; a power of two
TOGETHER = 1 << 20  # bytes in one suffix array, about
CROWD = 4_000  # stretches with one anchor that a suffix array takes; others are counted run by run
PACKED = 7  # signs of nine bits in one number
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
PLACE_BITS = np.uint64(28)


def _powers(count: int, factor: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def run_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes (a power of two) from each place on."""
    codes, size = BYTE_CODES[text], 1
    while size < length:
        codes = codes[:-size] * (FACTOR + np.uint64(2 * size)) + codes[size:]
        codes ^= codes >> np.uint64(31)
        size *= 2
    return codes * FACTOR


def stretches(raw: bytes, least: int = LEAST) -> tuple[np.ndarray, ...]:
    """anchor hash, hash of the whole stretch, first and last start of its runs."""
    if len(raw) < least:
        return (np.zeros(0, np.int64),) * 4
    text = np.frombuffer(raw, np.uint8)
    grams = run_hashes(text, GRAM)
    width = least - GRAM + 1
    place = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    lowest = (grams & ~place) | (np.arange(len(grams), dtype=np.uint64) & place)
    reach = 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if reach < width:
        lowest = np.minimum(lowest[:reach - width], lowest[width - reach:])
    anchors = (lowest & place).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
    last = np.concatenate([first[1:] - 1, [len(anchors) - 1]])
    # hash of a stretch: its part of a running sum, scaled to begin at place 0
    inverse = pow(int(FACTOR), -1, 1 << 64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[text] * _powers(len(text), int(FACTOR)), dtype=np.uint64)])
    whole = (sums[last + least] - sums[first]) * _powers(len(text), inverse)[first]
    whole = (whole ^ (whole >> np.uint64(32))) * FACTOR + (last - first).astype(np.uint64)
    return grams[anchors[first]].view(np.int64), whole.view(np.int64), first, last


def merged(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order of ``first``, with those that touch joined."""
    if not len(first):
        return first, end
    reached = np.maximum.accumulate(end)
    apart = np.flatnonzero(first[1:] > reached[:-1])
    return first[np.concatenate([[0], apart + 1])], reached[np.concatenate([apart, [len(end) - 1]])]


def own_keys(doc_id: int, places: np.ndarray) -> np.ndarray:
    """A key for each place of a document that practically no anchor has."""
    return ((places.astype(np.uint64) + BYTE_CODES[7]) * FACTOR ^ np.uint64(doc_id % 2**64) * BYTE_CODES[9]).view(np.int64)


def suffix_array(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array of all texts (each ends with the sign 256), the common-prefix lengths of
    neighbouring suffixes inside their texts (0 for those surely below ``least``), and the sign
    before each suffix.

    Ranks by the first ``PACKED`` signs come from one sort.  Each further round doubles the signs
    that ranks tell apart, and sorts only suffixes whose rank is not theirs alone.
    """
    signs = np.concatenate([x for text in texts for x in (np.frombuffer(text, np.uint8).astype(np.int64), [256])])
    count, longest = len(signs), max(map(len, texts)) + 1
    after = lambda values, distance: np.concatenate([values[distance:], np.full(min(distance, count), -1)])
    key = np.zeros(count, np.int64)
    for place in range(PACKED):
        key = key << 9 | np.maximum(after(signs, place), 0)
    order = np.argsort(key)
    first = np.concatenate([[True], np.diff(key[order]) != 0])
    rank = np.empty(count, np.int64)  # of the first suffix that begins alike
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(count), 0))
    ranks, reach = [(PACKED, rank)], PACKED
    while reach < longest:
        shared = np.flatnonzero(np.bincount(rank, minlength=count)[rank] > 1)
        key = rank[shared] * (count + 1) + after(rank, reach)[shared] + 1
        inside = np.argsort(key)
        key, shared = key[inside], shared[inside]
        old, places = rank[shared], np.arange(len(shared))
        start = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, places, 0))
        begin = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, places, 0))
        rank = rank.copy()
        rank[shared] = old + begin - start
        reach *= 2
        ranks.append((reach, rank))
    order = np.argsort(rank, kind="stable")
    begin = next((level for length, level in reversed(ranks) if length <= least), signs)
    near = np.flatnonzero(begin[order[:-1]] == begin[order[1:]])
    a, b, common = order[near], order[near + 1], np.zeros(len(near), np.int64)
    for length, level in [*reversed(ranks), *[(1, signs)] * (PACKED - 1)]:
        x, y = a + common, b + common
        inside = np.maximum(x, y) < count
        common += length * (inside & (level[np.minimum(x, count - 1)] == level[np.minimum(y, count - 1)]))
    ends = np.flatnonzero(signs == 256)
    left = lambda places: ends[np.searchsorted(ends, places)] - places
    lengths = np.zeros(count - 1, np.int64)
    lengths[near] = np.minimum(common, np.minimum(left(a), left(b)))
    return order, lengths, np.concatenate([[256], signs[:-1]])[order]


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all places (in the joined texts, one sign between two) of every maximal repeat of
    ``least`` bytes or more."""
    order, common, before = suffix_array(texts, least)
    changes = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] == 256))])
    alike = np.concatenate([[False], common >= least, [False]])
    borders = np.flatnonzero(alike[1:] != alike[:-1])
    for start, end in zip(borders[::2].tolist(), borders[1::2].tolist()):
        if changes[start] == changes[end]:
            continue  # one byte precedes them all: part of a longer repeat
        stack: list[tuple[int, int]] = []  # common length, first suffix
        for place, length in enumerate([*common[start:end].tolist(), 0], start):
            first = place
            while stack and stack[-1][0] > length:
                held, first = stack.pop()
                if changes[first] != changes[place]:
                    yield held, order[first:place + 1]
            if length >= least and (not stack or stack[-1][0] < length):
                stack.append((length, first))


def repeated_spans(rows: DataFrame) -> DataFrame:
    """doc_id, first, end: repeated parts of stretches (anchor, doc_id, first, bytes)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        size = 0

        def found() -> pa.RecordBatch:
            starts = np.cumsum([0] + [len(row[3]) + 1 for row in held])
            repeats = list(maximal_repeats([row[3] for row in held], LEAST))
            places = np.concatenate([np.zeros(0, np.int64), *(places for _, places in repeats)])
            ends = places + np.repeat(np.array([length for length, _ in repeats], np.int64), [len(p) for _, p in repeats])
            inside = np.argsort(places)
            begin, end = merged(places[inside], ends[inside])
            owner = np.searchsorted(starts, begin, side="right") - 1
            docs, firsts = (np.array([row[n] for row in held], np.int64)[owner] for n in (1, 2))
            moved = firsts - starts[owner]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (docs, begin + moved, end + moved)], ["doc_id", "first", "end"])

        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("anchor", "doc_id", "first", "bytes"))):
                if size > TOGETHER and row[0] != held[-1][0]:
                    yield found()
                    held.clear()
                    size = 0
                held.append(row)
                size += len(row[3])
        if held:
            yield found()

    return (rows.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "doc_id bigint, first bigint, end bigint"))


def counted_spans(rows: DataFrame) -> DataFrame:
    """As :func:`repeated_spans`, for anchors with very many stretches: equal runs are counted, so
    that no task needs all stretches of an anchor."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, first, held in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "first", "bytes"))):
                starts = range(len(held) - LEAST + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hashlib.blake2b(held[s:s + LEAST], digest_size=16).digest() for s in starts], pa.binary()),
                     pa.array([doc_id] * len(starts), pa.int64()), pa.array([first + s for s in starts], pa.int64())],
                    ["run", "doc_id", "first"])

    every = materialise(rows.mapInArrow(runs, "run binary, doc_id bigint, first bigint"), "runs")
    repeated = every.groupBy("run").count().where("count > 1").select("run")
    return every.join(repeated, "run").select("doc_id", "first", (F.col("first") + LEAST).alias("end"))


def find_repeats(docs: DataFrame) -> DataFrame:
    """The repeated spans (doc_id, first, end) of the texts."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, raw in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                anchor, whole, first, last = stretches(raw)
                if not len(anchor):
                    continue
                # equal stretches of one document are settled here, and leave one row for all
                _, one, of, copies = np.unique(np.stack([anchor, whole]), axis=1, return_index=True,
                                               return_inverse=True, return_counts=True)
                again = np.flatnonzero(copies[of.ravel()] > 1)
                begin, end = merged(first[again], last[again] + LEAST)
                columns = ((np.concatenate([anchor[one], own_keys(doc_id, begin)]), pa.int64()),
                           (np.concatenate([whole[one], begin]), pa.int64()),
                           (np.full(len(one) + len(begin), doc_id), pa.int64()),
                           (np.concatenate([first[one], begin]), pa.int32()),
                           (np.concatenate([last[one] - first[one] + LEAST, end - begin]), pa.int32()),
                           (np.arange(len(one) + len(begin)) >= len(one), pa.bool_()))
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns],
                                                 ["anchor", "whole", "doc_id", "first", "length", "settled"])

    rows = docs.mapInArrow(anchors, "anchor bigint, whole bigint, doc_id bigint, first int, length int, settled boolean")
    same_anchor, same_whole = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    marked = (rows.withColumn("copies", F.count("*").over(same_whole))
              .withColumn("number", F.row_number().over(same_whole.orderBy("doc_id", "first")))
              .withColumn("crowd", F.count_if(F.col("number") == 1).over(same_anchor))
              # one copy of each stretch is compared with the anchor's other stretches
              .withColumn("compare", F.expr("number = 1 and crowd > 1"))
              .where("copies > 1 or compare or settled"))
    by_doc = marked.groupBy("doc_id").agg(F.collect_list(F.struct(
        "anchor", "first", "length", "compare", F.expr("copies > 1 or settled").alias("whole"),
        (F.col("crowd") > CROWD).alias("crowded"))).alias("marks"))
    marks = (docs.join(by_doc, "doc_id").select("doc_id", F.encode("text", "UTF-8").alias("raw"), F.explode("marks").alias("m"))
             .select("doc_id", "m.anchor", F.col("m.first").cast("bigint").alias("first"),
                     (F.col("m.first") + F.col("m.length")).cast("bigint").alias("end"), "m.whole", "m.crowded",
                     F.when(F.col("m.compare"), F.substring("raw", F.col("m.first") + 1, F.col("m.length"))).alias("bytes")))
    marks = materialise(marks, "stretches")
    pieces = marks.where("bytes is not null").select("anchor", "doc_id", "first", "bytes", "crowded")
    spans = marks.where("whole").select("doc_id", "first", "end").union(
        repeated_spans(pieces.where("not crowded").drop("crowded")))
    crowded = pieces.where("crowded")
    return spans if crowded.isEmpty() else spans.union(counted_spans(crowded))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of a text covered by ``LEAST`` bytes that also start anywhere else.

    Texts are compared as UTF-8 bytes, in one document and between all; repeats are judged on the
    input, so all copies of a passage go.  Returns for each row of ``docs``: row (all its columns, as
    they were), kept (remaining bytes), text (the same as text, without letters that were cut in
    two), n_removed and n_spans (maximal removed runs).  Shorter texts hold no repeats; a null text
    stays null and has no bytes.  doc_id must be unique; no rows give none.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    by_doc = (find_repeats(docs.select(doc_id, "text")).groupBy("doc_id")
              .agg(F.collect_set(F.struct("first", "end")).alias("spans")))
    rows = docs.select(doc_id, F.struct("*").alias("row")).join(by_doc, "doc_id", "left").select("row", "spans")

    def cut(batch: pa.RecordBatch) -> dict[str, list]:
        row = batch.column(0)
        texts = row.field("text")
        out = {"row": row, "kept": text_bytes(texts), "text": texts.to_pylist(), "n_removed": [0] * len(row), "n_spans": [0] * len(row)}
        for place, spans in enumerate(batch.column(1).to_pylist()):
            if not spans:
                continue
            raw, kept, end = out["kept"][place], [], -1
            for first, last in sorted((s["first"], s["end"]) for s in spans):
                if first > end:
                    kept.append(raw[max(end, 0):first])
                end = max(end, last)
            out["n_spans"][place] = len(kept)
            out["kept"][place] = b"".join([*kept, raw[end:]])
            out["text"][place] = out["kept"][place].decode("utf-8", "ignore")
            out["n_removed"][place] = len(raw) - len(out["kept"][place])
        return out

    return map_rows(rows, cut, f"row {docs.select(F.struct('*').alias('row')).dtypes[0][1]}, "
                               "kept binary, text string, n_removed bigint, n_spans bigint")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes left after removing passages of 200 bytes that occur elsewhere."""
    cut = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
