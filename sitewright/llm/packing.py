"""Packing token sequences of a fixed length by bin completion.

How many pieces there are of each length says all that packing needs to know, and a sequence of
1,024 tokens allows 1,024 lengths only.  So the search runs over this table of counts, whatever
the number of documents: it finds fillings (which lengths share a sequence) and how often each
is repeated.  Spark tokenizes the documents, numbers the pieces of each length, and looks up
each numbered piece's place in the fillings.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewright.llm.tables import map_rows, materialise, read_table, text_bytes
from sitewright.llm.tokens import PIECES, byte_letters, read_tokenizer, tokenizer_file

# Fillings tried at each branch, and branches looked at in all before the best packing so far stays.
BRANCHES = 3
SEARCH_STEPS = 200
LONG_BLANKS = regex.compile(r"\s{10000,}")


class Filling(NamedTuple):
    """Lengths that share a sequence, largest first, and how many sequences are filled so."""

    lengths: tuple[int, ...]
    repeats: int


def best_fit(counts: np.ndarray, capacity: int, held: tuple[int, ...]) -> tuple[int, ...]:
    """``held`` with the largest remaining length that fits added, again and again."""
    left, room = counts.copy(), capacity - sum(held)
    for length in held:
        left[length] -= 1
    while room and len(fits := np.flatnonzero(left[:room + 1])):
        held += (int(fits[-1]),)
        left[held[-1]] -= 1
        room -= held[-1]
    return held


def fillings(counts: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill a sequence that holds the largest remaining length.

    One takes the best fit at every place.  The others start with any two partners: for each
    first partner only the largest second one that still fits is kept, as any smaller one is
    dominated (swapping it for the larger never wastes more).  All are filled up until nothing
    fits.  Least waste first, then fewest pieces, which leaves short pieces for later.
    """
    largest = int(np.flatnonzero(counts)[-1])
    room, left = capacity - largest, counts.copy()
    left[largest] -= 1
    found = {best_fit(counts, capacity, (largest,))}
    fits = np.flatnonzero(left[:room + 1])
    if len(fits):
        # at_most[r]: the largest remaining length of r or less, 0 if none
        at_most = np.maximum.accumulate(np.where(left[:room + 1] > 0, np.arange(room + 1), 0))
        second = at_most[np.minimum(room - fits, fits - (left[fits] == 1))]
        pairs = np.stack([fits, second], 1)[second > 0]
        for a, b in pairs[np.argsort(-pairs.sum(1), kind="stable")[:2 * BRANCHES]]:
            found.add(best_fit(counts, capacity, (largest, int(a), int(b))))
    return sorted(found, key=lambda f: (capacity - sum(f), len(f), [-length for length in f]))[:BRANCHES]


def pack_lengths(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Pack ``counts[length]`` pieces of each length into few sequences of ``capacity``.

    Branch and bound over :func:`fillings`: the first dive follows the best fit everywhere and
    gives the first packing; a branch is left as soon as its sequences, and those that its
    remaining tokens need at least, are no fewer than the best packing has.  A packing that meets
    the lower bound ends the search, and so do ``SEARCH_STEPS`` branches after the first packing.
    """
    sizes = np.arange(len(counts))
    least = -(-int(counts @ sizes) // capacity)
    best, best_used = [], None
    waiting = [(counts.astype(np.int64), None, 0, None)]
    steps = 0
    while waiting and best_used != least and steps < SEARCH_STEPS:
        steps += best_used is not None
        left, chosen, used, trail = waiting.pop()
        if chosen:
            uses = Counter(chosen)
            repeats = min(int(left[length]) // n for length, n in uses.items())
            left = left.copy()
            for length, n in uses.items():
                left[length] -= n * repeats
            used, trail = used + repeats, (Filling(chosen, repeats), trail)
        rest = int(left @ sizes)
        if best_used is not None and used - (-rest // capacity) >= best_used:
            continue
        if rest:
            waiting += [(left, f, used, trail) for f in reversed(fillings(left, capacity))]
        else:
            best, best_used = [], used
            while trail:
                best.append(trail[0])
                trail = trail[1]
    return best[::-1]


class Places:
    """For the n-th piece of a length: its sequence and its offset there."""

    SPAN = 1 << 48  # ranks of one length

    def __init__(self, packing: list[Filling]):
        rows, taken, sequence = [], Counter(), 0
        for lengths, repeats in packing:
            offset = 0
            for length, uses in Counter(lengths).items():
                rows.append((length * self.SPAN + taken[length], uses, sequence, offset))
                taken[length] += uses * repeats
                offset += uses * length
            sequence += repeats
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self.starts, self.uses, self.sequences, self.offsets = table.T

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length * self.SPAN + rank
        row = np.searchsorted(self.starts, key, side="right") - 1
        repeat, place = np.divmod(key - self.starts[row], self.uses[row])
        return self.sequences[row] + repeat, self.offsets[row] + place * length


_ENCODINGS: dict[int, tiktoken.Encoding] = {}


def encoding(definition: str) -> tiktoken.Encoding:
    """The tokenizer of the JSON text ``definition``, whose ids follow the order of its merges."""
    key = zlib.crc32(definition.encode())
    if key not in _ENCODINGS:
        spec, letters = json.loads(definition), byte_letters()
        ranks = {bytes(letters[x] for x in token): number for token, number in spec["model"]["vocab"].items()}
        _ENCODINGS[key] = tiktoken.Encoding(
            "byte-level", pat_str=PIECES.pattern, mergeable_ranks=ranks,
            special_tokens={token["content"]: token["id"] for token in spec["added_tokens"]})
    return _ENCODINGS[key]


def encode_plain(bpe: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of ``text``, in which the strings of special tokens are plain text.

    The library's split pattern fails on very long white space.  Such a run is one piece, but for
    its last sign if more text follows, and is encoded without the pattern.
    """
    ids, end = [], 0
    for run in LONG_BLANKS.finditer(text):
        border = run.end() - (run.end() < len(text))
        ids += [bpe.encode_to_numpy(text[end:run.start()], disallowed_special=()),
                np.array(bpe._encode_single_piece(run[0][:border - run.start()]), np.uint32)]
        end = border
    ids.append(bpe.encode_to_numpy(text[end:], disallowed_special=()))
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def encode_marked(bpe: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of ``text``, in which the strings of special tokens stand for these tokens."""
    if not LONG_BLANKS.search(text):
        return bpe.encode_to_numpy(text, allowed_special="all")
    marks = regex.split("(" + "|".join(map(regex.escape, bpe.special_tokens_set)) + ")", text)
    return np.concatenate([np.array([bpe.encode_single_token(part)], np.uint32) if place % 2 else encode_plain(bpe, part)
                           for place, part in enumerate(marks)])


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document's token ids, with ``end_id`` after them, into sequences of ``capacity``.

    Only documents of more than ``capacity`` ids are cut: the remainder comes first, then full
    pieces.  Returns a row per piece: ``id_column``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (over its ids as little-endian unsigned 32-bit
    numbers), ``sequence_id`` and ``offset`` (its place there).  A null or empty text is a piece
    of one id; repeated rows are packed each; other columns are ignored; no rows give none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    id_type = dict(docs.dtypes)[id_column]
    schema = (f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, "
              "part int, rank_in_part bigint")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part = encoding(shared.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)  # pieces of each length so far in this partition
        for batch in batches:
            rows, of_row = [], []
            for number, raw in enumerate(text_bytes(batch.column(1))):
                ids = np.append(encode_marked(bpe, raw.decode("utf-8", "replace")), end_id).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                    rows.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), part,
                                 seen[end - start]))
                    of_row.append(number)
                    seen[end - start] += 1
            if rows:
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()])]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of_row)), *columns],
                                                 ["id", "piece", "start", "length", "ids_crc32", "part", "rank_in_part"])

    cut = materialise(docs.select(id_column, text_column).mapInArrow(pieces, schema), "pieces")
    by_part = materialise(cut.groupBy("part", "length").count(), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect():  # one row a length
        counts[row.length] = row.n
    places = Places(pack_lengths(counts, capacity))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = cut.join(before, ["part", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank_in_part")).alias("rank"))

    def place(batch: pa.RecordBatch) -> dict[str, list]:
        sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
        kept = {name: batch.column(name) for name in ("id", "piece", "start", "length", "ids_crc32")}
        return kept | {"sequence_id": sequence, "offset": offset}

    return map_rows(ranked, place, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                   "sequence_id bigint, offset bigint").withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return pack_texts(read_table(spark, root, "documents"), tokenizer_file())
