"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two bytes that stand next to each other inside no vocabulary token can never end up in one
token, so every such pair is a certain cut.  Each piece of text (as the tokenizer's own
pattern splits it) is cut there, the fragments are merged independently, and their ids are
concatenated: the result equals merging the whole piece, with shorter merge loops.  The new
words of many texts are cut and merged together, one merge of every fragment at a time.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from sitewright.llm.tables import map_rows, read_table, text_bytes

# Split pattern of byte-level BPE vocabularies: contractions, letters, digits, other signs,
# and white space, each of the middle three with at most one leading space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BEFORE_RUN = re.compile(r" (?=\S)")
# Runs remembered per Python worker; beyond it the memory starts afresh.
REMEMBERED = 600_000
# Longer runs hardly ever repeat and are not remembered; longer fragments are merged with a heap.
LONG = 500
# Code points of the texts that are encoded together.
TOGETHER = 2_000_000
# Rank of two tokens that never merge.
APART = np.iinfo(np.int32).max


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable Latin-1 signs stand
    for themselves, the other bytes for the letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return ({chr(byte): byte for byte in printable}
            | {chr(256 + place): byte for place, byte in enumerate(others)})


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary given as tokenizer JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[letter] for letter in token)
        self.ids = {as_bytes(token): number for token, number in spec["model"]["vocab"].items()}
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, number in self.ids.items():
            self.token_bytes[number] = token
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        self.joined = {token[i:i + 2] for token in self.ids for i in range(len(token) - 1)}
        self._specials = regex.compile(f"({'|'.join(map(regex.escape, self.special))})") if self.special else None
        self._runs: dict[str, bytes] = {}
        # the same as arrays: ids of bytes, bytes that tokens join, and pairs of ids with their ranks and merged ids
        self._byte_ids = np.array([self.ids.get(bytes([byte]), 0) for byte in range(256)], np.int32)
        self._joins = np.zeros(1 << 16, bool)
        self._joins[[a << 8 | b for a, b in self.joined]] = True
        self._merged = np.array([self.ids[a + b] for a, b in self.ranks], np.int32)
        pairs = np.array([self.ids[a] << 32 | self.ids[b] for a, b in self.ranks] + [np.iinfo(np.int64).max], np.int64)
        order = np.argsort(pairs)
        self._pairs, self._pair_ranks = pairs[order], np.where(order < len(self.ranks), order, APART).astype(np.int32)
        self._byte_ranks = self._rank(self._byte_ids[:, None], self._byte_ids)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self._pairs, wanted)
        return np.where(self._pairs[found] == wanted, self._pair_ranks[found], APART)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """For each of the bytes ``data``, whether no vocabulary token holds it beside the one before it."""
        return np.concatenate([[True], ~self._joins[data[:-1].astype(np.int32) << 8 | data[1:]]])

    def cut(self, piece: bytes) -> list[bytes]:
        """``piece`` cut between all bytes that no vocabulary token holds side by side."""
        places = np.flatnonzero(self.cuts(np.frombuffer(piece, np.uint8))).tolist()
        return [piece[a:b] for a, b in pairwise([*places, len(piece)])]

    def _merge(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Merge the fragments of ``data`` that begin where ``first`` says.

        Returns for each byte the id of the token that begins there, or -1.
        """
        out = np.full(len(data), -1, np.int32)
        starts = np.flatnonzero(first)
        sizes = np.diff(starts, append=len(data))
        place = np.arange(len(data))
        if sizes.max() > LONG:
            for start, size in zip(starts[sizes > LONG].tolist(), sizes[sizes > LONG].tolist()):
                out[start:start + size] = self._merge_long(data[start:start + size].tobytes())
            place = place[np.repeat(sizes <= LONG, sizes)]
        ids, first = self._byte_ids[data[place]], np.append(first[place], True)
        ranks = np.full(len(ids), APART, np.int32)
        inner = np.flatnonzero(~first[1:])
        ranks[inner] = self._byte_ranks[data[place[inner]], data[place[inner] + 1]]
        while len(ids):
            starts = np.flatnonzero(first)
            best = np.repeat(np.minimum.reduceat(ranks, starts[:-1]), np.diff(starts))
            going = best < APART
            if not going.all():
                out[place[~going]] = ids[~going]
                ids, ranks, place, best, first = ids[going], ranks[going], place[going], best[going], np.append(first[:-1][going], True)
            chosen = np.flatnonzero(ranks == best)
            if not len(chosen):
                break
            # of pairs that overlap, as in "aaa", every other one merges, from the left
            count = np.arange(len(chosen))
            begins = np.diff(chosen, prepend=-2) != 1
            chosen = chosen[(count - np.maximum.accumulate(np.where(begins, count, 0))) % 2 == 0]
            ids[chosen] = self._merged[ranks[chosen]]
            keep = np.ones(len(ids) + 1, bool)
            keep[chosen + 1] = False
            ids, ranks, place, first = ids[keep[:-1]], ranks[keep[:-1]], place[keep[:-1]], first[keep]
            chosen -= np.arange(len(chosen))
            ranks[chosen] = APART
            changed = np.concatenate([chosen[~first[chosen + 1]], chosen[~first[chosen]] - 1])
            ranks[changed] = self._rank(ids[changed], ids[changed + 1])
        return out

    def _merge_long(self, fragment: bytes) -> list[int]:
        """The same merges for one fragment in n log n steps: a heap gives the next pair, links its neighbours."""
        size = len(fragment)
        parts = [fragment[i:i + 1] for i in range(size)]
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        rank = self.ranks.get
        waiting = [(found, i, 2) for i in range(size - 1) if (found := rank((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, length = heapq.heappop(waiting)
            j = after[i]
            if not parts[i] or j == size or len(parts[i]) + len(parts[j]) != length:
                continue  # one of the two has grown or gone since
            parts[i], parts[j] = parts[i] + parts[j], b""
            after[i] = end = after[j]
            if end < size:
                before[end] = i
            for a, b in ((before[i], i), (i, end)):
                if a >= 0 and b < size and (found := rank((parts[a], parts[b]))) is not None:
                    heapq.heappush(waiting, (found, a, len(parts[a]) + len(parts[b])))
        return [self.ids[part] if part else -1 for part in parts]

    def _encode_runs(self, heads: list[str], runs: list[str]) -> list[bytes]:
        """Ids of each of ``heads``, which begin texts, then of each of ``runs`` with the space before it."""
        spaced = [" " + run for run in runs]
        pieces = [*chain.from_iterable(map(PIECES.findall, heads)), *PIECES.findall("".join(spaced))]
        data = np.frombuffer("".join(pieces).encode(), np.uint8)
        if not len(data):
            return [b""] * len(heads)
        signs = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))  # the first byte of each
        first = self.cuts(data)
        first[signs[np.cumsum([0, *map(len, pieces[:-1])])]] = True
        tokens = self._merge(data, first)
        begins = tokens >= 0
        ends = np.append(0, np.cumsum(begins))[signs[np.cumsum([0, *map(len, heads), *map(len, spaced)])]] * 4
        packed = tokens[begins].astype("<u4").tobytes()
        return [packed[a:b] for a, b in pairwise(ends.tolist())]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """A space before a visible sign always begins a piece, so the runs between such
        spaces are encoded, and remembered, one by one."""
        split = [BEFORE_RUN.split(text) for text in texts]
        heads = [runs.pop(0) for runs in split]
        needed = set().union(*split)
        new = needed.difference(self._runs)
        if len(self._runs) + len(new) > REMEMBERED:
            self._runs.clear()
            new = needed
        new = list(new)
        coded = self._encode_runs(heads, new)
        self._runs.update(zip(new, coded[len(heads):]))
        out = [b"".join([head, *map(self._runs.__getitem__, runs)]) for head, runs in zip(coded, split)]
        for run in new:
            if len(run) > LONG:
                del self._runs[run]
        return out

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        # plain parts, with a special token between each two
        split = [self._specials.split(text) if self._specials else [text] for text in texts]
        plain = iter(self._encode_plain([part for parts in split for part in parts[::2]]))
        for parts in split:
            yield b"".join([np.array([self.special[part]], "<u4").tobytes() if place % 2 else next(plain)
                            for place, part in enumerate(parts)])

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """:meth:`encode` for many texts, whose new words are merged together."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._encode_together(waiting)
                waiting, size = [], 0
        yield from self._encode_together(waiting)

    def encode(self, text: str) -> bytes:
        """Token ids of the whole text as little-endian unsigned 32-bit numbers."""
        return next(self.encode_all([text]))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_CODECS: dict[str, BytePairCodec] = {}


def codec(definition: str) -> BytePairCodec:
    """One codec per Python worker and vocabulary."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = BytePairCodec(definition)
    return _CODECS[key]


def encode_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encode and decode every whole text.

    Returns ``id_column``, ``ids`` (array of token ids, null unless ``keep_ids``), ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by commas), ``decoded_sha256`` (of the decoded
    text).  One row per input row, repeated rows included.  A null or empty text has no
    tokens and decodes to the empty text.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    id_type = dict(docs.dtypes)[id_column]

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        bpe = codec(shared.value)
        decimal = [str(number) for number in range(len(bpe.token_bytes))]
        out = {"id": batch.column(0), "ids": [], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for coded in bpe.encode_all(raw.decode("utf-8", "replace") for raw in text_bytes(batch.column(1))):
            ids = np.frombuffer(coded, "<u4").tolist()
            out["ids"].append(ids if keep_ids else None)
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
        return out

    schema = f"id {id_type}, ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_rows(docs.select(id_column, text_column), rows, schema).withColumnRenamed("id", id_column)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with the byte-level BPE."""
    return encode_texts(read_table(spark, root, "documents"), tokenizer_file(), keep_ids=False).drop("ids")
