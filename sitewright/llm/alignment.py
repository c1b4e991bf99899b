"""How the tokens of two tokenizers line up over the same texts.

Both tokenizers cut a text's bytes; where tokens of both end at the same byte, the text falls into
groups that can be compared.  The tokens at the end of a group are linked.  Of two linked tokens,
one's bytes end the other's, so the vocabularies alone tell which pairs are possible: a few for
each token.  That bounds the table of pair counts, however large the corpus is.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.llm.packing import encode_plain, encoding
from sitewright.llm.tables import map_rows, materialise, read_table, text_bytes
from sitewright.llm.tokens import byte_letters, read_tokenizer, tokenizer_file

TOGETHER = 1 << 21  # bytes of text tokenized at once, about
STRIDE = 16


class Vocabularies(NamedTuple):
    """Definitions of a byte-level BPE (JSON text) and of a piece model, and their possible links."""

    letters: str
    pieces: bytes
    pairs: np.ndarray  # sorted codes of the pairs, see pair_codes


def letter_tokens(definition: str) -> list[bytes]:
    """Bytes of every token of the byte-level BPE, by id; special tokens have none."""
    vocabulary, letters = json.loads(definition)["model"]["vocab"], byte_letters()
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        if all(letter in letters for letter in token):
            out[number] = bytes(letters[letter] for letter in token)
    return out


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of every piece, by id: U+2581 stands for a space, ``<0xHH>`` for one byte."""
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in ((number, model.id_to_piece(number)) for number in range(model.get_piece_size()))]


def pair_codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b.astype(np.int64)


def possible_pairs(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Codes of all pairs of tokens of which one's bytes end the other's."""
    found = []
    for tokens, others, turned in ((first, second, False), (second, first, True)):
        ids: dict[bytes, list[int]] = {}
        for number, token in enumerate(others):
            ids.setdefault(token, []).append(number)
        pairs = [(number, other) for number, token in enumerate(tokens)
                 for start in range(len(token)) for other in ids.get(token[start:], ())]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        found.append(pair_codes(b, a) if turned else pair_codes(a, b))
    return np.unique(np.concatenate(found))


def gallop(values: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Where each of ``values`` stands in ``long`` (rising), or would stand; no earlier than ``start``.

    All values search together: the reach doubles until no value is ahead of it, then halves.
    """
    reach = 1
    padded = np.concatenate([long, np.full(2 * len(long) + 2, np.iinfo(long.dtype).max)])
    while (padded[start + reach - 1] < values).any():
        reach *= 2
    while reach := reach // 2:
        start = start + reach * (padded[start + reach - 1] < values)
    return start


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` (both rising) of the values that both hold.

    The shorter list is looked up in the longer one: first every ``STRIDE``-th value, then the
    others, each from the place of the looked-up value before it.
    """
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    if not len(short):
        return (np.zeros(0, np.int64),) * 2
    leaders = gallop(short[::STRIDE], long, np.zeros(-(-len(short) // STRIDE), np.int64))
    at = np.minimum(gallop(short, long, np.repeat(leaders, STRIDE)[:len(short)]), len(long) - 1)
    same = np.flatnonzero(long[at] == short)
    return (same, at[same]) if short is a else (at[same], same)


def decimal_signs(count: int) -> np.ndarray:
    """A row for each number below ``count``: its decimal signs, right-aligned, and an empty place."""
    width = len(str(count))
    powers = 10 ** np.arange(width - 1, -1, -1)
    numbers = np.arange(count)[:, None]
    signs = np.where((numbers >= powers) | (powers == 1), numbers // powers % 10 + ord("0"), 0)
    return np.pad(signs.astype(np.uint8), ((0, 0), (0, 1)))


def groups_text(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray,
                signs: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids of each group: those of ``a``, a bar, those of ``b``, a semicolon; and where each ends.

    ``at_a`` and ``at_b`` are the groups' last places, so their differences are the groups' sizes.
    ``signs`` comes from :func:`decimal_signs`.
    """
    size_a, size_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
    place_a = np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)
    ids = np.empty(len(a) + len(b), np.int64)
    ids[place_a], ids[place_b] = a, b
    rows = signs[ids]
    rows[:, -1] = ord(",")
    rows[place_a[at_a], -1], rows[place_b[at_b], -1] = ord("|"), ord(";")
    lengths = (signs > 0).sum(1) + 1
    return rows[rows > 0].tobytes(), np.cumsum(lengths[ids])[place_b[at_b]]


def aligned_tokens(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups_sha256 and links (numbers of possible pairs) of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(shared.value.letters)
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value.pieces)
        bytes_a, bytes_b = letter_tokens(shared.value.letters), piece_tokens(model)
        sizes_a, sizes_b = (np.array(list(map(len, tokens))) for tokens in (bytes_a, bytes_b))
        signs = decimal_signs(max(len(bytes_a), len(bytes_b)))

        def rows(ids: pa.Array, raws: list[bytes]) -> pa.RecordBatch:
            texts = [raw.decode() for raw in raws]
            pieces = model.encode(texts, num_threads=1)
            # A's tokens are always the text's own bytes, so only B's can differ
            b = [ids if raw and b"".join(map(bytes_b.__getitem__, ids)) == b" " + raw else []
                 for raw, ids in zip(raws, pieces)]
            a = [encode_plain(bpe, " " + text) if ids else np.zeros(0, np.uint32) for text, ids in zip(texts, b)]
            n_a, n_b = (np.array(list(map(len, side))) for side in (a, b))
            a, b = np.concatenate(a), np.fromiter(chain.from_iterable(b), np.int64, n_b.sum())
            # texts follow each other in both, so only tokens of the same text can end together
            at_a, at_b = common_ends(np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b]))
            links = np.searchsorted(shared.value.pairs, pair_codes(a[at_a], b[at_b])).astype(np.int32)
            last = np.searchsorted(at_a, np.cumsum(n_a))  # groups up to each text's end
            groups, ends = groups_text(a, b, at_a, at_b, signs)
            ends = np.concatenate([[0], ends])[last]
            digests = [hashlib.sha256(groups[start:end - 1]).hexdigest() if end > start else ""
                       for start, end in zip([0, *ends.tolist()], ends.tolist())]
            return pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, (n_a, n_b, np.diff(last, prepend=0), digests)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], last]), pa.int32()), pa.array(links))],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

        for batch in batches:
            raws = text_bytes(batch.column(1))
            parts = np.cumsum([0, *map(len, raws)]) // TOGETHER
            borders = [*np.flatnonzero(np.diff(parts[:-1], prepend=-1)).tolist(), len(raws)]
            for start, end in zip(borders, borders[1:]):
                yield rows(batch.column(0)[start:end], raws[start:end])

    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {dict(docs.dtypes)['doc_id']}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
               "links array<int>")


def align_tokenizers(docs: DataFrame, letters_file: str, pieces_file: str) -> DataFrame:
    """Align the byte-level BPE of ``letters_file`` (A) with the piece model of ``pieces_file`` (B).

    A encodes each text after a space; B adds that space itself.  Strings of special tokens are
    plain text.  Two tokens are linked where they end at the same byte; a pair of ids counts as
    often as it is linked in all of ``docs``.  Returns, per row of ``docs``: doc_id, n_a and n_b (tokens),
    n_groups, n_links, n_best (links whose count is the highest of their B id; ties too), count_sum
    (the counts of all links) and groups_sha256 (of :func:`groups_text`).

    Texts that are null or empty, or that B does not give back byte by byte, have no tokens: their
    numbers are 0 and the digest is empty.  Repeated rows count each; other columns are ignored;
    no rows give none.
    """
    with open(pieces_file, "rb") as file:
        pieces = file.read()
    letters = read_tokenizer(letters_file)
    pairs = possible_pairs(letter_tokens(letters), piece_tokens(sentencepiece.SentencePieceProcessor(model_proto=pieces)))
    aligned = materialise(aligned_tokens(docs, Vocabularies(letters, pieces, pairs)), "aligned")

    # at most one row for each possible pair of the vocabularies
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toPandas()
    counts = np.zeros(len(pairs), np.int64)
    counts[counted["pair"].to_numpy(np.int64)] = counted["count"].to_numpy()
    _, of_b = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(pairs), np.int64)
    np.maximum.at(highest, of_b, counts)
    shared = docs.sparkSession.sparkContext.broadcast((counts, counts == highest[of_b]))

    def rate(batch: pa.RecordBatch) -> dict[str, list]:
        counts, best = shared.value
        links = batch.column("links")
        pair = links.flatten().to_numpy()
        ends = np.cumsum(links.value_lengths().to_numpy())
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends], prepend=0)
        kept = {name: batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")}
        return kept | {"n_links": links.value_lengths().cast(pa.int64()), "n_best": total(best[pair]),
                       "count_sum": total(counts[pair])}

    return map_rows(aligned, rate, f"doc_id {dict(docs.dtypes)['doc_id']}, n_a bigint, n_b bigint, n_groups bigint, "
                                   "n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of the byte-level BPE and of the piece model line up in every document."""
    return align_tokenizers(read_table(spark, root, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
