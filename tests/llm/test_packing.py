"""Packing: every id is placed once, no sequence overflows or has gaps, few sequences are used."""

import zlib
from itertools import combinations_with_replacement

import numpy as np
from tokenizers import Tokenizer

from sitewright.llm.packing import pack_lengths, pack_texts, packed_documents
from sitewright.llm.tables import read_table
from sitewright.llm.tokens import tokenizer_file
from tests.conftest import sf_dir


def assert_packed(rows, texts, capacity):
    library = Tokenizer.from_file(tokenizer_file())
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert set(by_doc) == set(texts)
    for doc_id, pieces in by_doc.items():
        ids = np.array(library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        pieces.sort(key=lambda p: p.piece)
        assert [p.piece for p in pieces] == list(range(-(-len(ids) // capacity)))
        assert sum(p.length for p in pieces) == len(ids)
        assert all(p.length == capacity for p in pieces[1:])
        for p in pieces:
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    for held in by_sequence.values():
        held.sort()
        assert [offset for offset, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= capacity
    return len(by_sequence)


def test_documents(spark):
    texts = {r.doc_id: r.text for r in read_table(spark, sf_dir("0.001"), "documents").collect()}
    rows = packed_documents(spark, sf_dir("0.001")).collect()
    used = assert_packed(rows, texts, 1024)
    assert used <= 1.02 * sum(r.length for r in rows) / 1024 + 1


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: "x " * 40, 4: "y", 5: "<|endoftext|>", 6: "z " * 7}
    docs = spark.createDataFrame([(i, t, 9) for i, t in texts.items()], "doc_id long, text string, piece int")
    assert_packed(pack_texts(docs, tokenizer_file(), capacity=8).collect(), texts, 8)
    assert pack_texts(docs.limit(0), tokenizer_file()).count() == 0


def test_very_long_runs(spark):
    texts = {1: " " * 1_000_000, 2: "a" * 1_000_000, 3: " \n" * 20_000 + "b<|endoftext|>c" + " " * 20_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert_packed(pack_texts(docs, tokenizer_file()).collect(), texts, 1024)


def fewest(sizes, capacity):
    """The least number of bins, by trying every bin for every size."""
    best = [len(sizes)]

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(sizes):
            best[0] = len(bins)
            return
        for room in {b: k for k, b in enumerate(bins)}.items():
            if room[0] >= sizes[i]:
                place(i + 1, [*bins[:room[1]], room[0] - sizes[i], *bins[room[1] + 1:]])
        place(i + 1, [*bins, capacity - sizes[i]])

    place(0, [])
    return best[0]


def test_small_cases_use_the_fewest_sequences():
    for sizes in combinations_with_replacement([2, 3, 4, 5, 7], 6):
        packing = pack_lengths(np.bincount(sizes, minlength=11), 10)
        held = sorted(n for f in packing for n in f.lengths * f.repeats)
        assert held == sorted(sizes)
        assert sum(f.repeats for f in packing) == fewest(sorted(sizes, reverse=True), 10)
