"""BPE encoding and decoding against the tokenizers library, and exact round trips."""

import hashlib

import numpy as np
from tokenizers import Tokenizer

from sitewright.llm.tables import read_table
from sitewright.llm.tokens import BytePairCodec, codec, encode_texts, encoded_documents, read_tokenizer, tokenizer_file
from tests.conftest import sf_dir

ODD = [None, "", " ", "a  b\n\n c\t\td", "<|endoftext|>x <|endoftext|> y", "I'll don't 'S", "\x1c\x1f\x85 \xa0 x",
       "𝒳 😀👨‍👩‍👧 ﻿ ١٢٣ ½", "\x00\x7f é กำ", "a" * 30_000, " " * 5_000 + "b", "ab" * 20_000, "same", "same"]


def test_texts_encode_as_the_library_does(spark):
    library = Tokenizer.from_file(tokenizer_file())
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(ODD)],
                                 "doc_id long, text string, ids string")
    got = {row.doc_id: row for row in encode_texts(docs, tokenizer_file()).collect()}
    assert len(got) == len(ODD)
    for number, text in enumerate(ODD):
        assert got[number].ids == library.encode(text or "", add_special_tokens=False).ids, repr(text)[:40]
        assert got[number].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_documents_keep_every_row(spark):
    library = Tokenizer.from_file(tokenizer_file())
    rows = {row.doc_id: row for row in encoded_documents(spark, sf_dir("0.001")).collect()}
    docs = read_table(spark, sf_dir("0.001"), "documents").collect()
    assert len(rows) == len(docs)
    for doc in docs:
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        assert rows[doc.doc_id].n_tokens == len(ids)
        assert rows[doc.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_bytes_that_are_no_text_decode_to_replacement_signs():
    bpe = codec(read_tokenizer(tokenizer_file()))
    library = Tokenizer.from_file(tokenizer_file())
    cut = np.frombuffer(bpe.encode("é😀ü"), "<u4").tolist()
    for ids in ([cut[-1]], cut[1:], [bpe.ids[b"\xf0"], bpe.ids[b"a"]], []):
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_cuts_fall_only_between_bytes_no_token_joins():
    bpe = codec(read_tokenizer(tokenizer_file()))
    piece = "xqzжйthe𝒳".encode()
    assert b"".join(bpe.cut(piece)) == piece
    assert all(pair not in bpe.joined for pair in
               (a[-1:] + b[:1] for a, b in zip(bpe.cut(piece), bpe.cut(piece)[1:])))


def test_very_long_words_merge_as_the_library_does():
    bpe = codec(read_tokenizer(tokenizer_file()))
    library = Tokenizer.from_file(tokenizer_file())
    letters = np.random.default_rng(5).choice(list("etaoinsh"), 200_000)
    for text in ("a" * 1_000_000, " " * 600_000, "".join(letters), "the" * 50_000 + "é" * 50_000, "=-" * 50_000):
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_new_words_of_many_texts_merge_together(monkeypatch):
    bpe = BytePairCodec(read_tokenizer(tokenizer_file()))
    library = Tokenizer.from_file(tokenizer_file())
    letters = np.random.default_rng(7).choice(list("aaaeinorst,.é7 \n\t"), 60_000).tolist()
    texts = ["".join(letters[i:i + 60]) for i in range(0, 60_000, 60)] + ODD[1:]
    calls, merge = [], bpe._merge
    monkeypatch.setattr(bpe, "_merge", lambda *args: calls.append(1) or merge(*args))
    for _ in range(2):  # with new words, then with remembered ones
        got = [np.frombuffer(coded, "<u4").tolist() for coded in bpe.encode_all(texts)]
        assert got == [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    assert len(calls) == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(docs, tokenizer_file()).count() == 0
