"""Alignment against a plain walk over both tokenizers' own results."""

import hashlib
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from sitewright.llm.alignment import align_tokenizers, aligned_documents, common_ends
from sitewright.llm.tables import read_table
from sitewright.llm.tokens import byte_letters, tokenizer_file
from tests.conftest import sf_dir

PIECES = tokenizer_file("piece_bpe_32k.model")


def ends(tokens):
    at, out = 0, {}
    for number, (token_id, raw) in enumerate(tokens):
        at += len(raw)
        out[at] = (number, token_id)
    return out


def plain(texts):
    first = Tokenizer.from_file(tokenizer_file())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    letters = byte_letters()
    as_bytes = lambda piece: (bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x")
                              else piece.replace("▁", " ").encode())
    found, counts = {}, Counter()
    for i, text in texts:
        a = [(n, bytes(letters[x] for x in first.id_to_token(n)))
             for n in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(n, as_bytes(second.id_to_piece(n))) for n in second.encode(text or "")]
        whole = b" " + (text or "").encode()
        if not text or any(b"".join(raw for _, raw in side) != whole for side in (a, b)):
            found[i] = None
            continue
        ends_a, ends_b = ends(a), ends(b)
        links, groups, x, y = [], [], 0, 0
        for at in sorted(ends_a.keys() & ends_b.keys()):
            (u, id_a), (v, id_b) = ends_a[at], ends_b[at]
            groups.append(",".join(str(n) for n, _ in a[x:u + 1]) + "|" + ",".join(str(n) for n, _ in b[y:v + 1]))
            links.append((id_a, id_b))
            x, y = u + 1, v + 1
        counts.update(links)
        found[i] = (len(a), len(b), groups, links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {i: (row[0], row[1], len(row[2]), len(row[3]), sum(counts[link] == best[link[1]] for link in row[3]),
                sum(counts[link] for link in row[3]), hashlib.sha256(";".join(row[2]).encode()).hexdigest())
            if row else (0, 0, 0, 0, 0, 0, "") for i, row in found.items()}


def rows_of(df):
    rows = df.collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows}
    assert len(got) == len(rows)
    return got


def test_documents(spark):
    texts = [(r.doc_id, r.text) for r in read_table(spark, sf_dir("0.001"), "documents").collect()]
    assert rows_of(aligned_documents(spark, sf_dir("0.001"))) == plain(texts)


def test_odd_texts(spark):
    texts = list(enumerate([None, "", " ", "a  b\n\tc", "<s>x</s> <|endoftext|> <0x41>", "▁a ▁", "ﬁ Å é ½", "😀\x00\x7f",
                            " " * 30_000 + "b", "a" * 20_000, "same text", "same text", "▁", "x\r\n"]))
    docs = spark.createDataFrame([(*row, 1) for row in texts], "doc_id long, text string, n_a int")
    got = rows_of(align_tokenizers(docs, tokenizer_file(), PIECES))
    assert got == plain(texts)
    assert align_tokenizers(docs.limit(0), tokenizer_file(), PIECES).count() == 0


def test_common_ends():
    random = np.random.default_rng(3)
    for size in (1, 2, 7, 300):
        for _ in range(200):
            a, b = (np.flatnonzero(random.random(size) < random.random()) for _ in range(2))
            _, *want = np.intersect1d(a, b, return_indices=True)
            assert all(np.array_equal(x, y) for x, y in zip(common_ends(a, b), want))
