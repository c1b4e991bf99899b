"""Removed passages against a table of all runs of 200 bytes."""

import hashlib
import random
from collections import Counter

from sitewright.llm import repeats
from sitewright.llm.repeats import documents_without_repeats, maximal_repeats, remove_repeats
from sitewright.llm.tables import read_table
from tests.conftest import sf_dir


def plain(texts, least=200):
    raws = {n: (t or "").encode() for n, t in texts.items()}
    seen = Counter(hash(raw[i:i + least]) for raw in raws.values() for i in range(len(raw) - least + 1))
    out = {}
    for n, raw in raws.items():
        gone = bytearray(len(raw))
        for i in range(len(raw) - least + 1):
            if seen[hash(raw[i:i + least])] > 1:
                gone[i:i + least] = b"\1" * least
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[n] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_documents(spark):
    texts = {r.doc_id: r.text for r in read_table(spark, sf_dir("0.001"), "documents").collect()}
    got = {r[0]: tuple(r[1:]) for r in documents_without_repeats(spark, sf_dir("0.001")).collect()}
    assert got == plain(texts)


def test_odd_texts(spark, monkeypatch):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage, texts = letters(400), [None, "", "a" * 199, "b" * 200, "c" * 201, "ab" * 700, letters(300)]
    texts += [texts[-1], letters(150) + passage + letters(90), passage[40:], passage[:150], "x" + passage[10:230] + "y"]
    texts += [letters(rng.randrange(60)) + passage[rng.randrange(200):] + letters(300) for _ in range(12)]
    texts = dict(enumerate(texts, 2))
    docs = spark.createDataFrame([(n, t, 0) for n, t in texts.items()], "doc_id long, text string, first int")
    for crowd in (repeats.CROWD, 1):  # with suffix arrays, then by counting runs
        monkeypatch.setattr(repeats, "CROWD", crowd)
        rows = remove_repeats(docs).collect()
        assert all(r.row.text == texts[r.row.doc_id] and (r.text is None) == (r.row.text is None) for r in rows)
        got = {r.row.doc_id: (r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows}
        assert got == {n: row[1:] for n, row in plain(texts).items()}, crowd
    assert remove_repeats(docs.limit(0)).count() == 0


def test_maximal_repeats_are_all_found():
    rng = random.Random(6)
    for _ in range(60):
        texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 14))).encode() for _ in range(3)]
        places = [(n, i) for n, text in enumerate(texts) for i in range(len(text))]
        starts = [0, len(texts[0]) + 1, len(texts[0]) + len(texts[1]) + 2]
        want = set()
        for word in {texts[n][i:j] for n, i in places for j in range(i + 2, len(texts[n]) + 1)}:
            at = [(n, i) for n, i in places if texts[n].startswith(word, i)]
            left = {texts[n][i - 1:i] or (n, i) for n, i in at}
            right = {texts[n][i + len(word):i + len(word) + 1] or (n, i) for n, i in at}
            if len(at) > 1 and len(left) > 1 and len(right) > 1:
                want.add((len(word), tuple(sorted(starts[n] + i for n, i in at))))
        assert {(length, tuple(sorted(where.tolist()))) for length, where in maximal_repeats(texts, 2)} == want
