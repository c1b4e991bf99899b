"""Dropped lines against a plain count over the same rows."""

import hashlib
from collections import defaultdict

from sitewright.llm.repeated_lines import documents_without_common_lines, drop_common_lines
from sitewright.llm.tables import read_table
from tests.conftest import sf_dir


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def plain(texts, chars=40, documents=5):
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= chars and doc_id is not None:
                holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(held := holders.get(key(line), ())) < documents or doc_id in (None, max(held))]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_documents(spark):
    for sf in ("0.001", "0.01"):
        texts = {r.doc_id: r.text for r in read_table(spark, sf_dir(sf), "documents").collect()}
        want = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in plain(texts).items()}
        got = documents_without_common_lines(spark, sf_dir(sf)).collect()
        assert len(got) == len(texts)
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in got} == want
    assert any(gone for _, gone, _ in want.values())


def test_odd_rows(spark):
    line = "É Shared Line"
    texts = {1: None, 2: "", 3: f"{line}\n\n{line.upper()}\r\nown", 4: f"\t{line} \x0b", 5: f"a\n{line}\n", 6: line,
             7: f"\xa0{line}", 8: "\n" * 9, 9: "É shared LINE\nx\nÉ shared line", None: line}
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, place int")
    for documents in (2, 4, 9):
        got = drop_common_lines(docs, 10, documents).collect()
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in got} == plain(texts, 10, documents)
    twice = drop_common_lines(docs.union(docs), 10, 6).collect()  # repeated rows are one document
    assert len(twice) == 2 * len(texts) and {r.doc_id: r.n_dropped for r in twice} == {
        i: gone for i, (_, gone, _) in plain(texts, 10, 6).items()}
    assert drop_common_lines(docs.limit(0)).count() == 0
