"""Rule counts against a plain count, and the classifier on labelled rows it has not seen."""

import re

import numpy as np

from sitewright.llm.linear import LinearModel
from sitewright.llm.quality import judge_texts, judged_documents, rule_counts
from sitewright.llm.tables import read_table
from tests.conftest import sf_dir

TEXTS = [None, "", " \n\t", "a b c", "a b c a b c", "a b a b a b a", "x\ny\nx\n\n\nx \n", "é è# $%|<> &*", "one\xa0two three",
         "w " * 200, "\n".join(["same line here"] * 40), " ".join(f"w{i}" for i in range(60)), "p q r s p q r t q r t"]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_rule_counts():
    for text in TEXTS:
        words, *counts = rule_counts((text or "").encode())
        assert (len(words), *counts) == plain(text), text


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(TEXTS)], "doc_id long, text string, kept boolean")
    yes = LinearModel(np.zeros(1 << 18), 5.0)
    got = {r.doc_id: r for r in judge_texts(docs, yes).collect()}
    for number, text in enumerate(TEXTS):
        words, _, _, _, repeated = plain(text)
        assert got[number].base_failed == (words < 50 or 100 * repeated > 50 * words)
        assert got[number].kept == (not got[number].base_failed)
    assert judge_texts(docs.limit(0), yes).count() == 0


def test_good_documents_stay_and_bad_ones_go(spark):
    judged = judged_documents(spark, sf_dir("0.01")).where("not base_failed")
    rows = judged.join(read_table(spark, sf_dir("0.01"), "labels"), "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.2
