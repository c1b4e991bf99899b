"""Known forms against Python's regular expressions; the character models on strings made up for the test."""

import hashlib
import re

from pyspark.sql import functions as F

from sitewright.llm.secrets import (documents_with_secrets, find_secrets, labelled_strings, mask_secrets, randomness,
                                    train_ratios)
from sitewright.llm.tables import read_table
from tests.conftest import sf_dir

KNOWN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def plain(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(KNOWN.items())
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_documents(spark):
    texts = {r.doc_id: r.text for r in read_table(spark, sf_dir("0.1"), "documents").collect()}
    rows = documents_with_secrets(spark, sf_dir("0.1")).collect()
    assert len(rows) == len(texts)
    added = 0
    for row in rows:
        base = plain(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(list(filter(None, base.split(","))))
        assert set(filter(None, base.split(","))) <= set(row.spans.split(","))
        added += len(re.findall("random:", row.spans))
    assert added <= len(rows) / 200  # ordinary words are left alone


def test_odd_texts(spark):
    # all credentials below are made up for this test
    key, random = "AKIA" + "Q7" * 8, "kJ8s2LqPz0XvB4nTr6WcY1mD"
    texts = [None, "", "é😀 password = 'abc' secret:token:abcdef", f"x {key}, TOKEN={'0f' * 20} é", f"{key}{key} {key}",
             f"{'😀' * 9} {random} end", "token=" + "a" * 5, "word " * 30_000 + "passwd:hunter22", "same", "same",
             "0123456789" * 3, "internationalisation_of_the_configuration"]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, known_spans string")
    ratios = train_ratios(labelled_strings(read_table(spark, sf_dir("0.01"), "documents")))
    assert {r.known_spans for r in mask_secrets(docs, ratios).collect()} == {"z"}  # other columns stay
    masked = {r.doc_id: r.text for r in mask_secrets(docs, ratios).collect()}
    for row in find_secrets(docs, ratios).collect():
        got = ",".join(f"{s.kind}:{s.start}:{s.end}" for s in row.known_spans)
        assert got == plain(texts[row.doc_id]), texts[row.doc_id][:60]
        assert len(row.random_spans) == (row.doc_id == 5)
    assert masked[0] is None and masked[1] == "" and masked[8] == "same"
    assert masked[3] == "x [secret], [secret] é"
    assert masked[5] == "😀" * 9 + " [secret] end"
    assert masked[7] == "word " * 30_000 + "[secret]"
    assert find_secrets(docs.limit(0), ratios).count() == 0


def test_random_strings_differ_from_words(spark):
    ratios = train_ratios(spark.createDataFrame(
        [("a1b2c3d4e5f60718293a4b5c6d7e8f90", True, 1), ("the_thing_that_they_then_thank", False, 2), (None, True, 1)],
        "text string, random boolean, uses int"))
    row = spark.range(1).select(randomness(F.lit("d4e5c3d4a1b2"), ratios).alias("random"),
                                randomness(F.lit("then_the_thing"), ratios).alias("word")).first()
    assert row.random > 0 > row.word


def test_words_of_odd_texts(spark):
    # the texts and the key in them are made up for this test
    texts = [None, "", "one two three", "three--x_y, Three;été three", "a1234 id-567 AKIAXY", "x" * 61 + " " + "y" * 60, "same text", "same text"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = {r.text: r.uses for r in labelled_strings(docs).where("not random").collect()}
    assert words == {"three": 2, "three--x_y": 1, "Three": 1, "id-567": 1, "y" * 60: 1, "same": 2, "text": 2}


def test_names_of_assigned_secrets_in_any_case(spark):
    # all credentials below are made up for this test
    texts = ["PassWord=abcdef", "PASSWD: abcdef", "my_Secret='abcdef'", "ToKeN=abcdef", "ApiKey=abcdef", "API_KEY=abcdef", "passion=abcdef"]
    rows = find_secrets(spark.createDataFrame([(t,) for t in texts], "text string"), [0.0] * 128 * 128).collect()
    assert [",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.known_spans) for r in rows] == [plain(t) for t in texts]
    assert [len(r.known_spans) for r in rows] == [1] * 6 + [0]


def test_texts_are_searched_for_words_not_split(spark):
    docs = spark.createDataFrame([("some text",)], "text string")
    plan = labelled_strings(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all(text" in plan and "split(text" not in plan
