"""Resampling against a plain count of the same words."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from sitewright.llm.resampling import FeatureTable, features, resample, resampled_documents
from sitewright.llm.tables import read_table
from tests.conftest import sf_dir


def runs(text, longest):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(texts, target, longest=1, buckets=10_000, least_words=20, percent=10):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    found = {i: runs(text, longest) for i, text in texts}
    s = Counter(bucket(run) for _, every in found.values() for run in every)
    t = Counter(bucket(run) for text in target for run in runs(text, longest)[1])
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out, order = {}, []
    for i, (words, every) in found.items():
        weight = sum(gain(bucket(run)) for run in every) // len(every) if every else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(every), weight, score, None]
        order += [(-score, i)] if words >= least_words else []
    for rank, (_, i) in enumerate(sorted(order)[:percent * len(order) // 100], 1):
        out[i][3] = rank
    return out


def rows_of(df):
    rows = df.collect()
    got = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in rows}
    assert len(got) == len(rows)
    return got


def test_documents(spark):
    root = sf_dir("0.01")
    texts = [(r.doc_id, r.text) for r in read_table(spark, root, "documents").collect()]
    target = [r.text for r in read_table(spark, root, "benchmark").collect()]
    assert rows_of(resampled_documents(spark, root)) == plain(texts, target)


def test_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "ÉA b_C 9z-\x7f É"), (4, "a b c d"), (5, "A B C D"), (6, "x " * 5000), (-7, "¿ñ? a b")]
    docs = spark.createDataFrame([(*row, 1) for row in texts], "doc_id long, text string, score int")
    target = spark.createDataFrame([("a b c",), (None,)], "text string")
    for longest in (1, 3):
        assert rows_of(resample(docs, target, 50, 3, longest, 50)) == plain(
            texts, ["a b c", None], longest, 50, 3, 50)
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0), 100, 0).where("rank is null").count() == 0


def test_table_keeps_features_apart():
    found = [str(n % 700).encode() for n in range(5000)]
    table = FeatureTable(found, 11)
    assert len(set(table.slots.tolist())) == 700
    assert all(found[table.owner[slot]] == word for slot, word in zip(table.slots, found))
    assert np.array_equal(table.buckets[table.slots], [zlib.crc32(word) % 11 for word in found])
    assert table.counts.sum() == 5000 and features(b"", 2) == []
