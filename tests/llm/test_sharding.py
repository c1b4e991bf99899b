"""Shards against a plain prefix sum over the same rows."""

import zlib

from sitewright.llm.sharding import ROW_BYTES, shard_by_bytes, sharded_documents
from sitewright.llm.tables import read_table
from tests.conftest import sf_dir


def plain(rows, shards):
    rows = sorted((i is not None, i or 0, zlib.crc32((t or "").encode()), len((t or "").encode()) + ROW_BYTES)
                  for i, t in rows)
    total, before, slots, out = sum(r[3] for r in rows), 0, {}, []
    for known, number, crc, size in rows:
        shard = min(shards - 1, (2 * before + size) * shards // (2 * total))
        slots[shard] = slots.get(shard, -1) + 1
        out.append((number if known else None, size, crc, shard, slots[shard]))
        before += size
    return out


def test_odd_rows(spark):
    rows = [(5, "é"), (1, None), (1, None), (2, ""), (7, "x" * 5000), (None, "a"), (3, "b"), (3, "b"), (9, "y" * 40)]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, size int, part int")
    for shards in (1, 3, 40):
        got = [tuple(row) for row in shard_by_bytes(docs, shards).collect()]
        assert sorted(got, key=str) == sorted(plain(rows, shards), key=str)


def test_documents(spark):
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf_dir("0.01"), "documents").select("doc_id", "text").collect()]
    got = sharded_documents(spark, sf_dir("0.01")).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32, r.shard, r.slot) for r in got) == sorted(plain(docs, 40))
    sizes = {}
    for r in got:
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
    largest = max(r["size"] for r in got)
    assert len(sizes) == 40 and max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_empty_table(spark):
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0
