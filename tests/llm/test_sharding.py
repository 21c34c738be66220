"""Shards hold every record once, near equal bytes and whole groups of copies."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from clickweave.llm import sharding
from clickweave.llm.sharding import sharded_documents


def check(spark, path, docs, loose):
    spark.createDataFrame(docs, "doc_id long, text string, shard string").repartition(7).write.parquet(f"{path}/documents.parquet")
    rows = sharded_documents(spark, str(path)).collect()
    assert Counter((r.doc_id, r.text_crc32, r.size) for r in rows) == Counter((i, zlib.crc32((t or "").encode()), len((t or "").encode()) + 8) for i, t, _ in docs)
    slots, size = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(size.values()) / 24
    assert max(abs(size[i] - mean) for i in range(24)) <= loose + mean / 20
    return rows, mean


def test_even_shards_and_whole_groups(spark, tmp_path):
    rng = random.Random(2)
    docs = [(i, "é" * rng.choice([0, 3, 80, 200]) + str(rng.randrange(4000)), None) for i in range(12_000)] + [(None, None, None)] * 5 + [(7, "x" * 9000, "s")]
    rows, mean = check(spark, tmp_path, docs, 9008)
    where = defaultdict(set)
    for r in rows:
        where[r.text_crc32].add(r.shard)
    assert all(len(x) == 1 for x in where.values())


@pytest.mark.parametrize("rows", [1_000_000, 20])
def test_a_hot_text_is_subdivided(spark, tmp_path, monkeypatch, rows):
    """Also with hundreds of ranges, as for very many records."""
    monkeypatch.setattr(sharding, "RANGE_ROWS", rows)
    docs = [(i, "hot text" * 9 if i % 3 == 0 else f"{i} cold" * 8, None) for i in range(9000)]
    check(spark, tmp_path, docs, 200)


def test_few_and_no_records(spark, tmp_path):
    assert sorted(r.slot for r in check(spark, tmp_path / "a", [(1, "one", None)], 100)[0]) == [0]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "b/documents.parquet"))
    assert sharded_documents(spark, str(tmp_path / "b")).count() == 0
