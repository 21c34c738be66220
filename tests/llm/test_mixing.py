"""Mixing against a step-by-step redistribution, and the totals and caps that every mix has to keep."""

import random

import pytest

from clickweave.llm import mixing
from clickweave.llm.mixing import mix, mixed_documents, source_targets


def redistributed(rows, share, epochs):
    """Hand out the total by weight, clamp, and hand out the excess again until no source is above its cap."""
    left, open_, target = share * sum(s for _, s, _ in rows), {k: (s * epochs, w) for k, s, w in rows if s and w}, {k: 0.0 for k, _, _ in rows}
    while open_ and left > 1e-6:
        total = sum(w for _, w in open_.values())
        full = {k: cap for k, (cap, w) in open_.items() if cap <= left * w / total}
        for k in full or open_:
            target[k] = full.get(k, left * open_[k][1] / total)
        if not full:
            break
        left -= sum(full.values())
        open_ = {k: v for k, v in open_.items() if k not in full}
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    rows = [(f"s{i}" if i else None, rng.choice([0, 10, 10, 500, rng.randrange(10_000)]), rng.choice([0.0, 1.0, 2.0, 3.0])) for i in range(12)]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, source_size long, weight double")).collect()}
    assert got == pytest.approx(redistributed(rows, 1.5, 2.0))


def test_copies_meet_targets(spark, tmp_path):
    rng = random.Random(1)
    docs = [(i if i % 50 else None, None if i % 97 == 0 else "w " * rng.choice([0, 1, 5, 40, 90]), "hot" if i % 3 == 0 else rng.choice([None, "é", "a", "b", "z"]), "x") for i in range(3000)]
    docs += docs[:40] + [(5000, "word " * 9000, "long", "x"), (5001, "", "empty", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, size string")
    rows = mix(frame.repartition(5)).collect()
    assert len(rows) == len(docs)
    assert sorted(map(str, rows)) == sorted(map(str, mix(frame.repartition(2)).collect()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 2 * max(r.size for r in own)
        assert all(0 <= r.copies <= 2 for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    frame.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert mixed_documents(spark, str(tmp_path)).count() == 0


def test_sources_of_few_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_BITS", 1)
    docs = [(i, "w " * (5 + i % 7), f"s{i % 70}") for i in range(150)]
    rows = mix(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    taken = {r.source: 0 for r in rows}
    for r in rows:
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[r.source] - r.target) <= 11 for r in rows)


def test_own_columns_stay(spark):
    names = ["rest", "whole", "last_place", "range", "weight", "target"]
    frame = spark.createDataFrame([(i, "a b c", "s", *names) for i in range(9)], "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    mixed = mix(frame)
    assert mixed.columns == ["doc_id", "text", "source", *names[:-1], "size", "source_size", "target", "copies"]
    assert {tuple(r[n] for n in names[:-1]) for r in mixed.collect()} == {tuple(names[:-1])}
