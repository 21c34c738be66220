"""Removed bytes against a direct search for every string, and ranks against sorted suffixes."""

import hashlib
import random

import numpy as np
import pytest

from clickweave.llm import repeated_passages
from clickweave.llm.repeated_passages import documents_without_repeats, suffix_ranks


def expected(docs):
    seen, result = set(), {}
    for doc_id, text in sorted(docs, key=lambda x: x[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        runs = int((gone[1:] < gone[:-1]).sum())
        result[doc_id] = (len(data), int(gone.sum()), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    return result


def texts():
    rng = random.Random(7)
    words = lambda n: " ".join(rng.choice("aeiou") + str(rng.randrange(400)) for _ in range(n))
    passages = [words(rng.choice([18, 25, 40, 90])) for _ in range(6)] + ["é" * 49, "é" * 50, "x" * 99, "x" * 100]
    found = [None, "", "la " * 4000, "la " * 90 + "end", "x" * 99, "x" * 101, "ab" * 500]
    for _ in range(150):
        found.append(" ".join(rng.choice([words(rng.randrange(40)), rng.choice(passages), passages[0]]) for _ in range(rng.randrange(1, 7))))
    return found + found[-5:] + [found[-1] + "!", words(5) + found[-2]]


@pytest.fixture(params=["10m", "-1"], ids=["joins by Spark's choice", "all joins shuffled"])
def joins(spark, request):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("limits", [(4 << 20, 4096), (20_000, 3)])
def test_every_string_is_found(spark, tmp_path, monkeypatch, joins, limits):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", limits[0])
    monkeypatch.setattr(repeated_passages, "SHARD_REGIONS", limits[1])
    docs = [(i * 3 - 50, t) for i, t in enumerate(texts())]
    spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, spans string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    rows = documents_without_repeats(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(docs) and len(rows) == len(docs)


def test_repeated_ids_and_no_rows(spark, tmp_path):
    text = " ".join(map(str, range(100, 137))) + " ä"
    rows = [(None, text), (1, text), (1, text), (2, "x" + text), (2, None), (2, "other")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "a/documents.parquet"))
    got = sorted((str(r.doc_id), r.n_removed) for r in documents_without_repeats(spark, str(tmp_path / "a")).collect())
    assert got == [("1", 150), ("1", 150), ("2", 0), ("2", 0), ("2", 150), ("None", 0)]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "b/documents.parquet"))
    assert documents_without_repeats(spark, str(tmp_path / "b")).count() == 0


def test_suffix_ranks():
    rng = np.random.default_rng(1)
    for alphabet, size in ((2, 900), (1, 300), (200, 500)):
        data = rng.integers(1, alphabet + 1, size).astype(np.uint8)
        begins = [data[i : i + 100].tobytes() for i in range(size)]
        ranks = suffix_ranks(data, 100)
        assert [begins[i] for i in np.argsort(ranks, kind="stable")] == sorted(begins)
        assert len(set(ranks.tolist())) == len(set(begins))
