"""Near-duplicate classes against all pairs, signatures against the similarity they estimate."""

import random
import re

import numpy as np
import pytest

from clickweave.llm import near_duplicates
from clickweave.llm.near_duplicates import drop_near_duplicates, duplicate_classes, signature
from clickweave.operators.components import connected_components


def shingle_set(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def texts():
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(500))
    found = [None, "", "", "...", "one two", "One, two!", "one two three", "la " * 9000]
    for group in range(25):
        base = [word() for _ in range(rng.choice([30, 120, 300]))]
        for _ in range(rng.choice([1, 1, 2, 5, 30])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            found.append(" ".join(copy))
    return found + found[-3:]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts())], "doc_id long, text string, text_class string").repartition(4)


def expected(found, similarity):
    sets, label = [shingle_set(t) for t in found], list(range(len(found)))

    def root(i):
        return i if label[i] == i else root(label[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= similarity * len(a | sets[j]):
                high, low = sorted((root(i), root(j)), reverse=True)
                label[high] = low
    return [root(i) for i in range(len(found))]


def test_classes(spark, documents, tmp_path):
    documents.drop("text_class").write.parquet(str(tmp_path / "documents.parquet"))
    rows = duplicate_classes(spark, str(tmp_path)).collect()
    got = [r.class_id for r in sorted(rows, key=lambda r: r.doc_id)]
    assert len(got) == len(texts()) and all(r.class_size == got.count(r.class_id) for r in rows)
    # banding may miss a link of just 0.8, never one well above, and what it links is always that similar
    surely, at_most = expected(texts(), 0.85), expected(texts(), 0.8)
    assert all(got[i] == got[surely[i]] and at_most[i] == at_most[got[i]] for i in range(len(got)))
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(got))


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 60_000])
def test_copies_edited_independently_of_each_other(spark, tmp_path, monkeypatch, block):
    # most copies are a little too far from any one copy, and the text they were made from is missing
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(5)
    base, copies = [f"w{i}" for i in range(304)], []
    for i in range(400):
        copy = list(base)
        for at in rng.sample(range(304), 5):
            copy[at] = f"x{rng.randrange(10**9)}"
        copies.append(" ".join(copy))
    spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.class_id for r in duplicate_classes(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(copies))] == expected(copies, 0.8)


def test_a_passage_may_be_repeated_any_number_of_times(spark):
    rows = []
    for pair in range(40):
        once, passage = ([f"{kind}{pair}w{i}" for i in range(n)] for kind, n in (("a", 304), ("b", 100)))
        rows += [(2 * pair, " ".join(once + passage)), (2 * pair + 1, " ".join(once + passage * 20))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 80, 2))


def test_repeated_rows_and_no_rows(spark, documents):
    rows = [(None, "same text"), (None, "same text"), (1, "other"), (1, "other"), (2, "same text"), (None, None), (None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([(1, "other"), (2, "same text"), (None, None), (None, None)], "doc_id long, text string").collect()))
    assert drop_near_duplicates(documents.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    elements = rng.integers(1, 2**63, 300).astype(np.uint64)
    one, two = rng.choice([0.0, 1.0, 3.0], 300), rng.choice([0.0, 1.0, 2.0], 300)
    both = (one > 0) & (two > 0)
    exact = sum(1 / np.maximum(one / one[i], two / two[i]).sum() for i in np.flatnonzero(both))
    a, b = (signature(elements[w > 0], w[w > 0], 4000) for w in (one, two))
    assert np.mean(a == b) == pytest.approx(exact, abs=0.03)
    assert (signature(elements[::-1], np.ones(300)) == signature(elements, np.ones(300))).all()


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 50)] + [(5, 5), (7, 7)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(50)}


def test_own_columns_stay(spark):
    frame = spark.createDataFrame([(1, "one text", "c", "n"), (2, "one text", "c", "n"), (3, "another", "c", "n")], "doc_id long, text string, component string, node string")
    rows = {r.doc_id: r for r in near_duplicates.with_duplicate_class(frame).collect()}
    assert rows[1].text_class == rows[2].text_class != rows[3].text_class
    assert {(r.component, r.node) for r in rows.values()} == {("c", "n")}
