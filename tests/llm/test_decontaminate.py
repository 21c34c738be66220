"""Benchmark overlaps against a direct search for every window, on small made-up texts."""

import hashlib
import random
import re

from pyspark.sql import Row

from clickweave.llm.decontaminate import contaminated_documents, find_overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item_text in items:
        item = words(item_text)
        n = min(13, len(item))
        for window in {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if item else ():
            for i in range(len(doc) - n + 1):
                if tuple(doc[i : i + n]) == window:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
    return len(doc), len(hit), ",".join(sorted(found))


def cases():
    rng = random.Random(5)
    vocabulary = ["the", "of", "Ändern", "x9", "ça", "blue", "sea"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 12, 13, 14, 40]) + 9 * (i > 3))) for i in range(14)] + [(99, None), (14, "Zebra"), (15, "!!")]
    docs = [None, "", "...", "zebra", "ZEBRA-zebra, stripes", "la " * 3000]
    for _ in range(60):
        item = rng.choice(items)[1] or ""
        docs.append(f"{text(rng.randrange(30))}, {item.upper() if rng.random() < 0.3 else item}. {text(rng.randrange(200))}")
    return docs + docs[-2:], items


def test_every_window_is_found(spark):
    docs, items = cases()
    frame = spark.createDataFrame([Row(doc_id=i, text=t, n_words="own") for i, t in enumerate(docs)], "doc_id long, text string, n_words string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 300):
        got = {r.doc_id: r for r in find_overlaps(frame, benchmark, block_bytes=block_bytes).collect()}
        assert len(got) == len(docs)
        for i, t in enumerate(docs):
            found = ",".join(sorted({x.item_id for x in got[i].overlaps}))
            assert (got[i].n_words, got[i].n_hit, found) == expected(t, items), (i, t)


def test_query_digests_and_empty_tables(spark, tmp_path):
    docs, items = cases()
    spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    for r in contaminated_documents(spark, str(tmp_path)).collect():
        n, hit, found = expected(docs[r.doc_id], items)
        assert r.items_sha256 == hashlib.sha256(found.encode()).hexdigest() and r.n_items == len(found.split(",")) - (not found)
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
    none = find_overlaps(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), benchmark.limit(0)).first()
    assert (none.n_words, none.n_hit, none.overlaps) == (2, 0, [])
    assert find_overlaps(benchmark.limit(0), benchmark).count() == 0
