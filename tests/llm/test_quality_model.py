"""The classifier separates held-out documents, and odd texts still get a score."""

import os

from clickweave.llm.quality_model import score, scored_documents, train


def test_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = scored_documents(spark, tables).where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    right = {y: [r.predicted == y for r in rows if r.quality == y] for y in (0, 1)}
    assert all(len(x) > 50 and sum(x) >= 0.97 * len(x) for x in right.values())


def test_odd_rows_and_no_labels(spark):
    texts = [None, "", "a", "Plain words, in order. " * 40, "!!" * 50_000, "Plain words, in order. " * 40]
    docs = spark.createDataFrame([(i or None, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)] + [(4, None), (77, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = train(docs, known)
        rows = {(r.doc_id, r.text): r.score for r in score(docs.repartition(3), model).collect()}
        assert len(rows) == 6 and all(0 <= x <= 1 for x in rows.values())
        assert rows[3, texts[3]] == rows[5, texts[5]]
    assert rows[1, ""] == 0.5
    assert score(docs.limit(0), model).count() == 0
