"""The stages keep their promises on rows and columns, on the test tables and on odd rows."""

import os

import corpus_pipeline
from clickweave.llm.sharding import sharded_documents, with_shard


def test_stages(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = [docs.count()]
    for _, work in corpus_pipeline.STAGES[:-1]:
        docs = work(spark, docs, tables).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(docs.count())
    assert left[0] > left[1] > left[2] >= left[3] > 0.5 * left[0] and docs.select("doc_id").distinct().count() < left[4]
    assert with_shard(docs).select("shard").distinct().count() == 24


def test_shards_where_documents_lie(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    near = {r.doc_id: r.shard for r in with_shard(spark.read.parquet(f"{tables}/documents.parquet")).collect()}
    assert near == {r.doc_id: r.shard for r in sharded_documents(spark, tables).collect()}


def test_odd_rows(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = "Plain words that follow one another, in no special order at all. "
    rows = [(i, text + str(i) * i, None, f"s{i % 2}", "a", "b", "c") for i in range(9)] + [(None, None, "en", None, "a", "b", "c"), (None, "", None, "s", None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, size string, `own 1` string")
    for frame in (docs, docs.limit(0)):
        for _, work in corpus_pipeline.STAGES[:-1]:
            assert work(spark, frame, tables).columns == docs.columns
            assert work(spark, frame, tables).count() <= 2 * frame.count()
        assert with_shard(frame).count() == frame.count()
