"""Connected groups don't depend on how long their chains are."""

from clickweave.operators.visitors import identity_clusters


def test_a_long_chain_is_one_cluster(spark):
    rows = [(f"{i:04d}", f"user{j}") for i in range(300) for j in (i, i + 1)] + [("9000", "alone"), ("9001", None)]
    found = identity_clusters(spark.createDataFrame(rows, "fp_id string, username string")).collect()
    assert {r.fp_id: (r.cluster_id, r.cluster_size) for r in found} == {f"{i:04d}": ("0000", 300) for i in range(300)} | {"9000": ("9000", 1)}


def test_appends_to_a_topic_log_go_on_counting(spark, tmp_path):
    from clickweave.plans.publish import write_topic_log

    messages = spark.createDataFrame([("web", None, str(i)) for i in range(50)], "topic string, msg_key string, value string").repartition(3)
    for _ in range(2):
        write_topic_log(messages, str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    assert log.count() == 100 == log.select("topic", "partition", "offset").distinct().count()
