"""Jobs that move or erase stored rows, stopped between their writes and run again. All rows are made up."""

import datetime as dt
import json

import pytest

from clickweave.functions.ids import fingerprint
from clickweave.operators.conform import rejected_addresses
from clickweave.plans import erasure
from clickweave.schemas import CLICK_FIELDS, LOG_LINE_SCHEMA, DOCUMENT_SCHEMA, MESSAGE_SCHEMA, STATE_HASH_SCHEMA
from clickweave.sinks import keyed
from pyspark.sql import functions as F

ID = "9921839c-0f0b-4266-ae04-f62c46c7b8c1"
NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
SEED = "fp_id string, first_seen timestamp_ntz"


def _click(**over):
    return {f: ID if f.endswith("_id") else "x" for f in CLICK_FIELDS} | {"timestamp": "2024-05-01T10:00:00.500"} | over


def _messages(spark, values, topic="web-clicks"):
    rows = [(topic, 0, i, NOON + dt.timedelta(seconds=i), None, v if isinstance(v, str) else json.dumps(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _stop_at(monkeypatch, module, part):
    """Make the next write to a path that contains ``part`` fail."""
    real = module.keyed.write_batch

    def write(rows, table, batch_id):
        if part in table:
            raise ConnectionError("made up for the test")
        real(rows, table, batch_id)

    monkeypatch.setattr(module.keyed, "write_batch", write)


def _stores(spark, folder):
    fp_id = spark.range(1).select(fingerprint(F.lit("10.0.0.1"), F.lit("phone"))).first()[0]
    event = lambda **own: json.dumps({"username": "x", "fp_id": "other"} | own)
    messages = [
        ("visitor-events", event(username=" Anna ", fp_id=fp_id)), ("visitor-events", event(username="anna", fp_id="second")), ("visitor-events", event(username="annabel")),
        ("web-clicks", json.dumps({"private_ip": "10.0.0.1", "user_agent": "phone"})), ("web-clicks", json.dumps({"private_ip": "10.0.0.1", "user_agent": None})),
        ("web-clicks", event(fp_id="second")), ("web-clicks", event(username="ANNA", fp_id="third")), ("web-clicks", event(fp_id="third")), ("web-clicks", "not json: anna"), ("web-clicks", None), ("web-clicks", json.dumps({"username": ["anna"]})),
    ]
    rows = [(t, 0, i, NOON, "key", v) for i, (t, v) in enumerate(messages)]
    tables = {
        "topic_messages": (rows + rows[:1], MESSAGE_SCHEMA),
        "visitor_state": ([(fp_id, "x"), ("second", None), ("third", "x"), ("anna", "1")], STATE_HASH_SCHEMA),
        "log_lines": ([("/a", 1, '{"remote_user":"Anna"}'), ("/a", 2, '{"remote_user":"-"}'), ("/b", 1, "anna")], LOG_LINE_SCHEMA),
        "doc_store": ([("i", "t", "d1", '{"user":"anna"}'), ("i", "t", "d2", '{"user":{"name":"anna"}}')], DOCUMENT_SCHEMA),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return fp_id


def test_erasure_survives_a_stop_and_leaves_nothing_for_a_second_run(spark, tmp_path, monkeypatch):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    fp_id = _stores(spark, tables)
    with monkeypatch.context() as patch:
        _stop_at(patch, erasure, "erased")
        with pytest.raises(ConnectionError):
            erasure.erase_accounts(spark, tables, out, ["ANNA"])
    assert erasure.latest_version(spark, out) is None and spark.read.parquet(tables + "/doc_store.parquet").count() == 2
    erased = {tuple(r) for r in erasure.erase_accounts(spark, tables, out, ["ANNA"]).collect()}
    assert erased == {("messages", f"visitor-events:0:{i}") for i in (0, 1)} | {("messages", f"web-clicks:0:{i}") for i in (3, 5, 6)} | {
        ("state", fp_id), ("state", "second"), ("logs", "/a:1"), ("documents", "d1")}
    version = erasure.latest_version(spark, out)
    left = {name: spark.read.parquet(f"{version}/{name}.parquet") for name, _ in erasure.STORES.values()}
    assert {name: rows.count() for name, rows in left.items()} == {"topic_messages": 6, "visitor_state": 2, "log_lines": 2, "doc_store": 1}
    assert left["topic_messages"].columns == MESSAGE_SCHEMA.names
    assert erasure.erase_accounts(spark, tables, out, ["ANNA"]).count() == 0
    assert erasure.latest_version(spark, out) != version
    assert erasure.erase_accounts(spark, tables, out, [" ", ""]).count() == 0


def test_first_invalid_address_is_named(spark):
    rows = [("1.2.3.4", None, "::1"), ("1.2.3", "300.1.1.1", ""), (None, "", "x"), ("1.1.1.1", "1.1.1.1", " 1.1.1.1")]
    found = rejected_addresses(spark.createDataFrame(rows, "dns_ip string, public_ip string, private_ip string")).collect()
    assert sorted((r.failed_column, r.address) for r in found) == [("dns_ip", "1.2.3"), ("private_ip", " 1.1.1.1"), ("public_ip", "")]
