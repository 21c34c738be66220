"""Operators on small hand-built inputs. All messages and documents here are made up for the tests."""

import datetime as dt
import json


from clickweave.operators import decode as D
from clickweave.operators import first_seen as FS
from clickweave.operators import visitors as V
from clickweave.operators.conform import conform_click_table
from clickweave.plans import enrich as E
from clickweave.plans.indexing import click_topic_documents
from clickweave.schemas import CLICK_FIELDS, MESSAGE_SCHEMA
from clickweave.sinks import keyed
from clickweave.sources import tables as TB
from clickweave.sources.topics import parse_topic_list

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def click(**over):
    base = {f: f"{f}-v" for f in CLICK_FIELDS}
    base.update(
        id="x", click_id="9921839c-0f0b-4266-ae04-f62c46c7b8c1", product_id="1-2-3-4-A",
        link_id="9921839c-0f0b-4266-ae04-f62c46c7b8c1", campaign_id="9921839c-0f0b-4266-ae04-f62c46c7b8c1",
        channel_id="9921839c-0f0b-4266-ae04-f62c46c7b8c1", zone_id="9921839c-0f0b-4266-ae04-f62c46c7b8c1",
        timestamp="2024-05-01T10:00:00.500", private_ip="10.0.0.1", user_agent="agent/1",
        dns_ip="8.8.8.8", public_ip="10.20.30.40", http_params="", future_params="",
    )
    base.update(over)
    return base


def messages(spark, values, topic="web-clicks", seconds=None):
    rows = []
    for i, v in enumerate(values):
        text = v if v is None or isinstance(v, str) else json.dumps(v)
        at = T0 + dt.timedelta(seconds=(seconds[i] if seconds else i))
        rows.append((topic, 0, i, at, None, text))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_text_with_further_members_is_malformed(spark):
    whole = json.dumps(click())
    values = [whole, whole + ',"b":{}', whole + ',"end":false', whole + ',"end":true', whole + "," + whole, whole + '],"b":[{}']
    batch = messages(spark, values)
    assert [r.offset for r in D.decode_clicks(batch).collect()] == [0]
    assert {r.offset: r.reason for r in D.quarantine_clicks(batch).collect()} == dict.fromkeys(range(1, 6), "malformed")
    assert [r.body for r in click_topic_documents(batch).collect()] == [whole]


def test_bad_messages_get_the_first_failing_reason(spark):
    missing = click()
    del missing["city"]
    values = [
        "{bad", "", None, "[1, 2]", '"text"',
        missing,
        click(city=None), dict(click(), extra="x"),
        click(city=5),
        click(click_id="nope"), click(timestamp="2024-05-01T10:00:00"),
        click(id="not an id"),
    ]
    got = {r.offset: r.reason for r in D.quarantine_clicks(messages(spark, values)).collect()}
    assert got == {0: "malformed", 1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed",
                   5: "missing_field", 8: "bad_type", 9: "bad_id", 10: "bad_timestamp"}
    decoded = {r.offset for r in D.decode_clicks(messages(spark, values)).collect()}
    assert decoded == {6, 7, 9, 10, 11}
    accepted = E.accepted_clicks(messages(spark, values)).collect()
    assert {r.offset for r in accepted} == {6, 7, 11}
    assert all(r.product_id == "00000001-0002-0003-0004-00000000000a" for r in accepted)


def test_first_seen_is_first_to_arrive_not_earliest(spark):
    # Arrival order is the list order; visitor A is 10.0.0.1, B is 10.0.0.2.
    plan = [
        ("A", "2024-01-03T10:00:00.000", 0), ("A", "2024-01-04T09:59:59.000", 0), ("B", "2024-01-03T23:00:00.000", 0),
        ("A", "2024-01-04T10:00:00.000", 1), ("A", "2024-01-01T22:00:00.000", -1), ("B", "2024-01-04T01:00:00.000", 0),
        ("B", "2024-01-10T23:00:00.000", 7),
    ]
    ips = {"A": "10.0.0.1", "B": "10.0.0.2"}
    values = [click(private_ip=ips[v], timestamp=t) for v, t, _ in plan]
    out = FS.days_since_first_seen(E.accepted_clicks(messages(spark, values)))
    got = {r.offset: r.active for r in out.collect()}
    assert got == {i: a for i, (_, _, a) in enumerate(plan)}


def test_stored_first_seen_wins_and_unknown_is_zero(spark):
    values = [click(timestamp="2024-05-03T10:00:00.000"), click(private_ip="10.9.9.9", timestamp="2024-05-03T10:00:00.000")]
    accepted = E.accepted_clicks(messages(spark, values))
    fp = accepted.where("offset = 0").first().fp_id
    known = spark.createDataFrame([(fp, dt.datetime(2024, 5, 1, 9, 0))], "fp_id string, first_seen timestamp_ntz")
    look = {r.offset: (r.known, r.active) for r in FS.first_seen_lookup(accepted, known).collect()}
    assert look == {0: (True, 2), 1: (False, 0)}
    reg = {r.fp_id: r.source for r in FS.first_seen_register(accepted, known).collect()}
    assert reg[fp] == "state" and sorted(reg.values()) == ["clicks", "state"]


def test_counter_batches_replace_on_replay(spark, tmp_path):
    table = str(tmp_path / "deltas")
    deltas = spark.createDataFrame([("k", 2), (None, 1)], "key string, delta bigint")
    keyed.write_counter_deltas(deltas, table, 0)
    keyed.write_counter_deltas(deltas, table, 0)
    keyed.write_counter_deltas(deltas, table, 1)
    got = {r.key: r.total for r in keyed.read_counters(spark, table).collect()}
    assert got == {"k": 4, None: 2}


def test_keyed_table_latest_batch_wins(spark, tmp_path):
    table = str(tmp_path / "t")
    keyed.write_batch(spark.createDataFrame([("k", 1)], "key string, v int"), table, 0)
    keyed.write_batch(spark.createDataFrame([("k", 2)], "key string, v int"), table, 1)
    keyed.write_batch(spark.createDataFrame([("k", 2)], "key string, v int"), table, 1)
    assert [(r.key, r.v) for r in keyed.read_keyed(spark, table, ["key"]).collect()] == [("k", 2)]


def test_current_commits(spark):
    t = dt.datetime
    rows = [
        ("g", "t", 0, 10, t(2024, 5, 1)), ("g", "t", 0, 5, t(2024, 5, 2)),  # rewind wins
        ("g", "t", 1, 7, t(2024, 5, 1)), ("g", "t", 1, 7, t(2024, 5, 1)),   # repeated row
        ("g", "t", 2, 3, t(2024, 5, 1)), ("g", "t", 2, None, t(2024, 5, 3)),  # deleted
        ("g", "t", 3, None, t(2024, 5, 1)), ("g", "t", 3, 4, t(2024, 5, 1)),  # tie: larger offset
    ]
    df = spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset bigint, commit_ts timestamp")
    got = {r.partition: r.committed_offset for r in TB.current_commits(df).collect()}
    assert got == {0: 5, 1: 7, 3: 4}


def test_topic_lists():
    assert parse_topic_list("web-clicks,app-clicks,web-clicks") == ["web-clicks", "app-clicks"]
    assert parse_topic_list(" a,a") == [" a", "a"]


def test_sessions_split_on_gaps_over_thirty_minutes(spark):
    t = dt.datetime(2024, 5, 1, 0, 0)
    offs = [0, 30, 60, 91, 200, 230]  # minutes; a gap of exactly 30 continues the session
    rows = [("fp", t + dt.timedelta(minutes=m)) for m in offs]
    df = spark.createDataFrame(rows, "fp_id string, timestamp timestamp_ntz")
    got = sorted((r.session_start, r.clicks) for r in V.visitor_sessions(df, chunk_s=3600).collect())
    assert [c for _, c in got] == [3, 1, 2]


def test_identity_clusters_are_transitive(spark):
    rows = [("f1", "Ann "), ("f2", "ann"), ("f2", "bob"), ("f3", "BOB"), ("f4", "cy"), ("f5", "  "), (None, "ann")]
    df = spark.createDataFrame(rows, "fp_id string, username string")
    got = {r.fp_id: (r.cluster_id, r.cluster_size) for r in V.identity_clusters(df).collect()}
    assert got == {"f1": ("f1", 3), "f2": ("f1", 3), "f3": ("f1", 3), "f4": ("f4", 1)}


def test_conform_rejects_bad_addresses_and_builds_maps(spark):
    values = [click(http_params="a=1&a=2"), click(private_ip="999.1.1.1")]
    enriched = E.enrich_clicks(messages(spark, values), None)
    rows = conform_click_table(enriched).collect()
    assert len(rows) == 1 and rows[0].http_params == {"a": "2"} and rows[0].future_params == {}


def test_resent_copies_numbered_across_hours(spark):
    from clickweave.operators.traffic_stats import resent_messages

    seconds = [0, 10, 4000, 4001, 8000, 9000]
    values = ['{"hb":1}'] * 5 + ['{"hb":2}']
    got = {r.offset: (r.copy_no, r.copies) for r in resent_messages(messages(spark, values, seconds=seconds)).collect()}
    assert got == {0: (1, 5), 1: (2, 5), 2: (3, 5), 3: (4, 5), 4: (5, 5)}


def test_click_table_store_is_idempotent(spark, tmp_path):
    from clickweave.operators.conform import store_click_table

    enriched = E.enrich_clicks(messages(spark, [click(), click(private_ip="999.1.1.1")]), None)
    table, rejects = str(tmp_path / "clicks"), str(tmp_path / "rejects")
    for _ in range(2):
        store_click_table(enriched, table, rejects, 0)
    assert keyed.read_keyed(spark, table, ["id"]).count() == 1
    assert keyed.read_batches(spark, rejects).count() == 1
