"""A fingerprint holding a third of all clicks: results stay exact and the join is split.

The clicks here are made up for the test: one hot visitor plus many ordinary ones.
"""

import datetime as dt
import json

import pytest

from clickweave.operators.first_seen import add_active
from clickweave.operators.visitors import identity_clusters, visitor_sessions
from clickweave.plans.enrich import accepted_clicks
from clickweave.sinks import keyed
from clickweave.sinks.staging import stage
from clickweave.schemas import CLICK_FIELDS, MESSAGE_SCHEMA

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _messages(spark, n=3000):
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        body = {f: "x" for f in CLICK_FIELDS}
        for f in ("click_id", "product_id", "link_id", "campaign_id", "channel_id", "zone_id"):
            body[f] = "9921839c-0f0b-4266-ae04-f62c46c7b8c1"
        at = T0 + dt.timedelta(seconds=37 * i)
        body["timestamp"] = (at - dt.timedelta(days=(i % 5))).strftime("%Y-%m-%dT%H:%M:%S.000")
        body["private_ip"] = "10.250.0.10" if hot else f"10.0.{i % 200}.{i % 7}"
        body["user_agent"] = "monitor" if hot else "browser"
        rows.append(("web-clicks", i % 4, i, at, None, json.dumps(body)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(8)


@pytest.fixture
def small_splits(spark):
    """Joins shuffle, and partitions of a few kilobytes already count as large enough to split."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _final_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_members_of_a_large_cluster_are_split(spark, small_splits):
    # Made-up logins: one account used on very many devices, and many accounts with two devices.
    logins = [(f"device-{i}", "shared") for i in range(6000)] + [(f"own-{i}", f"user-{i // 2}") for i in range(2000)]
    clusters = identity_clusters(spark.createDataFrame(logins, "fp_id string, username string").repartition(8))
    found = {r.fp_id: (r.cluster_id, r.cluster_size) for r in clusters.collect()}
    assert "skew=true" in _final_plan(clusters)
    assert len(found) == 8000
    assert all(found[f"device-{i}"] == ("device-0", 6000) for i in range(6000))
    assert all(found[f"own-{i}"][1] == 2 and found[f"own-{i}"] == found[f"own-{i ^ 1}"] for i in range(2000))


def test_hot_fingerprint_join_is_split_and_exact(spark, small_splits):
    clicks = accepted_clicks(_messages(spark)).persist()
    enriched = add_active(clicks, store=lambda t: stage(spark, t, "first_seen")).select("offset", "active")
    got = sorted((r.offset, r.active) for r in enriched.collect())
    plan = _final_plan(enriched)
    rows = clicks.select("fp_id", "offset", "arrival_ts", "timestamp").collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r.arrival_ts, r.offset)):
        first.setdefault(r.fp_id, r.timestamp)
    want = sorted((r.offset, int((r.timestamp - first[r.fp_id]).total_seconds() // 86400) if r.timestamp >= first[r.fp_id]
                   else -int((first[r.fp_id] - r.timestamp).total_seconds() // 86400)) for r in rows)
    assert got == want
    assert "SortMergeJoin" in plan and "skew=true" in plan


def test_hot_visitor_sessions_match_a_single_pass(spark):
    clicks = accepted_clicks(_messages(spark)).where("user_agent = 'monitor'")
    got = sorted((r.session_start, r.clicks) for r in visitor_sessions(clicks).collect())
    times = sorted(r.timestamp for r in clicks.select("timestamp").collect())
    sessions, start, count, prev = [], None, 0, None
    for t in times:
        if prev is None or (t - prev).total_seconds() > 1800:
            if start is not None:
                sessions.append((start, count))
            start, count = t, 0
        count += 1
        prev = t
    sessions.append((start, count))
    assert got == sorted(sessions)
