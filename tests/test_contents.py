"""What the visitor scores, the snapshot table and the typed log documents hold."""

import datetime as dt
import json

import pytest

from clickweave import catalog
from clickweave.operators.traffic_stats import bot_visitor_scoring
from clickweave.plans.indexing import full_log_documents, short_log_documents
from clickweave.schemas import FULL_LOG_INT_FIELDS, FULL_LOG_TEXT_FIELDS, LOG_LINE_SCHEMA, SHORT_LOG_FIELDS


def test_automated_visitors_score_higher(spark):
    # Made-up visitors: a monitor that calls every hour of ten days, and a person who clicks twice.
    start = dt.datetime(2024, 5, 1)
    rows = [("monitor", start + dt.timedelta(hours=h), "Googlebot/2.1", None) for h in range(240)]
    rows += [("person", start + dt.timedelta(hours=9, minutes=m), "Mozilla/5.0", ref) for m, ref in ((0, "http://a.example/"), (5, ""))]
    found = {r.fp_id: r for r in bot_visitor_scoring(spark.createDataFrame(rows, "fp_id string, timestamp timestamp_ntz, user_agent string, referrer string")).collect()}
    monitor, person = found["monitor"], found["person"]
    assert (monitor.clicks, monitor.active_days, monitor.hours_of_day, monitor.bot_agent, monitor.no_referrer_share) == (240, 10, 24, True, 1.0)
    assert (person.clicks, person.active_days, person.hours_of_day, person.bot_agent, person.no_referrer_share) == (2, 1, 1, False, 0.5)
    assert monitor.score == pytest.approx(0.4 + 0.25 + 0.15 * 10 / 20 + 0.1 * 24 / 50 + 0.1, abs=1e-4)
    assert person.score == pytest.approx(0.25 / 24 + 0.15 / 20 + 0.1 * 2 / 50 + 0.05, abs=1e-4)


def test_snapshot_table_keeps_the_busiest_agent(spark, sf0001):
    by_time = {}
    for r in catalog.count_traffic(spark, sf0001).collect():
        by_time.setdefault(r.time, []).append(r)
    stored = catalog.ccu_snapshot_table(spark, sf0001).collect()
    assert len(stored) == len(by_time) > 0
    for r in stored:
        most = max(x.counts for x in by_time[r.time])
        assert (r.counts, r.agents) == (most, len(by_time[r.time]))
        assert r["keys"] in {x["keys"] for x in by_time[r.time] if x.counts == most}


@pytest.mark.parametrize("documents, texts, numbers", [(short_log_documents, SHORT_LOG_FIELDS, ()), (full_log_documents, FULL_LOG_TEXT_FIELDS, FULL_LOG_INT_FIELDS)])
def test_typed_log_documents_hold_exactly_the_fields(spark, documents, texts, numbers):
    full = {f: f"text of {f} \"é\"" for f in texts} | {f: i for i, f in enumerate(numbers)}
    with_null = full | {texts[0]: None}
    missing = {k: v for k, v in full.items() if k != texts[1]}
    lines = [json.dumps(x) for x in (full, full, with_null | {"extra": [1]}, missing, full | {texts[1]: 5})] + ["not json", "", None, json.dumps([full])]
    docs = documents(spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], LOG_LINE_SCHEMA), "logs", "typed").collect()
    assert sorted(json.dumps(json.loads(d.body), sort_keys=True) for d in docs) == sorted(json.dumps(x, sort_keys=True) for x in (full, full, with_null))
    assert {(d.doc_index, d.doc_type) for d in docs} == {("logs", "typed")} and len({d.doc_id for d in docs}) == 3
