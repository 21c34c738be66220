"""Laws the jobs must keep over the sf0.01 tables: approximations within bounds, round trips, incremental loads."""

import math

from pyspark.sql import functions as F

from clickweave import catalog
from clickweave.operators import decode as D
from clickweave.operators.traffic_stats import click_lag_seconds
from clickweave.plans import enrich as E


def _multiset_equal(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_daily_visitors_within_five_percent(spark, sf001):
    approx = {r.day: r.approx_visitors for r in catalog.approx_daily_visitors(spark, sf001).collect()}
    acc = catalog.normalize_clicks(spark, sf001)
    exact = {r.day: r.n for r in acc.groupBy(F.to_date("timestamp").alias("day")).agg(F.countDistinct("fp_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_sliding_distinct_within_five_percent(spark, sf001):
    approx = {r.window_start: r.visitors_est for r in catalog.sliding_distinct_visitors_approx(spark, sf001).collect()}
    acc = E.accepted_clicks(catalog._messages(spark, sf001))
    exact = {
        r.s: r.n for r in acc.groupBy(F.window("arrival_ts", "30 seconds", "5 seconds").start.alias("s"))
        .agg(F.countDistinct("fp_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_agents_bounds(spark, sf001):
    decoded = catalog.decode_clicks(spark, sf001)
    n = decoded.count()
    exact = {r.user_agent: r["count"] for r in decoded.where("user_agent is not null").groupBy("user_agent").count().collect()}
    got = {r.user_agent: r.clicks_est for r in catalog.heavy_agents_approx(spark, sf001).collect()}
    for agent, c in exact.items():
        if c >= 0.011 * n:
            assert agent in got
        if c < 0.009 * n:
            assert agent not in got
    assert all(abs(got[a] - exact[a]) <= 0.001 * n for a in got)


def test_lag_percentiles_rank_bounds(spark, sf001):
    acc = E.accepted_clicks(catalog._messages(spark, sf001))
    lags = {}
    for r in acc.select("topic", click_lag_seconds(acc).alias("lag")).collect():
        lags.setdefault(r.topic, []).append(r.lag)
    for r in catalog.click_lag_percentiles(spark, sf001).collect():
        xs = sorted(lags[r.topic])
        n = len(xs)
        assert r.clicks == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = xs[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = xs[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo - 1e-6 <= v <= hi + 1e-6


def test_published_clicks_decode_back_unchanged(spark, sf001):
    published = catalog.publish_clicks(spark, sf001)
    assert published.where(F.col("msg_key").isNotNull()).count() == 0
    as_messages = published.select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("arrival_ts"), "value")
    back = D.decode_clicks(as_messages)
    assert back.count() == published.count()
    accepted = catalog.normalize_clicks(spark, sf001)
    fields = [f for f in D.CLICK_FIELDS if f not in ("timestamp",)]
    renorm = E.accepted_clicks(as_messages).select(*[f for f in fields if f != "id"], "timestamp", "fp_id")
    _multiset_equal(renorm, accepted, [f for f in fields if f != "id"] + ["timestamp", "fp_id"])


def test_published_topic_log_reads_back_through_the_topic_source(spark, sf001, tmp_path):
    from clickweave.plans.publish import click_messages, write_topic_log
    from clickweave.sources.topics import read_topics

    path = str(tmp_path / "topic_log")
    accepted = catalog.normalize_clicks(spark, sf001)
    write_topic_log(click_messages(accepted), path)
    back = D.decode_clicks(read_topics(spark, path, "clicks-clean"))
    assert back.count() == accepted.count()
    assert back.select("topic", "partition", "offset").distinct().count() == back.count()


def test_quarantine_plus_enriched_is_all_click_messages(spark, sf001):
    total = catalog.topic_source(spark, sf001).count()
    assert catalog.quarantine_bad_clicks(spark, sf001).count() + catalog.enrich_clicks(spark, sf001).count() == total


def test_daily_loads_equal_one_full_load(spark, sf001):
    daily = catalog.daily_incremental_enrich(spark, sf001)
    full = catalog.enrich_clicks(spark, sf001)
    cols = [c for c in full.columns if c != "id"]
    _multiset_equal(daily, full, cols)
    assert daily.select("id").distinct().count() == daily.count()


def test_resume_is_a_subset_of_full_enrichment(spark, sf001):
    resumed = catalog.resume_enrich_from_offsets(spark, sf001)
    full = catalog.enrich_clicks(spark, sf001)
    cols = ["click_id", "timestamp", "user_agent", "private_ip", "fp_id", "active"]
    assert resumed.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert 0 < resumed.count() < full.count()


def test_profile_loads_equal_one_load(spark, sf001):
    from clickweave.operators.visitors import profile_updates

    loaded = catalog.visitor_latest_profile(spark, sf001)
    once = profile_updates(catalog._accepted(spark, sf001)).drop("last_arrival")
    _multiset_equal(loaded, once, once.columns)


def test_index_laws(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    docs = catalog.index_access_logs(spark, sf001)
    assert docs.select("doc_id").distinct().count() == docs.count()
    assert docs.join(lines.withColumnRenamed("value", "body"), "body", "left_anti").count() == 0
    assert catalog.reindex_matches(spark, sf001).count() == catalog.doc_search(spark, sf001).count()
    counts = catalog.doc_count(spark, sf001)
    assert counts.agg(F.sum("docs")).first()[0] == spark.read.parquet(f"{sf001}/doc_store.parquet").count()


def test_a_resumed_run_goes_on_from_the_commits_of_the_run_before(spark, sf001, tmp_path):
    rows = catalog.resume_enrich_from_offsets(spark, sf001, str(tmp_path))
    first = rows.count()
    commits = spark.read.parquet(str(tmp_path / "offset_commits"))
    ends = catalog._messages(spark, sf001).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    behind = commits.join(ends, ["topic", "partition"]).where("committed_offset != end")
    assert commits.count() > 0 and behind.count() == 0
    again = catalog.resume_enrich_from_offsets(spark, sf001, str(tmp_path))
    assert again.count() == first
    assert spark.read.parquet(str(tmp_path / "clicks" / "batch_id=1")).count() == 0


def test_running_a_job_again_on_its_output_changes_nothing(spark, sf0001, tmp_path):
    for name in ("enrich_clicks", "count_traffic", "quarantine_bad_clicks", "first_seen_register"):
        out = str(tmp_path / name)
        job = getattr(catalog, name)
        before = job(spark, sf0001, out).toPandas().astype(str)
        after = job(spark, sf0001, out).toPandas().astype(str)
        by = list(before.columns)
        assert len(before) and before.sort_values(by).values.tolist() == after.sort_values(by).values.tolist()


def test_a_later_load_adds_only_new_fingerprints(spark, sf0001, sf001, tmp_path):
    table = str(tmp_path)
    before = {r.fp_id: r.first_seen for r in catalog.first_seen_register(spark, sf0001, table).collect()}
    rows = catalog.first_seen_register(spark, sf001, table).collect()
    after = {r.fp_id: r.first_seen for r in rows}
    assert len(after) == len(rows) > len(before)
    assert all(after[fp] == seen for fp, seen in before.items())


def test_account_loads_equal_one_aggregate(spark, sf001):
    from clickweave.operators.visitors import visitor_account_latest

    loaded = catalog.visitor_account_latest(spark, sf001)
    once = visitor_account_latest(catalog._visitors(spark, sf001))
    _multiset_equal(loaded, once, once.columns)


def test_clicks_are_in_the_click_table_or_its_quarantine(spark, sf001):
    rejected = catalog.quarantine_bad_addresses(spark, sf001)
    assert rejected.count() + catalog.conform_click_table(spark, sf001).count() == catalog.enrich_clicks(spark, sf001).count()
    assert rejected.select("topic", "partition", "offset").distinct().count() == rejected.count() > 0
