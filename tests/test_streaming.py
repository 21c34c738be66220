"""Streaming jobs on small files that the tests write, and the command line that starts them."""

import datetime as dt
import json

import pytest
from clickweave.schemas import CLICK_FIELDS, MESSAGE_SCHEMA
from clickweave.sources import topics as TP
from clickweave.streaming import event_time, log_stream

ONCE = {"availableNow": True}


def test_lines_of_large_files_are_numbered_across_splits(spark, tmp_path):
    # Made-up files: lines longer than a split, blank lines, a carriage return, no final newline, and an empty file.
    long = [("x" * (i * 7919 % 9000) if i % 50 == 0 else f"line {i}") if i % 7 else "" for i in range(3000)]
    files = {"a.log": "\n".join(long) + "\n", "b.log": "one\r\n\n\nlast", "c.log": "", "d.log": "\n"}
    (tmp_path / "logs").mkdir()
    for name, text in files.items():
        (tmp_path / "logs" / name).write_bytes(text.encode())
    out, size = str(tmp_path / "out"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for _ in range(2):  # the second run finds nothing new
            log_stream.start_line_capture(spark, f"{tmp_path}/logs/*.log", out, str(tmp_path / "ckpt"), trigger=ONCE).awaitTermination()
        found = spark.read.parquet(out).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = {"a.log": long, "b.log": ["one\r", "", "", "last"], "d.log": [""]}
    assert sorted((r.path.rsplit("/", 1)[1], r.line_no, r.value) for r in found) == sorted(
        (name, i, line) for name, lines in expected.items() for i, line in enumerate(lines, 1))
    assert len(list((tmp_path / "out").rglob("*.parquet"))) > 1


def test_a_large_log_file_is_indexed_in_several_splits(spark, tmp_path):
    lines = [json.dumps({"n": i}) if i % 10 else f"not json {i}" for i in range(2000)]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.json").write_text("\n".join(lines) + "\n")
    out = tmp_path / "out"
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        log_stream.start_log_indexer(spark, f"{tmp_path}/logs/*.json", str(out), str(tmp_path / "ckpt"), trigger=ONCE).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    docs = log_stream.read_indexed(spark, str(out)).collect()
    assert sorted(r.body for r in docs) == sorted(x for x in lines if x.startswith("{"))
    assert len({r.doc_id for r in docs}) == len(docs)
    assert len(list((out / "collections").rglob("*.parquet"))) > 1


def _land(spark, folder, offset, arrival, clicked):
    """One click, made up for the test."""
    body = {f: "9921839c-0f0b-4266-ae04-f62c46c7b8c1" if f.endswith("_id") else "x" for f in CLICK_FIELDS}
    body["timestamp"] = clicked.strftime("%Y-%m-%dT%H:%M:%S.000")
    row = ("web-clicks", 0, offset, arrival, None, json.dumps(body))
    spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_clicks_are_dropped_and_a_far_future_click_drops_nothing(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    noon = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    minutes = lambda n: noon + dt.timedelta(minutes=n)
    clicks = [
        (minutes(0), minutes(0)),
        (minutes(1), minutes(60 * 24 * 400)),  # claims a time over a year ahead
        (minutes(2), minutes(2)),
        (minutes(60), minutes(60)),
        (minutes(61), minutes(1)),  # an hour late
        (minutes(200), minutes(200)),
        (minutes(201), minutes(201)),
    ]
    for i, (arrival, clicked) in enumerate(clicks):
        _land(spark, landing, i, arrival, clicked)
        event_time.start_event_time_counts(spark, TP.stream_topics(spark, landing), out, checkpoint, trigger=ONCE).awaitTermination()
    counted = spark.read.parquet(out).groupBy("window_start").sum("clicks").collect()
    starts = sorted(r.window_start for r in counted)
    hits = {m: sum(0 <= (minutes(m).replace(tzinfo=None) - s).total_seconds() < 30 for s in starts) for m in (0, 1, 2, 60)}
    assert hits == {0: 6, 1: 0, 2: 6, 60: 6}


def test_early_clicks_count_and_batches_add_up(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    noon = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    for i, (arrival, clicked) in enumerate([(0, 90), (1, 1), (90, 90), (100, 89)]):
        _land(spark, landing, i, *(noon + dt.timedelta(minutes=m) for m in (arrival, clicked)))
        event_time.start_event_time_counts(spark, TP.stream_topics(spark, landing), out, checkpoint, trigger=ONCE).awaitTermination()
    rows = event_time.read_event_time_counts(spark, out).collect()
    at = lambda m: [r.clicks for r in rows if r.window_start <= (noon + dt.timedelta(minutes=m)).replace(tzinfo=None) < r.window_end]
    assert (at(90), at(1), at(89), len(rows)) == ([2] * 6, [1] * 6, [], 12)
