"""Matching clicks with logins, products and failed requests, on made-up rows with one very busy visitor."""

import datetime as dt
import json
import random
from collections import Counter
from itertools import combinations

import pytest

from clickweave.operators.attribution import attribute_logins, latest_before
from clickweave.operators.incidents import visitors_hit_by_errors
from clickweave.operators.products import product_pairs, related_products
from clickweave.schemas import FULL_LOG_INT_FIELDS, FULL_LOG_TEXT_FIELDS, LOG_LINE_SCHEMA

CLICK = "topic string, partition int, offset long, arrival_ts timestamp, fp_id string, timestamp timestamp_ntz, click_id string, campaign_id string"
NOON = dt.datetime(2024, 5, 1, 12)


@pytest.mark.parametrize("spans", [(), (5,), (5, 3), (1, 2, 2)])
def test_latest_before_in_spans(spark, spans):
    rng = random.Random(3)
    points = {(k, at): rng.choice([None, at * 10]) for k in ("busy", "b") for at in rng.sample(range(-50, 200), 120 if k == "busy" else 9)}
    frame = spark.createDataFrame([(k, at, v) for (k, at), v in points.items()], "k string, at long, value long")
    for r in latest_before(frame, "k", spans).collect():
        before = [at for (k, at), v in points.items() if k == r.k and at <= r.at and v is not None]
        assert r.found == (max(before) * 10 if before else None)


def test_logins_of_a_busy_visitor(spark):
    rng = random.Random(5)
    visitor = lambda: rng.choice(["busy", "busy", "busy", "a", "b", None])
    clicks = [("web-clicks", 0, i, NOON - dt.timedelta(seconds=rng.randrange(9)), visitor(), NOON + dt.timedelta(seconds=rng.randrange(4000)), f"c{i}", "x") for i in range(1500)]
    logins = [("visitor-events", 0, i, visitor(), (NOON + dt.timedelta(seconds=rng.randrange(-99, 5000))).strftime("%Y-%m-%dT%H:%M:%S.000")) for i in range(400)]
    logins += [("visitor-events", 1, 0, "never", "2024-05-01T12:00:00.000"), ("visitor-events", 1, 1, "busy", "yesterday"), ("visitor-events", 1, 2, "busy", None)]
    found = attribute_logins(spark.createDataFrame(logins, "topic string, partition int, offset long, fp_id string, login_time string"), spark.createDataFrame(clicks, CLICK)).collect()
    assert len(found) == 401
    for r in found:
        before = [(c[5], c[3], c[0], c[1], c[2], c[6]) for c in clicks if r.fp_id is not None and c[4] == r.fp_id and c[5] <= r.login_time]
        assert (r.clicked_at, r.click_id) == ((max(before)[0], max(before)[5]) if before else (None, None))


@pytest.mark.parametrize("block", [3, 256])
def test_products_of_a_busy_visitor(spark, block):
    """The busy visitor's products are dealt into many blocks; pairs are the same with one."""
    rng = random.Random(8)
    clicked = {("busy", f"p{i:02}") for i in range(0, 60, 2)} | {(f"v{rng.randrange(30)}", f"p{rng.randrange(60):02}") for _ in range(300)}
    frame = spark.createDataFrame([*clicked, *list(clicked)[:50]], "fp_id string, product_id string")
    own = {}
    for v, p in clicked:
        own.setdefault(v, set()).add(p)
    want = Counter(pair for products in own.values() for pair in combinations(sorted(products), 2))
    assert {(r.a, r.b): r.visitors for r in product_pairs(frame, block).collect()} == want
    both = Counter(want)
    both.update({(b, a): n for (a, b), n in want.items()})
    for p in ("p00", "p01", "p59"):
        order = sorted((-n, b) for (a, b), n in both.items() if a == p)[:10]
        got = sorted((r.rank, r.related_id, r.visitors) for r in related_products(frame, block=block).where(f"product_id = '{p}'").collect())
        assert got == [(i + 1, b, -n) for i, (n, b) in enumerate(order)]


def _line(address, agent, status, second, **over):
    body = dict.fromkeys(FULL_LOG_TEXT_FIELDS, "x") | dict.fromkeys(FULL_LOG_INT_FIELDS, 1)
    body |= {"remote_addr": address, "agent": agent, "status": status, "timestamp": f"2024-05-01T12:00:{second:02}.500"}
    return json.dumps(body | over)


def test_errors_of_visitors_who_share_an_address(spark):
    lines = [_line("1.1.1.1", "a", "500", 1), _line("1.1.1.1", "a", "500", 1), _line("1.1.1.1", "a", "599", 3), _line("2.2.2.2", "a", "503", 9),
             _line("1.1.1.1", "a", "404", 4), _line("1.1.1.1", "a", "5000", 4), _line("1.1.1.1", "a", "500", 5, timestamp="later"), _line(None, "a", "500", 6), _line("1.1.1.1", None, "500", 6), "not json"]
    clicks = [("v1", "1.1.1.1", "a"), ("v1", "1.1.1.1", "a"), ("v1", "2.2.2.2", "a"), ("v2", "1.1.1.1", "a"), ("v3", "1.1.1.1", "b"), ("v4", None, "a"), ("v5", "1.1.1.1", None)]
    found = visitors_hit_by_errors(
        spark.createDataFrame(clicks, "fp_id string, public_ip string, user_agent string"),
        spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], LOG_LINE_SCHEMA))
    at = lambda s: dt.datetime(2024, 5, 1, 12, 0, s)
    assert {tuple(r) for r in found.collect()} == {("v1", 3, at(1), at(9)), ("v2", 2, at(1), at(3))}
