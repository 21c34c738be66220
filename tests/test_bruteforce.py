"""Queries without expected-result SQL checked against plain-Python brute force over sf0.01."""

import re
from collections import defaultdict
from urllib.parse import unquote_plus

from clickweave import catalog

_BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")


def _decode(text: str) -> str:
    # Percent-decoding with + as space; text with a broken escape is kept as it is.
    if _BAD_ESCAPE.search(text):
        return text
    try:
        return unquote_plus(text, encoding="utf-8", errors="strict")
    except UnicodeDecodeError:
        return text


def _param_map(text):
    if not text:
        return {}
    out = {}
    for part in text.split("&"):
        if "=" in part:
            k, v = part.split("=", 1)
        else:
            k, v = part, ""
        out[_decode(k)] = _decode(v)
    return out


def test_http_param_keys_brute_force(spark, sf001):
    clicks = defaultdict(int)
    values = defaultdict(set)
    for r in catalog.normalize_clicks(spark, sf001).select("http_params").collect():
        for k, v in _param_map(r.http_params).items():
            clicks[k] += 1
            values[k].add(v)
    got = {r.param: (r.clicks, r.distinct_values) for r in catalog.http_param_keys(spark, sf001).collect()}
    assert got == {k: (clicks[k], len(values[k])) for k in clicks}


def test_conformed_maps_brute_force(spark, sf001):
    rows = catalog.conform_click_table(spark, sf001).select("click_id", "http_params", "future_params").collect()
    enriched = {r.click_id: r for r in catalog.enrich_clicks(spark, sf001).select("click_id", "http_params", "future_params").collect()}
    for r in rows:
        src = enriched[r.click_id]
        assert r.http_params == _param_map(src.http_params)
        assert r.future_params == _param_map(src.future_params)


def test_identity_clusters_brute_force(spark, sf001):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_user = defaultdict(set)
    for r in catalog.decode_visitors(spark, sf001).select("fp_id", "username").collect():
        if r.fp_id is None or r.username is None:
            continue
        user = r.username.strip().lower()
        if user:
            by_user[user].add(r.fp_id)
            parent.setdefault(r.fp_id, r.fp_id)
    for fps in by_user.values():
        fps = sorted(fps)
        for other in fps[1:]:
            a, b = find(fps[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for fp in parent:
        groups[find(fp)].append(fp)
    want = {fp: (min(g), len(g)) for g in groups.values() for fp in g}
    got = {r.fp_id: (r.cluster_id, r.cluster_size) for r in catalog.identity_clusters(spark, sf001).collect()}
    assert got == want
