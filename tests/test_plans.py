"""Plan checks: batch jobs stay JVM-side, and scans read only what they need."""

import inspect

import pytest

from clickweave import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
SLOW = {"daily_incremental_enrich", "identity_clusters", "visitor_latest_profile"}
NAMES = sorted(
    n for n, f in inspect.getmembers(catalog, inspect.isfunction)
    if f.__module__ == catalog.__name__ and not n.startswith("_") and n != "table_path" and n not in SLOW
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_in_batch_plans(spark, sf0001, name):
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan[:2000]


def test_topic_filter_and_pruning_reach_the_scan(spark, sf0001):
    plan = _plan(catalog.decode_clicks(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "topic#" in scan and "msg_key" not in scan
    assert "PushedFilters: [In(topic" in scan or "PushedFilters: [IsNotNull(topic), In(topic" in scan


def test_one_json_parse_per_message(spark, sf0001):
    plan = _plan(catalog.decode_clicks(spark, sf0001))
    assert plan.count("from_json(") == 1


def test_texts_are_not_read_from_variants(spark, sf0001):
    assert "variant_get(" not in _plan(catalog.decode_clicks(spark, sf0001))
