"""Physical plans: no Python UDFs or cartesian products, pushed filters, bounded top-k."""

from __future__ import annotations

import re

import pytest

from keelson.plans import corpus_tables, vessel_log

LAZY = [(m, n) for m in (vessel_log, corpus_tables) for n in dir(m)
        if not n.startswith("_") and callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
        and n not in ("document_kmeans_clusters",)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY, ids=[n for _, n in LAZY])
def test_no_python_or_cartesian(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, name


def test_two_station_speed_has_no_join(spark, sf0001):
    plan = _plan(vessel_log.two_station_same_day_speed(spark, sf0001))
    assert "Join" not in plan


def test_top_k_is_bounded(spark, sf0001):
    for fn in (vessel_log.most_tracked_vessel, vessel_log.top_navigational_statuses, vessel_log.top_tracked_vessels):
        assert "TakeOrderedAndProject" in _plan(fn(spark, sf0001))
    plan = _plan(corpus_tables.top_stems_per_category(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(vessel_log.station_daily_traffic(spark, sf0001))
    assert "ReadSchema: struct<timestamp:string,station:string>" in plan
    plan = _plan(vessel_log.filter_station_reports(spark, sf0001))
    assert "speedoverground" in plan and "heading" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_relevance_reuses_document_pairs(spark, sf0001):
    df = corpus_tables.term_category_relevance(spark, sf0001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") >= 2


def test_stems_are_merged_per_document(spark, sf0001):
    """No task may keep a table of all pairs of documents and stems, or documents and terms."""
    plan = _plan(corpus_tables.category_stem_jaccard(spark, sf0001))
    assert not re.search(r"keys=\[(doc_id#\d+, (stem|term_id)|(stem|term_id)#\d+, doc_id)#", plan)


@pytest.mark.parametrize("name", ["dedupe_ais_reports"])
def test_reports_are_dealt_out_before_repeats_are_dropped(spark, sf0001, name):
    plan = _plan(getattr(vessel_log, name)(spark, sf0001))
    assert "HashAggregate" in plan and plan.rindex("HashAggregate") < plan.rindex("Exchange")
