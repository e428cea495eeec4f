"""The estimating queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from keelson.operators import corpus, reports
from keelson.plans import corpus_tables, vessel_log


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _within(est, exact, rel):
    return abs(est - exact) <= max(2, rel * exact)


def test_distinct_vessels_estimate(spark, data_dir):
    est = {(r[0], r[1]): (r[2], r[3]) for r in vessel_log.approx_distinct_vessels_per_station_day(spark, data_dir).collect()}
    exact = {(r[0], r[1]): (r[2], r[3]) for r in vessel_log.distinct_vessels_per_station_day(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    ok = [_within(est[k][1], exact[k][1], 0.05) for k in exact]
    assert sum(ok) >= 0.99 * len(ok)
    assert all(_within(est[k][1], exact[k][1], 0.15) for k in exact)
    assert all(est[k][0] == exact[k][0] for k in exact)


def test_speed_quantiles_rank_error(spark, data_dir):
    typed = reports.type_reports(vessel_log.read_reports(spark, data_dir))
    speeds = defaultdict(list)
    for r in typed.select("station", "speedoverground").collect():
        if r[1] is not None:
            speeds[r[0]].append(r[1])
    for r in vessel_log.approx_speed_quantiles_by_station(spark, data_dir).collect():
        values = sorted(speeds.get(r["station"], []))
        assert r["n_speed"] == len(values)
        if not values:
            assert r["sog_p50"] is None and r["sog_p90"] is None
            continue
        for q, v in ((0.5, r["sog_p50"]), (0.9, r["sog_p90"])):
            below = bisect.bisect_left(values, v) / len(values)
            at_most = bisect.bisect_right(values, v) / len(values)
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_top_vessels_bounds(spark, data_dir):
    counts = {r[0]: r[1] for r in vessel_log.reports_per_vessel(spark, data_dir).collect() if r[0] is not None}
    n = sum(counts.values())
    eps = 0.001 * n
    ranked = sorted(counts.values(), reverse=True)
    c10 = ranked[min(9, len(ranked) - 1)]
    got = vessel_log.approx_top_vessels(spark, data_dir).collect()
    returned = {r["mmsi"]: r["n_positions_est"] for r in got}
    assert len(got) <= 10
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for m, c in counts.items():
        if c > c10 + 2 * eps:
            assert m in returned
    for m, est in returned.items():
        assert counts[m] >= c10 - 2 * eps and abs(est - counts[m]) <= eps


def test_term_category_jaccard_estimate(spark, data_dir):
    exact = {(r[0], r[1], r[2]): r for r in corpus_tables.term_category_relevance(spark, data_dir).collect()}
    got = corpus_tables.approx_term_category_jaccard(spark, data_dir).collect()
    keys = {(r[0], r[1], r[2]) for r in got}
    assert len(keys) == len(got)
    for k, r in exact.items():
        if r["jaccard"] >= 0.2:
            assert k in keys
    errors = [abs(r["jaccard_est"] - exact[(r[0], r[1], r[2])]["jaccard"]) for r in got]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(0 <= r["jaccard_est"] <= 1 for r in got)


def test_distinct_terms_estimate(spark, data_dir):
    exact = {r["category"]: r for r in corpus_tables.category_profile(spark, data_dir).collect()}
    got = {r["category"]: r for r in corpus_tables.approx_distinct_terms_per_category(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(got[c]["n_docs"] == exact[c]["n_docs"] for c in got)
    ok = [_within(got[c]["n_terms_est"], exact[c]["n_terms"], 0.05) for c in got]
    assert sum(ok) >= 0.99 * len(ok)
    assert all(_within(got[c]["n_terms_est"], exact[c]["n_terms"], 0.15) for c in got)


def test_relevance_properties(spark, sf001):
    rel = corpus_tables.term_category_relevance(spark, sf001).collect()
    assert all(0 < r["jaccard"] <= 1 for r in rel)
    q = vessel_log.read_reports(spark, sf001).count()
    for fn in (vessel_log.station_daily_traffic, vessel_log.reports_per_vessel, vessel_log.reports_per_status):
        assert sum(r["n_positions"] for r in fn(spark, sf001).collect()) == q
    again = corpus.term_category_relevance(
        *(t.repartition(7) for t in (corpus_tables._qrels(spark, sf001), corpus_tables._vectors(spark, sf001),
                                     corpus_tables._stems(spark, sf001)))).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rel))
