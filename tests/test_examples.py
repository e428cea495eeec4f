"""Worked examples with answers computed by hand, under ANSI mode on and off."""

from __future__ import annotations

import pytest

from examples import (
    CATEGORY_LINES, EXPECTED_QUESTIONS, RELEVANCE_LINES, STEM_LINES, VECTOR_LINES, line_table, positions,
)
from keelson.functions.formatting import bracketed_row
from keelson.operators import corpus, reports
from keelson.plans.tracking_report import vessel_tracking_report


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _lines(df, *cols):
    return [r[0] for r in df.select(bracketed_row(*cols)).collect()]


def test_corpus_example(spark, ansi):
    rel = corpus.term_category_relevance(line_table(spark, CATEGORY_LINES), line_table(spark, VECTOR_LINES),
                                         line_table(spark, STEM_LINES))
    got = {r[0] for r in corpus.relevance_lines(rel).collect()}
    assert got == RELEVANCE_LINES
    assert all(0 < r["jaccard"] <= 1 for r in rel.collect())


def test_bag_and_set_counting_differ_on_repeats(spark):
    # Made-up input: a repeated assignment and a repeated term.
    qrels = line_table(spark, ["C 1 1", "C 1 1"])
    stems = line_table(spark, ["market 10 1.0"])
    once = line_table(spark, ["1 10:0.5"])
    twice = line_table(spark, ["1 10:0.5 10:0.5"])
    assert corpus.term_category_relevance(qrels, once, stems).first()["jaccard"] == 1.0
    assert corpus.term_category_relevance_bag(qrels, once, stems).first()["jaccard"] == 2.0
    assert corpus.term_category_relevance(qrels, twice, stems).first()["jaccard"] == 1.0
    assert corpus.term_category_relevance_bag(qrels, twice, stems).first()["jaccard"] is None


def test_parsing_edge_cases(spark):
    # Made-up lines: padding, tabs, blank, one field, bare colon, zero weight, no weight.
    vectors = line_table(spark, ["1 10:0.5 ", " 2\t11:0 12", "", "7", "7 ", "3 :0.4 13:"])
    rows = {(r["doc_id"], r["position"], r["term_id"]) for r in corpus.parse_term_vectors(vectors).collect()}
    assert rows == {("1", 1, "10"), ("2", 1, "11"), ("2", 2, "12"), ("3", 1, ""), ("3", 2, "13")}
    bad = {(r["line_no"], r["reason"]) for r in corpus.malformed_lines(
        vectors.filter("false"), vectors, vectors.filter("false")).collect()}
    assert bad == {(3, "blank"), (4, "one_field"), (5, "one_field")}
    w = {(r["doc_id"], r["term_id"]): r["weight"] for r in corpus.weighted_term_tokens(vectors).collect()}
    assert w[("1", "10")] == 0.5 and w[("2", "11")] == 0.0 and w[("2", "12")] == 0.0 and w[("3", "13")] == 0.0


def test_positions_example(spark, scratch, ansi):
    raw, _ = positions(spark, scratch)
    assert _lines(reports.station_daily_traffic(raw), "station", "date", "n_positions") == \
        EXPECTED_QUESTIONS["Question1"]
    assert _lines(reports.most_tracked_vessel(raw), "mmsi", "n_positions") == EXPECTED_QUESTIONS["Question2"]
    assert _lines(reports.two_station_same_day_speed(raw), "avg_sog") == EXPECTED_QUESTIONS["Question3"]
    assert _lines(reports.heading_course_gap_by_station(raw), "station", "avg_abs_diff") == \
        EXPECTED_QUESTIONS["Question4"]
    assert _lines(reports.top_navigational_statuses(raw), "status", "n_positions") == \
        EXPECTED_QUESTIONS["Question5"]


def test_two_station_speed_matches_explicit_pairs(spark, scratch):
    raw, _ = positions(spark, scratch)
    pairs = reports.same_day_station_pairs(raw).collect()
    assert len(pairs) == 5
    means = [(p["sog_a"] + p["sog_b"]) / 2 for p in pairs if p["sog_a"] is not None and p["sog_b"] is not None]
    got = reports.two_station_same_day_speed(raw).first()["avg_sog"]
    assert got == pytest.approx(sum(means) / len(means))
    swapped = reports.two_station_same_day_speed(raw, 10003, 8006).first()["avg_sog"]
    assert swapped == pytest.approx(got)
    assert reports.two_station_same_day_speed(raw, 8006, 10001).first()["avg_sog"] is None


def test_tracking_report_rows(spark, scratch):
    raw, _ = positions(spark, scratch)
    rows = vessel_tracking_report(raw).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["question"], r["seq"])):
        got.setdefault(r["question"], []).append(r["line"])
    assert got == EXPECTED_QUESTIONS


def test_wrap_angle_table(spark):
    from pyspark.sql import functions as F

    from keelson.functions.parsing import to_decimal, wrap_angle
    values = ["359.9", "360", "360.5", "361", "511", "720", "720.5", "-400", "abc", None]
    expected = [359.9, 360.0, 360.5, 1.0, 151.0, 0.0, 0.5, -400.0, None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(wrap_angle(to_decimal(F.col("v")))).collect()]
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tracking_report_equals_single_queries(spark, request, folder):
    from keelson.plans import vessel_log
    data_dir = request.getfixturevalue(folder)
    got = {}
    for r in sorted(vessel_log.vessel_tracking_report(spark, data_dir).collect(), key=lambda r: (r[0], r[1])):
        got.setdefault(r["question"], []).append(r["line"])
    single = {
        "Question1": _lines(vessel_log.station_daily_traffic(spark, data_dir), "station", "date", "n_positions"),
        "Question2": _lines(vessel_log.most_tracked_vessel(spark, data_dir), "mmsi", "n_positions"),
        "Question3": _lines(vessel_log.two_station_same_day_speed(spark, data_dir), "avg_sog"),
        "Question4": _lines(vessel_log.heading_course_gap_by_station(spark, data_dir), "station", "avg_abs_diff"),
        "Question5": _lines(vessel_log.top_navigational_statuses(spark, data_dir), "status", "n_positions"),
    }
    assert got.keys() == single.keys()
    for q in single:
        assert len(got[q]) == len(single[q])
        for a, b in zip(got[q], single[q]):
            # Averages may differ in the last digit (summation order); compare numbers by value.
            fa, fb = a.strip("[]").split(","), b.strip("[]").split(",")
            assert len(fa) == len(fb)
            for x, y in zip(fa, fb):
                if x == y:
                    continue
                assert float(x) == pytest.approx(float(y), rel=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_track_length_matches_brute_force(spark, request, folder):
    import math

    from keelson.plans import vessel_log
    data_dir = request.getfixturevalue(folder)
    typed = reports.type_reports(vessel_log.read_reports(spark, data_dir)).select(
        "mmsi", "date", "ts", "station", "lon", "lat").collect()
    rows = [r for r in typed if r["mmsi"] is not None and r["ts"] is not None
            and r["lon"] is not None and r["lat"] is not None]
    rows.sort(key=lambda r: (r["mmsi"], r["ts"], r["station"] is not None, r["station"] or "", r["lon"], r["lat"]))

    def km(a, b):
        p1, p2 = math.radians(a["lat"]), math.radians(b["lat"])
        dp, dl = p2 - p1, math.radians(b["lon"]) - math.radians(a["lon"])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * reports.EARTH_RADIUS_KM * math.asin(math.sqrt(min(h, 1.0)))

    expected = {}
    for i, r in enumerate(rows):
        e = expected.setdefault((r["mmsi"], r["date"]), [0, 0, 0.0, None])
        e[0] += 1
        prev = rows[i - 1] if i > 0 else None
        if prev is not None and prev["mmsi"] == r["mmsi"] and prev["date"] == r["date"]:
            d = km(prev, r)
            e[1] += 1
            e[2] += d
            e[3] = d if e[3] is None else max(e[3], d)
    got = {(r["mmsi"], r["date"]): r for r in vessel_log.vessel_daily_track_length(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (n, legs, total, longest) in expected.items():
        g = got[k]
        assert (g["n_positions"], g["n_legs"]) == (n, legs)
        assert g["track_km"] == pytest.approx(total, rel=1e-9, abs=1e-9)
        assert (g["max_leg_km"] is None) == (longest is None)
        if longest is not None:
            assert g["max_leg_km"] == pytest.approx(longest, rel=1e-9, abs=1e-9)


def test_display_labels(spark, scratch):
    from keelson.functions.formatting import with_labels
    raw, _ = positions(spark, scratch)
    labelled = with_labels(reports.most_tracked_vessel(raw))
    assert labelled.columns == ["Vessel id (mmsi)", "Number of tracked positions"]
