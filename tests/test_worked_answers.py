"""Queries and jobs with answers worked out by hand. All reports are invented for the tests."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import groupby
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.__main__ import main
from keelson.operators import corpus, learning, reports
from keelson.sources.tables import REPORT_COLUMNS, read_reports, read_stored_reports
from keelson.sources.writers import write_by_day

from examples import CATEGORY_LINES, STEM_LINES, VECTOR_LINES, line_table, positions


def _log(spark, rows):
    """Reports given as (time on 2024-04-15, station, mmsi, speed)."""
    values = [(f"2024-04-15 {t}", s, m, "1.0", "50.0", v, "90.0", "90", "0") for t, s, m, v in rows]
    return spark.createDataFrame(values, ", ".join(f"{c} string" for c in REPORT_COLUMNS))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def busy(spark):
    # One vessel sends most rows, repeated many times within one hour.
    repeats = [("08:00:00", "8006", "1", "5.0")] * 200 + [("08:10:00", "10003", "1", "7.0")] * 100
    return _log(spark, repeats + [("09:30:00", "8006", "1", "9.0"), ("08:00:00", "8006", "2", "3.0")])


def test_transitions(busy):
    assert _rows(reports.vessel_station_transitions(busy)) == [("10003", "8006", 1, 1), ("8006", "10003", 1, 1)]


def test_segments(busy):
    got = [(r["mmsi"], r["segment_no"], r["n_positions"], r["n_stations"])
           for r in reports.vessel_track_segments(busy).collect()]
    assert sorted(got) == [("1", 1, 300, 2), ("1", 2, 1, 1), ("2", 1, 1, 1)]


def test_track_length_counts_repeats(busy):
    got = {r["mmsi"]: (r["n_positions"], r["n_legs"], r["track_km"], r["max_leg_km"])
           for r in reports.vessel_daily_track_length(busy).collect()}
    assert got == {"1": (301, 300, 0.0, 0.0), "2": (1, 0, 0.0, None)}


def test_station_pairs(spark):
    log = _log(spark, [("08:00:00", "8006", "1", "2.0"), ("09:00:00", "08006", "1", "4.0"), ("10:00:00", "10003", "1", "6.0"),
                       ("10:00:00", "10001", "1", "99.0"), ("10:00:00", "10003", "2", "50.0")])
    pairs = [(r["mmsi"], r["sog_a"], r["sog_b"]) for r in reports.same_day_station_pairs(log).collect()]
    assert sorted(pairs) == [("1", 2.0, 6.0), ("1", 4.0, 6.0)]
    assert reports.two_station_same_day_speed(log).first()[0] == pytest.approx(4.5)
    overlap = {tuple(r)[:2]: tuple(r)[2:] for r in reports.station_pair_overlap(log).collect()}
    assert overlap == {(8006, 10001): (1, 1), (8006, 10003): (1, 1), (10001, 10003): (1, 1)}


def test_classifier_reports_categories_found_only_in_held_out_documents(spark):
    ids = [str(i) for i in range(40)]
    held = {r[0] for r in spark.createDataFrame([(i,) for i in ids], "d string").where(learning.held_out("d")).collect()}
    # Every document has the term 10, so its profile row meets all of them.
    vectors = line_table(spark, [f"{i} 10:0.5 {20 + int(i) % 3}:0.4" for i in ids])
    qrels = line_table(spark, [f"{'RARE' if i in held else 'MAIN'} {i} 1" for i in ids])
    got = {r["category"]: r for r in learning.category_classifier_training(qrels, vectors).collect()}
    assert held and got.keys() == {"MAIN", "RARE"}
    assert got["RARE"]["threshold"] is None and got["RARE"]["n_assigned"] == len(held)


def test_command_line(spark, scratch):
    _, log = positions(spark, scratch)
    main(["most-tracked-vessel", "--log", log, "--out", f"{scratch}/vessel"])
    assert [r[0] for r in spark.read.text(f"{scratch}/vessel").collect()] == ["[111,4]"]
    main(["dedupe", "--log", log, "--out", f"{scratch}/deduped"])
    assert spark.read.parquet(f"{scratch}/deduped").count() == 9
    for name, lines in (("qrels", CATEGORY_LINES + ["ALONE"]), ("vectors", VECTOR_LINES), ("stems", STEM_LINES)):
        with open(f"{scratch}/{name}.txt", "w") as f:
            f.write("\n".join(lines))
    inputs = [x for n in ("qrels", "vectors", "stems") for x in (f"--{n}", f"{scratch}/{n}.txt")]
    main(["corpus-quarantine", *inputs, "--out", f"{scratch}/bad"])
    assert [(r["line"], r["line_no"]) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [("ALONE", 8)]
    main(["category-model", *inputs[:4], "--out", f"{scratch}/model"])
    assert spark.read.parquet(f"{scratch}/model").count() > 0


def test_reception_range(spark):
    log = _log(spark, [("08:00:00", "8006", "1", "2.0"), ("08:00:00", "08006", "2", "2.0"), ("08:00:00", "7", "2", "2.0")])
    places = spark.createDataFrame([("8006", "2.0", "50.0"), ("7", None, None), ("9", "1", "1")],
                                   "station string, lon string, lat string")
    got = {r["station"]: tuple(r)[1:] for r in reports.station_reception_range(log, places).collect()}
    assert got["7"] == (1, None, None, None) and got["9"] == (0, None, None, None)
    assert got["8006"][0] == 2 and got["8006"][1:] == pytest.approx([71.475] * 3, abs=0.01)  # a degree at 50 north


def test_category_pair_lift(spark):
    lines = ["A 1 1", "A 2 1", "B 1 1", "B 1 1", "B 3 1", "C 4 1"]
    assert _rows(corpus.category_pair_lift(line_table(spark, lines))) == [("A", "B", 1, 1.0, 1.0)]


def test_related_terms(spark):
    vectors = line_table(spark, ["1 10:0.5 9:0.1 8:0.1 9:0.3", "2 10:0.1 9:0.2", "2 9:0.2", "3 7:0.1"])
    stems = line_table(spark, ["trade 10 1", "market 10 1", "bank 9 1"])
    rows = [("10", 1, "market", "9", "bank", 2, 1.0), ("10", 2, "market", "8", None, 1, 0.5),
            ("8", 1, None, "10", "market", 1, 0.5), ("8", 2, None, "9", "bank", 1, 0.5),
            ("9", 1, "bank", "10", "market", 2, 1.0), ("9", 2, "bank", "8", None, 1, 0.5)]
    got = corpus.related_terms(vectors, stems).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == rows
    assert sorted(tuple(r)[:2] for r in corpus.related_terms(vectors, stems, 1).collect()) == [("10", 1), ("8", 1), ("9", 1)]
    assert corpus.related_terms(vectors.limit(0), stems).count() == 0


def test_related_terms_equal_counting_all_pairs(spark):
    """Common and rare terms are counted in blocks of different width; each block must count all documents of its own terms only."""
    random = np.random.default_rng(3)
    docs = {f"d{i}": {str(int(x)) for x in 90 * random.random(int(random.integers(1, 30))) ** 3} for i in range(150)}
    having = {t: {d for d in docs if t in docs[d]} for t in set().union(*docs.values())}
    expected = set()
    for t, own in having.items():
        scores = sorted((-len(own & other) / len(own | other), u, len(own & other)) for u, other in having.items() if u != t and own & other)
        expected |= {(t, rank, u, both) for rank, (_, u, both) in enumerate(scores[:10], 1)}
    lines = [f"{d} " + " ".join(f"{t}:0.5" for t in own) for d, own in docs.items()]
    rows = corpus.related_terms(line_table(spark, lines, "v"), line_table(spark, ["stem 1 1"], "s")).collect()
    assert {(r["term_id"], r["rank"], r["related_term_id"], r["n_both"]) for r in rows} == expected and len(rows) == len(expected)


def test_outages(spark):
    log = _log(spark, [("08:00:00", "8006", "1", "1"), ("09:00:00", "08006", "1", "1"), ("10:00:01", "8006 ", "1", "1"),
                       ("09:00:00", "10003", "1", "1"), ("09:30:00", "10003", "1", "1"), ("09:30:00", "10003", "1", "1")])
    got = [(r["station"], f"{r['start_ts']:%T}", f"{r['end_ts']:%T}", r["n_elsewhere"])
           for r in reports.station_outages(log).collect()]
    assert got == [(8006, "09:00:00", "10:00:01", 2)]  # an hour sharp is no outage
    assert reports.station_outages(log.limit(0)).count() == 0


def test_density_cuts_decimals_as_written(spark):
    at = [("37.05", "-0.5", "1"), ("37.05", "-0.5", "1"), ("37.059", "-0.495", "2"), ("181", "0", "1"), ("-0.005", "0.29", "1")]
    log = spark.createDataFrame([("2024-04-15 08:00:00", "8006", m, x, y, "1", "1", "1", "0") for x, y, m in at],
                                ", ".join(f"{c} string" for c in REPORT_COLUMNS))
    assert _rows(reports.vessel_density_map(log)) == [(-1, 29, 1, 1), (3705, -50, 2, 2)]


def test_vessel_queries_read_the_stored_table(spark, scratch, odd):
    raw, path = read_reports(spark, odd), f"{scratch}/reports"
    write_by_day(reports.type_reports(raw), path)
    stored = read_stored_reports(spark, path)
    for query in (reports.type_reports, reports.vessel_track_segments, reports.same_day_station_pairs,
                  reports.station_daily_traffic, reports.reports_per_vessel):
        assert sorted(map(str, query(stored).collect())) == sorted(map(str, query(raw).collect()))
    day = date(2031, 5, 10)
    one = read_stored_reports(spark, path, [day])
    assert one.count() == reports.type_reports(raw).where(F.col("date") == day).count() > 0
    assert all("date=2031-05-10" in r[0] for r in one.select("_metadata.file_path").distinct().collect())


def _brute_force_rows(typed):
    return [r.asDict() for r in typed.select("mmsi", "ts", "lon", "lat", "speedoverground").collect()
            if r["mmsi"] is not None and r["ts"] and r["speedoverground"] not in (None, 102.3)]


def _valid(r):
    return r["lon"] is not None and r["lat"] is not None and abs(r["lon"]) <= 180 and abs(r["lat"]) <= 90


def _voyages(rows):
    """The voyages of a log, moment by moment."""
    out, vessels = [], {}
    for r in rows:
        vessels.setdefault(r["mmsi"], {}).setdefault(r["ts"], []).append(r)
    for mmsi, moments in vessels.items():
        runs = [(still, [t for t in ts]) for still, ts in groupby(
            sorted(moments), lambda t: all(r["speedoverground"] < 0.5 for r in moments[t]))]
        stops = [i for i, (still, ts) in enumerate(runs) if still and ts[-1] - ts[0] >= timedelta(minutes=30)]

        def place(i):
            at = [r for t in runs[i][1] for r in moments[t] if _valid(r)]
            return tuple(sum(r[c] for r in at) / len(at) if at else None for c in ("lon", "lat"))

        for no, (i, j) in enumerate(zip(stops, stops[1:]), 1):
            top = max(r["speedoverground"] for _, ts in runs[i + 1:j] for t in ts for r in moments[t])
            out.append((mmsi, no, runs[i][1][-1], runs[j][1][0], *place(i), *place(j), top))
    return sorted(out)


def test_voyages(spark, odd, sf0001):
    # An invented vessel rests for 40 minutes, sails with a short rest, and rests across the hour again.
    times = [("08:00:00", 0.1), ("08:40:00", 0.2), ("08:50:00", 9.0), ("09:00:00", 0.0), ("09:10:00", 0.0), ("09:20:00", 12.0),
             ("09:50:00", 0.3), ("10:20:00", 0.4), ("10:20:00", 0.4), ("10:30:00", 8.0)]
    made = _log(spark, [(t, "8006", "1", str(v)) for t, v in times])
    got = reports.vessel_voyages(made).first()
    assert (f"{got['depart_ts']:%T}", f"{got['arrive_ts']:%T}", got["max_sog"]) == ("08:40:00", "09:50:00", 12.0)
    for log in (made, read_reports(spark, odd), read_reports(spark, sf0001)):
        expected = _voyages(_brute_force_rows(reports.type_reports(log)))
        found = _rows(reports.vessel_voyages(log))
        assert [r[:4] for r in found] == [r[:4] for r in expected]
        assert [x for r in found for x in r[4:]] == [x if x is None else pytest.approx(x) for r in expected for x in r[4:]]


def _encounters(rows):
    """Close encounters by comparing every report with those of the next minute."""
    moving = sorted({(r["ts"], r["mmsi"], r["lon"], r["lat"]) for r in rows if _valid(r) and r["speedoverground"] >= 0.5})
    days = {}
    for i, (t, m, x, y) in enumerate(moving):
        for u, n, v, w in moving[i + 1:]:
            if u - t > timedelta(seconds=60):
                break
            a, b = radians(y), radians(w)
            h = sin((b - a) / 2) ** 2 + cos(a) * cos(b) * sin(radians(v - x) / 2) ** 2
            if m != n and (far := 2 * 6371008.8 * asin(sqrt(h))) <= 1852:
                days.setdefault((min(m, n), max(m, n), t.date()), []).append((t, far))
    return sorted((*k, min(v)[0], max(v)[0], min(d for _, d in v)) for k, v in days.items())


def test_close_encounters(spark, odd, sf0001):
    # Invented reports on both sides of the date line, near a pole, and a minute apart.
    at = [("08:00:00", "1", "179.995", "0"), ("08:01:00", "2", "-179.995", "0"), ("08:01:01", "3", "179.995", "0"),
          ("09:00:00", "1", "0", "89.995"), ("09:00:00", "2", "180", "89.995"), ("09:00:00", "2", "180", "89.995")]
    made = spark.createDataFrame([(f"2024-04-15 {t}", "8006", m, x, y, "5", "1", "1", "0") for t, m, x, y in at],
                                 ", ".join(f"{c} string" for c in REPORT_COLUMNS))
    assert [r[:2] for r in _rows(reports.vessel_close_encounters(made))] == [("1", "2"), ("2", "3")]
    for log in (made, read_reports(spark, odd), read_reports(spark, sf0001)):
        expected = _encounters(_brute_force_rows(reports.type_reports(log)))
        found = _rows(reports.vessel_close_encounters(log))
        assert [r[:5] for r in found] == [r[:5] for r in expected]
        assert [r[5] for r in found] == pytest.approx([r[5] for r in expected], abs=0.01)


def test_close_encounters_read_the_log_once(spark, odd):
    plan = reports.vessel_close_encounters(read_reports(spark, odd))._jdf.queryExecution().optimizedPlan().toString()
    assert "speedoverground" not in plan


def test_density_deals_reports_to_more_tasks_as_the_log_grows(spark, odd, monkeypatch):
    monkeypatch.setattr(reports, "REPORTS_AT_ONCE", 1)
    log = read_reports(spark, odd)
    plan = reports.vessel_density_map(log)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and f", {max(8, log.count())}" in plan
