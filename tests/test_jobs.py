"""File-to-file jobs, readers and writers."""

from __future__ import annotations

import glob
import os
from datetime import date

import pytest

from examples import CATEGORY_LINES, EXPECTED_QUESTIONS, RELEVANCE_LINES, STEM_LINES, VECTOR_LINES, positions
from keelson.__main__ import main
from keelson.operators import corpus
from keelson.plans import corpus_tables, jobs
from keelson.plans.tracking_report import QUESTIONS, run_vessel_tracking_report
from keelson.sources.tables import read_line_files, read_position_csv


def _read_text(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as f:
            lines.extend(line.rstrip("\n") for line in f)
    return lines


def _write(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_tracking_report_folders(spark, scratch):
    _, csv = positions(spark, scratch)
    out = os.path.join(scratch, "answers")
    run_vessel_tracking_report(spark, csv, out)
    for q in QUESTIONS:
        assert _read_text(os.path.join(out, q)) == EXPECTED_QUESTIONS[q]
    with pytest.raises(FileExistsError):
        run_vessel_tracking_report(spark, csv, out)


def test_tracking_report_refuses_partial_existing_output(spark, scratch):
    _, csv = positions(spark, scratch)
    out = os.path.join(scratch, "answers")
    os.makedirs(os.path.join(out, "Question4"))
    with pytest.raises(FileExistsError):
        run_vessel_tracking_report(spark, csv, out)
    assert not os.path.exists(os.path.join(out, "Question1"))


def test_single_question_jobs(spark, scratch):
    _, csv = positions(spark, scratch)
    runs = {"Question1": jobs.run_station_daily_traffic, "Question2": jobs.run_most_tracked_vessel,
            "Question3": jobs.run_two_station_same_day_speed, "Question4": jobs.run_heading_course_gap,
            "Question5": jobs.run_top_navigational_statuses}
    for q, run in runs.items():
        out = os.path.join(scratch, q)
        run(spark, csv, out)
        assert _read_text(out) == EXPECTED_QUESTIONS[q]


def test_relevance_job_round_trip(spark, scratch):
    qrels = _write(os.path.join(scratch, "topics.qrels"), CATEGORY_LINES + ["", "LONE"])
    vectors = _write(os.path.join(scratch, "vectors.dat"), VECTOR_LINES + ["9 "])
    stems = _write(os.path.join(scratch, "stems.txt"), STEM_LINES)
    out = os.path.join(scratch, "relevance")
    skipped = jobs.run_term_category_relevance(spark, qrels, vectors, stems, out)
    assert skipped == {"topic_qrels": 2, "term_vectors": 1, "stem_dict": 0}

    def parsed(line):
        c, s, score = line.split(" ; ")
        return c, s, float(score)
    assert sorted(map(parsed, _read_text(out))) == sorted(map(parsed, RELEVANCE_LINES))
    with pytest.raises(FileExistsError):
        jobs.run_term_category_relevance(spark, qrels, vectors, stems, out)


def test_line_numbers_across_splits(spark, scratch):
    a = _write(os.path.join(scratch, "a.txt"), [f"line {i} of a" for i in range(1, 301)])
    _write(os.path.join(scratch, "b.txt"), [f"line {i} of b" for i in range(1, 51)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        rows = read_line_files(spark, os.path.join(scratch, "*.txt")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 350
    for r in rows:
        assert r["line"] == f"line {r['line_no']} of {r['file'][0]}"
    assert os.path.basename(a) in {r["file"] for r in rows}


def test_csv_reader_by_name(spark, scratch):
    path = _write(os.path.join(scratch, "log.csv"), [
        "status,extra,heading,courseoverground,speedoverground,lat,lon,mmsi,station,timestamp",
        "0,x,10,20.5,3.5,37.1,23.2,00123,08006 ,2031-05-08 10:00:00",
    ])
    row = read_position_csv(spark, path).first()
    assert row["station"] == "08006 " and row["mmsi"] == "00123" and row["lon"] == "23.2"
    bad = _write(os.path.join(scratch, "bad.csv"), ["timestamp,mmsi", "2031-05-08 10:00:00,1"])
    with pytest.raises(ValueError):
        read_position_csv(spark, bad)


def test_ingest_and_quarantine_tables(spark, scratch):
    _, csv = positions(spark, scratch)
    typed_out, bad_out = os.path.join(scratch, "typed"), os.path.join(scratch, "bad")
    jobs.run_ingest(spark, csv, typed_out, bad_out)
    assert spark.read.parquet(typed_out).count() == 9
    bad = spark.read.parquet(bad_out).collect()
    assert [r["reasons"] for r in bad] == [["timestamp", "courseoverground"]]


def test_questions_from_the_stored_log(spark, scratch):
    _, csv = positions(spark, scratch)
    typed = os.path.join(scratch, "typed")
    jobs.run_ingest(spark, csv, typed, os.path.join(scratch, "bad"))
    out = os.path.join(scratch, "all")
    main(["station-daily-traffic", "--log", typed, "--format", "stored", "--out", out])
    assert _read_text(out) == EXPECTED_QUESTIONS["Question1"]
    day = next(line.split(",")[1] for line in EXPECTED_QUESTIONS["Question1"] if "null" not in line)
    for fmt, log in (("stored", typed), ("csv", csv)):
        out = os.path.join(scratch, fmt)
        main(["station-daily-traffic", "--log", log, "--format", fmt, "--days", day, "--out", out])
        assert _read_text(out) == [line for line in EXPECTED_QUESTIONS["Question1"] if day in line]
        main(["tracking-report", "--log", log, "--format", fmt, "--days", day, "--out", os.path.join(scratch, fmt + "5")])
        assert _read_text(os.path.join(scratch, fmt + "5", "Question1")) == _read_text(out)
    plan = jobs.read_log(spark, typed, "stored", [date.fromisoformat(day)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_relevance_reads_the_vector_text_once(spark, sf0001):
    vectors = corpus_tables._vectors(spark, sf0001)
    stored = corpus.store_term_lists(vectors)
    result = corpus.relevance_of_lists(corpus.doc_categories(corpus_tables._qrels(spark, sf0001)), stored,
                                       corpus.stem_pairs(corpus_tables._stems(spark, sf0001)))
    assert "term_vectors" not in result._jdf.queryExecution().optimizedPlan().toString()
    assert not any("term_vectors" in f for f in result.inputFiles())
