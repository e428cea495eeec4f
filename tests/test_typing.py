"""Typing rules of the raw position log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keelson.functions.parsing import to_decimal, to_integer, to_report_date, to_report_ts
from keelson.operators import reports


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_timestamps(spark):
    values = ["2031-05-08 13:25:08", "2031-05-08T01:50:04", "2031-05-08 13:25:08.592", " 2031-05-09 ",
              "2031-02-30 10:15:00", "14/05/2031 09:12:44", "N/A", "0", "timestamp", None,
              "2031-05-08Tjunk", "2031-05-08 25:00:00"]
    dates = _apply(spark, to_report_date, values)
    assert dates == [dt.date(2031, 5, 8), dt.date(2031, 5, 8), dt.date(2031, 5, 8), dt.date(2031, 5, 9),
                     None, None, None, None, None, None, dt.date(2031, 5, 8), dt.date(2031, 5, 8)]
    ts = _apply(spark, to_report_ts, values)
    assert ts[0] == dt.datetime(2031, 5, 8, 13, 25, 8)
    assert ts[1] == dt.datetime(2031, 5, 8, 1, 50, 4)
    assert ts[2] == dt.datetime(2031, 5, 8, 13, 25, 8, 592000)
    assert ts[3:] == [None] * 9


def test_numbers(spark):
    values = ["12.3", "123.0", "-0.5", " 7 ", "n/a", "", "1e5", "102.3", None, ".5", "+3"]
    assert _apply(spark, to_decimal, values) == [12.3, 123.0, -0.5, 7.0, None, None, None, 102.3, None, 0.5, 3.0]
    ints = ["8006", "08006", "10003 ", "8006.7", "abc", None, "\t15"]
    assert _apply(spark, to_integer, ints) == [8006, 8006, 10003, None, None, None, 15]


def test_quarantine_reasons(spark):
    # Made-up reports with untypeable fields.
    rows = [("bad", "x1", "1", "n/a", "1.0", "1.0", "1.0", "1.0", "0"),
            ("2031-05-08 00:00:00", "8006", "1", "1.0", "1.0", "1.0", None, "511", "abc"),
            ("2031-05-08 00:00:00", None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in reports.REPORT_COLUMNS))
    got = [r["reasons"] for r in reports.quarantine_reports(df).collect()]
    assert sorted(got) == sorted([["timestamp", "station", "lon"], ["status"]])


def test_hour_truncation_ignores_session_zone(spark):
    from keelson.functions.parsing import truncate_to_hour
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            # 02:30 on this day does not exist in New York (daylight-saving gap).
            df = spark.sql("SELECT CAST('2031-03-09 02:30:00' AS TIMESTAMP_NTZ) AS t")
            assert df.select(truncate_to_hour("t")).first()[0] == dt.datetime(2031, 3, 9, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
