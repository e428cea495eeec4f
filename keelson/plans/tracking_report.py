"""The five vessel questions answered from one read of the position log.

One grouping-sets aggregate computes every question's groups in a single
scan: (station, day) counts, per-vessel counts, per-status counts, per-station
angle-gap sums and per vessel-day speed sums for the two-station mean. Each
answer is then a small slice of that aggregate, so the log is read once
however many answers are produced, and only aggregated rows are ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.formatting import bracketed_row
from keelson.functions.parsing import to_integer, wrap_angle
from keelson.operators.reports import STATION_A, STATION_B, pair_weighted_mean, type_reports
from keelson.plans.storage import checkpointed, ensure_absent
from keelson.sources.tables import read_position_csv
from keelson.sources.writers import write_lines

QUESTIONS = ["Question1", "Question2", "Question3", "Question4", "Question5"]

# grouping_id() of each grouping set over (station, date, mmsi, status):
# bit i is set when the i-th column is aggregated away.
_STATION_DAY = 0b0011
_VESSEL = 0b1101
_VESSEL_DAY = 0b1001
_STATION = 0b0111
_STATUS = 0b1110


def grouped_log(raw: DataFrame, a: int = STATION_A, b: int = STATION_B) -> DataFrame:
    """The single aggregate behind all five answers.

    Per-row inputs (station-matched speeds, the angle gap) are computed once
    in a projection, so the grouping-sets aggregate only reads plain columns.
    """
    typed = type_reports(raw)
    station_no = to_integer("station")
    sog = F.col("speedoverground")
    gap = F.abs(wrap_angle("heading") - wrap_angle("courseoverground"))
    inputs = typed.select("station", "date", "mmsi", "status",
                          F.when(station_no == a, sog).alias("sog_a"),
                          F.when(station_no == b, sog).alias("sog_b"), gap.alias("gap"))
    sets = [["station", "date"], ["mmsi"], ["mmsi", "date"], ["station"], ["status"]]
    return inputs.groupingSets(sets, "station", "date", "mmsi", "status").agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("n"),
        F.count("sog_a").alias("n_a"), F.sum("sog_a").alias("s_a"),
        F.count("sog_b").alias("n_b"), F.sum("sog_b").alias("s_b"),
        F.sum("gap").alias("gap_sum"), F.count("gap").alias("gap_n"),
    )


def _numbered(df: DataFrame, question: str, order: list[Column], values: list[Column | str],
              limit: int | None = None) -> DataFrame:
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    seq = F.row_number().over(Window.orderBy(*order)).cast("int")
    return df.select(F.lit(question).alias("question"), seq.alias("seq"),
                     bracketed_row(*values).alias("line"))


def answers(grouped: DataFrame) -> dict[str, DataFrame]:
    """Each question's (question, seq, line) rows, from the grouped log."""
    g = F.col("gid")
    q1 = grouped.filter(g == _STATION_DAY)
    q2 = grouped.filter(g == _VESSEL)
    days = grouped.filter((g == _VESSEL_DAY) & F.col("mmsi").isNotNull() & F.col("date").isNotNull())
    num, den = pair_weighted_mean(F.col("n_a"), F.col("s_a"), F.col("n_b"), F.col("s_b"))
    q3 = days.agg((F.sum(num) / F.sum(F.when(den > 0, den))).alias("avg_sog"))
    q4 = grouped.filter(g == _STATION).select("station", (F.col("gap_sum") / F.col("gap_n")).alias("avg"))
    q5 = grouped.filter(g == _STATUS)
    by_count = [F.desc("n")]
    return {
        "Question1": _numbered(q1, "Question1", [F.asc_nulls_first("date"), F.asc_nulls_first("station")],
                               ["station", "date", "n"]),
        "Question2": _numbered(q2, "Question2", by_count + [F.asc_nulls_first("mmsi")], ["mmsi", "n"], 1),
        "Question3": _numbered(q3, "Question3", [F.col("avg_sog")], ["avg_sog"]),
        "Question4": _numbered(q4, "Question4", [F.desc_nulls_last("avg"), F.asc_nulls_first("station")],
                               ["station", "avg"]),
        "Question5": _numbered(q5, "Question5", by_count + [F.asc_nulls_first("status")], ["status", "n"], 3),
    }


def vessel_tracking_report(raw: DataFrame) -> DataFrame:
    """All five answers as (question, seq, line) rows from one scan of the log.

    The grouped aggregate is materialised once (a reliable checkpoint) and
    the five answers are read from it; left lazy, column pruning would trim
    each answer's branch differently and the log would be scanned five times.
    """
    grouped = checkpointed(raw.sparkSession, grouped_log(raw))
    parts = list(answers(grouped).values())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_vessel_tracking_report(spark: SparkSession, log_path: str, out_dir: str,
                               raw: DataFrame | None = None) -> None:
    """Reads a CSV position log once and writes Question1..Question5 under ``out_dir``.

    Fails before writing anything if any of the five folders exists. The
    grouped aggregate is materialised once, as a reliable checkpoint in the
    session's checkpoint folder, and each answer is written from it.
    """
    targets = {q: f"{out_dir.rstrip('/')}/{q}" for q in QUESTIONS}
    ensure_absent(spark, list(targets.values()))
    log = raw if raw is not None else read_position_csv(spark, log_path)
    grouped = checkpointed(spark, grouped_log(log))
    for q, df in answers(grouped).items():
        write_lines(df.orderBy("seq").coalesce(1), targets[q])
