"""End-to-end jobs that read raw inputs from paths and write their results.

Every job takes its input and output locations as arguments, refuses to
write into an existing output location, and writes with Spark's
distributed writers. Raw position logs are CSV with a header (``fmt='csv'``)
or Parquet with the same nine text columns. Questions about the log also take
the table that the ingest job stored (``fmt='stored'``), which is typed already and
split by day. Corpus inputs are whitespace-separated text files (``fmt='text'``) or Parquet line tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.parsing import to_report_date
from keelson.operators import corpus, learning, reports
from keelson.plans.storage import checkpointed, ensure_absent
from keelson.sources.tables import (LINE_COLUMNS, REPORT_COLUMNS, read_line_files, read_plain_lines, read_position_csv,
                                    read_stored_reports)
from keelson.sources.writers import write_bracketed, write_by_day, write_lines, write_table


def read_log(spark: SparkSession, path: str, fmt: str = "csv", days: Sequence[date] | None = None) -> DataFrame:
    """The position log at ``path``: a raw one, or with ``fmt='stored'`` the typed table that ``run_ingest`` wrote.

    With ``days``, only reports of those days. A stored table then isn't read beyond their files.
    """
    if fmt == "stored":
        return read_stored_reports(spark, path, days)
    log = read_position_csv(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path).select(*REPORT_COLUMNS)
    return log if days is None else log.filter(to_report_date("timestamp").isin(list(days)))


def read_corpus(spark: SparkSession, path: str, fmt: str = "text", numbered: bool = False) -> DataFrame:
    """A corpus input at ``path`` as a line table (file, line_no, line).

    Numbering the lines of text files shuffles them, so only jobs that report
    line numbers ask for it; others get NULL.
    """
    if fmt == "text":
        return read_line_files(spark, path) if numbered else read_plain_lines(spark, path)
    return spark.read.format(fmt).load(path).select(*LINE_COLUMNS)


# --------------------------------------------------------------- vessels

def run_ingest(spark: SparkSession, log_path: str, reports_out: str, quarantine_out: str,
               fmt: str = "csv") -> None:
    """Writes the typed reports, split by day, and, apart from them, the quarantined rows."""
    ensure_absent(spark, [reports_out, quarantine_out])
    raw = read_log(spark, log_path, fmt)
    write_by_day(reports.type_reports(raw), reports_out)
    write_table(reports.quarantine_reports(raw), quarantine_out)


def run_dedupe(spark: SparkSession, log_path: str, out: str, fmt: str = "csv",
               days: Sequence[date] | None = None) -> None:
    """Writes one row per distinct raw report as a table."""
    ensure_absent(spark, [out])
    write_table(reports.dedupe_reports(read_log(spark, log_path, fmt, days)), out)


def run_station_daily_traffic(spark: SparkSession, log_path: str, out: str, fmt: str = "csv",
                              days: Sequence[date] | None = None) -> None:
    """Writes '[station,yyyy-MM-dd,n]' lines, earliest day first, into a new folder."""
    ensure_absent(spark, [out])
    result = reports.station_daily_traffic(read_log(spark, log_path, fmt, days))
    write_bracketed(result.coalesce(1), out, ["station", "date", "n_positions"],
                    [F.asc_nulls_first("date"), F.asc_nulls_first("station")])


def run_most_tracked_vessel(spark: SparkSession, log_path: str, out: str, fmt: str = "csv",
                            days: Sequence[date] | None = None) -> None:
    """Writes the '[mmsi,n]' line of the most tracked vessel into a new folder."""
    ensure_absent(spark, [out])
    write_bracketed(reports.most_tracked_vessel(read_log(spark, log_path, fmt, days)), out, ["mmsi", "n_positions"])


def run_two_station_same_day_speed(spark: SparkSession, log_path: str, out: str, fmt: str = "csv",
                                   days: Sequence[date] | None = None) -> None:
    """Writes '[value]' or '[null]' into a new folder."""
    ensure_absent(spark, [out])
    write_bracketed(reports.two_station_same_day_speed(read_log(spark, log_path, fmt, days)), out, ["avg_sog"])


def run_heading_course_gap(spark: SparkSession, log_path: str, out: str, fmt: str = "csv",
                           days: Sequence[date] | None = None) -> None:
    """Writes '[station,value]' lines, largest gap first, into a new folder."""
    ensure_absent(spark, [out])
    result = reports.heading_course_gap_by_station(read_log(spark, log_path, fmt, days))
    write_bracketed(result.coalesce(1), out, ["station", "avg_abs_diff"],
                    [F.desc_nulls_last("avg_abs_diff"), F.asc_nulls_first("station")])


def run_top_navigational_statuses(spark: SparkSession, log_path: str, out: str, fmt: str = "csv",
                                  days: Sequence[date] | None = None) -> None:
    """Writes '[status,n]' lines of the three most frequent statuses into a new folder."""
    ensure_absent(spark, [out])
    result = reports.top_navigational_statuses(read_log(spark, log_path, fmt, days))
    write_bracketed(result.coalesce(1), out, ["status", "n_positions"], [F.asc("rank")])


# ---------------------------------------------------------------- corpus

def run_term_category_relevance(spark: SparkSession, qrels_path: str, vectors_path: str,
                                stems_path: str, out: str, fmt: str = "text") -> dict[str, int]:
    """Writes '<category> ; <stem> ; <score>' lines into a new folder.

    Fails before reading anything if ``out`` exists. Returns the number of
    skipped (fewer than two fields) lines per input.
    """
    ensure_absent(spark, [out])
    # Each input is parsed once, into a stored table with NULLs for the skipped lines.
    assignments = checkpointed(spark, corpus.parsed_or_null(read_corpus(spark, qrels_path, fmt), category=0, doc_id=1))
    lists = corpus.store_term_lists(read_corpus(spark, vectors_path, fmt))
    stems = checkpointed(spark, corpus.parsed_or_null(read_corpus(spark, stems_path, fmt), stem=0, term_id=1))
    relevance = corpus.relevance_of_lists(assignments.dropna().distinct(), lists, stems.dropna().distinct())
    write_lines(corpus.relevance_lines(relevance), out)
    return {corpus.TOPIC_QRELS: assignments.filter("doc_id is null").count(),
            corpus.TERM_VECTORS: lists.filter("doc_id is null").count(),
            corpus.STEM_DICT: stems.filter("term_id is null").count()}


def run_corpus_quarantine(spark: SparkSession, qrels_path: str, vectors_path: str, stems_path: str,
                          out: str, fmt: str = "text") -> None:
    """Writes the corpus lines that cannot be parsed, with the reason, into a new folder."""
    ensure_absent(spark, [out])
    bad = corpus.malformed_lines(*(read_corpus(spark, path, fmt, numbered=True)
                                   for path in (qrels_path, vectors_path, stems_path)))
    write_table(bad, out)


def run_naive_bayes_model(spark: SparkSession, qrels_path: str, vectors_path: str, out: str,
                          fmt: str = "text") -> None:
    """Fits the naive Bayes category model and stores it as a table."""
    ensure_absent(spark, [out])
    model = learning.naive_bayes_category_model(read_corpus(spark, qrels_path, fmt),
                                                read_corpus(spark, vectors_path, fmt))
    write_table(model, out)
