"""Command-line entry point for the file-to-file jobs (use with spark-submit or python -m keelson).

Examples:
    python -m keelson tracking-report --log reports.csv --out answers/
    python -m keelson relevance --qrels topics/ --vectors vectors/ --stems stems.txt --out relevance/
    python -m keelson ingest --log reports.csv --reports typed/ --quarantine bad/
    python -m keelson most-tracked-vessel --log reports.csv --out answer/
    python -m keelson most-tracked-vessel --log typed/ --format stored --days 2031-05-08 --out answer/
"""

from __future__ import annotations

import argparse
import json
from datetime import date

from pyspark.sql import SparkSession

from keelson.plans import jobs
from keelson.plans.tracking_report import run_vessel_tracking_report


#: Jobs that read one position log and write one folder.
LOG_JOBS = {
    "station-daily-traffic": jobs.run_station_daily_traffic, "most-tracked-vessel": jobs.run_most_tracked_vessel,
    "two-station-speed": jobs.run_two_station_same_day_speed, "heading-course-gap": jobs.run_heading_course_gap,
    "top-statuses": jobs.run_top_navigational_statuses, "dedupe": jobs.run_dedupe,
}


def _add_log_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--format", default="csv", help="csv (with header), parquet, or stored (reports that ingest wrote)")
    parser.add_argument("--days", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD", help="only reports of these days")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keelson")
    sub = parser.add_subparsers(dest="job", required=True)

    report = sub.add_parser("tracking-report", help="the five vessel questions, one folder each")
    report.add_argument("--log", required=True)
    report.add_argument("--out", required=True)
    _add_log_options(report)

    relevance = sub.add_parser("relevance", help="term/category Jaccard relevance as text lines")
    for name in ("qrels", "vectors", "stems", "out"):
        relevance.add_argument(f"--{name}", required=True)
    relevance.add_argument("--format", default="text", help="text (line files) or parquet (line tables)")

    ingest = sub.add_parser("ingest", help="typed reports and quarantined rows as tables")
    for name in ("log", "reports", "quarantine"):
        ingest.add_argument(f"--{name}", required=True)
    ingest.add_argument("--format", default="csv", help="csv (with header) or parquet")

    for name, job in LOG_JOBS.items():
        single = sub.add_parser(name, help=(job.__doc__ or "").splitlines()[0])
        single.add_argument("--log", required=True)
        single.add_argument("--out", required=True)
        _add_log_options(single)

    quarantine = sub.add_parser("corpus-quarantine", help="corpus lines that can't be parsed, as a table")
    for name in ("qrels", "vectors", "stems", "out"):
        quarantine.add_argument(f"--{name}", required=True)
    model = sub.add_parser("category-model", help="the naive Bayes category model, as a table")
    for name in ("qrels", "vectors", "out"):
        model.add_argument(f"--{name}", required=True)
    for corpus_job in (quarantine, model):
        corpus_job.add_argument("--format", default="text", help="text (line files) or parquet (line tables)")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"keelson-{args.job}").getOrCreate()
    if args.job == "tracking-report":
        run_vessel_tracking_report(spark, args.log, args.out, jobs.read_log(spark, args.log, args.format, args.days))
    elif args.job == "relevance":
        skipped = jobs.run_term_category_relevance(spark, args.qrels, args.vectors, args.stems, args.out,
                                                   args.format)
        print(json.dumps({"skipped_lines": skipped}))
    elif args.job == "ingest":
        jobs.run_ingest(spark, args.log, args.reports, args.quarantine, args.format)
    elif args.job == "corpus-quarantine":
        jobs.run_corpus_quarantine(spark, args.qrels, args.vectors, args.stems, args.out, args.format)
    elif args.job == "category-model":
        jobs.run_naive_bayes_model(spark, args.qrels, args.vectors, args.out, args.format)
    else:
        LOG_JOBS[args.job](spark, args.log, args.out, args.format, args.days)


if __name__ == "__main__":
    main()
