"""Distributed readers for the position log and the corpus line files.

Readers return lazy DataFrames. Raw inputs keep every field as text; typing
happens in the operators, so a bad value never fails a scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Raw columns of the position log, in the log's own order.
REPORT_COLUMNS = [
    "timestamp", "station", "mmsi", "lon", "lat",
    "speedoverground", "courseoverground", "heading", "status",
]
# Typed reports as a table split by day holds them.
STORED_REPORT_SCHEMA = ("timestamp string, ts timestamp_ntz, station string, mmsi string, lon double, lat double, "
                        "speedoverground double, courseoverground double, heading double, status string, date date")
# Raw columns a position log may lack: positions are not used by the vessel questions.
OPTIONAL_COLUMNS = ("lon", "lat")
# Columns of a corpus line table: source file, 1-based line number and the line text.
LINE_COLUMNS = ["file", "line_no", "line"]

AIS_REPORTS = "ais_reports"
AIS_STATIONS = "ais_stations"
TOPIC_QRELS = "topic_qrels"
TERM_VECTORS = "term_vectors"
STEM_DICT = "stem_dict"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one named Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw position reports (all nine fields as text) from a data folder."""
    return read_table(spark, data_dir, AIS_REPORTS).select(*REPORT_COLUMNS)


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus line table (file, line_no, line) from a data folder."""
    return read_table(spark, data_dir, name).select(*LINE_COLUMNS)


def read_position_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a comma-separated position log with a header, whatever its file extension.

    Every field stays text; columns are selected by name, so extra columns
    and any column order are accepted. The position columns lon and lat,
    which no vessel question reads, become NULL when absent; any other
    missing column raises ValueError.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("mode", "PERMISSIVE").csv(path))
    present = set(raw.columns)
    missing = [c for c in REPORT_COLUMNS if c not in present and c not in OPTIONAL_COLUMNS]
    if missing:
        raise ValueError(f"position log {path} lacks columns {missing}")
    return raw.select(*[(F.col(c) if c in present else F.lit(None)).cast("string").alias(c)
                        for c in REPORT_COLUMNS])


def read_plain_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads text files as (file, line_no, line) with line_no NULL, for jobs that only need the lines."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file"),
                                        F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads text files (a file, folder or glob) as (file, line_no, line).

    Line numbers are 1-based within each file. A large file is read as several
    splits in parallel; each line is numbered by its position inside its split
    plus the number of lines in the earlier splits of the same file, so no
    task ever has to see a whole file.
    """
    lines = (spark.read.text(path)
             .select(F.col("value").alias("line"),
                     F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_name").alias("file"),
                     F.col("_metadata.file_block_start").alias("block_start"),
                     F.monotonically_increasing_id().alias("_row_id")))
    blocks = lines.groupBy("file_path", "block_start").agg(
        F.min("_row_id").alias("_first_id"), F.count("*").alias("_n"))
    in_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(in_file), F.lit(0)))
    return (lines.join(blocks, ["file_path", "block_start"])
            .select("file",
                    (F.col("_before") + F.col("_row_id") - F.col("_first_id") + 1)
                    .cast("bigint").alias("line_no"),
                    "line"))


def read_stored_reports(spark: SparkSession, path: str, days: Sequence[date] | None = None) -> DataFrame:
    """Typed reports from a table split by day; with ``days``, the files of other days are not read.

    Every vessel query takes the result in place of the raw log.
    """
    stored = spark.read.schema(STORED_REPORT_SCHEMA).parquet(path)
    return stored if days is None else stored.filter(F.col("date").isin(list(days)))
