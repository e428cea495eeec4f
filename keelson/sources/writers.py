"""Distributed writers for text reports and tables.

Text outputs fail when the target folder already exists (nothing is written
then), matching the behaviour of a job that must never overwrite results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.formatting import bracketed_row


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Writes one text line per row into part files of a new folder."""
    lines.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path)


def write_bracketed(rows: DataFrame, path: str, columns: Sequence[str],
                    order: Sequence[Column] | None = None) -> None:
    """Writes rows as '[v1,v2,...]' lines (NULL as null) into a new folder.

    With ``order`` the rows are globally sorted first, so reading the part
    files in name order gives the lines in that order.
    """
    rendered = rows
    if order:
        rendered = rendered.orderBy(*order)
    write_lines(rendered.select(bracketed_row(*columns).alias("line")), path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes a DataFrame as a Parquet table."""
    df.write.mode(mode).parquet(path)


def write_by_day(reports: DataFrame, path: str) -> None:
    """Writes typed reports as a Parquet table split by ``date``.

    Rows of a day are brought together first, a busy day into several tasks, so
    that a day has few files of even size.
    """
    reports.hint("rebalance", F.col("date")).write.mode("errorifexists").partitionBy("date").parquet(path)
