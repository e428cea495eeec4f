"""Column expressions that render result rows as text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bracketed_row(*cols: Column | str) -> Column:
    """Renders values as '[v1,v2,...]': NULL as null, dates as yyyy-MM-dd.

    Numbers print as the JVM prints them (90.0, 16.666666666666668, 1.0E-4),
    which is Spark's own cast to string. Each field is coalesced before joining
    because ``concat_ws`` would otherwise skip NULLs silently.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def relevance_line(category: Column | str, stem: Column | str, score: Column | str,
                   sep: str = " ; ") -> Column:
    """Renders '<category> ; <stem> ; <score>' with the score printed as a JVM float."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in (category, stem, score)]
    return F.concat_ws(sep, *parts)


# Display labels of the vessel report columns, as printed in report headers.
REPORT_LABELS = {
    "mmsi": "Vessel id (mmsi)",
    "n_positions": "Number of tracked positions",
    "avg_sog": "Average SOG",
    "avg_abs_diff": "Average Absolute Per Station",
}


def with_labels(df, labels: dict[str, str] | None = None):
    """Renames result columns to display labels (only those present)."""
    mapping = {k: v for k, v in (labels or REPORT_LABELS).items() if k in df.columns}
    return df.withColumnsRenamed(mapping)
