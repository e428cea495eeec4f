"""Merging batches of position-log rows into stored tables.

Both merges are idempotent per batch id: the store's commit log records each
merged batch, and merging a committed batch again does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.reports import DECIMAL_FIELDS, type_reports
from keelson.plans.state import VersionedStore, added_up
from keelson.sources.tables import REPORT_COLUMNS

STATION_DAY_SCHEMA = "station string, date date, n_positions bigint"
STATION_DAY = ["station", "date"]
STORED_REPORT_COLUMNS = [
    "timestamp", "ts", "date", "station", "mmsi", "lon", "lat",
    "speedoverground", "courseoverground", "heading", "status",
]
_RAW_KEEP = [f"raw_{c}" for c in DECIMAL_FIELDS]
STORED_REPORTS_SCHEMA = (
    "timestamp string, ts timestamp_ntz, date date, station string, mmsi string, lon double, "
    "lat double, speedoverground double, courseoverground double, heading double, status string, "
    + ", ".join(f"{c} string" for c in _RAW_KEEP)
)


def station_day_counts(raw: DataFrame) -> DataFrame:
    """Unordered (station, date, n_positions) of a batch of raw rows."""
    return type_reports(raw).groupBy("station", "date").agg(F.count("*").alias("n_positions"))


def merge_station_day_counts(spark: SparkSession, root: str, batch_id: str, raw: DataFrame) -> bool:
    """Adds a batch's per-(station, day) counts to the stored table under ``root``.

    Existing keys are summed, new keys inserted (NULL keys are ordinary
    keys). Returns False, changing nothing, if the batch was merged before.
    """
    store = VersionedStore(spark, root)
    if store.has_batch(batch_id):
        return False
    version = store.last_version() + 1
    counts = added_up(stored_station_day_counts(spark, root), station_day_counts(raw), STATION_DAY, "n_positions")
    store.upsert("counts", version, counts, STATION_DAY)
    store.commit(version, batch_id)
    return True


def stored_station_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored per-(station, day) counts as of the last merged batch."""
    return VersionedStore(spark, root).current("counts", STATION_DAY_SCHEMA, STATION_DAY)


def append_reports_dedup(spark: SparkSession, root: str, batch_id: str, raw: DataFrame) -> bool:
    """Appends a batch's unseen rows, typed, to the stored report table under ``root``.

    A row is skipped when a row with identical raw text in all nine columns
    (NULL equals NULL) is already stored or earlier in the batch. The raw text
    of the numeric fields is stored alongside (hidden on read) so that rows
    which type alike but differ in text both stay. Returns False for a batch
    merged before.
    """
    store = VersionedStore(spark, root)
    if store.has_batch(batch_id):
        return False
    version = store.last_version() + 1
    stored = stored_raw_rows(spark, root)
    # Batch and stored rows meet in one shuffle, which also drops the batch's own repeats.
    rows = raw.select(*REPORT_COLUMNS, F.lit(False).alias("known")).unionByName(
        stored.select(*(F.col(f"s_{c}").alias(c) for c in REPORT_COLUMNS), F.lit(True).alias("known")))
    unseen = rows.repartition(*REPORT_COLUMNS).groupBy(*REPORT_COLUMNS).agg(F.max("known").alias("known")).filter("not known")
    store.write("rows", version, _typed_keeping_raw(unseen))
    store.commit(version, batch_id)
    return True


def _typed_keeping_raw(raw: DataFrame) -> DataFrame:
    """Typed reports plus the raw text of the numeric fields (raw_<field>)."""
    raw_text = raw.select(*REPORT_COLUMNS, *[F.col(c).alias(f"raw_{c}") for c in DECIMAL_FIELDS])
    return type_reports(raw_text, keep=_RAW_KEEP)


def stored_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw nine-column text of every stored row, columns prefixed with s_."""
    rows = VersionedStore(spark, root).deltas("rows", STORED_REPORTS_SCHEMA)
    raw_text = {c: F.col(f"raw_{c}") if c in DECIMAL_FIELDS else F.col(c) for c in REPORT_COLUMNS}
    return rows.select(*[raw_text[c].alias(f"s_{c}") for c in REPORT_COLUMNS])


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """The stored typed reports as of the last merged batch."""
    rows = VersionedStore(spark, root).deltas("rows", STORED_REPORTS_SCHEMA)
    return rows.select(*STORED_REPORT_COLUMNS)
