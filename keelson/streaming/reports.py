"""Structured Streaming jobs over a position log that arrives as files.

Sources read a folder of arriving files with an explicit schema (all nine
fields as text). Aggregating jobs keep their state in the query's
checkpoint and run without a watermark, so no report is dropped however late
it arrives; their state is one row per key (station-day, vessel, hour and
status, vessel-day), which grows with the key space, not with the rows.
Each micro-batch's updated rows are published into a versioned table
(``keelson.plans.state``). They are totals, so a micro-batch that is replayed
after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.functions.parsing import truncate_to_hour
from keelson.operators.reports import (
    STATION_A, STATION_B, pair_weighted_mean, speed_at_stations, station_number,
    station_side_sums, type_reports,
)
from keelson.plans.state import VersionedStore
from keelson.plans.storage import path_exists
from keelson.sources.tables import OPTIONAL_COLUMNS, REPORT_COLUMNS

STATION_DAY_SCHEMA = "station string, date date, n_positions bigint"
VESSEL_COUNTS_SCHEMA = "mmsi string, n_positions bigint"
STATUS_HOURLY_SCHEMA = "window_start timestamp_ntz, status string, n_positions bigint"
LATEST_POSITIONS_SCHEMA = ("mmsi string, ts timestamp_ntz, station string, lon double, lat double, speedoverground double, "
                           "courseoverground double, heading double, status string")
#: The key of each published table.
TABLE_KEYS = {"station_day_counts": ["station", "date"], "vessel_counts": ["mmsi"], "status_hourly": ["window_start", "status"],
              "vessel_day_speed": ["mmsi", "date"], "latest_positions": ["mmsi"]}
VESSEL_DAY_SPEED_SCHEMA = "mmsi string, date date, n_a bigint, s_a double, n_b bigint, s_b double"


def read_report_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw reports from files arriving in ``source`` (Parquet, or CSV with a header).

    CSV columns are bound by name. Their order is taken from the files that are there at the
    start, and a later file with another header fails the stream instead of being misread.
    In an empty folder the log's own column order is expected.
    """
    columns = REPORT_COLUMNS
    if fmt == "csv" and path_exists(spark, source):
        columns = spark.read.option("header", True).csv(source).columns or REPORT_COLUMNS
        missing = [c for c in REPORT_COLUMNS if c not in columns and c not in OPTIONAL_COLUMNS]
        if missing:
            raise ValueError(f"position log {source} lacks columns {missing}")
    reader = spark.readStream.schema(", ".join(f"`{c}` string" for c in columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        raw = reader.option("header", True).option("enforceSchema", False).csv(source)
        return raw.select(*[(F.col(c) if c in columns else F.lit(None).cast("string")).alias(c)
                            for c in REPORT_COLUMNS])
    return reader.format(fmt).load(source).select(*REPORT_COLUMNS)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                 fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Types arriving reports and appends them to a Parquet table, exactly once.

    The file sink's own commit log and the source offsets in ``checkpoint``
    make every input row land once across stops and restarts.
    """
    typed = type_reports(read_report_stream(spark, source, fmt))
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    return _trigger(writer, available_now).start()


def publish_updates(store_root: str, table: str, keys: list[str]):
    """A foreachBatch function that writes the rows of a micro-batch into a stored table.

    In update mode each micro-batch holds the new totals of the keys it
    touched, which replace older ones; other keys are neither read nor written. A micro-batch
    that is replayed after a crash publishes its totals again: they replace themselves.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        store = VersionedStore(batch.sparkSession, store_root)
        version = store.last_version() + 1
        # Spark fails to plan with the sort order that some aggregates have; dealing the rows anew drops it.
        store.upsert(table, version, batch.repartition(*keys), keys)
        store.commit(version, f"microbatch-{batch_id}")
    return publish


def _start_aggregate(agg: DataFrame, store_root: str, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publish_updates(store_root, table, TABLE_KEYS[table])))
    return _trigger(writer, available_now).start()


def start_station_day_counts(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                             fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Per (raw station, day) report counts kept current, late reports included."""
    typed = type_reports(read_report_stream(spark, source, fmt))
    agg = typed.groupBy("station", "date").agg(F.count("*").alias("n_positions"))
    return _start_aggregate(agg, store_root, "station_day_counts", checkpoint, available_now)


def start_vessel_report_counts(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                               fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Per raw mmsi report counts kept current."""
    raw = read_report_stream(spark, source, fmt)
    agg = raw.groupBy("mmsi").agg(F.count("*").alias("n_positions"))
    return _start_aggregate(agg, store_root, "vessel_counts", checkpoint, available_now)


def start_status_hourly_counts(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                               fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Reports per (hour window of ts, raw status); rows without ts are left out."""
    typed = type_reports(read_report_stream(spark, source, fmt)).filter(F.col("ts").isNotNull())
    agg = (typed.groupBy(truncate_to_hour("ts").alias("window_start"), "status")
           .agg(F.count("*").alias("n_positions")))
    return _start_aggregate(agg, store_root, "status_hourly", checkpoint, available_now)


def start_two_station_speed(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                            a: int = STATION_A, b: int = STATION_B, fmt: str = "parquet",
                            available_now: bool = True) -> StreamingQuery:
    """Per vessel-day speed sums and counts at stations a and b, kept current.

    A late report updates its vessel-day's sums, which pairs it with every
    report of that vessel-day at the other station.
    """
    typed = (type_reports(read_report_stream(spark, source, fmt))
             .filter(F.col("mmsi").isNotNull() & F.col("date").isNotNull()))
    agg = speed_at_stations(typed.filter(station_number().isin(a, b)), a, b).groupBy("mmsi", "date").agg(*station_side_sums())
    return _start_aggregate(agg, store_root, "vessel_day_speed", checkpoint, available_now)


def start_latest_positions(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                           fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Each vessel's newest report with a valid position, kept current.

    Of several reports at that ts the first by raw text is taken, field by field, NULL last;
    so neither the order of arrival nor repeats matter.
    """
    raw = read_report_stream(spark, source, fmt)
    fields = ["station", "lon", "lat", "speedoverground", "courseoverground", "heading", "status"]
    texts = F.struct(*(x for c in fields for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c)))).alias("texts")
    typed = type_reports(raw.withColumn("texts", texts), ["texts"]).filter(
        F.col("mmsi").isNotNull() & F.col("ts").isNotNull()
        & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
    # The smallest of (time up to a fixed day, texts) is the newest report, and the first by text among equals.
    age = F.lit("2100-01-01").cast("timestamp_ntz") - F.col("ts")
    newest = F.min(F.struct(age.alias("age"), "texts", "ts", *fields))
    latest = typed.groupBy("mmsi").agg(*(newest[c].alias(c) for c in ["ts", *fields]))
    return _start_aggregate(latest, store_root, "latest_positions", checkpoint, available_now)


def published(spark: SparkSession, store_root: str, table: str, schema: str) -> DataFrame:
    """The latest published rows of a streaming aggregate."""
    return VersionedStore(spark, store_root).current(table, schema, TABLE_KEYS[table])


def two_station_speed_result(spark: SparkSession, store_root: str) -> DataFrame:
    """The single-row pair-weighted mean from the published vessel-day sums."""
    days = published(spark, store_root, "vessel_day_speed", VESSEL_DAY_SPEED_SCHEMA)
    num, den = pair_weighted_mean(F.col("n_a"), F.col("s_a"), F.col("n_b"), F.col("s_b"))
    return days.agg((F.sum(num) / F.sum(F.when(den > 0, den))).alias("avg_sog"))
