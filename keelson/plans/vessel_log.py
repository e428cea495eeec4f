"""Vessel-log queries bound to a data folder holding ``ais_reports.parquet``.

Each function takes (spark, data_dir) and returns the lazy result of the
matching operator in ``keelson.operators`` over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import positions, proximity
from keelson.operators import reports as ops
from keelson.plans.storage import delete_on_exit, new_table_path
from keelson.plans.tracking_report import vessel_tracking_report as _tracking_report
from keelson.sources.tables import AIS_STATIONS, read_reports, read_stored_reports, read_table
from keelson.sources.writers import write_by_day


def ingest_ais_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.type_reports(read_reports(spark, data_dir))


def ais_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quarantine_reports(read_reports(spark, data_dir))


def ais_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.profile_columns(read_reports(spark, data_dir))


def dedupe_ais_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_reports(read_reports(spark, data_dir))


def duplicate_reports_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_reports_by_station(read_reports(spark, data_dir))


def station_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_daily_traffic(read_reports(spark, data_dir))


def most_tracked_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.most_tracked_vessel(read_reports(spark, data_dir))


def top_tracked_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_tracked_vessels(read_reports(spark, data_dir))


def reports_per_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reports_per_vessel(read_reports(spark, data_dir))


def reports_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reports_per_status(read_reports(spark, data_dir))


def top_navigational_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_navigational_statuses(read_reports(spark, data_dir))


def filter_station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_station_reports(read_reports(spark, data_dir))


def same_day_station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.same_day_station_pairs(read_reports(spark, data_dir))


def two_station_same_day_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.two_station_same_day_speed(read_reports(spark, data_dir))


def station_pair_same_day_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_pair_same_day_speed(read_reports(spark, data_dir))


def station_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_pair_overlap(read_reports(spark, data_dir))


def cross_station_receptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cross_station_receptions(read_reports(spark, data_dir))


def report_angle_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.report_angle_gap(read_reports(spark, data_dir))


def heading_course_gap_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.heading_course_gap_by_station(read_reports(spark, data_dir))


def heading_course_gap_by_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.heading_course_gap_by_station_day(read_reports(spark, data_dir))


def daily_active_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_active_vessels(read_reports(spark, data_dir))


def daily_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_status_mix(read_reports(spark, data_dir))


def station_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_day_share(read_reports(spark, data_dir))


def not_available_rates_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.not_available_rates_by_station(read_reports(spark, data_dir))


def distinct_vessels_per_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_vessels_per_station_day(read_reports(spark, data_dir))


def vessel_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vessel_daily_activity(read_reports(spark, data_dir))


def hourly_station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_station_traffic(read_reports(spark, data_dir))


def speed_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.speed_by_status(read_reports(spark, data_dir))


def vessel_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vessel_first_last_seen(read_reports(spark, data_dir))


def vessel_station_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vessel_station_transitions(read_reports(spark, data_dir))


def vessel_track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vessel_track_segments(read_reports(spark, data_dir))


def station_reception_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_reception_range(read_reports(spark, data_dir), read_table(spark, data_dir, AIS_STATIONS))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_outages(read_reports(spark, data_dir))


def vessel_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vessel_density_map(read_reports(spark, data_dir))


def store_reports_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the typed log split by day in the shared folder, and tells what each day holds."""
    path = new_table_path(spark)
    write_by_day(ops.type_reports(read_reports(spark, data_dir)), path)
    delete_on_exit(spark, path)
    return ops.stored_days(read_stored_reports(spark, path))


def vessel_daily_track_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vessel_daily_track_length(read_reports(spark, data_dir))


def vessel_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vessel_voyages(read_reports(spark, data_dir))


def vessel_close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vessel_close_encounters(read_reports(spark, data_dir))


def resample_vessel_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.resample_vessel_tracks(read_reports(spark, data_dir))


def station_time_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.station_time_offsets(read_reports(spark, data_dir))


def vessel_anchorages(spark: SparkSession, data_dir: str) -> DataFrame:
    return proximity.vessel_anchorages(read_reports(spark, data_dir))


def shared_vessel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return proximity.shared_vessel_ids(read_reports(spark, data_dir))


def approx_distinct_vessels_per_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_vessels_per_station_day(read_reports(spark, data_dir))


def approx_speed_quantiles_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_speed_quantiles_by_station(read_reports(spark, data_dir))


def approx_top_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_top_vessels(read_reports(spark, data_dir))


def vessel_tracking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tracking_report(read_reports(spark, data_dir))
