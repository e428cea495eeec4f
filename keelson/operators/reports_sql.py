"""DuckDB SQL that states what the vessel-log queries return.

These are independent restatements used by the tests: each query string reads
the raw ``ais_reports`` table and types it with the same rules as
``keelson.operators.reports.type_reports``.
"""

from __future__ import annotations


def _trim(col: str) -> str:
    return "regexp_replace(" + col + r", '^\s+|\s+$', '', 'g')"


def _decimal(col: str) -> str:
    t = _trim(col)
    return ("CASE WHEN regexp_matches(" + t + r", '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') "
            "THEN CAST(" + t + " AS DOUBLE) END")


def _integer(col: str) -> str:
    t = _trim(col)
    return ("CASE WHEN regexp_matches(" + t + r", '^[+-]?[0-9]+$') "
            "THEN TRY_CAST(" + t + " AS BIGINT) END")


def _wrap(col: str) -> str:
    return f"CASE WHEN {col} >= 361 THEN {col} - 360 * floor({col} / 360) ELSE {col} END"


_T = _trim("timestamp")

# Typed reports: the rules of ingestion written in DuckDB.
TYPED_REPORTS = (
    "typed AS (SELECT timestamp, "
    "CASE WHEN regexp_matches(" + _T + r", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') "
    "THEN TRY_CAST(substr(" + _T + ", 1, 10) AS DATE) END AS date, "
    "CASE WHEN regexp_matches(" + _T + r", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$') "
    "AND TRY_CAST(substr(" + _T + ", 1, 10) AS DATE) IS NOT NULL "
    "THEN TRY_CAST(substr(" + _T + ", 1, 10) || ' ' || substr(" + _T + ", 12) AS TIMESTAMP) END AS ts, "
    "station, mmsi, status, "
    + _integer("station") + " AS station_no, "
    + _integer("status") + " AS status_no, "
    + _decimal("lon") + " AS lon, "
    + _decimal("lat") + " AS lat, "
    + _decimal("speedoverground") + " AS sog, "
    + _decimal("courseoverground") + " AS cog, "
    + _decimal("heading") + " AS heading, "
    "lon AS lon_raw, lat AS lat_raw, speedoverground AS sog_raw, "
    "courseoverground AS cog_raw, heading AS heading_raw "
    "FROM ais_reports)"
)

WITH_TYPED = "WITH " + TYPED_REPORTS + " "

INGEST_AIS_REPORTS_SQL = WITH_TYPED + (
    "SELECT timestamp, ts, date, station, mmsi, lon, lat, sog AS speedoverground, "
    "cog AS courseoverground, heading, status FROM typed"
)

AIS_QUARANTINE_SQL = WITH_TYPED + (
    "SELECT * FROM (SELECT timestamp, station, mmsi, lon_raw AS lon, lat_raw AS lat, "
    "sog_raw AS speedoverground, cog_raw AS courseoverground, heading_raw AS heading, status, "
    "list_filter([CASE WHEN timestamp IS NOT NULL AND date IS NULL THEN 'timestamp' END, "
    "CASE WHEN station IS NOT NULL AND station_no IS NULL THEN 'station' END, "
    "CASE WHEN lon_raw IS NOT NULL AND lon IS NULL THEN 'lon' END, "
    "CASE WHEN lat_raw IS NOT NULL AND lat IS NULL THEN 'lat' END, "
    "CASE WHEN sog_raw IS NOT NULL AND sog IS NULL THEN 'speedoverground' END, "
    "CASE WHEN cog_raw IS NOT NULL AND cog IS NULL THEN 'courseoverground' END, "
    "CASE WHEN heading_raw IS NOT NULL AND heading IS NULL THEN 'heading' END, "
    "CASE WHEN status IS NOT NULL AND status_no IS NULL THEN 'status' END], lambda x: x IS NOT NULL) "
    "AS reasons FROM typed) WHERE len(reasons) > 0"
)

AIS_COLUMN_PROFILE_SQL = WITH_TYPED + (
    "SELECT \"column\", count(*) AS n_rows, count(*) - count(raw) AS n_null, "
    "sum(CASE WHEN invalid THEN 1 ELSE 0 END) AS n_invalid, "
    "sum(CASE WHEN na THEN 1 ELSE 0 END) AS n_not_available, count(DISTINCT raw) AS n_distinct "
    "FROM (SELECT unnest([{'c': 'timestamp', 'r': timestamp, 'i': timestamp IS NOT NULL AND date IS NULL, 'n': false}, "
    "{'c': 'station', 'r': station, 'i': station IS NOT NULL AND station_no IS NULL, 'n': false}, "
    "{'c': 'mmsi', 'r': mmsi, 'i': false, 'n': false}, "
    "{'c': 'lon', 'r': lon_raw, 'i': lon_raw IS NOT NULL AND lon IS NULL, 'n': false}, "
    "{'c': 'lat', 'r': lat_raw, 'i': lat_raw IS NOT NULL AND lat IS NULL, 'n': false}, "
    "{'c': 'speedoverground', 'r': sog_raw, 'i': sog_raw IS NOT NULL AND sog IS NULL, 'n': coalesce(sog = 102.3, false)}, "
    "{'c': 'courseoverground', 'r': cog_raw, 'i': cog_raw IS NOT NULL AND cog IS NULL, 'n': coalesce(cog = 360, false)}, "
    "{'c': 'heading', 'r': heading_raw, 'i': heading_raw IS NOT NULL AND heading IS NULL, 'n': coalesce(heading = 511, false)}, "
    "{'c': 'status', 'r': status, 'i': status IS NOT NULL AND status_no IS NULL, 'n': false}]) AS s FROM typed) "
    ", LATERAL (SELECT s.c AS \"column\", s.r AS raw, s.i AS invalid, s.n AS na) GROUP BY \"column\""
)

DEDUPE_AIS_REPORTS_SQL = (
    "SELECT DISTINCT timestamp, station, mmsi, lon, lat, speedoverground, courseoverground, "
    "heading, status FROM ais_reports"
)

DUPLICATE_REPORTS_BY_STATION_SQL = (
    "SELECT station, sum(n) AS n_rows, count(*) AS n_distinct, sum(n) - count(*) AS n_repeats "
    "FROM (SELECT station, count(*) AS n FROM ais_reports GROUP BY ALL_COLUMNS_PLACEHOLDER) "
    "GROUP BY station"
).replace("ALL_COLUMNS_PLACEHOLDER",
          "timestamp, station, mmsi, lon, lat, speedoverground, courseoverground, heading, status")

STATION_DAILY_TRAFFIC_SQL = WITH_TYPED + (
    "SELECT station, date, count(*) AS n_positions FROM typed GROUP BY station, date "
    "ORDER BY date NULLS FIRST, station NULLS FIRST"
)

REPORTS_PER_VESSEL_SQL = "SELECT mmsi, count(*) AS n_positions FROM ais_reports GROUP BY mmsi"

MOST_TRACKED_VESSEL_SQL = (
    "SELECT mmsi, count(*) AS n_positions FROM ais_reports GROUP BY mmsi "
    "ORDER BY n_positions DESC, mmsi ASC NULLS FIRST LIMIT 1"
)

TOP_TRACKED_VESSELS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_positions DESC, mmsi ASC NULLS FIRST) AS INTEGER) AS rank, "
    "mmsi, n_positions FROM (SELECT mmsi, count(*) AS n_positions FROM ais_reports GROUP BY mmsi) "
    "QUALIFY rank <= 10"
)

REPORTS_PER_STATUS_SQL = "SELECT status, count(*) AS n_positions FROM ais_reports GROUP BY status"

TOP_NAVIGATIONAL_STATUSES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_positions DESC, status ASC NULLS FIRST) AS INTEGER) AS rank, "
    "status, n_positions FROM (SELECT status, count(*) AS n_positions FROM ais_reports GROUP BY status) "
    "QUALIFY rank <= 3"
)

FILTER_STATION_REPORTS_SQL = WITH_TYPED + (
    "SELECT date, mmsi, sog AS speedoverground FROM typed WHERE station_no = 8006"
)

SAME_DAY_STATION_PAIRS_SQL = WITH_TYPED + (
    "SELECT a.mmsi, a.date, a.sog AS sog_a, b.sog AS sog_b "
    "FROM typed a JOIN typed b ON a.mmsi = b.mmsi AND a.date = b.date "
    "WHERE a.station_no = 8006 AND b.station_no = 10003"
)

TWO_STATION_SAME_DAY_SPEED_SQL = WITH_TYPED + (
    "SELECT avg((a.sog + b.sog) / 2) AS avg_sog "
    "FROM typed a JOIN typed b ON a.mmsi = b.mmsi AND a.date = b.date "
    "WHERE a.station_no = 8006 AND b.station_no = 10003"
)

HEADING_COURSE_GAP_BY_STATION_SQL = WITH_TYPED + (
    "SELECT station, avg(abs(" + _wrap("heading") + " - " + _wrap("cog") + ")) AS avg_abs_diff "
    "FROM typed GROUP BY station ORDER BY avg_abs_diff DESC NULLS LAST, station ASC NULLS FIRST"
)

HEADING_COURSE_GAP_BY_STATION_DAY_SQL = WITH_TYPED + (
    "SELECT station, date, count(abs(" + _wrap("heading") + " - " + _wrap("cog") + ")) AS n_pairs, "
    "avg(abs(" + _wrap("heading") + " - " + _wrap("cog") + ")) AS avg_abs_diff "
    "FROM typed GROUP BY station, date"
)

REPORT_ANGLE_GAP_SQL = WITH_TYPED + (
    "SELECT timestamp, station, mmsi, " + _wrap("heading") + " AS heading_wrapped, "
    + _wrap("cog") + " AS course_wrapped, abs(" + _wrap("heading") + " - " + _wrap("cog") + ") AS abs_diff "
    "FROM typed"
)

CROSS_STATION_RECEPTIONS_SQL = WITH_TYPED + (
    ", heard AS (SELECT DISTINCT mmsi, ts, station FROM typed "
    "WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND station IS NOT NULL) "
    "SELECT a.station AS station_a, b.station AS station_b, count(*) AS n_shared "
    "FROM heard a JOIN heard b ON a.mmsi = b.mmsi AND a.ts = b.ts AND a.station < b.station "
    "GROUP BY 1, 2"
)

DAILY_ACTIVE_VESSELS_SQL = WITH_TYPED + (
    "SELECT date, count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels, "
    "count(DISTINCT station) AS n_stations FROM typed GROUP BY date"
)

DAILY_STATUS_MIX_SQL = WITH_TYPED + (
    "SELECT date, status, count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels "
    "FROM typed WHERE date IS NOT NULL GROUP BY date, status"
)

STATION_DAY_SHARE_SQL = WITH_TYPED + (
    "SELECT date, station, n_positions, n_positions / sum(n_positions) OVER (PARTITION BY date) AS share "
    "FROM (SELECT date, station, count(*) AS n_positions FROM typed WHERE date IS NOT NULL GROUP BY date, station)"
)

NOT_AVAILABLE_RATES_BY_STATION_SQL = WITH_TYPED + (
    "SELECT station, count(*) AS n_rows, count_if(sog = 102.3) AS n_sog_na, count_if(cog = 360) AS n_cog_na, "
    "count_if(heading = 511) AS n_heading_na, "
    "count_if(sog IS NULL OR cog IS NULL OR heading IS NULL) AS n_missing FROM typed GROUP BY station"
)

DISTINCT_VESSELS_PER_STATION_DAY_SQL = WITH_TYPED + (
    "SELECT station, date, count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels "
    "FROM typed GROUP BY station, date"
)

VESSEL_DAILY_ACTIVITY_SQL = WITH_TYPED + (
    "SELECT mmsi, date, count(*) AS n_positions, count(DISTINCT station) AS n_stations, "
    "avg(sog) AS avg_sog, max(sog) AS max_sog FROM typed "
    "WHERE mmsi IS NOT NULL AND date IS NOT NULL GROUP BY mmsi, date"
)

STATION_PAIR_SAME_DAY_SPEED_SQL = WITH_TYPED + (
    ", s AS (SELECT station_no, mmsi, date, sog FROM typed "
    "WHERE station_no IS NOT NULL AND mmsi IS NOT NULL AND date IS NOT NULL) "
    "SELECT a.station_no AS station_a, b.station_no AS station_b, count(*) AS n_pairs, "
    "avg((a.sog + b.sog) / 2) AS avg_sog "
    "FROM s a JOIN s b ON a.mmsi = b.mmsi AND a.date = b.date AND a.station_no < b.station_no "
    "GROUP BY 1, 2"
)

STATION_PAIR_OVERLAP_SQL = WITH_TYPED + (
    ", s AS (SELECT DISTINCT station_no, mmsi, date FROM typed "
    "WHERE station_no IS NOT NULL AND mmsi IS NOT NULL AND date IS NOT NULL) "
    "SELECT a.station_no AS station_a, b.station_no AS station_b, count(*) AS n_vessel_days, "
    "count(DISTINCT a.mmsi) AS n_vessels "
    "FROM s a JOIN s b ON a.mmsi = b.mmsi AND a.date = b.date AND a.station_no < b.station_no "
    "GROUP BY 1, 2"
)

HOURLY_STATION_TRAFFIC_SQL = WITH_TYPED + (
    "SELECT station, date_trunc('hour', ts) AS hour, count(*) AS n_positions, "
    "count(DISTINCT mmsi) AS n_vessels FROM typed WHERE ts IS NOT NULL GROUP BY 1, 2"
)

SPEED_BY_STATUS_SQL = WITH_TYPED + (
    "SELECT status, count(*) AS n_positions, count(sog) AS n_speed, avg(sog) AS avg_sog, "
    "min(sog) AS min_sog, max(sog) AS max_sog FROM typed GROUP BY status"
)

VESSEL_FIRST_LAST_SEEN_SQL = WITH_TYPED + (
    ", v AS (SELECT mmsi, count(*) AS n_positions, min(ts) AS first_ts, max(ts) AS last_ts "
    "FROM typed WHERE mmsi IS NOT NULL GROUP BY mmsi) "
    "SELECT v.mmsi, v.n_positions, v.first_ts, "
    "(SELECT min(t.station) FROM typed t WHERE t.mmsi = v.mmsi AND t.ts = v.first_ts) AS first_station, "
    "v.last_ts, "
    "(SELECT min(t.station) FROM typed t WHERE t.mmsi = v.mmsi AND t.ts = v.last_ts) AS last_station "
    "FROM v"
)

VESSEL_STATION_TRANSITIONS_SQL = WITH_TYPED + (
    ", o AS (SELECT mmsi, station, lag(station) OVER (PARTITION BY mmsi ORDER BY ts, station) AS prev "
    "FROM typed WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND station IS NOT NULL) "
    "SELECT prev AS from_station, station AS to_station, count(*) AS n_transitions, "
    "count(DISTINCT mmsi) AS n_vessels FROM o WHERE prev <> station GROUP BY 1, 2"
)

VESSEL_TRACK_SEGMENTS_SQL = WITH_TYPED + (
    ", o AS (SELECT mmsi, ts, station, CASE WHEN lag(ts) OVER w IS NULL "
    "OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts "
    "FROM typed WHERE mmsi IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY mmsi ORDER BY ts)), "
    "g AS (SELECT *, sum(starts) OVER (PARTITION BY mmsi ORDER BY ts, starts DESC "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment_no FROM o) "
    "SELECT mmsi, CAST(segment_no AS INTEGER) AS segment_no, min(ts) AS start_ts, max(ts) AS end_ts, "
    "count(*) AS n_positions, count(DISTINCT station) AS n_stations FROM g GROUP BY 1, 2"
)

STATION_OUTAGES_SQL = WITH_TYPED + (
    ", h AS (SELECT station_no AS station, ts FROM typed WHERE station_no IS NOT NULL AND ts IS NOT NULL), "
    "marks AS (SELECT DISTINCT station, ts FROM h UNION SELECT station, (SELECT min(ts) FROM h) FROM h "
    "UNION SELECT station, (SELECT max(ts) FROM h) FROM h), "
    "gaps AS (SELECT station, lag(ts) OVER (PARTITION BY station ORDER BY ts) AS start_ts, ts AS end_ts FROM marks) "
    "SELECT station, start_ts, end_ts, (SELECT count(*) FROM h WHERE h.station <> gaps.station "
    "AND h.ts > gaps.start_ts AND h.ts < gaps.end_ts) AS n_elsewhere "
    "FROM gaps WHERE end_ts > start_ts + INTERVAL 60 MINUTE"
)

VESSEL_DENSITY_MAP_SQL = WITH_TYPED + (
    "SELECT CAST(floor(CAST(" + _trim("lon_raw") + " AS DECIMAL(24, 18)) * 100) AS INTEGER) AS lon_cell, "
    "CAST(floor(CAST(" + _trim("lat_raw") + " AS DECIMAL(24, 18)) * 100) AS INTEGER) AS lat_cell, "
    "count(DISTINCT (mmsi, ts)) AS n_reports, count(DISTINCT mmsi) AS n_vessels FROM typed "
    "WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY 1, 2"
)

STORE_REPORTS_BY_DAY_SQL = WITH_TYPED + (
    "SELECT date, count(*) AS n_positions, min(ts) AS first_ts, max(ts) AS last_ts FROM typed GROUP BY date"
)

RESAMPLE_VESSEL_TRACKS_SQL = WITH_TYPED + (
    ", p AS (SELECT mmsi, ts, avg(lon) AS lon, avg(lat) AS lat FROM (SELECT DISTINCT mmsi, ts, lon, lat FROM typed "
    "WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90) GROUP BY ALL), "
    "n AS (SELECT *, lead(ts) OVER w AS t2, lead(lon) OVER w AS lon2, lead(lat) OVER w AS lat2, "
    "time_bucket(INTERVAL 10 MINUTE, ts) AS b FROM p WINDOW w AS (PARTITION BY mmsi ORDER BY ts)), "
    "m AS (SELECT *, b + INTERVAL 10 MINUTE * unnest([0, 1, 2, 3]) AS mark FROM n), "
    "f AS (SELECT *, epoch_us(mark) - epoch_us(ts) AS x, epoch_us(t2) - epoch_us(ts) AS y FROM m) "
    "SELECT mmsi, mark AS mark_ts, lon, lat, 0.0::DOUBLE AS gap_s FROM f WHERE x = 0 UNION ALL "
    "SELECT mmsi, mark, lon + (lon2 - lon) * (x / y), lat + (lat2 - lat) * (x / y), y / 1e6 "
    "FROM f WHERE x > 0 AND mark < t2 AND t2 <= ts + INTERVAL 30 MINUTE"
)

STATION_TIME_OFFSETS_SQL = WITH_TYPED + (
    ", s AS (SELECT DISTINCT station_no AS st, mmsi, lon, lat, ts, epoch_us(ts) AS t FROM typed "
    "WHERE station_no IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND ts IS NOT NULL), "
    "o AS (SELECT a.st AS station_a, b.st AS station_b, CAST(a.ts AS DATE) AS date, (b.t - a.t) / 1e6 AS o, "
    "row_number() OVER (PARTITION BY a.st, b.st, a.mmsi, a.lon, a.lat, a.t ORDER BY abs(b.t - a.t), b.t) AS r "
    "FROM s a JOIN s b ON a.mmsi = b.mmsi AND a.lon = b.lon AND a.lat = b.lat AND a.st < b.st AND abs(b.t - a.t) <= 600000000) "
    "SELECT station_a, station_b, date, count(*) AS n_matched, median(o) AS median_offset_s, max(abs(o)) AS max_abs_offset_s "
    "FROM o WHERE r = 1 GROUP BY ALL"
)
