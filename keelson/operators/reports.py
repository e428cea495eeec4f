"""Vessel position log: typing, quality checks and traffic questions.

Every function takes the raw log (the nine text columns of
``keelson.sources.tables.REPORT_COLUMNS``) and returns a lazy DataFrame.
Typing rules live in ``type_reports``; every other query reads the typed
values, so a query never fails on a bad field.

Scale notes. Station 10004 carries most reports and one vessel carries a
tenth of them, so every aggregate is an ordinary grouped aggregate (partial
aggregation before the shuffle absorbs hot keys), ordered queries sort only
small aggregated results, and per-vessel sequences are processed in
(vessel, hour) slices so a busy vessel is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.parsing import (
    COURSE_NOT_AVAILABLE, HEADING_NOT_AVAILABLE, SPEED_NOT_AVAILABLE,
    to_decimal, to_integer, to_report_date, to_report_ts, trim_space, truncate_to_hour, wrap_angle,
)
from keelson.plans.storage import checkpointed
from keelson.sources.tables import REPORT_COLUMNS

TYPED_COLUMNS = [
    "timestamp", "ts", "date", "station", "mmsi", "lon", "lat",
    "speedoverground", "courseoverground", "heading", "status",
]
DECIMAL_FIELDS = ["lon", "lat", "speedoverground", "courseoverground", "heading"]
#: Reports that are dealt to one task to drop repeated ones.
REPORTS_AT_ONCE = 1 << 19

# Default station pair of the two-station speed question.
STATION_A = 8006
STATION_B = 10003


# ---------------------------------------------------------------- typing

def type_reports(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed report per raw row; repeated rows stay repeated.

    timestamp, station, mmsi and status keep their raw text. ``date`` is the day
    written at the start of the timestamp, ``ts`` the full timestamp without a
    zone, and the five numeric fields are decimals (not-available codes such as
    102.3, 360 and 511 stay ordinary numbers). Untypeable text becomes NULL.
    Columns named in ``keep`` are carried along unchanged after the typed ones.
    Reports that are typed already, as in a stored table, are taken as they are.
    """
    if "ts" in raw.columns:
        return raw.select(*TYPED_COLUMNS, *(keep or []))
    # The trimmed timestamp text is its own projection, computed once and
    # shared by the day and the timestamp instead of trimmed in each.
    texts = raw.select(*raw.columns, trim_space("timestamp").alias("_ts_text"))
    return texts.select(
        F.col("timestamp"),
        to_report_ts("_ts_text", trimmed=True).alias("ts"),
        to_report_date("_ts_text", trimmed=True).alias("date"),
        F.col("station"),
        F.col("mmsi"),
        *[to_decimal(c).alias(c) for c in DECIMAL_FIELDS],
        F.col("status"),
        *[F.col(c) for c in keep or []],
    )


def _failures(raw: DataFrame) -> list[tuple[str, Column]]:
    """(column, failed) for each checked raw column, in the log's column order."""
    checks = {
        "timestamp": to_report_date("timestamp").isNull(),
        "station": to_integer("station").isNull(),
        "status": to_integer("status").isNull(),
        **{c: to_decimal(c).isNull() for c in DECIMAL_FIELDS},
    }
    return [(c, F.col(c).isNotNull() & checks[c]) for c in REPORT_COLUMNS if c in checks]


def quarantine_reports(raw: DataFrame) -> DataFrame:
    """Rows with a field that is present but cannot be typed, naming the failing fields.

    A NULL field or a not-available code is not a failure; mmsi is never
    checked. ``reasons`` lists failing columns in the log's column order.
    """
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in _failures(raw)]))
    return (raw.select(*REPORT_COLUMNS, reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, untypeable values, not-available codes, distinct texts.

    One small aggregate per column, unioned: each branch reads only its own
    column from the columnar input (so the total read equals one scan of the
    table) and the nine branches run as independent tasks.
    """
    failed = dict(_failures(raw))
    not_available = {
        "speedoverground": to_decimal("speedoverground") == SPEED_NOT_AVAILABLE,
        "courseoverground": to_decimal("courseoverground") == COURSE_NOT_AVAILABLE,
        "heading": to_decimal("heading") == HEADING_NOT_AVAILABLE,
    }
    parts = []
    for c in REPORT_COLUMNS:
        stats = raw.select(c).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(c).isNull()).alias("n_null"),
            F.count_if(failed.get(c, F.lit(False))).alias("n_invalid"),
            F.count_if(F.coalesce(not_available.get(c, F.lit(False)), F.lit(False))).alias("n_not_available"),
            F.count_distinct(c).alias("n_distinct"))
        parts.append(stats.select(F.lit(c).alias("column"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _dealt_distinct(rows: DataFrame) -> DataFrame:
    """The distinct rows of a log that mostly has different ones.

    Rows are dealt out before they are compared. Comparing them where they are read first would hardly
    drop any, yet keep all rows of a file's part in the memory of its task.
    """
    return rows.repartition(*rows.columns).distinct()


def dedupe_reports(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the nine raw columns (NULL equals NULL)."""
    return _dealt_distinct(raw.select(*REPORT_COLUMNS))


def duplicate_reports_by_station(raw: DataFrame) -> DataFrame:
    """Per raw station text: rows, distinct rows over all nine columns, and repeats."""
    per_row = raw.groupBy(*REPORT_COLUMNS).count()
    return per_row.groupBy("station").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct"),
    ).withColumn("n_repeats", F.col("n_rows") - F.col("n_distinct"))


# ---------------------------------------------------------------- counts

def station_daily_traffic(raw: DataFrame) -> DataFrame:
    """Reports per (raw station text, day), earliest day first; NULLs are groups."""
    return (type_reports(raw).groupBy("station", "date").agg(F.count("*").alias("n_positions"))
            .orderBy(F.asc_nulls_first("date"), F.asc_nulls_first("station")))


def reports_per_vessel(raw: DataFrame) -> DataFrame:
    """Reports per raw mmsi text (NULL is a group)."""
    return raw.groupBy("mmsi").agg(F.count("*").alias("n_positions"))


def reports_per_status(raw: DataFrame) -> DataFrame:
    """Reports (not vessels) per raw status text (NULL is a group)."""
    return raw.groupBy("status").agg(F.count("*").alias("n_positions"))


def _top_by_count(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The k largest groups, count descending then key ascending with NULL first.

    Sort plus limit plans as a single top-k (TakeOrderedAndProject); the rank is
    numbered over those at most k rows only.
    """
    order = [F.desc("n_positions"), F.asc_nulls_first(key)]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      key, "n_positions")


def most_tracked_vessel(raw: DataFrame) -> DataFrame:
    """The vessel with the most reports; ties go to the smallest mmsi, NULL first."""
    return _top_by_count(reports_per_vessel(raw), "mmsi", 1).drop("rank")


def top_tracked_vessels(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k vessels with the most reports, ranked."""
    return _top_by_count(reports_per_vessel(raw), "mmsi", k)


def top_navigational_statuses(raw: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent raw statuses by reports, ranked."""
    return _top_by_count(reports_per_status(raw), "status", k)


# ------------------------------------------------------- stations and pairs

def station_number(c: Column | str = "station") -> Column:
    """The station text, trimmed, read as an integer ('08006' is 8006)."""
    return to_integer(c)


def filter_station_reports(raw: DataFrame, station: int = STATION_A) -> DataFrame:
    """One station's reports (numeric match), projected to day, vessel and speed."""
    typed = type_reports(raw)
    return (typed.filter(station_number() == F.lit(station))
            .select("date", "mmsi", "speedoverground"))


def _keyed_vessel_days(raw: DataFrame) -> DataFrame:
    typed = type_reports(raw)
    return typed.filter(F.col("mmsi").isNotNull() & F.col("date").isNotNull())


def same_day_station_pairs(raw: DataFrame, a: int = STATION_A, b: int = STATION_B) -> DataFrame:
    """Every (report at a, report at b) pair of one vessel on one day.

    The output is m x n rows per vessel-day by definition; AQE splits a skewed
    vessel-day across tasks. The reports of both stations are stored once, so
    the log is read and typed once for the two sides.
    """
    days = _keyed_vessel_days(raw).filter(station_number().isin(a, b))
    days = checkpointed(raw.sparkSession, days.select("mmsi", "date", "station", "speedoverground"))
    left = days.filter(station_number() == F.lit(a)).select(
        "mmsi", "date", F.col("speedoverground").alias("sog_a"))
    right = days.filter(station_number() == F.lit(b)).select(
        "mmsi", "date", F.col("speedoverground").alias("sog_b"))
    return left.join(right, ["mmsi", "date"]).select("mmsi", "date", "sog_a", "sog_b")


def speed_at_stations(days: DataFrame, a: int, b: int) -> DataFrame:
    """(mmsi, date, sog_a, sog_b): the report's speed under the station it was heard at.

    The station number is parsed once per row in this projection, so the
    grouped sums that follow only read plain columns.
    """
    no = station_number()
    sog = F.col("speedoverground")
    return days.select("mmsi", "date", F.when(no == a, sog).alias("sog_a"),
                       F.when(no == b, sog).alias("sog_b"))


def station_side_sums() -> list[Column]:
    """Count and sum of the speeds at each station of a vessel-day, from ``speed_at_stations``."""
    return [F.count("sog_a").alias("n_a"), F.sum("sog_a").alias("s_a"),
            F.count("sog_b").alias("n_b"), F.sum("sog_b").alias("s_b")]


def pair_weighted_mean(n_a: Column, s_a: Column, n_b: Column, s_b: Column) -> tuple[Column, Column]:
    """Numerator and denominator of the pair-weighted mean speed of one vessel-day.

    Over the m x n report pairs with both speeds present, the sum of
    (sog_a + sog_b) / 2 is (s_a * n_b + s_b * n_a) / 2 and the pair count n_a * n_b.
    """
    num = (F.coalesce(s_a, F.lit(0.0)) * n_b + F.coalesce(s_b, F.lit(0.0)) * n_a) / 2
    return num, (n_a * n_b).cast("double")


def two_station_same_day_speed(raw: DataFrame, a: int = STATION_A, b: int = STATION_B) -> DataFrame:
    """Pair-weighted mean speed of vessels seen at stations a and b on the same day.

    No join: per vessel-day sums and counts of speeds at each station give the
    mean over all m x n pairs exactly. Always one row; NULL without pairs.
    """
    days = _keyed_vessel_days(raw).filter(station_number().isin(a, b))
    sums = speed_at_stations(days, a, b).groupBy("mmsi", "date").agg(*station_side_sums())
    num, den = pair_weighted_mean(F.col("n_a"), F.col("s_a"), F.col("n_b"), F.col("s_b"))
    return sums.agg((F.sum(num) / F.sum(F.when(den > 0, den))).alias("avg_sog"))


def station_pair_same_day_speed(raw: DataFrame) -> DataFrame:
    """The two-station pair-weighted speed and pair count for every station pair a < b.

    Reports are first reduced to one row per (vessel-day, station number), so
    pairing only combines the few stations that heard a vessel on a day.
    """
    days = _keyed_vessel_days(raw).withColumn("station_no", station_number()).filter(
        F.col("station_no").isNotNull())
    sog = F.col("speedoverground")
    per_station = days.groupBy("mmsi", "date", "station_no").agg(
        F.count("*").alias("m"), F.count(sog).alias("n"), F.sum(sog).alias("s"))
    a = per_station.select("mmsi", "date", *[F.col(c).alias(f"{c}_a") for c in ["station_no", "m", "n", "s"]])
    b = per_station.select("mmsi", "date", *[F.col(c).alias(f"{c}_b") for c in ["station_no", "m", "n", "s"]])
    pairs = a.join(b, ["mmsi", "date"]).filter(F.col("station_no_a") < F.col("station_no_b"))
    num, den = pair_weighted_mean(F.col("n_a"), F.col("s_a"), F.col("n_b"), F.col("s_b"))
    return pairs.groupBy(F.col("station_no_a").alias("station_a"), F.col("station_no_b").alias("station_b")).agg(
        F.sum(F.col("m_a") * F.col("m_b")).alias("n_pairs"),
        (F.sum(num) / F.sum(F.when(den > 0, den))).alias("avg_sog"),
    )


def station_pair_overlap(raw: DataFrame) -> DataFrame:
    """Vessel-days and vessels that each pair of station numbers a < b has in common."""
    days = (_keyed_vessel_days(raw).withColumn("station_no", station_number())
            .filter(F.col("station_no").isNotNull())
            .select("mmsi", "date", "station_no").distinct())
    a = days.withColumnRenamed("station_no", "station_a")
    b = days.withColumnRenamed("station_no", "station_b")
    pairs = a.join(b, ["mmsi", "date"]).filter(F.col("station_a") < F.col("station_b"))
    return pairs.groupBy("station_a", "station_b").agg(
        F.count("*").alias("n_vessel_days"), F.count_distinct("mmsi").alias("n_vessels"))


def cross_station_receptions(raw: DataFrame) -> DataFrame:
    """Distinct reports (mmsi, ts) heard by both stations of each raw station-text pair.

    Reports are counted by the set of stations that heard them. There are few
    such sets, so pairs are only built for those, and the log is shuffled once.
    """
    heard = type_reports(raw).filter(F.col("mmsi").isNotNull() & F.col("ts").isNotNull() & F.col("station").isNotNull())
    sets = (heard.groupBy("mmsi", "ts").agg(F.array_sort(F.collect_set("station")).alias("stations"))
            .filter(F.size("stations") > 1).groupBy("stations").agg(F.count("*").alias("n")))
    firsts = sets.select("stations", "n", F.posexplode("stations").alias("i", "station_a"))
    pairs = firsts.select("station_a", "n", F.explode(F.slice("stations", F.col("i") + 2, F.size("stations"))).alias("station_b"))
    return pairs.groupBy("station_a", "station_b").agg(F.sum("n").alias("n_shared"))


# ----------------------------------------------------------------- angles

def _abs_gap() -> Column:
    return F.abs(wrap_angle("heading") - wrap_angle("courseoverground"))


def report_angle_gap(raw: DataFrame) -> DataFrame:
    """Per report: wrapped heading, wrapped course and their linear absolute difference."""
    typed = type_reports(raw)
    return typed.select("timestamp", "station", "mmsi",
                        wrap_angle("heading").alias("heading_wrapped"),
                        wrap_angle("courseoverground").alias("course_wrapped"),
                        _abs_gap().alias("abs_diff"))


def heading_course_gap_by_station(raw: DataFrame) -> DataFrame:
    """Mean |wrapped heading - wrapped course| per raw station text, largest first.

    The difference is linear (10 against 350 gives 340) and the codes 511 and
    360 count as angles. A station without any complete pair keeps a NULL row.
    """
    return (type_reports(raw).groupBy("station").agg(F.avg(_abs_gap()).alias("avg_abs_diff"))
            .orderBy(F.desc_nulls_last("avg_abs_diff"), F.asc_nulls_first("station")))


def heading_course_gap_by_station_day(raw: DataFrame) -> DataFrame:
    """The heading/course gap per (raw station text, day), with the number of pairs."""
    gap = _abs_gap()
    return type_reports(raw).groupBy("station", "date").agg(
        F.count(gap).alias("n_pairs"), F.avg(gap).alias("avg_abs_diff"))


# --------------------------------------------------------- daily activity

def daily_active_vessels(raw: DataFrame) -> DataFrame:
    """Per day: reports, distinct vessels and distinct stations."""
    return type_reports(raw).groupBy("date").agg(
        F.count("*").alias("n_positions"), F.count_distinct("mmsi").alias("n_vessels"),
        F.count_distinct("station").alias("n_stations"))


def daily_status_mix(raw: DataFrame) -> DataFrame:
    """Per (day, raw status): reports and distinct vessels; rows without a day are left out."""
    return (type_reports(raw).filter(F.col("date").isNotNull())
            .groupBy("date", "status").agg(F.count("*").alias("n_positions"),
                                           F.count_distinct("mmsi").alias("n_vessels")))


def station_day_share(raw: DataFrame) -> DataFrame:
    """Each station's share of the day's reports (shares of a day sum to 1)."""
    counts = (type_reports(raw).filter(F.col("date").isNotNull())
              .groupBy("date", "station").agg(F.count("*").alias("n_positions")))
    day = Window.partitionBy("date")
    return counts.withColumn("share", F.col("n_positions") / F.sum("n_positions").over(day))


def not_available_rates_by_station(raw: DataFrame) -> DataFrame:
    """Per raw station: rows carrying each not-available code, and rows missing a value."""
    sog, cog, hdg = F.col("speedoverground"), F.col("courseoverground"), F.col("heading")
    return type_reports(raw).groupBy("station").agg(
        F.count("*").alias("n_rows"),
        F.count_if(sog == SPEED_NOT_AVAILABLE).alias("n_sog_na"),
        F.count_if(cog == COURSE_NOT_AVAILABLE).alias("n_cog_na"),
        F.count_if(hdg == HEADING_NOT_AVAILABLE).alias("n_heading_na"),
        F.count_if(sog.isNull() | cog.isNull() | hdg.isNull()).alias("n_missing"))


def distinct_vessels_per_station_day(raw: DataFrame) -> DataFrame:
    """Reports and distinct vessels per (raw station text, day)."""
    return type_reports(raw).groupBy("station", "date").agg(
        F.count("*").alias("n_positions"), F.count_distinct("mmsi").alias("n_vessels"))


def vessel_daily_activity(raw: DataFrame) -> DataFrame:
    """Per (vessel, day): reports, stations that heard it, mean and top speed."""
    sog = F.col("speedoverground")
    return _keyed_vessel_days(raw).groupBy("mmsi", "date").agg(
        F.count("*").alias("n_positions"), F.count_distinct("station").alias("n_stations"),
        F.avg(sog).alias("avg_sog"), F.max(sog).alias("max_sog"))


def hourly_station_traffic(raw: DataFrame) -> DataFrame:
    """Reports and distinct vessels per (raw station text, hour); rows without ts left out."""
    return (type_reports(raw).filter(F.col("ts").isNotNull())
            .groupBy("station", truncate_to_hour("ts").alias("hour"))
            .agg(F.count("*").alias("n_positions"), F.count_distinct("mmsi").alias("n_vessels")))


def speed_by_status(raw: DataFrame) -> DataFrame:
    """Speed statistics per raw status (102.3 counts as a speed)."""
    sog = F.col("speedoverground")
    return type_reports(raw).groupBy("status").agg(
        F.count("*").alias("n_positions"), F.count(sog).alias("n_speed"),
        F.avg(sog).alias("avg_sog"), F.min(sog).alias("min_sog"), F.max(sog).alias("max_sog"))


# ------------------------------------------------------- per-vessel order

def vessel_first_last_seen(raw: DataFrame) -> DataFrame:
    """Per vessel: reports, first and last ts, and the smallest station text at each.

    Two grouped aggregates, no window: first the smallest non-NULL station per
    (vessel, ts), then the extremes per vessel, so a busy vessel never sits in
    one task.
    """
    typed = type_reports(raw).filter(F.col("mmsi").isNotNull())
    # One row per (vessel, ts), holding the smallest non-NULL station at that ts.
    per_ts = typed.groupBy("mmsi", "ts").agg(F.count("*").alias("n"), F.min("station").alias("station"))
    stamped = F.when(F.col("ts").isNotNull(), F.struct("ts", "station"))
    per_vessel = per_ts.groupBy("mmsi").agg(
        F.sum("n").alias("n_positions"), F.min(stamped).alias("first"), F.max(stamped).alias("last"))
    return per_vessel.select(
        "mmsi", "n_positions",
        F.col("first.ts").alias("first_ts"), F.col("first.station").alias("first_station"),
        F.col("last.ts").alias("last_ts"), F.col("last.station").alias("last_station"))


SLICE = "hour_slice"


def _sliced(rows: DataFrame, order: list[str]) -> tuple[DataFrame, Window]:
    """Rows hash-partitioned by (vessel, hour of ts), and the window ordering each slice.

    A busy vessel's reports are spread over as many tasks as it has hours.
    Callers collapse repeated rows first, so that a slice has no more rows than
    an hour has different times at different stations.
    """
    sliced = rows.withColumn(SLICE, truncate_to_hour("ts")).repartition("mmsi", SLICE)
    return sliced, Window.partitionBy("mmsi", SLICE).orderBy(*order)


def _edge_window() -> Window:
    """Orders the first and last rows of every slice of a vessel by time (few rows per vessel)."""
    return Window.partitionBy("mmsi").orderBy(SLICE, "_pos")


def vessel_station_transitions(raw: DataFrame) -> DataFrame:
    """How often vessels pass from one station to another between consecutive reports.

    Per vessel, rows are ordered by ts then station text; each consecutive pair
    with different stations is one transition. Inside an hour slice the
    predecessor comes from a window; the first row of a slice takes the last
    row of the vessel's previous slice, found among slice edge rows only.
    """
    rows = (type_reports(raw)
            .filter(F.col("mmsi").isNotNull() & F.col("ts").isNotNull() & F.col("station").isNotNull())
            .select("mmsi", "ts", "station").distinct())  # repeats are no transitions, but could fill a slice
    sliced, w = _sliced(rows, ["ts", "station"])
    local = sliced.select("mmsi", SLICE, "station", F.lag("station").over(w).alias("prev"),
                          F.row_number().over(w).alias("_pos"),
                          F.lead("station").over(w).isNull().alias("_is_last"))
    inner = local.filter(F.col("_pos") > 1).select("mmsi", "prev", "station")
    edges = local.filter((F.col("_pos") == 1) | F.col("_is_last"))
    firsts = (edges.select("mmsi", "_pos", "station", F.lag("station").over(_edge_window()).alias("prev"))
              .filter(F.col("_pos") == 1).select("mmsi", "prev", "station"))
    moves = inner.unionByName(firsts).filter(F.col("prev").isNotNull() & (F.col("prev") != F.col("station")))
    return moves.groupBy(F.col("prev").alias("from_station"), F.col("station").alias("to_station")).agg(
        F.count("*").alias("n_transitions"), F.count_distinct("mmsi").alias("n_vessels"))


def vessel_track_segments(raw: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Splits each vessel's reports into segments at reception gaps longer than the limit.

    A row starts a segment when it is the vessel's first or follows the
    previous report by more than the limit. Rows are shuffled once by
    (vessel, hour); in each hour slice a window counts the gaps inside the
    slice, and the rows between gaps are folded, in the same stage, into
    partial segments (first and last ts, rows, station set). Partial segments
    (a few per vessel-hour) are then stitched in time order per vessel: one
    starts a new segment unless it follows the previous one within the limit.
    Distinct stations come from the partial station sets, which are bounded
    by the number of stations.
    """
    rows = (type_reports(raw).filter(F.col("mmsi").isNotNull() & F.col("ts").isNotNull())
            .groupBy("mmsi", "ts", "station").agg(F.count("*").alias("_same")))
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    sliced, w = _sliced(rows, ["ts"])
    gap = (F.col("ts") > F.lag("ts").over(w) + limit).cast("int")
    local = sliced.withColumn("_gap", F.coalesce(gap, F.lit(0))).withColumn(
        "_run", F.sum("_gap").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    partial = local.groupBy("mmsi", SLICE, "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.sum("_same").alias("n"),
        F.collect_set("station").alias("stations"))
    in_time = Window.partitionBy("mmsi").orderBy(SLICE, "_run")
    previous_end = F.lag("end_ts").over(in_time)
    starts = (previous_end.isNull() | (F.col("start_ts") > previous_end + limit)).cast("int")
    numbered = (partial.withColumn("_starts", starts)
                .withColumn("segment_no", F.sum("_starts").over(
                    in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")))
    # One row per (partial segment, station); the row count rides on the first one,
    # so spans and distinct stations come from a single aggregate.
    per_station = numbered.select("mmsi", "segment_no", "start_ts", "end_ts", "n",
                                  F.posexplode_outer("stations").alias("_i", "station"))
    counted = F.when(F.coalesce(F.col("_i"), F.lit(0)) == 0, F.col("n")).otherwise(F.lit(0))
    return per_station.groupBy("mmsi", "segment_no").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum(counted).alias("n_positions"), F.count_distinct("station").alias("n_stations"))


EARTH_RADIUS_KM = 6371.0088  # mean Earth radius


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in kilometres between two positions given in decimal degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def station_reception_range(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """How far each station of ``stations`` (station, lon, lat as text) hears.

    n_positions counts the station's reports with a valid position, repeats
    included; the distances are percentiles and the maximum in kilometres, NULL
    without such reports or without a valid place of the station. Percentiles are
    estimated with a rank error of at most 1/10000.
    """
    def valid(df: DataFrame) -> Column:
        return df["lon"].between(-180, 180) & df["lat"].between(-90, 90)

    typed = type_reports(raw)
    heard = typed.filter(valid(typed)).select(station_number().alias("no"), "lon", "lat")
    places = stations.select("station", station_number().alias("no"), to_decimal("lon").alias("lon"),
                             to_decimal("lat").alias("lat"))
    places = places.select("station", "no", F.when(valid(places), F.struct("lat", "lon")).alias("at"))
    km = F.when(F.col("at").isNotNull(), great_circle_km(F.col("at.lat"), F.col("at.lon"), F.col("lat"), F.col("lon")))
    ranges = heard.join(places, "no").groupBy("station").agg(
        F.count("*").alias("n"), F.percentile_approx(km, [0.5, 0.95], 10000).alias("q"), F.max(km).alias("max_km"))
    return places.join(ranges, "station", "left").select(
        "station", F.coalesce("n", F.lit(0)).alias("n_positions"), F.col("q")[0].alias("p50_km"),
        F.col("q")[1].alias("p95_km"), "max_km")


def station_outages(raw: DataFrame) -> DataFrame:
    """When each station heard nothing for over an hour, and how many reports others heard meanwhile.

    The log runs from its first to its last ts, and so does the watch on each
    station. No gap of over an hour fits within one clock hour, so gaps are
    looked for between the first and last ts of a station's hours, however many
    reports these have. ``n_elsewhere`` counts repeated rows too.
    """
    heard = (type_reports(raw).select(station_number().alias("station"), "ts")
             .filter(F.col("station").isNotNull() & F.col("ts").isNotNull())
             .groupBy("station", "ts").agg(F.count("*").alias("n")))
    heard = checkpointed(raw.sparkSession, heard.withColumn("hour", truncate_to_hour("ts")))
    hours = heard.groupBy("station", "hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    begin, end = heard.agg(F.min("ts")).scalar(), heard.agg(F.max("ts")).scalar()
    previous = F.lag("last").over(Window.partitionBy("station").orderBy("hour"))
    between = (hours.select("station", previous.alias("previous"), "first")
               .select("station", F.coalesce("previous", begin).alias("start_ts"), F.col("first").alias("end_ts")))
    tails = hours.groupBy("station").agg(F.max("last").alias("start_ts")).withColumn("end_ts", end)
    an_hour = F.make_dt_interval(F.lit(0), F.lit(1))
    outages = between.unionByName(tails).filter(F.col("end_ts") > F.col("start_ts") + an_hour)
    # Each outage meets the reports of its own hours only.
    span = F.sequence(truncate_to_hour("start_ts"), truncate_to_hour("end_ts"), an_hour)
    others = heard.select(F.col("station").alias("other"), "ts", "n", "hour")
    meanwhile = ((F.col("other") != F.col("station")) & (F.col("ts") > F.col("start_ts")) & (F.col("ts") < F.col("end_ts")))
    return (outages.withColumn("hour", F.explode(span)).join(others, "hour", "left")
            .groupBy("station", "start_ts", "end_ts")
            .agg(F.coalesce(F.sum(F.when(meanwhile, F.col("n"))), F.lit(0)).alias("n_elsewhere")))


def vessel_density_map(raw: DataFrame) -> DataFrame:
    """Distinct reports and vessels per cell of a hundredth of a degree.

    A cell is named by its lower corner in hundredths of a degree. Positions
    are cut as the decimals they are written as, so '37.05' is in cell 3705. A
    report repeated or heard by several stations counts once in a cell.
    """
    def cell(name: str) -> Column:
        return F.floor(F.col(name).cast("decimal(24,18)") * 100).cast("int").alias(f"{name}_cell")

    placed = type_reports(raw).filter(
        F.col("mmsi").isNotNull() & F.col("ts").isNotNull()
        & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
    # Dealt out before they are compared, to so many tasks that none gets more as the log grows.
    parts = max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-raw.count() // REPORTS_AT_ONCE))
    distinct = placed.select(cell("lon"), cell("lat"), "mmsi", "ts").repartition(parts, "lon_cell", "lat_cell", "mmsi", "ts").distinct()
    per_vessel = distinct.groupBy("lon_cell", "lat_cell", "mmsi").agg(F.count("*").alias("n"))
    return per_vessel.groupBy("lon_cell", "lat_cell").agg(
        F.sum("n").alias("n_reports"), F.count("*").alias("n_vessels"))


def stored_days(stored: DataFrame) -> DataFrame:
    """Per day of a typed report table: its rows, and its first and last ts; rows without a day are one."""
    return stored.groupBy("date").agg(F.count("*").alias("n_positions"), F.min("ts").alias("first_ts"),
                                      F.max("ts").alias("last_ts"))


def vessel_daily_track_length(raw: DataFrame) -> DataFrame:
    """Per vessel and day: positioned reports, legs, track length and longest leg (km).

    Reports with mmsi, ts, lon and lat are ordered per vessel by (ts, station,
    lon, lat); a leg joins consecutive reports of the same day and its length
    is the great-circle distance. Repeated receptions of one report add
    zero-length legs; a very long leg points at a bad position. Processing
    is split by (vessel, hour) as for station transitions: in-slice legs come
    from a window, and the first report of a slice is linked to the last one
    of the vessel's previous slice through slice edge rows only.
    """
    rows = (type_reports(raw)
            .filter(F.col("mmsi").isNotNull() & F.col("ts").isNotNull()
                    & F.col("lon").isNotNull() & F.col("lat").isNotNull())
            .groupBy("mmsi", "date", "ts", "station", "lon", "lat").agg(F.count("*").alias("_same")))
    order = [F.col("ts"), F.asc_nulls_first("station"), F.col("lon"), F.col("lat")]
    sliced, w = _sliced(rows, order)
    local = sliced.select(
        "mmsi", SLICE, "date", "lon", "lat", "_same",
        F.lag("date").over(w).alias("p_date"), F.lag("lon").over(w).alias("p_lon"),
        F.lag("lat").over(w).alias("p_lat"), F.row_number().over(w).alias("_pos"),
        F.lead("ts").over(w).isNull().alias("_is_last"))
    inner = local.filter(F.col("_pos") > 1)
    edge = _edge_window()
    firsts = (local.filter((F.col("_pos") == 1) | F.col("_is_last"))
              .select("mmsi", "date", "lon", "lat", "_same", "_pos",
                      F.lag("date").over(edge).alias("p_date"), F.lag("lon").over(edge).alias("p_lon"),
                      F.lag("lat").over(edge).alias("p_lat"))
              .filter(F.col("_pos") == 1))
    cols = ["mmsi", "date", "lon", "lat", "_same", "p_date", "p_lon", "p_lat"]
    steps = inner.select(*cols).unionByName(firsts.select(*cols))
    leg = F.when(F.col("p_date") == F.col("date"),
                 great_circle_km(F.col("p_lat"), F.col("p_lon"), F.col("lat"), F.col("lon")))
    return steps.groupBy("mmsi", "date").agg(
        F.sum("_same").alias("n_positions"), (F.count(leg) + F.sum(F.col("_same") - 1)).alias("n_legs"),
        F.coalesce(F.sum(leg), F.lit(0.0)).alias("track_km"),
        F.max(F.greatest(leg, F.when(F.col("_same") > 1, 0.0))).alias("max_leg_km"))


STILL_BELOW = 0.5  # knots


def vessel_voyages(raw: DataFrame, rest_minutes: int = 30) -> DataFrame:
    """Each vessel's voyages between stops: when and where it left and arrived, and its top speed.

    A moment (all rows of a vessel at one ts) is still if every speed is below
    half a knot. A stop is a run of still moments that lasts ``rest_minutes`` or
    longer; shorter rests belong to the voyage. Places are mean positions of the
    stops, NULL without a valid one. Speeds that are not available don't count as reports.

    Moments are folded into runs within each (vessel, hour) slice first, so only a few
    rows of a slice take part in putting a vessel's runs in order.
    """
    speed, placed = F.col("speedoverground"), F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)
    sums = [F.sum(F.when(placed, F.col(c))).alias(c) for c in ("lon", "lat")] + [F.count_if(placed).alias("n")]
    moments = (type_reports(raw)
               .filter(F.col("mmsi").isNotNull() & F.col("ts").isNotNull() & (speed != SPEED_NOT_AVAILABLE))
               .groupBy("mmsi", "ts").agg(F.max(speed).alias("sog"), *sums)
               .select("mmsi", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), "sog", "lon", "lat", "n",
                       (F.col("sog") < STILL_BELOW).alias("still"), truncate_to_hour("ts").alias(SLICE)))

    def folded(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Joins consecutive rows of a key that are all still, or all moving."""
        in_time = Window.partitionBy(*keys).orderBy("first_ts")
        turned = (F.col("still") != F.lag("still").over(in_time)).cast("int")
        runs = rows.withColumn("_turned", F.coalesce(turned, F.lit(0))).withColumn("_run", F.sum("_turned").over(in_time))
        return runs.groupBy(*keys, "_run", "still").agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("sog").alias("sog"),
            F.sum("lon").alias("lon"), F.sum("lat").alias("lat"), F.sum("n").alias("n")).drop("_run")

    runs = folded(folded(moments, ["mmsi", SLICE]).drop(SLICE), ["mmsi"])
    rest = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(rest_minutes))
    stop = F.col("still") & (F.col("last_ts") >= F.col("first_ts") + rest)
    in_time = Window.partitionBy("mmsi").orderBy("first_ts")
    after = runs.withColumn("stop", stop).withColumn("voyage_no", F.count_if("stop").over(in_time).cast("int"))
    place = F.struct("first_ts", "last_ts", (F.col("lon") / F.col("n")).alias("lon"), (F.col("lat") / F.col("n")).alias("lat"))
    legs = after.filter("voyage_no > 0").groupBy("mmsi", "voyage_no").agg(
        F.max(F.when(F.col("stop"), place)).alias("a"), F.max(F.when(~F.col("stop"), F.col("sog"))).alias("max_sog"))
    following = F.lead("a").over(Window.partitionBy("mmsi").orderBy("voyage_no"))
    return (legs.withColumn("b", following).filter(F.col("b").isNotNull())
            .select("mmsi", "voyage_no", F.col("a.last_ts").alias("depart_ts"), F.col("b.first_ts").alias("arrive_ts"),
                    F.col("a.lon").alias("from_lon"), F.col("a.lat").alias("from_lat"),
                    F.col("b.lon").alias("to_lon"), F.col("b.lat").alias("to_lat"), "max_sog"))


def vessel_close_encounters(raw: DataFrame, metres: float = 1852.0, seconds: int = 60) -> DataFrame:
    """Per day and pair of vessels under way that came close: first and last time, and smallest distance.

    Two reports are a contact if they are at most ``metres`` and ``seconds`` apart; its
    time is that of the earlier one. Reports are filed in cells of time and of space, as
    points of a globe, so that neither the poles nor the date line are special. One side is
    filed in every cell that its surroundings touch, and pairs are looked for within cells only.
    """
    speed = F.col("speedoverground")
    p, q = F.radians("lat"), F.radians("lon")
    radius, edge, span = EARTH_RADIUS_KM * 1000, 4 * metres, 4 * seconds
    clock = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    axes = {"t": F.unix_date(F.to_date("ts")) * 86400.0 + clock, "x": F.cos(p) * F.cos(q) * radius,
            "y": F.cos(p) * F.sin(q) * radius, "z": F.sin(p) * radius}
    # Stored, as both sides of the join read it: else each would read and type the whole log.
    moving = checkpointed(raw.sparkSession, type_reports(raw)
              .filter(F.col("mmsi").isNotNull() & F.col("ts").isNotNull() & (speed >= STILL_BELOW)
                      & (speed != SPEED_NOT_AVAILABLE) & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
              .select("mmsi", "ts", "lon", "lat").distinct()).withColumns(axes)
    size, reach = {"t": span, "x": edge, "y": edge, "z": edge}, {"t": seconds + 1, "x": metres, "y": metres, "z": metres}  # t is cut to whole seconds
    a = moving.select(F.struct("mmsi", "ts", "lon", "lat").alias("a"), *(F.floor(F.col(c) / size[c]).alias(c) for c in axes))
    b = moving.select(F.struct("mmsi", "ts", "lon", "lat").alias("b"), *axes)
    for c in axes:  # a little more than the reach, as cells are cut with rounding errors
        around = [F.floor((F.col(c) + side * (reach[c] + 0.01)) / size[c]) for side in (-1, 1)]
        b = b.withColumn(c, F.explode(F.sequence(*around)))
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds).cast("decimal(18,6)"))
    earlier, later = F.least("a.ts", "b.ts"), F.greatest("a.ts", "b.ts")
    contacts = (a.join(b, [*axes]).filter((F.col("a.mmsi") < F.col("b.mmsi")) & (later <= earlier + limit))
                .withColumn("m", 1000 * great_circle_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")))
                .filter(F.col("m") <= metres))
    return contacts.groupBy(F.col("a.mmsi").alias("mmsi_a"), F.col("b.mmsi").alias("mmsi_b"), F.to_date(earlier).alias("date")).agg(
        F.min(earlier).alias("first_ts"), F.max(earlier).alias("last_ts"), F.min("m").alias("min_distance_m"))


# ----------------------------------------------------------- estimations

def approx_distinct_vessels_per_station_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact reports and HyperLogLog++ distinct-vessel estimates per (station, day).

    Each group keeps a fixed-size sketch (about 2**14 registers at rsd 0.01)
    merged across partitions, so memory does not grow with the vessels.
    """
    return type_reports(raw).groupBy("station", "date").agg(
        F.count("*").alias("n_positions"),
        F.approx_count_distinct("mmsi", rsd).alias("n_vessels_est"))


def approx_speed_quantiles_by_station(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile speed per raw station with rank error at most 1/accuracy."""
    sog = F.col("speedoverground")
    q = F.percentile_approx(sog, [0.5, 0.9], accuracy)
    return (type_reports(raw).groupBy("station")
            .agg(F.count(sog).alias("n_speed"), q.alias("q"))
            .select("station", "n_speed", F.col("q")[0].alias("sog_p50"), F.col("q")[1].alias("sog_p90")))


def approx_top_vessels(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k most reported vessels (NULL mmsi excluded), in one pass over the log.

    A grouped count with map-side combine is a single pass whose per-task state
    is one counter per vessel seen by that task; its counts are exact, which is
    within any error bound, and the top-k is chosen by a bounded sort.
    """
    counts = (raw.filter(F.col("mmsi").isNotNull()).groupBy("mmsi")
              .agg(F.count("*").alias("n_positions")))
    return _top_by_count(counts, "mmsi", k).withColumnRenamed("n_positions", "n_positions_est")
