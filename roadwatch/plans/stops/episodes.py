"""Stop episodes, which merge the alerts of a stop into one incident, and accident hotspots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    is_stationary,
    distance_metres,
    seconds_since_previous_report,
)
from roadwatch.operators.ranking import top_n_per_group
from roadwatch.operators.totals import max_of, last_of, min_of, row_count
from roadwatch.plans.stops.alerts import (
    ALERT_COLUMNS,
    ALERT_REPORTS,
    STOP_ORDER,
    with_stop_frames,
)
from roadwatch.schema import (
    DIRECTIONS,
    VEHICLE_DIRECTION_KEY,
    MAX_REPORT_GAP_S,
    LOCATION_KEY,
    TRACK_KEY,
)
from roadwatch.sources.tables import read_reports

STOP_KEY = ("vid", "dir", "time1", "pos")


def find_stationary_runs(
    stationary_reports: DataFrame, n_reports: int = ALERT_REPORTS
) -> DataFrame:
    """Group consecutive zero-speed reports at the same position into runs.

    ``raised_s`` is null for runs too short to raise an alert.
    """
    frames = with_stop_frames(
        stationary_reports.select(*VEHICLE_DIRECTION_KEY, *STOP_ORDER), n_reports
    )
    return frames.runs(
        continues=F.col("pos") == F.col("prev_pos"),
        time1=min_of("time_s"),
        time2=max_of("time_s"),
        xway=last_of("xway"),
        seg=last_of("seg"),
        pos=min_of("pos"),
        raised_s=min_of(F.when(F.col("is_alert"), F.col("time_s"))),
        n_reports=row_count(),
    )


def find_stop_episodes(reports: DataFrame, n_reports: int = ALERT_REPORTS) -> DataFrame:
    """Return one row per stop: a run of at least ``n_reports`` zero-speed reports at one position.

    Highway and segment come from the last report. ``raised_s`` is the time of the first alert.
    """
    runs = find_stationary_runs(reports.filter(is_stationary()), n_reports)
    return runs.filter(F.isnotnull("raised_s")).select(
        *ALERT_COLUMNS, "raised_s", "n_reports"
    )


def find_stops_with_valid_direction(reports: DataFrame) -> DataFrame:
    """Return stops with a valid direction, so that upstream and downstream are defined."""
    return find_stop_episodes(reports.filter(F.col("dir").isin(*DIRECTIONS))).select(
        *ALERT_COLUMNS
    )


def drifting_stops(reports: DataFrame, drift_m: int = 20) -> DataFrame:
    """Find stops that raised no alert because of position drift.

    A drifting stop is four or more zero-speed reports on one carriageway, each within
    ``drift_m`` and three minutes of the previous report, none of which raised an alert.
    """
    stationary_reports = reports.filter(is_stationary()).select(
        *VEHICLE_DIRECTION_KEY, *STOP_ORDER
    )
    continues_run = (
        (F.col("xway") == F.col("prev_xway"))
        & (seconds_since_previous_report() <= MAX_REPORT_GAP_S)
        & (distance_metres("prev_pos", "pos") <= drift_m)
    )
    stationary_runs = (
        with_stop_frames(stationary_reports)
        .with_previous("time_s", "xway")
        .runs(
            continues=continues_run,
            time1=min_of("time_s"),
            time2=max_of("time_s"),
            xway=min_of("xway"),
            min_pos=min_of("pos"),
            max_pos=max_of("pos"),
            n_reports=row_count(),
            has_alert=max_of("is_alert"),
        )
    )
    missed_stops = stationary_runs.filter(
        (F.col("n_reports") >= ALERT_REPORTS) & ~F.col("has_alert")
    )
    return missed_stops.select(
        "time1", "time2", *TRACK_KEY, "min_pos", "max_pos", "n_reports"
    )


def accident_hotspots(
    reports: DataFrame, n: int = 3, min_vehicles: int = 20
) -> DataFrame:
    """Return the top ``n`` locations on each highway by stops per vehicle.

    Locations with fewer than ``min_vehicles`` distinct vehicles are excluded.
    """
    stop_counts = (
        find_stop_episodes(reports)
        .groupBy(*LOCATION_KEY)
        .agg(F.count("*").alias("n_stops"))
    )
    stop_rates = (
        reports.groupBy(*LOCATION_KEY)
        .agg(F.count_distinct("vid").alias("n_vehicles"))
        .filter(F.col("n_vehicles") >= min_vehicles)
        .join(stop_counts, list(LOCATION_KEY))
        .withColumn("stops_per_1000", 1000 * F.col("n_stops") / F.col("n_vehicles"))
    )
    order_by = [F.desc("stops_per_1000"), F.desc("n_stops"), "dir", "seg"]
    return top_n_per_group(stop_rates, ["xway"], order_by, n).select(
        "xway", "rank_no", "dir", "seg", "n_stops", "n_vehicles", "stops_per_1000"
    )


def run_stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the alerts of each stop into one incident."""
    return find_stop_episodes(read_reports(spark, data_dir))


def run_drifting_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stops that the accident reporter missed because of position drift."""
    return drifting_stops(read_reports(spark, data_dir))


def run_accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three segments on each highway by stops per vehicle."""
    return accident_hotspots(read_reports(spark, data_dir))
