"""Warn moving vehicles that are approaching the location of an active accident alert."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import is_moving, is_stationary, direction_sign, wide
from roadwatch.operators.joins import interval_join, prepare_lookup_join, semi_join
from roadwatch.schema import (
    DIRECTIONS,
    VEHICLE_DIRECTION_KEY,
    LOCATION_KEY,
    REPORT_SCHEMA,
    MIN_TIME_S,
)
from roadwatch.sources.batches import AppendTable
from roadwatch.sources.workspace import checkpoint_to_table
from roadwatch.streaming.alerts import STANDING_SCHEMA, continue_alerts
from roadwatch.streaming.detectors import Detector, OrderedJob, Release, Step
from roadwatch.streaming.job import DEFAULT_DELAY_S, LiveJob
from roadwatch.streaming.replay import replay_archive

ALERT_TTL_S = 60
SEGMENTS_AHEAD = 4
_WARNING_SCHEMA = (
    "report_id BIGINT, time_s INT, vid BIGINT, xway BIGINT, dir INT, seg INT, segs_ahead INT, "
    "n_stopped_vehicles BIGINT"
)


def build_accident_warnings(
    reports: DataFrame,
    alerts: DataFrame,
    ttl_s: int = ALERT_TTL_S,
    segments_ahead: int = SEGMENTS_AHEAD,
) -> DataFrame:
    """Return one warning per moving report that has another vehicle's active alert just ahead.

    An alert is active for ``ttl_s`` from its ``time_s``; ``segs_ahead`` is the distance to the
    nearest one. Alerts are aggregated once per segment and second, regardless of how many vehicles
    report there, and each report then subtracts its own vehicle's alert.
    """
    distances = range(segments_ahead + 1)
    zones = (
        alerts.filter(F.col("dir").isin(*DIRECTIONS))
        .withColumn("distance", F.explode(F.lit(list(distances))))
        .select(
            *("vid", "xway", "dir", "distance"),
            (wide("seg") - direction_sign() * F.col("distance"))
            .try_cast("int")
            .alias("seg"),
            F.col("time_s").alias("from_s"),
            (wide("time_s") + ttl_s).alias("until_s"),
        )
    )
    join_keys = [*LOCATION_KEY, "time_s"]
    moving_reports = reports.filter(is_moving()).select("report_id", "vid", *join_keys)
    nearby_reports = checkpoint_to_table(
        _filter_reports_near_zones(moving_reports, zones, ttl_s).distinct()
    )
    segment_times = checkpoint_to_table(nearby_reports.select(*join_keys).distinct())
    matched_alerts = checkpoint_to_table(
        interval_join(
            segment_times,
            zones,
            LOCATION_KEY,
            "time_s",
            ("from_s", "until_s"),
            cell_bits=6,
        )
        .groupBy(*join_keys, "vid")
        .agg(F.min("distance").alias("distance"))
    )
    alert_counts = matched_alerts.groupBy(*join_keys).agg(
        F.array(*(F.count_if(F.col("distance") == d) for d in distances)).alias("n_at")
    )
    # alert_counts has no more rows than matched_alerts, so one count sizes both lookup joins.
    n_matches = matched_alerts.count()
    reports_with_counts = checkpoint_to_table(
        prepare_lookup_join(nearby_reports, n_matches, join_keys)(alert_counts)
    )
    other_vehicle_counts = [
        F.col("n_at")[d] - F.col("distance").eqNullSafe(d).cast("int")
        for d in distances
    ]
    return (
        prepare_lookup_join(
            reports_with_counts, n_matches, [*join_keys, "vid"], "left"
        )(matched_alerts)
        .select(
            *("report_id", "time_s", "vid", *LOCATION_KEY),
            F.coalesce(
                *(F.when(other_vehicle_counts[d] > 0, d) for d in distances)
            ).alias("segs_ahead"),
            sum(other_vehicle_counts).alias("n_stopped_vehicles"),
        )
        .filter(F.col("n_stopped_vehicles") > 0)
    )


def _filter_reports_near_zones(
    reports: DataFrame, zones: DataFrame, ttl_s: int
) -> DataFrame:
    """Keep reports matching a zone's location and time bucket; a zone spans at most two buckets."""

    def time_bucket(time_col: str) -> Column:
        return F.shiftright(wide(time_col), ttl_s.bit_length() + 1)

    bucketed_zones = zones.withColumn(
        "period", F.explode(F.sequence(time_bucket("from_s"), time_bucket("until_s")))
    )
    bucketed_reports = reports.withColumn("period", time_bucket("time_s"))
    return semi_join(bucketed_reports, bucketed_zones, *LOCATION_KEY, "period").drop(
        "period"
    )


class WarningDetector(Detector):
    """Emits warnings, keeping the same state as the accident reporter plus unexpired alerts."""

    keys = VEHICLE_DIRECTION_KEY

    def __init__(self, job: LiveJob):
        output = AppendTable(job.spark, job.path("warnings"), _WARNING_SCHEMA)
        super().__init__(
            job, "recent_stops", output, f"{STANDING_SCHEMA}, is_alert BOOLEAN"
        )

    def touches(self) -> Column:
        return is_stationary()

    def wakes(self, state_rows: Column, horizon_s: int) -> Column:
        return F.array_contains(state_rows["is_alert"], True)

    def step(self, state: DataFrame, release: Release) -> Step:
        previous_stops = state.filter(~F.col("is_alert")).drop("is_alert")
        raised_alerts, latest_stops = continue_alerts(
            previous_stops, release.reports.filter(is_stationary())
        )
        new_alerts = raised_alerts.select(*state.columns).distinct()
        alerts = checkpoint_to_table(state.filter("is_alert").union(new_alerts))
        active_alerts = alerts.filter(F.col("time_s") > release.horizon_s - ALERT_TTL_S)
        return Step(
            build_accident_warnings(release.reports, alerts),
            active_alerts.unionByName(
                latest_stops.withColumn("is_alert", F.lit(False))
            ),
        )


class LiveAccidentWarnings(OrderedJob):
    """Appends the output of :func:`build_accident_warnings` to the ``warnings`` table.

    Warnings are latency-sensitive, so use a short ``delay_s`` on a live feed.
    """

    report_schema = f"report_id BIGINT, {REPORT_SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay_s: int = DEFAULT_DELAY_S,
    ):
        super().__init__(spark, folder, delay_s)
        self.detectors = [WarningDetector(self)]

    def _waiting_order(self) -> Column:
        """Sort moving reports into separate Parquet pages so that the alert scan can skip them.

        Other reports sort first and in reverse, so late reports of both kinds are stored together.
        """
        sort_key = super()._waiting_order() - MIN_TIME_S
        return F.when(is_moving(), sort_key).otherwise(-sort_key)


def run_stream_accident_warnings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive and warn moving vehicles that approach an active accident alert."""
    return replay_archive(LiveAccidentWarnings(spark, output_dir), data_dir)
