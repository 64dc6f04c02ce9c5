"""Speeding fines based on the effective limit at each report's location and time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    matching_direction_keys,
    direction_join_key,
    wide,
)
from roadwatch.operators.joins import interval_join, lookup_join
from roadwatch.operators.series import Series
from roadwatch.plans.speeding.radar import FINE_COLUMNS, RADAR_LIMIT_MPH
from roadwatch.schema import MAX_TIME_S
from roadwatch.sources.tables import read_reports, read_table

_ZONE_SCHEDULE_KEY = ["xway", "seg", "zone_dir"]


def with_posted_limit(df: DataFrame, road_segments: DataFrame) -> DataFrame:
    """Add the posted ``limit_mph`` of each row's segment, defaulting to the radar limit."""
    limits = road_segments.select("xway", "seg", "limit_mph")
    return lookup_join(df, limits, ["xway", "seg"], "left").fillna(
        {"limit_mph": RADAR_LIMIT_MPH}
    )


def explode_zone_segments(work_zones: DataFrame) -> DataFrame:
    """Return one row per work zone and ``seg``, active from ``from_s`` to ``last_s`` inclusive."""
    return (
        work_zones.withColumnRenamed("dir", "zone_dir")
        .withColumn("last_s", F.coalesce(wide("to_s") - 1, F.lit(MAX_TIME_S)))
        .withColumn("seg", F.explode(F.array_distinct(F.array_compact("segs"))))
        .filter(F.col("from_s") <= F.col("last_s"))
        .drop("to_s", "segs")
    )


def build_zone_schedule(work_zones: DataFrame) -> DataFrame:
    """Flatten work zones into non-overlapping intervals, each with its lowest-limit zone.

    Each segment has one schedule per direction, plus one for zones that apply to all directions.
    This caps join fan-out at two intervals per report, however many zones overlap on its segment.
    """
    zones = explode_zone_segments(work_zones).withColumn(
        "zone_dir", direction_join_key("zone_dir")
    )
    boundaries = zones.select(
        *_ZONE_SCHEDULE_KEY,
        F.explode(F.array(wide("from_s"), F.col("last_s") + 1)).alias("start_s")
    )
    intervals = (
        Series.of_distinct(boundaries, _ZONE_SCHEDULE_KEY, ["start_s"])
        .with_next("start_s")
        .rows
    )
    return (
        interval_join(
            intervals,
            zones,
            _ZONE_SCHEDULE_KEY,
            "start_s",
            ("from_s", "last_s"),
            cell_bits=12,
        )
        .groupBy(
            *_ZONE_SCHEDULE_KEY, "start_s", (F.col("next_start_s") - 1).alias("end_s")
        )
        .agg(F.min(F.struct("limit_mph", "zone_id")).alias("strictest"))
        .select(*_ZONE_SCHEDULE_KEY, "start_s", "end_s", "strictest.*")
    )


def posted_limit_fines(
    reports: DataFrame, road_segments: DataFrame, work_zones: DataFrame
) -> DataFrame:
    """Return one fine per report that exceeds the lowest of its posted and work zone limits.

    ``zone_id`` is the lowest id among zones with that limit, or null if only the posted limit
    sets it.
    """
    reports = reports.select("report_id", *FINE_COLUMNS)
    schedule = build_zone_schedule(work_zones)
    keyed_reports = reports.withColumn("zone_dir", F.explode(matching_direction_keys()))
    zone_reports = interval_join(
        keyed_reports,
        schedule,
        _ZONE_SCHEDULE_KEY,
        "time_s",
        ("start_s", "end_s"),
        cell_bits=12,
    )
    # Exceeding any limit implies exceeding the lowest, so it is safe to filter before aggregating.
    return (
        with_posted_limit(reports, road_segments)
        .unionByName(zone_reports, allowMissingColumns=True)
        .filter(F.col("spd") > F.col("limit_mph"))
        .groupBy(*reports.columns)
        .agg(F.min(_limit_sort_key()).alias("strictest"))
        .select(*reports.columns, "strictest.limit_mph", "strictest.zone_id")
    )


def _limit_sort_key() -> Column:
    return F.struct("limit_mph", F.isnull("zone_id").alias("is_posted"), "zone_id")


def run_posted_limit_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fines using posted segment limits and active work zone limits."""
    return posted_limit_fines(
        read_reports(spark, data_dir),
        read_table(spark, data_dir, "road_segments"),
        read_table(spark, data_dir, "work_zones"),
    )
