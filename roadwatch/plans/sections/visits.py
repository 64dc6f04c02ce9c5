"""Average speed as the mean reported speed, evaluated when a vehicle exits a set of segments.

A *visit* is a run of a vehicle's consecutive reports inside the segments, in one direction. The
next report is its *exit*. Reporting gaps and highway changes do not end a visit.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import truncated_mean
from roadwatch.operators.joins import lookup_join
from roadwatch.operators.series import Series
from roadwatch.operators.totals import max_of, last_of, min_of, row_count, sum_of
from roadwatch.plans.sections.traversals import CONTROLLED_SECTION, SECTION_LIMIT_MPH
from roadwatch.plans.speeding.limits import explode_zone_segments
from roadwatch.schema import VEHICLE_DIRECTION_KEY, TRACK_KEY
from roadwatch.sources.tables import read_reports, read_table
from roadwatch.sources.workspace import checkpoint_to_table

MIN_VISIT_REPORTS = 5
VISIT_ORDER = ("time_s", "pos", "xway", "seg", "spd")
EXIT_FINE_SCHEMA = "time1 INT, time2 INT, vid BIGINT, xway BIGINT, dir INT, avg_spd INT"


def build_section_visits(
    reports: DataFrame, segments: Iterable[int] = CONTROLLED_SECTION.segments
) -> DataFrame:
    """Return all visits with their aggregates, numbered from 1 per vehicle and direction.

    ``time2`` and ``exit_xway`` come from the exit report, and are null until the vehicle exits.
    """
    visits = aggregate_visits(
        reports.select(*VEHICLE_DIRECTION_KEY, *VISIT_ORDER),
        segments,
        F.lit(1),
        F.col("spd"),
    )
    return visits.withColumnRenamed("run_no", "visit_no")


def aggregate_visits(
    df: DataFrame, segments: Iterable[int], n_reports: Column, spd_sum: Column
) -> DataFrame:
    """Group rows into visits; each row represents ``n_reports`` speeds summing to ``spd_sum``."""
    segments = list(segments)
    is_inside = F.col("seg").isin(segments)
    was_inside = F.col("prev_seg").isin(segments)
    series = Series.of(df, VEHICLE_DIRECTION_KEY, VISIT_ORDER).with_previous("seg")
    return series.runs(
        among=is_inside | was_inside,
        continues=was_inside,
        time1=min_of("time_s"),
        time2=max_of(F.when(~is_inside, F.col("time_s"))),
        exit_xway=max_of(F.when(~is_inside, F.col("xway"))),
        n_reports=sum_of(F.when(is_inside, n_reports)),
        spd_sum=sum_of(F.when(is_inside, spd_sum)),
    ).withColumn("avg_spd", truncated_mean("spd_sum", "n_reports"))


def compute_visit_fines(
    visits: DataFrame,
    limit_mph: int = SECTION_LIMIT_MPH,
    min_reports: int = MIN_VISIT_REPORTS,
) -> DataFrame:
    """Return a fine for each qualifying visit, in :data:`EXIT_FINE_SCHEMA`."""
    return visits.filter(_should_fine(F.lit(limit_mph), min_reports)).select(
        "time1", "time2", "vid", F.col("exit_xway").alias("xway"), "dir", "avg_spd"
    )


def section_exit_fines(
    reports: DataFrame,
    segments: Iterable[int] = CONTROLLED_SECTION.segments,
    limit_mph: int = SECTION_LIMIT_MPH,
    min_reports: int = MIN_VISIT_REPORTS,
) -> DataFrame:
    """Fine completed visits that meet ``min_reports`` and whose truncated mean is over the limit."""
    return compute_visit_fines(
        build_section_visits(reports, segments), limit_mph, min_reports
    )


def work_zone_exit_fines(
    reports: DataFrame, work_zones: DataFrame, min_reports: int = MIN_VISIT_REPORTS
) -> DataFrame:
    """Compute exit fines per work zone, using its segments, active period, direction and limit.

    A zone only considers reports from its own highway, and a visit also ends when the zone expires.
    Each track is sorted once for all zones; only reports inside a zone are replicated for it.
    """
    order_cols = ["time_s", "pos", "seg", "spd"]
    track = Series.of_distinct(reports, TRACK_KEY, order_cols, n_copies=row_count())
    points = (
        track.with_columns(point=F.struct(*order_cols))
        .with_previous("point")
        .with_next("time_s")
    )
    zone_cols = ["zone_id", "limit_mph"]
    zone_reports = checkpoint_to_table(
        lookup_join(points.rows, explode_zone_segments(work_zones), ["xway", "seg"])
        .filter(F.coalesce("zone_dir", "dir") == F.col("dir"))
        .filter(F.col("time_s").between(F.col("from_s"), F.col("last_s")))
        .withColumnRenamed("prev_point", "came_from")
        .select(
            *zone_cols,
            *TRACK_KEY,
            "time_s",
            "spd",
            "n_copies",
            "point",
            "came_from",
            "next_time_s"
        )
    )
    zone_series = Series.of(
        zone_reports, [*zone_cols, *TRACK_KEY], ["point"]
    ).with_previous("point")
    visits = zone_series.runs(
        # A visit continues if the track's previous point is also the previous point in the zone.
        continues=F.col("came_from") == F.col("prev_point"),
        time1=min_of("time_s"),
        time2=last_of("next_time_s"),
        n_reports=sum_of("n_copies"),
        spd_sum=sum_of(F.col("spd") * F.col("n_copies")),
    )
    return (
        visits.withColumn("avg_spd", truncated_mean("spd_sum", "n_reports"))
        .filter(_should_fine(F.col("limit_mph"), min_reports))
        .select(
            "zone_id", "time1", "time2", *TRACK_KEY, "avg_spd", "n_reports", "limit_mph"
        )
    )


def _should_fine(limit_mph: Column, min_reports: int) -> Column:
    has_ended = F.isnotnull("time2")
    return (
        has_ended & (F.col("n_reports") >= min_reports) & (F.col("avg_spd") > limit_mph)
    )


def run_section_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all open and completed visits to segments 52 to 56 with their aggregates."""
    return build_section_visits(read_reports(spark, data_dir))


def run_section_exit_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine vehicles that exit segments 52 to 56 with a mean reported speed over 60 mph."""
    return section_exit_fines(read_reports(spark, data_dir))


def run_work_zone_exit_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine vehicles that exit a work zone with a mean reported speed over its limit."""
    zones = read_table(spark, data_dir, "work_zones")
    return work_zone_exit_fines(read_reports(spark, data_dir), zones)
