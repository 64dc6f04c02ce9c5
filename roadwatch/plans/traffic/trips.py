"""Sessionize vehicle reports into trips and aggregate them into origin-destination flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    floor_div,
    distance_metres,
    seconds_between,
    seconds_since_previous_report,
)
from roadwatch.operators.ranking import percentile, cumulative_histogram
from roadwatch.operators.series import Series
from roadwatch.operators.totals import (
    first_of,
    max_of,
    last_of,
    min_of,
    row_count,
    sum_of,
)
from roadwatch.schema import MAX_REPORT_GAP_S
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table


def build_vehicle_steps(reports: DataFrame) -> Series:
    """Order each vehicle's reports across highways and add the previous time and location."""
    order_cols = ["time_s", "pos", "xway", "seg"]
    return Series.of(
        reports.select("vid", *order_cols, "spd"), ["vid"], order_cols
    ).with_previous(*order_cols)


def build_vehicle_trips(reports: DataFrame, gap_s: int = MAX_REPORT_GAP_S) -> DataFrame:
    """Return one row per trip with its start, end, maximum speed and highway distance in metres.

    Only a reporting gap longer than ``gap_s`` ends a trip; changing highway or direction does not.
    """
    is_same_trip = seconds_since_previous_report() <= gap_s
    is_along_highway = is_same_trip & (F.col("xway") == F.col("prev_xway"))
    trips = build_vehicle_steps(reports).runs(
        continues=is_same_trip,
        time1=min_of("time_s"),
        time2=max_of("time_s"),
        from_xway=first_of("xway"),
        from_seg=first_of("seg"),
        to_xway=last_of("xway"),
        to_seg=last_of("seg"),
        n_reports=row_count(),
        distance_m=sum_of(
            F.when(is_along_highway, distance_metres("prev_pos", "pos")).otherwise(0)
        ),
        max_spd=max_of("spd"),
    )
    return trips.drop("run_no")


def compute_origin_destination_flows(
    reports: DataFrame, segments_per_zone: int = 10
) -> DataFrame:
    """Compute trip count, distinct vehicles and median duration per origin and destination zone.

    Zero-duration trips are excluded. For an even count, the median is the lower middle value.
    """
    flow_keys = ["from_xway", "from_zone", "to_xway", "to_zone"]
    zone_cols = {
        f"{prefix}_zone": floor_div(f"{prefix}_seg", segments_per_zone)
        for prefix in ("from", "to")
    }
    trips = checkpoint_to_table(
        build_vehicle_trips(reports)
        .withColumns({name: zone.cast("int") for name, zone in zone_cols.items()})
        .select(
            *flow_keys, "vid", seconds_between("time1", "time2").alias("duration_s")
        )
        .filter(F.col("duration_s") > 0)
    )
    medians = (
        cumulative_histogram(trips, flow_keys, "duration_s")
        .groupBy(*flow_keys)
        .agg(percentile("duration_s", 50).alias("median_duration_s"))
    )
    volumes = trips.groupBy(*flow_keys).agg(
        F.count("*").alias("n_trips"), F.count_distinct("vid").alias("n_vehicles")
    )
    return volumes.join(medians, flow_keys)


def run_vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's reports into trips."""
    return build_vehicle_trips(read_reports(spark, data_dir))


def run_origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips between ten-segment zones and compute their median duration."""
    return compute_origin_destination_flows(read_reports(spark, data_dir))
