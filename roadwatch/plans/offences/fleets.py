"""Fleet driving metrics, with each report attributed to the vehicle's operator at report time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import is_regular_interval, distance_metres, wide
from roadwatch.operators.joins import semi_join
from roadwatch.operators.series import Series
from roadwatch.plans.archive.register import with_vehicle_record
from roadwatch.plans.speeding.radar import is_speeding
from roadwatch.schema import MAX_STEP_M, TRACK_KEY
from roadwatch.sources.tables import read_reports, read_table
from roadwatch.sources.workspace import checkpoint_to_table


def fleet_scorecard(
    reports: DataFrame, vehicle_records: DataFrame, sharp_drop_mph: int = 40
) -> DataFrame:
    """Aggregate vehicles, reports, speeding reports, metres driven and sharp slowdowns per fleet.

    Reports are deduplicated. Distance and slowdowns use only plausible steps between consecutive
    reports on a track at a regular interval. Each step is attributed to its later report's fleet.
    """
    fleet_records = vehicle_records.filter(F.isnotnull("fleet_id"))
    fleet_vehicle_reports = semi_join(reports, fleet_records, "vid")
    track = Series.of_distinct(
        fleet_vehicle_reports, TRACK_KEY, ["time_s", "pos", "spd", "report_id"]
    )
    distance_m = distance_metres("prev_pos", "pos")
    is_valid_step = is_regular_interval() & (distance_m <= MAX_STEP_M)
    steps = track.with_previous("time_s", "pos", "spd").rows.select(
        "vid",
        "time_s",
        is_speeding().alias("is_speeding"),
        F.when(is_valid_step, distance_m).otherwise(0).alias("metres"),
        (is_valid_step & (wide("prev_spd") - F.col("spd") >= sharp_drop_mph)).alias(
            "is_sharp"
        ),
    )
    return (
        with_vehicle_record(checkpoint_to_table(steps), vehicle_records, "fleet_id")
        .filter(F.isnotnull("fleet_id"))
        .groupBy("fleet_id")
        .agg(
            F.count_distinct("vid").alias("n_vehicles"),
            F.count("*").alias("n_reports"),
            F.count_if("is_speeding").alias("n_speeding"),
            F.sum("metres").alias("distance_m"),
            F.count_if("is_sharp").alias("n_sharp_slowdowns"),
        )
    )


def run_fleet_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fleet by distance, speeding and sharp slowdowns."""
    records = read_table(spark, data_dir, "vehicle_records")
    return fleet_scorecard(read_reports(spark, data_dir), records)
