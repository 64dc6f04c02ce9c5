"""Detection of shared ids and biased speedometers, which make reports unreliable for fines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    is_regular_interval,
    displacement_metres,
    mph,
    seconds_since_previous_report,
    wide,
)
from roadwatch.operators.ranking import median, cumulative_histogram
from roadwatch.operators.series import Series
from roadwatch.schema import MAX_METRES_PER_SECOND, TRACK_KEY
from roadwatch.sources.tables import read_reports

MIN_BIAS_STEPS = 10
_POSITION_TOLERANCE_M = 200
_MIN_HIGHWAY_CHANGE_S = 20
_MIN_MEASURABLE_MPH = 20


def find_shared_vehicle_ids(reports: DataFrame, min_jumps: int = 5) -> DataFrame:
    """Find vehicle ids with at least ``min_jumps`` physically impossible position jumps.

    A jump is a step along a highway that covers too much distance for the elapsed time, or a
    highway change that happens too quickly. It indicates a shared, cloned or faulty id.
    """
    order_by = ["time_s", "pos", "xway"]
    steps = Series.of(
        reports.select("vid", *order_by), ["vid"], order_by
    ).with_previous(*order_by)
    max_distance_m = (
        _POSITION_TOLERANCE_M + MAX_METRES_PER_SECOND * seconds_since_previous_report()
    )
    is_jump = F.when(
        F.col("xway") == F.col("prev_xway"),
        F.abs(displacement_metres("prev_pos", "pos")) > max_distance_m,
    ).otherwise(seconds_since_previous_report() < _MIN_HIGHWAY_CHANGE_S)
    return (
        steps.rows.groupBy("vid")
        .agg(
            F.count("*").alias("n_reports"),
            F.count_distinct("xway").alias("n_highways"),
            F.count_if(is_jump).alias("n_jumps"),
            F.min(F.when(is_jump, F.col("time_s"))).alias("first_jump_s"),
        )
        .filter(F.col("n_jumps") >= min_jumps)
    )


def compute_speedometer_bias(
    reports: DataFrame, min_steps: int = MIN_BIAS_STEPS
) -> DataFrame:
    """Compute each vehicle's median ratio of reported speed to position-derived speed.

    An accurate unit has a ratio near 1. Only steps at a regular interval are used, and low-speed
    steps are excluded because rounding error dominates them.
    """
    order_by = ["time_s", "pos", "spd"]
    steps = Series.of(
        reports.select(*TRACK_KEY, *order_by), TRACK_KEY, order_by
    ).with_previous(*order_by)
    return compute_bias_from_steps(steps.rows, min_steps)


def compute_bias_from_steps(
    steps: DataFrame, min_steps: int = MIN_BIAS_STEPS
) -> DataFrame:
    """Like :func:`compute_speedometer_bias`, for reports with lagged time, position and speed."""
    reported_mph = (wide("prev_spd") + F.col("spd")) / 2
    derived_mph = mph(
        F.abs(displacement_metres("prev_pos", "pos")), seconds_since_previous_report()
    )
    ratios = (
        steps.filter(is_regular_interval() & (F.col("pos") != F.col("prev_pos")))
        .filter(F.least("prev_spd", "spd") >= _MIN_MEASURABLE_MPH)
        .select("vid", (reported_mph / derived_mph).alias("ratio"))
    )
    return (
        cumulative_histogram(ratios, ["vid"], "ratio")
        .groupBy("vid")
        .agg(F.sum("n_equal").alias("n_steps"), median("ratio").alias("median_ratio"))
        .filter(F.col("n_steps") >= min_steps)
    )


def run_shared_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle ids with impossible position jumps, to avoid fining the wrong keeper."""
    return find_shared_vehicle_ids(read_reports(spark, data_dir))


def run_speedometer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's reported speed with its position-derived speed."""
    return compute_speedometer_bias(read_reports(spark, data_dir))
