"""Policy analysis: compare the two section detectors and evaluate alternative speed limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.series import Series
from roadwatch.operators.totals import max_of
from roadwatch.plans.offences.findings import detect_findings
from roadwatch.plans.sections.traversals import find_timed_traversals
from roadwatch.schema import TRACK_KEY
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table


def compare_section_methods(reports: DataFrame) -> DataFrame:
    """Count total and unmatched fines per highway for the distance-over-time and exit methods.

    Two fines match if they share a track and their intervals overlap. A sweep-line pass processes
    each track in time order. At its end event, a fine is matched if any fine from the other method
    has already started and ends no earlier than this fine's start.
    """
    fines = checkpoint_to_table(
        detect_findings(reports, "section", "exit").drop("avg_spd")
    )
    endpoints = fines.select(
        "*", F.posexplode(F.array("time1", "time2")).alias("is_end", "time_s")
    )
    is_distance_fine = F.col("kind") == "section"
    with_max_ends = Series.of(endpoints, TRACK_KEY, ["time_s", "is_end"]).running(
        distance_reach=max_of(F.when(is_distance_fine, F.col("time2"))),
        exit_reach=max_of(F.when(~is_distance_fine, F.col("time2"))),
    )
    other_max_end = F.when(is_distance_fine, F.col("exit_reach")).otherwise(
        F.col("distance_reach")
    )
    is_unmatched = other_max_end.isNull() | (other_max_end < F.col("time1"))
    return (
        with_max_ends.filter(F.col("is_end") == 1)
        .groupBy("xway")
        .agg(
            F.count_if(is_distance_fine).alias("n_distance"),
            F.count_if(~is_distance_fine).alias("n_exit"),
            F.count_if(is_distance_fine & is_unmatched).alias("n_distance_only"),
            F.count_if(~is_distance_fine & is_unmatched).alias("n_exit_only"),
        )
    )


def sweep_speed_limits(
    reports: DataFrame, limits: Sequence[int] = range(50, 121, 5)
) -> DataFrame:
    """Count fines and fined vehicles at each candidate limit, for radar and section control.

    Reports are scanned once per detector and aggregated into one row of counts per vehicle.
    """
    radar_speeds = reports.select(
        "vid", F.col("spd").cast("double"), F.lit(True).alias("is_radar")
    )
    section_speeds = find_timed_traversals(reports).select(
        "vid", "avg_spd", F.lit(False)
    )
    per_vehicle = (
        radar_speeds.union(section_speeds)
        .filter(F.col("spd") > min(limits))
        .groupBy("vid", "is_radar")
        .agg(
            F.array(*(F.count_if(F.col("spd") > limit) for limit in limits)).alias(
                "counts"
            )
        )
    )
    # A placeholder row of zeros keeps every limit in the output, even if no vehicle is fined.
    zero_counts = reports.sparkSession.range(1).select(
        F.lit([0] * len(limits)).alias("counts")
    )

    def build_agg_exprs(
        detector_filter: Column, fines_alias: str, vehicles_alias: str
    ) -> list[Column]:
        n_fines = F.when(detector_filter, F.col("n_fines")).otherwise(0)
        return [
            F.sum(n_fines).alias(fines_alias),
            F.count_if(n_fines > 0).alias(vehicles_alias),
        ]

    return (
        per_vehicle.unionByName(zero_counts, allowMissingColumns=True)
        .select("is_radar", F.posexplode("counts").alias("index", "n_fines"))
        .groupBy(F.get(F.lit(list(limits)), "index").alias("limit_mph"))
        .agg(
            *build_agg_exprs(F.col("is_radar"), "n_speed_fines", "n_speeders"),
            *build_agg_exprs(
                ~F.col("is_radar"), "n_section_fines", "n_section_speeders"
            ),
        )
    )


def run_section_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fines issued by the two section detectors on each highway."""
    return compare_section_methods(read_reports(spark, data_dir))


def run_speed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fines that would be issued at each candidate limit from 50 to 120 mph."""
    return sweep_speed_limits(read_reports(spark, data_dir))
