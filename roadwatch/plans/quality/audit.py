"""Per-highway counts of data quality issues that syntax validation does not catch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.joins import lookup_join
from roadwatch.schema import DIRECTIONS, LANES, PLAUSIBLE_MPH
from roadwatch.sources.tables import is_complete, read_table


def audit_report_quality(raw_reports: DataFrame, road_segments: DataFrame) -> DataFrame:
    """Count duplicates, missing fields, invalid values and positions outside their segment.

    Each row is counted under every check it fails, and rows with a null highway form their own
    group. A null value makes a row incomplete, but is not also counted as invalid or misplaced.
    """
    segment_bounds = road_segments.select("xway", "seg", "start_pos", "end_pos")
    failure_conditions = {
        "n_incomplete": ~is_complete(),
        "n_bad_spd": ~F.col("spd").between(*PLAUSIBLE_MPH),
        "n_bad_code": ~F.col("dir").isin(*DIRECTIONS) | ~F.col("lane").isin(*LANES),
        "n_unknown_segment": F.isnotnull("xway")
        & F.isnotnull("seg")
        & F.isnull("start_pos"),
        "n_misplaced": (F.col("pos") < F.col("start_pos"))
        | (F.col("pos") >= F.col("end_pos")),
    }
    return (
        lookup_join(raw_reports, segment_bounds, ["xway", "seg"], "left")
        .groupBy("xway")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count_distinct("report_id")).alias("n_repeats"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )


def run_report_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, invalid and misplaced reports per highway."""
    raw_reports = read_table(spark, data_dir, "position_reports")
    return audit_report_quality(
        raw_reports, read_table(spark, data_dir, "road_segments")
    )
