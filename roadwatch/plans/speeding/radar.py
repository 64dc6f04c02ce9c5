"""The speed radar: one fine for every report above the limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sources.tables import read_reports
from roadwatch.sources.text import write_report
from roadwatch.sources.workspace import resolve_output_folder

RADAR_LIMIT_MPH = 90
SPEED_REPORT = "speedfines.csv"
FINE_COLUMNS = ("time_s", "vid", "xway", "seg", "dir", "spd")
FINE_SCHEMA = "time_s INT, vid BIGINT, xway BIGINT, seg INT, dir INT, spd INT"


def is_speeding(limit_mph: int = RADAR_LIMIT_MPH, speed_col: str = "spd") -> Column:
    """Return a predicate for speeds strictly over the limit."""
    return F.col(speed_col) > limit_mph


def speed_fines(reports: DataFrame, limit_mph: int = RADAR_LIMIT_MPH) -> DataFrame:
    """Return a fine for every report over the limit, for batch or streaming input.

    There is no deduplication or validation: duplicate reports and implausible speeds are fined too.
    """
    return reports.filter(is_speeding(limit_mph)).select(*FINE_COLUMNS)


def compute_fines_with_report_id(
    reports: DataFrame, limit_mph: int = RADAR_LIMIT_MPH
) -> DataFrame:
    """Return speeding fines with their ``report_id``, dropping exact duplicates."""
    return (
        reports.filter(is_speeding(limit_mph))
        .select("report_id", *FINE_COLUMNS)
        .distinct()
    )


def run_speed_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a fine for every report above 90 mph to speedfines.csv."""
    fines = speed_fines(read_reports(spark, data_dir))
    return write_report(fines, resolve_output_folder(spark, output_dir), SPEED_REPORT)
