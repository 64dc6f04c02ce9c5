"""Evidence for section fines: the reports needed to recompute each average speed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import floor_div
from roadwatch.plans.sections.traversals import (
    CONTROLLED_SECTION,
    SECTION_LIMIT_MPH,
    Section,
    section_speed_fines,
)
from roadwatch.schema import TRACK_KEY
from roadwatch.sources.tables import read_reports, write_table
from roadwatch.sources.workspace import resolve_output_folder

_POINT_COLUMNS = ("time_s", "pos", "seg")


def build_fine_evidence(
    reports: DataFrame,
    section: Section = CONTROLLED_SECTION,
    limit_mph: int = SECTION_LIMIT_MPH,
) -> DataFrame:
    """Return each section fine with a ``trail`` of its sorted, distinct ``time_s:pos:seg`` points.

    A trail is a single string, but its points are sorted and serialised per time bucket, so the
    final aggregation only has to concatenate the preformatted chunks.
    """
    fines = section_speed_fines(reports, section, limit_mph)

    def to_time_bucket(time_col: str) -> Column:
        return floor_div(time_col, section.gap_s + 1)

    # A track's reports in one bucket are at most gap_s apart, so they belong to the same session.
    fine_buckets = fines.withColumn(
        "slot", F.explode(F.sequence(to_time_bucket("time1"), to_time_bucket("time2")))
    )
    points = F.sort_array(F.collect_set(F.struct(*_POINT_COLUMNS)))
    point_strings = F.transform(
        points,
        lambda point: F.concat_ws(":", *(point[name] for name in _POINT_COLUMNS)),
    )
    chunks = (
        reports.filter(section.holds_report())
        .select(*TRACK_KEY, *_POINT_COLUMNS, to_time_bucket("time_s").alias("slot"))
        .distinct()
        .join(fine_buckets, [*TRACK_KEY, "slot"])
        .groupBy(*fines.columns, "slot")
        .agg(
            F.size(points).alias("n_points"),
            F.array_join(point_strings, ";").alias("text"),
        )
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("slot", "text")))
    return chunks.groupBy(*fines.columns).agg(
        F.sum("n_points").alias("n_points"),
        F.array_join(sorted_chunks["text"], ";").alias("trail"),
    )


def run_fine_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trail of supporting reports for each section fine."""
    evidence = build_fine_evidence(read_reports(spark, data_dir))
    return write_table(evidence, resolve_output_folder(spark, output_dir), "evidence")
