"""Average speed control over a table of sections, each with its own highway, bounds and limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import single_bit_mask, wide
from roadwatch.operators.joins import interval_join, lookup_join
from roadwatch.operators.sessions import (
    assign_session_numbers,
    session_aggregates,
    build_time_spans,
)
from roadwatch.operators.totals import bit_or_of, max_of, min_of, merge_agg_exprs
from roadwatch.plans.sections.traversals import average_speed
from roadwatch.schema import VEHICLE_DIRECTION_KEY, MAX_REPORT_GAP_S, TRACK_KEY
from roadwatch.sources.tables import read_reports, read_table
from roadwatch.sources.workspace import checkpoint_to_table

_SEGMENT_RANGE_KEY = ("xway", "first_seg", "last_seg")


def compute_multi_section_fines(
    reports: DataFrame, control_sections: DataFrame, gap_s: int = MAX_REPORT_GAP_S
) -> DataFrame:
    """Return a fine for each timed traversal whose average speed exceeds its section's limit.

    Overlapping sections are evaluated independently, but identical segment ranges are measured
    only once. A section with a null limit or reversed bounds produces no fines.
    """
    sections = control_sections.filter(F.isnotnull("limit_mph"))
    traversals = checkpoint_to_table(
        _find_traversals(
            reports, sections.select(*_SEGMENT_RANGE_KEY).distinct(), gap_s
        )
    )
    return (
        lookup_join(traversals, sections, _SEGMENT_RANGE_KEY)
        .filter(F.col("avg_spd") > F.col("limit_mph"))
        .select("section_id", "time1", "time2", *TRACK_KEY, "avg_spd", "limit_mph")
    )


def _find_traversals(
    reports: DataFrame, segment_ranges: DataFrame, gap_s: int
) -> DataFrame:
    """Find the sessions in each range with a positive duration and a report from every segment."""
    bounds = ("first_seg", "last_seg")
    reports_in_range = interval_join(
        reports, segment_ranges, ["xway"], "seg", bounds, cell_bits=0
    )
    keys = [*_SEGMENT_RANGE_KEY, *VEHICLE_DIRECTION_KEY]
    position_aggs = {"min_pos": min_of("pos"), "max_pos": max_of("pos")}
    # A range can be any length, so track visited segments across multiple 64-bit masks.
    spans = build_time_spans(
        reports_in_range.withColumn("mask_no", F.shiftright("seg", 6)),
        [*keys, "mask_no"],
        gap_s,
        **position_aggs,
        seen=bit_or_of(single_bit_mask(F.pmod("seg", 64))),
    )
    merge_exprs = merge_agg_exprs(session_aggregates(**position_aggs))
    return (
        assign_session_numbers(spans, keys, gap_s)
        .groupBy(*keys, "session_no", "mask_no")
        .agg(*merge_exprs, F.bit_count(F.bit_or("seen")).alias("n_seen"))
        .groupBy(*keys, "session_no")
        .agg(*merge_exprs, F.sum("n_seen").alias("n_seen"))
        .filter(F.col("n_seen") == wide("last_seg") - F.col("first_seg") + 1)
        .filter(F.col("time2") > F.col("time1"))
        .select(*keys, "time1", "time2", average_speed())
    )


def run_multi_section_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run average speed control on all configured sections at once."""
    sections = read_table(spark, data_dir, "control_sections")
    return compute_multi_section_fines(read_reports(spark, data_dir), sections)
