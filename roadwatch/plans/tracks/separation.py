"""Separation of vehicles that report under a shared or cloned id.

Each unit reports at a regular interval and moves according to its reported speed. A report
extrapolated half a step forward and its true successor extrapolated half a step back therefore
have nearly the same time and position. Reports are linked when their midpoints are mutual best
matches, and each chain of links is treated as one unit.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    MPH_PER_METRE_PER_SECOND,
    displacement_metres,
    seconds_since_previous_report,
    direction_sign,
    wide,
)
from roadwatch.operators.graphs import find_tree_roots
from roadwatch.operators.joins import lookup_join, semi_join, anti_join
from roadwatch.operators.ranking import top_n_per_group
from roadwatch.operators.series import Series
from roadwatch.plans.quality.units import find_shared_vehicle_ids
from roadwatch.schema import FIELDS, MAX_REPORT_GAP_S, TRACK_KEY, USUAL_STEP_S
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table


class MatchTolerance(NamedTuple):
    """Maximum time and distance between two midpoints for them to match."""

    seconds: int
    metres: int


_STRICT_TOLERANCE = MatchTolerance(seconds=1, metres=120)
_LOOSE_TOLERANCE = MatchTolerance(seconds=2, metres=1000)


def separate_shared_ids(reports: DataFrame) -> DataFrame:
    """Return distinct reports with an ``is_shared`` flag and the sending vehicle's ``unit_id``.

    ``unit_id`` equals ``vid`` unless the id makes impossible jumps, in which case it is a negative
    number identifying one unit's continuous track on one carriageway. To detect traversals and
    stops hidden by a shared id, run the detectors on this result with ``unit_id`` as ``vid``.
    """
    reports = reports.select("report_id", *FIELDS)
    shared_ids = checkpoint_to_table(find_shared_vehicle_ids(reports).select("vid"))
    shared_reports = semi_join(reports, shared_ids, "vid")
    points = checkpoint_to_table(
        shared_reports.groupBy(*FIELDS).agg(F.min("report_id").alias("node"))
    )

    links = checkpoint_to_table(
        _find_best_links(points, points, [1], _STRICT_TOLERANCE)
    )
    # Second pass: link unmatched chain ends across missed reports, with a looser tolerance.
    gap_links = _find_best_links(
        points.join(links.select(F.col("parent").alias("node")), "node", "left_anti"),
        points.join(links, "node", "left_anti"),
        range(1, MAX_REPORT_GAP_S // USUAL_STEP_S + 1),
        _LOOSE_TOLERANCE,
    )
    unit_assignments = points.join(
        find_tree_roots(links.union(gap_links)), "node", "left"
    ).select(*FIELDS, F.bitwise_not(F.coalesce("root", "node")).alias("unit_id"))
    separated = (
        lookup_join(shared_reports, unit_assignments, FIELDS)
        .distinct()
        .withColumn("is_shared", F.lit(True))
    )
    unshared_reports = anti_join(reports, shared_ids, "vid").distinct()
    unshared_reports = unshared_reports.withColumns(
        {"unit_id": F.col("vid"), "is_shared": F.lit(False)}
    )
    return unshared_reports.unionByName(separated).select(
        "report_id", *FIELDS, "is_shared", "unit_id"
    )


def _find_best_links(
    predecessors: DataFrame,
    successors: DataFrame,
    step_counts: Sequence[int],
    tolerance: MatchTolerance,
) -> DataFrame:
    """Link each ``node`` to at most one earlier ``parent``, using each parent at most once.

    Midpoints are bucketed by second and sorted by position. Nearest neighbours are adjacent in
    that order, so even the most heavily shared id yields only a few candidates per report.
    """
    time_buckets = F.sequence(
        F.col("time_s") - tolerance.seconds, F.col("time_s") + tolerance.seconds
    )
    backward_midpoints = _extrapolate_midpoints(successors, step_counts, -1).withColumn(
        "second", F.explode(time_buckets)
    )
    forward_midpoints = _extrapolate_midpoints(predecessors, step_counts, 1).withColumn(
        "second", F.col("time_s")
    )
    midpoints = Series.of(
        forward_midpoints.union(backward_midpoints),
        [*TRACK_KEY, "n_steps", "second"],
        ["pos", "node"],
    )
    distance_m = displacement_metres("prev_pos", "pos")
    # Normalise errors by their typical size; each missed report costs as much as one typical error.
    match_error = F.hypot(
        seconds_since_previous_report() / _LOOSE_TOLERANCE.seconds,
        distance_m / (_STRICT_TOLERANCE.metres * F.col("n_steps")),
    )
    is_successor = F.col("onward") < 0
    links = (
        midpoints.with_previous("node", "onward", "time_s", "pos")
        .rows.filter(
            (F.col("onward") != F.col("prev_onward")) & (distance_m <= tolerance.metres)
        )
        .select(
            F.when(is_successor, F.col("node"))
            .otherwise(F.col("prev_node"))
            .alias("node"),
            F.when(is_successor, F.col("prev_node"))
            .otherwise(F.col("node"))
            .alias("parent"),
            (F.col("n_steps") + match_error).alias("cost"),
        )
    )
    for endpoint, other_endpoint in (("node", "parent"), ("parent", "node")):
        links = top_n_per_group(links, [endpoint], ["cost", other_endpoint], 1)
    return links.select("node", "parent")


def _extrapolate_midpoints(
    points: DataFrame, step_counts: Sequence[int], time_sign: int
) -> DataFrame:
    """Extrapolate time and position by half of each step count, forward (1) or backward (-1)."""
    offset_s = F.col("n_steps") * (time_sign * USUAL_STEP_S // 2)
    offset_m = F.col("spd") / MPH_PER_METRE_PER_SECOND * offset_s * direction_sign()
    return points.withColumn("n_steps", F.explode(F.lit(list(step_counts)))).select(
        *(*TRACK_KEY, "n_steps", "node"),
        F.lit(time_sign).alias("onward"),
        (wide("time_s") + offset_s).alias("time_s"),
        F.try_add("pos", offset_m.cast("long")).alias("pos"),
    )


def run_shared_id_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign reports with shared or cloned vehicle ids to the individual units that sent them."""
    return separate_shared_ids(read_reports(spark, data_dir))
