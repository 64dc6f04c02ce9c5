"""Regression tests for the physical plan properties that let the detectors scale."""

import re

import pytest
from pyspark.sql import functions as F

from roadwatch.operators.series import Series
from roadwatch.operators.slicing import SLICE_ROWS_SETTING
from roadwatch.plans.sections.configured import run_multi_section_fines
from roadwatch.plans.sections.traversals import section_speeds
from roadwatch.plans.sections.visits import VISIT_ORDER, section_exit_fines
from roadwatch.plans.speeding.limits import run_posted_limit_fines
from roadwatch.plans.speeding.radar import speed_fines
from roadwatch.plans.stops.alerts import accident_alerts, stop_frames
from roadwatch.plans.stops.collisions import run_collision_pairs
from roadwatch.plans.tracks.resampling import track_resampling
from roadwatch.schema import VEHICLE_DIRECTION_KEY
from roadwatch.sources.tables import read_reports
from tests.support import get_physical_plan, temporary_conf


@pytest.mark.parametrize(
    "detect, n_shuffles, pushed_filter",
    [
        (speed_fines, 0, "GreaterThan(spd,90)"),
        (accident_alerts, 1, "EqualTo(spd,0)"),
        (section_speeds, 2, "GreaterThanOrEqual(seg,52)"),
        (section_exit_fines, 1, "IsNotNull(lane)"),
        (track_resampling, 1, "IsNotNull(lane)"),
    ],
)
def test_predicate_pushdown_and_shuffle_count(
    spark, small_data, detect, n_shuffles, pushed_filter
):
    plan = get_physical_plan(detect(read_reports(spark, small_data)))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    assert pushed_filter in plan
    assert "report_id" not in plan and "Python" not in plan


@pytest.mark.parametrize("detect", [accident_alerts, stop_frames, track_resampling])
def test_hot_key_is_sorted_in_slices_without_extra_shuffle(spark, medium_data, detect):
    with temporary_conf(spark, SLICE_ROWS_SETTING, "50"):
        plan = get_physical_plan(detect(read_reports(spark, medium_data)))
    [shuffle] = re.findall(r"hashpartitioning\(.*", plan)
    assert "_slice" in shuffle
    assert all(
        "_slice" in window for window in re.findall(r"windowspecdefinition\(.*", plan)
    )
    assert "SortMergeJoin" not in plan and "Python" not in plan


def test_slice_size_is_bounded_for_skewed_key(spark, medium_data):
    skewed_vid = F.when(F.col("report_id") % 3 == 0, 0).otherwise(F.col("vid"))
    reports = read_reports(spark, medium_data).withColumn("vid", skewed_vid)
    with temporary_conf(spark, SLICE_ROWS_SETTING, "500"):
        series = Series.of(reports, VEHICLE_DIRECTION_KEY, VISIT_ORDER)
    slice_sizes = series.frame.groupBy(*series.partition).count()
    max_rows, total_rows = slice_sizes.agg(F.max("count"), F.sum("count")).first()
    assert max_rows < 1500 and total_rows < 1.05 * reports.count()


@pytest.mark.parametrize(
    "job", [run_multi_section_fines, run_posted_limit_fines, run_collision_pairs]
)
def test_range_joins_do_not_require_broadcast(spark, small_data, no_broadcasts, job):
    plan = get_physical_plan(job(spark, small_data))
    assert "Join" in plan and "Broadcast" not in plan and "Cartesian" not in plan
