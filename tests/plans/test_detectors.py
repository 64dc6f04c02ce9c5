"""Test the four detectors against hand-calculated results."""

import math

import pytest

from roadwatch.plans.sections.traversals import (
    Section,
    build_section_sessions,
    section_speed_fines,
    section_speeds,
)
from roadwatch.plans.sections.visits import section_exit_fines
from roadwatch.plans.speeding.radar import speed_fines
from roadwatch.plans.stops.alerts import accident_alerts
from tests.support import (
    archive,
    assert_rows,
    make_segment_crossing_reports,
    make_stopped_reports,
)

FOUR_SEGMENTS_M = 4 * 1609
REPORT_TIMES_S = range(0, 150, 30)


def test_radar_fines_every_report_strictly_over_limit(spark):
    reports = archive(
        spark, [{"spd": 89}, {"spd": 90}, {"spd": 91}, {"spd": 255}, {"spd": 255}]
    )
    assert_rows(speed_fines(reports), [(0, 1, 0, 10, 0, spd) for spd in (91, 255, 255)])
    assert speed_fines(reports, limit_mph=89).count() == 4


@pytest.fixture(scope="module")
def passes(spark):
    return archive(
        spark,
        [
            *make_segment_crossing_reports(
                range(-30, 180, 30), segs=range(51, 58), vid=1
            ),
            *make_segment_crossing_reports(
                range(0, 450, 90), segs=range(56, 51, -1), vid=2, dir=1
            ),
            *make_segment_crossing_reports(
                REPORT_TIMES_S, segs=(52, 53, 53, 55, 56), vid=3
            ),
            *make_segment_crossing_reports((0, 30, 210, 240, 270), vid=4),
            *make_segment_crossing_reports((0, 30, 211, 241, 271), vid=5),
            *make_segment_crossing_reports((0, 30, 60), segs=(52, 53, 54), vid=6),
            *make_segment_crossing_reports((90, 120), segs=(55, 56), vid=6, xway=1),
            *make_segment_crossing_reports([0] * 5, vid=7),
            *make_segment_crossing_reports([0] * 5, vid=8, pos=84800),
        ],
    )


def test_traversal_requires_all_segments_on_one_highway_without_long_gaps(passes):
    assert_rows(
        section_speeds(passes),
        [
            (0, 120, 1, 0, 0, FOUR_SEGMENTS_M / 120 * 2.23694),
            (0, 360, 2, 0, 1, FOUR_SEGMENTS_M / 360 * 2.23694),
            (0, 270, 4, 0, 0, FOUR_SEGMENTS_M / 270 * 2.23694),
            (0, 0, 7, 0, 0, math.inf),
            (0, 0, 8, 0, 0, math.nan),
        ],
    )


def test_section_fine_requires_speeding_and_positive_duration(passes):
    assert_rows(section_speed_fines(passes).select("vid"), [(1,)])


def test_incomplete_sessions_list_missing_segments(passes):
    incomplete = (
        build_section_sessions(passes)
        .filter("NOT is_complete")
        .select("vid", "missing_segs")
    )
    assert_rows(
        incomplete,
        [(3, "54"), (5, "54,55,56"), (5, "52,53"), (6, "55,56"), (6, "52,53,54")],
    )


def test_custom_section_with_positions_in_feet(passes):
    section = Section(first_seg=53, last_seg=54, gap_s=30, mph_factor=3600 / 5280)
    speeds = (
        section_speeds(passes, section).filter("time2 > time1").select("vid", "avg_spd")
    )
    assert_rows(speeds, [(vid, 1609 / 30 * 3600 / 5280) for vid in (1, 6)])
    with pytest.raises(ValueError, match="segments"):
        Section(56, 52)


def test_accident_alerts_by_zero_speed_and_by_position_only(spark):
    reports = archive(
        spark,
        [
            *make_stopped_reports((0, 30, 60), vid=1),
            *make_stopped_reports(REPORT_TIMES_S, vid=2),
            *make_stopped_reports((0, 30, 90), vid=3),
            *make_stopped_reports([60], vid=3, pos=16101),
            *make_stopped_reports((0, 30), vid=4),
            *make_stopped_reports([60], vid=4, spd=40, pos=16600),
            *make_stopped_reports((9000, 9030), vid=4, xway=2),
            *make_stopped_reports((0, 30, 60, 90), vid=5, spd=5),
            *make_stopped_reports((0, 30), vid=6),
            *make_stopped_reports((60, 90), vid=6, dir=1),
        ],
    )
    long_stop = [(0, 90, 2, 0, 10, 0, 16100), (30, 120, 2, 0, 10, 0, 16100)]
    assert_rows(accident_alerts(reports), [*long_stop, (0, 9030, 4, 2, 10, 0, 16100)])
    assert_rows(
        accident_alerts(reports, any_speed=True),
        [*long_stop, (0, 90, 5, 0, 10, 0, 16100)],
    )
    assert_rows(accident_alerts(reports, n_reports=5), [(0, 120, 2, 0, 10, 0, 16100)])


def test_exit_fine_requires_five_reports_an_exit_and_truncated_mean_over_limit(spark):
    def make_visit_reports(vid, speeds, **exit_values):
        section_reports = [
            {"time_s": 30 * n, "seg": 53, "spd": spd} for n, spd in enumerate(speeds)
        ]
        exit_reports = (
            [{"time_s": 150, "seg": 57, **exit_values}] if exit_values else []
        )
        return [{"vid": vid, **report} for report in section_reports + exit_reports]

    reports = archive(
        spark,
        [
            *make_visit_reports(1, [61, 61, 61, 61, 65], spd=10),
            *make_visit_reports(2, [60, 61, 61, 61, 61], spd=99),
            *make_visit_reports(3, [70] * 5, xway=2),
            *make_visit_reports(4, [80] * 4, spd=80),
            *make_visit_reports(5, [80] * 5),
        ],
    )
    assert_rows(
        section_exit_fines(reports), [(0, 150, 1, 0, 0, 61), (0, 150, 3, 2, 0, 70)]
    )
    assert_rows(section_exit_fines(reports, segments=[57]), [])
