"""Tests that expensive jobs keep storage and shuffle overhead low."""

from roadwatch.plans.traffic.convoys import find_convoy_groups
from tests.support import (
    archive,
    assert_rows,
    make_segment_crossing_reports,
    recorded_stages,
)


def test_isolated_vehicles_are_pruned_before_pairing_shuffle(spark):
    start_times = {**{vid: 6 * vid for vid in range(1, 1000)}, 1000: 1}
    reports = [
        report
        for vid, start_s in start_times.items()
        for report in make_segment_crossing_reports(
            range(start_s, start_s + 180, 30), range(6), vid=vid
        )
    ]
    with recorded_stages(spark) as stages:
        assert_rows(
            find_convoy_groups(archive(spark, reports)), [(1, 1, 2, 1), (1000, 1, 2, 1)]
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3 * len(reports)
