"""Tests that warnings scan moving traffic once and handle edge cases. All reports are synthetic."""

import pytest
from pyspark.sql import functions as F

from roadwatch.streaming.approach_warnings import (
    LiveAccidentWarnings,
    build_accident_warnings,
)
from roadwatch.streaming.replay import Replay
from tests.streaming.test_timing import at, make_replay
from tests.support import (
    assert_rows,
    generate_reports,
    recorded_stages,
    collect_sorted_rows,
    make_stopped_reports,
)

WARNING_COLUMNS = ["report_id", "vid", "segs_ahead", "n_stopped_vehicles"]


def test_buffered_moving_reports_are_scanned_once(spark, tmp_path):
    n_reports = 300_000
    row_id = F.col("id")
    input_counts = []

    class InstrumentedWarnings(LiveAccidentWarnings):
        def _detect(self, batch_df, batch_id):
            with recorded_stages(spark) as stages:
                super()._detect(batch_df, batch_id)
            input_counts.extend(stage.inputRecords() for stage in stages)

    vid = row_id % 1000
    columns = {
        "vid": vid,
        "spd": F.signum(vid) * 50,
        "xway": vid / 2,
        "time_s": row_id / 1000,
    }
    job = InstrumentedWarnings(spark, str(tmp_path))
    warnings_df = Replay(generate_reports(spark, n_reports, **columns), job).run()
    assert_rows(
        warnings_df.select("vid", "time_s"), [(1, second) for second in range(3, 300)]
    )
    assert sum(input_counts) < 1.5 * n_reports


def test_reports_and_alerts_are_each_aggregated_once(spark, no_broadcasts):
    n_locations = 50
    alerts_df = generate_reports(
        spark, 3 * n_locations, vid=-1 - F.col("id"), xway=F.col("id") % n_locations
    )
    reports_df = generate_reports(
        spark, 2 * n_locations, vid=F.col("id"), xway=F.col("id") % n_locations
    )
    with recorded_stages(spark) as stages:
        warnings = collect_sorted_rows(
            build_accident_warnings(reports_df, alerts_df).select(WARNING_COLUMNS)
        )
    assert warnings == [(i, i, 0, 3) for i in range(2 * n_locations)]
    agg_input_counts = [
        stage.inputRecords()
        for stage in stages
        if stage.shuffleWriteRecords() == n_locations
    ]
    assert (
        agg_input_counts.count(reports_df.count())
        == agg_input_counts.count(alerts_df.count())
        == 1
    )


def test_stop_state_persists_across_batch_with_only_moving_reports(spark, tmp_path):
    deliveries = [
        [*at(0, *make_stopped_reports((0, 1, 2), seg=20)), *at(10)],
        [*at(20, {"time_s": 20, "seg": 20}), *at(30)],
        [*at(40, *make_stopped_reports([40], seg=20)), *at(50)],
        at(
            60,
            {"time_s": 60, "seg": 20},
            {"report_id": 99, "time_s": 100, "vid": 2, "seg": 18},
        ),
    ]
    job = LiveAccidentWarnings(spark, str(tmp_path), delay_s=0)
    assert_rows(
        make_replay(job, deliveries).run().select(WARNING_COLUMNS), [(99, 2, 2, 1)]
    )


@pytest.mark.parametrize(
    "stop_times", [(-90, -60, -30, -30), ()], ids=["stop", "no_stop"]
)
def test_handles_duplicates_nulls_and_invalid_speeds(spark, tmp_path, stop_times):
    reports = [
        *make_stopped_reports(stop_times, seg=12),
        *[{"report_id": 20, "vid": 2}] * 2,
        *({"report_id": 30, "vid": 3, "seg": seg} for seg in (8, 9)),
        *({"vid": 4, column: None} for column in ("vid", "spd", "seg", "time_s")),
        {"vid": 5, "spd": -1},
        {"vid": 6, "dir": 2},
    ]
    warnings_df = make_replay(
        LiveAccidentWarnings(spark, str(tmp_path)), [reports]
    ).run()
    expected = [(20, 2, 2, 1), (30, 3, 3, 1), (30, 3, 4, 1)]
    assert_rows(warnings_df.select(WARNING_COLUMNS), expected if stop_times else [])
