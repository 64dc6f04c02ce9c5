"""Tests that pending reports are buffered on disk, so state size does not grow with traffic."""

import pytest
from pyspark.sql import functions as F

from roadwatch.streaming.approach_warnings import LiveAccidentWarnings
from roadwatch.streaming.replay import Replay
from roadwatch.streaming.sections import LiveExitFines
from roadwatch.streaming.stop_board import LiveStopBoard
from tests.streaming.test_timing import at, feeding
from tests.support import (
    make_segment_crossing_reports,
    generate_reports,
    recorded_stages,
    make_stopped_reports,
)

REPORT_TIMES = range(0, 180, 30)
VEHICLE_IDS = range(200, 250)
JOBS = [
    LiveAccidentWarnings,
    LiveExitFines,
    LiveStopBoard,
]


@pytest.mark.parametrize("new_job", JOBS)
def test_state_has_one_row_per_second_regardless_of_vehicle_count(
    spark, tmp_path, new_job
):
    speeding = [
        r
        for vid in VEHICLE_IDS
        for r in make_segment_crossing_reports(
            REPORT_TIMES, range(52, 58), vid=vid, spd=95
        )
    ]
    stopped = [
        r
        for vid in VEHICLE_IDS
        for r in make_stopped_reports(REPORT_TIMES, vid=-vid, seg=61)
    ]
    job = new_job(spark, str(tmp_path))
    with feeding(job, at(REPORT_TIMES[-1], *speeding, *stopped)) as (
        query,
        process_next,
    ):
        assert process_next().isEmpty()
        assert query.lastProgress.stateOperators[0].numRowsTotal == len(REPORT_TIMES)
        job.finish(query)
    assert job.result().count() == len(VEHICLE_IDS)


def test_releasing_reports_avoids_full_backlog_scan(spark, tmp_path, monkeypatch):
    time_s = F.when(F.col("id") % 1000 == 0, 0).otherwise(1000)
    reports_df = generate_reports(spark, 200_000, time_s=time_s, received_s=F.lit(1000))
    job = LiveExitFines(spark, str(tmp_path), delay_s=1000)
    release_metrics = []

    def record_release_metrics(release):
        with recorded_stages(spark) as stages:
            n_released = release.reports.count()
        release_metrics.append(
            (n_released, sum(stage.inputRecords() for stage in stages))
        )

    monkeypatch.setattr(job.detectors[0], "advance", record_release_metrics)
    next_report_df = generate_reports(
        spark, 1, time_s=F.lit(1500), received_s=F.lit(1500)
    )
    replay = Replay(reports_df.union(next_report_df), job)
    for _ in replay.arrivals():
        job.watch(replay.inbox, availableNow=True).awaitTermination()
    [(n_released, n_read)] = release_metrics
    assert n_released == 200 and n_read < 50_000
