"""Tests for output timing, state eviction and late data handling in streaming jobs."""

from contextlib import contextmanager

import pytest

from roadwatch.sources.batches import PartitionedLog
from roadwatch.streaming.dashboards import LiveActiveVehicles, LiveSegmentTraffic
from roadwatch.streaming.deliveries import LiveSectionSpeedsOnTime
from roadwatch.streaming.ingest import LiveReportDedup
from roadwatch.streaming.replay import Replay
from roadwatch.streaming.sections import LiveSectionSpeeds
from roadwatch.streaming.silence import LiveSilentVehicles
from roadwatch.streaming.stop_board import LiveStopBoard, with_clearance
from tests.support import (
    archive,
    assert_rows,
    make_segment_crossing_reports,
    frame,
    make_stopped_reports,
)

MONTH_S = 30 * 86_400


def at(received_s, *reports):
    """Build a delivery received at ``received_s``, adding another vehicle's report at that time."""
    other_report = {"time_s": received_s, "vid": 100}
    return [{**report, "received_s": received_s} for report in (*reports, other_report)]


def make_replay(job, deliveries, by_delivery=True):
    reports = [
        {**r, "delivery_no": i}
        for i, delivery in enumerate(deliveries)
        for r in delivery
    ]
    return Replay(archive(job.spark, reports), job, by_delivery=by_delivery)


@contextmanager
def feeding(job, *deliveries):
    """Start a job and yield its query and a function that processes the next delivery."""
    replay = make_replay(job, deliveries)
    arrivals = replay.arrivals()
    with job.watching(replay.inbox) as query:

        def process_next():
            next(arrivals)
            query.processAllAvailable()
            return job.result()

        yield query, process_next


def n_dropped(query):
    return sum(
        p.stateOperators[0].numRowsDroppedByWatermark for p in query.recentProgress
    )


def test_watermark_closes_sessions_and_drops_late_reports(spark, tmp_path, capsys):
    job = LiveSectionSpeeds(spark, str(tmp_path), delay_s=0)
    with feeding(
        job,
        at(
            180,
            *make_segment_crossing_reports((-90, -60, -30, 0), segs=(52, 53, 54, 55)),
        ),
        [
            *at(
                180,
                *make_segment_crossing_reports([180], [56]),
                *make_segment_crossing_reports(range(400, 550, 30), vid=3),
            ),
            *at(400),
        ],
        at(400, *make_segment_crossing_reports([-100], [52])),
    ) as (query, process_next):
        assert_rows(process_next(), [])
        assert_rows(process_next().select("vid", "time1", "time2"), [(1, -90, 180)])
        process_next()
        assert n_dropped(query) == 1
        # Session windows are merged both before and after the shuffle.
        query.explain()
        assert capsys.readouterr().out.count("MergingSessions") == 2
        job.finish(query)
    assert_rows(
        job.result().select("vid", "time1", "time2"), [(1, -90, 180), (3, 400, 520)]
    )


@pytest.mark.parametrize(
    "new_job, measure",
    [(LiveSegmentTraffic, "n_reports"), (LiveActiveVehicles, "approx_vehicles")],
)
def test_old_windows_are_evicted_but_still_accept_late_reports(
    spark, tmp_path, new_job, measure
):
    job = new_job(spark, str(tmp_path), delay_s=60)
    deliveries = [
        at(3600 * hour, *make_stopped_reports([10], vid=hour)) for hour in range(1, 6)
    ]
    state_row_counts = []
    with feeding(job, *deliveries) as (query, process_next):
        for _ in deliveries:
            process_next()
            state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert len(set(state_row_counts)) == 1
    assert_rows(job.result().filter("window_start = 0").select(measure), [(5,)])


def test_deduplication_reads_only_hour_partitions_in_delivery(
    spark, tmp_path, monkeypatch
):
    original_read = PartitionedLog.read
    file_counts = []

    def read_and_count_files(table, hours=None):
        file_counts.append(len(original_read(table, hours).inputFiles()))
        return original_read(table, hours)

    monkeypatch.setattr(PartitionedLog, "read", read_and_count_files)
    hour_starts = range(0, 6 * 3600, 3600)
    deliveries = [
        make_stopped_reports((start - 3600, start, start + MONTH_S))
        for start in hour_starts
    ]
    assert (
        make_replay(LiveReportDedup(spark, str(tmp_path)), deliveries).run().count()
        == 13
    )
    assert file_counts[1:6] == [1] * 5


@pytest.mark.parametrize("by_delivery", [False, True])
def test_lateness_is_evaluated_per_delivery_not_per_micro_batch(
    spark, tmp_path, by_delivery
):
    job = LiveSectionSpeedsOnTime(spark, str(tmp_path))
    deliveries = [
        [
            *make_segment_crossing_reports((0, 1000), segs=(52, 52), vid=9),
            {"time_s": 5000},
        ],
        [
            *make_segment_crossing_reports(range(820, 970, 30), vid=1),
            *make_segment_crossing_reports(range(821, 971, 30), vid=2),
        ],
    ]
    assert_rows(make_replay(job, deliveries, by_delivery).run().select("vid"), [(2,)])
    assert_rows(job.late.read().select("vid", "behind_s"), [(1, 180)])
    assert_rows(job.drops(), [(1, 1)])


def test_silent_vehicle_is_recorded_after_timeout_and_updated_on_resume(
    spark, tmp_path
):
    job = LiveSilentVehicles(spark, str(tmp_path))
    columns = ["vid", "received_s", "resumed_s"]
    first_delivery = [*at(0, {"vid": 1}, {"vid": 2, "lane": 4}), *at(180)]
    with feeding(job, first_delivery, at(181), at(300, {"vid": 1, "lane": 0})) as (
        _,
        process_next,
    ):
        assert_rows(process_next(), [])
        assert_rows(process_next().select(columns), [(1, 0, None)])
        assert_rows(process_next().select(columns), [(1, 0, 300)])


def test_stop_board_entry_is_opened_extended_cleared_and_reopened(spark, tmp_path):
    job = LiveStopBoard(spark, str(tmp_path), delay_s=0)
    columns = ["time1", "raised_s", "time2", "cleared_s"]
    with feeding(
        job,
        [*at(0, *make_stopped_reports((0, 30))), *at(40)],
        [*at(60, *make_stopped_reports((60, 90, 120))), *at(130)],
        [*at(150, {"time_s": 150, "pos": 16500, "dir": 1}), *at(160)],
        [*at(900, *make_stopped_reports([900])), *at(910)],
    ) as (_, process_next):
        assert_rows(process_next(), [])
        assert_rows(process_next().select(columns), [(0, 90, 120, None)])
        assert_rows(process_next().select(columns), [(0, 90, 120, 150)])
        assert_rows(process_next().select(columns), [(0, 90, 900, None)])


def test_stop_is_cleared_only_by_later_position_change(spark):
    stops_df = frame(
        spark, [(vid, 100, 7) for vid in (1, 2, 3)], "vid BIGINT, time2 INT, pos BIGINT"
    )
    report_rows = [(1, 100, 9), (1, 130, 7), (1, 160, 7), (1, 190, 8)]
    report_rows += [(2, 130, 7), (2, 130, 6), (3, 130, 7)]
    reports_df = archive(
        spark, [dict(zip(("vid", "time_s", "pos"), row)) for row in report_rows]
    )
    cleared_df = with_clearance(stops_df, reports_df).select("vid", "cleared_s")
    assert_rows(cleared_df, [(1, 190), (2, 130), (3, None)])
