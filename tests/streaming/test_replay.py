"""Tests that the data a replay lists and loads at once stays bounded as its input grows."""

import pytest
from pyspark.sql import functions as F

from roadwatch.catalog import discover_jobs
from roadwatch.sources.tables import write_table
from roadwatch.streaming.job import LiveJob
from tests.support import (
    assert_rows,
    frame,
    generate_reports,
    collect_sorted_rows,
    get_input_rows_per_task,
    temporary_conf,
    get_stage_metrics,
)

BOUNDED_PLAN_NAMES = [
    "stream_approx_active_vehicles",
    "stream_late_reports",
    "stream_speed_fines",
    "stream_vehicle_last_seen",
    "stream_section_speeds_on_time",
]


@pytest.mark.parametrize("name", BOUNDED_PLAN_NAMES)
def test_large_batch_is_read_with_bounded_task_size(spark, tmp_path, monkeypatch, name):
    row_id = F.col("id")
    n_reports = 300 * spark.sparkContext.defaultParallelism
    columns = {
        "vid": row_id / 5,
        "seg": 52 + row_id % 5,
        "time_s": row_id,
        "spd": F.lit(95),
    }
    late_df = generate_reports(
        spark, 1, report_id=F.lit(-1), seg=F.lit(52), delivery_no=F.lit(1)
    )
    reports_df = generate_reports(spark, n_reports, **columns).union(late_df)
    write_table(reports_df, str(tmp_path), "position_reports.parquet")
    expected = collect_sorted_rows(discover_jobs()[name](spark, str(tmp_path)))
    original_start = LiveJob.start
    run_ids = []

    def start_and_record_run_id(job, stream, **trigger):
        query = original_start(job, stream, **trigger)
        run_ids.append(query.runId)
        return query

    monkeypatch.setattr(LiveJob, "start", start_and_record_run_id)
    with temporary_conf(spark, "spark.roadwatch.taskRows", "150"):
        assert_rows(discover_jobs()[name](spark, str(tmp_path)), expected)
    task_sizes = [
        n_rows
        for run_id in run_ids
        for n_rows in get_input_rows_per_task(spark, run_id)
    ]
    assert expected and sum(task_sizes) >= n_reports and max(task_sizes) <= 150


@pytest.mark.parametrize("name", ["stream_vehicle_last_seen", "stream_segment_traffic"])
def test_large_batch_updates_state_with_bounded_task_size(
    spark, tmp_path, monkeypatch, name
):
    n_reports, original_conf = 2400, spark.conf.getAll
    reports_df = generate_reports(spark, n_reports, vid=F.col("id"), xway=F.col("id"))
    write_table(reports_df, str(tmp_path), "position_reports.parquet")
    expected = collect_sorted_rows(discover_jobs()[name](spark, str(tmp_path)))
    original_start = LiveJob.start
    run_ids = []

    def start_and_record_run_id(job, stream, **trigger):
        query = original_start(job, stream, **trigger)
        run_ids.append(query.runId)
        return query

    monkeypatch.setattr(LiveJob, "start", start_and_record_run_id)
    with temporary_conf(spark, "spark.roadwatch.taskRows", "150"):
        assert_rows(discover_jobs()[name](spark, str(tmp_path)), expected)
    stages = [stage for run_id in run_ids for stage in get_stage_metrics(spark, run_id)]
    [state_update_stage] = [stage for stage in stages if stage.shuffleReadRecords()]
    assert len(expected) == state_update_stage.shuffleReadRecords() == n_reports
    assert n_reports <= 150 * state_update_stage.numTasks()
    assert spark.conf.getAll == original_conf
