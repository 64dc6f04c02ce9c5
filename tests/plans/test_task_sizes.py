"""Tests that task count scales with input size while task size stays bounded and results match."""

import pytest
from pyspark.sql import functions as F

from roadwatch.catalog import discover_jobs
from roadwatch.sources.tables import read_reports, read_table, write_table
from tests.support import (
    assert_rows,
    generate_reports,
    recorded_stages,
    collect_sorted_rows,
    temporary_conf,
)

TASK_ROWS = 150
PLAN_NAMES = [
    "track_resampling",
    "reporting_dead_zones",
    "section_crossing_speeds",
    "wrong_way_runs",
    "delivery_delay_profile",
    "work_zone_exit_fines",
    "archive_merge_corrections",
    "track_compression",
]
SKEWED_PLAN_NAMES = [
    "reporting_dead_zones",
    "section_crossing_speeds",
    "wrong_way_runs",
    "delivery_delay_profile",
    "work_zone_exit_fines",
]
SCAN_PLAN_NAMES = [
    "section_crossing_speeds",
    "wrong_way_runs",
    "delivery_delay_profile",
]


@pytest.mark.parametrize("name", PLAN_NAMES)
def test_reports_are_partitioned_into_bounded_tasks(spark, small_data, name):
    run_job = discover_jobs()[name]
    n_reports = read_reports(spark, small_data).count()
    expected = collect_sorted_rows(run_job(spark, small_data))
    with (
        temporary_conf(spark, "spark.roadwatch.taskRows", str(TASK_ROWS)),
        temporary_conf(spark, "spark.roadwatch.sliceRows", "400"),
        recorded_stages(spark) as stages,
    ):
        assert_rows(run_job(spark, small_data), expected)
    large_stages = [
        stage for stage in stages if stage.shuffleReadRecords() > 0.8 * n_reports
    ]
    assert large_stages
    assert all(
        stage.shuffleReadRecords() < 1.2 * TASK_ROWS * stage.numTasks()
        for stage in large_stages
    )


@pytest.fixture(scope="module")
def flooded_data(spark, small_data, tmp_path_factory):
    """Write the small dataset, skewed by many duplicates of one synthetic report."""
    data_dir = str(tmp_path_factory.mktemp("flooded"))
    duplicates = generate_reports(
        spark, 1200, report_id=F.lit(0), vid=F.lit(-1), xway=F.lit(-1)
    )
    reports = read_reports(spark, small_data).union(duplicates).repartition(4)
    write_table(reports, data_dir, "position_reports.parquet")
    write_table(
        read_table(spark, small_data, "work_zones"), data_dir, "work_zones.parquet"
    )
    return data_dir


@pytest.mark.parametrize("name", SKEWED_PLAN_NAMES)
def test_task_size_is_bounded_with_many_duplicates(
    spark, small_data, flooded_data, name
):
    run_job = discover_jobs()[name]
    n_base_reports = read_reports(spark, small_data).count()
    expected = collect_sorted_rows(run_job(spark, flooded_data))
    with (
        temporary_conf(spark, "spark.roadwatch.taskRows", str(TASK_ROWS)),
        temporary_conf(spark, "spark.roadwatch.sliceRows", "400"),
        recorded_stages(spark) as stages,
    ):
        assert_rows(run_job(spark, flooded_data), expected)
    large_stages = [
        stage for stage in stages if stage.shuffleReadRecords() > 0.8 * n_base_reports
    ]
    assert large_stages
    assert all(
        stage.shuffleReadRecords() < 1.2 * TASK_ROWS * stage.numTasks()
        for stage in large_stages
    )


def test_zone_join_task_size_is_bounded_without_broadcast(
    spark, small_data, no_broadcasts
):
    run_job = discover_jobs()["work_zone_exit_fines"]
    n_reports = read_reports(spark, small_data).count()
    expected = collect_sorted_rows(run_job(spark, small_data))
    with (
        temporary_conf(spark, "spark.roadwatch.taskRows", str(TASK_ROWS)),
        temporary_conf(spark, "spark.roadwatch.sliceRows", "400"),
        recorded_stages(spark) as stages,
    ):
        assert_rows(run_job(spark, small_data), expected)
    large_stages = [
        stage for stage in stages if stage.shuffleReadRecords() > 0.8 * n_reports
    ]
    assert expected and large_stages
    assert all(
        stage.shuffleReadRecords() < 1.2 * TASK_ROWS * stage.numTasks()
        for stage in large_stages
    )


@pytest.fixture(scope="module")
def data_in_many_files(spark, tmp_path_factory):
    """Write eight report files per core for vehicles driving back and forth through the section."""
    data_dir = str(tmp_path_factory.mktemp("many_files"))
    row_id = F.col("id")
    n_reports = 8 * TASK_ROWS * spark.sparkContext.defaultParallelism
    report_cols = {
        "vid": row_id / 600,
        "time_s": row_id * 30,
        "pos": 93_000 - F.abs(row_id % 20 - 10) * 1000,
    }
    writer = generate_reports(spark, n_reports, **report_cols).write.option(
        "maxRecordsPerFile", TASK_ROWS
    )
    writer.parquet(f"{data_dir}/position_reports.parquet")
    return data_dir


@pytest.mark.parametrize("slice_rows", ["1000", "100"], ids=["uncut", "sliced"])
@pytest.mark.parametrize("name", SCAN_PLAN_NAMES)
def test_shuffle_map_task_size_is_bounded(spark, data_in_many_files, name, slice_rows):
    run_job = discover_jobs()[name]
    n_reports = read_reports(spark, data_in_many_files).count()
    expected = collect_sorted_rows(run_job(spark, data_in_many_files))
    original_conf = spark.conf.getAll
    with (
        temporary_conf(spark, "spark.roadwatch.taskRows", str(TASK_ROWS)),
        temporary_conf(spark, "spark.roadwatch.sliceRows", slice_rows),
        recorded_stages(spark) as stages,
    ):
        assert_rows(run_job(spark, data_in_many_files), expected)
    scan_stages = [stage for stage in stages if stage.inputRecords() == n_reports]
    map_stages = [
        stage for stage in scan_stages if stage.shuffleWriteRecords() >= n_reports
    ]
    first_map_stage = min(map_stages, key=lambda stage: stage.stageId())
    assert expected and n_reports <= 3 * TASK_ROWS * first_map_stage.numTasks()
    assert spark.conf.getAll == original_conf
