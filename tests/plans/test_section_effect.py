"""Tests for task sizing and edge cases in the section control effect job, using synthetic data."""

import pytest
from pyspark.sql import functions as F

from roadwatch.plain_sql import load_sql
from roadwatch.plans.sections.effect import run_section_control_effect
from tests.messy_data import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_segment_crossing_reports,
    fill_report_defaults,
    generate_reports,
    recorded_stages,
    temporary_conf,
)

N_REPORTS = 10_000
TASK_ROWS = 200


@pytest.fixture(scope="module")
def slow_crossing(spark, tmp_path_factory):
    """Write two section traversals, one lasting hours and one seconds, across many small files."""
    data_dir = str(tmp_path_factory.mktemp("slow"))
    row_id = F.col("id")
    slow_cols = {
        "time_s": row_id - 5000,
        "seg": 52 + (row_id - 500) / 1800,
        "spd": row_id % 97,
    }
    fast_reports = generate_reports(
        spark, 5, report_id=-1 - row_id, vid=F.lit(2), time_s=row_id, seg=52 + row_id
    )
    reports = generate_reports(spark, N_REPORTS - 5, **slow_cols).union(fast_reports)
    writer = reports.write.option("maxRecordsPerFile", TASK_ROWS)
    writer.parquet(f"{data_dir}/position_reports.parquet")
    return data_dir


def test_join_shuffles_reports_once_from_bounded_tasks(
    spark, slow_crossing, no_broadcasts
):
    original_conf = spark.conf.getAll
    with (
        temporary_conf(spark, "spark.roadwatch.taskRows", str(TASK_ROWS)),
        recorded_stages(spark) as stages,
    ):
        effect = run_section_control_effect(spark, slow_crossing)
        assert (
            assert_matches_sql(
                effect, slow_crossing, load_sql("section_control_effect")
            )
            == 1
        )
    scan_stages = [stage for stage in stages if stage.inputRecords() == N_REPORTS]
    map_stage = max(scan_stages, key=lambda stage: stage.shuffleWriteRecords())
    assert map_stage.shuffleWriteRecords() == N_REPORTS
    assert N_REPORTS <= 2 * TASK_ROWS * map_stage.numTasks()
    assert spark.conf.getAll == original_conf


def test_deduplicates_reports_and_ignores_incomplete_rows(spark, tmp_path):
    reports = [
        *make_segment_crossing_reports(range(0, 150, 30)),
        *({"report_id": 20, "time_s": -180, "spd": spd} for spd in (70, 70, 80)),
        {"time_s": 300, "spd": 61},
        *(
            {"time_s": time_s, "spd": 9}
            for time_s in (-(2**31), -181, 100, 301, 2**31 - 1)
        ),
        *({"time_s": 200, column: None} for column in ("vid", "spd", "lane", "time_s")),
    ]
    data_dir = write_tables(tmp_path, position_reports=fill_report_defaults(reports))
    assert_rows(
        run_section_control_effect(spark, data_dir),
        [(0, 0, 1, 75.0, 50.0, 61.0, 1, 1, 1)],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows(run_section_control_effect(spark, write_tables(tmp_path)), [])
