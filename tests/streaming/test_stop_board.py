"""Tests that stop clearance scans reports once and sorts only those that could clear a stop."""

from pyspark.sql import functions as F

from roadwatch.streaming.stop_board import with_clearance
from tests.support import assert_rows, frame, generate_reports, recorded_stages


def test_reports_before_first_stop_are_not_shuffled(spark):
    reports_df = generate_reports(spark, 5000, time_s=F.col("id"), pos=F.col("id"))
    stop_rows = [(1, 4900, 4900), (1, 4950, 4951), (1, 4999, 4999), (2, 0, 0)]
    stops_df = frame(spark, stop_rows, "vid BIGINT, time2 INT, pos BIGINT")
    with recorded_stages(spark) as stages:
        cleared_df = with_clearance(stops_df, reports_df).select("time2", "cleared_s")
        assert_rows(cleared_df, [(4900, 4901), (4950, 4952), (4999, None), (0, None)])
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 500
    assert sum(stage.inputRecords() for stage in stages) < 2 * 5000
