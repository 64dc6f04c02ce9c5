"""Tests that deduplication shuffle size scales with the delivery, not the full history."""

from roadwatch.streaming.ingest import LiveReportDedup
from tests.support import archive, assert_rows, recorded_stages


def test_late_report_does_not_shuffle_entire_hour_partition(
    spark, tmp_path, no_broadcasts
):
    job = LiveReportDedup(spark, str(tmp_path))
    first_batch = [{"time_s": i % 100 - 50, "vid": i} for i in range(5000)]
    second_batch = [
        {**report, "delivery_no": 1}
        for report in (first_batch[7], first_batch[70], {"vid": -1})
    ]
    job._pass_on_new(archive(spark, first_batch), 0)
    with recorded_stages(spark) as stages:
        job._pass_on_new(archive(spark, second_batch), 1)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert_rows(job.result().groupBy("delivery_no").count(), [(0, 5000), (1, 1)])
