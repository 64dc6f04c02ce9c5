"""Tests that jobs that maintain tables are idempotent and independent of run order."""

import os

from pyspark.sql import functions as F

from roadwatch.plain_sql import load_sql
from roadwatch.plans.archive.compaction import compact_archive
from roadwatch.plans.archive.corrections import CorrectedArchive
from roadwatch.plans.archive.retention import RetainedArchive
from roadwatch.plans.sections.incremental import SectionSpeedTable
from roadwatch.plans.speeding.notices import build_fine_notices, issue_notices
from roadwatch.sources.batches import KeyedTable
from roadwatch.sources.tables import SCHEMAS, read_table
from tests.support import (
    archive,
    assert_matches_sql,
    assert_rows,
    make_segment_crossing_reports,
    frame,
    make_stopped_reports,
)


def test_compaction_accounts_for_every_row_and_drops_stale_partitions(spark, tmp_path):
    compact_archive(archive(spark, [{"time_s": 99_999}]), str(tmp_path))
    reports = archive(spark, [{}, {}, {"report_id": 1}, {"time_s": -1}, {"lane": None}])
    compacted = compact_archive(reports, str(tmp_path))
    assert_rows(
        compacted.select("report_id", "n_copies", "hour_no"), [(1, 3, 0), (4, 1, -1)]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("report_id"), [(5,)]
    )
    partitions = {name for name in os.listdir(tmp_path / "compacted") if "=" in name}
    assert partitions == {"hour_no=0", "hour_no=-1"}


def test_merge_handles_out_of_order_and_replayed_corrections(
    spark, messy_data, tmp_path
):
    corrections = read_table(spark, messy_data, "report_corrections")
    is_recent = F.col("correction_id") > 130
    for batch in (
        corrections.filter(is_recent),
        corrections.filter(~is_recent),
        corrections,
    ):
        table = CorrectedArchive(spark, str(tmp_path))
        table.create(read_table(spark, messy_data, "position_reports"))
        table.merge(batch)
    assert_matches_sql(
        table.reports(), messy_data, load_sql("archive_merge_corrections")
    )


def test_purge_physically_deletes_reports_and_is_idempotent(spark, tmp_path):
    stopped_reports = make_stopped_reports((0, 30, 60, 90))
    other_reports = [
        {},
        {"spd": 91},
        {"spd": 91, "lane": None},
        {"received_s": 1},
        {"received_s": 3601},
    ]
    table = RetainedArchive(spark, str(tmp_path))
    table.create(archive(spark, stopped_reports + other_reports))
    # Simulate a purge interrupted before its new table version was fully written.
    (tmp_path / "archive" / "batch=1").mkdir()
    assert table.rows().count() == 9

    retained = [
        *((n, "accident") for n in range(1, 5)),
        (6, "speed"),
        (8, "recent"),
        (9, "recent"),
    ]
    assert table.purge() == []
    assert_rows(
        spark.read.parquet(str(tmp_path / "archive")).select("report_id", "reason"),
        retained,
    )
    reopened_table = RetainedArchive(spark, str(tmp_path))
    assert reopened_table.purge() == [1]
    assert_rows(reopened_table.rows().select("report_id", "reason"), retained)


def test_late_deliveries_complete_extend_and_merge_traversals(spark, tmp_path):
    reports = archive(
        spark,
        [
            *make_segment_crossing_reports(range(100, 250, 30), delivery_no=2),
            *make_segment_crossing_reports(
                (500, 530, 560, 590), segs=(52, 53, 55, 56), delivery_no=2
            ),
            *make_segment_crossing_reports((70, 545), segs=(52, 54), delivery_no=0),
            *make_segment_crossing_reports([360], segs=[54], delivery_no=1),
        ],
    )

    def ingest_delivery(delivery_no):
        table = SectionSpeedTable(spark, str(tmp_path))
        table.take_in(reports, delivery_no)
        assert table.has_taken_in(delivery_no)
        return table.traversals().select("time1", "time2", "last_delivery_no")

    assert_rows(ingest_delivery(2), [(100, 220, 2)])
    assert_rows(ingest_delivery(0), [(70, 220, 2), (500, 590, 2)])
    assert_rows(ingest_delivery(1), [(70, 590, 2)])
    assert_rows(ingest_delivery(1), [(70, 590, 2)])
    # Simulate a crash after the upsert but before the completion marker was written.
    (tmp_path / "finished_deliveries" / "0").unlink()
    assert_rows(ingest_delivery(0), [(70, 590, 2)])


def test_ingestion_prunes_unaffected_time_partitions(spark, tmp_path, monkeypatch):
    original_read, file_counts = KeyedTable.read, []

    def counting_read(table, matching=None, partitions=None):
        if matching is not None:
            file_counts.append(
                len(original_read(table, matching, partitions).inputFiles())
            )
        return original_read(table, matching, partitions)

    monkeypatch.setattr(KeyedTable, "read", counting_read)
    table = SectionSpeedTable(spark, str(tmp_path), snapshot_every=1)
    for hour in range(7):
        # Vehicle 0 never leaves the section, so its single session spans every time partition.
        times = range(3600 * hour, 3600 * (hour + 1), 120)
        reports = [
            *make_segment_crossing_reports(times[:5]),
            *make_segment_crossing_reports(times, [52, 53, 54, 55, 56] * 6, vid=0),
        ]
        table.take_in(
            archive(spark, [{**report, "delivery_no": hour} for report in reports]),
            hour,
        )
    assert file_counts[4] == file_counts[5] == file_counts[6]
    assert_rows(table.traversals().groupBy("vid").count(), [(0, 1), (1, 7)])


def test_notice_is_issued_exactly_once_when_vehicle_record_is_available(
    spark, tmp_path
):
    reports = archive(spark, [{"vid": 1, "spd": 95}, {"vid": 2, "spd": 95}])

    def issue_with_records(*records):
        records_df = frame(spark, records, SCHEMAS["vehicle_records"])
        notices = issue_notices(build_fine_notices(reports, records_df), str(tmp_path))
        return notices.select("vid", "plate", "status")

    # The license plates are synthetic.
    first = (1, 1, -9, "AA1", "car", None)
    second = (2, 2, -9, "BB2", "van", None)
    assert_rows(
        issue_with_records(first), [(1, "AA1", "ready"), (2, None, "unregistered")]
    )
    assert_rows(
        issue_with_records(first, second), [(1, "AA1", "ready"), (2, "BB2", "ready")]
    )
    issued = spark.read.parquet(str(tmp_path / "notices"))
    assert_rows(issued.select("vid", "batch"), [(1, 0), (2, 1)])
