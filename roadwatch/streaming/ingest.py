"""Streaming ingestion jobs that parse raw feed lines and deduplicate reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadwatch.functions.measures import hour_no
from roadwatch.operators.joins import bloom_prefilter
from roadwatch.plans.feed.parsing import (
    QUARANTINE_SCHEMA,
    classify_lines,
    screen_lines,
    valid_reports,
)
from roadwatch.schema import FIELDS, REPORT_SCHEMA
from roadwatch.sources.batches import AppendTable, PartitionedLog
from roadwatch.sources.tables import is_complete, read_table
from roadwatch.streaming.job import LiveJob
from roadwatch.streaming.replay import Replay, replay_archive


class LiveFeedIngest(LiveJob):
    """Parses each raw ``line`` and appends it to the ``reports`` or ``quarantine`` table."""

    reads_text = True

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.reports = AppendTable(spark, self.path("reports"), REPORT_SCHEMA)
        self.quarantine = AppendTable(spark, self.path("quarantine"), QUARANTINE_SCHEMA)

    def result(self) -> DataFrame:
        return self.reports.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store)

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        self.reports.write(valid_reports(classify_lines(lines)), batch_id)
        self.quarantine.write(screen_lines(lines), batch_id)


class LiveReportDedup(LiveJob):
    """Deduplicates on the eight report fields, appending the first arrival to ``reports``.

    Duplicates can arrive arbitrarily late, so a state store would grow without bound. Each
    micro-batch is instead anti-joined to the matching hour partitions of the output table. A few
    late reports can pull in entire older partitions, so a Bloom filter runs before the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = f"report_id BIGINT, delivery_no INT, {REPORT_SCHEMA}"
        self._passed_on = PartitionedLog(spark, self.path("reports"), schema, "hour_no")

    def result(self) -> DataFrame:
        return self._passed_on.read().drop("hour_no", "batch")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.filter(is_complete()).writeStream.foreachBatch(self._pass_on_new)

    def _pass_on_new(self, reports: DataFrame, batch_id: int) -> None:
        hours = reports.agg(F.collect_set(hour_no("time_s"))).first()[0]
        existing = self._passed_on.read(hours).filter(F.col("batch") < batch_id)
        candidate_matches = bloom_prefilter(existing, reports, *FIELDS, at="time_s")
        new_reports = (
            reports.groupBy(*FIELDS)
            .agg(F.min(F.struct("delivery_no", "report_id")).alias("arrival"))
            .join(candidate_matches, list(FIELDS), "left_anti")
            .select(*FIELDS, "arrival.*", hour_no("time_s").alias("hour_no"))
        )
        self._passed_on.write(new_reports.hint("rebalance", "hour_no"), batch_id)


def run_stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw feed files as they arrive, quarantining invalid lines."""
    job = LiveFeedIngest(spark, output_dir)
    return Replay(read_table(spark, data_dir, "feed_lines"), job).run()


def run_stream_report_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive one delivery at a time and deduplicate its reports."""
    return replay_archive(
        LiveReportDedup(spark, output_dir), data_dir, by_delivery=True
    )
