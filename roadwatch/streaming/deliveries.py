"""Average speed control with no buffering delay and a side output for late reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadwatch.functions.measures import seconds_between
from roadwatch.plans.sections.traversals import CONTROLLED_SECTION, Section
from roadwatch.schema import MIN_TIME_S
from roadwatch.sources.batches import AppendTable, KeyedTable
from roadwatch.sources.tables import is_complete
from roadwatch.sources.workspace import cached
from roadwatch.streaming.detectors import LATE_REPORTS, Release
from roadwatch.streaming.job import END_OF_INPUT_S, STATE_DIR, LiveJob
from roadwatch.streaming.replay import replay_archive
from roadwatch.streaming.sections import TraversalDetector

_LATE_SCHEMA = (
    "report_id BIGINT, delivery_no INT, time_s INT, vid BIGINT, xway BIGINT, dir INT, seg INT, "
    "behind_s BIGINT"
)


class LiveLateReports(LiveJob):
    """Captures the section reports that arrive after their session would have expired.

    A delivery's high-water mark (``clock_s``) is the maximum ``time_s`` of the section reports in
    all earlier deliveries. A report is late if it lags that by at least the session gap.
    Deliveries must arrive in order, but may share a micro-batch or be split across several.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        section: Section = CONTROLLED_SECTION,
    ):
        super().__init__(spark, folder)
        self._section = section
        self.late = AppendTable(spark, self.path(LATE_REPORTS), _LATE_SCHEMA)
        # One row per half hour, so small enough to sort in a single task and to broadcast.
        self._deliveries = KeyedTable(
            spark,
            self.path(STATE_DIR, "deliveries"),
            "delivery_no INT, time_s INT",
            ["delivery_no"],
        )

    def result(self) -> DataFrame:
        return self.late.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        section_reports = stream.filter(is_complete() & self._section.holds_report())
        return self._until_end(section_reports).writeStream.foreachBatch(self._process)

    def _process(self, reports: DataFrame, batch_id: int) -> None:
        times = reports.select("delivery_no", "time_s").dropna()
        stored = self._deliveries.read(matching=times.select("delivery_no"))
        max_times = (
            times.union(stored)
            .groupBy("delivery_no")
            .agg(F.max("time_s").alias("time_s"))
        )
        self._deliveries.write(max_times, batch_id)

        prior_window = Window.orderBy("delivery_no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        clock_s = F.max("time_s").over(prior_window).alias("clock_s")
        high_water_marks = F.broadcast(
            self._deliveries.read().select("delivery_no", clock_s)
        )
        lag_s = seconds_between("time_s", "clock_s")
        is_late = F.coalesce(lag_s >= self._section.gap_s, F.lit(False))
        joined = reports.join(high_water_marks, "delivery_no", "left")
        self._store(
            joined.withColumns({"behind_s": lag_s, "is_late": is_late}), batch_id
        )

    def _store(self, reports: DataFrame, batch_id: int) -> None:
        self.late.write(reports.filter("is_late"), batch_id)


class LiveSectionSpeedsOnTime(LiveLateReports):
    """Computes section speeds with no buffering and little state by dropping late reports."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        section: Section = CONTROLLED_SECTION,
    ):
        super().__init__(spark, folder, section)
        self.detector = TraversalDetector(self, section)
        self._drops = AppendTable(
            spark, self.path("drops"), "delivery_no INT, n_dropped BIGINT"
        )

    def result(self) -> DataFrame:
        return self.detector.output.read()

    def drops(self) -> DataFrame:
        """Return the number of late reports dropped per delivery."""
        return (
            self._drops.read()
            .groupBy("delivery_no")
            .agg(F.sum("n_dropped").alias("n_dropped"))
        )

    def _store(self, reports: DataFrame, batch_id: int) -> None:
        with cached(reports):
            super()._store(reports, batch_id)
            late_by_delivery = reports.filter("is_late").groupBy("delivery_no")
            self._drops.write(
                late_by_delivery.agg(F.count("*").alias("n_dropped")), batch_id
            )
            max_clock = F.coalesce(F.max("clock_s"), F.lit(MIN_TIME_S))
            clock_s, has_ended = reports.agg(
                max_clock, F.max("received_s") >= END_OF_INPUT_S
            ).first()
            watermark_s = END_OF_INPUT_S if has_ended else clock_s - self._section.gap_s
            on_time = reports.filter(~F.col("is_late"))
            self.detector.advance(Release(batch_id, on_time, horizon_s=watermark_s))


def run_stream_section_speeds_on_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay each delivery and compute section speeds, dropping and counting late reports."""
    return replay_archive(
        LiveSectionSpeedsOnTime(spark, output_dir), data_dir, by_delivery=True
    )


def run_stream_late_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay each delivery and capture section reports that arrived after their session expired."""
    return replay_archive(
        LiveLateReports(spark, output_dir), data_dir, by_delivery=True
    )
