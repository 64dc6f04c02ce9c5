"""Average speed control on a live feed."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadwatch.operators.sessions import (
    merge_spans,
    session_aggregates,
    build_time_spans,
)
from roadwatch.operators.totals import row_agg_exprs
from roadwatch.plans.sections.traversals import (
    CONTROLLED_SECTION,
    SECTION_LIMIT_MPH,
    SECTION_REPORT,
    TRAVERSAL_SCHEMA,
    Section,
)
from roadwatch.plans.sections.visits import (
    EXIT_FINE_SCHEMA,
    MIN_VISIT_REPORTS,
    VISIT_ORDER,
    compute_visit_fines,
    aggregate_visits,
)
from roadwatch.schema import VEHICLE_DIRECTION_KEY, TRACK_KEY
from roadwatch.sources.batches import AppendTable
from roadwatch.sources.tables import is_complete
from roadwatch.sources.text import read_report
from roadwatch.sources.workspace import checkpoint_to_table
from roadwatch.streaming.detectors import Detector, OrderedJob, Release, Step
from roadwatch.streaming.event_time import EVENT_TIME, with_event_time
from roadwatch.streaming.job import DEFAULT_DELAY_S, LiveJob
from roadwatch.streaming.replay import replay_archive


class LiveSectionSpeeds(LiveJob):
    """Appends each traversal to avgspeedfines.csv once the watermark has closed its session.

    The state is one row of totals per open session. Every report counts that arrives within
    ``delay_s`` of its time; Spark counts those that miss their session in its progress reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay_s: int = DEFAULT_DELAY_S,
        section: Section = CONTROLLED_SECTION,
    ):
        super().__init__(spark, folder)
        self._delay_s = delay_s
        self._section = section

    def result(self) -> DataFrame:
        return read_report(self.spark, self.path(SECTION_REPORT), TRAVERSAL_SCHEMA)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        section = self._section
        reports = self._until_end(stream.filter(is_complete()))
        time_s = F.coalesce("time_s", "received_s")
        sessions = (
            with_event_time(reports, self._delay_s, time_s, only=section.holds_report())
            .groupBy(
                *TRACK_KEY, F.session_window(EVENT_TIME, f"{section.gap_s} seconds")
            )
            .agg(*row_agg_exprs(session_aggregates(**section.totals())))
        )
        writer = section.traversals(sessions).writeStream
        return writer.format("csv").option("path", self.path(SECTION_REPORT))


class TraversalDetector(Detector):
    """Keeps open sessions in state and emits a traversal once the watermark closes its session."""

    keys = TRACK_KEY

    def __init__(self, job: LiveJob, section: Section = CONTROLLED_SECTION):
        output = AppendTable(
            job.spark, job.path(SECTION_REPORT), TRAVERSAL_SCHEMA, "csv"
        )
        super().__init__(job, "open_sessions", output, section.session_schema)
        self._section = section

    def watches(self) -> Column:
        return self._section.holds_report()

    def wakes(self, state_rows: Column, watermark_s: int) -> Column:
        return F.array_min(state_rows["time2"]) <= watermark_s - self._section.gap_s

    def step(self, state: DataFrame, batch: Release) -> Step:
        gap_s = self._section.gap_s
        aggs = self._section.totals()
        spans = build_time_spans(batch.reports, TRACK_KEY, gap_s, **aggs)
        sessions = checkpoint_to_table(
            merge_spans(state.unionByName(spans), TRACK_KEY, gap_s, **aggs)
        )
        is_closed = F.col("time2") <= batch.horizon_s - gap_s
        return Step(
            self._section.traversals(sessions.filter(is_closed)),
            sessions.filter(~is_closed),
        )


class ExitFineDetector(Detector):
    """Computes fines on section exit, keeping one aggregate state row per open visit."""

    keys = VEHICLE_DIRECTION_KEY

    def __init__(
        self, job: LiveJob, segments: Iterable[int], limit_mph: int, min_reports: int
    ):
        output = AppendTable(job.spark, job.path("exit_fines"), EXIT_FINE_SCHEMA)
        state_schema = (
            "vid BIGINT, dir INT, time1 INT, n_reports BIGINT, spd_sum BIGINT"
        )
        super().__init__(job, "open_visits", output, state_schema)
        self._segments = list(segments)
        self._limit_mph = limit_mph
        self._min_reports = min_reports

    def step(self, state: DataFrame, batch: Release) -> Step:
        open_visits = state.withColumnRenamed("time1", "time_s").withColumns(
            {
                "seg": F.lit(self._segments[0]),
                "pos": F.lit(0),
                "xway": F.lit(0),
                "spd": F.lit(0),
            }
        )
        new_reports = batch.reports.select(
            *VEHICLE_DIRECTION_KEY,
            *VISIT_ORDER,
            F.lit(1).alias("n_reports"),
            F.col("spd").alias("spd_sum"),
        )
        visits = checkpoint_to_table(
            aggregate_visits(
                open_visits.unionByName(new_reports),
                self._segments,
                F.col("n_reports"),
                F.col("spd_sum"),
            )
        )
        fines = compute_visit_fines(visits, self._limit_mph, self._min_reports)
        return Step(fines, visits.filter(F.isnull("time2")))


class LiveExitFines(OrderedJob):
    """Appends a fine to ``exit_fines`` for each completed visit averaging over the speed limit."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay_s: int = DEFAULT_DELAY_S,
        segments: Iterable[int] = CONTROLLED_SECTION.segments,
        limit_mph: int = SECTION_LIMIT_MPH,
        min_reports: int = MIN_VISIT_REPORTS,
    ):
        super().__init__(spark, folder, delay_s)
        self.detectors = [ExitFineDetector(self, segments, limit_mph, min_reports)]


def run_stream_section_speeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive and emit each traversal's average speed when its session closes."""
    job = LiveSectionSpeeds(spark, output_dir)
    return replay_archive(job, data_dir, watched=CONTROLLED_SECTION.holds_report())


def run_stream_section_exit_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive and fine speeding vehicles as they exit the controlled section."""
    return replay_archive(LiveExitFines(spark, output_dir), data_dir)
