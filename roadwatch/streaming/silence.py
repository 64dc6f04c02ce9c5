"""Detect vehicles that stop reporting in a travel lane, e.g. after a crash or device shutdown."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadwatch.functions.measures import seconds_between
from roadwatch.operators.series import Series
from roadwatch.operators.totals import min_of
from roadwatch.schema import MAX_REPORT_GAP_S, LOCATION_KEY, TRAVEL_LANES
from roadwatch.sources.batches import KeyedTable
from roadwatch.sources.tables import is_complete
from roadwatch.sources.workspace import cached, checkpoint_to_table
from roadwatch.streaming.detectors import Detector, Release, Step
from roadwatch.streaming.job import LiveJob
from roadwatch.streaming.replay import replay_archive

_LAST_REPORT_SCHEMA = (
    "report_id BIGINT, vid BIGINT, xway BIGINT, dir INT, seg INT, pos BIGINT, spd INT, "
    "received_s INT"
)
_DETAIL_COLUMNS = (*LOCATION_KEY, "pos", "spd", "lane")


class SilenceDetector(Detector):
    """Detects timeouts, keeping a vehicle's latest report in state if it is from a travel lane."""

    keys = ("vid",)

    def __init__(self, job: LiveJob, timeout_s: int):
        schema = f"{_LAST_REPORT_SCHEMA}, resumed_s INT"
        output = KeyedTable(job.spark, job.path("silences"), schema, ["report_id"])
        super().__init__(
            job,
            "last_heard",
            output,
            f"{_LAST_REPORT_SCHEMA}, lane INT, is_silent BOOLEAN",
        )
        self._silence_s = timeout_s

    def wakes(self, state_rows: Column, watermark_s: int) -> Column:
        return ~state_rows[0]["is_silent"] & (
            state_rows[0]["received_s"] < watermark_s - self._silence_s
        )

    def step(self, state: DataFrame, batch: Release) -> Step:
        last_reports = state.drop("is_silent")
        reports = last_reports.unionByName(batch.reports.select(*last_reports.columns))
        detail_aggs = {name: min_of(name) for name in _DETAIL_COLUMNS}
        series = Series.of_distinct(
            reports, ["vid"], ["received_s", "report_id"], **detail_aggs
        )
        gap_end_s = F.coalesce("resumed_s", F.lit(batch.horizon_s))
        candidates = checkpoint_to_table(
            series.with_next("received_s")
            .rows.withColumnRenamed("next_received_s", "resumed_s")
            .withColumn(
                "is_silent", seconds_between("received_s", gap_end_s) > self._silence_s
            )
            .filter(
                F.col("lane").isin(*TRAVEL_LANES)
                & (F.col("is_silent") | F.isnull("resumed_s"))
            )
        )
        return Step(
            candidates.filter("is_silent"), candidates.filter(F.isnull("resumed_s"))
        )


class LiveSilentVehicles(LiveJob):
    """Upserts into ``silences`` each travel-lane report after which its vehicle times out.

    A row is inserted once any report is received more than ``timeout_s`` later, and ``resumed_s``
    is set when the vehicle reports again. Only arrival times are used, and they never decrease
    across micro-batches, so there is no need to wait for late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        timeout_s: int = MAX_REPORT_GAP_S,
    ):
        super().__init__(spark, folder)
        self.detector = SilenceDetector(self, timeout_s)

    def result(self) -> DataFrame:
        return self.detector.output.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.filter(is_complete()).writeStream.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as reports:
            if (
                max_received_s := reports.agg(F.max("received_s")).first()[0]
            ) is not None:
                self.detector.advance(
                    Release(batch_id, reports, horizon_s=max_received_s)
                )


def run_stream_silent_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive and flag vehicles that stop reporting in a travel lane."""
    return replay_archive(LiveSilentVehicles(spark, output_dir), data_dir)
