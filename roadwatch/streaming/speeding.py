"""Speeding detection on a live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roadwatch.plans.speeding.radar import (
    FINE_SCHEMA,
    RADAR_LIMIT_MPH,
    SPEED_REPORT,
    speed_fines,
)
from roadwatch.sources.tables import is_complete
from roadwatch.sources.text import read_report
from roadwatch.streaming.job import LiveJob
from roadwatch.streaming.replay import replay_archive


class LiveSpeedFines(LiveJob):
    """Appends a fine to speedfines.csv for each report over the limit. It needs no state."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        limit_mph: int = RADAR_LIMIT_MPH,
    ):
        super().__init__(spark, folder)
        self._limit_mph = limit_mph

    def result(self) -> DataFrame:
        return read_report(self.spark, self.path(SPEED_REPORT), FINE_SCHEMA)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        fines = speed_fines(stream.filter(is_complete()), self._limit_mph)
        return fines.writeStream.format("csv").option("path", self.path(SPEED_REPORT))


def run_stream_speed_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive and issue speeding fines."""
    return replay_archive(LiveSpeedFines(spark, output_dir), data_dir)
