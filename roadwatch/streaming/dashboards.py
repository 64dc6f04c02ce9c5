"""Streaming aggregate tables, where each micro-batch upserts the rows it changed."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadwatch.functions.measures import hour_no, is_stationary, round_down
from roadwatch.plans.speeding.radar import is_speeding
from roadwatch.plans.traffic.volumes import vehicle_sketch
from roadwatch.schema import LOCATION_KEY
from roadwatch.sources.batches import KeyedTable
from roadwatch.sources.tables import is_complete
from roadwatch.streaming.event_time import (
    EVENT_TIME,
    due_time_or_fallback,
    with_event_time,
)
from roadwatch.streaming.job import DEFAULT_DELAY_S, LiveJob
from roadwatch.streaming.replay import replay_archive

WINDOW_S = 300
ACTIVE_S = 900


class LiveTable(LiveJob):
    """Base class for streaming aggregations that upsert into a keyed table."""

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._table = self._open_table()

    @abstractmethod
    def aggregate(self, reports: DataFrame) -> DataFrame:
        """Aggregate complete reports into the table's rows."""

    def result(self) -> DataFrame:
        return self._table.read()

    def _open_table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path("table"), self.schema, self.keys)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        aggregated = self.aggregate(stream.filter(is_complete()))
        return aggregated.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            # The state store only commits a micro-batch once its rows have been consumed.
            updates.write.format("noop").mode("append").save()
        else:
            self._table.write(updates, batch_id)


class LiveWindows(LiveTable):
    """Aggregates over ``length_s`` windows that slide every five minutes, with bounded state.

    A window is evicted from state ``delay_s`` after it ends. Reports that arrive after that are
    not dropped: they go into an extra row for the window, and its rows are merged on read.
    """

    length_s: int

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay_s: int = DEFAULT_DELAY_S,
    ):
        super().__init__(spark, folder)
        self._delay_s = delay_s

    @abstractmethod
    def totals(self) -> list[Column]:
        """Return the expressions that reduce reports to a stored partial aggregate."""

    @abstractmethod
    def measures(self) -> list[Column]:
        """Return the expressions that merge a window's partial aggregates into its result."""

    def aggregate(self, reports: DataFrame) -> DataFrame:
        starts = (
            round_down("time_s", WINDOW_S) - offset
            for offset in range(0, self.length_s, WINDOW_S)
        )
        windowed = reports.withColumn("window_start", F.explode(F.array(*starts)))
        window_last_s = F.col("window_start") + self.length_s - 1
        due_s = due_time_or_fallback(
            window_last_s, self._delay_s, round_down("received_s", WINDOW_S) + WINDOW_S
        )
        grouped = with_event_time(windowed, self._delay_s, due_s).groupBy(
            *self.keys, EVENT_TIME
        )
        return grouped.agg(*self.totals()).withColumn(
            "hour_no", hour_no("window_start")
        )

    def result(self) -> DataFrame:
        return self._table.read().groupBy(*self.keys).agg(*self.measures())

    def _open_table(self) -> KeyedTable:
        schema = f"{self.schema}, {EVENT_TIME} TIMESTAMP, hour_no INT"
        keys = (*self.keys, EVENT_TIME, "hour_no")
        return KeyedTable(
            self.spark, self.path("table"), schema, keys, partition_by="hour_no"
        )


class LiveSegmentTraffic(LiveWindows):
    """Total, speeding and stopped report counts and mean speed per segment and 5-minute window."""

    schema = (
        "xway BIGINT, dir INT, seg INT, window_start BIGINT, n_reports BIGINT, n_speeding BIGINT, "
        "n_stopped BIGINT, spd_sum BIGINT"
    )
    keys = (*LOCATION_KEY, "window_start")
    length_s = WINDOW_S

    def totals(self) -> list[Column]:
        return [
            F.count("*").alias("n_reports"),
            F.count_if(is_speeding()).alias("n_speeding"),
            F.count_if(is_stationary()).alias("n_stopped"),
            F.sum("spd").alias("spd_sum"),
        ]

    def measures(self) -> list[Column]:
        counts = [
            F.sum(name).alias(name) for name in ("n_reports", "n_speeding", "n_stopped")
        ]
        return [*counts, (F.sum("spd_sum") / F.sum("n_reports")).alias("avg_spd")]


class LiveActiveVehicles(LiveWindows):
    """Approximate distinct vehicles per highway in 15-minute windows sliding every 5 minutes."""

    schema = "xway BIGINT, window_start BIGINT, sketch BINARY"
    keys = ("xway", "window_start")
    length_s = ACTIVE_S

    def totals(self) -> list[Column]:
        return [vehicle_sketch().alias("sketch")]

    def measures(self) -> list[Column]:
        return [
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_vehicles")
        ]


class LiveLastSeen(LiveTable):
    """Tracks each vehicle's latest report by ``time_s``, along with its report count."""

    schema = (
        "vid BIGINT, time_s INT, spd INT, xway BIGINT, dir INT, seg INT, pos BIGINT, "
        "n_reports BIGINT"
    )
    keys = ("vid",)

    def aggregate(self, reports: DataFrame) -> DataFrame:
        latest = F.max(F.struct("time_s", "report_id", "spd", *LOCATION_KEY, "pos"))
        vehicles = reports.groupBy("vid").agg(
            latest.alias("latest"), F.count("*").alias("n_reports")
        )
        return vehicles.select("vid", "latest.*", "n_reports")


def run_stream_segment_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive and aggregate traffic per segment and five-minute window."""
    return replay_archive(LiveSegmentTraffic(spark, output_dir), data_dir)


def run_stream_approx_active_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive and estimate distinct vehicles per highway and 15-minute window."""
    return replay_archive(LiveActiveVehicles(spark, output_dir), data_dir)


def run_stream_vehicle_last_seen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive and upsert each vehicle's last known position."""
    return replay_archive(LiveLastSeen(spark, output_dir), data_dir)
