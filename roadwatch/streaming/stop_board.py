"""Dispatcher board with one row per stop, upserted as the stop opens, extends and clears."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import is_moving, is_stationary
from roadwatch.operators.joins import lookup_join
from roadwatch.operators.ranking import top_n_per_group
from roadwatch.operators.series import Series
from roadwatch.operators.totals import max_of, min_of
from roadwatch.plans.stops.alerts import ALERT_REPORTS, STOP_ORDER
from roadwatch.plans.stops.episodes import STOP_KEY, find_stationary_runs
from roadwatch.schema import VEHICLE_DIRECTION_KEY
from roadwatch.sources.batches import KeyedTable
from roadwatch.sources.workspace import checkpoint_to_table
from roadwatch.streaming.detectors import Detector, OrderedJob, Release, Step
from roadwatch.streaming.job import DEFAULT_DELAY_S, LiveJob
from roadwatch.streaming.replay import replay_archive

_STOP_SCHEMA = "vid BIGINT, dir INT, time1 INT, pos BIGINT, time2 INT, xway BIGINT, seg INT, raised_s INT"


def with_clearance(stops: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``cleared_s``: the first time after a stop that its vehicle moves at another position.

    This is the time of the vehicle's next moving report or, if that is still at the stop's
    position, of the next position change. One pass in reverse time order computes both.
    """
    moving = checkpoint_to_table(_filter_moving_after_stops(stops, reports))
    pos_ranges = Series.of_distinct(
        moving, ["vid"], ["time_s"], low=min_of("pos"), high=max_of("pos")
    ).with_next("time_s", "low", "high")
    is_pos_unchanged = (F.col("next_low") == F.col("low")) & (
        F.col("next_high") == F.col("low")
    )
    move_events = pos_ranges.rows.select(
        "vid",
        "time_s",
        F.lit(True).alias("is_move"),
        F.struct("time_s", "low", "high").alias("move"),
        F.when(~is_pos_unchanged, F.col("next_time_s")).alias("change_s"),
    )
    stop_ends = stops.withColumns({"time_s": F.col("time2"), "is_move": F.lit(False)})
    timeline = checkpoint_to_table(
        stop_ends.unionByName(move_events, allowMissingColumns=True)
    )
    with_sort_key = timeline.withColumn("countdown", F.bitwise_not("time_s"))
    reversed_series = Series.of(with_sort_key, ["vid"], ["countdown", "is_move"])
    backfilled = reversed_series.running(
        move=min_of("move"), change_s=min_of("change_s")
    )
    is_at_stop_pos = (F.col("move.low") == F.col("pos")) & (
        F.col("move.high") == F.col("pos")
    )
    cleared_s = F.when(is_at_stop_pos, F.col("change_s")).otherwise(
        F.col("move.time_s")
    )
    return backfilled.filter(~F.col("is_move")).select(
        *stops.columns, cleared_s.alias("cleared_s")
    )


def _filter_moving_after_stops(stops: DataFrame, reports: DataFrame) -> DataFrame:
    """Return moving reports after each vehicle's earliest stop, as only these can clear a stop."""
    first_stop_ends = checkpoint_to_table(
        stops.groupBy("vid").agg(F.min("time2").alias("first_end_s"))
    )
    moving = reports.filter(is_moving()).select("vid", "time_s", "pos")
    joined = lookup_join(moving, first_stop_ends, ["vid"])
    return joined.filter(F.col("time_s") > F.col("first_end_s")).drop("first_end_s")


class StopDetector(Detector):
    """Tracks uncleared stops and each vehicle's latest stationary run, which may still extend."""

    keys = ("vid",)

    def __init__(self, job: LiveJob):
        board = KeyedTable(
            job.spark, job.path("board"), f"{_STOP_SCHEMA}, cleared_s INT", STOP_KEY
        )
        state_schema = f"{_STOP_SCHEMA}, n_reports BIGINT, awaits_clearing BOOLEAN"
        super().__init__(job, "open_stops", board, state_schema)

    def step(self, state: DataFrame, batch: Release) -> Step:
        stationary = batch.reports.filter(is_stationary()).select(
            *VEHICLE_DIRECTION_KEY, *STOP_ORDER
        )
        previous_runs = state.filter(~F.col("awaits_clearing"))
        runs = checkpoint_to_table(
            find_stationary_runs(
                _runs_to_reports(previous_runs).unionByName(stationary)
            )
        )
        is_updated = F.col("time2") >= batch.first_s
        updated = runs.filter(is_updated & F.isnotnull("raised_s")).drop("run_no")
        pending = state.filter("awaits_clearing").join(
            updated, list(STOP_KEY), "left_anti"
        )
        stops = checkpoint_to_table(
            with_clearance(
                updated.unionByName(pending.drop("awaits_clearing")), batch.reports
            )
        )
        is_cleared = F.isnotnull("cleared_s")
        uncleared = stops.filter(~is_cleared).withColumn("awaits_clearing", F.lit(True))
        latest_runs = top_n_per_group(
            runs, VEHICLE_DIRECTION_KEY, [F.desc("run_no")], 1
        )
        next_state = uncleared.unionByName(
            latest_runs.withColumn("awaits_clearing", F.lit(False)),
            allowMissingColumns=True,
        )
        return Step(stops.filter(is_updated | is_cleared), next_state)


def _runs_to_reports(runs: DataFrame) -> DataFrame:
    """Expand each run into at most five reports that reproduce its times and location."""
    n_start_reports = F.least(F.col("n_reports"), F.lit(ALERT_REPORTS)).cast("int") - 1
    last_times = F.array_compact(F.array("raised_s", "time2"))
    times = F.concat(F.array_repeat("time1", n_start_reports), last_times)
    return runs.withColumn("time_s", F.explode(times)).select(
        *VEHICLE_DIRECTION_KEY, *STOP_ORDER
    )


class LiveStopBoard(OrderedJob):
    """Upserts each stop into the ``board`` table whenever it opens, extends or clears.

    If a vehicle stops again at exactly the same position, its existing row is reopened.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay_s: int = DEFAULT_DELAY_S,
    ):
        super().__init__(spark, folder, delay_s)
        self.detectors = [StopDetector(self)]


def run_stream_stop_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive and maintain the board of stopped vehicles."""
    return replay_archive(LiveStopBoard(spark, output_dir), data_dir)
