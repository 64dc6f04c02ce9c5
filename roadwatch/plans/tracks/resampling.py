"""Resampling of tracks to a common, fixed time interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    displacement_metres,
    round_down,
    seconds_since_previous_report,
    wide,
)
from roadwatch.operators.series import Series
from roadwatch.operators.totals import min_of
from roadwatch.schema import MAX_REPORT_GAP_S, TRACK_KEY
from roadwatch.sources.tables import read_reports


def track_points(reports: DataFrame) -> Series:
    """Deduplicate each track to one point per ``time_s``, keeping the minimum ``pos``."""
    return Series.of_distinct(reports, TRACK_KEY, ["time_s"], pos=min_of("pos"))


def track_resampling(
    reports: DataFrame, tick_s: int = 60, gap_s: int = MAX_REPORT_GAP_S
) -> DataFrame:
    """Return each track's observed or linearly interpolated ``est_pos`` at multiples of ``tick_s``.

    Does not extrapolate beyond a track's endpoints or interpolate over gaps longer than ``gap_s``.
    """
    exclusive_start_s = F.when(
        seconds_since_previous_report() <= gap_s, wide("prev_time_s")
    ).otherwise(wide("time_s") - 1)
    first_tick = round_down(exclusive_start_s, tick_s) + tick_s
    last_tick = round_down("time_s", tick_s)
    ticks = F.when(
        first_tick <= last_tick, F.sequence(first_tick, last_tick, F.lit(tick_s))
    )
    is_observed = F.col("tick_s") == F.col("time_s")
    elapsed_s = F.col("tick_s") - F.col("prev_time_s")
    interpolated_pos = (
        F.col("prev_pos")
        + displacement_metres("prev_pos", "pos")
        * elapsed_s
        / seconds_since_previous_report()
    )
    return (
        track_points(reports)
        .with_previous("time_s", "pos")
        .rows.withColumn("tick_s", F.explode(ticks))
        .select(
            *TRACK_KEY,
            F.col("tick_s").cast("int").alias("tick_s"),
            F.when(is_observed, F.col("pos").cast("double"))
            .otherwise(interpolated_pos)
            .alias("est_pos"),
            is_observed.alias("is_observed"),
        )
    )


def run_track_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate every vehicle's position at each full minute."""
    return track_resampling(read_reports(spark, data_dir))
