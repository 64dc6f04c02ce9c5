"""Accident detection: raise an alert when several consecutive reports share a position.

A report's *frame* is a sliding window of that report and the preceding ones, partitioned by vehicle
and direction. Only positions are compared, so time gaps and highway changes do not break a run, and
each additional report from a stopped vehicle raises another alert.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import is_stationary, seconds_between
from roadwatch.operators.series import Series
from roadwatch.schema import VEHICLE_DIRECTION_KEY
from roadwatch.sources.tables import read_reports
from roadwatch.sources.text import write_report
from roadwatch.sources.workspace import resolve_output_folder

ALERT_REPORTS = 4
ACCIDENT_REPORT = "accidents.csv"
STOP_ORDER = ("time_s", "pos", "xway", "seg")
ALERT_COLUMNS = ("time1", "time2", "vid", "xway", "seg", "dir", "pos")
ALERT_SCHEMA = (
    "time1 INT, time2 INT, vid BIGINT, xway BIGINT, seg INT, dir INT, pos BIGINT"
)


def with_stop_frames(
    reports: DataFrame,
    n_reports: int = ALERT_REPORTS,
    order_cols: Sequence[str] = STOP_ORDER,
) -> Series:
    """Order each vehicle's reports and add statistics over a frame of up to ``n_reports`` rows.

    Adds the frame's time bounds (``time1``, ``time2``), ``n_reports``, ``pos_spread`` and
    ``longest_gap_s``. ``is_alert`` is true if the frame is full and all its positions are equal.
    ``prev_pos`` is the previous report's position.
    """
    if n_reports < 2:
        raise ValueError("A frame needs at least two reports to compare")
    series = Series.of(
        reports, VEHICLE_DIRECTION_KEY, order_cols, reach=n_reports - 1
    ).with_history("time_s", "pos")
    time_cols = ["time_s", *(f"time_s_{lag}" for lag in range(1, n_reports))]
    pos_cols = ["pos", *(f"pos_{lag}" for lag in range(1, n_reports))]
    min_pos = F.least(*pos_cols)
    max_pos = F.greatest(*pos_cols)
    return series.with_columns(
        time1=F.coalesce(*reversed(time_cols)),
        time2=F.col("time_s"),
        prev_pos=F.col(pos_cols[1]),
        n_reports=sum(F.isnotnull(time_col).cast("int") for time_col in time_cols),
        pos_spread=F.try_subtract(max_pos, min_pos),
        longest_gap_s=F.greatest(
            F.lit(0), *map(seconds_between, time_cols[1:], time_cols)
        ),
        is_alert=F.isnotnull(time_cols[-1]) & (min_pos == max_pos),
    )


def stop_frames(reports: DataFrame, n_reports: int = ALERT_REPORTS) -> DataFrame:
    """Return each zero-speed report's frame, showing why it did or did not raise an alert.

    A full frame with a small nonzero ``pos_spread`` indicates a stop missed due to position drift.
    """
    frames = with_stop_frames(
        reports.filter(is_stationary()).select(*VEHICLE_DIRECTION_KEY, *STOP_ORDER),
        n_reports,
    )
    return frames.rows.select(*ALERT_COLUMNS, "n_reports", "pos_spread", "is_alert")


def accident_alerts(
    reports: DataFrame, n_reports: int = ALERT_REPORTS, *, any_speed: bool = False
) -> DataFrame:
    """Return an alert for each frame of ``n_reports`` zero-speed reports at the same position.

    Moving reports are filtered out first. With ``any_speed`` all reports are included, which
    detects stops despite a faulty speedometer and lets any position change break the run.
    """
    candidates = reports if any_speed else reports.filter(is_stationary())
    frames = with_stop_frames(
        candidates.select(*VEHICLE_DIRECTION_KEY, *STOP_ORDER), n_reports
    )
    return frames.rows.filter("is_alert").select(*ALERT_COLUMNS)


def run_accident_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an alert for every four zero-speed reports from one position to accidents.csv."""
    alerts = accident_alerts(read_reports(spark, data_dir))
    return write_report(
        alerts, resolve_output_folder(spark, output_dir), ACCIDENT_REPORT
    )


def run_accident_alerts_any_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for four consecutive reports at one position, regardless of speed."""
    return accident_alerts(read_reports(spark, data_dir), any_speed=True)


def run_stop_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show why each zero-speed report did or did not raise an alert."""
    return stop_frames(read_reports(spark, data_dir))
