"""Detection of sustained wrong-way driving."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    distance_metres,
    displacement_metres,
    seconds_between,
    direction_sign,
)
from roadwatch.operators.series import Series
from roadwatch.operators.sizing import bounded_checkpoint
from roadwatch.operators.totals import max_of, min_of, row_count, sum_of
from roadwatch.schema import DIRECTIONS, MAX_STEP_M, REGULAR_STEP_S, TRACK_KEY
from roadwatch.sources.tables import read_reports


def wrong_way_runs(
    reports: DataFrame, min_steps: int = 3, min_step_m: int = 50
) -> DataFrame:
    """Find runs of at least ``min_steps`` consecutive wrong-way steps at the regular interval.

    A step under ``min_step_m`` is position drift, and one over ``MAX_STEP_M`` is a position jump;
    either ends a run.
    """
    valid_reports = reports.filter(F.col("dir").isin(*DIRECTIONS))
    tracks = Series.of_distinct(valid_reports, TRACK_KEY, ["time_s", "pos"], reach=2)

    def is_wrong_way_step(start_suffix: str, end_suffix: str) -> Column:
        elapsed_s = seconds_between(f"time_s{start_suffix}", f"time_s{end_suffix}")
        backward_m = (
            -displacement_metres(f"pos{start_suffix}", f"pos{end_suffix}")
            * direction_sign()
        )
        return elapsed_s.between(*REGULAR_STEP_S) & backward_m.between(
            min_step_m, MAX_STEP_M
        )

    runs = tracks.with_history("time_s", "pos").runs(
        among=is_wrong_way_step("_1", ""),
        continues=is_wrong_way_step("_2", "_1"),
        time1=min_of("time_s_1"),
        time2=max_of("time_s"),
        n_steps=row_count(),
        distance_m=sum_of(distance_metres("pos_1", "pos")),
    )
    return bounded_checkpoint(runs.filter(F.col("n_steps") >= min_steps).drop("run_no"))


def run_wrong_way_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vehicles driving against the direction of traffic."""
    return wrong_way_runs(read_reports(spark, data_dir))
