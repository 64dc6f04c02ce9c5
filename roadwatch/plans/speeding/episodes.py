"""Group consecutive speeding reports into episodes, each counted as a single offence."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.functions.measures import seconds_since_previous_report
from roadwatch.operators.series import Series
from roadwatch.operators.totals import first_of, max_of, last_of, min_of, row_count
from roadwatch.plans.speeding.radar import RADAR_LIMIT_MPH, is_speeding
from roadwatch.schema import MAX_REPORT_GAP_S, TRACK_KEY
from roadwatch.sources.tables import read_reports


def find_speeding_episodes(
    reports: DataFrame, limit_mph: int = RADAR_LIMIT_MPH, gap_s: int = MAX_REPORT_GAP_S
) -> DataFrame:
    """Return each run of consecutive speeding reports, numbered from 1 per track.

    An episode ends on a report at or below the limit, or a gap of more than ``gap_s`` seconds.
    """
    order_cols = ["time_s", "pos", "seg", "spd"]
    track = Series.of(
        reports.select(*TRACK_KEY, *order_cols), TRACK_KEY, order_cols
    ).with_previous("time_s", "spd")
    is_within_gap = seconds_since_previous_report() <= gap_s
    episodes = track.runs(
        among=is_speeding(limit_mph),
        continues=is_speeding(limit_mph, "prev_spd") & is_within_gap,
        time1=min_of("time_s"),
        time2=max_of("time_s"),
        first_seg=first_of("seg"),
        last_seg=last_of("seg"),
        n_reports=row_count(),
        max_spd=max_of("spd"),
    )
    return episodes.withColumnRenamed("run_no", "episode_no")


def run_speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive speeding reports into episodes."""
    return find_speeding_episodes(read_reports(spark, data_dir))
