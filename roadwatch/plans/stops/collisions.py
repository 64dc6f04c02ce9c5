"""Detect likely collisions: vehicles stopped at the same location at the same time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import distance_metres, seconds_between
from roadwatch.operators.joins import interval_join
from roadwatch.plans.stops.episodes import find_stop_episodes
from roadwatch.schema import CARRIAGEWAY_KEY
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table

_STOP_COLUMNS = ("vid", "time1", "pos", "time2")


def collision_pairs(reports: DataFrame, max_distance_m: int = 50) -> DataFrame:
    """Return pairs of nearby stops by different vehicles that overlap in time on one carriageway.

    Two intervals overlap if the later one starts during the earlier one. Each stop's start time is
    therefore joined to stop intervals, limited to the same and adjacent position buckets.
    """
    stops = checkpoint_to_table(find_stop_episodes(reports))
    bucket = F.shiftright("pos", max(max_distance_m, 1).bit_length())
    starts = stops.select(
        *CARRIAGEWAY_KEY,
        F.explode(F.sequence(bucket - 1, bucket + 1)).alias("patch"),
        F.col("time1").alias("start_s"),
        F.struct(*_STOP_COLUMNS).alias("later"),
    )
    intervals = stops.select(
        *CARRIAGEWAY_KEY,
        bucket.alias("patch"),
        "time1",
        "time2",
        F.struct(*_STOP_COLUMNS).alias("earlier"),
    )
    earlier, later = F.col("earlier"), F.col("later")
    # Stops with the same start time match twice; deduplicate these pairs by vehicle id order.
    is_unique_pair = F.when(
        earlier.time1 == later.time1, earlier.vid < later.vid
    ).otherwise(earlier.vid != later.vid)
    sides = {"a": F.least(earlier, later), "b": F.greatest(earlier, later)}
    return (
        interval_join(
            starts,
            intervals,
            [*CARRIAGEWAY_KEY, "patch"],
            "start_s",
            ("time1", "time2"),
        )
        .filter(
            is_unique_pair & (distance_metres(earlier.pos, later.pos) <= max_distance_m)
        )
        .select(
            *CARRIAGEWAY_KEY,
            *(
                stop[name].alias(f"{name}_{side}")
                for side, stop in sides.items()
                for name in ("vid", "time1", "pos")
            ),
            seconds_between("start_s", F.least(earlier.time2, later.time2)).alias(
                "overlap_s"
            ),
        )
    )


def run_collision_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles stopped within 50 metres of each other at the same time."""
    return collision_pairs(read_reports(spark, data_dir))
