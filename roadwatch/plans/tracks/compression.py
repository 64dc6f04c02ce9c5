"""Track compression for long-term storage, with bounded position error."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions import polylines
from roadwatch.functions.measures import SECONDS_PER_HOUR, floor_div
from roadwatch.operators.sizing import repartition_if_needed
from roadwatch.plans.tracks.resampling import track_points
from roadwatch.schema import TRACK_KEY
from roadwatch.sources.tables import read_reports, write_table
from roadwatch.sources.workspace import resolve_output_folder

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(polylines)

_BLOCK_S = 24 * SECONDS_PER_HOUR


def track_compression(reports: DataFrame, tolerance_m: float = 100) -> DataFrame:
    """Simplify each track, keeping the linear interpolation error within ``tolerance_m``.

    Tracks are simplified one day at a time, preserving each day's endpoints. With at most one
    point per second, this bounds the memory used by a task.
    """
    partition_keys = [*TRACK_KEY, "block"]
    tracks = track_points(reports)
    day = floor_div("time_s", _BLOCK_S).alias("block")
    points = tracks.rows.select(*TRACK_KEY, "time_s", "pos", day)
    simplify = partial(
        polylines.simplify_tracks, keys=partition_keys, tolerance=tolerance_m
    )
    return (
        repartition_if_needed(
            points.repartition(*partition_keys), tracks.n_rows, *partition_keys
        )
        .sortWithinPartitions(*partition_keys, "time_s")
        .mapInPandas(simplify, points.schema)
        .select(*TRACK_KEY, "time_s", "pos")
    )


def run_track_compression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write compressed tracks from which every position can be recovered to within 100 metres."""
    points = track_compression(read_reports(spark, data_dir))
    return write_table(points, resolve_output_folder(spark, output_dir), "track_points")
