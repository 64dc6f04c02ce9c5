"""Chains of secondary accidents: stops that began upstream of an already stopped vehicle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import distance_metres, seconds_between, wide
from roadwatch.operators.graphs import find_tree_roots
from roadwatch.operators.joins import as_of_join
from roadwatch.operators.series import Series
from roadwatch.plans.stops.episodes import STOP_KEY, find_stops_with_valid_direction
from roadwatch.schema import CARRIAGEWAY_KEY
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table

_BLOCK_KEY = [*CARRIAGEWAY_KEY, "level", "block"]


def build_accident_chains(
    reports: DataFrame, distance_range_m: tuple[int, int] = (100, 3000)
) -> DataFrame:
    """Return each stop with the root stop of its chain and its ``depth`` from that root."""
    stops = checkpoint_to_table(
        find_stops_with_valid_direction(reports).withColumn("node", F.struct(*STOP_KEY))
    )
    stops_with_roots = stops.join(
        find_tree_roots(find_stop_parents(stops, distance_range_m)), "node", "left"
    )
    root = F.coalesce("root", "node")
    return stops_with_roots.select(
        *("vid", "xway", "dir", "time1", "pos"),
        *(root[name].alias(f"root_{name}") for name in ("vid", "time1", "pos")),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
    )


def find_stop_parents(stops: DataFrame, distance_range_m: tuple[int, int]) -> DataFrame:
    """Link each stop to the nearest other vehicle already stopped ahead within the distance range.

    Ties are broken by earlier start, then lower id. Comparing all stops in range would be
    quadratic in a pile-up. Instead, each interval is decomposed into dyadic blocks (aligned blocks
    of 1, 2, 4, ... seconds). A stop that spans a block is active whenever another starts in it, so
    the nearest one in each block can be found with an as-of join on position.
    """
    min_distance_m, max_distance_m = distance_range_m
    max_duration_s = stops.agg(F.max(seconds_between("time1", "time2"))).first()[0] or 1
    # This coordinate increases against the direction of travel, so stops further ahead sort first.
    upstream = F.when(F.col("dir") == 1, F.col("pos")).otherwise(F.bitwise_not("pos"))
    stops_by_level = stops.withColumn("upstream", upstream).withColumn(
        "level", F.explode(F.lit(list(range(max_duration_s.bit_length()))))
    )
    sort_key = F.struct(
        "upstream", F.bitwise_not("time1"), F.bitwise_not("vid"), "node"
    )
    active_stops = stops_by_level.select(
        *CARRIAGEWAY_KEY,
        "level",
        F.explode(_decompose_interval(wide("time1") + 1, wide("time2"))).alias("block"),
        "upstream",
        sort_key.alias("best"),
    )
    # The best match may be the same vehicle's previous stop, ending in the second this one starts.
    # There is at most one such stop, so the second-best match is a sufficient fallback.
    active_stops = checkpoint_to_table(
        Series.of(active_stops, _BLOCK_KEY, ["best"]).with_previous("best").rows
    )
    stop_starts = stops_by_level.select(
        *CARRIAGEWAY_KEY,
        "level",
        _block(wide("time1")).alias("block"),
        F.try_subtract("upstream", F.lit(min_distance_m)).alias("from_upstream"),
        "node",
    ).dropna()
    is_same_vehicle = F.col("best.node.vid") == F.col("node.vid")
    return (
        as_of_join(
            stop_starts, active_stops, _BLOCK_KEY, at="from_upstream", since="upstream"
        )
        .withColumn(
            "best", F.when(is_same_vehicle, F.col("prev_best")).otherwise(F.col("best"))
        )
        .filter(distance_metres("best.node.pos", "node.pos") <= max_distance_m)
        .groupBy("node")
        .agg(F.max("best")["node"].alias("parent"))
    )


def _block(time_s: Column) -> Column:
    """Return the index of the block of ``2 ** level`` seconds that contains ``time_s``."""
    return F.call_function("shiftright", time_s, F.col("level"))


def _decompose_interval(first_s: Column, last_s: Column) -> Column:
    """Return this level's blocks that fit within the interval but whose parent blocks do not."""
    first = _block(first_s - 1) + 1
    last = _block(last_s + 1) - 1
    boundary_blocks = F.array(
        F.when(first % 2 != 0, first), F.when(last % 2 == 0, last)
    )
    return F.when(first <= last, F.array_compact(boundary_blocks))


def run_accident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each secondary accident back to the stop that started its chain."""
    return build_accident_chains(read_reports(spark, data_dir))
