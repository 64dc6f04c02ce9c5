"""Patrol response times: multi-source shortest paths over the road network at observed speeds.

Highways are long chains, so advancing one segment per iteration would take hundreds of iterations.
Within a contiguous stretch, however, travel time is the difference of two cumulative sums, so one
window can propagate a route along the whole stretch. The search therefore needs one iteration per
ramp on the longest route, and processes only junctions until the final step.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    SECONDS_PER_HOUR,
    floor_div,
    is_moving,
    truncated_mean,
    wide,
)
from roadwatch.sources.tables import read_reports, read_table
from roadwatch.sources.workspace import IterationCheckpointer, checkpoint_to_table

DEFAULT_SPEED_MPH = 60

# Longer highways are split into blocks of this many segments, joined by edges that act as ramps.
_MAX_STRETCH = 4096
_NODE_KEY = ["xway", "seg"]
_STRETCH_KEY = ["xway", "block", "stretch"]


def compute_patrol_response_times(
    reports: DataFrame, road_segments: DataFrame, interchanges: DataFrame
) -> DataFrame:
    """Compute each segment's minimum ``response_s`` over all stations; null if it is unreachable.

    Entering a segment costs the time to drive one mile at its mean moving speed, and a ramp costs
    its ``ramp_s``. Ties between stations are broken by lowest highway, then lowest segment.
    """
    nodes = checkpoint_to_table(_compute_segment_travel_times(reports, road_segments))
    edges = checkpoint_to_table(
        _get_open_ramps(interchanges).unionByName(_build_cross_block_edges(nodes))
    )
    edge_endpoints = edges.select(*_NODE_KEY).union(edges.select("to_xway", "to_seg"))
    junctions = nodes.join(
        edge_endpoints.union(nodes.filter("has_station").select(*_NODE_KEY)),
        _NODE_KEY,
        "left_semi",
    )
    initial_route = _make_route(F.lit(0).cast("long"), F.struct(*_NODE_KEY))

    checkpointer = IterationCheckpointer(reports.sparkSession)
    initial_state = junctions.withColumn(
        "route", F.when(F.col("has_station"), initial_route)
    )
    state = checkpointer.store(
        _propagate_best_routes(initial_state).withColumn(
            "is_better", F.isnotnull("route")
        )
    )
    while not state.filter("is_better").isEmpty():
        candidate_routes = (
            state.filter("is_better")
            .join(edges, _NODE_KEY)
            .groupBy(F.col("to_xway").alias("xway"), F.col("to_seg").alias("seg"))
            .agg(F.min(_extend_route(F.col("route"), F.col("link_s"))).alias("offer"))
        )
        relaxed_state = state.join(candidate_routes, _NODE_KEY, "left").withColumns(
            {"known": F.col("route"), "route": F.least("route", "offer")}
        )
        next_state = _propagate_best_routes(relaxed_state).withColumn(
            "is_better", ~F.equal_null("route", "known")
        )
        state = checkpointer.store(next_state.drop("offer", "known"))

    return _propagate_best_routes(
        nodes.join(state.select(*_NODE_KEY, "route"), _NODE_KEY, "left")
    ).select(
        *_NODE_KEY,
        F.col("route.seconds").alias("response_s"),
        *(
            F.col(f"route.station.{name}").alias(f"station_{name}")
            for name in _NODE_KEY
        ),
    )


def _compute_segment_travel_times(
    reports: DataFrame, road_segments: DataFrame
) -> DataFrame:
    """Return each segment with its stretch, travel time ``enter_s`` and cumulative ``sum_s``."""
    speeds = (
        reports.filter(is_moving())
        .groupBy(*_NODE_KEY)
        .agg(truncated_mean(F.sum("spd"), F.count("*")).alias("mph"))
    )
    block_window = Window.partitionBy("xway", "block").orderBy("seg")
    return (
        road_segments.join(speeds, _NODE_KEY, "left")
        .select(
            *_NODE_KEY,
            "has_station",
            floor_div("seg", _MAX_STRETCH).alias("block"),
            F.ceil(
                SECONDS_PER_HOUR / F.coalesce("mph", F.lit(DEFAULT_SPEED_MPH))
            ).alias("enter_s"),
        )
        .withColumn("stretch", wide("seg") - F.row_number().over(block_window))
        .withColumn("sum_s", F.sum("enter_s").over(block_window))
    )


def _get_open_ramps(interchanges: DataFrame) -> DataFrame:
    """Return open ramps as edges. Ramps to or from unknown segments drop out in later joins."""
    return interchanges.filter(F.col("ramp_s") >= 1).select(
        *(F.col(f"from_{name}").alias(name) for name in _NODE_KEY),
        "to_xway",
        "to_seg",
        wide("ramp_s").alias("link_s"),
    )


def _build_cross_block_edges(nodes: DataFrame) -> DataFrame:
    """Build the edges that connect adjacent blocks of a long highway."""
    adjacent_seg = F.explode(F.array(wide("seg") - 1, wide("seg") + 1))
    return (
        nodes.withColumn("beside", adjacent_seg)
        .filter(floor_div("beside", _MAX_STRETCH) != F.col("block"))
        .select(
            "xway",
            F.col("beside").try_cast("int").alias("seg"),
            *(F.col(name).alias(f"to_{name}") for name in _NODE_KEY),
            F.col("enter_s").alias("link_s"),
        )
    )


def _make_route(seconds: Column, station: Column) -> Column:
    return F.struct(seconds.alias("seconds"), station.alias("station"))


def _extend_route(route: Column, seconds: Column) -> Column:
    return F.when(
        route.isNotNull(), _make_route(route["seconds"] + seconds, route["station"])
    )


def _propagate_best_routes(nodes: DataFrame) -> DataFrame:
    """Update each node's ``route`` to the fastest one via any node in the same stretch."""

    def get_best_route(order_by: Column, cumulative_s: Column) -> Column:
        stretch_window = Window.partitionBy(*_STRETCH_KEY).orderBy(order_by)
        return _extend_route(
            F.min(_extend_route(F.col("route"), -cumulative_s)).over(stretch_window),
            cumulative_s,
        )

    ascending_route = get_best_route(F.asc("seg"), F.col("sum_s"))
    descending_route = get_best_route(F.desc("seg"), F.col("enter_s") - F.col("sum_s"))
    return nodes.withColumn("route", F.least(ascending_route, descending_route))


def run_patrol_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patrol station with the shortest response time for each segment."""
    return compute_patrol_response_times(
        read_reports(spark, data_dir),
        read_table(spark, data_dir, "road_segments"),
        read_table(spark, data_dir, "interchanges"),
    )
