"""Per-segment speed and traffic flow metrics, used to choose speed radar locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import is_moving, is_regular_interval
from roadwatch.operators.graphs import page_rank
from roadwatch.operators.ranking import percentile, cumulative_histogram
from roadwatch.plans.speeding.limits import with_posted_limit
from roadwatch.plans.traffic.trips import build_vehicle_steps
from roadwatch.schema import LOCATION_KEY
from roadwatch.sources.tables import read_reports, read_table


def compute_segment_speed_profile(
    reports: DataFrame, road_segments: DataFrame
) -> DataFrame:
    """Compute exact p50 and p85 speeds and the share over the limit for moving traffic."""
    speed_histogram = cumulative_histogram(
        reports.filter(is_moving()), LOCATION_KEY, "spd"
    )
    n_over_limit = F.sum(
        F.when(F.col("spd") > F.col("limit_mph"), F.col("n_equal")).otherwise(0)
    )
    return (
        with_posted_limit(speed_histogram, road_segments)
        .groupBy(*LOCATION_KEY)
        .agg(
            F.sum("n_equal").alias("n_reports"),
            percentile("spd", 50).alias("p50_spd"),
            percentile("spd", 85).alias("p85_spd"),
            F.max("limit_mph").alias("limit_mph"),
            (n_over_limit / F.sum("n_equal")).alias("share_over"),
        )
    )


def compute_segment_pagerank(
    reports: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each segment's PageRank in the graph of vehicle transitions between segments."""
    source = F.struct(F.col("prev_xway").alias("xway"), F.col("prev_seg").alias("seg"))
    target = F.struct("xway", "seg")
    edges = (
        build_vehicle_steps(reports)
        .rows.filter(is_regular_interval() & (source != target))
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    scores = page_rank(edges, n_iterations, damping)
    return scores.select("node.*", F.col("weight_in").alias("n_moves_in"), "score")


def run_segment_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's median and 85th percentile speed with its posted limit."""
    segments = read_table(spark, data_dir, "road_segments")
    return compute_segment_speed_profile(read_reports(spark, data_dir), segments)


def run_segment_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score segments by how much of the network's traffic flows into them."""
    return compute_segment_pagerank(read_reports(spark, data_dir))
