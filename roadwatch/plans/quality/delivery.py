"""Delivery quality metrics: latency, out-of-order reports, reporting gaps and heavy hitters."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import seconds_between, seconds_since_previous_report
from roadwatch.operators.ranking import percentile, cumulative_histogram
from roadwatch.operators.series import Series
from roadwatch.operators.totals import max_of, min_of
from roadwatch.schema import (
    CARRIAGEWAY_KEY,
    VEHICLE_DIRECTION_KEY,
    MAX_REPORT_GAP_S,
    TRACK_KEY,
)
from roadwatch.sources.tables import read_reports, read_table

# A frequent-items sketch of this size has a count error below 0.1% of its input rows.
_SKETCH_ENTRIES = 4096


def delivery_delay_profile(reports: DataFrame) -> DataFrame:
    """Compute exact per-highway percentiles of the delay from event time to arrival, in seconds.

    A report is out of order if a later one for the same vehicle and direction arrived first.
    Reports are deduplicated. Use the result to choose how long streaming jobs wait for late data.
    """
    arrivals = Series.of_distinct(
        reports.withColumn("delay_s", seconds_between("time_s", "received_s")),
        VEHICLE_DIRECTION_KEY,
        ["report_id", "time_s", "xway", "delay_s"],
    ).running(latest_s=max_of("time_s"))
    n_out_of_order = F.count_if(F.col("latest_s") > F.col("time_s")).alias(
        "n_overtaken"
    )
    return (
        cumulative_histogram(arrivals, ["xway"], "delay_s", n_out_of_order)
        .groupBy("xway")
        .agg(
            F.sum("n_equal").alias("n_reports"),
            F.sum("n_overtaken").alias("n_out_of_order"),
            percentile("delay_s", 50).alias("p50_delay_s"),
            percentile("delay_s", 99).alias("p99_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )


def reporting_dead_zones(
    reports: DataFrame, gap_threshold_s: int = 90, max_gap_s: int = 900
) -> DataFrame:
    """Find the segments where reporting gaps longer than ``gap_threshold_s`` seconds begin.

    Each step between two reports is attributed to the earlier report's segment. Gaps longer than
    ``max_gap_s`` are excluded because the vehicle is assumed to have left the road.
    """
    points = Series.of_distinct(reports, TRACK_KEY, ["time_s"], seg=min_of("seg"))
    elapsed_s = seconds_since_previous_report()
    return (
        points.with_previous("time_s", "seg")
        .rows.filter(elapsed_s <= max_gap_s)
        .groupBy(*CARRIAGEWAY_KEY, F.col("prev_seg").alias("seg"))
        .agg(
            F.count("*").alias("n_steps"),
            F.count_if(elapsed_s > gap_threshold_s).alias("n_silences"),
            F.count_if(elapsed_s > MAX_REPORT_GAP_S).alias("n_session_breaks"),
            F.count_distinct(F.when(elapsed_s > gap_threshold_s, F.col("vid"))).alias(
                "n_vehicles"
            ),
            F.max(elapsed_s).cast("int").alias("longest_s"),
        )
        .filter(F.col("n_silences") > 0)
    )


def approx_heavy_hitter_ids(
    raw_reports: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return the vehicle ids estimated to account for at least ``min_share`` of a delivery's rows.

    The default returns every id above 1% and none below 0.5%. Each task emits one fixed-size
    sketch per delivery, regardless of id cardinality.
    """
    n_candidates = math.ceil(1 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("vid"),
        F.lit(n_candidates),
        F.lit(max(n_candidates, _SKETCH_ENTRIES)),
    )
    return (
        raw_reports.filter(F.isnotnull("vid"))
        .groupBy("delivery_no")
        .agg(F.count("*").alias("n_rows"), top_k.alias("top"))
        .select("delivery_no", "n_rows", F.inline("top").alias("vid", "approx_reports"))
        .filter(F.col("approx_reports") >= min_share * F.col("n_rows"))
        .select("delivery_no", "vid", "n_rows", "approx_reports")
    )


def run_delivery_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery delays and count out-of-order reports per highway."""
    return delivery_delay_profile(read_reports(spark, data_dir))


def run_reporting_dead_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segments where reporting gaps begin."""
    return reporting_dead_zones(read_reports(spark, data_dir))


def run_approx_flooding_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate heavy-hitter vehicle ids in each delivery."""
    return approx_heavy_hitter_ids(read_table(spark, data_dir, "position_reports"))
