"""Usage metrics for the controlled section: speeds, travel times and occupancy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import round_down, seconds_between, wide
from roadwatch.operators.ranking import percentile, cumulative_histogram
from roadwatch.operators.series import Series
from roadwatch.operators.totals import sum_of
from roadwatch.plans.sections.traversals import (
    CONTROLLED_SECTION,
    Section,
    find_timed_traversals,
)
from roadwatch.schema import CARRIAGEWAY_KEY
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table

_FREE_FLOW_PERCENTILE = 15


def compute_section_travel_times(
    reports: DataFrame, section: Section = CONTROLLED_SECTION, window_s: int = 1800
) -> DataFrame:
    """Compute p50 and p95 traversal durations per carriageway and start-time window.

    ``delay_index`` is the median divided by the free-flow time (the carriageway's 15th percentile).
    """
    durations = checkpoint_to_table(
        find_timed_traversals(reports, section).select(
            *CARRIAGEWAY_KEY,
            round_down("time1", window_s).alias("window_start"),
            seconds_between("time1", "time2").alias("duration_s"),
        )
    )
    window_key = [*CARRIAGEWAY_KEY, "window_start"]
    window_stats = (
        cumulative_histogram(durations, window_key, "duration_s")
        .groupBy(*window_key)
        .agg(
            F.sum("n_equal").alias("n_traversals"),
            percentile("duration_s", 50).alias("p50_s"),
            percentile("duration_s", 95).alias("p95_s"),
        )
    )
    free_flow = (
        cumulative_histogram(durations, CARRIAGEWAY_KEY, "duration_s")
        .groupBy(*CARRIAGEWAY_KEY)
        .agg(percentile("duration_s", _FREE_FLOW_PERCENTILE).alias("free_flow_s"))
    )
    return (
        window_stats.join(free_flow, list(CARRIAGEWAY_KEY))
        .withColumn("delay_index", F.col("p50_s") / F.col("free_flow_s"))
        .drop("free_flow_s")
    )


def compute_section_peak_occupancy(
    reports: DataFrame, section: Section = CONTROLLED_SECTION
) -> DataFrame:
    """Compute peak concurrent sessions, first peak time and occupied seconds per carriageway."""
    arrival = F.struct(wide("time1").alias("second"), F.lit(1).alias("change"))
    departure = F.struct((wide("time2") + 1).alias("second"), F.lit(-1).alias("change"))
    deltas = checkpoint_to_table(
        section.sessions(reports)
        .select(*CARRIAGEWAY_KEY, F.inline(F.array(arrival, departure)))
        .groupBy(*CARRIAGEWAY_KEY, "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("n_arrivals"),
        )
    )
    occupancy = Series.of(deltas, CARRIAGEWAY_KEY, ["second"]).running(
        present=sum_of("change")
    )
    n_active = F.col("present")
    second = F.col("second")
    # Sum occupied interval lengths by adding each end time (+1) and subtracting each start (-1).
    boundary_sign = (n_active == 0).cast("int") - (n_active == F.col("change")).cast(
        "int"
    )
    return occupancy.groupBy(*CARRIAGEWAY_KEY).agg(
        F.sum("n_arrivals").alias("n_sessions"),
        F.max(n_active).alias("peak_vehicles"),
        F.min_by(second, F.struct(-n_active, second)).cast("int").alias("peak_s"),
        F.sum(second * boundary_sign).alias("occupied_s"),
    )


def approx_section_speed_quantiles(
    reports: DataFrame,
    section: Section = CONTROLLED_SECTION,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate p50, p85 and p99 average speeds per highway; null ``xway`` is the overall rollup."""
    percentiles = (50, 85, 99)
    estimates = F.percentile_approx(
        "avg_spd", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        find_timed_traversals(reports, section)
        .rollup("xway")
        .agg(
            F.count("*").alias("n_traversals"),
            *(
                estimates[index].alias(f"p{p}_spd")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def run_section_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report travel times through the controlled section per carriageway and 30-minute window."""
    return compute_section_travel_times(read_reports(spark, data_dir))


def run_section_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the controlled section's peak vehicle count per carriageway."""
    return compute_section_peak_occupancy(read_reports(spark, data_dir))


def run_approx_section_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of section speeds for each highway and for the network."""
    return approx_section_speed_quantiles(read_reports(spark, data_dir))
