"""Effect of section control on vehicle speeds inside and after the controlled section."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import wide
from roadwatch.operators.joins import interval_join
from roadwatch.operators.sizing import bounded_task_config
from roadwatch.plans.sections.traversals import (
    CONTROLLED_SECTION,
    SECTION_LIMIT_MPH,
    Section,
    find_timed_traversals,
)
from roadwatch.schema import CARRIAGEWAY_KEY, TRACK_KEY
from roadwatch.session import changed_settings
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table

# An interval of at most this many cells stays on the finest grid of an interval join.
_CELLS_PER_CHUNK = 16


def section_control_effect(
    reports: DataFrame,
    section: Section = CONTROLLED_SECTION,
    limit_mph: int = SECTION_LIMIT_MPH,
    margin_s: int = 180,
) -> DataFrame:
    """Compute the mean reported speeds before, during and after traversals, per carriageway.

    Only traversals with reports within ``margin_s`` on both sides are included, equally weighted.
    ``n_fast`` counts those over the limit before the section, ``n_slowed`` the subset within the
    limit inside it, and ``n_rebounds`` the subset of those over the limit again afterwards.
    Reports are deduplicated.
    """
    # Spark sizes tasks at execution time, so materialise the small result while the config is set.
    with changed_settings(
        reports.sparkSession, bounded_task_config(reports.sparkSession)
    ):
        nearby_reports = _join_reports_near_traversals(reports, section, margin_s)
        return checkpoint_to_table(
            _aggregate_control_effect(nearby_reports, section, limit_mph)
        )


def _join_reports_near_traversals(
    reports: DataFrame, section: Section, margin_s: int
) -> DataFrame:
    """Join each traversal's ``time1`` and ``time2`` to distinct reports within ``margin_s`` of it.

    Long traversals are split into chunks for the join. Even a single interval on a coarser grid
    would force a second lookup and shuffle of every vehicle's reports.
    """
    cell_bits = max(margin_s, section.gap_s).bit_length()
    chunk_s = _CELLS_PER_CHUNK * 2**cell_bits
    start_s = wide("time1") - margin_s
    end_s = wide("time2") + margin_s
    chunks = (
        find_timed_traversals(reports, section)
        .drop("avg_spd")
        .filter(start_s <= end_s)
        .withColumn("from_s", F.explode(F.sequence(start_s, end_s, F.lit(chunk_s))))
        .withColumn("until_s", F.least(F.col("from_s") + chunk_s - 1, end_s))
    )
    points = reports.select("report_id", *TRACK_KEY, "time_s", "seg", "spd")
    matches = interval_join(
        points, chunks, TRACK_KEY, "time_s", ("from_s", "until_s"), cell_bits
    )
    return matches.drop("from_s", "until_s").distinct()


def _aggregate_control_effect(
    nearby_reports: DataFrame, section: Section, limit_mph: int
) -> DataFrame:
    def mean_speed_where(condition: Column) -> Column:
        return F.avg(F.when(condition, F.col("spd")))

    time_s, time1, time2 = map(F.col, ("time_s", "time1", "time2"))
    mean_speeds = nearby_reports.groupBy(*TRACK_KEY, "time1").agg(
        mean_speed_where(time_s < time1).alias("spd_before"),
        mean_speed_where(time_s.between(time1, time2) & section.holds_report()).alias(
            "spd_inside"
        ),
        mean_speed_where(time_s > time2).alias("spd_after"),
    )
    was_speeding = F.col("spd_before") > limit_mph
    slowed_to_limit = was_speeding & (F.col("spd_inside") <= limit_mph)
    per_carriageway = mean_speeds.dropna().groupBy(*CARRIAGEWAY_KEY)
    return per_carriageway.agg(
        F.count("*").alias("n_traversals"),
        *(
            F.avg(name).alias(name)
            for name in ("spd_before", "spd_inside", "spd_after")
        ),
        F.count_if(was_speeding).alias("n_fast"),
        F.count_if(slowed_to_limit).alias("n_slowed"),
        F.count_if(slowed_to_limit & (F.col("spd_after") > limit_mph)).alias(
            "n_rebounds"
        ),
    )


def run_section_control_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the controlled section slows drivers, and how many speed up after it."""
    return section_control_effect(read_reports(spark, data_dir))
