"""Oversight reports for speeding fines: top offenders and an audit sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.ranking import top_n_per_group
from roadwatch.operators.series import Series
from roadwatch.operators.totals import row_count
from roadwatch.plans.speeding.radar import (
    FINE_COLUMNS,
    RADAR_LIMIT_MPH,
    compute_fines_with_report_id,
    is_speeding,
)
from roadwatch.sources.tables import read_reports


def top_speeders(
    reports: DataFrame, n: int = 10, limit_mph: int = RADAR_LIMIT_MPH
) -> DataFrame:
    """Rank each highway's ``n`` most fined vehicles; break ties by higher speed, then lower id."""
    speeders = (
        compute_fines_with_report_id(reports, limit_mph)
        .groupBy("xway", "vid")
        .agg(
            F.count("*").alias("n_fines"),
            F.count_distinct("seg").alias("n_segments"),
            F.max("spd").alias("max_spd"),
        )
    )
    ranked = top_n_per_group(
        speeders, ["xway"], [F.desc("n_fines"), F.desc("max_spd"), "vid"], n
    )
    return ranked.select("xway", "rank_no", "vid", "n_fines", "n_segments", "max_spd")


def sample_fines_for_audit(
    reports: DataFrame,
    downsample_factor: int = 20,
    seed: int = 0,
    limit_mph: int = RADAR_LIMIT_MPH,
) -> DataFrame:
    """Take a stratified sample of exactly ``ceil(n_fines / downsample_factor)`` fines per highway.

    Fines are ordered by a hash of the report id and seed, so the sample is deterministic and
    independent of how the reports are stored.
    """
    hashed_fines = reports.filter(is_speeding(limit_mph)).withColumn(
        "lot", F.xxhash64("report_id", F.lit(seed))
    )
    order_cols = [
        "lot",
        "report_id",
        *(name for name in FINE_COLUMNS if name != "xway"),
    ]
    return (
        Series.of_distinct(hashed_fines, ["xway"], order_cols)
        .running(draw_no=row_count())
        .withColumnRenamed("final_draw_no", "n_fines")
        .filter((F.col("draw_no") - 1) * downsample_factor < F.col("n_fines"))
        .select("report_id", *FINE_COLUMNS, "n_fines")
    )


def run_top_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most fined vehicles on each highway."""
    return top_speeders(read_reports(spark, data_dir))


def run_fine_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 5% sample of each highway's speeding fines for manual review."""
    return sample_fines_for_audit(read_reports(spark, data_dir))
