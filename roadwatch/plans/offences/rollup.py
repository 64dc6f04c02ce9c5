"""Traffic, speeding and accident alerts by highway, direction and hour, with all subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import hour_no
from roadwatch.plans.speeding.radar import is_speeding
from roadwatch.plans.stops.alerts import accident_alerts
from roadwatch.schema import TRACK_KEY
from roadwatch.sources.tables import read_reports

_GROUP_COLUMNS = ("xway", "dir", "hour_no")
_COUNT_COLUMNS = ("n_reports", "n_speed_fines", "n_alerts")


def build_offence_rollup(reports: DataFrame) -> DataFrame:
    """Build a cube of exact counts by highway, direction and hour, where null means all values.

    Reports are pre-aggregated per vehicle before being exploded into the eight grouping sets.
    Distinct vehicles are then counted as rows, which avoids holding a set of ids per group.
    """
    traffic = reports.groupBy(*TRACK_KEY, hour_no("time_s").alias("hour_no")).agg(
        F.count("*").alias("n_reports"),
        F.count_if(is_speeding()).alias("n_speed_fines"),
    )
    alerts = accident_alerts(reports).select(
        *TRACK_KEY, hour_no("time2").alias("hour_no"), F.lit(1).alias("n_alerts")
    )
    counts = traffic.unionByName(alerts, allowMissingColumns=True).fillna(
        0, _COUNT_COLUMNS
    )
    for name in _GROUP_COLUMNS:
        counts = counts.withColumn(name, F.explode(F.array(name, F.lit(None))))
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return (
        counts.groupBy(*_GROUP_COLUMNS, "vid")
        .agg(*sum_exprs)
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            *sum_exprs,
            F.count("*").alias("n_vehicles"),
            F.count_if(F.col("n_speed_fines") > 0).alias("n_speeders"),
        )
        .select(
            *_GROUP_COLUMNS,
            "n_reports",
            "n_vehicles",
            "n_speed_fines",
            "n_speeders",
            "n_alerts",
        )
    )


def run_offence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, speeding and alerts by highway, direction and hour."""
    return build_offence_rollup(read_reports(spark, data_dir))
