"""Impact of stopped vehicles on upstream traffic speed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import direction_sign, wide
from roadwatch.operators.joins import interval_join, lookup_join
from roadwatch.operators.series import Series
from roadwatch.operators.totals import row_count, sum_of
from roadwatch.plans.stops.alerts import ALERT_COLUMNS
from roadwatch.plans.stops.episodes import find_stops_with_valid_direction
from roadwatch.schema import CARRIAGEWAY_KEY, LOCATION_KEY
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table

_METRIC_COLUMNS = ("n_reports", "spd_sum", "n_vehicles")


def accident_traffic_impact(
    reports: DataFrame, upstream_segments: int = 2, lookback_s: int = 600
) -> DataFrame:
    """Compute other vehicles' mean speed before and during each stop, in its segment and upstream.

    ``n_vehicles`` counts the vehicles seen during the stop. Busy locations have many stops and
    reports, so stops are joined to per-second aggregates rather than raw reports, and the stopped
    vehicle's contribution is then subtracted. Aggregates are also keyed by when their vehicles were
    previously seen at the location. A vehicle is counted only on its first observation since the
    stop began, which makes the distinct count additive.
    """
    stops = checkpoint_to_table(
        find_stops_with_valid_direction(reports).withColumn(
            "from_s", wide("time1") - lookback_s
        )
    )
    observations = checkpoint_to_table(
        _find_upstream_observations(reports, stops, upstream_segments)
    )
    totals = observations.groupBy(*LOCATION_KEY, "time_s", "prev_time_s").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
    interval = ("from_s", "time2")
    all_traffic = interval_join(totals, stops, LOCATION_KEY, "time_s", interval)
    stopped_vehicle_rows = interval_join(
        observations, stops, [*LOCATION_KEY, "vid"], "time_s", interval
    )
    other_traffic = all_traffic.unionByName(
        stopped_vehicle_rows.withColumns(
            {name: -F.col(name) for name in _METRIC_COLUMNS}
        )
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)))

    is_during_stop = F.col("time_s") >= F.col("time1")
    is_first_observation = F.coalesce(
        F.col("prev_time_s") < F.col("time1"), F.lit(True)
    )
    return other_traffic.groupBy(*ALERT_COLUMNS).agg(
        *(
            F.try_divide(
                sum_if("spd_sum", condition), sum_if("n_reports", condition)
            ).alias(name)
            for name, condition in {
                "spd_before": ~is_during_stop,
                "spd_during": is_during_stop,
            }.items()
        ),
        sum_if("n_vehicles", is_during_stop & is_first_observation).alias("n_vehicles"),
    )


def _find_upstream_observations(
    reports: DataFrame, stops: DataFrame, upstream_segments: int
) -> DataFrame:
    """Aggregate reports at or upstream of each stop location by location, vehicle and second."""
    farthest_upstream_seg = wide("seg") - direction_sign() * upstream_segments
    approach_segments = (
        stops.groupBy(*LOCATION_KEY)
        .agg(F.min("from_s").alias("from_s"), F.max("time2").alias("until_s"))
        .withColumn(
            "report_seg", F.explode(F.sequence(wide("seg"), farthest_upstream_seg))
        )
    )
    nearby_reports = lookup_join(
        reports.withColumnRenamed("seg", "report_seg"),
        approach_segments,
        [*CARRIAGEWAY_KEY, "report_seg"],
    ).filter(F.col("time_s").between(F.col("from_s"), F.col("until_s")))
    observations = Series.of_distinct(
        nearby_reports,
        [*LOCATION_KEY, "vid"],
        ["time_s"],
        n_reports=row_count(),
        spd_sum=sum_of("spd"),
    )
    return observations.with_previous("time_s").rows.withColumn("n_vehicles", F.lit(1))


def run_accident_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare upstream traffic speed during each stop with the preceding ten minutes."""
    return accident_traffic_impact(read_reports(spark, data_dir))
