"""Segment speed and travel time forecasts, using only data available at prediction time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    MPH_PER_METRE_PER_SECOND,
    floor_div,
    is_moving,
    is_stationary,
    round_down,
    seconds_between,
    direction_sign,
    wide,
)
from roadwatch.operators.totals import min_of
from roadwatch.plans.learning.models import TRAIN_TEST_SPLIT_S, regress
from roadwatch.plans.sections.traversals import CONTROLLED_SECTION, Section
from roadwatch.schema import (
    CARRIAGEWAY_KEY,
    FIELDS,
    LOCATION_KEY,
    PLAUSIBLE_MPH,
    SEGMENT_M,
    TRACK_KEY,
)
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table

_WINDOW_S = 300
_SECONDS_PER_MINUTE = 60
_SLOW_TRAFFIC_MPH = 35


def forecast_segment_speeds(
    reports: DataFrame, split_s: int = TRAIN_TEST_SPLIT_S
) -> DataFrame:
    """Return predicted and actual mean speed per segment and five-minute window from ``split_s`` on.

    Features come from the previous window: traffic in the segment itself, stationary reports there
    in the final minute, and traffic upstream and immediately downstream.
    """
    window_keys = [*LOCATION_KEY, "window_start"]
    is_recent = F.pmod("time_s", _WINDOW_S) >= _WINDOW_S - _SECONDS_PER_MINUTE
    subsets = {"all": F.lit(True), "moving": is_moving(), "recent": is_recent}
    speeds = {
        subset: F.when(condition, F.col("spd")) for subset, condition in subsets.items()
    }
    window_stats = checkpoint_to_table(
        reports.groupBy(
            *LOCATION_KEY, round_down("time_s", _WINDOW_S).alias("window_start")
        ).agg(
            *(F.count(spd).alias(f"n_{subset}") for subset, spd in speeds.items()),
            *(F.sum(spd).alias(f"sum_{subset}") for subset, spd in speeds.items()),
            F.count_if(is_recent & is_stationary()).alias("n_still_standing"),
        )
    )

    def sum_at(name: str, *offsets: int) -> Column:
        return F.sum(F.when(F.col("behind").isin(*offsets), F.col(name)))

    def mean_speed_at(subset: str, *offsets: int) -> Column:
        return F.try_divide(
            sum_at(f"sum_{subset}", *offsets), sum_at(f"n_{subset}", *offsets)
        )

    features = {
        "previous_spd": mean_speed_at("all", 0),
        "moving_spd": mean_speed_at("moving", 0),
        "recent_spd": mean_speed_at("recent", 0),
        "n_previous": sum_at("n_all", 0),
        "n_standing": sum_at("n_still_standing", 0),
        "ahead_spd": mean_speed_at("all", -1),
        "around_spd": mean_speed_at("moving", -1, 0, 1),
        "arriving_spd": mean_speed_at("recent", 1, 2),
        "coming_spd": mean_speed_at("recent", 0, 1, 2, 3, 4),
        "n_coming": sum_at("n_recent", 1, 2, 3, 4),
    }
    target_seg = wide("seg") + F.col("behind") * F.coalesce(direction_sign(), F.lit(1))
    features_df = (
        window_stats.withColumn("behind", F.explode(F.lit(list(range(-1, 5)))))
        .withColumns(
            {
                "seg": target_seg.try_cast("int"),
                "window_start": F.col("window_start") + _WINDOW_S,
            }
        )
        .groupBy(*window_keys)
        .agg(*(expr.alias(name) for name, expr in features.items()))
        .filter(F.isnotnull("previous_spd"))
    )
    actuals = window_stats.select(
        *window_keys, (F.col("sum_all") / F.col("n_all")).alias("actual_spd")
    )
    dataset = checkpoint_to_table(actuals.join(features_df, window_keys))
    train_df = dataset.filter(F.col("window_start") + _WINDOW_S <= split_s).withColumn(
        "change",
        _clamp_speed(F.col("actual_spd")) - _clamp_speed(F.col("previous_spd")),
    )
    test_df = dataset.filter(F.col("window_start") >= split_s)
    predicted_spd = _clamp_speed(
        _clamp_speed(F.col("previous_spd")) + F.col("prediction")
    )
    return regress(train_df, test_df, window_keys, list(features), "change").select(
        *window_keys, "previous_spd", "actual_spd", predicted_spd.alias("predicted_spd")
    )


def _clamp_speed(speed: Column, min_mph: int = min(PLAUSIBLE_MPH)) -> Column:
    return F.least(F.greatest(speed, F.lit(min_mph)), F.lit(max(PLAUSIBLE_MPH)))


def predict_section_travel_times(
    reports: DataFrame,
    section: Section = CONTROLLED_SECTION,
    split_s: int = TRAIN_TEST_SPLIT_S,
) -> DataFrame:
    """Predict the travel time of each traversal from ``split_s`` on, as of its first report.

    The baseline is the remaining section length divided by the entry speed. The model learns a
    correction factor from the entry report and the section's traffic flow in the preceding minutes.
    """
    entry = min_of(F.struct("time_s", "pos", "spd", "lane"))
    traversals = section.traversals(section.sessions(reports, entry=entry), "entry")
    segment_offset_m = F.pmod("entry.pos", SEGMENT_M)
    entry_features = {
        "entry_spd": F.col("entry.spd"),
        "entry_lane": F.col("entry.lane"),
        "passed_m": F.when(F.col("dir") == 1, SEGMENT_M - segment_offset_m).otherwise(
            segment_offset_m
        ),
    }
    speed_mps = (
        _clamp_speed(F.col("entry_spd"), _SLOW_TRAFFIC_MPH) / MPH_PER_METRE_PER_SECOND
    )
    flow = _compute_recent_flow(
        reports.filter(section.holds_report()).select(*FIELDS).distinct()
    )
    dataset = checkpoint_to_table(
        traversals.filter(F.col("time2") > F.col("time1"))
        .withColumns(
            {**entry_features, "minute": floor_div("time1", _SECONDS_PER_MINUTE)}
        )
        .withColumn("actual_s", seconds_between("time1", "time2"))
        .withColumn(
            "guess_s",
            (len(section.segments) * SEGMENT_M + 1 - F.col("passed_m")) / speed_mps,
        )
        .join(flow, [*CARRIAGEWAY_KEY, "minute"], "left")
    )
    train_df = dataset.filter(F.col("time2") < split_s).withColumn(
        "log_factor", F.log(F.col("actual_s") / F.col("guess_s"))
    )
    keys = [*TRACK_KEY, "time1"]
    feature_cols = [*entry_features, *flow.drop(*CARRIAGEWAY_KEY, "minute").columns]
    predictions = regress(
        train_df,
        dataset.filter(F.col("time1") >= split_s),
        keys,
        feature_cols,
        "log_factor",
    )
    predicted_s = F.col("guess_s") * F.exp("prediction")
    return predictions.select(*keys, "actual_s", predicted_s.alias("predicted_s"))


def _compute_recent_flow(reports: DataFrame, n_minutes: int = 8) -> DataFrame:
    """Aggregate traffic flow per carriageway and minute over the prior ``n_minutes`` full minutes."""
    minute_stats = reports.groupBy(
        *CARRIAGEWAY_KEY, floor_div("time_s", _SECONDS_PER_MINUTE).alias("minute")
    ).agg(
        F.count_if(is_moving()).alias("n_moving"),
        F.count_if(is_stationary()).alias("n_standing"),
        F.count_if(F.col("spd").between(1, _SLOW_TRAFFIC_MPH)).alias("n_crawling"),
        F.sum(F.when(is_moving(), F.col("spd"))).alias("spd_sum"),
    )
    return (
        minute_stats.withColumn("age", F.explode(F.lit(list(range(1, n_minutes + 1)))))
        .groupBy(*CARRIAGEWAY_KEY, (F.col("minute") + F.col("age")).alias("minute"))
        .agg(
            F.sum("n_moving").alias("n_moving"),
            F.sum(F.when(F.col("age") == 1, F.col("n_standing"))).alias("n_standing"),
            F.try_divide(F.sum("spd_sum"), F.sum("n_moving")).alias("flow_spd"),
            F.try_divide(F.sum("n_crawling"), F.sum("n_moving")).alias(
                "crawling_share"
            ),
        )
    )


def run_segment_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each segment's mean speed for the next five minutes."""
    return forecast_segment_speeds(read_reports(spark, data_dir))


def run_section_travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's travel time through the controlled section at the time it enters."""
    return predict_section_travel_times(read_reports(spark, data_dir))
