"""Predict why a vehicle stopped from its deceleration pattern, before a patrol arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import is_stationary, seconds_between, wide
from roadwatch.operators.joins import as_of_join, semi_join
from roadwatch.operators.series import Series
from roadwatch.plans.learning.models import TRAIN_TEST_SPLIT_S, classify
from roadwatch.schema import SHOULDER_LANE, TRACK_KEY
from roadwatch.sources.tables import read_reports, read_table
from roadwatch.sources.workspace import checkpoint_to_table

_APPROACH_REPORTS = 4


def extract_stop_events(reports: DataFrame) -> DataFrame:
    """Return each moving-to-stationary transition, with features from the preceding reports.

    A crash stops a vehicle abruptly from full speed, a breakdown slows it gradually, and a driver
    who stops voluntarily brakes once and leaves the travel lanes.
    """
    order_cols = ["time_s", "pos", "spd", "lane", "seg"]
    tracks = Series.of_distinct(reports, TRACK_KEY, order_cols, reach=_APPROACH_REPORTS)
    lagged = tracks.with_history("time_s", "spd")
    speed_cols = [f"spd_{lag}" for lag in range(1, _APPROACH_REPORTS + 1)]
    return lagged.rows.filter(is_stationary() & (F.col("spd_1") > 0)).select(
        *(
            "vid",
            "xway",
            F.col("time_s").alias("halt_s"),
            F.col("seg").alias("halt_seg"),
        ),
        *(
            "lane",
            "spd_1",
            F.col("lane").between(1, SHOULDER_LANE - 1).alias("blocks_traffic"),
        ),
        seconds_between(f"time_s_{_APPROACH_REPORTS}", "time_s").alias("approach_s"),
        *(
            F.try_divide(name, F.greatest(*speed_cols)).alias(f"{name}_of_top")
            for name in speed_cols[:-1]
        ),
        F.try_divide("spd_1", "spd_2").alias("last_braking"),
    )


def classify_stop_causes(
    reports: DataFrame, calls: DataFrame, split_s: int = TRAIN_TEST_SPLIT_S
) -> DataFrame:
    """Train on calls before ``split_s`` and predict the ``finding`` of the remaining calls.

    Calls without a vehicle id are excluded. Features come from the vehicle's latest stop on the
    same highway as of the call time; the call's ``note`` and ``finding`` are not used as features.
    """
    calls = calls.filter(F.isnotnull("vid")).drop("note")
    join_keys = ["vid", "xway"]
    stop_events = checkpoint_to_table(
        extract_stop_events(semi_join(reports, calls, *join_keys))
    )
    call_features = {
        "waited_s": seconds_between("halt_s", "time_s"),
        "segs_off": F.abs(wide("seg") - F.col("halt_seg")),
    }
    dataset = checkpoint_to_table(
        as_of_join(calls, stop_events, join_keys, "time_s", "halt_s").withColumns(
            call_features
        )
    )
    feature_cols = [
        *stop_events.drop(*join_keys, "halt_s", "halt_seg").columns,
        *call_features,
    ]
    is_before_split = F.col("time_s") < split_s
    train_df = dataset.filter(is_before_split & F.isnotnull("finding"))
    predictions = classify(
        train_df, dataset.filter(~is_before_split), ["call_id"], feature_cols, "finding"
    )
    return predictions.select("call_id", "vid", "finding", "predicted", "confidence")


def run_stop_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stops as collisions, breakdowns or harmless stops using only telemetry."""
    calls = read_table(spark, data_dir, "patrol_calls")
    return classify_stop_causes(read_reports(spark, data_dir), calls)
