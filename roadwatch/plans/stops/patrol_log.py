"""Reconciliation of accident alerts with the patrol log of stopped vehicles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    matching_direction_keys,
    direction_join_key,
    seconds_between,
    wide,
)
from roadwatch.operators.joins import interval_join, lookup_join
from roadwatch.plans.stops.episodes import find_stop_episodes
from roadwatch.sources.tables import read_reports, read_table
from roadwatch.sources.workspace import checkpoint_to_table

_CALL_LOCATION_KEY = ["xway", "call_dir", "call_seg"]


def patrol_alert_match(
    reports: DataFrame, calls: DataFrame, grace_s: int = 600
) -> DataFrame:
    """Return each call's number of matching stops, its best match and the alert lead time.

    A stop matches if it is on the call's highway, in the same direction if one was logged, within
    one segment, and the call came during the stop or up to ``grace_s`` later. The best match is
    the latest-starting stop of the vehicle named in the call, falling back to that of any vehicle.
    """
    stops = checkpoint_to_table(
        find_stop_episodes(reports)
        .withColumn("until_s", wide("time2") + grace_s)
        .withColumn("call_dir", F.explode(matching_direction_keys()))
        .withColumn("call_seg", F.explode(F.sequence(wide("seg") - 1, wide("seg") + 1)))
    )
    calls = calls.select(
        *("call_id", "finding", "time_s", "vid", "xway"),
        direction_join_key("dir").alias("call_dir"),
        wide("seg").alias("call_seg"),
    )
    latest_stop = F.min(
        F.struct(-wide("time1"), "vid", "dir", "pos", "time1", "raised_s")
    )

    def join_matching_stops(
        df: DataFrame, join_keys: list[str], *aggregates: Column
    ) -> DataFrame:
        # Calls with the same join keys and timestamp match the same stops, so deduplicate first.
        call_keys = calls.select(*join_keys, "time_s").distinct()
        matches = interval_join(
            call_keys, stops, join_keys, "time_s", ("time1", "until_s")
        )
        match_summary = checkpoint_to_table(
            matches.groupBy(*call_keys.columns).agg(*aggregates)
        )
        return lookup_join(df, match_summary, call_keys.columns, "left")

    matched = join_matching_stops(
        calls,
        _CALL_LOCATION_KEY,
        F.count("*").alias("n_stops"),
        latest_stop.alias("of_any"),
    )
    matched = join_matching_stops(
        matched, [*_CALL_LOCATION_KEY, "vid"], latest_stop.alias("of_named")
    )
    best_match = F.coalesce("of_named", "of_any")
    return matched.select(
        "call_id",
        "finding",
        F.coalesce("n_stops", F.lit(0)).alias("n_stops"),
        best_match["vid"].alias("stop_vid"),
        best_match["time1"].alias("stop_time1"),
        seconds_between(best_match["raised_s"], "time_s").alias("lead_s"),
    )


def run_patrol_alert_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which patrol calls the accident reporter had detected, and with what lead time."""
    calls = read_table(spark, data_dir, "patrol_calls")
    return patrol_alert_match(read_reports(spark, data_dir), calls)
