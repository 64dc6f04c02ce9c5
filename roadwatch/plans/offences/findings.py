"""Detector findings in a common schema, with per-vehicle summaries and before/after diffs."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.joins import lookup_join, semi_join
from roadwatch.plans.archive.corrections import get_latest_corrections
from roadwatch.plans.feed.traffic_reports import feeds_a_report
from roadwatch.plans.sections.traversals import section_speed_fines
from roadwatch.plans.sections.visits import section_exit_fines
from roadwatch.plans.speeding.radar import speed_fines
from roadwatch.plans.stops.alerts import accident_alerts
from roadwatch.plans.tracks.repair import repair_tracks
from roadwatch.plans.tracks.separation import separate_shared_ids
from roadwatch.schema import FIELDS, VEHICLE_DIRECTION_KEY, TRACK_KEY
from roadwatch.sources.tables import is_complete, read_reports, read_table
from roadwatch.sources.workspace import checkpoint_to_table

_FINDING_COLUMNS = ("kind", *TRACK_KEY, "time1", "time2")


def _detect_radar_findings(reports: DataFrame) -> DataFrame:
    return speed_fines(reports).withColumns(
        {"time1": F.col("time_s"), "time2": F.col("time_s")}
    )


DETECTORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "speed": _detect_radar_findings,
    "section": section_speed_fines,
    "exit": section_exit_fines,
    "accident": accident_alerts,
}


def detect_findings(reports: DataFrame, *kinds: str) -> DataFrame:
    """Union the results of the given :data:`DETECTORS`, each with ``kind``, ``time1`` and ``time2``."""
    findings = [
        DETECTORS[kind](reports).withColumn("kind", F.lit(kind)) for kind in kinds
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), findings)


def summarise_vehicle_offences(reports: DataFrame) -> DataFrame:
    """Return counts by kind, time range and maximum fined speed for each vehicle with findings."""
    count_columns = {
        "speed": "n_speed_fines",
        "section": "n_section_fines",
        "exit": "n_exit_fines",
        "accident": "n_alerts",
    }
    return (
        detect_findings(reports, *count_columns)
        .groupBy("vid")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(name)
                for kind, name in count_columns.items()
            ),
            F.min("time1").alias("first_s"),
            F.max("time2").alias("last_s"),
            F.max("spd").alias("max_spd"),
        )
    )


def diff_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return speed fines, section fines and alerts whose counts differ between two report sets."""
    kinds = ("speed", "section", "accident")
    old_findings = detect_findings(before, *kinds).withColumn("is_new", F.lit(False))
    new_findings = detect_findings(after, *kinds).withColumn("is_new", F.lit(True))
    return (
        old_findings.unionByName(new_findings)
        .groupBy(*_FINDING_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("n_before"),
            F.count_if("is_new").alias("n_after"),
        )
        .filter(F.col("n_before") != F.col("n_after"))
    )


def findings_after_corrections(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return speed fines, section fines and alerts whose counts change after corrections.

    Reports are deduplicated. Every detector processes each vehicle and direction independently,
    so only the keys for which a correction removes or adds a report are recomputed.
    """
    latest_corrections = checkpoint_to_table(get_latest_corrections(corrections))
    upserts = latest_corrections.filter(
        ~F.col("is_delete") & is_complete() & feeds_a_report()
    )
    upserts = upserts.select("report_id", *FIELDS)
    archived = reports.filter(feeds_a_report()).select("report_id", *FIELDS)
    affected = checkpoint_to_table(
        semi_join(archived, latest_corrections, "report_id").unionByName(upserts)
    )
    before = checkpoint_to_table(
        semi_join(archived, affected, *VEHICLE_DIRECTION_KEY).distinct()
    )
    after = checkpoint_to_table(
        before.join(latest_corrections, "report_id", "left_anti").unionByName(upserts)
    )
    return diff_findings(before, after)


def diff_findings_after_repair(reports: DataFrame) -> DataFrame:
    """Return speed fines, section fines and alerts whose counts change after track repair.

    Both sides are deduplicated, so any difference is due to the repair.
    """
    before = checkpoint_to_table(
        reports.filter(feeds_a_report()).select(*FIELDS).distinct()
    )
    return diff_findings(
        before, checkpoint_to_table(repair_tracks(reports).filter(feeds_a_report()))
    )


def detect_shared_id_findings(reports: DataFrame) -> DataFrame:
    """Detect section fines, exit fines and alerts for each unit that shares a vehicle id."""
    separated = checkpoint_to_table(separate_shared_ids(reports).filter("is_shared"))
    units = separated.select("unit_id", "vid").distinct()
    findings = detect_findings(
        separated.withColumn("vid", F.col("unit_id")), "section", "exit", "accident"
    )
    findings_with_vid = lookup_join(
        findings.withColumnRenamed("vid", "unit_id"), units, ["unit_id"]
    )
    return findings_with_vid.select(
        "kind", "vid", "unit_id", "xway", "dir", "time1", "time2"
    )


def run_vehicle_offence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the findings of all four detectors for each vehicle."""
    return summarise_vehicle_offences(read_reports(spark, data_dir))


def run_findings_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fines and alerts that must be withdrawn or issued once corrections are applied."""
    corrections = read_table(spark, data_dir, "report_corrections")
    return findings_after_corrections(read_reports(spark, data_dir), corrections)


def run_findings_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fines and alerts that were wrongly raised or missed because of faulty units."""
    return diff_findings_after_repair(read_reports(spark, data_dir))


def run_shared_id_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect offences and stops for each unit that shares a vehicle id."""
    return detect_shared_id_findings(read_reports(spark, data_dir))
